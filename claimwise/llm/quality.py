"""Quality classifier: regularised quadratic discriminant over document statistics.

Each class is a normal distribution over transformed statistics of a text, with
its covariance shrunk towards its diagonal.  A document's score compares its
log density under the two classes: the Mahalanobis distance comes from a
triangular solve with each class's Cholesky factor, computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("length", "upper", "digit", "sign", "bar", "space", "newline", "word_length", "entropy",
            "repeated_words", "repeated_lines", "end_marks")

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_PROSE_MARK = np.isin(_BYTES, [ord(c) for c in ".,;:'\"()-"])
_SIGN = ~(_LETTER | _DIGIT | _SPACE | _PROSE_MARK)


def text_statistics(text: str | None) -> np.ndarray:
    """The ``FEATURES`` of a whole text; null and empty texts give zeros."""
    data = (text or "").encode("utf-8", "surrogatepass")
    n = len(data)
    if not n:
        return np.zeros(len(FEATURES))
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), data.split(b"\n")
    used = counts[counts > 0] / n
    shares = [counts[_UPPER].sum() / max(1, counts[_LETTER].sum()), counts[_DIGIT].sum() / n, counts[_SIGN].sum() / n,
              counts[124] / n, counts[_SPACE].sum() / n, counts[10] / n]
    repeated_words = 1 - len(set(words)) / max(1, len(words))
    repeated_lines = 1 - len(set(lines)) / len(lines)
    return np.array([np.log1p(n), *np.sqrt(shares), np.log1p(n / max(1, len(words))), -(used * np.log(used)).sum(),
                     repeated_words, np.sqrt(repeated_lines), np.sqrt((counts[33] + counts[63]) / n)])


def statistics_table(docs: DataFrame) -> DataFrame:
    """``doc_id`` and one double per feature for every row of ``docs``."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_statistics(t.as_py()) for t in batch.column(1)]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in rows.T)],
                                             names=["doc_id", *FEATURES])

    schema = "doc_id long, " + ", ".join(f"{f} double" for f in FEATURES)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, schema)


@dataclass
class Discriminant:
    """Per class (0, then 1): mean, Cholesky factor of the covariance, log prior.

    Without classes, because nothing was there to learn from, every score is 0.5.
    """

    means: list[np.ndarray]
    factors: list[np.ndarray]
    priors: list[float]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        if not self.means:
            return np.full(len(x), 0.5)
        density = []
        for mean, factor, prior in zip(self.means, self.factors, self.priors):
            z = np.linalg.solve(factor, (x - mean).T)
            density.append(prior - np.log(np.diag(factor)).sum() - 0.5 * (z * z).sum(axis=0))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -50, 50)))


def fit(labelled: DataFrame, shrinkage: float = 0.1) -> Discriminant:
    """Fit to rows of ``label`` (0 or 1) and the features.

    One aggregate gives each class's means and covariances over all rows; rows
    with another or no label are left out.  A class without rows takes the
    other's distribution, so scores then say 0.5 or follow the prior alone.  Without
    any labelled row every score is 0.5.
    """
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]
    found = {r["label"]: r for r in labelled.where("label in (0, 1)").groupBy("label").agg(
        F.count("*").alias("n"), *[F.avg(f).alias(f) for f in FEATURES],
        *[F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c{i}_{j}") for i, j in pairs]).collect()}
    if not found:
        return Discriminant([], [], [])
    total = sum(r["n"] for r in found.values())
    means, factors, priors = [], [], []
    for label in (0, 1):
        row = found.get(label) or next(iter(found.values()))
        cov = np.zeros((len(FEATURES),) * 2)
        for i, j in pairs:
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
        spread = np.diag(np.diag(cov) + 1e-4)
        means.append(np.array([row[f] for f in FEATURES]))
        factors.append(np.linalg.cholesky((1 - shrinkage) * cov + shrinkage * spread + 1e-6 * np.eye(len(FEATURES))))
        priors.append(float(np.log(((found[label]["n"] if label in found else 0) + 1) / (total + 2))))
    return Discriminant(means, factors, priors)


def score(statistics: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``statistics_table``."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch.column(f).to_numpy(zero_copy_only=False) for f in FEATURES])
            p = model.score(x.reshape(-1, len(FEATURES)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(p), pa.array((p >= 0.5).astype(np.int32))],
                names=["doc_id", "score", "predicted"])

    return statistics.mapInArrow(apply, "doc_id long, score double, predicted int")
