"""Language identification with a small convolutional network over bytes.

A text is cut into fixed windows of UTF-8 bytes.  Filters of several widths slide
over each window, each keeps its strongest response, and a softmax over these
names the language.  A document's probabilities are the mean over its windows.
Training runs in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WINDOW = 256
WIDTHS = (2, 4)
FILTERS = 24
EMBED = 8
UNKNOWN = "und"


def windows(data: bytes) -> np.ndarray:
    """All of ``data`` as rows of ``WINDOW`` bytes.

    The last row is filled up with spaces; an empty text is one row of spaces.
    """
    rows = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(rows * WINDOW, b" "), np.uint8).reshape(rows, WINDOW)


@dataclass
class Network:
    languages: list[str]
    embedding: np.ndarray            # byte -> EMBED
    filters: dict[int, np.ndarray]   # width -> (width, EMBED, FILTERS)
    weights: np.ndarray              # (len(WIDTHS) * FILTERS, languages)
    bias: np.ndarray

    def pair_tables(self) -> dict[int, list[np.ndarray]]:
        """Responses of each filter to every pair of bytes, per pair of positions.

        Convolving is then one lookup per pair instead of a product per byte.
        """
        tables = {}
        for width, f in self.filters.items():
            single = [self.embedding @ f[j] for j in range(width)]
            tables[width] = [(single[j][:, None, :] + single[j + 1][None, :, :]).reshape(65536, -1).astype(np.float32)
                             for j in range(0, width, 2)]
        return tables

    def probabilities(self, x: np.ndarray, tables: dict[int, list[np.ndarray]]) -> np.ndarray:
        """Softmax for each window of bytes."""
        pairs = x[:, :-1].astype(np.int32) * 256 + x[:, 1:]
        pooled = []
        for width in WIDTHS:
            n = WINDOW - width + 1
            response = tables[width][0][pairs[:, :n]]
            for j, table in enumerate(tables[width][1:], 1):
                response += table[pairs[:, 2 * j:2 * j + n]]
            pooled.append(response.max(axis=1))
        return _softmax(np.maximum(np.concatenate(pooled, axis=1), 0) @ self.weights + self.bias)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(x: np.ndarray, languages: list[str], y: np.ndarray, weight: np.ndarray, steps: int = 400, batch: int = 64,
          rate: float = 0.01, seed: int = 5) -> Network:
    """Fit a network to windows ``x`` with language numbers ``y`` by Adam; a language's windows are drawn by ``weight``."""
    rng = np.random.default_rng(seed)
    p = {"embedding": rng.normal(0, 0.5, (256, EMBED)), "weights": rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))),
         "bias": np.zeros(len(languages))}
    p |= {w: rng.normal(0, 1 / np.sqrt(w * EMBED), (w, EMBED, FILTERS)) for w in WIDTHS}
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    balance = weight / np.bincount(y, weight)[y]  # rare languages are drawn as often as common ones
    for step in range(1, steps + 1):
        at = rng.choice(len(y), batch, p=balance / balance.sum())
        xb, yb = x[at], y[at]
        e = p["embedding"][xb]
        pooled, argmax = [], {}
        for w in WIDTHS:
            n = WINDOW - w + 1
            response = sum(e[:, j:j + n] @ p[w][j] for j in range(w))
            argmax[w] = response.argmax(axis=1)
            pooled.append(np.take_along_axis(response, argmax[w][:, None], 1)[:, 0])
        hidden = np.concatenate(pooled, axis=1)
        active = np.maximum(hidden, 0)
        d = _softmax(active @ p["weights"] + p["bias"])
        d[np.arange(batch), yb] -= 1
        d /= batch
        grad = {"weights": active.T @ d, "bias": d.sum(axis=0), "embedding": np.zeros_like(p["embedding"])}
        back = (d @ p["weights"].T) * (hidden > 0)
        rows = np.arange(batch)[:, None]
        for i, w in enumerate(WIDTHS):
            g = back[:, i * FILTERS:(i + 1) * FILTERS]
            grad[w] = np.zeros_like(p[w])
            for j in range(w):  # only the strongest position of each filter learns
                seen = xb[rows, argmax[w] + j]
                grad[w][j] = np.einsum("bfe,bf->ef", p["embedding"][seen], g)
                np.add.at(grad["embedding"], seen, g[:, :, None] * p[w][j].T[None])
        for k, g in grad.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.001 * (g * g - second[k])
            p[k] = p[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return Network(languages, p["embedding"], {w: p[w] for w in WIDTHS}, p["weights"], p["bias"])


def fit(labelled: DataFrame, per_language: int = 400) -> Network | None:
    """Train on ``text, lang`` rows of ``labelled``.

    The sample is bounded: of each language the ``per_language`` distinct texts
    with the smallest hash, each whole and with the same weight.  Rows without a
    language or a letter are left out; where none are left, there is no network.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    hashed = usable.select("lang", F.xxhash64("text").alias("h"), "text")
    chosen = (hashed.select("lang", "h").distinct()
              .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("h"))).where(F.col("n") <= per_language))
    picked = (hashed.join(F.broadcast(chosen), ["lang", "h"]).groupBy("lang", "n").agg(F.min("text").alias("text"))
              .orderBy("lang", "n").collect())
    if not picked:
        return None
    languages = sorted({r.lang for r in picked})
    x, y, weight = [], [], []
    for r in picked:
        w = windows(r.text.encode("utf-8", "replace"))
        x.append(w)
        y += [languages.index(r.lang)] * len(w)
        weight += [1 / len(w)] * len(w)
    return train(np.concatenate(x), languages, np.array(y), np.array(weight))


def identify(docs: DataFrame, model: Network | None, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, ``lang_pred`` and ``score`` for every row of ``docs``, from its whole text.

    ``lang_pred`` is ``und``, with score 0, where the text is null or has no letter.
    Without a network other texts have a null language and score 0.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model.pair_tables() if model else {}
        for batch in batches:
            names, scores = [], []
            for text, known in zip(batch.column("text"), batch.column("_known")):
                if not known.as_py() or not model:
                    names.append(None if known.as_py() else UNKNOWN)
                    scores.append(0.0)
                    continue
                x = windows(text.as_py().encode("utf-8", "replace"))
                total = sum(model.probabilities(x[i:i + 16], tables).sum(axis=0) for i in range(0, len(x), 16))
                best = int(total.argmax())
                names.append(model.languages[best])
                scores.append(min(1.0, float(total[best]) / len(x)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*keep, "lang_pred", "score"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    schema = StructType(docs.select(*keep).schema.fields).add("lang_pred", "string").add("score", "double")
    return docs.select(*dict.fromkeys([*keep, "text"]), has_letter.alias("_known")).mapInArrow(predict, schema)
