"""Hard negatives, clusters and page texts on small made-up rows, against plain versions."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimwise.llm import centroids, hard_negatives, jobs, main_text, vectors

ROWS = "vec_id long, label int, weights array<bigint>, rank string, distance int"


def rows_of(spark, weights, labels, ids=None):
    ids = range(len(weights)) if ids is None else ids
    return spark.createDataFrame([(int(i), None if l is None else int(l), None if w is None else [int(x) for x in w], "x", 1)
                                  for i, l, w in zip(ids, labels, weights)], ROWS)


def expected_negatives(weights, labels, anchors, k=5, low=80):
    found = set()
    for a in anchors:
        score = weights @ weights[a]
        order = np.lexsort((np.arange(len(weights)), -score))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:k]:
            far = [j for j in order if labels[j] != labels[a] and low * score[p] <= 100 * score[j] <= 100 * score[p]]
            found |= {(a, p, n + 1, j, score[p], score[j]) for n, j in enumerate(far[:k])}
    return found


def test_negatives_equal_brute_force(spark):
    r = np.random.default_rng(3)
    weights = r.integers(-4, 9, (400, 6))  # few values, so many ties
    weights[10] = 0
    weights[200:260] = weights[7]
    labels = r.integers(0, 3, 400)
    table = rows_of(spark, weights, labels).repartition(5)
    got = hard_negatives.mine(table, table.where("vec_id % 10 = 0")).collect()
    assert {tuple(x) for x in got} == expected_negatives(weights, labels, range(0, 400, 10))
    assert len(got) == len({tuple(x) for x in got})


def test_sorted_access_stops_early():
    """With one leading component the lists are read only as deep as the threshold asks."""
    r = np.random.default_rng(1)
    weights = r.integers(0, 5, (20_000, 8))
    weights[:, 0] = r.integers(0, 10_000, 20_000)
    lists = hard_negatives.SortedLists(np.arange(20_000), weights)
    scored = []
    lists.weights = CountingRows(weights, scored)
    (rows, scores), = lists.best(weights[0], [hard_negatives.ANY_SCORE], 5, np.arange(20_000) != 0)
    exact = weights @ weights[0]
    exact[0] = -1
    assert sorted(scores, reverse=True) == sorted(exact, reverse=True)[:5]
    assert sum(scored) < 5_000


class CountingRows:
    """Weights that note how many rows are read to be scored."""

    def __init__(self, rows, scored):
        self.rows, self.scored = rows, scored

    def __getitem__(self, key):
        if isinstance(key, np.ndarray):
            self.scored.append(len(key))
        return self.rows[key]


def test_negatives_of_odd_rows(spark):
    weights = [[5, 5], [5, 4], None, [4, 5], [5, 5], [0, 0]]
    labels = [1, 1, 1, 2, None, 2]
    table = rows_of(spark, weights, labels)
    got = hard_negatives.mine(table, table.where("vec_id in (0, 2, 4)")).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 3, 45, 45)]
    repeated = table.union(table)  # a row of the anchor's own id is no positive of it
    got = {tuple(r) for r in hard_negatives.mine(repeated, repeated.where("vec_id = 0")).collect()}
    assert got == {(0, 1, 1, 3, 45, 45), (0, 1, 2, 3, 45, 45)}
    none = table.where("false")
    assert hard_negatives.mine(none, none).columns == [
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert hard_negatives.mine(none, none).count() == hard_negatives.mine(table, none).count() == 0


def test_negatives_in_several_blocks(spark, monkeypatch):
    r = np.random.default_rng(5)
    weights, labels = r.integers(0, 9, (120, 4)), r.integers(0, 2, 120)
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 7)
    table = rows_of(spark, weights, labels)
    got = {tuple(x) for x in hard_negatives.mine(table, table.where("vec_id % 5 = 0"), positives=2, negatives=3).collect()}
    whole = expected_negatives(weights, labels, range(0, 120, 5), k=5)
    near = {(a, p) for a in range(0, 120, 5) for p in sorted((j for j in range(120) if labels[j] == labels[a] and j != a),
                                                            key=lambda j: (-(weights[j] @ weights[a]), j))[:2]}
    assert got == {x for x in whole if x[2] <= 3 and (x[0], x[1]) in near}


def plain_clusters(weights, k, rounds):
    order = sorted(range(len(weights)), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]
    centres = weights[order].copy()
    for step in range(rounds + 1):
        apart = ((weights[:, None] - centres[None]) ** 2).sum(axis=2)
        number = apart.argmin(axis=1)
        for c in range(len(centres)):
            if step < rounds and (number == c).any():
                centres[c] = weights[number == c].sum(axis=0) // (number == c).sum()
    return number, apart.min(axis=1), centres


@pytest.mark.parametrize("size, k", [(600, 12), (5, 12)])
def test_clusters_equal_plain_kmeans(spark, size, k):
    r = np.random.default_rng(size)
    weights = r.integers(-30, 30, (size, 5)) + 200 * r.integers(0, 4, (size, 1))
    weights[size // 2:size // 2 + 50] = weights[0]
    number, apart, centres = plain_clusters(weights, k, 5)
    table = rows_of(spark, weights, [0] * size).repartition(3)
    got = {x["vec_id"]: x for x in centroids.cluster(table, k=k).collect()}
    assert len(got) == size
    for i in range(size):
        digest = hashlib.sha256(",".join(map(str, centres[number[i]])).encode()).hexdigest()
        assert tuple(got[i])[1:] == (number[i], apart[i], apart[number == number[i]].sum(), apart.sum(), digest)


def test_pivots_rule_out_far_centroids():
    r = np.random.default_rng(0)
    weights = r.integers(0, 20, (2_000, 3)) + 1_000 * r.integers(0, 10, (2_000, 1))
    assigner = centroids.PtolemaicAssigner(weights[:40], weights[40:46])
    cached = centroids.pivot_distances(weights, weights[40:46])
    exact = ((weights[:, None] - weights[None, :40]) ** 2).sum(axis=2)
    assert (assigner.lower_bounds(cached) <= exact).all()
    number, apart, compared = assigner.nearest(weights, cached)
    assert (number == exact.argmin(axis=1)).all() and (apart == exact.min(axis=1)).all()
    assert compared < 2_000 * 40 / 3


def test_clusters_of_odd_rows(spark):
    table = spark.createDataFrame([(None, [1, 2]), (7, [1, 2]), (7, [1, 2]), (8, [9, 9])], "vec_id long, weights array<bigint>")
    got = centroids.cluster(table, k=2).collect()
    assert len(got) == 4 and {r["inertia"] for r in got} <= {0, sum(r["distance"] for r in got)}
    assert centroids.cluster(table.where("false")).count() == 0
    assert centroids.cluster(table.where("false")).dtypes == centroids.cluster(table).dtypes


def test_whole_components(spark):
    table = spark.createDataFrame([(0, [0.5, -0.001]), (1, [float("nan"), 1.0]), (2, [1.0, None]), (3, None), (4, [])],
                                  "vec_id long, embedding array<float>")
    got = {r[0]: r[1] for r in table.select("vec_id", vectors.whole_components("embedding")).collect()}
    assert got == {0: [128, -1], 1: None, 2: None, 3: None, 4: []}
    with pytest.raises(Exception, match="component beyond"):
        table.select(vectors.whole_components("embedding", scale=2**26)).collect()


# Made-up pages.
MARKED = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<nav><a href="/">Home</a> and a long, long line of text in the menu that should not be here</nav>
<article><h1>Title</h1><p><b>First  &amp; best.<br><p>Second
&copy; line&nbsp;here</p><form><p>Your name</p></form>
<div class="reader-comments"><p>I disagree with all of this, at great length, more than the article has itself.</p></div>
<script>var t="</p>";</script><p>Last.</article><div class="cookie-notice">We use cookies.</div><footer>&copy; us"""
UNMARKED = """<div id="header">Site name and a long slogan, which is really rather long for a slogan</div><div id=page><h2>Title</h2>
<div><p>A paragraph with <a href="x>y">a link</a> and a good many words in it, as articles have.<p>Another paragraph, also with
quite some words.<ul><li>one item of a list in it<li>one more item of the list</ul></div><ul id="topMenu"><li><a href=a>aaa</a></ul></div>
<div id="comments"><p>I am a reader, and what I have to say is longer than the page itself, so I go on and on and on and on and on
and on and on and on, until the whole of the page is mostly mine, as readers do.</div>"""


def test_main_text():
    assert main_text.main_text(MARKED) == "Title\nFirst & best.\nSecond © line here\nLast."
    assert main_text.main_text(UNMARKED) == (
        "Title\nA paragraph with a link and a good many words in it, as articles have.\n"
        "Another paragraph, also with quite some words.\none item of a list in it\none more item of the list")


@pytest.mark.parametrize("source, text", [
    (None, ""), ("", ""), (" \n", ""), ("plain", "plain"), ("<", "<"), ("1 < 2 > 0", "1 < 2 > 0"), ("a<b", "a"), ("x<!-- y", "x"),
    ("<script>a", ""), ("<p>a</i></p></div>b", "a\nb"), ("<table><tr><td>1<td>2<tr><td>3</table>", "1\n2\n3"),
    ("&lt;p&gt; &amp;amp; &am", "<p> &amp; &am"), ("<nav>only a menu</nav>", ""), ("<a href=x\">y</a>", "y"),
    ("<div>" * 20_000 + "deep" + "</div>" * 20_000, "deep"), ("<li>x" * 20_000, "\n".join("x" * 20_000)),
])
def test_odd_pages(source, text):
    assert main_text.main_text(source) == text


def test_page_jobs_return_every_row(spark, tmp_path):
    rows = [(1, "u", MARKED, "x"), (1, "u", MARKED, "x"), (2, None, None, "x"), (None, "v", "<p>w", "x")]
    spark.createDataFrame(rows, "page_id long, url string, html string, text string").write.parquet(f"{tmp_path}/pages.parquet")
    got = sorted((str(r["page_id"]), r["text"].count("\n"), r["n_chars"]) for r in jobs.page_texts(spark, str(tmp_path)).collect())
    assert got == [("1", 3, 44), ("1", 3, 44), ("2", 0, 0), ("None", 0, 1)]


def test_cluster_job(spark, tmp_path):
    r = np.random.default_rng(2)
    whole = r.normal(size=(100, 64))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(whole)] + [(200, [1.0] * 63, 1), (201, None, 1), (202, [float("inf")] * 64, 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    number, apart, _ = plain_clusters(np.floor(256 * whole).astype(np.int64), 40, 5)
    got = {x["vec_id"]: (x["cluster"], x["distance"]) for x in jobs.vector_clusters(spark, str(tmp_path)).collect()}
    assert got == {i: (number[i], apart[i]) for i in range(100)}
