import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from texts import ODD, frame, prose

from cratedig.llm import clustering, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]


def searched(docs, items, top):
    """Every document scored for every item, term by term."""
    bags = [(i, Counter(terms(t))) for i, t in docs]
    n_docs = sum(1 for _, bag in bags if bag)
    total = sum(bag.total() for _, bag in bags)
    held = Counter(t for _, bag in bags for t in bag)
    rows = []
    for item, text in items:
        scores = []
        for doc, bag in bags:
            m = 75 + 25 * bag.total() * n_docs // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10 ** 9 * bag[t] // (1000 * bag[t] + 12 * m))
                        for t in terms(text) if bag[t])
            if score:
                scores.append((-score, doc is None, doc))
        rows += [(item, rank + 1, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:top])]
    return rows


@pytest.mark.parametrize("slice_queries", [500, 3])
def test_search_equals_scoring_every_document(spark, monkeypatch, slice_queries):
    monkeypatch.setattr(ranked_search, "SLICE_QUERIES", slice_queries)
    monkeypatch.setattr(ranked_search, "CELLS", 900)
    texts = [*ODD, *[prose(i, 5 + i % 30) for i in range(60)], *[prose(3, 9)] * 8, "Ash1 ASH1 ash1!é", "é" * 40 + " ash1"]
    queries = [prose(i % 4, 4 + i) for i in range(9)] + ["ash1 ash1 Ash1", "nowhere", None, "", prose(2, 6), "é ash1"]
    docs, items = frame(spark, texts), frame(spark, queries).withColumnRenamed("doc_id", "item_id")
    got = [tuple(r) for r in ranked_search.ranked(docs, items, 5).collect()]
    assert sorted(got) == sorted(searched(list(enumerate(texts, 1)), list(enumerate(queries, 1)), 5))


def test_search_with_missing_and_repeated_ids(spark):
    docs = [(None, "oak elm"), (7, "oak elm"), (7, "oak elm"), (3, "oak elm"), (9, "ash")]
    items = [(None, "oak"), (1, "oak"), (1, "ash")]
    got = ranked_search.ranked(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string"), 4).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, searched(docs, items, 4)))
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ranked_search.ranked(empty, spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert ranked_search.ranked(spark.createDataFrame(docs, "doc_id long, text string"), empty.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_shared_sums_reuse_common_terms():
    draw = random.Random(5)
    common = [1, 4, 6, 8, 9]
    queries = [common + [draw.randrange(40) for _ in range(4)] for _ in range(12)] + [[], [3], [3, 3, 3]]
    sums = ranked_search.SharedSums(queries, 40)
    impacts = np.random.default_rng(1).integers(0, 1000, (40, 7))
    assert (sums.totals(impacts) == np.array([impacts[q].sum(axis=0) if q else np.zeros(7) for q in queries])).all()
    assert sums.size - 40 < sum(max(len(q) - 1, 0) for q in queries) * 2 / 3


def lloyd(rows, clusters, rounds):
    """Plain rounds of nearest centroid and mean, with Python integers."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[k]) for x in zip(*groups[k])] if k in groups else c for k, c in enumerate(centroids)]
    return [(i, nearest(v)[1], nearest(v)[0], centroids[nearest(v)[1]]) for i, v in kept]


@pytest.mark.parametrize("scale", [0.2, 3.0, 70000.0])
def test_clusters_equal_plain_integer_rounds(spark, scale):
    draw = random.Random(2)
    rows = [(i, [float(np.float32(draw.gauss(i % 5, 1) * scale)) for _ in range(64)]) for i in range(150)]
    rows += [(200, rows[3][1]), (201, rows[3][1]), (202, None), (203, []), (204, [1.0] * 63), (205, [1.0] * 65),
             (206, [float("nan")] + [0.0] * 63), (207, [float("-inf")] + [0.0] * 63), (208, [None] + [0.0] * 63), (209, [0.0] * 64)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, cluster string").repartition(5)
    got = [tuple(r) for r in clustering.clustered(frame, 12, 3).collect()]
    assert sorted(got) == sorted(lloyd(rows, 12, 3))


def test_clusters_of_few_repeated_and_huge_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert clustering.clustered(spark.createDataFrame([], schema)).count() == 0
    rows = clustering.clustered(spark.createDataFrame([(None, [1.0] * 64), (1, [1.0] * 64), (1, [1e300] * 64)], schema)).collect()
    cluster = {(r.vec_id, r.centroid[0]): r.cluster for r in rows}
    assert [r.distance for r in rows] == [0, 0, 0]
    assert cluster[None, 256] == cluster[1, 256] != cluster[1, clustering.LIMIT]


def test_packing_round_trip():
    values = np.random.default_rng(0).integers(-700, 600, (50, 64))
    other = np.random.default_rng(1).integers(-9, 8, (7, 64))
    words, others = (clustering.packed(v, clustering.n_planes(v)) for v in (values, other))
    assert (clustering.unpacked(words) == values).all()
    assert (clustering.dots(words, others) == values @ other.T).all()
