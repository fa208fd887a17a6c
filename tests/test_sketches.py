"""Approximate queries against exact answers on the sf0.01 tables, within their error bounds."""

import os

from pyspark.sql import functions as F

from cratedig.functions.times import seconds_between
from cratedig.plans import reports
from cratedig.plans.catalog import Catalog


def _folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_tracks_within_five_percent(spark, data_root):
    cat = Catalog.from_folder(spark, _folder(data_root))
    exact = {r.crawl_id: r.n for r in cat.labelled.filter(
        (F.col("endpoint") == "tracks") & F.col("resource_id").isNotNull())
        .groupBy("crawl_id").agg(F.count_distinct("resource_id").alias("n")).collect()}
    est = {r.crawl_id: r.distinct_tracks for r in reports.distinct_tracks_approx(spark, _folder(data_root)).collect()}
    assert exact.keys() <= est.keys()
    assert all(abs(est[c] - n) <= 0.05 * n for c, n in exact.items())


def _rank_ok(values, v, q):
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_landing_delay_quantiles_within_rank_error(spark, data_root):
    cat = Catalog.from_folder(spark, _folder(data_root))
    delays = {}
    for r in cat.labelled.select("endpoint", seconds_between(F.col("requested_at"), F.col("landed_at")).alias("d")).collect():
        delays.setdefault(r.endpoint, []).append(r.d)
    for r in reports.landing_delay_quantiles(spark, _folder(data_root)).collect():
        values = delays[r.endpoint]
        assert r.responses == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values and _rank_ok(values, v, q)


def test_heavy_hitters_exact_enough(spark, data_root):
    cat = Catalog.from_folder(spark, _folder(data_root))
    albums = cat.labelled.filter((F.col("endpoint") == "albums") & F.col("resource_id").isNotNull())
    n = albums.count()
    counts = {r.resource_id: r["count"] for r in albums.groupBy("resource_id").count().collect()}
    got = {r.resource_id: r.responses for r in reports.heavy_hitter_albums(spark, _folder(data_root)).collect()}
    assert {k for k, c in counts.items() if c > 0.01 * n} <= got.keys()
    assert all(counts[k] >= 0.009 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())


def test_popularity_quartiles_within_rank_error(spark, data_root):
    cat = Catalog.from_folder(spark, _folder(data_root))
    groups = {}
    for r in cat.album_docs.filter(F.col("popularity").isNotNull()).collect():
        groups.setdefault(r.album_type, []).append(float(r.popularity))
    for r in reports.popularity_quantiles_by_album_type(spark, _folder(data_root)).collect():
        values = groups[r.album_type]
        assert r.albums == len(values)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert v in values and _rank_ok(values, v, q)


def _track_docs_python(spark, data_root):
    import json

    cat = Catalog.from_folder(spark, _folder(data_root))
    rows = cat.documents.filter(F.col("endpoint") == "tracks").select("resource_id", "body").collect()
    return [(r.resource_id, json.loads(r.body)) for r in rows]


def test_duplicate_candidates_match_python(spark, data_root):
    from cratedig.functions.text import normalise_name

    groups = {}
    for _, doc in _track_docs_python(spark, data_root):
        arts = doc.get("artists")
        first = arts[0] if isinstance(arts, list) and arts and isinstance(arts[0], dict) else {}
        tid, name, aid = doc.get("id"), doc.get("name"), first.get("id")
        if isinstance(tid, str) and isinstance(name, str) and isinstance(aid, str):
            groups.setdefault((normalise_name(name), aid), set()).add(tid)
    want = {k: (len(v), min(v)) for k, v in groups.items() if len(v) >= 2}
    got = {(r.norm_name, r.artist_id): (r.tracks, r.min_track_id)
           for r in reports.duplicate_track_candidates(spark, _folder(data_root)).collect()}
    assert got == want


def test_artist_components_match_python(spark, data_root):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent.setdefault(parent[x], parent[x])
            x = parent[x]
        return x

    for _, doc in _track_docs_python(spark, data_root):
        arts = doc.get("artists") if isinstance(doc.get("artists"), list) else []
        ids = [a.get("id") for a in arts if isinstance(a, dict) and isinstance(a.get("id"), str)]
        for a in ids:
            find(a)
        for a, b in zip(ids, ids[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    want = {v: (min(m), len(m)) for m in members.values() for v in m}
    got = {r.artist_id: (r.component, r.size)
           for r in reports.artist_components(spark, _folder(data_root)).collect()}
    assert got == want
