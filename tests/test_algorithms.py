"""Operators without a plain SQL statement, checked against brute force on small made-up data."""

import datetime as dt
import itertools
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import responses_df
from cratedig.operators import artists, similarity
from cratedig.operators.sequences import consecutive_pairs
from cratedig.plans.catalog import Catalog
from cratedig.sources.fetch import Reply, fetch_by_id, fetch_one


def _script_transport(scripts):
    calls = []

    def transport(endpoint, resource_id, context):
        calls.append(resource_id)
        step = scripts[resource_id].pop(0)
        if isinstance(step, Exception):
            raise step
        return Reply(*step)

    return transport, calls


def test_fetch_retries_only_rate_limits():
    transport, calls = _script_transport({
        "a": [(429, None, "2"), (429, None, " x "), (200, '{"id":"a"}')],
        "b": [(429, None, None)] * 3,
        "c": [(500, "oops")],
        "d": [OSError("connection reset")],
    })
    slept = []
    got = {rid: fetch_one(transport, "albums", rid, {}, sleep=slept.append) for rid in "abcd"}
    assert (got["a"]["attempts"], got["a"]["status"], got["a"]["body"]) == (3, 200, '{"id":"a"}')
    assert (got["b"]["attempts"], got["b"]["status"]) == (3, 429)
    assert (got["c"]["attempts"], got["c"]["status"]) == (1, 500)
    assert (got["d"]["attempts"], got["d"]["status"]) == (1, None) and "reset" in got["d"]["error"]
    assert slept == [2.0, 3.0, 3.0, 3.0]


def test_fetch_by_id_dedupes_and_skips_null(spark):
    ids = spark.createDataFrame([("x",), ("x",), (None,), ("y",)], "resource_id string")

    def factory():
        def transport(endpoint, rid, context):
            return Reply(200, '{"id": "%s"}' % rid)
        return transport

    rows = fetch_by_id(ids, "tracks", factory, partitions=2, sleep=lambda s: None).collect()
    assert sorted((r.resource_id, r.attempts, r.status) for r in rows) == [("x", 1, 200), ("y", 1, 200)]


def test_consecutive_pairs_match_window_lag(spark):
    rnd = random.Random(3)
    base = dt.datetime(2026, 6, 1)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(60)}"
        rows.append((key, base + dt.timedelta(minutes=rnd.randrange(9000)), i, rnd.choice([None, 1, 2, 3])))
    df = spark.createDataFrame(rows, "k string, t timestamp, id bigint, v bigint")
    got = consecutive_pairs(df, "k", ["t", "id"], ["v"])
    w = Window.partitionBy("k").orderBy("t", "id")
    want = (df.select("k", "t", "id", "v", F.lag("t").over(w).alias("prev_t"),
                      F.lag("id").over(w).alias("prev_id"), F.lag("v").over(w).alias("prev_v"))
            .filter(F.col("prev_id").isNotNull()))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def _playlist_rows(spark, sets):
    rows = []
    for pid, tracks in sets.items():
        items = [{"item": {"id": t, "name": t, "album": {"id": "al"}}} for t in tracks]
        rows.append({"endpoint": "playlists", "resource_id": pid, "body": {"items": items}})
    return Catalog.from_raw(responses_df(spark, rows))


def _brute_jaccard(sets):
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        sa, sb = set(sets[a]), set(sets[b])
        if sa & sb:
            out[(a, b)] = len(sa & sb) / len(sa | sb)
    return out


def test_jaccard_pairs_exact(spark):
    rnd = random.Random(5)
    # Made-up playlists: a popular track on most of them, plus near copies.
    sets = {}
    for i in range(40):
        tracks = {"hit"} | {f"t{rnd.randrange(30)}" for _ in range(rnd.randrange(1, 8))}
        sets[f"p{i:02d}"] = sorted(tracks)
    sets["p90"] = sets["p01"] + ["extra"]
    sets["p91"] = ["hit"]
    cat = _playlist_rows(spark, sets)
    got = {(r.playlist_a, r.playlist_b): r.jaccard
           for r in similarity.playlist_jaccard_pairs(cat.playlist_tracks).collect()}
    truth = _brute_jaccard(sets)
    want = {k: v for k, v in truth.items() if v >= 0.5}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
    approx = {(r.playlist_a, r.playlist_b): r.jaccard
              for r in similarity.similar_playlists_approx(cat.playlist_tracks).collect()}
    assert {k for k, v in truth.items() if v >= 0.6} <= approx.keys()
    assert all(truth[k] >= 0.4 and abs(truth[k] - v) <= 0.1 for k, v in approx.items())


def test_artist_components_match_union_find(spark):
    rnd = random.Random(11)
    docs = []
    for i in range(120):
        credits = [f"ar{rnd.randrange(150):03d}" for _ in range(rnd.randrange(0, 4))]
        docs.append({"endpoint": "tracks", "resource_id": f"tr{i}",
                     "body": {"id": f"tr{i}", "artists": [{"id": a, "name": a} for a in credits]}})
    docs.append({"endpoint": "tracks", "resource_id": "chain",
                 "body": {"id": "chain", "artists": [{"id": "zz1"}, {"id": None}, {"id": "zz0"}]}})
    cat = Catalog.from_raw(responses_df(spark, docs))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for d in docs:
        ids = [a["id"] for a in d["body"]["artists"] if a["id"] is not None]
        for a in ids:
            find(a)
        for a, b in zip(ids, ids[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r.artist_id: (r.component, r.size) for r in artists.artist_components(cat.current).collect()}
    assert got == want


def test_collaboration_pairs(spark):
    docs = [{"endpoint": "tracks", "resource_id": "t1",
             "body": {"artists": [{"id": "b"}, {"id": "a"}, {"id": "a"}, {"id": 3}]}},
            {"endpoint": "tracks", "resource_id": "t2", "body": {"artists": [{"id": "a"}, {"id": "b"}]}},
            {"endpoint": "tracks", "resource_id": "t3", "body": {"artists": [{"id": "c"}]}}]
    cat = Catalog.from_raw(responses_df(spark, docs))
    got = [tuple(r) for r in artists.artist_collaboration_pairs(cat.current).collect()]
    assert got == [("a", "b", 2)]
