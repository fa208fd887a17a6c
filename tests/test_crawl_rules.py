"""Retry discipline, request paths and strict modes on small made-up logs."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from builders import responses_df
from cratedig.functions.dates import strict_release_year
from cratedig.operators import crawl, playlists
from cratedig.plans.catalog import Catalog
from cratedig.sources.tables import ATTEMPTS, CRAWL_RUNS

T = dt.datetime(2026, 6, 1)


def _attempts(spark, rows):
    out = [(i, rid, no, T + dt.timedelta(seconds=i), path, status, None, None, 10)
           for i, (rid, no, status, path) in enumerate(rows)]
    return spark.createDataFrame(out, ATTEMPTS)


def test_retry_rule_violations(spark):
    # Made-up request log: one response per rule, plus one that keeps the rule.
    resp = responses_df(spark, [
        {"endpoint": "albums", "resource_id": "good", "response_id": 1, "attempts": 2, "status": 200},
        {"endpoint": "albums", "resource_id": "none", "response_id": 2, "attempts": 1, "status": 200},
        {"endpoint": "albums", "resource_id": "many", "response_id": 3, "attempts": 4, "status": 200},
        {"endpoint": "albums", "resource_id": "count", "response_id": 4, "attempts": 2, "status": 200},
        {"endpoint": "albums", "resource_id": "gap", "response_id": 5, "attempts": 2, "status": 200},
        {"endpoint": "albums", "resource_id": "retry500", "response_id": 6, "attempts": 2, "status": 200},
        {"endpoint": "albums", "resource_id": "last", "response_id": 7, "attempts": 1, "status": 200},
        {"endpoint": "albums", "resource_id": "io", "response_id": 8, "attempts": 1, "status": None},
    ])
    att = _attempts(spark, [
        (1, 1, 429, "/v1/albums/good"), (1, 2, 200, "/v1/albums/good"),
        (3, 1, 429, "p"), (3, 2, 429, "p"), (3, 3, 429, "p"), (3, 4, 200, "p"),
        (4, 1, 200, "p"),
        (5, 1, 429, "p"), (5, 3, 200, "p"),
        (6, 1, 500, "p"), (6, 2, 200, "p"),
        (7, 1, 404, "p"),
        (8, 1, None, "p"),
    ])
    runs = spark.createDataFrame([(1, T, None, "finished", 3, 3, None)], CRAWL_RUNS)
    got = {r.response_id: r.violation
           for r in crawl.retry_rule_violations(Catalog.from_raw(resp).labelled, att, runs).collect()}
    assert got == {2: "no_attempts", 3: "too_many", 4: "count_mismatch", 5: "gap",
                   6: "retried_non_429", 7: "status_mismatch"}


def test_request_paths(spark):
    resp = responses_df(spark, [
        {"endpoint": "playlists", "resource_id": "p", "response_id": 1},
        {"endpoint": "albums", "resource_id": None, "response_id": 2},
        {"endpoint": "tracks", "resource_id": "t", "response_id": 3},
    ])
    att = _attempts(spark, [(1, 1, 200, "/v1/playlists/p/items"), (2, 1, 200, "/v1/albums/"),
                            (3, 1, 200, "/v1/tracks/T"), (9, 1, 200, "/v1/tracks/x")])
    got = {(r.response_id, r.expected_path)
           for r in crawl.request_path_mismatches(att, Catalog.from_raw(resp).labelled).collect()}
    assert got == {(3, "/v1/tracks/t"), (9, None)}


def test_rate_limit_waits(spark):
    rows = [(i, 1, 1, T, "p", 429, ra, None, 5) for i, ra in enumerate([" 7 ", "soon", None, "", "12"])]
    waits = crawl.rate_limit_waits(spark.createDataFrame(rows, ATTEMPTS)).collect()
    assert [(r.rate_limited, r.total_wait_s) for r in waits] == [(5, 7 + 3 + 3 + 3 + 12)]


def test_strict_modes_raise(spark):
    pages = responses_df(spark, [{"endpoint": "playlists", "resource_id": "p", "body": {"items": []}}])
    cat = Catalog.from_raw(pages)
    with pytest.raises(PySparkException):
        playlists.playlist_checks(cat.labelled, cat.pages, strict=True).collect()
    dates = spark.createDataFrame([("1999",)], "d string")
    with pytest.raises(PySparkException):
        dates.select(strict_release_year(F.col("d"))).collect()


def test_fetch_plan_lists_what_no_crawl_has_fetched(spark):
    validation = spark.createDataFrame(
        [(1, "p1", "ok"), (1, "p1", "duplicate"), (1, "p2", "ok"), (2, "p1", "ok"), (2, None, "bad_ref"), (3, "p3", "ok")],
        "crawl_id bigint, playlist_id string, verdict string")
    album_ids = spark.createDataFrame([("p1", "a1"), ("p1", "a2"), ("p1", ""), ("p3", "a1")], "playlist_id string, album_id string")
    album_tracks = spark.createDataFrame([("a1", "t1"), ("a1", "t2"), ("a1", None), ("a9", "t9")], "album_id string, track_id string")
    usable = spark.createDataFrame(
        [("playlists", "p1"), ("playlists", "p3"), ("albums", "a1"), ("albums", "a1"), ("tracks", "t1"), ("tracks", "a2")],
        "endpoint string, resource_id string")
    plan = crawl.crawl_fetch_plan(validation, album_ids, album_tracks, usable)
    assert sorted(map(tuple, plan.collect())) == [
        (1, "albums", "a2"), (1, "playlists", "p2"), (1, "tracks", "t2"), (2, "albums", "a2"), (2, "tracks", "t2"), (3, "tracks", "t2")]
