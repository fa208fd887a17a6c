"""One playlist worked through every catalog stage by hand (made-up catalog)."""

import pytest

from builders import album, responses_df, track
from cratedig.operators import rankings, responses
from cratedig.plans.catalog import Catalog
from cratedig.plans.enrichment import stage_counts

A1 = album("a1", "First", "2020-03-04", 50, ["Ada"], ["t1", "t2", "t3"])
A2 = album("a2", "Second", "1999", None, ["Bo", "Ada"], ["t4"])
A3 = album("a3", "Third", "2001-05", 5, ["Cy"], ["t5"])
T1 = track("t1", A1, 200000, 80, 1, ["Ada", "Bo"])
T2 = track("t2", A1, 1500, 10, 2, ["Ada"])
T3 = track("t3", A1, 90000, 20, 3, ["Ada"])
T4 = track("t4", A2, 61001, None, 1, ["Cy"])
T5 = track("t5", A3, 1000, 1, 1, [])
PAGE = {"items": [{"item": T1}, {"item": None}, {}, {"item": T4}, {"item": T1}, {"item": T5}]}


@pytest.fixture(scope="module")
def cat(spark):
    rows = [
        {"endpoint": "playlists", "resource_id": "p1", "body": PAGE},
        {"endpoint": "albums", "resource_id": "a1", "body": A1},
        {"endpoint": "albums", "resource_id": "a2", "body": A2},
        {"endpoint": "albums", "resource_id": "a3", "status": 404, "body": '{"error":"not found"}'},
        {"endpoint": "tracks", "resource_id": "t1", "body": T1},
        {"endpoint": "tracks", "resource_id": "t2", "body": T2},
        {"endpoint": "tracks", "resource_id": "t3", "status": 500, "body": "<html>oops</html>"},
        {"endpoint": "tracks", "resource_id": "t4", "body": T4},
    ]
    return Catalog.from_raw(responses_df(spark, rows))


def test_playlist_stages(cat):
    tracks = cat.playlist_tracks.orderBy("position").collect()
    assert [r.track_id for r in tracks] == ["t1", "t4", "t1", "t5"]
    assert [r.position for r in tracks] == [0, 3, 4, 5]
    names = sorted(r.artist_name for r in cat.playlist_artists.collect())
    assert names == ["Ada", "Ada", "Bo", "Bo", "Cy"]
    meta = cat.playlist_metadata.orderBy("position").collect()
    assert [r.main_artist_name for r in meta] == ["Ada", "Cy", "Ada", None]
    assert sorted(r.album_id for r in cat.album_ids.collect()) == ["a1", "a2", "a3"]


def test_album_expansion_and_details(cat):
    expanded = cat.expanded.orderBy("track_id").collect()
    assert [r.track_id for r in expanded] == ["t1", "t2", "t3", "t4"]
    assert [r.popularity for r in expanded] == [50, 50, 50, None]
    assert sorted(r.resource_id for r in cat.lookup.collect()) == ["t1", "t2", "t4"]
    details = cat.details.orderBy("track_id").collect()
    assert [r.duration_seconds for r in details] == [200.0, 1.5, 61.001]
    assert [r.popularity for r in details] == [80, 10, None]
    assert details[2].artist_name == "Bo"
    features = cat.features.orderBy("track_id").collect()
    assert [r.release_year for r in features] == [2020, 2020, 1999]


def test_rankings(cat):
    tracks = cat.global_album_tracks
    counts = rankings.album_track_counts(tracks).collect()
    assert [(r.album_id, r["count"]) for r in counts] == [("a1", 3), ("a2", 1)]
    top = rankings.top_albums(tracks).collect()
    assert [(r.album_id, r.track_count) for r in top] == [("a1", 3), ("a2", 1)]
    avg = rankings.album_avg_popularity(tracks).collect()
    assert [(r.album_id, r.avg_popularity) for r in avg] == [("a1", 50.0), ("a2", None)]


def test_dead_letters_and_summary(cat):
    dead = sorted((r.resource_id, r.outcome, r.status) for r in cat.dead_letters.collect())
    assert dead == [("a3", "http_error", 404), ("t3", "http_error", 500)]
    summary = {r.endpoint: (r.responses, r.ok_responses)
               for r in responses.fetch_summary(cat.labelled).collect()}
    assert summary == {"playlists": (1, 1), "albums": (3, 2), "tracks": (4, 3)}


def test_stage_counts(cat):
    counts = {r.stage: r.rows for r in stage_counts(cat).collect()}
    assert counts == {"tracks": 4, "albums": 3, "album_tracks": 4, "details": 3}


def test_repeated_entries_do_not_change_expansion(spark, cat):
    doubled = {"items": PAGE["items"] + PAGE["items"]}
    rows = [{"endpoint": "playlists", "resource_id": "p1", "body": doubled},
            {"endpoint": "albums", "resource_id": "a1", "body": A1},
            {"endpoint": "albums", "resource_id": "a2", "body": A2},
            {"endpoint": "tracks", "resource_id": "t1", "body": T1},
            {"endpoint": "tracks", "resource_id": "t2", "body": T2},
            {"endpoint": "tracks", "resource_id": "t4", "body": T4}]
    other = Catalog.from_raw(responses_df(spark, rows))
    assert sorted(other.expanded.collect()) == sorted(cat.expanded.collect())
    assert sorted(other.details.collect()) == sorted(cat.details.collect())
    assert other.playlist_tracks.count() == 8


def test_live_enrichment_fetches_each_id_once(spark, scratch):
    import os

    from cratedig.plans.live import live_enrichment
    from cratedig.sources.fetch import Reply

    # Made-up catalog service: the golden documents by id, a 404 for a3, a 500 for t3.
    docs = {("playlists", "p1"): PAGE, ("albums", "a1"): A1, ("albums", "a2"): A2,
            ("tracks", "t1"): T1, ("tracks", "t2"): T2, ("tracks", "t4"): T4}
    failing = {("albums", "a3"): 404, ("tracks", "t3"): 500}

    def factory():
        import json

        def transport(endpoint, resource_id, context):
            if (endpoint, resource_id) in failing:
                return Reply(failing[(endpoint, resource_id)], '{"error": "no"}')
            return Reply(200, json.dumps(docs[(endpoint, resource_id)]))
        return transport

    ids = spark.createDataFrame([("p1",), ("p1",)], "playlist_id string")
    landing = os.path.join(scratch, "landing")
    cat = live_enrichment(spark, ids, factory, landing, crawl_id=7, partitions=2)
    features = cat.features.orderBy("track_id").collect()
    assert [r.track_id for r in features] == ["t1", "t2", "t4"]
    assert [r.release_year for r in features] == [2020, 2020, 1999]
    first = cat.labelled.count()
    assert first == 8  # 1 playlist, 3 albums, 4 tracks, each requested once
    # A second run requests only what is still unusable, and each new answer lands beside the old one.
    again = live_enrichment(spark, ids, factory, landing, crawl_id=7, partitions=2)
    landed = {r.resource_id: r["count"] for r in again.labelled.groupBy("resource_id").count().collect()}
    assert landed == {"p1": 1, "a1": 1, "a2": 1, "a3": 2, "t1": 1, "t2": 1, "t3": 2, "t4": 1}


def test_restart_requests_only_the_backlog(spark, scratch):
    import datetime as dt
    import os

    from pyspark.sql import functions as F

    from cratedig.plans.landing import land
    from cratedig.plans.live import restart_crawl
    from cratedig.sources.fetch import Reply
    from cratedig.sources.tables import CRAWL_RUNS, SUBMISSIONS

    done, todo = "A" * 22, "B" * 22
    landing = os.path.join(scratch, "landing")
    # Made-up crawl 5: one submitted playlist answered before the stop, one not.
    land(spark, responses_df(spark, [{"endpoint": "playlists", "resource_id": done, "crawl_id": 5,
                                      "body": {"items": []}}]), landing)
    t = dt.datetime(2026, 6, 1)
    subs = spark.createDataFrame([(1, 5, done, "ops", t), (2, 5, todo, "ops", t)], SUBMISSIONS)
    runs = spark.createDataFrame([(5, t, None, "aborted", 3, 3, None)], CRAWL_RUNS)

    def factory():
        def transport(endpoint, resource_id, context):
            return Reply(200, '{"items": []}')
        return transport

    cat = restart_crawl(spark, 5, subs, runs, factory, landing, partitions=2)
    asked = sorted(r.resource_id for r in cat.labelled.filter(F.col("endpoint") == "playlists").collect())
    assert asked == [done, todo]
