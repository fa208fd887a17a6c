"""Merged tables, table sets and the jobs over them, on made-up rows."""

import os

import pytest
from pyspark.sql import functions as F

from builders import responses_df
from test_listings_and_structure import album_page, pages_df

from cratedig.operators import artists, listings, responses
from cratedig.operators.responses import current_documents, with_outcome
from cratedig.sources import storage
from cratedig.sources.storage import MergedTable, TableSet


def test_a_small_batch_leaves_large_runs_alone(spark, scratch):
    def newest(rows):
        return rows.groupBy("k").agg(F.max("v").alias("v"))

    def batch(start, end, v):
        return spark.range(start, end).select(F.col("id").alias("k"), F.lit(v).alias("v"))

    table = MergedTable(spark, scratch, newest)
    assert table.read() is None
    table.merge(batch(0, 1000, 0))
    for v in range(1, 8):
        table.merge(batch(v, v + 10, v))
    table.merge(batch(0, 0, 9))
    assert list(table.sizes().items())[0] == (1, 1000) and len(table.sizes()) <= 5
    assert sum(table.sizes().values()) < 1000 + 70
    want = {k: max([v for v in range(1, 8) if v <= k < v + 10], default=0) for k in range(1000)}
    assert {r.k: r.v for r in table.read().collect()} == want


def test_a_publication_that_dies_midway_changes_nothing(spark, scratch):
    tables = TableSet(spark, os.path.join(scratch, "set"))
    old, new = spark.range(1), spark.range(2)
    tables.publish({"a": old, "b": old})
    with pytest.raises(Exception):
        tables.publish({"a": new, "b": new.select(F.raise_error(F.lit("lost")).alias("id"))})
    assert {name: rows.count() for name, rows in tables.read().items()} == {"a": 1, "b": 1}
    tables.publish({"a": new, "b": new})
    assert {name: rows.count() for name, rows in tables.read().items()} == {"a": 2, "b": 2}


def test_only_listings_that_break_off_are_queued(spark):
    raw = with_outcome(responses_df(spark, [
        album_page("gap", ["g0"], "u1"), album_page("never", ["n0"], "n1"), album_page("cycle", ["y0"], "u1"), album_page("whole", ["w0"], None),
        *[{"endpoint": "playlists", "resource_id": "p", "crawl_id": crawl, "minutes": crawl, "body": {"items": [], "next": link}}
          for crawl, link in ((1, "old"), (2, "new"))]]))
    pages = pages_df(spark, [("gap", "u1", ["g1"], "u2"), ("gap", "u2", [], None, 500), ("gap", "u2", [], None, 429), ("cycle", "u1", ["y1"], "u1")])
    queue = listings.listing_page_queue(current_documents(raw), raw, pages.unionByName(pages))
    assert sorted(tuple(r) for r in queue.collect()) == [
        ("albums", "gap", None, "u2", 2), ("albums", "never", None, "n1", 0), ("playlists", "p", 2, "new", 0)]


def test_track_ids_of_one_recording_are_joined(spark):
    def track(asked, own, name, artist):
        return {"endpoint": "tracks", "resource_id": asked, "body": {"id": own, "name": name, "artists": [{"id": artist}]}}

    current = current_documents(with_outcome(responses_df(spark, [
        track("a", "b", "Song", "x"), track("c", "c", " SONG ", "x"), track("d", "c", None, None), track("e", "e", "Song", "y"), track("f", None, "Song", "x")])))
    got = {r.track_id: (r.recording_id, r.ids) for r in artists.track_recordings(current).collect()}
    assert got == {**dict.fromkeys("abcd", ("a", 4)), "e": ("e", 1), "f": ("f", 1)}


def test_a_resource_is_withdrawn_until_it_answers_again(spark):
    statuses = {"gone": [200, 500, 404, 404], "back": [200, 404, 200], "never": [404], "broken": [200, 500]}
    rows = with_outcome(responses_df(spark, [
        {"endpoint": "albums", "resource_id": name, "status": status, "minutes": i, "body": {"id": name}}
        for name, answers in statuses.items() for i, status in enumerate(answers)]))
    got = responses.withdrawn_resources(rows.unionByName(rows)).collect()
    assert [(r.resource_id, r.last_ok_at.minute, r.withdrawn_at.minute) for r in got] == [("gone", 0, 2)]


def test_a_table_can_be_packed_with_another_codec(spark):
    rows = storage.materialized(spark, spark.range(5), "zstd")
    assert rows.count() == 5 and all(".zstd." in name for name in rows.inputFiles())
