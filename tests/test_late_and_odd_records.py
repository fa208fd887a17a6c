"""Rules that only odd records show: broken bodies, white space, late files, retries and re-runs."""

import os
import random

import pytest
from builders import responses_df
from pyspark.sql import functions as F

from cratedig.functions import dates, outcomes, refs
from cratedig.operators.graph import connected_components
from cratedig.plans import live, reports, upserts
from cratedig.plans.landing import append_new, landed_rows, read_landed
from cratedig.streaming.landing import response_stream, stream_outcome_counts
from cratedig.sources.storage import VersionedTable

# Deliberately broken bodies, made up for the test.
BODIES = {
    '{"a":1}': "ok", ' {"a":[1,2]}\n': "ok", '{"a":1}{"b":2}': "malformed", '{"a":1} x}': "malformed", "123 abc": "malformed",
    "null x": "malformed", '{"a":1}],{"b":2}': "malformed", '1,2': "malformed", "{bad": "malformed", '[{"a":1}]': "malformed",
    "": "empty", " \t\f\n": "empty", "{ }": "empty", "[]": "empty", "null": "empty", "12": "empty", '"x"': "empty"}


def test_bodies_get_their_label(spark):
    rows = spark.createDataFrame([(b,) for b in BODIES], "body string")
    got = {r.body: r.label for r in rows.select("body", outcomes.outcome(F.lit(200), F.col("body")).alias("label")).collect()}
    assert got == BODIES


def test_a_final_line_feed_spoils_dates_and_ids(spark):
    years = spark.createDataFrame([("1999",), ("1999\n",), ("1999-07\n",), ("1999-07-01\n",)], "d string")
    assert [r[0] for r in years.select(dates.release_year(F.col("d"))).collect()] == [1999, None, None, None]
    name = "a" * 22
    ids = spark.createDataFrame([(name,), (name + "\n",), ("\n" + name,)], "r string")
    assert [r[0] for r in ids.select(refs.playlist_id_of(refs.clean_ref(F.col("r")))).collect()] == [name, None, None]


def test_a_chain_of_a_thousand_is_one_component(spark):
    ids = list(range(1000))
    random.Random(5).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])) + [(2000, 2001), (3000, 3000)], "src bigint, dst bigint")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in ids if i}, 2001: 2000}


@pytest.mark.parametrize("prefix", ["", "file:"])
def test_counts_hold_for_files_in_any_order_and_after_a_restart(spark, scratch, prefix):
    source = os.path.join(scratch, "in")
    def drop(ids, day):
        responses_df(spark, [{"endpoint": "albums", "resource_id": "a", "response_id": i, "minutes": day * 1440, "body": {"a": 1}}
                             for i in ids]).coalesce(1).write.mode("append").parquet(source)
    table, checkpoint = f"{prefix}{scratch}/counts", f"{prefix}{scratch}/checkpoint"
    for ids, day in ((range(0, 5), 20), (range(3, 10), 10), (range(8, 15), 0)):
        drop(ids, day)
        stream_outcome_counts(response_stream(spark, source), table, checkpoint)
    assert [tuple(r) for r in VersionedTable(spark, table).read().collect()] == [("albums", "ok", 15)]


def test_landing_twice_at_a_uri_adds_nothing(spark, scratch):
    rows = landed_rows(responses_df(spark, [{"endpoint": "albums", "resource_id": str(i)} for i in range(5)]))
    for _ in range(2):
        append_new(spark, rows, f"file:{scratch}/landed")
    assert read_landed(spark, f"file:{scratch}/landed").count() == 5


def test_an_answer_after_a_failure_lands_under_its_own_id(spark):
    schema = "endpoint string, resource_id string, requested_at timestamp, attempts int, status int, error string, body string"
    rows = [("albums", "a", minute, 1, status, None, None) for minute, status in ((0, 500), (7, 200), (7, 200))]
    fetched = spark.createDataFrame(rows, schema.replace("timestamp", "int")).withColumn(
        "requested_at", F.timestamp_seconds(F.col("requested_at") * 60))
    ids = [r.response_id for r in live.fetched_records(fetched, 1).collect()]
    assert ids[0] != ids[1] == ids[2]


def test_a_second_merge_without_new_records_writes_nothing(spark, scratch):
    raw = responses_df(spark, [{"endpoint": "albums", "resource_id": "a", "minutes": m, "body": {"id": "a", "name": str(m)}}
                               for m in (0, 50_000)])
    def merge(rows):
        target = upserts.DocumentCatalog(spark, scratch, "albums", upserts.ALBUM_TABLE_COLUMNS)
        return [r.album_name for r in upserts.merge_new(target, rows, scratch).collect()], target.docs.runs.latest()
    assert merge(raw.limit(1)) == (["0"], 1)
    assert merge(raw) == (["50000"], 2)
    assert merge(raw) == (["50000"], 2)


def test_records_that_arrive_after_newer_ones_are_merged(spark, scratch):
    raw = responses_df(spark, [{"endpoint": "albums", "resource_id": i, "minutes": m, "body": {"id": i, "name": str(m)}}
                               for i, m in (("a", 50_000), ("a", 10), ("b", 20), ("a", 49_000))])
    target = upserts.DocumentCatalog(spark, scratch, "albums", upserts.ALBUM_TABLE_COLUMNS)
    upserts.merge_new(target, raw.filter("response_id = 1000"), scratch)
    rows = upserts.merge_new(target, raw, scratch).collect()
    assert sorted((r.resource_id, r.album_name, r.versions) for r in rows) == [("a", "50000", 3), ("b", "20", 1)]


def test_reports_on_times_read_no_bodies(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for report in (reports.late_landings, reports.hourly_request_volume, reports.landing_delay_quantiles, reports.heavy_hitter_albums):
        plan = report(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "ReadSchema" in plan and "body" not in plan.split("ReadSchema", 1)[1].split("\n")[0]
