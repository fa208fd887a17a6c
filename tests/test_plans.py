"""Physical plan shape: JVM-only catalog chain, top-k operators, pushed-down filters."""

import contextlib
import io
import os

import pytest

from cratedig.operators import rankings
from cratedig.plans import reports
from cratedig.plans.catalog import Catalog


def _plan(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_catalog_chain_stays_in_the_jvm(spark, data_root):
    plan = _plan(reports.track_features(spark, os.path.join(data_root, "sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_endpoint_filter_reaches_the_scan(spark, data_root):
    plan = _plan(reports.album_tracks(spark, os.path.join(data_root, "sf0.01")))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and all("EqualTo(endpoint,albums)" in line for line in pushed)


def test_top_k_operators(spark, data_root):
    cat = Catalog.from_folder(spark, os.path.join(data_root, "sf0.01"))
    assert "TakeOrderedAndProject" in _plan(rankings.top_albums(cat.global_album_tracks), "simple")
    per_playlist = rankings.top_albums_per_playlist(cat.expanded)
    assert "WindowGroupLimit" in _plan(per_playlist, "simple")


def test_current_documents_aggregate_before_the_shuffle(spark, data_root):
    plan = _plan(reports.batch_documents(spark, os.path.join(data_root, "sf0.01")), "simple")
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(endpoint" in line)
    assert any("partial_max(struct(requested_at" in line for line in lines[exchange:])


def test_no_window_covers_a_whole_hot_key(spark):
    from cratedig.operators.sequences import consecutive_pairs

    df = spark.range(3000).selectExpr("if(id < 2000, 'hot', string(id)) AS k", "timestamp_seconds(id * 3600) AS t", "id AS v")
    pairs = consecutive_pairs(df, "k", ["t"], ["v"])
    assert pairs.filter("k = 'hot'").count() == 1999
    assert pairs.filter("prev_v <> v - 1").count() == 0
    plan = _plan(pairs, "simple")
    assert "Python" not in plan and "Pandas" not in plan
    # The rows themselves are dealt by key and day; only one row per key and day is dealt by key alone.
    assert "hashpartitioning(seq_key" in plan and "seq_day" in plan


#: Reports that join tables read from documents; each such table grows with the catalog.
JOINING = [
    "track_features",
    "related_tracks",
    "stage_counts",
    "top_albums_per_playlist",
    "playlist_album_coverage",
    "track_ids",
    "track_details",
    "album_membership_conflicts",
]


@pytest.mark.parametrize("name", JOINING)
def test_tables_read_from_documents_are_not_broadcast(spark, data_root, name):
    plan = _plan(getattr(reports, name)(spark, os.path.join(data_root, "sf0.01")), "simple")
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_details_of_a_table_of_current_documents_broadcast_nothing(spark, data_root, scratch):
    current = Catalog.from_folder(spark, os.path.join(data_root, "sf0.001")).documents
    current.write.parquet(os.path.join(scratch, "current"))
    plan = _plan(Catalog.from_current(spark.read.parquet(os.path.join(scratch, "current"))).details, "simple")
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
