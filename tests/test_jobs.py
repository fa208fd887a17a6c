"""Written jobs over the sf0.01 tables: enrichment scope, re-runs and dead letters."""

import os

from pyspark.sql import functions as F

from cratedig.operators import crawl
from cratedig.plans import enrichment, reports
from cratedig.sources import tables
from cratedig.sources.storage import VersionedTable


def test_enrichment_covers_exactly_the_submitted_playlists(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    wanted = crawl.submitted_playlists(crawl.submission_validation(tables.submissions(spark, folder)))
    expected = reports.track_features(spark, folder).join(wanted, "playlist_id", "left_semi")
    out = os.path.join(scratch, "job")
    first = enrichment.enrich(spark, tables.responses(spark, folder), tables.submissions(spark, folder), out)
    rows = first.collect()
    assert sorted(rows) == sorted(expected.select(*first.columns).collect())
    # A re-run replaces the tables (readers of the first run must re-read).
    again = enrichment.enrich(spark, tables.responses(spark, folder), tables.submissions(spark, folder), out)
    assert again.count() == len(rows)
    verdicts = VersionedTable(spark, os.path.join(out, "verdicts")).read()
    assert verdicts.count() == wanted.count()
    assert spark.sql("SELECT count(*) FROM full_albums_with_tracks_features").collect()[0][0] == len(rows)


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def _same(a, b):
    assert sorted(a.collect(), key=_key) == sorted(b.select(*a.columns).collect(), key=_key)


def test_merged_tables_equal_batch_documents(spark, data_root):
    from cratedig.plans import upserts
    from cratedig.plans.catalog import Catalog

    folder = os.path.join(data_root, "sf0.01")
    cat = Catalog.from_folder(spark, folder)
    meta = cat.current.filter(F.col("endpoint") == "albums").select(
        "resource_id", F.col("response_id").alias("version_response_id"),
        F.col("requested_at").alias("version_requested_at"), "versions")
    _same(upserts.album_catalog_upsert(spark, folder), cat.album_docs.join(meta, "resource_id"))
    snaps = upserts.playlist_snapshot_upsert(spark, folder)
    entries = cat.entries.select("playlist_id", "position", F.col("response_id").alias("snapshot_response_id"),
                                 F.col("requested_at").alias("snapshot_requested_at"))
    _same(snaps, cat.playlist_tracks.join(entries, ["playlist_id", "position"]))


def test_incremental_and_streams_equal_batch_runs(spark, data_root):
    from cratedig.plans import incremental, landing
    from cratedig.plans.catalog import Catalog
    from cratedig.streaming import landing as streams

    folder = os.path.join(data_root, "sf0.01")
    cat = Catalog.from_folder(spark, folder)
    _same(incremental.incremental_track_details(spark, folder), cat.details)
    _same(streams.response_stream_landing(spark, folder), landing.response_landing(spark, folder))
    counts = cat.outcomes.groupBy("endpoint", "outcome").agg(F.count(F.lit(1)).alias("responses"))
    _same(streams.outcome_counts_stream(spark, folder), counts)
    failed = cat.labelled.filter(F.col("outcome") != "ok")
    _same(streams.dead_letter_stream(spark, folder), failed)


def test_landed_table_gives_the_same_catalog(spark, data_root, scratch):
    from cratedig.plans.catalog import Catalog
    from cratedig.plans.landing import land

    folder = os.path.join(data_root, "sf0.01")
    landed = land(spark, tables.responses(spark, folder), os.path.join(scratch, "landed"))
    from_raw = Catalog.from_folder(spark, folder)
    from_landed = Catalog.from_landed(landed)
    _same(from_landed.features, from_raw.features)
    _same(from_landed.current, from_raw.current)
    _same(from_landed.dead_letters, from_raw.dead_letters)
