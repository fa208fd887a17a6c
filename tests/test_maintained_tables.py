"""Merged tables, incremental runs, landing and streams: order, repeats and restarts."""

import os

from pyspark.sql import functions as F

from builders import album, responses_df, track
from cratedig.plans.catalog import Catalog
from cratedig.plans.incremental import IncrementalTrackDetails
from cratedig.plans.landing import land
from cratedig.plans.upserts import ALBUM_TABLE_COLUMNS, ArtistNames, DocumentCatalog, PlaylistSnapshots
from cratedig.sources.storage import VersionedTable
from cratedig.streaming.landing import response_stream, stream_landing, stream_outcome_counts


def _history(spark):
    a_old = album("a1", "Old", "2020", 1, ["Ada"], ["t1"])
    a_new = album("a1", "New", "2020", 2, ["Ada"], ["t1", "t2"])
    t1 = track("t1", a_new, 1000, 5, 1, ["Ada"])
    rows = [
        {"endpoint": "albums", "resource_id": "a1", "body": a_old, "minutes": 10, "landed_minutes": 5000},
        {"endpoint": "albums", "resource_id": "a1", "body": a_new, "minutes": 20},
        {"endpoint": "albums", "resource_id": "a1", "status": 503, "body": "busy", "minutes": 30},
        {"endpoint": "albums", "resource_id": "a2", "status": 404, "body": "{}", "minutes": 31},
        {"endpoint": "tracks", "resource_id": "t1", "body": t1, "minutes": 40},
        {"endpoint": "playlists", "resource_id": "p1", "minutes": 1,
         "body": {"items": [{"item": t1}]}},
        {"endpoint": "playlists", "resource_id": "p1", "minutes": 50,
         "body": {"items": [{"item": t1}, {"item": track("t2", a_new, 10, 1, 2, [])}]}},
    ]
    return responses_df(spark, rows)


def test_album_upsert_is_order_free_and_idempotent(spark, scratch):
    raw = _history(spark)
    parts = [raw.filter(F.col("response_id") == r.response_id) for r in raw.select("response_id").collect()]
    forward = DocumentCatalog(spark, os.path.join(scratch, "f"), "albums", ALBUM_TABLE_COLUMNS)
    for p in parts:
        forward.merge(p)
    backward = DocumentCatalog(spark, os.path.join(scratch, "b"), "albums", ALBUM_TABLE_COLUMNS)
    for p in reversed(parts + parts):
        backward.merge(p)
    f_rows = sorted(forward.table().collect())
    assert f_rows == sorted(backward.table().collect())
    assert [(r.resource_id, r.album_name, r.versions) for r in f_rows] == [("a1", "New", 2)]


def test_playlist_snapshots_replace_whole_playlist(spark, scratch):
    raw = _history(spark)
    snaps = PlaylistSnapshots(spark, os.path.join(scratch, "s"))
    later = raw.filter(F.col("requested_at") > F.lit("2026-06-01 00:30:00").cast("timestamp"))
    earlier = raw.filter(F.col("requested_at") <= F.lit("2026-06-01 00:30:00").cast("timestamp"))
    snaps.merge(later)
    snaps.merge(earlier)
    snaps.merge(later)
    rows = sorted((r.position, r.track_id) for r in snaps.table().collect())
    assert rows == [(0, "t1"), (1, "t2")]


def test_artist_names_follow_the_latest_mention(spark, scratch):
    def credited(*artists):
        return {"id": "x", "artists": [{"id": i, "name": n} for i, n in artists]}

    raw = responses_df(spark, [
        {"endpoint": "tracks", "resource_id": "t1", "body": credited(("a", "Ada"), ("b", "Bo"), ("c", None)), "minutes": 1},
        {"endpoint": "albums", "resource_id": "l1", "body": credited(("a", "ADA "), ("a", "Ada B")), "minutes": 2},
        {"endpoint": "tracks", "resource_id": "t1", "body": credited(("d", "Di")), "minutes": 3},
        {"endpoint": "albums", "resource_id": "l1", "status": 500, "body": "busy", "minutes": 4},
        {"endpoint": "playlists", "resource_id": "p", "body": {"items": [{"item": credited(("e", "Ed"))}, None, {"item": None}]}, "minutes": 5},
    ])
    parts = [raw.filter(F.col("response_id") == 1000 + i) for i in (4, 2, 0, 3, 1, 0)]
    names = ArtistNames(spark, os.path.join(scratch, "artists"))
    for part in parts:
        names.merge(part)
    rows = sorted((r.artist_id, r.artist_name, r.seen_response_id) for r in names.table().collect())
    assert rows == [("a", "Ada B", 1001), ("d", "Di", 1002), ("e", "Ed", 1004)]


def micros(moment):
    return int(moment.timestamp() * 1_000_000)


def test_incremental_details_equal_full_run(spark, scratch):
    import datetime as dt

    raw = _history(spark)
    job = IncrementalTrackDetails(spark, os.path.join(scratch, "inc"))
    t0 = dt.datetime(2026, 6, 1)
    for minutes in (15, 45, 45, 10_000):
        job.run(raw, micros(t0 + dt.timedelta(minutes=minutes)))
    # A fresh job object over the same folder resumes from the marker.
    again = IncrementalTrackDetails(spark, os.path.join(scratch, "inc"))
    again.run(raw, micros(t0 + dt.timedelta(minutes=20_000)))
    full = Catalog.from_raw(raw).details
    assert sorted(again.table().collect()) == sorted(full.select(*again.table().columns).collect())


def test_landing_reruns_add_nothing(spark, scratch):
    raw = _history(spark)
    path = os.path.join(scratch, "landed")
    land(spark, raw.limit(3), path)
    land(spark, raw, path)
    table = land(spark, raw.unionByName(raw), path)
    assert table.count() == raw.count()
    assert table.select("response_id").distinct().count() == raw.count()


def test_stream_landing_survives_restart(spark, scratch):
    raw = _history(spark)
    source = os.path.join(scratch, "incoming")
    # Files arrive in landing order, as a landing zone fills.
    ids = [r.response_id for r in raw.select("response_id", "landed_at").orderBy("landed_at").collect()]
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    for i, rid in enumerate(ids[:4]):
        raw.filter(F.col("response_id") == rid).write.parquet(os.path.join(source, f"f{i}"))
    flat = os.path.join(scratch, "flat")
    os.makedirs(flat)
    for i in range(4):
        for name in os.listdir(os.path.join(source, f"f{i}")):
            if name.endswith(".parquet"):
                os.rename(os.path.join(source, f"f{i}", name), os.path.join(flat, f"{i:03d}-{name}"))
    stream_landing(response_stream(spark, flat), table, checkpoint)
    # Restart with more files, one of them a redelivered copy.
    for i, rid in enumerate(ids[3:], start=4):
        part = os.path.join(source, f"f{i}")
        raw.filter(F.col("response_id") == rid).write.parquet(part)
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.rename(os.path.join(part, name), os.path.join(flat, f"{i:03d}-{name}"))
    stream_landing(response_stream(spark, flat), table, checkpoint)
    landed = spark.read.parquet(table)
    assert sorted(r.response_id for r in landed.collect()) == sorted(ids)
    counts_table = os.path.join(scratch, "counts")
    stream_outcome_counts(response_stream(spark, flat), counts_table, os.path.join(scratch, "ck2"))
    latest = VersionedTable(spark, counts_table).read()
    counts = {(r.endpoint, r.outcome): r.responses for r in latest.collect()}
    assert sum(counts.values()) == len(ids)


def test_hourly_stream_drops_late_rows_and_writes_batches_once(spark, scratch):
    from cratedig.streaming.landing import HOURLY_SCHEMA, read_batches, stream_hourly_outcomes, write_batch_once

    flat = os.path.join(scratch, "arrivals")
    os.makedirs(flat)
    # Made-up arrivals, one file each, in landing order; request minutes after T0.
    arrivals = [[600], [850], [860], [630, 795], [1080]]
    rid = 0
    for i, minutes in enumerate(arrivals):
        rows = []
        for m in minutes:
            rid += 1
            rows.append({"endpoint": "albums", "resource_id": f"a{rid}", "response_id": rid,
                         "minutes": m, "body": {"id": f"a{rid}"}})
        part = os.path.join(scratch, f"part{i}")
        responses_df(spark, rows).coalesce(1).write.parquet(part)
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.rename(os.path.join(part, name), os.path.join(flat, f"{i:03d}.parquet"))
    table = os.path.join(scratch, "hourly")
    stream_hourly_outcomes(response_stream(spark, flat), table, os.path.join(scratch, "ck"))
    got = sorted((r.hour.hour, r.responses) for r in read_batches(spark, table, HOURLY_SCHEMA).collect())
    # 10:30 arrives after the previous batch moved the watermark to 12:10 and is
    # dropped; 13:15 is within two hours; 18:00 is not final yet.
    assert got == [(10, 1), (13, 1), (14, 2)]
    before = read_batches(spark, table, HOURLY_SCHEMA).count()
    write_batch_once(spark.createDataFrame([], HOURLY_SCHEMA), table, 1)
    assert read_batches(spark, table, HOURLY_SCHEMA).count() == before
