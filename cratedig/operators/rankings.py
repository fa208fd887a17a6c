"""Album and track rankings.

Top-k per group uses ``row_number() <= k`` over a window, which Spark plans
with a ``WindowGroupLimit`` before the shuffle: each map task keeps only its
own top k per group, so a group holding a third of all rows never reaches a
single task whole.  Global top-k is ``orderBy(...).limit(k)``, planned as
``TakeOrderedAndProject``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratedig.operators.albums import ALBUM_TRACK_COLUMNS


def global_album_tracks(expanded: DataFrame) -> DataFrame:
    """Album tracks without ``playlist_id``, so albums shared by playlists count once."""
    return expanded.select(*ALBUM_TRACK_COLUMNS).distinct()


def album_track_counts(tracks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per (album_id, album_name), NULL track ids included, most first."""
    keys = [*by, "album_id", "album_name"]
    return (tracks.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), *[F.asc(k) for k in keys]))


def album_avg_popularity(tracks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean popularity per album, highest first, all-NULL albums last."""
    keys = [*by, "album_id", "album_name"]
    return (tracks.groupBy(*keys).agg(F.avg("popularity").alias("avg_popularity"))
            .orderBy(F.desc_nulls_last("avg_popularity"), *[F.asc(k) for k in keys]))


def _track_counts(tracks: DataFrame, keys: list[str]) -> DataFrame:
    return tracks.groupBy(*keys).agg(F.count("track_id").alias("track_count"))


def top_albums(tracks: DataFrame, k: int = 5) -> DataFrame:
    """The k albums with most non-NULL track ids; ties by album_id, then album_name."""
    return (_track_counts(tracks, ["album_id", "album_name"])
            .orderBy(F.desc("track_count"), F.asc_nulls_first("album_id"),
                     F.asc_nulls_first("album_name"))
            .limit(k))


def top_albums_per_playlist(expanded: DataFrame, k: int = 5) -> DataFrame:
    """Per playlist, its k albums with most listed tracks, ranked 1..k."""
    counts = _track_counts(expanded, ["playlist_id", "album_id", "album_name"])
    order = Window.partitionBy("playlist_id").orderBy(
        F.desc("track_count"), F.asc_nulls_first("album_id"), F.asc_nulls_first("album_name"))
    return (counts.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select("playlist_id", F.col("rank").cast("int").alias("rank"), "album_id",
                    "album_name", "track_count"))


def top_tracks_per_album(track_docs: DataFrame, k: int = 3) -> DataFrame:
    """Per album, its k most popular current track documents."""
    rows = track_docs.filter(F.col("album_id").isNotNull() & F.col("track_id").isNotNull()
                             & F.col("popularity").isNotNull())
    order = Window.partitionBy("album_id").orderBy(
        F.desc("popularity"), F.asc("track_id"), F.asc("resource_id"))
    return (rows.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select("album_id", F.col("rank").cast("int").alias("rank"), "resource_id",
                    "track_id", "track_name", "popularity"))


def duration_histogram(track_docs: DataFrame, bucket_s: int = 30) -> DataFrame:
    """Track documents per ``bucket_s``-second bucket of duration."""
    bucket = (F.floor(F.col("duration_ms") / F.lit(bucket_s * 1000)) * bucket_s).cast("bigint")
    return (track_docs.filter(F.col("duration_ms").isNotNull() & (F.col("duration_ms") >= 0))
            .groupBy(bucket.alias("bucket_start_s"))
            .agg(F.count(F.lit(1)).alias("tracks")))
