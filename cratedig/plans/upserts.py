"""Tables kept current by merging batches of landed responses.

Each is a :class:`cratedig.sources.storage.MergedTable`: a merge writes little more than
its own batch, and one that dies midway changes nothing.  Merges are order-free and idempotent: the newest
version of a resource wins by (requested_at, response_id), the set of seen
response ids is a set union, and failed responses never take part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.functions import outcomes as oc
from cratedig.operators import artists, documents, playlists, responses
from cratedig.plans.landing import append_new
from cratedig.sources import storage, tables
from cratedig.sources.storage import MergedTable


def _newest(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Per key, the row that is greatest in ``order`` (partial aggregation, skew-safe)."""
    rest = [c for c in df.columns if c not in key]
    best = df.groupBy(*key).agg(F.max(F.struct(*order, *[c for c in rest if c not in order])).alias("m"))
    return best.select(*key, *[F.col("m." + c).alias(c) for c in rest])


class CurrentDocuments:
    """The current document of every resource, with the number of ok responses it has had.

    Holds two tables: ``docs`` (one row per resource) and ``seen`` (every distinct ok
    response id per resource, for the version count).
    """

    keys = ["endpoint", "resource_id"]

    def __init__(self, spark: SparkSession, path: str):
        self.docs = MergedTable(spark, storage.join(path, "docs"),
                                lambda rows: _newest(rows, self.keys, ["requested_at", "response_id"]))
        self.seen = MergedTable(spark, storage.join(path, "seen"), DataFrame.distinct)

    def merge(self, batch: DataFrame) -> None:
        """Merge one batch of raw landed records."""
        rows = responses.with_outcome(batch)
        ok = rows.filter((F.col("outcome") == oc.OK) & F.col("resource_id").isNotNull())
        self.seen.merge(ok.select(*self.keys, "response_id"))
        self.docs.merge(responses.current_documents(rows, with_versions=False))

    def table(self) -> DataFrame:
        versions = self.seen.read().groupBy(*self.keys).agg(F.count(F.lit(1)).alias("versions"))
        return self.docs.read().join(versions, self.keys).select(
            *self.keys, "response_id", "crawl_id", "requested_at", "body", "versions")


class DocumentCatalog:
    """The newest successful version of every resource of one endpoint.

    Like :class:`CurrentDocuments`, but ``docs`` holds the parsed columns of each document
    and the response that carried it.
    """

    def __init__(self, spark: SparkSession, path: str, endpoint: str, columns: list[str]):
        self.endpoint = endpoint
        self.columns = columns
        self.docs = MergedTable(spark, storage.join(path, "docs"),
                                lambda rows: _newest(rows, ["resource_id"], ["version_requested_at", "version_response_id"]))
        self.seen = MergedTable(spark, storage.join(path, "seen"), DataFrame.distinct)

    def _parse(self, current: DataFrame) -> DataFrame:
        if self.endpoint == "albums":
            parsed = documents.album_documents(current)
        else:
            parsed = documents.track_documents(current)
        meta = current.filter(F.col("endpoint") == self.endpoint).select(
            "resource_id", F.col("response_id").alias("version_response_id"),
            F.col("requested_at").alias("version_requested_at"))
        return parsed.join(meta, "resource_id").select(
            *self.columns, "version_response_id", "version_requested_at")

    def merge(self, batch: DataFrame) -> None:
        """Merge one batch of raw landed records."""
        rows = responses.with_outcome(batch.filter(F.col("endpoint") == self.endpoint))
        ok = rows.filter((F.col("outcome") == oc.OK) & F.col("resource_id").isNotNull())
        self.seen.merge(ok.select("resource_id", "response_id"))
        self.docs.merge(self._parse(responses.current_documents(rows, with_versions=False)))

    def table(self) -> DataFrame:
        docs = self.docs.read()
        if docs is None:
            raise ValueError("no batch has been merged yet")
        counts = self.seen.read().groupBy("resource_id").agg(F.count(F.lit(1)).alias("versions"))
        return docs.join(counts, "resource_id").select(
            *self.columns, "version_response_id", "version_requested_at", "versions")


ALBUM_TABLE_COLUMNS = ["resource_id", "album_id", "album_name", "album_type", "release_date",
                       "total_tracks", "popularity", "main_artist_name", "listed_tracks"]
TRACK_TABLE_COLUMNS = ["resource_id", "track_id", "track_name", "duration_ms", "popularity",
                       "track_number", "album_id", "main_artist_name"]


SNAPSHOT_COLUMNS = ["playlist_id", "position", "track_id", "album_id", "snapshot_response_id",
                    "snapshot_requested_at"]


class PlaylistSnapshots:
    """One membership table of all playlists, replaced per playlist by newer pages.

    ``pages`` holds the current page of every playlist with its tracks in one row (a page
    arrives as one response, so it is small), so a playlist's rows change all at once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.pages = MergedTable(spark, storage.join(path, "pages"),
                                 lambda rows: _newest(rows, ["playlist_id"], ["snapshot_requested_at", "snapshot_response_id"]))

    def merge(self, batch: DataFrame) -> None:
        rows = responses.with_outcome(batch.filter(F.col("endpoint") == "playlists"))
        pages = playlists.playlist_pages(responses.current_documents(rows, with_versions=False))
        tracks = (playlists.playlist_tracks(playlists.playlist_entries(pages)).groupBy("playlist_id")
                  .agg(F.collect_list(F.struct("position", "track_id", "album_id")).alias("tracks")))
        self.pages.merge(pages.select("playlist_id", F.col("response_id").alias("snapshot_response_id"),
                                      F.col("requested_at").alias("snapshot_requested_at"), "verdict")
                         .join(tracks, "playlist_id", "left"))

    def table(self) -> DataFrame:
        return (self.pages.read().filter(F.col("verdict") == "ok")
                .select("playlist_id", "snapshot_response_id", "snapshot_requested_at", F.inline("tracks"))
                .select(*SNAPSHOT_COLUMNS))


class ArtistNames:
    """One row per artist that a current document mentions, with the name in the latest of them.

    ``mentions`` holds the artists of every resource's current document in one row.  A newer
    document replaces them all, so an artist leaves the table with its last mention.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.mentions = MergedTable(spark, storage.join(path, "mentions"),
                                    lambda rows: _newest(rows, ["endpoint", "resource_id"], ["requested_at", "response_id"]))

    def merge(self, batch: DataFrame) -> None:
        current = responses.current_documents(responses.with_outcome(batch), with_versions=False)
        named = (artists.artist_mentions(current).groupBy("response_id")
                 .agg(F.collect_set(F.struct("artist_id", "artist_name")).alias("artists")))
        self.mentions.merge(current.select("endpoint", "resource_id", "response_id", "requested_at")
                            .join(named, "response_id", "left"))

    def table(self) -> DataFrame:
        return artists.latest_names(self.mentions.read().select("response_id", "requested_at", F.inline("artists")))


def landed_between(raw: DataFrame, since: int | None, cutoff: int) -> DataFrame:
    """Records landed after ``since`` and up to ``cutoff``, in UTC microseconds; the range reaches the scan."""
    rows = raw.filter(F.col("landed_at") <= F.timestamp_micros(F.lit(cutoff)))
    return rows if since is None else rows.filter(F.col("landed_at") > F.timestamp_micros(F.lit(since)))


def landing_months(raw: DataFrame, since: int | None) -> list[int]:
    """The last landing time of each month with records after ``since``, oldest first; records without one are left out."""
    fresh = raw if since is None else raw.filter(F.col("landed_at") > F.timestamp_micros(F.lit(since)))
    ends = fresh.groupBy(F.date_trunc("month", F.col("landed_at"))).agg(F.max(F.unix_micros("landed_at")))
    return sorted(r[1] for r in ends.collect() if r[1] is not None)


def merge_new(target, raw: DataFrame, path: str) -> DataFrame:
    """Merge the responses that no call has merged yet, month by month, and return the table.

    The ids of merged responses are themselves a table, extended after each merge, so
    records may arrive in any order and as late as they like.  A call that stops midway
    is resumed by the next one, and a call without new records writes no version.
    """
    spark, merged = raw.sparkSession, storage.join(path, "merged_responses")
    landed = F.col("landed_at")
    fresh = raw.select("response_id", "endpoint", "landed_at")
    resumed = storage.exists(spark, merged)
    if resumed:
        known = spark.read.schema("response_id bigint, endpoint string").parquet(merged)
        fresh = fresh.join(known.select("response_id"), "response_id", "left_anti")
    fresh = storage.materialized(spark, fresh)
    months = fresh.groupBy(F.date_trunc("month", landed)).agg(F.min(F.unix_micros(landed)), F.max(F.unix_micros(landed)))
    for _, start, end in sorted(months.collect(), key=lambda month: month[1] or 0):
        # The range reaches the scan.
        within = landed.isNull() if start is None else landed.between(
            F.timestamp_micros(F.lit(start)), F.timestamp_micros(F.lit(end)))
        ids = fresh.filter(within).select("response_id", "endpoint").distinct()
        batch = raw.filter(within)
        if resumed:
            new = ids.select(F.col("response_id").alias("new_id"))
            batch = batch.join(new, F.col("response_id").eqNullSafe(F.col("new_id")), "left_semi")
        target.merge(batch)
        append_new(spark, ids, merged, partition_by=["endpoint"])
    return target.table()


def album_catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    path = storage.job_folder(spark, "album_catalog", folder)
    return merge_new(DocumentCatalog(spark, path, "albums", ALBUM_TABLE_COLUMNS), tables.responses(spark, folder), path)


def track_catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    path = storage.job_folder(spark, "track_catalog", folder)
    return merge_new(DocumentCatalog(spark, path, "tracks", TRACK_TABLE_COLUMNS), tables.responses(spark, folder), path)


def playlist_snapshot_upsert(spark: SparkSession, folder: str) -> DataFrame:
    path = storage.job_folder(spark, "playlist_snapshots", folder)
    return merge_new(PlaylistSnapshots(spark, path), tables.responses(spark, folder), path)


def artist_catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    path = storage.job_folder(spark, "artist_catalog", folder)
    return merge_new(ArtistNames(spark, path), tables.responses(spark, folder), path)
