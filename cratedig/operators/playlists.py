"""Playlist pages: verdicts, entries, artists and per-playlist summaries.

A playlist page is ``{"items": [{"item": TRACK, ...}, ...]}``.  One bad page
never stops the others: every page gets a verdict, and only ``ok`` pages feed
the catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.functions.json import array, first_name, is_object, node, read_fields, typed
from cratedig.operators.documents import count_of
from cratedig.operators.responses import documents_of
from cratedig.operators.sequences import consecutive_pairs

VERDICTS = ("missing_items", "null_items", "not_array", "empty_items", "no_tracks", "ok")


def _has_track(entry: Column) -> Column:
    # An entry holds a track when its ``item`` is a JSON object (even ``{}``).
    return is_object(entry, "$.item")


def page_verdict(doc: Column) -> Column:
    """Verdict of one page, first rule that applies."""
    items = node(doc, "$.items")
    entries = array(doc, "$.items")
    usable = F.size(F.filter(entries, _has_track))
    return (
        F.when(items.isNull(), F.lit("missing_items"))
        .when(F.is_variant_null(items), F.lit("null_items"))
        .when(entries.isNull(), F.lit("not_array"))
        .when(F.size(entries) == 0, F.lit("empty_items"))
        .when(usable == 0, F.lit("no_tracks"))
        .otherwise(F.lit("ok"))
    )


def playlist_pages(current: DataFrame) -> DataFrame:
    """Current playlist pages with their verdict and entry counts."""
    pages = documents_of(current, "playlists").withColumnRenamed("resource_id", "playlist_id")
    entries = array(F.col("doc"), "$.items")
    return pages.select(
        "playlist_id", "response_id", "requested_at", "doc",
        page_verdict(F.col("doc")).alias("verdict"),
        F.when(entries.isNotNull(), F.size(entries).cast("bigint")).alias("entries"),
        F.when(entries.isNotNull(), F.size(F.filter(entries, _has_track)).cast("bigint")).alias("usable"),
    )


def playlist_checks(labelled: DataFrame, pages: DataFrame, strict: bool = False) -> DataFrame:
    """One verdict per requested playlist; ``fetch_failed`` when it has no current page.

    With ``strict=True`` the query fails on the first playlist that is not
    ok.  The guard sits in a filter, where it cannot be pruned away.
    """
    requested = (labelled.filter((F.col("endpoint") == "playlists") & F.col("resource_id").isNotNull())
                 .select(F.col("resource_id").alias("playlist_id")).distinct())
    checks = (requested.join(pages.select("playlist_id", "verdict", "entries", "usable"),
                             "playlist_id", "left")
              .select("playlist_id", F.coalesce("verdict", F.lit("fetch_failed")).alias("verdict"),
                      "entries", "usable"))
    if strict:
        guard = F.when(F.col("verdict") != "ok", F.raise_error(
            F.concat(F.lit("playlist "), F.col("playlist_id"), F.lit(" is "), F.col("verdict"))))
        checks = checks.filter(guard.isNull())
    return checks


def json_array_rows(pages: DataFrame) -> DataFrame:
    """One row per element of a page's items, or one rejection row saying why there are none."""
    entries = array(F.col("doc"), "$.items")
    exploded = (pages.filter(F.size(entries) > 0)
                .select("playlist_id", F.posexplode(entries).alias("position", "e"))
                .select("playlist_id", F.col("position").cast("int").alias("position"),
                        F.when(~is_object(F.col("e")), F.lit("other"))
                        .when(_has_track(F.col("e")), F.lit("track"))
                        .otherwise(F.lit("null_item")).alias("kind"),
                        F.lit(None).cast("string").alias("reason")))
    rejected = (pages.filter(F.col("verdict").isin("missing_items", "null_items", "not_array",
                                                   "empty_items"))
                .select("playlist_id", F.lit(None).cast("int").alias("position"),
                        F.lit(None).cast("string").alias("kind"),
                        F.col("verdict").alias("reason")))
    return exploded.unionByName(rejected)


def playlist_entries(pages: DataFrame) -> DataFrame:
    """Track entries of ok pages: (playlist_id, position, item), repeats kept.

    ``position`` is the 0-based index in ``items``, skipped elements counted.
    """
    return (pages.filter(F.col("verdict") == "ok")
            .select("playlist_id", "response_id", "requested_at",
                    F.posexplode(array(F.col("doc"), "$.items")).alias("position", "e"))
            .filter(_has_track(F.col("e")))
            .select("playlist_id", "response_id", "requested_at",
                    F.col("position").cast("int").alias("position"),
                    node(F.col("e"), "$.item").alias("item")))


def playlist_tracks(entries: DataFrame) -> DataFrame:
    item = F.col("item")
    return entries.select(
        "playlist_id", "position",
        *read_fields(item, [
            ("track_id", "$.id", "string"),
            ("track_name", "$.name", "string"),
            ("duration_ms", "$.duration_ms", "bigint"),
            ("popularity", "$.popularity", "bigint"),
            ("track_number", "$.track_number", "bigint"),
            ("album_id", "$.album.id", "string"),
        ]),
        count_of(item, "$.artists").alias("artist_count"),
    )


def playlist_artists(entries: DataFrame) -> DataFrame:
    """One row per artist credit of each entry, id paired with name by position."""
    return (entries
            .select("playlist_id", "position",
                    F.posexplode(array(F.col("item"), "$.artists")).alias("artist_position", "a"))
            .select("playlist_id", "position",
                    F.col("artist_position").cast("int").alias("artist_position"),
                    typed(F.col("a"), "$.id", "string").alias("artist_id"),
                    typed(F.col("a"), "$.name", "string").alias("artist_name")))


def playlist_metadata(entries: DataFrame) -> DataFrame:
    """The ten metadata columns of each entry; main artist is the track's first artist."""
    item = F.col("item")
    return entries.select(
        "playlist_id", "position",
        *read_fields(item, [
            ("album_type", "$.album.album_type", "string"),
            ("album_id", "$.album.id", "string"),
            ("album_name", "$.album.name", "string"),
            ("release_date", "$.album.release_date", "string"),
            ("total_tracks", "$.album.total_tracks", "bigint"),
        ]),
        first_name(item, "$.artists").alias("main_artist_name"),
        *read_fields(item, [
            ("duration_ms", "$.duration_ms", "bigint"),
            ("track_id", "$.id", "string"),
            ("track_name", "$.name", "string"),
            ("popularity", "$.popularity", "bigint"),
        ]),
    )


def playlist_album_ids(metadata: DataFrame) -> DataFrame:
    """Distinct (playlist_id, album_id) keys to look up."""
    return (metadata.filter(F.col("album_id").isNotNull())
            .select("playlist_id", "album_id").distinct())


def playlist_summary(pages: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per ok playlist: entries, distinct tracks and albums, play time, mean popularity."""
    per_playlist = tracks.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("track_id").alias("distinct_tracks"),
        F.count_distinct("album_id").alias("distinct_albums"),
        F.sum("duration_ms").alias("total_duration_ms"),
        F.avg("popularity").alias("avg_popularity"),
    )
    ok = pages.filter(F.col("verdict") == "ok").select("playlist_id")
    return ok.join(per_playlist, "playlist_id", "left").select(
        "playlist_id",
        F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce("distinct_tracks", F.lit(0)).cast("bigint").alias("distinct_tracks"),
        F.coalesce("distinct_albums", F.lit(0)).cast("bigint").alias("distinct_albums"),
        "total_duration_ms", "avg_popularity",
    )


def track_playlist_reach(tracks: DataFrame) -> DataFrame:
    """Playlists and entries per track over current snapshots."""
    per_pair = (tracks.filter(F.col("track_id").isNotNull())
                .groupBy("track_id", "playlist_id").agg(F.count(F.lit(1)).alias("n")))
    return per_pair.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("playlists"), F.sum("n").alias("entries"))


def main_artist_entries(metadata: DataFrame) -> DataFrame:
    """Entries and playlists per main artist name (NULL is one group)."""
    per_pair = metadata.groupBy("main_artist_name", "playlist_id").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("main_artist_name").agg(
        F.sum("n").alias("entries"), F.count(F.lit(1)).alias("playlists"))


def snapshot_sets(rows: DataFrame) -> DataFrame:
    """Every ok playlist snapshot that would get verdict ok, with its track-id set.

    ``rows`` may hold redelivered copies; sets are built on the map side and
    copies dropped afterwards, so no page body crosses a shuffle.
    """
    pages = (rows
             .filter((F.col("endpoint") == "playlists") & (F.col("outcome") == "ok")
                     & F.col("resource_id").isNotNull())
             .select(F.col("resource_id").alias("playlist_id"), "response_id", "requested_at",
                     F.explode(F.array(F.try_parse_json(F.col("body")))).alias("doc"))
             .hint("merge"))
    entries = array(F.col("doc"), "$.items")
    ids = F.filter(
        F.transform(F.filter(entries, _has_track), lambda e: typed(e, "$.item.id", "string")),
        lambda x: x.isNotNull())
    return (pages.filter(page_verdict(F.col("doc")) == "ok")
            .select("playlist_id", "response_id", "requested_at",
                    F.array_sort(F.array_distinct(ids)).alias("tracks"))
            .dropDuplicates(["response_id"]))


def playlist_membership_changes(snapshots: DataFrame) -> DataFrame:
    """Track ids added to or removed from a playlist between consecutive snapshots.

    Consecutive snapshots come from :func:`consecutive_pairs` (a window
    per day, so a much-fetched playlist is split over tasks); each
    snapshot holds one page of ids, so the sets are compared as arrays.
    """
    paired = consecutive_pairs(snapshots, "playlist_id", ["requested_at", "response_id"], ["tracks"])
    base = [F.col("playlist_id"), F.col("prev_response_id").alias("from_response_id"),
            F.col("response_id").alias("to_response_id"), F.col("requested_at").alias("to_requested_at")]
    added = paired.select(*base, F.explode(F.array_except("tracks", "prev_tracks")).alias("track_id"),
                          F.lit("added").alias("change"))
    removed = paired.select(*base, F.explode(F.array_except("prev_tracks", "tracks")).alias("track_id"),
                            F.lit("removed").alias("change"))
    return added.unionByName(removed)
