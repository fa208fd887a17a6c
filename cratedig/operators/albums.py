"""Album expansion and track enrichment.

A playlist touches albums; every track those albums list is looked up in the
current track documents and joined back, giving one row per playlist and
album track.  All joins are equi-joins whose sides both grow with the catalog,
so they sort and merge, nothing is broadcast, and AQE splits a skewed
partition (the chart-hit album) at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.functions.dates import date_class, release_year, strict_release_year
from cratedig.functions.json import array, first_name, read_fields, typed
from cratedig.operators.responses import documents_of

ALBUM_TRACK_COLUMNS = ["album_id", "album_name", "release_date", "type", "artist_name",
                       "track_id", "popularity"]

DETAIL_COLUMNS = ["playlist_id", "album_name", "release_date", "artist_name", "track_id",
                  "track_name", "duration_seconds", "popularity", "track_number"]

FEATURE_COLUMNS = ["playlist_id", "track_id", "track_name", "artist_name", "album_name",
                   "release_date", "duration_seconds", "popularity", "track_number",
                   "release_year"]


def album_tracks(current: DataFrame) -> DataFrame:
    """One row per track listed in each current album document.

    Album attributes repeat on every row: ``type`` is the document's ``type``
    field, ``artist_name`` the album's first artist and ``popularity`` the
    album's own.  Only listed tracks count, never ``total_tracks``.
    """
    doc = F.col("doc")
    albums = documents_of(current, "albums").select(
        *read_fields(doc, [
            ("album_id", "$.id", "string"),
            ("album_name", "$.name", "string"),
            ("release_date", "$.release_date", "string"),
            ("type", "$.type", "string"),
        ]),
        first_name(doc, "$.artists").alias("artist_name"),
        typed(doc, "$.popularity", "bigint").alias("popularity"),
        F.explode(array(doc, "$.tracks.items")).alias("t"),
    )
    return albums.select(
        "album_id", "album_name", "release_date", "type", "artist_name",
        typed(F.col("t"), "$.id", "string").alias("track_id"), "popularity")


def playlist_album_tracks(album_ids: DataFrame, tracks: DataFrame) -> DataFrame:
    """Every track of every album a playlist touches, once per playlist.

    Album tracks are de-duplicated before the join, so the (much larger) join
    output is already distinct and needs no second aggregation shuffle.
    """
    listing = tracks.select(*ALBUM_TRACK_COLUMNS).distinct()
    return (album_ids.join(listing, "album_id", "inner")
            .select("playlist_id", *ALBUM_TRACK_COLUMNS))


def track_ids(expanded: DataFrame) -> DataFrame:
    """Distinct non-NULL track ids to look up."""
    return expanded.filter(F.col("track_id").isNotNull()).select("track_id").distinct()


def track_lookup(track_docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Current track documents whose own id is a needed id (relinked ones drop out)."""
    return (track_docs.join(ids, "track_id", "left_semi")
            .select("resource_id", "track_id", "track_name", "duration_ms", "popularity",
                    "track_number", "album_id"))


def track_details(expanded: DataFrame, lookup: DataFrame) -> DataFrame:
    """Album tracks joined to their track documents on the document's own id.

    ``lookup`` may be :func:`track_lookup`'s result or all current track
    documents: the inner join keeps only needed ids either way, and passing
    the documents directly saves computing the album expansion a second time
    for the id list.  The track document's popularity replaces the album's;
    milliseconds become seconds as a double.
    """
    docs = lookup.select(
        "track_id",
        F.col("track_name"),
        (F.col("duration_ms") / F.lit(1000)).cast("double").alias("duration_seconds"),
        F.col("popularity").alias("doc_popularity"),
        "track_number",
    )
    albums = expanded.select("playlist_id", "album_name", "release_date", "artist_name", "track_id")
    return (albums.join(docs, "track_id", "inner")
            .select("playlist_id", "album_name", "release_date", "artist_name", "track_id",
                    "track_name", "duration_seconds",
                    F.col("doc_popularity").alias("popularity"), "track_number"))


def track_features(details: DataFrame, strict: bool = False) -> DataFrame:
    """Track details reordered, with the release year of the album's date.

    With ``strict=True`` a date that is not ``yyyy-MM-dd`` fails the query
    instead of giving a partial year or NULL.
    """
    year = strict_release_year if strict else release_year
    return details.select(
        "playlist_id", "track_id", "track_name", "artist_name", "album_name", "release_date",
        "duration_seconds", "popularity", "track_number",
        year(F.col("release_date")).alias("release_year"))


def album_completeness(album_docs: DataFrame) -> DataFrame:
    """Albums listing fewer tracks than their stated total (more pages needed)."""
    return (album_docs
            .filter(F.col("listed_tracks").isNotNull() & F.col("total_tracks").isNotNull()
                    & (F.col("listed_tracks") < F.col("total_tracks")))
            .select("resource_id", "album_id", "album_name", "total_tracks", "listed_tracks",
                    (F.col("total_tracks") - F.col("listed_tracks")).alias("missing_tracks"),
                    (F.coalesce(F.col("next_page"), F.lit("")) != "").alias("has_next")))


def relinked_tracks(track_docs: DataFrame) -> DataFrame:
    """Track documents answering for another id than the one requested."""
    return (track_docs
            .filter(F.col("track_id").isNull() | (F.col("track_id") != F.col("resource_id")))
            .select("resource_id", "track_id", "track_name"))


def release_date_quality(album_docs: DataFrame) -> DataFrame:
    """Current albums per release-date shape."""
    return (album_docs.groupBy(date_class(F.col("release_date")).alias("class"))
            .agg(F.count(F.lit(1)).alias("albums")))


def orphan_album_refs(track_docs: DataFrame, album_docs: DataFrame) -> DataFrame:
    """Track documents naming an album that has no current album document."""
    known = album_docs.filter(F.col("album_id").isNotNull()).select("album_id")
    return (track_docs.filter(F.col("album_id").isNotNull())
            .join(known, "album_id", "left_anti")
            .select("resource_id", "track_id", "album_id"))


def album_membership_conflicts(listing: DataFrame, track_docs: DataFrame) -> DataFrame:
    """Tracks whose own document names another album than the listing holding them."""
    listed = (listing.filter(F.col("track_id").isNotNull())
              .select(F.col("album_id").alias("listing_album_id"), "track_id").distinct())
    docs = (track_docs.filter(F.col("track_id").isNotNull())
            .select("track_id", F.col("album_id").alias("document_album_id")).distinct())
    return (listed.join(docs, "track_id", "inner")
            .filter(F.col("document_album_id").isNull()
                    | ~F.col("document_album_id").eqNullSafe(F.col("listing_album_id")))
            .select("listing_album_id", "track_id", "document_album_id"))


def album_name_collisions(album_docs: DataFrame) -> DataFrame:
    """Album names held by two or more distinct album ids."""
    pairs = (album_docs.filter(F.col("album_id").isNotNull() & F.col("album_name").isNotNull())
             .select("album_name", "album_id").distinct())
    return (pairs.groupBy("album_name").agg(F.count(F.lit(1)).alias("albums"))
            .filter(F.col("albums") >= 2))


def playlist_album_coverage(expanded: DataFrame, playlist_tracks: DataFrame) -> DataFrame:
    """Per playlist and album it touches: listed tracks, how many the playlist holds, and the share.

    Shows how much the album expansion adds to each playlist: an album at
    coverage 1.0 is on the playlist whole, one at 0.1 contributes mostly
    tracks the playlist never listed.  Counts are over distinct non-NULL
    track ids; both inputs are reduced to distinct keys before the join.
    """
    listed = (expanded.filter(F.col("track_id").isNotNull())
              .select("playlist_id", "album_id", "album_name", "track_id").distinct())
    held = (playlist_tracks.filter(F.col("track_id").isNotNull())
            .select("playlist_id", "track_id", F.lit(True).alias("held")).distinct())
    per_album = (listed.join(held, ["playlist_id", "track_id"], "left")
                 .groupBy("playlist_id", "album_id", "album_name")
                 .agg(F.count(F.lit(1)).alias("listed_tracks"),
                      F.count("held").alias("on_playlist")))
    return per_album.withColumn(
        "coverage", (F.col("on_playlist") / F.col("listed_tracks")).cast("double"))
