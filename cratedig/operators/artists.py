"""Artist credits across current documents: counts, name variants, duplicates, graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratedig.functions.json import array, node, typed
from cratedig.functions.text import norm_name
from cratedig.operators.graph import component_sizes, spread_join
from cratedig.operators.responses import documents_of
from cratedig.sources import storage


def credits(docs: DataFrame, artists_path: str = "$.artists", keys: tuple[str, ...] = ("resource_id",)) -> DataFrame:
    """One row per element of each document's artists array: the document's keys, position, id, name."""
    return (docs.select(*keys, F.posexplode(array(F.col("doc"), artists_path)).alias("pos", "a"))
            .select(*keys, "pos",
                    typed(F.col("a"), "$.id", "string").alias("artist_id"),
                    typed(F.col("a"), "$.name", "string").alias("name")))


def artist_mentions(current: DataFrame) -> DataFrame:
    """Every named artist of current albums, tracks and playlist items, with the response that says so."""
    keys = ("resource_id", "response_id", "requested_at")
    items = (documents_of(current, "playlists").select(*keys, F.explode(array(F.col("doc"), "$.items")).alias("e"))
             .select(*keys, node(F.col("e"), "$.item").alias("doc")))
    return (credits(documents_of(current, "albums"), keys=keys)
            .unionByName(credits(documents_of(current, "tracks"), keys=keys))
            .unionByName(credits(items, keys=keys))
            .filter(F.col("artist_id").isNotNull() & F.col("name").isNotNull())
            .select("response_id", "requested_at", "artist_id", F.col("name").alias("artist_name")))


def latest_names(mentions: DataFrame) -> DataFrame:
    """One row per mentioned artist, with the name in the latest response that mentions it."""
    latest = F.max(F.struct("requested_at", "response_id", "artist_name")).alias("latest")
    return mentions.groupBy("artist_id").agg(latest).select(
        "artist_id", "latest.artist_name", F.col("latest.response_id").alias("seen_response_id"),
        F.col("latest.requested_at").alias("seen_requested_at"))


def track_artists(current: DataFrame) -> DataFrame:
    """Which artists each current track document credits, each pair once."""
    return (credits(documents_of(current, "tracks")).filter(F.col("artist_id").isNotNull())
            .select("resource_id", "artist_id").distinct())


def artist_top_tracks(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most popular tracks of every artist, featured artists included.

    Of several documents of one track the most popular counts.  Spark keeps only the first
    ``k`` rows of an artist per task before it shuffles them for the final ranking.
    """
    doc, by = F.col("doc"), F.col("popularity").desc()
    tracks = documents_of(current, "tracks").select(
        "resource_id", typed(doc, "$.id", "string").alias("track_id"), typed(doc, "$.name", "string").alias("track_name"),
        typed(doc, "$.popularity", "bigint").alias("popularity"),
        F.explode(F.array_distinct(F.transform(array(doc, "$.artists"), lambda a: typed(a, "$.id", "string")))).alias("artist_id"))
    best = (tracks.filter(F.col("artist_id").isNotNull() & F.col("track_id").isNotNull() & F.col("popularity").isNotNull())
            .groupBy("artist_id", "track_id")
            .agg(F.min(F.struct((-F.col("popularity")).alias("rest"), "resource_id", "track_name")).alias("best"))
            .select("artist_id", "track_id", "best.track_name", (-F.col("best.rest")).alias("popularity")))
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("artist_id").orderBy(by, "track_id")))
            .filter(F.col("rank") <= k)
            .select("artist_id", "rank", "track_id", "track_name", "popularity"))


def artist_credit_counts(current: DataFrame) -> DataFrame:
    """Per artist id: tracks crediting it, tracks where it comes first, distinct names."""
    rows = credits(documents_of(current, "tracks")).filter(F.col("artist_id").isNotNull())
    return rows.groupBy("artist_id").agg(
        F.count_distinct("resource_id").alias("tracks"),
        F.count_distinct(F.when(F.col("pos") == 0, F.col("resource_id"))).alias("first_credits"),
        F.count_distinct("name").alias("names"),
    )


def artist_name_variants(current: DataFrame) -> DataFrame:
    """Artist ids seen under two or more distinct names in current documents."""
    seen = artist_mentions(current).select("artist_id", F.col("artist_name").alias("name")).distinct()
    return (seen.groupBy("artist_id")
            .agg(F.count(F.lit(1)).alias("names"), F.min("name").alias("first_name"))
            .filter(F.col("names") >= 2))


def _songs(current: DataFrame) -> DataFrame:
    """Track ids with what makes two of them look like one recording: normalised name and first artist."""
    doc = F.col("doc")
    tracks = documents_of(current, "tracks").select(
        typed(doc, "$.id", "string").alias("track_id"),
        typed(doc, "$.name", "string").alias("track_name"),
        typed(F.get(array(doc, "$.artists"), 0), "$.id", "string").alias("artist_id"),
    ).filter(F.col("track_id").isNotNull() & F.col("track_name").isNotNull()
             & F.col("artist_id").isNotNull())
    return tracks.select(norm_name(F.col("track_name")).alias("norm_name"), "artist_id", "track_id")


def duplicate_track_candidates(current: DataFrame) -> DataFrame:
    """Distinct track ids sharing a normalised name and first artist."""
    return (_songs(current).groupBy("norm_name", "artist_id")
            .agg(F.count_distinct("track_id").alias("tracks"), F.min("track_id").alias("min_track_id"))
            .filter(F.col("tracks") >= 2))


def track_recordings(current: DataFrame) -> DataFrame:
    """Every track id with its recording: the smallest id reachable over relinked tracks and like songs.

    An id requested and the id answered are linked, and each song's ids to its smallest one.
    """
    answered = storage.materialized(current.sparkSession, documents_of(current, "tracks").select(
        F.col("resource_id").alias("src"), typed(F.col("doc"), "$.id", "string").alias("dst")))
    songs = storage.materialized(current.sparkSession, _songs(current).select(
        F.struct("norm_name", "artist_id").alias("song"), F.col("track_id").alias("dst")).distinct())
    alike = spread_join(songs, songs.groupBy("song").agg(F.min("dst").alias("src")), "song").select("src", "dst")
    ids = answered.select(F.explode(F.array("src", "dst")).alias("node")).filter(F.col("node").isNotNull()).distinct()
    return component_sizes(ids, answered.unionByName(alike)).select(
        F.col("node").alias("track_id"), F.col("component").alias("recording_id"), F.col("size").alias("ids"))


def _artist_sets(current: DataFrame) -> DataFrame:
    """Per current track document, its distinct non-NULL artist ids."""
    ids = F.transform(array(F.col("doc"), "$.artists"), lambda a: typed(a, "$.id", "string"))
    return (documents_of(current, "tracks")
            .select("resource_id", F.array_distinct(F.filter(ids, lambda x: x.isNotNull())).alias("ids")))


def _pairs_of(ids: Column) -> Column:
    # Every unordered pair (a < b) of one document's credits; a document lists a
    # handful of artists, so this stays small per row.
    return F.flatten(F.transform(
        ids, lambda a: F.transform(F.filter(ids, lambda b: b > a),
                                   lambda b: F.struct(a.alias("artist_a"), b.alias("artist_b")))))


def artist_collaboration_pairs(current: DataFrame) -> DataFrame:
    """Pairs of artists credited together, with the number of tracks they share."""
    pairs = _artist_sets(current).select("resource_id", F.explode(_pairs_of(F.col("ids"))).alias("p"))
    return (pairs.select("p.artist_a", "p.artist_b", "resource_id")
            .groupBy("artist_a", "artist_b").agg(F.count(F.lit(1)).alias("tracks")))


def artist_components(current: DataFrame) -> DataFrame:
    """Connected components of the co-credit graph, labelled by their smallest artist id.

    Each document links its artists to its smallest one: a star, linear in the
    credits, with the same components as all pairs.
    """
    sets = _artist_sets(current).filter(F.size("ids") > 0)
    star = sets.select(F.array_min("ids").alias("src"), F.explode("ids").alias("dst"))
    artists = star.select(F.col("dst").alias("node")).distinct()
    return component_sizes(artists, star).select(F.col("node").alias("artist_id"), "component", "size")
