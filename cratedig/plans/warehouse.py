"""The catalog as a set of related tables that are published together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.operators import artists, listings, responses
from cratedig.plans.catalog import Catalog
from cratedig.sources import storage, tables
from cratedig.sources.storage import TableSet

# Child table and column, and the parent table and column it refers to.
REFERENCES = [
    ("playlist_entries", "track_id", "tracks", "resource_id"),
    ("playlist_entries", "album_id", "albums", "resource_id"),
    ("album_entries", "track_id", "tracks", "resource_id"),
    ("album_entries", "album_id", "albums", "resource_id"),
    ("tracks", "album_id", "albums", "resource_id"),
    ("track_artists", "artist_id", "artists", "artist_id"),
]


def catalog_tables(current: DataFrame) -> dict[str, DataFrame]:
    """The tables of the catalog, from current documents."""
    cat = Catalog.from_current(current)
    return {
        "playlist_entries": cat.playlist_tracks,
        "albums": cat.album_docs,
        "album_entries": cat.album_tracks,
        "tracks": cat.track_docs,
        "artists": artists.latest_names(artists.artist_mentions(current)),
        "track_artists": artists.track_artists(current),
    }


def check_references(found: dict[str, DataFrame]) -> DataFrame:
    """Per reference: the child's rows, those without a value, and those whose value the parent lacks.

    Rows are counted per value before they meet the parent, so a value that many rows share is one row of the join.
    """
    names = ["child_table", "child_column", "parent_table"]
    spark = found["tracks"].sparkSession
    none = spark.createDataFrame([(*r[:3], None, 0) for r in REFERENCES], "child_table string, child_column string, parent_table string, value string, n bigint")
    counted = [found[child].groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
               .select(F.lit(child).alias(names[0]), F.lit(column).alias(names[1]), F.lit(parent).alias(names[2]), "value", "n")
               for child, column, parent, _ in REFERENCES]
    parents = [found[parent].select(F.lit(parent).alias("parent_table"), F.col(key).alias("value")).distinct().withColumn("held", F.lit(True))
               for parent, key in sorted({r[2:] for r in REFERENCES})]
    value, n = F.col("value"), F.col("n")
    return (reduce(DataFrame.unionByName, counted, none)
            .join(reduce(DataFrame.unionByName, parents), ["parent_table", "value"], "left")
            .groupBy(*names).agg(
                F.sum(n).alias("child_rows"),
                F.sum(F.when(value.isNull(), n).otherwise(0)).alias("null_refs"),
                F.sum(F.when(value.isNotNull() & F.col("held").isNull(), n).otherwise(0)).alias("orphans")))


def catalog_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the folder's catalog as related tables and check every reference between them."""
    warehouse = TableSet(spark, storage.job_folder(spark, "catalog_warehouse", folder))
    current = storage.materialized(spark, Catalog.from_folder(spark, folder).documents)
    warehouse.publish(catalog_tables(current))
    return check_references(warehouse.read())


def full_listing_features(current: DataFrame, rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Track features of every playlist over all pages of its own listing and of its albums' listings.

    Each playlist counts by its newest complete snapshot, or by its newest one if none is complete.
    A listed track without a document keeps its row, with the document's columns NULL.
    """
    snapshots = storage.materialized(current.sparkSession, listings.playlist_snapshots(rows, pages).select(
        "playlist_id", F.struct("complete", "requested_at", "crawl_id").alias("snapshot"), "album_id").distinct())
    chosen = snapshots.groupBy("playlist_id").agg(F.max("snapshot").alias("snapshot"))
    wanted = (snapshots.join(chosen, ["playlist_id", "snapshot"], "left_semi")
              .filter(F.col("album_id").isNotNull()).select("playlist_id", "album_id"))
    listed = (listings.album_listing_pages(current, pages).filter(F.col("track_id").isNotNull())
              .select("album_id", "album_name", "release_date", "artist_name", "track_id").distinct())
    found = Catalog.from_current(current).track_docs.select(
        "track_id", "track_name", (F.col("duration_ms") / 1000).alias("duration_seconds"), "popularity", "track_number")
    return wanted.join(listed, "album_id").join(found, "track_id", "left").select(
        "playlist_id", "album_id", "album_name", "release_date", "artist_name", "track_id", "track_name",
        "duration_seconds", "popularity", "track_number")


def full_listing_enrichment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the features of all playlists over complete listings, and the listed tracks that still lack a document."""
    out = TableSet(spark, storage.job_folder(spark, "full_listing_enrichment", folder))
    rows = Catalog.from_folder(spark, folder)
    pages = responses.with_outcome(tables.listing_pages(spark, folder))
    current = storage.materialized(spark, rows.documents)
    features = storage.materialized(spark, full_listing_features(current, rows.rows, pages))
    known = Catalog.from_current(current).track_docs.select("track_id")
    out.publish({"track_features": features,
                 "missing_tracks": features.select("track_id").distinct().join(known, "track_id", "left_anti")})
    return out.read()["track_features"]
