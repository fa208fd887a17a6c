"""The catalog enrichment job: playlist pages to track features, as tables and views.

Run it over every validly submitted playlist at once; the result equals the
union of runs over single playlists because each playlist's rows depend only
on its own page and the albums it touches.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.operators import albums, crawl
from cratedig.operators.graph import spread_join
from cratedig.plans.catalog import Catalog
from cratedig.sources import storage, tables
from cratedig.sources.storage import VersionedTable

STAGES = ("tracks", "albums", "album_tracks", "details")

DETAILS_VIEW = "full_albums"
FEATURES_VIEW = "full_albums_with_tracks_features"

# Tracks and mean popularity per release year, over the published features view.
RELEASE_YEAR_SUMMARY_SQL = f"""
SELECT release_year,
       COUNT(DISTINCT track_id) AS tracks,
       COUNT(*) AS rows,
       AVG(popularity) AS avg_popularity
FROM {FEATURES_VIEW}
GROUP BY release_year
"""


def stage_counts(cat: Catalog) -> DataFrame:
    """Rows per ok playlist at each enrichment stage, zero included.

    Two aggregations cover the four stages: entries give ``tracks`` and
    ``albums`` (distinct non-NULL album ids), and album tracks joined to a
    per-id count of current track documents give ``album_tracks`` and
    ``details`` (an id held by two documents yields two detail rows).
    """
    per_entry = cat.playlist_metadata.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("tracks"), F.count_distinct("album_id").alias("albums"))
    docs_per_id = (cat.track_docs.filter(F.col("track_id").isNotNull())
                   .groupBy("track_id").agg(F.count(F.lit(1)).alias("docs")))
    per_album_track = (spread_join(cat.expanded, docs_per_id, "track_id", "left")
                       .groupBy("playlist_id")
                       .agg(F.count(F.lit(1)).alias("album_tracks"),
                            F.sum(F.coalesce("docs", F.lit(0))).alias("details")))
    # Every ok playlist has at least one entry, so the entry counts list them all.
    wide = per_entry.join(per_album_track, "playlist_id", "left")
    stages = F.array(*[F.struct(F.lit(s).alias("stage"),
                                F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias("rows"))
                       for s in STAGES])
    return wide.select("playlist_id", F.inline(stages))


def publish_views(details: DataFrame, features: DataFrame) -> None:
    """Register track details and track features for SQL."""
    details.createOrReplaceTempView(DETAILS_VIEW)
    features.createOrReplaceTempView(FEATURES_VIEW)


def release_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the two views over the folder's catalog and summarise by release year."""
    cat = Catalog.from_folder(spark, folder)
    publish_views(cat.details, cat.features)
    return spark.sql(RELEASE_YEAR_SUMMARY_SQL)


def enrich(spark: SparkSession, raw_responses: DataFrame, submissions: DataFrame,
           out_dir: str) -> DataFrame:
    """Enrich every validly submitted playlist and write the job's tables.

    Writes a new version of each table on every run, so a re-run replaces
    what readers see and never adds rows twice: ``verdicts`` (one per submitted
    playlist, ``fetch_failed`` when never answered usably), ``dead_letters``,
    ``track_details`` and ``track_features``.  Publishes the two views over the
    written tables and returns the features table.
    """
    validation = crawl.submission_validation(submissions)
    wanted = crawl.submitted_playlists(validation)
    cat = Catalog.from_raw(raw_responses)
    # Current documents feed every output: materialise them once in the shared
    # checkpoint folder instead of re-reading and re-aggregating all bodies
    # for each table written below.
    storage.checkpoint_root(spark)
    cat.documents = cat.documents.checkpoint()
    cat.pages = cat.pages.join(wanted, "playlist_id", "left_semi")

    verdicts = (wanted.join(cat.checks, "playlist_id", "left")
                .select("playlist_id", F.coalesce("verdict", F.lit("fetch_failed")).alias("verdict"),
                        "entries", "usable"))
    tables_out = {name: VersionedTable(spark, storage.join(out_dir, name))
                  for name in ("verdicts", "dead_letters", "track_details", "track_features")}
    tables_out["verdicts"].write(verdicts)
    tables_out["dead_letters"].write(cat.dead_letters)
    details = tables_out["track_details"].read(tables_out["track_details"].write(cat.details))
    features_table = tables_out["track_features"]
    features = features_table.read(features_table.write(albums.track_features(details)))
    publish_views(details, features)
    return features


def catalog_enrichment_job(spark: SparkSession, folder: str) -> DataFrame:
    """The enrichment job over a folder of landing tables, writing beside the checkpoints."""
    out_dir = storage.job_folder(spark, "catalog_enrichment", folder)
    return enrich(spark, tables.responses(spark, folder), tables.submissions(spark, folder), out_dir)
