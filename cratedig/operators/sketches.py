"""Approximate and bounded-error summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_tracks_approx(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct track ids requested per crawl (HyperLogLog++, ~1% error).

    A distinct count is blind to redelivered copies, so ``rows`` may hold them
    and no de-duplication shuffle is needed; the sketch merges map-side.
    """
    return (rows.filter((F.col("endpoint") == "tracks") & F.col("resource_id").isNotNull())
            .groupBy("crawl_id")
            .agg(F.approx_count_distinct("resource_id", rsd).cast("double").alias("distinct_tracks")))


def heavy_hitter_albums(labelled: DataFrame, share: float = 0.01) -> DataFrame:
    """Albums taking more than ``share`` of all album responses.

    Counting is a plain aggregation whose partial step runs in every map task,
    so even an album holding a third of all rows reaches the shuffle as one
    row per task; the counts are exact, which is within any error bound.  The
    total is a scalar subquery, not a join.
    """
    albums = labelled.filter((F.col("endpoint") == "albums") & F.col("resource_id").isNotNull())
    total = albums.select(F.count(F.lit(1))).scalar()
    counts = albums.groupBy("resource_id").agg(F.count(F.lit(1)).alias("n"))
    return (counts.filter(F.col("n") > total * F.lit(share))
            .select("resource_id", F.col("n").cast("double").alias("responses")))


def popularity_quantiles_by_album_type(album_docs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of album popularity per album type (rank error ~ n/accuracy)."""
    q = F.percentile_approx("popularity", [0.25, 0.5, 0.75], accuracy)
    return (album_docs.filter(F.col("popularity").isNotNull())
            .groupBy("album_type")
            .agg(F.count(F.lit(1)).alias("albums"), q.alias("q"))
            .select("album_type", "albums",
                    F.col("q")[0].cast("double").alias("p25"),
                    F.col("q")[1].cast("double").alias("p50"),
                    F.col("q")[2].cast("double").alias("p75")))
