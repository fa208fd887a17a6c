"""How resources change across successive successful fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.functions import outcomes as oc
from cratedig.functions.json import typed
from cratedig.functions.times import days
from cratedig.operators.sequences import consecutive_pairs, with_neighbour


def ok_versions(rows: DataFrame, endpoint: str, fields) -> DataFrame:
    """Distinct ok responses of one endpoint with the fields ``fields(doc)`` returns.

    ``rows`` may hold redelivered copies.  Fields are read from the parsed
    body on the map side and copies are dropped afterwards, so only the few
    extracted values cross the de-duplication shuffle, never the bodies.
    """
    parsed = (rows
              .filter((F.col("endpoint") == endpoint) & (F.col("outcome") == oc.OK)
                      & F.col("resource_id").isNotNull())
              .select("resource_id", "response_id", "requested_at",
                      F.explode(F.array(F.try_parse_json(F.col("body")))).alias("doc"))
              .hint("merge"))
    return (parsed.select("resource_id", "response_id", "requested_at", *fields(F.col("doc")))
            .dropDuplicates(["response_id"]))


def _popularity(doc):
    return [typed(doc, "$.popularity", "bigint").alias("popularity")]


def album_popularity_changes(rows: DataFrame) -> DataFrame:
    """Every change of an album's popularity between consecutive successful fetches.

    A change between NULL and a value counts; NULL to NULL does not.  Pairs
    come from :func:`consecutive_pairs`, so the chart-hit album, fetched once
    per playlist entry leading to it, is spread over many tasks.
    """
    versions = ok_versions(rows, "albums", _popularity)
    pairs = consecutive_pairs(versions, "resource_id", ["requested_at", "response_id"], ["popularity"])
    return (pairs.filter(~F.col("prev_popularity").eqNullSafe(F.col("popularity")))
            .select("resource_id",
                    F.col("prev_response_id").alias("from_response_id"),
                    F.col("response_id").alias("to_response_id"),
                    F.col("requested_at").alias("to_requested_at"),
                    F.col("prev_popularity").alias("old_popularity"),
                    F.col("popularity").alias("new_popularity")))


def track_popularity_trend(rows: DataFrame) -> DataFrame:
    """Per track: fetches with a popularity, first and last value, and OLS slope per day.

    All parts are plain aggregates with a partial step, so a hot track
    reduces to one row per task before the shuffle.  ``regr_slope`` is NULL
    when every fetch has the same time.
    """
    versions = ok_versions(rows, "tracks", _popularity).filter(F.col("popularity").isNotNull())
    trend = versions.groupBy("resource_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("requested_at", "response_id", "popularity")).alias("first"),
        F.max(F.struct("requested_at", "response_id", "popularity")).alias("last"),
        F.regr_slope(F.col("popularity").cast("double"), days(F.col("requested_at"))).alias("slope_per_day"),
    )
    return trend.filter(F.col("n") >= 2).select(
        "resource_id", "n",
        F.col("first.popularity").alias("first_popularity"),
        F.col("last.popularity").alias("last_popularity"),
        "slope_per_day")


def document_history(rows: DataFrame) -> DataFrame:
    """One row per unchanged span of each resource's document.

    ``rows`` may hold redelivered copies.  Consecutive ok responses with the same
    body form one version.  Bodies are compared by their SHA-256, so only the first
    response of each version brings its body through a shuffle.
    """
    keys, order = ["endpoint", "resource_id"], ["requested_at", "response_id"]
    ok = rows.filter((F.col("outcome") == oc.OK) & F.col("resource_id").isNotNull())
    digests = ok.select(*keys, *order, F.sha2("body", 256).alias("digest")).dropDuplicates(["response_id"])
    placed = with_neighbour(digests, keys, order, ["digest"])
    starts = (placed.filter(F.col("neighbour").isNull() | (F.col("neighbour.digest") != F.col("digest")))
              .select(*keys, *order, F.col("place").alias("first")))
    totals = digests.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"))
    spans = (with_neighbour(starts, keys, order, ["first"], ahead=True).join(totals, keys)
             .select("response_id", F.col("place").cast("bigint").alias("version"),
                     F.col("neighbour.requested_at").alias("valid_to"),
                     (F.coalesce("neighbour.first", F.col("total") + 1) - F.col("first")).alias("responses")))
    bodies = ok.select(*keys, *order, "body").join(spans, "response_id").dropDuplicates(["response_id"])
    return bodies.select(*keys, "version", "response_id", F.col("requested_at").alias("valid_from"),
                         "valid_to", "responses", "body")
