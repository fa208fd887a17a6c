"""Declared schemas of the crawler's landing tables, and readers for them.

Every reader passes its schema, so no inference pass runs and a missing
column fails fast.  Column pruning and filters on these scans reach the
Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One row per finished request, with its raw response body.
RESPONSES = _schema(
    ("response_id", LongType()),
    ("crawl_id", LongType()),
    ("endpoint", StringType()),
    ("resource_id", StringType()),
    ("requested_at", TimestampType()),
    ("landed_at", TimestampType()),
    ("attempts", IntegerType()),
    ("status", IntegerType()),
    ("error", StringType()),
    ("body", StringType()),
)

# One row per HTTP attempt of a request.
ATTEMPTS = _schema(
    ("attempt_id", LongType()),
    ("response_id", LongType()),
    ("attempt_no", IntegerType()),
    ("sent_at", TimestampType()),
    ("request_path", StringType()),
    ("status", IntegerType()),
    ("retry_after", StringType()),
    ("error", StringType()),
    ("elapsed_ms", IntegerType()),
)

# One row per finished request of a page of a long listing.
LISTING_PAGES = _schema(
    ("page_id", LongType()),
    ("crawl_id", LongType()),
    ("endpoint", StringType()),
    ("resource_id", StringType()),
    ("followed_url", StringType()),
    ("requested_at", TimestampType()),
    ("landed_at", TimestampType()),
    ("attempts", IntegerType()),
    ("status", IntegerType()),
    ("error", StringType()),
    ("body", StringType()),
)

# Playlist references handed to a crawl.
SUBMISSIONS = _schema(
    ("submission_id", LongType()),
    ("crawl_id", LongType()),
    ("playlist_ref", StringType()),
    ("submitted_by", StringType()),
    ("submitted_at", TimestampType()),
)

# One row per crawl run.
CRAWL_RUNS = _schema(
    ("crawl_id", LongType()),
    ("started_at", TimestampType()),
    ("finished_at", TimestampType()),
    ("state", StringType()),
    ("max_attempts", IntegerType()),
    ("default_retry_after_s", IntegerType()),
    ("note", StringType()),
)

# The landed response table: responses plus outcome and landing date.
LANDED = StructType(RESPONSES.fields + [
    StructField("outcome", StringType(), True),
    StructField("landed_date", DateType(), True),
])

SCHEMAS = {
    "catalog_responses": RESPONSES,
    "fetch_attempts": ATTEMPTS,
    "listing_pages": LISTING_PAGES,
    "playlist_submissions": SUBMISSIONS,
    "crawl_runs": CRAWL_RUNS,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landing table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_responses")


def attempts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_attempts")


def listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_pages")


def submissions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "playlist_submissions")


def crawl_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crawl_runs")
