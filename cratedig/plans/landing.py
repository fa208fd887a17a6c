"""Landing: raw response records into one labelled table, each response once.

The landing table is partitioned by ``endpoint`` and ``landed_date``.  Every
later job can read it instead of the raw records: copies are gone, outcomes
are computed once, and a filter on endpoint prunes whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.operators import responses
from cratedig.sources import storage, tables
from cratedig.sources.storage import VersionedTable

PARTITIONS = ["endpoint", "landed_date"]


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a landed table."""
    return any(name == "_SUCCESS" or "=" in name for name in storage.names(spark, path))


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The landing table with its declared schema."""
    return spark.read.schema(tables.LANDED).parquet(path).select(*tables.LANDED.fieldNames())


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: str = "response_id",
               partition_by: list[str] | None = None) -> None:
    """Append rows whose ``key`` is not in the table at ``path`` yet.

    Re-running on the same or overlapping input adds nothing twice.  Copies
    agree on the partition columns, so the anti-join reads only the folders
    the batch touches: their values (a handful per batch, bounded by the
    partition count) are collected and turned into a partition filter.
    """
    partition_by = PARTITIONS if partition_by is None else partition_by
    if exists(spark, path):
        touched = rows.select(*partition_by).distinct().collect()
        present = spark.read.schema(rows.schema).parquet(path).select(key, *partition_by)
        if touched:
            match = None
            for values in touched:
                cond = None
                for c, v in zip(partition_by, values):
                    term = F.col(c).isNull() if v is None else (F.col(c) == F.lit(v))
                    cond = term if cond is None else cond & term
                match = cond if match is None else match | cond
            present = present.filter(match)
        rows = rows.join(present, [key, *partition_by], "left_anti")
    # Rebalance lets AQE size the write tasks per partition folder: no folder
    # full of tiny files, and a hot landing day is split over several tasks.
    rows.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)


def landed_rows(raw: DataFrame) -> DataFrame:
    """Rows as the landing table stores them: distinct, labelled, with landing date."""
    return responses.landed_table(responses.label(raw))


def land(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Land raw records into the table at ``path`` and return the table."""
    append_new(spark, landed_rows(raw), path)
    return read_landed(spark, path)


def response_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land the folder's response records beside the checkpoints."""
    path = storage.job_folder(spark, "response_landing", folder)
    return land(spark, tables.responses(spark, folder), path)


def written(spark: SparkSession, df: DataFrame, job: str, folder: str) -> DataFrame:
    """Write ``df`` as the next version of ``job``'s output over ``folder``; return it.

    The output folder is fixed by the job and its input, and each run adds a
    version, so a re-run replaces what readers see without deleting files.
    """
    table = VersionedTable(spark, storage.job_folder(spark, job, folder))
    version = table.write(df)
    return table.read(version).select(*df.columns)
