"""Streams over response records as they land.

Sources are file streams with the declared response schema.  Sinks write in
``foreachBatch`` with an anti-join on ``response_id``, so a micro-batch that
is replayed after a failure, or a copy arriving in a later batch, is written
once; the checkpoint records which files were consumed, so a restarted
stream continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.functions import outcomes as oc
from cratedig.plans.landing import append_new, landed_rows, read_landed
from cratedig.plans.upserts import CurrentDocuments
from cratedig.sources import storage, tables
from cratedig.sources.storage import VersionedTable

HOURLY_SCHEMA = "hour timestamp, endpoint string, outcome string, responses bigint"

QUARANTINE_COLUMNS = ["response_id", "crawl_id", "endpoint", "resource_id", "outcome", "status",
                      "error", "body"]


def response_stream(spark: SparkSession, source_dir: str, pattern: str = "*.parquet",
                    files_per_batch: int | None = 1) -> DataFrame:
    """Landed response records of ``source_dir`` as a stream, oldest files first.

    With ``files_per_batch=None`` a batch takes all files that are there.
    """
    reader = (spark.readStream.schema(tables.RESPONSES)
              .option("pathGlobFilter", pattern)
              .option("latestFirst", "false"))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(query_writer, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_landing(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Land every record of ``stream`` once into the landing table at ``table``."""
    spark = stream.sparkSession

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        append_new(spark, landed_rows(batch), table)

    _run(stream.writeStream.foreachBatch(land_batch), checkpoint)


def stream_dead_letters(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Append every failed response of ``stream`` once to the quarantine table."""
    spark = stream.sparkSession

    def quarantine_batch(batch: DataFrame, batch_id: int) -> None:
        failed = (landed_rows(batch).filter(F.col("outcome") != oc.OK)
                  .select(*QUARANTINE_COLUMNS))
        append_new(spark, failed, table, partition_by=["endpoint"])

    _run(stream.writeStream.foreachBatch(quarantine_batch), checkpoint)


def stream_outcome_counts(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Keep live counts of distinct responses per endpoint and outcome in ``table``.

    The outcomes seen are themselves a table that each batch extends with the
    responses it does not hold yet, so files may arrive in any order and as late
    as they like.  Each batch writes the complete counts as a new version.
    """
    spark = stream.sparkSession
    versions, seen = VersionedTable(spark, table), storage.join(table, "seen")

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = landed_rows(batch).select("response_id", "endpoint", "outcome")
        append_new(spark, rows, seen, partition_by=["endpoint"])
        versions.write(spark.read.schema(rows.schema).parquet(seen).groupBy("endpoint", "outcome")
                       .agg(F.count(F.lit(1)).alias("responses")))

    _run(stream.writeStream.foreachBatch(publish), checkpoint)


def stream_current_documents(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Keep every resource's current document up to date in ``table`` while responses arrive.

    Merging a batch twice or out of order changes nothing, so files may arrive in any order and as late as
    they like, and a restarted stream may repeat its last batch.
    """
    documents = CurrentDocuments(stream.sparkSession, table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        documents.merge(batch)

    _run(stream.writeStream.foreachBatch(merge), checkpoint)


def stream_hourly_outcomes(stream: DataFrame, table: str, checkpoint: str,
                           lateness: str = "2 hours") -> None:
    """Outcome counts per hour of request time, dropping rows more than ``lateness`` late.

    A row that landed later than that after its request is dropped by its own two
    times, however the stream is cut into batches.  The watermark only closes
    hours: it trails the newest ``requested_at`` by ``lateness``, and an hour is appended to
    ``table`` once the watermark passes its end.
    """
    hourly = (stream.filter(F.expr(f"landed_at <= requested_at + interval {lateness}"))
              .withColumn("outcome", oc.outcome(F.col("status"), F.col("body")))
              .withWatermark("requested_at", lateness)
              .dropDuplicates(["response_id", "requested_at"])
              .groupBy(F.window("requested_at", "1 hour").alias("w"), "endpoint", "outcome")
              .agg(F.count(F.lit(1)).alias("responses"))
              .select(F.col("w.start").alias("hour"), "endpoint", "outcome", "responses"))

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, table, batch_id)

    _run(hourly.writeStream.outputMode("append").foreachBatch(append), checkpoint)


def _committed_batches(spark: SparkSession, table: str) -> dict[int, str]:
    """Batch id to its first committed folder; a replayed batch may have left more."""
    found: dict[int, str] = {}
    for name in storage.names(spark, table):
        if name.startswith("batch-") and storage.exists(spark, storage.join(table, name, "_SUCCESS")):
            found.setdefault(int(name.split("-")[1]), storage.join(table, name))
    return found


def write_batch_once(batch: DataFrame, table: str, batch_id: int) -> None:
    """Write a micro-batch under its id unless a committed copy exists already.

    ``foreachBatch`` may run a batch again after a failure; the second run
    finds the first one's commit and writes nothing, and a run that died
    mid-write is retried in a fresh attempt folder.
    """
    spark = batch.sparkSession
    if batch_id in _committed_batches(spark, table):
        return
    attempts = [n for n in storage.names(spark, table) if n.startswith(f"batch-{batch_id:08d}-")]
    batch.write.mode("errorifexists").parquet(storage.join(table, f"batch-{batch_id:08d}-{len(attempts):02d}"))


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All committed micro-batches of ``table``, one folder per batch id."""
    folders = list(_committed_batches(spark, table).values())
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def _stream_folders(spark: SparkSession, job: str, folder: str) -> tuple[str, str]:
    base = storage.job_folder(spark, job, folder)
    return storage.join(base, "table"), storage.join(base, "checkpoint")


def _folder_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's response table as a stream, be it one file or a folder of files.

    The files of one table are in no order of time, so they arrive in one batch: in
    several, the first would close hours that the others still add to.
    """
    table = tables.table_path(folder, "catalog_responses")
    if storage.is_folder(spark, table):
        return response_stream(spark, table, pattern="*", files_per_batch=None)
    return response_stream(spark, folder, pattern="catalog_responses.parquet")


def response_stream_landing(spark: SparkSession, folder: str) -> DataFrame:
    table, checkpoint = _stream_folders(spark, "response_stream_landing", folder)
    stream_landing(_folder_stream(spark, folder), table, checkpoint)
    return read_landed(spark, table)


def dead_letter_stream(spark: SparkSession, folder: str) -> DataFrame:
    table, checkpoint = _stream_folders(spark, "dead_letter_stream", folder)
    stream_dead_letters(_folder_stream(spark, folder), table, checkpoint)
    return spark.read.parquet(table).select(*QUARANTINE_COLUMNS)


def outcome_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    table, checkpoint = _stream_folders(spark, "outcome_counts_stream", folder)
    stream_outcome_counts(_folder_stream(spark, folder), table, checkpoint)
    return VersionedTable(spark, table).read().select("endpoint", "outcome", "responses")


def hourly_outcomes_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    table, checkpoint = _stream_folders(spark, "hourly_outcomes_watermarked", folder)
    stream_hourly_outcomes(_folder_stream(spark, folder), table, checkpoint)
    return read_batches(spark, table, HOURLY_SCHEMA)


def current_documents_stream(spark: SparkSession, folder: str) -> DataFrame:
    table, checkpoint = _stream_folders(spark, "current_documents_stream", folder)
    stream_current_documents(_folder_stream(spark, folder), table, checkpoint)
    return CurrentDocuments(spark, table).table()
