"""Operators over landed responses: labels, current documents and fetch reports.

Most operators here take *labelled responses*: one row per distinct
``response_id`` with the ``outcome`` column added (see :func:`label`).  The
landing job writes exactly that table once, so downstream jobs never pay the
de-duplication shuffle again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.functions import outcomes as oc
from cratedig.functions.json import array, parse, typed
from cratedig.functions.times import seconds_between, utc_date, utc_hour
from cratedig.operators.graph import spread_join

RESPONSE_COLUMNS = ["response_id", "crawl_id", "endpoint", "resource_id", "requested_at",
                    "landed_at", "attempts", "status", "error", "body"]


# Columns a redelivered copy shares with its original.  De-duplicating on all
# of them (not just response_id) gives the same rows, because copies are exact,
# but lets filters on endpoint, resource, crawl or outcome run below the
# de-duplication shuffle, down to the Parquet scan.
COPY_KEYS = ["response_id", "endpoint", "resource_id", "crawl_id"]


def with_outcome(responses: DataFrame) -> DataFrame:
    return responses.withColumn("outcome", oc.outcome(F.col("status"), F.col("body")))


def label(raw: DataFrame) -> DataFrame:
    """Labelled responses: one row per response_id, with ``outcome``."""
    return with_outcome(raw).dropDuplicates([*COPY_KEYS, "outcome"])


def distinct_requests(raw: DataFrame) -> DataFrame:
    """One row per response_id without its body: enough for reports on times, attempts and status."""
    return raw.drop("body").dropDuplicates(COPY_KEYS)


def response_outcomes(labelled: DataFrame) -> DataFrame:
    """The outcome of every landed response."""
    return labelled.select("response_id", "crawl_id", "endpoint", "resource_id", "status",
                           "attempts", "outcome")


def current_documents(rows: DataFrame, with_versions: bool = True) -> DataFrame:
    """Each resource's current document: its latest ok response.

    Latest is by ``requested_at``, ties to the greater ``response_id``.
    ``rows`` may still hold redelivered copies: a copy cannot change a
    maximum, so bodies cross the network once, in one aggregation whose
    partial (map-side) step reduces a resource requested in a third of all
    rows to one row per task before the shuffle.  ``versions`` counts distinct
    ok response ids in a second, body-free aggregation; both results are
    hash-partitioned on the resource key, so joining them adds no exchange.
    Consumers that only need the document pass ``with_versions=False`` and
    skip that aggregation.  Failed responses never replace a good one
    because only ok rows take part.
    """
    ok = rows.filter((F.col("outcome") == oc.OK) & F.col("resource_id").isNotNull())
    keys = ["endpoint", "resource_id"]
    latest = ok.groupBy(*keys).agg(
        F.max(F.struct("requested_at", "response_id", "crawl_id", "body")).alias("cur"))
    columns = [
        "endpoint", "resource_id",
        F.col("cur.response_id").alias("response_id"),
        F.col("cur.crawl_id").alias("crawl_id"),
        F.col("cur.requested_at").alias("requested_at"),
        F.col("cur.body").alias("body"),
    ]
    if not with_versions:
        return latest.select(*columns)
    versions = (ok.select(*keys, "response_id").distinct()
                .groupBy(*keys).agg(F.count(F.lit(1)).alias("versions")))
    return latest.join(versions, keys).select(*columns, "versions")


def documents_of(current: DataFrame, endpoint: str) -> DataFrame:
    """Current documents of one endpoint, each body parsed once into ``doc``.

    The parse sits inside a generator: Catalyst pushes filters through plain
    projections by copying the expression, which would parse a body again for
    every filter on one of its fields.  Filters cannot pass below a generator.

    Spark takes a parsed document for far larger than the fields read from it, so
    it underrates tables of such fields and would broadcast them, whole, through
    the driver.  The hint has the next join above sort and merge instead.
    """
    return (current.filter(F.col("endpoint") == endpoint)
            .select("resource_id", "response_id", "requested_at",
                    F.explode(F.array(parse(F.col("body")))).alias("doc"))
            .hint("merge"))


def needed_resources(current: DataFrame) -> DataFrame:
    """Resources the catalog needs: albums named by playlist entries, tracks listed by albums."""
    pages = documents_of(current, "playlists")
    albums_needed = (pages
                     .select(F.explode(array(F.col("doc"), "$.items")).alias("e"))
                     .select(typed(F.col("e"), "$.item.album.id", "string").alias("resource_id"))
                     .select(F.lit("albums").alias("endpoint"), "resource_id"))
    listings = documents_of(current, "albums")
    tracks_needed = (listings
                     .select(F.explode(array(F.col("doc"), "$.tracks.items")).alias("e"))
                     .select(typed(F.col("e"), "$.id", "string").alias("resource_id"))
                     .select(F.lit("tracks").alias("endpoint"), "resource_id"))
    return (albums_needed.unionByName(tracks_needed)
            .filter(F.col("resource_id").isNotNull())
            .distinct())


def dead_letters(labelled: DataFrame, current: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Every requested or needed resource that never yielded a usable document.

    The row carries the outcome, status and unchanged body of the resource's
    latest response, or ``missing`` when it was needed but never requested.
    Responses without a resource id are quarantined one by one.  The
    per-resource aggregation reads no bodies; bodies are fetched afterwards,
    for the failed latest responses only, from ``rows`` (which may hold
    copies; defaults to ``labelled``).
    """
    rows = labelled if rows is None else rows
    keyed = labelled.filter(F.col("resource_id").isNotNull())
    per_resource = keyed.groupBy("endpoint", "resource_id").agg(
        F.max(F.struct("requested_at", "response_id", "outcome", "status")).alias("last"),
        F.count(F.lit(1)).alias("failures"),
        F.count_if(F.col("outcome") == oc.OK).alias("oks"),
    )
    failed = per_resource.filter(F.col("oks") == 0).select(
        "endpoint", "resource_id",
        F.col("last.response_id").alias("response_id"),
        F.col("last.outcome").alias("outcome"),
        F.col("last.status").alias("status"),
        "failures",
    )
    failed_bodies = (rows.filter(F.col("outcome") != oc.OK)
                     .select("response_id", "body").dropDuplicates(["response_id"]))
    failed = failed.join(failed_bodies, "response_id", "left").select(
        "endpoint", "resource_id", "response_id", "outcome", "status", "body", "failures")
    missing = (needed_resources(current)
               .join(keyed.select("endpoint", "resource_id").distinct(), ["endpoint", "resource_id"], "left_anti")
               .select("endpoint", "resource_id",
                       F.lit(None).cast("bigint").alias("response_id"),
                       F.lit("missing").alias("outcome"),
                       F.lit(None).cast("int").alias("status"),
                       F.lit(None).cast("string").alias("body"),
                       F.lit(0).cast("bigint").alias("failures")))
    unnamed = (rows.filter(F.col("resource_id").isNull()).dropDuplicates(["response_id"])
               .select("endpoint", "resource_id", "response_id", "outcome", "status", "body",
                       F.lit(1).cast("bigint").alias("failures")))
    return failed.unionByName(missing).unionByName(unnamed)


def fetch_summary(labelled: DataFrame) -> DataFrame:
    """Requested and successful responses and resources per endpoint.

    Two aggregation levels instead of distinct counts: per resource first
    (partial aggregation absorbs hot resources), then per endpoint.
    """
    per_resource = labelled.groupBy("endpoint", "resource_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("outcome") == oc.OK).alias("ok"),
        F.sum("attempts").alias("attempts"),
    )
    return per_resource.groupBy("endpoint").agg(
        F.sum("n").alias("responses"),
        F.sum("ok").alias("ok_responses"),
        F.count("resource_id").alias("resources"),
        F.count_if(F.col("resource_id").isNotNull() & (F.col("ok") > 0)).alias("ok_resources"),
        (F.sum("attempts") / F.sum("n")).alias("mean_attempts"),
    )


def refetch_queue(labelled: DataFrame) -> DataFrame:
    """Resources whose latest response failed for a transient reason."""
    per_resource = (labelled.filter(F.col("resource_id").isNotNull())
                    .groupBy("endpoint", "resource_id").agg(
                        F.max(F.struct("requested_at", "response_id", "outcome", "status")).alias("last"),
                        F.count_if(F.col("outcome") != oc.OK).alias("failures"),
                        F.bool_or(F.col("outcome") == oc.OK).alias("ever_ok"),
                    ))
    last_outcome = F.col("last.outcome")
    transient = (last_outcome.isin(*oc.TRANSIENT)
                 | ((last_outcome == oc.HTTP_ERROR) & (F.col("last.status") >= 500)))
    return per_resource.filter(transient).select(
        "endpoint", "resource_id",
        last_outcome.alias("last_outcome"),
        F.col("last.status").alias("last_status"),
        F.col("last.requested_at").alias("last_requested_at"),
        "failures", "ever_ok",
    )


def stale_documents(current: DataFrame, requests: DataFrame, max_age_days: int = 30) -> DataFrame:
    """Current documents requested more than ``max_age_days`` before the newest request."""
    newest = requests.select(F.max("requested_at")).scalar()
    age = seconds_between(F.col("requested_at"), newest)
    return (current.select("endpoint", "resource_id", "requested_at")
            .filter(age > max_age_days * 86_400)
            .select("endpoint", "resource_id", "requested_at", (age / 86_400.0).alias("age_days")))


def withdrawn_resources(rows: DataFrame) -> DataFrame:
    """Resources that were served once and have answered 404 since their last ok response.

    ``rows`` may hold copies: they change neither the last ok response nor the first 404 after it.
    """
    keyed = rows.filter(F.col("resource_id").isNotNull()).select(
        F.struct("endpoint", "resource_id").alias("resource"), F.struct("requested_at", "response_id").alias("at"), "outcome", "status")
    last_ok = keyed.filter(F.col("outcome") == oc.OK).groupBy("resource").agg(F.max("at").alias("last_ok"))
    return (spread_join(keyed.filter(F.col("status") == 404).select("resource", "at"), last_ok, "resource")
            .filter(F.col("at") > F.col("last_ok"))
            .groupBy("resource").agg(F.max("last_ok").alias("last_ok"), F.min("at").alias("gone"))
            .select("resource.endpoint", "resource.resource_id", F.col("last_ok.requested_at").alias("last_ok_at"),
                    F.col("gone.requested_at").alias("withdrawn_at")))


def redelivered_records(raw: DataFrame) -> DataFrame:
    """Response ids landed more than once, and whether all copies agree.

    Each row is reduced on the map side to two independent 64-bit hashes of
    every column (with a NULL flag per column, so NULLs in different places
    never hash alike); copies agree when both hashes are equal across the
    group.  Only three longs per row cross the shuffle instead of the bodies,
    and two differing rows pass as equal with probability about 2^-128.
    """
    parts = []
    for c in RESPONSE_COLUMNS:
        parts += [F.col(c), F.col(c).isNull()]
    h1 = F.xxhash64(F.lit("copy-a"), *parts)
    h2 = F.xxhash64(F.lit("copy-b"), *parts)
    return (raw.groupBy("response_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min(h1).alias("lo1"), F.max(h1).alias("hi1"),
                 F.min(h2).alias("lo2"), F.max(h2).alias("hi2"))
            .filter(F.col("copies") > 1)
            .select("response_id", "copies",
                    ((F.col("lo1") == F.col("hi1")) & (F.col("lo2") == F.col("hi2"))).alias("identical")))


def late_landings(requests: DataFrame, max_delay_s: int = 3600) -> DataFrame:
    """Responses landed more than ``max_delay_s`` after their request, per crawl and endpoint."""
    delay = seconds_between(F.col("requested_at"), F.col("landed_at"))
    return (requests.select("crawl_id", "endpoint", delay.alias("delay"))
            .filter(F.col("delay") > max_delay_s)
            .groupBy("crawl_id", "endpoint")
            .agg(F.count(F.lit(1)).alias("late"), F.max("delay").alias("max_delay_s")))


def hourly_request_volume(requests: DataFrame) -> DataFrame:
    """Requests, attempts and rate-limited answers per endpoint and UTC hour."""
    return (requests.groupBy(utc_hour(F.col("requested_at")).alias("hour"), "endpoint")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum("attempts").cast("bigint").alias("attempts_sum"),
                 F.count_if(F.col("status") == 429).alias("rate_limited")))


def landing_delay_quantiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 landing delay per endpoint (rank error about n/accuracy)."""
    delay = seconds_between(F.col("requested_at"), F.col("landed_at"))
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (requests.groupBy("endpoint")
            .agg(F.count(F.lit(1)).alias("responses"), q.alias("q"))
            .select("endpoint", "responses",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def landed_table(labelled: DataFrame) -> DataFrame:
    """The landing table's rows: every input column plus outcome and UTC landing date."""
    return labelled.select(*RESPONSE_COLUMNS, "outcome",
                           utc_date(F.col("landed_at")).alias("landed_date"))

