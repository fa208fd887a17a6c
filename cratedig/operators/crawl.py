"""Crawl operations: submissions, run health, retry discipline and request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.functions import outcomes as oc
from cratedig.functions.refs import clean_ref, playlist_id_of, ref_verdict
from cratedig.functions.times import utc_hour

VALID = ("ok", "duplicate")


def submission_validation(submissions: DataFrame) -> DataFrame:
    """Normalise each submitted reference to a playlist id, or reject it.

    Verdicts: null_ref, empty_ref, bad_ref, duplicate (an earlier submission to
    the same crawl, by submitted_at then submission_id, named the same id) or
    ok.  The first submission of each (crawl, playlist) comes from an
    aggregation with a map-side step and is joined back by its unique id, so a
    playlist submitted in a third of all rows never lands whole in one task.
    """
    ref = clean_ref(F.col("playlist_ref"))
    parsed = submissions.select(
        "submission_id", "crawl_id", "submitted_at",
        ref_verdict(F.col("playlist_ref"), ref).alias("rejected"),
        playlist_id_of(ref).alias("pid"),
    )
    named = parsed.filter(F.col("pid").isNotNull())
    first = (named.groupBy("crawl_id", "pid")
             .agg(F.min(F.struct("submitted_at", "submission_id"))["submission_id"].alias("first_id")))
    ranked = parsed.join(first.select("first_id"), F.col("submission_id") == F.col("first_id"), "left")
    return ranked.select(
        "submission_id", "crawl_id",
        F.when(F.col("rejected").isNull(), F.col("pid")).alias("playlist_id"),
        F.coalesce(F.col("rejected"),
                   F.when(F.col("first_id").isNotNull(), F.lit("ok"))
                   .otherwise(F.lit("duplicate"))).alias("verdict"),
    )


def submitted_playlists(validation: DataFrame) -> DataFrame:
    """Distinct playlist ids validly submitted (ok or duplicate), over all crawls."""
    return (validation.filter(F.col("verdict").isin(*VALID))
            .select("playlist_id").distinct())


def crawl_fetch_plan(validation: DataFrame, album_ids: DataFrame, album_tracks: DataFrame, usable: DataFrame) -> DataFrame:
    """Per crawl, the playlists, albums and tracks that it needs and nobody has fetched yet.

    ``usable`` holds the (endpoint, resource_id) of every usable document, from any crawl.
    Albums and tracks are made distinct per crawl at each step, so an album
    on thousands of playlists is expanded once for each crawl.
    """
    lists = (validation.filter(F.col("verdict").isin(*VALID)).select("crawl_id", "playlist_id").distinct())
    albums = lists.join(album_ids, "playlist_id").select("crawl_id", "album_id").distinct()
    tracks = albums.join(album_tracks.select("album_id", "track_id"), "album_id").select("crawl_id", "track_id").distinct()
    needed = [rows.select("crawl_id", F.lit(endpoint).alias("endpoint"), F.col(key).alias("resource_id"))
              for endpoint, rows, key in (("playlists", lists, "playlist_id"), ("albums", albums, "album_id"),
                                          ("tracks", tracks, "track_id"))]
    wanted = needed[0].unionByName(needed[1]).unionByName(needed[2]).filter(F.col("resource_id") != "")
    return wanted.join(usable.select("endpoint", "resource_id").distinct(), ["endpoint", "resource_id"], "left_anti").select(
        "crawl_id", "endpoint", "resource_id")


def submitter_activity(validation: DataFrame, submissions: DataFrame) -> DataFrame:
    """Submissions, accepted, duplicates and rejected per submitting team."""
    team = F.lower(F.regexp_replace(F.col("submitted_by"), "^\\s+|\\s+$", ""))
    joined = validation.join(submissions.select("submission_id", "submitted_by"), "submission_id")
    return joined.groupBy(team.alias("team")).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_if(F.col("verdict") == "ok").alias("accepted"),
        F.count_if(F.col("verdict") == "duplicate").alias("duplicates"),
        F.count_if(F.col("verdict").isin("null_ref", "empty_ref", "bad_ref")).alias("rejected"),
    )


def submission_fetch_coverage(validation: DataFrame, outcomes: DataFrame,
                              checks: DataFrame) -> DataFrame:
    """Per crawl: validly submitted playlists, requested, answered ok, and usable."""
    submitted = (validation.filter(F.col("verdict").isin(*VALID))
                 .select("crawl_id", "playlist_id").distinct())
    per_crawl = (outcomes.filter((F.col("endpoint") == "playlists") & F.col("resource_id").isNotNull())
                 .groupBy("crawl_id", F.col("resource_id").alias("playlist_id"))
                 .agg(F.bool_or(F.col("outcome") == oc.OK).alias("answered")))
    usable = checks.filter(F.col("verdict") == "ok").select("playlist_id", F.lit(True).alias("usable"))
    joined = (submitted.join(per_crawl, ["crawl_id", "playlist_id"], "left")
              .join(usable, "playlist_id", "left"))
    counts = joined.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("submitted"),
        F.count("answered").alias("requested"),
        F.count_if(F.col("answered")).alias("answered"),
        F.count_if(F.col("usable")).alias("usable"),
    )
    crawls = validation.select("crawl_id").distinct()
    return crawls.join(counts, "crawl_id", "left").select(
        "crawl_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("submitted", "requested", "answered", "usable")])


def crawl_restart_backlog(crawl_runs: DataFrame, validation: DataFrame,
                          submissions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Validly submitted playlists a stopped crawl has not requested yet."""
    stopped = crawl_runs.filter(F.col("state").isin("aborted", "running")).select("crawl_id")
    valid = (validation.filter(F.col("verdict").isin(*VALID))
             .join(submissions.select("submission_id", "submitted_at"), "submission_id")
             .join(stopped, "crawl_id", "left_semi")
             .groupBy("crawl_id", "playlist_id")
             .agg(F.min("submitted_at").alias("submitted_at")))
    requested = (outcomes.filter(F.col("endpoint") == "playlists")
                 .select("crawl_id", F.col("resource_id").alias("playlist_id")))
    return valid.join(requested, ["crawl_id", "playlist_id"], "left_anti")


def crawl_health(crawl_runs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per crawl run: responses, outcome counts, mean attempts and time range."""
    per_crawl = labelled.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("responses"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in
          (oc.OK, oc.IO_ERROR, oc.RATE_LIMITED, oc.HTTP_ERROR, oc.EMPTY, oc.MALFORMED)],
        F.avg("attempts").alias("mean_attempts"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )
    counts = ["responses", oc.OK, oc.IO_ERROR, oc.RATE_LIMITED, oc.HTTP_ERROR, oc.EMPTY, oc.MALFORMED]
    return crawl_runs.select("crawl_id", "state").join(per_crawl, "crawl_id", "left").select(
        "crawl_id", "state",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        "mean_attempts", "first_requested_at", "last_requested_at")


def retry_rule_violations(labelled: DataFrame, attempts: DataFrame,
                          crawl_runs: DataFrame) -> DataFrame:
    """Responses whose attempt history breaks the fetch rule, first broken rule named."""
    att = attempts.dropDuplicates(["attempt_id"])
    not_429 = F.col("status").isNull() | (F.col("status") != 429)
    history = att.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("attempt_no").alias("distinct_nos"),
        F.min("attempt_no").alias("min_no"),
        F.max("attempt_no").alias("max_no"),
        F.max(F.struct("attempt_no", F.col("status").alias("last_status"))).alias("last"),
        F.count_if(not_429).alias("non_429"),
    )
    # Once attempt numbers are exactly 1..n, an earlier non-429 exists when the
    # non-429 count exceeds what the last attempt alone contributes.
    last_not_429 = F.col("last.last_status").isNull() | (F.col("last.last_status") != 429)
    earlier_bad = F.col("non_429") > F.when(last_not_429, 1).otherwise(0)
    joined = (labelled.select("response_id", "crawl_id", "attempts", "status")
              .join(history, "response_id", "left")
              .join(crawl_runs.select("crawl_id", "max_attempts"), "crawl_id", "left"))
    violation = (
        F.when(F.col("rows").isNull(), F.lit("no_attempts"))
        .when(F.col("attempts") > F.col("max_attempts"), F.lit("too_many"))
        .when(F.col("attempts") != F.col("rows"), F.lit("count_mismatch"))
        .when((F.col("min_no") != 1) | (F.col("max_no") != F.col("rows"))
              | (F.col("distinct_nos") != F.col("rows")), F.lit("gap"))
        .when(earlier_bad, F.lit("retried_non_429"))
        .when(~F.col("last.last_status").eqNullSafe(F.col("status")), F.lit("status_mismatch"))
    )
    return (joined.select("response_id", "crawl_id", violation.alias("violation"))
            .filter(F.col("violation").isNotNull()))


def wait_seconds(retry_after, default_s: int = 3):
    """Seconds a 429 asks to wait: trimmed ASCII digits, else the default."""
    digits = F.regexp_extract(retry_after, "^\\s*([0-9]+)\\s*$", 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("bigint")),
                      F.lit(default_s).cast("bigint"))


def rate_limit_waits(attempts: DataFrame, default_s: int = 3) -> DataFrame:
    """429 answers and the wait they asked for, per UTC hour of sending."""
    limited = attempts.dropDuplicates(["attempt_id"]).filter(F.col("status") == 429)
    return (limited.select(utc_hour(F.col("sent_at")).alias("hour"),
                           wait_seconds(F.col("retry_after"), default_s).alias("wait_s"))
            .groupBy("hour").agg(F.count(F.lit(1)).alias("rate_limited"),
                                 F.avg("wait_s").alias("mean_wait_s"),
                                 F.sum("wait_s").alias("total_wait_s")))


def endpoint_of_path(path) -> object:
    """The path segment after ``/v1/``; NULL when the path does not start with it."""
    return F.when(F.startswith(path, F.lit("/v1/")),
                  F.regexp_extract(path, "^/v1/([^/]*)", 1))


def attempt_latency_by_status(attempts: DataFrame) -> DataFrame:
    """Answer times per endpoint and HTTP status over all attempts."""
    att = attempts.dropDuplicates(["attempt_id"])
    return (att.groupBy(endpoint_of_path(F.col("request_path")).alias("endpoint"), "status")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.avg("elapsed_ms").alias("mean_elapsed_ms"),
                 F.max("elapsed_ms").alias("max_elapsed_ms")))


def expected_path(endpoint, resource_id):
    """The request path a response's endpoint and resource id imply."""
    return (F.when(resource_id.isNull(), F.concat(F.lit("/v1/"), endpoint, F.lit("/")))
            .when(endpoint == "playlists", F.concat(F.lit("/v1/playlists/"), resource_id, F.lit("/items")))
            .otherwise(F.concat(F.lit("/v1/"), endpoint, F.lit("/"), resource_id)))


def request_path_mismatches(attempts: DataFrame, labelled: DataFrame) -> DataFrame:
    """Attempts whose logged path does not match the resource of their response."""
    att = attempts.dropDuplicates(["attempt_id"]).select("attempt_id", "response_id", "request_path")
    resp = labelled.select("response_id",
                           expected_path(F.col("endpoint"), F.col("resource_id")).alias("expected_path"))
    joined = att.join(resp, "response_id", "left")
    return (joined.filter(F.col("expected_path").isNull()
                          | (F.col("request_path") != F.col("expected_path")))
            .select("attempt_id", "response_id", "request_path", "expected_path"))


def response_fetch_replay(attempts: DataFrame, requests: DataFrame, runs: DataFrame) -> DataFrame:
    """What retrying only after a 429 would have given for each logged request, beside what the crawler did.

    The rule takes a request's attempts in order, up to the first that isn't a 429 and
    ``max_attempts`` at most.  A crawl without settings gets 3 attempts and 3 seconds.
    """
    logs = attempts.dropDuplicates(["attempt_id"]).groupBy("response_id").agg(
        F.array_sort(F.collect_list(F.struct("attempt_no", "attempt_id", "status", "retry_after"))).alias("log"))
    settings = runs.select("crawl_id", "max_attempts", "default_retry_after_s")
    rows = (requests.select("response_id", "crawl_id", "attempts", "status").join(logs, "response_id", "left")
            .join(settings, "crawl_id", "left")
            .withColumn("most", F.coalesce("max_attempts", F.lit(3)))
            .withColumn("default_s", F.coalesce("default_retry_after_s", F.lit(3)))
            .withColumn("log", F.coalesce("log", F.array().cast(logs.schema["log"].dataType))))
    limited = F.transform("log", lambda a: a["status"].eqNullSafe(429))
    end = F.array_position(limited, False).cast("int")
    rows = rows.withColumn("rule_attempts", F.least("most", F.when(end > 0, end).otherwise(F.size("log"))))
    taken = F.slice("log", F.lit(1), F.col("rule_attempts"))
    waited = F.slice("log", F.lit(1), F.greatest(F.col("rule_attempts") - 1, F.lit(0)))
    rows = rows.select(
        "response_id", "attempts", "status", "most", "rule_attempts", F.try_element_at(taken, F.lit(-1))["status"].alias("rule_status"),
        F.aggregate(waited, F.lit(0).cast("bigint"), lambda total, a: total + wait_seconds(a["retry_after"], F.col("default_s"))).alias("rule_wait_s"))
    ended = (F.col("rule_attempts") == 0) | ((F.col("rule_attempts") < F.col("most")) & F.col("rule_status").eqNullSafe(429))
    same = F.col("rule_attempts").eqNullSafe(F.col("attempts")) & F.col("rule_status").eqNullSafe(F.col("status"))
    return rows.select("response_id", "rule_attempts", "rule_status", "rule_wait_s",
                       F.when(ended, "log_ended").when(same, "same").otherwise("different").alias("verdict"))
