"""Crawl operation reports over a folder of landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cratedig.operators import crawl
from cratedig.plans.catalog import Catalog
from cratedig.sources import tables


def submission_validation(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.submission_validation(tables.submissions(spark, folder))


def submitter_activity(spark: SparkSession, folder: str) -> DataFrame:
    subs = tables.submissions(spark, folder)
    return crawl.submitter_activity(crawl.submission_validation(subs), subs)


def submission_fetch_coverage(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_folder(spark, folder)
    validation = crawl.submission_validation(tables.submissions(spark, folder))
    return crawl.submission_fetch_coverage(validation, cat.outcomes, cat.checks)


def crawl_restart_backlog(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_folder(spark, folder)
    subs = tables.submissions(spark, folder)
    return crawl.crawl_restart_backlog(tables.crawl_runs(spark, folder),
                                       crawl.submission_validation(subs), subs, cat.requests)


def crawl_health(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_folder(spark, folder)
    return crawl.crawl_health(tables.crawl_runs(spark, folder), cat.labelled)


def retry_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_folder(spark, folder)
    return crawl.retry_rule_violations(cat.requests, tables.attempts(spark, folder),
                                       tables.crawl_runs(spark, folder))


def rate_limit_waits(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.rate_limit_waits(tables.attempts(spark, folder))


def attempt_latency_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.attempt_latency_by_status(tables.attempts(spark, folder))


def request_path_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_folder(spark, folder)
    return crawl.request_path_mismatches(tables.attempts(spark, folder), cat.requests)


def response_fetch_replay(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.response_fetch_replay(tables.attempts(spark, folder), Catalog.from_folder(spark, folder).requests,
                                       tables.crawl_runs(spark, folder))
