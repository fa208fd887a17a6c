"""Live enrichment: fetch playlists, then the albums they touch, then those albums' tracks.

Each round fetches only ids that have no usable landed document yet, lands
the answers in the landing table (so a lost executor never forces the same
requests again, and a restarted job skips what it already has), and plans
the next round from the landed table.  The result is the same catalog the
batch reports compute, over whatever the catalog API answered.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.functions import outcomes as oc
from cratedig.operators import crawl
from cratedig.plans.catalog import Catalog
from cratedig.plans.landing import append_new, landed_rows, read_landed
from cratedig.plans.landing import exists as landing_exists
from cratedig.sources import storage, tables
from cratedig.sources.fetch import Transport, fetch_by_id


def fetched_records(fetched: DataFrame, crawl_id: int) -> DataFrame:
    """Fetch results as landing records of ``crawl_id``.

    The response id is a hash of (crawl, endpoint, resource, request time).
    ``fetched`` is stored before it lands, so a retried task lands the same id
    and the landing anti-join keeps one copy, while a resource that failed and
    is requested again gets a new id.
    """
    now = F.lit(dt.datetime.now(dt.timezone.utc))
    requested_at = F.coalesce(F.col("requested_at"), now)
    return fetched.select(
        F.xxhash64(F.lit(crawl_id), "endpoint", "resource_id", requested_at).alias("response_id"),
        F.lit(crawl_id).cast("bigint").alias("crawl_id"),
        "endpoint", "resource_id",
        requested_at.alias("requested_at"),
        now.alias("landed_at"),
        "attempts", "status", "error", "body",
    ).select(*[F.col(f.name).cast(f.dataType) for f in tables.RESPONSES.fields])


def _usable(landing: DataFrame, endpoint: str) -> DataFrame:
    return (landing.filter((F.col("endpoint") == endpoint) & (F.col("outcome") == oc.OK))
            .select("resource_id").distinct())


def fetch_round(spark: SparkSession, ids: DataFrame, endpoint: str,
                transport_factory: Callable[[], Transport], landing_path: str, crawl_id: int,
                **fetch_options) -> None:
    """Fetch the ids of ``endpoint`` not yet usable in the landing table, and land them.

    The answers are checkpointed once before landing, so every request is
    sent once even though landing reads its input twice.
    """
    if landing_exists(spark, landing_path):
        ids = ids.join(_usable(read_landed(spark, landing_path), endpoint), "resource_id", "left_anti")
    storage.checkpoint_root(spark)
    fetched = fetch_by_id(ids, endpoint, transport_factory, **fetch_options).checkpoint()
    append_new(spark, landed_rows(fetched_records(fetched, crawl_id)), landing_path)


def live_enrichment(spark: SparkSession, playlist_ids: DataFrame,
                    transport_factory: Callable[[], Transport], landing_path: str, crawl_id: int,
                    **fetch_options) -> Catalog:
    """Run the three fetch rounds for ``playlist_ids`` (column ``playlist_id``).

    Returns the catalog over the landing table; its ``features`` are the
    enriched tracks of every playlist that was answered usably.
    """
    pids = playlist_ids.select(F.col("playlist_id").alias("resource_id")).distinct()
    fetch_round(spark, pids, "playlists", transport_factory, landing_path, crawl_id, **fetch_options)
    cat = Catalog.from_landed(read_landed(spark, landing_path))
    albums = cat.album_ids.select(F.col("album_id").alias("resource_id")).distinct()
    fetch_round(spark, albums, "albums", transport_factory, landing_path, crawl_id, **fetch_options)
    cat = Catalog.from_landed(read_landed(spark, landing_path))
    fetch_round(spark, cat.track_ids.select(F.col("track_id").alias("resource_id")), "tracks",
                transport_factory, landing_path, crawl_id, **fetch_options)
    return Catalog.from_landed(read_landed(spark, landing_path))


def restart_crawl(spark: SparkSession, crawl_id: int, submissions: DataFrame, crawl_runs: DataFrame,
                  transport_factory: Callable[[], Transport], landing_path: str,
                  **fetch_options) -> Catalog:
    """Resume a stopped crawl: request only its backlog of submitted playlists.

    The backlog is the crawl's validly submitted playlists with no playlist
    response in the landing table for that crawl, so answered playlists are
    never requested again; albums and tracks then follow the usual rounds.
    """
    landed = read_landed(spark, landing_path)
    backlog = (crawl.crawl_restart_backlog(crawl_runs, crawl.submission_validation(submissions),
                                           submissions, landed)
               .filter(F.col("crawl_id") == crawl_id).select("playlist_id"))
    return live_enrichment(spark, backlog, transport_factory, landing_path, crawl_id, **fetch_options)
