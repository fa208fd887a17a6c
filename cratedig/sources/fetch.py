"""Enrich a table of ids with one remote document each.

The fetch runs inside ``mapInPandas``: ids are de-duplicated and NULL ids
dropped before any request, then spread over ``partitions`` tasks, which is
also the bound on concurrent requests against the catalog's rate limit.  The
caller supplies the transport, created once per task, so credentials never
travel in columns or plans.  Only 429 answers are retried, up to
``max_attempts`` attempts in total, waiting ``Retry-After`` seconds (or the
default when the header is missing or not a number) between attempts and
never after the last one.  A transport I/O error (``OSError``) becomes a row
with no status; any other exception fails the task.

Each action re-runs the requests, so land the result once (write it, or
``checkpoint()`` it to the shared checkpoint folder) before using it twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCHED_SCHEMA = ("endpoint string, resource_id string, requested_at timestamp, attempts int, "
                  "status int, error string, body string, waited_s double")
FETCHED_COLUMNS = ["endpoint", "resource_id", "requested_at", "attempts", "status", "error", "body",
                   "waited_s"]


@dataclass
class Reply:
    """One HTTP answer from the transport."""

    status: int
    body: str | None = None
    retry_after: str | None = None


Transport = Callable[[str, str, dict], Reply]


def wait_for(retry_after: str | None, default_s: float) -> float:
    """Seconds to wait before retrying a 429: the header's digits, else the default."""
    text = (retry_after or "").strip()
    return float(text) if text.isdigit() and text.isascii() else float(default_s)


def fetch_one(transport: Transport, endpoint: str, resource_id: str, context: dict,
              max_attempts: int = 3, default_wait_s: float = 3.0,
              sleep: Callable[[float], None] = time.sleep) -> dict:
    """Request one resource, retrying only rate-limited answers."""
    import datetime as dt

    started = dt.datetime.now(dt.timezone.utc)
    waited = 0.0
    for attempt in range(1, max_attempts + 1):
        try:
            reply = transport(endpoint, resource_id, context)
        except OSError as exc:
            return dict(endpoint=endpoint, resource_id=resource_id, requested_at=started,
                        attempts=attempt, status=None, error=f"{type(exc).__name__}: {exc}",
                        body=None, waited_s=waited)
        if reply.status != 429 or attempt == max_attempts:
            return dict(endpoint=endpoint, resource_id=resource_id, requested_at=started,
                        attempts=attempt, status=reply.status, error=None, body=reply.body,
                        waited_s=waited)
        pause = wait_for(reply.retry_after, default_wait_s)
        sleep(pause)
        waited += pause
    raise AssertionError("unreachable")


def fetch_by_id(ids: DataFrame, endpoint: str, transport_factory: Callable[[], Transport],
                id_column: str = "resource_id", partitions: int = 8, max_attempts: int = 3,
                default_wait_s: float = 3.0,
                sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """One fetched response per distinct non-NULL id of ``ids``.

    Extra columns of ``ids`` (first row per id) are handed to the transport
    as request context.  Returns ``endpoint, resource_id, requested_at,
    attempts, status, error, body, waited_s``.
    """
    keyed = ids.withColumnRenamed(id_column, "resource_id").filter(F.col("resource_id").isNotNull())
    requests = keyed.dropDuplicates(["resource_id"]).repartition(partitions, "resource_id")
    columns = requests.columns

    def run(batches):
        transport = transport_factory()
        import pandas as pd

        for pdf in batches:
            rows = [fetch_one(transport, endpoint, rec["resource_id"], rec, max_attempts,
                              default_wait_s, sleep)
                    for rec in pdf[columns].to_dict("records")]
            yield pd.DataFrame(rows, columns=FETCHED_COLUMNS)

    return requests.mapInPandas(run, FETCHED_SCHEMA)
