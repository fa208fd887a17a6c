"""Track details kept current by processing only newly landed responses.

Each run reads the records landed after the progress marker and up to its
cut-off (a pushed-down range filter on ``landed_at``), merges their ok
documents into a versioned table of current documents, recomputes track
details from that table and only then moves the marker.  Current documents
are chosen by ``requested_at``, so a record landing days late never replaces
a newer document.  A run that stops before moving the marker is simply
repeated: merging the same records again changes nothing.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.operators import responses
from cratedig.plans.catalog import Catalog
from cratedig.plans.upserts import _newest, landed_between, landing_months
from cratedig.sources import storage, tables
from cratedig.sources.storage import VersionedTable

CURRENT_COLUMNS = ["endpoint", "resource_id", "response_id", "crawl_id", "requested_at", "body"]


class IncrementalTrackDetails:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.marker = storage.Progress(spark, path)
        self.current = VersionedTable(spark, storage.join(path, "current"))
        self.details = VersionedTable(spark, storage.join(path, "track_details"))

    def progress(self) -> dict:
        """The last cut-off processed and its table version."""
        return self.marker.read() or {"landed_through": None, "version": 0}

    def run(self, raw: DataFrame, cutoff: int) -> DataFrame:
        """Process records landed after the marker and at or before ``cutoff``.

        Both are microseconds since 1970 in UTC, so a job that moves to a machine
        in another time zone neither skips nor repeats records.
        """
        since = self.progress()["landed_through"]
        if since is not None and cutoff <= since:
            return self.table()
        fresh = (responses.current_documents(responses.with_outcome(landed_between(raw, since, cutoff)), with_versions=False)
                 .select(*CURRENT_COLUMNS))
        old = self.current.read()
        merged = fresh if old is None else old.select(*CURRENT_COLUMNS).unionByName(fresh)
        version = self.current.write(
            _newest(merged, ["endpoint", "resource_id"], ["requested_at", "response_id"]))
        cat = Catalog.from_current(self.current.read(version))
        details_version = self.details.write(cat.details)
        self.marker.write(landed_through=cutoff, version=details_version)
        return self.table()

    def table(self) -> DataFrame:
        return self.details.read(self.progress()["version"])


def incremental_track_details(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the folder's track details up to date, one landing month at a time.

    The table and its progress marker stay in a folder of their own, so a later
    call only processes what has landed since, and a stopped call resumes.
    """
    raw = tables.responses(spark, folder)
    job = IncrementalTrackDetails(spark, storage.job_folder(spark, "incremental_track_details", folder))
    since = job.progress()["landed_through"]
    cutoffs = landing_months(raw, since)
    result = job.table() if since is not None else None
    for cutoff in cutoffs:
        result = job.run(raw, cutoff)
    return result
