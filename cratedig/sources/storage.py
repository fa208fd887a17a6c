"""Where jobs write their tables and checkpoints.

Written tables and checkpoints go to the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh folder of its own; a cluster session without it is an error, because a
machine-local folder does not survive the loss of an executor.

Folders may be plain paths or URIs of any store Spark can write to: all file
operations go through Hadoop's ``FileSystem``.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for a local session if missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder of the cluster")
    folder = tempfile.mkdtemp(prefix="cratedig-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def join(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def _at(spark: SparkSession, path: str):
    """The path and the file system that holds it."""
    there = spark._jvm.org.apache.hadoop.fs.Path(path)
    return there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), there


def exists(spark: SparkSession, path: str) -> bool:
    fs, there = _at(spark, path)
    return fs.exists(there)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, there = _at(spark, path)
    return fs.exists(there) and fs.getFileStatus(there).isDirectory()


def names(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names of what ``folder`` holds; nothing when it does not exist."""
    fs, there = _at(spark, folder)
    if not fs.exists(there):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(there))


def read_text(spark: SparkSession, path: str) -> str:
    fs, there = _at(spark, path)
    stream = fs.open(there)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create the file in one step: readers see all of it or nothing."""
    fs, there = _at(spark, path)
    _, draft = _at(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.rename(draft, there):
        raise FileExistsError(path)


def table_root(spark: SparkSession) -> str:
    """Folder for tables written by jobs, beside the checkpoints."""
    root = checkpoint_root(spark).rstrip("/")
    return join(root.rpartition("/")[0] if _is_spark_subdir(root) else root, "cratedig-tables")


def _is_spark_subdir(root: str) -> bool:
    # SparkContext.setCheckpointDir appends a per-application UUID folder.
    name = root.rpartition("/")[2]
    return len(name) == 36 and name.count("-") == 4


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for ``job`` run over the input at ``source``.

    The same job over the same input always writes to the same folder, so a
    re-run replaces its output instead of adding a second copy.
    """
    _, there = _at(spark, source)
    full = there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(there).toString()
    return join(table_root(spark), job, hashlib.sha1(full.encode()).hexdigest()[:12])


def materialized(spark: SparkSession, df: DataFrame, compression: str | None = None) -> DataFrame:
    """``df`` written once to the session's checkpoint folder and read back.

    Like ``checkpoint()``, but as Parquet: smaller, and Spark knows its size when
    it plans a join.  ``compression`` is a Parquet codec, by default the session's.
    """
    path = join(checkpoint_root(spark), f"table-{uuid.uuid4().hex}")
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


class Progress:
    """A durable marker of how far a job has come: numbered files, each written once; the newest counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _markers(self) -> list[str]:
        return [n for n in names(self.spark, self.path) if n.startswith("progress-") and n.endswith(".json")]

    def read(self) -> dict:
        markers = self._markers()
        return json.loads(read_text(self.spark, join(self.path, markers[-1]))) if markers else {}

    def write(self, **state: int) -> None:
        write_text(self.spark, join(self.path, f"progress-{len(self._markers()) + 1:08d}.json"), json.dumps(state))


class VersionedTable:
    """A table kept as numbered, immutable versions ``v00000001``, ``v00000002`` ...

    Writing never deletes: each write goes to a fresh version folder, and a
    version counts once Spark's commit wrote its ``_SUCCESS`` marker, so a
    write that dies midway leaves the previous version in force.  Readers
    take the newest committed version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _numbers(self) -> list[int]:
        return [int(name[1:]) for name in names(self.spark, self.path)
                if len(name) == 9 and name[0] == "v" and name[1:].isdigit()]

    def _folder(self, version: int) -> str:
        return join(self.path, f"v{version:08d}")

    def latest(self) -> int:
        """Newest committed version, 0 when there is none."""
        for version in reversed(self._numbers()):
            if exists(self.spark, join(self._folder(version), "_SUCCESS")):
                return version
        return 0

    def read(self, version: int | None = None):
        version = self.latest() if version is None else version
        return self.spark.read.parquet(self._folder(version)) if version else None

    def write(self, df, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as a new version; returns its number."""
        version = max(self._numbers(), default=0) + 1
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._folder(version))
        return version


class MergedTable:
    """A table that grows by merging batches, kept as a few runs that a reader folds into one.

    ``fold`` reduces rows to the ones that count (say, the newest per key).  Its result
    must not depend on their order or repetition, so that a merge done twice changes nothing.

    A merge writes its own batch as a new run.  Once more than ``FAN`` runs of like size have
    gathered, they are folded into one: a small batch leaves the large runs alone, and over n
    batches a row is rewritten about log(n) times.
    One small file names the runs in force, so a merge that dies midway changes nothing.
    """

    FAN = 4

    def __init__(self, spark: SparkSession, path: str, fold: Callable[[DataFrame], DataFrame]):
        self.fold = fold
        self.runs = VersionedTable(spark, join(path, "runs"))
        self.in_force = Progress(spark, join(path, "in_force"))

    def _folded(self, versions: list[int]) -> DataFrame:
        runs = [self.runs.read(version) for version in versions]
        return runs[0] if len(runs) == 1 else self.fold(reduce(DataFrame.unionByName, runs))

    def sizes(self) -> dict[int, int]:
        """Rows of each run in force, oldest run first."""
        return {int(version): rows for version, rows in self.in_force.read().items()}

    def merge(self, batch: DataFrame) -> None:
        sizes = self.sizes()
        version = self.runs.write(self.fold(batch))
        rows = self.runs.read(version).count()
        if sizes and not rows:
            return
        sizes[version] = rows
        alike, total = [], 0
        for run in reversed(sizes):
            if alike and sizes[run] >= 2 * total:
                break
            alike.append(run)
            total += sizes[run]
        if len(alike) > self.FAN:
            version = self.runs.write(self._folded(alike))
            sizes = {run: n for run, n in sizes.items() if run not in alike}
            sizes[version] = self.runs.read(version).count()
        self.in_force.write(**{str(run): n for run, n in sizes.items()})

    def read(self) -> DataFrame | None:
        """The table as of the last merge, None before the first."""
        sizes = self.sizes()
        return self._folded(list(sizes)) if sizes else None


class TableSet:
    """Tables that are published together: readers find all of one publication or all of the one before.

    Every table is first written as a new version; one small file then names the versions
    that belong together.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.published = Progress(spark, join(path, "published"))

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, join(self.path, name))

    def publish(self, tables: dict[str, DataFrame]) -> None:
        self.published.write(**{name: self._table(name).write(rows) for name, rows in tables.items()})

    def read(self) -> dict[str, DataFrame]:
        return {name: self._table(name).read(version) for name, version in self.published.read().items()}
