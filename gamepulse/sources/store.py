"""Where jobs keep their outputs: run outputs, ledger, snapshots.

A :class:`Workspace` is a folder on shared storage. Every output goes to a new
folder, and short append-only logs tell which folders are valid: the ones that
make up a run's output, and the one of each core table in the current snapshot.
Nothing is changed in place, so a job that stops midway leaves the last good
state, and a snapshot can share the folders of tables, or of a table's years,
that didn't change.

Several jobs may write at once. Each adds its own files, and a snapshot can only
be published as the next one after that from which it was made: of two jobs that
start from the same snapshot, the second one is told to start again.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.schemas import FETCH_LEDGER


class SnapshotConflict(RuntimeError):
    """Another job has published a snapshot since this one was begun."""


@dataclass(frozen=True)
class Snapshot:
    """A published state of the core tables; version 0 is the empty one before the first."""

    version: int = 0
    tables: dict[str, str] = field(default_factory=dict)
    run: str | None = None


_MOVING = Lock()


def move_new(spark: SparkSession, source: str, target: str) -> bool:
    """Move a folder to a path that doesn't exist yet; False if it does.

    Of several jobs that move to the same path, one succeeds. That rests on the file system's
    rename, as in HDFS; for a local disk, the lock does it for the jobs of one driver.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    old, new = hadoop.Path(source), hadoop.Path(target)
    files = hadoop.FileContext.getFileContext(new.toUri(), spark._jsc.hadoopConfiguration())
    files.mkdir(new.getParent(), None, True)
    with _MOVING:
        try:
            files.rename(old, new, spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0))
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" in str(error.java_exception):
                return False
            raise
    return True


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet data at ``path``, or an empty frame if nothing was written yet."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


LOG = T.StructType([T.StructField("name", T.StringType()), T.StructField("run_month", T.StringType()),
                    T.StructField("folder", T.StringType()), T.StructField("replaces", T.BooleanType()),
                    T.StructField("written", T.LongType())])
PUBLISHED = T.StructType([T.StructField("version", T.IntegerType()), T.StructField("tables", T.MapType(T.StringType(), T.StringType())),
                          T.StructField("run", T.StringType())])


@dataclass
class Workspace:
    spark: SparkSession
    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    # -- run outputs
    def write_run(self, name: str, df: DataFrame, run_month: str, replaces: bool = True) -> None:
        """Write a run's rows of one output; they replace the run's earlier ones or add to them.

        The log entry that makes them valid comes last. An empty result replaces too.
        """
        folder = self.path("staging", name, f"run_month={run_month}", uuid.uuid4().hex)
        df.write.parquet(folder)
        self.log_run(name, run_month, folder, replaces)

    def log_run(self, name: str, run_month: str, folder: str, replaces: bool = True) -> None:
        """Make a written folder valid as, or as part of, a run's output."""
        entry = (name, run_month, folder, replaces, time.time_ns())
        self.spark.createDataFrame([entry], LOG).coalesce(1).write.parquet(self.path("staging", "log", uuid.uuid4().hex))

    def run_folders(self, name: str, run_month: str) -> list[str]:
        """The folders that make up a run's output."""
        log = read_if_exists(self.spark, self.path("staging", "log"), LOG)
        folders: list[str] = []
        for entry in log.where((F.col("name") == name) & (F.col("run_month") == run_month)).orderBy("written").collect():
            folders = [entry.folder] if entry.replaces else [*folders, entry.folder]
        return folders

    def newest_run(self, name: str) -> str | None:
        """The last run, in the order of their names, for which an output was written."""
        log = read_if_exists(self.spark, self.path("staging", "log"), LOG)
        return log.where(F.col("name") == name).agg(F.max("run_month")).first()[0]

    def read_run(self, name: str, schema: T.StructType, run_month: str) -> DataFrame:
        """The valid rows of a run's output; none if it was never written."""
        folders = self.run_folders(name, run_month)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    # -- ledger
    def ledger(self, base: DataFrame) -> DataFrame:
        """The base ledger table followed by the rows this workspace appended."""
        added = read_if_exists(self.spark, self.path("ledger"), FETCH_LEDGER)
        return base.select("run_month", "kind", "appid").unionByName(added)

    def append_ledger(self, rows: DataFrame) -> None:
        rows.select("run_month", "kind", "appid").write.parquet(self.path("ledger", uuid.uuid4().hex))

    # -- snapshots
    def new_table(self, name: str) -> str:
        """A new folder for one version of a core table."""
        return self.path("core", name, uuid.uuid4().hex)

    def publish(self, tables: dict[str, str], base: Snapshot, run: str | None = None) -> Snapshot:
        """Make these folders the snapshot after `base`, which merges `run` if given.

        Raises SnapshotConflict if `base` isn't the current one any more.
        """
        new, entry = Snapshot(base.version + 1, tables, run), self.path("core", "entries", uuid.uuid4().hex)
        self.spark.createDataFrame([(new.version, tables, run)], PUBLISHED).coalesce(1).write.parquet(entry)
        if not move_new(self.spark, entry, self.path("core", "published", f"{new.version:08d}")):
            raise SnapshotConflict(f"snapshot {new.version} exists already")
        return new

    def snapshots(self) -> DataFrame:
        """All published snapshots: version, tables, run."""
        return read_if_exists(self.spark, self.path("core", "published"), PUBLISHED)

    def snapshot(self) -> Snapshot:
        """The latest snapshot."""
        row = self.snapshots().orderBy(F.desc("version")).first()
        return Snapshot(row.version, row.tables, row.run) if row else Snapshot()

    def current_snapshot(self) -> dict[str, str] | None:
        """The folders of the latest snapshot, or None."""
        return self.snapshot().tables or None
