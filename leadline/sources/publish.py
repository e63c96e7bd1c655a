"""Atomic publishing of mart versions.

A run writes its marts to a folder of its own (``<root>/runs/<run_id>/<mart>``)
and never touches earlier runs.  Publishing appends a one-row marker table
(``<root>/published/<run_id>``) only after every mart of the run is complete.
Readers resolve the latest marker and read that run's folders, so they always
see one complete run: a run that fails its checks, or stops half way, leaves
no marker and the previous marts stay current.  Nothing is renamed, which keeps
the scheme correct on object stores as well as on HDFS.

Every run leaves a record (``<root>/records/<run_id>``), so that runs can be told
apart by age whether they were published or not.  Runs that no reader needs any
more are expired: ``MartRuns`` deletes the marts of runs that it stored itself,
and ``expired_runs`` names all others for whoever owns the storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadline.sources.sinks import STORED_COMPRESSION

MARKER_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("published_at", T.TimestampType(), False),
    T.StructField("tables", T.ArrayType(T.StringType()), False),
])

RECORD_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("stored_at", T.TimestampType(), False),
])


def run_path(root: str, run_id: str, table: str) -> str:
    return f"{root.rstrip('/')}/runs/{run_id}/{table}"


def marker_path(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/published/{run_id}"


def publish(spark: SparkSession, root: str, run_id: str, tables: list[str]) -> None:
    """Make ``run_id``'s tables the current ones (call only after they are fully written)."""
    now = dt.datetime.now(dt.timezone.utc)
    marker = spark.createDataFrame([(run_id, now, list(tables))], MARKER_SCHEMA)
    marker.coalesce(1).write.mode("errorifexists").parquet(marker_path(root, run_id))


def store_and_publish(df: DataFrame, root: str, table: str, run_id: str) -> DataFrame:
    """Write ``df`` as a new version of ``table`` and make it current; returns the stored table.

    Replacing a stored table "as a whole" this way never exposes a partial
    write and never deletes the previous version.
    """
    spark = df.sparkSession
    path = run_path(root, run_id, table)
    df.write.mode("errorifexists").option("compression", STORED_COMPRESSION).parquet(path)
    publish(spark, root, run_id, [table])
    return spark.read.schema(df.schema).parquet(path)


def record_run(spark: SparkSession, root: str, run_id: str) -> None:
    """Note that a run stores marts under ``root``."""
    record = spark.createDataFrame([(run_id, dt.datetime.now(dt.timezone.utc))], RECORD_SCHEMA)
    record.coalesce(1).write.mode("errorifexists").parquet(f"{root.rstrip('/')}/records/{run_id}")


def _file_system(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def _read_notes(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    files, place = _file_system(spark, folder)
    return spark.read.schema(schema).parquet(f"{folder}/*") if files.exists(place) else spark.createDataFrame([], schema)


def published_runs(spark: SparkSession, root: str) -> DataFrame:
    """All publication markers (run_id, published_at, tables); empty when nothing was published."""
    return _read_notes(spark, f"{root.rstrip('/')}/published", MARKER_SCHEMA)


def expired_runs(spark: SparkSession, root: str, keep: int) -> DataFrame:
    """Recorded runs (run_id, stored_at) older than the ``keep``-th newest published one; none if fewer were published."""
    if keep < 1:
        raise ValueError("at least one published run must be kept")
    records = _read_notes(spark, f"{root.rstrip('/')}/records", RECORD_SCHEMA)
    newest = (records.join(published_runs(spark, root).select("run_id"), "run_id", "left_semi")
                     .orderBy(F.col("stored_at").desc(), F.col("run_id").desc()).limit(keep))
    oldest_kept = newest.agg(F.when(F.count(F.lit(1)) == keep, F.min(F.struct("stored_at", "run_id")))).first()[0]
    if oldest_kept is None:
        return records.limit(0)
    return records.where(F.struct("stored_at", "run_id") < F.struct(F.lit(oldest_kept.stored_at), F.lit(oldest_kept.run_id)))


class MartRuns:
    """Stored runs of a set of marts under ``root``, for a service that refreshes them again and again.

    Deletes nothing but the marts that this object stored.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._stored: dict[str, list[str]] = {}

    def store(self, run_id: str, marts: dict[str, DataFrame]) -> None:
        record_run(self.spark, self.root, run_id)
        self._stored[run_id] = []
        for name, mart in marts.items():
            mart.write.mode("errorifexists").parquet(run_path(self.root, run_id, name))
            self._stored[run_id].append(name)

    def publish(self, run_id: str) -> None:
        publish(self.spark, self.root, run_id, self._stored[run_id])

    def expire(self, keep: int) -> list[str]:
        """Delete the marts of expired runs, oldest first, and return their ids; run records and the current marts stay."""
        removed = []
        for run in expired_runs(self.spark, self.root, keep).orderBy("stored_at", "run_id").collect():
            tables = self._stored.pop(run.run_id, [])
            for name in tables:
                files, place = _file_system(self.spark, run_path(self.root, run.run_id, name))
                files.delete(place, True)
            removed += [run.run_id] if tables else []
        return removed


def current_run(spark: SparkSession, root: str, table: str | None = None) -> str | None:
    """The run readers should see: the latest published one (that holds ``table``, when given)."""
    runs = published_runs(spark, root)
    if table is not None:
        runs = runs.where(F.array_contains("tables", table))
    latest = (runs
              .orderBy(F.col("published_at").desc(), F.col("run_id").desc())
              .select("run_id").limit(1).collect())
    return latest[0]["run_id"] if latest else None


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The current published version of ``table``, or None before the first publish."""
    run_id = current_run(spark, root, table)
    if run_id is None:
        return None
    return spark.read.parquet(run_path(root, run_id, table))
