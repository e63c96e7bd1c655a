"""Keyed tables maintained from streaming micro-batches.

A micro-batch writes the *changed* rows of each table it maintains into fresh
folders (``<table>/data/batch=<id>/attempt=<token>``) and then one commit
marker for the whole batch (``<root>/_commits/batch=<id>/attempt=<token>``).
Readers only see folders whose batch and attempt are committed (the first
committed attempt of a batch wins) and keep, per key, the change of the latest
batch; a change flagged ``__deleted`` removes its key.  A batch replayed after
a restart finds its marker and is skipped, so no change is ever applied
twice, and a batch that stopped half way leaves no marker and is invisible.
Every few batches a table is compacted: its current rows are written as a
snapshot (visible once its own marker exists), and reads start from the
newest snapshot plus the committed changes after it, so the work of a read
stays proportional to the table rather than to its whole history.  Nothing
is rewritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadline.sources.sinks import STORED_COMPRESSION

DELETED = "__deleted"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return [entry.getPath().getName() for entry in found]


def new_attempt() -> str:
    return "a" + uuid.uuid4().hex


class CommitLog:
    """Markers of committed micro-batches under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root.rstrip('/')}/_commits"

    def committed(self) -> DataFrame:
        """(batch, attempt) of every committed batch, first attempt per batch."""
        schema = T.StructType([T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())])
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        markers = self.spark.read.parquet(self.path).select(F.col("batch").cast("long"), F.col("attempt").cast("string"))
        return markers.groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def is_committed(self, batch_id: int) -> bool:
        return self.committed().where(F.col("batch") == batch_id).limit(1).count() > 0

    def commit(self, batch_id: int, attempt: str) -> None:
        marker = self.spark.createDataFrame([(batch_id,)], "batch_id long")
        marker.coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/batch={batch_id}/attempt={attempt}")


class ChangeLogTable:
    """A keyed table whose rows are the latest committed change per key."""

    def __init__(self, spark: SparkSession, root: str, name: str, keys: list[str], schema: T.StructType,
                 log: CommitLog):
        self.spark, self.keys, self.schema, self.log = spark, list(keys), schema, log
        self.path = f"{root.rstrip('/')}/{name}"

    def write(self, changes: DataFrame, batch_id: int, attempt: str, deleted: bool = False) -> DataFrame:
        """Store the changed rows of a batch and return them; readers see them once the batch is committed."""
        path = f"{self.path}/data/batch={batch_id}/attempt={attempt}"
        out = changes.select(*[F.col(f.name) for f in self.schema.fields])
        out = out.withColumn(DELETED, F.lit(deleted))
        out.write.mode("errorifexists").option("compression", STORED_COMPRESSION).parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)

    def delete(self, keys: DataFrame, batch_id: int, attempt: str) -> None:
        """Write tombstones for ``keys`` (a DataFrame of the key columns)."""
        filler = [F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields if f.name not in self.keys]
        rows = keys.select(*self.keys, *filler)
        rows.select(*[f.name for f in self.schema.fields]).withColumn(DELETED, F.lit(True)) \
            .write.mode("errorifexists").parquet(f"{self.path}/data/batch={batch_id}/attempt={attempt}__deleted")

    def _latest_snapshot(self) -> tuple[int, str] | None:
        """(batch, attempt) of the newest committed snapshot, if any (a one-row metadata read)."""
        markers = f"{self.path}/_snapshots"
        if not path_exists(self.spark, markers):
            return None
        rows = (self.spark.read.parquet(markers)
                .select(F.col("batch").cast("long"), F.col("attempt").cast("string"))
                .groupBy("batch").agg(F.min("attempt").alias("attempt"))
                .orderBy(F.col("batch").desc()).limit(1).collect())
        return (rows[0]["batch"], rows[0]["attempt"]) if rows else None

    def compact(self, attempt: str) -> None:
        """Store the current table as a snapshot so later reads skip the changes it covers.

        The snapshot is written to a fresh folder and becomes visible only with
        its marker, so a stopped compaction is simply ignored.
        """
        last = self.log.committed().agg(F.max("batch")).first()[0]
        snap = self._latest_snapshot()
        if last is None or (snap is not None and snap[0] >= last):
            return
        snapshot = self.current().write.mode("errorifexists").option("compression", STORED_COMPRESSION)
        snapshot.parquet(f"{self.path}/snapshot/batch={last}/attempt={attempt}")
        marker = self.spark.createDataFrame([(last,)], "batch_id long")
        marker.coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/_snapshots/batch={last}/attempt={attempt}")

    def is_empty(self) -> bool:
        """Whether no batch was ever committed."""
        return not path_exists(self.spark, self.log.path)

    def current(self) -> DataFrame:
        """The table as of the last committed batch: latest snapshot plus the committed changes after it.

        A snapshot or a batch holds each key once, so one of them alone is read as it lies, without a shuffle.
        """
        if self.is_empty():
            # The limit tells Spark that there are no rows, so joins with them are left out of its plans.
            return self.spark.createDataFrame([], self.schema).limit(0)
        payload = [f.name for f in self.schema.fields if f.name not in self.keys]
        cols = [f.name for f in self.schema.fields]
        parts = []
        snap = self._latest_snapshot()
        if snap is not None:
            base = self.spark.read.schema(self.schema).parquet(f"{self.path}/snapshot/batch={snap[0]}/attempt={snap[1]}")
            parts.append(base.select(*cols, F.lit(snap[0]).cast("long").alias("batch"), F.lit(False).alias(DELETED)))
        batches = [int(name.removeprefix("batch=")) for name in folder_names(self.spark, f"{self.path}/data") if name.startswith("batch=")]
        later = [batch for batch in batches if snap is None or batch > snap[0]]
        if later:
            data = self.spark.read.parquet(f"{self.path}/data")
            data = data.withColumn("attempt", F.regexp_replace(F.col("attempt").cast("string"), "__deleted$", "")) \
                       .withColumn("batch", F.col("batch").cast("long"))
            if snap is not None:
                data = data.where(F.col("batch") > F.lit(snap[0]))
            visible = data.join(self.log.committed(), ["batch", "attempt"], "left_semi")
            parts.append(visible.select(*cols, "batch", DELETED))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        if len(later) + (snap is not None) == 1:
            return rows.where(~F.col(DELETED)).select(*cols)
        latest = rows.groupBy(*self.keys).agg(
            F.max(F.struct(F.col("batch"), F.col(DELETED), *[F.col(c) for c in payload])).alias("__s"))
        live = latest.where(~F.col(f"__s.{DELETED}"))
        return live.select(*[F.col(k) for k in self.keys], *[F.col(f"__s.{c}").alias(c) for c in payload]) \
                   .select(*cols)

    def current_for(self, keys: DataFrame) -> DataFrame:
        """Current rows of the given keys (NULL keys match NULL keys)."""
        cur = self.current()
        renamed = keys.select(*[F.col(k).alias(f"__k_{k}") for k in self.keys]).distinct()
        cond = None
        for k in self.keys:
            c = cur[k].eqNullSafe(renamed[f"__k_{k}"])
            cond = c if cond is None else cond & c
        return cur.join(renamed, cond, "left_semi")
