"""Sinks: named views, stored tables and lineage cuts.

Writers never replace an existing folder: a table is written once to a fresh
location, and readers are moved to it by ``leadline.sources.publish``.  That
keeps every stored version complete and makes reruns safe.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Stored layers are written once and read a few times, so a smaller file is worth a slower codec than Spark's default.
STORED_COMPRESSION = "zstd"


def layer_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a dataset under a name that SQL and later jobs can scan."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def table_sink(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Store a dataset as a complete table at a new ``path`` (fails if it exists)."""
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write compressed header CSV that keeps padding intact (Spark trims by default)."""
    (df.write.mode("errorifexists")
       .option("compression", "gzip")
       .option("header", True)
       .option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def persist_table(df: DataFrame, path: str) -> DataFrame:
    """Write a dataset to a new folder on shared storage and read it back, cutting its lineage.

    Used for datasets several later steps read (canonical leads, deduplicated
    conversions): they are computed once, and a lost executor re-reads files
    instead of recomputing the upstream shuffles.
    """
    df.write.mode("errorifexists").option("compression", STORED_COMPRESSION).parquet(path)
    spark: SparkSession = df.sparkSession
    return spark.read.schema(df.schema).parquet(path)


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Have a folder that this session made deleted when the session's process ends."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(place)


class WorkFolder:
    """Intermediate tables of one piece of work, in a new folder below ``root`` that is deleted when the work ends."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path, self._count = spark, f"{root.rstrip('/')}/{uuid.uuid4().hex}", 0

    def __enter__(self) -> WorkFolder:
        return self

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once, for several later steps to read."""
        self._count += 1
        return persist_table(df, f"{self.path}/{self._count}")

    def __exit__(self, *error) -> None:
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def persist_bucketed(df: DataFrame, path: str, key: str) -> DataFrame:
    """Like ``persist_table``, in as many buckets of ``key`` as the session has shuffle partitions.

    Joins and aggregations on the key then read the files as they lie, without
    a shuffle of this side.  Rows without a key share one bucket, so the key
    should rarely be NULL.  Spark keeps bucketing in its catalog only: the
    table has an entry there while it is opened, and the files stay.
    """
    spark: SparkSession = df.sparkSession
    buckets, name = int(spark.conf.get("spark.sql.shuffle.partitions")), f"bucketed_{uuid.uuid4().hex}"
    # Each bucket is written by one task, as one file.
    (df.repartition(buckets, key).write.mode("errorifexists").format("parquet")
       .option("path", path).option("compression", STORED_COMPRESSION)
       .bucketBy(buckets, key).sortBy(key).saveAsTable(name))
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored
