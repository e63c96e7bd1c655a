"""A register of the files that streams have read, to notice when one was written again.

Spark's file source knows processed files by their path alone, so the new
content of a rewritten file would never be read.  Delivered files are final here:
a correction comes as a new file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.streaming.changelog import path_exists

FILE_SCHEMA = "path string, size long, changed_at timestamp"


class RewrittenFileError(RuntimeError):
    """A file has another size or date than when a stream read it."""


class FileRegister:
    """Path, size and date of the files in some input folders, kept in a folder of shared storage."""

    def __init__(self, spark: SparkSession, folder: str, inputs: list[str]):
        self.spark, self.folder, self.inputs = spark, folder, inputs

    def known(self) -> DataFrame:
        if not path_exists(self.spark, self.folder):
            return self.spark.createDataFrame([], FILE_SCHEMA)
        return self.spark.read.schema(FILE_SCHEMA).parquet(self.folder)

    def update(self) -> None:
        """Add new files; raises ``RewrittenFileError`` if a known one has changed.

        Only names, sizes and dates are listed; no file is read.
        """
        present = self.spark.read.format("binaryFile").load(self.inputs).select(
            "path", F.col("length").alias("size"), F.col("modificationTime").alias("changed_at"))
        known = self.known().select("path", F.struct("size", "changed_at").alias("before"))
        files = present.join(known, "path", "left").withColumn("now", F.struct("size", "changed_at")).where(~F.col("now").eqNullSafe(F.col("before")))
        changed = files.where(F.col("before").isNotNull()).select("path").limit(10).collect()
        if changed:
            raise RewrittenFileError("changed after they were read; deliver corrections as new files: " + ", ".join(r.path for r in changed))
        new = files.select("path", "size", "changed_at")
        if not new.isEmpty():
            new.coalesce(1).write.mode("append").parquet(self.folder)
