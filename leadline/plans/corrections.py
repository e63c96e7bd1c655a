"""Corrected export files: a new revision takes the place of the rows of the old one, and the raw layer keeps both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REVISION = "revision"


def add_revision(raw: DataFrame, corrected: DataFrame) -> DataFrame:
    """The raw layer with the rows of corrected files as their next revision; rows without one are the first.

    A correction equal to the revision before it still counts as one.
    """
    raw = raw if REVISION in raw.columns else raw.withColumn(REVISION, F.lit(0))
    known = raw.groupBy(F.col("source_file").alias("__file")).agg(F.max(REVISION).alias("__last"))
    next_one = F.coalesce(F.col("__last") + 1, F.lit(0))
    revised = corrected.join(known, F.col("source_file") == F.col("__file"), "left").withColumn(REVISION, next_one)
    return raw.unionByName(revised.drop("__file", "__last"))


def latest_revisions(raw: DataFrame) -> DataFrame:
    """The rows that count: those of the last revision of each file.

    There is one last revision per file, so they are sent to the rows and no row is shuffled.
    """
    last = raw.groupBy(F.col("source_file").alias("__file")).agg(F.max(REVISION).alias("__last"))
    return raw.join(F.broadcast(last), (F.col("source_file") == F.col("__file")) & (F.col(REVISION) == F.col("__last"))).drop("__file", "__last", REVISION)
