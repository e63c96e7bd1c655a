"""Exact quantiles of a large column without one task that holds all its values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadline.session import ensure_checkpoint_dir


def exact_quantiles(df: DataFrame, value: str, quantiles: dict[str, float]) -> DataFrame:
    """One row with a column per quantile of the non-NULL values, interpolated between neighbours; NULL without values.

    Values are counted, and the counts sorted over all tasks.  What each task
    holds in total tells where its first value stands among all, so every task
    finds by itself whether it holds a wanted position.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    spread = counts.repartitionByRange("v").withColumn("task", F.spark_partition_id()).checkpoint()
    # One row per task.
    tasks = spread.groupBy("task").agg(F.sum("n").alias("held"))
    every = Window.partitionBy(F.lit(0))
    before = every.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("task", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("first"), F.sum("held").over(every).alias("total"))
    up_to = Window.partitionBy("task").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = spread.withColumn("end", F.sum("n").over(up_to)).join(tasks, "task").withColumn("end", F.col("end") + F.col("first"))

    def at(position: Column) -> Column:
        return F.max(F.when((F.col("end") - F.col("n") <= position) & (position < F.col("end")), F.col("v")))

    found = []
    for name, share in quantiles.items():
        place = (F.col("total") - 1) * F.lit(share)
        found += [at(F.floor(place)).alias(f"{name}_low"), at(F.ceil(place)).alias(f"{name}_high"),
                  F.max(place - F.floor(place)).alias(f"{name}_part")]
    return placed.agg(*found).select(*[
        F.when(F.col(f"{name}_part") == 0, F.col(f"{name}_low"))
         .otherwise((1 - F.col(f"{name}_part")) * F.col(f"{name}_low") + F.col(f"{name}_part") * F.col(f"{name}_high"))
         .cast("double").alias(name) for name in quantiles])
