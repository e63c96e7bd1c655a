"""Stable shards for documents by jump consistent hashing.

A row's shard follows from its key and the number of shards alone: no table of
a hash ring is kept, any worker can compute it, and when a shard is appended
only the rows that now belong to it move.  The published algorithm draws its
random numbers from a 64-bit linear congruential generator; SQL integers do
not wrap around, so each draw here is a hash of the key and the shard reached
so far, which is just as uniform and equally repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts of a shard in which rows are numbered side by side.
SLICES = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """Shard (0 to ``shards`` - 1) of a key of any type; NULL is a key like any other.

    Starting in shard 0, the key jumps to ever higher shards, from shard b to
    floor((b + 1) / r) with r drawn evenly from (0, 1], and stays in the last
    one that exists.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11) + F.lit(1)) / F.lit(float(1 << 53))
        return F.when(state["next"] < shards, F.struct(
            state["next"].alias("shard"),
            F.least(F.floor((state["next"] + 1) / draw), F.lit(shards)).cast("bigint").alias("next"))).otherwise(state)

    def jumps(start: Column, most: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(most)), start, jump)

    start = F.struct(F.lit(0).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next"))
    # A key jumps about ln(shards) times; the rare one that is not done after a few dozen goes on.
    few = min(shards, 4 * shards.bit_length() + 8)
    state = jumps(start, few)
    if few < shards:
        state = F.when(state["next"] < shards, jumps(state, shards)).otherwise(state)
    return state["shard"].cast("int")


def assign_shards(rows: DataFrame, key_col: str, shards: int, slices: int = SLICES) -> DataFrame:
    """``rows`` with their ``shard`` and a ``slot``, which numbers a shard's rows from 0 without gaps.

    Existing columns of these names are replaced.  Rows are numbered within
    slices of a shard, chosen by a hash of the whole row, and each slice starts
    where the slices before it end, so no task sees a whole shard.  Rows that
    repeat a key share its shard and get slots of their own.
    """
    rows = rows.drop("shard", "slot")
    columns = rows.columns
    placed = rows.withColumns({"shard": jump_shard(F.col(key_col), shards),
                               "__slice": F.pmod(F.xxhash64(*columns), F.lit(slices)).cast("int")})
    sizes = placed.groupBy("shard", "__slice").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("shard").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    # At most shards * slices small rows, whatever the input holds.
    starts = sizes.select("shard", "__slice", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    within = Window.partitionBy("shard", "__slice").orderBy(*columns)
    return (placed.withColumn("slot", F.row_number().over(within) - F.lit(1).cast("bigint"))
                  .join(starts, ["shard", "__slice"])
                  .select(*columns, "shard", (F.col("slot") + F.col("__start")).alias("slot")))


def write_shards(rows: DataFrame, key_col: str, shards: int, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``rows`` to a new folder with one sub-folder per shard, in files of bounded length."""
    (rows.withColumn("shard", jump_shard(F.col(key_col), shards))
         .repartition("shard", F.pmod(F.xxhash64(*rows.columns), F.lit(16)))
         .write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path))
