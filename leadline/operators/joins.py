"""Joins used by attribution and profiling.

The as-of family (``asof_join``, ``count_prior_matches``) answers "what is the
latest / how many right rows with the same key lie on or before this left
row's date".  A join followed by ranking would emit every earlier pair for a
key, which is quadratic in a busy key's rows (a placeholder email can hold a
tenth of all rows).  Instead both sides are shuffled once, by key and with few
columns, and reduced to one row per (key, day) where they arrive; a running window
per key walks only those reduced rows.  A key's window therefore holds at most one row per
distinct day on each side - bounded by the calendar, not by the data volume -
and the result is joined back on (key, day), which spreads a hot key over as
many partitions as it has days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validated_key_join(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                       confirm: list[tuple[str, str]], fact_time: str, dim_time: str,
                       how: str = "left") -> DataFrame:
    """Equi-join on a claimed key, kept only when confirming columns agree and chronology holds.

    ``confirm`` lists ``(fact_col, dim_col)`` pairs that must be equal (NULL
    never confirms); the dim row's ``dim_time`` must be on or before the fact
    row's ``fact_time``.  ``dim`` columns must not collide with ``facts``.

    Rows meet by the claimed key alone, so a ``dim`` stored in buckets of it is not
    shuffled: Spark would take further equalities for keys, but not these ranges.
    """
    cond = facts[fact_key] == dim[dim_key]
    for f_col, d_col in confirm:
        cond = cond & (facts[f_col] <= dim[d_col]) & (facts[f_col] >= dim[d_col])
    cond = cond & (dim[dim_time] <= facts[fact_time])
    return facts.join(dim, cond, how)


def mark_exists(left: DataFrame, right: DataFrame, left_col: Column | str, right_col: str, flag: str) -> DataFrame:
    """Add a boolean ``flag``: does the left value occur among ``right_col``'s non-NULL values.

    The right side is reduced to distinct values first (a partial aggregate), so
    the join is at most one match per left row; NULL is never found.
    """
    lc = F.col(left_col) if isinstance(left_col, str) else left_col
    keys = right.select(F.col(right_col).alias("__key")).where(F.col("__key").isNotNull()).distinct() \
                .withColumn("__found", F.lit(True))
    return (left.join(keys, lc == keys["__key"], "left")
                .withColumn(flag, F.coalesce(F.col("__found"), F.lit(False)))
                .drop("__key", "__found"))


def _running_scan(left: DataFrame, by: str, left_time: str, right: DataFrame, right_by: str, right_time: str,
                  value: Column, reduce: Callable[[str], Column], running: Column) -> DataFrame:
    """Per key, carry what the right rows say forward in time onto the days of left rows: (__by, __t, __found).

    Both sides are reduced to one row per key and day together: ``__v``, the
    ``value`` of the right rows of that day by ``reduce``, and whether a left row asks for
    the day.  ``running`` is computed over the days up to and including each one.
    """
    def days(df: DataFrame, key: str, time: str, v: Column, asked: bool) -> DataFrame:
        return df.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
            F.col(key).alias("__by"), F.col(time).alias("__t"), v.alias("__v"), F.lit(asked).alias("__asked"))

    none = F.lit(None).cast(right.select(value.alias("v")).schema["v"].dataType)
    per_day = (days(right, right_by, right_time, value, False).unionByName(days(left, by, left_time, none, True))
               .repartition("__by").groupBy("__by", "__t").agg(reduce("__v").alias("__v"), F.max("__asked").alias("__asked")))
    w = Window.partitionBy("__by").orderBy("__t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("__found", running.over(w)).where("__asked").select("__by", "__t", "__found")


def asof_join(left: DataFrame, right: DataFrame, by: str, left_time: str, right_time: str, right_id: str,
              out_id: str, out_time: str, right_by: str | None = None) -> DataFrame:
    """Backward, inclusive, unbounded as-of match.

    For each left row, the right row with the same ``by`` value whose
    ``right_time`` is the latest on or before ``left_time``; ties on the time go
    to the highest ``right_id``.  Right rows with a NULL key, time or id never
    match, and NULL left keys or times find nothing.  Adds ``out_id`` and
    ``out_time`` (NULL when nothing matches).
    """
    rb = right_by or by
    dated = F.when(F.col("__v").isNotNull(), F.struct(F.col("__t").alias("time"), F.col("__v").alias("id")))
    found = _running_scan(left, by, left_time, right, rb, right_time, F.col(right_id), F.max, F.last(dated, ignorenulls=True))
    found = found.select(F.col("__by").alias("__fby"), F.col("__t").alias("__ft"),
                         F.col("__found.id").alias(out_id), F.col("__found.time").alias(out_time))
    joined = left.join(found, (left[by] == found["__fby"]) & (left[left_time] == found["__ft"]), "left")
    return joined.drop("__fby", "__ft")


def count_prior_matches(left: DataFrame, right: DataFrame, by: str, left_time: str, right_time: str,
                        out_count: str, right_by: str | None = None) -> DataFrame:
    """Count right rows with the same ``by`` and ``right_time`` on or before each left row's time.

    Repeated right rows count; a NULL key or time on either side counts 0.
    Adds ``out_count`` (never NULL).
    """
    rb = right_by or by
    found = _running_scan(left, by, left_time, right, rb, right_time, F.lit(1).cast("long"), F.sum, F.sum("__v"))
    found = found.select(F.col("__by").alias("__fby"), F.col("__t").alias("__ft"), F.col("__found").alias("__cnt"))
    joined = left.join(found, (left[by] == found["__fby"]) & (left[left_time] == found["__ft"]), "left")
    return joined.withColumn(out_count, F.coalesce(F.col("__cnt"), F.lit(0)).cast("long")) \
                 .drop("__fby", "__ft", "__cnt")


def count_matches(left: DataFrame, right: DataFrame, left_key: str, right_key: str, out_count: str) -> DataFrame:
    """Count right rows sharing each left row's key (0 when none, NULL keys match nothing)."""
    counts = (right.where(F.col(right_key).isNotNull())
                   .groupBy(F.col(right_key).alias("__rk")).agg(F.count(F.lit(1)).alias("__cnt")))
    joined = left.join(counts, left[left_key] == counts["__rk"], "left")
    return joined.withColumn(out_count, F.coalesce(F.col("__cnt"), F.lit(0)).cast("long")).drop("__rk", "__cnt")
