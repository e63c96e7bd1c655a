"""Approximate profiling for dashboards and very large inputs.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1 %
  relative standard deviation, well inside a 5 % tolerance.
* Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``),
  whose rank error is 1/accuracy of the group size and which always returns a
  value present in the data.
* Heavy hitters are found in two passes: a frequent-items sketch of fixed size
  (``approx_top_k``) names the candidates, which are then counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.functions.calendar import month_bucket
from leadline.functions.text import normalize_text

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000


def approx_distinct_by_month(staged_leads: DataFrame) -> DataFrame:
    """Per lead month: exact row count and estimated distinct normalized emails."""
    return staged_leads.groupBy(month_bucket("created_date").alias("lead_month")).agg(
        F.count(F.lit(1)).alias("lead_rows"),
        F.approx_count_distinct("email_normalized", DISTINCT_RSD).alias("approx_customers"),
    )


def approx_lag_quantiles(matched: DataFrame) -> DataFrame:
    """Per (vertical, match_method): exact n and approximate lag quantiles (values present in the data)."""
    lag = F.col("days_to_conversion")
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (matched.groupBy("vertical", "match_method")
                   .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
                   .select("vertical", "match_method", "n",
                           F.col("__q")[0].cast("long").alias("p50"), F.col("__q")[1].cast("long").alias("p90"),
                           F.col("__q")[2].cast("long").alias("p99")))


def approx_column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw column: exact rows and NULLs, estimated distinct non-NULL values."""
    frames = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                     *[F.struct(F.count_if(F.col(c).isNull()).alias("nulls"),
                                F.approx_count_distinct(c, DISTINCT_RSD).alias("distinct")).alias(c) for c in cols])
        long = agg.unpivot("__rows", cols, "column_name", "__s")
        frames.append(long.select(F.lit(name).alias("table_name"), "column_name", F.col("__rows").alias("rows"),
                                  F.col("__s.nulls").alias("null_count"),
                                  F.col("__s.distinct").alias("approx_distinct")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def frequent_values(df: DataFrame, col: str, share: float) -> DataFrame:
    """Every non-NULL value of ``col`` holding at least ``share`` of all rows, with its exact row count."""
    values = df.select(F.col(col).alias("value"))
    # At most 1 / share values can reach the threshold; twice as many candidates leave room for the sketch's error.
    listed, tracked = math.ceil(2 / share), math.ceil(50 / share)
    top = values.where(F.col("value").isNotNull()).agg(F.expr(f"approx_top_k(value, {listed}, {tracked})").alias("top"))
    candidates = top.select(F.explode("top.item").alias("value"))
    total = df.agg(F.count(F.lit(1))).scalar()
    counted = values.join(candidates, "value", "left_semi").groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(F.col("rows") >= F.lit(share) * total)


def approx_frequent_emails(leads: DataFrame, share: float = 0.005) -> DataFrame:
    """Normalized emails holding at least ``share`` of all raw lead rows (NULL emails count in the total)."""
    emails = leads.select(normalize_text("email").alias("email_normalized"))
    found = frequent_values(emails, "email_normalized", share)
    return found.select(F.col("value").alias("email_normalized"), F.col("rows").alias("approx_rows"))
