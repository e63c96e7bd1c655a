"""Rollups: contract status counts, activity spans and cohort rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.functions.calendar import month_bucket
from leadline.functions.numeric import safe_rate
from leadline.functions.status import DEFAULT_POLICY, StatusPolicy


def status_rollup(df: DataFrame, key: str | Column, status: str = "status", premium: str = "premium",
                  date: str = "signed_date", policy: StatusPolicy = DEFAULT_POLICY,
                  key_name: str | None = None) -> DataFrame:
    """Per key: conversion, active and pending counts, active premium sum and first conversion date.

    ``active_premium_sum`` is the sum of non-NULL active premiums and is NULL
    when there are none; callers decide whether that means 0.
    """
    s = F.col(status)
    converted, active, pending = policy.is_converted(s), policy.is_active(s), policy.is_pending(s)
    k = F.col(key) if isinstance(key, str) else key
    if key_name:
        k = k.alias(key_name)
    return df.groupBy(k).agg(
        F.count_if(converted).alias("conversion_count"),
        F.count_if(active).alias("active_contract_count"),
        F.count_if(pending).alias("pending_contract_count"),
        F.sum(F.when(active, F.col(premium))).alias("active_premium_sum"),
        F.min(F.when(converted, F.col(date))).alias("first_conversion_date"),
    )


def activity_span(df: DataFrame, key: str | Column, time: str, count_name: str = "row_count",
                  first_name: str = "first_date", last_name: str = "last_date", key_name: str | None = None) -> DataFrame:
    """Row count with the first and latest date per key."""
    k = F.col(key) if isinstance(key, str) else key
    if key_name:
        k = k.alias(key_name)
    return df.groupBy(k).agg(
        F.count(F.lit(1)).alias(count_name),
        F.min(time).alias(first_name),
        F.max(time).alias(last_name),
    )


def cohort_rate(df: DataFrame, time: str, dims: list[str], flag: str, total: str, unknown: str = "unknown",
                month_name: str = "lead_month", scale: int = 4) -> DataFrame:
    """Per month of ``time`` and NULL-filled ``dims``: rows, flagged rows, summed ``total`` and their rate.

    NULL dimension values become ``unknown`` and share a cell with literal
    ``unknown``; a NULL month is a cell of its own.  The rate is flagged rows
    over rows, rounded half away from zero.
    """
    keys = [month_bucket(time).alias(month_name)] + [F.coalesce(F.col(d), F.lit(unknown)).alias(d) for d in dims]
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lead_count"),
        F.count_if(F.col(flag)).alias("converted_lead_count"),
        F.coalesce(F.sum(total), F.lit(0)).cast("long").alias("conversion_count"),
    )
    return out.withColumn("conversion_rate", safe_rate("converted_lead_count", "lead_count", scale))
