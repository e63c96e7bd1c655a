"""How customers shop: the episodes in which they ask for offers, and how long they take to sign."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def shopping_episodes(lead_mart: DataFrame, gap_days: int = 30) -> DataFrame:
    """A customer's leads joined into episodes: a new one begins more than ``gap_days`` after the lead before.

    Leads are shuffled once, by customer, and reduced to one row per customer and day
    where they arrive, so the window walks no more rows of an address that
    thousands share than the days on which it occurs.
    """
    days = (lead_mart.where(F.col("customer_id").isNotNull() & F.col("created_date").isNotNull())
            .select("customer_id", "created_date", "lead_id", "vertical", "source", "conversion_count", "first_conversion_date")
            .repartition("customer_id").groupBy("customer_id", "created_date").agg(
                F.count(F.lit(1)).alias("leads"), F.collect_set("vertical").alias("verticals"),
                F.min(F.struct(F.col("lead_id").isNull().alias("unnamed"), "lead_id", "source")).alias("first_lead"),
                F.sum("conversion_count").alias("conversions"), F.min("first_conversion_date").alias("first_conversion")))
    order = Window.partitionBy("customer_id").orderBy("created_date")
    starts = F.coalesce(F.datediff("created_date", F.lag("created_date").over(order)) > gap_days, F.lit(True))
    numbered = days.withColumn("starts", starts).withColumn("episode", F.count_if("starts").over(order))
    return numbered.groupBy("customer_id", "episode").agg(
        F.min("created_date").alias("first_lead_date"), F.max("created_date").alias("last_lead_date"),
        F.sum("leads").alias("lead_count"),
        F.size(F.array_distinct(F.flatten(F.collect_list("verticals")))).cast("long").alias("vertical_count"),
        F.min_by("first_lead", "created_date")["source"].alias("entry_source"),
        F.sum("conversions").alias("conversion_count"), F.min("first_conversion").alias("first_conversion_date")).drop("episode")


def conversion_curve_by_source(lead_mart: DataFrame, observed_until: dt.date) -> DataFrame:
    """Per lead source and number of days: the probability that a lead has converted by then.

    A lead counts only for the days on which it was observed (the product-limit
    estimate), so leads that came last week don't lower the rate of later days.
    """
    end = F.when(F.col("has_conversion"), F.col("first_conversion_date")).otherwise(F.lit(observed_until))
    spans = lead_mart.select(F.coalesce("source", F.lit("unknown")).alias("source"), "has_conversion",
                             F.datediff(end, "created_date").cast("long").alias("days")).where(F.col("days") >= 0)
    per_day = spans.groupBy("source", "days").agg(F.count(F.lit(1)).alias("leads"), F.count_if("has_conversion").alias("converted"))
    order = Window.partitionBy("source").orderBy("days")
    from_here = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = per_day.withColumn("at_risk", F.sum("leads").over(from_here)).where(F.col("converted") > 0)
    not_yet = F.product(1 - F.col("converted") / F.col("at_risk")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.select("source", "days", "at_risk", "converted", (1 - not_yet).alias("conversion_probability"))
