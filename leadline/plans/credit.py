"""How many contracts each lead source gets credit for, under four ways of giving it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadline.functions.status import DEFAULT_POLICY, StatusPolicy


def channel_credit_by_touch(canonical: DataFrame, attribution: DataFrame, policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """Converted contracts per source: as attributed, to the first touch, to the last, and in equal shares.

    The touches of a contract are all leads with its email created on or before
    signing.  Contracts and touches are never paired: both are counted per email
    and day, running totals over the days give each contract day its number of
    touches, and a touch collects its share of every contract day that follows.
    A placeholder address thus costs as many rows as it has days and sources.
    """
    source = F.coalesce("source", F.lit("unknown")).alias("source")
    leads = canonical.select("lead_id", F.col("email_normalized").alias("email"), F.col("created_date").alias("day"), source)
    touches = leads.where(F.col("lead_id").isNotNull() & F.col("email").isNotNull() & F.col("day").isNotNull())
    won = attribution.where(F.col("matched_lead_id").isNotNull() & policy.is_converted("status"))

    per_day = touches.groupBy("email", "day", "source").agg(
        F.count(F.lit(1)).alias("touches"), F.min("lead_id").alias("lowest"), F.max("lead_id").alias("highest"))
    signed = won.groupBy(F.col("email_normalized").alias("email"), F.col("signed_date").alias("day")).agg(
        F.count(F.lit(1)).alias("contracts"))
    # Each window takes in all rows of its last day, so a day's sources and contracts may come in any order.
    days = Window.partitionBy("email").orderBy("day")
    past, coming = days.rangeBetween(Window.unboundedPreceding, 0), days.rangeBetween(0, Window.unboundedFollowing)
    # Shuffled before the windows, so that what they compare is built afterwards and doesn't travel.
    shared = (per_day.unionByName(signed, allowMissingColumns=True).repartition("email")
                     .withColumns({"so_far": F.sum("touches").over(past),
                                   "first": F.min(F.when(F.col("touches") > 0, F.struct("day", "lowest", "source"))).over(past),
                                   "last": F.max(F.when(F.col("touches") > 0, F.struct("day", "highest", "source"))).over(past)})
                     .withColumn("share", F.coalesce(F.sum(F.col("contracts") / F.col("so_far")).over(coming), F.lit(0.0))))
    # A row is either a day's contracts, credited to the touches at both ends, or a source's touches on a day.
    ends = [F.struct(F.col(f"{end}.source").alias("source"), F.lit(f"{end}_touch").alias("rule"), F.col("contracts").cast("double").alias("credit"))
            for end in ("first", "last")]
    part = F.struct("source", F.lit("equal_shares").alias("rule"), (F.col("touches") * F.col("share")).alias("credit"))
    by_touch = shared.select(F.inline(F.when(F.col("contracts") > 0, F.array(*ends)).otherwise(F.array(part))))

    winners = won.groupBy(F.col("matched_lead_id").alias("lead_id")).agg(F.count(F.lit(1)).alias("contracts"))
    attributed = leads.join(winners, "lead_id", "left").select(
        "source", F.lit("attributed").alias("rule"), F.col("contracts").cast("double").alias("credit"))
    kinds = {"attributed": "long", "first_touch": "long", "last_touch": "long", "equal_shares": "double"}
    return attributed.unionByName(by_touch).groupBy("source").agg(*[
        F.coalesce(F.sum(F.when(F.col("rule") == name, F.col("credit"))), F.lit(0.0)).cast(kind).alias(name)
        for name, kind in kinds.items()])
