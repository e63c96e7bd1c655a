"""The published marts: per lead, per month/vertical/source cohort, and per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.functions.status import DEFAULT_POLICY, StatusPolicy
from leadline.operators.metrics import activity_span, cohort_rate, status_rollup

LEAD_MART_COLUMNS = ("lead_id", "customer_id", "vertical", "source", "region", "created_date", "conversion_count",
                     "has_conversion", "active_contract_count", "pending_contract_count", "total_active_premium",
                     "first_conversion_date", "lead_was_duplicated", "lead_has_attribute_conflict")
KPI_COLUMNS = ("lead_month", "vertical", "source", "lead_count", "converted_lead_count", "conversion_count",
               "conversion_rate")
CUSTOMER_MART_COLUMNS = ("customer_id", "lead_count", "conversion_count", "active_contract_count",
                         "pending_contract_count", "total_active_premium", "has_active_contract",
                         "first_lead_date", "latest_lead_date")


def lead_conversion_mart(canonical: DataFrame, attribution: DataFrame, policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every canonical lead with the contracts attributed to it.

    Contracts are rolled up per matched lead *before* the join, so the join is
    one-to-one and a lead with many contracts never multiplies rows.
    Unmatched contracts belong to no lead.
    """
    rollup = status_rollup(attribution.where(F.col("matched_lead_id").isNotNull()), "matched_lead_id",
                           policy=policy, key_name="__lead_id")
    joined = canonical.join(rollup, canonical["lead_id"] == rollup["__lead_id"], "left")
    conversions = F.coalesce(F.col("conversion_count"), F.lit(0)).cast("long")
    return joined.select(
        "lead_id",
        F.col("email_normalized").alias("customer_id"),
        "vertical", "source", "region", "created_date",
        conversions.alias("conversion_count"),
        (conversions > 0).alias("has_conversion"),
        F.coalesce(F.col("active_contract_count"), F.lit(0)).cast("long").alias("active_contract_count"),
        F.coalesce(F.col("pending_contract_count"), F.lit(0)).cast("long").alias("pending_contract_count"),
        F.coalesce(F.col("active_premium_sum"), F.lit(0.0)).alias("total_active_premium"),
        "first_conversion_date",
        F.col("was_duplicated").alias("lead_was_duplicated"),
        F.col("has_attribute_conflict").alias("lead_has_attribute_conflict"),
    )


def monthly_conversion_kpi(lead_mart: DataFrame, sort: bool = True) -> DataFrame:
    """Leads, converted leads, conversions and rate per lead month, vertical and source.

    Sorted by month (NULL month last), vertical and source.
    """
    out = cohort_rate(lead_mart, "created_date", ["vertical", "source"], "has_conversion", "conversion_count")
    out = out.select(*KPI_COLUMNS)
    if sort:
        out = out.orderBy(F.col("lead_month").asc_nulls_last(), F.col("vertical").asc_nulls_last(),
                          F.col("source").asc_nulls_last())
    return out


def customer_mart(canonical: DataFrame, conversions: DataFrame, policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per normalized email: lead and contract counts, active premium and lead dates.

    Independent of attribution: every deduplicated contract counts for its own
    email.  Both sides are aggregated before a full outer join on the email;
    NULL emails do not pair, so each side may add one row with a NULL id.
    """
    lead_side = activity_span(canonical, "email_normalized", "created_date", "lead_count", "first_lead_date",
                              "latest_lead_date", key_name="__lead_email")
    contract_side = status_rollup(conversions, "email_normalized", policy=policy, key_name="__contract_email")
    joined = lead_side.join(contract_side, lead_side["__lead_email"] == contract_side["__contract_email"], "full")
    active = F.coalesce(F.col("active_contract_count"), F.lit(0)).cast("long")
    return joined.select(
        F.coalesce(F.col("__lead_email"), F.col("__contract_email")).alias("customer_id"),
        F.coalesce(F.col("lead_count"), F.lit(0)).cast("long").alias("lead_count"),
        F.coalesce(F.col("conversion_count"), F.lit(0)).cast("long").alias("conversion_count"),
        active.alias("active_contract_count"),
        F.coalesce(F.col("pending_contract_count"), F.lit(0)).cast("long").alias("pending_contract_count"),
        F.when(active == 0, F.lit(0.0)).otherwise(F.col("active_premium_sum")).alias("total_active_premium"),
        (active > 0).alias("has_active_contract"),
        "first_lead_date", "latest_lead_date",
    )
