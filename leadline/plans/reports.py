"""Analytical reports on top of the attribution and the marts.

Each report first reduces its input with a grouped aggregation (partially
aggregated before the shuffle) and only then applies windows or ranking, so
windows run over a few rows per group (months, sources) rather than over
leads or contracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadline.functions.calendar import month_bucket, months_between_buckets
from leadline.functions.numeric import safe_rate
from leadline.functions.status import DEFAULT_POLICY, StatusPolicy
from leadline.functions.text import normalize_text
from leadline.plans.resolution import LEAD_ATTRIBUTES

UNKNOWN = "unknown"


def _unknown(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(UNKNOWN)).alias(col)


def attribution_mix_by_month(attribution: DataFrame) -> DataFrame:
    """Contracts per signing month and match method, with the method's share of the month."""
    cells = (attribution.groupBy(month_bucket("signed_date").alias("signed_month"), "match_method")
                        .agg(F.count(F.lit(1)).alias("contracts")))
    month_total = F.sum("contracts").over(Window.partitionBy("signed_month"))
    return cells.withColumn("share", F.col("contracts") / month_total)


def _matched_with_lead(attribution: DataFrame, canonical: DataFrame, policy: StatusPolicy) -> DataFrame:
    leads = canonical.where(F.col("lead_id").isNotNull()).select(
        F.col("lead_id").alias("__lid"), F.col("vertical").alias("lead_vertical"),
        F.col("created_date").alias("lead_created"))
    matched = attribution.where(F.col("matched_lead_id").isNotNull() & policy.is_converted("status"))
    return matched.join(leads, matched["matched_lead_id"] == leads["__lid"], "left")


def conversion_lag_quantiles(attribution: DataFrame, canonical: DataFrame,
                             policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """Exact lag quantiles (linear interpolation) per matched lead's vertical and match method.

    ``percentile`` keeps one counter per distinct lag value (a few hundred
    days), so its state does not grow with the number of contracts.
    """
    rows = _matched_with_lead(attribution, canonical, policy)
    lag = F.col("days_to_conversion")
    return rows.groupBy(F.coalesce(F.col("lead_vertical"), F.lit(UNKNOWN)).alias("vertical"), "match_method").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(lag).alias("mean_days"),
        F.percentile(lag, 0.5).alias("p50"),
        F.percentile(lag, 0.9).alias("p90"),
        F.percentile(lag, 0.99).alias("p99"),
    )


def premium_by_cohort(lead_mart: DataFrame) -> DataFrame:
    """Leads, active contracts and active premium per lead month and vertical."""
    out = lead_mart.groupBy(month_bucket("created_date").alias("lead_month"), _unknown("vertical")).agg(
        F.count(F.lit(1)).alias("lead_count"),
        F.coalesce(F.sum("active_contract_count"), F.lit(0)).cast("long").alias("active_contracts"),
        F.sum("total_active_premium").alias("active_premium"),
    )
    return out.withColumn("premium_per_active",
                          F.when(F.col("active_contracts") != 0, F.col("active_premium") / F.col("active_contracts")))


def top_sources_by_vertical(lead_mart: DataFrame, top: int = 3) -> DataFrame:
    """Per vertical, the ``top`` sources by conversion rate, then lead count, then name."""
    cells = lead_mart.groupBy(_unknown("vertical"), _unknown("source")).agg(
        F.count(F.lit(1)).alias("lead_count"),
        F.count_if(F.col("has_conversion")).alias("converted_lead_count"),
    ).withColumn("conversion_rate", F.col("converted_lead_count") / F.col("lead_count"))
    w = Window.partitionBy("vertical").orderBy(F.col("conversion_rate").desc(), F.col("lead_count").desc(),
                                               F.col("source").asc())
    return (cells.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
                 .select("vertical", "rank", "source", "lead_count", "converted_lead_count", "conversion_rate"))


def lead_conflict_summary(canonical: DataFrame) -> DataFrame:
    """Conflicted canonical leads per attribute and overall, against duplicated leads."""
    flags = {"email": "has_email_conflict", "vertical": "has_vertical_conflict", "source": "has_source_conflict",
             "created_date": "has_created_date_conflict", "region": "has_region_conflict",
             "any": "has_attribute_conflict"}
    assert set(LEAD_ATTRIBUTES.values()) <= set(flags.values())
    counts = canonical.agg(F.count_if(F.col("was_duplicated")).alias("duplicated_leads"),
                           *[F.count_if(F.col(flag)).alias(name) for name, flag in flags.items()])
    long = counts.unpivot("duplicated_leads", list(flags), "attribute", "conflicted_leads")
    return long.select("attribute", F.col("conflicted_leads").cast("long").alias("conflicted_leads"),
                       "duplicated_leads",
                       F.when(F.col("duplicated_leads") != 0,
                              F.col("conflicted_leads") / F.col("duplicated_leads")).alias("conflict_share"))


def frequent_customer_emails(leads: DataFrame, conversions: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` normalized emails by raw lead rows, with distinct ids, contract rows and share.

    Ranking uses Spark's top-k (per-partition top rows, then a merge), and
    contract rows are counted only for the selected emails.
    """
    per_id = (leads.select(normalize_text("email").alias("email_normalized"), "lead_id")
                   .where(F.col("email_normalized").isNotNull())
                   .groupBy("email_normalized", "lead_id").agg(F.count(F.lit(1)).alias("n")))
    per_email = per_id.groupBy("email_normalized").agg(F.sum("n").cast("long").alias("lead_rows"),
                                                        F.count("lead_id").alias("distinct_lead_ids"))
    chosen = per_email.orderBy(F.col("lead_rows").desc(), F.col("email_normalized").asc()).limit(top)
    total_leads = leads.agg(F.count(F.lit(1))).scalar()
    contracts = (conversions.select(normalize_text("email").alias("__email"))
                            .join(F.broadcast(chosen.select(F.col("email_normalized").alias("__email"))), "__email")
                            .groupBy("__email").agg(F.count(F.lit(1)).alias("contract_rows")))
    joined = chosen.join(contracts, chosen["email_normalized"] == contracts["__email"], "left")
    ranked = joined.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("lead_rows").desc(), F.col("email_normalized").asc())).cast("int"))
    return ranked.select("rank", "email_normalized", "lead_rows", "distinct_lead_ids",
                         F.coalesce(F.col("contract_rows"), F.lit(0)).cast("long").alias("contract_rows"),
                         (F.col("lead_rows") / total_leads).alias("lead_share"))


def unmatched_reasons(attribution: DataFrame, canonical: DataFrame) -> DataFrame:
    """Why each unmatched contract found no lead (first reason that holds)."""
    per_email = (canonical.where(F.col("email_normalized").isNotNull())
                          .groupBy(F.col("email_normalized").alias("__email"))
                          .agg(F.count(F.lit(1)).alias("__leads"), F.count("created_date").alias("__dated"),
                               F.min("created_date").alias("__first")))
    unmatched = attribution.where(F.col("match_method") == "unmatched")
    joined = unmatched.join(per_email, unmatched["email_normalized"] == per_email["__email"], "left")
    reason = (F.when(F.col("conversion_id").isNull(), "null_conversion_id")
               .when(F.col("email_normalized").isNull(), "no_email")
               .when(F.col("signed_date").isNull(), "no_signed_date")
               .when(F.col("__leads").isNull(), "email_unknown")
               .when(F.col("__dated") == 0, "no_dated_lead")
               .when(F.col("__first") > F.col("signed_date"), "signed_before_lead")
               .otherwise("other"))
    return joined.select("conversion_id", reason.alias("reason"))


def status_mix_by_month(dedup: DataFrame) -> DataFrame:
    """Unique contracts, premium total and negative premiums per signing month and status."""
    return dedup.groupBy(month_bucket("signed_date").alias("signed_month"), "status").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.sum("premium").alias("premium_total"),
        F.count_if(F.col("premium") < 0).alias("negative_premiums"),
    )


def _kpi_cells(lead_mart: DataFrame, dims: list[str]) -> DataFrame:
    return lead_mart.groupBy(month_bucket("created_date").alias("lead_month"), *[_unknown(d) for d in dims]).agg(
        F.count(F.lit(1)).alias("lead_count"),
        F.count_if(F.col("has_conversion")).alias("converted_lead_count"),
        F.coalesce(F.sum("conversion_count"), F.lit(0)).cast("long").alias("conversion_count"),
    )


def kpi_rollup(lead_mart: DataFrame) -> DataFrame:
    """The monthly KPI with subtotals per (month, vertical), per month and overall.

    Cells are aggregated once from the lead mart; the rollup then runs over
    the small cell table rather than expanding every lead four times.
    """
    cells = _kpi_cells(lead_mart, ["vertical", "source"])
    rolled = cells.rollup("lead_month", "vertical", "source").agg(
        F.sum("lead_count").cast("long").alias("lead_count"),
        F.sum("converted_lead_count").cast("long").alias("converted_lead_count"),
        F.sum("conversion_count").cast("long").alias("conversion_count"),
        F.grouping_id().alias("__gid"),
    )
    level = (F.when(F.col("__gid") == 0, "cell").when(F.col("__gid") == 1, "vertical")
              .when(F.col("__gid") == 3, "month").otherwise("total"))
    return rolled.select(level.alias("level"), "lead_month", "vertical", "source", "lead_count",
                         "converted_lead_count", "conversion_count",
                         safe_rate("converted_lead_count", "lead_count").alias("conversion_rate"))


def trailing_conversion_rate(lead_mart: DataFrame, months: int = 3) -> DataFrame:
    """Per vertical and month with leads: leads and converted leads over that month and the previous two."""
    cells = (lead_mart.where(F.col("created_date").isNotNull())
                      .groupBy(_unknown("vertical"), month_bucket("created_date").alias("lead_month"))
                      .agg(F.count(F.lit(1)).alias("__leads"), F.count_if(F.col("has_conversion")).alias("__conv")))
    index = F.year("lead_month") * 12 + F.month("lead_month")
    w = Window.partitionBy("vertical").orderBy(index).rangeBetween(-(months - 1), 0)
    out = cells.select("vertical", "lead_month",
                       F.sum("__leads").over(w).cast("long").alias("leads_3m"),
                       F.sum("__conv").over(w).cast("long").alias("converted_3m"))
    return out.withColumn("rate_3m", safe_rate("converted_3m", "leads_3m"))


def kpi_by_region(lead_mart: DataFrame) -> DataFrame:
    """Leads, converted leads, conversions and rate per lead month and region (case kept)."""
    cells = _kpi_cells(lead_mart, ["region"])
    return cells.withColumn("conversion_rate", safe_rate("converted_lead_count", "lead_count"))


def conversion_cohort_matrix(attribution: DataFrame, canonical: DataFrame,
                             policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """Converted contracts per lead creation month and months until signing, with cohort sizes."""
    rows = _matched_with_lead(attribution, canonical, policy).select(
        month_bucket("lead_created").alias("lead_month"),
        months_between_buckets("lead_created", "signed_date").alias("months_after"),
        "matched_lead_id")
    per_lead = rows.groupBy("lead_month", "months_after", "matched_lead_id").agg(F.count(F.lit(1)).alias("n"))
    cells = per_lead.groupBy("lead_month", "months_after").agg(
        F.sum("n").cast("long").alias("conversions"), F.count(F.lit(1)).alias("converting_leads"))
    cohorts = (canonical.groupBy(month_bucket("created_date").alias("__month"))
                        .agg(F.count(F.lit(1)).alias("cohort_leads")))
    joined = cells.join(cohorts, cells["lead_month"] == cohorts["__month"], "left")
    return joined.select("lead_month", "months_after", "conversions", "converting_leads",
                         F.coalesce(F.col("cohort_leads"), F.lit(0)).cast("long").alias("cohort_leads"))


def conflicting_conversion_duplicates(staged_conversions: DataFrame) -> DataFrame:
    """Conversion ids whose raw rows hold two or more versions, and which fields differ."""
    fields = {"lead_id": "differ_lead_id", "email_normalized": "differ_email", "premium": "differ_premium",
              "signed_date": "differ_signed_date", "status": "differ_status"}
    versions = (staged_conversions.where(F.col("conversion_id").isNotNull())
                                  .groupBy("conversion_id", *fields).agg(F.count(F.lit(1)).alias("n")))

    def differs(c: str) -> F.Column:
        some_null = (F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))
        return F.coalesce((F.min(c) != F.max(c)) | some_null, some_null)

    out = versions.groupBy("conversion_id").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("versions"),
        *[differs(c).alias(flag) for c, flag in fields.items()])
    return out.where(F.col("versions") > 1).select("conversion_id", "rows", "versions", *fields.values())


def unattributed_premium_by_month(attribution: DataFrame, policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per signing month: unmatched contracts, the active ones among them and their premium.

    Sizes the attribution gap - revenue that no lead channel gets credit for.
    """
    unmatched = attribution.where(F.col("match_method") == "unmatched")
    active = policy.is_active("status")
    return unmatched.groupBy(month_bucket("signed_date").alias("signed_month")).agg(
        F.count(F.lit(1)).alias("unmatched_contracts"),
        F.count_if(active).alias("unmatched_active_contracts"),
        F.sum(F.when(active, F.col("premium"))).alias("unmatched_active_premium"),
    )


# Upper bounds, in days, of the look-back buckets used to judge an attribution window.
LOOKBACK_BOUNDS = (7, 30, 90, 180, 365)


def attribution_window_sensitivity(attribution: DataFrame, bounds=LOOKBACK_BOUNDS) -> DataFrame:
    """How many email fallback matches each look-back limit would keep.

    One row per bound (plus ``NULL`` for no limit): ``fallback_matches`` with
    ``days_to_conversion`` up to the bound, and their ``share`` of all
    fallback matches.  Shows what a proposed attribution window would cost.
    """
    fallback = attribution.where(F.col("match_method") == "email_temporal")
    lag = F.col("days_to_conversion")
    counts = fallback.agg(F.count(F.lit(1)).alias("__all"),
                          *[F.count_if(lag <= b).alias(f"d{b}") for b in bounds])
    long = counts.unpivot("__all", [f"d{b}" for b in bounds], "__bound", "fallback_matches")
    limited = long.select(F.regexp_extract("__bound", r"[0-9]+", 0).cast("int").alias("max_days"),
                          F.col("fallback_matches").cast("long").alias("fallback_matches"), "__all")
    unlimited = counts.select(F.lit(None).cast("int").alias("max_days"),
                              F.col("__all").cast("long").alias("fallback_matches"), "__all")
    both = limited.unionByName(unlimited)
    return both.select("max_days", "fallback_matches",
                       F.when(F.col("__all") > 0, F.col("fallback_matches") / F.col("__all")).alias("share"))
