"""Data-quality checks: each returns the violating rows (or counts); empty or zero means pass.

Checks are either *warnings* (reported, never blocking) or *critical* (a
failure stops publishing).  ``quality_report`` gathers one violation count per
check for a run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from leadline.functions.status import DEFAULT_POLICY, StatusPolicy
from leadline.operators.resolve import repeated_keys
from leadline.plans.layers import Layers

WARNING = "warning"
CRITICAL = "critical"

# Allowed (match_method, match_quality) pairs and whether a lead must be attached.
MATCH_PAIRS = (("lead_id", "high", True), ("email_temporal", "medium", True), ("unmatched", "none", False))

GRAIN_KEYS = {
    "canonical_leads": ["lead_id"],
    "dedupe_conversions": ["conversion_id"],
    "attribute_conversions": ["conversion_id"],
    "lead_conversion_mart": ["lead_id"],
    "monthly_conversion_kpi": ["lead_month", "vertical", "source"],
    "customer_mart": ["customer_id"],
}
# Datasets whose NULL keys are legitimate and left out of the grain check.
GRAIN_IGNORES_NULL = {"customer_mart"}

MART_COUNT_COLUMNS = {
    "lead_conversion_mart": ["conversion_count", "active_contract_count", "pending_contract_count"],
    "monthly_conversion_kpi": ["lead_count", "converted_lead_count", "conversion_count"],
    "customer_mart": ["lead_count", "conversion_count", "active_contract_count", "pending_contract_count"],
}
RATE_COLUMNS = {"monthly_conversion_kpi": ["conversion_rate"]}


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique_conversion_ids(dedup: DataFrame) -> DataFrame:
    """Conversion ids (NULL as one value) held by more than one row, with their row count."""
    return repeated_keys(dedup, "conversion_id", "record_count")


def check_accepted_values(df: DataFrame, col: str, policy: StatusPolicy = DEFAULT_POLICY,
                          keep: list[str] = ("conversion_id", "status_raw", "status")) -> DataFrame:
    """Rows whose normalized status is outside the accepted set; NULL and empty text fail."""
    return df.where(~policy.is_accepted(col)).select(*keep)


def check_parsed(staged_leads: DataFrame, staged_conversions: DataFrame) -> DataFrame:
    """Raw dates and premiums that were present (even blank) but did not parse."""
    specs = [
        (staged_leads, "leads", "created_at", "lead_id", "created_at_raw", "created_date"),
        (staged_conversions, "conversions", "signed_date", "conversion_id", "signed_date_raw", "signed_date"),
        (staged_conversions, "conversions", "premium", "conversion_id", "premium_raw", "premium"),
    ]
    return _union([
        df.where(F.col(raw).isNotNull() & F.col(parsed).isNull())
          .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                  F.col(key).alias("record_id"), F.col(raw).alias("raw_value"))
        for df, table, column, key, raw, parsed in specs])


def check_not_null(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows lacking their required identifier, and all rows, per table."""
    return _union([
        df.agg(F.count_if(F.col(col).isNull()).alias("null_rows"), F.count(F.lit(1)).alias("total_rows"))
          .select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), "null_rows", "total_rows")
        for name, (df, col) in tables.items()])


def check_grain(df: DataFrame, keys: list[str], ignore_null: bool = False) -> DataFrame:
    """Rows, key values held twice or more, and the rows beyond the first for those keys."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    if ignore_null:
        per_key = per_key.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    total = df.agg(F.count(F.lit(1)).alias("rows"), F.lit(0).cast("long").alias("repeated_keys"),
                   F.lit(0).cast("long").alias("surplus_rows"))
    reps = per_key.agg(F.lit(0).cast("long").alias("rows"),
                       F.count_if(F.col("n") > 1).alias("repeated_keys"),
                       F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0)).cast("long").alias("surplus_rows"))
    return total.unionByName(reps).agg(F.sum("rows").cast("long").alias("rows"),
                                       F.sum("repeated_keys").cast("long").alias("repeated_keys"),
                                       F.sum("surplus_rows").cast("long").alias("surplus_rows"))


def check_grains(datasets: dict[str, DataFrame]) -> DataFrame:
    return _union([
        check_grain(df, GRAIN_KEYS[name], name in GRAIN_IGNORES_NULL)
        .select(F.lit(name).alias("dataset"), "rows", "repeated_keys", "surplus_rows")
        for name, df in datasets.items()])


def _known_pair() -> Column:
    """Whether method and quality belong together."""
    pairs = [(F.col("match_method") == method) & (F.col("match_quality") == quality) for method, quality, _ in MATCH_PAIRS]
    return F.coalesce(reduce(Column.__or__, pairs), F.lit(False))


def _allowed_pair() -> Column:
    ok = None
    for method, quality, attached in MATCH_PAIRS:
        filled = F.col("matched_lead_id").isNotNull() & F.col("days_to_conversion").isNotNull()
        empty = F.col("matched_lead_id").isNull() & F.col("days_to_conversion").isNull()
        cond = (F.col("match_method") == method) & (F.col("match_quality") == quality) & (filled if attached else empty)
        ok = cond if ok is None else ok | cond
    return F.coalesce(ok, F.lit(False))


def check_allowed_pairs(attribution: DataFrame) -> DataFrame:
    """Attribution rows whose method, quality and matched lead are inconsistent."""
    return attribution.where(~_allowed_pair()).select("conversion_id", "match_method", "match_quality",
                                                        "matched_lead_id")


def check_range(datasets: dict[str, DataFrame]) -> DataFrame:
    """Per mart and checked column: rows with a negative or NULL count, or a rate NULL or outside 0..1."""
    frames = []
    for name, df in datasets.items():
        checks = [(c, F.col(c).isNull() | (F.col(c) < 0)) for c in MART_COUNT_COLUMNS.get(name, [])]
        checks += [(c, F.col(c).isNull() | (F.col(c) < 0) | (F.col(c) > 1)) for c in RATE_COLUMNS.get(name, [])]
        counts = df.agg(*[F.count_if(cond).alias(c) for c, cond in checks])
        frames.append(counts.unpivot([], [c for c, _ in checks], "column_name", "bad_rows")
                            .select(F.lit(name).alias("dataset"), "column_name",
                                    F.col("bad_rows").cast("long").alias("bad_rows")))
    return _union(frames)


def flag_negative_amount(dedup: DataFrame, col: str = "premium") -> DataFrame:
    """Every deduplicated contract with ``is_negative_premium``; the premium itself is unchanged."""
    return dedup.select("conversion_id", "premium_raw", "premium", "status",
                        F.coalesce(F.col(col) < 0, F.lit(False)).alias("is_negative_premium"))


def check_attribution_laws(attribution: DataFrame, canonical: DataFrame) -> DataFrame:
    """Matched rows that break the rules: unknown lead, email mismatch, future lead or wrong lag."""
    leads = canonical.where(F.col("lead_id").isNotNull()).select(
        F.col("lead_id").alias("__lid"), F.col("email_normalized").alias("__lemail"),
        F.col("created_date").alias("__lcreated"))
    matched = attribution.where(F.col("matched_lead_id").isNotNull())
    joined = matched.join(leads, matched["matched_lead_id"] == leads["__lid"], "left")
    known = F.col("__lid").isNotNull()
    lag = F.datediff(F.col("signed_date"), F.col("__lcreated")).cast("long")
    violations = F.filter(F.array(
        F.when(~known, F.lit("unknown_lead")),
        F.when(known & ~F.coalesce(F.col("email_normalized") == F.col("__lemail"), F.lit(False)), F.lit("email_mismatch")),
        F.when(known & ~F.coalesce(F.col("__lcreated") <= F.col("signed_date"), F.lit(False)), F.lit("future_lead")),
        F.when(known & ~F.col("days_to_conversion").eqNullSafe(lag), F.lit("lag_mismatch")),
    ), lambda v: v.isNotNull())
    return joined.select("conversion_id", F.explode(violations).alias("violation"))


def row_checks(policy: StatusPolicy = DEFAULT_POLICY) -> dict[str, list[tuple[str, str, Column]]]:
    """Per stored layer: (check, severity, whether a row fails it)."""
    rate = F.col("conversion_rate")
    checks = {
        "dedupe_conversions": [
            ("status_accepted", WARNING, ~policy.is_accepted("status")),
            ("signed_date_parsed", WARNING, F.col("signed_date_raw").isNotNull() & F.col("signed_date").isNull()),
            ("premium_parsed", WARNING, F.col("premium_raw").isNotNull() & F.col("premium").isNull()),
            ("negative_premium", WARNING, F.col("premium") < 0)],
        "attribute_conversions": [("match_pairs", CRITICAL, ~_known_pair())],
        "monthly_conversion_kpi": [("rate_range", CRITICAL, rate.isNull() | (rate < 0) | (rate > 1))],
    }
    for mart, counts in MART_COUNT_COLUMNS.items():
        negative = reduce(Column.__or__, [F.col(c) < 0 for c in counts])
        checks.setdefault(mart, []).append(("nonnegative_counts", CRITICAL, negative))
    return checks


class RowChecks:
    """Counts the rows that fail a layer's checks while the layer is written, so that none is read again for it.

    Only rows on their way to storage are counted: a lost executor makes
    Spark repeat earlier steps, but every stored row counts once.
    """

    def __init__(self, policy: StatusPolicy = DEFAULT_POLICY):
        self._checks, self._watched = row_checks(policy), {}

    def watch(self, layer: DataFrame, name: str) -> DataFrame:
        """``layer`` for writing; it must be written once, before ``violations`` is asked for."""
        checks = self._checks.get(name)
        if not checks:
            return layer
        self._watched[name] = Observation()
        return layer.observe(self._watched[name], *[F.count_if(fails).alias(check) for check, _, fails in checks])

    def violations(self) -> list[tuple[str, str, int]]:
        """(check, severity, failing rows) over all layers written so far."""
        found = {}
        for name, observation in self._watched.items():
            for check, severity, _ in self._checks[name]:
                found[check, severity] = found.get((check, severity), 0) + observation.get[check]
        return [(*check, rows) for check, rows in found.items()]


def _staged_violations(staged: DataFrame, checks: dict[str, Column]) -> DataFrame:
    counts = staged.agg(*[F.count_if(fails).alias(check) for check, fails in checks.items()])
    return counts.unpivot([], list(checks), "check_name", "violations").select("check_name", F.lit(WARNING).alias("severity"), "violations")


def _grain_violations(df: DataFrame, keys: list[str], name: str, ignore_null: bool = False) -> DataFrame:
    """Key values held by more than one row."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    if ignore_null:
        per_key = per_key.dropna(subset=keys)
    return per_key.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), F.lit(CRITICAL).alias("severity"), "violations")


def quality_report(layers: Layers, rows: RowChecks) -> DataFrame:
    """Violation count per check with its severity and whether it passed.

    ``layers`` must store each layer through ``rows.watch``.  What is left to
    read are two columns of the raw tables and the keys of each layer.
    """
    grains = [(layers.dedup, ["conversion_id"], "conversion_id_unique"), (layers.canonical, ["lead_id"], "lead_id_unique"),
              (layers.attribution, ["conversion_id"], "attribution_grain"), (layers.kpi, GRAIN_KEYS["monthly_conversion_kpi"], "kpi_grain"),
              (layers.customer, ["customer_id"], "customer_grain", True)]
    unparsed = F.col("created_at_raw").isNotNull() & F.col("created_date").isNull()
    counts = [_staged_violations(layers.staged_leads, {"created_date_parsed": unparsed, "lead_id_present": F.col("lead_id").isNull()}),
              _staged_violations(layers.staged_conversions, {"conversion_id_present": F.col("conversion_id").isNull()})]
    counts += [_grain_violations(*grain) for grain in grains]
    counted = layers.kpi.sparkSession.createDataFrame(rows.violations(), "check_name string, severity string, violations long")
    return _union([counted, *counts]).withColumn("passed", F.col("violations") == 0)
