"""Point-in-time views: what attribution and the KPI looked like at an earlier load time.

Restricting the raw tables to ``ingested_at <= cutoff`` and rebuilding gives
the exact state readers saw then; the filter is pushed into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.plans.layers import build_layers
from leadline.plans.lineage import CELL


def as_of(df: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Rows ingested at or before ``cutoff`` (a UTC timestamp)."""
    return df.where(F.col("ingested_at") <= F.lit(cutoff))


def attribution_as_of_ingest(leads: DataFrame, conversions: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Attribution computed from the rows known at ``cutoff`` only."""
    return build_layers(as_of(leads, cutoff), as_of(conversions, cutoff)).attribution


def late_lead_reattribution(leads: DataFrame, conversions: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Contracts known at ``cutoff`` whose matched lead or method differs in the current attribution."""
    before = attribution_as_of_ingest(leads, conversions, cutoff).select(
        F.col("conversion_id").alias("__cid"), F.col("matched_lead_id").alias("matched_before"),
        F.col("match_method").alias("method_before"))
    after = build_layers(leads, conversions).attribution.select(
        "conversion_id", F.col("matched_lead_id").alias("matched_after"), F.col("match_method").alias("method_after"))
    joined = before.join(after, before["__cid"].eqNullSafe(after["conversion_id"]), "left")
    changed = ~(F.col("matched_before").eqNullSafe(F.col("matched_after"))
                & F.col("method_before").eqNullSafe(F.col("method_after")))
    return joined.where(changed).select(F.col("__cid").alias("conversion_id"), "matched_before", "method_before",
                                        "matched_after", "method_after")


def kpi_restatement(leads: DataFrame, conversions: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """KPI cells whose counts changed between the state at ``cutoff`` and now (missing cells count as zero)."""
    before = build_layers(as_of(leads, cutoff), as_of(conversions, cutoff)).kpi
    return changed_cells(before, build_layers(leads, conversions).kpi).drop("conversions_before", "conversions_after")


def changed_cells(before: DataFrame, after: DataFrame) -> DataFrame:
    """KPI cells whose counts differ between two states, with both; a missing cell counts as zeros and has no rate."""
    counts = {"leads": "lead_count", "converted": "converted_lead_count", "conversions": "conversion_count"}
    sides = []
    for side, kpi in (("before", before), ("after", after)):
        other = "after" if side == "before" else "before"
        none = [F.lit(0).cast("long").alias(f"{c}_{other}") for c in counts] + [F.lit(None).cast("double").alias(f"rate_{other}")]
        sides.append(kpi.select(*CELL, *[F.col(name).alias(f"{c}_{side}") for c, name in counts.items()],
                                F.col("conversion_rate").alias(f"rate_{side}"), *none))
    columns = [f"{c}_{side}" for c in counts for side in ("before", "after")]
    cells = sides[0].unionByName(sides[1]).groupBy(*CELL).agg(
        *[F.sum(c).cast("long").alias(c) for c in columns], *[F.max(c).alias(c) for c in ("rate_before", "rate_after")])
    return cells.where(" or ".join(f"{c}_before != {c}_after" for c in counts))
