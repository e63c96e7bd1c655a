"""Resolution of repeated keys: canonical leads and deduplicated contracts.

Most keys have one row, so merging rows before the shuffle saves none, and their
summaries are larger than the rows.  Rows are therefore brought together by key
as they are, with only the columns needed, and merged where they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadline.operators.resolve import consensus_merge, dedupe_by_key
from leadline.plans.staging import stage_conversions

# Lead attributes and the flag raised when a lead's rows disagree on them.
LEAD_ATTRIBUTES = {
    "email_normalized": "has_email_conflict",
    "vertical": "has_vertical_conflict",
    "source": "has_source_conflict",
    "created_date": "has_created_date_conflict",
    "region": "has_region_conflict",
}

# Order that picks the surviving row among a conversion id's rows (ascending, NULLs last).
CONVERSION_SURVIVOR_ORDER = ["lead_id", "email_raw", "premium_raw", "signed_date_raw", "status_raw"]


def canonical_leads(staged_leads: DataFrame) -> DataFrame:
    """One lead per ``lead_id`` (all NULL ids together); disagreeing attributes become NULL and are flagged."""
    cols = ["lead_id", *LEAD_ATTRIBUTES]
    return consensus_merge(staged_leads.select(*cols).repartition("lead_id"), "lead_id", LEAD_ATTRIBUTES)


def dedupe_conversions(staged_conversions: DataFrame) -> DataFrame:
    """One contract per ``conversion_id`` (all NULL ids together), chosen deterministically, with its row count.

    Rows are compared by what was delivered; the cleaned values follow from it, so only those of the
    chosen rows are worked out, and none is shuffled.
    """
    delivered = staged_conversions.select("conversion_id", *CONVERSION_SURVIVOR_ORDER).repartition("conversion_id")
    return clean_again(dedupe_by_key(delivered, "conversion_id", CONVERSION_SURVIVOR_ORDER), ("source_record_count", "was_duplicated"))


def clean_again(contracts: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Staged contracts from their raw texts alone."""
    return stage_conversions(contracts.withColumnsRenamed({f"{c}_raw": c for c in ("email", "premium", "signed_date", "status")}), keep)
