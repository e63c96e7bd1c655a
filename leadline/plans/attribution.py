"""Attribution of every unique contract to at most one canonical lead.

Tiers, first that succeeds:

1. ``lead_id`` / ``high`` - the claimed lead exists, has the same normalized
   email and was created on or before the signing date.
2. ``email_temporal`` / ``medium`` - the latest lead with the same email created
   on or before signing; ties on the date go to the highest lead id.  There is
   no look-back limit.
3. ``unmatched`` / ``none``.

A lead can only be chosen when its id, email and creation date are all
known, so a lead whose email or date was lost to a conflict never matches, and
a contract without an id is always unmatched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.functions.calendar import days_between
from leadline.functions.labels import label_cases
from leadline.operators.joins import asof_join, validated_key_join

ATTRIBUTION_EXTRA_COLUMNS = ("matched_lead_id", "match_method", "match_quality", "days_to_conversion")


def eligible_leads(canonical: DataFrame, *keep: str) -> DataFrame:
    """Leads that can win a contract: id, email and creation date all known; ``keep`` names further columns."""
    return (canonical
            .where(F.col("lead_id").isNotNull() & F.col("email_normalized").isNotNull()
                   & F.col("created_date").isNotNull())
            .select(F.col("lead_id").alias("__lead_id"),
                    F.col("email_normalized").alias("__lead_email"),
                    F.col("created_date").alias("__lead_created"), *keep))


def attribute_conversions(canonical: DataFrame, conversions: DataFrame) -> DataFrame:
    """Add ``matched_lead_id``, ``match_method``, ``match_quality`` and ``days_to_conversion``.

    ``conversions`` is the deduplicated contract table; the output has exactly
    one row per input row.  The direct tier is an equi-join on the claimed id
    (canonical leads are unique per id, so it never multiplies rows); the
    fallback tier is the skew-safe as-of join on (email, day).
    """
    leads = eligible_leads(canonical)
    base_cols = conversions.columns
    # The as-of join reads its left side twice, so it comes first, while that is a stored table and not a join.
    fallback = asof_join(conversions, leads, "email_normalized", "signed_date", "__lead_created", "__lead_id",
                         "__fallback_id", "__fallback_created", right_by="__lead_email")
    direct = validated_key_join(fallback, leads, "lead_id", "__lead_id",
                                [("email_normalized", "__lead_email")], "signed_date", "__lead_created")

    known = F.col("conversion_id").isNotNull()
    has_direct = known & F.col("__lead_id").isNotNull()
    has_fallback = known & F.col("__fallback_id").isNotNull()
    matched = label_cases([(has_direct, F.col("__lead_id")), (has_fallback, F.col("__fallback_id"))])
    created = label_cases([(has_direct, F.col("__lead_created")), (has_fallback, F.col("__fallback_created"))])
    return direct.select(
        *base_cols,
        matched.cast("long").alias("matched_lead_id"),
        label_cases([(has_direct, "lead_id"), (has_fallback, "email_temporal")], "unmatched").alias("match_method"),
        label_cases([(has_direct, "high"), (has_fallback, "medium")], "none").alias("match_quality"),
        days_between(created, "signed_date").alias("days_to_conversion"),
    )
