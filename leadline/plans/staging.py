"""Staging: one cleaned row per raw row, raw values kept beside cleaned ones.

No row is dropped and no value is guessed: text is trimmed of space separators
(and lower-cased where case carries no meaning), dates and amounts that do
not parse become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadline.functions.parsing import parse_amount, parse_mixed_date
from leadline.functions.text import normalize_text, trim_text
from leadline.operators.transforms import clean_columns

STAGED_LEAD_COLUMNS = ("lead_id", "email_raw", "email_normalized", "vertical_raw", "vertical", "source_raw",
                       "source", "created_at_raw", "created_date", "region_raw", "region")
STAGED_CONVERSION_COLUMNS = ("conversion_id", "lead_id", "email_raw", "email_normalized", "premium_raw",
                             "premium", "signed_date_raw", "signed_date", "status_raw", "status")


def stage_leads(leads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean raw lead rows: normalized email and categories, parsed creation date, case kept for region.

    ``keep`` names delivery columns to carry along.
    """
    return clean_columns(leads, [
        ("lead_id", "lead_id", None),
        ("email_raw", "email", None),
        ("email_normalized", "email", normalize_text("email")),
        ("vertical_raw", "vertical", None),
        ("vertical", "vertical", normalize_text("vertical")),
        ("source_raw", "source", None),
        ("source", "source", normalize_text("source")),
        ("created_at_raw", "created_at", None),
        ("created_date", "created_at", parse_mixed_date("created_at")),
        ("region_raw", "region", None),
        ("region", "region", trim_text("region")),
        *[(c, c, None) for c in keep],
    ])


def stage_conversions(conversions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean raw contract rows: normalized email and status, parsed premium and signing date; ``keep`` as for leads."""
    return clean_columns(conversions, [
        ("conversion_id", "conversion_id", None),
        ("lead_id", "lead_id", None),
        ("email_raw", "email", None),
        ("email_normalized", "email", normalize_text("email")),
        ("premium_raw", "premium", None),
        ("premium", "premium", parse_amount("premium")),
        ("signed_date_raw", "signed_date", None),
        ("signed_date", "signed_date", parse_mixed_date("signed_date")),
        ("status_raw", "status", None),
        ("status", "status", normalize_text("status")),
        *[(c, c, None) for c in keep],
    ])
