"""Column expressions shared by every dataset: text, parsing, dates, rates and labels."""

from leadline.functions.text import SPACE_SEPARATORS, normalize_text, trim_text
from leadline.functions.parsing import classify_date_format, parse_amount, parse_mixed_date
from leadline.functions.calendar import days_between, month_bucket, months_between_buckets
from leadline.functions.numeric import fill_defaults, safe_rate
from leadline.functions.labels import any_flag, label_cases
from leadline.functions.status import StatusPolicy, DEFAULT_POLICY

__all__ = [
    "SPACE_SEPARATORS", "normalize_text", "trim_text",
    "classify_date_format", "parse_amount", "parse_mixed_date",
    "days_between", "month_bucket", "months_between_buckets",
    "fill_defaults", "safe_rate", "any_flag", "label_cases",
    "StatusPolicy", "DEFAULT_POLICY",
]
