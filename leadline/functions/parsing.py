"""Parsing of amounts and mixed-format dates typed by people.

Each parser first checks the *whole* trimmed text against the accepted shape
and only then converts it, so partial matches (``2023-001-05``, a trailing
time, a thousands separator) become NULL instead of a wrong value.  Nothing is
ever raised: a value that does not fit is NULL and its row stays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadline.functions.text import _col, trim_text

# Accepted date shapes, tried in this order: (full-text pattern, parse pattern).
# The separator decides the field order: '-' is year-month-day, '.' is
# day.month.year and '/' is month/day/year.  Day and month take one or two
# digits, the year exactly four.
DATE_SHAPES = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z", "yyyy-M-d"),
    (r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}\z", "d.M.yyyy"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "M/d/yyyy"),
)

# Labels of the strict textual date shapes used when profiling raw text.
DATE_SHAPE_LABELS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "YYYY-MM-DD"),
    (r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z", "DD.MM.YYYY"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "MM/DD/YYYY"),
)
OTHER_SHAPE = "OTHER"

# A plain decimal number: optional sign, digits with at most one decimal
# point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_mixed_date(col: Column | str, shapes=DATE_SHAPES) -> Column:
    """Parse trimmed text as the first shape that fits; NULL when none does.

    A shape fits only when the whole text matches it and the date exists, so
    ``2023-02-30`` and ``2023-03-04 10:00`` are NULL.
    """
    text = trim_text(col)
    parsed = [F.when(text.rlike(pattern), F.try_to_date(text, fmt)) for pattern, fmt in shapes]
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]


def classify_date_format(col: Column | str, labels=DATE_SHAPE_LABELS, other: str = OTHER_SHAPE) -> Column:
    """Label raw, untrimmed text by its shape; padding, NULL and anything else is ``OTHER``."""
    text = _col(col)
    expr = None
    for pattern, label in labels:
        cond = text.rlike(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))


def parse_amount(col: Column | str) -> Column:
    """Read an amount where a comma is always the decimal mark.

    The trimmed text has every comma turned into a dot and must then be a plain
    number; ``12,5`` is 12.5, ``1,234.50`` and ``tbd`` are NULL, negatives stay.
    """
    text = F.translate(trim_text(col), ",", ".")
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
