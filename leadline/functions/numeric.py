"""Numeric expressions: exact rounded rates and NULL defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadline.functions.text import _col


def safe_rate(num: Column | str, den: Column | str, scale: int = 4) -> Column:
    """``num / den`` rounded to ``scale`` decimals, halves away from zero; NULL when ``den`` is 0.

    The rounding is done on the exact ratio of the two integers rather than on
    a double quotient, so 57/800 = 0.07125 gives 0.0713.  It is exact while
    ``2 * |num| * 10**scale + |den|`` stays below 2**53.
    """
    n, d = _col(num).cast("long"), _col(den).cast("long")
    factor = 10 ** scale
    magnitude = F.floor((F.abs(n) * (2 * factor) + F.abs(d)) / (F.abs(d) * 2))
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, (sign * magnitude) / F.lit(float(factor)))


def fill_defaults(df, defaults: dict):
    """Replace NULLs column by column; a default is a literal or a ``Column``."""
    return df.withColumns({
        name: F.coalesce(F.col(name), value if isinstance(value, Column) else F.lit(value))
        for name, value in defaults.items()
    })
