"""Text cleaning expressions.

Raw exports pad values with ordinary and no-break spaces.  Cleaning removes
leading and trailing *space separators* only; tabs and other control
characters are data and stay, so a value such as ``"active\\t"`` remains
distinguishable from ``"active"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode general category Zs (space separators): U+0020, U+00A0, U+1680,
# U+2000..U+200A, U+202F, U+205F and U+3000.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(col: Column | str) -> Column:
    """Strip leading and trailing Unicode space separators; keep case.

    Empty text stays empty and NULL stays NULL.
    """
    return F.btrim(_col(col), F.lit(SPACE_SEPARATORS))


def normalize_text(col: Column | str) -> Column:
    """Trim space separators, then lower-case (emails, categories, statuses)."""
    return F.lower(trim_text(col))
