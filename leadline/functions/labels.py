"""First-match labelling and flag combination."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_cases(cases, default=None) -> Column:
    """First matching ``(condition, value)`` wins, like SQL ``CASE``; else ``default``."""
    expr = None
    for cond, value in cases:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if default is None:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def any_flag(*flags: Column) -> Column:
    """OR of boolean flags."""
    return reduce(operator.or_, flags)
