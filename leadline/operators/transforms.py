"""Row-level transforms: raw/clean projections, filters, sorting and lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_columns(df: DataFrame, rules: list[tuple[str, str, Column | None]]) -> DataFrame:
    """One projection emitting raw and cleaned values side by side.

    ``rules`` is an ordered list of ``(output_name, source_column, expression)``;
    a ``None`` expression passes the source column through unchanged.
    """
    return df.select(*[(F.col(src) if expr is None else expr).alias(name) for name, src, expr in rules])


def project_except(df: DataFrame, drop: list[str] = (), add: dict | None = None) -> DataFrame:
    """Star projection without helper columns, plus derived ones appended."""
    out = df.drop(*drop)
    return out.withColumns(add) if add else out


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    return df.where(predicate)


def sort_rows(df: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Ascending sort, NULLs last on every key."""
    return df.orderBy(*[F.col(k).asc_nulls_last() if isinstance(k, str) else k for k in keys])


def first_row(df: DataFrame, predicate: Column, order: list[Column]) -> DataFrame:
    """The first row matching a predicate."""
    return df.where(predicate).orderBy(*order).limit(1)


def distinct_keys(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of a column."""
    return df.select(col).where(F.col(col).isNotNull()).distinct()
