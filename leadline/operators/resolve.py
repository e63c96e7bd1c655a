"""Duplicate-key resolution.

All operators here are aggregations rather than windows: Spark aggregates each
input partition before the shuffle (partial aggregation), so a key that holds a
large share of all rows (a placeholder email, a re-sent file) reaches the
reducer as one partial row per map task instead of as all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.functions.labels import any_flag


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def consensus_partial(df: DataFrame, key: str | list[str], attrs, count_col: str = "source_record_count") -> DataFrame:
    """Per key: row count and min/max of each attribute - a summary that combines across batches."""
    aggs = [F.count(F.lit(1)).alias(count_col)]
    for attr in attrs:
        aggs += [F.min(attr).alias(f"__min_{attr}"), F.max(attr).alias(f"__max_{attr}")]
    return df.groupBy(*_keys(key)).agg(*aggs)


def consensus_combine(partials: DataFrame, key: str, attrs, count_col: str = "source_record_count") -> DataFrame:
    """Merge several summaries of the same keys (e.g. stored state plus a new batch)."""
    aggs = [F.sum(count_col).cast("long").alias(count_col)]
    for attr in attrs:
        aggs += [F.min(f"__min_{attr}").alias(f"__min_{attr}"), F.max(f"__max_{attr}").alias(f"__max_{attr}")]
    return partials.groupBy(key).agg(*aggs)


def consensus_finalize(partial: DataFrame, key: str | list[str], attrs: dict[str, str], count_col: str = "source_record_count",
                       duplicated_col: str = "was_duplicated",
                       any_conflict_col: str = "has_attribute_conflict") -> DataFrame:
    """Turn a summary into values and flags: one distinct value survives, two or more give NULL and a flag."""
    cols = [F.col(k) for k in _keys(key)]
    flags = []
    for attr, flag in attrs.items():
        lo, hi = F.col(f"__min_{attr}"), F.col(f"__max_{attr}")
        cols.append(F.when(lo == hi, lo).alias(attr))
        flags.append(F.coalesce(lo != hi, F.lit(False)).alias(flag))
    cols.append(F.col(count_col))
    cols.append((F.col(count_col) > 1).alias(duplicated_col))
    cols += flags
    out = partial.select(*cols)
    if any_conflict_col:
        out = out.withColumn(any_conflict_col, any_flag(*[F.col(f) for f in attrs.values()]))
    return out


def consensus_merge(df: DataFrame, key: str, attrs: dict[str, str], count_col: str = "source_record_count",
                    duplicated_col: str = "was_duplicated", any_conflict_col: str = "has_attribute_conflict") -> DataFrame:
    """One row per ``key``; an attribute survives only when its non-NULL values agree.

    ``attrs`` maps each attribute column to the name of its conflict flag.  For
    every group the non-NULL values vote: one distinct value is kept, none
    gives NULL, two or more give NULL and set the flag.  NULL never causes a
    conflict, and row order or repeated rows never change the result.  All rows
    with a NULL key form one group.  Computed as ``min``/``max`` per attribute in
    a single aggregation (no ``Expand``, unlike several distinct counts), which
    also makes the summary combinable across batches.
    """
    partial = consensus_partial(df, key, attrs, count_col)
    return consensus_finalize(partial, key, attrs, count_col, duplicated_col, any_conflict_col)


def ordering_struct(order: list[str]) -> Column:
    """Struct whose natural order is ``order`` ascending with NULLs last."""
    fields = []
    for i, name in enumerate(order):
        fields += [F.col(name).isNull().alias(f"n{i}"), F.col(name).alias(f"v{i}")]
    return F.struct(*fields)


def dedupe_partial(df: DataFrame, key: str | list[str], order: list[str], count_col: str = "source_record_count") -> DataFrame:
    """Per key: the best row so far (``__best``) and the row count - combinable across batches.

    ``__best`` is the minimum of one struct holding, for every non-key
    column in survivor order, a NULL flag and the value; it is both the sort
    key and the row, so each column crosses the shuffle once.
    """
    payload = [c for c in df.columns if c not in _keys(key)]
    rest = [c for c in payload if c not in order]
    return df.groupBy(*_keys(key)).agg(F.min(ordering_struct(order + rest)).alias("__best"),
                                       F.count(F.lit(1)).alias(count_col))


def dedupe_combine(partials: DataFrame, key: str, count_col: str = "source_record_count") -> DataFrame:
    return partials.groupBy(key).agg(F.min("__best").alias("__best"), F.sum(count_col).cast("long").alias(count_col))


def dedupe_finalize(partial: DataFrame, key: str | list[str], columns: list[str], order: list[str],
                    count_col: str = "source_record_count", duplicated_col: str = "was_duplicated") -> DataFrame:
    payload = [c for c in columns if c not in _keys(key)]
    sequence = order + [c for c in payload if c not in order]
    position = {c: i for i, c in enumerate(sequence)}
    return partial.select(
        *[F.col(c) if c in _keys(key) else F.col(f"__best.v{position[c]}").alias(c) for c in columns], count_col,
        (F.col(count_col) > 1).alias(duplicated_col))


def dedupe_by_key(df: DataFrame, key: str, order: list[str], count_col: str = "source_record_count",
                  duplicated_col: str = "was_duplicated") -> DataFrame:
    """Keep the first row of each ``key`` by ``order`` (ascending, NULLs last), with the group size.

    Expressed as ``min`` over a struct of (ordering keys, row) inside a
    ``groupBy``: deterministic, partially aggregated before the shuffle, and
    free of the per-key sort a ``row_number`` window needs.  Rows that tie on
    every ordering column and differ elsewhere are broken by the remaining
    columns, so the survivor never depends on row order or partitioning.
    """
    partial = dedupe_partial(df, key, order, count_col)
    return dedupe_finalize(partial, key, df.columns, order, count_col, duplicated_col)


def group_size(df: DataFrame, key: str | list[str], name: str = "group_size") -> DataFrame:
    """Attach the number of rows sharing each row's key.

    A count per key joined back, so a hot key is pre-aggregated on the map side
    and the join is split by adaptive skew handling.  NULL keys form a group.
    """
    keys = _keys(key)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    renamed = counts.withColumnsRenamed({k: f"__k_{k}" for k in keys})
    on = [df[k].eqNullSafe(renamed[f"__k_{k}"]) for k in keys]
    return df.join(renamed, on, "inner").drop(*[f"__k_{k}" for k in keys])


def best_row_per_group(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """Best row per group under ``order`` (a list of sort expressions).

    Uses ``row_number`` so Spark plans a ``WindowGroupLimit`` that keeps only
    the leading row per group before the shuffle's reducer sorts.
    """
    from pyspark.sql import Window

    keys = _keys(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def repeated_keys(df: DataFrame, key: str | list[str], count_col: str = "record_count") -> DataFrame:
    """Key values held by more than one row, with their row count; NULL counts as a value."""
    keys = _keys(key)
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
              .where(F.col(count_col) > 1))
