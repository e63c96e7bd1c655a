"""Profiling of the raw inputs, before any cleaning or deduplication.

Every function takes raw tables (repeats and all) and returns a small result
DataFrame.  Shared rules:

* Emails compare after trimming space separators and lower-casing; NULL
  matches nothing.
* Dates and amounts are parsed exactly as in staging.
* Pair counts of the naive ``lead_id`` join are computed from per-key row
  counts (``sum(left_n * right_n)``) instead of materialising the pairs, so a
  key repeated on both sides costs a multiplication rather than a product of
  rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.functions.parsing import classify_date_format, parse_amount, parse_mixed_date
from leadline.functions.text import normalize_text
from leadline.operators.joins import count_matches, count_prior_matches, mark_exists
from leadline.operators.quantiles import exact_quantiles
from leadline.sources.schemas import CONVERSION_SOURCE_COLUMNS, LEAD_SOURCE_COLUMNS

# Categorical and amount columns whose raw value frequencies are profiled.
FREQUENCY_COLUMNS = {"leads": ("vertical", "source", "region"), "conversions": ("status", "premium")}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def profile_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, column count and comma-joined column names per table."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            F.lit(",".join(df.columns)).alias("column_names"))
        for name, df in tables.items()])


def profile_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count and share per column, zero counts included; blank text is not NULL."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        long = counts.unpivot("__rows", list(df.columns), "column_name", "null_count")
        frames.append(long.select(F.lit(name).alias("table_name"), "column_name",
                                  F.col("null_count").cast("long").alias("null_count"),
                                  F.try_divide(F.col("null_count").cast("double"), F.col("__rows")).alias("null_share")))
    return _union(frames)


def duplicate_row_count(tables: dict[str, DataFrame], columns: dict[str, tuple]) -> DataFrame:
    """Surplus exact copies over the source columns (NULL equals NULL) and records held twice or more."""
    frames = []
    for name, df in tables.items():
        per_record = df.groupBy(*columns[name]).agg(F.count(F.lit(1)).alias("n"))
        frames.append(per_record.agg(
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
            F.count_if(F.col("n") > 1).alias("copied_records"),
        ).select(F.lit(name).alias("table_name"), "surplus_rows", "copied_records"))
    return _union(frames)


def duplicate_key_count(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Surplus rows per key (NULL is one key value), repeated keys and rows without a key."""
    frames = []
    for name, df in tables.items():
        key = keys[name]
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        frames.append(per_key.agg(
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
            F.count_if(F.col("n") > 1).alias("repeated_keys"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_key_rows"),
        ).select(F.lit(name).alias("table_name"), "surplus_rows", "repeated_keys", "null_key_rows"))
    return _union(frames)


def duplicate_key_rows(df: DataFrame, key: str, columns: tuple, count_name: str = "id_rows") -> DataFrame:
    """Every row whose non-NULL key is held by two or more rows, with that count, sorted by key."""
    repeated = (df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__k"))
                  .agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1))
    rows = df.select(*columns)
    return (rows.join(repeated, rows[key] == repeated["__k"], "inner")
                .select(*columns, count_name)
                .orderBy(F.col(key).asc()))


def value_frequencies(tables: dict[str, DataFrame], columns: dict[str, tuple] = FREQUENCY_COLUMNS) -> DataFrame:
    """Rows per raw value (exact text, NULL its own value) of the profiled columns."""
    frames = []
    for name, cols in columns.items():
        df = tables[name].select(*[F.col(c).cast("string") for c in cols])
        long = df.unpivot([], list(cols), "column_name", "value")
        frames.append(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
                          .select(F.lit(name).alias("table_name"), "column_name", "value", "row_count"))
    return _union(frames)


def date_format_census(tables: dict[str, DataFrame], columns: dict[str, str]) -> DataFrame:
    """Rows per textual date shape of the raw, untrimmed date text."""
    return _union([
        tables[name].groupBy(classify_date_format(col).alias("date_shape"))
                    .agg(F.count(F.lit(1)).alias("row_count"))
                    .select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), "date_shape", "row_count")
        for name, col in columns.items()])


def normalization_impact(tables: dict[str, DataFrame], col: str = "email") -> DataFrame:
    """Distinct non-NULL values before and after normalization.

    The raw values are made distinct first (a partial aggregate), and the
    normalized distinct count runs over that much smaller set.
    """
    frames = []
    for name, df in tables.items():
        distinct_raw = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.lit(1).alias("__one"))
        frames.append(distinct_raw.agg(
            F.count(F.lit(1)).alias("distinct_raw"),
            F.count_distinct(normalize_text(col)).alias("distinct_normalized"),
        ).select(F.lit(name).alias("table_name"), "distinct_raw", "distinct_normalized",
                 (F.col("distinct_raw") - F.col("distinct_normalized")).alias("merged")))
    return _union(frames)


def _with_fk_state(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    marked = mark_exists(child, parent, F.col(key), key, "__known")
    return marked.withColumn("__fk", F.when(F.col(key).isNull(), F.lit("missing"))
                                      .when(F.col("__known"), F.lit("valid")).otherwise(F.lit("unknown")))


def foreign_key_coverage(child: DataFrame, parent: DataFrame, key: str = "lead_id") -> DataFrame:
    """Child rows whose key is missing, names no parent row (orphan) or is valid; plus the total."""
    marked = _with_fk_state(child.select(key), parent.select(key), key)
    return marked.agg(
        F.count_if(F.col("__fk") == "missing").alias("missing"),
        F.count_if(F.col("__fk") == "unknown").alias("orphan"),
        F.count_if(F.col("__fk") == "valid").alias("valid"),
        F.count(F.lit(1)).alias("total"),
    )


def orphan_rows(child: DataFrame, parent: DataFrame, key: str = "lead_id") -> DataFrame:
    """Child rows whose key is NULL or held by no parent row, with the reason; repeats stay."""
    keys = parent.select(F.col(key).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
    orphans = child.join(keys, child[key] == keys["__pk"], "left_anti")
    return orphans.withColumn("reason", F.when(F.col(key).isNull(), F.lit("missing")).otherwise(F.lit("unknown")))


def orphan_conversions(leads: DataFrame, conversions: DataFrame) -> DataFrame:
    return orphan_rows(conversions.select(*CONVERSION_SOURCE_COLUMNS), leads, "lead_id")


def orphan_email_coverage(leads: DataFrame, conversions: DataFrame) -> DataFrame:
    """Per orphan row: whether some raw lead has the same normalized email."""
    orphans = orphan_rows(conversions, leads).select(
        "conversion_id", "lead_id", normalize_text("email").alias("email_normalized"))
    lead_emails = leads.select(normalize_text("email").alias("__email"))
    return mark_exists(orphans, lead_emails, "email_normalized", "__email", "email_in_leads")


def unparsed_dates(tables: dict[str, DataFrame], columns: dict[str, str]) -> DataFrame:
    """Rows whose date fails every accepted shape (NULL included), NULL rows and all rows."""
    return _union([
        tables[name].agg(
            F.count_if(parse_mixed_date(col).isNull()).alias("unparsed_rows"),
            F.count_if(F.col(col).isNull()).alias("null_rows"),
            F.count(F.lit(1)).alias("total_rows"),
        ).select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                 "unparsed_rows", "null_rows", "total_rows")
        for name, col in columns.items()])


def _lead_points(leads: DataFrame) -> DataFrame:
    return leads.select("lead_id", normalize_text("email").alias("__email"),
                        parse_mixed_date("created_at").alias("__created"), "created_at")


def orphan_prior_lead_counts(leads: DataFrame, conversions: DataFrame) -> DataFrame:
    """Per orphan row: same-email raw leads created on or before signing, and all same-email raw leads."""
    orphans = orphan_rows(conversions, leads).select(
        "conversion_id", normalize_text("email").alias("email_normalized"),
        parse_mixed_date("signed_date").alias("signed_date"))
    lead_points = _lead_points(leads)
    with_prior = count_prior_matches(orphans, lead_points, "email_normalized", "signed_date", "__created",
                                     "prior_leads", right_by="__email")
    return count_matches(with_prior, lead_points, "email_normalized", "__email", "same_email_leads") \
        .select("conversion_id", "email_normalized", "signed_date", "prior_leads", "same_email_leads")


def unresolved_orphan_candidates(leads: DataFrame, conversions: DataFrame) -> DataFrame:
    """Pairs of an orphan with no earlier same-email lead and each raw lead sharing its email."""
    counts = orphan_prior_lead_counts(leads, conversions).where(
        (F.col("prior_leads") == 0) & F.col("email_normalized").isNotNull())
    lead_points = _lead_points(leads)
    pairs = counts.join(lead_points, counts["email_normalized"] == lead_points["__email"], "inner")
    return pairs.select("conversion_id", "signed_date", "lead_id", "created_at",
                        F.col("__created").alias("created_date"))


def unresolved_orphan_lead_dates(leads: DataFrame, conversions: DataFrame) -> DataFrame:
    """Per orphan without an earlier same-email lead and per creation date of such leads: how many there are.

    Says the same as ``unresolved_orphan_candidates`` without listing pairs, which
    a placeholder email multiplies.
    """
    orphans = orphan_prior_lead_counts(leads, conversions).where((F.col("prior_leads") == 0) & F.col("email_normalized").isNotNull())
    dates = _lead_points(leads).groupBy("__email", F.col("__created").alias("created_date")).agg(F.count(F.lit(1)).alias("leads"))
    return orphans.join(dates, F.col("email_normalized") == F.col("__email")).select("conversion_id", "signed_date", "created_date", "leads")


def _per_id_email(df: DataFrame, extra: list[str] = ()) -> DataFrame:
    return (df.where(F.col("lead_id").isNotNull())
              .groupBy("lead_id", *extra, normalize_text("email").alias("email_normalized"))
              .agg(F.count(F.lit(1)).alias("n")))


def email_agreement_counts(leads: DataFrame, conversions: DataFrame) -> DataFrame:
    """Pairs of the naive ``lead_id`` join whose normalized emails agree, and those that do not.

    Counted as ``conversion rows * lead rows`` per (lead_id, email) and per lead_id,
    never by building the pairs.  Rows of both tables are counted together, so nothing is joined.
    """
    def rows(df: DataFrame, lead: int) -> DataFrame:
        return df.where(F.col("lead_id").isNotNull()).select(
            "lead_id", normalize_text("email").alias("email_normalized"),
            F.lit(1 - lead).cast("long").alias("cn"), F.lit(lead).cast("long").alias("ln"))

    per_email = rows(conversions, 0).unionByName(rows(leads, 1)).groupBy("lead_id", "email_normalized").agg(
        F.sum("cn").alias("cn"), F.sum("ln").alias("ln"))
    per_id = per_email.groupBy("lead_id").agg(
        (F.sum("cn") * F.sum("ln")).alias("total"),
        F.sum(F.when(F.col("email_normalized").isNotNull(), F.col("cn") * F.col("ln")).otherwise(0)).alias("agree"))
    summary = per_id.agg(F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("total"),
                         F.coalesce(F.sum("agree"), F.lit(0)).cast("long").alias("agree"))
    return summary.select(F.explode(F.array(
        F.struct(F.lit(True).alias("emails_agree"), F.col("agree").alias("pairs")),
        F.struct(F.lit(False).alias("emails_agree"), (F.col("total") - F.col("agree")).alias("pairs")),
    )).alias("r")).select("r.emails_agree", "r.pairs")


def email_mismatch_pairs(leads: DataFrame, conversions: DataFrame) -> DataFrame:
    """Every (conversion row, lead row) pair sharing a lead id whose normalized emails differ or are NULL.

    Both sides are first reduced to distinct (lead_id, email[, conversion_id])
    with a repeat count, joined, filtered, and the surviving combinations are
    expanded back to one row per pair.
    """
    conv = _per_id_email(conversions, ["conversion_id"]).withColumnsRenamed(
        {"email_normalized": "conversion_email", "n": "cn"})
    lead = _per_id_email(leads).withColumnsRenamed({"email_normalized": "lead_email", "n": "ln"})
    joined = conv.join(lead, "lead_id")
    differ = joined.where(~F.coalesce(F.col("conversion_email") == F.col("lead_email"), F.lit(False)))
    return (differ.withColumn("__i", F.explode(F.sequence(F.lit(1), F.col("cn") * F.col("ln"))))
                  .select("conversion_id", "lead_id", "conversion_email", "lead_email"))


def join_fanout(leads: DataFrame, conversions: DataFrame) -> DataFrame:
    """Conversion ids a naive ``lead_id`` join would multiply, from per-lead row counts."""
    lead_counts = (leads.where(F.col("lead_id").isNotNull()).groupBy(F.col("lead_id").alias("__lid"))
                        .agg(F.count(F.lit(1)).alias("__ln")))
    matched = conversions.select("conversion_id", "lead_id").join(
        lead_counts, F.col("lead_id") == F.col("__lid"), "inner")
    return (matched.groupBy("conversion_id").agg(
                F.count(F.lit(1)).alias("conversion_rows"),
                F.max("__ln").alias("lead_rows_max"),
                F.sum("__ln").cast("long").alias("joined_rows"))
            .where(F.col("joined_rows") > 1))


def fanout_details(leads: DataFrame, conversions: DataFrame) -> DataFrame:
    """Conversion rows of each fan-out id and the lead rows their lead ids point at."""
    ids = join_fanout(leads, conversions).select(F.col("conversion_id").alias("__fid"))
    conv_rows = conversions.join(ids, conversions["conversion_id"].eqNullSafe(ids["__fid"]), "inner")
    conv_side = conv_rows.select(F.col("__fid").alias("fanout_id"), F.lit("conversion").alias("side"),
                                 "lead_id", "email", F.col("signed_date").alias("date_raw"))
    targets = (conv_rows.where(F.col("lead_id").isNotNull())
                        .select(F.col("__fid").alias("fanout_id"), F.col("lead_id").alias("__lid")).distinct())
    lead_side = leads.join(targets, leads["lead_id"] == targets["__lid"], "inner").select(
        "fanout_id", F.lit("lead").alias("side"), "lead_id", "email", F.col("created_at").alias("date_raw"))
    return conv_side.unionByName(lead_side)


def numeric_summary(df: DataFrame, value: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max of non-NULL values; n = 0 without any."""
    v = F.col(value)
    moments = df.where(v.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"), F.min(v).alias("min"), F.max(v).alias("max"))
    quartiles = exact_quantiles(df, value, {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    columns = ("n", "mean", "stddev", "min", "p25", "p50", "p75", "max")
    return moments.unionByName(quartiles, allowMissingColumns=True).agg(*[F.max(c).alias(c) for c in columns])


def premium_summary(conversions: DataFrame) -> DataFrame:
    return numeric_summary(conversions.select(parse_amount("premium").alias("premium")), "premium")


def negative_premiums(conversions: DataFrame) -> DataFrame:
    """Raw rows whose parsed premium is below zero, with raw text and status."""
    return (conversions.select("conversion_id", F.col("premium").alias("premium_raw"),
                               parse_amount("premium").alias("premium"), F.col("status").alias("status_raw"))
                       .where(F.col("premium") < 0))


def date_range(tables: dict[str, DataFrame], columns: dict[str, str]) -> DataFrame:
    """Earliest and latest parsed date per table and column."""
    return _union([
        tables[name].select(parse_mixed_date(col).alias("__d")).agg(
            F.min("__d").alias("min_date"), F.max("__d").alias("max_date"))
        .select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), "min_date", "max_date")
        for name, col in columns.items()])


DATE_COLUMNS = {"leads": "created_at", "conversions": "signed_date"}
SOURCE_COLUMNS = {"leads": LEAD_SOURCE_COLUMNS, "conversions": CONVERSION_SOURCE_COLUMNS}
KEYS = {"leads": "lead_id", "conversions": "conversion_id"}


def profile_report(leads: DataFrame, conversions: DataFrame) -> DataFrame:
    """One long report over both raw tables: (section, table_name, item, value).

    Collects shapes, NULL counts, duplicates, date shapes, key coverage,
    fan-out, unparsed dates and value ranges into a single table for review.
    """
    tables = {"leads": leads, "conversions": conversions}

    def rows(df: DataFrame, section: str, table: str | None, item_cols: list[str], value_cols: list[str]) -> DataFrame:
        t = F.col("table_name") if table is None else F.lit(table)
        item = F.concat_ws(".", *[F.col(c).cast("string") for c in item_cols]) if item_cols else F.lit("")
        return df.select(F.lit(section).alias("section"), t.alias("table_name"), item.alias("__item"),
                         *[F.col(c).cast("string").alias(c) for c in value_cols]) \
                 .unpivot(["section", "table_name", "__item"], value_cols, "metric", "value") \
                 .select("section", "table_name",
                         F.concat_ws(".", *[c for c in ["__item", "metric"]]).alias("item"), "value")

    parts = [
        rows(profile_shape(tables), "shape", None, [], ["row_count", "column_count", "column_names"]),
        rows(profile_nulls(tables), "nulls", None, ["column_name"], ["null_count"]),
        rows(duplicate_row_count(tables, SOURCE_COLUMNS), "duplicate_rows", None, [], ["surplus_rows", "copied_records"]),
        rows(duplicate_key_count(tables, KEYS), "duplicate_keys", None, [],
             ["surplus_rows", "repeated_keys", "null_key_rows"]),
        rows(date_format_census(tables, DATE_COLUMNS), "date_shapes", None, ["column_name", "date_shape"], ["row_count"]),
        rows(normalization_impact(tables), "email_normalization", None, [], ["distinct_raw", "distinct_normalized"]),
        rows(foreign_key_coverage(conversions, leads), "foreign_keys", "conversions", [],
             ["missing", "orphan", "valid", "total"]),
        rows(unparsed_dates(tables, DATE_COLUMNS), "unparsed_dates", None, ["column_name"],
             ["unparsed_rows", "null_rows"]),
        rows(join_fanout(leads, conversions).agg(F.count(F.lit(1)).alias("fanout_ids"),
                                                 F.coalesce(F.sum("joined_rows"), F.lit(0)).alias("joined_rows")),
             "fanout", "conversions", [], ["fanout_ids", "joined_rows"]),
        rows(premium_summary(conversions), "premium", "conversions", [],
             ["n", "mean", "stddev", "min", "p25", "p50", "p75", "max"]),
        rows(date_range(tables, DATE_COLUMNS), "date_range", None, ["column_name"], ["min_date", "max_date"]),
    ]
    return _union(parts)
