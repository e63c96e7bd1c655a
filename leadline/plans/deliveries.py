"""Monitoring of the inbound feeds against the delivery manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.functions.calendar import utc_date, utc_hour
from leadline.functions.parsing import parse_mixed_date
from leadline.sources.schemas import SOURCE_COLUMNS

FEED_DATE_COLUMNS = {"leads": "created_at", "conversions": "signed_date"}


def _landed(feeds: dict[str, DataFrame]) -> DataFrame:
    frames = [df.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("landed_rows"))
                .select(F.lit(feed).alias("feed"), "file_name", "landed_rows") for feed, df in feeds.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def reconcile_deliveries(feed_files: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Per (feed, file): manifest deliveries and declared rows against landed rows, with a status.

    Status, first that holds: ``unannounced`` (no manifest row), ``missing``
    (nothing landed), ``unknown`` (a declared count is NULL), ``short``,
    ``excess``, else ``ok``.
    """
    manifest = feed_files.groupBy("feed", "file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("declared_rows").alias("__declared"),
        F.count_if(F.col("declared_rows").isNull()).alias("__null_declared"))
    landed = _landed(feeds)
    joined = manifest.join(landed, ["feed", "file_name"], "full")
    deliveries = F.coalesce(F.col("deliveries"), F.lit(0)).cast("long")
    declared = F.when(F.coalesce(F.col("__null_declared"), F.lit(1)) == 0, F.col("__declared")).cast("long")
    landed_rows = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("long")
    out = joined.select("feed", "file_name", deliveries.alias("deliveries"), declared.alias("declared_rows"),
                        landed_rows.alias("landed_rows"))
    status = (F.when(F.col("deliveries") == 0, "unannounced")
               .when(F.col("landed_rows") == 0, "missing")
               .when(F.col("declared_rows").isNull(), "unknown")
               .when(F.col("landed_rows") < F.col("declared_rows"), "short")
               .when(F.col("landed_rows") > F.col("declared_rows"), "excess")
               .otherwise("ok"))
    return out.withColumn("status", status)


def blocking_deliveries(reconciliation: DataFrame) -> DataFrame:
    """Files that must block the daily run: missing or short."""
    return reconciliation.where(F.col("status").isin("missing", "short"))


def resent_deliveries(feed_files: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Files delivered more than once, with landed rows and distinct records among them."""
    resent = (feed_files.groupBy("feed", "file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at")).where(F.col("deliveries") > 1))
    frames = []
    for feed, df in feeds.items():
        cols = list(SOURCE_COLUMNS[feed])
        wanted = resent.where(F.col("feed") == feed).select(F.col("file_name").alias("source_file"))
        rows = df.join(wanted, "source_file", "left_semi")
        per_record = rows.groupBy("source_file", *cols).agg(F.count(F.lit(1)).alias("n"))
        frames.append(per_record.groupBy(F.col("source_file").alias("file_name")).agg(
            F.sum("n").cast("long").alias("landed_rows"), F.count(F.lit(1)).alias("distinct_records"))
            .select(F.lit(feed).alias("feed"), "file_name", "landed_rows", "distinct_records"))
    landed = frames[0]
    for f in frames[1:]:
        landed = landed.unionByName(f)
    joined = resent.join(landed, ["feed", "file_name"], "left")
    return joined.select("feed", "file_name", "deliveries", "first_delivered_at", "last_delivered_at",
                         F.coalesce(F.col("landed_rows"), F.lit(0)).cast("long").alias("landed_rows"),
                         F.coalesce(F.col("distinct_records"), F.lit(0)).cast("long").alias("distinct_records"))


def feed_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """Both feeds as (feed, source_file, ingested_at, business_date) rows."""
    frames = [df.select(F.lit(feed).alias("feed"), "source_file", "ingested_at",
                        parse_mixed_date(FEED_DATE_COLUMNS[feed]).alias("business_date"))
              for feed, df in feeds.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def delivery_volume_by_hour(rows: DataFrame) -> DataFrame:
    """Rows and distinct files landed per feed and UTC hour."""
    per_file = rows.groupBy("feed", utc_hour("ingested_at").alias("hour_start"), "source_file") \
                   .agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("feed", "hour_start").agg(F.sum("n").cast("long").alias("rows"),
                                                      F.count(F.lit(1)).alias("files"))


def late_arrival_monitor(rows: DataFrame, days: int = 30) -> DataFrame:
    """Per feed and load day: rows, rows more than ``days`` late, unparsed business dates and the largest delay."""
    load_date = utc_date("ingested_at")
    delay = F.datediff(load_date, F.col("business_date")).cast("long")
    return rows.groupBy("feed", load_date.alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > days).alias("late_rows"),
        F.count_if(F.col("business_date").isNull()).alias("unparsed_rows"),
        F.max(delay).alias("max_delay_days"),
    )
