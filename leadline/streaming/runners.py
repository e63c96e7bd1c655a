"""Streaming jobs over the raw feeds.

Feeds are read with Spark's file source (new files are picked up as they
land; progress is kept in the checkpoint) and every job runs with the
``availableNow`` trigger, so one call processes everything that has landed
and stops; scheduled several times a day it becomes an intraday refresh, and
a restart resumes from the checkpoint without losing or repeating a file.

A file is read however old its date is.  One that changed after it was read
would be skipped in silence, so the size and date of every file are kept, and a
change raises an error (``leadline.streaming.files``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadline.operators.resolve import dedupe_finalize, dedupe_partial
from leadline.plans.deliveries import FEED_DATE_COLUMNS
from leadline.plans.resolution import CONVERSION_SURVIVOR_ORDER
from leadline.plans.staging import stage_conversions
from leadline.functions.calendar import utc_date, utc_hour
from leadline.functions.parsing import parse_mixed_date
from leadline.session import short_lived_shuffles
from leadline.sources.raw import table_path
from leadline.sources.schemas import CONVERSIONS_SCHEMA, LEADS_SCHEMA, SCHEMAS
from leadline.streaming.changelog import ChangeLogTable, CommitLog, new_attempt
from leadline.streaming.files import FileRegister
from leadline.streaming.incremental import IncrementalModel


# Files that one micro-batch reads at most, so that a first run over years of files takes many bounded steps.
MAX_FILES = 1000
# By default, files dated a week before the newest one are left out.
ANY_AGE = "36500d"


def feed_stream(spark: SparkSession, source_dir: str, feed: str, max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """Stream the table that batch jobs read, ``<feed>.parquet``, whether it is one file or a folder of part files."""
    reader = spark.readStream.schema(SCHEMAS[feed]).option("maxFileAge", ANY_AGE).option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark streams a single file only through a pattern; this one matches the table's own name.
    return reader.parquet(f"{source_dir.rstrip('/')}/{feed}.parque[t]")


def _run(spark: SparkSession, query_writer, checkpoint: str, source_dir: str, feeds: tuple[str, ...] = ("leads", "conversions")) -> None:
    """Process all files that have landed; those known from earlier runs must not have changed."""
    register = FileRegister(spark, f"{checkpoint.rstrip('/')}-files", [table_path(source_dir, feed) for feed in feeds])
    register.update()
    query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    register.update()


def land_feed(spark: SparkSession, source_dir: str, feed: str, path: str, checkpoint: str,
              run_id: str) -> DataFrame:
    """Append every delivered row of ``feed`` to the raw table, exactly once, partitioned by load date.

    Spark's file sink commits each micro-batch through its own log, so a
    restarted run neither loses nor repeats rows and readers never see a
    half-written batch.  Rows are kept exactly as delivered; ``load_date`` is
    the UTC date of ``ingested_at`` and ``run_id`` names the run that landed
    the row.  Rows are first brought together by date in parts of bounded size:
    each writing task sorts its rows by date, and an input split can hold millions.
    """
    stream = feed_stream(spark, source_dir, feed)
    out = stream.withColumn("load_date", utc_date("ingested_at")).withColumn("run_id", F.lit(run_id)).hint("rebalance", "load_date")
    _run(spark, out.writeStream.format("parquet").partitionBy("load_date").outputMode("append").option("path", path), checkpoint,
         source_dir, (feed,))
    cols = [f.name for f in SCHEMAS[feed].fields]
    landed = spark.read.parquet(path)
    return landed.select(*cols, F.col("load_date").cast("date").alias("load_date"), "run_id")


def _union_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    leads, convs = feed_stream(spark, source_dir, "leads"), feed_stream(spark, source_dir, "conversions")
    lead_t = T.StructType(LEADS_SCHEMA.fields)
    conv_t = T.StructType(CONVERSIONS_SCHEMA.fields)
    a = leads.select(F.lit("leads").alias("feed"), F.struct(*leads.columns).alias("lead"),
                     F.lit(None).cast(conv_t).alias("conversion"))
    b = convs.select(F.lit("conversions").alias("feed"), F.lit(None).cast(lead_t).alias("lead"),
                     F.struct(*convs.columns).alias("conversion"))
    return a.unionByName(b)


def run_incremental(spark: SparkSession, source_dir: str, root: str) -> IncrementalModel:
    """Advance the incremental model over every landed row of both feeds; returns the model."""
    model = IncrementalModel(spark, root)
    empty_l = spark.createDataFrame([], LEADS_SCHEMA)
    empty_c = spark.createDataFrame([], CONVERSIONS_SCHEMA)
    model.init_tables(empty_l, empty_c)

    def process(batch: DataFrame, batch_id: int) -> None:
        leads = batch.where(F.col("feed") == "leads").select("lead.*")
        convs = batch.where(F.col("feed") == "conversions").select("conversion.*")
        model.apply(leads, convs, batch_id)

    with short_lived_shuffles(spark):
        _run(spark, _union_feeds(spark, source_dir).writeStream.foreachBatch(process), f"{root}/_stream", source_dir)
    return model


def stream_dedupe_conversions(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Deduplicate the contract stream by id in Spark's state store; returns the current table.

    The stateful aggregation keeps, per conversion id, the best row so far and
    the row count; each trigger emits only the ids that changed (``update``
    mode), and those rows are upserted into the keyed change-log table.
    """
    staged = stage_conversions(feed_stream(spark, source_dir, "conversions"))
    agg = dedupe_partial(staged, "conversion_id", CONVERSION_SURVIVOR_ORDER)
    log = CommitLog(spark, root)
    table = ChangeLogTable(spark, root, "dedup_state", ["conversion_id"],
                           _static_schema(spark, agg), log)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        attempt = new_attempt()
        table.write(batch, batch_id, attempt)
        log.commit(batch_id, attempt)

    _run(spark, agg.writeStream.outputMode("update").foreachBatch(upsert), f"{root}/_stream", source_dir, ("conversions",))
    return dedupe_finalize(table.current(), "conversion_id", staged.columns, CONVERSION_SURVIVOR_ORDER)


def _static_schema(spark: SparkSession, streaming_df: DataFrame) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in streaming_df.schema.fields])


def _monitor_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    frames = [feed_stream(spark, source_dir, feed).select(
        F.lit(feed).alias("feed"), "source_file", "ingested_at",
        parse_mixed_date(col).alias("business_date")) for feed, col in FEED_DATE_COLUMNS.items()]
    return frames[0].unionByName(frames[1])


def _upsert_aggregate(spark: SparkSession, agg: DataFrame, keys: list[str], root: str, source_dir: str) -> ChangeLogTable:
    log = CommitLog(spark, root)
    table = ChangeLogTable(spark, root, "cells", keys, _static_schema(spark, agg), log)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        attempt = new_attempt()
        table.write(batch, batch_id, attempt)
        log.commit(batch_id, attempt)

    _run(spark, agg.writeStream.outputMode("update").foreachBatch(upsert), f"{root}/_stream", source_dir)
    return table


def stream_delivery_volume(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Rows and files per feed and UTC hour, kept current from both feed streams.

    The state store counts rows per (feed, hour, file); the distinct file count
    per hour is taken when reading, so late rows always land in their own
    hour and no window is ever closed.
    """
    rows = _monitor_rows(spark, source_dir)
    agg = rows.groupBy("feed", utc_hour("ingested_at").alias("hour_start"), "source_file") \
              .agg(F.count(F.lit(1)).alias("n"))
    table = _upsert_aggregate(spark, agg, ["feed", "hour_start", "source_file"], root, source_dir)
    return table.current().groupBy("feed", "hour_start").agg(F.sum("n").cast("long").alias("rows"),
                                                             F.count(F.lit(1)).alias("files"))


def stream_late_arrivals(spark: SparkSession, source_dir: str, root: str, days: int) -> DataFrame:
    """Per feed and load day: rows, rows more than ``days`` late, unparsed dates and the largest delay."""
    rows = _monitor_rows(spark, source_dir)
    load_date = utc_date("ingested_at")
    delay = F.datediff(load_date, F.col("business_date")).cast("long")
    agg = rows.groupBy("feed", load_date.alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(delay > days).alias("late_rows"),
        F.count_if(F.col("business_date").isNull()).alias("unparsed_rows"), F.max(delay).alias("max_delay_days"))
    return _upsert_aggregate(spark, agg, ["feed", "load_date"], root, source_dir).current()
