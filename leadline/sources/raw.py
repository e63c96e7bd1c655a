"""Readers for the raw inputs.

Raw tables are read with their fixed schema so that column pruning and filter
pushdown reach the Parquet scan and no type is ever inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadline.sources.schemas import CONVERSIONS_SCHEMA, FEED_FILES_SCHEMA, LEADS_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table, with a fixed schema when one is given.

    Load dates and hours are defined on UTC, so the session time zone is
    pinned to UTC for the jobs that read raw tables.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return spread(reader.parquet(path))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's cores when its splits would leave more than half of them idle.

    A raw table delivered as a few large files with one row group each is
    read by as many tasks as it has row groups, and the whole row-wise
    cleaning would then run on those few cores.  Otherwise the table is read
    as it lies: spreading shuffles all of it, and Spark packs many small files
    into slightly fewer splits than there are cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() <= cores:
        return df.repartition(cores)
    return df


def read_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "leads"), LEADS_SCHEMA)


def read_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "conversions"), CONVERSIONS_SCHEMA)


def read_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "feed_files"), FEED_FILES_SCHEMA)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """Read header CSV exports as delivered.

    Quoted fields may hold commas, line breaks and doubled quotes; an empty field is NULL; padding inside a
    field is kept (the cleaning step decides what padding means).
    """
    return (spark.read
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .option("escape", '"')
            .option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .options(**options)
            .schema(schema)
            .csv(path))


RECORD = "record"


def csv_intake(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV exports with ``record``, the text of each malformed record; it is NULL for good ones.

    ``path`` holds a folder ``source_file=<name>`` for each export file.  A record is
    malformed if it has more or fewer fields than the header or an id that is not
    a 64-bit integer.  Store the result before using it: Spark parses a record
    differently when only some columns are read.
    """
    fields = [*schema.fields, T.StructField(RECORD, T.StringType()), T.StructField("source_file", T.StringType())]
    return csv_scan(spark, path, T.StructType(fields), columnNameOfCorruptRecord=RECORD)


def reject_reason(schema: T.StructType) -> Column:
    """Why a record was rejected: ``fields`` for a wrong number of fields, else ``id``."""
    texts = ", ".join(f"{name} string" for name in [*schema.names, "malformed"])
    parsed = F.from_csv(RECORD, texts, {"columnNameOfCorruptRecord": "malformed", "escape": '"', "mode": "PERMISSIVE"})
    return F.when(parsed["malformed"].isNotNull(), "fields").otherwise("id")
