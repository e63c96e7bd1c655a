"""Tables in folders, CSV exports, changed columns and other time zones. All rows are invented for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadline import jobs
from leadline.session import new_run_id, shared_path
from leadline.sources.raw import csv_scan, read_conversions, read_leads
from leadline.sources.schemas import LEADS_SOURCE_SCHEMA


@pytest.fixture(scope="module")
def folder_tables(spark, data_root):
    """The sample tables as folders of several part files, as Spark writes them."""
    folder = shared_path(spark, "test-tables", new_run_id())
    for name in ("leads", "conversions"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b.select(a.columns)).count() == 0


def test_streams_read_every_part_file(spark, folder_tables):
    assert jobs.land_leads_raw(spark, folder_tables).count() == read_leads(spark, folder_tables).count()
    assert same(jobs.delivery_volume_by_hour_stream(spark, folder_tables), jobs.delivery_volume_by_hour(spark, folder_tables))
    assert same(jobs.streaming_conversion_dedupe(spark, folder_tables), jobs.dedupe_conversions(spark, folder_tables))
    read_conversions(spark, folder_tables).limit(50).write.mode("append").parquet(f"{folder_tables}/conversions.parquet")
    assert jobs.land_conversions_raw(spark, folder_tables).count() == read_conversions(spark, folder_tables).count()


def test_load_dates_are_utc_in_every_session(spark, folder_tables):
    zone = spark.conf.get("spark.sql.session.timeZone")
    landed = jobs.land_leads_raw(spark, folder_tables)
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        from leadline.functions.calendar import utc_date, utc_hour
        late = spark.createDataFrame([(dt.datetime(2024, 3, 1, 2, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
        row = late.select(utc_date("t").alias("day"), F.unix_seconds(utc_hour("t")).alias("hour")).first()
        assert row.day == dt.date(2024, 3, 1)
        assert row.hour == dt.datetime(2024, 3, 1, 2, tzinfo=dt.timezone.utc).timestamp()
        assert landed.where(F.col("load_date") != utc_date("ingested_at")).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_profiles_show_the_columns_as_delivered(spark, data_root):
    folder = shared_path(spark, "test-tables", new_run_id())
    spark.read.parquet(f"{data_root}/sf0.001/leads.parquet").drop("region").withColumn("campaign", F.lit(None).cast("string")) \
         .write.parquet(f"{folder}/leads.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/conversions.parquet").write.parquet(f"{folder}/conversions.parquet")
    names = {r.table_name: r.column_names.split(",") for r in jobs.profile_shape(spark, folder).collect()}
    assert "campaign" in names["leads"] and "region" not in names["leads"]
    for job in (jobs.profile_nulls, jobs.approx_column_profile):
        columns = {r.column_name for r in job(spark, folder).where("table_name = 'leads'").collect()}
        assert "campaign" in columns and "region" not in columns


def test_csv_fields_with_quotes_commas_and_line_breaks(spark):
    path = shared_path(spark, "test-csv", new_run_id())
    text = ('lead_id,email,vertical,source,created_at,region\n'
            '1,"a ""x"", b@e.com",auto,,2024-01-01," North\nEast "\n'
            '2,c@e.com,"life, home",direct,01.02.2024,\n')
    spark.createDataFrame([(text.rstrip("\n"),)], "value string").coalesce(1).write.text(path)
    assert [tuple(r) for r in csv_scan(spark, path, LEADS_SOURCE_SCHEMA).orderBy("lead_id").collect()] == [
        (1, 'a "x", b@e.com', "auto", None, "2024-01-01", " North\nEast "),
        (2, "c@e.com", "life, home", "direct", "01.02.2024", None)]
