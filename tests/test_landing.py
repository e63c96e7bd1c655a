"""Landing the raw feeds is exactly once across restarts and keeps every row as delivered."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from leadline.sources.raw import read_conversions, read_leads
from leadline.sources.schemas import SCHEMAS
from leadline.streaming.files import RewrittenFileError
from leadline.streaming.runners import land_feed


@pytest.fixture(scope="module")
def sample_dir(data_root):
    path = f"{data_root}/odd"
    return path if os.path.isdir(path) else f"{data_root}/sf0.001"


@pytest.mark.parametrize("feed", ["leads", "conversions"])
def test_restart_neither_loses_nor_repeats(spark, sample_dir, feed):
    root = tempfile.mkdtemp(prefix="leadline-landing-")
    first = land_feed(spark, sample_dir, feed, f"{root}/table", f"{root}/checkpoint", "run-a")
    second = land_feed(spark, sample_dir, feed, f"{root}/table", f"{root}/checkpoint", "run-b")
    source = (read_leads if feed == "leads" else read_conversions)(spark, sample_dir)
    cols = [f.name for f in SCHEMAS[feed].fields]
    assert second.count() == first.count() == source.count()
    assert second.select(*cols).exceptAll(source.select(*cols)).count() == 0
    assert source.select(*cols).exceptAll(second.select(*cols)).count() == 0
    assert {r["run_id"] for r in second.select("run_id").distinct().collect()} == {"run-a"}
    bad_dates = second.where(F.col("load_date") != F.to_date("ingested_at")).count()
    assert bad_dates == 0


def _folder(spark, parts):
    folder = tempfile.mkdtemp(prefix="leadline-feed-")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{folder}/leads.parquet")
    return folder


def test_back_dated_files_are_read(spark, sample_dir):
    leads = read_leads(spark, sample_dir)
    folder = _folder(spark, leads.randomSplit([0.5, 0.5], seed=1))
    files = sorted(f for f in os.listdir(f"{folder}/leads.parquet") if f.endswith(".parquet"))
    month_ago = os.path.getmtime(f"{folder}/leads.parquet/{files[0]}") - 30 * 86400
    os.utime(f"{folder}/leads.parquet/{files[0]}", (month_ago, month_ago))
    landed = land_feed(spark, folder, "leads", f"{folder}/table", f"{folder}/checkpoint", "run-a")
    assert landed.count() == leads.count()
    # A file that lands later with an old date is read by the next run.
    leads.limit(7).coalesce(1).write.mode("append").parquet(f"{folder}/leads.parquet")
    new = next(f for f in os.listdir(f"{folder}/leads.parquet") if f.endswith(".parquet") and f not in files)
    os.utime(f"{folder}/leads.parquet/{new}", (month_ago, month_ago))
    landed = land_feed(spark, folder, "leads", f"{folder}/table", f"{folder}/checkpoint", "run-b")
    assert landed.count() == leads.count() + 7


def test_rewritten_files_raise_an_error(spark, sample_dir):
    leads = read_leads(spark, sample_dir)
    folder = _folder(spark, [leads.limit(50)])
    land_feed(spark, folder, "leads", f"{folder}/table", f"{folder}/checkpoint", "run-a")
    file = next(f for f in os.listdir(f"{folder}/leads.parquet") if f.endswith(".parquet"))
    other = _folder(spark, [leads.limit(60)])
    new = next(f for f in os.listdir(f"{other}/leads.parquet") if f.endswith(".parquet"))
    shutil.copy(f"{other}/leads.parquet/{new}", f"{folder}/leads.parquet/{file}")
    with pytest.raises(RewrittenFileError):
        land_feed(spark, folder, "leads", f"{folder}/table", f"{folder}/checkpoint", "run-b")
