"""A third of all rows under one email: attribution and the customer mart still equal the reference SQL."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from leadline import jobs
from leadline.plans.sql import QUERIES
from leadline.sources.raw import read_table
from leadline.sources.schemas import SCHEMAS
from leadline.sources.raw import read_conversions, read_leads
from tests.helpers import add_resolved, assert_same_rows, duckdb_connection

# Invented placeholder address given to a third of the rows.
HOT = "  Hot.Placeholder@example.com"


@pytest.fixture(scope="module")
def skewed_dir(spark, data_root):
    src = f"{data_root}/odd" if os.path.isdir(f"{data_root}/odd") else f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="leadline-skew-")
    for name in ("leads", "conversions", "feed_files"):
        df = read_table(spark, f"{src}/{name}.parquet", SCHEMAS[name])
        if name != "feed_files":
            hot = F.pmod(F.xxhash64(*df.columns), F.lit(3)) == 0
            df = df.withColumn("email", F.when(hot, F.lit(HOT)).otherwise(F.col("email")))
        df.coalesce(1).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("name", ["attribute_conversions", "orphan_prior_lead_counts", "monthly_conversion_kpi"])
def test_hot_email(spark, skewed_dir, name):
    con = add_resolved(duckdb_connection(skewed_dir), read_leads(spark, skewed_dir), read_conversions(spark, skewed_dir))
    assert_same_rows(getattr(jobs, name)(spark, skewed_dir), con, QUERIES[name])


def test_hot_email_in_customer_mart(spark, skewed_dir):
    """Every merged lead and every active contract counts for exactly one customer, and each email is one row."""
    customers = jobs.customer_mart(spark, skewed_dir).collect()
    named = [r.customer_id for r in customers if r.customer_id is not None]
    assert len(named) == len(set(named))
    assert sum(r.lead_count for r in customers) == jobs.canonical_leads(spark, skewed_dir).count()
    active = jobs.dedupe_conversions(spark, skewed_dir).where("status = 'active'").count()
    assert sum(r.active_contract_count for r in customers) == active
