"""Every dataset with reference SQL equals it on the sample tables (sf0.001 and the odd-rows copy)."""

import os

import pytest

from leadline import jobs
from leadline.plans.sql import QUERIES
from leadline.sources.raw import read_conversions, read_leads
from tests.helpers import add_resolved, assert_same_rows, duckdb_connection

CORE = {"stage_leads", "stage_conversions", "dedupe_conversions", "attribute_conversions", "monthly_conversion_kpi"}
NAMES = sorted(set(QUERIES) - CORE)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(spark, request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path, add_resolved(duckdb_connection(path), read_leads(spark, path), read_conversions(spark, path))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sample, name):
    path, con = sample
    assert_same_rows(getattr(jobs, name)(spark, path), con, QUERIES[name])
