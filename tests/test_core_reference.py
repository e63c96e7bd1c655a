"""The core datasets equal their reference SQL on the sample tables."""

import os

import pytest

from leadline import jobs
from leadline.plans.sql import QUERIES
from leadline.sources.raw import read_conversions, read_leads
from tests.helpers import add_resolved, assert_same_rows, duckdb_connection

CORE = ["stage_leads", "stage_conversions", "dedupe_conversions", "attribute_conversions", "monthly_conversion_kpi"]


def _scales(root):
    return [s for s in ("sf0.001", "odd") if os.path.isdir(f"{root}/{s}")]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample_dir(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.mark.parametrize("name", CORE)
def test_dataset_matches_reference(spark, sample_dir, name):
    con = add_resolved(duckdb_connection(sample_dir), read_leads(spark, sample_dir), read_conversions(spark, sample_dir))
    df = getattr(jobs, name)(spark, sample_dir)
    assert_same_rows(df, con, QUERIES[name], ordered=(name == "monthly_conversion_kpi"))
