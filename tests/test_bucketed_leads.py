"""Canonical leads stored in buckets: the same results, and no shuffle of the leads by their id."""

import re

import pytest

from leadline.plans.attribution import attribute_conversions
from leadline.plans.layers import build_layers
from leadline.plans.marts import lead_conversion_mart
from leadline.plans.refresh import daily_refresh
from leadline.session import new_run_id, shared_path
from leadline.sources.publish import read_current
from leadline.sources.raw import read_conversions, read_leads
from leadline.sources.sinks import persist_bucketed, persist_table


@pytest.fixture
def no_broadcasts(spark):
    """Joins as they are planned for large tables."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


def shuffles_by_lead(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"Exchange hashpartitioning\((?:__|matched_)?lead_id#\d+L?, ", plan))


def test_leads_are_not_shuffled_again(spark, data_root, no_broadcasts):
    layers = build_layers(read_leads(spark, f"{data_root}/sf0.001"), read_conversions(spark, f"{data_root}/sf0.001"))
    folder = shared_path(spark, "test-buckets", new_run_id())
    plain = persist_table(layers.canonical, f"{folder}/plain")
    bucketed = persist_bucketed(layers.canonical, f"{folder}/bucketed", "lead_id")
    contracts = persist_table(layers.dedup, f"{folder}/contracts")
    attribution = persist_table(attribute_conversions(bucketed, contracts), f"{folder}/attribution")
    # The shuffle that is left is that of the contracts.
    assert [shuffles_by_lead(lead_conversion_mart(leads, attribution)) for leads in (plain, bucketed)] == [2, 1]
    assert sorted(bucketed.collect(), key=str) == sorted(plain.collect(), key=str)
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("bucketed_")]


def test_daily_run_with_buckets_publishes_the_same_marts(spark, data_root):
    leads, contracts = read_leads(spark, f"{data_root}/sf0.001"), read_conversions(spark, f"{data_root}/sf0.001")
    marts = []
    for bucket_leads in (False, True):
        root = shared_path(spark, "test-buckets", new_run_id())
        daily_refresh(spark, leads, contracts, root, new_run_id(), bucket_leads=bucket_leads)
        mart = read_current(spark, root, "lead_conversion_mart")
        marts.append(sorted(mart.drop("total_active_premium").collect(), key=str))
    assert marts[0] == marts[1] and marts[0]
