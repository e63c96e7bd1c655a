"""Physical plans: no cartesian products, no row-at-a-time Python, pruned scans, no Expand in the lead merge."""

import pytest

from leadline import jobs
from leadline.plans.credit import channel_credit_by_touch
from leadline.plans.layers import build_layers
from leadline.sources.raw import read_conversions, read_leads, spread


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.001"


def _layers(spark, sample):
    return build_layers(read_leads(spark, sample), read_conversions(spark, sample))


@pytest.mark.parametrize("name", ["canonical", "dedup", "attribution", "lead_mart", "kpi", "customer"])
def test_layers_have_no_cartesian_or_python(spark, sample, name):
    plan = _plan(getattr(_layers(spark, sample), name))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan, f"{name} plans {forbidden}"


@pytest.mark.parametrize("name", ["orphan_prior_lead_counts", "email_agreement_counts", "join_fanout",
                                  "kpi_rollup", "conversion_cohort_matrix"])
def test_no_cartesian_or_python(spark, sample, name):
    plan = _plan(getattr(jobs, name)(spark, sample))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan, f"{name} plans {forbidden}"


def test_lead_merge_has_no_expand(spark, sample):
    assert "Expand" not in _plan(_layers(spark, sample).canonical)


def test_attribution_window_is_per_email_and_day_reduced(spark, sample):
    plan = _plan(_layers(spark, sample).attribution)
    assert "Window" in plan and "CartesianProduct" not in plan


def test_scan_reads_only_needed_columns(spark, sample):
    plan = _plan(_layers(spark, sample).canonical)
    assert "ReadSchema: struct<lead_id:bigint,email:string,vertical:string,source:string,created_at:string,region:string>" in plan
    assert "ingested_at" not in plan.split("ReadSchema")[1].split(">")[0]


def test_contracts_are_deduplicated_once_for_attribution(spark, data_root):
    contracts = jobs._resolved(spark, f"{data_root}/sf0.001").dedup
    assert "Aggregate" not in contracts._jdf.queryExecution().optimizedPlan().toString()


def test_a_scan_that_keeps_most_cores_busy_is_not_shuffled(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    spark.range(0, 100, 1, cores).write.parquet(f"{tmp_path}/few")
    table = spark.read.parquet(f"{tmp_path}/few")
    assert spread(table.coalesce(cores - 1)).rdd.getNumPartitions() == cores - 1
    assert spread(table.coalesce(1)).rdd.getNumPartitions() == cores


def test_channel_credit_shuffles_the_days_of_an_email_once(spark, sample):
    layers = _layers(spark, sample)
    leads, contracts = [df.localCheckpoint() for df in (layers.canonical, layers.attribution)]
    plan = channel_credit_by_touch(leads, contracts)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1


def test_stored_layers_leave_out_raw_texts_of_attributed_contracts(spark, sample):
    assert not set(jobs.RAW_TEXTS) & set(jobs._stored_layers(spark, sample).attribution.columns)
