"""How often large tables are shuffled, sorted and joined: the steps that decide whether a job scales."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from leadline.plans.attribution import attribute_conversions
from leadline.plans.corrections import add_revision, latest_revisions
from leadline.plans.customers import shopping_episodes
from leadline.plans.layers import RAW_TEXTS, build_layers, checkpointed, stored_layer
from leadline.plans.profiling import email_agreement_counts
from leadline.session import new_run_id, shared_path
from leadline.sources.schemas import CONVERSIONS_SCHEMA, LEADS_SCHEMA
from leadline.streaming.changelog import ChangeLogTable, CommitLog
from leadline.streaming.runners import land_feed

LOADED = dt.datetime(2024, 3, 1, 12)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def lead(lead_id, email, day=0):
    return lead_id, email, "auto", "search", "2024-01-05", "North", "leads.csv", LOADED + dt.timedelta(days=day)


def contract(conversion_id, lead_id, email):
    return conversion_id, lead_id, email, "10,5", "2024-02-01", "active", "contracts.csv", LOADED


def tables(spark):
    """Made-up leads and contracts; one lead has two emails, one contract has no lead."""
    leads = [lead(1, "a@x.test"), lead(1, "A@x.test "), lead(1, "b@x.test", 1), lead(2, None), lead(3, "c@x.test")]
    contracts = [contract(10, 1, "a@x.test"), contract(10, 1, "a@x.test"), contract(11, 2, None), contract(12, None, "c@x.test")]
    return spark.createDataFrame(leads, LEADS_SCHEMA), spark.createDataFrame(contracts, CONVERSIONS_SCHEMA)


def test_kept_leads_are_not_shuffled_by_id(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        layers = build_layers(*tables(spark), persist=checkpointed)
        attribution = plan(attribute_conversions(layers.canonical, layers.dedup))
        # Contracts move by claimed lead, and both sides of the as-of match by email.
        assert attribution.count("Exchange hashpartitioning(lead_id") == 1
        assert "Exchange hashpartitioning(__lead_id" not in attribution
    finally:
        spark.conf.set(setting, before)
    path = shared_path(spark, "test-layers", new_run_id())
    assert not set(RAW_TEXTS) & set(stored_layer(build_layers(*tables(spark)).attribution, "attribute_conversions", path).columns)


def test_rows_are_shuffled_before_they_are_merged(spark):
    layers = build_layers(*tables(spark))
    for merged in (layers.canonical, layers.dedup):
        above, below = plan(merged).split("Exchange hashpartitioning")
        assert "Aggregate" in above and "Aggregate" not in below
    assert not set(RAW_TEXTS) & set(checkpointed(layers.dedup, "dedupe_conversions").columns)
    assert set(RAW_TEXTS) <= set(checkpointed(layers.dedup, "dedupe_conversions", raw_texts=True).columns)


def test_episodes_shuffle_leads_once(spark):
    mart = checkpointed(build_layers(*tables(spark)).lead_mart, "lead_conversion_mart")
    assert plan(shopping_episodes(mart)).count("Exchange") == 1


def test_rows_of_the_last_revision_are_found_without_moving_them(spark):
    leads, _ = tables(spark)
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        assert "SortMergeJoin" not in plan(latest_revisions(add_revision(leads, leads.limit(1)).localCheckpoint()))
    finally:
        spark.conf.set(setting, before)


def test_a_table_of_one_batch_is_read_without_a_shuffle(spark):
    root = shared_path(spark, "test-changes", new_run_id())
    log = CommitLog(spark, root)
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, value string")
    table = ChangeLogTable(spark, root, "t", ["id"], rows.schema, log)
    table.write(rows, 0, "first")
    log.commit(0, "first")
    assert "Exchange hashpartitioning(id" not in plan(table.current())
    assert sorted(table.current().collect()) == [(1, "a"), (2, "b")]
    table.write(rows.where("id = 2").withColumn("value", F.lit("c")), 1, "second")
    assert sorted(table.current().collect()) == [(1, "a"), (2, "b")]
    log.commit(1, "second")
    assert sorted(table.current().collect()) == [(1, "a"), (2, "c")]
    table.compact("third")
    assert "Exchange" not in plan(table.current())
    assert sorted(table.current().collect()) == [(1, "a"), (2, "c")]


def test_email_agreement_is_counted_without_a_join(spark):
    counts = email_agreement_counts(*tables(spark))
    assert {r.emails_agree: r.pairs for r in counts.collect()} == {True: 4, False: 3}
    assert "Join" not in plan(counts)


def test_landing_writes_each_date_together(spark):
    source, out = tempfile.mkdtemp(prefix="leadline-land-"), tempfile.mkdtemp(prefix="leadline-landed-")
    rows = spark.createDataFrame([lead(i, "a@x.test", i % 2) for i in range(400)], LEADS_SCHEMA)
    rows.repartition(8).write.option("maxRecordsPerFile", 10).parquet(f"{source}/leads.parquet")
    landed = land_feed(spark, source, "leads", f"{out}/leads", f"{out}/progress", "run")
    assert sorted(r.lead_id for r in landed.collect()) == list(range(400))
    files = [name for _, _, names in os.walk(f"{out}/leads") for name in names if name.endswith(".parquet")]
    assert len(files) == 2
