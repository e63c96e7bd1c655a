"""Incremental maintenance over several batches equals the batch build, and a replayed batch is skipped."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from leadline.plans.layers import build_layers
from leadline.plans.marts import monthly_conversion_kpi
from leadline.sources.raw import read_conversions, read_leads
from leadline.sources.schemas import CONVERSIONS_SCHEMA, LEADS_SCHEMA
from leadline.streaming.changelog import ChangeLogTable, CommitLog
from leadline.streaming.incremental import IncrementalModel
from tests.helpers import _close, normalized_rows


def _same(a, b):
    ra = normalized_rows([tuple(r) for r in a.select(*b.columns).collect()])
    rb = normalized_rows([tuple(r) for r in b.collect()])
    assert len(ra) == len(rb)
    assert all(_close(x, y) for x, y in zip(ra, rb))


@pytest.fixture(scope="module")
def maintained(spark, data_root):
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        path = f"{data_root}/sf0.001"
    leads, convs = read_leads(spark, path), read_conversions(spark, path)
    # Three load-time slices; contracts of a slice may arrive before their leads.
    cuts = leads.select(F.percentile_approx("ingested_at", [0.34, 0.67]).alias("q")).first()["q"]
    def slice_(df, i):
        lo = cuts[i - 1] if i > 0 else None
        hi = cuts[i] if i < len(cuts) else None
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("ingested_at") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("ingested_at") <= F.lit(hi))
        return df.where(cond)
    # Compact after every second batch so reads combine a snapshot with later changes.
    model = IncrementalModel(spark, tempfile.mkdtemp(prefix="leadline-incremental-"), compact_every=2)
    model.init_tables(leads, convs)
    for batch_id, i in enumerate([0, 1, 2]):
        model.apply(slice_(leads, i), slice_(convs, i), batch_id)
    # Batch 1 is delivered again after a restart: it must be skipped, not applied twice.
    model.apply(slice_(leads, 1), slice_(convs, 1), 1)
    return model, build_layers(leads, convs)


def test_canonical_leads(maintained):
    model, layers = maintained
    _same(model.canonical(), layers.canonical)


def test_attribution(maintained):
    model, layers = maintained
    _same(model.attribution(), layers.attribution)


def test_kpi(maintained):
    model, layers = maintained
    _same(model.kpi(), monthly_conversion_kpi(layers.lead_mart))


def test_customer_mart(maintained):
    model, layers = maintained
    _same(model.customers(), layers.customer)


def test_deduplicated_contracts(maintained):
    model, layers = maintained
    _same(model.dedup(layers.staged_conversions.columns), layers.dedup)


def test_a_late_lead_moves_only_contracts_signed_since(spark):
    """Made-up rows that share a placeholder email: a new lead leaves contracts signed before it alone."""
    loaded = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    leads = spark.createDataFrame([(i, "none@x.org", "car", "web", f"2024-01-{day:02}", None, "f", loaded) for i, day in ((1, 1), (2, 25))],
                                  LEADS_SCHEMA)
    contracts = spark.createDataFrame([(i, None, "none@x.org", "5", f"2024-01-{i:02}", "active", "f", loaded) for i in range(1, 31)],
                                      CONVERSIONS_SCHEMA)
    root = tempfile.mkdtemp(prefix="leadline-incremental-")
    model = IncrementalModel(spark, root)
    model.init_tables(leads, contracts)
    model.apply(leads.where("lead_id = 1"), contracts, 0)
    model.apply(leads.where("lead_id = 2"), contracts.limit(0), 1)
    moved = spark.read.parquet(f"{root}/attribution/data/batch=1")
    assert sorted(r.conversion_id for r in moved.collect()) == list(range(25, 31))
    _same(model.attribution(), build_layers(leads, contracts).attribution)


def test_a_batch_leaves_nothing_but_its_changes_on_disk(spark):
    """Made-up rows; what a batch stores for its own steps is gone once it is committed."""
    loaded = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    leads = spark.createDataFrame([(i, f"{i}@x.org", "car", "web", "2024-01-01", None, "f", loaded) for i in range(5)], LEADS_SCHEMA)
    contracts = spark.createDataFrame([(i, i, f"{i}@x.org", "5", "2024-01-02", "active", "f", loaded) for i in range(5)], CONVERSIONS_SCHEMA)

    def checkpoints():
        return {os.path.join(folder, name) for folder, _, names in os.walk(spark.sparkContext.getCheckpointDir().removeprefix("file:")) for name in names}

    root = tempfile.mkdtemp(prefix="leadline-incremental-")
    model = IncrementalModel(spark, root)
    model.init_tables(leads, contracts)
    before = checkpoints()
    for batch_id in (0, 1):
        model.apply(leads, contracts, batch_id)
    assert not checkpoints() - before
    assert os.listdir(f"{root}/_work") == []
    assert {r.source_record_count for r in model.canonical().collect()} == {2}


def test_changes_are_stored_in_small_files(spark, tmp_path):
    table = ChangeLogTable(spark, str(tmp_path), "t", ["id"], spark.range(1).schema, CommitLog(spark, str(tmp_path)))
    table.write(spark.range(10), 0, "a")
    assert {p.name.split(".")[-2] for p in tmp_path.rglob("part-*.parquet")} == {"zstd"}
