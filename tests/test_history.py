"""Point-in-time jobs against differences of two reference SQL results (before and after the cutoff)."""

import os

import pytest
from pyspark.sql import functions as F

from leadline import jobs
from leadline.jobs import DEFAULT_CUTOFF
from leadline.plans.sql.core import ATTRIBUTE_CONVERSIONS, MONTHLY_CONVERSION_KPI
from leadline.sources.raw import read_conversions, read_leads
from tests.helpers import _norm, add_resolved, assert_same_rows, duckdb_connection

CUTOFF = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"


@pytest.fixture(scope="module")
def sample(spark, data_root):
    """The tables' folder, and two connections: one to all rows, one to the rows loaded by the cutoff."""
    path = f"{data_root}/odd" if os.path.isdir(f"{data_root}/odd") else f"{data_root}/sf0.001"
    leads, conversions = read_leads(spark, path), read_conversions(spark, path)
    now = add_resolved(duckdb_connection(path), leads, conversions)
    then = duckdb_connection(path)
    for name in ("leads", "conversions"):
        then.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet') WHERE ingested_at <= {CUTOFF}")
    loaded = F.col("ingested_at") <= F.lit(DEFAULT_CUTOFF)
    return path, now, add_resolved(then, leads.where(loaded), conversions.where(loaded))


def _kpi(con):
    return {tuple(r[:3]): r[3:] for r in con.execute(MONTHLY_CONVERSION_KPI).fetchall()}


def test_attribution_as_of_ingest(spark, sample):
    path, _, then = sample
    assert_same_rows(jobs.attribution_as_of_ingest(spark, path), then, ATTRIBUTE_CONVERSIONS)


def test_kpi_restatement(spark, sample):
    path, now, then = sample
    before, after = _kpi(then), _kpi(now)
    expected = set()
    for cell in set(before) | set(after):
        b = before.get(cell, (0, 0, 0, None))
        a = after.get(cell, (0, 0, 0, None))
        if b[:3] != a[:3]:
            expected.add(tuple(_norm(v) for v in (*cell, b[0], a[0], b[1], a[1],
                                                  b[3] if cell in before else None,
                                                  a[3] if cell in after else None)))
    got = {tuple(_norm(v) for v in r) for r in jobs.kpi_restatement(spark, path).collect()}
    assert got == expected


def test_late_lead_reattribution(spark, sample):
    path, now, then = sample
    cols = lambda rows: {r[0]: (r[12], r[13]) for r in rows}
    before = cols(then.execute(ATTRIBUTE_CONVERSIONS).fetchall())
    after = cols(now.execute(ATTRIBUTE_CONVERSIONS).fetchall())
    expected = {(cid, b[0], b[1], after.get(cid, (None, None))[0], after.get(cid, (None, None))[1])
                for cid, b in before.items() if b != after.get(cid, (None, None))}
    got = {tuple(r) for r in jobs.late_lead_reattribution(spark, path).collect()}
    assert got == expected
