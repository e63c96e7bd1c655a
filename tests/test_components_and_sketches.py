"""Connected components against a union-find, sketches within their tolerances, and the publish gate."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from leadline.functions.text import normalize_text
from leadline.operators.graph import connected_components, email_identity_components, star_edges
from leadline.plans.approx import approx_column_profile, approx_frequent_emails
from leadline.plans.refresh import daily_refresh
from leadline.sources.publish import current_run, read_current
from leadline.sources.raw import read_conversions, read_leads


@pytest.fixture(scope="module")
def sample_dir(data_root):
    path = f"{data_root}/odd"
    return path if os.path.isdir(path) else f"{data_root}/sf0.001"


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_chain_components(spark):
    # A chain 1-2-3-...-40 plus an isolated node: one round per doubling, component id is the minimum.
    pairs = [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(1, 40)]
    memberships = spark.createDataFrame([(i, a) for i, (a, b) in enumerate(pairs)] +
                                        [(i, b) for i, (a, b) in enumerate(pairs)], "g long, m string")
    nodes = spark.createDataFrame([(f"n{i:02d}",) for i in range(1, 42)], "node string")
    labels = {r["node"]: r["component"] for r in
              connected_components(nodes, star_edges(memberships, "g", "m")).collect()}
    assert set(labels.values()) == {"n01", "n41"}
    assert labels["n40"] == "n01" and labels["n41"] == "n41"


def test_email_components_match_union_find(spark, sample_dir):
    leads = read_leads(spark, sample_dir)
    rows = leads.select("lead_id", normalize_text("email").alias("e")).collect()
    nodes = {r["e"] for r in rows if r["e"] is not None}
    by_id = {}
    for r in rows:
        if r["lead_id"] is not None and r["e"] is not None:
            by_id.setdefault(r["lead_id"], set()).add(r["e"])
    pairs = [(min(es), e) for es in by_id.values() for e in es]
    expected = _union_find(pairs, nodes)
    sizes = Counter(expected.values())
    got = {r["email_normalized"]: (r["component_id"], r["component_size"])
           for r in email_identity_components(leads).collect()}
    assert got == {n: (c, sizes[c]) for n, c in expected.items()}


def test_frequent_emails_exact_threshold(spark, sample_dir):
    leads = read_leads(spark, sample_dir)
    total = leads.count()
    exact = Counter(r["e"] for r in leads.select(normalize_text("email").alias("e")).collect() if r["e"] is not None)
    got = {r["email_normalized"]: r["approx_rows"] for r in approx_frequent_emails(leads).collect()}
    must = {e for e, n in exact.items() if n >= 0.005 * total}
    assert must <= set(got)
    for e, n in got.items():
        assert exact[e] >= 0.004 * total
        assert abs(n - exact[e]) <= 0.001 * total


def test_column_profile_within_five_percent(spark, sample_dir):
    tables = {"leads": read_leads(spark, sample_dir), "conversions": read_conversions(spark, sample_dir)}
    got = {(r["table_name"], r["column_name"]): r for r in approx_column_profile(tables).collect()}
    for name, df in tables.items():
        for c in df.columns:
            exact = df.where(F.col(c).isNotNull()).select(c).distinct().count()
            r = got[(name, c)]
            assert r["rows"] == df.count()
            assert abs(r["approx_distinct"] - exact) <= 0.05 * exact


def test_daily_refresh_publishes_only_clean_runs(spark, sample_dir):
    root = tempfile.mkdtemp(prefix="leadline-publish-")
    leads, convs = read_leads(spark, sample_dir), read_conversions(spark, sample_dir)
    first = {r["table_name"]: r for r in daily_refresh(spark, leads, convs, root, "run1").collect()}
    assert all(r["published"] for r in first.values())
    assert current_run(spark, root) == "run1"
    kpi_rows = read_current(spark, root, "monthly_conversion_kpi").count()
    assert kpi_rows == first["monthly_conversion_kpi"]["row_count"]
    # Break the grain of the deduplicated contracts (a repeated id fails a critical check):
    # the run must not publish and readers must keep run1.
    from leadline.plans import layers as layers_module
    original = layers_module.dedupe_conversions

    def broken(staged):
        d = original(staged)
        return d.unionByName(d.limit(1))

    try:
        layers_module.dedupe_conversions = broken
        second = daily_refresh(spark, leads, convs, root, "run2").collect()
    finally:
        layers_module.dedupe_conversions = original
    assert not any(r["published"] for r in second)
    assert current_run(spark, root) == "run1"


def test_approx_quantiles_and_distinct_within_tolerance(spark, sample_dir):
    import math

    from leadline import jobs
    approx = {(r["vertical"], r["match_method"]): r for r in jobs.approx_lag_quantiles(spark, sample_dir).collect()}
    layers_rows = jobs.conversion_lag_quantiles(spark, sample_dir).collect()
    assert {(r["vertical"], r["match_method"]) for r in layers_rows} == set(approx)
    from leadline.plans import reports
    from leadline.plans.layers import build_layers
    layers = build_layers(read_leads(spark, sample_dir), read_conversions(spark, sample_dir))
    matched = reports._matched_with_lead(layers.attribution, layers.canonical, reports.DEFAULT_POLICY)
    groups = {}
    for r in matched.select(F.coalesce("lead_vertical", F.lit("unknown")).alias("v"), "match_method",
                            "days_to_conversion").collect():
        groups.setdefault((r["v"], r["match_method"]), []).append(r["days_to_conversion"])
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert approx[key]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = approx[key][col]
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (key, col)
    exact = {r["m"]: r["c"] for r in layers.staged_leads.groupBy(F.trunc("created_date", "month").alias("m"))
             .agg(F.count_distinct("email_normalized").alias("c")).collect()}
    for r in jobs.approx_distinct_customers_by_month(spark, sample_dir).collect():
        assert math.isclose(r["approx_customers"], exact[r["lead_month"]], rel_tol=0.05, abs_tol=0)
