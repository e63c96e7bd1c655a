"""Property-based checks on small random inputs (invented by Hypothesis)."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadline.functions.text import normalize_text
from leadline.operators.joins import asof_join
from leadline.plans.layers import build_layers
from leadline.sources.schemas import CONVERSIONS_SCHEMA, LEADS_SCHEMA

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
T0 = dt.datetime(2024, 1, 1)
days = st.dates(min_value=dt.date(2023, 1, 1), max_value=dt.date(2023, 1, 20))
keys = st.sampled_from(["a", "b", "c", None])
ids = st.one_of(st.none(), st.integers(min_value=1, max_value=6))


@SETTINGS
@given(left=st.lists(st.tuples(keys, st.one_of(st.none(), days)), max_size=12),
       right=st.lists(st.tuples(ids, keys, st.one_of(st.none(), days)), max_size=12))
def test_asof_equals_naive_join_then_rank(spark, left, right):
    ldf = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(left)], "lid long, key string, t date")
    rdf = spark.createDataFrame(right, "rid long, rkey string, rt date")
    got = {r["lid"]: (r["mt"], r["mid"]) for r in
           asof_join(ldf, rdf, "key", "t", "rt", "rid", "mid", "mt", right_by="rkey").collect()}
    for i, (k, t) in enumerate(left):
        cands = [(rt, rid) for rid, rk, rt in right
                 if k is not None and t is not None and rid is not None and rt is not None and rk == k and rt <= t]
        want = max(cands) if cands else (None, None)
        assert got[i] == want


lead_rows = st.lists(st.tuples(ids, st.sampled_from(["a@x.com", " A@x.com", "b@x.com", None]),
                               st.sampled_from(["auto", "life", None]), st.sampled_from(["2023-01-05", "05.01.2023",
                                                                                           "2023-01-09", None])),
                     min_size=1, max_size=14)
conv_rows = st.lists(st.tuples(ids, ids, st.sampled_from(["a@x.com", "B@x.com", None]),
                               st.sampled_from(["1,5", "2", None]), st.sampled_from(["2023-01-07", "2023-01-02"]),
                               st.sampled_from(["active", "Pending ", "cancelled", None])),
                     min_size=1, max_size=10)


def _layers(spark, leads, convs, shuffle):
    l = spark.createDataFrame([(i, e, v, "direct", c, "R", "f", T0) for i, e, v, c in leads], LEADS_SCHEMA)
    c = spark.createDataFrame([(cid, lid, e, p, s, st_, "f", T0) for cid, lid, e, p, s, st_ in convs],
                              CONVERSIONS_SCHEMA)
    if shuffle:
        l = l.orderBy(F.rand(7)).repartition(3)
        c = c.orderBy(F.rand(11)).repartition(2)
    return build_layers(l, c)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@SETTINGS
@given(leads=lead_rows, convs=conv_rows)
def test_results_do_not_depend_on_row_order_or_partitioning(spark, leads, convs):
    a, b = _layers(spark, leads, convs, False), _layers(spark, leads, convs, True)
    for name in ("canonical", "dedup", "attribution", "kpi", "customer"):
        assert _rows(getattr(a, name)) == _rows(getattr(b, name)), name
    attribution = a.attribution
    assert attribution.count() == a.dedup.count()
    assert attribution.where(F.col("days_to_conversion") < 0).count() == 0
    assert a.kpi.agg(F.sum("lead_count")).first()[0] == a.canonical.count()


@SETTINGS
@given(text=st.text(alphabet=st.sampled_from(list("aB@. \t 　xY")), max_size=12))
def test_normalization_is_idempotent_and_ignores_padding(spark, text):
    df = spark.createDataFrame([(text,)], "v string")
    once = df.select(normalize_text("v").alias("n")).first()["n"]
    twice = df.select(normalize_text(normalize_text("v")).alias("n")).first()["n"]
    padded = df.select(normalize_text(F.concat(F.lit("  "), "v", F.lit("　 "))).alias("n")).first()["n"]
    upper = df.select(normalize_text(F.upper("v")).alias("n")).first()["n"]
    assert once == twice
    if not text.startswith("\t") and not text.endswith("\t"):
        assert padded == once
    assert upper == once
