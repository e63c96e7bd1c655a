"""Operators checked against brute-force versions on small invented rows, including NULL keys and ties."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from leadline.operators.joins import asof_join, count_prior_matches
from leadline.operators.resolve import group_size, best_row_per_group
from leadline.sources.raw import csv_scan
from leadline.sources.schemas import LEADS_SOURCE_SCHEMA
from leadline.sources.sinks import write_csv

D = dt.date


def test_csv_round_trip_keeps_padding_and_commas(spark):
    # Invented rows: padded email, embedded comma, empty and missing fields.
    rows = [(1, "  Ann@example.com ", "auto", "a, b", "2023-01-10", None),
            (2, None, "", "search", "05.02.2023", "North")]
    df = spark.createDataFrame(rows, LEADS_SOURCE_SCHEMA)
    path = tempfile.mkdtemp(prefix="leadline-csv-") + "/leads"
    write_csv(df, path)
    assert all(name.endswith(".gz") for name in os.listdir(path) if name.startswith("part-"))
    back = csv_scan(spark, path, LEADS_SOURCE_SCHEMA)
    got = sorted(tuple(r) for r in back.collect())
    # Empty text is written as an empty quoted field and read back as empty text or NULL
    # depending on quoting; padding and embedded commas survive exactly.
    assert got[0][:2] == (1, "  Ann@example.com ") and got[0][3] == "a, b"
    assert got[1][0] == 2 and got[1][1] is None and got[1][4] == "05.02.2023"


def test_group_size_counts_null_keys_together(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, "d"), (2, "e")], "k long, v string")
    got = sorted((r["v"], r["group_size"]) for r in group_size(df, "k").collect())
    assert got == [("a", 2), ("b", 2), ("c", 2), ("d", 2), ("e", 1)]


def test_best_row_per_group(spark):
    df = spark.createDataFrame([(1, D(2023, 1, 1), 5), (1, D(2023, 1, 1), 7), (1, D(2022, 1, 1), 9),
                                (2, D(2020, 1, 1), 1)], "k long, d date, i long")
    got = sorted((r["k"], r["i"]) for r in best_row_per_group(df, "k", [F.desc("d"), F.desc("i")]).collect())
    assert got == [(1, 7), (2, 1)]


def _brute_asof(left, right):
    out = {}
    for lid, key, t in left:
        best = None
        for rid, rkey, rt in right:
            if key is not None and rkey == key and rt is not None and t is not None and rid is not None and rt <= t:
                cand = (rt, rid)
                best = cand if best is None or cand > best else best
        out[lid] = best
    return out


def test_asof_join_and_prior_counts_match_brute_force(spark):
    left = [(1, "x", D(2023, 1, 5)), (2, "x", D(2023, 1, 1)), (3, "x", D(2022, 12, 1)), (4, None, D(2023, 1, 5)),
            (5, "y", None), (6, "y", D(2023, 3, 1)), (7, "x", D(2023, 1, 5))]
    right = [(10, "x", D(2023, 1, 1)), (11, "x", D(2023, 1, 1)), (12, "x", D(2023, 1, 3)), (13, "x", D(2023, 2, 1)),
             (14, "y", None), (15, None, D(2020, 1, 1)), (16, "y", D(2023, 3, 1)), (None, "y", D(2023, 3, 1))]
    ldf = spark.createDataFrame(left, "lid long, key string, t date")
    rdf = spark.createDataFrame(right, "rid long, rkey string, rt date")
    got = {r["lid"]: (r["mt"], r["mid"]) if r["mid"] is not None else None
           for r in asof_join(ldf, rdf, "key", "t", "rt", "rid", "mid", "mt", right_by="rkey").collect()}
    assert got == _brute_asof(left, right)
    counts = {r["lid"]: r["n"] for r in count_prior_matches(ldf, rdf, "key", "t", "rt", "n", right_by="rkey").collect()}
    expected = {lid: sum(1 for _, rk, rt in right if key is not None and rk == key and rt is not None and t is not None
                         and rt <= t) for lid, key, t in left}
    assert counts == expected


def test_layer_view_and_table_sink(spark):
    from leadline.sources.sinks import layer_view, persist_table, table_sink
    df = spark.createDataFrame([(1, "a"), (2, None)], "k long, v string")
    view = layer_view(df, "leadline_test_view")
    assert spark.sql("SELECT count(*) AS n FROM leadline_test_view").first()["n"] == 2 == view.count()
    root = tempfile.mkdtemp(prefix="leadline-sink-")
    table_sink(df, f"{root}/t", partition_by=["k"])
    assert sorted((r["k"], r["v"]) for r in spark.read.parquet(f"{root}/t").collect()) == [(1, "a"), (2, None)]
    with pytest.raises(Exception):
        table_sink(df, f"{root}/t")  # a stored version is never overwritten
    back = persist_table(df, f"{root}/p")
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a"), (2, None)]
