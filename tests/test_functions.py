"""Column expressions on literal edge cases, and the small row helpers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadline.functions import (classify_date_format, days_between, fill_defaults, label_cases, month_bucket,
                                normalize_text, parse_amount, parse_mixed_date, safe_rate, trim_text)
from leadline.operators.transforms import distinct_keys, filter_rows, first_row, project_except, sort_rows

D = dt.date
NBSP, IDEO = " ", "　"

DATES = [
    ("2023-03-04", D(2023, 3, 4)), ("2023-3-4", D(2023, 3, 4)), (f" {NBSP}2023-03-04{IDEO}", D(2023, 3, 4)),
    ("05.04.2023", D(2023, 4, 5)), ("04/05/2023", D(2023, 4, 5)), ("4/5/2023", D(2023, 4, 5)),
    ("2023-02-30", None), ("2023-03-04 10:00", None), ("04.03.23", None), ("\t2023-03-04", None),
    ("2023-001-05", None), ("20231-01-01", None), ("unknown", None), ("", None), (None, None),
]
AMOUNTS = [
    ("1164.95", 1164.95), ("1164,95", 1164.95), (" 12,5 ", 12.5), ("-5.00", -5.0), ("1e3", 1000.0), ("7", 7.0),
    ("1,234.50", None), ("1.234,5", None), ("tbd", None), ("n/a", None), ("-", None), ("EUR 10", None),
    ("", None), (None, None), ("1_000", None), ("1.5d", None), ("\t5", None),
]
SHAPES = [("2023-03-04", "YYYY-MM-DD"), ("05.04.2023", "DD.MM.YYYY"), ("04/05/2023", "MM/DD/YYYY"),
          (" 2023-03-04", "OTHER"), ("2023-3-4", "OTHER"), (None, "OTHER"), ("2023-03-04\n", "OTHER")]


def _eval(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["x"] for r in df.select("i", expr(F.col("v")).alias("x")).orderBy("i").collect()]


def test_parse_mixed_date(spark):
    assert _eval(spark, [v for v, _ in DATES], parse_mixed_date) == [e for _, e in DATES]


def test_parse_amount(spark):
    assert _eval(spark, [v for v, _ in AMOUNTS], parse_amount) == [e for _, e in AMOUNTS]


def test_classify_date_format(spark):
    assert _eval(spark, [v for v, _ in SHAPES], classify_date_format) == [e for _, e in SHAPES]


def test_trim_and_normalize(spark):
    values = [f"{NBSP} Ann@Example.COM{IDEO}", "\tx ", "", None, "  "]
    assert _eval(spark, values, trim_text) == ["Ann@Example.COM", "\tx", "", None, ""]
    assert _eval(spark, values, normalize_text) == ["ann@example.com", "\tx", "", None, ""]


def test_rates_and_dates(spark):
    df = spark.createDataFrame([(57, 800, D(2023, 1, 10), D(2023, 3, 1)), (1, 3, D(2023, 3, 1), D(2023, 1, 10)),
                                (0, 0, None, D(2023, 1, 1)), (2, 3, D(2024, 2, 29), D(2024, 2, 29))],
                               "n long, d long, a date, b date")
    rows = df.select(safe_rate("n", "d").alias("r"), days_between("a", "b").alias("days"),
                     month_bucket("a").alias("m")).collect()
    assert [r["r"] for r in rows] == [0.0713, 0.3333, None, 0.6667]
    assert [r["days"] for r in rows] == [50, -50, None, 0]
    assert [r["m"] for r in rows] == [D(2023, 1, 1), D(2023, 3, 1), None, D(2024, 2, 1)]


def test_row_helpers(spark):
    df = spark.createDataFrame([(1, None, "b"), (2, 5, "a"), (3, 5, None), (4, None, "a")], "k int, n int, s string")
    assert [r["n"] for r in fill_defaults(df, {"n": 0}).orderBy("k").collect()] == [0, 5, 5, 0]
    labelled = df.select("k", label_cases([(F.col("n") > 1, "big"), (F.col("s") == "a", "a")], "other").alias("l"))
    assert [r["l"] for r in labelled.orderBy("k").collect()] == ["other", "big", "big", "a"]
    assert project_except(df, ["s"], {"m": F.col("k") * 2}).columns == ["k", "n", "m"]
    assert filter_rows(df, F.col("n").isNull()).count() == 2
    assert [r["s"] for r in sort_rows(df.select("s"), ["s"]).collect()] == ["a", "a", "b", None]
    assert first_row(df, F.col("s") == "a", [F.col("k").desc()]).first()["k"] == 4
    assert sorted(r["s"] for r in distinct_keys(df, "s").collect()) == ["a", "b"]
