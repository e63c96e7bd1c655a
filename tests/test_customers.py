"""Shopping episodes, conversion curves and exact quantiles against plain Python, on rows made up for the test."""

import datetime as dt
import random

import numpy as np
import pytest

from leadline.operators.quantiles import exact_quantiles
from leadline.plans.customers import conversion_curve_by_source, shopping_episodes

MART = ("lead_id long, customer_id string, vertical string, source string, created_date date, conversion_count long, "
        "has_conversion boolean, first_conversion_date date")
START, END = dt.date(2024, 1, 1), dt.date(2024, 12, 1)


@pytest.fixture(scope="module")
def leads():
    rng, rows = random.Random(2), []
    for i in [None, *range(400)]:
        day = START + dt.timedelta(rng.randint(0, 340))
        n = max(0, rng.randint(-4, 2))
        rows.append((i, rng.choice(["shared", "a", "b", "c", None]) if i != 7 else "once", rng.choice(["car", "home", None]),
                     rng.choice(["web", "mail", None, "unknown"]), None if rng.random() < 0.05 else day, n, n > 0,
                     day + dt.timedelta(rng.randint(0, 60)) if n else None))
    return rows


def test_episodes(spark, leads):
    expected = {}
    for customer in {r[1] for r in leads} - {None}:
        episodes = []
        for r in sorted((r for r in leads if r[1] == customer and r[4]), key=lambda r: (r[4], r[0] is None, r[0] or 0)):
            if not episodes or (r[4] - episodes[-1][-1][4]).days > 5:
                episodes.append([])
            episodes[-1].append(r)
        for e in episodes:
            expected[customer, e[0][4]] = (e[-1][4], len(e), len({r[2] for r in e} - {None}), e[0][3], sum(r[5] for r in e),
                                           min((r[7] for r in e if r[7]), default=None))
    found = shopping_episodes(spark.createDataFrame(leads, MART), gap_days=5).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected and len(found) == len(expected)


def test_conversion_curve(spark, leads):
    expected = {}
    for source in ("web", "mail", "unknown"):
        spans = [(((r[7] if r[6] else END) - r[4]).days, r[6]) for r in leads if (r[3] or "unknown") == source and r[4]]
        spans, left = [s for s in spans if s[0] >= 0], 1.0
        for days in sorted({d for d, converted in spans if converted}):
            at_risk, converted = sum(d >= days for d, _ in spans), sum(s == (days, True) for s in spans)
            left *= 1 - converted / at_risk
            expected[source, days] = (at_risk, converted, pytest.approx(1 - left))
    found = conversion_curve_by_source(spark.createDataFrame(leads, MART), END).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected


@pytest.mark.parametrize("size", [0, 1, 2, 1000])
def test_exact_quantiles(spark, size):
    rng = random.Random(size)
    values = [rng.choice([5.0, rng.uniform(-9, 9), rng.randint(0, 3) / 4]) for _ in range(size)]
    shares = {"a": 0.0, "b": 0.25, "c": 0.5, "d": 0.9, "e": 1.0}
    found = exact_quantiles(spark.createDataFrame([(v,) for v in [None, *values]], "x double").repartition(7), "x", shares).collect()
    assert len(found) == 1
    assert list(found[0]) == ([pytest.approx(float(np.quantile(values, q))) for q in shares.values()] if values else [None] * 5)
