"""Hand-worked edge cases: conflicts, same-day ties, wrong claimed ids, unparseable values and NULL keys.

All rows below are invented for the test.
"""

import datetime as dt

import pytest

from leadline.plans.layers import build_layers
from leadline.plans.marts import monthly_conversion_kpi
from leadline.sources.schemas import CONVERSIONS_SCHEMA, LEADS_SCHEMA

T0 = dt.datetime(2023, 5, 1)
D = dt.date

LEADS = [
    (1, "  Ann@example.com", "auto", "search", "2023-01-10", "North"),
    (2, "ann@example.com", "life", "direct", "05.02.2023", "North"),
    (3, "ann@example.com", "life", "direct", "02/05/2023", "South"),
    (4, "bob@example.com", None, "search", "2023-03-01", "East"),
    (4, "BOB@example.com", "auto", "direct", "01.03.2023", "East"),
    (5, "cat@example.com", "auto", "search", "2023-01-20", None),
    (5, "kat@example.com", "auto", "search", "2023-01-20", None),
    (6, "dan@example.com", "life", "search", "2023-02-30", "West"),
]
CONVERSIONS = [
    (101, 1, "ann@example.com", "100,50", "2023-03-01", "Active"),
    (101, 1, "ann@example.com", "100,50", "2023-03-01", "Active"),
    (102, None, "ANN@example.com", "20.00", "05.02.2023", "cancelled"),
    (103, 4, "ann@example.com", "-5.00", "2023-03-10", "active"),
    (104, 4, "bob@example.com", None, "03/02/2023", "active"),
    (105, 4, "bob@example.com", "7.00", "2023-02-01", "cancelled"),
    (106, 999, "ann@example.com", "9.00", "2023-01-15", "pending"),
    (107, 5, "cat@example.com", "30.00", "2023-04-01", "active"),
    (108, 6, "dan@example.com", "tbd", "2023-04-01", "expired"),
    (109, None, None, "1.00", "2023-04-01", "pending"),
]


@pytest.fixture(scope="module")
def layers(spark):
    leads = spark.createDataFrame([r + ("leads.csv", T0) for r in LEADS], LEADS_SCHEMA)
    convs = spark.createDataFrame([r + ("conversions.csv", T0) for r in CONVERSIONS], CONVERSIONS_SCHEMA)
    return build_layers(leads, convs)


def test_canonical_leads(layers):
    rows = {r["lead_id"]: r for r in layers.canonical.collect()}
    assert len(rows) == 6
    assert rows[4]["vertical"] == "auto" and rows[4]["source"] is None
    assert rows[4]["has_source_conflict"] and not rows[4]["has_vertical_conflict"]
    assert rows[4]["created_date"] == D(2023, 3, 1) and not rows[4]["has_created_date_conflict"]
    assert rows[5]["email_normalized"] is None and rows[5]["has_email_conflict"]
    assert rows[6]["created_date"] is None and not rows[6]["has_attribute_conflict"]
    assert rows[1]["email_normalized"] == "ann@example.com"


def test_attribution(layers):
    got = {r["conversion_id"]: (r["matched_lead_id"], r["match_method"], r["days_to_conversion"])
           for r in layers.attribution.collect()}
    assert got == {
        101: (1, "lead_id", 50),
        102: (3, "email_temporal", 0),
        103: (3, "email_temporal", 33),
        104: (4, "lead_id", 1),
        105: (None, "unmatched", None),
        106: (1, "email_temporal", 5),
        107: (None, "unmatched", None),
        108: (None, "unmatched", None),
        109: (None, "unmatched", None),
    }
    dedup = {r["conversion_id"]: r for r in layers.dedup.collect()}
    assert dedup[101]["source_record_count"] == 2 and dedup[101]["premium"] == 100.5


def test_lead_mart(layers):
    got = {r["lead_id"]: (r["conversion_count"], r["active_contract_count"], r["pending_contract_count"],
                          r["total_active_premium"], r["first_conversion_date"]) for r in layers.lead_mart.collect()}
    assert got[1] == (1, 1, 1, 100.5, D(2023, 3, 1))
    assert got[3] == (2, 1, 0, -5.0, D(2023, 2, 5))
    assert got[4] == (1, 1, 0, 0.0, D(2023, 3, 2))
    for lead in (2, 5, 6):
        assert got[lead] == (0, 0, 0, 0.0, None)


def test_kpi(layers):
    rows = [tuple(r) for r in monthly_conversion_kpi(layers.lead_mart).collect()]
    assert rows == [
        (D(2023, 1, 1), "auto", "search", 2, 1, 1, 0.5),
        (D(2023, 2, 1), "life", "direct", 2, 1, 2, 0.5),
        (D(2023, 3, 1), "auto", "unknown", 1, 1, 1, 1.0),
        (None, "life", "search", 1, 0, 0, 0.0),
    ]


def test_customer_mart(layers):
    rows = sorted((tuple(r) for r in layers.customer.collect()), key=lambda r: (r[0] is None, r[0] or "", r[1]))
    assert rows == [
        ("ann@example.com", 3, 3, 2, 1, 95.5, True, D(2023, 1, 10), D(2023, 2, 5)),
        ("bob@example.com", 1, 2, 1, 0, None, True, D(2023, 3, 1), D(2023, 3, 1)),
        ("cat@example.com", 0, 1, 1, 0, 30.0, True, None, None),
        ("dan@example.com", 1, 0, 0, 0, 0.0, False, None, None),
        (None, 0, 0, 0, 1, 0.0, False, None, None),
        (None, 1, 0, 0, 0, 0.0, False, D(2023, 1, 20), D(2023, 1, 20)),
    ]
