"""Files behind KPI cells, comparisons of re-sent files and channel credit, against plain Python on the same rows."""

import datetime as dt
from collections import defaultdict

import pytest

from leadline.plans.credit import channel_credit_by_touch
from leadline.plans.layers import build_layers, checkpointed
from leadline.sources.raw import read_conversions, read_leads

CONVERTED = ("active", "cancelled")


def named(value):
    return "unknown" if value is None else value


@pytest.fixture(scope="module")
def build(spark, data_root):
    leads, conversions = (read(spark, f"{data_root}/sf0.001") for read in (read_leads, read_conversions))
    return leads, conversions, build_layers(leads, conversions, persist=checkpointed)


def test_channel_credit(build):
    _, _, layers = build
    leads = layers.canonical.collect()
    by_email, source = defaultdict(list), {r.lead_id: named(r.source) for r in leads}
    for r in leads:
        if None not in (r.lead_id, r.email_normalized, r.created_date):
            by_email[r.email_normalized].append((r.created_date, r.lead_id))
    expected = {s: [0, 0, 0, 0.0] for s in source.values()}
    for c in layers.attribution.collect():
        if c.matched_lead_id is None or c.status not in CONVERTED:
            continue
        touches = [t for t in by_email[c.email_normalized] if t[0] <= c.signed_date]
        expected[source[c.matched_lead_id]][0] += 1
        expected[source[min(touches)[1]]][1] += 1
        expected[source[max(touches)[1]]][2] += 1
        for _, lead in touches:
            expected[source[lead]][3] += 1 / len(touches)
    got = {r.source: list(r)[1:] for r in channel_credit_by_touch(layers.canonical, layers.attribution).collect()}
    assert got.keys() == expected.keys()
    assert all(got[s] == pytest.approx(expected[s]) for s in expected)
