import random
from datetime import datetime, timedelta

from leadline.plans.identities import durable_customer_ids

LEADS = "lead_id long, email string, ingested_at timestamp"
CONTRACTS = "email string, ingested_at timestamp"
SHARED = ("nobody@example.com", "")


def day(n):
    return datetime(2024, 1, 1) + timedelta(days=n)


def expected(leads, contracts):
    """The emails linked at each moment, followed from every email in turn."""
    rows = [(i, e.strip().lower(), t) for i, e, t in leads if e is not None]
    seen = {}
    for email, at in [(e, t) for _, e, t in rows] + [(e.strip().lower(), t) for e, t in contracts if e is not None]:
        seen[email] = min(at, seen.get(email, at))
    out = {e: [e, t, None] for e, t in seen.items()}
    for now in sorted({t for _, _, t in rows}):
        groups = {}
        for i, email, at in rows:
            if i is not None and at <= now and email not in SHARED:
                groups.setdefault(i, set()).add(email)
        for email in seen:
            reached, size = {email}, 0
            while size < len(reached):
                size = len(reached)
                reached = reached.union(*(g for g in groups.values() if g & reached))
            out[email][0] = min(reached, key=lambda e: (seen[e], e))
            if out[email][0] != email and out[email][2] is None:
                out[email][2] = now
    return {e: tuple(v) for e, v in out.items()}


def found(spark, leads, contracts):
    ids = durable_customer_ids(spark.createDataFrame(leads, LEADS), spark.createDataFrame(contracts, CONTRACTS), SHARED)
    assert ids.columns == ["email_normalized", "customer_id", "first_seen", "merged_at"]
    rows = ids.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r[1:]) for r in rows}


def test_ids_against_following_every_link(spark):
    rng = random.Random(4)
    emails = [f"P{i}@example.com " for i in range(60)] + [None, *SHARED]
    leads = [(rng.choice([None, *range(50)]), rng.choice(emails), day(rng.randint(0, 12))) for _ in range(130)]
    contracts = [(rng.choice(emails), day(rng.randint(0, 12))) for _ in range(20)]
    ids = found(spark, leads, contracts)
    assert ids == expected(leads, contracts)
    assert len({v[2] for v in ids.values()}) > 5

    early = found(spark, [r for r in leads if r[2] <= day(6)], [r for r in contracts if r[1] <= day(6)])
    assert all(ids[e][1] == seen and (merged is None or ids[e][2] == merged) for e, (_, seen, merged) in early.items())


def test_each_link_brings_an_older_email(spark):
    # Contracts make later emails of the chain the older ones; leads link the chain from its young end.
    contracts = [(f"p{i}", day(20 - i)) for i in range(6)]
    leads = [(i, f"p{i + k}", day(30 + i)) for i in range(5) for k in (0, 1)]
    ids = found(spark, leads, contracts)
    assert ids == expected(leads, contracts)
    assert [ids[f"p{i}"][2] for i in range(6)] == [*(day(30 + i) for i in range(5)), None]


def test_no_links_and_no_rows(spark):
    assert found(spark, [], []) == {}
    assert found(spark, [(1, "a", day(1)), (1, "A", day(0)), (None, "b", day(1))], [("c", day(2))]) == {
        "a": ("a", day(0), None), "b": ("b", day(1), None), "c": ("c", day(2), None)}
