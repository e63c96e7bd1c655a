"""Customer ids that outlive the loads: people change their address, and reports should follow the person.

Two emails belong to one customer once leads with the same id have arrived for
both.  The customer carries the email that was seen first, and every other
email keeps the moment at which it was first linked to an older one.  Rows that
arrive later can link more emails, but change no moment that is already set.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.functions.text import normalize_text


def durable_customer_ids(leads: DataFrame, conversions: DataFrame, shared_addresses: Collection[str] = ()) -> DataFrame:
    """(email_normalized, customer_id, first_seen, merged_at) of every email.

    ``customer_id`` is the oldest email linked to this one, by first arrival
    and then by text.  ``merged_at`` is NULL for emails never linked to an older
    one.  ``shared_addresses`` are those that many people give, such as
    placeholders: they get an id of their own and link nothing.
    """
    rows = leads.select("lead_id", normalize_text("email").alias("email"), "ingested_at").where(F.col("email").isNotNull())
    contracts = conversions.select(normalize_text("email").alias("email"), "ingested_at").where(F.col("email").isNotNull())
    emails = rows.drop("lead_id").unionByName(contracts).groupBy("email").agg(F.min("ingested_at").alias("first_seen")).checkpoint()

    personal = rows.where(F.col("lead_id").isNotNull() & ~F.col("email").isin(*shared_addresses))
    merged = _merges(_links(personal, emails).checkpoint())
    found = merged.select(F.col("node.email").alias("email"), F.col("oldest.email").alias("oldest"), "merged_at")
    return emails.join(found, "email", "left").select(
        F.col("email").alias("email_normalized"), F.coalesce("oldest", "email").alias("customer_id"), "first_seen", "merged_at")


def _links(rows: DataFrame, emails: DataFrame) -> DataFrame:
    """(node, other, at) in both directions; a node is an email behind its age, so that older nodes are smaller.

    The emails of a lead are linked to the one that arrived first.  That
    changes no moment at which two of them are connected, and keeps a lead
    with many emails from linking all their pairs.
    """
    arrived = rows.groupBy("lead_id", "email").agg(F.min("ingested_at").alias("at"))
    arrival = F.struct("at", "email")
    shared = arrived.groupBy("lead_id").agg(F.min(arrival)["email"].alias("first"), F.max(arrival)["email"].alias("last")) \
                    .where(F.col("first") != F.col("last")).drop("last")
    pairs = arrived.join(shared, "lead_id").where(F.col("email") != F.col("first")).groupBy("email", "first").agg(F.min("at").alias("at"))
    for name, node in (("email", "node"), ("first", "other")):
        aged = emails.select(F.col("email").alias(name), F.struct("first_seen", "email").alias(node))
        pairs = pairs.join(aged, name).drop(name)
    return pairs.select("node", "other", "at").unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other"), "at"))


def _merges(links: DataFrame) -> DataFrame:
    """(node, merged_at, oldest) of every node that is linked to an older one, directly or by chain.

    A node whose earliest link leads to an older node merges into it at that
    moment, and its other links, all later, pass on to that node.  The earliest
    link of all always does so for one of its ends, thus every round merges
    nodes.  A node waits for another round only while each of its links brings
    a still older email, so rounds are few.
    """
    merged = None
    while not links.isEmpty():
        earliest = links.groupBy("node").agg(F.min(F.struct("at", "other")).alias("link"))
        step = earliest.where(F.col("link.other") < F.col("node")).select(
            "node", F.col("link.at").alias("merged_at"), F.col("link.other").alias("oldest")).checkpoint()
        step = _follow(step)
        merged = step if merged is None else merged.unionByName(step)
        for end in ("node", "other"):
            moved = step.select(F.col("node").alias(end), "oldest")
            links = links.join(moved, end, "left").withColumn(end, F.coalesce("oldest", end)).drop("oldest")
        links = links.where(F.col("node") != F.col("other")).groupBy("node", "other").agg(F.min("at").alias("at")).checkpoint()
    if merged is None:
        return links.select("node", F.col("at").alias("merged_at"), F.col("other").alias("oldest"))
    return _follow(merged)


def _follow(merged: DataFrame) -> DataFrame:
    """``merged`` with ``oldest`` at the end of its chain; each pass doubles the length that is followed."""
    while True:
        onward = merged.select(F.col("node").alias("oldest"), F.col("oldest").alias("next"))
        if merged.join(onward, "oldest", "left_semi").isEmpty():
            return merged
        merged = merged.join(onward, "oldest", "left").select("node", "merged_at", F.coalesce("next", "oldest").alias("oldest")).checkpoint()
