"""Incremental maintenance of the resolved layers and marts from arriving rows.

Each micro-batch of raw lead and contract rows updates only what those rows
can change:

* Canonical leads keep a combinable summary per ``lead_id`` (row count and
  min/max per attribute), so a new row merges with the stored summary of its
  own id only; a new distinct value turns the attribute NULL and raises its
  flag, and nothing ever reverts.
* Deduplicated contracts keep the best row so far and the row count per
  ``conversion_id`` the same way.
* Attribution is recomputed for the contracts the batch can affect: those
  whose id changed, that claim a lead whose email or creation date changed, or
  that have an old or new email of such a lead and were signed on or after its
  creation.  A late lead or a late duplicate that blanks an email therefore
  re-attributes earlier contracts and nothing is dropped for lateness, while
  new leads of a placeholder email leave its older contracts alone.
* The lead mart is recomputed for changed leads and for leads that gained or
  lost contracts; the KPI applies the difference between their old and new
  mart rows to the affected cells (a cell that reaches zero leads is deleted).
* The customer mart is recomputed for every email a changed lead or contract
  had before or has now.

The result after all rows equals the batch build exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadline.functions.calendar import month_bucket
from leadline.functions.numeric import safe_rate
from leadline.operators.resolve import (consensus_combine, consensus_finalize, consensus_partial, dedupe_combine,
                                        dedupe_finalize, dedupe_partial)
from leadline.plans.attribution import attribute_conversions, eligible_leads
from leadline.plans.marts import customer_mart, lead_conversion_mart
from leadline.plans.resolution import CONVERSION_SURVIVOR_ORDER, LEAD_ATTRIBUTES
from leadline.plans.staging import stage_conversions, stage_leads
from leadline.sources.sinks import WorkFolder
from leadline.streaming.changelog import ChangeLogTable, CommitLog, new_attempt

KPI_KEYS = ["lead_month", "vertical", "source"]


def _in(df: DataFrame, col: str, values: DataFrame, vcol: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` is among non-NULL ``values``."""
    v = values.select(F.col(vcol).alias("__v")).where(F.col("__v").isNotNull()).distinct()
    return df.join(v, df[col] == v["__v"], "left_semi")


def _in_null_safe(df: DataFrame, col: str, values: DataFrame, vcol: str) -> DataFrame:
    v = values.select(F.col(vcol).alias("__v")).distinct()
    return df.join(v, df[col].eqNullSafe(v["__v"]), "left_semi")


def _without(current: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """Rows of ``current`` whose key is not among those of ``changed`` (NULL-safe key)."""
    ids = changed.select(F.col(key).alias("__k")).distinct()
    return current.join(ids, current[key].eqNullSafe(ids["__k"]), "left_anti")


def _moved_leads(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old and new (lead_id, email_normalized, created_date) of leads that can now win or lose other contracts."""
    sides = [eligible_leads(df).select(F.col("__lead_id").alias("lead_id"), F.col("__lead_email").alias("email_normalized"),
                                       F.col("__lead_created").alias("created_date")) for df in (old, new)]
    return sides[0].unionByName(sides[1]).groupBy("lead_id", "email_normalized", "created_date").agg(
        F.count(F.lit(1)).alias("sides")).where(F.col("sides") == 1).drop("sides")


def _signed_since(contracts: DataFrame, moved: DataFrame) -> DataFrame:
    """Contracts with the email of a moved lead that were signed on or after its creation."""
    first = moved.groupBy(F.col("email_normalized").alias("__email")).agg(F.min("created_date").alias("__first"))
    return contracts.join(first, (F.col("email_normalized") == F.col("__email")) & (F.col("signed_date") >= F.col("__first")), "left_semi")


class IncrementalModel:
    """Keyed state tables under ``root`` and the logic that advances them one micro-batch at a time."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 20):
        self.spark, self.root = spark, root.rstrip("/")
        self.compact_every = compact_every
        self.log = CommitLog(spark, self.root)
        self._tables = {}

    def _table(self, name: str, keys: list[str], schema: T.StructType) -> ChangeLogTable:
        if name not in self._tables:
            self._tables[name] = ChangeLogTable(self.spark, self.root, name, keys, schema, self.log)
        return self._tables[name]

    # Schemas are taken from the batch plans on first use.
    def _schemas(self, leads: DataFrame, conversions: DataFrame):
        staged_l, staged_c = stage_leads(leads), stage_conversions(conversions)
        canon_state = consensus_partial(staged_l.select("lead_id", *LEAD_ATTRIBUTES), "lead_id", LEAD_ATTRIBUTES)
        dedup_state = dedupe_partial(staged_c, "conversion_id", CONVERSION_SURVIVOR_ORDER)
        canonical = consensus_finalize(canon_state, "lead_id", LEAD_ATTRIBUTES)
        dedup = dedupe_finalize(dedup_state, "conversion_id", staged_c.columns, CONVERSION_SURVIVOR_ORDER)
        attribution = attribute_conversions(canonical, dedup)
        lead_mart = lead_conversion_mart(canonical, attribution)
        customer = self._customer_keyed(customer_mart(canonical, dedup))
        kpi = self._kpi_cells(lead_mart)
        return {
            "canonical_state": (["lead_id"], canon_state.schema),
            "dedup_state": (["conversion_id"], dedup_state.schema),
            "attribution": (["conversion_id"], attribution.schema),
            "lead_mart": (["lead_id"], lead_mart.schema),
            "kpi": (KPI_KEYS, kpi.schema),
            "customer": (["customer_id", "__side"], customer.schema),
        }

    def init_tables(self, leads: DataFrame, conversions: DataFrame) -> None:
        for name, (keys, schema) in self._schemas(leads, conversions).items():
            self._table(name, keys, schema)

    @staticmethod
    def _customer_keyed(customers: DataFrame) -> DataFrame:
        side = F.when(F.col("customer_id").isNotNull(), F.lit("")).when(F.col("lead_count") > 0, F.lit("leads")) \
                .otherwise(F.lit("conversions"))
        return customers.withColumn("__side", side)

    @staticmethod
    def _kpi_cells(lead_mart: DataFrame, sign: int = 1) -> DataFrame:
        return lead_mart.groupBy(month_bucket("created_date").alias("lead_month"),
                                 F.coalesce("vertical", F.lit("unknown")).alias("vertical"),
                                 F.coalesce("source", F.lit("unknown")).alias("source")).agg(
            (F.count(F.lit(1)) * sign).cast("long").alias("lead_count"),
            (F.count_if(F.col("has_conversion")) * sign).cast("long").alias("converted_lead_count"),
            (F.coalesce(F.sum("conversion_count"), F.lit(0)) * sign).cast("long").alias("conversion_count"))

    # -- current views -----------------------------------------------------------------

    def canonical(self) -> DataFrame:
        return consensus_finalize(self._tables["canonical_state"].current(), "lead_id", LEAD_ATTRIBUTES)

    def dedup(self, staged_columns: list[str]) -> DataFrame:
        return dedupe_finalize(self._tables["dedup_state"].current(), "conversion_id", staged_columns,
                               CONVERSION_SURVIVOR_ORDER)

    def attribution(self) -> DataFrame:
        return self._tables["attribution"].current()

    def kpi(self) -> DataFrame:
        cells = self._tables["kpi"].current()
        return cells.withColumn("conversion_rate", safe_rate("converted_lead_count", "lead_count"))

    def customers(self) -> DataFrame:
        return self._tables["customer"].current().drop("__side")

    # -- one micro-batch -------------------------------------------------------------

    def apply(self, leads: DataFrame, conversions: DataFrame, batch_id: int) -> None:
        """Advance every table by one batch of raw rows; a batch already committed is skipped."""
        if self.log.is_committed(batch_id):
            return
        attempt = new_attempt()
        with WorkFolder(self.spark, f"{self.root}/_work") as work:
            self._advance(leads, conversions, batch_id, attempt, work)
        self.log.commit(batch_id, attempt)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            for table in self._tables.values():
                table.compact(attempt)

    def _merge(self, name: str, partial: DataFrame, combine: Callable[[DataFrame], DataFrame], batch_id: int, attempt: str,
               work: WorkFolder) -> tuple[DataFrame, DataFrame]:
        """Store the summaries of a batch merged with those of the same ids so far; returns the old and the new ones."""
        table = self._tables[name]
        if table.is_empty():
            return table.current(), table.write(partial, batch_id, attempt)
        partial = work.keep(partial)
        old = work.keep(table.current_for(partial))
        return old, table.write(combine(old.unionByName(partial)), batch_id, attempt)

    def _advance(self, leads: DataFrame, conversions: DataFrame, batch_id: int, attempt: str, work: WorkFolder) -> None:
        """Write the changes of one batch to every table.

        Changed rows are stored where they belong as soon as they are known and
        read from there by the steps that follow; ``current`` shows them only
        once the batch is committed.  Rows of the batch itself are always
        affected, so only the other stored rows are searched.
        """
        t = self._tables
        staged_l, staged_c = stage_leads(leads), stage_conversions(conversions)
        conv_cols = staged_c.columns

        # Canonical leads and deduplicated contracts: merge the batch summaries with the stored ones of the same ids.
        old_leads, new_leads = self._merge(
            "canonical_state", consensus_partial(staged_l.select("lead_id", *LEAD_ATTRIBUTES), "lead_id", LEAD_ATTRIBUTES),
            lambda states: consensus_combine(states, "lead_id", LEAD_ATTRIBUTES), batch_id, attempt, work)
        old_leads, new_leads = [consensus_finalize(df, "lead_id", LEAD_ATTRIBUTES) for df in (old_leads, new_leads)]
        old_contracts, new_contracts = self._merge(
            "dedup_state", dedupe_partial(staged_c, "conversion_id", CONVERSION_SURVIVOR_ORDER),
            lambda states: dedupe_combine(states, "conversion_id"), batch_id, attempt, work)
        old_contracts, new_contracts = [dedupe_finalize(df, "conversion_id", conv_cols, CONVERSION_SURVIVOR_ORDER)
                                        for df in (old_contracts, new_contracts)]
        other_leads = _without(self.canonical(), new_leads, "lead_id")
        other_contracts = _without(self.dedup(conv_cols), new_contracts, "conversion_id")

        # Contracts whose attribution can change.
        moved = _moved_leads(old_leads, new_leads)
        reached = work.keep(_signed_since(other_contracts, moved)
                            .unionByName(_in(other_contracts, "lead_id", moved, "lead_id")).dropDuplicates(["conversion_id"]))
        affected = new_contracts.unionByName(reached)
        # Both tiers of attribution ask for the contract's email, so no other lead can win.
        candidates = work.keep(_in(other_leads.unionByName(new_leads), "email_normalized", affected, "email_normalized")
                               .select("lead_id", "email_normalized", "created_date"))
        new_attr = t["attribution"].write(attribute_conversions(candidates, affected), batch_id, attempt)
        old_attr = t["attribution"].current_for(new_attr.select("conversion_id"))

        # Lead mart rows of leads whose attributes or contracts changed, and the KPI cell deltas.
        winners = work.keep(old_attr.select("matched_lead_id").unionByName(new_attr.select("matched_lead_id"))
                            .where(F.col("matched_lead_id").isNotNull()).distinct())
        mart_leads = new_leads.unionByName(_in(other_leads, "lead_id", winners, "matched_lead_id"))
        touched = winners.unionByName(new_leads.select(F.col("lead_id").alias("matched_lead_id")))
        other_attr = _without(self.attribution(), new_attr, "conversion_id")
        mart_attr = new_attr.unionByName(_in(other_attr, "matched_lead_id", touched, "matched_lead_id"))
        new_mart = t["lead_mart"].write(lead_conversion_mart(mart_leads, mart_attr), batch_id, attempt)
        old_mart = t["lead_mart"].current_for(new_mart.select("lead_id"))
        counts = ("lead_count", "converted_lead_count", "conversion_count")
        delta = work.keep(self._kpi_cells(new_mart).unionByName(self._kpi_cells(old_mart, -1))
                          .groupBy(*KPI_KEYS).agg(*[F.sum(c).alias(c) for c in counts]))
        cells = work.keep(t["kpi"].current_for(delta.select(*KPI_KEYS)).unionByName(delta)
                          .groupBy(*KPI_KEYS).agg(*[F.sum(c).cast("long").alias(c) for c in counts]))
        t["kpi"].write(cells.where(F.col("lead_count") > 0), batch_id, attempt)
        t["kpi"].delete(cells.where(F.col("lead_count") <= 0).select(*KPI_KEYS), batch_id, attempt)

        # Customers of every email a changed lead or contract had or has.
        emails = reduce(DataFrame.unionByName, [df.select("email_normalized") for df in (old_leads, new_leads, old_contracts, new_contracts)])
        cust_leads = new_leads.unionByName(_in_null_safe(other_leads, "email_normalized", emails, "email_normalized"))
        cust_convs = new_contracts.unionByName(_in_null_safe(other_contracts, "email_normalized", emails, "email_normalized"))
        new_customers = t["customer"].write(self._customer_keyed(customer_mart(cust_leads, cust_convs)), batch_id, attempt)
        old_customers = t["customer"].current_for(self._customer_keys(emails))
        new_keys = new_customers.select(F.col("customer_id").alias("__c"), F.col("__side").alias("__s"))
        gone_customers = old_customers.join(
            new_keys, old_customers["customer_id"].eqNullSafe(new_keys["__c"]) & (old_customers["__side"] == new_keys["__s"]),
            "left_anti")
        t["customer"].delete(gone_customers.select("customer_id", "__side"), batch_id, attempt)

    def _customer_keys(self, emails: DataFrame) -> DataFrame:
        """Every (customer_id, side) key the given emails can occupy."""
        sides = F.explode(F.when(F.col("email_normalized").isNull(), F.array(F.lit("leads"), F.lit("conversions")))
                           .otherwise(F.array(F.lit(""))))
        return emails.select(F.col("email_normalized").alias("customer_id"), sides.alias("__side"))
