"""All layers of one build, computed from the two raw tables.

``build_layers`` wires staging, resolution, attribution and the marts
together.  An optional ``persist`` function is applied to canonical leads,
deduplicated contracts, attribution and the marts; a daily run passes one that
writes them to shared storage, so each is computed once and lineage is cut
before the steps that read it.
"""

from __future__ import annotations

from functools import cached_property
from typing import Callable

from pyspark.sql import DataFrame

from leadline.functions.status import DEFAULT_POLICY, StatusPolicy
from leadline.plans.attribution import attribute_conversions
from leadline.plans.marts import customer_mart, lead_conversion_mart, monthly_conversion_kpi
from leadline.plans.resolution import canonical_leads, dedupe_conversions
from leadline.plans.staging import stage_conversions, stage_leads
from leadline.session import ensure_checkpoint_dir, new_run_id, shared_path
from leadline.sources.sinks import delete_on_exit, persist_bucketed, persist_table

# Columns of a contract as delivered, beside which stand the cleaned ones.
RAW_TEXTS = ("email_raw", "premium_raw", "signed_date_raw", "status_raw")


class Layers:
    """The layers of one build, each constructed on first access.

    Building a DataFrame makes Spark analyse its plan on the driver, so a job
    that needs only the staged leads never pays for the attribution or mart
    plans.  A layer passed through ``persist`` is persisted once, when first
    used.
    """

    def __init__(self, leads: DataFrame, conversions: DataFrame,
                 persist: Callable[[DataFrame, str], DataFrame], policy: StatusPolicy):
        self._leads, self._conversions, self._persist, self._policy = leads, conversions, persist, policy

    @cached_property
    def staged_leads(self) -> DataFrame:
        return stage_leads(self._leads)

    @cached_property
    def staged_conversions(self) -> DataFrame:
        return stage_conversions(self._conversions)

    @cached_property
    def canonical(self) -> DataFrame:
        return self._persist(canonical_leads(self.staged_leads), "canonical_leads")

    @cached_property
    def dedup(self) -> DataFrame:
        return self._persist(dedupe_conversions(self.staged_conversions), "dedupe_conversions")

    @cached_property
    def attribution(self) -> DataFrame:
        return self._persist(attribute_conversions(self.canonical, self.dedup), "attribute_conversions")

    @cached_property
    def lead_mart(self) -> DataFrame:
        return self._persist(lead_conversion_mart(self.canonical, self.attribution, self._policy), "lead_conversion_mart")

    @cached_property
    def kpi(self) -> DataFrame:
        return self._persist(monthly_conversion_kpi(self.lead_mart, sort=False), "monthly_conversion_kpi")

    @cached_property
    def customer(self) -> DataFrame:
        return self._persist(customer_mart(self.canonical, self.dedup, self._policy), "customer_mart")


def _keep(df: DataFrame, name: str) -> DataFrame:
    return df


def build_layers(leads: DataFrame, conversions: DataFrame,
                 persist: Callable[[DataFrame, str], DataFrame] = _keep,
                 policy: StatusPolicy = DEFAULT_POLICY) -> Layers:
    return Layers(leads, conversions, persist, policy)


def for_later_layers(df: DataFrame, name: str) -> DataFrame:
    """What the layers built on this one read: none needs the raw texts of a contract.

    Left out, they are neither stored nor carried through the joins of attribution.
    """
    return df.drop(*RAW_TEXTS) if name in ("dedupe_conversions", "attribute_conversions") else df


def stored_layer(df: DataFrame, name: str, path: str, bucket_leads: bool = True) -> DataFrame:
    """Store a layer as a table at ``path``; canonical leads in buckets of their id, by which later layers join them."""
    df = for_later_layers(df, name)
    return persist_bucketed(df, path, "lead_id") if bucket_leads and name == "canonical_leads" else persist_table(df, path)


def checkpointed(df: DataFrame, name: str, raw_texts: bool = False) -> DataFrame:
    """Keep a layer under the shared checkpoint folder while the session lasts.

    Canonical leads are kept in buckets of their id, so that attribution and the
    lead mart don't shuffle them again; other layers by Spark's reliable checkpoint.
    ``raw_texts`` keeps those of contracts, for a job that returns them.
    """
    spark = df.sparkSession
    if name == "canonical_leads":
        path = shared_path(spark, "layers", new_run_id())
        kept = stored_layer(df, name, path)
        delete_on_exit(spark, path)
        return kept
    ensure_checkpoint_dir(spark)
    return (df if raw_texts else for_later_layers(df, name)).checkpoint(eager=True)
