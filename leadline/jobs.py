"""One entry point per dataset: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the raw tables as ``leads.parquet``, ``conversions.parquet``
and ``feed_files.parquet``.  Each job reads what it needs with the fixed raw
schemas.  The staging, resolution, attribution and mart jobs and the quality
report store their result as a new, atomically published version and return
the stored rows; the other jobs return their lazy result and the caller
decides whether to write, show or collect it.  Stored tables, streaming
progress and published runs live below the session's shared checkpoint
folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.functions.calendar import utc_date
from leadline.operators.graph import email_identity_components as _components
from leadline.plans import approx as _approx
from leadline.plans import corrections as _corr
from leadline.plans import credit as _credit
from leadline.plans import customers as _customers
from leadline.plans import deliveries as _deliv
from leadline.plans import history as _hist
from leadline.plans import identities as _ids
from leadline.plans import lineage as _lineage
from leadline.plans import profiling as _prof
from leadline.plans import quality as _q
from leadline.plans import reports as _rep
from leadline.plans import versions as _versions
from leadline.plans.layers import RAW_TEXTS, Layers, build_layers, checkpointed, stored_layer
from leadline.plans.refresh import MART_TABLES
from leadline.plans.refresh import daily_refresh as _daily_refresh
from leadline.session import ensure_checkpoint_dir, new_run_id, shared_path
from leadline.sources.publish import store_and_publish
from leadline.sources.raw import (RECORD, csv_intake, csv_scan, read_conversions, read_feed_files, read_leads, read_table, reject_reason,
                                  table_path)
from leadline.sources.schemas import (CONVERSION_SOURCE_COLUMNS, CONVERSIONS_SOURCE_SCHEMA, LEAD_SOURCE_COLUMNS,
                                      LEADS_SOURCE_SCHEMA, SOURCE_SCHEMAS)
from leadline.sources.sinks import persist_table
from leadline.streaming import runners as _streams

# Default cutoff for the point-in-time jobs (UTC load time).
DEFAULT_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
# Default lateness threshold, in days, of the late-arrival monitor.
DEFAULT_LATE_DAYS = 30
# Addresses that many customers give; they say nothing about who someone is.
SHARED_ADDRESSES = ("no.email@example.com", "")
# Layout version of stored tables and streaming state; a new layout starts
# from fresh state instead of misreading the old one.
STATE_LAYOUT = "v2"


def _layers(spark: SparkSession, data_dir: str, persist=None) -> Layers:
    leads, conversions = read_leads(spark, data_dir), read_conversions(spark, data_dir)
    return build_layers(leads, conversions, persist=persist) if persist else build_layers(leads, conversions)


def _resolved(spark: SparkSession, data_dir: str) -> Layers:
    """Layers with canonical leads and deduplicated contracts computed once.

    Canonical leads feed the direct match, the as-of candidates and the lead
    mart of one job, contracts both sides of the as-of match; checkpointing
    them to the shared folder avoids recomputing the scan and shuffle behind
    each use.  Layers read once per job stay in the plan.
    """
    def persist(df: DataFrame, name: str) -> DataFrame:
        return checkpointed(df, name, raw_texts=True) if name in ("canonical_leads", "dedupe_conversions") else df
    return _layers(spark, data_dir, persist=persist)


def _stored_layers(spark: SparkSession, data_dir: str) -> Layers:
    """Layers of which each is computed once, for jobs that read most of them."""
    return _layers(spark, data_dir, persist=checkpointed)


def _delivered_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The raw tables with the columns they were delivered with, for profiling."""
    return {name: read_table(spark, table_path(data_dir, name)) for name in ("leads", "conversions")}


def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {"leads": read_leads(spark, data_dir), "conversions": read_conversions(spark, data_dir)}


def _state_key(data_dir: str) -> str:
    """Stable folder name for state kept per input location."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]


def _store(spark: SparkSession, data_dir: str, table: str, df: DataFrame) -> DataFrame:
    """Store a job's result as the current version of ``table`` and return the stored rows."""
    root = shared_path(spark, "tables", STATE_LAYOUT, _state_key(data_dir))
    return store_and_publish(df, root, table, new_run_id())


# -- core layers ---------------------------------------------------------------

def stage_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir, "stage_leads", _layers(spark, data_dir).staged_leads)


def stage_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir, "stage_conversions", _layers(spark, data_dir).staged_conversions)


def canonical_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir, "canonical_leads", _layers(spark, data_dir).canonical)


def dedupe_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir, "dedupe_conversions", _layers(spark, data_dir).dedup)


def attribute_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir, "attribute_conversions", _resolved(spark, data_dir).attribution)


def lead_conversion_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir, "lead_conversion_mart", _resolved(spark, data_dir).lead_mart)


def monthly_conversion_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = _store(spark, data_dir, "monthly_conversion_kpi", _resolved(spark, data_dir).kpi)
    return stored.orderBy(F.col("lead_month").asc_nulls_last(), F.col("vertical").asc_nulls_last(),
                          F.col("source").asc_nulls_last())


def customer_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir, "customer_mart", _layers(spark, data_dir).customer)


def _store_marts(spark: SparkSession, data_dir: str, leads: DataFrame, conversions: DataFrame,
                 contracts: DataFrame | None = None) -> Layers:
    """Build the three marts and store each as the current version of its table.

    ``contracts`` are the deduplicated ``conversions``, where they are already known.
    """
    def persist(df: DataFrame, name: str) -> DataFrame:
        return _store(spark, data_dir, name, df) if name in MART_TABLES else checkpointed(df, name)
    layers = build_layers(leads, conversions, persist=persist)
    if contracts is not None:
        layers.dedup = contracts
    for mart in ("lead_mart", "kpi", "customer"):
        getattr(layers, mart)  # stored when first used
    return layers


def marts_from_csv(spark: SparkSession, leads_path: str, conversions_path: str) -> DataFrame:
    """Build and store the three marts from CSV exports of both source systems; returns the lead mart."""
    return _store_marts(spark, leads_path, csv_scan(spark, leads_path, LEADS_SOURCE_SCHEMA),
                        csv_scan(spark, conversions_path, CONVERSIONS_SOURCE_SCHEMA)).lead_mart


def csv_intake_with_rejects(spark: SparkSession, leads_path: str, conversions_path: str) -> DataFrame:
    """Build and store the three marts from the good records of CSV exports; stores and returns the malformed ones.

    Each path holds a folder ``source_file=<name>`` for each export file.
    """
    accepted, rejected = {}, []
    for feed, path in (("leads", leads_path), ("conversions", conversions_path)):
        schema = SOURCE_SCHEMAS[feed]
        records = persist_table(csv_intake(spark, path, schema), shared_path(spark, "csv-intake", new_run_id(), feed))
        accepted[feed] = records.where(F.col(RECORD).isNull()).drop(RECORD)
        rejected.append(records.where(F.col(RECORD).isNotNull()).select(
            F.lit(feed).alias("feed"), "source_file", reject_reason(schema).alias("reason"), RECORD))
    _store_marts(spark, leads_path, accepted["leads"], accepted["conversions"])
    return _store(spark, leads_path, "rejected_records", rejected[0].unionByName(rejected[1]))


def apply_corrected_export(spark: SparkSession, data_dir: str, corrected: DataFrame) -> DataFrame:
    """Put corrected lead files in the place of the delivered ones in all marts; returns the KPI cells that changed.

    ``corrected`` holds the rows of the corrected files under their old names.  The
    stored raw layer keeps the rows of both.
    """
    raw = _store(spark, data_dir, "leads_with_revisions", _corr.add_revision(read_leads(spark, data_dir), corrected))
    before = _resolved(spark, data_dir)
    after = _store_marts(spark, data_dir, _corr.latest_revisions(raw), read_conversions(spark, data_dir), contracts=before.dedup)
    return _hist.changed_cells(before.kpi, after.kpi).drop("rate_before", "rate_after")


def unique_conversion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return _q.check_unique_conversion_ids(_layers(spark, data_dir).dedup)


# -- profiling of the raw inputs ---------------------------------------------

def profile_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prof.profile_report(read_leads(spark, data_dir), read_conversions(spark, data_dir))


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prof.profile_shape(_delivered_tables(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prof.profile_nulls(_delivered_tables(spark, data_dir))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prof.duplicate_row_count(_raw_tables(spark, data_dir), _prof.SOURCE_COLUMNS)


def duplicate_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prof.duplicate_key_count(_raw_tables(spark, data_dir), _prof.KEYS)


def duplicate_lead_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prof.duplicate_key_rows(read_leads(spark, data_dir), "lead_id", LEAD_SOURCE_COLUMNS)


def duplicate_conversion_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prof.duplicate_key_rows(read_conversions(spark, data_dir), "conversion_id", CONVERSION_SOURCE_COLUMNS)


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prof.value_frequencies(_raw_tables(spark, data_dir))


def date_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prof.date_format_census(_raw_tables(spark, data_dir), _prof.DATE_COLUMNS)


def email_normalization_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prof.normalization_impact(_raw_tables(spark, data_dir))


def foreign_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prof.foreign_key_coverage(read_conversions(spark, data_dir), read_leads(spark, data_dir))


def orphan_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prof.orphan_conversions(read_leads(spark, data_dir), read_conversions(spark, data_dir))


def orphan_email_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prof.orphan_email_coverage(read_leads(spark, data_dir), read_conversions(spark, data_dir))


def unparsed_date_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prof.unparsed_dates(_raw_tables(spark, data_dir), _prof.DATE_COLUMNS)


def orphan_prior_lead_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prof.orphan_prior_lead_counts(read_leads(spark, data_dir), read_conversions(spark, data_dir))


def unresolved_orphan_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prof.unresolved_orphan_candidates(read_leads(spark, data_dir), read_conversions(spark, data_dir))


def unresolved_orphan_lead_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prof.unresolved_orphan_lead_dates(read_leads(spark, data_dir), read_conversions(spark, data_dir))


def email_agreement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prof.email_agreement_counts(read_leads(spark, data_dir), read_conversions(spark, data_dir))


def email_mismatch_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prof.email_mismatch_pairs(read_leads(spark, data_dir), read_conversions(spark, data_dir))


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prof.join_fanout(read_leads(spark, data_dir), read_conversions(spark, data_dir))


def fanout_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prof.fanout_details(read_leads(spark, data_dir), read_conversions(spark, data_dir))


def premium_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prof.premium_summary(read_conversions(spark, data_dir))


def negative_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prof.negative_premiums(read_conversions(spark, data_dir))


def date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prof.date_range(_raw_tables(spark, data_dir), _prof.DATE_COLUMNS)


# -- data-quality checks -------------------------------------------------------

def check_accepted_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return _q.check_accepted_values(_layers(spark, data_dir).dedup, "status")


def check_parsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return _q.check_parsed(layers.staged_leads, layers.staged_conversions)


def check_required_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _q.check_not_null({"leads": (read_leads(spark, data_dir), "lead_id"),
                              "conversions": (read_conversions(spark, data_dir), "conversion_id")})


def check_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _stored_layers(spark, data_dir)
    return _q.check_grains({"canonical_leads": layers.canonical, "dedupe_conversions": layers.dedup,
                            "attribute_conversions": layers.attribution, "lead_conversion_mart": layers.lead_mart,
                            "monthly_conversion_kpi": layers.kpi, "customer_mart": layers.customer})


def check_match_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _q.check_allowed_pairs(_resolved(spark, data_dir).attribution)


def check_mart_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _stored_layers(spark, data_dir)
    return _q.check_range({"lead_conversion_mart": layers.lead_mart, "monthly_conversion_kpi": layers.kpi,
                           "customer_mart": layers.customer})


def flag_negative_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    return _q.flag_negative_amount(_layers(spark, data_dir).dedup)


def check_attribution_laws(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _resolved(spark, data_dir)
    return _q.check_attribution_laws(layers.attribution, layers.canonical)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    run_id, rows = new_run_id(), _q.RowChecks()

    def persist(df: DataFrame, name: str) -> DataFrame:
        return stored_layer(rows.watch(df, name), name, shared_path(spark, "checked-layers", run_id, name))
    report = _q.quality_report(_layers(spark, data_dir, persist=persist), rows).withColumn("run_id", F.lit(run_id))
    root = shared_path(spark, "tables", STATE_LAYOUT, _state_key(data_dir))
    stored = store_and_publish(report, root, "quality_report", run_id)
    return stored.drop("run_id")


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    root = shared_path(spark, "marts", _state_key(data_dir))
    return _daily_refresh(spark, read_leads(spark, data_dir), read_conversions(spark, data_dir), root, new_run_id(),
                          bucket_leads=True)


# -- reports -------------------------------------------------------------------

def attribution_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rep.attribution_mix_by_month(_resolved(spark, data_dir).attribution)


def conversion_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _resolved(spark, data_dir)
    return _rep.conversion_lag_quantiles(layers.attribution, layers.canonical)


def premium_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rep.premium_by_cohort(_resolved(spark, data_dir).lead_mart)


def top_sources_by_vertical(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rep.top_sources_by_vertical(_resolved(spark, data_dir).lead_mart)


def lead_conflict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rep.lead_conflict_summary(_layers(spark, data_dir).canonical)


def frequent_customer_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rep.frequent_customer_emails(read_leads(spark, data_dir), read_conversions(spark, data_dir))


def unmatched_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _resolved(spark, data_dir)
    return _rep.unmatched_reasons(layers.attribution, layers.canonical)


def unattributed_premium_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rep.unattributed_premium_by_month(_resolved(spark, data_dir).attribution)


def attribution_window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rep.attribution_window_sensitivity(_resolved(spark, data_dir).attribution)


def status_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rep.status_mix_by_month(_layers(spark, data_dir).dedup)


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rep.kpi_rollup(_resolved(spark, data_dir).lead_mart)


def trailing_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rep.trailing_conversion_rate(_resolved(spark, data_dir).lead_mart)


def kpi_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rep.kpi_by_region(_resolved(spark, data_dir).lead_mart)


def conversion_cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _resolved(spark, data_dir)
    return _rep.conversion_cohort_matrix(layers.attribution, layers.canonical)


def conflicting_conversion_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rep.conflicting_conversion_duplicates(_layers(spark, data_dir).staged_conversions)


def shopping_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _customers.shopping_episodes(_resolved(spark, data_dir).lead_mart)


def conversion_curve_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    loaded = read_leads(spark, data_dir).select("ingested_at").unionByName(read_conversions(spark, data_dir).select("ingested_at"))
    observed_until = loaded.agg(F.max(utc_date("ingested_at"))).first()[0]
    return _customers.conversion_curve_by_source(_resolved(spark, data_dir).lead_mart, observed_until)


# -- deliveries ----------------------------------------------------------------

def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _deliv.reconcile_deliveries(read_feed_files(spark, data_dir), _raw_tables(spark, data_dir))


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _deliv.resent_deliveries(read_feed_files(spark, data_dir), _raw_tables(spark, data_dir))


def delivery_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _deliv.delivery_volume_by_hour(_deliv.feed_rows(_raw_tables(spark, data_dir)))


def late_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _deliv.late_arrival_monitor(_deliv.feed_rows(_raw_tables(spark, data_dir)), DEFAULT_LATE_DAYS)


def kpi_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _resolved(spark, data_dir)
    return _lineage.kpi_source_files(read_leads(spark, data_dir), read_conversions(spark, data_dir), layers.canonical,
                                     layers.attribution)


def verify_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lineage.verify_resent_files(read_feed_files(spark, data_dir), _raw_tables(spark, data_dir))


def channel_credit_by_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _stored_layers(spark, data_dir)
    return _credit.channel_credit_by_touch(layers.canonical, layers.attribution)


# -- point in time ---------------------------------------------------------------

def attribution_as_of_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hist.attribution_as_of_ingest(read_leads(spark, data_dir), read_conversions(spark, data_dir),
                                          DEFAULT_CUTOFF)


def late_lead_reattribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hist.late_lead_reattribution(read_leads(spark, data_dir), read_conversions(spark, data_dir),
                                         DEFAULT_CUTOFF)


def kpi_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hist.kpi_restatement(read_leads(spark, data_dir), read_conversions(spark, data_dir), DEFAULT_CUTOFF)


def canonical_lead_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _versions.canonical_lead_history(read_leads(spark, data_dir))


def kpi_restatement_by_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return _versions.kpi_restatement_by_load_day(read_leads(spark, data_dir), read_conversions(spark, data_dir))


# -- approximate profiling and identity ---------------------------------------------

def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _approx.approx_distinct_by_month(_layers(spark, data_dir).staged_leads)


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _resolved(spark, data_dir)
    matched = _rep._matched_with_lead(layers.attribution, layers.canonical, _rep.DEFAULT_POLICY).select(
        F.coalesce(F.col("lead_vertical"), F.lit(_rep.UNKNOWN)).alias("vertical"), "match_method",
        "days_to_conversion")
    return _approx.approx_lag_quantiles(matched)


def approx_frequent_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return _approx.approx_frequent_emails(read_leads(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _approx.approx_column_profile(_delivered_tables(spark, data_dir))


def email_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return _components(read_leads(spark, data_dir))


def durable_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    ids = _ids.durable_customer_ids(read_leads(spark, data_dir), read_conversions(spark, data_dir), SHARED_ADDRESSES)
    return _store(spark, data_dir, "durable_customer_ids", ids)


# -- streaming and incremental maintenance ------------------------------------------

def _stream_root(spark: SparkSession, kind: str, data_dir: str) -> str:
    return shared_path(spark, kind, STATE_LAYOUT, _state_key(data_dir))


def land_leads_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, "raw", data_dir)
    return _streams.land_feed(spark, data_dir, "leads", f"{root}/leads", f"{root}/_checkpoints/leads", new_run_id())


def land_conversions_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, "raw", data_dir)
    return _streams.land_feed(spark, data_dir, "conversions", f"{root}/conversions",
                              f"{root}/_checkpoints/conversions", new_run_id())


def _incremental(spark: SparkSession, data_dir: str):
    return _streams.run_incremental(spark, data_dir, _stream_root(spark, "incremental", data_dir))


def streaming_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return _incremental(spark, data_dir).attribution()


def intraday_kpi_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return _incremental(spark, data_dir).kpi()


def incremental_canonical_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _incremental(spark, data_dir).canonical()


def incremental_customer_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _incremental(spark, data_dir).customers()


def streaming_conversion_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return _streams.stream_dedupe_conversions(spark, data_dir, _stream_root(spark, "stream_dedupe", data_dir))


def delivery_volume_by_hour_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _streams.stream_delivery_volume(spark, data_dir, _stream_root(spark, "delivery_volume", data_dir))


def late_arrival_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _streams.stream_late_arrivals(spark, data_dir, _stream_root(spark, "late_arrivals", data_dir),
                                         DEFAULT_LATE_DAYS)
