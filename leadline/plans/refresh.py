"""The daily run: stage, resolve, attribute, check, and publish the marts only when clean.

Order of work:

1. Read both raw inputs with their fixed schemas.
2. Resolve canonical leads and deduplicated contracts, attribute the contracts
   and build the three marts.  Each is written once to the run's own folder
   (lineage is cut there; a lost executor re-reads files), and rows that fail a
   check are counted as they are written.
3. Check the keys of every layer; store the full quality report with the run id.
4. Publish (append the marker that moves readers to this run) only when no
   critical check failed; otherwise readers keep the previous run's marts.

A stopped run never publishes, and every run writes to fresh folders, so a
rerun is safe at any point.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.plans.layers import Layers, build_layers, stored_layer
from leadline.plans.quality import CRITICAL, RowChecks, check_attribution_laws, quality_report
from leadline.sources.publish import publish, record_run, run_path

MART_TABLES = ("lead_conversion_mart", "monthly_conversion_kpi", "customer_mart")


def daily_refresh(spark: SparkSession, leads: DataFrame, conversions: DataFrame, root: str, run_id: str,
                  blocking_files: DataFrame | None = None, check_laws: bool = False, bucket_leads: bool = False) -> DataFrame:
    """Run one full build under ``root``; returns (table_name, row_count, published) per mart.

    ``blocking_files`` optionally holds delivery problems that must hold the
    run back (for example ``blocking_deliveries(reconcile_deliveries(...))``:
    files missing or short); when it has any row, nothing is published.  With
    ``check_laws``, neither is a run whose attribution breaks its own rules.
    ``bucket_leads`` stores canonical leads in buckets of their id, so that the
    lead mart joins them without another shuffle; it pays for large tables.
    """
    record_run(spark, root, run_id)

    checks = RowChecks()

    def persist(df: DataFrame, name: str) -> DataFrame:
        df, path = checks.watch(df, name), run_path(root, run_id, name if name in MART_TABLES else f"_work/{name}")
        return stored_layer(df, name, path, bucket_leads)

    layers: Layers = build_layers(leads, conversions, persist=persist)
    report_path = run_path(root, run_id, "_quality_report")
    quality_report(layers, checks).withColumn("run_id", F.lit(run_id)).coalesce(1).write.mode("errorifexists").parquet(report_path)
    ok = spark.read.parquet(report_path).where((F.col("severity") == CRITICAL) & ~F.col("passed")).isEmpty()
    if ok and blocking_files is not None:
        ok = blocking_files.isEmpty()
    if ok and check_laws:
        ok = check_attribution_laws(layers.attribution, layers.canonical).isEmpty()
    decision = spark.createDataFrame([(run_id, ok)], "run_id string, published boolean")
    decision.coalesce(1).write.mode("errorifexists").parquet(run_path(root, run_id, "_decision"))
    if ok:
        publish(spark, root, run_id, list(MART_TABLES))

    written = {"lead_conversion_mart": layers.lead_mart, "monthly_conversion_kpi": layers.kpi, "customer_mart": layers.customer}
    return reduce(DataFrame.unionByName, [
        written[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count", F.lit(ok).alias("published"))
        for name in MART_TABLES])
