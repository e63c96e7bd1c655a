"""Spark session construction and the shared working folder.

Jobs that cut lineage or keep streaming progress write under the folder the
cluster names in ``spark.checkpoint.dir``; it must be on shared storage so a
lost executor or a restarted driver can read what was written before.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar dates, adaptive execution with
# skew-join splitting and partition coalescing, no web UI, and streaming state
# on local disks instead of in memory.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "leadline",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, choosing a local one only when none is configured.

    A cluster names its shared folder in ``spark.checkpoint.dir``; that setting
    always wins.  Only a local session without it (a laptop or a test) gets a
    fresh private folder; on a cluster no machine could read another's.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="leadline-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query as soon as it ends, for work of many steps that stores what it needs.

    Otherwise Spark keeps them until the driver happens to collect garbage.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder (where jobs keep tables and progress)."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    # sc.getCheckpointDir() appends a per-application folder; keep job data beside it.
    parent = root.rsplit("/", 1)[0] if _looks_generated(root) else root
    return "/".join([parent, "leadline", *parts])


def new_run_id() -> str:
    """A fresh, sortable-enough run identifier."""
    return uuid.uuid4().hex


def _looks_generated(path: str) -> bool:
    last = path.rsplit("/", 1)[-1]
    try:
        uuid.UUID(last)
        return True
    except ValueError:
        return False
