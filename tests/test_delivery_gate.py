"""Missing or short deliveries, or an attribution that breaks its rules, hold the daily run back when these gates are used."""

import os
import tempfile

from leadline.plans import refresh
from leadline.plans.deliveries import blocking_deliveries, reconcile_deliveries
from leadline.plans.refresh import daily_refresh
from leadline.sources.publish import current_run
from leadline.sources.raw import read_conversions, read_feed_files, read_leads


def test_gates_block_publish(spark, data_root, monkeypatch):
    path = f"{data_root}/odd" if os.path.isdir(f"{data_root}/odd") else f"{data_root}/sf0.001"
    leads, convs = read_leads(spark, path), read_conversions(spark, path)
    blocking = blocking_deliveries(reconcile_deliveries(read_feed_files(spark, path),
                                                        {"leads": leads, "conversions": convs}))
    root = tempfile.mkdtemp(prefix="leadline-gate-")
    rows = daily_refresh(spark, leads, convs, root, "gated", blocking_files=blocking).collect()
    has_blocking = blocking.count() > 0
    assert all(r["published"] != has_blocking for r in rows)
    assert (current_run(spark, root) is None) == has_blocking
    # The same run with no blocking files publishes.
    clean = blocking.limit(0)
    rows = daily_refresh(spark, leads, convs, root, "clean", blocking_files=clean, check_laws=True).collect()
    assert all(r["published"] for r in rows)
    assert current_run(spark, root) == "clean"
    # With a broken law (the violation is made up) the clean run stays current.
    monkeypatch.setattr(refresh, "check_attribution_laws", lambda *_: spark.createDataFrame([(1, "future_lead")], "id long, violation string"))
    rows = daily_refresh(spark, leads, convs, root, "lawless", check_laws=True).collect()
    assert not any(r["published"] for r in rows) and current_run(spark, root) == "clean"
