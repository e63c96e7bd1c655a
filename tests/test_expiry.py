"""Old runs are expired; the current marts and every run record stay."""

import pytest

from leadline.session import new_run_id, shared_path
from leadline.sources.publish import MartRuns, current_run, expired_runs, read_current, run_path
from leadline.streaming.changelog import path_exists


def test_expiry_keeps_the_newest_published_runs(spark):
    root = shared_path(spark, "test-runs", new_run_id())
    runs = MartRuns(spark, root)
    # p: published, b: blocked by a failed check.
    for n, kind in enumerate("bppbpbb"):
        runs.store(f"run{n}", {"mart": spark.range(n + 1), "other": spark.range(1)})
        if kind == "p":
            runs.publish(f"run{n}")
    assert runs.expire(4) == []
    assert runs.expire(2) == ["run0", "run1"]
    assert runs.expire(2) == []
    assert [path_exists(spark, run_path(root, f"run{n}", "mart")) for n in range(7)] == [False, False] + [True] * 5
    assert current_run(spark, root) == "run4" and read_current(spark, root, "mart").count() == 5
    assert runs.expire(1) == ["run2", "run3"]
    assert read_current(spark, root, "mart").count() == 5
    with pytest.raises(ValueError):
        runs.expire(0)


def test_runs_of_others_are_named_and_not_deleted(spark):
    root = shared_path(spark, "test-runs", new_run_id())
    for n in range(3):
        runs = MartRuns(spark, root)
        runs.store(f"run{n}", {"mart": spark.range(n + 1)})
        runs.publish(f"run{n}")
    assert runs.expire(1) == []
    assert {r.run_id for r in expired_runs(spark, root, 1).collect()} == {"run0", "run1"}
    assert spark.read.parquet(run_path(root, "run0", "mart")).count() == 1
