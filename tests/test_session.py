"""The shared folder is required where machines don't share their own."""

import time
from types import SimpleNamespace

import pytest

from leadline.session import ensure_checkpoint_dir, short_lived_shuffles


def session(master: str, conf: dict):
    chosen = []
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: chosen[-1] if chosen else None,
                              setCheckpointDir=chosen.append, getConf=lambda: conf)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=conf.__getitem__))


def test_cluster_needs_a_shared_folder():
    for master in ("yarn", "spark://host:7077", "k8s://host", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            ensure_checkpoint_dir(session(master, {}))
        assert ensure_checkpoint_dir(session(master, {"spark.checkpoint.dir": "/shared"})) == "/shared"


def test_local_session_gets_a_folder():
    assert "leadline-checkpoints-" in ensure_checkpoint_dir(session("local[2]", {}))


def test_shuffle_files_go_with_their_query(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, blocks = spark.conf.get(setting), spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        return {name for name in blocks.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}

    known = shuffle_files()
    with short_lived_shuffles(spark):
        spark.range(1000).repartition(4, "id").write.format("noop").mode("overwrite").save()
    for _ in range(50):
        if not shuffle_files() - known:
            break
        time.sleep(0.1)
    assert not shuffle_files() - known
    assert spark.conf.get(setting) == before
