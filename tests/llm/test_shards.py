from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from leadline.llm.shards import assign_shards, jump_shard, write_shards
from leadline.session import new_run_id, shared_path
from tests.llm.texts import table


@pytest.mark.parametrize("shards", [1, 2, 7, 300])
def test_an_appended_shard_takes_rows_only_into_itself(spark, shards):
    rows = spark.range(20000).select(jump_shard(F.col("id"), shards).alias("old"),
                                     jump_shard(F.col("id"), shards + 1).alias("new")).collect()
    assert all(r.new in (r.old, shards) for r in rows)
    counts, even = Counter(r.old for r in rows), 20000 / shards
    assert set(counts) == set(range(shards))
    assert all(abs(n - even) < 6 * even ** 0.5 for n in counts.values())


def test_slots_number_each_shard_without_gaps(spark):
    docs = table(spark, ["same"] * 500).unionByName(table(spark, [None] * 40)).unionByName(
        spark.createDataFrame([(None, None, None, None)] * 3, "doc_id long, text string, shard string, matches int"))
    found = assign_shards(docs, "doc_id", 5, slices=16)
    assert found.columns == ["doc_id", "text", "matches", "shard", "slot"]
    slots = defaultdict(list)
    for row in found.collect():
        slots[row.shard].append(row.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sum(map(len, slots.values())) == 543
    assert assign_shards(docs.limit(0), "doc_id", 5).count() == 0


def test_written_shards_hold_every_row(spark):
    path = shared_path(spark, "shards", new_run_id())
    docs = table(spark, [f"text {i}" for i in range(200)]).drop("shard")
    write_shards(docs, "doc_id", 4, path)
    stored = spark.read.parquet(path)
    assert stored.where(F.col("shard") != jump_shard(F.col("doc_id"), 4)).count() == 0
    assert sorted(r.doc_id for r in stored.collect()) == list(range(200))
