import re

import pytest
from pyspark.sql import functions as F

from leadline.llm.decontaminate import hit_words, verbatim_matches
from leadline.llm.queries import contaminated_documents
from leadline.session import new_run_id, shared_path
from tests.llm.texts import ODD_TEXTS, invented_texts, table


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items, window):
    """Every window of every item is tried at every place."""
    doc, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(window, len(item))
        for start in range(len(item) - size + 1 if item else 0):
            for at in range(len(doc) - size + 1):
                if doc[at:at + size] == item[start:start + size]:
                    hit |= set(range(at, at + size))
                    found.add(str(name))
    return len(doc), len(hit), found


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_hits_against_trying_every_place(spark, block_bytes):
    items = [*enumerate(invented_texts(12, 7, 4, 30)), (90, None), (91, ""), (92, "!"), (93, "one"), (94, "W1 w2"), (95, "W1 w2")]
    texts = ODD_TEXTS + invented_texts(80, 8, 4, 80)
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = verbatim_matches(table(spark, texts), tests, window=6, block_bytes=block_bytes)
    assert found.columns == ["doc_id", "text", "shard", "n_words", "matches"]
    rows = {r.doc_id: r for r in found.withColumn("hit", hit_words()).collect()}
    for i, text in enumerate(texts):
        assert (rows[i].n_words, rows[i].hit, {m.item for m in rows[i].matches}) == expected(text, items, 6), text
        assert rows[i].text == text


def test_matches_have_full_length(spark):
    tests = spark.createDataFrame([("q", "a b c d e f g")], "item_id string, text string")
    found = verbatim_matches(table(spark, ["x a B c, d e y a b c d e f g"]), tests, window=3).first().matches
    assert sorted(tuple(m) for m in found) == [(1, 6, "q"), (7, 14, "q")]


def test_items_without_an_id_count_but_are_not_listed(spark):
    folder = shared_path(spark, "test-benchmark", new_run_id())
    table(spark, ["x a b c y", "x d e f a b c", "x"]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(None, "a b c"), (7, "d e f")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = contaminated_documents(spark, folder).orderBy("doc_id").select("n_hit", "n_items", "contaminated").collect()
    assert [tuple(r) for r in found] == [(3, 0, True), (6, 1, True), (0, 0, False)]


def test_empty_tables(spark):
    docs = table(spark, ["some words"])
    none = spark.createDataFrame([], "item_id long, text string")
    assert verbatim_matches(docs, none).select(F.size("matches")).first()[0] == 0
    assert verbatim_matches(docs.limit(0), none).count() == 0
