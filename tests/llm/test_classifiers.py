import random

import pytest
from pyspark.sql import functions as F

from leadline.llm import quality, toxicity
from tests.llm.texts import ODD_TEXTS

WORDS = [a + b for a in ("ba", "ke", "ti", "mo", "ru") for b in ("len", "sor", "ta", "vi", "nu", "gle")]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents as (id, text, source, lang, good, toxic): junk shows symbols or repeats, abuse uses a few words."""
    rng, rows = random.Random(5), []
    for i in range(1200):
        n, good, toxic = rng.choice([4, 12, 80, 300]), rng.random() < 0.8, rng.random() < 0.15
        text = sentence(rng, n)
        if not good:
            text = rng.choice([text.replace(" ", "### ") + "###", " ".join([text.split()[0]] * max(n, 9)), text.upper() + "!!"])
        if toxic:
            text += f" you {rng.choice(['idiot', 'moron', 'trash', 'scum'])} {sentence(rng, 3)}"
        rows.append((i, text, f"host{min(i % 9, 3)}", "en" if i % 2 else None, int(good), int(toxic)))
    return rows


def tables(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id long, text string, source string, lang string, quality int, toxic int")
    labels = docs.where("doc_id < 800").select("doc_id", "quality", "toxic")
    odd = spark.createDataFrame([(10_000 + i, t, None, None) for i, t in enumerate(ODD_TEXTS)],
                                "doc_id long, text string, source string, lang string")
    odd_labels = spark.createDataFrame([(10_000, None, None), (None, 1, 1), (99_999, 1, 0)], labels.schema)
    return docs.select(odd.columns).unionByName(odd), labels.unionByName(odd_labels)


def test_quality_of_documents_without_label(spark, corpus):
    found = {r.doc_id: r for r in quality.judge(*tables(spark, corpus)).collect()}
    assert len(found) == len(corpus) + len(ODD_TEXTS)
    held_out = [found[i].good == bool(good) for i, _, _, _, good, _ in corpus if i >= 800]
    assert sum(held_out) >= 0.95 * len(held_out)
    assert not found[10_000].good and found[10_000].evidence is None


def test_small_sites_lean_towards_the_corpus(spark):
    rows = [("large", "a", 3.0)] * 900 + [("bad", "a", -3.0)] * 300 + [("bad", "b", 3.0)] + [("new", "a", -3.0)]
    shares, total = quality.site_shares(spark.createDataFrame(rows, "host string, path string, evidence double"), "host", "path")
    share = {(r.host, r.path): r.share for r in shares.collect()}
    own = 1 / (1 + 2.718281828 ** 3)
    assert share["bad", "a"] < 0.1 < 0.9 < share["large", "a"]
    assert own < share["new", "a"] < total
    assert share["bad", "a"] < share["bad", "b"] < 1 - own


def test_toxicity_of_documents_without_label(spark, corpus):
    docs, labels = tables(spark, corpus)
    chain = toxicity.fit_chain(docs, labels)
    assert chain.names == ["insult", "contempt", "toxic"]
    found = {r.doc_id: r for r in toxicity.score(docs, chain).collect()}
    assert len(found) == len(corpus) + len(ODD_TEXTS)
    assert all(found[i].toxic == bool(toxic) for i, *_, toxic in corpus if i >= 800)
    assert found[10_000].p_toxic == 0
    for i, text, *_, toxic in corpus[800:]:
        if toxic:
            assert (found[i].p_insult > 0.5) == ("idiot" in text or "moron" in text)


def test_labels_of_one_class_or_none(spark, corpus):
    docs, labels = tables(spark, corpus)
    assert toxicity.fit_chain(docs, labels.where("toxic = 0")) is None
    assert toxicity.score(docs, None).where("toxic").count() == 0
    assert quality.judge(docs, labels.limit(0)).where(F.col("quality").isNull()).count() == 0
    assert quality.judge(docs.limit(0), labels).count() == 0
