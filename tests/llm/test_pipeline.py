import random

import tiktoken

import corpus_pipeline
from leadline.llm.bpe import PATTERN, Vocabulary, read_ranks
from leadline.session import new_run_id, shared_path


def prose(rng, n):
    return " ".join(rng.choice("bklmnrst") + rng.choice("aeiou") + rng.choice("lnrst") + rng.choice(["", "ing", "o"])
                    for _ in range(n)) + "."


def test_each_stage_takes_effect(spark):
    """Made-up documents: one third junk, and a few with a shared notice, a near copy or a test passage."""
    rng = random.Random(4)
    texts = {i: prose(rng, 120) for i in range(300)}
    labels = [(i, int(i % 3 > 0), 0) for i in texts]
    for i in range(0, 300, 3):
        texts[i] = texts[i].replace(" ", "### ")
    notice, item = "This notice stands under many pages.", prose(rng, 30)
    for i in (1, 4, 7, 10):
        texts[i] += "\n" + notice
    texts[13] = prose(rng, 900)
    texts[299] = texts[13] + " end"
    texts[16] += " " + item
    texts[17] = None
    folder = shared_path(spark, "test-corpus", new_run_id())
    spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == {i for i in texts if i % 3 and i not in (16, 17, 299)}
    assert all(r.exact and r.n_tokens == len(r.tokens) for r in found.values())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=Vocabulary.parse(read_ranks()).ranks, special_tokens={})
    assert library.decode(found[2].tokens) == texts[2]
    assert [notice in library.decode(found[i].tokens) for i in (1, 4, 7, 10)] == [False, False, False, True]


def test_missing_and_repeated_ids(spark):
    """Made-up documents: every row is judged and compared as itself, whatever its id."""
    rng = random.Random(5)
    good = [prose(rng, 120) for _ in range(200)]
    junk = [prose(rng, 120).replace(" ", "### ") for _ in range(100)]
    rows = [*enumerate(good[:150] + junk[:90])]
    labels = [(i, int(i < 150), 0) for i, _ in rows]
    rows += [(None, good[150]), (None, good[151]), (None, good[151]), (None, good[0]), (None, junk[90])]
    rows += [(900, good[152]), (900, good[152]), (900, junk[91]), (901, good[153]), (901, good[1])]
    folder = shared_path(spark, "test-corpus", new_run_id())
    spark.createDataFrame([(i, t, "en", "src", len(t)) for i, t in rows],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(rng, 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=Vocabulary.parse(read_ranks()).ranks, special_tokens={})
    found = [(r.doc_id, library.decode(r.tokens)) for r in corpus_pipeline.run(spark, folder).collect()]
    wanted = [*enumerate(good[:150]), (None, good[150]), (None, good[151]), (900, good[152]), (901, good[153])]
    assert sorted(found, key=str) == sorted(wanted, key=str)
