import random
import re

import numpy as np
import pytest

from leadline.llm.fmindex import FMIndex
from leadline.llm.passages import drop_repeated_passages
from tests.llm.texts import ODD_TEXTS, invented_texts, table


def expected(texts, size):
    """(words, removed, kept text) by a table of all windows."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first = {}
    for i, words in enumerate(split):
        for at in range(len(words) - size + 1):
            first.setdefault(tuple(words[at:at + size]), i)
    out = {}
    for i, words in enumerate(split):
        gone = {k for at in range(len(words) - size + 1) if first[tuple(words[at:at + size])] < i for k in range(at, at + size)}
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


@pytest.mark.parametrize("size, shard_bytes", [(13, 1 << 24), (13, 2000), (7, 2000), (10, 5000)])
def test_removed_words_against_a_table_of_all_windows(spark, size, shard_bytes):
    rng = random.Random(size)
    texts = [*ODD_TEXTS, *ODD_TEXTS, *invented_texts(40, 5, 2, 60), *invented_texts(60, 6, 400, 120)]
    passages = [" ".join(f"p{rng.randint(0, 99)}" for _ in range(rng.randint(5, 40))) for _ in range(6)]
    for i in range(20, len(texts)):  # passages in strange surroundings, whole copies, and copies with one word changed
        texts[i] += " " + rng.choice(passages) + "\t" + (texts[rng.randint(20, i)] if rng.random() < 0.4 else "")
        if rng.random() < 0.2:
            texts[i] = re.sub(r"\S+", "changed", texts[rng.randint(20, i)], count=1)
    found = drop_repeated_passages(table(spark, texts).repartition(3), window=size, shard_bytes=shard_bytes)
    rows = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found.collect()}
    wanted = expected(texts, size)
    assert rows == wanted
    assert sum(n for _, n, _ in wanted.values()) > 500


def test_rows_without_id_and_empty_tables(spark):
    text = " ".join(map(str, range(30)))
    rows = spark.createDataFrame([(None, text), (None, text), (3, text), (4, text + " more")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_removed, r.text) for r in drop_repeated_passages(rows).collect())
    assert found == [(0, 0, text), (0, 0, text), (3, 0, text), (4, 30, "more")]
    assert drop_repeated_passages(rows.limit(0)).count() == 0


def test_texts_under_one_id_are_judged_apart(spark):
    shared, own, other = (" ".join(f"{name}{i}" for i in range(40)) for name in ("shared", "own", "other"))
    texts = [(1, shared), (2, own), (2, shared), (2, shared), (2, other + " " + own), (3, own)]
    rows = spark.createDataFrame(texts, "doc_id long, text string").repartition(2)
    found = sorted((r.doc_id, r.n_removed, r.text) for r in drop_repeated_passages(rows).collect())
    assert found == [(1, 0, shared), (2, 0, other + " " + own), (2, 0, own), (2, 40, ""), (2, 40, ""), (3, 40, "")]


def test_index_finds_exactly_the_windows_it_holds():
    rng = np.random.default_rng(3)
    for size in (2, 3, 4, 5, 9):
        texts = [rng.integers(1, 4, n) for n in (0, 3, 30, 30, 9)]
        held = {tuple(t[i:i + size]) for t in texts for i in range(len(t) - size + 1)}
        index = FMIndex(np.concatenate([np.append(t, 0) for t in texts]), size)
        query = np.append(rng.integers(1, 4, 200), 0)
        groups = index.matches(query, np.array([0]), np.array([200]))
        by_window = {}
        for i in range(201):
            window = tuple(query[i:i + size])
            assert (groups[i] >= 0) == (window in held)
            if groups[i] >= 0:
                assert by_window.setdefault(window, groups[i]) == groups[i]
        assert len(set(by_window.values())) == len(by_window)
