import random

import pyarrow as pa
import pytest
import sentencepiece

from leadline.llm import tokencounts
from leadline.llm.tokencounts import PieceVocabulary, TokenCounter, count_tokens, read_model
from tests.llm.texts import ODD_TEXTS, invented_texts, table

PARTS = ["a", "the", " ", "  ", "    ", "\n", "'", "s", "é", "ß", "漢", "字", "😀", "23", "²", "!", "&&&", "\t", "x" * 9, "▁", "aaaa", "\r",
         "\x00", "ла", "①", "ﬁ", "<s>", "return", "é"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=read_model())


def test_counts_equal_the_library(library, monkeypatch):
    """Random texts; small blocks and a small memory must not change the counts."""
    rng, vocabulary = random.Random(1), PieceVocabulary.parse(read_model())
    texts = [None, *("".join(rng.choice(PARTS) for _ in range(rng.randint(0, 40))) for _ in range(5000))]
    texts += [" " * 1000, "x" * 30_000, "ab" * 5000, "漢字" * 3000, "the cat  sat " * 20_000]
    expected = [len(library.encode(t or "")) for t in texts]
    assert TokenCounter(vocabulary).count_texts(pa.array(texts)).tolist() == expected
    monkeypatch.setattr(tokencounts, "BLOCK_CHARS", 500)
    monkeypatch.setattr(tokencounts, "REMEMBERED", 300)
    assert TokenCounter(vocabulary).count_texts(pa.array(texts)).tolist() == expected


def test_documents(spark, library):
    """A text of several million characters, a repeated row, and columns of other data with names in use here."""
    texts = ODD_TEXTS + invented_texts(40, 3) + ["It stands here, again and again.\n" * 100_000, "one", "one"]
    found = count_tokens(table(spark, texts), read_model(), count_col="matches")
    assert found.columns == ["doc_id", "shard", "matches"]
    assert {r.doc_id: r.matches for r in found.collect()} == {i: len(library.encode(t or "")) for i, t in enumerate(texts)}
    assert count_tokens(table(spark, ["x"]).limit(0), read_model()).count() == 0


def test_unsuitable_vocabularies_are_refused():
    with pytest.raises(RuntimeError):
        PieceVocabulary.parse(b"not a model")
