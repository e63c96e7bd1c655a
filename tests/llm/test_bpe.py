import random

import pytest
import tiktoken

from leadline.llm.bpe import PATTERN, EncodedText, Encoder, Vocabulary, decode, encode, merge, read_ranks
from tests.llm.texts import ODD_TEXTS, invented_texts, table

PARTS = ["a", "the", " ", "  ", "\n", "'", "s", "é", "ß", "漢", "😀", "1", "23", "²", "!", "&&&", "\t", "x" * 50, "ing", " ", "'ll", "\x1c"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.parse(read_ranks())


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def invented(rng, most=30):
    return "".join(rng.choice(PARTS) for _ in range(rng.randint(0, most)))


def test_encoding_equals_the_library(vocabulary, library):
    rng, encoder = random.Random(1), Encoder(vocabulary)
    for text in [t for t in ODD_TEXTS if t] + [invented(rng) for _ in range(3000)]:
        assert memoryview(encoder.encode(text)).cast("i").tolist() == library.encode_ordinary(text), text


def test_edits_equal_encoding_anew(vocabulary, library):
    rng = random.Random(2)
    for _ in range(500):
        text = EncodedText(vocabulary, invented(rng))
        for _ in range(4):
            start = rng.randint(0, len(text.text))
            text.replace(start, rng.randint(start, len(text.text)), invented(rng, 4))
            text.append(invented(rng, 2))
            assert text.tokens == library.encode_ordinary(text.text)


def test_every_prefix_has_its_own_encoding(vocabulary):
    piece = " unbelievableness".encode()
    last = vocabulary.last_tokens(piece)
    for end in range(1, len(piece) + 1):
        assert vocabulary.read(last[:end]) == merge(piece[:end], vocabulary.ranks)


def test_documents_make_the_round_trip(spark, library):
    texts = ODD_TEXTS + invented_texts(50, 3)
    ranks = read_ranks()
    rows = decode(encode(table(spark, texts), ranks), ranks).collect()
    assert {r.doc_id: r.tokens for r in rows} == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    both = encode(table(spark, texts), ranks, bytes_col="matches")
    assert both.columns == ["doc_id", "shard", "tokens", "matches"]
    assert {r.doc_id: bytes(r.matches).decode() for r in both.collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert encode(table(spark, ["x"]).limit(0), ranks).count() == 0
