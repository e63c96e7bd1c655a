"""Byte-level BPE encoding that can be continued and repaired in place.

The encoding of a byte string ends in one token, and so does the encoding of
each of its prefixes.  That last token is unique: of all tokens that end the
prefix, exactly one can follow the last token of what stands before it.  A
table with the last token of every prefix is therefore the whole encoding,
read backwards.  Appending bytes only extends the table, so every prefix keeps
its exact encoding, and an edit recomputes the table from the edited piece on.

Two tokens can stand side by side if encoding their joined bytes would leave
them as they are, which is checked by undoing merges at their border.

A text is first cut into pieces by the vocabulary's split pattern, and pieces
are encoded separately.  Natural text repeats its words, so each worker keeps the
encodings of recent words in a cache of bounded size.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the byte-level vocabularies used here.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern never looks further than this beyond the end of a piece.
LOOK_AHEAD = 2
# A piece starts at every space before a visible character.
WORD_BORDER = re.compile(r" (?=\S)")
CACHED_WORDS = 1 << 17
CACHED_PAIRS = 1 << 19
BATCH_ROWS = 500
RANK_FILE = "byte_bpe_50k.tiktoken"


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks of tokens, from lines of a token in base 64 and its rank."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}


class Vocabulary:
    """Tokens by rank, with the merges that the ranks imply."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pattern = regex.compile(PATTERN)
        # Finds all tokens that end at each byte; it works on characters, so a byte is written as the character of its number.
        self._finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._finder.add_word(token.decode("latin-1"), (len(token), rank))
        self._finder.make_automaton()
        self._follows: dict[tuple[int, int], bool] = {}
        self._halves: dict[int, tuple[int, int] | None] = {}

    @classmethod
    def parse(cls, lines: bytes) -> Vocabulary:
        return cls(parse_ranks(lines))

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge made this one; None for a single byte or a token that merges never reach."""
        if token not in self._halves:
            parts = merge(self.tokens[token], self.ranks, self.ranks[self.tokens[token]])
            self._halves[token] = tuple(parts) if len(parts) == 2 else None
        return self._halves[token]

    def can_follow(self, left: int, right: int) -> bool:
        """Whether both tokens stay as they are when their joined bytes are encoded."""
        known = self._follows.get((left, right))
        if known is None:
            if len(self._follows) >= CACHED_PAIRS:
                self._follows.clear()
            known = self._follows[left, right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        limit = None  # only merges of a lower rank would have come before the merge undone last
        while True:
            joined = self.ranks.get(self.tokens[left] + self.tokens[right])
            if joined is not None and (limit is None or joined < limit):
                return False
            of_left, of_right = self.halves(left), self.halves(right)
            if of_left is None and of_right is None:
                return True
            if of_right is None or (of_left is not None and left > right):
                limit, left = left, of_left[1]
            else:
                limit, right = right + 1, of_right[0]  # at equal rank the border, being further left, comes first

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of every prefix of a piece; ``known`` is the table of its first bytes, if there is one."""
        last, follows = list(known or ()), self._follows
        done = len(last)
        last += [-1] * (len(piece) - done)
        for end, (length, token) in self._finder.iter(piece.decode("latin-1")):
            if end < done or last[end] >= 0:
                continue
            if end >= length:
                left = last[end - length]
                fits = follows.get((left, token))
                if not (self.can_follow(left, token) if fits is None else fits):
                    continue
            last[end] = token
        return last

    def read(self, last: list[int]) -> list[int]:
        """The tokens of a piece, from its table of last tokens."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[out[-1]])
        return out[::-1]

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        return [whole] if whole is not None else self.read(self.last_tokens(piece))


def merge(piece: bytes, ranks: dict[bytes, int], below: int | None = None) -> list[int]:
    """Tokens after joining the neighbours of lowest rank, leftmost first, until no pair (of a rank below) is left."""
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        pairs = [(ranks.get(a + b), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
        rank, i = min(((r, i) for r, i in pairs if r is not None and (below is None or r < below)), default=(None, 0))
        if rank is None:
            break
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


class EncodedText:
    """A text with its tokens, for writers that append and edit."""

    def __init__(self, vocabulary: Vocabulary, text: str = ""):
        self.vocabulary, self.text = vocabulary, ""
        self._ends: list[int] = []          # where each piece ends in the text
        self._tables: list[list[int]] = []  # and the last tokens of its prefixes
        self.append(text)

    @property
    def tokens(self) -> list[int]:
        return [token for table in self._tables for token in self.vocabulary.read(table)]

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, text: str) -> None:
        """Put ``text`` in the place of the characters start to end and encode anew only what that changes."""
        old, grown = self.text, len(text) - (end - start)
        self.text = old[:start] + text + old[end:]
        first = bisect_right(self._ends, start - LOOK_AHEAD)
        at = self._ends[first - 1] if first else 0
        old_at, rest = at, first
        ends, tables = [], []
        while at < len(self.text):
            # From a border that both splits share in the text after the edit, all pieces are the old ones.
            while rest < len(self._ends) and self._ends[rest] + grown < at:
                rest += 1
            if at - grown >= end and rest < len(self._ends) and self._ends[rest] + grown == at:
                rest += 1
                break
            stop = self.vocabulary.pattern.match(self.text, at).end()
            piece, known = self.text[at:stop].encode(), []
            if not ends and first < len(self._ends):
                before = old[old_at:self._ends[first]].encode()
                known = self._tables[first][:len(os.path.commonprefix([before, piece]))]
            tables.append(self.vocabulary.last_tokens(piece, known))
            ends.append(stop)
            at = stop
        else:
            rest = len(self._ends)
        self._ends[first:] = ends + [e + grown for e in self._ends[rest:]]
        self._tables[first:] = tables + self._tables[rest:]


class _Cache(dict):
    """Results of a function for the keys in recent use, at most twice ``CACHED_WORDS`` of them."""

    def __init__(self, function):
        super().__init__()
        self._function, self._older = function, {}

    def __missing__(self, key):
        if len(self) >= CACHED_WORDS:
            self._older = dict(self)
            self.clear()
        value = self._older.get(key)
        self[key] = value = self._function(key) if value is None else value
        return value


class Encoder:
    """Encodes texts and remembers the tokens of words.

    A piece always starts at a space before a visible character, so the text
    is cut there first: looking a word up costs less than splitting it.
    """

    def __init__(self, vocabulary: Vocabulary):
        split, encode = vocabulary.pattern.findall, vocabulary.encode_piece
        self._bytes_of = vocabulary.tokens.__getitem__

        def tokens(text: str) -> bytes:
            return array("i", [token for piece in split(text) for token in encode(piece.encode())]).tobytes()

        def later(word: str) -> bytes:
            if word.isalpha():  # one piece, which needs no splitting
                return array("i", encode(b" " + word.encode())).tobytes()
            if word[-1] in ".,;:!?" and word[:-1].isalpha():
                return known[word[:-1]] + tokens(word[-1])
            return tokens(" " + word)

        known = _Cache(later)
        self._first, self._later = tokens, known.__getitem__

    def encode(self, text: str) -> bytes:
        """The text's tokens as 32-bit integers."""
        start, *words = WORD_BORDER.split(text)
        return self._first(start) + b"".join(map(self._later, words))

    def decode(self, tokens: bytes) -> bytes:
        """The bytes that such tokens stand for."""
        return b"".join(map(self._bytes_of, memoryview(tokens).cast("i")))


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> Encoder:
    """One encoder for all tasks of a worker process."""
    return Encoder(Vocabulary.parse(ranks))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Smaller batches, so that a task holds the tokens of few documents at a time."""
    for batch in batches:
        for start in range(0, len(batch), BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS)


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``; without one, the 50k vocabulary in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks: bytes, text_col: str = "text", tokens_col: str = "tokens",
           bytes_col: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text; a NULL text has none.

    The text column gives way to the tokens, which hold the same information;
    an existing column of the tokens' name is replaced.  To check the round
    trip, ``bytes_col`` adds the bytes that the tokens decode to; the same worker
    decodes them, so only one vocabulary is held in memory.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in _parts(batches):
            *others, texts = batch.columns
            ids = [encoder.encode(text.as_py() or "") for text in texts]
            ends = pa.array([0, *accumulate(len(x) // 4 for x in ids)], pa.int32())
            tokens = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), np.int32)))
            decoded = {} if bytes_col is None else {bytes_col: pa.array(map(encoder.decode, ids), pa.binary())}
            yield pa.record_batch([*others, tokens, *decoded.values()], [*batch.schema.names[:-1], tokens_col, *decoded])

    kept = docs.drop(text_col, tokens_col, *filter(None, [bytes_col]))
    schema = kept.withColumn(tokens_col, F.array().cast("array<int>")).schema
    if bytes_col is not None:
        schema = schema.add(bytes_col, "binary")
    return docs.select(*[F.col(c) for c in kept.columns], F.col(text_col)).mapInArrow(run, schema)


def decode(docs: DataFrame, ranks: bytes, tokens_col: str = "tokens", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that its tokens stand for, beside the tokens; NULL tokens give no bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_of = {rank: token for token, rank in parse_ranks(shared.value).items()}.__getitem__
        for batch in _parts(batches):
            texts = [b"".join(map(bytes_of, ids.values.to_numpy().tolist())) if ids.is_valid else b""
                     for ids in batch.column(tokens_col)]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, bytes_col])

    docs = docs.drop(bytes_col)
    return docs.mapInArrow(run, docs.withColumn(bytes_col, F.lit(b"")).schema)
