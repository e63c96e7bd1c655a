"""Token counts of whole texts under a piece vocabulary, without building the tokens.

A text is cut into pre-tokens wherever two neighbouring characters stand in no
piece together, since no merge can cross such a border.  The pre-tokens of a
block lie one after another in a single array of symbols.  In each round, every
pre-token joins its own pair of lowest rank, all of them at the same time,
until no pair is left; the symbols that survive are the tokens.  Equal
pre-tokens of a block are worked on once.

Runs of blanks come last in such vocabularies: their pieces rank behind all
others, so the blanks that no word took are counted from the length of their run.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.llm.words import sequence_hashes

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"
BLOCK_CHARS = 1 << 19
REMEMBERED = 1 << 20
CODE_POINTS = 0x110000
NO_PAIR = np.iinfo(np.uint32).max


def _repeated(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, one range after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


@dataclass
class PieceVocabulary:
    """Characters, merges and their order as arrays; a symbol's number is its rank."""

    symbol_of: np.ndarray   # by code point: the symbol of the character, 0 if no piece holds it
    joint: np.ndarray       # by two symbols of characters (numbered by `place`): whether a piece holds them side by side
    place: np.ndarray       # by code point: row and column of a character in `joint`
    pairs: np.ndarray       # left * symbols + right of every pair that can be joined, ascending
    joined: np.ndarray      # and the symbol that it becomes
    one_by_one: np.ndarray  # by symbol: whether a longer piece ranks before it, so that its pairs can't be joined all at once
    blank: int              # the symbol of a single blank
    run_tokens: np.ndarray  # tokens of runs of blanks shorter than the longest piece of blanks; longer runs repeat that piece first

    @classmethod
    def parse(cls, model: bytes) -> PieceVocabulary:
        """The vocabulary of a BPE model that writes unknown characters as bytes and takes texts as they are."""
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        kinds = [(library.is_byte(i), library.is_control(i) or library.is_unknown(i), library.is_unused(i)) for i in range(size)]
        odd = "a\tb  ﬁ　① "  # characters that normalising models change
        if sum(k[0] for k in kinds) != 256 or any(k[2] for k in kinds) or library.normalize(odd) != BLANK + odd.replace(" ", BLANK):
            raise ValueError("token counts need a vocabulary with all 256 bytes, no unused pieces and no normalisation")
        pieces = {i: library.id_to_piece(i) for i in range(size) if not any(kinds[i])}
        runs = {len(p): i for i, p in pieces.items() if len(p) > 1 and not p.strip(BLANK)}
        words = sorted((i for i in pieces if i not in runs.values() and len(pieces[i]) > 1), key=lambda i: -library.get_score(i))
        scores = [library.get_score(i) for i in words]
        longest = max(runs, default=1)
        run_tokens = np.array([0] + [len(library.encode(" " * k)) or 1 for k in range(4 * longest)])
        again = np.arange(len(run_tokens))
        if (any(a <= b for a, b in zip(scores, scores[1:])) or any(library.get_score(i) >= scores[-1] for i in runs.values())
                or any(run_tokens != again // longest + run_tokens[again % longest])):
            raise ValueError("token counts need words of different ranks, and runs of blanks behind all of them")

        characters = sorted({c for p in pieces.values() for c in p})
        texts = [pieces[i] for i in words]
        symbols = {text: rank for rank, text in enumerate(texts, 1)}
        symbols |= {c: len(texts) + 1 + k for k, c in enumerate(characters)}
        count = len(symbols) + 1
        pairs = {symbols[t[:k]] * count + symbols[t[k:]]: symbols[t]
                 for t in texts for k in range(1, len(t)) if t[:k] in symbols and t[k:] in symbols}
        keys = np.array(sorted(pairs), np.uint32)
        joined = np.array([pairs[k] for k in keys.tolist()], np.uint32)
        one_by_one = np.zeros(count, bool)
        for part in (keys // count, keys % count):
            one_by_one[part[(joined < part) & (part <= len(texts))]] = True

        symbol_of, place = np.zeros(CODE_POINTS, np.uint16 if count < 1 << 16 else np.uint32), np.zeros(CODE_POINTS, np.uint16)
        for row, c in enumerate(characters, 1):
            symbol_of[ord(c)], place[ord(c)] = symbols[c], row
        joint = np.zeros((len(characters) + 1,) * 2, bool)
        for a, b in {t[k:k + 2] for t in texts for k in range(len(t) - 1)}:
            joint[place[ord(a)], place[ord(b)]] = True
        return cls(symbol_of, joint, place, keys, joined, one_by_one, symbols[BLANK], run_tokens[:longest])

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbol that each pair becomes, NO_PAIR where it can't be joined."""
        keys = left * np.uint32(len(self.one_by_one)) + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.joined[at], NO_PAIR)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols left of each sequence after all merges, and whether its first one is a single blank."""
        left, lone = np.ones(len(lengths), np.int64), np.zeros(len(lengths), bool)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        pair = np.full(len(symbols), NO_PAIR)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        pair[inside] = self._join(symbols[inside], symbols[inside + 1])
        while len(symbols):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(first, append=len(symbols))
            lowest = np.minimum.reduceat(pair, first)
            done = lowest == NO_PAIR
            left[owner[first[done]]], lone[owner[first[done]]] = sizes[done], symbols[first[done]] == self.blank
            going = ~np.repeat(done, sizes)
            symbols, owner, pair, lowest = symbols[going], owner[going], pair[going], np.repeat(lowest, sizes)[going]

            hits = np.flatnonzero(pair == lowest)
            if not len(hits):
                break
            # Of pairs that overlap, the first, third, ... are joined, as they would be one after another.
            new_run = np.diff(hits, prepend=-2) != 1
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(hits)), 0))
            chosen = (np.arange(len(hits)) - run_start) % 2 == 0
            chosen &= ~self.one_by_one[pair[hits]] | (np.diff(owner[hits], prepend=-1) != 0)
            hits = hits[chosen]
            symbols[hits] = pair[hits]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            symbols, owner, pair = symbols[keep], owner[keep], pair[keep]
            # A new symbol changes the pairs that it starts and ends.
            at = hits - np.arange(len(hits))
            changed = np.zeros(len(symbols), bool)
            changed[at] = changed[at - 1] = True
            changed = np.flatnonzero(changed)
            pair[changed] = NO_PAIR
            changed = changed[:-1] if changed[-1] == len(symbols) - 1 else changed
            changed = changed[owner[changed] == owner[changed + 1]]
            pair[changed] = self._join(symbols[changed], symbols[changed + 1])
        return left, lone


class TokenCounter:
    """Counts the tokens of texts and remembers those of recent pre-tokens, at most ``REMEMBERED`` and one block more."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self._known, self._left, self._lone = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool)

    def _merged(self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Result of all merges in each pre-token; new ones are merged together and added to those known."""
        hashes = sequence_hashes(codes.astype(np.uint64) + np.uint64(1), starts, starts + sizes)
        distinct, some, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self._known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self._known)
        new[inside] = self._known[at[inside]] != distinct[inside]
        if new.any():
            some = some[new]
            symbols = self.vocabulary.symbol_of[codes[_repeated(sizes[some], starts[some])]].astype(np.uint32)
            left, lone = self.vocabulary.merge(symbols, sizes[some])
            known = np.concatenate([self._known, distinct[new]])
            order = np.argsort(known, kind="stable")
            self._known = known[order]
            self._left, self._lone = np.concatenate([self._left, left])[order], np.concatenate([self._lone, lone])[order]
            at = np.searchsorted(self._known, distinct)
        result = self._left[at][which], self._lone[at][which]
        if len(self._known) > REMEMBERED:
            self._forget()
        return result

    def count(self, parts: list[str]) -> np.ndarray:
        """Tokens of each part of a text; a part starts with a blank and no merge crosses its ends."""
        words = self.vocabulary
        lengths = np.array([len(p) for p in parts])
        codes = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
        codes = np.where(codes == 0x20, np.uint32(ord(BLANK)), codes)
        places = words.place[codes]
        border = np.ones(len(codes), bool)
        border[1:] = ~words.joint[places[:-1], places[1:]]
        border[np.cumsum(lengths)[:-1]] = True
        starts = np.flatnonzero(border)
        sizes = np.diff(starts, append=len(codes))

        # A character on its own is one token, or its UTF-8 bytes if no piece holds it.
        code = codes[starts]
        tokens = np.where(words.symbol_of[code] > 0, 1, 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)).astype(np.int64)
        lone = code == ord(BLANK)
        longer = np.flatnonzero(sizes > 1)
        tokens[longer], lone[longer] = self._merged(codes, starts[longer], sizes[longer])

        part = np.repeat(np.arange(len(parts)), lengths)
        blanks = starts[lone]
        new_run = (np.diff(blanks, prepend=-2) != 1) | (np.diff(part[blanks], prepend=-1) != 0)
        run = np.diff(np.flatnonzero(new_run), append=len(blanks))
        total, longest = np.bincount(part[starts], tokens - lone, len(parts)), len(words.run_tokens)
        total += np.bincount(part[blanks[new_run]], run // longest + words.run_tokens[run % longest], len(parts))
        return total.astype(np.int64)

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of every text, worked on in blocks of bounded length."""
        total = np.zeros(len(texts), np.int64)
        rows, parts, size = [], [], 0
        for row, text in enumerate(texts):
            for part in _parts(text.as_py() or ""):
                if parts and size + len(part) > BLOCK_CHARS:
                    np.add.at(total, rows, self.count(parts))
                    rows, parts, size = [], [], 0
                rows.append(row)
                parts.append(part)
                size += len(part)
        if parts:
            np.add.at(total, rows, self.count(parts))
        return total


def _parts(text: str) -> Iterator[str]:
    """A text with the blank that starts it, in parts of bounded length as far as it has words."""
    text = f" {text}" if text else ""
    start = 0
    while len(text) - start > BLOCK_CHARS:
        end = text.rfind(" ", start + 1, start + BLOCK_CHARS)
        while end > start and text[end - 1] in (" ", BLANK):
            end -= 1
        if end <= start:
            break
        yield text[start:end]
        start = end
    if start < len(text):
        yield text[start:]


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``; without one, the 32k vocabulary in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def count_tokens(docs: DataFrame, model: bytes, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text in place of the text.

    A NULL text has no tokens, nor has an empty one.  An existing column of the
    count's name is replaced; all other columns and rows stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceVocabulary.parse(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(shared.value)
        for batch in batches:
            *others, texts = batch.columns
            yield pa.record_batch([*others, pa.array(counter.count_texts(texts))], [*batch.schema.names[:-1], count_col])

    kept = docs.drop(text_col, count_col)
    schema = kept.withColumn(count_col, F.lit(0).cast("bigint")).schema
    return docs.select(*[F.col(c) for c in kept.columns], F.col(text_col)).mapInArrow(run, schema)
