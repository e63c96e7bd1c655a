"""Documents that hold passages of a test set, found in suffix arrays of the documents.

Each block of documents is one shard.  Its suffix array lists, in word order,
the positions from which a document could go on like a test item; a position
whose first words start no test suffix cannot match and is left out, which
keeps the array small without losing a match.  Every suffix of every test item
is then looked up by binary search, one more word at a time, until its range
runs empty or the match counts, and matches are followed to their full length.

Documents are read where they lie and never shuffled.  The test set travels to
them in blocks of bounded size, one pass for each; what a pass found is stored
before the next one starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.llm import words as W

SEED_WORDS = 3
TEST_BLOCK_BYTES = 8 << 20

SPANS = "array<struct<start:int,end:int,item:string>>"


def verbatim_matches(docs: DataFrame, tests: DataFrame, window: int = 10, text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text",
                     block_bytes: int = TEST_BLOCK_BYTES) -> DataFrame:
    """All rows and columns of ``docs`` with ``n_words`` and ``matches``, which replace columns of these names.

    A match (start, end, item) says that the document's words start to end,
    counted from zero and without the end, stand in the item too, in that
    order, and cannot be extended on either side.  Matches of fewer than
    ``window`` words count only if they hold a whole item.  Words are runs of
    letters, digits and characters beyond ASCII, compared without case (A-Z).
    A NULL text has no words, and an item without words matches nothing.  Matches
    with an item without an id count like others; their ``item`` is NULL.
    """
    docs = docs.drop("n_words", "matches")
    out = docs.withColumns({"n_words": F.lit(0).cast("bigint"), "matches": F.array().cast(SPANS)})
    items = tests.select(F.col(item_col).cast("string"), F.col(item_text_col))
    schema = out.schema
    for number, block in enumerate(_blocks(items.toLocalIterator(), block_bytes)):
        if number:  # one pass at a time holds its test items in memory
            out = out.checkpoint()
        out = out.mapInArrow(_search(_Suffixes.of(block, window), out.columns.index(text_col), len(docs.columns)), schema)
    return out


def _blocks(rows: Iterator, limit: int) -> Iterator[list[tuple[str | None, str]]]:
    """The items in lists of about ``limit`` characters; one empty list when there are none."""
    block, size = [], 0
    for item, text in rows:
        block.append((item, text))
        size += len(text or "")
        if size >= limit:
            yield block
            block, size = [], 0
    if block or not size:
        yield block


@dataclass
class _Suffixes:
    """The suffixes of a block of test items that a counting match can start with."""

    names: list[str | None]
    hashes: np.ndarray   # all words of all items, each item followed by a zero
    item: np.ndarray     # item of each suffix
    start: np.ndarray    # its first word
    need: np.ndarray     # words that must match for the match to count
    seeds: list[tuple[int, np.ndarray]]

    @classmethod
    def of(cls, rows: list[tuple[str | None, str]], window: int) -> _Suffixes:
        parts, at = [], 0
        item, start, need = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for block in W.split(pa.array([text for _, text in rows], pa.string()), W.ALPHANUMERIC, True):
            for doc in range(block.docs):
                words = block.hashes[block.bounds[doc]:block.bounds[doc + 1]]
                if n := len(words):
                    begins = np.arange(max(n - window, 0) + 1)
                    item.append(np.full(len(begins), block.first_row + doc))
                    start.append(at + begins)
                    need.append(np.full(len(begins), min(n, window)))
                parts += [words, np.zeros(1, np.uint64)]
                at += n + 1
        hashes = np.concatenate([np.zeros(1, np.uint64), *parts])
        item, start, need = np.concatenate(item), np.concatenate(start) + 1, np.concatenate(need)
        seeds = []
        for size in range(1, SEED_WORDS + 1):
            mine = start[np.minimum(need, SEED_WORDS) == size]
            if len(mine):
                seeds.append((size, np.unique(W.sequence_hashes(hashes, mine, mine + size))))
        return cls([name for name, _ in rows], hashes, item, start, need, seeds)


def _search(tests: _Suffixes, text_at: int, kept: int):
    """A map over record batches that adds the matches with one block of test items."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, rows, starts, ends, items = [], [], [], [], []
            for block in W.split(batch.column(text_at), W.ALPHANUMERIC, True):
                n_words.append(np.diff(block.bounds))
                at, end, item = _match_block(block, tests)
                doc = np.searchsorted(block.bounds, at, side="right") - 1
                rows.append(doc + block.first_row)
                starts.append(at - block.bounds[doc])
                ends.append(end - block.bounds[doc])
                items.append(item)
            columns = list(batch.columns)
            columns[kept] = pa.array(np.concatenate([np.zeros(0, np.int64), *n_words]), pa.int64())
            columns[kept + 1] = _add_matches(columns[kept + 1], rows, starts, ends, items, tests.names)
            yield pa.record_batch(columns, schema=batch.schema)
    return run


def _add_matches(before: pa.Array, rows: list, starts: list, ends: list, items: list, names: list[str | None]) -> pa.Array:
    found: dict[int, list[dict]] = {}
    for row, start, end, item in zip(*(np.concatenate([np.zeros(0, np.int64), *x]).tolist()
                                       for x in (rows, starts, ends, items))):
        found.setdefault(row, []).append({"start": start, "end": end, "item": names[item]})
    if not found:
        return before
    return pa.array([old + found.get(i, []) for i, old in enumerate(before.to_pylist())], before.type)


def _match_block(block: W.Words, tests: _Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and item of every maximal match in a block of documents."""
    nothing = (np.zeros(0, np.int64),) * 3
    at = [np.zeros(0, np.int64)]
    for size, seeds in tests.seeds:
        first, hashes = block.windows(size)
        place = np.minimum(np.searchsorted(seeds, hashes), len(seeds) - 1)
        at.append(first[seeds[place] == hashes])
    at = np.unique(np.concatenate(at))
    if not len(at):
        return nothing

    # The shard's suffix array: the next words of each position, sorted; zero stands for the end of the document.
    doc_end = np.repeat(block.bounds[1:], np.diff(block.bounds))[at]
    depth = int(tests.need.max())
    ahead = at[:, None] + np.arange(depth)
    following = np.where(ahead < doc_end[:, None], block.hashes[np.minimum(ahead, len(block) - 1)], np.uint64(0))
    order = np.lexsort(following.T[::-1])
    at, doc_end, following = at[order], doc_end[order], following[order]

    suffix = np.arange(len(tests.start))
    low, high = np.zeros(len(suffix), np.int64), np.full(len(suffix), len(at))
    places, which = [], []
    for d in range(depth):
        word = tests.hashes[tests.start[suffix] + d]
        column = following[:, d]
        low, high = _bound(column, word, low, high, False), _bound(column, word, low, high, True)
        done = (tests.need[suffix] == d + 1) & (low < high)
        counts = (high - low)[done]
        which.append(np.repeat(suffix[done], counts))
        places.append(np.arange(counts.sum()) + np.repeat(low[done] - np.cumsum(counts) + counts, counts))
        going = (tests.need[suffix] > d + 1) & (low < high)
        suffix, low, high = suffix[going], low[going], high[going]
        if not len(suffix):
            break
    place, suffix = np.concatenate(places), np.concatenate(which)
    begin, limit, start = at[place], doc_end[place], tests.start[suffix]

    # A match that could start a word earlier is part of the one that does.
    doc_start = np.repeat(block.bounds[:-1], np.diff(block.bounds))[begin]
    whole = tests.hashes[start - 1] == 0
    first = whole | (begin == doc_start) | (block.hashes[np.maximum(begin - 1, 0)] != tests.hashes[start - 1])
    begin, limit, start, suffix = begin[first], limit[first], start[first], suffix[first]
    length = tests.need[suffix].copy()
    open_ = np.arange(len(begin))
    while len(open_):
        end = begin[open_] + length[open_]
        more = end < limit[open_]
        more &= block.hashes[np.minimum(end, len(block) - 1)] == tests.hashes[start[open_] + length[open_]]
        open_ = open_[more]
        length[open_] += 1
    return begin, begin + length, tests.item[suffix]


def _bound(column: np.ndarray, word: np.ndarray, low: np.ndarray, high: np.ndarray, after: bool) -> np.ndarray:
    """Binary search for each word in its own sorted range of a column: the first place not before (or after) it."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        value = column[np.minimum(middle, len(column) - 1)]
        right = open_ & ((value <= word) if after else (value < word))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def hit_words(matches: str = "matches"):
    """Number of a document's words that lie in at least one match."""
    return F.aggregate(
        F.array_sort(F.col(matches)), F.struct(F.lit(0).cast("bigint").alias("hit"), F.lit(0).alias("reach")),
        lambda done, m: F.struct((done["hit"] + F.greatest(m["end"] - F.greatest(m["start"], done["reach"]), F.lit(0)))
                                 .alias("hit"), F.greatest(m["end"], done["reach"]).alias("reach")),
        lambda done: done["hit"])
