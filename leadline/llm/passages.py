"""Passages that documents repeat from earlier documents, found with FM-indexes.

A passage counts from ``window`` words on.  Comparing every document with an
index of every other would take time that grows with the square of the corpus,
so the corpus is cut into shards by content: each window belongs to the
rarest-looking run of ``ANCHOR_WORDS`` words in it (the one with the smallest
hash), its anchor, and equal windows have equal anchors.  Neighbouring windows
mostly share their anchor and travel together as one segment.

1. Anchors are compared across documents.  Most stand in one document only, and
   so do their windows.
2. Segments of the other anchors go to the shard of their anchor.
3. Each shard builds an FM-index of its segments, searches all of them and
   reports windows that a document with a smaller id also holds.
4. Each document drops the words of its reported windows.

Before anything is sent, each task settles what it can see itself: of equal
segments only those of the smallest id travel on, the others are repeated for
certain.  A text copied a million times thus reaches the shards a few times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.llm import words as W
from leadline.llm.fmindex import FMIndex

ANCHOR_WORDS = 6
# Text for one shard; the number of shards grows with the corpus.
SHARD_BYTES = 8 << 20

# Entries travel packed, one row per shard and batch.
_ANCHORS = {"keys": np.int64, "anchors": np.uint64, "sure": bool}
_SEGMENTS = {"ids": np.int64, "keys": np.int64, "places": np.int32, "lengths": np.int32, "sure": bool, "words": np.uint32}


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13,
                           shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(id, text, n_words, n_removed) of every document, without words of passages that start in a smaller id.

    Words are runs of anything but ASCII white space.  A word goes if a window
    of ``window`` words that covers it also stands in a document with a smaller
    id; the words that stay are joined by single spaces.  NULL texts have no
    words and become empty.  Ids are whole numbers; rows without one keep their
    words.  Rows that repeat an id are judged each by its own text, and lose no
    words to one another.
    """
    if window <= ANCHOR_WORDS:
        raise ValueError(f"window must exceed {ANCHOR_WORDS} words")
    doc_id = F.col(id_col).cast("bigint")
    # Ids may repeat, so results find their way back by id and text.
    rows = docs.select(F.xxhash64(doc_id, text_col).alias("key"), F.col(text_col).alias("text"), doc_id.alias("id"))
    shards = int((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // shard_bytes) + 8

    shared = rows.where(F.col("id").isNotNull()).mapInArrow(_anchors(window, shards), _schema(_ANCHORS)) \
                 .groupBy("shard").applyInArrow(_shared_anchors, "key long, anchor long")
    shared = shared.groupBy("key").agg(F.collect_list("anchor").alias("found"))
    # Both joins read the same shuffled texts.
    segments = rows.join(shared, "key", "left").mapInArrow(_segments(window, shards), _schema(_SEGMENTS))
    spans = segments.groupBy("shard").applyInArrow(_repeated(window), "key long, start int, end int")
    spans = spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    kept = rows.join(spans, "key", "left").mapInArrow(_cut, "id long, text string, n_words long, n_removed long")
    return kept.select(F.col("id").alias(id_col), F.col("text").alias(text_col), "n_words", "n_removed")


def _runs(block: W.Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, anchor) of the segments of a block: words start to end hold all windows of one anchor in a row."""
    n = len(block) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(len(block) - ANCHOR_WORDS + 1)
    least, reach, width = W.sequence_hashes(block.hashes, at, at + ANCHOR_WORDS), 1, window - ANCHOR_WORDS + 1
    while reach < width:  # the smallest hash among ever more neighbours
        step = min(reach, width - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    starts = np.arange(n)
    starts = starts[starts + window <= np.repeat(block.bounds[1:], np.diff(block.bounds))[:n]]
    if not len(starts):
        return starts, starts, least[:0]
    anchor = least[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    return starts[first], starts[last] + window, anchor[first]


def _schema(kinds: dict) -> str:
    return ", ".join(["shard int", *(f"{name} binary" for name in kinds)])


def _packed(shard: np.ndarray, kinds: dict, values: list[np.ndarray], carried: np.ndarray | None = None) -> pa.RecordBatch:
    """One row per shard with its entries; the last column holds ``carried`` values for each entry, or one."""
    order = np.argsort(shard, kind="stable")
    names, first = np.unique(shard[order], return_index=True)
    cuts = {name: (order, first[1:]) for name in kinds}
    if carried is not None:
        ends, begin = np.cumsum(carried[order]), np.cumsum(carried) - carried
        spread = np.repeat(begin[order] - ends + carried[order], carried[order]) + np.arange(carried.sum())
        cuts[[*kinds][-1]] = spread, ends[first[1:] - 1]
    columns = [pa.array([x.tobytes() for x in np.split(column[at].astype(kind), cut)] if len(names) else [], pa.binary())
               for (name, kind), column in zip(kinds.items(), values) for at, cut in [cuts[name]]]
    return pa.record_batch([pa.array(names, pa.int32()), *columns], ["shard", *kinds])


def _unpacked(table: pa.Table, kinds: dict) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in kinds.items()]


def _anchors(window: int, shards: int):
    """A map over documents to their anchors, one row per shard and batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, anchors = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            names = batch.column(0).to_numpy()
            for block in W.split(batch.column(1), W.NON_SPACE):
                starts, _, anchor = _runs(block, window)
                keys.append(names[block.first_row + np.searchsorted(block.bounds, starts, side="right") - 1])
                anchors.append(anchor)
            keys, anchors = np.concatenate(keys), np.concatenate(anchors)
            order = np.lexsort((keys, anchors))
            keys, anchors = keys[order], anchors[order]
            new_anchor = np.concatenate([[True], anchors[1:] != anchors[:-1]])[:len(keys)]
            new = new_anchor | np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
            keys, anchors, new_anchor = keys[new], anchors[new], new_anchor[new]
            # An anchor of several documents of the batch is shared for certain; its first document still tells the others.
            alone = new_anchor & np.append(new_anchor[1:], True)[:len(keys)]
            shard = np.where(new_anchor, anchors, W.mix(keys.view(np.uint64))) % np.uint64(shards)
            yield _packed(shard, _ANCHORS, [keys, anchors, ~alone])
    return run


def _shared_anchors(table: pa.Table) -> pa.Table:
    """The anchors of a shard that stand in several documents, for each of these documents."""
    keys, anchors, sure = _unpacked(table, _ANCHORS)
    names, place = np.unique(anchors, return_inverse=True)
    smallest, largest = np.full(len(names), np.iinfo(np.int64).max), np.full(len(names), np.iinfo(np.int64).min)
    np.minimum.at(smallest, place, keys)
    np.maximum.at(largest, place, keys)
    known = np.zeros(len(names), bool)
    known[place[sure]] = True
    shared = known[place] | (smallest < largest)[place]
    return pa.table({"key": keys[shared], "anchor": anchors[shared].view(np.int64)})


def _segments(window: int, shards: int):
    """A map over documents and their shared anchors to the segments of these anchors, one row per shard and batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(3)
            if found.null_count == len(found):
                continue
            known = pc.list_parent_indices(found).to_numpy(), found.flatten().to_numpy().view(np.uint64)
            known = np.unique(_joint(*known))
            row_keys, row_ids = batch.column(0).to_numpy(), batch.column(2).fill_null(0).to_numpy()
            parts = []
            for block in W.split(batch.column(1), W.NON_SPACE):
                starts, ends, anchors = _runs(block, window)
                row = np.searchsorted(block.bounds, starts, side="right") - 1
                here = np.isin(_joint(row + block.first_row, anchors), known)
                starts, ends, anchors, row = starts[here], ends[here], anchors[here], row[here]
                lengths, places = ends - starts, starts - block.bounds[row]
                within = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
                row += block.first_row
                parts.append((row_ids[row], row_keys[row], anchors, W.sequence_hashes(block.hashes, starts, ends),
                              places, lengths, (block.hashes[within] >> np.uint64(32)).astype(np.uint32)))
            ids, keys, anchors, content, places, lengths, words = (np.concatenate(x) for x in zip(*parts))
            # Of equal segments those of the smallest id go on; the others are repeated for certain.
            order = np.lexsort((ids, content))
            new = np.concatenate([[True], content[order][1:] != content[order][:-1]])[:len(ids)]
            smallest = np.empty(len(ids), np.int64)
            smallest[order] = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(ids) else ids
            sure = ids > smallest
            shard = np.where(sure, W.mix(keys.view(np.uint64)), anchors) % np.uint64(shards)
            yield _packed(shard, _SEGMENTS, [ids, keys, places, lengths, sure, words[np.repeat(~sure, lengths)]],
                          np.where(sure, 0, lengths))
    return run


def _joint(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    return W.mix(anchors ^ (rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))


def _repeated(window: int):
    """A function from the segments of a shard to the spans of words that a smaller id holds too."""
    def run(table: pa.Table) -> pa.Table:
        ids, keys, places, lengths, sure, words = _unpacked(table, _SEGMENTS)
        spans = [(keys[sure], places[sure], places[sure] + lengths[sure])]
        ids, keys, places, lengths = ids[~sure], keys[~sure], places[~sure], lengths[~sure].astype(np.int64)
        if len(ids):
            number = np.unique(words, return_inverse=True)[1]
            ends = np.cumsum(lengths + 1) - 1
            starts = ends - lengths
            texts = np.zeros(ends[-1] + 1, np.int32)
            texts[np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())] = number + 1
            owner = np.repeat(np.arange(len(ids)), lengths + 1)
            index = FMIndex(texts, window)
            first_id = np.minimum.reduceat(ids[owner[index.order]], index.starts[window])
            group = index.matches(texts, starts, ends)
            at = np.flatnonzero((group >= 0) & (first_id[group] < ids[owner]))
            if len(at):
                new = np.concatenate([[True], (at[1:] != at[:-1] + 1) | (owner[at[1:]] != owner[at[:-1]])])
                begin, end = at[new], at[np.append(np.flatnonzero(new)[1:], len(at)) - 1] + window
                own = owner[begin]
                spans.append((keys[own], places[own] + begin - starts[own], places[own] + end - starts[own]))
        keys, begin, end = (np.concatenate(x) for x in zip(*spans))
        return pa.table({"key": keys, "start": pa.array(begin, pa.int32()), "end": pa.array(end, pa.int32())})
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with their spans to documents without these words."""
    for batch in batches:
        found = batch.column(3)
        row, spans = pc.list_parent_indices(found).to_numpy(), found.flatten()
        begin, end = (spans.field(name).to_numpy().astype(np.int64) for name in ("start", "end"))
        texts, counts, removed = [], [], []
        for block in W.split(batch.column(1), W.NON_SPACE, hashed=False):
            here = slice(*np.searchsorted(row, [block.first_row, block.first_row + block.docs]))
            offset = block.bounds[row[here] - block.first_row]
            limit = block.bounds[row[here] - block.first_row + 1]
            depth = np.zeros(len(block) + 1, np.int64)
            np.add.at(depth, np.minimum(begin[here] + offset, limit), 1)
            np.add.at(depth, np.minimum(end[here] + offset, limit), -1)
            keep = np.cumsum(depth)[:-1] == 0
            data, _, ends = block.joined(keep)
            cuts = np.concatenate([[0], ends])[block.bounds].astype(np.int32)
            texts.append(pa.StringArray.from_buffers(block.docs, pa.py_buffer(cuts), pa.py_buffer(data)))
            counts.append(np.diff(block.bounds))
            removed.append(np.diff(np.concatenate([[0], np.cumsum(~keep)])[block.bounds]))
        if texts:
            yield pa.record_batch([batch.column(2), pa.concat_arrays(texts), pa.array(np.concatenate(counts)),
                                   pa.array(np.concatenate(removed))], ["id", "text", "n_words", "n_removed"])
