"""Whole texts as numpy word arrays, for the tasks that work on word sequences.

A batch of texts arrives from Spark as one Arrow string array.  Splitting it
word by word in Python would dominate every job here, so the split runs over
the batch's raw UTF-8 bytes: a table says which bytes belong to a word, and
word starts, ends and 64-bit word hashes come out as arrays.  Batches are cut
into small blocks at document borders, which bounds the memory of
a task whatever the batch or the corpus holds.

Words are compared by their hash; two different words share one with a
probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Words of anything but ASCII white space.
NON_SPACE = ~_SPACE
# Words of ASCII letters, digits and every character beyond ASCII.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F


class _Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self._bases = (base, pow(base, -1, 1 << 64))
        self._tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._tables[0]) < n:
            size = 1 << (n - 1).bit_length()
            for k, base in enumerate(self._bases):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                self._tables[k] = np.multiply.accumulate(steps)
        return self._tables[0], self._tables[1]


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the xxHash finalizer)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xC2B2AE3D27D4EB4F)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x165667B19E3779F9)
    h ^= h >> np.uint64(32)
    return h


def _ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """Polynomial hash of values[start:end] for each pair, from one running sum."""
    up, down = powers.get(max(len(values), 1))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[np.minimum(starts, len(down) - 1)])


@dataclass
class Words:
    """The words of some consecutive documents of a batch."""

    first_row: int        # position of the first document in its batch
    data: np.ndarray      # the documents' bytes, lower-cased if asked for
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word
    bounds: np.ndarray    # document i holds the words bounds[i] to bounds[i + 1]
    hashes: np.ndarray | None = None

    @property
    def docs(self) -> int:
        return len(self.bounds) - 1

    def __len__(self) -> int:
        return len(self.starts)

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.docs), np.diff(self.bounds))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``size`` words within one document."""
        at = np.arange(max(len(self) - size + 1, 0))
        end_of_doc = np.repeat(self.bounds[1:], np.diff(self.bounds))
        at = at[at + size <= end_of_doc[:len(at)]]
        return at, sequence_hashes(self.hashes, at, at + size)

    def joined(self, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each document's words with one space between them: (bytes, start of each word, end of each word).

        Words that are not kept have no length, and the next document starts where the last word ended.
        """
        keep = np.ones(len(self), bool) if keep is None else keep
        kept = np.cumsum(keep)
        before = np.concatenate([[0], kept])[self.bounds[:-1]]
        spaced = keep & (kept - 1 > np.repeat(before, np.diff(self.bounds)))
        lengths = (self.ends - self.starts) * keep + spaced
        ends = np.cumsum(lengths)
        starts = ends - lengths + spaced
        source = np.repeat(self.starts - starts, lengths) + np.arange(ends[-1] if len(ends) else 0)
        data = self.data[np.maximum(source, 0)] if len(source) else self.data[:0].copy()
        data[(starts - 1)[spaced]] = 0x20
        return data, starts, ends


def sequence_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word sequence hashes[start:end]; equal sequences hash alike in every batch."""
    return _ranges(hashes, starts, ends, _WORD_POWERS)


def split(texts: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray, lower: bool = False, hashed: bool = True,
          block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """The words of every text, a block of documents at a time; a NULL text has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        yield _split_block(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], row, word_bytes,
                           lower, hashed)
        row = end


def _split_block(data: np.ndarray, offsets: np.ndarray, row: int, word_bytes: np.ndarray, lower: bool,
                 hashed: bool) -> Words:
    if lower:
        data = _LOWER[data]
    inside = word_bytes[data]
    after = np.zeros(len(data) + 1, bool)   # whether the byte before belongs to a word of the same document
    after[1:] = inside
    after[offsets] = False
    starts = np.flatnonzero(inside & ~after[:-1])
    before = np.zeros(len(data) + 1, bool)  # whether the byte at this position continues the word before it
    before[:-1] = inside
    before[offsets] = False
    ends = np.flatnonzero(inside & ~before[1:]) + 1
    bounds = np.searchsorted(starts, offsets)
    hashes = _ranges(data.astype(np.uint64) + np.uint64(1), starts, ends, _BYTE_POWERS) if hashed else None
    return Words(row, data, starts, ends, bounds, hashes)
