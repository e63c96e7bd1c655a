"""Near-duplicate texts by SimHash fingerprints.

A text's fingerprint has 64 bits, each the majority vote of its shingles'
hashes; texts that share most shingles differ in a few bits only.  Texts are
linked when their fingerprints differ in at most ``max_bits`` bits, and linked
texts, directly or through others, form one component.

Linking works on distinct fingerprints, so a text that was copied a million
times costs one entry.  Its index is an inverted index over the fingerprint's
eight bytes.  Each differing bit spoils at most one byte, so two linked
fingerprints agree in at least ``8 - max_bits`` positional bytes.  The list of
one byte value holds a 256th of all fingerprints, which is far too long at
scale; the index is therefore keyed by groups of positions, chosen so that any
``8 - max_bits`` agreeing bytes contain a whole group.  Two fingerprints that
meet in a list have their agreeing bytes counted, pairs below the guaranteed
minimum are dropped, and the bit distance decides about the rest.

A pair counts in the first list that it shares.  A list returns only links that
join two groups of its members, so it yields fewer links than it has members,
and no pairs leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.llm import words as W
from leadline.operators.graph import connected_components

SEED = 42
# Lists with more entries than this are walked instead of compared entry by entry.
LONG_LIST = 256


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """(id, fingerprint) of every document; the fingerprint is a signed 64-bit integer.

    Texts are lower-cased (A-Z only) and split at ASCII white space.  A text of
    fewer words than a shingle is one shingle; one without words, or NULL, has
    fingerprint zero.  A bit is set when more than half the shingles set it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.concatenate([np.zeros(0, np.uint64), *(
                _fingerprints(block, shingle_words) for block in W.split(batch.column(1), W.NON_SPACE, True, False))])
            yield pa.record_batch([batch.column(0), pa.array(out.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fingerprint bigint").withColumnRenamed("id", id_col)


def _fingerprints(block: W.Words, size: int) -> np.ndarray:
    """Fingerprints of a block's documents."""
    if not len(block):
        return np.zeros(block.docs, np.uint64)
    data, starts, ends = block.joined()
    text = data.tobytes()

    counts = np.diff(block.bounds)
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    begin = np.cumsum(shingles) - shingles
    at = np.arange(shingles.sum()) + np.repeat(block.bounds[:-1] - begin, shingles)
    last = np.minimum(at + size, np.repeat(block.bounds[1:], shingles)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], SEED) for a, b in zip(starts[at].tolist(), ends[last].tolist())),
                         np.uint64, len(at))
    out = np.zeros(block.docs, np.uint64)
    full = np.flatnonzero(shingles)
    for bit in range(0, 64, 2):
        # Two bits at a time, each counted in its own half of a 64-bit sum.
        pair = (hashes >> np.uint64(bit)) & np.uint64(1) | ((hashes >> np.uint64(bit + 1)) & np.uint64(1)) << np.uint64(32)
        sums = np.add.reduceat(pair, begin[full])
        for k, votes in enumerate((sums & np.uint64(0xFFFFFFFF), sums >> np.uint64(32))):
            out[full] |= (2 * votes.astype(np.int64) > shingles[full]).astype(np.uint64) << np.uint64(bit + k)
    return out


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """(id, fingerprint, component) of every document; the component is its smallest reachable id.

    Repeated ids keep their rows.  A NULL id is never the name of a component
    unless the component holds nothing else.
    """
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")).checkpoint()
    pairs = links(distinct.select("fingerprint"), max_bits)
    both = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    labels = connected_components(distinct.select(F.col("fingerprint").alias("node")), both)
    named = labels.join(distinct, F.col("node") == F.col("fingerprint"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    member = named.join(names, "component").select(F.col("node").alias("fingerprint"), "component_id")
    return prints.join(member, "fingerprint").select(id_col, "fingerprint", "component_id")


def position_groups(max_bits: int) -> list[tuple[int, ...]]:
    """Groups of byte positions such that any two linked fingerprints agree in all bytes of one group."""
    agree = 8 - max_bits
    if not 1 <= agree <= 8:
        raise ValueError("max_bits must lie between 0 and 7")
    groups, chosen = list(combinations(range(8), min(agree, 3))), []
    open_cases = set(combinations(range(8), agree))
    while open_cases:
        best = max(groups, key=lambda g: sum(set(g) <= set(case) for case in open_cases))
        chosen.append(best)
        open_cases = {case for case in open_cases if not set(best) <= set(case)}
    return chosen


def links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs (src, dst) that connect exactly the fingerprints linked within ``max_bits`` bits, directly or through others."""
    def key(number: int, positions: tuple[int, ...]):
        out = F.lit(number).cast("bigint")
        for p in positions:
            out = F.shiftleft(out, 8).bitwiseOR(F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(F.lit(255)))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last list may go on in the next batch
            yield found(keys[:cut], prints[:cut])
            keys, prints = keys[cut:], prints[cut:]
        yield found(keys, prints)

    def found(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        a, b = _links_in_lists(keys, prints, max_bits, groups)
        return pa.record_batch([pa.array(prints[a].view(np.int64)), pa.array(prints[b].view(np.int64))], ["src", "dst"])

    groups = position_groups(max_bits)
    keys = [key(i, positions) for i, positions in enumerate(groups)]
    entries = distinct.select(F.explode(F.array(*keys)).alias("key"), "fingerprint")
    return (entries.repartition("key").sortWithinPartitions("key")
                   .mapInArrow(run, "src bigint, dst bigint").distinct())


def _near(differ: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs agree in enough bytes and differ in few enough bits; ``differ`` is the exclusive or of each pair."""
    agree = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
    return (agree >= 8 - max_bits) & (np.bitwise_count(differ) <= max_bits)


def _first_list(differ: np.ndarray, groups: list[tuple[int, ...]]) -> np.ndarray:
    """Number of the first group of positions in which each pair agrees."""
    agree = differ.view(np.uint8).reshape(-1, 8) == 0
    return np.stack([agree[:, group].all(1) for group in groups], 1).argmax(1)


def _links_in_lists(keys: np.ndarray, prints: np.ndarray, max_bits: int,
                    groups: list[tuple[int, ...]]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of entries that connect the linked members of each list, except where an earlier list connects them.

    Keys are sorted; each run of equal keys is a list.  Short lists are
    compared together, entry by entry; a long one is walked.
    """
    numbers = keys >> (8 * len(groups[0]))
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    sizes = np.diff(starts, append=len(keys))
    pairs = [_walk(prints[i:i + n], max_bits, groups, numbers[i]) + i
             for i, n in zip(starts, sizes) if n > LONG_LIST]

    label = np.arange(len(keys))
    at, step = np.flatnonzero(np.repeat(sizes <= LONG_LIST, sizes)), 1
    while len(at := at[at + step < len(keys)]) and len(at := at[keys[at] == keys[at + step]]):
        new = at[label[at] != label[at + step]]
        differ = prints[new] ^ prints[new + step]
        near = _near(differ, max_bits)
        new, differ = new[near], differ[near]
        new = new[_first_list(differ, groups) == numbers[new]]
        if len(new):
            label = _merge(label, new, new + step)
        step += 1
    joined = np.flatnonzero(label != np.arange(len(label)))
    a, b = np.concatenate([np.stack([label[joined], joined]), *pairs], 1)
    return a, b


def _walk(prints: np.ndarray, max_bits: int, groups: list[tuple[int, ...]], number: int) -> np.ndarray:
    """Links within one list, found by going from each entry to all near ones that were not reached before.

    Entries that were reached are not compared with each other, so a large
    group of near copies takes little more than one pass over the list.  Steps
    between entries that share an earlier list are taken but not returned.
    """
    links = [np.zeros((2, 0), np.int64)]
    rest, reached = np.arange(len(prints)), []
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        at = reached.pop()
        differ = prints[rest] ^ prints[at]
        near = _near(differ, max_bits)
        found, differ, rest = rest[near], differ[near], rest[~near]
        reached.extend(found)
        own = found[_first_list(differ, groups) == number]
        links.append(np.stack([np.full(len(own), at), own]))
    return np.concatenate(links, 1)


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each component after joining a[i] with b[i]."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        if (low == high).all():
            return label
        label = label.copy()
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label = label[label]
