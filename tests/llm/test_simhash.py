import random
import re

import pytest
import xxhash

from leadline.llm.simhash import links, near_duplicates, position_groups
from tests.llm.texts import ODD_TEXTS, invented_texts, table


def fingerprint(text, size=4):
    """The definition, word by word and bit by bit."""
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, max_bits):
    """Smallest reachable position for each fingerprint, from all pairs."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= max_bits and label[j] > label[i]:
                    label[j], changed = label[i], True
    return label


def test_every_text_against_the_definition(spark):
    texts = ODD_TEXTS + invented_texts(60, 1) + ["same text twice over here"] * 3
    found = {r.doc_id: r for r in near_duplicates(table(spark, texts)).collect()}
    prints = [fingerprint(t) for t in texts]
    assert [found[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == components(prints, 4)


@pytest.mark.parametrize("max_bits", [0, 1, 4, 7])
def test_links_connect_exactly_the_near_fingerprints(spark, max_bits):
    rng = random.Random(max_bits)
    prints = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(150):  # chains of small steps, and steps just too large
        near = rng.choice(prints)
        for bit in rng.sample(range(64), rng.choice([1, max_bits, max_bits + 1, 12])):
            near ^= 1 << bit
        prints.append(near)
    # Many that agree in most bytes and so meet in long lists, some of them linked.
    prints += [prints[0] ^ rng.getrandbits(14) for _ in range(600)]
    prints = sorted(set(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    pairs = links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), max_bits).collect()
    place, label = {p: i for i, p in enumerate(signed)}, list(range(len(prints)))
    for _ in prints:
        for a, b in pairs:
            label[place[a]] = label[place[b]] = min(label[place[a]], label[place[b]])
    assert label == components(prints, max_bits)


def test_one_group_of_positions_survives_any_spoiled_bytes():
    from itertools import combinations
    for max_bits in range(8):
        for spoiled in combinations(range(8), max_bits):
            assert any(not set(group) & set(spoiled) for group in position_groups(max_bits))


def test_no_documents(spark):
    assert near_duplicates(table(spark, ["x"]).limit(0)).count() == 0
