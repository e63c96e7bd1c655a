import hashlib
import random

import pytest
from pyspark.sql import functions as F

from leadline.llm.manifest import build_manifest, folded_root, leaf_digest, proof_digest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grow(nodes):
    """All levels of a tree of digests, by the plain rule."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def siblings(levels, place):
    found = []
    for level in levels[:-1]:
        start = place - place % 2
        found += [d for i, d in enumerate(level[start:start + 2], start) if i != place]
        place //= 2
    return found


def expected(rows):
    parts = {}
    for i, part, text in rows:
        parts.setdefault(part, []).append((i is not None, i or 0, leaf(i, part, text)))
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: grow([d for *_, d in sorted(parts[p])]) for p in names}
    top = grow([trees[p][-1][0] for p in names])
    out = []
    for k, p in enumerate(names):
        for place, digest in enumerate(trees[p][0]):
            out.append((digest, trees[p][-1][0], top[-1][0], h(*siblings(trees[p], place), *siblings(top, k))))
    return sorted(out)


@pytest.mark.parametrize("block_levels", [2, 12])
@pytest.mark.parametrize("parts", [["en"], ["en", "de", None, "", "é", "zz", "Z"]])
def test_manifest_against_the_plain_rule(spark, block_levels, parts):
    """Made-up rows in parts of one to many leaves; small blocks make trees of several layers."""
    rng = random.Random(6)
    rows = [(i * 3, parts[int(rng.random() ** 3 * len(parts))], rng.choice(["text", None, "", "é" * 9, "x" * 100_000])) for i in range(77)]
    rows += [(None, parts[0], "no id"), (None, parts[0], "no id"), (3, parts[0], "again"), (3, parts[0], "again")]
    docs = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], "doc_id long, lang string, text string, tree string, place int, root string")
    found = build_manifest(docs.withColumn("leaf", leaf_digest("doc_id", "lang", "text")), block_levels=block_levels)
    assert found.columns == ["doc_id", "lang", "text", "tree", "place", "leaf", "subroot", "root", "proof"]
    got = found.select("leaf", "subroot", "root", proof_digest("proof"), folded_root("leaf", "proof").alias("folded"), "tree").collect()
    assert sorted(tuple(r)[:4] for r in got) == expected(rows)
    assert all(r.folded == r.root and r.tree == "x" for r in got)


def test_changed_rows_lead_to_another_root(spark):
    docs = spark.range(9).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit(None).cast("string").alias("text"))
    found = build_manifest(docs.withColumn("leaf", leaf_digest("doc_id", "text"))).withColumn("given", leaf_digest("doc_id", F.lit("changed")))
    assert found.where(folded_root("given", "proof") == F.col("root")).count() == 0
    one = build_manifest(docs.limit(1).withColumn("leaf", leaf_digest("doc_id", "text"))).first()
    assert one.leaf == one.subroot == one.root and one.proof == []
    assert build_manifest(docs.withColumn("leaf", F.lit("")).limit(0)).count() == 0
