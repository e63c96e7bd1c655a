"""A Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it belongs to it.

The rows of each part (for example a language) are the leaves of a tree whose
nodes hash their two children, and the roots of the parts are the leaves of a
tree on top.  Whoever holds the root can check a single row with the few
digests beside its path.

The trees are worked off as one long sweep of messages.  Nodes are labelled by
level and place; a queue ordered by label delivers the digests of its children
to each node, which sends its own to its parent.  The same sweep backwards
delivers to every node the part of the proof that lies above it.  Only blocks
of bounded size are swept in memory: between blocks, Spark's shuffle is the
queue, so a part may hold any number of rows.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadline.session import ensure_checkpoint_dir

BLOCK_LEVELS = 12
PROOF = "array<struct<before:string,after:string>>"


def _field(value: str | Column) -> Column:
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: str | Column) -> Column:
    """SHA-256 of a row's values, each led by its length in bytes, or ``-`` where it is NULL."""
    return F.sha2(F.concat(*map(_field, values)).cast("binary"), 256)


def proof_digest(proof: str) -> Column:
    """SHA-256 of all digests of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "").cast("binary"), 256)


def folded_root(leaf: str, proof: str) -> Column:
    """The root that a leaf leads to by its proof; it is the true one only if neither was changed."""
    return F.aggregate(proof, F.col(leaf), lambda digest, step: F.sha2(
        F.concat(step["before"], digest, step["after"]).cast("binary"), 256))


def _hash(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def sweep(digests: list[str], levels: int) -> dict[tuple[int, int], list[str]]:
    """Digests that each inner node of a block received, by its label, in the order of the sweep.

    The last node of a level has one child if their number is odd.  The digest of the
    node on top of the block stands under the label above it.
    """
    received = {}
    queue = [((1, place // 2), place, digest) for place, digest in enumerate(digests)]
    while queue:
        label = level, place = queue[0][0]
        received[label] = []
        while queue and queue[0][0] == label:
            received[label].append(heapq.heappop(queue)[2])
        if level <= levels:
            heapq.heappush(queue, ((level + 1, place // 2), place, _hash(received[label])))
    return received


def sweep_back(received: dict[tuple[int, int], list[str]], levels: int, above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """The proof of each leaf of a block, from the messages of the sweep and the proof of the block itself."""
    proofs = {(levels, 0): above}
    for (level, place), children in reversed(received.items()):
        if level > levels:
            continue
        rest = proofs.pop((level, place))
        for k, _ in enumerate(children):
            proofs[level - 1, 2 * place + k] = [("".join(children[:k]), "".join(children[k + 1:])), *rest]
    return [proofs[0, place] for place in range(len(proofs))]


def _levels(leaves: int, below: int, height: int) -> int:
    """Levels, ``height`` at most, by which a block grows whose nodes lie ``below`` levels above the leaves of a tree."""
    return min(max((leaves - 1).bit_length() - below, 0), height)


def _raise(below: int, height: int) -> Callable[[pa.Table], pa.Table]:
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        leaves = block["leaves"][0].as_py()
        levels = _levels(leaves, below, height)
        top = sweep(block["digest"].to_pylist(), levels)[levels + 1, 0][0]
        return pa.table({"tree": block["tree"][:1], "place": [block["place"][0].as_py() >> height], "leaves": [leaves], "digest": [top]})
    return run


def _deliver(below: int, height: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        levels = _levels(block["leaves"][0].as_py(), below, height)
        steps = [(step["before"], step["after"]) for step in above["proof"][0].as_py()]
        proofs = sweep_back(sweep(block["digest"].to_pylist(), levels), levels, steps)
        ends = [0]
        for proof in proofs:
            ends.append(ends[-1] + len(proof))
        struct = pa.StructArray.from_arrays([pa.array([step[k] for proof in proofs for step in proof], pa.string()) for k in (0, 1)],
                                            ["before", "after"])
        return block.append_column("proof", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), struct))
    return run


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their tree, from 0 without gaps, and its number of ``leaves``.

    Rows are sorted over all tasks; what a task holds of a tree starts where the tasks before it end.
    """
    rows = rows.checkpoint()  # the sort reads its input twice
    rows = (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    task = F.shiftright("row", 33)
    spans = rows.groupBy("tree", task.alias("task")).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(F.col("tree").alias("__tree"), "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("n").over(tree).alias("leaves"))
    return (rows.join(spans, (F.col("tree") == F.col("__tree")) & (task == F.col("task")))
                .withColumn("place", F.col("row") + F.col("shift")).drop("row", "shift", "task", "__tree").checkpoint())


def _blocks(nodes: DataFrame, height: int):
    return nodes.groupBy("tree", F.shiftright("place", height).alias("block"))


def _grow(leaves: DataFrame, height: int) -> list[DataFrame]:
    """The nodes at the bottom of each layer of blocks, from the leaves to the roots of all trees."""
    nodes = leaves.select("tree", "place", "leaves", "digest")
    tallest = (leaves.agg(F.max("leaves")).first()[0] - 1).bit_length()
    layers = [nodes]
    for below in range(0, tallest, height):
        layers.append(_blocks(layers[-1], height).applyInArrow(_raise(below, height), nodes.schema).checkpoint())
    return layers


def _prove(leaves: DataFrame, layers: list[DataFrame], proofs: DataFrame, height: int) -> DataFrame:
    """``leaves`` with their proofs, given those of the roots of their trees."""
    for layer in range(len(layers) - 2, -1, -1):
        nodes = layers[layer] if layer else leaves
        schema = nodes.withColumn("proof", F.lit(None).cast(PROOF)).schema
        above = proofs.select("tree", "place", "proof").groupBy("tree", F.col("place").alias("block"))
        proofs = _blocks(nodes, height).cogroup(above).applyInArrow(_deliver(layer * height, height), schema)
    return proofs


def build_manifest(rows: DataFrame, part_col: str = "lang", id_col: str = "doc_id", leaf_col: str = "leaf",
                   block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``rows`` with the root of their part (``subroot``), the ``root`` of all and a ``proof`` for each row.

    The leaves of a part ascend by id, rows without one first and rows that
    share one by their digest; parts ascend by name, bytewise, the part without a
    name first.  Existing columns of the three names are replaced, all others kept.
    Up to 2 ** ``block_levels`` nodes are held in memory at a time.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.drop("subroot", "root", "proof")
    if rows.isEmpty():
        return rows.withColumns({"subroot": F.lit(""), "root": F.lit(""), "proof": F.array().cast(PROOF)})
    # The part's name as text that sorts a missing one first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(part_col).cast("string")), F.lit(""))
    leaves = _placed(rows.select(tree.alias("tree"), F.col(leaf_col).alias("digest"), F.col(id_col).alias("id"), F.struct(*rows.columns).alias("row_")),
                     ["id", "digest"])
    leaves = leaves.drop("id")
    layers = _grow(leaves, block_levels)
    subroots = layers[-1].select("tree", F.col("digest").alias("subroot"))

    parts = _placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("part"), F.col("subroot").alias("digest")), ["part"])
    top = _grow(parts, block_levels)
    root = top[-1].first()["digest"]
    no_steps = top[-1].withColumn("proof", F.array().cast(PROOF))
    part_proofs = _prove(parts, top, no_steps, block_levels) if len(top) > 1 else parts.withColumn("proof", F.array().cast(PROOF))
    part_proofs = part_proofs.select(F.col("part").alias("tree"), F.lit(0).cast("bigint").alias("place"), "proof", F.col("digest").alias("subroot")).checkpoint()

    proven = _prove(leaves, layers, part_proofs, block_levels) if len(layers) > 1 else leaves.join(part_proofs.select("tree", "proof"), "tree")
    return (proven.join(part_proofs.select("tree", "subroot"), "tree")
                  .select("row_.*", "subroot", F.lit(root).alias("root"), "proof"))
