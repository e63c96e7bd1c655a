"""How text filters interact: what each one removes in every order in which they can run.

Documents are first reduced to counts per part of the corpus and failure mask
(which filters a document fails).  The counts of a part become a decision
diagram with one level per filter: a node parts its documents into those that
pass and those that fail, and a sub-diagram that occurs twice is stored once.
Walking down from the root along the passing branches shows, step by step,
what is kept and what each filter removes.  Swapping two neighbouring levels
gives the diagram of another order, and a sequence of such swaps visits all.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
REPEATED = "E"
WEIGHTS = ("documents", "good", "toxic")


def failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text: whether it fails them.

    A: under 200 words.  B: fewer distinct words than half of its words.
    C: more than 2 % capital letters.  D: a character of ``#$%&*|``.
    """
    words = F.filter(F.split(text, SPACE), lambda word: word != "")
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.char_length(text), "D": text.rlike(r"[#$%&*|]")}


def failure_counts(docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Documents, good and toxic ones per part and failure mask, whose first filter is the lowest bit.

    Filter E joins those of ``failures``: a document fails it if one with a
    smaller id has the same text, in any part.  A document without an id is
    neither earlier nor later than another.  A NULL text is empty and a NULL
    part the empty string; labels that repeat an id count if any of them is 1.

    Texts are compared by a 256-bit hash.  Copies are counted before they are
    shuffled by text, so that a text in a third of all documents arrives as a few rows.
    """
    text = F.coalesce(text_col, F.lit(""))
    mask = sum((F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(failures(text).values())), F.lit(0))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(part_col, F.lit("")).alias("part"), mask.alias("mask"),
                       F.unhex(F.sha2(text.cast("binary"), 256)).alias("hash"))
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    marked = rows.join(marks, "id", "left").withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})

    kind = ["part", "mask", "good", "toxic"]
    by_id = marked.groupBy("id", "hash", *kind).agg(F.count(F.lit(1)).alias("n"))
    copies = by_id.groupBy("hash", *kind).agg(F.sum("n").alias("n"), F.min("id").alias("first_id"),
                                              F.coalesce(F.min_by("n", "id"), F.lit(0)).alias("n_first"),
                                              F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("n_unnamed"))
    first = copies.groupBy("hash").agg(F.min("first_id").alias("first_id"), F.collect_list(F.struct("n", "first_id", "n_first", "n_unnamed", *kind)).alias("kinds"))
    kinds = first.select(F.col("first_id").alias("first"), F.inline("kinds"))
    passing = F.col("n_unnamed") + F.when(F.col("first_id") == F.col("first"), F.col("n_first")).otherwise(0)
    bit = 1 << len(failures(text))
    parted = kinds.select("part", "good", "toxic", F.inline(F.array(
        F.struct(F.col("mask"), passing.alias("n")),
        F.struct((F.col("mask") + bit).alias("mask"), (F.col("n") - passing).alias("n")))))
    return parted.where("n > 0").groupBy("part", "mask").agg(
        F.sum("n").alias("documents"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"))


class Diagrams:
    """Count-weighted decision diagrams whose equal nodes are one object.

    A node is None where there are no documents, a tuple of counts below the
    last level, and otherwise the number of a pair (passing, failing).
    """

    def __init__(self):
        self._numbers: dict[tuple, int] = {}
        self._nodes: list[tuple] = []
        self.weight = cache(self._weight)
        self._swap = cache(self._swapped)

    def node(self, passing, failing):
        if passing is None and failing is None:
            return None
        key = (passing, failing)
        if key not in self._numbers:
            self._numbers[key] = len(self._nodes)
            self._nodes.append(key)
        return self._numbers[key]

    def children(self, node) -> tuple:
        return (None, None) if node is None else self._nodes[node]

    def _weight(self, node) -> tuple[int, ...]:
        """Counts of all documents below a node."""
        if node is None:
            return (0,) * len(WEIGHTS)
        if isinstance(node, tuple):
            return node
        return tuple(map(sum, zip(*map(self.weight, self._nodes[node]))))

    def build(self, counts: dict[int, tuple[int, ...]], levels: int, mask: int = 0, level: int = 0):
        """The diagram of counts by failure mask, with the lowest bit on top."""
        if level == levels:
            return counts.get(mask)
        return self.node(self.build(counts, levels, mask, level + 1), self.build(counts, levels, mask | 1 << level, level + 1))

    def _swapped(self, node, level: int):
        """The diagram after ``level`` and the level below it have changed places."""
        if node is None:
            return None
        passing, failing = self.children(node)
        if level:
            return self.node(self._swap(passing, level - 1), self._swap(failing, level - 1))
        (both, first), (second, neither) = self.children(passing), self.children(failing)
        return self.node(self.node(both, second), self.node(first, neither))

    def orders(self, root, filters: str) -> Iterator[tuple[str, object]]:
        """Every order of the filters with its diagram, each one swap away from the one before."""
        order = list(filters)
        yield "".join(order), root
        for level in neighbour_swaps(len(order)):
            order[level:level + 2] = order[level + 1], order[level]
            root = self._swap(root, level)
            yield "".join(order), root

    def path(self, root, levels: int) -> Iterator[tuple[tuple[int, ...], int]]:
        """Along the passing branches: counts that each level removes, and documents that it keeps."""
        for _ in range(levels):
            root, failing = self.children(root)
            yield self.weight(failing), self.weight(root)[0]


def neighbour_swaps(n: int) -> Iterator[int]:
    """Positions whose items change places with the next ones, so that all orders of ``n`` items occur once.

    The last item wanders from end to end, and the others take one step of their own at each end.
    """
    if n < 2:
        return
    inner, leftwards = neighbour_swaps(n - 1), True
    while True:
        yield from range(n - 2, -1, -1) if leftwards else range(n - 1)
        step = next(inner, None)
        if step is None:
            return
        yield step + leftwards
        leftwards = not leftwards


def audit_part(part: str, counts: dict[int, tuple[int, ...]], filters: str) -> list[tuple]:
    """(part, order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley) of all orders and steps."""
    diagrams, steps = Diagrams(), []
    for order, root in diagrams.orders(diagrams.build(counts, len(filters)), filters):
        steps += [(order, step, order[step], *found) for step, found in enumerate(diagrams.path(root, len(filters)))]
    # A filter removes all that fail it when it runs first, and only what nothing else removes when it runs last.
    fails = {name: removed[0] for _, step, name, removed, _ in steps if step == 0}
    alone = {name: removed[0] for _, step, name, removed, _ in steps if step == len(filters) - 1}
    total = defaultdict(int)
    for _, _, name, removed, _ in steps:
        total[name] += removed[0]
    return [(part, order, step + 1, kept, removed[0], fails[name] - removed[0], alone[name], *removed[1:], total[name])
            for order, step, name, removed, kept in steps]


def audit_filters(docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per part of the corpus, order of the filters A to E and step: documents kept, removed and removed before.

    ``redundant`` counts documents that fail the step's filter but were
    removed earlier, ``unique_fails`` those that fail no other filter,
    ``good_lost`` and ``toxic_lost`` what the step removes of the labelled
    ones, and ``shapley`` what its filter removes in all orders together.
    See ``failure_counts`` for missing values; without documents there are no rows.
    """
    filters = "".join(failures(F.lit(""))) + REPEATED

    def run(part: pd.DataFrame) -> pd.DataFrame:
        counts = {row.mask: (row.documents, row.good, row.toxic) for row in part.itertuples()}
        return pd.DataFrame(audit_part(part["part"].iloc[0], counts, filters))

    schema = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
              "good_lost long, toxic_lost long, shapley long")
    return failure_counts(docs, labels, part_col, id_col, text_col).groupBy("part").applyInPandas(run, schema)
