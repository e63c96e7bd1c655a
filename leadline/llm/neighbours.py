"""Nearest neighbours by cosine, found with an inverted multi-index.

Vectors are cut into two halves and each half is assigned to the nearest of a
few centroids, so a pair of centroids names one of many small cells.  A query
visits the cells in the order of its summed distance to both centroids, which
a heap yields without looking at all pairs, until the visited cells hold
enough entries.  The entries of those cells are compared exactly.

How many entries are enough depends on the data.  It is measured when the
index is fitted: sample vectors are searched for among the sample, and the
share of entries is taken that finds the wanted share of true neighbours.

Entries and queries meet in a join on the cell.  Entries travel packed, one row
for some thousand of a cell; queries travel packed too, one row for those of a
batch that visit the cell.  Each task thus holds a few packs at a time, however
many entries, queries and cells there are.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000
TEST_QUERIES = 400
MOST_CENTROIDS = 256
ENTRIES_PER_CELL = 256
CELL_PART = 4096
QUERY_PACK = 1024
PACKED_BYTES = 16 << 20
FOUND_ROWS = 1 << 20
# Sums of products may differ by this much with the order of addition.
ROUNDING = 1e-12


@dataclass
class MultiIndex:
    """Centroids of both halves of the (normalised) vectors and the share of entries that a query visits."""

    halves: list[np.ndarray]
    share: float = 1.0

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int, neighbours: int, recall: float) -> MultiIndex:
        middle = sample.shape[1] // 2
        index = cls([_centroids(half, centroids) for half in (sample[:, :middle], sample[:, middle:])])
        queries = sample[:TEST_QUERIES]
        scores = queries @ sample.T
        scores[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
        k = min(neighbours, len(sample) - 1)
        if k < 1:
            return index
        nearest = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        # Entries in cells no farther than a neighbour's cell have to be visited to find it.
        distance = index.distances(queries, index.cells(sample))
        order = np.sort(distance, axis=1)
        needed = [np.searchsorted(order[q], distance[q, nearest[q]], side="right") for q in range(len(queries))]
        index.share = float(np.quantile(np.concatenate(needed), recall) / len(sample))
        return index

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        middle = self.halves[0].shape[1]
        return [_square_distances(half, c) for half, c in zip((vectors[:, :middle], vectors[:, middle:]), self.halves)]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = (d.argmin(1) for d in self._distances(vectors))
        return first * len(self.halves[1]) + second

    def distances(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Summed distance of every vector to both centroids of every cell."""
        first, second = self._distances(vectors)
        return first[:, cells // second.shape[1]] + second[:, cells % second.shape[1]]

    def visited(self, vector: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
        """The nearest cells, by summed distance, that hold the wanted number of entries together."""
        first, second = (d[0] for d in self._distances(vector[None, :]))
        by_first, by_second = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
        heap, seen, cells = [(first[by_first[0]] + second[by_second[0]], 0, 0)], 0, []
        while heap and seen < wanted:
            _, i, j = heapq.heappop(heap)
            cells.append(int(by_first[i] * len(second) + by_second[j]))
            seen += sizes[cells[-1]]
            # Each pair is reached once: along the second half, or, at its start, along the first.
            if j + 1 < len(second):
                heapq.heappush(heap, (first[by_first[i]] + second[by_second[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (first[by_first[i + 1]] + second[by_second[0]], i + 1, 0))
        return cells


def _square_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids ** 2).sum(1)


def _centroids(points: np.ndarray, wanted: int, rounds: int = 12) -> np.ndarray:
    """Centres of clusters by Lloyd's algorithm; repeated points don't become centres of their own."""
    centres = np.unique(points, axis=0)
    centres = centres[np.random.default_rng(0).permutation(len(centres))[:wanted]]
    for _ in range(rounds):
        nearest = _square_distances(points, centres).argmin(1)
        order = np.argsort(nearest, kind="stable")
        used, starts = np.unique(nearest[order], return_index=True)
        centres = np.add.reduceat(points[order], starts) / np.diff([*starts, len(points)])[:, None]
    return centres


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that no square gets too large or too small.
    scaled = vectors / np.abs(vectors).max(1, initial=0, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of all rows whose vector has a direction: no NULL, infinite or NaN components, and not all zero.

    Vectors of another length than most are left out too; of equally frequent lengths the largest counts.
    """
    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    exact = "float" if rows.schema[vector_col].dataType.simpleString() == "array<float>" else "double"
    rows = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast(f"array<{exact}>").alias("vector")).where(
        F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    usual = lengths.agg(F.max(F.struct("n", "length"))["length"]).first()[0]
    return rows.where(F.size("vector") == (usual or 0))


def nearest(rows: DataFrame, is_query, neighbours: int = 5, recall: float = 0.95, id_col: str = "vec_id",
            vector_col: str = "embedding", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(query_id, rank, id, score): for each query row its nearest other rows by cosine, ties to the smaller id.

    Ids are whole numbers; ``is_query`` is a condition on them, as column ``id``.  The index is fitted on
    at most ``sample_rows`` rows and holds all of them; ``recall`` is the share
    of true neighbours to be found in the sample.  Rows without a usable vector
    are neither queries nor neighbours.  Rows that repeat an id count as one
    query, by their smallest vector, and never as neighbours of it.
    """
    spark = rows.sparkSession
    entries = usable(rows, id_col, vector_col)
    count = entries.count()
    schema = "query_id long, id long, score double"
    element = entries.schema["vector"].dataType.simpleString()
    kind = np.float32 if element == "array<float>" else np.float64
    centroids = int(min(MOST_CENTROIDS, np.ceil(np.sqrt(count / ENTRIES_PER_CELL)) + 1))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [_unit(_matrix(batch.column(0))) for batch in batches if len(batch)]
        if parts:
            index = MultiIndex.fit(np.concatenate(parts), centroids, neighbours, recall)
            yield pa.record_batch([pa.array([pickle.dumps(index)], pa.binary())], ["index"])

    sample = entries.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector")
    fitted = sample.repartition(1).mapInArrow(fit, "index binary").collect()
    if not fitted:
        return _ranked(spark.createDataFrame([], schema), neighbours, id_col)
    index: MultiIndex = pickle.loads(fitted[0][0])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = index.cells(_unit(_matrix(batch.column(1)))) if len(batch) else np.zeros(0, np.int64)
            yield pa.record_batch([*batch.columns, pa.array(cells, pa.int64())], ["id", "vector", "cell"])

    placed = entries.mapInArrow(place, f"id long, vector {element}, cell long").checkpoint()
    cells = placed.groupBy("cell").agg(F.count("cell").alias("n")).collect()  # at most MOST_CENTROIDS squared
    sizes = np.zeros(len(index.halves[0]) * len(index.halves[1]), np.int64)
    for cell, n in cells:
        sizes[cell] = n
    wanted = int(np.ceil(index.share * count)) + neighbours

    parts = F.broadcast(spark.createDataFrame([(cell, n // CELL_PART + 1) for cell, n in cells], "cell long, parts long"))
    lists = (placed.join(parts, "cell").select("id", "vector", "cell", F.pmod(F.xxhash64("id"), "parts").alias("part"))
                   .repartition("cell", "part").sortWithinPartitions("cell", "part")
                   .mapInArrow(_pack_entries(kind), "cell long, part long, ids binary, vectors binary"))
    # Queries of near cells visit the same ones and share packs.
    queries = (placed.where(is_query).groupBy("id").agg(F.min(F.struct("vector", "cell")).alias("q"))
                     .select("id", "q.vector", "q.cell").sortWithinPartitions("cell"))
    visits = (queries.mapInArrow(_pack_queries(index, sizes, wanted, kind), "cell long, query_ids binary, query_vectors binary")
                     .join(parts, "cell").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    pairs = visits.join(lists.hint("merge"), ["cell", "part"]).select("query_ids", "query_vectors", "ids", "vectors")
    return _ranked(pairs.mapInArrow(_compare(neighbours, kind), schema), neighbours, id_col)


def _ranked(found: DataFrame, neighbours: int, id_col: str) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
                 .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def _pack_entries(kind: type):
    """A map over entries sorted by cell and part to one row for those of a batch that share both."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            ids, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1)).astype(kind)
            place = np.stack([batch.column(2).to_numpy(), batch.column(3).to_numpy()])
            starts = np.flatnonzero(np.append(True, (place[:, 1:] != place[:, :-1]).any(0)))
            packs = [pa.array([x.tobytes() for x in np.split(values, starts[1:])], pa.binary()) for values in (ids, vectors)]
            yield pa.record_batch([*map(pa.array, place[:, starts]), *packs], ["cell", "part", "ids", "vectors"])
    return run


def _pack_queries(index: MultiIndex, sizes: np.ndarray, wanted: int, kind: type):
    """A map over queries to one row for each cell that some of a pack visit, with these queries."""
    names = ["cell", "query_ids", "query_vectors"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), QUERY_PACK):
                part = batch.slice(start, QUERY_PACK)
                ids, vectors = part.column(0).to_numpy(), _matrix(part.column(1))
                visits = np.zeros((len(sizes), len(ids)), bool)
                for query, vector in enumerate(_unit(vectors)):
                    visits[index.visited(vector, sizes, wanted), query] = True
                vectors, rows, held = vectors.astype(kind), [], 0
                for cell in np.flatnonzero(visits.any(1) & (sizes > 0)):
                    here = visits[cell]
                    rows.append((int(cell), ids[here].tobytes(), vectors[here].tobytes()))
                    held += len(rows[-1][2])
                    if held > PACKED_BYTES:
                        yield pa.record_batch([pa.array(x) for x in zip(*rows)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.record_batch([pa.array(x) for x in zip(*rows)], names)
    return run


def _compare(neighbours: int, kind: type):
    """A map over packs of queries and entries to the best entries of each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for query_ids, query_vectors, ids, vectors in zip(*(column.to_pylist() for column in batch.columns)):
                query_ids, ids = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64)
                queries, entries = (_unit(np.frombuffer(x, kind).reshape(n, -1).astype(float))
                                    for x, n in ((query_vectors, len(query_ids)), (vectors, len(ids))))
                for start in range(0, len(ids), CELL_PART):
                    part = slice(start, start + CELL_PART)
                    found.append(_best(query_ids, queries, ids[part], entries[part], neighbours))
                    held += len(found[-1][0])
                if held > FOUND_ROWS:
                    found = [_first(found, neighbours)]
                    held = len(found[0][0])
                    if held > FOUND_ROWS // 2:
                        yield _found(found[0])
                        found, held = [], 0
        if found:
            yield _found(_first(found, neighbours))
    return run


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, entries: np.ndarray, neighbours: int) -> tuple:
    """(query id, id, score) of the best entries for each query."""
    rough = np.where(ids[None, :] != query_ids[:, None], queries @ entries.T, -np.inf)
    # Everything that might be among the best, equal scores included, is scored again, the same way everywhere.
    k = min(neighbours, len(ids))
    least = np.partition(rough, len(ids) - k, axis=1)[:, len(ids) - k]
    query, entry = np.nonzero((rough >= least[:, None] - ROUNDING) & (rough > -np.inf))
    score = np.concatenate([np.zeros(0), *((queries[query[i:i + 65536]] * entries[entry[i:i + 65536]]).sum(1)
                                           for i in range(0, len(query), 65536))])
    return _first([(query_ids[query], ids[entry], score)], neighbours)


def _first(found: list[tuple], neighbours: int) -> tuple:
    query, entry, score = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((entry, -score, query))
    query, entry, score = query[order], entry[order], score[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < neighbours
    return query[first], entry[first], score[first]


def _found(rows: tuple) -> pa.RecordBatch:
    return pa.record_batch([pa.array(x) for x in rows], ["query_id", "id", "score"])
