import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from leadline.llm.neighbours import MultiIndex, nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def expected(vectors, queries, k):
    """Every query against every vector."""
    out = {}
    for q in queries:
        a = np.array(vectors[q], float)
        scores = sorted((-(a * b).sum() / np.sqrt((a * a).sum() * (b * b).sum()), i)
                        for i, v in vectors.items() if i != q for b in [np.array(v, float)])
        out[q] = [(i, -s) for s, i in scores[:k]]
    return out


def search(spark, rows, k=5):
    found = {}
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    for r in nearest(table, F.col("id") % 10 == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


def test_recall_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    vectors = {i: v.astype(np.float32).tolist() for i, v in enumerate(rng.normal(size=(3000, 16)))}
    found, wanted = search(spark, vectors.items()), expected(vectors, range(0, 3000, 10), 5)
    assert found.keys() == wanted.keys()
    assert all(len(x) == 5 for x in found.values())
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in wanted[q]}) for q in wanted)
    assert hits >= 0.9 * 5 * len(wanted)
    for q, near in found.items():
        exact = dict(expected({**{i: vectors[i] for i, _ in near}, q: vectors[q]}, [q], 5)[q])
        assert all(abs(s - exact[i]) < 1e-12 for i, s in near)


def test_copies_tie_and_unusable_vectors_take_no_part(spark):
    vectors = {i: [1.0, 2.0, 3.0, 0.1] for i in range(40)}
    odd = [(40, None), (50, [0.0] * 4), (60, [1.0, None, 0.0, 0.0]), (70, [float("nan"), 1.0, 1.0, 1.0]),
           (80, [float("inf"), 1.0, 1.0, 1.0]), (90, []), (100, [1.0])]
    found = search(spark, [*vectors.items(), *odd])
    assert found.keys() == {0, 10, 20, 30}
    assert [i for i, _ in found[0]] == [1, 2, 3, 4, 5]
    assert [i for i, _ in found[30]] == [0, 1, 2, 3, 4]


def test_few_or_no_rows(spark):
    assert search(spark, []) == {}
    assert search(spark, [(0, [1.0, 0.0])]) == {}
    assert [i for i, _ in search(spark, [(0, [1.0, 0.0]), (0, [1.0, 0.5]), (7, [0.0, 1.0])])[0]] == [7]


def test_heap_reaches_the_nearest_cells_first():
    rng = np.random.default_rng(2)
    index = MultiIndex([rng.normal(size=(6, 2)), rng.normal(size=(5, 2))])
    sizes = rng.integers(0, 9, 30)
    for vector in rng.normal(size=(20, 4)):
        distance = index.distances(vector[None, :], np.arange(30))[0]
        for wanted in (1, 10, 60, sizes.sum()):
            cells = index.visited(vector, sizes, wanted)
            assert cells == np.argsort(distance)[:len(cells)].tolist()
            assert sizes[cells].sum() >= wanted > sizes[cells[:-1]].sum()


def test_recall_in_a_large_table(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 24))[rng.integers(0, 300, 100_000)] + 0.5 * rng.normal(size=(100_000, 24))).astype(np.float32)
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": pa.FixedSizeListArray.from_arrays(vectors.ravel(), 24).cast(
        pa.list_(pa.float32()))})
    found = {}
    for r in nearest(spark.createDataFrame(table), F.col("id") % 100 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = unit[::100] @ unit.T
    scores[np.arange(1000), np.arange(0, 100_000, 100)] = -1
    wanted = np.argpartition(-scores, 5, axis=1)[:, :5]
    assert sum(len(found[q * 100] & set(near.tolist())) for q, near in enumerate(wanted)) >= 0.9 * 5 * 1000


def test_a_truncated_first_vector_costs_only_itself(spark):
    rows = spark.createDataFrame([(0, [1.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    found = nearest(rows, F.col("id") < 2, neighbours=1).collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(1, 2)]
