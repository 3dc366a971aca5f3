import numpy as np
import pyarrow as pa

from faultline.llm import neighbours
from tests.llm.rows import written

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, part int"


def brute_force(rows):
    usable = [(i, np.array(v, np.float64)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for i, v in usable:
        if i % 20 == 0:
            scored = sorted(((-float((v * w).sum()), j) for j, w in usable if j != i))[:20]
            out[i] = [(j, -s) for s, j in scored]
    return out


def stored(spark, scratch, rows):
    written(spark.createDataFrame([(i, v, 0, 0, 0) for i, v in rows], SCHEMA), scratch, "embeddings")
    found = {}
    for r in neighbours.nearest_embeddings(spark, scratch).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def test_small_tables_are_searched_whole(spark, scratch):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=4).astype(np.float32).tolist()) for i in range(90)]
    rows += [(100 + i, rows[5][1]) for i in range(40)]  # equal vectors, and so equal scores
    rows += [(200, None), (220, []), (240, [0.0] * 4), (260, [1.0, None, 0.0, 1.0]), (280, [float("nan")] * 4), (300, [float("inf"), 1.0, 1.0, 1.0]), (None, [1.0] * 4)]
    found, expected = stored(spark, scratch, rows + rows[:30]), brute_force(rows)  # repeated rows count once
    assert found.keys() == expected.keys()
    for query, near in expected.items():
        assert [j for j, _ in found[query]] == [j for j, _ in near]
        assert np.allclose([s for _, s in found[query]], [s for _, s in near], rtol=1e-12)


def test_recall_over_learned_parts(spark, scratch):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    vectors = centres[rng.integers(0, 12, 6000)] + 0.6 * rng.normal(size=(6000, 16))
    vectors[1000:3000] = vectors[7]  # a third are the same
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    found = stored(spark, scratch, rows)
    matrix = np.array([v for _, v in rows], np.float64)
    hits = 0
    for query, near in found.items():
        scores = matrix @ matrix[query]
        scores[query] = -np.inf
        hits += sum(s >= np.sort(scores)[-20] - 1e-9 for _, s in near)
    assert len(found) == 300 and hits >= 0.9 * 6000


def test_recall_on_a_sorted_table(spark, scratch, monkeypatch):
    monkeypatch.setattr(neighbours, "SAMPLE_VECTORS", 1500)
    rng = np.random.default_rng(3)
    topic = np.sort(rng.integers(0, 12, 6000))
    matrix = rng.normal(size=(12, 16))[topic] + 0.6 * rng.normal(size=(6000, 16))
    found = stored(spark, scratch, [(i, v.tolist()) for i, v in enumerate(matrix)])
    recall = np.zeros(6000)
    for query, near in found.items():
        scores = matrix @ matrix[query]
        scores[query] = -np.inf
        recall[query] = sum(s >= np.sort(scores)[-20] - 1e-4 for _, s in near) / 20
    assert all(recall[a : a + 1000 : 20].mean() >= 0.9 for a in range(0, 6000, 1000))


def test_a_query_leaves_with_one_short_list_from_many_parts():
    rng = np.random.default_rng(4)
    matrix, part = rng.normal(size=(3000, 8)), np.sort(rng.integers(0, 30, 3000))
    visits = [rng.permutation(30)[:25].tolist() for _ in range(40)]
    rows = [(0, -1, i, matrix[i].tolist(), v) for i, v in enumerate(visits)] + [(0, p, i, matrix[i].tolist(), None) for i, p in enumerate(part.tolist())]
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.float64()), pa.list_(pa.int32())))]
    table = pa.table(columns, ["group", "part", "id", "vector", "visits"])
    found = pa.Table.from_batches(neighbours.nearest_by_group(iter(table.to_batches(max_chunksize=700)))).to_pylist()
    assert len(found) == 40 * neighbours.NEAREST
    for query, parts in enumerate(visits):
        scores = np.where(np.isin(part, parts), matrix @ matrix[query], -np.inf)
        scores[query] = -np.inf
        assert [r["vec_id"] for r in found if r["query_id"] == query] == np.argsort(-scores)[:20].tolist()


def test_no_embeddings(spark, scratch):
    assert stored(spark, scratch, []) == {}
