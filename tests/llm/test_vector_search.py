import math
import random

import numpy as np
import pytest

from tidewater.llm.exact_search import largest_products
from tidewater.llm.forest_search import embedding_neighbours, nearest_by_cosine

ODD = [None, [], [None, 1.0], [math.nan, 1.0], [math.inf, 0.0], [0.0] * 16, [1.0, 2.0], [1e30] * 16, [-1e30] * 16]


def made_up_vectors(count):
    random.seed(6)
    centres = [[random.gauss(0, 1) for _ in range(16)] for _ in range(6)]
    rows = [[c + random.gauss(0, 0.5) for c in random.choice(centres)] for _ in range(count)]
    rows += random.choices(rows, k=count // 10) + [rows[0]] * (count // 3) + ODD
    return list(enumerate(rows))


def usable(v):
    return bool(v) and all(x is not None and math.isfinite(x) for x in v)


def padded(v):
    return v + [0.0] * (16 - len(v))


@pytest.fixture(scope="module")
def rows():
    return made_up_vectors(1500)


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 0.5, "x") for i, v in rows], "vec_id long, embedding array<double>, score double, ids string")


def test_exact_search_equals_brute_force(vectors, rows):
    whole = {i: [math.floor(1024 * x) for x in padded(v)] for i, v in rows if usable(v)}
    got = {}
    for r in largest_products(vectors, vectors.where("vec_id % 40 = 0 or vec_id > 2140"), k=10).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.id, r.score))
    assert set(got) == {i for i in whole if i % 40 == 0 or i > 2140}
    for q, found in got.items():
        scores = ((-min(max(sum(a * b for a, b in zip(whole[q], v)), -(2**63)), 2**63 - 1), i) for i, v in whole.items() if i != q)
        assert sorted(found) == [(n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:10], 1)]


def test_forest_search_finds_most_neighbours(vectors, rows):
    usual = {i: padded(v) for i, v in rows if usable(v) and any(v)}
    ids = np.array(list(usual))
    points = np.array([p / np.abs(p).max() for p in np.array(list(usual.values()))])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    got = {}
    for r in nearest_by_cosine(vectors, vectors.where("vec_id % 10 = 0"), k=5, leaf_rows=32).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.id, r.score))
    assert set(got) == {i for i in usual if i % 10 == 0}
    hits = 0
    for q, found in got.items():
        scores = points @ points[ids == q][0]
        scores[ids == q] = -9
        best = np.sort(scores)[-5:]
        assert [n for n, _, _ in sorted(found)] == [1, 2, 3, 4, 5] and q not in [i for _, i, _ in found]
        for _, i, s in found:
            assert abs(s - scores[ids == i][0]) < 1e-12
        hits += sum(s >= best[0] - 1e-12 for _, _, s in found)
    assert hits >= 0.9 * 5 * len(got)


def test_blocks_of_queries_find_the_same(vectors):
    found = lambda **options: sorted((r.query_id, r["rank"], r.id) for r in nearest_by_cosine(vectors, vectors.where("vec_id % 3 = 0"), leaf_rows=256, **options).collect())
    assert found(query_components=16 * 100) == found()


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [1.0, 1.0])], "vec_id long, embedding array<double>")
    for search in (largest_products, nearest_by_cosine):
        assert sorted((r.query_id, r["rank"], r.id) for r in search(few, few.where("vec_id < 3")).collect()) == [(1, 1, 2), (1, 2, 3), (2, 1, 3), (2, 2, 1)]
        assert search(few.limit(0), few.limit(0)).collect() == []


def test_ties_in_one_direction_go_to_smaller_ids(spark):
    random.seed(9)
    axis = [random.gauss(0, 1) for _ in range(16)]
    rows = [(i, [x * (0.1 + i * 0.37) for x in axis]) for i in range(40)] + [(i, [random.gauss(0, 1) for _ in range(16)]) for i in range(40, 300)]
    vectors = spark.createDataFrame(random.sample(rows, len(rows)), "vec_id long, embedding array<double>")
    found = nearest_by_cosine(vectors, vectors.where("vec_id in (3, 30)"), leaf_rows=16).orderBy("query_id", "rank").collect()
    assert [r.id for r in found] == [0, 1, 2, 4, 5, 0, 1, 2, 3, 4]


def test_recall_of_the_job(spark, data_folder):
    table = spark.read.parquet(f"{data_folder}/embeddings.parquet").collect()
    ids, points = np.array([r.vec_id for r in table]), np.array([r.embedding for r in table], float)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    want = {i: set(ids[np.argsort(-(points @ p))[1:6]].tolist()) for i, p in zip(ids.tolist(), points) if i % 50 == 0}
    found = embedding_neighbours(spark, data_folder).collect()
    assert sum(r.vec_id in want[r.query_id] for r in found) >= 0.9 * 5 * len(want)
