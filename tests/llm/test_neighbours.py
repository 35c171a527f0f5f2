"""Nearest vectors against comparing all of them."""

from __future__ import annotations

import numpy as np

from paytrail.llm.neighbours import nearest_vectors
from paytrail.session import new_run_dir

SCHEMA = "vec_id long, embedding array<float>, score int"


def compare_all(rows, queries, k):
    found = {}
    for query_id, query in queries:
        others = [(-float(np.dot(np.float64(v), np.float64(query))), i)
                  for i, v in rows if i != query_id and len(v) == len(query)]
        found[query_id] = sorted(others)[:k]
    return found


def test_most_neighbours_are_found_and_scores_are_true(spark):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(12, 48)) + 2
    data = [(i, (centres[i % 12] + rng.normal(size=48)).astype(np.float32)) for i in range(6000)]
    data += [(9000 + i, data[40][1]) for i in range(300)]  # copies
    queries = data[:400:20]
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in data], SCHEMA)
    # Small blocks, so that each query's result comes from several.
    got = nearest_vectors(frame, frame.where("vec_id < 400 and vec_id % 20 = 0"),
                          new_run_dir(spark, "test_neighbours"), k=20, block_bytes=1 << 19).collect()
    expected = compare_all(data, queries, 20)
    hits = 0
    for query_id, best in expected.items():
        mine = sorted((r for r in got if r["query_id"] == query_id), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 21))
        assert [(-r["score"], r["vec_id"]) for r in mine] == sorted((-r["score"], r["vec_id"]) for r in mine)
        vectors = dict(data)
        for r in mine:
            true = np.dot(np.float64(vectors[r["vec_id"]]), np.float64(vectors[query_id]))
            assert np.isclose(r["score"], true, rtol=1e-12)
        hits += len({i for _, i in best} & {r["vec_id"] for r in mine})
    assert hits >= 0.95 * 20 * len(expected)
    assert [r["vec_id"] for r in got if r["query_id"] == 40 and r["rank"] <= 20] == list(range(9000, 9020))


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [nan, 1.0]),
            (7, [1.0, inf]), (8, [1.0, None]), (9, [2.0]), (None, [1.0, 1.0]), (10, [-1.0, 3.0]), (11, [5.0])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], SCHEMA)
    got = nearest_vectors(frame, frame, new_run_dir(spark, "test_neighbours"), k=2).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert found == {0: [(1, 1.0), (2, 1.0)], 1: [(0, 1.0), (2, 1.0)], 2: [(0, 1.0), (1, 1.0)],
                     9: [(11, 10.0)], 10: [(0, -1.0), (1, -1.0)], 11: [(9, 10.0)]}
    empty = nearest_vectors(frame.limit(0), frame, new_run_dir(spark, "test_neighbours"))
    assert empty.count() == 0
