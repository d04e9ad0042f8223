"""Vector operators against brute force, on small made-up tables with odd rows."""

import numpy as np

from tabforge.llm import collision_search, quantised_vectors
from tabforge.llm.components import connected_components

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def vectors(n: int, seed: int = 1) -> list[tuple]:
    rng = np.random.default_rng(seed)
    v = rng.standard_normal((n, 16))
    v[n // 2:] = v[:n - n // 2] + rng.normal(0, 0.12, (n - n // 2, 16))  # near copies of the first half
    v[5:25] = v[4]  # copies
    rows = [(i, [float(np.float32(x)) for x in r], i % 3 if i % 50 else None, "own") for i, r in enumerate(v)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16, [1.0] * 3, []]
    return rows + [(n + i, v, 1, "own") for i, v in enumerate(odd)]


def test_nearest_vectors_match_brute_force(spark):
    rows = vectors(700)
    table = spark.createDataFrame(rows, SCHEMA)
    out = collision_search.nearest(table, table.where("vec_id % 10 = 0"), 10, collision_search.Settings(block_rows=200)).toArrow().to_pylist()
    v = np.array([r[1] for r in rows[:700]])
    found = total = 0
    for q in range(0, 700, 10):
        distance = np.sqrt(((v - v[q]) ** 2).sum(1))
        own = sorted((r for r in out if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11)) and all(abs(r["score"] - distance[r["vec_id"]]) < 1e-12 for r in own)
        assert [(r["score"], r["vec_id"]) for r in own] == sorted((r["score"], r["vec_id"]) for r in own)
        best = [i for i in np.lexsort((np.arange(700), distance)) if i != q][:10]
        found += len({r["vec_id"] for r in own} & set(best))
        total += 10
    assert len(out) == total and found >= 0.9 * total
    assert collision_search.nearest(table.limit(0), table).count() == 0
    assert collision_search.nearest(table.where("vec_id < 3"), table.where("vec_id = 1")).count() == 2


def test_near_vectors_match_all_pairs(spark):
    rows = vectors(600)
    for s in (quantised_vectors.Settings(), quantised_vectors.Settings(lists=5, part_rows=30)):
        out = {r["vec_id"]: r for r in quantised_vectors.link_near(spark.createDataFrame(rows, SCHEMA), 0.93, s).collect()}
        v = np.array([r[1] for r in rows[:600]])
        label = np.array([-i - 1 if r[2] is None else r[2] for i, r in enumerate(rows[:600])])
        norm = np.linalg.norm(v, axis=1)
        near = (v @ v.T / np.outer(norm, norm) >= 0.93) & (label[:, None] == label) & ~np.eye(600, dtype=bool)
        group = np.arange(600)
        for _ in range(20):
            group = np.array([min(group[i], group[near[i]].min(initial=600)) for i in range(600)])
        assert [out[i]["n_links"] for i in range(600)] == near.sum(1).tolist()
        assert [out[i]["component_id"] for i in range(600)] == group.tolist()
        assert all(out[i]["n_links"] == 0 and out[i]["kept"] for i in range(600, 607))
    assert quantised_vectors.link_near(spark.createDataFrame(rows, SCHEMA).limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(-5, 7), (300, 300)]
    out = dict(tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert out == {i: -5 for i in [-5, *range(61)]} | {i: 100 for i in range(100, 140)}
