"""Vector codes and nearest vectors against direct computations. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import nearest_vectors, vector_codes

UNUSABLE = [(9001, None), (9002, []), (9003, [1.0, None, 0.0, 0.0] * 2), (9004, [float("nan")] * 8), (9005, [float("-inf")] + [0.0] * 7)]


def some_vectors(n: int, seed: int) -> np.ndarray:
    """Close groups, copies of one vector, and vectors that lie anywhere."""
    rng = np.random.default_rng(seed)
    groups = rng.normal(size=(5, 8))[rng.integers(0, 5, n)] + rng.normal(scale=0.01, size=(n, 8))
    groups[::7] = rng.normal(size=(len(groups[::7]), 8))
    groups[::5] = groups[0]
    return groups.astype(np.float32)


def as_table(spark, vectors: np.ndarray):
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + UNUSABLE
    return (spark.createDataFrame(rows, "vec_id long, embedding array<float>")
            .withColumn("code", F.lit("x")).withColumn("id", F.lit("y")))  # names that the operators use too


def test_codes_equal_plain_rounds(spark):
    vectors = some_vectors(3000, 1)
    points = np.floor(vectors.astype(float) * 1024).astype(np.int64).reshape(3000, 4, 2)
    books = points[:256].transpose(1, 0, 2).copy()

    def nearest(part):
        return ((points[:, None, part] - books[part]) ** 2).sum(2).argmin(1)

    for _ in range(4):
        for part in range(4):
            entry = nearest(part)
            for e in np.unique(entry):
                own = points[entry == e, part]
                books[part, e] = own.sum(0) // len(own)
    codes = np.stack([nearest(part) for part in range(4)], 1)
    errors = sum(((points[:, part] - books[part][codes[:, part]]) ** 2).sum(1) for part in range(4))

    table = as_table(spark, vectors).repartition(3)
    coded, found = vector_codes.compress_vectors(table, keep=("id",))
    rows = {r["vec_id"]: r for r in coded.collect()}
    assert (found == books).all() and sorted(rows) == list(range(3000))
    for i, row in rows.items():
        assert list(row["code"]) == codes[i].tolist() and row["error"] == errors[i] and row["id"] == "y"


def test_codes_of_few_or_no_vectors(spark):
    table = as_table(spark, some_vectors(3, 2))
    coded, books = vector_codes.compress_vectors(table)
    assert books.shape == (4, 3, 2) and {r["error"] for r in coded.collect()} == {0}
    coded, books = vector_codes.compress_vectors(table.filter("vec_id > 9000"))
    assert coded.count() == 0 and books.size == 0


def test_cover_trees_hold_every_point_within_their_radius():
    points = np.random.default_rng(3).integers(-50, 50, (500, 3)).astype(float)
    tree = vector_codes.CoverTree.build(points)
    assert (points[tree.order] == tree.points).all() and sorted(tree.order) == list(range(500))
    for node in tree.nodes:
        own = tree.points[node["begin"]:node["end"]]
        assert np.isclose(np.sqrt(((own - tree.points[node["centre"]]) ** 2).sum(1)).max(), node["radius"])


def direct_neighbours(vectors: np.ndarray, query: int, k: int) -> list[tuple[int, float]]:
    distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(1))
    order = [i for i in np.lexsort((np.arange(len(vectors)), distance)) if i != query and vectors[i].any()]
    return [(int(i), float(distance[i])) for i in order[:k]]


def test_neighbours_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "GROUP_TREES", 2)
    monkeypatch.setattr(nearest_vectors, "GROUP_QUERIES", 20)
    vectors = some_vectors(2000, 4)
    vectors[11] = 0
    table = as_table(spark, vectors).repartition(5).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "code")
    queries = table.filter("id % 20 in (0, 11)")
    found = {}
    for r in nearest_vectors.nearest_vectors(table, queries, k=6).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["id"], r["distance"])
    assert sorted(found) == [i for i in range(2000) if i % 20 in (0, 11) and i != 11]
    for query, ranks in found.items():
        assert [ranks[k] for k in range(1, 7)] == direct_neighbours(vectors, query, 6)

    fast = nearest_vectors.nearest_vectors(table, queries, k=6, factor=1.5).collect()
    hits = sum((r["id"], r["distance"]) in found[r["query_id"]].values() for r in fast)
    assert hits >= 0.9 * 6 * len(found)


def test_neighbours_in_small_tables(spark):
    table = as_table(spark, some_vectors(4, 5)).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    assert nearest_vectors.nearest_vectors(table, table).count() == 12
    assert nearest_vectors.nearest_vectors(table.limit(0), table).count() == 0
    assert nearest_vectors.nearest_vectors(table, table.filter("id > 9000")).count() == 0
