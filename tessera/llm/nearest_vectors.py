"""Nearest vectors by vantage-point trees, one for each shard of the table.

A tree halves its vectors again and again by their distance from one of them, the vantage
point. From the distance between a query and a vantage point, the triangle inequality tells how
near the vectors on either side can be at best. Sides that are too far are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import read_text_table, staged
from tessera.llm.vector_codes import squared_distances, usable

# Vectors of one tree, and of its leaves at most.
SHARD_ROWS, LEAF_ROWS = 8192, 64
# Trees and queries that meet in one task.
GROUP_TREES, GROUP_QUERIES = 16, 16_384
# Queries that are compared with a tree at a time.
BATCH_QUERIES = 256


@dataclass
class VantageTree:
    """Vectors in tree order. On level i, 2 ** i equal stretches of them each have a vantage
    point, and the least and greatest distance from it to either half of the stretch."""
    vectors: np.ndarray
    ids: np.ndarray
    vantage: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def build(vectors: np.ndarray, ids: np.ndarray) -> VantageTree:
        leaves = 1
        while len(ids) > leaves * LEAF_ROWS:
            leaves *= 2
        order, vantage, bounds = np.arange(len(ids)), [], []
        cuts = _cuts(len(ids), leaves)
        step = leaves
        while step > 1:
            for first in range(0, leaves, step):
                begin, middle, end = cuts[first], cuts[first + step // 2], cuts[first + step]
                own = order[begin:end]
                # The vector farthest from the first one lies at the edge, which makes thin shells.
                far = own[squared_distances(vectors[own[:1]], vectors[own])[0].argmax()]
                distance = np.sqrt(((vectors[own] - vectors[far]) ** 2).sum(1))
                by_distance = np.argsort(distance, kind="stable")
                order[begin:end], distance = own[by_distance], distance[by_distance]
                vantage.append(far)
                bounds.append([distance[0], distance[middle - begin - 1], distance[middle - begin], distance[-1]])
            step //= 2
        return VantageTree(vectors[order], ids[order], vectors[np.array(vantage, np.int64)], np.array(bounds).reshape(-1, 4))

    def least_distances(self, queries: np.ndarray) -> np.ndarray:
        """How near each leaf (column) can be to each query at best."""
        least = np.zeros((len(queries), 1))
        distance = np.sqrt(np.maximum(squared_distances(queries, self.vantage), 0))
        for level in range((len(self.vantage) + 1).bit_length() - 1):
            nodes = slice((1 << level) - 1, (2 << level) - 1)
            here, (a, b, c, d) = distance[:, nodes], self.bounds[nodes].T
            sides = np.stack([np.maximum(a - here, here - b), np.maximum(c - here, here - d)], 2)
            least = np.maximum(least[:, :, None], sides).reshape(len(queries), -1)
        return least


def _cuts(rows: int, leaves: int) -> np.ndarray:
    return np.arange(leaves + 1) * rows // leaves


class _Nearest:
    """The k nearest vectors found so far for a batch of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors = ids, vectors
        self.found = np.zeros((len(ids), k), np.int64)
        self.distance = np.full((len(ids), k), np.inf)
        # Rounding of fast distances, squared or not, is far below these.
        self.slack = 1e-9 * (1 + (vectors * vectors).sum(1))
        self.distance_slack = np.sqrt(self.slack)

    def visit(self, queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
        """Compare some queries with all vectors of a leaf. Distances that may count are taken anew from
        the differences, so that equal vectors are equally near."""
        fast = squared_distances(self.vectors[queries], vectors)
        slack = self.slack[queries] + 1e-9 * (vectors * vectors).sum(1).max()
        near = (fast <= (self.distance[queries, -1] ** 2 + slack)[:, None]) & (self.ids[queries][:, None] != ids)
        rows = np.flatnonzero(near.any(1))
        row, column = np.nonzero(near[rows])
        if not len(row):
            return
        queries = queries[rows]
        exact = np.full((len(rows), len(ids)), np.inf)
        exact[row, column] = np.sqrt(((self.vectors[queries[row]] - vectors[column]) ** 2).sum(1))
        distance = np.hstack([self.distance[queries], exact])
        found = np.hstack([self.found[queries], np.broadcast_to(ids, exact.shape)])
        best = np.lexsort((found, distance), axis=1)[:, :self.found.shape[1]]
        self.distance[queries] = np.take_along_axis(distance, best, 1)
        self.found[queries] = np.take_along_axis(found, best, 1)

    def search(self, tree: VantageTree, factor: float) -> None:
        least = tree.least_distances(self.vectors) * factor
        cuts = _cuts(len(tree.ids), least.shape[1])
        home = least.argmin(1)
        # The most promising leaf first: what it holds lets most others be skipped.
        for own in (True, False):
            for leaf in range(least.shape[1]):
                open_ = (home == leaf) == own
                queries = np.flatnonzero(open_ & (least[:, leaf] <= self.distance[:, -1] + self.distance_slack))
                if len(queries):
                    part = slice(cuts[leaf], cuts[leaf + 1])
                    self.visit(queries, tree.vectors[part], tree.ids[part])


def _first_copies(vectors: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """The rows but for those with ``most`` equal vectors of smaller ids, which no query can reach."""
    order = np.lexsort((ids, *vectors.T))
    fresh = np.ones(len(ids), bool)
    fresh[1:] = (vectors[order[1:]] != vectors[order[:-1]]).any(1)
    begins = np.flatnonzero(fresh)
    place = np.arange(len(ids)) - np.repeat(begins, np.diff([*begins, len(ids)]))
    return np.sort(order[place < most])


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _index(k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), SHARD_ROWS):
                rows = batch.slice(first, SHARD_ROWS)
                ids, vectors = rows.column("id").to_numpy(), _matrix(rows.column("vector"), len(rows))
                kept = _first_copies(vectors, ids, k + 1)
                tree = VantageTree.build(vectors[kept], ids[kept])
                yield pa.record_batch([pa.array([x.tobytes()]) for x in (tree.vectors, tree.ids, tree.vantage, tree.bounds)],
                                      names=["vectors", "ids", "vantage", "bounds"])
    return run


def _search(k: int, factor: float) -> Callable:
    def run(shards: pa.Table, queries: pa.Table) -> pa.Table:
        parts = []
        if len(shards) and len(queries):
            wanted, vectors = queries["query_id"].to_numpy(), _matrix(queries["vector"], len(queries))
            width = vectors.shape[1]
            trees = [VantageTree(np.frombuffer(row["vectors"]).reshape(-1, width), np.frombuffer(row["ids"], np.int64),
                                 np.frombuffer(row["vantage"]).reshape(-1, width), np.frombuffer(row["bounds"]).reshape(-1, 4))
                     for row in shards.select(["vectors", "ids", "vantage", "bounds"]).to_pylist()]
            for a in range(0, len(wanted), BATCH_QUERIES):
                nearest = _Nearest(wanted[a:a + BATCH_QUERIES], vectors[a:a + BATCH_QUERIES], k)
                for tree in trees:
                    nearest.search(tree, factor)
                row, column = np.nonzero(np.isfinite(nearest.distance))
                parts.append((nearest.ids[row], nearest.found[row, column], nearest.distance[row, column]))
        columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, names=["query_id", "id", "distance"])
    return run


def _not_zero(vector: Column) -> Column:
    return F.exists(vector, lambda x: x != 0)


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int = 10, factor: float = 1.0) -> DataFrame:
    """The ``k`` vectors with the smallest Euclidean distance to each query, other than its own row.

    Both tables have a whole number ``id`` and ``vector``. Returns query_id, rank (from 1), id and
    distance; equal distances rank by id. With ``factor`` 1 the search is exact. A larger factor
    takes everything that lies beyond a border for that much farther away, which skips more and
    can miss some neighbours.

    Vectors that are null, empty or all zeros, or hold a null or non-finite component, take no part,
    nor do rows without an id. All others must have one length. Repeated rows are neighbours of
    their own; of queries with one id, the one with the smallest vector counts. Of equal vectors
    in a shard, only the k + 1 with the smallest ids are kept, as no query can reach the others.

    Each shard is indexed where it lies. Shards and queries then meet in groups of bounded size,
    and the best of each group are merged.
    """
    fit = usable(F.col("vector")) & _not_zero(F.col("vector")) & F.col("id").isNotNull()
    rows = rows.filter(fit).select(F.col("id").cast("long").alias("id"), "vector")
    trees = staged(rows.mapInArrow(_index(k), "vectors binary, ids binary, vantage binary, bounds binary"), "vantage_trees")
    queries = staged(queries.filter(fit).groupBy(F.col("id").cast("long").alias("query_id")).agg(F.min("vector").alias("vector")), "queries")
    tree_groups, query_groups = 1 + trees.count() // GROUP_TREES, 1 + queries.count() // GROUP_QUERIES

    def each(groups: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))

    def own(column: str, groups: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(groups)).cast("int")

    left = trees.select("*", own("ids", tree_groups).alias("a"), each(query_groups).alias("b"))
    right = queries.select("*", each(tree_groups).alias("a"), own("query_id", query_groups).alias("b"))
    found = (left.groupBy("a", "b").cogroup(right.groupBy("a", "b"))
             .applyInArrow(_search(k, factor), "query_id long, id long, distance double"))
    return _ranked(found, k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "distance")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every embedding whose id is divisible by 100."""
    rows = read_text_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return (nearest_vectors(rows, rows.filter("id % 100 = 0"))
            .select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score")))
