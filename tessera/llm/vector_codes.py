"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by Lloyd's rounds over all vectors. Each task keeps the parts of its
vectors in cover trees: a node stands for all points within a radius of its centre. If the
triangle inequality leaves one codebook entry for a node, the whole node goes to that entry, and
running sums over the points in tree order give what the node adds to it. Only nodes near a
border between entries are opened, down to single points.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_text_table, staged

PARTS, ENTRIES, ROUNDS = 4, 256, 4
# Vectors in one tree. Building one takes a table of all distances between them.
TREE_POINTS = 2048
# Room for rounding in distances that are compared by the triangle inequality.
SLACK = 1e-9

NODE = np.dtype([("begin", "<i4"), ("end", "<i4"), ("centre", "<i4"), ("first_child", "<i4"), ("last_child", "<i4"), ("radius", "<f8")])


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """All squared distances; exact for whole numbers as long as they stay below 2 ** 53."""
    return (points * points).sum(1)[:, None] - 2 * (points @ others.T) + (others * others).sum(1)


@dataclass
class CoverTree:
    """Points in tree order, so that each node holds the points from ``begin`` to ``end``."""
    points: np.ndarray
    order: np.ndarray
    nodes: np.ndarray

    @staticmethod
    def build(points: np.ndarray) -> CoverTree:
        """A tree whose nodes are halved in radius from level to level, until their points are equal."""
        distances = squared_distances(points, points)
        # Entries of the queue: members with the centre first, and their number among the nodes.
        nodes, queue, order = [[0, len(points), 0, 0, 0, 0.0]], [(np.arange(len(points)), 0)], np.arange(len(points))
        for members, number in queue:
            node = nodes[number]
            begin, centre = node[0], members[0]
            order[begin:node[1]] = members
            node[2], node[5] = begin, float(distances[centre, members].max())
            if not node[5]:
                continue
            centres, left = [], members
            while len(left):
                centres.append(left[0])
                left = left[1:][distances[left[0], left[1:]] > node[5] / 4]
            nearest = distances[np.ix_(centres, members)].argmin(0)
            node[3] = len(nodes)
            for k in range(len(centres)):
                own = members[nearest == k]
                own = np.concatenate([[centres[k]], own[own != centres[k]]])
                queue.append((own, len(nodes)))
                nodes.append([begin, begin + len(own), 0, 0, 0, 0.0])
                begin += len(own)
            node[4] = len(nodes)
        table = np.array([tuple(node) for node in nodes], NODE)
        table["radius"] = np.sqrt(table["radius"])
        return CoverTree(points[order], order, table)

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ranges of points (begin, end) and the entry nearest to all points of each; of equally
        near entries the first."""
        found, active = [], np.zeros(1, np.int64)
        while len(active):
            nodes = self.nodes[active]
            distances = squared_distances(self.points[nodes["centre"]], entries)
            nearest = distances.argmin(1)
            distances = np.sqrt(distances)
            # For any point of the node, a farther entry can't beat the one nearest to the centre.
            reach = distances[np.arange(len(nodes)), nearest] + 2 * nodes["radius"]
            done = (nodes["radius"] == 0) | ((distances <= (reach * (1 + SLACK) + SLACK)[:, None]).sum(1) == 1)
            found.append(np.stack([nodes["begin"][done], nodes["end"][done], nearest[done]]))
            nodes = nodes[~done]
            sizes = nodes["last_child"] - nodes["first_child"]
            active = np.arange(sizes.sum()) + np.repeat(nodes["first_child"] - np.cumsum(sizes) + sizes, sizes)
        begin, end, entry = np.concatenate(found, axis=1)
        return begin, end, entry


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each tree of vectors: their kept columns and a cover tree for each part."""
    for batch in batches:
        for first in range(0, len(batch), TREE_POINTS):
            rows = batch.slice(first, TREE_POINTS)
            points = rows.column("point").flatten().to_numpy().reshape(len(rows), PARTS, -1).astype(np.float64)
            trees = [CoverTree.build(points[:, part]) for part in range(PARTS)]
            kept = rows.column("kept")
            yield pa.record_batch([pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), kept),
                                   *[pa.array([[getattr(t, name).tobytes() for t in trees]]) for name in ("points", "order", "nodes")]],
                                  names=["kept", "points", "orders", "nodes"])


def _trees(row: dict) -> list[CoverTree]:
    orders = [np.frombuffer(order, np.int64) for order in row["orders"]]
    return [CoverTree(np.frombuffer(points, np.float64).reshape(len(order), -1), order, np.frombuffer(nodes, NODE))
            for points, order, nodes in zip(row["points"], orders, row["nodes"])]


def _add_up(codebooks: np.ndarray) -> Callable:
    """Sums and counts of the points that go to each entry, one row per part and entry of a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = codebooks.shape
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                for part, tree in enumerate(_trees(row)):
                    running = np.zeros((len(tree.points) + 1, width + 1), np.int64)
                    np.cumsum(np.column_stack([tree.points, np.ones(len(tree.points))]).astype(np.int64), axis=0, out=running[1:])
                    begin, end, entry = tree.assign(codebooks[part])
                    np.add.at(sums[part], entry, running[end] - running[begin])
        part, entry = np.nonzero(sums[:, :, -1])
        yield pa.record_batch([pa.array(part), pa.array(entry), *[pa.array(x) for x in sums[part, entry].T]],
                              names=["part", "entry", *[f"s{i}" for i in range(width)], "n"])
    return run


def _encode(codebooks: np.ndarray) -> Callable:
    """The kept columns of each vector with its code and its squared distance from what the code stands for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.select(["points", "orders", "nodes"]).to_pylist()):
                trees = _trees(row)
                codes, errors = np.zeros((len(trees[0].points), len(trees)), np.uint8), np.zeros(len(trees[0].points), np.int64)
                for part, tree in enumerate(trees):
                    begin, end, entry = tree.assign(codebooks[part])
                    by_place = np.argsort(begin)
                    entry = np.repeat(entry[by_place], (end - begin)[by_place])
                    codes[tree.order, part] = entry
                    errors[tree.order] += ((tree.points - codebooks[part][entry]) ** 2).sum(1).astype(np.int64)
                yield pa.record_batch([batch.column("kept").slice(i, 1).flatten(), pa.array([x.tobytes() for x in codes]),
                                       pa.array(errors)], names=["kept", "code", "error"])
    return run


def _whole_numbers(vector: Column) -> Column:
    """Components in steps of 1/1024, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 1024).cast("long"))


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    infinite = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite)), F.lit(False))


def compress_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = ()
                     ) -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks to all vectors, and code each vector by them.

    Vectors are cut into four equal parts, with components as whole multiples of 1/1024 (rounded
    down). Each part has a codebook that starts with the parts of the first 256 vectors by id.
    In each of four rounds every part goes to its nearest entry (the lower one if equally near),
    and each entry moves to the mean of its parts, rounded down; an entry without parts stays.

    Returns the table (id column, ``keep`` columns, ``code``: a byte per part, ``error``: the
    squared distance between vector and code) and the codebooks as (part, entry, component).

    A vector that is null or empty, or holds a null or non-finite component, is left out. All others
    must have one length, which four divides. Repeated rows each count. Distances are exact
    for components between -8,192 and 8,192. Vectors stay where they are: tasks send only sums per
    entry, and the codebooks are the one thing that the driver handles.
    """
    vectors = (rows.filter(usable(F.col(vector_col)) & (F.size(vector_col) > 0))
               .select(F.struct(id_col, *keep).alias("kept"), _whole_numbers(F.col(vector_col)).alias("point")))
    kept = vectors.schema["kept"].dataType.simpleString()
    trees = staged(vectors.mapInArrow(_build, f"kept array<{kept}>, points array<binary>, orders array<binary>, nodes array<binary>"),
                   "cover_trees")
    first = vectors.orderBy(f"kept.{id_col}", "point").select("point").limit(ENTRIES).collect()
    width = len(first[0]["point"]) // PARTS if first else 0
    codebooks = np.array([row["point"] for row in first], np.float64).reshape(len(first), PARTS, width).transpose(1, 0, 2)
    names = [*[f"s{i}" for i in range(width)], "n"]
    for _ in range(ROUNDS if first else 0):
        sums = trees.select("points", "orders", "nodes").mapInArrow(
            _add_up(codebooks), "part long, entry long, " + ", ".join(f"{name} long" for name in names))
        codebooks = codebooks.copy()
        for row in sums.groupBy("part", "entry").agg(*[F.sum(name).alias(name) for name in names]).collect():
            codebooks[row["part"], row["entry"]] = [row[name] // row["n"] for name in names[:-1]]
    coded = trees.mapInArrow(_encode(codebooks), f"kept {kept}, code binary, error long")
    return coded.select("kept.*", "code", "error"), codebooks.astype(np.int64)


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code and error of every embedding, the error of all vectors with its label, and a
    digest of the codebooks."""
    coded, codebooks = compress_vectors(read_text_table(spark, tables_dir, "embeddings"), keep=("label",))
    coded = staged(coded, "vector_codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    # Labels are summed up before the join, so a common one is a single row there.
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
