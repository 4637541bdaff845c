"""Splitting texts into shards of nearly equal size, with equal texts in the same shard.

The groups of equal texts, in hash order, are cut into contiguous shards so that the largest
shard is as small as possible. The smallest feasible capacity is found by search: a capacity is
feasible if filling one shard after another with as many whole groups as fit needs no more than
the wanted number of shards.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import read_text_table, staged
from tessera.operators.ids import assign_row_ids
from tessera.session import shuffle_pieces

# Capacities tried in one pass over the group borders.
TRIED_AT_ONCE = 512


def _group_borders(rows: DataFrame) -> DataFrame:
    """One row per group in hash order: h1, h2 and the running totals ``bytes_upto`` and
    ``rows_upto``, which include the group."""
    groups = (rows.groupBy("h1", "h2").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
              .repartitionByRange(shuffle_pieces(rows.sparkSession), "h1", "h2").withColumn("piece", F.spark_partition_id()))
    groups = staged(groups, "text_groups")
    before = Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (groups.groupBy("piece").agg(F.sum("bytes").alias("b"), F.sum("rows").alias("r"))
               .select("piece", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("b", "r")]))
    upto = Window.partitionBy("piece").orderBy("h1", "h2").rowsBetween(Window.unboundedPreceding, 0)
    return staged(groups.join(F.broadcast(offsets), "piece").select(
        "h1", "h2", "bytes", (F.col("b") + F.sum("bytes").over(upto)).alias("bytes_upto"),
        (F.col("r") + F.sum("rows").over(upto)).alias("rows_upto")), "group_borders")


def _fill(borders: DataFrame, capacities: list[int], shards: int) -> list[list[int]]:
    """For each capacity, the running total at the end of each greedily filled shard.

    Each step fills one shard for all the capacities. It reads only the borders that some
    capacity may reach, and returns at most one of them for each capacity.
    """
    ends = [[0] for _ in capacities]
    for _ in range(shards):
        limits = [e[-1] + c for e, c in zip(ends, capacities)]
        steps = sorted(set(limits))
        given = F.split(F.lit(",".join(map(str, steps))), ",").cast("array<bigint>")
        near = borders.filter((F.col("bytes_upto") > min(e[-1] for e in ends)) & (F.col("bytes_upto") <= steps[-1]))
        below = F.size(F.filter(given, lambda limit: limit < F.col("bytes_upto")))
        found = {r["k"]: r["upto"] for r in near.groupBy(below.alias("k")).agg(F.max("bytes_upto").alias("upto")).collect()}
        reached = dict(zip(steps, accumulate((found.get(k, 0) for k in range(len(steps))), max)))
        for own, limit in zip(ends, limits):
            own.append(max(own[-1], reached[limit]))
    return [e[1:] for e in ends]


def smallest_capacity(borders: DataFrame, shards: int) -> tuple[int, list[int]]:
    """The smallest capacity that ``shards`` contiguous shards need, and where they end."""
    total, largest = borders.agg(F.max("bytes_upto"), F.max("bytes")).first()
    if total is None:
        return 0, [0] * shards
    low = max(largest, -(-total // shards))
    high = low + largest
    best = None
    while best is None or low < high:
        tried = sorted({low + (high - low) * k // TRIED_AT_ONCE for k in range(TRIED_AT_ONCE + 1)})
        for capacity, ends in zip(tried, _fill(borders, tried, shards)):
            if ends[-1] == total:
                best, high = ends, capacity
                break
            low = capacity + 1
    return high, best


def shard_texts(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                overhead: int = 8) -> DataFrame:
    """Assign every row a shard from 0 to ``shards`` - 1 and a gap-free slot in it.

    A row's size is the number of bytes of its text (none for a null) plus ``overhead``. Rows
    with equal texts, or without one, form a group and stay together, so one group that is
    larger than an even share makes its shard the largest. If groups are few, later shards may
    stay empty. Returns the id column, ``size``, ``text_crc32``, ``shard`` and ``slot``; other
    columns are ignored, and repeated or null ids are rows like any other.

    Texts themselves are read once and never moved; hashes and sizes are.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text_col).alias("h1"),
                       F.xxhash64(F.lit(1), text_col).alias("h2"))
    rows = assign_row_ids(rows, ["h1", "h2", "id"], "row")
    borders = _group_borders(rows)
    _, ends = smallest_capacity(borders, shards)
    # Of the last group in each shard: its hashes, which bound the shard's rows, and the rows so far.
    last = {r["bytes_upto"]: r for r in borders.filter(F.col("bytes_upto").isin(ends)).collect()}
    cuts = [last[end] for end in sorted(set(ends[:-1]) - {0, ends[-1]})]
    beyond = [(F.col("h1") > r["h1"]) | ((F.col("h1") == r["h1"]) & (F.col("h2") > r["h2"])) for r in cuts]
    shard = sum((b.cast("int") for b in beyond), F.lit(0))
    first = F.greatest(F.lit(0), F.lit(0), *[F.when(b, F.lit(r["rows_upto"])).otherwise(0) for b, r in zip(beyond, cuts)])
    return rows.select(F.col("id").alias(id_col), "size", "text_crc32", shard.alias("shard"),
                       (F.col("row") - first).cast("long").alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = shard_texts(read_text_table(spark, tables_dir, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
