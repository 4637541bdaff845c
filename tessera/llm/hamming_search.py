"""Exact nearest binary codes by multi-index hashing with growing radii.

A 64-bit code is cut into four segments. If two codes differ in at most 4r + 3 bits, some
segment differs in at most r. Searching all segments up to radius r therefore finds every code
within 4r + 3 bits, and the search ends once the k-th best verified distance is within that.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import read_text_table, staged

SEGMENTS, SEGMENT_BITS = 4, 16
# Codes and queries that one task searches at a time.
BLOCK_CODES, BLOCK_QUERIES = 16_384, 4_096
# Segment values by the number of bits set: XOR with them gives all values at that distance.
_BY_BITS = [np.flatnonzero(np.bitwise_count(np.arange(1 << SEGMENT_BITS)) == r) for r in range(SEGMENT_BITS + 1)]


def sign_code(vector: Column) -> Column:
    """The signs of up to 64 vector components as one 64-bit number."""
    bits = F.array_join(F.transform(vector, lambda x: F.when(x > 0, "1").otherwise("0")), "")
    return F.conv(bits, 2, -10).cast("long")


def nearest_in_block(codes: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query, the positions of all codes that are among its ``k`` nearest, ties included."""
    parts = codes.view(np.uint16).reshape(len(codes), SEGMENTS)
    order = np.argsort(parts, axis=0, kind="stable")
    begins = [np.searchsorted(parts[order[:, s], s], np.arange((1 << SEGMENT_BITS) + 1)) for s in range(SEGMENTS)]
    result = []
    for query, own in zip(queries, queries.view(np.uint16).reshape(len(queries), SEGMENTS)):
        seen = np.zeros(len(codes), bool)
        for radius, flips in enumerate(_BY_BITS):
            for s in range(SEGMENTS):
                values = flips ^ own[s]
                first, size = begins[s][values], begins[s][values + 1] - begins[s][values]
                first, size = first[size > 0], size[size > 0]
                inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                seen[order[np.repeat(first, size) + inside, s]] = True
            at = np.flatnonzero(seen)
            distance = np.bitwise_count(codes[at] ^ query)
            if len(at) >= k:
                farthest = np.partition(distance, k - 1)[k - 1]
                if farthest <= SEGMENTS * (radius + 1) - 1:
                    at = at[distance <= farthest]
                    break
        result.append(at)
    return result


def _search(k: int):
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query": [], "id": [], "distance": []})
        wanted = queries["query"].to_numpy(np.int64)
        codes, code_of = np.unique(rows["code"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
        found = nearest_in_block(codes, wanted.view(np.uint64), k)
        hits = pd.DataFrame({"query": np.repeat(wanted, [len(x) for x in found]), "at": np.concatenate(found)})
        other = hits["query"].to_numpy(np.int64).view(np.uint64)
        hits["distance"] = np.bitwise_count(codes[hits["at"]] ^ other).astype("int32")
        hits = hits.merge(pd.DataFrame({"at": code_of, "id": rows["id"]}), on="at")
        return hits.sort_values(["query", "distance", "id"]).groupby("query").head(k)[["query", "id", "distance"]]
    return run


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the smallest Hamming distance to each query, other than itself.

    Both tables have ``id`` and a 64-bit ``code``. Returns query_id, rank (from 1), id and
    distance; equal distances rank by id. Rows without an id or a code are left out, repeated
    rows count once, and a query has fewer results only if there are fewer rows.

    Of rows with one code only the first k + 1 can matter to any query, so a code shared by
    very many rows stays small. Queries and codes meet in blocks of bounded size, and the best
    of each block are merged.
    """
    rank = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    rows = staged(rows.select("id", "code").dropna().distinct().withColumn("n", rank).filter(F.col("n") <= k + 1).drop("n"), "codes")
    queries = staged(queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).dropna().distinct(), "queries")
    distinct = queries.select("query").distinct()
    code_blocks = 1 + rows.count() // BLOCK_CODES
    query_blocks = 1 + distinct.count() // BLOCK_QUERIES

    def spread(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    left = distinct.select("query", F.pmod(F.xxhash64("query"), F.lit(query_blocks)).cast("int").alias("a"), spread(code_blocks).alias("b"))
    right = rows.select("id", "code", spread(query_blocks).alias("a"), F.pmod(F.xxhash64("code"), F.lit(code_blocks)).cast("int").alias("b"))
    kind = rows.schema["id"].dataType.simpleString()
    found = (left.groupBy("a", "b").cogroup(right.groupBy("a", "b"))
             .applyInPandas(_search(k + 1), f"query long, id {kind}, distance int"))
    best = F.row_number().over(Window.partitionBy("query").orderBy("distance", "id"))
    found = found.withColumn("n", best).filter(F.col("n") <= k + 1).drop("n")
    own = F.row_number().over(Window.partitionBy("query_id", "query").orderBy("distance", "id"))
    return (queries.join(found, "query").filter("id <> query_id").withColumn("rank", own).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "distance"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors, by sign codes, of every vector whose id is divisible by 50."""
    codes = read_text_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.filter("id % 50 = 0"))
