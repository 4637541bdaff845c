"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

Every text becomes a signature: for each of ``coordinates`` hash functions the smallest hash
of its word shingles. Two texts agree in a coordinate with a probability equal to the Jaccard
similarity of their shingle sets, so similar texts agree in at least ``least_matches`` of
them. Candidates come from posting each text under its coordinate-value pairs, agreements are
counted on the signatures, and every remaining pair is confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import hashlib
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.graph import components
from tessera.llm.tables import broadcast_if_small, read_text_table, staged
from tessera.llm.words import mix, shingle_sets

MAX_BROADCAST_IDS = 4_000_000


def least_matches(coordinates: int, similarity: float, miss: float = 1e-6) -> int:
    """Agreeing coordinates to ask for, so that a pair at ``similarity`` falls short with a
    probability of at most ``miss``."""
    below = 0.0
    for t in range(coordinates + 1):
        below += math.comb(coordinates, t) * similarity ** t * (1 - similarity) ** (coordinates - t)
        if below > miss:
            return max(1, t)
    return coordinates


def _signatures(words: int, coordinates: int):
    factors = mix(np.arange(1, coordinates + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for own in shingle_sets(batch.column("text"), words):
                sizes.append(len(own))
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                if len(own):
                    least = np.full(coordinates, ~np.uint64(0))
                    for part in np.array_split(own, 1 + len(own) // 4096):
                        np.minimum(least, (part[:, None] * factors).min(axis=0), out=least)
                    signatures.append((least >> np.uint64(32)).astype(np.uint32).view(np.int32))
                else:
                    signatures.append(None)
            yield pa.record_batch([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                   pa.array(signatures, pa.list_(pa.int32()))],
                                  names=["id", "n_shingles", "digest", "signature"])
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id")
            for at in range(0, len(ids), 256):
                part = batch.slice(at, 256)
                own = [x.view(np.int64) for x in shingle_sets(part.column("text"), words)]
                yield pa.record_batch([part.column("id"), pa.array(own, pa.list_(pa.int64()))], names=["id", "shingles"])
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full sets have at least ``similarity``."""
    a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("_a"))
    b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("_b"))
    both = F.size(F.array_intersect("_a", "_b"))
    percent = F.lit(round(similarity * 100))
    return (pairs.join(a, "a").join(b, "b")
            .filter(both * 100 >= (F.size("_a") + F.size("_b") - both) * percent).select("a", "b"))


def _pairs_between(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of different components whose sets (id, component, shingles) may be similar.

    Each set is posted under its rarest shingles, as many as two similar sets can't both miss.
    A pair meets at the first shingle that the two have in common there, and only if enough
    shingles follow it. In each posting list the members outside the list's largest component
    are compared with the others; members of one component never are.
    """
    each = sets.select("id", F.explode("shingles").alias("token"))
    counts = each.groupBy("token").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    size = F.size("shingles")
    posted = (each.join(counts, "token").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("shared"))
              .join(sets.select("id", "component", size.alias("size")), "id")
              .withColumn("alone", F.col("size") - F.size("shared"))
              .withColumn("posts", F.col("size") - F.ceil(F.col("size") * F.lit(similarity) - 1e-9) + 1 - F.col("alone"))
              .filter("posts > 0")
              .withColumn("prefix", F.slice("shared.token", F.lit(1), F.greatest(F.col("posts"), F.lit(0)).cast("int")))
              .select("id", "component", "size", "alone", "prefix", F.posexplode("prefix").alias("k", "token"))
              .select("id", "component", "size", "token", F.slice("prefix", F.lit(1), F.col("k")).alias("before"),
                      (F.col("size") - F.col("alone") - F.col("k")).alias("left")))
    posted = staged(posted, "rare_shingles")
    parts = posted.groupBy("token", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = (parts.groupBy("token").agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                                          F.count(F.lit(1)).alias("parts")).filter("parts > 1").drop("parts"))
    lists = posted.join(largest, "token")
    minor = lists.filter("component <> largest").select("token", *[F.col(c).alias(f"_{c}") for c in posted.columns if c != "token"])
    enough = F.least("left", "_left") >= (F.col("size") + F.col("_size")) * F.lit(similarity / (1 + similarity)) - 1e-9
    return (minor.join(lists, "token")
            .filter((F.col("component") != F.col("_component")) & ((F.col("component") == F.col("largest")) | (F.col("_id") > F.col("id"))))
            .filter(enough & ~F.arrays_overlap("before", "_before"))
            .select(F.col("_id").alias("a"), F.col("id").alias("b")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    similarity: float = 0.8, coordinates: int = 32) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Returns one row per input row: the id column, ``n_shingles``, ``component_id`` (the
    smallest id reachable over such links) and ``kept`` (true for that document).

    * Texts with equal shingle sets are one node from the start, however many there are.
    * Only coordinate-value pairs that occur twice are posted, each text under its rarest
      ones: with m shared pairs and t asked for, two similar texts must meet in the first
      m - t + 1. The longer posting lists are skipped and only counted for candidates.
    * Each member of a posting list is first compared with the list's smallest id, which
      joins up a group of copies in linear work. Documents that met others of a different
      component are then compared by an exact prefix join on their full sets, so no link
      between components is lost.

    A text with fewer words has one shingle; one that is null or has no words has none and
    is linked with nothing. Rows with the same id count as one document; rows with a null id
    are kept and linked with nothing. Other columns are ignored.
    """
    least = least_matches(coordinates, similarity)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    all_texts = staged(texts.mapInArrow(
        _signatures(words, coordinates),
        f"id {texts.schema['id'].dataType.simpleString()}, n_shingles long, digest binary, signature array<int>"),
        "signatures")
    known = all_texts.filter("id is not null and digest is not null")
    nodes = known.groupBy("digest").agg(F.min("id").alias("id"))
    signatures = known.select("id", "digest", "signature").join(nodes, ["id", "digest"], "left_semi")

    posted = signatures.select("id", F.posexplode("signature").alias("k", "v")).select(
        "id", (F.col("k").cast("long") * (1 << 32) + F.col("v")).alias("token"))
    counts = posted.groupBy("token").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    rare = F.sort_array(F.collect_list(F.struct("n", "token")))
    postings = staged(posted.join(counts, "token").groupBy("id").agg(rare.alias("shared"))
                      .filter(F.size("shared") >= least)
                      .select("id", F.explode(F.slice("shared", F.lit(1), F.size("shared") - (least - 1))).alias("s"))
                      .select("id", "s.token"), "postings")

    ids = broadcast_if_small(postings.select("id").distinct(), MAX_BROADCAST_IDS)
    sets = staged(texts.join(ids, "id", "left_semi").mapInArrow(
        _sets(words), f"id {texts.schema['id'].dataType.simpleString()}, shingles array<long>"), "shingle_sets")
    signatures = signatures.join(ids, "id", "left_semi")

    def agreeing(pairs: DataFrame) -> DataFrame:
        a = signatures.select(F.col("id").alias("a"), F.col("signature").alias("_a"))
        b = signatures.select(F.col("id").alias("b"), F.col("signature").alias("_b"))
        same = F.size(F.filter(F.zip_with("_a", "_b", lambda x, y: x == y), lambda x: x))
        return pairs.distinct().join(a, "a").join(b, "b").filter(same >= least).select("a", "b").distinct()

    hubs = postings.groupBy("token").agg(F.min("id").alias("b"))
    stars = postings.join(hubs, "token").filter("id <> b").select(F.col("id").alias("a"), "b")
    links = staged(_confirmed(agreeing(stars), sets, similarity), "star_links")
    joined = components(links)

    component = F.coalesce("component", "id")
    labelled = postings.join(joined, F.col("id") == F.col("node"), "left").select("token", "id", component.alias("c"))
    undecided = labelled.groupBy("token").agg(F.min("c").alias("m"), F.max("c").alias("n")).filter("m <> n")
    rest = staged(postings.join(undecided, "token").select("id").distinct(), "undecided")
    rest = rest.join(joined, F.col("id") == F.col("node"), "left").select("id", component.alias("component"))
    more = staged(_confirmed(_pairs_between(rest.join(sets, "id"), similarity), sets, similarity), "rest_links")
    if more.isEmpty():
        final = joined
    else:
        stars = joined.select(F.col("node").alias("a"), F.col("component").alias("b"))
        final = components(stars.union(more))

    node_of = (nodes.select("digest", F.col("id").alias("node")).join(final, "node", "left")
               .select("digest", F.coalesce("component", "node").alias("component")))
    same = F.coalesce(F.col("component"), F.col("id"))
    return (all_texts.select("id", "n_shingles", "digest").join(node_of, "digest", "left")
            .select(F.col("id").alias(id_col), "n_shingles", same.alias("component_id"),
                    F.coalesce(F.col("id") == same, F.lit(True)).alias("kept")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` over shingles of four words."""
    return near_duplicates(read_text_table(spark, tables_dir, "documents"), words=4)
