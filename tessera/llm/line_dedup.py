"""Removal of repeated lines by an exact set-similarity join over the lines of all documents.

The tokens of a line are its shingles of five words. In any fixed order, two lines with a Jaccard
similarity of at least ``similarity`` must share one of the first tokens of either. In the order of
hashes, that leaves the few lines that can have a similar one. Those are joined by their first
tokens in the order of rarity. The sizes of the sets and the position of the shared token rule out
most pairs, and the rest are verified on the full sets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import bind
from tessera.llm.tables import broadcast_if_small, read_text_table, staged, staged_for_now

# Besides the space and the line feed, these separate words.
OTHER_SPACES = r"[\x09\x0B-\x0D]"
RARITY_BUCKETS = 1 << 16
MAX_BROADCAST_LINES = 2_000_000
# Room for the lines of one document when a line's place in the corpus is one number.
LINES_PER_DOCUMENT = 1 << 32


def _shingles(words: Column, size: int) -> Column:
    """Hashes of the shingles of ``size`` words, from the hashes of the words; of the whole sequence if it is shorter."""
    # The last ones lack words and are cut off.
    every = F.transform(words, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, size)]))
    return F.when(F.size(words) >= size, F.slice(every, F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(0)))).otherwise(
        F.array(F.xxhash64(words)))


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that has words: id, pos and the line in lower case, with spaces between words."""
    text = F.regexp_replace(F.lower("text"), OTHER_SPACES, " ")
    return (docs.filter("id is not null").select("id", F.posexplode(F.split(text, "\n")).alias("pos", "line"))
            .filter(F.trim("line") != ""))


def _words() -> Column:
    """Hashes of the words of a line."""
    return F.transform(F.array_remove(F.split("line", " "), ""), lambda word: F.xxhash64(word))


def _place() -> Column:
    """A line's place in the corpus, in the order of ids and lines."""
    return (F.col("id").cast("decimal(38,0)") * F.lit(LINES_PER_DOCUMENT) + F.col("pos")).cast("decimal(38,0)")


def _prefix(tokens: Column, similarity: float) -> Column:
    """So many of the first ``tokens`` that two similar lines share one of them, if the tokens of
    both are in the same order."""
    size = F.size(tokens)
    return F.slice(tokens, F.lit(1), size - F.ceil(size * F.lit(similarity) - 1e-9).cast("int") + 1)


def _bucket(token: Column) -> Column:
    return F.pmod(token, F.lit(RARITY_BUCKETS)).cast("int")


def _by_rarity(sets: DataFrame) -> Column:
    """The ``tokens`` of a line, rare ones first. A table of fixed size has a number for each
    bucket of hashes: the logarithm of how often they occur in ``sets``. It takes the place of a
    hash's first byte, so that plain numbers sort by it."""
    counts = sets.select(F.explode("tokens").alias("t")).groupBy(_bucket(F.col("t")).alias("b")).count().collect()
    table = np.zeros(RARITY_BUCKETS, np.uint8)
    for row in counts:
        table[row["b"]] = min(127, int(3 * np.log2(1 + row["count"])))
    # As one text, which Spark turns into an array once, when it plans the query.
    classes = F.split(F.lit(",".join(map(str, table.tolist()))), ",").cast("array<bigint>")
    return F.sort_array(F.transform("tokens", lambda t: F.shiftleft(F.get(classes, _bucket(t)), 56).bitwiseOR(F.shiftrightunsigned(t, 8))))


def repeated_lines(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Find the lines (id, pos) that are similar to an earlier line, in the order of ids and
    lines. ``docs`` has a whole number ``id`` and a ``text``."""
    def parts(line_words: Column) -> Column:
        return F.struct(F.xxhash64(line_words).alias("h1"), F.xxhash64(F.lit(1), line_words).alias("h2"),
                        _shingles(line_words, words).alias("tokens"))

    lines = _lines(docs).select("id", "pos", bind(_words(), parts).alias("line")).select(
        "id", "pos", "line.h1", "line.h2", F.sort_array(F.array_distinct("line.tokens")).alias("tokens"))
    lines = lines.select("id", "pos", "h1", "h2", _prefix(F.col("tokens"), similarity).alias("prefix"))
    with staged_for_now(lines, "lines") as lines:
        # Equal lines: all but the first go.
        firsts = staged(lines.groupBy("h1", "h2").agg(F.min(_place()).alias("first"), F.count("*").alias("lines"))
                        .filter("lines > 1").drop("lines"), "first_lines")
        equal = staged(lines.select("id", "pos", "h1", "h2").join(broadcast_if_small(firsts, MAX_BROADCAST_LINES), ["h1", "h2"])
                       .filter(_place() > F.col("first")).select("id", "pos"), "equal_lines")

        # Only lines that share a first token with a different line can be similar to any.
        posts = lines.select("id", "pos", "h1", "h2", F.explode("prefix").alias("t"))
        half = F.shiftright("h1", 32).cast("int")
        shared = staged(posts.groupBy("t").agg(F.min(half).alias("a"), F.max(half).alias("b")).filter("a <> b").select("t"), "shared_tokens")
        places = staged(posts.join(broadcast_if_small(shared, MAX_BROADCAST_LINES), "t", "left_semi")
                        .groupBy("h1", "h2").agg(F.min(F.struct("id", "pos")).alias("at")).select("at.*"), "places")

    sets = (_lines(docs).join(broadcast_if_small(places, MAX_BROADCAST_LINES), ["id", "pos"], "left_semi")
            .select(_place().alias("at"), bind(_words(), lambda line_words: _shingles(line_words, words)).alias("tokens"))
            .select("at", F.array_distinct("tokens").alias("tokens")))
    with staged_for_now(sets, "line_sets") as sets:
        near = staged(_similar_lines(sets, similarity), "similar_lines")
    return equal.union(near.select(F.floor(F.col("at") / F.lit(LINES_PER_DOCUMENT)).cast("long"),
                                   F.pmod("at", F.lit(LINES_PER_DOCUMENT)).cast("int")))


def _similar_lines(sets: DataFrame, similarity: float) -> DataFrame:
    """The places ``at`` of lines whose ``tokens`` are similar to those of an earlier line. Rare
    tokens come first here, so that a passage of many lines joins few of them."""
    posts = staged(sets.select("at", F.size("tokens").alias("n"), _by_rarity(sets).alias("tokens"))
                   .select("at", "n", F.posexplode(_prefix(F.col("tokens"), similarity)).alias("k", "t")), "posts")
    shared = staged(posts.groupBy("t").count().filter("count > 1").select("t"), "shared_rare_tokens")
    posts = staged(posts.join(broadcast_if_small(shared, MAX_BROADCAST_LINES), "t"), "shared_posts")

    def similar(pairs: DataFrame) -> DataFrame:
        """Of pairs (at, earlier), the places whose full sets are similar."""
        pairs = staged(pairs.distinct(), "line_pairs")
        places = staged(pairs.select("at").union(pairs.select("earlier")).distinct(), "paired_places")
        paired = sets.join(broadcast_if_small(places, MAX_BROADCAST_LINES), "at", "left_semi")
        own = paired.select("at", F.col("tokens").alias("_a"))
        other = paired.select(F.col("at").alias("earlier"), F.col("tokens").alias("_b"))
        both = F.size(F.array_intersect("_a", "_b"))
        return (pairs.join(own, "at").join(other, "earlier")
                .filter(both >= (F.size("_a") + F.size("_b") - both) * F.lit(similarity) - 1e-9).select("at").distinct())

    # At the first token that two similar lines share, enough others must follow in both.
    enough = F.least(F.col("n") - F.col("k"), F.col("m") - F.col("j")) >= (
        (F.col("n") + F.col("m")) * F.lit(similarity / (1 + similarity)) - 1e-9)
    other = (F.col("at").alias("earlier"), F.col("n").alias("m"), F.col("k").alias("j"))
    # The first line of each posting list settles most of a large group of similar lines.
    heads = posts.groupBy("t").agg(F.min(F.struct(*other)).alias("head")).select("t", "head.*")
    found = staged(similar(posts.join(heads, "t").filter((F.col("at") > F.col("earlier")) & enough).select("at", "earlier")),
                   "similar_to_first")
    left = posts.join(found, "at", "left_anti")
    return found.union(similar(left.join(posts.select("t", *other), "t")
                               .filter((F.col("at") > F.col("earlier")) & enough).select("at", "earlier")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                        similarity: float = 0.8) -> DataFrame:
    """Remove from every text the lines that are similar to an earlier line of any document.

    Returns the input's rows and columns with the shortened text, ``n_lines`` (lines before)
    and ``n_removed``, which replace input columns of those names. Lines are compared in lower case, on what the input holds, not on what
    is left of it. Lines without words stay. A null text stays null, with no lines. Ids are
    whole numbers; a row without one keeps its text, and rows with the same id count as one
    document, so their lines don't remove each other at the same position.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    gone = repeated_lines(rows, words, similarity).groupBy("id").agg(F.collect_set("pos").alias("_gone"))
    every = F.split(text_col, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), "_gone")
    shorter = bind(every, lambda lines: F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    joined = docs.join(gone.withColumnRenamed("id", "_id"), F.col(id_col) == F.col("_id"), "left")
    return joined.select(
        *[F.when(F.col("_gone").isNull(), F.col(c)).otherwise(shorter).alias(c) if c == text_col else F.col(c)
          for c in docs.columns if c not in ("n_lines", "n_removed")],
        F.when(F.col(text_col).isNull(), 0).otherwise(F.size(every)).alias("n_lines"),
        F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).alias("n_removed"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document, or its own text, already has."""
    docs = read_text_table(spark, tables_dir, "documents")
    return drop_repeated_lines(docs).select("doc_id", "text", "n_lines", "n_removed")
