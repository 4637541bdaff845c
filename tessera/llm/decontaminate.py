"""Finding benchmark passages in documents by a prefix-filtered set join.

Each benchmark item is cut into windows of ``window`` words. A document holds a window only if
it holds every shingle of it, so also its rarest one: only that necessary prefix is joined. A
match must leave room for the whole window, and is then verified shingle by shingle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.columns import bind, gram_starts
from tessera.llm.tables import broadcast_if_small, read_text_table, staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Digits, the letters a to z and everything beyond ASCII make up words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_BROADCAST_SHINGLES = 1_000_000


def words_of(text: Column) -> Column:
    """The words of a text, with A to Z in lower case."""
    return F.filter(F.split(F.translate(text, UPPER, LOWER), BETWEEN_WORDS), lambda w: w != "")


def grams(words: Column, size: int) -> Column:
    """Every run of ``size`` words as one string."""
    return F.transform(gram_starts(words, size), lambda i: F.concat_ws(" ", *[F.get(words, i + k) for k in range(size)]))


def _item_grams(items: DataFrame, window: int, shingle: int) -> DataFrame:
    """One row per shingle of an item: item, t (which of the texts under that id), q (its
    position), gram, and the text's number of words ``m``. A text with fewer words than a
    shingle is a shingle of its own."""
    words = items.select("item", F.xxhash64("text").alias("t"), words_of(F.col("text")).alias("words"))
    words = staged(words.withColumn("m", F.size("words")).filter("m > 0"), "items")
    parts = []
    for size in range(1, shingle + 1):
        own = F.col("m") == size if size < shingle else F.col("m") >= size
        parts.append(words.filter(own).select("item", "t", "m", F.posexplode(grams(F.col("words"), size)).alias("q", "gram")))
    return staged(reduce(DataFrame.union, parts).withColumn("window", F.least("m", F.lit(window)))
                  .withColumn("size", F.least("m", F.lit(shingle))).distinct(), "item_shingles")


def benchmark_overlap(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", window: int = 13,
                      shingle: int = 5) -> DataFrame:
    """Find every occurrence of ``window`` consecutive words of a benchmark item in a document.

    An item with fewer words counts as one window; one without words matches nothing. Returns
    one row per document: the id column, ``n_words``, ``n_hit`` (words inside any occurrence)
    and ``items`` (the ids of the items found, as sorted distinct strings). A null text has no
    words. Repeated rows get equal results, and items that share an id count as one. Other
    columns are ignored.

    Documents are read in one pass that keeps only shingles found in the benchmark, which is
    broadcast while it is small. Everything after works on those matches.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("h", F.xxhash64("text"))
    known = _item_grams(items.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
                        .filter("item is not null"), window, shingle)
    sizes = [r["size"] for r in known.select("size").distinct().collect()]
    vocabulary = broadcast_if_small(known.select("gram").distinct(), MAX_BROADCAST_SHINGLES)

    def found(size: int) -> DataFrame:
        parts = bind(words_of(F.col("text")), lambda w: grams(w, size))
        return (rows.select("id", "h", F.posexplode(parts).alias("p", "gram")).join(vocabulary, "gram"))

    empty = rows.limit(0).select("id", "h", F.lit(0).alias("p"), F.lit("").alias("gram")).select("gram", "id", "h", "p")
    hits = staged(reduce(DataFrame.union, [found(size) for size in sizes], empty), "benchmark_hits")

    # The necessary prefix of a window of shingles that must all occur: the rarest of them.
    rarity = hits.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    windows = known.join(rarity, "gram").select(
        "item", "t", "m", "window", "size", "q", "gram", "n",
        F.explode(F.sequence(F.greatest(F.lit(0), F.col("q") + F.col("size") - F.col("window")),
                             F.least(F.col("q"), F.col("m") - F.col("window")))).alias("start"))
    needed = F.col("window") - F.col("size") + 1
    rarest = (windows.groupBy("item", "t", "start", "window", "size")
              .agg(F.min(F.struct("n", "gram", "q")).alias("r"), F.count_distinct("q").alias("present"))
              .filter(F.col("present") == needed).select("item", "t", "r.gram", "r.q", (F.col("r.q") - F.col("start")).alias("before"))
              .groupBy("item", "t", "gram", "q").agg(F.min("before").alias("before")))
    rarest = broadcast_if_small(staged(rarest, "rarest_shingles"), MAX_BROADCAST_SHINGLES)
    diagonal = (F.col("p") - F.col("q")).alias("d")
    candidates = hits.join(rarest, "gram").filter("p >= before").select("id", "h", "item", "t", diagonal).distinct()

    # A window occurs where its shingles follow each other in the document as in the item. Each
    # position counts once, also if the document stands in several rows.
    followed = (hits.join(broadcast_if_small(known, MAX_BROADCAST_SHINGLES), "gram")
                .select("id", "h", "item", "t", diagonal, "p", "size", needed.alias("needed")))
    same = [followed[c].eqNullSafe(candidates[c]) for c in ("id", "h", "item", "t", "d")]
    followed = followed.join(candidates, same, "left_semi").distinct()
    run = F.col("p") - F.row_number().over(Window.partitionBy("id", "h", "item", "t", "d").orderBy("p"))
    spans = (followed.withColumn("run", run).groupBy("id", "h", "item", "t", "d", "run", "size", "needed")
             .agg(F.min("p").alias("first"), (F.max("p") + F.col("size")).alias("last"), F.count(F.lit(1)).alias("n"))
             .filter("n >= needed"))
    earlier = Window.partitionBy("id", "h").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("last").over(earlier), F.lit(0))
    result = (spans.withColumn("new", F.greatest(F.col("last") - F.greatest("first", covered), F.lit(0)))
              .groupBy("id", "h").agg(F.sum("new").alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items")))

    sized = rows.select(F.col("id").alias("_id"), F.col("h").alias("_h"),
                        F.when(F.col("text").isNull(), 0).otherwise(F.size(words_of(F.col("text")))).cast("long").alias("n_words"))
    return (sized.join(result, F.col("_id").eqNullSafe(F.col("id")) & (F.col("_h") == F.col("h")), "left")
            .select(F.col("_id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def contaminated(words_per_hit: int = 20) -> Column:
    """True if benchmarks cover any word, and at least one in ``words_per_hit``."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * F.lit(words_per_hit) >= F.col("n_words"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document; a twentieth of its words makes it contaminated."""
    found = benchmark_overlap(read_text_table(spark, tables_dir, "documents"), read_text_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))
