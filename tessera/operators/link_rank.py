"""Long-run share of visits per page of readers who follow weighted links.

A reader follows a link with a fixed probability and otherwise jumps to any page. All pages
receive equally many jumps, also those of readers who get stuck on a page without links. So a
page's score is in proportion to its visits per jump into each page:

    visits = 1 + follow * (visits to the pages before it, each times the link's share)

which is a sum of terms, one for each number of links followed since the last jump. Terms are
added until the rest is proved to be too small to matter. Only pages that lead on take part in
the rounds; pages where readers end up get their visits in one last step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tessera.operators.ids import assign_row_ids
from tessera.session import delete_at_exit, delete_own_folder, job_folder, new_run_id, stage_table


def _error_bound(largest: float, shrinks_to: float, largest_share: float) -> float:
    """How much visits can still grow, relative to their final number.

    What a term adds later is linear in it. A term of at most x everywhere adds no more than x
    times all visits. And if every page's term is at most r < 1 times its last one, terms go on
    to shrink at least as fast, and all later ones add at most r / (1 - r) times the last term.
    """
    by_size = largest
    by_ratio = largest_share * shrinks_to / (1 - shrinks_to) if shrinks_to < 1 else float("inf")
    return min(by_size, by_ratio)


def link_scores(links: DataFrame, follow: float = 0.85, max_error: float = 0.005) -> DataFrame:
    """Score every page of the links (source, target, weight): page, score and weight_in.

    Readers choose among a page's links in proportion to their weights. Scores are positive, sum
    to 1 and lie within about ``max_error`` of the exact ones, relative to each score. Repeated
    links add up; a link without a positive weight is never followed, but its pages count.

    Links into a page are combined before each shuffle, so a page that very many link to is a few
    rows per task. Rounds exchange numbered pages instead of titles, and each round is written to
    the shared folder, where a later one takes up after a lost executor.
    """
    spark = links.sparkSession
    links = stage_table(links.groupBy("source", "target").agg(F.sum("weight").alias("weight")), "links")
    ends = links.select(F.inline(F.array(F.struct(F.col("source").alias("page"), F.lit(0).cast("long").alias("weight")),
                                         F.struct(F.col("target").alias("page"), F.col("weight")))))
    pages = assign_row_ids(ends.groupBy("page").agg(F.sum("weight").alias("weight_in")), ["page"])

    followed = links.filter("weight > 0")
    leaving = followed.groupBy("source").agg(F.sum("weight").alias("_all"))
    number = pages.select("page", "id")
    shares = (followed.join(leaving, "source").select("source", "target", (follow * F.col("weight") / F.col("_all")).alias("share"))
              .join(number.toDF("source", "from"), "source").join(number.toDF("target", "to"), "target")
              .select("from", "to", "share"))
    shares = stage_table(shares, "link_shares")
    leading_on = stage_table(shares.select(F.col("from").alias("id")).distinct(), "leading_pages")
    inner = stage_table(shares.join(leading_on.withColumnRenamed("id", "to"), "to", "left_semi"), "inner_links")

    folder = job_folder(spark, "link_rank", new_run_id())
    delete_at_exit(spark, folder)
    # Visits so far and the last term, for pages that lead on. The first term is the jump itself.
    state, step = leading_on.select("id", F.lit(1.0).alias("visits"), F.lit(1.0).alias("term")), 0
    error = 1.0
    while error > max_error:
        arriving = (inner.join(state.select(F.col("id").alias("from"), "term"), "from")
                    .groupBy(F.col("to").alias("id")).agg(F.sum(F.col("term") * F.col("share")).alias("_next")))
        after = state.join(arriving, "id", "left").withColumn("_next", F.coalesce("_next", F.lit(0.0)))
        after = after.select("id", (F.col("visits") + F.col("_next")).alias("visits"), F.col("_next").alias("term"),
                             F.when(F.col("term") > 0, F.col("_next") / F.col("term")).when(F.col("_next") > 0, 1.0)
                             .otherwise(0.0).alias("_ratio"))
        seen = Observation()
        path = f"{folder}/{step}"
        after.observe(seen, F.max("term").alias("term"), F.max("_ratio").alias("ratio"),
                      F.max(F.col("term") / F.col("visits")).alias("share")).drop("_ratio").write.parquet(path)
        state = spark.read.schema("id long, visits double, term double").parquet(path)
        if step:
            delete_own_folder(spark, f"{folder}/{step - 1}")
        step += 1
        error = _error_bound(*[seen.get[name] or 0.0 for name in ("term", "ratio", "share")])

    arriving = (shares.join(state.select(F.col("id").alias("from"), "visits"), "from")
                .groupBy(F.col("to").alias("id")).agg(F.sum(F.col("visits") * F.col("share")).alias("_linked")))
    visits = stage_table(pages.join(arriving, "id", "left")
                         .select("page", (1 + F.coalesce("_linked", F.lit(0.0))).alias("visits"), "weight_in"), "page_visits")
    total = visits.agg(F.sum("visits")).first()[0] or 1.0
    return visits.select("page", (F.col("visits") / F.lit(total)).alias("score"), "weight_in")
