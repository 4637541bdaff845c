"""Clickstream: page-to-page click counts -> top referrers, category totals, link export.

The clickstream is skewed (one page draws several percent of rows). Reports
aggregate with map-side combining, and the top-referrer lookup joins the
clicks to a one-row table, which is broadcast, so the hot page never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.link_rank import link_scores
from tessera.session import folder_key, job_folder
from tessera.sources.delivered import read_delivered
from tessera.sources.schemas import CLICKSTREAM
from tessera.sources.tables import read_table

LINK_SCHEMA = "source_page string, target_page string, click_count bigint"


def most_clicked_page(clicks: DataFrame) -> DataFrame:
    """One row: the resource with the largest click total (smallest title on ties)."""
    totals = clicks.groupBy("resource").agg(F.sum("click_count").alias("_total"))
    return (totals.orderBy(F.col("_total").desc(), F.col("resource").asc()).limit(1)
            .select(F.col("resource").alias("_target")))


def top_referrers(clicks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heaviest rows into the most-clicked page (rows are not summed)."""
    target = most_clicked_page(clicks)
    rows = clicks.join(F.broadcast(target), clicks["resource"] == target["_target"])
    order = [F.col("click_count").desc(), F.col("referrer").asc(), F.col("link_category").asc(),
             F.col("language_code").asc()]
    top = rows.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "referrer",
                      "resource", "link_category", "language_code", "click_count")


def clicks_by_category(clicks: DataFrame) -> DataFrame:
    """Total clicks per link category."""
    return clicks.groupBy("link_category").agg(F.sum("click_count").alias("clicks"))


def internal_links(clicks: DataFrame) -> DataFrame:
    """Page-to-page edges: rows whose category is exactly 'link'; repeats stay."""
    return clicks.filter(F.col("link_category") == "link").select(
        F.col("referrer").alias("source_page"), F.col("resource").alias("target_page"),
        "click_count")


def export_internal_links(spark: SparkSession, clicks: DataFrame, target: str) -> DataFrame:
    """Write the internal links as headerless CSV and as Parquet (each replacing earlier
    output) and return the Parquet copy. Fields with commas or quotes are quoted, and
    quotes doubled, so titles read back unchanged (``read_internal_links_csv``)."""
    target = target.rstrip("/")
    links = internal_links(clicks)
    links.write.mode("overwrite").option("header", False).option("quote", '"') \
        .option("escape", '"').option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(f"{target}/csv")
    links.write.mode("overwrite").parquet(f"{target}/parquet")
    return spark.read.parquet(f"{target}/parquet")


def read_internal_links_csv(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(LINK_SCHEMA).option("header", False).option("quote", '"')
            .option("escape", '"').option("multiLine", True).csv(path))


def top_search_landing_pages(clicks: DataFrame, k: int = 10) -> DataFrame:
    """Per language, the ``k`` pages with most clicks from search engines.

    The rank filter lets Spark keep only the top rows per language on each
    partition before the shuffle (window group limit).
    """
    per = (clicks.filter(F.col("referrer") == "other-search")
           .groupBy("language_code", "resource").agg(F.sum("click_count").alias("search_clicks")))
    w = Window.partitionBy("language_code").orderBy(F.col("search_clicks").desc(),
                                                    F.col("resource").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("language_code", "rank", "resource", "search_clicks")


def _clicks(spark, tables_dir):
    return read_table(spark, tables_dir, "clickstream")


def top_referrers_job(spark, tables_dir):
    return top_referrers(_clicks(spark, tables_dir))


def clicks_by_category_job(spark, tables_dir):
    return clicks_by_category(_clicks(spark, tables_dir))


def export_internal_links_job(spark, tables_dir):
    target = job_folder(spark, "internal_links", folder_key(tables_dir))
    return export_internal_links(spark, _clicks(spark, tables_dir), target)


def top_search_landing_pages_job(spark, tables_dir):
    return top_search_landing_pages(_clicks(spark, tables_dir))


def clicks_language_mix(clicks: DataFrame) -> DataFrame:
    """For each page, most-clicked first, the share of its clicks from each language edition.

    Clicks are summed per page and language first; the pages' totals come from those sums, so
    a page with very many edges is a few rows by then.
    """
    per_language = clicks.groupBy("resource", "language_code").agg(F.sum("click_count").alias("clicks"))
    page = Window.partitionBy("resource")
    return (per_language.withColumn("page_clicks", F.sum("clicks").over(page))
            .withColumn("share", F.try_divide(F.col("clicks").cast("double"), F.col("page_clicks")))
            .orderBy(F.col("page_clicks").desc(), "resource", F.col("clicks").desc(), "language_code")
            .select("resource", "language_code", "clicks", "page_clicks", "share"))


def clicks_language_mix_job(spark, tables_dir):
    return clicks_language_mix(read_table(spark, tables_dir, "clickstream"))


def page_link_rank(clicks: DataFrame) -> DataFrame:
    """Each page's long-run share of visits by readers who follow internal links by their clicks,
    or jump to any page in 15% of their steps and wherever there is nothing to follow."""
    links = clicks.filter(F.col("link_category") == "link").select(
        F.col("referrer").alias("source"), F.col("resource").alias("target"), F.col("click_count").alias("weight"))
    return link_scores(links).withColumnRenamed("weight_in", "clicks_in")


def page_link_rank_job(spark, tables_dir):
    return page_link_rank(_clicks(spark, tables_dir))


def import_click_dump(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """The edges of a monthly click dump: tab-separated files with a header line each.

    Titles may hold any letter but tabs and line feeds; quotes and backslashes mean nothing. The
    table is stored below ``target``, replacing earlier output.
    """
    edges = read_delivered(spark, folder, CLICKSTREAM, sep="\t", quoted=False).select(
        F.col("referrer").alias("source_page"), F.col("resource").alias("target_page"), "link_category", "click_count")
    edges.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
