"""Census cleaning: sharded county rows with formatted text -> typed, deduplicated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import parse_currency, parse_percent, split_suffixed_counts
from tessera.operators.profiling import histogram
from tessera.sources.tables import read_table

RACES = ["hispanic", "white", "black", "native", "asian", "pacific"]

# Layout of one census CSV shard: a row-index column with a blank header, then the
# county fields as text. Columns are bound by position, so header spelling (and a
# byte-order mark before it) does not matter.
SHARD_SCHEMA = ("shard_index int, area string, total_pop bigint, hispanic string, white string, "
                "black string, native string, asian string, pacific string, income string, "
                "gender_pop string")


def read_census_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read every CSV shard under ``path`` (a folder or glob) as one table with a
    declared schema, adding each row's file name as ``source_file``."""
    shards = (spark.read.schema(SHARD_SCHEMA).option("header", True).option("escape", '"')
              .csv(path))
    return shards.select("*", F.col("_metadata.file_name").alias("source_file"))


def clean_census(raw: DataFrame) -> DataFrame:
    """Parse shares, income and the men/women counts; fill residuals; drop the shard
    columns, then remove exact repeats (a file's last row opens the next file)."""
    shares = {r: parse_percent(r) for r in RACES[:-1]}
    others = shares["hispanic"] + shares["white"] + shares["black"] + shares["native"] + shares["asian"]
    pacific = F.coalesce(parse_percent("pacific"), F.lit(100.0) - others)
    men, women = split_suffixed_counts("gender_pop")
    women = F.coalesce(women, F.col("total_pop") - men)
    typed = raw.select("area", "total_pop", *[shares[r].alias(r) for r in RACES[:-1]],
                       pacific.alias("pacific"), parse_currency("income").alias("income"),
                       men.alias("men"), women.alias("women"))
    return typed.distinct()


def census_state_rollup(clean: DataFrame) -> DataFrame:
    """Per state (the code after the last comma of ``area``): counties, population,
    population-weighted race shares and mean income, and men and women totals.

    A weighted mean skips counties where the measure is missing, in both the
    weighted sum and the population it is divided by.
    """
    state = F.btrim(F.element_at(F.split(F.col("area"), ","), -1))
    pop = F.col("total_pop").cast("double")

    def weighted(c):
        x = F.col(c).cast("double")
        return F.try_divide(F.sum(x * pop), F.sum(F.when(x.isNotNull(), pop)))

    return (clean.withColumn("state", state).groupBy("state")
            .agg(F.count(F.lit(1)).alias("counties"), F.sum("total_pop").alias("total_pop"),
                 *[weighted(r).alias(r) for r in RACES], weighted("income").alias("mean_income"),
                 F.sum("men").alias("men"), F.sum("women").alias("women")))


def census_race_histograms(clean: DataFrame, bins: int = 10) -> DataFrame:
    """Ten equal-width bins per race share, empty bins included."""
    return histogram(clean, RACES, bins=bins, label="race")


def clean_census_job(spark, tables_dir):
    return clean_census(read_table(spark, tables_dir, "census_rows"))


def census_state_rollup_job(spark, tables_dir):
    return census_state_rollup(clean_census_job(spark, tables_dir))


def census_race_histograms_job(spark, tables_dir):
    return census_race_histograms(clean_census_job(spark, tables_dir))
