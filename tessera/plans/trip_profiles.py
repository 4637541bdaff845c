"""Monthly profiles of the raw trips, from which any span of months is described.

A profile holds what can be added up: the number of values, their mean and squared deviations,
the least and greatest one, and a sketch of their distribution. A span merges the profiles of its
months and never reads a trip.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.bike import NUMERIC_TRIP_COLUMNS
from tessera.session import folder_key, job_folder
from tessera.sources.tables import read_table

PROFILE = ("column_name string, count bigint, mean double, deviations double, min double, max double, sketch binary, "
           "month date")
# Values that a sketch keeps at its finest level. Quantiles are then well within 0.5% of their rank.
SKETCH_SIZE = 4000


def month_profiles(trips: DataFrame, columns: list[str] = NUMERIC_TRIP_COLUMNS) -> DataFrame:
    """One profile per month of start_time and column, from one pass over the trips.

    All parts of a profile combine before the shuffle, so each month arrives as a few rows."""
    aggregates = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggregates.append(F.struct(
            F.lit(c).alias("column_name"), F.count(x).alias("count"), F.avg(x).alias("mean"),
            (F.var_pop(x) * F.count(x)).alias("deviations"), F.min(x).alias("min"), F.max(x).alias("max"),
            F.kll_sketch_agg_double(x, SKETCH_SIZE).alias("sketch")).alias(f"_{i}"))
    months = trips.groupBy(F.trunc(F.to_date("start_time"), "month").alias("month")).agg(*aggregates)
    return (months.select("month", F.inline(F.array(*[f"_{i}" for i in range(len(columns))])))
            .select("column_name", "count", "mean", "deviations", "min", "max", "sketch", "month"))


def stored_profiles(spark: SparkSession, target: str) -> DataFrame:
    try:
        return spark.read.schema(PROFILE).parquet(target)
    except AnalysisException:
        return spark.createDataFrame([], PROFILE)


def add_profiles(spark: SparkSession, trips: DataFrame, target: str) -> None:
    """Store the profiles of months that have none yet. Trips of other months are not profiled again.

    Each month is one small file that appears as a whole, so after a stop part-way the next run
    adds what lacks.
    """
    known = [row["month"] for row in stored_profiles(spark, target).select("month").distinct().collect()]
    new = trips.filter(~F.trunc(F.to_date("start_time"), "month").isin(known)) if known else trips
    month_profiles(new).coalesce(1).write.mode("append").partitionBy("month").parquet(target)


def span_profiles(profiles: DataFrame) -> DataFrame:
    """Every span of months that hold trips: count, mean, sample deviation, least and greatest value
    of each column, and its quartiles within 1% of their rank."""
    months = profiles.select("month").distinct()
    spans = (months.toDF("first_month").join(months.toDF("last_month"), F.col("first_month") <= F.col("last_month")))
    parts = spans.join(profiles, F.col("month").between(F.col("first_month"), F.col("last_month")))
    span = ["first_month", "last_month", "column_name"]
    whole = Window.partitionBy(*span)
    mean = F.try_divide(F.sum(F.col("mean") * F.col("count")).over(whole), F.sum("count").over(whole))
    merged = parts.withColumn("_mean", mean).groupBy(*span).agg(
        F.sum("count").alias("count"), F.first("_mean").alias("mean"),
        F.sum(F.col("deviations") + F.col("count") * (F.col("mean") - F.col("_mean")) ** 2).alias("_deviations"),
        F.min("min").alias("min"), F.max("max").alias("max"), F.kll_merge_agg_double("sketch").alias("_sketch"))

    def quantile(q: float):
        return F.when(F.col("count") > 0, F.kll_sketch_get_quantile_double("_sketch", F.lit(q)))

    return merged.select(*span, "count", "mean", F.when(F.col("count") > 1, F.sqrt(F.col("_deviations") / (F.col("count") - 1))).alias("std"),
                         "min", quantile(0.25).alias("p25"), quantile(0.5).alias("p50"), quantile(0.75).alias("p75"), "max")


def trip_profiles_by_period_job(spark, tables_dir):
    """Profiles are kept in a stable folder per input, so a rerun reads no trips."""
    target = job_folder(spark, "trip_profiles", folder_key(tables_dir))
    add_profiles(spark, read_table(spark, tables_dir, "bike_trips"), target)
    return span_profiles(stored_profiles(spark, target))
