"""Funnel progress from the step stream: first visit, furthest step and purchases per user.

Totals are kept per user and step date, from the distinct rows stored for each date, and folded
per user when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.funnel import STEPS
from tessera.session import folder_key, job_folder
from tessera.sources.schemas import FUNNEL_STEPS
from tessera.streaming.common import DatedOutput, read_table_stream, run_available

TOTALS_SCHEMA = ("user_id string, first_visit timestamp_ntz, furthest bigint, "
                 "purchases bigint, visited boolean, event_date date")


def _step_order():
    order = F.lit(None).cast("int")
    for i, step in reversed(list(enumerate(STEPS))):
        order = F.when(F.col("step") == F.lit(step), F.lit(i + 1)).otherwise(order)
    return order


def progress_totals(rows: DataFrame) -> DataFrame:
    """What each user did on each date."""
    return rows.groupBy("event_date", "user_id").agg(
        F.min(F.when(F.col("step") == "visit", F.col("step_time"))).alias("first_visit"),
        F.max(_step_order()).cast("long").alias("furthest"),
        F.count_if(F.col("step") == "purchase").alias("purchases"),
        F.bool_or(F.col("step") == "visit").alias("visited"))


def stream_funnel_progress(spark: SparkSession, tables_dir: str, target: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Run the step stream over the available files; return each visitor's progress."""
    output = DatedOutput(spark, f"{target}/output", FUNNEL_STEPS, "step_time", progress_totals, TOTALS_SCHEMA)
    steps = read_table_stream(spark, tables_dir, "funnel_steps", files_per_batch)
    run_available(steps.writeStream.foreachBatch(output.write), f"{target}/checkpoint")
    per_user = output.read().groupBy("user_id").agg(
        F.min("first_visit").alias("first_visit"), F.max("furthest").alias("furthest"),
        F.sum("purchases").alias("purchases"), F.bool_or("visited").alias("visited"))
    names = F.element_at(F.array(*[F.lit(s) for s in STEPS]), F.col("furthest").cast("int"))
    return (per_user.filter("visited")
            .select("user_id", "first_visit", names.alias("furthest_step"),
                    F.col("purchases").cast("long").alias("purchases")))


def stream_funnel_progress_job(spark, tables_dir):
    target = job_folder(spark, "stream_funnel_progress", folder_key(tables_dir))
    return stream_funnel_progress(spark, tables_dir, target)
