"""Reading the text tables, staging intermediate results and choosing join sides by size."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import delete_own_folder, job_folder, new_run_id, shared_folder, stage_table


def read_text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` below ``tables_dir``, with whatever columns it has."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: later steps start from that
    copy, also after an executor is lost."""
    shared_folder(df.sparkSession)
    return stage_table(df, f"llm/{name}")


@contextmanager
def staged_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``staged``, but the copy is deleted when the block ends. What the block derives from
    it has to be written by then."""
    spark = df.sparkSession
    folder = job_folder(spark, "llm", name, new_run_id())
    try:
        df.write.parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        delete_own_folder(spark, folder)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows of fixed width.

    A larger table is returned as it is, and Spark joins it by a shuffle. ``df`` should be
    a staged or otherwise cheap table, as its rows are counted here.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
