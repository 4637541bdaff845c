"""Schema report of the raw tables, read from file footers (no rows are scanned)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.schemas import RAW_TABLES
from tessera.sources.tables import table_path

REPORT_SCHEMA = "table_name string, column_name string, position int, data_type string"


def schema_rows(name: str, df: DataFrame) -> list[tuple]:
    return [(name, f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]


def table_schema_report(spark: SparkSession, tables_dir: str,
                        tables: list[str] | None = None) -> DataFrame:
    """One row per column of each raw table: position from 1 and Spark's simple type."""
    rows = []
    for name in tables or list(RAW_TABLES):
        rows += schema_rows(name, spark.read.parquet(table_path(tables_dir, name)))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def table_schema_report_job(spark, tables_dir):
    return table_schema_report(spark, tables_dir)
