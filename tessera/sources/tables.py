"""Readers for the raw tables and generic file sources and sinks.

Raw tables are read with their declared schema (see ``schemas``), so Spark
never runs an inference pass and column pruning and filter pushdown reach the
Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.sources.schemas import RAW_TABLES


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``, on any storage that Spark reads:
    ``name.parquet`` or a ``name`` directory."""
    base = base.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if "://" not in base:
        return candidate if os.path.exists(candidate) else f"{base}/{name}"
    spark = SparkSession.active()
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(candidate)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    return candidate if found else f"{base}/{name}"


def read_table(spark: SparkSession, base: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read raw table ``name`` from ``base`` with its declared schema."""
    schema = schema or RAW_TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def write_csv(df: DataFrame, path: str, header: bool = False, single_file: bool = False) -> None:
    """Replace the CSV output at ``path``; quotes fields holding commas or quotes, and keeps
    spaces around text.

    ``single_file`` funnels the rows through one writer task. Use it only for
    exports that must be one file; the default writes one part per partition.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", header).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """Read a database table, split into ``partitions`` range reads on ``partition_column``."""
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10000,
                properties: dict | None = None) -> None:
    """Append rows to a database table in batched inserts."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode="append", properties=props)
