"""Delimited files as others deliver them: columns in any order, known by their header."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import types as T

from tessera.operators.relational import normalized_name


def _reader(spark: SparkSession, sep: str, quoted: bool) -> DataFrameReader:
    # Without quotes a field is exactly what stands between two separators. Lines end in a line feed
    # only, so that files can be cut between tasks.
    quote = '"' if quoted else ""
    return (spark.read.option("header", True).option("sep", sep).option("quote", quote).option("escape", quote or "\0")
            .option("lineSep", "\n").option("mode", "FAILFAST"))


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Paths of the files below ``folder``; their contents are not read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", True).load(folder)
    return sorted(row["path"] for row in files.select("path").collect())


def read_delivered(spark: SparkSession, folder: str, schema: T.StructType, sep: str = ",", quoted: bool = True,
                   pattern: str = "*") -> DataFrame:
    """One table from all files below ``folder`` whose header names exactly the columns of ``schema``.

    Header names count in lower case with ``_`` for spaces, and values follow their header, whatever
    its order. Files with other columns are left out. An empty field is null; a value that
    does not fit its declared type stops the read. With ``quoted`` false, quotes and backslashes
    are letters like any other.

    The driver looks at one line of each file; files with one order of columns are then read together.
    """
    by_order: dict[tuple[str, ...], list[str]] = {}
    for path in list_files(spark, folder, pattern):
        header = tuple(normalized_name(c) for c in _reader(spark, sep, quoted).csv(path).columns)
        if sorted(header) == sorted(schema.names):
            by_order.setdefault(header, []).append(path)
    tables = [_reader(spark, sep, quoted).schema(T.StructType([schema[c] for c in header])).csv(paths).select(*schema.names)
              for header, paths in by_order.items()]
    return reduce(DataFrame.union, tables) if tables else spark.createDataFrame([], schema)
