"""Relational helpers that need more than one built-in call."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.profiling import null_profile


class ColumnNameCollision(ValueError):
    """Two columns would get the same name."""


def normalized_name(name: str) -> str:
    """'Start Time' -> 'start_time'."""
    return re.sub(r"\s+", "_", name.strip()).lower()


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lower-case names and turn runs of spaces into '_' ('Start Time' -> 'start_time');
    fails instead of silently merging two columns into one name."""
    names = [normalized_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ColumnNameCollision(f"{seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*names)


def natural_left_join(*dfs: DataFrame) -> DataFrame:
    """Chain left joins, each on all column names the two sides share; repeated keys
    multiply rows, as in the funnel table."""
    def step(left: DataFrame, right: DataFrame) -> DataFrame:
        shared = [c for c in left.columns if c in right.columns]
        return left.join(right, shared, "left")
    return reduce(step, dfs)


def lookup_labels(df: DataFrame, col: str, mapping: dict, out: str, strict: bool = False
                  ) -> DataFrame:
    """Replace codes by labels from a driver-side dict, shipped as a map literal.

    The mapping is part of the plan (its size is the dict's size), so no join or
    broadcast exchange is needed. With ``strict`` an unknown, non-null code
    fails the job.
    """
    table = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    label = F.try_element_at(table, F.col(col))
    if strict:
        label = F.when(F.col(col).isNotNull() & label.isNull(),
                       F.raise_error(F.concat(F.lit(f"unknown {col}: "), F.col(col).cast("string")))
                       ).otherwise(label)
    return df.withColumn(out, label)


def drop_sparse_columns(df: DataFrame, max_missing_pct: float = 60.0) -> DataFrame:
    """Drop columns whose share of nulls exceeds ``max_missing_pct`` (one profiling pass;
    only the per-column counts reach the driver)."""
    sparse = [r["column_name"] for r in null_profile(df).collect()
              if r["missing_pct"] is not None and r["missing_pct"] > max_missing_pct]
    return df.drop(*sparse)
