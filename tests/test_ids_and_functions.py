"""Row ids against a global row number, and column parsers on odd inputs."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions.columns import (parse_currency, parse_percent, round_half_even,
                                       split_suffixed_counts, strip_whitespace, text_to_int)
from tessera.operators.ids import assign_row_ids
from tessera.session import job_folder


def test_ids_match_global_row_number_with_repeats_and_nulls(spark):
    rows = [(i % 50, None if i % 7 == 0 else f"2016-0{1 + i % 3}-0{1 + i % 9} 0{i % 10}:00:00", i % 4)
            for i in range(400)]
    rows += rows[:60]  # exact repeats
    df = spark.createDataFrame(rows, "a int, t string, b int").withColumn(
        "t", F.col("t").cast("timestamp_ntz")).repartition(5)
    order = ["t", "a", "b"]
    got = assign_row_ids(df, order, drop_repeats=True)
    want = df.distinct().withColumn(
        "id", F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])) - 1)
    key = repr
    assert sorted(got.collect(), key=key) == sorted(want.select(*got.columns).collect(), key=key)
    ids = [r["id"] for r in got.select("id").collect()]
    assert sorted(ids) == list(range(len(ids)))


def test_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(2000).select((F.col("id") * 7919 % 2000).alias("k"),
                                  F.lit("2016-03-01 10:00:00").cast("timestamp_ntz").alias("t"))
    one = assign_row_ids(df.coalesce(1), ["t", "k"]).collect()
    many = assign_row_ids(df.repartition(17), ["t", "k"]).collect()
    assert sorted(one) == sorted(many)


def test_parsers_on_odd_text(spark):
    df = spark.createDataFrame(
        [("$43,296.36 ", " 3.75% ", "2341093M_2489527F", " a\t\n", "7.0"),
         ("n/a", "N/A", "1234M_F", "\r\n", "7"),
         (None, None, None, None, None),
         ("$1.005", "12", "M_F", "x", "abc")],
        "money string, pct string, sexes string, text string, num string")
    men, women = split_suffixed_counts("sexes")
    got = df.select(parse_currency("money").cast("string").alias("m"), parse_percent("pct").alias("p"),
                    men.alias("men"), women.alias("women"), strip_whitespace("text").alias("t"),
                    text_to_int("num").alias("n")).collect()
    assert got[0] == ("43296.36", 3.75, 2341093, 2489527, "a", 7)
    assert got[1] == (None, None, 1234, None, "", 7)
    assert got[2] == (None, None, None, None, None, None)
    assert got[3][2:4] == (None, None) and got[3][5] is None


def test_half_even_rounding_of_durations(spark):
    df = spark.createDataFrame([(90,), (30,), (150,), (7,)], "s int")
    got = [r[0] for r in df.select(round_half_even(F.col("s") / 3600.0)).collect()]
    assert got == [0.02, 0.01, 0.04, 0.0]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_exact_quantiles_match_numpy_with_a_hot_group_and_a_null_group(spark, reuse):
    import numpy as np

    from tessera.operators.profiling import exact_quantiles
    rng = np.random.default_rng(3)
    groups = np.where(rng.random(6000) < 0.6, 0, rng.integers(1, 5, 6000))  # group 0 is hot
    rows = [(int(g), float(v)) for g, v in zip(groups, rng.integers(0, 500, 6000))]
    rows += [(9, 5.0), (8, 1.0), (8, 2.0), (7, None), (None, 3.0), (None, 4.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", [0.1, 0.5, 0.9], ["a", "b", "c"]).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert 7 not in got and None in got
    for g, r in got.items():
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        assert r["n"] == len(vals)
        assert np.allclose([r["a"], r["b"], r["c"]], np.quantile(vals, [0.1, 0.5, 0.9]))


def test_hot_timestamp_is_spread_over_pieces(spark):
    hot = F.lit("2016-05-01 08:00:00").cast("timestamp_ntz")
    other = F.make_timestamp_ntz(F.lit(2016), F.lit(6), (F.col("id") % 28) + 1,
                                 F.col("id") % 24, F.lit(0), F.lit(0))
    df = spark.range(24000).select(
        F.when(F.col("id") % 3 == 0, hot).otherwise(other).alias("t"), F.col("id").alias("k"))
    ids = assign_row_ids(df, ["t", "k"])
    assert sorted(r["id"] for r in ids.select("id").collect()) == list(range(24000))
    staged = max(glob.glob(job_folder(spark, "numbered_rows", "*").removeprefix("file:")), key=os.path.getmtime)
    pieces = spark.read.parquet(staged).groupBy(F.shiftright("_m", 33).alias("p")).count().collect()
    largest = max(r["count"] for r in pieces)
    assert len(pieces) >= 4 and largest < 24000 / 3  # the hot third is split up
