"""Relational and cleaning operators, shard reading, and SQL and DataFrame forms agreeing."""

from __future__ import annotations

import csv
import os

import pytest

from tessera.operators.relational import (ColumnNameCollision, drop_sparse_columns, lookup_labels,
                                          natural_left_join, normalize_column_names)
from tessera.plans import census, crawl
from tests.conftest import data_root


def test_normalize_column_names(spark):
    df = spark.createDataFrame([(1, 2)], "`Start Time` int, `Bike  ID` int")
    assert normalize_column_names(df).columns == ["start_time", "bike_id"]
    clash = spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int")
    with pytest.raises(ColumnNameCollision):
        normalize_column_names(clash)


def test_natural_left_join_multiplies_repeats(spark):
    a = spark.createDataFrame([("u1", 1), ("u2", 2)], "user string, v int")
    b = spark.createDataFrame([("u1", 10), ("u1", 11)], "user string, c int")
    out = natural_left_join(a, b).collect()
    assert sorted((r["user"], r["c"]) for r in out if r["c"] is not None) == [("u1", 10), ("u1", 11)]
    assert len(out) == 3


def test_lookup_labels_strict(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "g int")
    out = lookup_labels(df, "g", {1: "male", 2: "female"}, "label", strict=True).collect()
    assert [r["label"] for r in out] == ["male", "female", None]
    bad = spark.createDataFrame([(7,)], "g int")
    with pytest.raises(Exception):
        lookup_labels(bad, "g", {1: "male"}, "label", strict=True).collect()


def test_drop_sparse_columns(spark):
    df = spark.createDataFrame([(1, None, 1), (2, None, None), (3, 5, 3)], "a int, b int, c int")
    assert drop_sparse_columns(df, 60.0).columns == ["a", "c"]


def test_census_shards_read_as_one_table(spark, scratch_dir):
    tables = os.path.join(data_root(), "odd")
    rows = spark.read.parquet(os.path.join(tables, "census_rows.parquet")).toPandas()
    shard_dir = os.path.join(scratch_dir, "shards")
    os.makedirs(shard_dir)
    for name, part in rows.groupby("source_file"):
        # Shards are written as the raw files come: byte-order mark, blank first header, CRLF.
        with open(os.path.join(shard_dir, name), "w", newline="", encoding="utf-8-sig") as fh:
            w = csv.writer(fh, lineterminator="\r\n")
            w.writerow(["", "State", "TotalPop", "Hispanic", "White", "Black", "Native", "Asian",
                        "Pacific", "Income", "GenderPop"])
            for r in part.sort_values("shard_index").itertuples():
                w.writerow(["" if v is None else v for v in
                            (r.shard_index, r.area, r.total_pop, r.hispanic, r.white, r.black,
                             r.native, r.asian, r.pacific, r.income, r.gender_pop)])
    read = census.read_census_shards(spark, shard_dir)
    want = spark.read.parquet(os.path.join(tables, "census_rows.parquet"))
    assert sorted(read.collect(), key=repr) == sorted(want.select(*read.columns).collect(), key=repr)
    assert sorted(census.clean_census(read).collect(), key=repr) == \
        sorted(census.clean_census(want).collect(), key=repr)


def test_sql_and_dataframe_rankings_agree(spark):
    tables = os.path.join(data_root(), "sf0.01")
    domains = crawl.split_domain_lines(
        spark.read.parquet(os.path.join(tables, "domain_lines.parquet")))[0]
    assert crawl.domains_per_tld_sql(spark, domains).collect() == \
        crawl.domains_per_tld(domains).collect()


def test_ledger_text_files_parse_like_the_table(spark, scratch_dir):
    from tessera.plans import ledger
    tables = os.path.join(data_root(), "sf0.01")
    files = spark.read.parquet(os.path.join(tables, "ledger_files.parquet"))
    folder = os.path.join(scratch_dir, "ledgers")
    os.makedirs(folder)
    for r in files.collect():
        with open(os.path.join(folder, r["file_name"]), "w", encoding="utf-8", newline="") as fh:
            fh.write(r["content"])
    from_text = ledger.parse_ledger(ledger.read_ledger_files(spark, folder))[0]
    from_table = ledger.parse_ledger(files)[0]
    assert sorted(from_text.collect(), key=repr) == sorted(from_table.collect(), key=repr)
