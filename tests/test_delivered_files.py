"""Files with columns in any order, fields without quoting rules, and one ledger cut anywhere."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import types as T

from tessera.plans import ledger
from tessera.sources.delivered import read_delivered

SCHEMA = T.StructType([T.StructField("ride_id", T.IntegerType()), T.StructField("start_name", T.StringType()),
                       T.StructField("left_at", T.TimestampNTZType()), T.StructField("price", T.DoubleType())])


def write(folder: str, name: str, content: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write(content)


def test_values_follow_their_header(spark, scratch_dir):
    # All made up for the test.
    write(scratch_dir, "a.csv", 'Ride Id,Start Name,Left At,Price\n1,"A, ""B"" ",2016-01-02 03:04:05.123456,0.1\n2,,2016-01-02 03:04:05,\n')
    write(scratch_dir, "b.csv", "Price,Left At,Ride Id,Start Name\n2.5,2016-07-01 00:00:00.5,3, Zürich \\ \n")
    write(scratch_dir, "other.csv", "Ride Id,Wind\n4,5\n")
    write(scratch_dir, "c.txt", "Ride Id,Start Name,Left At,Price\n9,x,,\n")
    rows = sorted(map(tuple, read_delivered(spark, scratch_dir, SCHEMA, pattern="*.csv").collect()))
    assert [(r[0], r[1], str(r[2]), r[3]) for r in rows] == [
        (1, 'A, "B" ', "2016-01-02 03:04:05.123456", 0.1), (2, None, "2016-01-02 03:04:05", None),
        (3, " Zürich \\ ", "2016-07-01 00:00:00.500000", 2.5)]
    assert read_delivered(spark, scratch_dir, SCHEMA, pattern="other*").count() == 0


def test_a_value_of_another_type_stops_the_read(spark, scratch_dir):
    write(scratch_dir, "a.csv", "Ride Id,Start Name,Left At,Price\none,x,,\n")
    with pytest.raises(Exception, match="(?i)malformed|one"):
        read_delivered(spark, scratch_dir, SCHEMA).collect()


def test_fields_without_quoting_rules(spark, scratch_dir):
    titles = ['"', '"Heroes"', 'a "b', "\\", 'c\\"', " outer ", "x,y", "Ærø_漢字", "'", '""', "\\t", "#5", "page"]
    write(scratch_dir, "a.tsv", "page\tclicks\n" + "".join(f"{t}\t{i}\n" for i, t in enumerate(titles)))
    write(scratch_dir, "b.tsv", "clicks\tpage\n" + "".join(f"{i + 100}\t{t}\n" for i, t in enumerate(titles)))
    schema = T.StructType([T.StructField("page", T.StringType()), T.StructField("clicks", T.LongType())])
    got = {r["clicks"]: r["page"] for r in read_delivered(spark, scratch_dir, schema, sep="\t", quoted=False).collect()}
    assert got == {i + k: t for i, t in enumerate(titles) for k in (0, 100)}


@pytest.mark.parametrize("block", [7, 64, 1 << 20])
def test_a_ledger_may_be_cut_anywhere(spark, scratch_dir, block):
    rng = random.Random(block)
    parts = [";,;", ";,;", ";,;", ",", ",", ";", ",;", "Zoë", "$1.50", "red&blue", "01/02/17", " ", "\n", "漢"]
    text = "".join(rng.choices(parts, k=600)) + ",Ann;,;$2;,;red;,;01/02/17,\n;,;,;,;,"
    write(scratch_dir, "archive.txt", text)
    path = os.path.join(scratch_dir, "archive.txt")
    want = ledger.split_records(spark.createDataFrame([("x", text)], "file_name string, content string")).drop("file_name")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = ledger.split_archive(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(map(repr, got)) == sorted(map(repr, want.selectExpr("cast(record_no as long) as record_no", "record_text", "fields").collect()))
