"""Stateful jobs: reruns, partial runs and restarts must neither lose nor double rows."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from tessera.plans import bike, bike_sql, clicks, funnel_sql, ledger
from tessera.streaming import bike_stream, funnel_stream
from tests.compare import compare, duck_connection
from tests.conftest import data_root


def test_warehouse_load_rerun_keeps_one_copy(spark, scratch_dir):
    tables = os.path.join(data_root(), "sf0.01")
    target = os.path.join(scratch_dir, "warehouse")
    first = sorted(bike.load_bike_warehouse(spark, tables, target).collect())
    second = sorted(bike.load_bike_warehouse(spark, tables, target).collect())
    assert first == second
    compare(bike.load_bike_warehouse(spark, tables, target), duck_connection(tables),
            bike_sql.LOAD_BIKE_WAREHOUSE)
    star = bike.read_bike_warehouse(spark, target)
    assert star.rides.count() == dict(first)["rides"]
    assert all(r["passed"] for r in bike.warehouse_key_checks(star).collect())


def _land_in_files(spark, tables, name, folder, pieces):
    """Copy a table into several files of consecutive rows, in file order, as a landing
    folder would hold them."""
    df = spark.read.parquet(os.path.join(tables, f"{name}.parquet")).coalesce(1)
    rows = df.withColumn("_n", F.monotonically_increasing_id())
    n = rows.count()
    os.makedirs(folder, exist_ok=True)
    for i in range(pieces):
        lo, hi = i * n // pieces, (i + 1) * n // pieces
        part = rows.filter((F.col("_n") >= lo) & (F.col("_n") < hi)).drop("_n")
        part.coalesce(1).write.parquet(os.path.join(folder, f"tmp{i}"))
        src = glob.glob(os.path.join(folder, f"tmp{i}", "part-*.parquet"))[0]
        os.rename(src, os.path.join(folder, f"{name}_{i:03d}.parquet"))
    return n


def test_trip_stream_restarts_without_loss_or_repeats(spark, scratch_dir):
    tables = os.path.join(data_root(), "sf0.01")
    landing = os.path.join(scratch_dir, "landing")
    stage = os.path.join(scratch_dir, "stage")
    _land_in_files(spark, tables, "bike_trips", stage, 6)
    target = os.path.join(scratch_dir, "daily")
    os.makedirs(os.path.join(landing, "bike_trips"))
    files = sorted(glob.glob(os.path.join(stage, "bike_trips_*.parquet")))
    for f in files[:3]:
        os.rename(f, os.path.join(landing, "bike_trips", os.path.basename(f)))
    bike_stream.stream_daily_ride_counts(spark, landing, target, files_per_batch=1)
    for f in files[3:]:
        os.rename(f, os.path.join(landing, "bike_trips", os.path.basename(f)))
    result = bike_stream.stream_daily_ride_counts(spark, landing, target, files_per_batch=1)
    compare(result, duck_connection(tables), bike_sql.STREAM_DAILY_RIDE_COUNTS)


def _trips(spark, *starts):
    """Made-up trips that differ only in their start time."""
    from tessera.sources.schemas import BIKE_TRIPS
    start = [F.lit(s).cast("timestamp_ntz") for s in starts]
    row = [F.lit(600).alias("trip_duration") if f.name == "trip_duration" else F.col("start_time") if f.name == "start_time"
           else F.lit(None).cast(f.dataType).alias(f.name) for f in BIKE_TRIPS.fields]
    return spark.range(1).select(F.explode(F.array(*start)).alias("start_time")).select(*row)


def test_funnel_stream_over_several_batches(spark, scratch_dir):
    tables = os.path.join(data_root(), "sf0.01")
    landing = os.path.join(scratch_dir, "landing")
    _land_in_files(spark, tables, "funnel_steps", os.path.join(landing, "funnel_steps"), 5)
    result = funnel_stream.stream_funnel_progress(spark, landing, os.path.join(scratch_dir, "fp"),
                                                  files_per_batch=1)
    compare(result, duck_connection(tables), funnel_sql.STREAM_FUNNEL_PROGRESS)


def test_link_export_round_trips_awkward_titles(spark, scratch_dir):
    # Made-up page titles for the test: commas, quotes, parentheses, non-ASCII.
    rows = [("A,_B", 'Say_"hi"', "link", "en", 12), ("C_(film)", "Ça_va,_\"oui\"", "link", "fr", 40),
            ("Ñandú", "Ωmega", "link", "es", 10), ("other-search", "X", "external", "en", 99),
            ("A,_B", 'Say_"hi"', "link", "en", 12)]
    df = spark.createDataFrame(rows, "referrer string, resource string, link_category string, "
                                     "language_code string, click_count bigint")
    out = clicks.export_internal_links(spark, df, os.path.join(scratch_dir, "links"))
    want = sorted(clicks.internal_links(df).collect())
    assert sorted(out.collect()) == want
    back = clicks.read_internal_links_csv(spark, os.path.join(scratch_dir, "links", "csv"))
    assert sorted(back.collect()) == want


def test_rejected_ledger_records_are_stored(spark):
    tables = os.path.join(data_root(), "sf0.01")
    ledger.parse_ledger_job(spark, tables).count()
    stored = spark.read.parquet(ledger.rejects_folder(spark, tables))
    assert sorted(stored.collect()) == sorted(ledger.ledger_rejects_job(spark, tables).collect())
