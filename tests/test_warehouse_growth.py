"""The warehouse month by month, its names in SQL, and rides expected from the weather."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from tessera.operators.regression import fit_least_squares, fitted
from tessera.plans import bike, bike_months, bike_sql, warehouse_views
from tessera.sources.tables import read_table
from tests.compare import compare, duck_connection
from tests.conftest import data_root


def rows_of(df) -> list:
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def test_months_add_up_to_one_full_load(spark, scratch_dir):
    tables = os.path.join(data_root(), "odd")
    trips, weather = read_table(spark, tables, "bike_trips"), read_table(spark, tables, "weather_daily")
    report = bike_months.append_bike_months(spark, trips, weather, scratch_dir).collect()
    grown = bike_months.read_months(spark, scratch_dir).tables()
    full = bike.build_star(spark, trips, weather).tables()
    for name, table in full.items():
        assert grown[name].schema.simpleString() == table.schema.simpleString()
        assert rows_of(grown[name]) == rows_of(table), name
    compare(bike_months.month_report(spark, scratch_dir), duck_connection(tables), bike_sql.APPEND_BIKE_MONTHS)
    assert bike_months.append_bike_months(spark, trips, weather, scratch_dir).collect() == report  # nothing new
    assert rows_of(bike_months.read_months(spark, scratch_dir).rides) == rows_of(full["rides"])


def test_published_names_show_the_newest_load(spark, scratch_dir):
    small, large = (os.path.join(data_root(), folder) for folder in ("sf0.001", "sf0.01"))
    spark.sql("CREATE DATABASE IF NOT EXISTS published")
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase("published")
    try:
        bike.load_bike_warehouse(spark, small, scratch_dir)
        report = {r["relation_name"]: r for r in warehouse_views.publish_warehouse(spark, scratch_dir).collect()}
        assert len(report) == 12 and report["rides"]["kind"] == "table" and report["week_summary"]["row_count"] == 7
        for tables in (small, large):
            if tables == large:  # the names follow without being published again
                bike.load_bike_warehouse(spark, large, scratch_dir)
            con = duck_connection(tables)
            for name in [*warehouse_views.REPORT_VIEWS, "build_weather", "build_stations", "build_trip_demo", "build_rides"]:
                compare(spark.table(name.removeprefix("build_")), con, getattr(bike_sql, name.upper()))
        star = bike.read_bike_warehouse(spark, scratch_dir)
        for name in warehouse_views.REPORT_VIEWS:
            assert spark.table(name).dtypes == getattr(bike, name)(star).dtypes, name
        assert "bike_trips" not in spark.table("monthly_data")._jdf.queryExecution().toString()

        spark.sql("DROP VIEW late_returns")
        spark.sql("CREATE VIEW late_returns AS SELECT 1 AS other")
        with pytest.raises(warehouse_views.NameTaken):
            warehouse_views.publish_warehouse(spark, scratch_dir)
    finally:
        spark.catalog.setCurrentDatabase(before)


def test_expected_rides_are_the_least_squares_fit(spark):
    days = bike.daily_data_job(spark, os.path.join(data_root(), "sf0.01")).cache()
    expected, weights = bike.expected_daily_rides(days)
    rows = days.toPandas().set_index("date_key").sort_index()
    used = rows[["avg_temp", "precipitation", "snow_amt", "weekend"]].astype(float)
    good = used.notna().all(axis=1)
    design = np.column_stack([np.ones(good.sum()), used[good]])
    solution = np.linalg.lstsq(design, rows["ride_totals"][good].astype(float), rcond=None)[0]
    got = expected.toPandas().set_index("date_key").sort_index()["expected_rides"]
    assert got[~good].isna().all() and np.allclose(got[good], design @ solution)
    assert np.isclose(got[good].sum(), rows["ride_totals"][good].sum())
    assert np.allclose([r["weight"] for r in weights.collect()], solution)


def test_inputs_that_depend_on_each_other_still_fit(spark):
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=(2, 60))
    rows = [(float(x), float(y), float(2 * x - y), 4.0, float(3 * x + y + 1e6)) for x, y in zip(a, b)] + [(None, 1.0, 1.0, 4.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, y double")
    weights = fit_least_squares(df, "y", ["a", "b", "c", "d"])
    assert weights["d"] == 0
    got = df.withColumn("fit", fitted(weights, "y")).collect()
    assert all(abs(r["fit"] - r["y"]) < 1e-5 for r in got[:-1]) and got[-1]["fit"] is None
    assert fit_least_squares(df.limit(0), "y", ["a"]) is None
