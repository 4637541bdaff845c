"""Spans described from monthly profiles against the trips themselves."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from tessera.plans import trip_profiles
from tessera.plans.bike import NUMERIC_TRIP_COLUMNS
from tessera.sources.tables import read_table
from tests.conftest import data_root


def test_spans_match_their_trips(spark, scratch_dir):
    trips = read_table(spark, os.path.join(data_root(), "sf0.01"), "bike_trips")
    trip_profiles.add_profiles(spark, trips.filter(F.month("start_time") <= 10), scratch_dir)
    first = sorted(os.listdir(scratch_dir))
    trip_profiles.add_profiles(spark, trips, scratch_dir)
    trip_profiles.add_profiles(spark, trips, scratch_dir)
    stored = trip_profiles.stored_profiles(spark, scratch_dir)
    assert set(first) < set(os.listdir(scratch_dir)) and stored.count() == 12 * len(NUMERIC_TRIP_COLUMNS)

    frame = trips.withColumn("month", F.month("start_time")).toPandas()
    rows = trip_profiles.span_profiles(stored).collect()
    assert len(rows) == 78 * len(NUMERIC_TRIP_COLUMNS)
    for row in rows:
        span = frame[frame["month"].between(row["first_month"].month, row["last_month"].month)]
        values = np.sort(span[row["column_name"]].dropna().astype(float).to_numpy())
        n = len(values)
        assert (row["count"], row["min"], row["max"]) == (n, values[0], values[-1])
        assert math.isclose(row["mean"], values.mean(), rel_tol=1e-9) and math.isclose(row["std"], values.std(ddof=1), rel_tol=1e-6, abs_tol=1e-12)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            low, high = math.floor((n - 1) * (q - 0.01)), math.ceil((n - 1) * (q + 0.01))
            assert values[low] <= row[name] <= values[high]


def test_columns_without_values(spark):
    rows = spark.range(1).selectExpr("timestamp_ntz '2016-05-02 10:00:00' as start_time", "cast(null as int) as gender", "7 as bike_id")
    profiles = trip_profiles.month_profiles(rows, ["gender", "bike_id"])
    found = {r["column_name"]: r for r in trip_profiles.span_profiles(profiles).collect()}
    assert found["gender"][3:] == (0, None, None, None, None, None, None, None)
    assert found["bike_id"][3:] == (1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0)
    assert trip_profiles.span_profiles(profiles.limit(0)).count() == 0
