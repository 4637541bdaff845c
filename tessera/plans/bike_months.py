"""Bike warehouse that grows by monthly deliveries of trips and weather.

Each month is a folder of its own with that month's rides, weather, new rider demographics, and
the stations as they stand after it. A month counts once its commit record is there, a single
small file, so all five tables change at once or not at all. Later months only read what they
go on from: row counts, the rider dimension and the station dimension, never earlier trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ids import rank_small
from tessera.operators.quality import QualityGateError, enforce
from tessera.plans.bike import (BikeStar, build_date_dim, build_rides, build_trip_demo, build_weather, clean_trips,
                                latest_station_observations, station_observations, store_table, warehouse_key_checks)
from tessera.session import delete_own_folder, folder_key, job_folder, new_run_id
from tessera.sources.tables import read_table

COMMIT = ("month_start date, folder string, new_rides bigint, new_weather_days bigint, new_stations bigint, "
          "new_demographics bigint")


def committed_months(spark: SparkSession, target: str) -> list[Row]:
    """The commit records of all loaded months, in order: one small row each."""
    try:
        return spark.read.schema(COMMIT).parquet(f"{target.rstrip('/')}/commits/*").orderBy("month_start").collect()
    except AnalysisException:
        return []


def _stored(spark: SparkSession, folders: list[str], name: str, like: DataFrame | None = None) -> DataFrame:
    """One table of some months; columns like those of ``like`` need no look into the files."""
    reader = spark.read if like is None else spark.read.schema(like.schema)
    return reader.parquet(*[f"{folder}/{name}" for folder in folders])


def read_months(spark: SparkSession, target: str) -> BikeStar:
    """The five tables as of the last committed month."""
    folders = [month["folder"] for month in committed_months(spark, target)]
    if not folders:
        raise FileNotFoundError(f"no committed month under {target}")
    return BikeStar(build_date_dim(spark), _stored(spark, folders, "weather"),
                    _stored(spark, folders[-1:], "stations").drop("seen_at"),
                    _stored(spark, folders, "trip_demo"), _stored(spark, folders, "rides"))


def _same_rider(left: DataFrame, right: DataFrame):
    same = [left[c].eqNullSafe(right[c]) for c in ("user_type", "birth_year", "gender")]
    return same[0] & same[1] & same[2]


def append_month(spark: SparkSession, trips: DataFrame, weather: DataFrame, month: dt.date, target: str) -> bool:
    """Add one month's raw trips and weather to the tables below ``target``; whether it was new.

    Ids go on from those stored: rides by start time, weather days by date, and riders by their
    first trip. A station takes the name and position of its latest observation in any month. A
    month that is stored already stays as it is. Months must come in order, as ids follow time;
    an earlier one than the last is refused. Key checks run on the month's rows before its commit;
    if one fails, or the run stops part-way, the tables are as they were.
    """
    target = target.rstrip("/")
    months = committed_months(spark, target)
    if any(m["month_start"] == month for m in months):
        return False
    if months and month < months[-1]["month_start"]:
        raise ValueError(f"{month} comes before the last stored month, {months[-1]['month_start']}")
    folders = [m["folder"] for m in months]
    root = f"{target}/months/{month:%Y-%m}_{new_run_id()[:8]}"

    def stored_rows(count: str) -> int:
        return sum(m[count] for m in months)

    new_weather, weather_days = store_table(build_weather(weather).withColumn("id", F.col("id") + stored_rows("new_weather_days")),
                                            f"{root}/weather")
    clean = clean_trips(trips)
    clean = clean.withColumn("id", F.col("id") + stored_rows("new_rides"))

    seen = station_observations(clean).select("id", "station_name", "latitude", "longitude", "seen_at")
    if months:
        seen = seen.unionByName(_stored(spark, folders[-1:], "stations", seen))
    stations, n_stations = store_table(latest_station_observations(seen), f"{root}/stations")

    riders = build_trip_demo(clean)
    if months:
        riders = riders.join(known := _stored(spark, folders, "trip_demo", riders), _same_rider(riders, known), "left_anti")
    riders = rank_small(riders.withColumnRenamed("id", "_first"), [F.col("_first")]).drop("_first")
    riders = riders.select(F.col("id") + F.lit(stored_rows("new_demographics")), "user_type", "gender", "birth_year", "age")
    riders, n_riders = store_table(riders.toDF("id", "user_type", "gender", "birth_year", "age"), f"{root}/trip_demo")

    all_riders = _stored(spark, [*folders, root], "trip_demo", riders)
    rides, n_rides = store_table(build_rides(clean, all_riders), f"{root}/rides")
    try:
        enforce(warehouse_key_checks(BikeStar(build_date_dim(spark), new_weather, stations, all_riders, rides)))
    except QualityGateError:
        delete_own_folder(spark, root)
        raise
    commit = spark.createDataFrame([(month, root, n_rides, weather_days, n_stations - stored_rows("new_stations"), n_riders)], COMMIT)
    commit.coalesce(1).write.mode("overwrite").parquet(f"{target}/commits/{month:%Y-%m}")
    return True


def _months_of(df: DataFrame, time_col: str) -> DataFrame:
    return df.select(F.trunc(F.to_date(time_col), "month").alias("month")).distinct()


def _within(df: DataFrame, time_col: str, month: dt.date) -> DataFrame:
    """The rows of one month, by a range that reaches the Parquet scan."""
    after = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    kind = df.schema[time_col].dataType.simpleString()
    return df.filter((F.col(time_col) >= F.lit(str(month)).cast(kind)) & (F.col(time_col) < F.lit(str(after)).cast(kind)))


def append_bike_months(spark: SparkSession, trips: DataFrame, weather: DataFrame, target: str) -> DataFrame:
    """Load all months of the raw tables that aren't stored yet, in calendar order, and report what
    each stored month added."""
    months = _months_of(trips, "start_time").union(_months_of(weather, "date")).distinct().filter("month is not null")
    done = {m["month_start"] for m in committed_months(spark, target)}
    for month in sorted(row["month"] for row in months.collect()):
        if month not in done:
            append_month(spark, _within(trips, "start_time", month), _within(weather, "date", month), month, target)
    return month_report(spark, target)


def month_report(spark: SparkSession, target: str) -> DataFrame:
    """What each stored month added to the tables. A month without usable rows has no line."""
    counts = ["new_rides", "new_weather_days", "new_stations", "new_demographics"]
    stored = spark.read.schema(COMMIT).parquet(f"{target.rstrip('/')}/commits/*")
    return stored.filter("new_rides + new_weather_days > 0").select("month_start", *counts).orderBy("month_start")


def append_bike_months_job(spark, tables_dir):
    """Grow a stable folder per input below the shared folder, so a rerun adds only what is new."""
    return append_bike_months(spark, read_table(spark, tables_dir, "bike_trips"), read_table(spark, tables_dir, "weather_daily"),
                              job_folder(spark, "bike_months", folder_key(tables_dir)))
