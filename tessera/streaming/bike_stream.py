"""Trip streams: daily ride counts and hourly station departures, late rows included.

A trip can arrive weeks or months after trips that start later, and exact repeats can come in
any batch. Totals are therefore kept per start date, from the distinct rows stored for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import folder_key, job_folder
from tessera.sources.schemas import BIKE_TRIPS
from tessera.streaming.common import DatedOutput, read_table_stream, run_available

LATE_SECONDS = 86400

DAILY_SCHEMA = "ride_date date, rides bigint, late_rides bigint, event_date date"
HOURLY_SCHEMA = "start_station_id bigint, hour_start timestamp_ntz, departures bigint, event_date date"


def daily_totals(rows: DataFrame) -> DataFrame:
    """Rides and late returns per start date."""
    return rows.groupBy("event_date", F.to_date("start_time").alias("ride_date")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(F.col("trip_duration") > LATE_SECONDS).alias("late_rides"))


def hour_start(c):
    """A timestamp without zone truncated to the hour."""
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


def hourly_totals(rows: DataFrame) -> DataFrame:
    """Departures per start station and hour."""
    return rows.groupBy("event_date", "start_station_id", hour_start(F.col("start_time")).alias("hour_start")) \
        .agg(F.count(F.lit(1)).alias("departures"))


def run_trip_stream(spark: SparkSession, tables_dir: str, target: str, totals, schema: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Run the trip stream to the end of the available files; return the totals."""
    output = DatedOutput(spark, f"{target}/output", BIKE_TRIPS, "start_time", totals, schema)
    trips = read_table_stream(spark, tables_dir, "bike_trips", files_per_batch)
    run_available(trips.writeStream.foreachBatch(output.write), f"{target}/checkpoint")
    return output.read().drop("event_date")


def stream_daily_ride_counts(spark: SparkSession, tables_dir: str, target: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Daily ride and late-return counts over the trips that have arrived so far."""
    return run_trip_stream(spark, tables_dir, target, daily_totals, DAILY_SCHEMA, files_per_batch)


def stream_station_hourly_departures(spark: SparkSession, tables_dir: str, target: str,
                                     files_per_batch: int | None = None) -> DataFrame:
    """Hourly departures per start station over the trips that have arrived so far."""
    return run_trip_stream(spark, tables_dir, target, hourly_totals, HOURLY_SCHEMA, files_per_batch)


def stream_daily_ride_counts_job(spark, tables_dir):
    target = job_folder(spark, "stream_daily_ride_counts", folder_key(tables_dir))
    return stream_daily_ride_counts(spark, tables_dir, target)


def stream_station_hourly_departures_job(spark, tables_dir):
    target = job_folder(spark, "stream_station_hourly_departures", folder_key(tables_dir))
    return stream_station_hourly_departures(spark, tables_dir, target)
