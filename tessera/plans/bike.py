"""Bike rental warehouse: clean raw trips, build a five-table star, report over it.

Flow: raw trips -> ``clean_trips`` (repeats removed, ages, durations, ids)
-> dimensions ``date_dim``, ``weather``, ``stations``, ``trip_demo`` and the
``rides`` fact -> reporting views (``daily_counts`` ... ``rides_by_weather``).

Scale notes
* Exact repeats are removed in the same window pass that assigns ids
  (``assign_row_ids``) in ranges of the sort key, so there is no global sort.
* Reports aggregate the fact first and join the small aggregate to
  dimensions afterwards ("aggregate before join").
* Station observations are reduced with ``max_by`` which combines map-side,
  so a hub station holding a large share of trips does not pile up in one task.
* Dimensions are joined without hints: their size is only known at run time,
  and adaptive execution turns the join into a broadcast once it has measured
  the built dimension.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import (age_from_birth_year, date_key, day_name, is_weekend,
                                       month_name, round_half_even, round_half_up,
                                       threshold_flag)
from tessera.operators.ids import assign_row_ids, rank_small
from tessera.operators.profiling import (approx_quantiles, describe_numeric, duplicate_count,
                                         exact_quantiles, null_profile)
from tessera.operators.quality import (QualityGateError, check_foreign_key, check_foreign_keys, check_primary_key,
                                       enforce, union_checks)
from tessera.operators.regression import fit_least_squares, fitted
from tessera.operators.relational import lookup_labels
from tessera.session import delete_own_folder, folder_key, job_folder, new_run_id, stage_table
from tessera.sources.delivered import read_delivered
from tessera.sources.schemas import BIKE_TRIPS, WEATHER_DAILY
from tessera.sources.tables import read_table

RAW_COLUMNS = [f.name for f in BIKE_TRIPS.fields]
# Id order of clean trips: start time, then the other raw columns in table order.
ID_ORDER = ["start_time"] + [c for c in RAW_COLUMNS if c != "start_time"]
TRIP_YEAR = 2016
MAX_AGE = 115
LATE_SECONDS = 86400
NUMERIC_TRIP_COLUMNS = ["trip_duration", "start_station_id", "start_station_latitude",
                        "start_station_longitude", "end_station_id", "end_station_latitude",
                        "end_station_longitude", "bike_id", "birth_year", "gender"]
NUMERIC_WEATHER_COLUMNS = ["awnd", "pgtm", "prcp", "snow", "snwd", "tavg", "tmax", "tmin",
                           "tsun", "wdf2", "wdf5", "wsf2", "wsf5"]

CLEAN_COLUMNS = RAW_COLUMNS + ["age", "trip_minutes", "trip_hours", "trip_days",
                               "valid_duration", "id"]


# ---------------------------------------------------------------- cleaning

def _add_ride_measures(df: DataFrame, year: int) -> DataFrame:
    d = F.col("trip_duration")
    return (df.withColumn("age", age_from_birth_year("birth_year", year))
            .withColumn("trip_minutes", round_half_even(d / F.lit(60.0)))
            .withColumn("trip_hours", round_half_even(d / F.lit(3600.0)))
            .withColumn("trip_days", round_half_even(d / F.lit(86400.0)))
            .withColumn("valid_duration", ~threshold_flag(d, LATE_SECONDS)))


def _keep_plausible_ages(df: DataFrame, year: int, max_age: int) -> DataFrame:
    age = age_from_birth_year("birth_year", year)
    return df.filter(age.isNull() | (age <= F.lit(max_age)))


def clean_trip_rows(raw: DataFrame, year: int = TRIP_YEAR, max_age: int = MAX_AGE) -> DataFrame:
    """Clean trips without ids: repeats removed, implausible ages dropped, measures added.

    For reports that never look at ids; it skips the ordered numbering pass.
    """
    rows = _keep_plausible_ages(raw.select(*RAW_COLUMNS), year, max_age).distinct()
    rows = (rows.withColumn("_raw_user_type", F.col("user_type"))
            .withColumn("user_type", F.coalesce(F.col("user_type"), F.lit("Unknown"))))
    return _add_ride_measures(rows, year)


def clean_trips(raw: DataFrame, year: int = TRIP_YEAR, max_age: int = MAX_AGE) -> DataFrame:
    """Raw trips -> clean trips with gap-free ids.

    Exact repeats count once; age = year - birth_year and ages above
    ``max_age`` are dropped (unknown ages stay); a missing user type becomes
    'Unknown'; durations in minutes, hours and days are rounded to two places,
    halves to even; ``valid_duration`` is false past one day. ``id`` numbers
    rows by start time, then the other raw columns (raw values, nulls first).
    The numbered rows are staged in the shared folder (see ``assign_row_ids``).
    """
    kept = _keep_plausible_ages(raw.select(*RAW_COLUMNS), year, max_age)
    ided = assign_row_ids(kept, ID_ORDER, drop_repeats=True)
    ided = ided.withColumn("user_type", F.coalesce(F.col("user_type"), F.lit("Unknown")))
    return _add_ride_measures(ided, year).select(*CLEAN_COLUMNS)


# ---------------------------------------------------------------- dimensions

def build_date_dim(spark: SparkSession, start: str = "2016-01-01",
                   end: str = "2016-12-31") -> DataFrame:
    """Calendar dimension, one row per day from ``start`` to ``end``."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("full_date"))
    d = F.col("full_date")
    return days.select(date_key(d).alias("date_key"), d,
                       F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
                       month_name(d).alias("month_name"), day_name(d).alias("day_name"),
                       F.quarter(d).alias("financial_qtr"), is_weekend(d).alias("weekend"))


def build_weather(raw: DataFrame) -> DataFrame:
    """Weather dimension: renamed measures (units as recorded), rain and snow flags,
    date key and ids in date order. Identical repeated rows count once."""
    w = raw.select(*[f.name for f in WEATHER_DAILY.fields]).distinct()
    w = w.select(
        F.col("date").alias("rec_date"), F.col("station"),
        F.col("awnd").alias("avg_wind"), F.col("prcp").alias("precipitation"),
        F.col("snow").alias("snow_amt"), F.col("snwd").alias("snow_depth"),
        F.col("tavg").alias("avg_temp"), F.col("tmax").alias("max_temp"),
        F.col("tmin").alias("min_temp"), date_key("date").alias("date_key"),
        threshold_flag("prcp", 0).alias("rain"), threshold_flag("snow", 0).alias("snow"))
    # One row per station and day: bounded by the calendar, so one window ranks it.
    w = rank_small(w, [F.col("rec_date").asc_nulls_first(), F.col("station").asc_nulls_first()])
    return w.select("id", "rec_date", "avg_wind", "precipitation", "snow_amt", "snow_depth",
                    "avg_temp", "max_temp", "min_temp", "date_key", "rain", "snow")


def build_trip_demo(clean: DataFrame, year: int = TRIP_YEAR) -> DataFrame:
    """Rider demographics: one row per (user_type, birth_year, gender), numbered in
    order of first appearance (smallest clean-trip id).

    The smallest id of a combination belongs to its smallest row in id order,
    so the ranking uses ``min(struct(id order))`` per combination: a map-side
    combinable aggregate that needs no ids, so the dimension can be built
    without the numbering pass. The result is bounded by the attribute domain.
    """
    if "id" in clean.columns:
        first = F.min("id")
    else:
        first = F.min(F.struct(*[F.col("_raw_user_type" if c == "user_type" else c)
                                 for c in ID_ORDER]))
    combos = clean.groupBy("user_type", "birth_year", "gender").agg(first.alias("_first"))
    ranked = rank_small(combos, [F.col("_first")])
    return ranked.select("id", "user_type", "gender", "birth_year",
                         age_from_birth_year("birth_year", year).alias("age"))


def station_observations(trips: DataFrame) -> DataFrame:
    """Two observations per trip: start station at start time, end station at stop time."""
    return trips.select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("id"),
                 F.col("start_station_name").alias("station_name"),
                 F.col("start_station_latitude").alias("latitude"),
                 F.col("start_station_longitude").alias("longitude"),
                 F.col("start_time").alias("seen_at")),
        F.struct(F.col("end_station_id").alias("id"),
                 F.col("end_station_name").alias("station_name"),
                 F.col("end_station_latitude").alias("latitude"),
                 F.col("end_station_longitude").alias("longitude"),
                 F.col("stop_time").alias("seen_at")))))


def latest_station_observations(observations: DataFrame) -> DataFrame:
    """One row per station id: the latest observation wins; among observations at that time
    the greatest name (then position) wins.

    A station's few names and positions are reduced to their latest times first, which needs
    no sort of the observations."""
    obs = (observations.filter(F.col("id").isNotNull())
           .groupBy("id", "station_name", "latitude", "longitude").agg(F.max("seen_at").alias("seen_at")))
    latest = obs.groupBy("id").agg(F.max(F.struct("seen_at", "station_name", "latitude", "longitude")).alias("s"))
    return latest.select("id", "s.station_name", "s.latitude", "s.longitude", "s.seen_at")


def build_stations(clean: DataFrame) -> DataFrame:
    """Station dimension of clean trips, as last observed."""
    return latest_station_observations(station_observations(clean)).drop("seen_at")


def build_rides(clean: DataFrame, trip_demo: DataFrame) -> DataFrame:
    """Rides fact: each clean trip with its date key and demographic key.

    The demographic key is found by a null-safe join on (user_type,
    birth_year, gender), so riders with no birth year keep their key.
    """
    demo = trip_demo.select(F.col("id").alias("trip_demo"), F.col("user_type").alias("_u"),
                            F.col("birth_year").alias("_b"), F.col("gender").alias("_g"))
    cond = (clean["user_type"].eqNullSafe(demo["_u"]) & clean["birth_year"].eqNullSafe(demo["_b"])
            & clean["gender"].eqNullSafe(demo["_g"]))
    # One row per rider type, birth year and gender, however many trips there are: trips stay put.
    joined = clean.join(F.broadcast(demo), cond, "inner")
    return joined.select("id", date_key("start_time").alias("date_key"), "trip_duration",
                         "trip_minutes", "trip_hours", "trip_days", "start_time", "stop_time",
                         "start_station_id", "end_station_id", "bike_id", "valid_duration",
                         "trip_demo")


@dataclass
class BikeStar:
    """The five warehouse tables."""
    date_dim: DataFrame
    weather: DataFrame
    stations: DataFrame
    trip_demo: DataFrame
    rides: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"date_dim": self.date_dim, "weather": self.weather, "stations": self.stations,
                "trip_demo": self.trip_demo, "rides": self.rides}


def build_star(spark: SparkSession, trips_raw: DataFrame, weather_raw: DataFrame,
               with_ids: bool = True) -> BikeStar:
    """All five tables as plans over the raw inputs.

    ``with_ids=False`` is for reports that aggregate rides only: rides have no ids and keep the
    rider's attributes in place of a key, so neither the ordered numbering pass nor the rider
    dimension is needed.
    """
    clean = clean_trips(trips_raw) if with_ids else clean_trip_rows(trips_raw)
    demo = build_trip_demo(clean)
    rides = build_rides(clean, demo) if with_ids else clean.withColumn("date_key", date_key("start_time"))
    return BikeStar(build_date_dim(spark), build_weather(weather_raw), build_stations(clean), demo, rides)


# ---------------------------------------------------------------- views

def _counts_by_rider(star: BikeStar, keys: list[str], attributes: list[str]) -> DataFrame:
    """Rides (``_n``) and late returns (``_late``) with the rider's attributes. Where rides hold a key
    instead, they are counted by it first, and its attributes joined to the counts."""
    has_key = "trip_demo" in star.rides.columns
    counts = (star.rides.groupBy(*keys, *(["trip_demo"] if has_key else attributes))
              .agg(F.count(F.lit(1)).alias("_n"), F.count_if(~F.col("valid_duration")).alias("_late")))
    if not has_key:
        return counts
    return counts.join(star.trip_demo.select(F.col("id").alias("trip_demo"), *attributes), "trip_demo", "left")


def daily_counts(star: BikeStar) -> DataFrame:
    """Per calendar day: total, subscriber, customer, unknown and late rides; 0 on empty days."""
    typed = _counts_by_rider(star, ["date_key"], ["user_type"])

    def by_type(name: str):
        return F.sum(F.when(F.col("user_type") == F.lit(name), F.col("_n")).otherwise(0))

    per_day = typed.groupBy("date_key").agg(
        F.sum("_n").alias("ride_totals"), by_type("Subscriber").alias("subscriber_rides"),
        by_type("Customer").alias("customer_rides"), by_type("Unknown").alias("unknown_rides"),
        F.sum("_late").alias("late_return"))
    out = star.date_dim.join(per_day, "date_key", "left")
    counts = ["ride_totals", "subscriber_rides", "customer_rides", "unknown_rides", "late_return"]
    return out.select("date_key", "full_date", "month_name", "day", "day_name", "weekend",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def daily_data(star: BikeStar) -> DataFrame:
    """Daily counts beside that day's weather; days without weather are left out,
    also from the month-to-date running total."""
    counts = daily_counts(star)
    weather = star.weather.select("date_key", "min_temp", "avg_temp", "max_temp", "avg_wind",
                                  "precipitation", "snow_amt", "rain", "snow")
    both = counts.join(weather, "date_key", "inner")
    month = Window.partitionBy(F.year("full_date"), F.month("full_date")).orderBy("date_key")
    both = both.withColumn("month_running_total", F.sum("ride_totals").over(month))
    return both.select("date_key", "full_date", "month_name", "day", "ride_totals",
                       "month_running_total", "subscriber_rides", "customer_rides",
                       "unknown_rides", "late_return", "weekend", "min_temp", "avg_temp",
                       "max_temp", "avg_wind", "precipitation", "snow_amt", "rain", "snow")


def monthly_data(star: BikeStar) -> DataFrame:
    """Per month of daily_data: rounded daily means and totals, late returns,
    mean temperature, wet days and maxima."""
    dd = daily_data(star)
    g = dd.groupBy(F.year("full_date").alias("_year"), F.month("full_date").alias("month"),
                   "month_name")
    out = g.agg(
        round_half_up(F.avg("ride_totals")).alias("avg_daily_rides"),
        F.sum("ride_totals").alias("total_rides"),
        round_half_up(F.avg("customer_rides")).alias("avg_customer_rides"),
        F.sum("customer_rides").alias("total_customer_rides"),
        round_half_up(F.avg("subscriber_rides")).alias("avg_subscriber_rides"),
        F.sum("subscriber_rides").alias("total_subscriber_rides"),
        round_half_up(F.avg("unknown_rides")).alias("avg_unknown_rides"),
        F.sum("unknown_rides").alias("total_unknown_rides"),
        F.sum("late_return").alias("total_late_returns"),
        round_half_up(F.avg("avg_temp")).alias("monthly_avg_temp"),
        F.count_if(F.col("snow")).alias("days_with_snow"),
        F.count_if(F.col("rain")).alias("days_with_rain"),
        F.max("snow_amt").alias("max_snow_amt"), F.max("precipitation").alias("max_precipitation"))
    return out.orderBy("_year", "month").drop("_year")


def late_returns(star: BikeStar) -> DataFrame:
    """Rides kept over a day, with date, hours, bike, both station names and user type."""
    late = star.rides.filter(~F.col("valid_duration"))
    dates = star.date_dim.select("date_key", "full_date")
    start = star.stations.select(F.col("id").alias("start_station_id"),
                                 F.col("station_name").alias("start_location"))
    end = star.stations.select(F.col("id").alias("end_station_id"),
                               F.col("station_name").alias("end_location"))
    demo = star.trip_demo.select(F.col("id").alias("trip_demo"), "user_type")
    out = (late.join(dates, "date_key", "left").join(start, "start_station_id", "left")
           .join(end, "end_station_id", "left").join(demo, "trip_demo", "left"))
    return out.select("full_date", "id", "trip_hours", "bike_id", "start_location",
                      "end_location", "user_type")


def week_summary(star: BikeStar) -> DataFrame:
    """Rounded mean rides per weekday over all days (empty days count), busiest first."""
    dc = daily_counts(star)
    out = dc.groupBy("day_name").agg(
        round_half_up(F.avg("ride_totals")).alias("avg_rides"),
        round_half_up(F.avg("customer_rides")).alias("avg_customer_rides"),
        round_half_up(F.avg("subscriber_rides")).alias("avg_subscriber_rides"),
        F.min(F.dayofweek("full_date")).alias("_dow"))
    return out.orderBy(F.col("avg_rides").desc(), "_dow").drop("_dow")


def hourly_summary(star: BikeStar) -> DataFrame:
    """Rides per start hour, latest hour first; hours without rides are absent."""
    return (star.rides.groupBy(F.hour("start_time").alias("start_hour"))
            .agg(F.count(F.lit(1)).alias("ride_totals"))
            .orderBy(F.col("start_hour").desc()))


def trip_demographics(star: BikeStar) -> DataFrame:
    """Rides per (age, gender, user type); an unknown age is its own group."""
    out = (_counts_by_rider(star, [], ["age", "gender", "user_type"]).groupBy("age", "gender", "user_type")
           .agg(F.sum("_n").cast("long").alias("total_rides")))
    return (out.select("total_rides", "age", "gender", "user_type")
            .orderBy(F.col("user_type").asc_nulls_last(), F.col("gender").asc_nulls_last(),
                     F.col("age").asc_nulls_last()))


def rides_by_weather(star: BikeStar) -> DataFrame:
    """Ride volume and late returns on rainy, snowy and dry days (days with weather)."""
    dd = daily_data(star)
    out = dd.groupBy("rain", "snow").agg(F.count(F.lit(1)).alias("days"),
                                         F.sum("ride_totals").alias("total_rides"),
                                         F.sum("late_return").alias("_late"))
    return out.select("rain", "snow", "days", "total_rides",
                      (F.col("total_rides") / F.col("days")).alias("mean_daily_rides"),
                      (F.col("_late") / F.col("days")).alias("mean_late_returns"))


def trip_duration_by_weather(star: BikeStar) -> DataFrame:
    """Per rain/snow day type (days with weather): rides, mean trip minutes and exact
    median and 90th percentile of trip minutes."""
    flags = star.weather.select("date_key", "rain", "snow")
    rides = star.rides.select("date_key", "trip_minutes").join(flags, "date_key")
    means = rides.groupBy("rain", "snow").agg(F.avg("trip_minutes").alias("mean_minutes"))
    spread = exact_quantiles(rides, ["rain", "snow"], "trip_minutes", [0.5, 0.9],
                             ["median_minutes", "p90_minutes"])
    return (spread.join(means, ["rain", "snow"])
            .select("rain", "snow", F.col("n").alias("rides"), "mean_minutes", "median_minutes",
                    "p90_minutes"))


def station_daily_flows(clean: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow per station and day (arrivals by stop date)."""
    moves = clean.select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"),
                 F.to_date("start_time").alias("flow_date"),
                 F.lit(1).alias("_dep"), F.lit(0).alias("_arr")),
        F.struct(F.col("end_station_id").alias("station_id"),
                 F.to_date("stop_time").alias("flow_date"),
                 F.lit(0).alias("_dep"), F.lit(1).alias("_arr")))))
    out = moves.groupBy("station_id", "flow_date").agg(
        F.sum("_dep").cast("long").alias("departures"), F.sum("_arr").cast("long").alias("arrivals"))
    return out.withColumn("net_flow", F.col("arrivals") - F.col("departures"))


def station_rebalancing_need(clean: DataFrame) -> DataFrame:
    """Per station: the running balance of bikes that came and left, its lowest and highest
    points, and the bikes a dock needs at the start so it never runs empty.

    The balance is followed from move to move within each day, where moves at the same moment
    count together, and days are then chained: one row per station and day, so even the
    busiest station is a small partition.
    """
    moves = clean.select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start_time").alias("at"), F.lit(-1).alias("change")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("stop_time").alias("at"), F.lit(1).alias("change")))))
    moves = moves.withColumn("day", F.to_date("at")).groupBy("station_id", "day", "at").agg(
        F.count_if(F.col("change") < 0).alias("departures"), F.count_if(F.col("change") > 0).alias("arrivals"))
    in_day = Window.partitionBy("station_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (moves.withColumn("_so_far", F.sum(F.col("arrivals") - F.col("departures")).over(in_day)).groupBy("station_id", "day")
            .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
                 F.min("_so_far").alias("_low"), F.max("_so_far").alias("_high")))
    before = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.coalesce(F.sum(F.col("arrivals") - F.col("departures")).over(before), F.lit(0)))
    out = days.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("days"), F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
        F.sum(F.col("arrivals") - F.col("departures")).alias("net_flow"),
        F.min(F.col("_before") + F.col("_low")).alias("lowest_balance"),
        F.max(F.col("_before") + F.col("_high")).alias("highest_balance"))
    return out.withColumn("bikes_needed", F.greatest(-F.col("lowest_balance"), F.lit(0)).cast("long"))


def station_routes(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Rides, mean minutes of valid rides and share of departures for every pair of stations.

    Trips are counted per pair first, so the busiest station is a few rows when its departures
    are added up and names are joined.
    """
    minutes = F.when(F.col("valid_duration"), F.col("trip_duration") / 60.0)
    pairs = clean.groupBy("start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("rides"), F.avg(minutes).alias("mean_minutes"))
    departures = F.sum("rides").over(Window.partitionBy("start_station_id"))
    names = stations.select("id", "station_name")
    start = names.toDF("start_station_id", "start_station")
    end = names.toDF("end_station_id", "end_station")
    return (pairs.withColumn("share_of_departures", F.col("rides") / departures)
            .join(start, "start_station_id", "left").join(end, "end_station_id", "left")
            .select("start_station_id", "end_station_id", "start_station", "end_station", "rides", "mean_minutes",
                    "share_of_departures"))


def bike_relocations(clean: DataFrame) -> DataFrame:
    """Bikes moved without a ride: trips that start elsewhere than the bike's last trip ended."""
    trips = Window.partitionBy("bike_id").orderBy("id")
    return (clean.select("id", "bike_id", F.lag("end_station_id").over(trips).alias("from_station_id"),
                         F.lag("stop_time").over(trips).alias("left_at"), F.col("start_station_id").alias("to_station_id"),
                         F.col("start_time").alias("found_at"))
            .filter(F.col("from_station_id") != F.col("to_station_id")))


def fleet_in_use(raw: DataFrame, days: DataFrame) -> DataFrame:
    """Bikes out at the same time on each day: the most, the first moment with that many, and the mean.

    A trip counts from where the bike's earlier trips have ended, so a bike with repeated or
    overlapping trips is out once. What is left is cut at midnight, and each day counts its own
    departures and returns: even the busiest day is one row per moment.
    """
    before = F.max("stop_time").over(Window.partitionBy("bike_id").orderBy("start_time").rowsBetween(Window.unboundedPreceding, -1))
    out = (raw.select("bike_id", "stop_time", F.greatest("start_time", before).alias("since")).filter("since < stop_time")
           .select("since", "stop_time", F.explode(F.sequence(F.to_date("since"), F.to_date("stop_time"))).alias("full_date")))
    midnight, next_midnight = F.col("full_date").cast("timestamp_ntz"), F.date_add("full_date", 1).cast("timestamp_ntz")
    out = (out.select("full_date", F.greatest("since", midnight).alias("since"), F.least("stop_time", next_midnight).alias("until"))
           .filter("since < until"))
    microseconds = F.timestamp_diff("MICROSECOND", F.col("since"), F.col("until"))
    moments = (out.select("full_date", F.inline(F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("change"), microseconds.alias("length")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("length")))))
        .groupBy("full_date", "at").agg(F.sum("change").alias("change"), F.sum("length").alias("length")))
    so_far = F.sum("change").over(Window.partitionBy("full_date").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_day = (moments.withColumn("out", so_far).groupBy("full_date")
               .agg(F.min(F.struct((-F.col("out")).alias("less"), "at")).alias("_most"), F.sum("length").alias("_length")))
    return days.select("full_date").join(per_day, "full_date", "left").select(
        "full_date", F.coalesce(-F.col("_most.less"), F.lit(0)).cast("long").alias("most_out"),
        F.coalesce("_most.at", midnight).alias("most_out_at"),
        (F.coalesce("_length", F.lit(0)) / F.lit(86400e6)).alias("mean_out"))


# What the gender codes of trips stand for.
GENDERS = {0: "unknown", 1: "male", 2: "female"}


def ride_extract(star: BikeStar) -> DataFrame:
    """One wide row per ride: calendar, station names, rider attributes and the day's weather."""
    demo = star.trip_demo.select(F.col("id").alias("trip_demo"), "user_type", "age", "gender")
    demo = lookup_labels(demo, "gender", GENDERS, "_label").drop("gender").withColumnRenamed("_label", "gender")
    names = star.stations.select("id", "station_name")
    weather = star.weather.select("date_key", "avg_temp", "precipitation", "rain", "snow")
    day = F.to_date("start_time")
    return (star.rides.join(F.broadcast(demo), "trip_demo", "left").join(names.toDF("start_station_id", "start_station"), "start_station_id", "left")
            .join(names.toDF("end_station_id", "end_station"), "end_station_id", "left").join(weather, "date_key", "left")
            .select("id", day.alias("ride_date"), month_name(day).alias("month_name"), day_name(day).alias("day_name"),
                    is_weekend(day).alias("weekend"), "start_time", "trip_minutes", "valid_duration", "bike_id", "start_station",
                    "end_station", "user_type", "gender", "age", "avg_temp", "precipitation", "rain", "snow"))


def station_hourly_utilisation(clean: DataFrame) -> DataFrame:
    """Per start station and hour of day: departures, the days with a departure in that
    hour, and mean departures per such day, to size docks by time of day.

    Departures are first counted per station, day and hour (map-side combined), so
    a hub station reaches the second aggregate as one row per day and hour.
    """
    per_day = (clean.groupBy(F.col("start_station_id").alias("station_id"),
                             F.to_date("start_time").alias("_day"),
                             F.hour("start_time").alias("hour"))
               .agg(F.count(F.lit(1)).alias("_n")))
    out = per_day.groupBy("station_id", "hour").agg(
        F.sum("_n").alias("departures"), F.count(F.lit(1)).alias("days"))
    return out.select("station_id", "hour", F.col("departures").cast("long"),
                      F.col("days").cast("long"),
                      (F.col("departures") / F.col("days")).alias("mean_departures"))


def late_returns_by_station(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Late-return counts and shares per start station."""
    per = clean.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("rides"), F.count_if(~F.col("valid_duration")).alias("late_returns"))
    names = stations.select(F.col("id").alias("station_id"), "station_name")
    return (per.join(names, "station_id", "left")
            .select("station_id", "station_name", "rides", "late_returns",
                    (F.col("late_returns") / F.col("rides")).alias("late_share")))


def station_name_conflicts(raw: DataFrame) -> DataFrame:
    """Station ids seen with more than one (name, latitude, longitude) in raw trips."""
    obs = (station_observations(raw).filter(F.col("id").isNotNull())
           .select("id", "station_name", "latitude", "longitude").distinct())
    per = obs.groupBy("id").agg(F.count(F.lit(1)).alias("variants"),
                                F.array_sort(F.collect_set("station_name")).alias("names"))
    return (per.filter(F.col("variants") > 1)
            .select(F.col("id").alias("station_id"), F.col("variants").cast("long"), "names"))


def warehouse_key_checks(star: BikeStar) -> DataFrame:
    """Primary-key checks on the five tables and foreign-key checks of rides and weather."""
    s = star
    return union_checks([
        check_primary_key(s.date_dim, "date_key", "pk_date_dim"),
        check_primary_key(s.weather, "id", "pk_weather"),
        check_primary_key(s.stations, "id", "pk_stations"),
        check_primary_key(s.trip_demo, "id", "pk_trip_demo"),
        check_primary_key(s.rides, "id", "pk_rides"),
        check_foreign_keys(s.rides, [
            ("date_key", s.date_dim, "date_key", "fk_rides_date"),
            ("start_station_id", s.stations, "id", "fk_rides_start_station"),
            ("end_station_id", s.stations, "id", "fk_rides_end_station"),
            ("trip_demo", s.trip_demo, "id", "fk_rides_trip_demo")]),
        check_foreign_key(s.weather, s.date_dim, "date_key", "date_key", "fk_weather_date"),
    ])


# What daily rides are expected from.
DAY_INPUTS = ["avg_temp", "precipitation", "snow_amt", "weekend"]


def expected_daily_rides(days: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rides to expect on each row of ``daily_data`` from its weather and weekday, and the weights
    (input, weight) behind them. ``days`` is read twice, so it should be a stored table."""
    days = days.withColumn("weekend", F.col("weekend").cast("int"))
    weights = fit_least_squares(days, "ride_totals", DAY_INPUTS)
    table = days.sparkSession.createDataFrame(list((weights or {}).items()), "input string, weight double")
    return days.select("date_key", "full_date", "ride_totals", fitted(weights, "ride_totals").alias("expected_rides")), table


# ---------------------------------------------------------------- raw-trip profiles

def trip_null_profile(raw: DataFrame) -> DataFrame:
    """Per raw trip column: values present, missing and percent missing."""
    return null_profile(raw.select(*RAW_COLUMNS)).drop("position")


def weather_null_profile(raw: DataFrame) -> DataFrame:
    """Per column of the raw weather record: present, missing and percent missing."""
    return null_profile(raw.select(*[f.name for f in WEATHER_DAILY.fields])).drop("position")


def trip_numeric_summary(raw: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each numeric trip column."""
    return describe_numeric(raw, NUMERIC_TRIP_COLUMNS)


def weather_numeric_summary(raw: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each numeric weather column."""
    return describe_numeric(raw, NUMERIC_WEATHER_COLUMNS)


def trip_duplicate_count(raw: DataFrame) -> DataFrame:
    """Raw trip rows, distinct rows and exact repeats, in one shuffle."""
    return duplicate_count(raw.select(*RAW_COLUMNS))


def user_type_counts(raw: DataFrame) -> DataFrame:
    """Frequency of each recorded user type, largest first; missing excluded."""
    return (raw.filter(F.col("user_type").isNotNull()).groupBy("user_type")
            .agg(F.count(F.lit(1)).alias("rides"))
            .orderBy(F.col("rides").desc(), "user_type"))


def missing_birth_year_share(raw: DataFrame) -> DataFrame:
    """Share of trips without birth year per (user type, gender); null instead of 0."""
    out = (raw.filter(F.col("user_type").isNotNull()).groupBy("user_type", "gender")
           .agg(F.count(F.lit(1)).alias("rides"),
                F.count_if(F.col("birth_year").isNull()).alias("missing_birth_year")))
    return out.withColumn("missing_share",
                          F.nullif(F.col("missing_birth_year"), F.lit(0)) / F.col("rides"))


def missing_user_type_by_month(raw: DataFrame) -> DataFrame:
    """Monthly distribution of trips without user type beside that of all trips.

    Months between the first and last are filled with zeros; the per-month
    table is bounded by the months in the span, so its totals use a window.
    """
    per = (raw.select(F.last_day(F.to_date("start_time")).alias("month_end"),
                      F.col("user_type").isNull().alias("_miss"))
           .filter(F.col("month_end").isNotNull())
           .groupBy("month_end")
           .agg(F.count(F.lit(1)).alias("all_rides"), F.count_if("_miss").alias("missing_rides")))
    span = per.agg(F.trunc(F.min("month_end"), "month").alias("_a"),
                   F.trunc(F.max("month_end"), "month").alias("_b"))
    spine = (span.select(F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 MONTH"))).alias("_m"))
             .select(F.last_day("_m").alias("month_end")))
    months = spine.join(per, "month_end", "left").select(
        "month_end", F.coalesce("all_rides", F.lit(0)).alias("all_rides"),
        F.coalesce("missing_rides", F.lit(0)).alias("missing_rides"))
    everything = Window.partitionBy()
    return months.select(
        "month_end", F.col("all_rides").cast("long").alias("all_rides"),
        (F.col("all_rides") / F.sum("all_rides").over(everything)).alias("all_share"),
        F.col("missing_rides").cast("long").alias("missing_rides"),
        F.try_divide(F.col("missing_rides").cast("double"),
                     F.nullif(F.sum("missing_rides").over(everything), F.lit(0))).alias("missing_share")
    ).orderBy("month_end")


def gender_share_by_user_type(clean: DataFrame) -> DataFrame:
    """Rides per (user type, gender) as shares of the gender's and the user type's rides."""
    per = clean.groupBy("user_type", "gender").agg(F.count(F.lit(1)).alias("rides"))
    by_gender = Window.partitionBy("gender")
    by_type = Window.partitionBy("user_type")
    return per.select("user_type", "gender", "rides",
                      (F.col("rides") / F.sum("rides").over(by_gender)).alias("share_of_gender"),
                      (F.col("rides") / F.sum("rides").over(by_type)).alias("share_of_user_type"))


def oldest_riders(raw: DataFrame, k: int = 10, year: int = TRIP_YEAR) -> DataFrame:
    """The ``k`` largest rider ages (one row per trip row), ranked 1..k."""
    ages = (raw.filter(F.col("birth_year").isNotNull())
            .select(age_from_birth_year("birth_year", year).alias("age"))
            .orderBy(F.col("age").desc()).limit(k))
    return ages.select(F.row_number().over(Window.orderBy(F.col("age").desc())).alias("rank"), "age")


def approx_trip_duration_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of trip duration per start station.

    A bounded quantile sketch per station is merged map-side (see
    ``approx_quantiles``), so a hub station does not need its trips in one task.
    """
    return approx_quantiles(clean, ["start_station_id"], "trip_duration", [0.5, 0.9],
                            ["p50", "p90"], accuracy).withColumnRenamed("n", "rides")


# ---------------------------------------------------------------- import and load jobs

def import_trip_files(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Raw trips from a folder of monthly CSV files, whatever the order of their columns. Files with
    other columns, such as the weather, are left out. The table is stored below ``target``,
    replacing earlier output."""
    read_delivered(spark, folder, BIKE_TRIPS, pattern="*.csv").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


LOAD_ORDER = ["date_dim", "weather", "stations", "trip_demo", "rides"]


def store_table(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write ``df`` to ``path``; return the stored table and the rows written (observed
    during the write, so no second pass counts them)."""
    written = Observation()
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), written.get["rows"]


def load_bike_warehouse(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Load the star from raw trips and weather into ``target``; report rows per table.

    Each run writes its tables below ``target/runs/<run>``: numbered clean
    trips are staged once (cutting lineage, so a lost executor reruns from
    there), then the dimensions, then rides. Key checks run on the staged
    tables; only when all pass is a commit record appended below
    ``target/commits``. Readers see the newest committed run
    (``read_bike_warehouse``), so a rerun, or a rerun after a stop part-way,
    never exposes doubled or partial tables.
    """
    run = f"{_runs_committed(spark, target):010d}_{new_run_id()[:8]}"
    root = f"{target.rstrip('/')}/runs/{run}"
    trips_raw = read_table(spark, tables_dir, "bike_trips")
    weather_raw = read_table(spark, tables_dir, "weather_daily")
    clean = clean_trips(trips_raw)
    staged: dict[str, DataFrame] = {}
    counts: dict[str, int] = {}
    staged["date_dim"], counts["date_dim"] = store_table(build_date_dim(spark), f"{root}/date_dim")
    staged["weather"], counts["weather"] = store_table(build_weather(weather_raw), f"{root}/weather")
    staged["stations"], counts["stations"] = store_table(build_stations(clean), f"{root}/stations")
    staged["trip_demo"], counts["trip_demo"] = store_table(build_trip_demo(clean), f"{root}/trip_demo")
    staged["rides"], counts["rides"] = store_table(build_rides(clean, staged["trip_demo"]),
                                              f"{root}/rides")
    star = BikeStar(**staged)
    try:
        enforce(warehouse_key_checks(star))
    except QualityGateError:
        delete_own_folder(spark, root)
        raise
    commit = spark.createDataFrame([(name, counts[name]) for name in LOAD_ORDER],
                                   "table_name string, row_count bigint")
    commit.coalesce(1).write.mode("overwrite").parquet(f"{target.rstrip('/')}/commits/run={run}")
    follow_newest_load(spark, target)
    return read_load_report(spark, target)


def _runs_committed(spark: SparkSession, target: str) -> int:
    """How many loads came before: runs are named in this order, whatever the clock says."""
    try:
        return spark.read.parquet(f"{target.rstrip('/')}/commits").select("run").distinct().count()
    except AnalysisException:
        return 0


def _latest_run(spark: SparkSession, target: str) -> str:
    commits = spark.read.parquet(f"{target.rstrip('/')}/commits")
    row = commits.agg(F.max(F.col("run").cast("string")).alias("run")).first()
    if row is None or row["run"] is None:
        raise FileNotFoundError(f"no committed warehouse load under {target}")
    return row["run"]


def read_load_report(spark: SparkSession, target: str) -> DataFrame:
    """Rows per table of the newest committed load."""
    run = _latest_run(spark, target)
    return (spark.read.parquet(f"{target.rstrip('/')}/commits/run={run}")
            .select("table_name", "row_count"))


def newest_load_folder(spark: SparkSession, target: str) -> str:
    """Where the newest committed load keeps its five tables."""
    return f"{target.rstrip('/')}/runs/{_latest_run(spark, target)}"


def table_location(spark: SparkSession, name: str) -> str:
    """The folder of a catalog table that was created over existing files; empty for others."""
    rows = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    return rows.get("Location", "") if rows.get("Type") == "EXTERNAL" else ""


def follow_newest_load(spark: SparkSession, target: str, adopt: bool = False) -> None:
    """Point catalog tables that show a load below ``target`` to its newest one. With ``adopt``,
    tables that show the loads of another folder move here too."""
    folder = newest_load_folder(spark, target)
    for name in LOAD_ORDER:
        shown = table_location(spark, name) if spark.catalog.tableExists(name) else ""
        if shown and (adopt or f"{target.rstrip('/')}/runs/" in shown):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}/{name}'")
            spark.catalog.refreshTable(name)


def read_bike_warehouse(spark: SparkSession, target: str) -> BikeStar:
    """The five tables of the newest committed load."""
    root = newest_load_folder(spark, target)
    return BikeStar(**{name: spark.read.parquet(f"{root}/{name}") for name in LOAD_ORDER})


# ---------------------------------------------------------------- jobs over a tables folder

def star_from_tables(spark: SparkSession, tables_dir: str, with_ids: bool = False) -> BikeStar:
    """The star over a tables folder; with ids, numbered rows are staged in the shared folder."""
    return build_star(spark, read_table(spark, tables_dir, "bike_trips"),
                      read_table(spark, tables_dir, "weather_daily"), with_ids)


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bike_trips")


def clean_trips_job(spark, tables_dir):
    return clean_trips(_trips(spark, tables_dir))


def build_weather_job(spark, tables_dir):
    return build_weather(read_table(spark, tables_dir, "weather_daily"))


def build_trip_demo_job(spark, tables_dir):
    return build_trip_demo(clean_trip_rows(_trips(spark, tables_dir)))


def build_stations_job(spark, tables_dir):
    return build_stations(clean_trip_rows(_trips(spark, tables_dir)))


def build_rides_job(spark, tables_dir):
    return star_from_tables(spark, tables_dir, with_ids=True).rides


def daily_counts_job(spark, tables_dir):
    return daily_counts(star_from_tables(spark, tables_dir))


def daily_data_job(spark, tables_dir):
    return daily_data(star_from_tables(spark, tables_dir))


def monthly_data_job(spark, tables_dir):
    return monthly_data(star_from_tables(spark, tables_dir))


def late_returns_job(spark, tables_dir):
    return late_returns(star_from_tables(spark, tables_dir, with_ids=True))


def week_summary_job(spark, tables_dir):
    return week_summary(star_from_tables(spark, tables_dir))


def hourly_summary_job(spark, tables_dir):
    return hourly_summary(star_from_tables(spark, tables_dir))


def trip_demographics_job(spark, tables_dir):
    return trip_demographics(star_from_tables(spark, tables_dir))


def rides_by_weather_job(spark, tables_dir):
    return rides_by_weather(star_from_tables(spark, tables_dir))


def trip_duration_by_weather_job(spark, tables_dir):
    return trip_duration_by_weather(star_from_tables(spark, tables_dir))


def station_daily_flows_job(spark, tables_dir):
    return station_daily_flows(clean_trip_rows(_trips(spark, tables_dir)))


def station_rebalancing_need_job(spark, tables_dir):
    return station_rebalancing_need(clean_trip_rows(_trips(spark, tables_dir)))


def station_hourly_utilisation_job(spark, tables_dir):
    return station_hourly_utilisation(clean_trip_rows(_trips(spark, tables_dir)))


def late_returns_by_station_job(spark, tables_dir):
    clean = clean_trip_rows(_trips(spark, tables_dir))
    return late_returns_by_station(clean, build_stations(clean))


def station_name_conflicts_job(spark, tables_dir):
    return station_name_conflicts(_trips(spark, tables_dir))


def warehouse_key_checks_job(spark, tables_dir):
    return warehouse_key_checks(star_from_tables(spark, tables_dir, with_ids=True))


def trip_null_profile_job(spark, tables_dir):
    return trip_null_profile(_trips(spark, tables_dir))


def weather_null_profile_job(spark, tables_dir):
    return weather_null_profile(read_table(spark, tables_dir, "weather_daily"))


def trip_numeric_summary_job(spark, tables_dir):
    return trip_numeric_summary(_trips(spark, tables_dir))


def weather_numeric_summary_job(spark, tables_dir):
    return weather_numeric_summary(read_table(spark, tables_dir, "weather_daily"))


def trip_duplicate_count_job(spark, tables_dir):
    return trip_duplicate_count(_trips(spark, tables_dir))


def user_type_counts_job(spark, tables_dir):
    return user_type_counts(_trips(spark, tables_dir))


def missing_birth_year_share_job(spark, tables_dir):
    return missing_birth_year_share(_trips(spark, tables_dir))


def missing_user_type_by_month_job(spark, tables_dir):
    return missing_user_type_by_month(_trips(spark, tables_dir))


def gender_share_by_user_type_job(spark, tables_dir):
    return gender_share_by_user_type(clean_trip_rows(_trips(spark, tables_dir)))


def oldest_riders_job(spark, tables_dir):
    return oldest_riders(_trips(spark, tables_dir))


def approx_trip_duration_quantiles_job(spark, tables_dir):
    return approx_trip_duration_quantiles(clean_trip_rows(_trips(spark, tables_dir)))


def load_bike_warehouse_job(spark, tables_dir):
    """Load into a stable folder per input below the shared folder, so reruns replace."""
    return load_bike_warehouse(spark, tables_dir, job_folder(spark, "bike_warehouse",
                                                             folder_key(tables_dir)))


def station_routes_job(spark, tables_dir):
    clean = clean_trip_rows(_trips(spark, tables_dir))
    return station_routes(clean, build_stations(clean))


def bike_relocations_job(spark, tables_dir):
    return bike_relocations(clean_trips(_trips(spark, tables_dir)))


def ride_extract_job(spark, tables_dir):
    return ride_extract(star_from_tables(spark, tables_dir, with_ids=True))


def expected_daily_rides_job(spark, tables_dir):
    """The weights are stored beside the job's other tables, replacing earlier ones."""
    expected, weights = expected_daily_rides(stage_table(daily_data_job(spark, tables_dir), "daily_data"))
    weights.coalesce(1).write.mode("overwrite").parquet(job_folder(spark, "expected_daily_rides", folder_key(tables_dir)))
    return expected


def fleet_in_use_job(spark, tables_dir):
    return fleet_in_use(_trips(spark, tables_dir), build_date_dim(spark))
