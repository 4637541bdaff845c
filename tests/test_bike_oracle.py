"""Bike warehouse jobs against their reference SQL, on sf0.01 and on the odd tables."""

from __future__ import annotations

import os

import pytest

from tessera.plans import bike, bike_sql
from tests.compare import compare, duck_connection
from tests.conftest import data_root

CASES = {
    "fleet_in_use": (bike.fleet_in_use_job, bike_sql.FLEET_IN_USE),
    "station_routes": (bike.station_routes_job, bike_sql.STATION_ROUTES),
    "bike_relocations": (bike.bike_relocations_job, bike_sql.BIKE_RELOCATIONS),
    "ride_extract": (bike.ride_extract_job, bike_sql.RIDE_EXTRACT),
    "station_hourly_utilisation": (bike.station_hourly_utilisation_job,
                                   bike_sql.STATION_HOURLY_UTILISATION),
    "trip_duration_by_weather": (bike.trip_duration_by_weather_job, bike_sql.TRIP_DURATION_BY_WEATHER),
    "station_rebalancing_need": (bike.station_rebalancing_need_job, bike_sql.STATION_REBALANCING_NEED),
    "weather_null_profile": (bike.weather_null_profile_job, bike_sql.WEATHER_NULL_PROFILE),
    "clean_trips": (bike.clean_trips_job, bike_sql.CLEAN_TRIPS),
    "build_weather": (bike.build_weather_job, bike_sql.BUILD_WEATHER),
    "build_trip_demo": (bike.build_trip_demo_job, bike_sql.BUILD_TRIP_DEMO),
    "build_stations": (bike.build_stations_job, bike_sql.BUILD_STATIONS),
    "build_rides": (bike.build_rides_job, bike_sql.BUILD_RIDES),
    "daily_counts": (bike.daily_counts_job, bike_sql.DAILY_COUNTS),
    "daily_data": (bike.daily_data_job, bike_sql.DAILY_DATA),
    "monthly_data": (bike.monthly_data_job, bike_sql.MONTHLY_DATA),
    "late_returns": (bike.late_returns_job, bike_sql.LATE_RETURNS),
    "week_summary": (bike.week_summary_job, bike_sql.WEEK_SUMMARY),
    "hourly_summary": (bike.hourly_summary_job, bike_sql.HOURLY_SUMMARY),
    "trip_demographics": (bike.trip_demographics_job, bike_sql.TRIP_DEMOGRAPHICS),
    "rides_by_weather": (bike.rides_by_weather_job, bike_sql.RIDES_BY_WEATHER),
    "station_daily_flows": (bike.station_daily_flows_job, bike_sql.STATION_DAILY_FLOWS),
    "late_returns_by_station": (bike.late_returns_by_station_job, bike_sql.LATE_RETURNS_BY_STATION),
    "station_name_conflicts": (bike.station_name_conflicts_job, bike_sql.STATION_NAME_CONFLICTS),
    "warehouse_key_checks": (bike.warehouse_key_checks_job, bike_sql.WAREHOUSE_KEY_CHECKS),
    "trip_null_profile": (bike.trip_null_profile_job, bike_sql.TRIP_NULL_PROFILE),
    "trip_numeric_summary": (bike.trip_numeric_summary_job, bike_sql.TRIP_NUMERIC_SUMMARY),
    "weather_numeric_summary": (bike.weather_numeric_summary_job, bike_sql.WEATHER_NUMERIC_SUMMARY),
    "trip_duplicate_count": (bike.trip_duplicate_count_job, bike_sql.TRIP_DUPLICATE_COUNT),
    "user_type_counts": (bike.user_type_counts_job, bike_sql.USER_TYPE_COUNTS),
    "missing_birth_year_share": (bike.missing_birth_year_share_job, bike_sql.MISSING_BIRTH_YEAR_SHARE),
    "missing_user_type_by_month": (bike.missing_user_type_by_month_job, bike_sql.MISSING_USER_TYPE_BY_MONTH),
    "gender_share_by_user_type": (bike.gender_share_by_user_type_job, bike_sql.GENDER_SHARE_BY_USER_TYPE),
    "oldest_riders": (bike.oldest_riders_job, bike_sql.OLDEST_RIDERS),
}

ORDERED = {"hourly_summary", "trip_demographics", "user_type_counts", "missing_user_type_by_month"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    tables = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    compare(job(spark, tables), duck_connection(tables), sql, ordered=name in ORDERED)
