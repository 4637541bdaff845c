"""Declared schemas of the raw tables the jobs receive.

Reading with a declared schema skips inference and fails loudly when a file
drifts from the layout the jobs were written for.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
_DATE = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BIKE_TRIPS = _struct(
    ("trip_duration", _I),
    ("start_time", _TS),
    ("stop_time", _TS),
    ("start_station_id", _L),
    ("start_station_name", _S),
    ("start_station_latitude", _D),
    ("start_station_longitude", _D),
    ("end_station_id", _L),
    ("end_station_name", _S),
    ("end_station_latitude", _D),
    ("end_station_longitude", _D),
    ("bike_id", _L),
    ("user_type", _S),
    ("birth_year", _I),
    ("gender", _I),
)

WEATHER_DAILY = _struct(
    ("station", _S),
    ("name", _S),
    ("date", _DATE),
    ("awnd", _D),
    ("pgtm", _D),
    ("prcp", _D),
    ("snow", _D),
    ("snwd", _D),
    ("tavg", _I),
    ("tmax", _I),
    ("tmin", _I),
    ("tsun", _D),
    ("wdf2", _I),
    ("wdf5", _I),
    ("wsf2", _D),
    ("wsf5", _D),
)

STUDENTS = _struct(
    ("uuid", _L),
    ("name", _S),
    ("dob", _S),
    ("sex", _S),
    ("contact_info", _S),
    ("job_id", _S),
    ("num_course_taken", _S),
    ("current_career_path_id", _S),
    ("time_spent_hrs", _S),
)

CAREER_PATHS = _struct(
    ("career_path_id", _L),
    ("career_path_name", _S),
    ("hours_to_complete", _I),
)

STUDENT_JOBS = _struct(
    ("job_id", _L),
    ("job_category", _S),
    ("avg_salary", _L),
)

FUNNEL_STEPS = _struct(
    ("user_id", _S),
    ("step", _S),
    ("step_time", _TS),
)

CENSUS_ROWS = _struct(
    ("shard_index", _I),
    ("area", _S),
    ("total_pop", _L),
    ("hispanic", _S),
    ("white", _S),
    ("black", _S),
    ("native", _S),
    ("asian", _S),
    ("pacific", _S),
    ("income", _S),
    ("gender_pop", _S),
    ("source_file", _S),
)

DEV_SURVEY = _struct(
    ("respondent_id", _L),
    ("year", _I),
    ("country", _S),
    ("employment", _S),
    ("dev_type", _S),
    ("undergrad_major", _S),
    ("years_code_pro", _D),
    ("converted_comp", _D),
    ("new_job_hunt", _S),
    ("new_job_hunt_research", _S),
    ("new_learn", _S),
)

DOMAIN_LINES = _struct(("line", _S))

CLICKSTREAM = _struct(
    ("referrer", _S),
    ("resource", _S),
    ("link_category", _S),
    ("language_code", _S),
    ("click_count", _L),
)

LEDGER_FILES = _struct(
    ("file_name", _S),
    ("content", _S),
)

GAMER_AVAILABILITY = _struct(
    ("gamer_id", _L),
    ("name", _S),
    ("availability", T.ArrayType(_S, True)),
)

RAW_TABLES: dict[str, T.StructType] = {
    "bike_trips": BIKE_TRIPS,
    "weather_daily": WEATHER_DAILY,
    "students": STUDENTS,
    "career_paths": CAREER_PATHS,
    "student_jobs": STUDENT_JOBS,
    "funnel_steps": FUNNEL_STEPS,
    "census_rows": CENSUS_ROWS,
    "dev_survey": DEV_SURVEY,
    "domain_lines": DOMAIN_LINES,
    "clickstream": CLICKSTREAM,
    "ledger_files": LEDGER_FILES,
    "gamer_availability": GAMER_AVAILABILITY,
}
