"""Reference SQL (DuckDB dialect) for the bike warehouse jobs.

Each constant states, in plain SQL over the raw tables registered as views
under their own names, what the matching job returns. The tests run both and
compare. The CTE blocks build on each other the same way the jobs do.
"""

_RAW = ("trip_duration, start_time, stop_time, start_station_id, start_station_name, "
        "start_station_latitude, start_station_longitude, end_station_id, end_station_name, "
        "end_station_latitude, end_station_longitude, bike_id, user_type, birth_year, gender")

_ID_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in
                      ["start_time"] + [c.strip() for c in _RAW.split(",") if c.strip() != "start_time"])

# Clean trips: distinct rows, plausible ages, measures and gap-free ids.
CLEAN_TRIPS_CTE = f"""
kept_trips AS (
  SELECT DISTINCT {_RAW} FROM bike_trips
  WHERE birth_year IS NULL OR 2016 - birth_year <= 115
),
clean_trips AS (
  SELECT trip_duration, start_time, stop_time, start_station_id, start_station_name,
         start_station_latitude, start_station_longitude, end_station_id, end_station_name,
         end_station_latitude, end_station_longitude, bike_id,
         coalesce(user_type, 'Unknown') AS user_type, birth_year, gender,
         CAST(2016 - birth_year AS INTEGER) AS age,
         CAST(round_even(trip_duration::DOUBLE / 60.0::DOUBLE * 100.0::DOUBLE, 0) AS DOUBLE) / 100.0::DOUBLE AS trip_minutes,
         CAST(round_even(trip_duration::DOUBLE / 3600.0::DOUBLE * 100.0::DOUBLE, 0) AS DOUBLE) / 100.0::DOUBLE AS trip_hours,
         CAST(round_even(trip_duration::DOUBLE / 86400.0::DOUBLE * 100.0::DOUBLE, 0) AS DOUBLE) / 100.0::DOUBLE AS trip_days,
         NOT coalesce(trip_duration > 86400, false) AS valid_duration,
         CAST(row_number() OVER (ORDER BY {_ID_ORDER}) - 1 AS BIGINT) AS id
  FROM kept_trips
)"""

DATE_DIM_CTE = """
date_dim AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
         CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
         strftime(d, '%B') AS month_name, strftime(d, '%A') AS day_name,
         CAST(quarter(d) AS INTEGER) AS financial_qtr, dayofweek(d) IN (0, 6) AS weekend
  FROM generate_series(DATE '2016-01-01', DATE '2016-12-31', INTERVAL 1 DAY) t(d)
)"""

WEATHER_CTE = """
weather AS (
  SELECT CAST(row_number() OVER (ORDER BY date, station) - 1 AS BIGINT) AS id,
         date AS rec_date, awnd AS avg_wind, prcp AS precipitation, snow AS snow_amt,
         snwd AS snow_depth, tavg AS avg_temp, tmax AS max_temp, tmin AS min_temp,
         CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key,
         coalesce(prcp > 0, false) AS rain, coalesce(snow > 0, false) AS snow
  FROM (SELECT DISTINCT * FROM weather_daily)
)"""

TRIP_DEMO_CTE = """
trip_demo AS (
  SELECT CAST(row_number() OVER (ORDER BY first_id) - 1 AS BIGINT) AS id, user_type, gender,
         birth_year, CAST(2016 - birth_year AS INTEGER) AS age
  FROM (SELECT user_type, birth_year, gender, min(id) AS first_id
        FROM clean_trips GROUP BY user_type, birth_year, gender)
)"""

STATIONS_CTE = """
station_obs AS (
  SELECT start_station_id AS id, start_station_name AS station_name,
         start_station_latitude AS latitude, start_station_longitude AS longitude,
         start_time AS seen_at FROM clean_trips
  UNION ALL
  SELECT end_station_id, end_station_name, end_station_latitude, end_station_longitude,
         stop_time FROM clean_trips
),
stations AS (
  SELECT id, station_name, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seen_at DESC, station_name DESC,
                                 latitude DESC, longitude DESC) AS rn
    FROM station_obs WHERE id IS NOT NULL) WHERE rn = 1
)"""

RIDES_CTE = """
rides AS (
  SELECT c.id, CAST(strftime(c.start_time, '%Y%m%d') AS INTEGER) AS date_key, c.trip_duration,
         c.trip_minutes, c.trip_hours, c.trip_days, c.start_time, c.stop_time,
         c.start_station_id, c.end_station_id, c.bike_id, c.valid_duration, t.id AS trip_demo
  FROM clean_trips c JOIN trip_demo t
    ON c.user_type IS NOT DISTINCT FROM t.user_type
   AND c.birth_year IS NOT DISTINCT FROM t.birth_year
   AND c.gender IS NOT DISTINCT FROM t.gender
)"""

STAR_CTES = ",".join([CLEAN_TRIPS_CTE, DATE_DIM_CTE, WEATHER_CTE, TRIP_DEMO_CTE,
                      STATIONS_CTE, RIDES_CTE])

DAILY_COUNTS_CTE = """
daily_counts AS (
  SELECT d.date_key, d.full_date, d.month_name, d.day, d.day_name, d.weekend,
         CAST(count(r.id) AS BIGINT) AS ride_totals,
         CAST(count(r.id) FILTER (WHERE t.user_type = 'Subscriber') AS BIGINT) AS subscriber_rides,
         CAST(count(r.id) FILTER (WHERE t.user_type = 'Customer') AS BIGINT) AS customer_rides,
         CAST(count(r.id) FILTER (WHERE t.user_type = 'Unknown') AS BIGINT) AS unknown_rides,
         CAST(count(r.id) FILTER (WHERE NOT r.valid_duration) AS BIGINT) AS late_return
  FROM date_dim d
  LEFT JOIN rides r ON r.date_key = d.date_key
  LEFT JOIN trip_demo t ON t.id = r.trip_demo
  GROUP BY d.date_key, d.full_date, d.month_name, d.day, d.day_name, d.weekend
)"""

DAILY_DATA_CTE = """
daily_data AS (
  SELECT c.date_key, c.full_date, c.month_name, c.day, c.ride_totals,
         CAST(sum(c.ride_totals) OVER (PARTITION BY year(c.full_date), month(c.full_date)
                                       ORDER BY c.date_key) AS BIGINT) AS month_running_total,
         c.subscriber_rides, c.customer_rides, c.unknown_rides, c.late_return, c.weekend,
         w.min_temp, w.avg_temp, w.max_temp, w.avg_wind, w.precipitation, w.snow_amt,
         w.rain, w.snow
  FROM daily_counts c JOIN weather w ON w.date_key = c.date_key
)"""

CLEAN_TRIPS = f"WITH {CLEAN_TRIPS_CTE} SELECT * FROM clean_trips"

BUILD_WEATHER = f"WITH {WEATHER_CTE} SELECT * FROM weather"

BUILD_TRIP_DEMO = f"WITH {CLEAN_TRIPS_CTE}, {TRIP_DEMO_CTE} SELECT * FROM trip_demo"

BUILD_STATIONS = f"WITH {CLEAN_TRIPS_CTE}, {STATIONS_CTE} SELECT * FROM stations"

BUILD_RIDES = f"WITH {CLEAN_TRIPS_CTE}, {TRIP_DEMO_CTE}, {RIDES_CTE} SELECT * FROM rides"

DAILY_COUNTS = f"WITH {STAR_CTES}, {DAILY_COUNTS_CTE} SELECT * FROM daily_counts"

DAILY_DATA = f"WITH {STAR_CTES}, {DAILY_COUNTS_CTE}, {DAILY_DATA_CTE} SELECT * FROM daily_data"

MONTHLY_DATA = f"""WITH {STAR_CTES}, {DAILY_COUNTS_CTE}, {DAILY_DATA_CTE}
SELECT CAST(month(full_date) AS INTEGER) AS month, month_name,
       CAST(round(avg(ride_totals)) AS DOUBLE) AS avg_daily_rides,
       CAST(sum(ride_totals) AS BIGINT) AS total_rides,
       CAST(round(avg(customer_rides)) AS DOUBLE) AS avg_customer_rides,
       CAST(sum(customer_rides) AS BIGINT) AS total_customer_rides,
       CAST(round(avg(subscriber_rides)) AS DOUBLE) AS avg_subscriber_rides,
       CAST(sum(subscriber_rides) AS BIGINT) AS total_subscriber_rides,
       CAST(round(avg(unknown_rides)) AS DOUBLE) AS avg_unknown_rides,
       CAST(sum(unknown_rides) AS BIGINT) AS total_unknown_rides,
       CAST(sum(late_return) AS BIGINT) AS total_late_returns,
       CAST(round(avg(avg_temp)) AS DOUBLE) AS monthly_avg_temp,
       CAST(count(*) FILTER (WHERE snow) AS BIGINT) AS days_with_snow,
       CAST(count(*) FILTER (WHERE rain) AS BIGINT) AS days_with_rain,
       max(snow_amt) AS max_snow_amt, max(precipitation) AS max_precipitation
FROM daily_data GROUP BY year(full_date), month(full_date), month_name"""

LATE_RETURNS = f"""WITH {STAR_CTES}
SELECT d.full_date, r.id, r.trip_hours, r.bike_id, s1.station_name AS start_location,
       s2.station_name AS end_location, t.user_type
FROM rides r
LEFT JOIN date_dim d ON d.date_key = r.date_key
LEFT JOIN stations s1 ON s1.id = r.start_station_id
LEFT JOIN stations s2 ON s2.id = r.end_station_id
LEFT JOIN trip_demo t ON t.id = r.trip_demo
WHERE NOT r.valid_duration"""

WEEK_SUMMARY = f"""WITH {STAR_CTES}, {DAILY_COUNTS_CTE}
SELECT day_name, CAST(round(avg(ride_totals)) AS DOUBLE) AS avg_rides,
       CAST(round(avg(customer_rides)) AS DOUBLE) AS avg_customer_rides,
       CAST(round(avg(subscriber_rides)) AS DOUBLE) AS avg_subscriber_rides
FROM daily_counts GROUP BY day_name ORDER BY avg_rides DESC"""

HOURLY_SUMMARY = f"""WITH {STAR_CTES}
SELECT CAST(hour(start_time) AS INTEGER) AS start_hour, CAST(count(*) AS BIGINT) AS ride_totals
FROM rides GROUP BY hour(start_time) ORDER BY start_hour DESC"""

TRIP_DEMOGRAPHICS = f"""WITH {STAR_CTES}
SELECT CAST(count(*) AS BIGINT) AS total_rides, t.age, t.gender, t.user_type
FROM rides r JOIN trip_demo t ON t.id = r.trip_demo
GROUP BY t.age, t.gender, t.user_type
ORDER BY t.user_type, t.gender, t.age NULLS LAST"""

RIDES_BY_WEATHER = f"""WITH {STAR_CTES}, {DAILY_COUNTS_CTE}, {DAILY_DATA_CTE}
SELECT rain, snow, CAST(count(*) AS BIGINT) AS days, CAST(sum(ride_totals) AS BIGINT) AS total_rides,
       sum(ride_totals)::DOUBLE / count(*) AS mean_daily_rides,
       sum(late_return)::DOUBLE / count(*) AS mean_late_returns
FROM daily_data GROUP BY rain, snow"""

STATION_DAILY_FLOWS = f"""WITH {CLEAN_TRIPS_CTE},
moves AS (
  SELECT start_station_id AS station_id, CAST(start_time AS DATE) AS flow_date, 1 AS dep, 0 AS arr FROM clean_trips
  UNION ALL
  SELECT end_station_id, CAST(stop_time AS DATE), 0, 1 FROM clean_trips
)
SELECT station_id, flow_date, CAST(sum(dep) AS BIGINT) AS departures,
       CAST(sum(arr) AS BIGINT) AS arrivals, CAST(sum(arr) - sum(dep) AS BIGINT) AS net_flow
FROM moves GROUP BY station_id, flow_date"""

LATE_RETURNS_BY_STATION = f"""WITH {CLEAN_TRIPS_CTE}, {STATIONS_CTE}
SELECT c.start_station_id AS station_id, s.station_name, CAST(count(*) AS BIGINT) AS rides,
       CAST(count(*) FILTER (WHERE NOT c.valid_duration) AS BIGINT) AS late_returns,
       (count(*) FILTER (WHERE NOT c.valid_duration))::DOUBLE / count(*) AS late_share
FROM clean_trips c LEFT JOIN stations s ON s.id = c.start_station_id
GROUP BY c.start_station_id, s.station_name"""

STATION_NAME_CONFLICTS = """WITH obs AS (
  SELECT DISTINCT id, station_name, latitude, longitude FROM (
    SELECT start_station_id AS id, start_station_name AS station_name,
           start_station_latitude AS latitude, start_station_longitude AS longitude FROM bike_trips
    UNION ALL
    SELECT end_station_id, end_station_name, end_station_latitude, end_station_longitude FROM bike_trips)
  WHERE id IS NOT NULL
)
SELECT id AS station_id, CAST(count(*) AS BIGINT) AS variants,
       list_sort(list_distinct(list(station_name))) AS names
FROM obs GROUP BY id HAVING count(*) > 1"""

WAREHOUSE_KEY_CHECKS = f"""WITH {STAR_CTES},
checks AS (
  SELECT 'pk_date_dim' AS "check", count(*) FILTER (WHERE date_key IS NULL)
         + count(date_key) - count(DISTINCT date_key) AS violations FROM date_dim
  UNION ALL SELECT 'pk_weather', count(*) FILTER (WHERE id IS NULL) + count(id) - count(DISTINCT id) FROM weather
  UNION ALL SELECT 'pk_stations', count(*) FILTER (WHERE id IS NULL) + count(id) - count(DISTINCT id) FROM stations
  UNION ALL SELECT 'pk_trip_demo', count(*) FILTER (WHERE id IS NULL) + count(id) - count(DISTINCT id) FROM trip_demo
  UNION ALL SELECT 'pk_rides', count(*) FILTER (WHERE id IS NULL) + count(id) - count(DISTINCT id) FROM rides
  UNION ALL SELECT 'fk_rides_date', count(*) FROM rides r WHERE r.date_key IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM date_dim d WHERE d.date_key = r.date_key)
  UNION ALL SELECT 'fk_rides_start_station', count(*) FROM rides r WHERE r.start_station_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM stations s WHERE s.id = r.start_station_id)
  UNION ALL SELECT 'fk_rides_end_station', count(*) FROM rides r WHERE r.end_station_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM stations s WHERE s.id = r.end_station_id)
  UNION ALL SELECT 'fk_rides_trip_demo', count(*) FROM rides r WHERE r.trip_demo IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM trip_demo t WHERE t.id = r.trip_demo)
  UNION ALL SELECT 'fk_weather_date', count(*) FROM weather w WHERE w.date_key IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM date_dim d WHERE d.date_key = w.date_key)
)
SELECT "check", CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM checks"""

LOAD_BIKE_WAREHOUSE = f"""WITH {STAR_CTES}
SELECT 'date_dim' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM date_dim
UNION ALL SELECT 'weather', count(*) FROM weather
UNION ALL SELECT 'stations', count(*) FROM stations
UNION ALL SELECT 'trip_demo', count(*) FROM trip_demo
UNION ALL SELECT 'rides', count(*) FROM rides"""


def _profile_rows(table: str, cols: list[str]) -> str:
    parts = [f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS present, "
             f"CAST(count(*) - count({c}) AS BIGINT) AS missing, "
             f"100.0::DOUBLE * (count(*) - count({c})) / count(*) AS missing_pct FROM {table}"
             for c in cols]
    return "\nUNION ALL ".join(parts)


def _describe_rows(table: str, cols: list[str]) -> str:
    parts = [f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, "
             f"avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std, "
             f"min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS p25, "
             f"quantile_cont({c}::DOUBLE, 0.5) AS p50, quantile_cont({c}::DOUBLE, 0.75) AS p75, "
             f"max({c})::DOUBLE AS max FROM {table}" for c in cols]
    return "\nUNION ALL ".join(parts)


TRIP_NULL_PROFILE = _profile_rows("bike_trips", [c.strip() for c in _RAW.split(",")])

TRIP_NUMERIC_SUMMARY = _describe_rows("bike_trips", [
    "trip_duration", "start_station_id", "start_station_latitude", "start_station_longitude",
    "end_station_id", "end_station_latitude", "end_station_longitude", "bike_id", "birth_year",
    "gender"])

WEATHER_NUMERIC_SUMMARY = _describe_rows("weather_daily", [
    "awnd", "pgtm", "prcp", "snow", "snwd", "tavg", "tmax", "tmin", "tsun", "wdf2", "wdf5",
    "wsf2", "wsf5"])

TRIP_DUPLICATE_COUNT = f"""SELECT CAST((SELECT count(*) FROM bike_trips) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT {_RAW} FROM bike_trips)) AS BIGINT) AS distinct_rows,
  CAST((SELECT count(*) FROM bike_trips) - (SELECT count(*) FROM (SELECT DISTINCT {_RAW} FROM bike_trips)) AS BIGINT) AS repeated_rows"""

USER_TYPE_COUNTS = """SELECT user_type, CAST(count(*) AS BIGINT) AS rides FROM bike_trips
WHERE user_type IS NOT NULL GROUP BY user_type ORDER BY rides DESC"""

MISSING_BIRTH_YEAR_SHARE = """SELECT user_type, gender, CAST(count(*) AS BIGINT) AS rides,
  CAST(count(*) FILTER (WHERE birth_year IS NULL) AS BIGINT) AS missing_birth_year,
  nullif(count(*) FILTER (WHERE birth_year IS NULL), 0)::DOUBLE / count(*) AS missing_share
FROM bike_trips WHERE user_type IS NOT NULL GROUP BY user_type, gender"""

MISSING_USER_TYPE_BY_MONTH = """WITH per AS (
  SELECT last_day(CAST(start_time AS DATE)) AS month_end, count(*) AS all_rides,
         count(*) FILTER (WHERE user_type IS NULL) AS missing_rides
  FROM bike_trips WHERE start_time IS NOT NULL GROUP BY 1
), spine AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end FROM generate_series(
    (SELECT date_trunc('month', min(month_end)) FROM per),
    (SELECT date_trunc('month', max(month_end)) FROM per), INTERVAL 1 MONTH) t(m)
), months AS (
  SELECT s.month_end, coalesce(p.all_rides, 0) AS all_rides, coalesce(p.missing_rides, 0) AS missing_rides
  FROM spine s LEFT JOIN per p USING (month_end)
)
SELECT month_end, CAST(all_rides AS BIGINT) AS all_rides,
       all_rides::DOUBLE / sum(all_rides) OVER () AS all_share,
       CAST(missing_rides AS BIGINT) AS missing_rides,
       missing_rides::DOUBLE / nullif(sum(missing_rides) OVER (), 0) AS missing_share
FROM months ORDER BY month_end"""

GENDER_SHARE_BY_USER_TYPE = f"""WITH {CLEAN_TRIPS_CTE},
per AS (SELECT user_type, gender, count(*) AS rides FROM clean_trips GROUP BY user_type, gender)
SELECT user_type, gender, CAST(rides AS BIGINT) AS rides,
       rides::DOUBLE / sum(rides) OVER (PARTITION BY gender) AS share_of_gender,
       rides::DOUBLE / sum(rides) OVER (PARTITION BY user_type) AS share_of_user_type
FROM per"""

OLDEST_RIDERS = """SELECT CAST(row_number() OVER (ORDER BY age DESC) AS INTEGER) AS rank, age FROM (
  SELECT CAST(2016 - birth_year AS INTEGER) AS age FROM bike_trips WHERE birth_year IS NOT NULL
  ORDER BY age DESC LIMIT 10)"""

STREAM_DAILY_RIDE_COUNTS = f"""SELECT CAST(start_time AS DATE) AS ride_date, CAST(count(*) AS BIGINT) AS rides,
  CAST(count(*) FILTER (WHERE trip_duration > 86400) AS BIGINT) AS late_rides
FROM (SELECT DISTINCT {_RAW} FROM bike_trips) GROUP BY CAST(start_time AS DATE)"""

STREAM_STATION_HOURLY_DEPARTURES = f"""SELECT start_station_id, date_trunc('hour', start_time) AS hour_start,
  CAST(count(*) AS BIGINT) AS departures
FROM (SELECT DISTINCT {_RAW} FROM bike_trips) GROUP BY start_station_id, date_trunc('hour', start_time)"""

WEATHER_NULL_PROFILE = _profile_rows("weather_daily", [
    "station", "name", "date", "awnd", "pgtm", "prcp", "snow", "snwd", "tavg", "tmax", "tmin",
    "tsun", "wdf2", "wdf5", "wsf2", "wsf5"])

STATION_REBALANCING_NEED = f"""WITH {CLEAN_TRIPS_CTE},
moves AS (
  SELECT start_station_id AS station_id, start_time AS moved_at, 1 AS dep, 0 AS arr FROM clean_trips
  UNION ALL
  SELECT end_station_id, stop_time, 0, 1 FROM clean_trips
),
running AS (
  SELECT *, sum(arr - dep) OVER (PARTITION BY station_id ORDER BY moved_at
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
  FROM moves
)
SELECT station_id, CAST(count(DISTINCT CAST(moved_at AS DATE)) AS BIGINT) AS days, CAST(sum(dep) AS BIGINT) AS departures,
       CAST(sum(arr) AS BIGINT) AS arrivals, CAST(sum(arr - dep) AS BIGINT) AS net_flow,
       CAST(min(balance) AS BIGINT) AS lowest_balance, CAST(max(balance) AS BIGINT) AS highest_balance,
       CAST(greatest(-min(balance), 0) AS BIGINT) AS bikes_needed
FROM running GROUP BY station_id"""

TRIP_DURATION_BY_WEATHER = f"""WITH {STAR_CTES}
SELECT w.rain, w.snow, CAST(count(r.trip_minutes) AS BIGINT) AS rides, avg(r.trip_minutes) AS mean_minutes,
       quantile_cont(r.trip_minutes, 0.5) AS median_minutes, quantile_cont(r.trip_minutes, 0.9) AS p90_minutes
FROM rides r JOIN weather w ON w.date_key = r.date_key
WHERE r.trip_minutes IS NOT NULL
GROUP BY w.rain, w.snow"""

STATION_HOURLY_UTILISATION = f"""WITH {CLEAN_TRIPS_CTE},
per_day AS (
  SELECT start_station_id AS station_id, CAST(start_time AS DATE) AS day,
         CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS n
  FROM clean_trips GROUP BY 1, 2, 3
)
SELECT station_id, hour, CAST(sum(n) AS BIGINT) AS departures, CAST(count(*) AS BIGINT) AS days,
       sum(n)::DOUBLE / count(*) AS mean_departures
FROM per_day GROUP BY station_id, hour"""

STATION_ROUTES = f"""WITH {CLEAN_TRIPS_CTE}, {STATIONS_CTE},
pairs AS (
  SELECT start_station_id, end_station_id, count(*) AS rides,
         avg(CASE WHEN valid_duration THEN trip_duration / 60.0 END) AS mean_minutes
  FROM clean_trips GROUP BY start_station_id, end_station_id
)
SELECT start_station_id, end_station_id, a.station_name AS start_station, b.station_name AS end_station,
       CAST(rides AS BIGINT) AS rides, mean_minutes,
       CAST(rides AS DOUBLE) / sum(rides) OVER (PARTITION BY start_station_id) AS share_of_departures
FROM pairs LEFT JOIN stations a ON a.id = start_station_id LEFT JOIN stations b ON b.id = end_station_id"""

BIKE_RELOCATIONS = f"""WITH {CLEAN_TRIPS_CTE},
trips AS (
  SELECT id, bike_id, lag(end_station_id) OVER w AS from_station_id, lag(stop_time) OVER w AS left_at,
         start_station_id AS to_station_id, start_time AS found_at
  FROM clean_trips WINDOW w AS (PARTITION BY bike_id ORDER BY id)
)
SELECT * FROM trips WHERE from_station_id <> to_station_id"""

RIDE_EXTRACT = f"""WITH {STAR_CTES}
SELECT r.id, CAST(r.start_time AS DATE) AS ride_date, monthname(r.start_time) AS month_name, dayname(r.start_time) AS day_name,
       isodow(r.start_time) >= 6 AS weekend, r.start_time, r.trip_minutes, r.valid_duration, r.bike_id,
       a.station_name AS start_station, b.station_name AS end_station, d.user_type,
       CASE d.gender WHEN 0 THEN 'unknown' WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS gender, d.age,
       w.avg_temp, w.precipitation, w.rain, w.snow
FROM rides r LEFT JOIN stations a ON a.id = r.start_station_id LEFT JOIN stations b ON b.id = r.end_station_id
LEFT JOIN trip_demo d ON d.id = r.trip_demo LEFT JOIN weather w ON w.date_key = r.date_key"""

# What each month adds: stations and riders count in the first month that has them.
APPEND_BIKE_MONTHS = f"""WITH {CLEAN_TRIPS_CTE}, {WEATHER_CTE},
months AS (
  SELECT CAST(date_trunc('month', start_time) AS DATE) AS month_start, start_station_id, end_station_id,
         user_type, birth_year, gender FROM clean_trips
),
added AS (
  SELECT month_start, count(*) AS new_rides, 0 AS new_weather_days, 0 AS new_stations, 0 AS new_demographics
  FROM months GROUP BY month_start
  UNION ALL
  SELECT CAST(date_trunc('month', rec_date) AS DATE), 0, count(*), 0, 0 FROM weather GROUP BY 1
  UNION ALL
  SELECT first_month, 0, 0, count(*), 0 FROM (
    SELECT min(month_start) AS first_month FROM (
      SELECT month_start, start_station_id AS id FROM months UNION ALL SELECT month_start, end_station_id FROM months)
    WHERE id IS NOT NULL GROUP BY id) GROUP BY first_month
  UNION ALL
  SELECT first_month, 0, 0, 0, count(*) FROM (
    SELECT min(month_start) AS first_month FROM months GROUP BY user_type, birth_year, gender) GROUP BY first_month
)
SELECT month_start, CAST(sum(new_rides) AS BIGINT) AS new_rides, CAST(sum(new_weather_days) AS BIGINT) AS new_weather_days,
       CAST(sum(new_stations) AS BIGINT) AS new_stations, CAST(sum(new_demographics) AS BIGINT) AS new_demographics
FROM added GROUP BY month_start"""

# Rows behind each name of the published warehouse.
PUBLISHED_NAMES = " UNION ALL ".join(
    [f"SELECT table_name AS relation_name, 'table' AS kind, row_count FROM ({LOAD_BIKE_WAREHOUSE})"]
    + [f"SELECT '{name}', 'view', count(*) FROM ({query})" for name, query in [
        ("daily_counts", DAILY_COUNTS), ("daily_data", DAILY_DATA), ("monthly_data", MONTHLY_DATA), ("late_returns", LATE_RETURNS),
        ("week_summary", WEEK_SUMMARY), ("hourly_summary", HOURLY_SUMMARY), ("trip_demographics", TRIP_DEMOGRAPHICS)]])

# Bikes out at every moment at which one leaves or a day begins. A bike counts once, however many of its trips hold the moment.
FLEET_IN_USE = f"""WITH {DATE_DIM_CTE},
trips AS (
  SELECT DISTINCT bike_id, start_time, stop_time FROM bike_trips WHERE start_time < stop_time
),
moments AS (
  SELECT full_date, CAST(full_date AS TIMESTAMP) AS moment FROM date_dim
  UNION SELECT CAST(start_time AS DATE), start_time FROM trips WHERE year(start_time) = 2016
),
counted AS (
  SELECT full_date, moment, count(DISTINCT bike_id) AS n
  FROM moments LEFT JOIN trips ON start_time <= moment AND moment < stop_time GROUP BY full_date, moment
),
most AS (
  SELECT full_date, n AS most_out, moment AS most_out_at FROM counted
  QUALIFY row_number() OVER (PARTITION BY full_date ORDER BY n DESC, moment) = 1
),
pieces AS (
  SELECT bike_id, island, min(start_time) AS since, max(stop_time) AS until FROM (
    SELECT *, sum(fresh) OVER (PARTITION BY bike_id ORDER BY start_time, stop_time) AS island FROM (
      SELECT *, CASE WHEN start_time <= max(stop_time) OVER (PARTITION BY bike_id ORDER BY start_time, stop_time
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS fresh FROM trips))
  GROUP BY bike_id, island
),
lengths AS (
  SELECT full_date, sum(date_diff('microsecond', greatest(since, CAST(full_date AS TIMESTAMP)),
                                  least(until, CAST(full_date + 1 AS TIMESTAMP)))) AS length
  FROM date_dim JOIN pieces ON since < CAST(full_date + 1 AS TIMESTAMP) AND until > CAST(full_date AS TIMESTAMP) GROUP BY full_date
)
SELECT full_date, most_out, most_out_at, coalesce(length, 0) / 86400e6::DOUBLE AS mean_out FROM most LEFT JOIN lengths USING (full_date)"""
