"""The stored bike warehouse under names that analysts use in SQL: five tables and seven reports.

The tables are catalog entries that point to the files of the newest committed load. The reports
are views over those names and over each other, so they always show what the tables hold; a later
load moves the names to its own files (``follow_newest_load``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.bike import LOAD_ORDER, follow_newest_load, load_bike_warehouse, newest_load_folder, table_location
from tessera.session import folder_key, job_folder

# Marks the views that a later run may replace.
COMMENT = "Report of the bike warehouse"

# View name -> query, in the order in which they build on each other.
REPORT_VIEWS = {
    "daily_counts": """
        SELECT d.date_key, d.full_date, d.month_name, d.day, d.day_name, d.weekend,
               coalesce(r.ride_totals, 0L) AS ride_totals,
               coalesce(r.subscriber_rides, 0L) AS subscriber_rides,
               coalesce(r.customer_rides, 0L) AS customer_rides,
               coalesce(r.unknown_rides, 0L) AS unknown_rides,
               coalesce(r.late_return, 0L) AS late_return
        FROM date_dim d LEFT JOIN (
            SELECT date_key, sum(n) AS ride_totals,
                   sum(n) FILTER (WHERE user_type = 'Subscriber') AS subscriber_rides,
                   sum(n) FILTER (WHERE user_type = 'Customer') AS customer_rides,
                   sum(n) FILTER (WHERE user_type = 'Unknown') AS unknown_rides,
                   sum(late) AS late_return
            FROM (SELECT date_key, trip_demo AS rider, count(*) AS n, count_if(NOT valid_duration) AS late
                  FROM rides GROUP BY date_key, trip_demo)
            JOIN trip_demo ON trip_demo.id = rider
            GROUP BY date_key) r ON r.date_key = d.date_key""",
    "daily_data": """
        SELECT c.date_key, c.full_date, c.month_name, c.day, c.ride_totals,
               sum(c.ride_totals) OVER (PARTITION BY year(c.full_date), month(c.full_date) ORDER BY c.date_key)
                   AS month_running_total,
               c.subscriber_rides, c.customer_rides, c.unknown_rides, c.late_return, c.weekend,
               w.min_temp, w.avg_temp, w.max_temp, w.avg_wind, w.precipitation, w.snow_amt, w.rain, w.snow
        FROM daily_counts c JOIN weather w ON w.date_key = c.date_key""",
    "monthly_data": """
        SELECT month, month_name, avg_daily_rides, total_rides, avg_customer_rides, total_customer_rides,
               avg_subscriber_rides, total_subscriber_rides, avg_unknown_rides, total_unknown_rides,
               total_late_returns, monthly_avg_temp, days_with_snow, days_with_rain, max_snow_amt, max_precipitation
        FROM (SELECT year(full_date) AS year, month(full_date) AS month, month_name,
                     round(avg(ride_totals)) AS avg_daily_rides, sum(ride_totals) AS total_rides,
                     round(avg(customer_rides)) AS avg_customer_rides, sum(customer_rides) AS total_customer_rides,
                     round(avg(subscriber_rides)) AS avg_subscriber_rides, sum(subscriber_rides) AS total_subscriber_rides,
                     round(avg(unknown_rides)) AS avg_unknown_rides, sum(unknown_rides) AS total_unknown_rides,
                     sum(late_return) AS total_late_returns, round(avg(avg_temp)) AS monthly_avg_temp,
                     count_if(snow) AS days_with_snow, count_if(rain) AS days_with_rain,
                     max(snow_amt) AS max_snow_amt, max(precipitation) AS max_precipitation
              FROM daily_data GROUP BY year(full_date), month(full_date), month_name)
        ORDER BY year, month""",
    "late_returns": """
        SELECT d.full_date, r.id, r.trip_hours, r.bike_id, a.station_name AS start_location,
               b.station_name AS end_location, t.user_type
        FROM rides r LEFT JOIN date_dim d ON d.date_key = r.date_key
             LEFT JOIN stations a ON a.id = r.start_station_id
             LEFT JOIN stations b ON b.id = r.end_station_id
             LEFT JOIN trip_demo t ON t.id = r.trip_demo
        WHERE NOT r.valid_duration""",
    "week_summary": """
        SELECT day_name, avg_rides, avg_customer_rides, avg_subscriber_rides
        FROM (SELECT day_name, round(avg(ride_totals)) AS avg_rides, round(avg(customer_rides)) AS avg_customer_rides,
                     round(avg(subscriber_rides)) AS avg_subscriber_rides, min(dayofweek(full_date)) AS weekday
              FROM daily_counts GROUP BY day_name)
        ORDER BY avg_rides DESC, weekday""",
    "hourly_summary": """
        SELECT hour(start_time) AS start_hour, count(*) AS ride_totals
        FROM rides GROUP BY hour(start_time) ORDER BY start_hour DESC""",
    "trip_demographics": """
        SELECT sum(n) AS total_rides, age, gender, user_type
        FROM (SELECT trip_demo AS rider, count(*) AS n FROM rides GROUP BY trip_demo)
             JOIN trip_demo ON trip_demo.id = rider
        GROUP BY age, gender, user_type
        ORDER BY user_type NULLS LAST, gender NULLS LAST, age NULLS LAST""",
}


class NameTaken(RuntimeError):
    """A name that the warehouse needs belongs to another table or view."""


def publish_warehouse(spark: SparkSession, target: str) -> DataFrame:
    """Give the newest load below ``target`` its twelve names in the current database, and report
    each name with its kind and number of rows.

    A name that already stands for other data is left alone and stops the run before any change;
    names published from another warehouse folder move to this one.
    """
    folder = newest_load_folder(spark, target)
    for name in [*LOAD_ORDER, *REPORT_VIEWS]:
        if spark.catalog.tableExists(name):
            location = table_location(spark, name) if name in LOAD_ORDER else ""
            if not ("/runs/" in location or spark.catalog.getTable(name).description == COMMENT):
                raise NameTaken(f"{name} is a name of other data in this database")
    for name in LOAD_ORDER:
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(name, path=f"{folder}/{name}", source="parquet")
    follow_newest_load(spark, target, adopt=True)
    for name, query in REPORT_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} COMMENT '{COMMENT}' AS {query}")
    counts = [f"SELECT '{name}' AS relation_name, '{kind}' AS kind, count(*) AS row_count FROM {name}"
              for kind, names in (("table", LOAD_ORDER), ("view", REPORT_VIEWS)) for name in names]
    return spark.sql(" UNION ALL ".join(counts))


def publish_warehouse_views_job(spark, tables_dir):
    """Load the warehouse into a stable folder per input, then publish it."""
    target = job_folder(spark, "published_warehouse", folder_key(tables_dir))
    load_bike_warehouse(spark, tables_dir, target)
    return publish_warehouse(spark, target)
