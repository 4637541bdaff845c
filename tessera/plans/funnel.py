"""Shop funnel: visit -> cart -> checkout -> purchase.

The funnel table pairs each visit with every cart, checkout and purchase row
of the same user (chained left joins), so repeated steps multiply rows.
Reports that only need counts or means over that table are computed from
per-user step counts and time sums instead, which gives the same numbers
without building the product: one shuffle by user with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import percent_of
from tessera.operators.profiling import exact_quantiles
from tessera.sources.tables import read_table

STEPS = ["visit", "cart", "checkout", "purchase"]


def distinct_steps(steps: DataFrame) -> DataFrame:
    """Funnel rows with exact repeats removed."""
    return steps.select("user_id", "step", "step_time").distinct()


def step_rows(steps: DataFrame, step: str) -> DataFrame:
    """(user_id, <step>_time) for rows of exactly this step."""
    return (steps.filter(F.col("step") == F.lit(step))
            .select("user_id", F.col("step_time").alias(f"{step}_time")))


def funnel_table(steps: DataFrame) -> DataFrame:
    """Each visit with each of the user's cart, checkout and purchase times (chained left joins)."""
    s = distinct_steps(steps)
    out = step_rows(s, "visit")
    for step in STEPS[1:]:
        out = out.join(step_rows(s, step), "user_id", "left")
    return out.select("user_id", "visit_time", "cart_time", "checkout_time", "purchase_time")


def _seconds(c):
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, c).cast("double") / F.lit(1_000_000.0)


def per_user_steps(steps: DataFrame) -> DataFrame:
    """Per user: number of rows of each step, and the sums of visit and purchase times."""
    s = distinct_steps(steps)
    aggs = [F.count_if(F.col("step") == F.lit(step)).alias(f"n_{step}") for step in STEPS]
    aggs += [F.sum(F.when(F.col("step") == "visit", _seconds(F.col("step_time")))).alias("sum_visit"),
             F.sum(F.when(F.col("step") == "purchase", _seconds(F.col("step_time")))).alias("sum_purchase")]
    return s.groupBy("user_id").agg(*aggs)


def funnel_dropoff(steps: DataFrame) -> DataFrame:
    """Percent lost between adjacent steps, by joined rows and by distinct users.

    A from-row with k matching to-rows yields k joined rows (1 when k = 0), so
    from_rows = sum over users of n_from * greatest(n_to, 1).
    """
    users = per_user_steps(steps)
    pairs = list(zip(STEPS[:-1], STEPS[1:]))
    aggs = []
    for a, b in pairs:
        na, nb = F.col(f"n_{a}"), F.col(f"n_{b}")
        aggs += [F.sum(na * F.greatest(nb, F.lit(1))).alias(f"{a}_rows"),
                 F.sum(F.when(nb == 0, na).otherwise(0)).alias(f"{a}_lost_rows"),
                 F.count_if(na > 0).alias(f"{a}_users"),
                 F.count_if((na > 0) & (nb == 0)).alias(f"{a}_lost_users")]
    one = users.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(a).alias("from_step"), F.lit(b).alias("to_step"),
                              F.coalesce(F.col(f"{a}_rows"), F.lit(0)).cast("long").alias("from_rows"),
                              F.coalesce(F.col(f"{a}_lost_rows"), F.lit(0)).cast("long").alias("lost_rows"),
                              F.col(f"{a}_users").cast("long").alias("from_users"),
                              F.col(f"{a}_lost_users").cast("long").alias("lost_users"))
                     for a, b in pairs])
    out = one.select(F.inline(rows))
    return out.select("from_step", "to_step", "from_rows", "lost_rows",
                      percent_of("lost_rows", "from_rows").alias("pct_rows"),
                      "from_users", "lost_users",
                      percent_of("lost_users", "from_users").alias("pct_users"))


def time_to_purchase(steps: DataFrame) -> DataFrame:
    """Mean purchase - visit time (seconds) over the funnel table's rows having both.

    For a user with V visits, C carts, K checkouts and P purchases the funnel
    table holds V * max(C,1) * max(K,1) * P such rows, and their time
    differences sum to max(C,1) * max(K,1) * (V * sum(purchase) - P * sum(visit)).
    """
    users = per_user_steps(steps)
    w = F.greatest(F.col("n_cart"), F.lit(1)) * F.greatest(F.col("n_checkout"), F.lit(1))
    both = users.filter((F.col("n_visit") > 0) & (F.col("n_purchase") > 0))
    one = both.agg(
        F.sum(w * F.col("n_visit") * F.col("n_purchase")).alias("rows"),
        F.sum(w.cast("double") * (F.col("n_visit") * F.col("sum_purchase")
                                  - F.col("n_purchase") * F.col("sum_visit"))).alias("_total"))
    return one.select(F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                      F.try_divide(F.col("_total"), F.col("rows").cast("double")).alias("mean_seconds"))


def daily_funnel_conversion(steps: DataFrame) -> DataFrame:
    """Per visit day: visitors, and how many of them have any cart, checkout or purchase."""
    s = distinct_steps(steps)
    visits = (s.filter(F.col("step") == "visit")
              .select("user_id", F.to_date("step_time").alias("visit_date")).distinct())
    later = (s.filter(F.col("step").isin("cart", "checkout", "purchase")).groupBy("user_id")
             .agg(F.bool_or(F.col("step") == "cart").alias("_cart"),
                  F.bool_or(F.col("step") == "checkout").alias("_checkout"),
                  F.bool_or(F.col("step") == "purchase").alias("_purchase")))
    per = visits.join(later, "user_id", "left")
    out = per.groupBy("visit_date").agg(
        F.count(F.lit(1)).alias("visitors"), F.count_if(F.col("_cart")).alias("carted"),
        F.count_if(F.col("_checkout")).alias("checked_out"),
        F.count_if(F.col("_purchase")).alias("purchased"))
    return out.withColumn("purchase_rate", F.col("purchased") / F.col("visitors"))


def repeat_buyer_share(steps: DataFrame) -> DataFrame:
    """Per purchase day: distinct buyers, how many of them had bought on an earlier day,
    and that share. Repeated rows count once."""
    buys = (distinct_steps(steps).filter(F.col("step") == "purchase")
            .select("user_id", F.to_date("step_time").alias("purchase_date")).distinct())
    first = buys.groupBy("user_id").agg(F.min("purchase_date").alias("_first"))
    per = buys.join(first, "user_id")
    out = per.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("_first") < F.col("purchase_date")).alias("repeat_buyers"))
    return out.withColumn("repeat_share", F.col("repeat_buyers") / F.col("buyers"))


def funnel_step_timing(steps: DataFrame) -> DataFrame:
    """Per pair of adjacent steps: users with both, and the exact median and 90th
    percentile of seconds from their first row of one step to their first row of the
    next (negative when the later step came first)."""
    firsts = (distinct_steps(steps).groupBy("user_id")
              .agg(*[F.min(F.when(F.col("step") == s, F.col("step_time"))).alias(s) for s in STEPS]))
    pairs = firsts.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("from_step"), F.lit(b).alias("to_step"),
                 F.timestamp_diff("SECOND", F.col(a), F.col(b)).cast("double").alias("seconds"))
        for a, b in zip(STEPS[:-1], STEPS[1:])])))
    timed = exact_quantiles(pairs, ["from_step", "to_step"], "seconds", [0.5, 0.9],
                            ["median_seconds", "p90_seconds"])
    return timed.withColumnRenamed("n", "users")


def _steps(spark, tables_dir):
    return read_table(spark, tables_dir, "funnel_steps")


def funnel_table_job(spark, tables_dir):
    return funnel_table(_steps(spark, tables_dir))


def funnel_dropoff_job(spark, tables_dir):
    return funnel_dropoff(_steps(spark, tables_dir))


def time_to_purchase_job(spark, tables_dir):
    return time_to_purchase(_steps(spark, tables_dir))


def daily_funnel_conversion_job(spark, tables_dir):
    return daily_funnel_conversion(_steps(spark, tables_dir))


def repeat_buyer_share_job(spark, tables_dir):
    return repeat_buyer_share(_steps(spark, tables_dir))


def funnel_step_timing_job(spark, tables_dir):
    return funnel_step_timing(_steps(spark, tables_dir))
