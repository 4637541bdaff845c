"""Game-night planner over a gamer availability table.

Round 1 picks the weekday most gamers can attend (earliest weekday on ties);
round 2 picks the best weekday for the gamers who cannot come on the first.
Each gamer's availability is folded into a 7-bit weekday mask, and one
aggregate counts gamers per mask (map-side combined, at most 128 rows). Every
count both rounds need is read off that small table, so the gamer table is
scanned once whatever its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import WEEKDAYS
from tessera.sources.tables import read_table

INVITATION = "Dear %s, join us for board game night on %s. See you there!"


def _free_on(day: str):
    return F.coalesce(F.array_contains(F.col("availability"), F.lit(day)), F.lit(False))


def availability_masks(gamers: DataFrame) -> DataFrame:
    """(mask, gamers): bit i of mask is set when the gamer is free on weekday i (Monday 0).
    A row without gamers stands for no day at all, so that an empty table has its weekdays too."""
    mask = sum((F.when(_free_on(d), F.lit(1 << i)).otherwise(F.lit(0))
                for i, d in enumerate(WEEKDAYS)), F.lit(0))
    nobody = gamers.sparkSession.range(1).select(F.lit(0).alias("mask"), F.lit(0).cast("long").alias("gamers"))
    return gamers.groupBy(mask.alias("mask")).agg(F.count(F.lit(1)).alias("gamers")).union(nobody)


def _days() -> Column:
    return F.array(*[F.struct(F.lit(d).alias("day"), F.lit(i).alias("bit"))
                     for i, d in enumerate(WEEKDAYS)])


def _free(mask: str, bit: str) -> Column:
    """True when bit ``bit`` of ``mask`` is set (both are column names)."""
    return F.expr(f"(shiftright({mask}, {bit}) & 1) = 1")


def day_availability(gamers: DataFrame) -> DataFrame:
    """Gamers free on each weekday, Monday first, zeros included; a repeated day counts once."""
    masks = availability_masks(gamers)
    per = masks.select("mask", "gamers", F.inline(_days()))
    counts = per.groupBy("day", "bit").agg(
        F.sum(F.when(_free("mask", "bit"), F.col("gamers")).otherwise(0)).alias("gamers"))
    return counts.select("day", (F.col("bit") + 1).cast("int").alias("day_order"),
                         F.col("gamers").cast("long").alias("gamers")).orderBy("day_order")


def _pair_counts(gamers: DataFrame) -> DataFrame:
    """(first, day, day_order, n): gamers free on ``day``; with ``first`` set, only those
    not free on it. Built from the mask table, at most 128 x 8 x 7 rows."""
    masks = availability_masks(gamers)
    firsts = F.array(F.struct(F.lit(None).cast("string").alias("first"), F.lit(None).cast("int").alias("fbit")),
                     *[F.struct(F.lit(d).alias("first"), F.lit(i).alias("fbit"))
                       for i, d in enumerate(WEEKDAYS)])
    grid = masks.select("mask", "gamers", F.inline(firsts)).select(
        "mask", "gamers", "first", "fbit", F.inline(_days()))
    counted = F.when(_free("mask", "bit")
                     & (F.col("fbit").isNull() | ~_free("mask", "fbit")),
                     F.col("gamers")).otherwise(0)
    return grid.groupBy("first", "day", "bit").agg(F.sum(counted).cast("long").alias("n")) \
        .select("first", "day", (F.col("bit") + 1).alias("day_order"), "n")


def plan_game_nights(gamers: DataFrame) -> DataFrame:
    """Round 1: the weekday most gamers can attend; round 2: the best weekday for those
    not free on the round-1 day. Ties go to the earliest weekday."""
    counts = _pair_counts(gamers)
    best = Window.partitionBy("first").orderBy(F.col("n").desc(), F.col("day_order"))
    ranked = counts.withColumn("_r", F.row_number().over(best)).filter(F.col("_r") == 1)
    round1 = ranked.filter(F.col("first").isNull()).select(
        F.lit(1).alias("round"), "day", F.col("n").alias("attendees"))
    round2 = (ranked.alias("r").join(round1.select(F.col("day").alias("_d1")),
                                     F.col("r.first") == F.col("_d1"))
              .select(F.lit(2).alias("round"), "day", F.col("n").alias("attendees")))
    return round1.unionByName(round2)


def game_night_invitations(gamers: DataFrame, plan: DataFrame) -> DataFrame:
    """One message per gamer for the game night they can attend.

    The plan has exactly two rows, so it is read to the driver and each round
    becomes a plain filter on the gamer table.
    """
    days = {r["round"]: r["day"] for r in plan.collect()}
    out = None
    for rnd in sorted(days):
        cond = _free_on(days[rnd])
        if rnd == 2 and 1 in days:
            cond = cond & ~_free_on(days[1])
        part = gamers.filter(cond).select(
            F.lit(rnd).alias("round"), "gamer_id", "name", F.lit(days[rnd]).alias("day"),
            F.format_string(INVITATION, F.col("name"), F.lit(days[rnd])).alias("message"))
        out = part if out is None else out.unionByName(part)
    return out


def _gamers(spark, tables_dir):
    return read_table(spark, tables_dir, "gamer_availability")


def day_availability_job(spark, tables_dir):
    return day_availability(_gamers(spark, tables_dir))


def plan_game_nights_job(spark, tables_dir):
    return plan_game_nights(_gamers(spark, tables_dir))


def game_night_invitations_job(spark, tables_dir):
    gamers = _gamers(spark, tables_dir)
    return game_night_invitations(gamers, plan_game_nights(gamers))
