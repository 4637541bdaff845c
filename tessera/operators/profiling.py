"""Profiling operators: missing values, numeric summaries, repeats, histograms, box stats.

Each profile is one aggregate pass over the data (partial aggregation on the
map side, a single small row at the end) reshaped into one row per column.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import shuffle_pieces, stage_table

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def null_profile(df: DataFrame, cols: list[str] | None = None,
                 sparse_above: float | None = None) -> DataFrame:
    """Per column: present, missing and missing percent (of all rows).

    ``sparse_above`` adds a ``sparse`` flag for columns whose missing percent
    exceeds it (candidates for dropping).
    """
    cols = cols or df.columns
    one = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(c)).alias(f"_p{i}") for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"),
                                 F.col(f"_p{i}").alias("present"))
                        for i, c in enumerate(cols)])
    out = (one.select("_rows", F.inline(entries))
           .select("column_name",
                   F.col("present").cast("long").alias("present"),
                   (F.col("_rows") - F.col("present")).cast("long").alias("missing"),
                   F.try_divide((F.col("_rows") - F.col("present")) * F.lit(100.0),
                                F.col("_rows")).alias("missing_pct")))
    if sparse_above is not None:
        out = out.withColumn("sparse", F.coalesce(F.col("missing_pct") > F.lit(sparse_above),
                                                  F.lit(False)))
    return out


def describe_numeric(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per numeric column: count, mean, sample deviation, min, quartiles and max.

    Quartiles interpolate linearly at position (n - 1) * q of the sorted
    non-null values, as pandas' ``describe`` does (Spark's own ``summary`` picks
    an observed value instead). Moments come from one aggregate; quartiles from
    ``exact_quantiles`` over the unpivoted values, so no column's values are
    gathered in one task.
    """
    cols = cols or numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"_n{i}"), F.avg(x).alias(f"_m{i}"),
                 F.stddev_samp(x).alias(f"_s{i}"), F.min(x).alias(f"_lo{i}"),
                 F.max(x).alias(f"_hi{i}")]
    one = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("_pos"),
                 F.col(f"_n{i}").cast("long").alias("count"),
                 F.col(f"_m{i}").alias("mean"), F.col(f"_s{i}").alias("std"),
                 F.col(f"_lo{i}").alias("min"), F.col(f"_hi{i}").alias("max"))
        for i, c in enumerate(cols)])
    moments = one.select(F.inline(entries))
    longer = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("_v")) for c in cols])))
    quarts = exact_quantiles(longer, ["column_name"], "_v", [0.25, 0.5, 0.75],
                             ["p25", "p50", "p75"]).drop("n")
    return (moments.join(quarts, "column_name", "left").orderBy("_pos")
            .select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows, distinct rows (nulls equal to nulls) and repeats, in one shuffle."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                       F.count(F.lit(1)).cast("long").alias("distinct_rows")).select(
        "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"))


def histogram(df: DataFrame, cols: list[str], bins: int = 10, label: str = "column") -> DataFrame:
    """Equal-width bin counts per column over its non-null values, empty bins included.

    Bin k (1..bins) covers [lower, upper); the last bin also holds the maximum.
    A constant column is widened by 0.5 on each side. Min and max come from one
    aggregate; the bin spine (columns x bins) is a literal of known size.
    """
    ranges = df.agg(*[e for i, c in enumerate(cols)
                      for e in (F.min(F.col(c).cast("double")).alias(f"_lo{i}"),
                                F.max(F.col(c).cast("double")).alias(f"_hi{i}"))])
    ranges = ranges.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias(label), F.col(f"_lo{i}").alias("_lo"), F.col(f"_hi{i}").alias("_hi"))
        for i, c in enumerate(cols)])))
    ranges = (ranges
              .withColumn("_lo2", F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5)
                          .otherwise(F.col("_lo")))
              .withColumn("_hi2", F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5)
                          .otherwise(F.col("_hi")))
              .select(label, F.col("_lo2").alias("_lo"),
                      ((F.col("_hi2") - F.col("_lo2")) / F.lit(float(bins))).alias("_w"))
              .filter(F.col("_lo").isNotNull()))
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias(label), F.col(c).cast("double").alias("_v")) for c in cols])))
    values = values.filter(F.col("_v").isNotNull())
    binned = (values.join(F.broadcast(ranges), label)
              .select(label, F.least(F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")) + 1,
                                     F.lit(bins)).cast("int").alias("bin"))
              .groupBy(label, "bin").agg(F.count(F.lit(1)).alias("count")))
    spine = ranges.select(label, "_lo", "_w",
                          F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (spine.join(binned, [label, "bin"], "left")
            .select(label, "bin",
                    (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def box_stats(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group: n, quartiles (linear interpolation), whiskers at the last values
    within 1.5 IQR, and the number of values outside the whiskers.

    Quartiles come from one ``exact_quantiles`` pass; the per-group fences are
    then joined back to the values and one aggregate finds both whiskers and the
    outliers. No value lies between a fence and its whisker, so a value is
    outside the whiskers exactly when it is outside the fences.
    """
    vals = (df.select(*keys, F.col(value).cast("double").alias("_v"))
            .filter(F.col("_v").isNotNull()))
    quart = exact_quantiles(vals, keys, "_v", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    fenced = (quart.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")))
              .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))))
    joined = vals.join(fenced, keys)
    out = joined.groupBy(*keys).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("upper_whisker"),
        F.count_if((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi"))).alias("outliers"))
    return out.select(*keys, F.col("n").cast("long").alias("n"), "q1", "median", "q3",
                      "lower_whisker", "upper_whisker", F.col("outliers").cast("long").alias("outliers"))


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                     names: list[str], accuracy: int = 10000, grid: int = 2000) -> DataFrame:
    """Per group: exact count and approximate quantiles with linear interpolation.

    ``percentile_approx`` keeps a bounded, mergeable sketch per group, but it
    answers with observed values, which for small groups can sit far from the
    interpolated quantile. Here the sketch is read on a fixed grid of ``grid``
    + 1 ranks; the values at sorted positions k and k+1 around (n - 1) * q are
    taken from the grid and interpolated. While the sketch is exact (small
    groups) this is the exact quantile; for large groups the grid spacing and
    the sketch's rank error (1 / ``accuracy``) bound the rank error.
    """
    points = [i / grid for i in range(grid + 1)]
    agg = df.groupBy(*keys).agg(
        F.count(F.col(value)).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), points, accuracy).alias("_g"))
    n = F.col("n")

    def at(k):
        j = F.round((k + F.lit(0.5)) / n * F.lit(float(grid))).cast("int")
        return F.get(F.col("_g"), j)

    cols = []
    for q, name in zip(probs, names):
        pos = (n - 1) * F.lit(q)
        k = F.floor(pos)
        frac = pos - k
        lo, hi = at(k), at(F.least(k + 1, n - 1))
        cols.append(F.when(n > 0, lo + frac * (hi - lo)).alias(name))
    return agg.select(*keys, "n", *cols)


def _same(left: DataFrame, right: DataFrame, keys: list[str], prefix: str) -> Column:
    """Condition that the keys agree, a null with a null; ``right`` has them with ``prefix``."""
    return reduce(and_, [left[k].eqNullSafe(right[f"{prefix}{k}"]) for k in keys])


def _prefixed(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    return df.withColumnsRenamed({k: f"{prefix}{k}" for k in keys})


def _number_values(counts: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Give each counted value its range of sorted positions [_lo, _hi) in its group; also
    returns the size n of each group.

    The values are range partitioned, so a large group spans many pieces, and written once
    with their piece number: piece sizes, group sizes and values are then read from the same copy.
    """
    pieces = shuffle_pieces(counts.sparkSession)
    staged = stage_table(counts.repartitionByRange(pieces, *[F.col(k) for k in keys], F.col("_v"))
                         .withColumn("_piece", F.spark_partition_id()), "quantile_values")
    in_piece = (Window.partitionBy("_piece", *keys).orderBy("_v")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = (Window.partitionBy(*keys).orderBy("_piece")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    offsets = staged.groupBy("_piece", *keys).agg(F.sum("_c").alias("_t"))
    offsets = offsets.select("_piece", *keys, (F.sum("_t").over(before) - F.col("_t")).alias("_off"))
    local = staged.withColumn("_cum", F.sum("_c").over(in_piece))
    offsets = _prefixed(offsets, ["_piece", *keys], "_o_")
    numbered = (local.join(offsets, _same(local, offsets, ["_piece", *keys], "_o_"))
                .select(*keys, "_v", (F.col("_off") + F.col("_cum") - F.col("_c")).alias("_lo"),
                        (F.col("_off") + F.col("_cum")).alias("_hi")))
    return numbered, staged.groupBy(*keys).agg(F.sum("_c").alias("n"))


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                    names: list[str]) -> DataFrame:
    """Per group: count of non-null values and exact quantiles, interpolating linearly
    at position (n - 1) * q of the sorted values.

    No group is held in one task: values are first counted per (group, value)
    with map-side combining, the distinct pairs are range partitioned (a large
    group spans many partitions) and numbered by cumulative counts within each
    piece plus the counts of the pieces before it. The values at the two sorted
    positions around each quantile are then picked by joining the small table of
    wanted positions (one row per group and position).
    """
    k_cols = [F.col(k) for k in keys]
    v = F.col(value).cast("double")
    vc = (df.select(*k_cols, v.alias("_v")).filter(F.col("_v").isNotNull())
          .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")))
    numbered, counts = _number_values(vc, keys)
    wanted_rows = []
    for i, q in enumerate(probs):
        pos = (F.col("n") - 1) * F.lit(q)
        k = F.floor(pos)
        wanted_rows += [F.struct(F.lit(i).alias("_q"), F.lit(0).alias("_side"), k.alias("_r"),
                                 (pos - k).alias("_frac")),
                        F.struct(F.lit(i).alias("_q"), F.lit(1).alias("_side"),
                                 F.least(k + 1, F.col("n") - 1).alias("_r"),
                                 (pos - k).alias("_frac"))]
    wanted = counts.select(*[F.col(k).alias(f"_w{i}") for i, k in enumerate(keys)],
                           F.inline(F.array(*wanted_rows)))
    # One row per group and wanted position: adaptive execution broadcasts it when it
    # measures small, and splits a hot group's side of the join when it does not.
    cond = [F.col(k).eqNullSafe(F.col(f"_w{i}")) for i, k in enumerate(keys)]
    cond += [F.col("_lo") <= F.col("_r"), F.col("_r") < F.col("_hi")]
    picked = numbered.join(wanted, cond).select(*keys, "_q", "_side", "_frac", "_v")
    per_q = picked.groupBy(*keys, "_q").agg(
        F.max(F.when(F.col("_side") == 0, F.col("_v"))).alias("_a"),
        F.max(F.when(F.col("_side") == 1, F.col("_v"))).alias("_b"),
        F.max("_frac").alias("_frac"))
    per_q = per_q.select(*keys, "_q", (F.col("_a") + F.col("_frac") * (F.col("_b") - F.col("_a")))
                         .alias("_val"))
    wide = per_q.groupBy(*keys).agg(*[F.max(F.when(F.col("_q") == i, F.col("_val"))).alias(name)
                                      for i, name in enumerate(names)])
    wide = _prefixed(wide, keys, "_w_")
    return counts.join(wide, _same(counts, wide, keys, "_w_"), "left").select(*keys, F.col("n").cast("long").alias("n"), *names)
