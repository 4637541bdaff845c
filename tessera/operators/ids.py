"""Gap-free row ids in a total order, without a single-partition window.

A global ``row_number()`` moves every row to one task, and
``monotonically_increasing_id`` alone leaves gaps that depend on the layout.
Here rows are range partitioned on the full sort key, so Spark samples the
borders over the whole key and even a single hot timestamp is split across
tasks. Each partition is sorted and numbered in place, the numbered rows are
written once to the shared folder, and every piece is shifted by the sizes of
the pieces before it: a table with one row per partition, which is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shuffle_pieces, stage_table

# monotonically_increasing_id packs the partition index above bit 33.
_ROW_BITS = 33


def assign_row_ids(df: DataFrame, order_cols: list[str], id_col: str = "id",
                   drop_repeats: bool = False) -> DataFrame:
    """Number rows 0..n-1 ascending by ``order_cols`` (nulls first).

    With ``drop_repeats`` rows equal in every ``order_cols`` value count once.
    They share a range, so the shuffle that orders the rows also brings them
    together.
    """
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    rows = df.repartitionByRange(shuffle_pieces(df.sparkSession), *order)
    if drop_repeats:
        rows = rows.dropDuplicates(order_cols)
    staged = stage_table(rows.sortWithinPartitions(*order)
                         .withColumn("_m", F.monotonically_increasing_id()), "numbered_rows")
    piece = F.shiftright(F.col("_m"), _ROW_BITS)
    sizes = staged.groupBy(piece.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("_p", (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    out = staged.join(F.broadcast(offsets), piece == F.col("_p"))
    position = F.col("_m").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (out.withColumn(id_col, (F.col("_offset") + position).cast("long"))
            .drop("_m", "_p", "_offset"))


def rank_small(df: DataFrame, order_cols: list[Column], id_col: str = "id") -> DataFrame:
    """Number the rows of a table with a small, bounded row count 0..n-1.

    Only for aggregates whose size is bounded by a value domain (dimension
    members, calendar days); the window runs in one task.
    """
    w = Window.orderBy(*order_cols)
    return df.withColumn(id_col, (F.row_number().over(w) - 1).cast("long"))
