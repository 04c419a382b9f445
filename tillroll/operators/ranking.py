"""Ranking over a whole table without moving it into one partition.

A window without ``partitionBy`` (global ``ntile``, ``row_number`` or
``dense_rank``) sends every row to a single task. The helpers here keep the
work distributed:

* :func:`top_distinct_values` finds the n highest (or lowest) distinct values
  with a distinct aggregate and a top-k, whose result has at most n rows.
* :func:`global_positions` numbers rows 1..N in a total order with a range
  partitioned sort, per-partition counts and their running offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def top_distinct_values(df: DataFrame, col: str, n: int, descending: bool = True) -> DataFrame:
    """The n highest (or lowest) distinct non-NULL values of ``col`` with their dense rank.

    The result has at most ``n`` rows, so it can be broadcast to filter or
    label the full table with an equi-join.
    """
    order = F.col(col).desc() if descending else F.col(col).asc()
    top = df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(order).limit(n)
    return top.withColumn("ranking", F.row_number().over(Window.orderBy(order)).cast("int"))


def global_positions(df: DataFrame, order: list[Column], position: str = "position", total: str = "total") -> DataFrame:
    """Add the 1-based position of each row in ``order`` and the row count.

    ``order`` must be a total order (break ties with a unique column). The
    sorted rows are cut from their lineage with a reliable checkpoint in the
    session's checkpoint folder, so the partition numbers and row indexes
    used below are read back exactly as written even if an executor is lost.
    Only one row per partition reaches the offset table, which is therefore
    bounded by the partition count and safe to broadcast.
    """
    ordered = (
        df.orderBy(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_rid"), _ROW_BITS))
        .withColumn("_row", F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
        .drop("_rid")
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part")
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(total),
    )
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(position, F.col("_offset") + F.col("_row") + 1)
        .drop("_part", "_row", "_offset")
    )


def ntile_bucket(position: Column, total: Column, buckets: int) -> Column:
    """The bucket ``ntile(buckets)`` gives to ``position`` among ``total`` rows.

    With ``q, r = divmod(total, buckets)`` the first ``r`` buckets hold
    ``q + 1`` rows and the others ``q``.
    """
    q = F.floor(total / buckets)
    r = total - q * buckets
    big = r * (q + 1)
    return (
        F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1)
        .otherwise(r + F.floor((position - 1 - big) / q) + 1)
        .cast("int")
    )
