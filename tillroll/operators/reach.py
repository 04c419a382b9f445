"""Distinct customers of any period, counted from small stored summaries of each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.cleaning import ANONYMOUS_CUSTOMER

# Registers of a sketch, as a power of two. The standard error is 1.04 / 2**7.5, or 0.6%, and a
# summary takes at most 32 KB, however many customers bought.
REGISTERS = 15


def daily_summaries(fact: DataFrame) -> DataFrame:
    """(day, customers): a HyperLogLog sketch of the known customers who bought on each day."""
    bought = fact.where(F.col("invoice_date").isNotNull() & (F.col("customer_id") != ANONYMOUS_CUSTOMER))
    return bought.groupBy(F.col("invoice_date").alias("day")).agg(F.hll_sketch_agg("customer_id", F.lit(REGISTERS)).alias("customers"))


def customers_between(summaries: DataFrame, first: dt.date, last: dt.date) -> int:
    """About how many distinct customers bought from day ``first`` to day ``last``."""
    days = summaries.where(F.col("day").between(first, last))
    return days.agg(F.hll_sketch_estimate(F.hll_union_agg("customers"))).first()[0] or 0


def customers_by_months(summaries: DataFrame) -> DataFrame:
    """(from_month, to_month, customers) for every two months with sales, the first not after the second.

    Days are merged to months; from each month on, later ones are added one by one.
    """
    monthly = summaries.groupBy(F.trunc("day", "month").alias("to_month")).agg(F.hll_union_agg("customers").alias("customers"))
    months = [r[0] for r in summaries.select(F.trunc("day", "month")).distinct().collect()]
    earlier = F.filter(F.array(*map(F.lit, months)).cast("array<date>"), lambda m: m <= F.col("to_month"))
    so_far = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = monthly.withColumn("from_month", F.explode(earlier)).withColumn("merged", F.hll_union_agg("customers").over(so_far))
    return merged.select("from_month", "to_month", F.hll_sketch_estimate("merged").alias("customers"))
