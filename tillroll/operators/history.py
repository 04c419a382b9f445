"""The country of each customer over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.cleaning import ANONYMOUS_CUSTOMER


def merge_daily_countries(days: DataFrame) -> DataFrame:
    """One row per customer and day: the country with the latest time, the first in code-point order if several share it."""
    by_time = days.groupBy("customer_id", "day", "at").agg(F.min("country").alias("country"))
    return by_time.groupBy("customer_id", "day").agg(F.max("at").alias("at"), F.max_by("country", "at").alias("country"))


def daily_countries(silver: DataFrame) -> DataFrame:
    """(customer_id, day, at, country) of known customers' dated lines; those without a country are left out."""
    usable = silver.where((F.col("customerid") != ANONYMOUS_CUSTOMER) & F.col("invoicedate").isNotNull() & (F.col("country") != ""))
    return merge_daily_countries(
        usable.select(F.col("customerid").alias("customer_id"), F.col("invoicedate").cast("date").alias("day"), F.col("invoicedate").alias("at"), "country")
    )


def country_periods(days: DataFrame) -> DataFrame:
    """(customer_id, country, valid_from, valid_to) from one row per customer and day.

    A period lasts until the day before the customer's next one; the last has no end.
    """
    by_day = Window.partitionBy("customer_id").orderBy("day")
    begins = days.withColumn("former", F.lag("country").over(by_day)).where("former is null or former != country")
    return begins.select("customer_id", "country", F.col("day").alias("valid_from"), F.date_sub(F.lead("day").over(by_day), 1).alias("valid_to"))
