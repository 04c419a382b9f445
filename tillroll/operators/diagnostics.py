"""Diagnostics of the raw feed that explain how the reports behave.

The warehouse keeps every delivered line and joins dimensions on keys that
are not unique, on purpose. These queries size the effects of that:
lines the source delivered more than once, customers seen in several
countries (whose revenue the country report counts once per country), codes
stored with several descriptions (counted once per spelling by the product
reports), and
lines that arrived long after their invoice date (which keep changing
monthly totals in the streaming job).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import parse_invoice_date
from tillroll.operators.cleaning import SILVER_CLASSIFY_SQL
from tillroll.operators.duck_sql import duck_parse_date
from tillroll.operators.star import FACT_SALES_SQL
from tillroll.schemas import BRONZE_COLUMNS

LATE_AFTER_DAYS = 5


def resent_lines(lines: DataFrame) -> DataFrame:
    """Lines delivered more than once: equal in all eight fields (NULL equal to NULL).

    One row per repeated line with how many copies arrived, over how many
    distinct load times, and the first and last load time. Grouping on every
    field is a partial aggregate on each task, so a line repeated very many
    times still leaves each task as one row.
    """
    return (
        lines.groupBy(*BRONZE_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("ingested_at").alias("load_times"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("copies") > 1)
    )


def customer_country_conflicts(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Known customers seen with more than one cleaned country.

    ``country_count`` counts NULL as a country; ``repeated_revenue`` is the
    customer's fact revenue times ``country_count - 1``, the amount the
    country report counts more than once because of this customer.
    """
    countries = (
        silver.where(F.col("customerid") != -1)
        .select(F.col("customerid").alias("customer_id"), "country")
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("country_count"))
        .where(F.col("country_count") > 1)
    )
    revenue = fact.groupBy("customer_id").agg(F.sum("revenue").alias("_rev"))
    return countries.join(revenue, "customer_id", "left").select(
        "customer_id",
        "country_count",
        (F.coalesce(F.col("_rev"), F.lit(0)) * (F.col("country_count") - 1)).cast("decimal(22,2)").alias(
            "repeated_revenue"
        ),
    )


def product_description_variants(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Stock codes stored with more than one cleaned description.

    ``description_count`` counts the distinct descriptions of the trimmed
    code; ``repeated_revenue`` is the code's fact revenue times
    ``description_count - 1``, the amount the product revenue reports count
    more than once because of these spellings. A NULL code never joins, so
    it is left out.
    """
    variants = (
        silver.where(F.col("stockcode").isNotNull())
        .select(F.col("stockcode").alias("stock_code"), "description")
        .distinct()
        .groupBy("stock_code")
        .agg(F.count(F.lit(1)).alias("description_count"))
        .where(F.col("description_count") > 1)
    )
    revenue = fact.groupBy("stock_code").agg(F.sum("revenue").alias("_rev"))
    return variants.join(revenue, "stock_code", "left").select(
        "stock_code",
        "description_count",
        (F.coalesce(F.col("_rev"), F.lit(0)) * (F.col("description_count") - 1)).cast("decimal(22,2)").alias(
            "repeated_revenue"
        ),
    )


def late_arrivals(lines: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per invoice year and month: lines, lines loaded over ``late_after_days`` days after the invoice, and the longest delay.

    Lines whose date text names no time are left out.
    """
    parsed = lines.select(parse_invoice_date(F.col("invoicedate")).alias("_t"), "ingested_at").where(
        F.col("_t").isNotNull()
    )
    delay = F.date_diff(F.col("ingested_at").cast("date"), F.col("_t").cast("date"))
    return parsed.groupBy(F.year("_t").alias("years"), F.month("_t").alias("months")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(delay > late_after_days, 1).otherwise(0)).cast("bigint").alias("late_lines"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


_EIGHT = ", ".join(BRONZE_COLUMNS)

RESENT_LINES_SQL = f"""
SELECT {_EIGHT}, count(*)::BIGINT AS copies, count(DISTINCT ingested_at)::BIGINT AS load_times,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM invoice_lines GROUP BY ALL HAVING count(*) > 1
"""

CUSTOMER_COUNTRY_CONFLICTS_SQL = f"""
WITH s AS ({SILVER_CLASSIFY_SQL}), f AS ({FACT_SALES_SQL}),
c AS (SELECT customerid AS customer_id, count(*)::BIGINT AS country_count
      FROM (SELECT DISTINCT customerid, country FROM s WHERE customerid <> -1) GROUP BY 1 HAVING count(*) > 1),
r AS (SELECT customer_id, sum(revenue) AS rev FROM f GROUP BY 1)
SELECT c.customer_id, c.country_count,
       (coalesce(r.rev, 0) * (c.country_count - 1))::DECIMAL(22,2) AS repeated_revenue
FROM c LEFT JOIN r ON c.customer_id = r.customer_id
"""

PRODUCT_DESCRIPTION_VARIANTS_SQL = f"""
WITH s AS ({SILVER_CLASSIFY_SQL}), f AS ({FACT_SALES_SQL}),
v AS (SELECT stockcode AS stock_code, count(*)::BIGINT AS description_count
      FROM (SELECT DISTINCT stockcode, description FROM s WHERE stockcode IS NOT NULL) GROUP BY 1 HAVING count(*) > 1),
r AS (SELECT stock_code, sum(revenue) AS rev FROM f GROUP BY 1)
SELECT v.stock_code, v.description_count,
       (coalesce(r.rev, 0) * (v.description_count - 1))::DECIMAL(22,2) AS repeated_revenue
FROM v LEFT JOIN r ON v.stock_code = r.stock_code
"""

_PARSED = duck_parse_date("invoicedate")
LATE_ARRIVALS_SQL = f"""
WITH p AS (SELECT {_PARSED} AS t, ingested_at FROM invoice_lines),
d AS (SELECT t, (ingested_at::DATE - t::DATE) AS delay FROM p WHERE t IS NOT NULL)
SELECT year(t)::INT AS years, month(t)::INT AS months, count(*)::BIGINT AS lines,
       sum(CASE WHEN delay > {LATE_AFTER_DAYS} THEN 1 ELSE 0 END)::BIGINT AS late_lines,
       max(delay)::INT AS max_delay_days
FROM d GROUP BY 1, 2
"""
