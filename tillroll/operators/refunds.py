"""Returned lines next to the price their product last sold at before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import SILVER_CLASSIFY_SQL
from tillroll.operators.running import exclusive_running
from tillroll.session import materialize

_FIRST_MINUTE = "0001-01-01"


def refund_prices(silver: DataFrame) -> DataFrame:
    """Every returned or cancelled line with the product's last sale before it, whoever bought, and the excess refunded.

    Works on priced, dated product lines without a NULL flag. If several sales share
    the last date, the highest price counts. ``excess`` is negative if less was refunded
    than paid; it and the sale's columns are NULL if no sale came before.

    Lines are first reduced to one row per product and minute. The last sale before
    each is a running maximum, taken in blocks of minutes, so no task holds all lines
    of a product that sells very often.
    """
    lines = silver.where(
        "not is_non_product and is_cancelled is not null and is_return is not null and unitprice is not null and invoicedate is not null"
    ).withColumn("returned", F.col("is_cancelled") | F.col("is_return"))
    minutes = lines.groupBy("stockcode", "invoicedate").agg(
        F.max(F.when(~F.col("returned"), F.col("unitprice"))).alias("highest"), F.max("returned").alias("returned")
    )
    minute = F.timestamp_diff("MINUTE", F.lit(_FIRST_MINUTE).cast("timestamp_ntz"), F.col("invoicedate"))
    # stored, as the running maximum reads them several times
    minutes = materialize(minutes.withColumn("minute", minute), "product-minutes")
    sale = F.when(F.col("highest").isNotNull(), F.struct("invoicedate", F.col("highest").alias("unitprice")))
    before = exclusive_running(minutes.withColumn("sale", sale), ["stockcode"], "minute", sums=[], maxes=["sale"])
    known = before.where("returned").select("stockcode", "invoicedate", F.col("before_sale").alias("last"))
    refunded = F.col("unitprice") - F.col("last.unitprice")
    return lines.where("returned").join(known, ["stockcode", "invoicedate"]).select(
        F.col("invoiceno").alias("invoice_number"),
        F.col("stockcode").alias("stock_code"),
        F.col("customerid").alias("customer_id"),
        F.col("invoicedate").alias("return_date"),
        "quantity",
        F.col("unitprice").alias("refund_price"),
        F.col("last.invoicedate").alias("last_sale_date"),
        F.col("last.unitprice").alias("last_sale_price"),
        (refunded * F.abs(F.col("quantity").cast("long"))).cast("decimal(22,2)").alias("excess"),
    )


REFUND_PRICES_SQL = f"""
WITH priced AS (
    SELECT *, is_cancelled OR is_return AS returned FROM ({SILVER_CLASSIFY_SQL})
    WHERE NOT is_non_product AND is_cancelled IS NOT NULL AND is_return IS NOT NULL AND unitprice IS NOT NULL AND invoicedate IS NOT NULL),
sales AS (SELECT stockcode, invoicedate, max(unitprice) AS unitprice FROM priced WHERE NOT returned GROUP BY ALL)
SELECT r.invoiceno AS invoice_number, r.stockcode AS stock_code, r.customerid AS customer_id, r.invoicedate AS return_date,
       r.quantity, r.unitprice AS refund_price, s.invoicedate AS last_sale_date, s.unitprice AS last_sale_price,
       ((r.unitprice - s.unitprice) * abs(r.quantity::BIGINT))::DECIMAL(22,2) AS excess
FROM (SELECT * FROM priced WHERE returned) r
ASOF LEFT JOIN sales s ON r.stockcode = s.stockcode AND r.invoicedate > s.invoicedate
"""
