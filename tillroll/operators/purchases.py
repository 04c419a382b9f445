"""How customers come back, what they buy together, what they return and what will sell and be bought next.

All but :func:`match_returns` work on the sales fact.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.cleaning import ANONYMOUS_CUSTOMER
from tillroll.operators.star import FACT_SALES_SQL
from tillroll.session import materialize

HISTORY_MONTHS = 12


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase: how many buy in each later month, and for how much.

    Sales without a date and those of the anonymous customer are left out, once the
    fact is summed per customer and month: a filter on the date of each sale would
    parse its text a second time. A customer with very many purchases is a few rows
    when its first month is looked up.
    """
    known = F.col("customer_id") != ANONYMOUS_CUSTOMER
    monthly = (
        fact.select("customer_id", F.trunc("invoice_date", "month").alias("month"), F.when(known & F.col("invoice_date").isNotNull(), F.col("revenue")).alias("revenue"))
        .groupBy("customer_id", "month")
        .agg(F.sum("revenue").alias("spent"))
    )
    first_month = F.min(F.when(known, F.col("month"))).over(Window.partitionBy("customer_id"))
    cohorts = (
        monthly.select(first_month.alias("cohort_month"), "month", "spent")
        .where("cohort_month is not null and month is not null")
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("spent").cast("decimal(22,2)").alias("revenue"))
    )
    at_first = F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))
    months = lambda c: F.year(c) * 12 + F.month(c)
    return cohorts.withColumn("cohort_size", F.max(at_first).over(Window.partitionBy("cohort_month"))).select(
        "cohort_month",
        (months("month") - months("cohort_month")).alias("months_since"),
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )


def _only(baskets: DataFrame, codes: list[str]) -> DataFrame:
    return baskets.select(F.filter("codes", lambda code: code.isin(codes)).alias("codes"))


def _paired_codes(baskets: DataFrame, least: int) -> list[str]:
    """Codes that at least ``least`` baskets hold together with one and the same other code."""
    often = lambda df, *key: df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    frequent = often(baskets.select(F.explode("codes").alias("code")), "code")
    ordered = _only(baskets, [r["code"] for r in frequent.collect()]).select(F.sort_array("codes").alias("codes"))
    each = ordered.select("codes", F.posexplode("codes").alias("i", "code"))
    pairs = often(each.select("code", F.explode(F.slice("codes", F.col("i") + 2, F.size("codes"))).alias("other")), "code", "other")
    return [r["code"] for r in pairs.select(F.explode(F.array("code", "other")).alias("code")).distinct().collect()]


def product_association_rules(fact: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Rules from a set of products to one more that is bought with them.

    A basket is the set of codes on one invoice number. Every set of two or more
    codes that at least ``min_support`` of all baskets contain gives one rule per
    code in it. Sets are found by parallel FP-growth. A code that is in no such pair
    is in no larger set either, so it is left out of the baskets first: most codes
    are, and the trees of the others stay small. Emptied baskets still count.
    """
    baskets = materialize(fact.groupBy("invoice_number").agg(F.collect_set("stock_code").alias("codes")).select("codes"), "baskets")
    n = max(1, baskets.count())
    # FP-growth rounds its share up to a number of baskets; half a basket less than the exact number can't be misrounded.
    least = max(1, math.ceil(Fraction(str(min_support)) * n))
    model = FPGrowth(itemsCol="codes", minSupport=min(1.0, (least - 0.5) / n), minConfidence=0.0).fit(_only(baskets, _paired_codes(baskets, least)))
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"), "support", "confidence", "lift"
    )


def forecast_demand(fact: DataFrame, month: dt.date = dt.date(2011, 12, 1)) -> DataFrame:
    """Units of each product forecast for ``month``, next to those really sold in it.

    The forecast is the median of the product's units in the twelve months
    before, months without a sale counting as 0: of all constant forecasts it
    has the least absolute error over those months. Products first sold in
    ``month`` or later are left out, as are sales without a date.
    """
    date = F.col("invoice_date")
    months_ago = F.lit(month.year * 12 + month.month) - F.year(date) * 12 - F.month(date)
    units = lambda k: F.coalesce(F.sum(F.when(months_ago == k, F.col("quantity").cast("long"))), F.lit(0))
    totals = (
        fact.where(date.isNotNull())
        .groupBy("stock_code")
        .agg(
            F.max(months_ago).alias("first_sold"),
            units(0).alias("actual_quantity"),
            F.sort_array(F.array(*[units(k) for k in range(1, HISTORY_MONTHS + 1)])).alias("history"),
        )
        .where(F.col("first_sold") > 0)
    )
    middle = HISTORY_MONTHS // 2
    median = (F.col("history")[middle - 1] + F.col("history")[middle]) / 2
    return totals.select("stock_code", "actual_quantity", median.cast("double").alias("predicted_quantity"))


def forecast_purchases(fact: DataFrame, start: dt.date = dt.date(2011, 11, 1)) -> DataFrame:
    """Each known customer's purchases in the three months from ``start``, forecast and real, and its chance of any.

    A purchase is a day on which a customer bought. Customers are grouped by how many
    they made in the year before, on a logarithmic scale. How such customers went on in each of the three
    quarters before ``start`` gives the forecast: the median of their purchases relative
    to their yearly average, and the share that came back. Customers without a purchase
    before ``start`` are left out.
    """
    date, quarters = F.col("invoice_date"), 8
    borders = [F.add_months(F.lit(start), -3 * k) for k in range(quarters)]
    ago = sum(((date < border).cast("int") for border in borders), F.lit(0))  # 0: the three months forecast; 1: those before; ...
    days = fact.where((F.col("customer_id") != ANONYMOUS_CUSTOMER) & (date < F.add_months(F.lit(start), 3))).select("customer_id", "invoice_date").distinct()
    counted = days.groupBy("customer_id").agg(F.max(ago).alias("first"), *[F.count_if(ago == k).alias(f"n{k}") for k in range(quarters)])
    at = lambda k: F.struct(
        F.lit(k).alias("ago"), F.col(f"n{k}").alias("made"), sum((F.col(f"n{i}") for i in range(k + 1, k + 5)), F.lit(0)).alias("year"), (F.col("first") > k).alias("known")
    )
    moments = counted.select("customer_id", F.explode(F.array(*map(at, range(4)))).alias("m")).select("customer_id", "m.*").where("known")
    usual = F.greatest(F.col("year") / 4, F.lit(0.5))
    moments = moments.withColumn("usual", usual).withColumn("group", F.floor(F.log2(1 + F.col("year"))))
    alike = moments.where("ago > 0").groupBy("group").agg(
        F.percentile_approx(F.col("made") / F.col("usual"), 0.5).alias("ratio"), ((F.count_if(F.col("made") > 0) + 1) / (F.count(F.lit(1)) + 2)).alias("share")
    )
    return moments.where("ago = 0").join(alike, "group", "left").select(
        "customer_id",
        F.col("made").alias("actual_purchases"),
        (F.coalesce("ratio", F.lit(1.0)) * F.col("usual")).alias("expected_purchases"),
        F.coalesce("share", F.lit(0.5)).alias("return_probability"),
    )


_MATCHES = pa.schema(
    [
        ("customer_id", pa.int32()),
        ("stock_code", pa.string()),
        ("return_invoice", pa.string()),
        ("return_date", pa.timestamp("us")),
        ("sale_invoice", pa.string()),
        ("sale_date", pa.timestamp("us")),
        ("quantity", pa.int64()),
    ]
)


def _use_latest_sales(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Let each return use up units of the latest sales before it; rows come ordered within customer and product."""
    product, unreturned = None, []
    for batch in batches:
        found = []
        for customer, code, date, returned, invoice, units in zip(*(c.to_pylist() for c in batch.columns)):
            if (customer, code) != product:
                product, unreturned = (customer, code), []
            if not returned:
                unreturned.append([invoice, date, units])
                continue
            while units and unreturned:
                sale = unreturned[-1]
                used = min(units, sale[2])
                found.append((customer, code, invoice, date, sale[0], sale[1], used))
                units -= used
                sale[2] -= used
                if not sale[2]:
                    unreturned.pop()
            if units:
                found.append((customer, code, invoice, date, None, None, units))
        columns = list(zip(*found)) or [()] * len(_MATCHES)
        yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, _MATCHES)], schema=_MATCHES)


def match_returns(silver: DataFrame) -> DataFrame:
    """Match returned and cancelled units to the sales they reverse, latest sale first.

    Works on priced, dated product lines of known customers. Units that no
    earlier sale explains have NULL sale columns. Only products that a customer
    has returned are sorted, and a task keeps just the sales of one customer and
    product that still have units left.
    """
    moves = (
        silver.where("not is_non_product and is_cancelled is not null and is_return is not null")
        .where(F.col("unitprice").isNotNull() & F.col("invoicedate").isNotNull() & (F.col("customerid") != ANONYMOUS_CUSTOMER))
        .groupBy("customerid", "stockcode", "invoicedate", (F.col("is_cancelled") | F.col("is_return")).alias("returned"), "invoiceno")
        .agg(F.sum(F.abs(F.col("quantity").cast("long"))).alias("units"))
        .where(F.col("units") > 0)
    )
    moves = materialize(moves, "sales-and-returns")
    product = ["customerid", "stockcode"]
    concerned = moves.join(moves.where("returned").select(*product).distinct(), product, "left_semi").select(*moves.columns)
    ordered = concerned.repartition(*product).sortWithinPartitions(*product, "invoicedate", "returned", "invoiceno")
    return ordered.mapInArrow(
        _use_latest_sales,
        "customer_id int, stock_code string, return_invoice string, return_date timestamp_ntz, "
        "sale_invoice string, sale_date timestamp_ntz, quantity bigint",
    )


CUSTOMER_COHORTS_SQL = f"""
WITH bought AS (
    SELECT customer_id, date_trunc('month', invoice_date)::DATE AS bought_in, revenue
    FROM ({FACT_SALES_SQL}) WHERE invoice_date IS NOT NULL AND customer_id <> {ANONYMOUS_CUSTOMER}),
joined AS (SELECT customer_id, min(bought_in) AS cohort_month FROM bought GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM joined GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, bought_in)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention,
       sum(revenue)::DECIMAL(22,2) AS revenue
FROM bought JOIN joined USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, bought_in, cohort_size
"""
