"""Sales by every combination of period, country and product, with all subtotals."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.cleaning import ANONYMOUS_CUSTOMER, SILVER_CLASSIFY_SQL
from tillroll.operators.star import gross_revenue, is_sale
from tillroll.session import materialize

DIMENSIONS = ["years", "months", "country", "stock_code"]
PERIODS_AND_COUNTRY = [[*period, *country] for period, country in product(([], ["years"], ["years", "months"]), ([], ["country"]))]
GROUPINGS = [[*group, *code] for group in PERIODS_AND_COUNTRY for code in ([], ["stock_code"])]


def _first_in_group(who: str, code: list[str]) -> list[Column]:
    """For each of ``PERIODS_AND_COUNTRY``, with ``code``: 1 in one row of each invoice or customer in each group, else 0.

    Two orders of the rows suffice: a group's first row is where one of its columns changes.
    """
    firsts = {}
    for order in (["country", "years", "months"], ["years", "months"]):
        rows = Window.partitionBy(who, *code).orderBy(*order)
        first = F.row_number().over(rows) == 1
        firsts[frozenset()] = first
        for i, column in enumerate(order, 1):
            first = first | ~F.lag(column).over(rows).eqNullSafe(F.col(column))
            firsts[frozenset(order[:i])] = first
    return [firsts[frozenset(group)].cast("long") for group in PERIODS_AND_COUNTRY]


def _subtotals(sales: DataFrame, code: list[str]) -> DataFrame:
    """The rows of the groupings that use ``code``, which is the stock code or nothing."""
    finest = [d for d in DIMENSIONS if d != "stock_code" or code]

    def marked(who: str) -> DataFrame:
        rows = sales.where(F.col(who).isNotNull()).select(who, *finest)
        if not code:  # far fewer rows without the products
            rows = rows.distinct()
        return rows.select(*finest, *[first.alias(f"{who}{k}") for k, first in enumerate(_first_in_group(who, code))])

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*finest).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in finest])

    def subtotal(k: int, group: list[str]) -> Column:
        used = [d for d in DIMENSIONS if d in [*group, *code]]
        columns = [(F.col(d) if d in used else F.lit(None).cast(sales.schema[d].dataType)).alias(d) for d in DIMENSIONS if d not in code]
        return F.struct(F.lit(",".join(used)).alias("grouped_by"), *columns, F.col(f"invoice{k}").alias("invoices"), F.col(f"customer{k}").alias("customers"), "quantity", "revenue")

    # Lines are summed where they are read, so that only what is counted is sent to be sorted.
    totals = summed(sales.select(*finest, "quantity", "revenue").unionByName(marked("invoice"), allowMissingColumns=True))
    totals = totals.unionByName(summed(marked("customer")), allowMissingColumns=True)
    if code:  # a product has few groups; once they are together, its subtotals need no shuffle
        totals = totals.repartition(*code)
    copies = totals.select(*code, F.explode(F.array(*[subtotal(k, group) for k, group in enumerate(PERIODS_AND_COUNTRY)])).alias("row")).select(*code, "row.*")
    return copies.groupBy("grouped_by", *DIMENSIONS).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("invoices", "customers")],
        F.sum("quantity").alias("quantity"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    )


def sales_cube(silver: DataFrame) -> DataFrame:
    """Invoices, customers, quantity and revenue of every group of twelve groupings, the grand total included.

    ``grouped_by`` names the columns that a row's grouping uses. The others are NULL;
    in a column that is used, NULL is a group of its own. Each sale counts once, in the
    country of its own line.

    Lines are cleaned once and never copied. An invoice or customer is marked in one
    line of each group that it is in, so distinct counts are sums of marks, and only the
    totals of the finest groups are copied into their subtotals.
    """
    sales = silver.where(is_sale()).select(
        F.year("invoicedate").alias("years"),
        F.month("invoicedate").alias("months"),
        "country",
        F.col("stockcode").alias("stock_code"),
        F.col("invoiceno").alias("invoice"),
        F.when(F.col("customerid") != ANONYMOUS_CUSTOMER, F.col("customerid")).alias("customer"),
        F.col("quantity").cast("long").alias("quantity"),
        gross_revenue().alias("revenue"),
    )
    sales = materialize(sales, "cube-sales")
    return _subtotals(sales, ["stock_code"]).unionByName(_subtotals(sales, []))


_USED = ", ".join(f"CASE WHEN grouping({d}) = 0 THEN '{d}' END" for d in DIMENSIONS)
SALES_CUBE_SQL = f"""
SELECT concat_ws(',', {_USED}) AS grouped_by, {", ".join(DIMENSIONS)}, count(DISTINCT invoiceno) AS invoices,
       count(DISTINCT nullif(customerid, {ANONYMOUS_CUSTOMER})) AS customers, sum(quantity)::BIGINT AS quantity,
       sum((unitprice * quantity)::DECIMAL(12,2))::DECIMAL(22,2) AS revenue
FROM (SELECT *, year(invoicedate)::INT AS years, month(invoicedate)::INT AS months, stockcode AS stock_code FROM ({SILVER_CLASSIFY_SQL}))
WHERE NOT is_cancelled AND NOT is_return AND NOT is_non_product AND unitprice IS NOT NULL
GROUP BY GROUPING SETS ({", ".join("(" + ", ".join(g) + ")" for g in GROUPINGS)})
HAVING count(*) > 0
"""
