"""Silver to gold: the sales fact and the customer and product dimensions.

The dimensions keep every distinct pair seen in any silver line, so their
natural keys are not unique: a customer seen with two countries has two rows
and a stock code spelled three ways has three. Reports join on those keys
as they are, which counts a sale once per matching pair.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import SILVER_CLASSIFY_SQL


def is_sale() -> Column:
    """Whether a silver line is a sale: neither cancelled, returned nor a non-product charge, and priced.

    A NULL flag makes it NULL or false.
    """
    return ~F.col("is_cancelled") & ~F.col("is_return") & ~F.col("is_non_product") & F.col("unitprice").isNotNull()


def gross_revenue() -> Column:
    """``unitprice * quantity`` as ``decimal(12,2)``; a value that does not fit fails the query."""
    revenue = (F.col("unitprice") * F.col("quantity")).cast("decimal(12,2)")
    # With ANSI mode the cast itself fails on overflow; without it the cast
    # gives NULL, which is turned into the same failure here.
    return F.when(
        revenue.isNull(),
        F.raise_error(F.concat(F.lit("revenue out of range for decimal(12,2): "), F.col("unitprice").cast("string"),
                               F.lit(" x "), F.col("quantity").cast("string"))),
    ).otherwise(revenue)


def fact_sales(silver: DataFrame) -> DataFrame:
    """Valid priced product sale lines with their date and gross revenue.

    Cancellations and returns are dropped, not netted, so revenue is gross.
    """
    return silver.where(is_sale()).select(
        F.col("invoiceno").alias("invoice_number"),
        F.col("stockcode").alias("stock_code"),
        F.col("customerid").alias("customer_id"),
        F.col("invoicedate").cast("date").alias("invoice_date"),
        F.col("quantity"),
        F.col("unitprice").alias("unit_price"),
        gross_revenue().alias("revenue"),
    )


def net_sales(silver: DataFrame) -> DataFrame:
    """Stock code and revenue of priced product lines, negative for cancellations and returns.

    Lines with a NULL flag are left out. Revenue outside ``decimal(12,2)`` fails the query.
    """
    flagged = silver.where("not is_non_product and is_cancelled is not null and is_return is not null and unitprice is not null")
    amount = F.col("unitprice") * F.abs(F.col("quantity").cast("long"))
    signed = F.when(F.col("is_cancelled") | F.col("is_return"), -amount).otherwise(amount)
    fits = F.abs(signed) < F.lit("10000000000").cast("decimal(11,0)")
    revenue = F.when(signed.isNull() | fits, signed).otherwise(F.raise_error(F.lit("revenue exceeds decimal(12,2)")).cast("decimal(12,2)"))
    return flagged.select(F.col("stockcode").alias("stock_code"), revenue.cast("decimal(12,2)").alias("revenue"))


def customer_pairs(silver: DataFrame) -> DataFrame:
    """The customer and cleaned country of every silver line."""
    return silver.select(F.col("customerid").alias("customer_id"), F.col("country"))


def dim_customer(silver: DataFrame) -> DataFrame:
    """Every distinct (customer, cleaned country) pair over all silver lines."""
    return customer_pairs(silver).distinct()


def product_pairs(silver: DataFrame) -> DataFrame:
    """The trimmed stock code and cleaned description of every silver line."""
    return silver.select(F.col("stockcode").alias("stock_code"), F.col("description"))


def dim_product(silver: DataFrame) -> DataFrame:
    """Every distinct (trimmed stock code, cleaned description) pair over all silver lines."""
    return product_pairs(silver).distinct()


def product_prices(silver: DataFrame) -> DataFrame:
    """Every distinct price each product was seen at, unpriced (NULL) included."""
    return silver.select(
        F.col("stockcode").alias("stock_code"), F.col("description"), F.col("unitprice").alias("unit_price")
    ).distinct()


FACT_SALES_SQL = f"""
SELECT invoiceno AS invoice_number, stockcode AS stock_code, customerid AS customer_id,
       invoicedate::DATE AS invoice_date, quantity, unitprice AS unit_price,
       (unitprice * quantity)::DECIMAL(12,2) AS revenue
FROM ({SILVER_CLASSIFY_SQL}) s
WHERE NOT is_cancelled AND NOT is_return AND NOT is_non_product AND unitprice IS NOT NULL
"""

DIM_CUSTOMER_SQL = f"SELECT DISTINCT customerid AS customer_id, country FROM ({SILVER_CLASSIFY_SQL}) s"

DIM_PRODUCT_SQL = f"SELECT DISTINCT stockcode AS stock_code, description FROM ({SILVER_CLASSIFY_SQL}) s"

PRODUCT_PRICES_SQL = (
    f"SELECT DISTINCT stockcode AS stock_code, description, unitprice AS unit_price FROM ({SILVER_CLASSIFY_SQL}) s"
)
