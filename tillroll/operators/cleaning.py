"""Bronze to silver: clean every raw invoice line and flag it.

Cleaning never drops a row. The flags are computed from the raw, untrimmed
values in the same projection as the cleaned columns, so ``" C536009"`` is not
a cancellation and ``"POST "`` is a product even though silver stores the
trimmed codes. A NULL raw value gives a NULL flag, which later keeps the line
out of the sales fact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import parse_invoice_date, parse_invoice_date_strict, space_trim, title_case
from tillroll.operators.duck_sql import duck_parse_date, duck_title_case

MISSING_DESCRIPTION = "UNKNOWN PRODUCT"
ANONYMOUS_CUSTOMER = -1
# A non-product charge (postage, bank fee, write-off) is coded in capital letters only.
NON_PRODUCT_CODE = r"^[A-Z]+\z"


def clean_description(c: Column) -> Column:
    return F.coalesce(F.nullif(space_trim(c), F.lit("")), F.lit(MISSING_DESCRIPTION))


def _clean_columns(strict_dates: bool) -> list[Column]:
    parse = parse_invoice_date_strict if strict_dates else parse_invoice_date
    return [
        space_trim(F.col("invoiceno")).alias("invoiceno"),
        space_trim(F.col("stockcode")).alias("stockcode"),
        clean_description(F.col("description")).alias("description"),
        F.col("quantity"),
        parse(F.col("invoicedate")).alias("invoicedate"),
        F.when(F.col("unitprice") > 0, F.col("unitprice")).alias("unitprice"),
        F.coalesce(F.col("customerid"), F.lit(ANONYMOUS_CUSTOMER)).alias("customerid"),
        title_case(space_trim(F.col("country"))).alias("country"),
    ]


def _flag_columns() -> list[Column]:
    return [
        F.col("invoiceno").startswith("C").alias("is_cancelled"),
        (F.col("quantity") < 0).alias("is_return"),
        F.col("stockcode").rlike(NON_PRODUCT_CODE).alias("is_non_product"),
    ]


def silver_clean(bronze: DataFrame, strict_dates: bool = True) -> DataFrame:
    """The eight cleaned columns of every bronze row.

    With ``strict_dates`` (the default) non-NULL date text that names no real
    time fails the query, as the silver load must.
    """
    return bronze.select(*_clean_columns(strict_dates))


def silver_classify(bronze: DataFrame, strict_dates: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """The cleaned columns plus the cancellation, return and non-product flags.

    ``keep`` names further columns to carry along unchanged.
    """
    return bronze.select(*keep, *_clean_columns(strict_dates), *_flag_columns())


def _duck_clean_select() -> str:
    return (
        "trim(invoiceno) AS invoiceno, trim(stockcode) AS stockcode, "
        f"coalesce(nullif(trim(description), ''), '{MISSING_DESCRIPTION}') AS description, "
        "quantity, "
        f"CASE WHEN invoicedate IS NOT NULL AND {duck_parse_date('invoicedate')} IS NULL "
        f"THEN error('invalid invoice date text') ELSE {duck_parse_date('invoicedate')} END AS invoicedate, "
        "CASE WHEN unitprice > 0 THEN unitprice END AS unitprice, "
        f"coalesce(customerid, {ANONYMOUS_CUSTOMER}) AS customerid, "
        f"{duck_title_case('trim(country)')} AS country"
    )


SILVER_CLEAN_SQL = f"SELECT {_duck_clean_select()} FROM invoice_lines"

SILVER_CLASSIFY_SQL = (
    f"SELECT {_duck_clean_select()}, "
    "starts_with(invoiceno, 'C') AS is_cancelled, "
    "quantity < 0 AS is_return, "
    f"regexp_matches(stockcode, '{NON_PRODUCT_CODE}') AS is_non_product "
    "FROM invoice_lines"
)
