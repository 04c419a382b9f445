"""The twenty data-quality probes over raw invoice lines, and their audit.

Each probe returns the offending rows, repeats included, not a count; none
changes data or blocks a load. Most probes share four predicate shapes
(missing, padded, NULL, non-positive), so they are declared as a table of
predicate and output columns. The audit counts all twenty in one scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import is_blank, is_padded, parse_invoice_date
from tillroll.operators.cleaning import clean_description
from tillroll.operators.duck_sql import duck_is_blank, duck_is_padded, duck_parse_date
from tillroll.schemas import RAW_LINE

ALL_COLUMNS = [f.name for f in RAW_LINE.fields]
EARLIEST_PLAUSIBLE_DATE = dt.date(1900, 1, 1)


@dataclass(frozen=True)
class Probe:
    """A row probe: the rows it finds (given the as-of day) and the columns it reports."""

    name: str
    finds: str
    predicate: Callable[[Column], Column]
    outputs: Callable[[], list[Column]]


def _cols(*names: str):
    return lambda: [F.col(n) for n in names]


# The parsed invoice date, added once as a column before the probes run.
PARSED = "_parsed_invoicedate"


def with_parsed_date(lines: DataFrame) -> DataFrame:
    return lines.withColumn(PARSED, parse_invoice_date(F.col("invoicedate")))


def _parsed_date_outputs() -> list[Column]:
    return [F.col("invoicedate"), F.col(PARSED).alias("parsed_date")]


def _parsed_day() -> Column:
    return F.col(PARSED).cast("date")


ROW_PROBES: list[Probe] = [
    Probe("dq_invoiceno_missing", "NULL or blank invoice numbers",
          lambda a: is_blank(F.col("invoiceno")), _cols("invoiceno")),
    Probe("dq_invoiceno_padded", "invoice numbers with outer spaces",
          lambda a: is_padded(F.col("invoiceno")), _cols("invoiceno")),
    Probe("dq_invoiceno_overlong", "untrimmed invoice numbers over six characters",
          lambda a: F.length("invoiceno") > 6, _cols(*ALL_COLUMNS)),
    Probe("dq_stockcode_missing", "NULL or blank stock codes",
          lambda a: is_blank(F.col("stockcode")), _cols("stockcode")),
    Probe("dq_stockcode_padded", "stock codes with outer spaces",
          lambda a: is_padded(F.col("stockcode")), _cols("stockcode")),
    Probe("dq_description_missing", "NULL or blank descriptions",
          lambda a: is_blank(F.col("description")), _cols("description")),
    Probe("dq_description_padded", "descriptions with outer spaces",
          lambda a: is_padded(F.col("description")), _cols("description")),
    Probe("dq_description_fill_preview", "missing descriptions as cleaning repairs them",
          lambda a: is_blank(F.col("description")),
          lambda: [clean_description(F.col("description")).alias("description")]),
    Probe("dq_quantity_null", "lines without a quantity",
          lambda a: F.col("quantity").isNull(), _cols("quantity")),
    Probe("dq_quantity_nonpositive", "zero or negative quantities",
          lambda a: F.col("quantity") < 1, _cols(*ALL_COLUMNS)),
    Probe("dq_invoicedate_missing", "NULL or blank date text",
          lambda a: is_blank(F.col("invoicedate")), _cols("invoicedate")),
    Probe("dq_invoicedate_padded", "date text with outer spaces",
          lambda a: is_padded(F.col("invoicedate")), _cols("invoicedate")),
    Probe("dq_invoicedate_invalid", "date text that names no time, NULL included",
          lambda a: F.col(PARSED).isNull(), _cols("invoicedate")),
    Probe("dq_invoicedate_future", "dates after the as-of day",
          lambda a: _parsed_day() > a, _parsed_date_outputs),
    Probe("dq_invoicedate_ancient", "dates before 1900",
          lambda a: _parsed_day() < F.lit(EARLIEST_PLAUSIBLE_DATE), _parsed_date_outputs),
    Probe("dq_unitprice_null", "lines without a price",
          lambda a: F.col("unitprice").isNull(), _cols(*ALL_COLUMNS)),
    Probe("dq_unitprice_nonpositive", "zero or negative prices",
          lambda a: F.col("unitprice") <= 0, _cols("unitprice")),
    Probe("dq_customerid_null", "lines without a customer",
          lambda a: F.col("customerid").isNull(), _cols("customerid")),
    Probe("dq_country_padded", "countries with outer spaces",
          lambda a: is_padded(F.col("country")), _cols("country")),
]

PROBES_BY_NAME = {p.name: p for p in ROW_PROBES}

# Audit order: the probes as the raw columns are reviewed, the distinct
# country spellings between the customer and country padding probes.
AUDIT_ORDER = [p.name for p in ROW_PROBES[:-1]] + ["dq_country_values", ROW_PROBES[-1].name]


def _as_of_column(as_of: dt.date | None) -> Column:
    return F.current_date() if as_of is None else F.lit(as_of)


def run_probe(lines: DataFrame, name: str, as_of: dt.date | None = None) -> DataFrame:
    """Rows of raw invoice lines that probe ``name`` finds, repeats kept."""
    if name == "dq_country_values":
        return country_values(lines)
    probe = PROBES_BY_NAME[name]
    return with_parsed_date(lines).where(probe.predicate(_as_of_column(as_of))).select(*probe.outputs())


def country_values(lines: DataFrame) -> DataFrame:
    """Every distinct raw country spelling, NULL included; nothing is corrected."""
    return lines.select("country").distinct()


def quality_audit(lines: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """One row per probe: its name and how many rows it finds over the whole table.

    One scan: the lines are first summed per raw country spelling (a partial
    aggregate on every task, so a hot country costs nothing extra); the
    group count is then the number of distinct spellings, NULL included, and
    the column sums are the probe counts.
    """
    a = _as_of_column(as_of)
    hits = [
        F.sum(F.when(p.predicate(a), 1).otherwise(0)).cast("bigint").alias(p.name) for p in ROW_PROBES
    ]
    per_country = with_parsed_date(lines).groupBy("country").agg(*hits)
    totals = per_country.agg(
        *[F.coalesce(F.sum(p.name), F.lit(0)).cast("bigint").alias(p.name) for p in ROW_PROBES],
        F.count(F.lit(1)).cast("bigint").alias("dq_country_values"),
    )
    return audit_rows(totals)


def audit_rows(totals: DataFrame) -> DataFrame:
    """Turn the one-row table of probe counts into one (probe, row_count) row per probe."""
    pairs = ", ".join(f"'{name}', `{name}`" for name in AUDIT_ORDER)
    return totals.selectExpr(f"stack({len(AUDIT_ORDER)}, {pairs}) AS (probe, row_count)")


# Expected-result SQL of every probe over the raw lines (DuckDB). The future probe
# uses the current date as its as-of day.

_ALL = ", ".join(ALL_COLUMNS)
_PARSED = duck_parse_date("invoicedate")

PROBE_SQL = {
    "dq_invoiceno_missing": f"SELECT invoiceno FROM invoice_lines WHERE {duck_is_blank('invoiceno')}",
    "dq_invoiceno_padded": f"SELECT invoiceno FROM invoice_lines WHERE {duck_is_padded('invoiceno')}",
    "dq_invoiceno_overlong": f"SELECT {_ALL} FROM invoice_lines WHERE length(invoiceno) > 6",
    "dq_stockcode_missing": f"SELECT stockcode FROM invoice_lines WHERE {duck_is_blank('stockcode')}",
    "dq_stockcode_padded": f"SELECT stockcode FROM invoice_lines WHERE {duck_is_padded('stockcode')}",
    "dq_description_missing": f"SELECT description FROM invoice_lines WHERE {duck_is_blank('description')}",
    "dq_description_padded": f"SELECT description FROM invoice_lines WHERE {duck_is_padded('description')}",
    "dq_description_fill_preview": (
        "SELECT coalesce(nullif(trim(description), ''), 'UNKNOWN PRODUCT') AS description "
        f"FROM invoice_lines WHERE {duck_is_blank('description')}"
    ),
    "dq_quantity_null": "SELECT quantity FROM invoice_lines WHERE quantity IS NULL",
    "dq_quantity_nonpositive": f"SELECT {_ALL} FROM invoice_lines WHERE quantity < 1",
    "dq_invoicedate_missing": f"SELECT invoicedate FROM invoice_lines WHERE {duck_is_blank('invoicedate')}",
    "dq_invoicedate_padded": f"SELECT invoicedate FROM invoice_lines WHERE {duck_is_padded('invoicedate')}",
    "dq_invoicedate_invalid": f"SELECT invoicedate FROM invoice_lines WHERE {_PARSED} IS NULL",
    "dq_invoicedate_future": (
        f"SELECT invoicedate, {_PARSED} AS parsed_date FROM invoice_lines WHERE {_PARSED}::DATE > current_date"
    ),
    "dq_invoicedate_ancient": (
        f"SELECT invoicedate, {_PARSED} AS parsed_date FROM invoice_lines WHERE {_PARSED}::DATE < DATE '1900-01-01'"
    ),
    "dq_unitprice_null": f"SELECT {_ALL} FROM invoice_lines WHERE unitprice IS NULL",
    "dq_unitprice_nonpositive": "SELECT unitprice FROM invoice_lines WHERE unitprice <= 0",
    "dq_customerid_null": "SELECT customerid FROM invoice_lines WHERE customerid IS NULL",
    "dq_country_values": "SELECT DISTINCT country FROM invoice_lines",
    "dq_country_padded": f"SELECT country FROM invoice_lines WHERE {duck_is_padded('country')}",
}

QUALITY_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS probe, (SELECT count(*) FROM ({PROBE_SQL[name]}) x)::BIGINT AS row_count"
    for name in AUDIT_ORDER
)
