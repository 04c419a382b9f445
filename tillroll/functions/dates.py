"""Parsing of the invoice date text.

The source writes dates month first, for example ``12/1/10 8:26``. Accepted:
optional spaces; month and day of one or two digits and a year of four digits
or of one or two digits (70-99 mean 19xx, 00-69 mean 20xx), separated by
``/``; then optionally spaces and ``hour:minute`` of one or two digits each,
with optional ``:seconds`` that are ignored; then optional spaces. A missing
time means midnight. The date and the time must exist.

Spark's datetime patterns cannot express this (``M/d/yy`` reads ``95`` as
2095 and rejects padding and optional parts), so the fields are extracted with
one regular expression and assembled with ``try_make_timestamp_ntz``; all of it
stays inside generated code.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INVOICE_DATE_PATTERN = (
    r"^ *(\d{1,2})/(\d{1,2})/(\d{4}|\d{1,2})(?: +(\d{1,2}):(\d{1,2})(?::\d{1,2})?)? *\z"
)

# Two-digit years from this value up belong to the 1900s, the rest to the 2000s.
CENTURY_PIVOT = 70


# Once the whole text matches the pattern, splitting the trimmed text on its
# separators yields month, day, year and optionally hour, minute and seconds.
_SEPARATORS = r"[/: ]+"


def _field(parts: Column, position: int) -> Column:
    return F.try_element_at(parts, F.lit(position)).try_cast("int")


def parse_invoice_date(c: Column) -> Column:
    """The timestamp the text names, or NULL when it names none (NULL text included).

    One regular-expression match validates the shape and one split extracts
    the numbers. The split stays outside conditional branches so that Spark
    evaluates it once per row (common subexpressions inside ``CASE`` branches
    are not shared); a text that does not match gets a NULL month, which
    makes the whole timestamp NULL.
    """
    parts = F.split(F.trim(c), _SEPARATORS)
    year_text = F.try_element_at(parts, F.lit(3))
    year = year_text.try_cast("int")
    century = F.when(F.length(year_text) == 4, 0).when(year >= CENTURY_PIVOT, 1900).otherwise(2000)
    month = F.when(c.rlike(INVOICE_DATE_PATTERN), _field(parts, 1))
    return F.try_make_timestamp_ntz(
        year + century,
        month,
        _field(parts, 2),
        F.coalesce(_field(parts, 4), F.lit(0)),
        F.coalesce(_field(parts, 5), F.lit(0)),
        F.lit(0),
    )


def parse_invoice_date_strict(c: Column) -> Column:
    """As :func:`parse_invoice_date`, but non-NULL text that names no time fails the query."""
    parsed = parse_invoice_date(c)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("invalid invoice date text: '"), c, F.lit("'"))),
    ).otherwise(parsed)
