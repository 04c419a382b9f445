"""DuckDB building blocks for the expected-result SQL kept beside each operator.

The expected-result SQL states, over the raw tables registered as views under
their own names, what each operator returns; tests compare the Spark result
with it. These helpers spell the cleaning rules once in DuckDB syntax.
"""

from tillroll.functions.dates import CENTURY_PIVOT, INVOICE_DATE_PATTERN

_DATE_FIELDS = "['month', 'day', 'year', 'hour', 'minute']"
_NAMED_DATE_PATTERN = (
    r"^ *(?P<month>\d{1,2})/(?P<day>\d{1,2})/(?P<year>\d{4}|\d{1,2})"
    r"(?: +(?P<hour>\d{1,2}):(?P<minute>\d{1,2})(?::\d{1,2})?)? *\z"
)


def duck_parse_date(col: str) -> str:
    """DuckDB expression for the lenient invoice date parse (NULL when it names no time)."""
    f = f"regexp_extract({col}, '{_NAMED_DATE_PATTERN}', {_DATE_FIELDS})"
    year = (
        f"CASE WHEN length({f}.year) = 4 THEN {f}.year::INT "
        f"WHEN {f}.year::INT >= {CENTURY_PIVOT} THEN 1900 + {f}.year::INT "
        f"ELSE 2000 + {f}.year::INT END"
    )
    hour = f"coalesce(nullif({f}.hour, '')::INT, 0)"
    minute = f"coalesce(nullif({f}.minute, '')::INT, 0)"
    return (
        f"(CASE WHEN regexp_matches({col}, '{INVOICE_DATE_PATTERN}') "
        f"AND {hour} <= 23 AND {minute} <= 59 "
        f"THEN try(make_timestamp({year}, {f}.month::INT, {f}.day::INT, {hour}, {minute}, 0)) END)"
    )


def duck_title_case(col: str) -> str:
    """DuckDB expression: first letter of every word upper case, the rest lower case."""
    return (
        f"array_to_string(list_transform(regexp_extract_all({col}, "
        r"'[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda t: upper(t[1]) || lower(t[2:])), '')"
    )


def duck_is_blank(col: str) -> str:
    return f"({col} IS NULL OR trim({col}) = '')"


def duck_is_padded(col: str) -> str:
    return f"({col} <> trim({col}))"


def duck_growth_text(cur: str, prev: str) -> str:
    """DuckDB expression for the growth percentage text, exact in whole cents."""
    a = f"(({cur}) * 100)::HUGEINT"
    b = f"(({prev}) * 100)::HUGEINT"
    mag = f"((20000 * abs({a} - {b}) + abs({b})) // (2 * abs({b})))"
    return (
        f"CASE WHEN {prev} IS NULL OR {prev} = 0 THEN NULL ELSE "
        f"(CASE WHEN sign({a} - {b}) * sign({b}) < 0 AND {mag} <> 0 THEN '-' ELSE '' END) "
        f"|| ({mag}::DECIMAL(38,0) / 100)::DECIMAL(38,2)::VARCHAR || '%' END"
    )
