"""Column rules checked against values worked out by hand and by exact arithmetic."""

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions import growth_text, parse_invoice_date, title_case


def test_date_forms(spark):
    cases = {
        "12/1/10 8:26": dt.datetime(2010, 12, 1, 8, 26),
        "  6/1/95 7:00  ": dt.datetime(1995, 6, 1, 7, 0),
        "1/1/69 0:00": dt.datetime(2069, 1, 1),
        "1/1/70": dt.datetime(1970, 1, 1),
        "12/31/1899 0:00": dt.datetime(1899, 12, 31),
        "2/4/10 15:45:30": dt.datetime(2010, 2, 4, 15, 45),
        "10/2/2010 8:38": dt.datetime(2010, 10, 2, 8, 38),
        "3/5/9": dt.datetime(2009, 3, 5),
        "2/30/11 1:00": None,
        "1/1/11 24:00": None,
        "1/1/11 1:60": None,
        "13/1/11": None,
        "1/1/111": None,
        "1-1-11": None,
        "": None,
        "  ": None,
        "1/1/11\n": None,
        "\t1/1/11": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["p"] for r in df.select("t", parse_invoice_date(F.col("t")).alias("p")).collect()}
    assert got == cases


def test_title_case(spark):
    cases = {
        "guinea-bissau": "Guinea-Bissau",
        "USA": "Usa",
        "u.s.a": "U.S.A",
        "côte d'ivoire": "Côte D'Ivoire",
        "united kingdom": "United Kingdom",
        "1st place": "1st Place",
        "": "",
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["c"] for r in df.select("t", title_case(F.col("t")).alias("c")).collect()}
    assert got == cases


def _exact_growth(a: Decimal, b: Decimal):
    """Growth text from exact rational arithmetic, rounded half away from zero."""
    if b == 0:
        return None
    hundredths = (Fraction(a) - Fraction(b)) * 100 / Fraction(b) * 100
    mag = int(abs(hundredths) + Fraction(1, 2))
    sign = "-" if hundredths < 0 and mag != 0 else ""
    return f"{sign}{mag // 100}.{mag % 100:02d}%"


cents = st.integers(min_value=-(10**13), max_value=10**13).map(lambda c: Decimal(c) / 100)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=1, max_size=20))
def test_growth_text_matches_exact_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "a decimal(22,2), b decimal(22,2)")
    got = [r["g"] for r in df.select(growth_text(F.col("a"), F.col("b")).alias("g")).collect()]
    assert got == [_exact_growth(a, b) for a, b in pairs]


def test_growth_text_edges(spark):
    rows = [(Decimal("2000100000.01"), Decimal("2000000000.01")), (Decimal("1.00"), Decimal("0.00")),
            (Decimal("0.00"), Decimal("3.00")), (Decimal("12.00"), Decimal("69.01")), (Decimal("5"), None)]
    df = spark.createDataFrame(rows, "a decimal(22,2), b decimal(22,2)")
    got = [r["g"] for r in df.select(growth_text(F.col("a"), F.col("b")).alias("g")).collect()]
    assert got == ["0.00%", None, "-100.00%", "-82.61%", None]
