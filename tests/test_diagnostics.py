"""Feed diagnostics on a small made-up table whose answers are worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from tillroll.operators import cleaning, diagnostics, star
from tillroll.schemas import RAW_LINE

T1, T2, T9 = dt.datetime(2011, 1, 1, 9), dt.datetime(2011, 1, 2, 9), dt.datetime(2011, 3, 1, 9)
# invented lines: an exact repeat, a re-sent copy, a customer in two countries,
# a code with two spellings, and a line loaded two months late
ROWS = [
    ("1", "10001", "MUG", 2, "1/1/11 8:00", D("1.00"), 7, "UK", T1),
    ("1", "10001", "MUG", 2, "1/1/11 8:00", D("1.00"), 7, "UK", T1),
    ("1", "10001", "MUG", 2, "1/1/11 8:00", D("1.00"), 7, "UK", T2),
    ("2", "10001", "Mug", 1, "1/1/11 8:00", D("1.00"), 7, "France", T1),
    ("3", "10002", "BAG", 1, "1/1/11 8:00", D("5.00"), None, "Spain", T9),
    ("4", "10002", "BAG", 1, "1/1/11 8:00", D("5.00"), None, "Italy", T1),
    (None, None, None, None, None, None, None, None, T1),
    (None, None, None, None, None, None, None, None, T1),
]


def _frames(spark):
    lines = spark.createDataFrame(ROWS, RAW_LINE)
    silver = cleaning.silver_classify(lines.drop("ingested_at"))
    return lines, silver, star.fact_sales(silver)


def test_resent_lines(spark):
    lines, _, _ = _frames(spark)
    got = {(r.invoiceno, r.copies, r.load_times) for r in diagnostics.resent_lines(lines).collect()}
    assert got == {("1", 3, 2), (None, 2, 1)}


def test_customer_country_conflicts(spark):
    _, silver, fact = _frames(spark)
    got = [tuple(r) for r in diagnostics.customer_country_conflicts(silver, fact).collect()]
    # customer 7 bought 2 + 2 + 2 + 1 = 7.00 and is seen in two countries; -1 is not a customer
    assert got == [(7, 2, D("7.00"))]


def test_product_description_variants(spark):
    _, silver, fact = _frames(spark)
    got = [tuple(r) for r in diagnostics.product_description_variants(silver, fact).collect()]
    # 10001 is spelled MUG and Mug and sold for 7.00 in all; 10002 has one spelling
    assert got == [("10001", 2, D("7.00"))]


def test_late_arrivals(spark):
    lines, _, _ = _frames(spark)
    got = [tuple(r) for r in diagnostics.late_arrivals(lines).collect()]
    # six dated lines in January 2011, one loaded 59 days after its invoice date
    assert got == [(2011, 1, 6, 1, 59)]
