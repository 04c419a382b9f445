"""The sales cube on rows made up for the test."""

import datetime as dt
from decimal import Decimal
from itertools import product

from tillroll import runs
from tillroll.operators import cube

SILVER = (
    "invoiceno string, stockcode string, customerid int, invoicedate timestamp_ntz, quantity int, unitprice decimal(10,2), country string, "
    "is_cancelled boolean, is_return boolean, is_non_product boolean"
)


def test_invoices_and_customers_across_groups_count_once(spark):
    """Every invoice and customer is in several years, months, countries and products, and lines repeat."""
    days = [dt.datetime(2010, 1, 5), dt.datetime(2010, 2, 5), dt.datetime(2011, 1, 5), None]
    lines = [(i, s, c, d, x) for n, (i, s, c, d, x) in enumerate(product(["1", "2", ""], ["a", "b", ""], [7, 8, -1], days, ["France", "Spain", None])) if n % 5 < 2]
    rows = [(i, s, c, d, 2, Decimal("1.50"), x, False, False, False) for i, s, c, d, x in lines + lines[::3]]
    got = cube.sales_cube(spark.createDataFrame(rows, SILVER)).collect()
    want = {}
    for i, s, c, d, x in lines + lines[::3]:
        values = {"years": d and d.year, "months": d and d.month, "country": x, "stock_code": s}
        for used in cube.GROUPINGS:
            key = (",".join(k for k in values if k in used), *(v if k in used else None for k, v in values.items()))
            invoices, customers, n = want.setdefault(key, (set(), set(), []))
            invoices.add(i)
            customers.update({c} - {-1})
            n.append(1)
    assert {tuple(r)[:5]: tuple(r)[5:] for r in got} == {k: (len(i), len(c), 2 * len(n), 3 * len(n)) for k, (i, c, n) in want.items()}
    assert len(got) == len(want)


def test_lines_are_not_copied_into_their_subtotals(spark, data_root, capsys):
    runs.sales_cube(spark, f"{data_root}/sf0.001").explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "Expand" not in plan


def test_subtotals_of_products_need_no_shuffle(spark, data_root, capsys):
    runs.sales_cube(spark, f"{data_root}/sf0.001").explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(grouped_by" in line]
    assert len(shuffles) == 1  # that of the groupings without products


def test_sales_without_known_customers_or_dates(spark):
    rows = [("1", "a", -1, None, 0, Decimal("1.50"), None, False, False, False)]
    got = {r["grouped_by"]: tuple(r)[1:] for r in cube.sales_cube(spark.createDataFrame(rows * 2, SILVER)).collect()}
    assert set(got) == {",".join(d for d in cube.DIMENSIONS if d in used) for used in cube.GROUPINGS}
    assert set(got.values()) == {(None, None, None, code, 1, 0, 0, Decimal("0.00")) for code in (None, "a")}
    assert cube.sales_cube(spark.createDataFrame([], SILVER)).count() == 0
