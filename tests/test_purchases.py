"""Analyses of purchases and the file audit against plain versions of what they compute.

All rows are made up for the tests.
"""

import datetime as dt
from decimal import Decimal
from itertools import combinations

import pytest

from tillroll import runs, schemas
from tillroll.operators import cleaning, purchases, star

FACT = "invoice_number string, stock_code string, customer_id int, invoice_date date, quantity int, revenue decimal(12,2)"
SILVER = (
    "invoiceno string, stockcode string, customerid int, invoicedate timestamp_ntz, quantity int, unitprice decimal(10,2), "
    "is_cancelled boolean, is_return boolean, is_non_product boolean"
)


def test_cohorts(spark):
    day, one = dt.date, Decimal("1.00")
    rows = [("1", "a", 7, day(2011, 1, 31), 1, one), ("2", "a", 7, day(2011, 3, 1), 1, one), ("3", "a", 7, day(2011, 3, 2), 1, one)]
    rows += [("4", "a", 8, day(2011, 1, 1), 1, one), ("5", "a", -1, day(2011, 1, 1), 1, one), ("6", "a", 8, None, 1, one)]
    got = purchases.customer_cohorts(spark.createDataFrame(rows, FACT)).orderBy("months_since").collect()
    assert [tuple(r) for r in got] == [
        (day(2011, 1, 1), 0, 2, 2, 1.0, Decimal("2.00")),
        (day(2011, 1, 1), 2, 2, 1, 0.5, Decimal("2.00")),
    ]


def _sales(spark, *rows):
    lines = [("1", "a", "A", quantity, date, Decimal(price), customer, "France") for customer, date, quantity, price in rows]
    return star.fact_sales(cleaning.silver_classify(spark.createDataFrame(lines, schemas.BRONZE)))


def test_cohorts_parse_each_date_once(spark, capsys):
    purchases.customer_cohorts(_sales(spark, (7, "1/5/11", 1, "1.00"))).explain()
    filters = [line for line in capsys.readouterr().out.splitlines() if "Filter" in line]
    assert filters and not any("make_timestamp" in line for line in filters)


def test_cohorts_skip_revenue_of_unknown_customers_and_dates(spark):
    """Their revenue may be too large for the fact; a date that isn't one fails for any customer."""
    known = [(7, "1/5/11", 2, "1.50"), (7, "1/5/11", 2, "1.50"), (7, "2/5/11", 1, "1.00")]
    huge = [(None, "1/5/11", 2_000_000, "99999999.00"), (7, None, 2_000_000, "99999999.00"), (None, None, 1, "1.00"), (8, None, 1, "1.00")]
    got = purchases.customer_cohorts(_sales(spark, *known, *huge)).orderBy("months_since").collect()
    first = dt.date(2011, 1, 1)
    assert [tuple(r) for r in got] == [(first, 0, 1, 1, 1.0, Decimal("6.00")), (first, 1, 1, 1, 1.0, Decimal("1.00"))]
    with pytest.raises(Exception, match="invalid invoice date"):
        purchases.customer_cohorts(_sales(spark, *known, (None, "13/45/11", 1, "1.00"))).collect()
    assert purchases.customer_cohorts(_sales(spark, *huge)).count() == 0


@pytest.mark.parametrize("least", [0.02, 0.3, 0.5])
def test_rules_equal_those_of_all_sets(spark, least):
    baskets = [set("abc"), set("ab"), set("ac"), set("bcd"), set("abcd"), {""}, {"", "a"}, {"A", "a"}, set("ab"), set("d")]
    rows = [(str(i), code, 1, None, 1, None) for i, basket in enumerate(baskets) for code in [*basket, *basket]]
    got = purchases.product_association_rules(spark.createDataFrame(rows, FACT), least).collect()
    share = lambda codes: sum(codes <= basket for basket in baskets) / len(baskets)
    want = {}
    for size in range(2, 5):
        for codes in map(set, combinations(sorted(set().union(*baskets)), size)):
            if share(codes) >= least and share(codes) > 0:
                for code in codes:
                    confidence = share(codes) / share(codes - {code})
                    want[tuple(sorted(codes - {code})), code] = (share(codes), confidence, confidence / share({code}))
    assert {(tuple(r[0]), r[1]): pytest.approx(tuple(r)[2:]) for r in got} == want and len(got) == len(want)


def test_rules_are_sought_only_among_codes_with_a_frequent_partner(spark, monkeypatch):
    grown, fit = [], purchases.FPGrowth.fit
    monkeypatch.setattr(purchases.FPGrowth, "fit", lambda self, baskets: grown.extend(baskets.collect()) or fit(self, baskets))
    rows = [(str(i), code, 1, None, 1, None) for i, basket in enumerate(["ab", "ab", "abc", "ac", "d", "d", "d"]) for code in basket]
    got = purchases.product_association_rules(spark.createDataFrame(rows, FACT), 0.4).collect()
    assert sorted("".join(sorted(r["codes"])) for r in grown) == ["", "", "", "a", "ab", "ab", "ab"]
    assert {(*r["antecedent"], r["consequent"]): r["support"] for r in got} == {("a", "b"): 3 / 7, ("b", "a"): 3 / 7}


def test_rules_of_no_sales(spark):
    assert purchases.product_association_rules(spark.createDataFrame([], FACT)).count() == 0


def test_forecast_learns_only_from_earlier_months(spark):
    steady = [("1", "steady", 1, dt.date(2011, m, 5), 10, None) for m in range(1, 12)]
    rare = [("1", "rare", 1, dt.date(2011, 11, 5), 99, None), ("1", "rare", 1, None, 5, None)]
    later = [("1", code, 1, dt.date(2011, 12, 9), 4, None) for code in ("steady", "new")]
    got = purchases.forecast_demand(spark.createDataFrame(steady + rare + later, FACT)).collect()
    assert {tuple(r) for r in got} == {("steady", 4, 10.0), ("rare", 0, 0.0)}


def test_forecast_beats_repeating_the_last_month(spark, data_root):
    fact = runs.gold_fact_sales(spark, f"{data_root}/sf0.01").where("invoice_date is not null")
    got = purchases.forecast_demand(fact).collect()
    november = fact.where("year(invoice_date) = 2011 and month(invoice_date) = 11").groupBy("stock_code").sum("quantity")
    last = {r[0]: r[1] for r in november.collect()}
    error = sum(abs(r["predicted_quantity"] - r["actual_quantity"]) for r in got)
    assert error <= sum(abs(last.get(r["stock_code"], 0) - r["actual_quantity"]) for r in got)
    assert error <= 1.05 * sum(r["actual_quantity"] for r in got)


def test_returns_use_up_the_latest_sales_first(spark):
    at, price = lambda d: dt.datetime(2011, 1, d), Decimal("2.00")

    def line(invoice, day, quantity, customer=5, code="a", cancelled=False, priced=True):
        return (invoice, code, customer, at(day), quantity, price if priced else None, cancelled, quantity < 0, False)

    rows = [
        line("s1", 1, 5), line("s2", 2, 2), line("s2", 2, 1), line("r1", 3, -4), line("s3", 4, 1), line("C1", 4, 7, cancelled=True),
        line("s4", 5, 9), line("r2", 1, -1, customer=6), line("s5", 1, 3, code="b"), line("r3", 2, -1, customer=-1), line("r4", 9, -1, priced=False),
    ]
    got = purchases.match_returns(spark.createDataFrame(rows, SILVER)).collect()
    assert {tuple(r) for r in got} == {
        (5, "a", "r1", at(3), "s2", at(2), 3),
        (5, "a", "r1", at(3), "s1", at(1), 1),
        (5, "a", "C1", at(4), "s3", at(4), 1),
        (5, "a", "C1", at(4), "s1", at(1), 4),
        (5, "a", "C1", at(4), None, None, 2),
        (6, "a", "r2", at(1), None, None, 1),
    } and len(got) == 6


def test_expected_purchases_and_returns(spark):
    """A steady customer buys every month, another bought once; a third is new. Days count once."""
    months = [dt.date(2009 + m // 12, m % 12 + 1, 5) for m in range(35)]
    rows = [("1", "a", c, day, 1, None) for day in months for c in (1, 2) for _ in range(2)]
    rows += [("1", "a", 3, dt.date(2010, 12, 1), 1, None), ("1", "a", 4, dt.date(2011, 11, 2), 1, None), ("1", "a", -1, months[0], 1, None), ("1", "a", 1, None, 1, None)]
    got = {r["customer_id"]: tuple(r)[1:] for r in purchases.forecast_purchases(spark.createDataFrame(rows, FACT)).collect()}
    assert got.keys() == {1, 2, 3} and got[1] == got[2] and got[1][0] == 1 and got[3][0] == 0
    assert got[1][1] == 3 and got[1][2] > 0.6 and got[3][1] < 1 and got[3][2] < 0.5


def test_purchase_forecast_on_held_out_months(spark, data_root):
    fact = runs.gold_fact_sales(spark, f"{data_root}/sf0.01").where("invoice_date is not null and customer_id != -1").cache()
    got = purchases.forecast_purchases(fact).collect()
    before = fact.where("invoice_date >= '2011-08-01' and invoice_date < '2011-11-01'").select("customer_id", "invoice_date").distinct().groupBy("customer_id").count()
    last = {r[0]: r[1] for r in before.collect()}
    error = sum(abs(r["expected_purchases"] - r["actual_purchases"]) for r in got)
    assert error <= sum(abs(last.get(r["customer_id"], 0) - r["actual_purchases"]) for r in got)
    bought = [r["actual_purchases"] > 0 for r in got]
    share = sum(bought) / len(bought)
    assert sum((r["return_probability"] - b) ** 2 for r, b in zip(got, bought)) <= sum((share - b) ** 2 for b in bought)
    later = fact.where("invoice_date >= '2011-11-01'").limit(0)
    forecasts = lambda rows: {(r["customer_id"], r["expected_purchases"], r["return_probability"]) for r in rows}
    assert forecasts(purchases.forecast_purchases(fact.where("invoice_date < '2011-11-01'").unionByName(later)).collect()) == forecasts(got)


def test_customers_of_any_period_from_daily_summaries(spark, data_root):
    from tillroll.operators import reach

    fact = runs.gold_fact_sales(spark, f"{data_root}/sf0.01").where("invoice_date is not null and customer_id != -1").cache()
    seen = {(r[0], r[1]) for r in fact.select("customer_id", "invoice_date").distinct().collect()}
    months = sorted({d.replace(day=1) for _, d in seen})
    exact = lambda a, b: len({c for c, d in seen if a <= d.replace(day=1) <= b})
    got = {(r[0], r[1]): r[2] for r in runs.distinct_customers_by_period(spark, f"{data_root}/sf0.01").collect()}
    assert got.keys() == {(a, b) for a in months for b in months if a <= b}
    assert all(abs(n - exact(*period)) <= max(1, 0.03 * exact(*period)) for period, n in got.items())
    days = reach.daily_summaries(fact)
    part = dt.date(2011, 3, 10), dt.date(2011, 6, 4)
    want = len({c for c, d in seen if part[0] <= d <= part[1]})
    assert abs(reach.customers_between(days, *part) - want) <= 0.03 * want
    assert reach.customers_between(days, dt.date(1950, 1, 1), dt.date(1950, 1, 2)) == 0
