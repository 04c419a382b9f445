"""A small hand-built invoice table whose every answer is worked out by hand.

The rows are invented for the test. They cover padding, NULLs, flags seen on
raw values, two- and four-digit years, fan-out of the dimension joins, ties
and gaps between periods.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from tillroll.operators import cleaning, quality, star
from tillroll.schemas import RAW_LINE

T0 = dt.datetime(2011, 1, 1)
# invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country
ROWS = [
    ("536001", "10001", "RED MUG", 6, "12/1/10 8:26", D("2.50"), 100, "United Kingdom"),
    ("536001", "10001", "RED MUG", 6, "12/1/10 8:26", D("2.50"), 100, "United Kingdom"),
    ("536002", "10001", None, 2, "12/15/10 10:00", D("2.50"), 101, "FRANCE"),
    ("536003", "10002A", " BLUE BAG ", 7, " 1/5/11 9:05 ", D("5.00"), 102, " EIRE "),
    ("C536004", "10003", "GREEN PEN", 1, "1/6/11 11:00", D("1.00"), 100, "United Kingdom"),
    ("536005", "10003", "GREEN PEN", -2, "1/7/11 11:00", D("1.20"), 100, "United Kingdom"),
    ("536006", "POST", "POSTAGE", 1, "1/8/11 12:00", D("18.00"), 101, "France"),
    ("536007", "BANK CHARGES", "Bank Charges", 1, "3/1/11 0:00", D("15.00"), None, "United Kingdom"),
    ("536008", "10004", 'CAFÉ "SET", LARGE', 4, "3/2/11 9:00", D("0.00"), None, "guinea-bissau"),
    (" C536009", "10005", "TIN", 1, "3/3/11 9:00", D("1.01"), 103, "USA"),
    ("536010", "POST ", "POSTAGE", 1, "5/1/11 9:00", D("18.00"), 104, "Germany"),
    ("536011", "10006", "  ", 0, "4/2/11 9:00", D("3.00"), 105, "Spain"),
    (None, "10007", "LAMP", 1, "4/3/11 9:00", D("9.00"), 105, "Spain"),
    ("536012", None, "NO CODE", 1, "4/4/11 9:00", D("9.00"), 105, "Spain"),
    ("536013", "10008", "CLOCK", None, "4/5/11 9:00", D("9.00"), 105, "Spain"),
    ("A536014", "10009", "ADJUSTMENT", 1, "1/1/69 0:00", D("-5.00"), 105, "Spain"),
    ("536015", "10010", "VASE", 3, None, D("4.00"), 106, "Norway"),
    ("536016", "10011", "TRAY", 2, "6/1/95 7:00", D("9.00"), 107, "Italy"),
    ("536017", "10012", "HOOK", 1, "12/31/1899 0:00", None, 107, "Italy"),
]
AS_OF = dt.date(2025, 1, 1)


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([r + (T0,) for r in ROWS], RAW_LINE)


@pytest.fixture(scope="module")
def gold(lines):
    silver = cleaning.silver_classify(lines.drop("ingested_at"))
    return star.fact_sales(silver), star.dim_product(silver), star.dim_customer(silver), silver


@pytest.mark.parametrize(
    "probe, expected_rows",
    [
        ("dq_invoiceno_missing", [13]),
        ("dq_invoiceno_padded", [10]),
        ("dq_invoiceno_overlong", [5, 10, 16]),
        ("dq_stockcode_missing", [14]),
        ("dq_stockcode_padded", [11]),
        ("dq_description_missing", [3, 12]),
        ("dq_description_padded", [4, 12]),
        ("dq_description_fill_preview", [3, 12]),
        ("dq_quantity_null", [15]),
        ("dq_quantity_nonpositive", [6, 12]),
        ("dq_invoicedate_missing", [17]),
        ("dq_invoicedate_padded", [4]),
        ("dq_invoicedate_invalid", [17]),
        ("dq_invoicedate_future", [16]),
        ("dq_invoicedate_ancient", [19]),
        ("dq_unitprice_null", [19]),
        ("dq_unitprice_nonpositive", [9, 16]),
        ("dq_customerid_null", [8, 9]),
        ("dq_country_padded", [4]),
    ],
)
def test_probe_rows(spark, probe, expected_rows):
    numbered = spark.createDataFrame([r + (T0,) for r in ROWS], RAW_LINE)
    got = quality.run_probe(numbered, probe, AS_OF).count()
    assert got == len(expected_rows)
    # the same probe over just the expected rows finds all of them
    subset = spark.createDataFrame([ROWS[i - 1] + (T0,) for i in expected_rows], RAW_LINE)
    assert quality.run_probe(subset, probe, AS_OF).count() == len(expected_rows)


def test_fill_preview_and_dates(lines):
    assert {r[0] for r in quality.run_probe(lines, "dq_description_fill_preview").collect()} == {"UNKNOWN PRODUCT"}
    future = quality.run_probe(lines, "dq_invoicedate_future", AS_OF).collect()
    assert future[0]["parsed_date"] == dt.datetime(2069, 1, 1)
    ancient = quality.run_probe(lines, "dq_invoicedate_ancient").collect()
    assert ancient[0]["parsed_date"] == dt.datetime(1899, 12, 31)
    assert quality.country_values(lines).count() == 10


def test_audit_counts(lines):
    audit = dict(quality.quality_audit(lines, AS_OF).collect())
    assert audit["dq_country_values"] == 10
    assert audit["dq_quantity_nonpositive"] == 2
    assert audit["dq_invoiceno_overlong"] == 3
    assert list(audit) == quality.AUDIT_ORDER


def test_silver_rules(gold):
    _, _, _, silver = gold
    rows = silver.collect()
    assert len(rows) == 19
    assert rows[4]["is_cancelled"] and rows[5]["is_return"] and rows[6]["is_non_product"]
    # flags look at raw values: a padded cancellation and a padded charge are not flagged
    assert rows[9]["is_cancelled"] is False and rows[9]["invoiceno"] == "C536009"
    assert rows[10]["is_non_product"] is False and rows[10]["stockcode"] == "POST"
    # NULL raw inputs give NULL flags
    assert rows[12]["is_cancelled"] is None
    assert rows[13]["is_non_product"] is None
    assert rows[14]["is_return"] is None
    assert rows[3]["country"] == "Eire" and rows[8]["country"] == "Guinea-Bissau" and rows[9]["country"] == "Usa"
    assert rows[15]["invoicedate"] == dt.datetime(2069, 1, 1)
    assert rows[17]["invoicedate"] == dt.datetime(1995, 6, 1, 7, 0)
    assert rows[2]["description"] == "UNKNOWN PRODUCT" and rows[11]["description"] == "UNKNOWN PRODUCT"
    assert rows[7]["customerid"] == -1 and rows[8]["unitprice"] is None


def test_silver_fails_on_impossible_date(spark):
    # a made-up line with an impossible date
    bad = spark.createDataFrame([("1", "2", "x", 1, "2/30/11 1:00", D("1.00"), 1, "X", T0)], RAW_LINE)
    with pytest.raises(Exception, match="invalid invoice date"):
        cleaning.silver_classify(bad.drop("ingested_at")).collect()
    assert quality.run_probe(bad, "dq_invoicedate_invalid").count() == 1


def test_fact_and_dimensions(gold):
    fact, dim_product, dim_customer, silver = gold
    assert fact.count() == 10
    assert sum(r["revenue"] for r in fact.collect()) == D("134.01")
    assert dim_customer.count() == 10
    assert dim_product.count() == 16
    assert star.product_prices(silver).count() == 17


def test_flag_rules_on_raw_values(spark):
    rows = [
        ("C536009", "SHIP", 1), (" C536009", "Q", -1), ("c1", "SHIP ", 0), ("C1", "ship", 2),
        ("1", "BANK FEE", 1), ("2", "TST9", 1), ("3", "", 1), ("4", "A\n", 1),
    ]
    df = spark.createDataFrame(
        [(i, c, "x", q, "1/1/11", D("1.00"), 1, "X", T0) for i, c, q in rows], RAW_LINE
    ).drop("ingested_at")
    got = [(r.is_cancelled, r.is_non_product, r.is_return) for r in cleaning.silver_classify(df).collect()]
    assert got == [
        (True, True, False), (False, True, True), (False, False, False), (True, False, False),
        (False, False, False), (False, False, False), (False, False, False), (False, False, False),
    ]


def test_trim_removes_spaces_only(spark):
    # a tab is data, not padding
    df = spark.createDataFrame(
        [("\t536001 ", " 10001\t", "\t", 1, "1/1/11", D("1.00"), None, "\tuk ", T0)], RAW_LINE
    )
    row = cleaning.silver_clean(df.drop("ingested_at")).collect()[0]
    assert row.invoiceno == "\t536001" and row.stockcode == "10001\t"
    assert row.description == "\t" and row.country == "\tUk" and row.customerid == -1
    assert quality.run_probe(df, "dq_description_missing").count() == 0
    assert quality.run_probe(df, "dq_invoiceno_padded").count() == 1


def test_revenue_overflow_fails_with_or_without_ansi(spark):
    # a made-up line whose revenue cannot fit decimal(12,2)
    rows = [("1", "10001", "GOLD", 101, "1/8/11 9:00", D("99999999.99"), 9, "Spain", T0)]
    silver = cleaning.silver_classify(spark.createDataFrame(rows, RAW_LINE).drop("ingested_at"))
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            with pytest.raises(Exception):
                star.fact_sales(silver).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
