"""Erasing expired customers, on lines made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tests.helpers import multiset
from tillroll import runs, schemas
from tillroll.functions import parse_invoice_date
from tillroll.operators import cleaning, star
from tillroll.plans import refresh
from tillroll.plans.erasure import erase_expired_customers
from tillroll.plans.store import TableStore
from tillroll.session import fresh_folder

CUTOFF = dt.date(2011, 2, 1)
LAYERS = [refresh.BRONZE, refresh.SILVER, refresh.FACT_SALES, refresh.DIM_CUSTOMER, refresh.DIM_PRODUCT]


def line(customer, date, invoice="1", quantity=1, price="2.00"):
    return (invoice, "22", "CUP", quantity, date, price and Decimal(price), customer, "france", dt.datetime(2012, 1, 1))


ROWS = [
    line(1, "1/31/11 23:59"), line(1, "1/31/11 23:59"), line(1, None),  # expired, with a repeat and an undated line
    line(2, "1/5/11"), line(2, "2/1/11 0:00", "C2", -1, None),  # a cancelled, unpriced line on the day itself counts
    line(3, None),  # never dated
    line(None, "1/5/11"), line(None, None),
    line(4, "12/31/1899 0:00"), line(-1, "3/3/11"), line(5, "1/1/69 0:00"),
]
ERASED = {1, 4}


@pytest.fixture
def store(spark):
    store = TableStore(spark, fresh_folder(spark, "test-erasure"))
    store.publish({refresh.BRONZE: store.stage(*refresh.BRONZE, spark.createDataFrame(ROWS, schemas.RAW_LINE))})
    refresh.silver_refresh(store, store.read(*refresh.BRONZE), True)
    refresh.gold_refresh(store, store.read(*refresh.SILVER), True)
    return store


def test_every_layer_forgets_expired_customers(spark, store):
    before = {key: store.current_location(*key) for key in LAYERS}
    revenue = "sum(revenue)"
    total = store.read(*refresh.FACT_SALES).selectExpr(revenue).first()
    report = erase_expired_customers(store, CUTOFF, True)
    assert report.erased_customers == 2 and report.versions_to_remove == []
    want = [r[:6] + ((None if r[6] in ERASED else r[6]),) + r[7:] for r in ROWS]
    assert multiset(store.read(*refresh.BRONZE).collect()) == multiset(want)
    silver = cleaning.silver_classify(spark.createDataFrame(want, schemas.RAW_LINE))
    assert multiset(store.read(*refresh.SILVER).drop("load_timestamp").collect()) == multiset(silver.collect())
    for key, build in ((refresh.FACT_SALES, star.fact_sales), (refresh.DIM_CUSTOMER, star.dim_customer), (refresh.DIM_PRODUCT, star.dim_product)):
        assert multiset(store.read(*key).collect()) == multiset(build(silver).collect())
    assert store.read(*refresh.FACT_SALES).selectExpr(revenue).first() == total
    stored = {key: os.path.exists(location.removeprefix("file:")) for key, location in before.items()}
    assert stored == {key: key == refresh.DIM_PRODUCT for key in LAYERS}  # products name no customer

    now = {key: store.current_location(*key) for key in LAYERS}
    assert erase_expired_customers(store, CUTOFF, True).erased_customers == 0
    assert {key: store.current_location(*key) for key in LAYERS} == now


def test_versions_of_earlier_runs_are_reported_not_removed(spark, store):
    old = store.current_location(*refresh.BRONZE)
    report = erase_expired_customers(TableStore(spark, store.root), CUTOFF, True)
    assert old in report.versions_to_remove and report.removed_versions == []
    assert spark.read.parquet(old).count() == len(ROWS)


def test_a_failed_run_changes_no_layer(spark, store):
    broken = spark.createDataFrame([*ROWS, line(9, "not a date")], schemas.RAW_LINE)
    store.publish({refresh.BRONZE: store.stage(*refresh.BRONZE, broken)})
    before = {key: store.current_location(*key) for key in LAYERS}
    assert not erase_expired_customers(store, CUTOFF).succeeded
    assert {key: store.current_location(*key) for key in LAYERS} == before
    assert store.read(*refresh.BRONZE).where("customerid = 1").count() == 3


def test_whole_tables_keep_their_rows(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/invoice_lines.parquet")
    rows = lines.select("*", parse_invoice_date(lines.invoicedate).alias("_at")).collect()
    latest: dict = {}
    for r in rows:
        if r["_at"] is not None:
            latest[r["customerid"]] = max(r["_at"], latest.get(r["customerid"], r["_at"]))
    expired = {c for c, at in latest.items() if at < dt.datetime(2011, 2, 1)}
    want = [tuple(None if k == "customerid" and v in expired else v for k, v in r.asDict().items() if k != "_at") for r in rows]
    got = runs.expired_customers_erasure(spark, f"{data_root}/odd")
    assert got.columns == lines.columns and multiset(got.collect()) == multiset(want) and expired - {None}
