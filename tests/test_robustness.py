"""Loads and streams keep their promises when tables are large, late or hard to parse."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import multiset
from tillroll import runs
from tillroll.operators import star
from tillroll.plans import refresh
from tillroll.plans.store import TableStore
from tillroll.schemas import LANDING_FILE
from tillroll.sources.tables import read_bronze


@pytest.fixture(scope="module")
def parted(data_root, tmp_path_factory) -> str:
    """The tables of the smallest folder, each as a folder of part files."""
    root = tmp_path_factory.mktemp("parted")
    for name in ("invoice_lines", "landing_files", "landing_csv"):
        table = pq.read_table(f"{data_root}/sf0.001/{name}.parquet")
        os.makedirs(root / f"{name}.parquet")
        half = table.num_rows // 2
        for i, part in enumerate((table.slice(0, half), table.slice(half))):
            pq.write_table(part, root / f"{name}.parquet" / f"part-{i}.parquet")
    return str(root)


@pytest.mark.parametrize(
    ("stream", "batch"),
    [
        ("silver_classify_stream", "silver_classify"),
        ("fact_sales_stream", "gold_fact_sales"),
        ("revenue_by_month_stream", "revenue_by_month"),
        ("quality_audit_stream", "quality_audit"),
        ("dim_customer_upsert", "gold_dim_customer"),
        ("dim_product_upsert", "gold_dim_product"),
        ("bronze_ingest_incremental", "bronze_ingest_csv"),
    ],
)
def test_streams_read_tables_of_part_files(spark, parted, stream, batch):
    got, want = getattr(runs, stream)(spark, parted), getattr(runs, batch)(spark, parted)
    assert want.count() > 0
    assert multiset(got.select(*want.columns).collect()) == multiset(want.collect())


@pytest.mark.parametrize("step", ["stage", "publish"])
def test_a_reported_failure_leaves_the_old_tables(spark, data_root, scratch, monkeypatch, step):
    silver = runs.silver_classify(spark, f"{data_root}/sf0.001")
    store = TableStore(spark, scratch)
    assert refresh.gold_refresh(store, silver).succeeded
    keys = (refresh.FACT_SALES, refresh.DIM_CUSTOMER, refresh.DIM_PRODUCT)
    before = [t.count() for t in store.read_together(*keys)]

    def broken(*args, **kwargs):
        raise OSError("storage is gone")

    monkeypatch.setattr(store, step, broken)
    report = refresh.gold_refresh(store, silver.limit(10))
    assert not report.succeeded and "gone" in report.error_message
    assert [t.count() for t in store.read_together(*keys)] == before


def test_a_failing_catalog_does_not_fail_a_published_load(spark, data_root, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    monkeypatch.setattr(type(spark.catalog), "tableExists", lambda *a, **k: 1 / 0)
    report = refresh.silver_refresh(store, read_bronze(spark, f"{data_root}/sf0.001"))
    assert report.succeeded and store.read(*refresh.SILVER).count() == report.row_counts["silver"]


def test_net_sales_take_returns_off(spark):
    columns = "stockcode string, quantity int, unitprice decimal(10,2), is_cancelled boolean, is_return boolean, is_non_product boolean"
    rows = [("A", 5, "2.00", False, False, False), ("A", -5, "2.00", False, True, False), ("B", 3, "1.50", False, False, False), ("B", -1, "1.50", True, True, False), ("B", 1, "9.00", None, False, False), ("C", 1, None, False, False, False)]
    silver = spark.createDataFrame(rows, columns.replace("decimal(10,2)", "string")).withColumn("unitprice", F.col("unitprice").cast("decimal(10,2)"))
    got = {r["stock_code"]: str(r["sum"]) for r in star.net_sales(silver).groupBy("stock_code").agg({"revenue": "sum"}).withColumnRenamed("sum(revenue)", "sum").collect()}
    assert got == {"A": "0.00", "B": "3.00"}
