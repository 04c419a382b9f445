"""All ten business reports over the gold tables in one run.

The fact is the large input; every report needs it only summed by one key.
The suite therefore reduces the fact once into three small aggregates (per
stock code, per customer and per invoice day), cuts their lineage with a
checkpoint in the session's checkpoint folder, and derives every report from
them. The report operators sum by their join key first, so they give the
same answers on these aggregates as on the fact itself. The ten results are
published together as ``reports.<name>`` tables.
"""

from __future__ import annotations

import functools
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import reports
from tillroll.plans.store import TableStore

REPORT_NAMES = [
    "top_products_by_revenue",
    "bottom_products_by_revenue",
    "top_products_by_quantity",
    "unsold_products",
    "customer_segments",
    "revenue_by_year",
    "revenue_by_month",
    "revenue_yoy_growth",
    "revenue_mom_growth",
    "top_countries_by_revenue",
]


def build_reports(fact: DataFrame, dim_product: DataFrame, dim_customer: DataFrame, n: int = 5) -> dict[str, DataFrame]:
    """The ten reports as DataFrames, each computed from a reduced copy of the fact."""
    by_code = (
        fact.groupBy("stock_code")
        .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"))
        .checkpoint(eager=True)
    )
    by_customer = fact.groupBy("customer_id").agg(F.sum("revenue").alias("revenue")).checkpoint(eager=True)
    by_day = fact.groupBy("invoice_date").agg(F.sum("revenue").alias("revenue")).checkpoint(eager=True)
    return {
        "top_products_by_revenue": reports.top_products_by_revenue(by_code, dim_product, n),
        "bottom_products_by_revenue": reports.bottom_products_by_revenue(by_code, dim_product, n),
        "top_products_by_quantity": reports.top_products_by_quantity(by_code, dim_product, n),
        "unsold_products": reports.unsold_products(dim_product, by_code),
        "customer_segments": reports.customer_segments(by_customer),
        "revenue_by_year": reports.revenue_by_year(by_day),
        "revenue_by_month": reports.revenue_by_month(by_day),
        "revenue_yoy_growth": reports.revenue_yoy_growth(by_day),
        "revenue_mom_growth": reports.revenue_mom_growth(by_day),
        "top_countries_by_revenue": reports.top_countries_by_revenue(by_customer, dim_customer, n),
    }


def run_report_suite(
    store: TableStore, fact: DataFrame, dim_product: DataFrame, dim_customer: DataFrame, n: int = 5
) -> tuple[dict[str, int], dict[str, float]]:
    """Store the ten reports, published together; return their row counts and build times."""
    staged, seconds = {}, {}
    for name, df in build_reports(fact, dim_product, dim_customer, n).items():
        begun = time.perf_counter()
        staged[("reports", name)] = store.stage("reports", name, df)
        seconds[name] = time.perf_counter() - begun
    store.publish(staged)
    # One job counts all ten stored reports.
    tagged = [store.spark.read.parquet(loc).select(F.lit(key[1]).alias("report")) for key, loc in staged.items()]
    stored = functools.reduce(DataFrame.unionByName, tagged).groupBy("report").count().collect()
    counts = {name: 0 for name in REPORT_NAMES}
    counts.update({row["report"]: row["count"] for row in stored})
    return counts, seconds
