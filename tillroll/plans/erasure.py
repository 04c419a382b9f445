"""Erase customers who have not bought for long from every stored layer.

Their lines stay, without the customer number, so sales by period and product
keep their totals. All layers change in one publish. Afterwards older versions
that still hold an erased customer are removed if this store wrote them in the
same run; those of earlier runs are named in the report, for the retention job
that owns them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import parse_invoice_date
from tillroll.plans import refresh
from tillroll.plans.store import TableStore

CUSTOMER_COLUMNS = {refresh.BRONZE: "customerid", refresh.SILVER: "customerid", refresh.FACT_SALES: "customer_id", refresh.DIM_CUSTOMER: "customer_id"}


@dataclass
class ErasureReport(refresh.LoadReport):
    erased_customers: int = 0
    removed_versions: list[str] = field(default_factory=list)
    versions_to_remove: list[str] = field(default_factory=list)


def expired_customers(bronze: DataFrame, cutoff: dt.date) -> DataFrame:
    """(customerid) of the customers whose latest dated line, of any kind, lies before ``cutoff``.

    Customers without a dated line are not among them, nor is the missing customer.
    """
    latest = F.max(parse_invoice_date(F.col("invoicedate")))
    dated = bronze.where("customerid is not null").groupBy("customerid").agg(latest.alias("latest"))
    return dated.where(F.col("latest") < F.lit(cutoff).cast("timestamp_ntz")).select("customerid")


def _spread_key(customer: Column) -> Column:
    """The customer number; lines without one get keys of their own, so that a join doesn't bring them together."""
    return F.coalesce(customer.cast("long"), F.lit(1 << 32) + F.pmod(F.xxhash64("invoiceno", "stockcode", "quantity"), F.lit(1 << 20)))


def without_customers(bronze: DataFrame, erased: DataFrame) -> DataFrame:
    """``bronze`` with NULL for the customers in ``erased`` (distinct customerid); no row and no other value changes."""
    keys = erased.select(F.col("customerid").cast("long").alias("_erased"))
    joined = bronze.join(keys, _spread_key(F.col("customerid")) == F.col("_erased"), "left")
    kept = F.when(F.col("_erased").isNull(), F.col("customerid")).alias("customerid")
    return joined.select(*[kept if c == "customerid" else F.col(f"`{c}`") for c in bronze.columns])


def erase_expired_customers(store: TableStore, cutoff: dt.date, raise_on_error: bool = False) -> ErasureReport:
    """Erase the customers of stored bronze who have not bought since ``cutoff``, in bronze, silver and gold.

    A failed run leaves every layer as it was. If no customer has expired, as in a
    second run with the same cutoff, nothing is stored.
    """
    report = ErasureReport("erase_expired_customers")
    clock = refresh._Clock(report)
    erased_at = None
    try:
        bronze = store.read(*refresh.BRONZE)
        erased_at = store.scratch(expired_customers(bronze, cutoff))
        erased = store.spark.read.parquet(erased_at)
        report.erased_customers = erased.count()
        if report.erased_customers:
            read = store.spark.read.parquet
            staged = {refresh.BRONZE: store.stage(*refresh.BRONZE, without_customers(bronze, erased))}
            staged[refresh.SILVER] = store.stage(*refresh.SILVER, refresh.stamped_silver(read(staged[refresh.BRONZE])))
            staged |= refresh.stage_gold(store, read(staged[refresh.SILVER]), clock)
            report.row_counts = {key[1]: read(location).count() for key, location in staged.items()}
            holding = _versions_with(store, erased)
            store.publish(staged)  # the last step that can fail
            for location in holding:
                (report.removed_versions if store.remove_version(location) else report.versions_to_remove).append(location)
        report.succeeded = True
    except Exception as error:
        report.fail(error)
        if raise_on_error:
            raise
    finally:
        if erased_at is not None:
            store.discard(erased_at)
        clock.done()
    return report


def _versions_with(store: TableStore, erased: DataFrame) -> list[str]:
    """The published versions of all layers that hold one of the customers."""
    found = []
    for key, column in CUSTOMER_COLUMNS.items():
        for location in store.stored_versions(*key):
            customers = store.spark.read.parquet(location).select(F.col(column).alias("customerid"))
            if not customers.join(erased, "customerid", "left_semi").isEmpty():
                found.append(location)
    return found
