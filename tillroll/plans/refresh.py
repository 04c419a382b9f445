"""Refresh jobs: replace the stored bronze, silver and gold layers.

Each job builds its layer with the operators, stages it in the
:class:`~tillroll.plans.store.TableStore` and publishes it only when every
write has succeeded, so a failure keeps the previous content readable. Each
returns a :class:`LoadReport` with the run's duration, per-table durations,
row counts and, on failure, the error's SQL state, condition, message and detail.
By default a failure is reported, not raised; ``raise_on_error`` re-raises
it after the report is logged.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import cleaning, star
from tillroll.plans.store import TableStore, enforce_widths
from tillroll.session import fresh_folder, remove_folder
from tillroll.sources.landed_csv import accepted_rows, first_bad_lines, validate_landed

log = logging.getLogger(__name__)

BRONZE = ("bronze", "online_retail")
BRONZE_REJECTS = ("bronze", "rejected_files")
SILVER = ("silver", "retail_cleaned")
FACT_SALES = ("gold", "fact_sales")
DIM_CUSTOMER = ("gold", "dim_customer")
DIM_PRODUCT = ("gold", "dim_product")


@dataclass
class LoadReport:
    job: str
    succeeded: bool = False
    seconds: float = 0.0
    table_seconds: dict[str, float] = field(default_factory=dict)
    row_counts: dict[str, int] = field(default_factory=dict)
    rejected_files: int = 0
    error_state: str | None = None
    error_condition: str | None = None
    error_message: str | None = None
    error_detail: dict[str, str] = field(default_factory=dict)

    def fail(self, error: BaseException) -> None:
        self.succeeded = False
        if isinstance(error, PySparkException):
            self.error_state = error.getSqlState()
            self.error_condition = error.getCondition()
            self.error_detail = dict(error.getMessageParameters() or {})
        self.error_message = str(error)
        log.error(
            "%s failed: state=%s condition=%s message=%s",
            self.job,
            self.error_state,
            self.error_condition,
            self.error_message,
        )


class _Clock:
    def __init__(self, report: LoadReport):
        self.report = report
        self.start = time.perf_counter()

    def step(self, name: str, begun: float) -> None:
        self.report.table_seconds[name] = time.perf_counter() - begun

    def done(self) -> None:
        self.report.seconds = time.perf_counter() - self.start
        if self.report.succeeded:
            log.info("%s loaded in %.2fs: %s", self.report.job, self.report.seconds, self.report.table_seconds)


def _count(store: TableStore, location: str) -> int:
    return store.spark.read.parquet(location).count()


def bronze_refresh(
    store: TableStore, landing_lines: DataFrame, landing_files: DataFrame, raise_on_error: bool = False
) -> LoadReport:
    """Replace bronze with every record of the valid landed files; list the rejected files.

    The rejected files are stored beside bronze as ``bronze.rejected_files``
    (file id, name and the line where the first invalid record starts) and
    published with it. The checked records are written once to a scratch
    folder, so the lines are shuffled and parsed once for both outputs.
    """
    report = LoadReport("bronze_refresh")
    clock = _Clock(report)
    checked_at = blocks_at = None
    try:
        begun = time.perf_counter()
        blocks_at = fresh_folder(store.spark, "csv-blocks")
        checked_at = store.scratch(validate_landed(landing_lines, blocks_at))
        checked = store.spark.read.parquet(checked_at)
        rejects_at = store.stage(*BRONZE_REJECTS, first_bad_lines(checked, landing_files))
        rejects = store.spark.read.parquet(rejects_at)
        rows = accepted_rows(checked, rejects).select(*schemas.BRONZE_COLUMNS)
        bronze_at = store.stage(*BRONZE, enforce_widths(rows, schemas.BRONZE_WIDTHS))
        clock.step("bronze", begun)
        report.rejected_files = rejects.count()
        report.row_counts["bronze"] = _count(store, bronze_at)
        store.publish({BRONZE: bronze_at, BRONZE_REJECTS: rejects_at})  # the last step that can fail
        report.succeeded = True
    except Exception as error:
        report.fail(error)
        if raise_on_error:
            raise
    finally:
        if checked_at is not None:
            store.discard(checked_at)
        if blocks_at is not None:
            remove_folder(store.spark, blocks_at)
        clock.done()
    return report


def stamped_silver(bronze: DataFrame) -> DataFrame:
    """The cleaned and flagged bronze rows with the time at which the load started."""
    started = bronze.sparkSession.range(1).select(F.localtimestamp().alias("t")).first()["t"]
    return cleaning.silver_classify(bronze).withColumn(
        "load_timestamp", F.lit(started.isoformat(" ")).cast("timestamp_ntz")  # as text: Python's time zone plays no part
    )


def stage_gold(store: TableStore, silver: DataFrame, clock: _Clock) -> dict[tuple[str, str], str]:
    """Write new versions of the sales fact and the dimensions, unpublished."""
    staged = {}
    for key, build, widths in (
        (FACT_SALES, star.fact_sales, schemas.FACT_WIDTHS),
        (DIM_CUSTOMER, star.dim_customer, schemas.DIM_CUSTOMER_WIDTHS),
        (DIM_PRODUCT, star.dim_product, schemas.DIM_PRODUCT_WIDTHS),
    ):
        begun = time.perf_counter()
        staged[key] = store.stage(*key, enforce_widths(build(silver), widths))
        clock.step(key[1], begun)
    return staged


def silver_refresh(store: TableStore, bronze: DataFrame, raise_on_error: bool = False) -> LoadReport:
    """Replace silver with the cleaned and flagged bronze rows, stamped with the run's start time.

    Date text that names no real time fails the run and nothing is stored.
    """
    report = LoadReport("silver_refresh")
    clock = _Clock(report)
    try:
        begun = time.perf_counter()
        silver_at = store.stage(*SILVER, stamped_silver(bronze))
        clock.step("silver", begun)
        report.row_counts["silver"] = _count(store, silver_at)
        store.publish({SILVER: silver_at})
        report.succeeded = True
    except Exception as error:
        report.fail(error)
        if raise_on_error:
            raise
    finally:
        clock.done()
    return report


def gold_refresh(store: TableStore, silver: DataFrame, raise_on_error: bool = False) -> LoadReport:
    """Replace the sales fact and the two dimensions together, or keep all three.

    Widths are enforced as the tables are written: invoice number and the
    fact's stock code at most 20 characters, the customer dimension's
    country at most 30, the product dimension's stock code at most 50. A
    revenue outside ``decimal(12,2)`` fails the fact.
    """
    report = LoadReport("gold_refresh")
    clock = _Clock(report)
    try:
        staged = stage_gold(store, silver, clock)
        for key, location in staged.items():
            report.row_counts[key[1]] = _count(store, location)
        store.publish(staged)
        report.succeeded = True
    except Exception as error:
        report.fail(error)
        if raise_on_error:
            raise
    finally:
        clock.done()
    return report


def warehouse_refresh(
    store: TableStore, landing_lines: DataFrame, landing_files: DataFrame, raise_on_error: bool = False
) -> list[LoadReport]:
    """Bronze from the landed files, silver from stored bronze, gold from stored silver.

    Stops at the first failed layer; later layers keep their previous content.
    """
    reports = [bronze_refresh(store, landing_lines, landing_files, raise_on_error)]
    if reports[-1].succeeded:
        reports.append(silver_refresh(store, store.read(*BRONZE), raise_on_error))
    if reports[-1].succeeded:
        reports.append(gold_refresh(store, store.read(*SILVER), raise_on_error))
    return reports


def row_count_table(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


# Expected-result SQL (DuckDB) of the rows the gold refresh reports over the raw lines.
GOLD_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count FROM ({sql}) t"
    for name, sql in (
        ("fact_sales", star.FACT_SALES_SQL),
        ("dim_customer", star.DIM_CUSTOMER_SQL),
        ("dim_product", star.DIM_PRODUCT_SQL),
    )
)
