"""Runnable queries: each takes a session and the folder holding the raw tables.

These are the warehouse's named jobs as a user runs them against one folder
of Parquet inputs (``invoice_lines``, ``landing_csv``, ``landing_files``).
They compose the operators of :mod:`tillroll.operators`; the load and stream
jobs write into a fresh folder under the session's ``spark.checkpoint.dir``
and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, purchases, quality, reports, star
from tillroll.sources.tables import read_bronze, read_invoice_lines


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.silver_classify(read_bronze(spark, folder))


def _gold(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    silver = _silver(spark, folder)
    return star.fact_sales(silver), star.dim_product(silver), star.dim_customer(silver)


# Cleaning and star schema.


def silver_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean every raw invoice line (eight columns, no row dropped)."""
    return cleaning.silver_clean(read_bronze(spark, folder))


def silver_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Clean every raw invoice line and flag cancellations, returns and non-product charges."""
    return cleaning.silver_classify(read_bronze(spark, folder))


def gold_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact: valid priced product sale lines with date and gross revenue."""
    return star.fact_sales(_silver(spark, folder))


def gold_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension: distinct (customer, cleaned country) pairs."""
    return star.dim_customer(_silver(spark, folder))


def gold_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension: distinct (trimmed code, cleaned description) pairs."""
    return star.dim_product(_silver(spark, folder))


def gold_product_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Every price each product was seen at, unpriced included."""
    return star.product_prices(_silver(spark, folder))


# Reports.


def top_products_by_revenue(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Product descriptions with the n highest distinct revenue totals, ties kept."""
    fact, dim_product, _ = _gold(spark, folder)
    return reports.top_products_by_revenue(fact, dim_product, n)


def top_products_by_revenue_netted(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Product descriptions with the highest revenue after cancellations and returns are taken off."""
    silver = _silver(spark, folder)
    return reports.top_products_by_revenue(star.net_sales(silver), star.dim_product(silver), n)


def bottom_products_by_revenue(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Sold product descriptions with the n lowest distinct revenue totals, ties kept."""
    fact, dim_product, _ = _gold(spark, folder)
    return reports.bottom_products_by_revenue(fact, dim_product, n)


def top_products_by_quantity(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n (code, description) pairs with the most units sold."""
    fact, dim_product, _ = _gold(spark, folder)
    return reports.top_products_by_quantity(fact, dim_product, n)


def unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension rows whose code never occurs in the sales fact, by code."""
    fact, dim_product, _ = _gold(spark, folder)
    return reports.unsold_products(dim_product, fact)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customers in five equal revenue buckets; the top bucket is high-paying."""
    fact, _, _ = _gold(spark, folder)
    return reports.customer_segments(fact)


def customer_segments_approx(spark: SparkSession, folder: str) -> DataFrame:
    """High- or low-paying customers from approximate quintile boundaries."""
    fact, _, _ = _gold(spark, folder)
    return reports.customer_segments_approx(fact)


def revenue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Sales revenue per calendar year."""
    fact, _, _ = _gold(spark, folder)
    return reports.revenue_by_year(fact)


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sales revenue per calendar year and month."""
    fact, _, _ = _gold(spark, folder)
    return reports.revenue_by_month(fact)


def revenue_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per year next to the previous year present, with growth text."""
    fact, _, _ = _gold(spark, folder)
    return reports.revenue_yoy_growth(fact)


def revenue_mom_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per month next to the previous month with sales in the same year, with growth text."""
    fact, _, _ = _gold(spark, folder)
    return reports.revenue_mom_growth(fact)


def top_countries_by_revenue(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Countries with the n highest distinct revenue totals and their dense rank."""
    fact, _, dim_customer = _gold(spark, folder)
    return reports.top_countries_by_revenue(fact, dim_customer, n)


# Customers' purchases.


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first month buy again in later months, and for how much."""
    return purchases.customer_cohorts(gold_fact_sales(spark, folder))


def product_association_rules(spark: SparkSession, folder: str, min_support: float = 0.02) -> DataFrame:
    """Products that are bought together, with support, confidence and lift."""
    return purchases.product_association_rules(gold_fact_sales(spark, folder), min_support)


def product_demand_forecast(spark: SparkSession, folder: str, month: dt.date = dt.date(2011, 12, 1)) -> DataFrame:
    """Units of each product forecast for a month from earlier sales, next to those really sold."""
    return purchases.forecast_demand(gold_fact_sales(spark, folder), month)


def returns_matched_to_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Returned and cancelled units with the sales they reverse, and those that no sale explains."""
    return purchases.match_returns(_silver(spark, folder))


def refund_price_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every returned or cancelled line next to the price its product last sold at before."""
    from tillroll.operators import refunds

    return refunds.refund_prices(_silver(spark, folder))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by every combination of period, country and product, with all subtotals and the grand total."""
    from tillroll.operators import cube

    return cube.sales_cube(_silver(spark, folder))


def distinct_customers_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """About how many distinct customers bought between any two months, from stored summaries of each day."""
    from tillroll.operators import reach
    from tillroll.session import materialize

    return reach.customers_by_months(materialize(reach.daily_summaries(gold_fact_sales(spark, folder)), "daily-customers"))


def product_spelling_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Product descriptions that are probably spellings of one another."""
    from tillroll.operators import spellings
    from tillroll.session import materialize

    return spellings.spelling_matches(materialize(gold_dim_product(spark, folder), "products"))


def customer_purchase_forecast(spark: SparkSession, folder: str, start: dt.date = dt.date(2011, 11, 1)) -> DataFrame:
    """How often each customer is expected to buy in the three months from ``start``, next to what it did."""
    return purchases.forecast_purchases(gold_fact_sales(spark, folder), start)


# Data-quality probes.


def _probe(name: str):
    def run(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
        return quality.run_probe(read_invoice_lines(spark, folder), name, as_of)

    finds = quality.PROBES_BY_NAME[name].finds if name in quality.PROBES_BY_NAME else "every distinct raw country spelling"
    run.__name__ = name
    run.__doc__ = f"Quality probe over the raw invoice lines: {finds}."
    return run


dq_invoiceno_missing = _probe("dq_invoiceno_missing")
dq_invoiceno_padded = _probe("dq_invoiceno_padded")
dq_invoiceno_overlong = _probe("dq_invoiceno_overlong")
dq_stockcode_missing = _probe("dq_stockcode_missing")
dq_stockcode_padded = _probe("dq_stockcode_padded")
dq_description_missing = _probe("dq_description_missing")
dq_description_padded = _probe("dq_description_padded")
dq_description_fill_preview = _probe("dq_description_fill_preview")
dq_quantity_null = _probe("dq_quantity_null")
dq_quantity_nonpositive = _probe("dq_quantity_nonpositive")
dq_invoicedate_missing = _probe("dq_invoicedate_missing")
dq_invoicedate_padded = _probe("dq_invoicedate_padded")
dq_invoicedate_invalid = _probe("dq_invoicedate_invalid")
dq_invoicedate_future = _probe("dq_invoicedate_future")
dq_invoicedate_ancient = _probe("dq_invoicedate_ancient")
dq_unitprice_null = _probe("dq_unitprice_null")
dq_unitprice_nonpositive = _probe("dq_unitprice_nonpositive")
dq_customerid_null = _probe("dq_customerid_null")
dq_country_values = _probe("dq_country_values")
dq_country_padded = _probe("dq_country_padded")


def quality_audit(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Counts of all twenty probes over the raw invoice lines, in one scan."""
    return quality.quality_audit(read_invoice_lines(spark, folder), as_of)


# Landed CSV files.


def _landed(spark: SparkSession, folder: str):
    # One query plan: the rows and the rejected files share one scan and
    # shuffle of the lines, so the checked records need not be written.
    from tillroll.sources.landed_csv import ingest_landed
    from tillroll.sources.tables import read_landing_files, read_landing_lines

    return ingest_landed(read_landing_lines(spark, folder), read_landing_files(spark, folder))


def bronze_ingest_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed bronze rows of every landed file that holds no invalid record, with its file id."""
    return _landed(spark, folder).rows


def bronze_reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Every invalid record of the landed files, with the line it starts on and the rule it breaks.

    The checked records are written first: a filter on the rule column of the
    lazy plan would be pushed into the parse and repeat its expressions.
    """
    from tillroll.session import fresh_folder, remove_folder
    from tillroll.sources.landed_csv import reject_reasons, validate_landed
    from tillroll.sources.tables import read_landing_files, read_landing_lines

    checked_path = f"{fresh_folder(spark, 'landed')}/checked"
    blocks_at = fresh_folder(spark, "csv-blocks")
    checked = validate_landed(read_landing_lines(spark, folder), blocks_at).select("file_id", "rec_start", "reason")
    checked.write.parquet(checked_path)
    remove_folder(spark, blocks_at)
    return reject_reasons(spark.read.parquet(checked_path), read_landing_files(spark, folder))


def bronze_ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files rejected whole, with the line where the first invalid record starts."""
    return _landed(spark, folder).rejects


def landed_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed file: accepted or not, its records, sales and revenue, and the earlier file it repeats."""
    from tillroll.operators import file_audit
    from tillroll.sources.tables import read_landing_files, read_landing_lines

    lines, files = read_landing_lines(spark, folder), read_landing_files(spark, folder)
    return file_audit.landed_file_audit(lines, files, _landed(spark, folder))


# Load jobs. Each run stores its tables in a fresh folder under the session's
# spark.checkpoint.dir and returns what it stored.


def _new_store(spark: SparkSession):
    from tillroll.plans.store import TableStore
    from tillroll.session import fresh_folder

    return TableStore(spark, fresh_folder(spark, "warehouse"))


def bronze_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store bronze from all valid landed files and return the stored rows."""
    from tillroll.plans import refresh
    from tillroll.sources.tables import read_landing_files, read_landing_lines

    store = _new_store(spark)
    refresh.bronze_refresh(store, read_landing_lines(spark, folder), read_landing_files(spark, folder), True)
    return store.read(*refresh.BRONZE)


def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store silver from the raw invoice lines and return the stored rows with their load time."""
    from tillroll.plans import refresh

    store = _new_store(spark)
    refresh.silver_refresh(store, read_bronze(spark, folder), True)
    return store.read(*refresh.SILVER)


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store the three gold tables from the silver rows of the raw lines; return their row counts."""
    from tillroll.plans import refresh

    store = _new_store(spark)
    report = refresh.gold_refresh(store, cleaning.silver_classify(read_bronze(spark, folder)), True)
    return refresh.row_count_table(spark, report.row_counts)


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load bronze, silver and gold from the landed files; return each stored table's row count."""
    from tillroll.plans import refresh
    from tillroll.sources.tables import read_landing_files, read_landing_lines

    store = _new_store(spark)
    reports = refresh.warehouse_refresh(
        store, read_landing_lines(spark, folder), read_landing_files(spark, folder), True
    )
    counts = {}
    for report in reports:
        counts.update(report.row_counts)
    return refresh.row_count_table(spark, counts)


def expired_customers_erasure(spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2011, 2, 1)) -> DataFrame:
    """Store the raw lines as bronze, erase customers who haven't bought since ``cutoff`` from all layers; return bronze."""
    from tillroll.plans import erasure, refresh

    store = _new_store(spark)
    store.publish({refresh.BRONZE: store.stage(*refresh.BRONZE, read_invoice_lines(spark, folder))})
    erasure.erase_expired_customers(store, cutoff, raise_on_error=True)
    return store.read(*refresh.BRONZE)


# Streaming jobs. Each run starts the job over the folder's tables with an
# availableNow trigger, waits until it has caught up with all input, and
# returns what it stored. Its checkpoint lives in a fresh folder under the
# session's spark.checkpoint.dir.


def _raw_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.schemas import RAW_LINE
    from tillroll.streaming.jobs import stream_stored_table

    return stream_stored_table(spark, folder, "invoice_lines", RAW_LINE)


def _stream_folder(spark: SparkSession, name: str) -> str:
    from tillroll.session import fresh_folder

    return fresh_folder(spark, f"streams/{name}")


def silver_classify_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Append cleaned, flagged lines to stored silver as raw lines arrive; return stored silver."""
    from tillroll.streaming import jobs

    root = _stream_folder(spark, "silver")
    jobs.run_until_caught_up(jobs.start_silver_stream(_raw_line_stream(spark, folder), f"{root}/silver", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/silver")


def fact_sales_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Append valid priced sale lines to the stored fact as raw lines arrive; return the stored fact."""
    from tillroll.streaming import jobs

    root = _stream_folder(spark, "fact_sales")
    jobs.run_until_caught_up(jobs.start_fact_stream(_raw_line_stream(spark, folder), f"{root}/fact", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/fact")


def revenue_by_month_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Keep monthly revenue current as raw lines arrive, late lines included; return the totals."""
    from tillroll.plans.store import TableStore
    from tillroll.streaming import jobs

    root = _stream_folder(spark, "revenue_by_month")
    store = TableStore(spark, f"{root}/store")
    jobs.run_until_caught_up(
        jobs.start_monthly_revenue_stream(_raw_line_stream(spark, folder), store, f"{root}/checkpoint")
    )
    return store.read(*jobs.MONTHLY_REVENUE)


def quality_audit_stream(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Keep the twenty probe counts current as raw lines arrive; return the counts."""
    from tillroll.plans.store import TableStore
    from tillroll.streaming import jobs

    root = _stream_folder(spark, "quality_audit")
    store = TableStore(spark, f"{root}/store")
    jobs.run_until_caught_up(
        jobs.start_quality_audit_stream(_raw_line_stream(spark, folder), store, f"{root}/checkpoint", as_of)
    )
    return store.read(*jobs.PROBE_COUNTS)


def dim_customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new (customer, country) pairs into a stored dimension as raw lines arrive; return it."""
    from tillroll.streaming import jobs

    root = _stream_folder(spark, "dim_customer")
    jobs.run_until_caught_up(
        jobs.start_dim_customer_upsert(_raw_line_stream(spark, folder), f"{root}/dim", f"{root}/checkpoint")
    )
    return jobs.read_dimension(spark, f"{root}/dim", ["customer_id", "country"])


def dim_product_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new (code, description) pairs into a stored dimension as raw lines arrive; return it."""
    from tillroll.streaming import jobs

    root = _stream_folder(spark, "dim_product")
    jobs.run_until_caught_up(
        jobs.start_dim_product_upsert(_raw_line_stream(spark, folder), f"{root}/dim", f"{root}/checkpoint")
    )
    return jobs.read_dimension(spark, f"{root}/dim", ["stock_code", "description"])


def customer_country_history(spark: SparkSession, folder: str) -> DataFrame:
    """Keep each customer's country over time as raw lines arrive, late ones included; return the periods."""
    from tillroll.plans.store import TableStore
    from tillroll.streaming import jobs

    root = _stream_folder(spark, "customer_history")
    store = TableStore(spark, f"{root}/store")
    jobs.run_until_caught_up(jobs.start_customer_history(_raw_line_stream(spark, folder), store, f"{root}/days", f"{root}/checkpoint"))
    return store.read(*jobs.CUSTOMER_HISTORY)


def bronze_ingest_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Load each landed file into bronze once as it arrives; return the bronze rows with file ids."""
    from tillroll.schemas import LANDING_FILE
    from tillroll.sources.tables import read_landing_lines
    from tillroll.streaming import jobs

    root = _stream_folder(spark, "bronze")
    files = jobs.stream_stored_table(spark, folder, "landing_files", LANDING_FILE)
    jobs.run_until_caught_up(
        jobs.start_incremental_bronze(files, lambda: read_landing_lines(spark, folder), f"{root}/out", f"{root}/checkpoint")
    )
    return jobs.read_incremental_bronze(spark, f"{root}/out")


def report_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Store all ten reports over the gold tables in one run; return each report's row count."""
    from tillroll.plans.refresh import row_count_table
    from tillroll.plans.report_suite import run_report_suite

    from tillroll.session import materialize

    silver = materialize(_silver(spark, folder), "silver")  # the raw lines are cleaned once for all reports
    gold = star.fact_sales(silver), star.dim_product(silver), star.dim_customer(silver)
    fact, dim_product, dim_customer = (materialize(table, "gold") for table in gold)
    counts, _ = run_report_suite(_new_store(spark), fact, dim_product, dim_customer)
    return row_count_table(spark, counts)


# Diagnostics of the raw feed.


def resent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines delivered more than once, with copy counts and load times."""
    from tillroll.operators import diagnostics

    return diagnostics.resent_lines(read_invoice_lines(spark, folder))


def customer_country_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers seen in several countries and the revenue the country report repeats for them."""
    from tillroll.operators import diagnostics

    silver = _silver(spark, folder)
    return diagnostics.customer_country_conflicts(silver, star.fact_sales(silver))


def product_description_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Stock codes stored with several descriptions and the revenue the product reports repeat for them."""
    from tillroll.operators import diagnostics

    silver = _silver(spark, folder)
    return diagnostics.product_description_variants(silver, star.fact_sales(silver))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per invoice month, how many lines were loaded late and the longest delay."""
    from tillroll.operators import diagnostics

    return diagnostics.late_arrivals(read_invoice_lines(spark, folder))
