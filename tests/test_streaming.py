"""Streaming jobs: the stored result equals the batch query, across stops and restarts."""

import os

import pyarrow.parquet as pq
import pytest

from tests.helpers import multiset
from tillroll import runs
from tillroll.operators import cleaning, quality, star
from tillroll.plans.store import TableStore
from tillroll.schemas import LANDING_FILE, RAW_LINE
from tillroll.sources.tables import read_bronze, read_invoice_lines, read_landing_lines
from tillroll.streaming import jobs

PARTS = 4


def _split_into_files(table_path: str, directory: str, prefix: str, parts: int = PARTS) -> list[str]:
    """Cut one Parquet table into ``parts`` files, returned in the order they should arrive."""
    table = pq.read_table(table_path)
    os.makedirs(directory, exist_ok=True)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"{prefix}-{i:03d}.parquet"
        names.append(name)
        pq.write_table(table.slice(i * step, step), f"{directory}/.{name}")
    return names


def _arrive(directory: str, name: str) -> None:
    os.rename(f"{directory}/.{name}", f"{directory}/{name}")


@pytest.fixture()
def arriving_lines(spark, data_root, scratch):
    source = f"{scratch}/source"
    names = _split_into_files(f"{data_root}/odd/invoice_lines.parquet", source, "lines")
    return source, names


def _lines_stream(spark, source):
    return jobs.stream_table(spark, source, "lines-*.parquet", RAW_LINE, max_files_per_trigger=1)


def _run_in_two_stops(source, names, start):
    """Let half the files arrive, run to the end, stop; let the rest arrive and restart."""
    for n in names[: len(names) // 2]:
        _arrive(source, n)
    jobs.run_until_caught_up(start())
    for n in names[len(names) // 2 :]:
        _arrive(source, n)
    jobs.run_until_caught_up(start())


def test_silver_and_fact_streams_survive_restart(spark, data_root, scratch, arriving_lines):
    source, names = arriving_lines
    _run_in_two_stops(
        source, names,
        lambda: jobs.start_silver_stream(_lines_stream(spark, source), f"{scratch}/silver", f"{scratch}/cp_silver"),
    )
    silver_want = cleaning.silver_classify(read_bronze(spark, f"{data_root}/odd")).collect()
    assert multiset(spark.read.parquet(f"{scratch}/silver").collect()) == multiset(silver_want)

    _split_into_files(f"{data_root}/odd/invoice_lines.parquet", f"{scratch}/source2", "lines")
    _run_in_two_stops(
        f"{scratch}/source2", names,
        lambda: jobs.start_fact_stream(_lines_stream(spark, f"{scratch}/source2"), f"{scratch}/fact", f"{scratch}/cp_fact"),
    )
    fact_want = star.fact_sales(cleaning.silver_classify(read_bronze(spark, f"{data_root}/odd"))).collect()
    assert multiset(spark.read.parquet(f"{scratch}/fact").collect()) == multiset(fact_want)


def test_dimension_upserts_survive_restart(spark, data_root, scratch, arriving_lines):
    source, names = arriving_lines

    def start_both():
        jobs.run_until_caught_up(
            jobs.start_dim_customer_upsert(_lines_stream(spark, source), f"{scratch}/cust", f"{scratch}/cp_cust")
        )
        return jobs.start_dim_product_upsert(_lines_stream(spark, source), f"{scratch}/prod", f"{scratch}/cp_prod")

    _run_in_two_stops(source, names, start_both)
    silver = cleaning.silver_classify(read_bronze(spark, f"{data_root}/odd"))
    cust = jobs.read_dimension(spark, f"{scratch}/cust", ["customer_id", "country"]).collect()
    prod = jobs.read_dimension(spark, f"{scratch}/prod", ["stock_code", "description"]).collect()
    assert multiset(cust) == multiset(star.dim_customer(silver).collect())
    assert multiset(prod) == multiset(star.dim_product(silver).collect())


def test_silver_stream_stops_on_bad_date(spark, scratch):
    import datetime as dt
    from decimal import Decimal

    source = f"{scratch}/bad"
    # a made-up line with an impossible date
    rows = [("1", "A", "x", 1, "2/30/11 1:00", Decimal("1.00"), 1, "X", dt.datetime(2011, 1, 1))]
    spark.createDataFrame(rows, RAW_LINE).write.parquet(f"{source}/lines-000.parquet")
    query = jobs.start_silver_stream(
        jobs.stream_table(spark, f"{source}/lines-000.parquet", "*.parquet", RAW_LINE), f"{scratch}/out", f"{scratch}/cp"
    )
    with pytest.raises(Exception, match="invalid invoice date"):
        jobs.run_until_caught_up(query)


def test_stream_queries_over_a_folder(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = runs.revenue_by_month_stream(spark, folder).collect()
    assert multiset(got) == multiset(runs.revenue_by_month(spark, folder).collect())


def test_dimension_upsert_respects_existing_rows(spark, data_root, scratch, arriving_lines):
    source, names = arriving_lines
    silver = cleaning.silver_classify(read_bronze(spark, f"{data_root}/odd"))
    want = star.dim_customer(silver)
    # the stored dimension already holds some pairs, including one with a NULL country
    initial = want.where("country IS NULL").unionByName(want.orderBy("customer_id", "country").limit(40)).distinct()
    assert initial.where("country IS NULL").count() >= 1
    _run_in_two_stops(
        source, names,
        lambda: jobs.start_dim_customer_upsert(
            _lines_stream(spark, source), f"{scratch}/cust", f"{scratch}/cp", initial=initial
        ),
    )
    got = jobs.read_dimension(spark, f"{scratch}/cust", ["customer_id", "country"]).collect()
    assert multiset(got) == multiset(want.collect())


def test_audit_stream_keeps_its_first_as_of_day(spark, data_root, scratch, arriving_lines):
    import datetime as dt

    source, names = arriving_lines
    store = TableStore(spark, f"{scratch}/store")
    first_day, other_day = dt.date(2011, 6, 1), dt.date(2099, 1, 1)
    days = iter([first_day, other_day])
    _run_in_two_stops(
        source, names,
        lambda: jobs.start_quality_audit_stream(_lines_stream(spark, source), store, f"{scratch}/cp", next(days)),
    )
    lines = read_invoice_lines(spark, f"{data_root}/odd")
    want = quality.quality_audit(lines, first_day).collect()
    assert multiset(store.read(*jobs.PROBE_COUNTS).collect()) == multiset(want)
    assert dict(want)["dq_invoicedate_future"] != dict(quality.quality_audit(lines, other_day).collect())["dq_invoicedate_future"]


def test_incremental_bronze_removes_its_checked_records(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    stream = jobs.stream_table(spark, folder, "landing_files.parquet", LANDING_FILE)
    jobs.run_until_caught_up(
        jobs.start_incremental_bronze(stream, lambda: read_landing_lines(spark, folder), f"{scratch}/out", f"{scratch}/cp")
    )
    assert not os.path.exists(f"{scratch}/out/_checked/batch_id=0".replace("file:", ""))
    assert jobs.read_incremental_bronze(spark, f"{scratch}/out").count() > 0


def _plain_periods(silver_rows):
    import datetime as dt

    latest = {}
    for r in silver_rows:
        if r["customerid"] != -1 and r["invoicedate"] and r["country"]:
            key = r["customerid"], r["invoicedate"].date()
            seen = latest.get(key)
            if not seen or r["invoicedate"] > seen[0] or (r["invoicedate"] == seen[0] and r["country"] < seen[1]):
                latest[key] = r["invoicedate"], r["country"]
    periods = []
    for (customer, day), (_, country) in sorted(latest.items()):
        if periods and periods[-1][0] == customer:
            if periods[-1][1] == country:
                continue
            periods[-1][3] = day - dt.timedelta(1)
        periods.append([customer, country, day, None])
    return multiset(periods)


def test_customer_history_corrects_itself(spark, data_root, scratch, arriving_lines):
    source, names = arriving_lines
    store = TableStore(spark, f"{scratch}/store")
    start = lambda: jobs.start_customer_history(_lines_stream(spark, source), store, f"{scratch}/days", f"{scratch}/cp")
    _run_in_two_stops(source, names, start)
    silver = cleaning.silver_classify(read_bronze(spark, f"{data_root}/odd")).collect()
    want = _plain_periods(silver)
    assert multiset(store.read(*jobs.CUSTOMER_HISTORY).collect()) == want and len(want) > 10


def test_customer_moves_and_returns(spark):
    import datetime as dt

    from tillroll.operators import history

    at = lambda d, h=9: dt.datetime(2011, 1, d, h)
    # made-up lines: two countries at one time, a return to a former country, and rows that don't count
    rows = [(1, at(1), "France"), (1, at(1, 10), "Spain"), (1, at(1, 10), "Italy"), (1, at(3), "Italy"), (1, at(5), "Spain"), (1, at(8), "Italy"), (2, at(2), "Japan")]
    rows += [(2, at(4), ""), (2, at(4), None), (2, None, "Peru"), (-1, at(1), "Peru"), (1, at(3), "Italy")]
    silver = spark.createDataFrame(rows, "customerid int, invoicedate timestamp_ntz, country string")
    got = history.country_periods(history.daily_countries(silver)).orderBy("customer_id", "valid_from").collect()
    day = lambda d: dt.date(2011, 1, d)
    assert [tuple(r) for r in got] == [(1, "Italy", day(1), day(4)), (1, "Spain", day(5), day(7)), (1, "Italy", day(8), None), (2, "Japan", day(2), None)]
