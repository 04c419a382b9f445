"""The report suite stores the same ten reports the operators give on the fact."""

from tests.helpers import multiset
from tillroll import runs
from tillroll.plans.report_suite import REPORT_NAMES, run_report_suite
from tillroll.plans.store import TableStore


def test_suite_matches_each_report(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    fact = runs.gold_fact_sales(spark, folder)
    dim_product = runs.gold_dim_product(spark, folder)
    dim_customer = runs.gold_dim_customer(spark, folder)
    store = TableStore(spark, scratch)
    counts, seconds = run_report_suite(store, fact, dim_product, dim_customer)
    assert sorted(counts) == sorted(REPORT_NAMES) == sorted(seconds)
    for name in REPORT_NAMES:
        want = getattr(runs, name)(spark, folder).collect()
        got = store.read("reports", name).collect()
        assert multiset(got) == multiset(want), name
        assert counts[name] == len(want)
