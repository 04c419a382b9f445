"""Plan properties that matter at scale, and results that do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import multiset
from tillroll import runs
from tillroll.operators import star
from tillroll.operators.ranking import global_positions, ntile_bucket
from tillroll.plans import refresh
from tillroll.plans.store import TableStore
from tillroll.sources.tables import read_bronze


def _plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["silver_classify", "gold_fact_sales", "top_products_by_revenue", "top_countries_by_revenue",
     "customer_segments", "revenue_mom_growth", "quality_audit", "bronze_ingest_csv"],
)
def test_no_python_udf_or_cartesian_product(spark, data_root, name):
    plan = _plan(getattr(runs, name)(spark, f"{data_root}/sf0.001"))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


def test_fact_filters_reach_stored_silver(spark, data_root, scratch):
    store = TableStore(spark, scratch)
    refresh.silver_refresh(store, read_bronze(spark, f"{data_root}/sf0.001"), True)
    plan = _plan(star.fact_sales(store.read(*refresh.SILVER)))
    assert "PushedFilters: [IsNotNull(is_cancelled), IsNotNull(is_return), IsNotNull(is_non_product)" in plan
    assert "IsNotNull(unitprice)" in plan
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "description" not in read_schema and "country" not in read_schema


def test_positions_match_a_plain_numbering(spark):
    # many ties in the first key, a unique second key, more partitions than rows per partition
    rows = [(i % 7, i) for i in range(5000)]
    df = spark.createDataFrame(rows, "k int, id int").repartition(13)
    got = global_positions(df, [F.col("k").asc(), F.col("id").asc()]).collect()
    expected = {id_: pos for pos, (k, id_) in enumerate(sorted(rows), start=1)}
    assert {r["id"]: r["position"] for r in got} == expected
    assert {r["total"] for r in got} == {5000}


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 6, 7, 11, 23, 100, 101])
def test_bucket_formula_matches_ntile(spark, n):
    df = spark.range(1, n + 1).select(F.col("id").alias("pos"))
    from pyspark.sql import Window

    got = df.select(
        ntile_bucket(F.col("pos"), F.lit(n), 5).alias("a"), F.ntile(5).over(Window.orderBy("pos")).alias("b")
    ).collect()
    assert all(r["a"] == r["b"] for r in got)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    folder = f"{data_root}/odd"
    base = {name: multiset(getattr(runs, name)(spark, folder).collect())
            for name in ("customer_segments", "top_products_by_revenue", "top_countries_by_revenue", "quality_audit")}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        for name, want in base.items():
            assert multiset(getattr(runs, name)(spark, folder).collect()) == want, name
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
