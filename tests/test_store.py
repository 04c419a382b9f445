"""The table store: versions, publishing, catalog names and scratch folders."""

import os

import pytest

from tillroll.plans.store import TableStore, enforce_widths


def test_latest_published_version_wins(spark, scratch):
    store = TableStore(spark, scratch)
    assert not store.exists("db", "t")
    first = store.stage("db", "t", spark.createDataFrame([(1,)], "x int"))
    store.publish({("db", "t"): first})
    second = store.stage("db", "t", spark.createDataFrame([(2,), (3,)], "x int"))
    # staged but not yet published: readers still see the first version
    assert [r.x for r in store.read("db", "t").collect()] == [1]
    store.publish({("db", "t"): second})
    assert sorted(r.x for r in store.read("db", "t").collect()) == [2, 3]
    # another store on the same folder, as in a new session, sees the same
    assert sorted(r.x for r in TableStore(spark, scratch).read("db", "t").collect()) == [2, 3]


def test_tables_published_together_and_registered(spark, scratch):
    store = TableStore(spark, scratch)
    a = store.stage("pair", "a", spark.createDataFrame([(1,)], "x int"))
    b = store.stage("pair", "b", spark.createDataFrame([(2,)], "x int"))
    store.publish({("pair", "a"): a, ("pair", "b"): b})
    spark.sql("DROP TABLE pair.a")
    assert not spark.catalog.tableExists("pair.a")
    TableStore(spark, scratch).register_all()
    assert spark.table("pair.a").first().x == 1 and spark.table("pair.b").first().x == 2


def test_missing_table_is_an_error(spark, scratch):
    with pytest.raises(LookupError):
        TableStore(spark, scratch).read("db", "missing")


def test_scratch_is_removed_only_when_made_by_the_store(spark, scratch):
    store = TableStore(spark, scratch)
    path = store.scratch(spark.range(3))
    assert spark.read.parquet(path).count() == 3
    store.discard(path)
    assert not os.path.exists(path.replace("file:", ""))
    other = store.stage("db", "kept", spark.range(1))
    store.discard(other)  # not a scratch folder of this store: left alone
    assert spark.read.parquet(other).count() == 1


def test_width_limits(spark):
    df = spark.createDataFrame([("abc", "x")], "a string, b string")
    assert enforce_widths(df, {"a": 3}).collect()[0].a == "abc"
    with pytest.raises(Exception, match="value too long for a"):
        enforce_widths(df, {"a": 2}).collect()
