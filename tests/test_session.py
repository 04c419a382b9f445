"""The shared folder, fresh run folders and materialized intermediates."""

import os

from tillroll.session import fresh_folder, materialize, remove_folder, shared_folder


def test_fresh_folders_are_new_and_under_the_shared_folder(spark):
    a, b = fresh_folder(spark, "x"), fresh_folder(spark, "x")
    assert a != b
    assert a.startswith(shared_folder(spark))


def test_materialize_round_trip(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    again = materialize(df, "test-materialize")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_remove_folder(spark):
    path = fresh_folder(spark, "test-remove")
    spark.range(2).write.parquet(path)
    assert remove_folder(spark, path)
    assert not os.path.exists(path.removeprefix("file:"))
