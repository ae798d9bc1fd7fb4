"""INSERT, MERGE, UPDATE and DELETE rewrites, including null conditions."""

from pyspark.sql import functions as F

from tarmac.operators.row_changes import delete_rows, insert_rows, update_rows, upsert_rows


def test_update_and_delete_leave_null_conditions_alone(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "id int, flag boolean")
    up = {r["id"]: r["flag"] for r in update_rows(df, F.col("flag"), {"flag": F.lit(False)}).collect()}
    assert up == {1: False, 2: False, 3: None}
    kept = sorted(r["id"] for r in delete_rows(df, F.col("flag")).collect())
    assert kept == [2, 3]


def test_insert_skips_existing_keys_and_repeats(spark):
    target = spark.createDataFrame([(1, "old")], "id int, v string")
    rows = spark.createDataFrame([(1, "new"), (2, "b"), (2, "b")], "id int, v string")
    got = sorted(map(tuple, insert_rows(target, rows, ["id"]).collect()))
    assert got == [(1, "old"), (2, "b")]


def test_upsert_keeps_latest_and_is_repeatable(spark):
    target = spark.createDataFrame([(1, "t", 5)], "id int, v string, at int")
    incoming = spark.createDataFrame([(1, "early", 3), (1, "late", 7), (2, "n", 1)], "id int, v string, at int")
    once = upsert_rows(target, incoming, ["id"], "at")
    twice = upsert_rows(once, incoming, ["id"], "at")
    assert sorted(map(tuple, once.collect())) == [(1, "late", 7), (2, "n", 1)]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
