"""Dense positions from range chunks equal a plain window's row numbers."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tarmac.operators.ordering import dense_ids, positions


def test_positions_match_window(spark):
    # One hot group with most rows, plus many small ones and unknown times.
    rows = [(0 if i % 3 else i % 17, i, None if i % 11 == 0 else i % 50, i % 4) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, id long, t int, v int")
    order = [F.col("t").asc_nulls_first(), F.col("id").asc()]
    got = positions(df, order, "pos", group=["g"], running={"before": F.col("v")}, partitions=6)
    w = Window.partitionBy("g").orderBy(*order)
    want = df.select("id", F.row_number().over(w).alias("pos"),
                     F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                F.lit(0)).alias("before"))
    a = sorted(map(tuple, got.select("id", "pos", "before").collect()))
    b = sorted(map(tuple, want.collect()))
    assert a == b


def test_dense_ids_are_one_to_n(spark):
    df = spark.range(500).select((F.col("id") * 7 % 500).alias("k"))
    ids = dense_ids(df, ["k"], "n", partitions=5)
    assert sorted((r["k"], r["n"]) for r in ids.collect()) == [(k, k + 1) for k in range(500)]


def test_dense_ids_of_uneven_and_empty_ranges(spark):
    # two thirds of the rows share their first key, so ranges differ in size
    df = spark.range(900).select(F.when(F.col("id") % 3 > 0, 5).otherwise(F.col("id")).alias("k"), "id")
    ids = dense_ids(df, [F.col("k").desc(), "id"], "n", partitions=7)
    want = df.orderBy(F.col("k").desc(), "id").collect()
    assert [(r.k, r.id) for r in ids.orderBy("n").collect()] == [tuple(r) for r in want]
    assert [r.n for r in ids.orderBy("n").collect()] == list(range(1, 901))
    assert dense_ids(df.where("id < 0"), ["k"], "n").collect() == []


def test_dense_ids_shuffle_once(spark):
    ids = dense_ids(spark.range(100), ["id"], "n", partitions=3)
    plan = ids._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Exchange" not in plan and "Join" not in plan
