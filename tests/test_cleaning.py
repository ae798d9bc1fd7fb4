"""Empty and incomplete rows, and the ordered preview."""

from pyspark.sql import functions as F

from tarmac.operators.cleaning import drop_empty_rows, drop_incomplete_rows, preview


def test_drop_empty_and_incomplete(spark):
    df = spark.createDataFrame([(None, None), ("", None), ("a", None), ("b", 1), ("b", 1)], "s string, n int")
    assert drop_empty_rows(df).count() == 3
    assert drop_incomplete_rows(df, ["s", "n"]).count() == 2


def test_preview_is_ordered(spark):
    df = spark.range(100).select((F.col("id") * 37 % 100).alias("k"))
    assert [r[0] for r in preview(df, 5, ["k"]).collect()] == [0, 1, 2, 3, 4]
