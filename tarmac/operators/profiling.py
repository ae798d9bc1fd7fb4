"""Table profiles: shape, types, null counts and approximate statistics.

Every statistic here is one combinable aggregate over the table, so a
profile costs one scan and a shuffle of one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile(df: DataFrame) -> DataFrame:
    """One row per column: position, column_name, data_type, row_count,
    null_count and column_count."""
    cols = df.columns
    stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_null{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col(f"_null{i}").alias("null_count"))
               for i, c in enumerate(cols)]
    return stats.select("_rows", F.explode(F.array(*entries)).alias("e")).select(
        F.col("e.position").cast("int").alias("position"), "e.column_name", "e.data_type",
        F.col("_rows").alias("row_count"), F.col("e.null_count").alias("null_count"),
        F.lit(len(cols)).cast("int").alias("column_count"))


def approx_distinct(df: DataFrame, columns: Sequence[str] | None = None, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog sketch estimate of distinct non-null values per column.

    With ``lg_config_k`` = 14 the relative standard error is about 0.8%;
    small cardinalities are counted exactly by the sketch's list mode.  The
    sketches merge map-side, so one scan and one tiny shuffle suffice.
    Types the sketch does not take directly are hashed through their text.
    """
    columns = list(columns or df.columns)
    kinds = dict(df.dtypes)

    def value(c):
        col = F.col(f"`{c}`")
        return col if kinds[c] in ("string", "bigint", "int", "binary") else col.cast("string")

    est = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(value(c), lg_config_k)).alias(f"_d{i}")
                   for i, c in enumerate(columns)])
    return est.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").cast("bigint").alias("approx_distinct"))
        for i, c in enumerate(columns)])).alias("e")).select("e.*")


def approx_quantiles(df: DataFrame, group: str, value: str, quantiles: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Per group, approximate quantiles of ``value`` (rank error about 1/accuracy)."""
    qs = [float(q) for q in quantiles]
    est = df.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.percentile_approx(value, qs, accuracy).alias("_v"))
    return est.select(group, F.posexplode("_v").alias("_i", value)).select(
        group, F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), value)


def heavy_hitters(df: DataFrame, keys: Sequence[str], share: float) -> DataFrame:
    """Key combinations holding more than ``share`` of the rows, with their counts.

    Counting per key combines map-side, so even a key that holds a third of
    the rows costs one partial count per task.  Counts are exact, which is
    within any error bound asked of an estimate.
    """
    keys = list(keys)
    total = df.count()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") > F.lit(share * total)).select(*keys, "est_rows")
