"""Join helpers for keys that are often null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_nullable(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON ``left_key = right_key``, where ``left_key`` is often null.

    A null key never matches, yet a shuffle join hashes every null-key row to
    the same task, so a column that is null for a third of the rows makes one
    task do a third of the work.  Such rows are dealt out by a hash of their values
    instead; should it equal a key, the second condition still keeps them apart.
    """
    kind = left.schema[left_key].dataType
    dealt = F.coalesce(F.col(left_key), F.xxhash64(*left.columns).cast(kind))
    joined = left.withColumn("_dealt", dealt).join(
        right, (F.col("_dealt") == F.col(right_key)) & F.col(left_key).isNotNull(), "left")
    return joined.drop("_dealt")
