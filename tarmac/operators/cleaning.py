"""Row filters for incomplete records and an ordered preview."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every column is null or an empty string."""
    present = None
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        filled = c.isNotNull() & (c != "") if isinstance(field.dataType, T.StringType) else c.isNotNull()
        present = filled if present is None else present | filled
    return df.where(F.coalesce(present, F.lit(False)))


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where none of ``columns`` is null; repeated rows stay repeated."""
    return df.dropna(how="any", subset=list(columns))


def preview(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order: a per-task top-n and one merge."""
    return df.orderBy(*order_by).limit(n)
