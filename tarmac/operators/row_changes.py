"""INSERT, MERGE, UPDATE and DELETE as DataFrame rewrites.

Parquet tables cannot be changed in place, so each change returns the new
rows; callers write them as a new version of the table
(:class:`tarmac.sources.store.TableStore`).  Conditions follow SQL: a row
whose condition is null is neither updated nor deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def append_rows(target: DataFrame, rows: DataFrame, defaults: dict[str, object] | None = None) -> DataFrame:
    """Add all ``rows`` (INSERT).  Columns that they lack take their default, else null."""
    defaults = defaults or {}
    return target.unionByName(rows.select(*[
        (F.col(f.name) if f.name in rows.columns else F.lit(defaults.get(f.name))).cast(f.dataType).alias(f.name)
        for f in target.schema.fields]))


def insert_rows(target: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``rows`` whose key is not yet in ``target`` (INSERT IGNORE).

    Rows repeated within ``rows`` enter once; the target keeps its own row
    for a key present on both sides.
    """
    key = list(key)
    fresh = rows.select(*target.columns).dropDuplicates(key).join(
        target.select(*key), key, "left_anti")
    return target.unionByName(fresh)


def upsert_rows(target: DataFrame, incoming: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Merge ``incoming`` into ``target`` by ``key``.

    The newest incoming row per key (largest ``version``) replaces the
    target row when its version is later or equal, else the target row
    stays; new keys are inserted.  Merging the same rows again is a no-op.
    """
    key = list(key)
    cols = target.columns
    latest = (incoming.select(*cols)
              .groupBy(*key)
              .agg(F.max_by(F.struct(*[c for c in cols if c not in key]), F.col(version)).alias("_row"))
              .select(*key, "_row.*"))
    t = target.select(*key, F.col(version).alias("_tv"))
    winners = (latest.join(t, key, "left")
               .where(F.col("_tv").isNull() | (F.col(version) >= F.col("_tv")))
               .drop("_tv"))
    kept = target.join(winners.select(*key), key, "left_anti")
    return kept.unionByName(winners.select(*cols))


def update_rows(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set ``assignments`` on rows where ``condition`` is true; others are unchanged."""
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({name: F.when(hit, value).otherwise(F.col(name))
                           for name, value in assignments.items()})


def delete_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; a null condition keeps the row."""
    return df.where(~F.coalesce(condition, F.lit(False)))
