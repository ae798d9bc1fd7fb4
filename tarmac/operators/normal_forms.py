"""Normal-form audits and lossless decomposition, measured on the rows.

Textbook definitions are used: a column is *prime* when it belongs to some
candidate key; 2NF forbids a non-prime column that depends on part of a
key; 3NF forbids a dependency from a non-superkey to a non-prime column;
BCNF forbids any non-trivial dependency whose left side is not a superkey.
Only dependencies that the caller declares, and that hold on the rows, are
used to split a table, since a dependency found in data may be chance.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.dependencies import FD, names, validate_fds
from tarmac.operators.set_counts import SetCounts, dependent, repeating_dependencies


def check_1nf(df: DataFrame, delimiters: dict[str, str] | None = None) -> DataFrame:
    """Multi-valued cells per column: arrays or maps of size above one, or
    text holding the column's delimiter.  Nulls count as single values."""
    delimiters = dict(delimiters or {})
    aggs = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.ArrayType, T.MapType)):
            aggs.append(F.count_if(F.size(c) > 1).alias(field.name))
        elif field.name in delimiters and isinstance(field.dataType, T.StringType):
            aggs.append(F.count_if(c.contains(delimiters[field.name])).alias(field.name))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(field.name))
    counts = df.agg(*aggs)
    cols = df.columns
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias("multi_valued"))
        for c in cols])).alias("r")).select(
        "r.column_name", "r.multi_valued", (F.col("r.multi_valued") == 0).alias("atomic"))


def check_2nf(df: DataFrame, keys: Sequence[Sequence[str]], counts: SetCounts | None = None) -> DataFrame:
    """(key, proper subset S of the key, non-prime column A) with S -> A on the rows.

    ``redundant_rows`` is the row count minus the distinct combinations of S.
    """
    spark = df.sparkSession
    schema = "key_columns string, lhs string, rhs string, redundant_rows bigint"
    keys = [sorted(k) for k in keys]
    prime = {c for k in keys for c in k}
    non_prime = set(df.columns) - prime
    subsets = {s for k in keys for size in range(1, len(k)) for s in combinations(k, size)}
    if not subsets or not non_prime:
        return spark.createDataFrame([], schema)
    counts = counts or SetCounts(df)
    found = dependent(counts, {s: non_prime for s in sorted(subsets)}) if counts.rows else {}
    rows = [(names(k), names(s), column, counts.rows - n) for (s, rhs), n in zip(found.items(), counts.count(found))
            for column in sorted(rhs) for k in keys if set(s) < set(k)]
    return spark.createDataFrame(rows, schema)


def _holding_nonkey_fds(df: DataFrame, fds: Sequence[FD],
                        checked: Sequence[Row] | None = None) -> tuple[list[tuple[FD, int]], int]:
    """Declared FDs that hold on the rows, with their distinct left combinations."""
    n = df.count()
    if checked is None:
        checked = validate_fds(df, fds).collect()
    by_name = {(r["lhs"], r["rhs"]): r for r in checked}
    out = []
    for lhs, rhs in fds:
        r = by_name[(names(lhs), names(rhs))]
        if r["holds"]:
            out.append(((tuple(lhs), tuple(rhs)), r["groups"]))
    return out, n


def check_3nf(df: DataFrame, keys: Sequence[Sequence[str]], fds: Sequence[FD], counts: SetCounts | None = None) -> DataFrame:
    """Per left side X: non-prime columns A (not in X) with X -> A declared and
    holding on the rows, while X is not a superkey of the rows.

    Each declared right-side column is tested on its own, so one column
    that breaks the dependency does not hide the others.
    """
    prime = {c for k in keys for c in k}
    asked: dict[tuple[str, ...], set[str]] = {}
    for lhs, rhs in fds:
        asked.setdefault(tuple(sorted(lhs)), set()).update(set(rhs) - prime - set(lhs))
    found = repeating_dependencies(counts or SetCounts(df), asked) if any(asked.values()) else {}
    return df.sparkSession.createDataFrame([(names(lhs), names(rhs)) for lhs, rhs in found.items()], "lhs string, rhs_columns string")


def check_bcnf(df: DataFrame, fds: Sequence[FD], checked: Sequence[Row] | None = None) -> DataFrame:
    """Declared, holding, non-trivial FDs whose left side is not a superkey of the rows.

    ``checked`` may pass rows of :func:`validate_fds` for ``fds`` already collected.
    """
    spark = df.sparkSession
    holding, n = _holding_nonkey_fds(df, fds, checked)
    rows = [(names(lhs), names(rhs), groups, n) for (lhs, rhs), groups in holding
            if not set(rhs) <= set(lhs) and groups < n]
    return spark.createDataFrame(rows, "lhs string, rhs string, groups bigint, total_rows bigint")


def decompose(df: DataFrame, fds: Sequence[FD], counts: SetCounts | None = None) -> list[list[str]]:
    """Split ``df``'s columns without loss until no declared FD violates.

    A violating FD X -> Y (holding, X not a superkey of its part) splits
    the part into X plus Y and the part minus Y; X stays in both, so the
    parts rejoin on X.  FDs whose right side holds no other determinant go
    first.  A part keeps its distinct rows, so X is its superkey if both have as
    many distinct combinations.
    """
    counts = counts or SetCounts(df)
    sides = [(set(lhs), set(lhs) | set(rhs)) for lhs, rhs in fds]
    counts.count([df.columns, *(s for side in sides for s in side)])
    determinants = {c for lhs, _ in sides for c in lhs}
    holding = [(lhs, both - lhs) for lhs, both in sides if len(set(counts.count([lhs, both]))) == 1]
    holding.sort(key=lambda fd: bool(fd[1] & determinants))

    def violated(part: list[str]) -> tuple[set[str], set[str]] | None:
        """The first FD that applies within a part and leaves something outside its sides."""
        for lhs, rhs in holding:
            moved = rhs & set(part)
            if moved and lhs < set(part) - moved:
                a, b = counts.count([lhs, part])
                if a < b:
                    return lhs, moved
        return None

    parts, done = [list(df.columns)], []
    while parts:
        part = parts.pop(0)
        if found := violated(part):
            lhs, moved = found
            parts = [[c for c in part if c in lhs | moved], [c for c in part if c not in moved], *parts]
        else:
            done.append(part)
    return done


def decomposition_report(df: DataFrame, parts: Sequence[Sequence[str]], counts: SetCounts | None = None) -> DataFrame:
    """One row per part: its sorted columns and its number of distinct rows."""
    rows = zip(map(names, parts), (counts or SetCounts(df)).count(parts))
    return df.sparkSession.createDataFrame(list(rows), "columns string, rows bigint")
