"""Functional dependencies, closures and keys measured on the rows.

A column set X *determines* a column A when no two rows agree on X and
differ in A; null is an ordinary value that equals null, as in ``groupBy``.

Many column sets are tested in one pass: every row is emitted once per set
with the set's values as a grouping key, and each group records, per
column, whether the column is constant in it:
``count(c) = 0 OR (count(c) = count(*) AND min(c) <=> max(c))``, where a
text or other variable-width column is compared through two independent
hashes of its value (96 bits) so that every buffer is fixed-width and the
pass stays a hash aggregate.  All of these aggregates combine map-side, so a group that holds a third of
the table (for instance every free seat's null booking fields) is reduced
before its shuffle instead of being gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.set_counts import SetCounts, minimal_dependencies, minimal_keys, repeating_dependencies

FD = tuple[tuple[str, ...], tuple[str, ...]]


def names(cols: Iterable[str]) -> str:
    """Column names sorted and comma-joined, the form used in every report."""
    return ",".join(sorted(cols))


def _text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _labels(values: Sequence[str]) -> Column:
    """Literal array of strings, written as one SQL expression so that
    building it costs one call however many values there are."""
    return F.expr("array(" + ", ".join(_text(v) for v in values) + ")")


def _catalog(sets: Sequence[Sequence[str]], pos: dict[str, int], width: int, blank: int) -> Column:
    """Literal array of (``_sid``, ``_i0`` .. ``_i<width-1>``) column positions,
    one struct per set, padded with ``blank``; one SQL expression however
    many sets there are."""
    items = []
    for i, st in enumerate(sets):
        fields = [f"'_sid', {i}"] + [f"'_i{j}', {pos[st[j]] if j < len(st) else blank}"
                                     for j in range(width)]
        items.append("named_struct(" + ", ".join(fields) + ")")
    return F.expr("array(" + ", ".join(items) + ")")


def _key(cols: Sequence[str]) -> Column:
    """Grouping key of a column set: its values as text (injective per column)."""
    return F.array(*[F.col(c).cast("string") for c in cols])


_FIXED = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def _checked(df: DataFrame, columns: Sequence[str]) -> tuple[dict[str, Column], list[Column]]:
    """Columns to carry per emitted row, and per group whether each is constant.

    Fixed-width values are carried as they are; any other value travels as
    two hashes computed once per input row (null kept as null), so the
    emitted rows and the aggregate buffers are fixed-width.
    """
    carried, flags = {}, []
    for i, c in enumerate(columns):
        dtype = df.schema[c].dataType
        v = F.col(c)
        a = F.col(f"_v{i}")
        if isinstance(dtype, _FIXED) and not isinstance(dtype, T.DecimalType):
            carried[f"_v{i}"] = v
            same = F.min(a).eqNullSafe(F.max(a))
        else:
            carried[f"_v{i}"] = F.when(v.isNotNull(), F.xxhash64(v))
            carried[f"_w{i}"] = F.when(v.isNotNull(), F.hash(v))
            b = F.col(f"_w{i}")
            same = (F.min(a) == F.max(a)) & (F.min(b) == F.max(b))
        flags.append(((F.count(a) == 0) | ((F.count(a) == F.count(F.lit(1))) & same)).alias(f"_c{i}"))
    return carried, flags


def group_stats(df: DataFrame, sets: Sequence[Sequence[str]], columns: Sequence[str]) -> DataFrame:
    """One row per (set index ``_sid``, distinct value combination of that set).

    ``_c<i>`` tells whether ``columns[i]`` is constant within the group;
    ``_n`` is the group's row count.

    A single set is grouped on its own columns.  Many sets are tested in one
    pass that emits each row once per set, keyed by a 96-bit fingerprint of
    the set's values (xxhash64 and murmur3 of per-column hashes).  Two
    different value combinations share a fingerprint with probability about
    rows^2 / 2^97, about six in a million for a trillion rows.  The sets
    travel as a literal array of column positions, so the generated code does
    not grow with their number.
    """
    sets = [list(s) for s in sets]
    carried, flags = _checked(df, columns)
    if len(sets) == 1:
        keyed = df.select(F.lit(0).alias("_sid"), F.struct(*sets[0]).alias("_k"),
                          *[e.alias(n) for n, e in carried.items()])
    else:
        key_cols = sorted({c for s in sets for c in s})
        pos = {c: i + 1 for i, c in enumerate(key_cols)}
        width = max(len(s) for s in sets)
        blank = len(key_cols) + 1
        catalog = _catalog(sets, pos, width, blank)
        h1 = F.array(*[F.xxhash64(c) for c in key_cols], F.lit(0).cast("long"))
        h2 = F.array(*[F.hash(c) for c in key_cols], F.lit(0))
        picked = [F.col(f"_e._i{j}") for j in range(width)]
        keyed = (df.select(h1.alias("_h1"), h2.alias("_h2"), F.explode(catalog).alias("_e"),
                                    *[e.alias(n) for n, e in carried.items()])
                 .select(F.col("_e._sid").alias("_sid"),
                         F.struct(F.xxhash64(*[F.element_at("_h1", i) for i in picked]).alias("a"),
                                  F.hash(*[F.element_at("_h2", i) for i in picked]).alias("b")).alias("_k"),
                         *carried))
    return keyed.groupBy("_sid", "_k").agg(F.count(F.lit(1)).alias("_n"), *flags)


def set_group_counts(df: DataFrame, sets: Sequence[Sequence[str]]) -> dict[int, tuple[int, int]]:
    """For each set: (distinct value combinations, largest combination count)."""
    stats = group_stats(df, sets, [])
    rows = stats.groupBy("_sid").agg(F.count(F.lit(1)).alias("g"), F.max("_n").alias("m")).collect()
    return {r["_sid"]: (r["g"], r["m"]) for r in rows}


def determined_columns(df: DataFrame, sets: Sequence[Sequence[str]],
                       columns: Sequence[str] | None = None) -> DataFrame:
    """(``_sid``, column_name) for every column that set ``_sid`` determines."""
    columns = list(columns or df.columns)
    stats = group_stats(df, sets, columns)
    flags = stats.groupBy("_sid").agg(
        *[F.bool_and(f"_c{i}").alias(f"_a{i}") for i in range(len(columns))])
    pairs = flags.select("_sid", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_a{i}").alias("ok"))
        for i, c in enumerate(columns)])).alias("p"))
    return pairs.where("p.ok").select("_sid", "p.column_name")


def validate_fds(df: DataFrame, fds: Sequence[FD]) -> DataFrame:
    """Test each FD on the rows: lhs, rhs, groups, violating_groups, holds.

    Both sides travel as fingerprints of 96 bits, so that a group takes the same little
    memory however many columns there are.
    """
    asked = list({(names(lhs), names(rhs)): (lhs, rhs) for lhs, rhs in fds}.items())

    def prints(columns: Iterable[str], a: str, b: str) -> list[Column]:
        cells = [x for c in sorted(columns) for x in (F.col(c), F.col(c).isNull())]
        return [F.xxhash64(*cells).alias(a), F.hash(*cells).alias(b)]

    sides = df.select(F.explode(F.array(*[F.struct(F.lit(i).alias("fd"), *prints(lhs, "a", "b"), *prints(rhs, "c", "d"))
                                          for i, (_, (lhs, rhs)) in enumerate(asked)])).alias("s")).select("s.*")
    same = (F.min("c") == F.max("c")) & (F.min("d") == F.max("d"))
    found = sides.groupBy("fd", "a", "b").agg(same.alias("ok")).groupBy("fd").agg(
        F.count("*").alias("groups"), F.count_if(~F.col("ok")).alias("violating_groups"))
    # an empty table has no groups, but every dependency holds on it
    labels = df.sparkSession.createDataFrame([(i, *label) for i, (label, _) in enumerate(asked)], "fd int, lhs string, rhs string")
    count = lambda c: F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
    return (labels.join(found, "fd", "left")
            .select("lhs", "rhs", count("groups"), count("violating_groups"))
            .withColumn("holds", F.col("violating_groups") == 0))


def attribute_closure(df: DataFrame, attr_sets: Sequence[Sequence[str]]) -> DataFrame:
    """For each set X: every column X determines (X included), as (attrs, column_name)."""
    sets = [sorted(s) for s in attr_sets]
    det = determined_columns(df, sets)
    labels = F.element_at(_labels([names(s) for s in sets]), F.col("_sid") + 1)
    return det.select(labels.alias("attrs"), "column_name")


def partial_dependencies(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """(S, A): S a proper non-empty subset of ``key`` determining a column A outside it."""
    key = sorted(key)
    subsets = [list(s) for size in range(1, len(key)) for s in combinations(key, size)]
    if not subsets:
        return df.sparkSession.createDataFrame([], "lhs string, rhs string")
    outside = [c for c in df.columns if c not in key]
    det = determined_columns(df, subsets, outside)
    labels = F.element_at(_labels([names(s) for s in subsets]), F.col("_sid") + 1)
    return det.select(labels.alias("lhs"), F.col("column_name").alias("rhs"))


def transitive_dependencies(df: DataFrame, key: Sequence[str], fds: Sequence[FD]) -> DataFrame:
    """Declared X -> A holding on the rows with X not within the key, A outside
    the key and X, and X repeated in some rows (not unique)."""
    key, asked = set(key), {}
    for lhs, rhs in fds:
        if not set(lhs) <= key:
            asked.setdefault(tuple(sorted(lhs)), set()).update(set(rhs) - key - set(lhs))
    found = repeating_dependencies(SetCounts(df), asked) if any(asked.values()) else {}
    return df.sparkSession.createDataFrame([(names(lhs), a) for lhs, rhs in found.items() for a in sorted(rhs)], "lhs string, rhs string")


def candidate_keys(df: DataFrame, max_size: int = 3, counts: SetCounts | None = None) -> DataFrame:
    """All minimal column sets of up to ``max_size`` columns that identify every row."""
    keys = minimal_keys(counts or SetCounts(df), max_size)
    return df.sparkSession.createDataFrame([(names(k), len(k)) for k in keys], "key_columns string, size int")


def fd_discovery(df: DataFrame, max_lhs: int = 2, counts: SetCounts | None = None) -> DataFrame:
    """All minimal FDs X -> A with 1 to ``max_lhs`` columns on the left."""
    found = minimal_dependencies(counts or SetCounts(df), max_lhs)
    return df.sparkSession.createDataFrame([(names(lhs), a) for lhs, rhs in found.items() for a in sorted(rhs)], "lhs string, rhs string")


def fd_error(df: DataFrame, fds: Sequence[FD]) -> DataFrame:
    """Share of rows to delete so that each FD holds (null equals null).

    Per left-side group the most common right-side combination is kept and
    the rest counted; computed exactly with combinable aggregates.
    """
    n = df.count()
    if n == 0:
        return df.sparkSession.createDataFrame(
            [(names(l), names(r), 0.0) for l, r in fds], "lhs string, rhs string, est_error double")
    exploded = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("fid"), _key(sorted(l)).alias("lk"), _key(sorted(r)).alias("rk"))
        for i, (l, r) in enumerate(fds)])).alias("e")).select("e.*")
    kept = (exploded.groupBy("fid", "lk", "rk").count()
            .groupBy("fid", "lk").agg(F.max("count").alias("m"))
            .groupBy("fid").agg(F.sum("m").alias("kept")))
    labels = F.array(*[F.struct(F.lit(names(l)).alias("lhs"), F.lit(names(r)).alias("rhs"))
                       for l, r in fds])
    return kept.select(F.element_at(labels, F.col("fid") + 1).alias("f"),
                       (F.lit(1.0) - F.col("kept") / F.lit(n)).alias("est_error")).select(
        "f.lhs", "f.rhs", "est_error")
