"""Find a normalized schema, and the links between tables, from rows alone."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.set_counts import SetCounts, determined, minimal_dependencies


@dataclass(frozen=True)
class Part:
    """A part of a table: its columns and, if it was split, on which columns and into what."""

    columns: frozenset[str]
    on: tuple[str, ...] = ()
    split: tuple["Part", "Part"] | None = None

    def leaves(self) -> list["Part"]:
        return [x for part in self.split for x in part.leaves()] if self.split else [self]

    def joined(self, read: Callable[["Part"], DataFrame]) -> DataFrame:
        """The distinct rows of the part, from the tables that its leaves became; null joins null."""
        if not self.split:
            return read(self)
        left, right = (part.joined(read) for part in self.split)
        right = right.withColumnsRenamed({c: f"_{c}" for c in self.on})
        same = F.lit(True)
        for c in self.on:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        return left.join(right, same).drop(*[f"_{c}" for c in self.on])


def design(counts: SetCounts, max_lhs: int = 2) -> Part:
    """Split a table until no column set of up to ``max_lhs`` that repeats determines another column.

    A part is split on its smallest such set, by name the first: into that set with all that it
    determines, and the rest with the set.  What determines what is the same in every part, so
    the dependencies are looked for once.  They also tell which sets repeat: those that leave
    some column of the part open.
    """
    dependencies = minimal_dependencies(counts, max_lhs)

    def split(columns: frozenset[str]) -> Part:
        for size in range(1, max_lhs + 1):
            for s in combinations(sorted(columns), size):
                others = columns - set(s)
                moved = determined(dependencies, s) & others
                if moved and moved < others:
                    return Part(columns, s, (split(frozenset(moved | set(s))), split(columns - moved)))
        return Part(columns)

    return split(frozenset(counts.columns))


def foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Columns whose values occur in a key column of the same type in another table.

    A key column has no null and no repeated value.  Each column's distinct values are
    counted once and meet by value: a value brings together no more rows than there are
    columns, however often it occurs.  Long values travel as digests of 160 bits.

    Columns: table_name, column_name, ref_table, ref_column, distinct_values, missing_values,
    missing_rows, holds.
    """
    names, values = [], None
    for table, df in tables.items():
        cells = []
        for field in df.schema.fields:
            text = F.col(f"`{field.name}`").cast("string")
            cells.append(F.struct(F.lit(len(names)).alias("c"), F.lit(field.dataType.simpleString()).alias("type"),
                                  F.when(F.length(text) > 40, F.sha1(text)).otherwise(text).alias("value")))
            names.append((table, field.name))
        found = df.select(F.explode(F.array(*cells)).alias("x")).select("x.*").groupBy("c", "type", "value").agg(F.count("*").alias("n"))
        values = found if values is None else values.union(found)
    values = values.checkpoint()
    columns = values.groupBy("c").agg(F.count("value").alias("distinct_values"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("rows"),
                                      (F.bool_and(F.col("n") == 1) & (F.count("value") == F.count("*"))).alias("key")).collect()
    keys = [r["c"] for r in columns if r["key"]]
    own = F.col("one.c")
    table_of = F.lit([list(tables).index(t) for t, _ in names])
    pairs = (values.where("value IS NOT NULL").groupBy("type", "value").agg(F.collect_list(F.struct("c", "n")).alias("all"))
             .where(F.size("all") > 1)
             .select("all", F.explode("all").alias("one"))
             .select(own.alias("c"), F.col("one.n").alias("n"), F.explode(F.filter(
                 F.col("all.c"), lambda c: c.isin(keys) & (F.get(table_of, c) != F.get(table_of, own)))).alias("ref"))
             .groupBy("c", "ref").agg(F.count("*").alias("met"), F.sum("n").alias("met_rows")).collect())
    total = {r["c"]: r for r in columns}
    rows = [(*names[p["c"]], *names[p["ref"]], total[p["c"]]["distinct_values"], total[p["c"]]["distinct_values"] - p["met"],
             total[p["c"]]["rows"] - p["met_rows"], total[p["c"]]["distinct_values"] == p["met"]) for p in pairs]
    return values.sparkSession.createDataFrame(
        rows, "table_name string, column_name string, ref_table string, ref_column string, distinct_values bigint, "
              "missing_values bigint, missing_rows bigint, holds boolean")
