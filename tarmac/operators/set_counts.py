"""Distinct value combinations of many column sets, counted together.

A column set X determines a column A exactly if X has as many distinct combinations as X
with A, and is a key if it has as many as the table has rows.  So counts decide keys,
dependencies and splits alike, and each set is counted once however many ask for it.

Every value is hashed once.  A pass sends one fingerprint per row and set, which combine
before the shuffle.  Two different combinations share a fingerprint (96 bits) with a
probability of about rows^2 / 2^97, about six in a million for a trillion rows.

A row that holds a value of its own in one column is a combination of its own in every set
with that column.  So sets with a column of few repeated values are counted over the rows
that repeat one.

Most sets need no pass: two rows that agree on X and differ in A rule out that X determines
A.  Such pairs come from a sample of bounded size, made of rows that share a value in some
column.  It only ever rules sets out; what is left is counted over all rows.

Null equals null.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import ensure_checkpoint_dir

#: Rows sampled per column, which hold all rows of some values, and most rows in all.
SAMPLE_ROWS, SAMPLE_MOST = 8_000, 150_000
PARTS = 1 << 30
#: Repeated values are looked up in every task up to this number, and counted apart up to this share of the rows.
SMALL, FEW = 500_000, 0.2


class SetCounts:
    """Counts over the rows of ``df``, which are hashed and stored once."""

    def __init__(self, df: DataFrame):
        ensure_checkpoint_dir(df.sparkSession)
        self.columns = sorted(df.columns)
        self._place = {c: i for i, c in enumerate(self.columns)}
        self.hashed = df.select(F.array(*[F.xxhash64(F.col(f"`{c}`"), F.col(f"`{c}`").isNull()) for c in self.columns]).alias("h"),
                                F.array(*[F.hash(F.col(f"`{c}`"), F.col(f"`{c}`").isNull()) for c in self.columns]).alias("g")).checkpoint()
        self._known: dict[frozenset[str], int] = {}
        self._repeating: dict[str, DataFrame] = {}

    @cached_property
    def rows(self) -> int:
        return self.hashed.count()

    @cached_property
    def unique(self) -> dict[str, int]:
        """By column: how many rows hold a value that no other row holds."""
        values = self.hashed.select(F.posexplode(F.arrays_zip("h", "g")).alias("set", "v")).select("set", "v.h", "v.g")
        found = {r["set"]: r for r in values.groupBy("set", "h", "g").count().groupBy("set").agg(
            F.count("*").alias("all"), F.count_if(F.col("count") == 1).alias("once")).collect()}
        self._known |= {frozenset([c]): found[i]["all"] if found else 0 for i, c in enumerate(self.columns)}
        return {c: found[i]["once"] if found else 0 for i, c in enumerate(self.columns)}

    def _prints(self, hashed: DataFrame, sets: Sequence[Iterable[str]]) -> DataFrame:
        """A fingerprint (``a``, ``b``) per row and set."""
        # the sets travel as text, so that the plan does not grow with their number
        places = F.from_json(F.lit(str([sorted(self._place[c] for c in s) for s in sets])), "array<array<int>>")
        pick = lambda hashes: F.transform("places", lambda i: F.get(hashes, i))
        return (hashed.select("h", "g", F.posexplode(places).alias("set", "places"))
                .select("set", F.xxhash64(pick("h")).alias("a"), F.hash(pick("g")).alias("b")))

    def _repeated(self, column: str) -> DataFrame:
        """The rows whose value in ``column`` other rows hold too."""
        if column not in self._repeating:
            i = F.lit(self._place[column])
            key = [F.get("h", i).alias("_h"), F.get("g", i).alias("_g")]
            values = self.hashed.select(*key).groupBy("_h", "_g").count().where("count > 1").drop("count").checkpoint()
            values = F.broadcast(values) if values.count() <= SMALL else values
            self._repeating[column] = self.hashed.select("*", *key).join(values, ["_h", "_g"], "left_semi").select("h", "g").checkpoint()
        return self._repeating[column]

    def count(self, sets: Iterable[Iterable[str]]) -> list[int]:
        """Distinct combinations of each set, in one pass for all that are not known yet."""
        sets = [frozenset(s) for s in sets]
        unique, by = self.unique, defaultdict(list)
        for s in sorted({s for s in sets if s not in self._known}, key=sorted):
            most = max(s, key=lambda c: (unique[c], c))
            by[most if self.rows - unique[most] <= FEW * self.rows else None].append(s)
        for column, new in by.items():
            prints = self._prints(self._repeated(column) if column else self.hashed, new)
            found = dict(prints.distinct().groupBy("set").count().collect())
            self._known |= {s: found.get(i, 0) + (unique[column] if column else 0) for i, s in enumerate(new)}
        return [self._known[s] for s in sets]

    @cached_property
    def _sample(self) -> np.ndarray:
        """Hashed rows: per column all rows of some values, and some rows of all."""
        null = F.xxhash64(F.lit(None), F.lit(True))
        share = int(min(1.0, SAMPLE_ROWS / max(self.rows, 1)) * PARTS) + 1

        def chosen(value: Column) -> Column:
            return F.pmod(value, F.lit(PARTS)) < share

        wanted = chosen(F.xxhash64("h"))
        for i in range(len(self.columns)):
            value = F.get("h", F.lit(i))
            wanted = wanted | (chosen(value) & (value != null))
        table = self.hashed.where(wanted).select("h").limit(SAMPLE_MOST).toArrow()
        h = np.concatenate([c.flatten().to_numpy() for c in table["h"].chunks]) if len(table) else np.zeros(0, np.int64)
        return h.reshape(-1, len(self.columns))

    @cached_property
    def _weights(self) -> np.ndarray:
        return np.random.default_rng(1).integers(1, 1 << 63, len(self.columns), np.int64)

    def _agreeing(self, columns: Sequence[str]) -> np.ndarray:
        """Which columns agree (a row each) in the known pairs of sampled rows that agree on ``columns``."""
        return self._agreements[self._agreements[:, [self._place[c] for c in columns]].all(axis=1)]

    def _look(self, columns: Sequence[str]) -> None:
        """Add the pairs of sampled rows that agree on ``columns``."""
        places = [self._place[c] for c in columns]
        key = self._sample[:, places] @ self._weights[places]
        order = np.argsort(key)
        near = np.flatnonzero(key[order[1:]] == key[order[:-1]])
        pairs = self._sample[order[near + 1]] == self._sample[order[near]]
        self._agreements = np.unique(np.concatenate([self._agreements, pairs]), axis=0)

    @cached_property
    def _agreements(self) -> np.ndarray:
        return np.zeros((0, len(self.columns)), bool)

    def may_determine(self, columns: Sequence[str], but: Iterable[str] = ()) -> set[str]:
        """Other columns, without ``but``, in which no sampled rows that agree on ``columns`` differ."""
        def left() -> set[str]:
            return {c for c, same in zip(self.columns, self._agreeing(columns).all(axis=0)) if same} - {*columns, *but}

        if left():
            self._look(columns)
        return left()

    def may_be_key(self, columns: Sequence[str]) -> bool:
        """Whether all sampled rows differ on ``columns``."""
        if not len(self._agreeing(columns)):
            self._look(columns)
        return not len(self._agreeing(columns))


def minimal_keys(counts: SetCounts, max_size: int) -> list[tuple[str, ...]]:
    """Column sets of up to ``max_size`` that identify every row, without any that holds another."""
    keys: list[tuple[str, ...]] = []
    if not counts.rows or counts.count([counts.columns])[0] < counts.rows:
        return keys
    for size in range(1, max_size + 1):
        open_ = [s for s in combinations(counts.columns, size)
                 if not any(set(k) <= set(s) for k in keys) and counts.may_be_key(s)]
        keys += [s for s, n in zip(open_, counts.count(open_)) if n == counts.rows]
    return keys


def dependent(counts: SetCounts, asked: dict[tuple[str, ...], set[str]]) -> dict[tuple[str, ...], set[str]]:
    """By column set: which of the columns asked for it determines, if any."""
    asked = {s: rest for s, columns in asked.items() if (rest := counts.may_determine(s, set(counts.columns) - columns))}
    sets = list(asked)
    alone, together = counts.count(sets), counts.count([*s, *asked[s]] for s in sets)
    found = {s: asked[s] for s, a, b in zip(sets, alone, together) if a == b}
    # where not all columns are determined, each is asked for by itself
    single = [(s, a, c) for s, a, b in zip(sets, alone, together) if a != b for c in asked[s]]
    for (s, a, c), n in zip(single, counts.count([*s, c] for s, _, c in single)):
        if n == a:
            found.setdefault(s, set()).add(c)
    return found


def repeating_dependencies(counts: SetCounts, asked: dict[tuple[str, ...], set[str]]) -> dict[tuple[str, ...], set[str]]:
    """What :func:`dependent` finds for the sets that do not identify every row."""
    found = dependent(counts, asked)
    return {s: rhs for (s, rhs), n in zip(found.items(), counts.count(found)) if n < counts.rows}


def minimal_dependencies(counts: SetCounts, max_lhs: int) -> dict[tuple[str, ...], set[str]]:
    """By column set of up to ``max_lhs``: the columns that it determines and no part of it does."""
    found: dict[tuple[str, ...], set[str]] = {}
    for size in range(1, max_lhs + 1):
        found |= dependent(counts, {s: set(counts.columns) - determined(found, s) for s in combinations(counts.columns, size)})
    return found


def determined(dependencies: dict[tuple[str, ...], set[str]], columns: Iterable[str]) -> set[str]:
    """What ``columns`` and their parts determine by the dependencies, at one step."""
    columns = set(columns)
    return {c for lhs, rhs in dependencies.items() if columns.issuperset(lhs) for c in rhs}
