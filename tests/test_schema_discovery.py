"""Schemas and references found from rows equal those found value by value."""

from itertools import combinations

import pytest

from tarmac.operators import schema_design, set_counts
from tarmac.plans import schema_discovery as sd
from tarmac.plans.normalization_job import wide_table
from tarmac.plans.store_reports import STORED_TABLES
from tarmac.tables import read_table


def _split(rows, columns, max_lhs):
    """Parts of a table by their rows, found by trying every set."""
    rows = {tuple(sorted(r.items(), key=lambda x: x[0])) for r in rows}
    rows = [dict(r) for r in rows]
    distinct = lambda cols: len({tuple(r[c] for c in cols) for r in rows})
    for size in range(1, max_lhs + 1):
        for s in combinations(sorted(columns), size):
            if distinct(s) < len(rows):
                moved = [c for c in columns if c not in s and distinct((*s, c)) == distinct(s)]
                if moved:
                    cut = lambda cols: _split([{c: r[c] for c in cols} for r in rows], cols, max_lhs)
                    return cut([*s, *moved]) | cut([c for c in columns if c not in moved])
    return {(",".join(sorted(columns)), len(rows))}


@pytest.mark.parametrize("folder,max_lhs", [("sf0.001", 2), ("odd", 1)])
def test_schema_equals_brute_force(spark, data_root, store, folder, max_lhs):
    d = f"{data_root}/{folder}"
    wide = wide_table(spark, d)
    got = sd.design_schema(spark, d, max_lhs, store)
    assert {tuple(r) for r in got.collect()} == _split([r.asDict() for r in wide.collect()], wide.columns, max_lhs)
    assert store.read("part_1").count() > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_references_equal_brute_force(spark, data_root, folder):
    d, columns = f"{data_root}/{folder}", {}
    for name in STORED_TABLES:
        df = read_table(spark, d, name)
        rows = (df.dropDuplicates(["passenger_id"]) if name == "bookings" else df).collect()
        for f in df.schema.fields:
            columns[name, f.name] = (f.dataType, [r[f.name] for r in rows])
    want = set()
    for one, (kind, values) in columns.items():
        own = {v for v in values if v is not None}
        for ref, (ref_kind, keys) in columns.items():
            if ref[0] != one[0] and kind == ref_kind and None not in keys and len(set(keys)) == len(keys) and own & set(keys):
                gone = own - set(keys)
                want.add((*one, *ref, len(own), len(gone), sum(v in gone for v in values), not gone))
    assert {tuple(r) for r in sd.foreign_key_discovery(spark, d).collect()} == want and want


def test_splitting_counts_nothing_beyond_the_dependencies(spark):
    df = spark.createDataFrame([(i, i // 3, i // 3 % 4, i % 2) for i in range(60)], "id int, a int, b int, c int")
    counts = set_counts.SetCounts(df)
    set_counts.minimal_dependencies(counts, 2)
    known = set(counts._known)
    parts = {tuple(sorted(p.columns)) for p in schema_design.design(counts).leaves()}
    assert parts == {("a", "b"), ("a", "c", "id")} and set(counts._known) == known
