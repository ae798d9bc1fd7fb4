"""Dependencies, keys, normal forms and decomposition on small hand-built tables."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tarmac.operators import dependencies as dep
from tarmac.operators import normal_forms as nf
from tarmac.operators import set_counts
from tarmac.plans import normalization_job as nj


def _teaching(spark):
    # In 3NF but not in BCNF: student, course -> teacher and teacher -> course.
    return spark.createDataFrame(
        [("s1", "c1", "t1"), ("s2", "c1", "t1"), ("s3", "c1", "t2"), ("s1", "c2", "t3")],
        "student string, course string, teacher string")


def test_validate_true_and_false_fds(spark):
    df = _teaching(spark)
    fds = [(("teacher",), ("course",)), (("course",), ("teacher",)),
           (("student", "course"), ("teacher",))]
    got = {(r["lhs"], r["rhs"]): (r["groups"], r["violating_groups"], r["holds"])
           for r in dep.validate_fds(df, fds).collect()}
    assert got[("teacher", "course")] == (3, 0, True)
    assert got[("course", "teacher")] == (2, 1, False)
    assert got[("course,student", "teacher")] == (4, 0, True)


def test_null_is_an_ordinary_value(spark):
    df = spark.createDataFrame([(None, 1), (None, 1), ("a", 2), ("a", None)], "k string, v int")
    got = dep.validate_fds(df, [(("k",), ("v",))]).first()
    assert (got["groups"], got["violating_groups"], got["holds"]) == (2, 1, False)
    closure = {r["column_name"] for r in dep.attribute_closure(df.where(F.col("k").isNull()), [["k"]]).collect()}
    assert closure == {"k", "v"}


def test_candidate_keys_and_fd_discovery(spark):
    df = _teaching(spark)
    keys = {r["key_columns"] for r in dep.candidate_keys(df).collect()}
    assert keys == {"course,student", "student,teacher"}
    fds = {(r["lhs"], r["rhs"]) for r in dep.fd_discovery(df).collect()}
    assert ("teacher", "course") in fds
    assert ("course,student", "teacher") in fds
    assert ("course", "teacher") not in fds


def test_no_key_when_rows_repeat(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "x int, y string")
    assert dep.candidate_keys(df).count() == 0


def test_many_sets_agree_with_single_set_tests(spark):
    rows = [(i % 7, i % 5, i % 3, i) for i in range(60)]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int")
    sets = [["a"], ["a", "b"], ["a", "b", "c"], ["d"]]
    together = dep.set_group_counts(df, sets)
    for i, s in enumerate(sets):
        assert together[i] == dep.set_group_counts(df, [s])[0]


def test_bcnf_flags_teacher_and_decomposition_rejoins(spark):
    df = _teaching(spark)
    fds = [(("student", "course"), ("teacher",)), (("teacher",), ("course",))]
    bcnf = {(r["lhs"], r["rhs"]) for r in nf.check_bcnf(df, fds).collect()}
    assert bcnf == {("teacher", "course")}
    keys = [["student", "course"], ["student", "teacher"]]
    assert nf.check_3nf(df, keys, fds).count() == 0
    parts = nf.decompose(df, fds)
    assert sorted(sorted(p) for p in parts) == [["course", "teacher"], ["student", "teacher"]]
    a, b = (df.select(*p).distinct() for p in parts)
    back = a.join(b, "teacher").select(*df.columns)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_partial_dependencies_and_2nf(spark):
    df = spark.createDataFrame(
        [(1, "x", "n1", 10), (1, "y", "n1", 20), (2, "x", "n2", 30)],
        "order_id int, item string, customer string, qty int")
    partial = {(r["lhs"], r["rhs"]) for r in dep.partial_dependencies(df, ["order_id", "item"]).collect()}
    assert ("order_id", "customer") in partial
    v = nf.check_2nf(df, [["order_id", "item"]]).collect()
    assert {(r["lhs"], r["rhs"], r["redundant_rows"]) for r in v} >= {("order_id", "customer", 1)}


def test_transitive_needs_a_repeated_determinant(spark):
    df = spark.createDataFrame([(1, "a", "A"), (2, "a", "A"), (3, "b", "B")], "id int, code string, name string")
    got = {(r["lhs"], r["rhs"]) for r in dep.transitive_dependencies(df, ["id"], [(("code",), ("name",))]).collect()}
    assert got == {("code", "name")}


def test_first_normal_form_counts_lists_and_delimiters(spark):
    df = spark.createDataFrame([(["a", "b"], "x, y"), (["c"], "z"), (None, None)],
                               "tags array<string>, address string")
    got = {r["column_name"]: (r["multi_valued"], r["atomic"])
           for r in nf.check_1nf(df, {"address": ","}).collect()}
    assert got == {"tags": (1, False), "address": (1, False)}


def test_fd_error_is_share_of_rows_to_delete(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c")], "k int, v string")
    got = dep.fd_error(df, [(("k",), ("v",))]).first()
    assert abs(got["est_error"] - 0.25) < 1e-9


def test_3nf_tests_each_declared_column(spark):
    # code -> name holds but code -> flag does not; the violation on name still shows.
    df = spark.createDataFrame([(1, "a", "A", True), (2, "a", "A", False), (3, "b", "B", True)],
                               "id int, code string, name string, flag boolean")
    got = {(r["lhs"], r["rhs_columns"]) for r in nf.check_3nf(df, [["id"]], [(("code",), ("name", "flag"))]).collect()}
    assert got == {("code", "name")}


def _determines_brute(rows, cols, lhs, rhs):
    seen = {}
    for r in rows:
        k = tuple(r[cols.index(c)] for c in lhs)
        v = r[cols.index(rhs)]
        if seen.setdefault(k, v) != v:
            return False
    return True


def test_determined_columns_match_brute_force_on_mixed_types(spark):
    import datetime
    from itertools import combinations
    day = datetime.date(2024, 1, 1)
    rows = []
    for i in range(80):
        rows.append((
            None if i % 9 == 0 else f"n{i % 6}",
            None if i % 11 == 0 else i % 4,
            (i % 5) / 2.0,
            day + datetime.timedelta(days=i % 3),
            f"n{i % 6}" if i % 13 else "",
            i % 2 == 0,
        ))
    rows += rows[:5]
    cols = ["s", "k", "x", "d", "t", "b"]
    df = spark.createDataFrame(rows, "s string, k int, x double, d date, t string, b boolean")
    sets = [[c] for c in cols] + [list(p) for p in combinations(cols, 2)]
    got = {(sid, r) for sid, r in
           ((row["_sid"], row["column_name"]) for row in dep.determined_columns(df, sets).collect())}
    for sid, lhs in enumerate(sets):
        for c in cols:
            assert ((sid, c) in got) == _determines_brute(rows, cols, lhs, c), (lhs, c)
    single = {row["column_name"] for row in dep.determined_columns(df, [["s"]]).collect()}
    assert single == {c for c in cols if _determines_brute(rows, cols, ["s"], c)}


def _brute_force(rows, cols):
    """Distinct combinations of every set of up to three columns, and of all."""
    sets = [s for size in (1, 2, 3) for s in combinations(sorted(cols), size)] + [tuple(sorted(cols))]
    return {frozenset(s): len({tuple(r[c] for c in s) for r in rows}) for s in sets}


@pytest.mark.parametrize("folder,sample", [("sf0.001", True), ("odd", True), ("odd", False)])
def test_keys_dependencies_and_parts_equal_brute_force(spark, data_root, folder, sample, monkeypatch):
    if not sample:  # all is counted if the sample shows nothing
        monkeypatch.setattr(set_counts, "SAMPLE_MOST", 1)
    wide = nj.wide_table(spark, f"{data_root}/{folder}")
    rows, cols = wide.collect(), sorted(wide.columns)
    n = _brute_force(rows, cols)
    counts = set_counts.SetCounts(wide)
    assert counts.count(n) == list(n.values())

    unique = [s for s in n if len(s) <= 3 and n[s] == len(rows)]
    keys = {s for s in unique if not any(k < s for k in unique)}
    assert {frozenset(k) for k in set_counts.minimal_keys(set_counts.SetCounts(wide), 3)} == keys

    holds = {(s, a) for s in n if len(s) <= 2 for a in set(cols) - s if n[s] == n[s | {a}]}
    minimal = {(s, a) for s, a in holds if not any((frozenset([c]), a) in holds for c in s if len(s) > 1)}
    found = set_counts.minimal_dependencies(set_counts.SetCounts(wide), 2)
    assert {(frozenset(s), a) for s, rhs in found.items() for a in rhs} == minimal

    for r in nf.decomposition_report(wide, nf.decompose(wide, nj.DECLARED_FDS)).collect():
        assert r["rows"] == len({tuple(x[c] for c in r["columns"].split(",")) for x in rows})


def test_counts_of_an_empty_table(spark):
    df = spark.createDataFrame([], "a int, b string")
    assert dep.candidate_keys(df).count() == 0 and nf.decompose(df, [(("a",), ("b",))]) == [["a", "b"]]
    assert {tuple(r) for r in dep.fd_discovery(df).collect()} == {("a", "b"), ("b", "a")}  # nothing speaks against them


def test_nearly_unique_columns_leave_few_rows_to_count(spark):
    # id repeats in one row of a hundred: sets with it are counted over those rows alone
    df = spark.createDataFrame([(i - (i % 100 == 1), i % 7, i % 2) for i in range(1000)], "id int, a int, b int")
    counts = set_counts.SetCounts(df)
    passes = []
    counts._prints = lambda hashed, sets, prints=counts._prints: passes.append(hashed.count()) or prints(hashed, sets)
    assert counts.count([["id", "a"], ["id"], ["b", "id"], ["a", "b", "id"]]) == [1000, 990, 1000, 1000]
    assert passes == [20]


def test_a_rare_repetition_in_a_sampled_group_rules_a_key_out(spark):
    # of 3000 (flight, seat) pairs one repeats, which the sample of these few rows holds
    df = spark.createDataFrame([(i // 300, i % 300, i) for i in range(3000)] + [(4, 7, 3000)], "flight int, seat int, id int")
    counts = set_counts.SetCounts(df)
    assert not counts.may_be_key(["flight", "seat"]) and counts.may_be_key(["id"])
    assert counts.may_determine(["flight", "seat"]) == set()


def test_validation_tells_nulls_in_different_columns_apart(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, "x", None), (2, "y", "y")], "k int, a string, b string")
    got = dep.validate_fds(df, [(("k",), ("a", "b"))])
    assert {tuple(r) for r in got.collect()} == {("k", "a,b", 2, 1, False)}
