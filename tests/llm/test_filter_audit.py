import re
from collections import defaultdict
from itertools import permutations

import pytest

from tarmac.llm import filter_audit

FAIL = {
    "A": lambda t, words: len(words) < 200,
    "B": lambda t, words: 100 * len(set(words)) < 50 * len(words),
    "C": lambda t, words: 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
    "D": lambda t, words: re.search(r"[#$%&*|]", t) is not None,
}


def one_after_another(docs, labels):
    """Run every order of the filters over the documents themselves."""
    marks = defaultdict(lambda: [0, 0])
    for r in labels:
        marks[r.doc_id] = [max(marks[r.doc_id][0], r.quality == 1), max(marks[r.doc_id][1], r.toxic == 1)]
    parts, seen = defaultdict(list), set()
    for r in sorted(docs, key=lambda r: (r.doc_id is None, r.doc_id)):
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {f for f, reject in FAIL.items() if reject(text, words)} | ({"E"} if text in seen else set())
        seen.add(text)
        parts[r.source or ""].append((fails, *(marks[r.doc_id] if r.doc_id is not None else (0, 0))))
    rows = {}
    for part, members in parts.items():
        total = defaultdict(int)
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, f in enumerate(order, 1):
                out = [m for m in left if f in m[0]]
                left = [m for m in left if f not in m[0]]
                total[f] += len(out)
                rows[part, order, step] = [
                    len(left), len(out), sum(f in m[0] for m in members) - len(out), sum(m[0] == {f} for m in members),
                    sum(m[1] for m in out), sum(m[2] for m in out)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(total[order[step - 1]])
    return {k: tuple(v) for k, v in rows.items()}


def result(docs, labels):
    return {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit(docs, labels).collect()}


def test_supplied_documents_equal_filters_run_in_every_order(spark, sf0001):
    docs, labels = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("documents", "labels"))
    got = result(docs, labels)
    assert got == one_after_another(docs.collect(), labels.collect())
    assert any(v[4] for v in got.values()) and any(v[5] for v in got.values())


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    # made-up labels: repeated, missing and null
    labels = spark.createDataFrame([(0, 1, 0), (0, None, 1), (3, 0, None), (15, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert result(odd_docs, labels) == one_after_another(odd_docs.collect(), labels.collect())
    assert result(no_docs, labels) == {}
    assert result(odd_docs, labels.limit(0)) == one_after_another(odd_docs.collect(), [])


def test_rows_without_a_key_are_copies_of_others(spark):
    docs = spark.createDataFrame([(None, "x", "s"), (4, "x", "t"), (4, "x", "t")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = result(docs, labels)
    assert got["s", "EABCD", 1][:2] == (0, 1) and got["t", "EABCD", 1][:2] == (1, 1)


def test_shares_add_up_to_what_all_filters_remove(spark):
    # made-up counts by the set of failed filters
    counts = spark.createDataFrame([("p", 0, 5, 0, 0), ("p", 1, 3, 1, 0), ("p", 3, 4, 0, 2), ("p", 6, 2, 0, 0)],
                                   "part string, fails int, n long, good long, toxic long")
    rows = filter_audit.interactions(counts, "XYZ").where("filter_order = 'XYZ'").orderBy("step").collect()
    assert [r.kept for r in rows] == [7, 5, 5]
    assert [r.shapley for r in rows] == [6 * 3 + 3 * 4, 3 * 4 + 3 * 2, 3 * 2]
    assert sum(r.shapley for r in rows) == 6 * 9


@pytest.mark.parametrize("text,failed", [("a " * 199, "AB"), ("", "A"), (" \n ", "A"), ("A & b", "ACD"), ("À È", "A")])
def test_single_filters(spark, text, failed):
    row = spark.createDataFrame([(text,)], "t string").select(*[c.alias(n) for n, c in filter_audit.failures(filter_audit.F.col("t")).items()]).first()
    assert "".join(n for n in "ABCD" if row[n]) == failed
