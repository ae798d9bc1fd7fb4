from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tarmac.llm import manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def paths(nodes):
    """Top digest of a tree, and for every leaf its (digest, siblings) by level."""
    found, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 3 * 3:place // 3 * 3 + 3]
            found[i].append((run[:place % 3], run[place % 3 + 1:]))
            at[i] = place // 3
        nodes = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], found


def brute_force(rows, change):
    """By key: leaf, subroot, root, digest of the proof, the root that a changed row gives."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: paths([leaf(r) for r in sorted(groups[g])]) for g in names}
    root, above = paths([trees[g][0] for g in names])
    found = {}
    for g, upper in zip(names, above):
        for row, own in zip(sorted(groups[g]), trees[g][1]):
            folded = leaf(change(row))
            for left, right in own + upper:
                folded = h(*left, folded, *right)
            found[row[0]] = (leaf(row), trees[g][0], root, h(*[x for left, right in own + upper for x in left + right]), folded, folded == root)
    return found


def without_breaks(row):
    return row[:4] + (row[4] and row[4].replace("\n", ""),)


def check(docs, **options):
    rows = [tuple(r[c] for c in COLUMNS) for r in docs.collect()]
    got = manifest.manifest(docs, COLUMNS, "source", "doc_id", {"text": F.replace("text", F.lit("\n"), F.lit(""))}, **options).collect()
    assert len(got) == len(rows)
    assert {r[0]: tuple(r)[1:] for r in got} == (brute_force(rows, without_breaks) if rows else {})


def test_supplied_documents_equal_brute_force(spark, sf0001):
    check(spark.read.parquet(f"{sf0001}/documents.parquet"))


@pytest.mark.parametrize("most", [1, 9, 10, 28, 82, 250])
def test_trees_of_several_blocks(spark, most):
    rows = [(i * 7 % 1000, "abc"[i % 3 if i > most // 2 else 0] if i % 11 else None, None, i, f"a\n{i}") for i in range(most)]
    check(spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string"), levels=2)


def test_odd_and_empty_tables(odd_docs, no_docs):
    check(odd_docs.withColumn("n_chars", F.length("text").cast("long")))
    check(no_docs.withColumn("n_chars", F.lit(1).cast("long")))


def test_missing_and_repeated_keys_have_leaves_of_their_own(spark):
    docs = spark.createDataFrame([(None, "s", "x"), (None, "s", "y"), (1, "s", "x"), (1, "s", "x"), (1, "", "x")], "k long, g string, t string")
    got = manifest.manifest(docs, ["k", "t"], "g", "k").collect()
    assert len(got) == 5 and all(r.verified for r in got) and len({r.proof_sha256 for r in got}) == 5
    changed = manifest.manifest(docs, ["k", "t"], "g", "k", {"t": F.when(F.col("t") == "x", F.col("t"))}).collect()
    assert sorted((str(r.k), r.verified) for r in changed) == [("1", True)] * 3 + [("None", False), ("None", True)]
