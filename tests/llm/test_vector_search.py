import math
import random

import pytest
from pyspark.sql import functions as F

from tarmac.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, dim string"


def brute_force(rows, k):
    whole = {i: [math.floor(64 * x) for x in v] for i, v, _ in rows
             if v and all(x is not None and math.isfinite(x) for x in v)}
    best = {}
    for q, a in whole.items():
        if q % 20 == 0:
            scores = [(-sum(x * y for x, y in zip(a, b)), i) for i, b in whole.items() if i != q and len(b) == len(a)]
            best |= {(q, r): (i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return best


@pytest.mark.parametrize("n,k,blocks", [(400, 20, (2048, 16384)), (400, 20, (9, 150)), (15, 20, (2048, 16384))])
def test_equals_brute_force(spark, n, k, blocks):
    random.seed(n)
    rows = [(i, [random.uniform(-1, 1) for _ in range(8)], "x") for i in range(n)]
    rows += [(1000 + i, [0.5] * 8, None) for i in range(60)]
    rows += [(2000, None, None), (2020, [math.nan] * 8, None), (2040, [math.inf] + [0.0] * 7, None),
             (2001, [None] + [9.0] * 7, None), (2060, [1.0, 2.0], None), (2061, [3.0, 4.0], None), (2080, [], None)]
    rows += [(3000, [1e7] * 8, None), (3001, [1e7] * 8, None)]
    import struct
    single = lambda x: x if x is None else struct.unpack("f", struct.pack("f", x))[0]
    rows = [(i, v and [single(x) for x in v], d) for i, v, d in rows]
    got = vector_search.top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k,
                              query_block=blocks[0], vector_block=blocks[1]).collect()
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got} == brute_force(rows, k)


def test_empty_table(spark):
    assert vector_search.top_k(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).count() == 0


def test_missing_and_repeated_ids(spark):
    rows = [(None, [9.0, 9.0]), (20, [1.0, 0.0]), (20, [0.0, 1.0]), (1, [1.0, 2.0]), (None, None)]
    got = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=2).collect()
    assert {(r.query_id, r.vec_id) for r in got if r.score > -1e9} == {(20, 1)}
