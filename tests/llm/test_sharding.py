from collections import Counter

from pyspark.sql import functions as F

from tarmac.llm import sharding


def test_shards_slots_and_growth(spark, odd_docs, no_docs):
    docs = spark.range(20000).selectExpr("id as doc_id", "repeat('é', int(id % 5)) as text", "id as shard")
    rows = sharding.assign_shards(docs, 8, slices=5).collect()
    counts = Counter(r.shard for r in rows)
    assert len(rows) == 20000 and set(counts) == set(range(8))
    assert all(abs(n - 2500) < 300 for n in counts.values())
    for shard, n in counts.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    moved = [r for r in rows if r.grown_shard != r.shard]
    assert all(r.grown_shard == 8 for r in moved) and 1900 < len(moved) < 2600
    assert all(r.size == 1 + 2 * (r.doc_id % 5) for r in rows)
    assert sharding.assign_shards(odd_docs).count() == odd_docs.count()
    assert sharding.assign_shards(no_docs).count() == 0


def test_weight_changes_move_rows_only_into_the_heavier_subtree(spark):
    tree = sharding.shard_tree(8, 8)
    heavier = {r: {k: dict(s) for k, s in racks.items()} for r, racks in tree.items()}
    heavier["region1"]["region1/rack2"][5] = 2.0
    rows = spark.range(5000).select(sharding.place(F.col("id"), tree).alias("a"),
                                    sharding.place(F.col("id"), heavier).alias("b")).collect()
    moved = [(r.a, r.b) for r in rows if r.a != r.b]
    # from other regions into region 1, from its other rack into rack 2, from shard 4 into 5
    assert moved and all(b in (4, 5, 6, 7) and not (a in (4, 5, 6, 7) and b in (6, 7)) for a, b in moved)
    assert all(b == 5 for a, b in moved if a == 4)
