import random
import re

import numpy as np
import xxhash

from tarmac.llm import simhash


def slow_fingerprint(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    n = max(len(words) - size + 1, 1)
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + size]).encode(), 42) for i in range(n)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > n)


def brute_force(bits, distance=4):
    """Component of every id by comparing all pairs."""
    group = {i: i for i in bits}
    changed = True
    while changed:
        changed = False
        for a in bits:
            for b in bits:
                if group[b] > group[a] and (bits[a] ^ bits[b]).bit_count() <= distance:
                    group[b], changed = group[a], True
    return group


def result(docs, **options):
    return {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs, **options).collect()}


def expected(texts, size=4, distance=4):
    bits = {i: slow_fingerprint(t, size) for i, t in texts.items()}
    group = brute_force(bits, distance)
    return {i: (bits[i], group[i]) for i in bits}


def test_supplied_documents_equal_brute_force(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert result(docs) == expected({r.doc_id: r.text for r in docs.collect()})


def test_odd_and_empty_tables(odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert result(odd_docs) == expected(texts)
    assert result(odd_docs, size=2, distance=6) == expected(texts, 2, 6)
    assert result(no_docs) == {}


def test_crowded_variants_are_compared_in_blocks(spark):
    random.seed(5)
    centre = random.getrandbits(64)
    # made-up fingerprints: many around one centre, and chains that lead away from it
    values = {centre ^ sum(1 << b for b in random.sample(range(64), random.randint(0, 7))) for _ in range(300)}
    for _ in range(20):
        value = random.getrandbits(64)
        for _ in range(6):
            value ^= sum(1 << b for b in random.sample(range(64), 4))
            values.add(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    distinct = spark.createDataFrame([(v,) for v in signed], "bits long")
    want = brute_force(dict(zip(signed, values)))
    for most in (1 << 14, 12):
        links = simhash.links(distinct, 4, most).collect()
        group = {v: v for v in signed}
        for _ in signed:
            before = dict(group)
            for a, b in links:
                group[a] = group[b] = min(group[a], group[b])
            if group == before:
                break
        assert group == want


def test_every_close_pair_shares_a_variant(spark):
    random.seed(6)
    pairs = []
    for distance in [4] * 300 + [3] * 50:
        a = random.getrandbits(64)
        pairs.append([int(np.uint64(x).view(np.int64)) for x in (a, a ^ sum(1 << b for b in random.sample(range(64), distance)))])
    rows = spark.createDataFrame(pairs, "a long, b long")
    from pyspark.sql import functions as F
    apart = rows.where(~F.arrays_overlap(simhash.variants(F.col("a"), 4), simhash.variants(F.col("b"), 4)))
    assert apart.count() == 0


def test_missing_and_repeated_keys(spark):
    rows = [(None, "a b c d"), (7, "a b c d"), (7, "A b c d"), (None, "some other words here now"), (3, None)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [
        ("3", "3"), ("7", "7"), ("7", "7"), ("None", "7"), ("None", "None")]
