import hashlib
import struct

import xxhash
from pyspark.sql import functions as F

from tarmac.llm import sketches


def test_likeness_equals_the_sets_similarity(spark):
    sizes = [(0, 0, 0), (1, 1, 1), (0, 3, 0), (40, 40, 20), (100, 3, 2), (300, 280, 250), (5, 5, 0), (64, 64, 64)]
    rows = [(list(range(a)), list(range(a - same, a - same + b))) for a, b, same in sizes]
    docs = spark.createDataFrame(rows, "a array<long>, b array<long>")
    spread = lambda c: F.transform(c, lambda x: F.xxhash64(x))
    got = [r[0] for r in docs.select(sketches.likeness(spread(F.col("a")), spread(F.col("b")))).collect()]
    want = [same / (a + b - same) if a + b else 1.0 for a, b, same in sizes]
    assert all(abs(x - y) < 1e-9 for x, y in zip(got, want))


def test_a_full_sketch_says_so(spark):
    found = sketches.entries(F.transform(F.sequence(F.lit(1), F.col("id")), lambda x: F.xxhash64(x)), 1)
    got = [r[0] for r in spark.createDataFrame([(5,), (200,)], "id int").select(sketches.peel(sketches.sketch(found, 96), 96)).collect()]
    assert got == [5, None]


def test_versions(spark, odd_docs, no_docs):
    rows = sorted(odd_docs.collect(), key=lambda r: -r.doc_id)
    got = {r.doc_id: r for r in sketches.compare_versions(odd_docs).collect()}
    assert len(got) == len(rows)
    prints = {}
    for r, following in zip(rows, rows[1:] + rows[:1]):
        text, n = r.text or "", len(r.text or "")
        edited = text[:n - n // 3] + (following.text or "")[:n // 3]
        row = got[r.doc_id]
        assert (row.n_chars, row.edited_sha256) == (n, hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint
    assert sketches.compare_versions(no_docs).count() == 0
    assert sketches.compare_versions(odd_docs.where("doc_id = 0")).first().near_next == 1


def peeled(fingerprint):
    """The digests that a returned fingerprint holds."""
    check = lambda d: xxhash.xxh64_intdigest(struct.pack("<i", 1), xxhash.xxh64_intdigest(struct.pack("<Q", d), 42))
    found = set()
    for part in fingerprint.split(","):
        cells = [[int(part[i:i + 4], 16), int(part[i + 4:i + 20], 16), int(part[i + 20:i + 36], 16)] for i in range(0, len(part), 36)]
        while single := next((c for c in cells if c[0] == 1 and check(c[1]) == c[2]), None):
            n, d, h = single
            third = len(cells) // 3
            for turn in range(3):
                cell = cells[(h >> 16 * turn) % third + turn * third]
                cell[:] = cell[0] - n, cell[1] ^ d, cell[2] ^ h
            found.add(d)
        assert not any(map(any, cells))
    return found


def test_likeness_follows_from_the_returned_fingerprints(spark):
    # made-up texts of many short lines
    docs = spark.createDataFrame([(i, "\n".join(f"line {i % 3} {j}" for j in range(n))) for i, n in enumerate((3, 40, 150, 151))],
                                 "doc_id long, text string")
    rows = sorted(sketches.compare_versions(docs).collect(), key=lambda r: -r.doc_id)
    for r, following in zip(rows, rows[1:] + rows[:1]):
        own = peeled(r.fingerprint)
        for other, near in ((r.edited_fingerprint, r.near_edited), (following.fingerprint, r.near_next)):
            other = peeled(other)
            assert abs(near - len(own & other) / len(own | other)) < 1e-9


def test_equal_texts_have_equal_fingerprints(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = sketches.compare_versions(docs).join(docs.select("doc_id", "text"), "doc_id").groupBy("text").agg(
        F.count_distinct("fingerprint").alias("prints"), F.count("*").alias("n"))
    assert got.where("prints != 1").count() == 0 and got.where("n > 1").count() > 10


def test_long_lines_are_hashed_in_pieces(spark):
    # a made-up line: one piece of 24 characters, then five of 128
    docs = spark.createDataFrame([("".join(chr(97 + i * i % 23) + str(i) for i in range(300))[:24 + 5 * 128],)], "t string")
    assert docs.select(F.size(sketches.digests(F.col("t")))).first()[0] == 6
