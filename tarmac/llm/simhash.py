"""Groups of near-duplicate texts by SimHash fingerprints.

A text's word shingles are hashed, repeats included.  A bit of its 64-bit fingerprint is 1
if more than half of the hashes have it, so similar texts differ in few bits.

Fingerprints within ``distance`` bits are found by deletion variants.  The 64 bits are cut
into just so many segments that one of them differs by one bit at most.  Every segment is
indexed once for each of its bits, with that bit left out; two such segments then agree in
at least one variant.  Fingerprints with a variant in common are compared in full.  Random
fingerprints meet by chance too: with four bits, one in about two million per variant.

Equal fingerprints are compared once.  Within a variant only links that join something new
are kept, so thousands of near copies cost no pair for every two of them.

Words are runs of characters other than ASCII white space, with A-Z in lower case.  A text
with fewer words than a shingle is one shingle; one without words, or null, has fingerprint
zero and is linked like any other.  Rows without a key take part and never name a group;
repeated keys are rows of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.near_duplicates import LOWER
from tarmac.llm.storage import written
from tarmac.llm.texts import map_texts

SEED = 42
#: Shingles whose bits are counted at once.
BLOCK = 1 << 16
#: Most fingerprints with one variant that a task compares with each other.
MOST = 1 << 14
#: Up to so many, all of them are compared at once.
FEW = 8


def fingerprint(text: str | None, size: int = 4) -> int:
    """SimHash of a text's shingles of ``size`` words, as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    size, joined = min(size, len(words)), b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts, ends = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        h = np.array([xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts[at:at + BLOCK], ends[at:at + BLOCK])], "<u8")
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, size: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and ``bits``, the fingerprint, of every row."""
    def start():
        return lambda texts: (None, {"bits": pa.array([fingerprint(t, size) for t in texts], pa.int64())})
    return map_texts(docs, "bits long", start, key, text)


def variants(bits: Column, distance: int) -> Column:
    """The index entries of a fingerprint: which bit is left out, and the rest of its segment."""
    segments = distance // 2 + 1
    cuts = [64 * i // segments for i in range(segments + 1)]
    entries = [((1 << high) - (1 << low)) & ~(1 << bit) for low, high in zip(cuts, cuts[1:]) for bit in range(low, high)]
    signed = [m - (1 << 64) if m >> 63 else m for m in entries]
    return F.transform(F.lit(signed), lambda mask, bit: F.xxhash64(bit, bits.bitwiseAND(mask)))


def forest(bits: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all that is within the distance, one fewer than each group has members."""
    links, rest, reached = [], np.arange(len(bits)), []
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        one = reached.pop()
        near = np.bitwise_count(bits[rest] ^ bits[one]) <= distance
        found, rest = rest[near], rest[~near]
        links.append((np.full(len(found), bits[one]), bits[found]))
        reached.extend(found)
    return links


def compare(members: DataFrame, distance: int, most: int) -> DataFrame:
    """Links (a, b) between fingerprints with an equal ``variant``.

    A variant with over ``most`` members is left out and reported: a is the variant,
    b null, and ``members`` their number.
    """
    def inside(variant: np.ndarray, bits: np.ndarray, uncounted: int) -> pa.RecordBatch:
        """The rows that whole runs of equal variants give; the first run had more rows."""
        edges = np.flatnonzero(np.diff(variant)) + 1
        starts, ends = np.concatenate([[0], edges]), np.concatenate([edges, [len(variant)]])
        counts = ends - starts
        counts[0] += uncounted
        crowded, many = counts > most, counts > FEW
        pairs = [x for s, e in zip(starts[many & ~crowded], ends[many & ~crowded]) for x in forest(bits[s:e], distance)]
        end, rows = np.repeat(np.where(many, 0, ends), ends - starts), np.arange(len(variant))
        for step in range(1, FEW):
            rows = rows[rows + step < end[rows]]
            near = rows[np.bitwise_count(bits[rows] ^ bits[rows + step]) <= distance]
            pairs.append((bits[near], bits[near + step]))
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*pairs))
        n = int(crowded.sum())
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([variant[starts[crowded]], a])), pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(b)]),
            pa.concat_arrays([pa.array(counts[crowded]), pa.nulls(len(a), pa.int64())])], ["a", "b", "members"])

    def run(batches):
        # the last run may go on in the next batch; of one that is too long, only the number is kept
        variant, bits, uncounted = np.zeros(0, np.int64), np.zeros(0, np.uint64), 0
        for batch in batches:
            variant = np.concatenate([variant, batch.column("variant").to_numpy()])
            bits = np.concatenate([bits, batch.column("bits").to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(variant, variant[-1])) if len(variant) else 0
            if whole:
                yield inside(variant[:whole], bits[:whole], uncounted)
                variant, bits, uncounted = variant[whole:], bits[whole:], 0
            uncounted += max(len(variant) - most, 0)
            variant, bits = variant[:most], bits[:most]
        if len(variant):
            yield inside(variant, bits, uncounted)

    return (members.select("variant", "bits").repartition("variant").sortWithinPartitions("variant")
            .mapInArrow(run, "a long, b long, members long"))


def links(distinct: DataFrame, distance: int, most: int = MOST) -> DataFrame:
    """Links (a, b) that connect all ``bits`` within the distance of each other."""
    members = distinct.select("bits", F.explode(variants(F.col("bits"), distance)).alias("variant"))
    found = written(compare(members, distance, most), "links")
    crowded = found.where("b is null").select(F.col("a").alias("variant"), F.ceil(F.col("members") * 2 / most).cast("int").alias("blocks"))
    near = found.where("b is not null").select("a", "b")
    if crowded.isEmpty():
        return near
    # cut into blocks, of which every two meet in a task of their own
    own = F.pmod(F.xxhash64("bits", "variant"), "blocks").cast("int")
    dealt = (members.join(crowded, "variant").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("bits", F.xxhash64("variant", F.least("own", "other"), F.greatest("own", "other")).alias("variant")))
    return near.union(written(compare(dealt, distance, 1 << 62), "links").select("a", "b"))


def near_duplicates(docs: DataFrame, size: int = 4, distance: int = 4, key: str = "doc_id", text: str = "text",
                    most: int = MOST) -> DataFrame:
    """Key, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row: the
    smallest key that links of up to ``distance`` differing bits reach."""
    printed = written(fingerprints(docs, size, key, text).withColumnRenamed(key, "id"), "fingerprints")
    distinct = printed.groupBy("bits").agg(F.min("id").alias("id"))
    groups = connected_components(links(distinct, distance, most)).toDF("bits", "group")
    grouped = distinct.join(groups, "bits", "left").withColumn("group", F.coalesce("group", "bits"))
    least = grouped.groupBy("group").agg(F.min("id").alias("component_id"))
    return (printed.join(grouped.join(least, "group").select("bits", "component_id"), "bits")
            .select(F.col("id").alias(key), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))
