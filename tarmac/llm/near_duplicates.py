"""Groups of near-duplicate texts: MinHash bands with sequential Bayesian verification.

A text is its set of distinct word shingles.  Texts with equal sets form one class,
and one text of each class goes on.  Texts that agree in a band of MinHash values are
candidates.  Their signatures are compared a batch at a time, and a pair is dropped as
soon as the posterior probability that it reaches the threshold falls below ``miss``.
Pairs that survive are verified on their full sets.

A group of thousands of copies is not spelled out in pairs.  First every candidate meets
one centre per band, which joins dense groups into components at linear cost.  Then all
candidates in different components are compared, in blocks that give only the links that
join components, so none of these is lost.

Words are runs of characters other than ASCII white space, with A-Z in lower case.  A
text with fewer words than a shingle is one shingle; one without words, or null, has an
empty set and is linked with nothing.  Keys are unique whole numbers.
"""

from __future__ import annotations

from functools import cache
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.storage import written
from tarmac.llm.texts import map_texts

HASHES = 128
#: Signature values that are compared before the next decision.
BATCH = 32
#: Most members of a band's bucket that one block compares with another.
BLOCK = 512
#: Slots of the bitmap that says which texts a verification needs.
SLOTS = 1 << 26
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_seeds = np.random.default_rng(7)
MULTIPLY = _seeds.integers(0, 1 << 32, HASHES, np.uint32) | np.uint32(1)
ADD = _seeds.integers(0, 1 << 32, HASHES, np.uint32)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    h = (h ^ h >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ h >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return h ^ h >> np.uint64(31)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    size = min(size, len(h))
    out = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(31) + h[i:len(h) - size + 1 + i])
    return np.unique(out)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    h, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(h), 1024):
        least = np.minimum(least, (h[at:at + 1024, None] * MULTIPLY + ADD).min(axis=0))
    return least


def bands(threshold: float, miss: float) -> tuple[int, int]:
    """Number and width of the widest bands that miss a pair at the threshold with
    probability ``miss`` at most."""
    for width in range(HASHES, 0, -1):
        number = ceil(log(miss) / log(1 - threshold ** width)) if threshold ** width < 1 else 1
        if number * width <= HASHES:
            return number, width
    raise ValueError(f"{HASHES} hashes are too few for a threshold of {threshold} and a miss of {miss}")


@cache
def least_matches(threshold: float, miss: float) -> tuple[int, ...]:
    """Matches that a pair needs after each batch to stay.

    With a uniform prior on the similarity, the chance that it reaches t after m
    matches in n is that of at most m successes in n + 1 draws with probability t.
    One-byte values also match by chance, which raises t slightly.
    """
    t, needed = threshold + (1 - threshold) / 256, []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
        needed.append(m)
    return tuple(needed)


def likely(one: np.ndarray, others: np.ndarray, needed: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Which signatures can still be near ``one``, and their matches."""
    rows, matches = np.arange(len(others)), np.zeros(len(others), np.int64)
    for batch, least in enumerate(needed):
        part = slice(batch * BATCH, (batch + 1) * BATCH)
        matches = matches + (others[rows, part] == one[part]).sum(axis=1)
        stay = matches >= least
        rows, matches = rows[stay], matches[stay]
    return rows, matches


def describe(docs: DataFrame, size: int, percent: int, miss: float, key: str, text: str) -> DataFrame:
    """Per text: set size, set digest, the bucket of each band and a one-byte signature."""
    number, width = bands(percent / 100, miss)

    def start():
        places = np.arange(number, dtype=np.uint64)

        def row(value: str | None) -> tuple:
            found = shingle_set(value, size)
            if not len(found):
                return 0, 0, 0, [], None
            values = signature(found)
            buckets = places
            for part in values[:number * width].reshape(number, width).T:
                buckets = mix(buckets * np.uint64(31) + part)
            digest = found.sum(dtype=np.uint64), mix(found).sum(dtype=np.uint64)
            return (len(found), *np.array(digest).view(np.int64).tolist(), buckets.view(np.int64).tolist(),
                    values.astype(np.uint8).tobytes())

        def rows(texts: list) -> tuple:
            n, d1, d2, buckets, sig = zip(*map(row, texts))
            return None, {"n": pa.array(n, pa.int64()), "d1": pa.array(d1, pa.int64()), "d2": pa.array(d2, pa.int64()),
                          "buckets": pa.array(buckets, pa.list_(pa.int64())), "signature": pa.array(sig, pa.binary())}
        return rows

    return map_texts(docs, "n long, d1 long, d2 long, buckets array<long>, signature binary", start,
                     key, text).withColumnRenamed(key, "id")


def by_group(rows: DataFrame, group, schema: str) -> DataFrame:
    """What ``group`` yields for each run of rows with equal bucket, i and j.

    Runs are bounded by two blocks; an Arrow batch holds many of them, or cuts one.
    """
    def edges(table: pa.Table) -> list[int]:
        keys = np.stack([table[c].to_numpy() for c in ("bucket", "i", "j")])
        return [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), table.num_rows]

    def run(batches):
        rest = None
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
                ends = edges(table)
                yield from group(table.slice(0, ends[-2]), ends[:-1])
                rest = table.slice(ends[-2])  # may go on in the next batch
        if rest is not None:
            yield from group(rest, [0, rest.num_rows])

    return (rows.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j", F.xxhash64("id", "bucket"))
            .mapInArrow(run, schema))


def signatures(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)


def own_block(members: DataFrame) -> DataFrame:
    """Members with ``blocks``, into how many their bucket is cut, and their own one, ``i``."""
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    return members.withColumn("blocks", blocks).withColumn("i", F.pmod(F.xxhash64("id", "bucket"), "blocks").cast("int"))


def meet_centres(members: DataFrame, percent: int, miss: float) -> DataFrame:
    """Pairs (a, b, matches) of a block's first member with others that may be near it."""
    needed = least_matches(percent / 100, miss)

    def group(table: pa.Table, edges: list[int]):
        if table.num_rows:
            ids, n, sig, found = table["id"].to_numpy(), table["n"].to_numpy(), signatures(table), []
            for start, stop in zip(edges, edges[1:]):
                others = np.arange(start + 1, stop)
                others = others[100 * np.minimum(n[start], n[others]) >= percent * np.maximum(n[start], n[others])]
                rows, matches = likely(sig[start], sig[others], needed)
                found.append((np.full(len(rows), ids[start]), ids[others[rows]], matches))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b", "matches"])

    rows = own_block(members).withColumn("j", F.col("i"))
    return by_group(rows.select("bucket", "i", "j", "id", "n", "signature"), group, "a long, b long, matches long")


def link_across(members: DataFrame, percent: int, miss: float) -> DataFrame:
    """Links (a, b) between members of different components, verified on their full sets.

    Every two blocks of a bucket meet.  A link joins two components at once, so a block
    gives a spanning forest and never all its pairs.  A pair is compared in the first
    band that it shares.
    """
    needed = least_matches(percent / 100, miss)

    def group(table: pa.Table, edges: list[int]):
        if not table.num_rows:
            return
        ids, n, sig = table["id"].to_numpy(), table["n"].to_numpy(), signatures(table)
        component, bucket, found = table["component"].to_numpy().copy(), table["bucket"].to_numpy(), []
        own = np.stack(table["buckets"].to_numpy())
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        for start, stop in zip(edges, edges[1:]):
            for one in range(start, stop - 1):
                others = np.arange(one + 1, stop)
                others = others[(100 * np.minimum(n[one], n[others]) >= percent * np.maximum(n[one], n[others]))
                                & (component[others] != component[one])]
                others = others[likely(sig[one], sig[others], needed)[0]]
                shared = own[others] == own[one]
                others = others[own[one][shared.argmax(axis=1)] == bucket[one]] if len(others) else others
                if len(others):
                    values = np.concatenate([sets[o] for o in others])
                    place = np.minimum(np.searchsorted(sets[one], values), n[one] - 1)
                    starts = np.cumsum(n[others]) - n[others]
                    both = np.add.reduceat(sets[one][place] == values, starts, dtype=np.int64)
                    for other in others[100 * both >= percent * (n[one] + n[others] - both)]:
                        if component[other] != component[one]:
                            found.append((ids[one], ids[other]))
                            inside = component[start:stop]
                            inside[inside == component[other]] = component[one]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.array(x)) for x in zip(*found)], ["a", "b"])

    rows = own_block(members).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumn("j", F.greatest("i", "other")).withColumn("i", F.least("i", "other"))
    return by_group(rows.select("bucket", "i", "j", "id", "component", "n", "signature", "buckets", "shingles"),
                    group, "a long, b long")


def full_sets(ids: DataFrame, docs: DataFrame, size: int, key: str, text: str) -> DataFrame:
    """``id`` and ``shingles`` of the texts that ``ids`` names, and of few others.

    A bitmap of fixed size finds them while the texts are read, so texts are never shuffled.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS))
    # Spark's bitmaps count places from 1
    parts = (ids.select((slot + 1).alias("s")).groupBy(F.bitmap_bucket_number("s").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("s")).alias("bits")).collect())
    bitmap = np.zeros(SLOTS // 8 + 4096, np.uint8)
    for r in parts:
        bitmap[(r.part - 1) * 4096:r.part * 4096] = np.frombuffer(r.bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def wanted(batches):
        bits = shared.value
        for batch in batches:
            s = batch.column("s").to_numpy()
            rows = np.flatnonzero(bits[s >> 3] >> (s & 7).astype(np.uint8) & 1)
            if len(rows):
                sets = [shingle_set(t, size).tobytes() for t in batch.column("t").take(pa.array(rows)).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), pa.array(sets, pa.binary())],
                                                 ["id", "shingles"])

    return written(docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("t"))
                   .withColumn("s", slot).mapInArrow(wanted, "id long, shingles binary"), "shingles")


def verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    def similar(batches):
        for batch in batches:
            keep = []
            for row, (x, y) in enumerate(zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * shared >= percent * (len(x) + len(y) - shared):
                    keep.append(row)
            yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))

    return (pairs.select("a", "b").join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
            .select("a", "b", "x", "y").mapInArrow(similar, "a long, b long"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, miss: float = 1e-5,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, ``n_shingles``, ``component_id`` (smallest key of the group) and ``kept``.

    Texts are linked if their shingle sets have a similarity of ``percent`` or more;
    a group is what links connect.
    """
    described = written(describe(docs, size, percent, miss, key, text), "described")
    classes = described.where("n > 0").groupBy("d1", "d2").agg(F.min("id").alias("id"))
    texts = described.join(classes.select("id"), "id", "left_semi")
    banded = texts.select("id", F.explode("buckets").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = written(banded.join(shared, "bucket").join(texts.select("id", "n", "signature"), "id"), "members")

    # each text meets one centre per band, and is verified against the two it matches best
    best = F.row_number().over(Window.partitionBy("b").orderBy(F.desc("matches"), "a"))
    met = (meet_centres(members, percent, miss).groupBy("a", "b").agg(F.max("matches").alias("matches"))
           .withColumn("best", best).where("best <= 2"))
    met = written(met, "pairs")
    sets = full_sets(met.select(F.explode(F.array("a", "b")).alias("id")), docs, size, key, text)
    links = written(verify(met, sets, percent), "links")

    # what shares a bucket and is in different components still
    labelled = (members.join(connected_components(links), "id", "left")
                .withColumn("component", F.coalesce("component", "id")))
    open_ = labelled.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    rest = written(labelled.join(open_.select("bucket"), "bucket"), "open")
    sets = full_sets(rest.select("id"), docs, size, key, text)
    links = links.union(link_across(rest.join(sets, "id").join(texts.select("id", "buckets"), "id"), percent, miss))
    found = connected_components(links)

    groups = (described.where("n > 0").groupBy("d1", "d2").agg(F.min("id").alias("id")).join(found, "id", "left")
              .select("d1", "d2", F.coalesce("component", "id").alias("component_id")))
    own = described.select("id", "n", F.when(F.col("n") > 0, F.col("d1")).alias("d1"), "d2")
    return (own.join(groups, ["d1", "d2"], "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(f"`{key}`") == F.col("component_id")))
