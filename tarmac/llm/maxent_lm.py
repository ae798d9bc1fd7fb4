"""A hashed class and word n-gram language model.

A maximum-entropy model of classes gives every word, also an unknown one, a probability
after the classes before it: that of its class, times that of the word within its class.  Classes come from a hash of a word's last letters, so unknown
words have one too.  A softmax over classes sums the weights of three features: the class
before, the class two places back (a skip), and a hash of both (an n-gram).  Its weights
are learned by gradient steps that tasks compute on their shares of the counted contexts.
Within a class, words follow their counts, with one count kept for unknown words.

Hashed word n-grams then correct this: what followed the word before, the word two places
back (a skip), and both.  Each is mixed in with a share that depends on how often its context
was seen.  Shares are fitted to the learned texts, leaving out the token to predict, so
contexts that predict nothing get none.  The mixture sums to one over all words.

Texts are read once.  A task turns its texts into blocks of word codes with a vocabulary of
their own.  Counts of all words and n-grams are summed by ranges of their hashes and sent back
to the blocks that hold them, so no table of all words or n-grams has to fit in memory.

Words are runs of characters other than ASCII white space, with A-Z in lower case.  Each
text, also a null or empty one, ends with an end token.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from tarmac.llm.near_duplicates import LOWER
from tarmac.llm.storage import shuffles_removed, written

CLASSES = 64
PAIRS = 2048
#: Words after which a block closes.
BLOCK = 1_000_000
END = b"\n"
#: Bits of an n-gram's hash, and the least number of parts that n-grams are counted in.
GRAM_BITS, PARTS = 44, 64
#: Contexts get their share by the bit length of their count.
SIZES = 64
BLOCKS = ("keys {kind}, learned array<boolean>, lengths binary, codes binary, words array<long>, "
          "classes array<int>, counts array<long>, contexts array<int>, seen array<long>")


@cache
def ending_class(ending: bytes) -> int:
    return xxhash.xxh32_intdigest(ending) % CLASSES


def word_class(word: bytes) -> int:
    return ending_class(word[-2:])


def new_vocabulary() -> defaultdict[bytes, int]:
    """Codes of words, given in the order in which they are first asked for."""
    words: defaultdict[bytes, int] = defaultdict()
    words.default_factory = words.__len__
    words[END] = 0
    return words


def planes(codes: np.ndarray, width: int = 4) -> bytes:
    """Codes as ``width`` runs of bytes, lowest first, compressed: the high runs take almost no
    room.  The length comes first."""
    data = codes.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", 1).compress(data, asbytes=True)


def from_planes(data: bytes, width: int = 4) -> np.ndarray:
    raw = pa.Codec("zstd").decompress(data[8:], int.from_bytes(data[:8], "little"))
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, -1).T).view(f"<u{width}").ravel()


def read_blocks(docs: DataFrame, learn: Column, key: str, text: str) -> DataFrame:
    """Blocks of texts as word codes, with each block's vocabulary, word counts and class
    trigrams in the texts to learn from."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches):
        keys, learned, lengths, codes, words, size, keytype = [], [], [], [], new_vocabulary(), 0, None

        def block():
            tokens = np.concatenate(codes)
            classes = np.fromiter(map(word_class, words), np.uint8, len(words))
            inside = np.repeat(np.array(learned, bool), lengths)
            c = classes[tokens].astype(np.int32)
            # texts start as if after two end tokens; the end token before a text is real
            before, skip = previous(c, np.array(lengths), classes[0])
            times = np.bincount(((before * CLASSES + skip) * CLASSES + c)[inside])
            contexts = np.flatnonzero(times)
            column = lambda v, t: pa.array([v], t)
            return pa.RecordBatch.from_arrays([
                column(keys, pa.list_(keytype)), column(learned, pa.list_(pa.bool_())),
                column(np.array(lengths, np.int64).tobytes(), pa.binary()), column(planes(tokens), pa.binary()),
                column(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64), pa.list_(pa.int64())),
                column(classes.astype(np.int32), pa.list_(pa.int32())),
                column(np.bincount(tokens[inside], minlength=len(words)), pa.list_(pa.int64())),
                column(contexts.astype(np.int32), pa.list_(pa.int32())), column(times[contexts], pa.list_(pa.int64()))],
                ["keys", "learned", "lengths", "codes", "words", "classes", "counts", "contexts", "seen"])

        for batch in batches:
            keytype = batch.schema.field(0).type
            for k, value, own in zip(*(batch.column(i) for i in range(3))):
                found = (value.as_py() or b"").translate(LOWER).split()
                found.append(END)
                codes.append(np.fromiter(map(words.__getitem__, found), np.int64, len(found)))
                keys.append(k.as_py()), learned.append(bool(own.as_py())), lengths.append(len(found))
                size += len(found)
                if size >= BLOCK:
                    yield block()
                    keys, learned, lengths, codes, words, size = [], [], [], [], new_vocabulary(), 0
        if keys:
            yield block()

    return (docs.select(F.col(f"`{key}`").alias("k"), F.col(f"`{text}`").cast("binary").alias("t"), learn.alias("learn"))
            .mapInArrow(run, BLOCKS.format(kind=f"array<{kind}>")))


def previous(classes: np.ndarray, lengths: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes one and two places before each token, with end tokens before a text."""
    starts = np.cumsum(lengths) - lengths
    before, skip = np.roll(classes, 1), np.roll(classes, 2)
    before[starts] = skip[starts] = end
    second = starts[lengths > 1] + 1
    skip[second] = end
    return before, skip


class ClassModel:
    """Softmax over classes with weights for the class before, a skip and a hashed pair."""

    def __init__(self, counts: np.ndarray):
        self.bias = np.log((counts + 1) / (counts + 1).sum())
        self.one, self.two = np.zeros((CLASSES, CLASSES)), np.zeros((CLASSES, CLASSES))
        self.pair = np.zeros((PAIRS, CLASSES))

    @staticmethod
    def features(context: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return context // CLASSES, context % CLASSES, (context * 2654435761 >> 7) % PAIRS

    def log_p(self, context: np.ndarray) -> np.ndarray:
        """Log probabilities of all classes after each context."""
        one, two, pair = self.features(context)
        scores = self.bias + self.one[one] + self.two[two] + self.pair[pair]
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def step(self, seen: list[np.ndarray], expected: list[np.ndarray], prior: float = 20.0) -> None:
        """One gradient step, scaled by how often each weight is used."""
        for weights, s, e in zip((self.one, self.two, self.pair), seen, expected):
            weights += 2 / 3 * (s - e) / (s + e + prior)


def train(contexts: DataFrame, rounds: int = 12) -> ClassModel:
    """Fit the class model to counted contexts (context, class, n)."""
    spark = contexts.sparkSession
    totals = np.zeros(CLASSES)
    for r in contexts.groupBy("class").agg(F.sum("n").alias("n")).collect():
        totals[r["class"]] = r.n
    model = ClassModel(totals)

    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def gradient(batches):
            model, sums = shared.value, [np.zeros((2, n, CLASSES)) for n in (CLASSES, CLASSES, PAIRS)]
            for batch in batches:
                context, class_, n = (batch.column(i).to_numpy() for i in range(3))
                different, row = np.unique(context, return_inverse=True)
                seen = np.zeros((len(different), CLASSES))
                np.add.at(seen, (row, class_), n)
                expected = np.exp(model.log_p(different)) * seen.sum(axis=1, keepdims=True)
                for total, feature in zip(sums, model.features(different)):
                    np.add.at(total[0], feature, seen)
                    np.add.at(total[1], feature, expected)
            flat = np.concatenate([s.reshape(2, -1) for s in sums], axis=1)
            used = np.flatnonzero(flat.any(axis=0))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[0][used]), pa.array(flat[1][used])],
                                             ["weight", "seen", "expected"])

        rows = (contexts.select("context", "class", "n").mapInArrow(gradient, "weight long, seen double, expected double")
                .groupBy("weight").agg(F.sum("seen").alias("seen"), F.sum("expected").alias("expected")).toPandas())
        flat = np.zeros((2, (2 * CLASSES + PAIRS) * CLASSES))
        flat[:, rows["weight"].to_numpy(int)] = rows["seen"], rows["expected"]
        seen, expected = ([x.reshape(-1, CLASSES) for x in np.split(f, [CLASSES ** 2, 2 * CLASSES ** 2])] for f in flat)
        model.step(seen, expected)
        shared.unpersist()
    return model


def gram_keys(words: np.ndarray, codes: np.ndarray, lengths: np.ndarray,
              kinds: Iterable[int] = range(3)) -> Iterator[np.ndarray]:
    """Hashes of each token after the word before it, after the one two places back, and after
    both, every kind above the last.  The first also has an end token after each word of the
    vocabulary."""
    odd, other = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
    before, skip = previous(codes, lengths, 0)
    own, end = words[codes], words[0]
    for turn in kinds:
        context = words[before] if turn == 0 else words[skip] if turn == 1 else words[skip] * other + words[before]
        keys = context * odd + own
        if turn == 0:
            keys = np.concatenate([keys, words * odd + end])
        yield keys >> np.uint64(66 - GRAM_BITS) | np.uint64(turn << GRAM_BITS - 2)


def opened(block: pa.RecordBatch | pa.Table, row: int = 0) -> tuple[np.ndarray, ...]:
    """Word hashes, codes, text lengths and, for each token, if its text is learned."""
    words, learned = (block[c][row].values.to_numpy(zero_copy_only=False) for c in ("words", "learned"))
    lengths = np.frombuffer(block["lengths"][row].as_py(), np.int64)
    return words.view(np.uint64), from_planes(block["codes"][row].as_py()), lengths, np.repeat(learned.astype(bool), lengths)


def pieces(of: int, keys: np.ndarray, seen: np.ndarray, parts: int, bits: int, first: int = 0,
           classes: np.ndarray | None = None) -> pa.RecordBatch:
    """Sorted keys of a block and their counts, cut into ``parts`` by equal spans of keys."""
    limits = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << bits) // parts)
    cuts = [0, *np.searchsorted(keys, limits), len(keys)]
    found = [(p, slice(a, b)) for p, (a, b) in enumerate(zip(cuts, cuts[1:]), first) if a < b]
    return pa.RecordBatch.from_arrays([
        pa.array([p for p, _ in found], pa.int32()), pa.array([of] * len(found), pa.int64()),
        pa.array([planes(np.diff(keys[s], prepend=np.uint64(0)), 8) for _, s in found], pa.binary()),
        pa.array([planes(seen[s], 8) for _, s in found], pa.binary()),
        pa.array([None if classes is None else classes[s].tobytes() for _, s in found], pa.binary())],
        ["part", "of", "keys", "seen", "classes"])


def count_evidence(blocks: DataFrame, parts: int, kind: int | None) -> DataFrame:
    """How often the learned texts have each n-gram of this kind, or each word if it is None, of
    a block (``of``), in order of their hashes.  Parts of the n-grams are numbered before those
    of the words, for which rows without a block also give the learned tokens (``n``) and
    different words of a class."""

    def deal(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                words, codes, lengths, inside = opened(batch, row)
                of = batch["block"][row].as_py()
                if kind is None:
                    order = np.argsort(words)
                    counts, classes = (batch[c][row].values.to_numpy()[order] for c in ("counts", "classes"))
                    yield pieces(of, words[order], counts, parts, 64, parts, classes.astype(np.uint8))
                    continue
                keys, = gram_keys(words, codes, lengths, [kind])
                keys <<= np.uint64(1)
                keys[:len(codes)] |= inside
                keys.sort()
                first = np.flatnonzero(np.diff(keys >> np.uint64(1), prepend=np.uint64(1 << 63)))
                seen = np.add.reduceat(keys & np.uint64(1), first)
                yield pieces(of, keys[first] >> np.uint64(1), seen, parts, GRAM_BITS)

    def total(dealt: pa.Table) -> pa.Table:
        keys = [np.cumsum(from_planes(k.as_py(), 8)) for k in dealt["keys"]]
        different, place = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(place, np.concatenate([from_planes(s.as_py(), 8) for s in dealt["seen"]])).astype(np.int64)
        found = np.split(sums[place], np.cumsum([len(k) for k in keys])[:-1])
        rows = pa.table([dealt["of"], dealt["part"], pa.array([planes(f, 8) for f in found], pa.binary())], ["of", "part", "seen"])
        own, n, words = np.zeros(len(different), np.uint8), np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
        if dealt["classes"][0].is_valid:
            own[place] = np.frombuffer(b"".join(dealt["classes"].to_pylist()), np.uint8)
            n = np.bincount(own, sums, CLASSES).astype(np.int64)
            words = np.bincount(own[sums > 0], minlength=CLASSES)
        used = np.flatnonzero(n)
        by_class = pa.table([pa.array(used, pa.int32()), pa.array(n[used]), pa.array(words[used])], ["class", "n", "words"])
        return pa.concat_tables([rows, by_class], promote_options="default")

    return (blocks.select("block", "words", "learned", "lengths", "codes", "counts", "classes")
            .mapInArrow(deal, "part int, of long, keys binary, seen binary, classes binary")
            .groupBy("part").applyInArrow(total, "of long, part int, seen binary, class int, n long, words long"))


def ranks(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Each n-gram's rank among the different ones of its kind, and the number of these."""
    bits = len(keys).bit_length()
    if GRAM_BITS - 2 + bits > 64:
        different, rank = np.unique(keys, return_inverse=True)
        return rank, len(different)
    # numbers that hold the key and its place are sorted much faster than places by their keys
    both = keys << np.uint64(bits) | np.arange(len(keys), dtype=np.uint64)
    both.sort()
    rank, place = np.empty(len(keys), np.int64), (both & np.uint64((1 << bits) - 1)).astype(np.int64)
    both >>= np.uint64(bits)
    ascending = np.cumsum(np.diff(both, prepend=both[:1]) > 0)
    rank[place] = ascending
    return rank, int(ascending[-1]) + 1


def fit_shares(size: np.ndarray, q: np.ndarray, p: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Shares of ``q`` beside ``p`` that fit tokens best, by context size, and the tokens of each.

    Expectation-maximisation needs only the ratio of both; ratios are counted in steps of an
    eighth of a factor of two, so that its rounds do not go over the tokens.  One more token
    that ``p`` alone explains keeps every share below one.
    """
    with np.errstate(divide="ignore"):
        steps = np.rint(np.clip(8 * np.log2(q / p), -511, 511)).astype(np.int64) + 512
    times = np.bincount(size * 1024 + steps, minlength=SIZES * 1024).reshape(SIZES, 1024)
    ratio, tokens = 2.0 ** ((np.arange(1024) - 512) / 8), times.sum(axis=1)
    share = np.full((SIZES, 1), 0.2)
    for _ in range(rounds):
        own = share * ratio
        share = (times * own / (own + 1 - share)).sum(axis=1, keepdims=True) / (tokens + 1)[:, None]
    return share[:, 0], tokens


class Evidence:
    """What the learned texts say about each token of a block."""

    def __init__(self, block: pa.Table, totals: pa.Table, sizes: np.ndarray, table: np.ndarray):
        words, codes, self.lengths, self.inside = opened(block)
        classes, times = block["classes"][0].values.to_numpy(), np.zeros(len(words), np.int64)
        seen = np.concatenate([from_planes(s.as_py(), 8) for s in totals.sort_by("part")["seen"]]).astype(np.int64)
        times[np.argsort(words)] = seen[-len(words):]
        self.seen, at = [], 0
        for keys in gram_keys(words, codes, self.lengths):
            rank, different = ranks(keys)
            self.seen.append(seen[at:at + different][rank])
            at += different
        self.seen[0], closing = np.split(self.seen[0], [len(codes)])
        self.starts, self.times, self.codes = np.cumsum(self.lengths) - self.lengths, times[codes], codes
        before, skip = previous(codes, self.lengths, 0)
        # a word before an end token is two places before nothing; texts start after two end tokens
        skipped = times - closing
        skipped[0] += times[0]
        both = np.roll(self.seen[0], 1)
        both[self.starts] = times[0]
        self.contexts = [times[before], skipped[skip], both]
        c = classes[codes]
        self.by_class = table[classes[before] * CLASSES + classes[skip], c] / (sizes.sum(axis=0) + 1)[c]

    def mix(self, shares: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of all tokens with these shares.  Without shares, those that fit the
        learned tokens best are found: returned are their sums and the number of tokens."""
        own = shares is None
        pick = self.inside if own else slice(None)
        p = self.by_class[pick] * (self.times[pick] + 1 - own)
        fitted = np.zeros((2, 3, SIZES))
        for turn, (seen, contexts) in enumerate(zip(self.seen, self.contexts)):
            n = contexts[pick] - own
            q, size = (seen[pick] - own) / np.maximum(n, 1), np.frexp(n)[1]
            if own:
                share, tokens = fit_shares(size, q, p)
                fitted[:, turn] = share * tokens, tokens
            else:
                share = shares[turn]
            share = np.where(np.arange(SIZES) > 0, share, 0)[size]
            p = share * q + (1 - share) * p
        return (fitted[0], fitted[1]) if own else (p, self.times)


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a model of those that ``learn`` marks.

    Returns the key, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by word counts with one added to each) and ``score``
    (that of the model).
    """
    spark = docs.sparkSession
    blocks = written(read_blocks(docs, learn, key, text).withColumn("block", F.monotonically_increasing_id()), "blocks")
    contexts = written(
        blocks.select(F.explode(F.arrays_zip("contexts", "seen")).alias("x"))
        .groupBy("x.contexts").agg(F.sum("x.seen").alias("n"))
        .select(F.floor(F.col("contexts") / CLASSES).cast("long").alias("context"),
                (F.col("contexts") % CLASSES).alias("class"), "n"), "contexts")
    parts = max(PARTS, 1 << (blocks.count() - 1).bit_length())
    # one after another, so that the shuffle files of one kind are gone before the next is counted
    totals = reduce(DataFrame.unionByName, [
        written(count_evidence(blocks, parts, kind), "totals") for kind in (0, 1, 2, None)])
    sizes = np.zeros((2, CLASSES))
    for r in totals.where("class IS NOT NULL").groupBy("class").agg(F.sum("n").alias("n"), F.sum("words").alias("words")).collect():
        sizes[:, r["class"]] = r.n, r.words
    table = np.exp(train(contexts).log_p(np.arange(CLASSES ** 2)))
    shared = spark.sparkContext.broadcast((sizes, table))
    both = (blocks.select("block", "keys", "learned", "lengths", "codes", "words", "classes").groupBy("block")
            .cogroup(totals.where("of IS NOT NULL").select("of", "part", "seen").groupBy("of")))

    def fit(block: pa.Table, totals: pa.Table) -> pa.Table:
        sums, tokens = Evidence(block, totals, *shared.value).mix()
        used = np.flatnonzero(tokens)
        return pa.table([pa.array(used), pa.array(sums.ravel()[used]), pa.array(tokens.ravel()[used])], ["share", "sums", "tokens"])

    shares = np.zeros(3 * SIZES)
    with shuffles_removed(spark):
        fitted = (both.applyInArrow(fit, "share long, sums double, tokens double")
                  .groupBy("share").agg((F.sum("sums") / F.sum("tokens")).alias("fitted")).collect())
    for r in fitted:
        shares[r.share] = r.fitted
    shares = shares.reshape(3, SIZES)

    def score(block: pa.Table, totals: pa.Table) -> pa.Table:
        sizes, table = shared.value
        n, different = sizes.sum(axis=1)
        found = Evidence(block, totals, sizes, table)
        p, times = found.mix(shares)
        base = np.log10(times + 1) - np.log10(n + different + 1)
        keys, add = block["keys"].combine_chunks().flatten(), lambda v: pa.array(np.add.reduceat(v, found.starts))
        return pa.table([keys, pa.array(found.lengths), add((times > 0).astype(np.int64)), pa.array(np.full(len(keys), int(n))),
                         add(base), add(np.log10(p))],
                        ["k", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return (both.applyInArrow(score, f"k {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
            .withColumnRenamed("k", key))
