"""Quality filter by importance resampling.

Two generative models of hashed n-grams are learned, one from texts of the wanted
kind and one from all raw texts.  A document's weight is the ratio of its
probabilities under the two.  Rows are then drawn without replacement in proportion
to their weights: each gets Gumbel noise on its log weight, and the top k stay.

Some n-grams run over the shape of the text (case, digits, punctuation, spacing, and
whether a word repeats the one before) and tell how it is written.  Others run over its
letters and tell words from letters at random, and wording that good texts do not have.

A null or empty text has no n-grams; its log weight is null and it is not kept.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tarmac.llm.language import FEATURES as LETTERS, trigram_counts
from tarmac.llm.storage import written
from tarmac.llm.texts import map_texts, with_texts

FEATURES = 1 << 13
#: Counts by kind, each a distribution of its own: shape, letters, repeated words.
KINDS = (slice(0, FEATURES), slice(FEATURES, FEATURES + LETTERS), slice(FEATURES + LETTERS, None))
SIZE = FEATURES + LETTERS + 2
#: Letters by case and digits become one sign each; other ASCII characters stay.
SHAPES = bytes(ord("a") if b > 127 or chr(b).islower() else ord("A") if chr(b).isupper()
               else ord("0") if chr(b).isdigit() else b for b in range(256))
RUN = re.compile(rb"(.)\1+", re.S)
BLOCK = 1 << 20


def text_counts(text: str | None) -> np.ndarray:
    """Counts of the hashed n-grams of a text's shape and of its letters; the last two:
    words that do not repeat the word before them, and words that do."""
    counts = np.zeros(SIZE, np.int64)
    counts[KINDS[1]] = trigram_counts(text)
    for at in range(0, len(text or ""), BLOCK):
        part = text[at:at + BLOCK]
        shape = part.encode("utf-8", "replace").translate(SHAPES)
        b = np.frombuffer(b"  " + shape + b"  ", np.uint8).astype(np.uint32)
        # one sign for a run of equal signs, with its length up to two
        first = np.flatnonzero(np.diff(b, prepend=256))
        runs = b[first] << 1 | (np.diff(first, append=len(b)) > 1)
        code = runs[:-2] << 16 | runs[1:-1] << 8 | runs[2:]
        counts[:FEATURES] += np.bincount((code * np.uint32(2654435761)) >> np.uint32(19), minlength=FEATURES)
        words = part.split()
        again = sum(map(eq, words, words[1:]))
        counts[KINDS[2]] += len(words) - again, again
    return counts


def learn(docs: DataFrame, target: Column, text: str = "text", prior: float = 4096.0) -> np.ndarray:
    """Log ratio of each n-gram's probability in target rows to that in all rows."""
    def start():
        def count(texts: list) -> tuple:
            sums = np.zeros((2, SIZE), np.int64)
            for value in texts:
                found = text_counts(value[1:])
                sums[0] += found
                if value[0] == "1":
                    sums[1] += found
            seen = np.flatnonzero(sums[0])
            return [0] * len(seen), {"feature": pa.array(seen, pa.int32()), "raw": sums[0][seen], "wanted": sums[1][seen]}
        return count

    marked = docs.where(F.col(f"`{text}`").isNotNull()).select(
        F.lit(0).alias("k"), F.concat(F.when(target, "1").otherwise("0"), F.col(f"`{text}`")).alias("t"))
    rows = (map_texts(marked, "feature int, raw long, wanted long", start, "k", "t")
            .groupBy("feature").agg(F.sum("raw").alias("raw"), F.sum("wanted").alias("wanted")).toPandas())
    counts = np.zeros((2, SIZE))
    counts[:, rows["feature"]] = rows["wanted"], rows["raw"]
    ratio = np.empty(SIZE)
    for part in KINDS:
        wanted, raw = counts[0][part], counts[1][part] + 1
        raw /= raw.sum()
        # a rare n-gram's ratio leans towards 1: its wanted count starts from the raw model
        ratio[part] = np.log((wanted + prior * raw) / (wanted.sum() + prior) / raw)
    return ratio


def weigher(docs: DataFrame, ratio: np.ndarray, certainty: float = 50.0) -> Callable[[], Callable[[list], tuple]]:
    """What tasks run over texts: ``log_weight``, the mean log ratio of a text's n-grams times
    ``certainty``, so that a long text weighs no more than a short one."""
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    def start():
        ratio = shared.value

        def mean(text: str | None) -> float | None:
            if not text:
                return None
            counts = text_counts(text)
            return float(certainty * sum(counts[k] @ ratio[k] / max(counts[k].sum(), 1) for k in KINDS))
        return lambda texts: (None, {"log_weight": pa.array([mean(t) for t in texts], pa.float64())})

    return start


def kth_largest(df: DataFrame, column: str, k: int, bins: int = 1000) -> float | None:
    """The k-th largest value, found by narrowing a histogram of ``bins`` counts."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    above = 0
    while low is not None and low < high:
        step = (high - low) / bins
        place = F.least(F.floor((F.col(column) - low) / step), F.lit(bins - 1)).alias("bin")
        inside = df.where(F.col(column).between(low, high)).groupBy(place).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        for r in sorted(inside, key=lambda r: -r.bin):
            if above + r.n >= k:
                low, high = r.low, r.high
                break
            above += r.n
        else:
            return low
    return low


def draw(rows: DataFrame, keep: int | None, doubt: float, key: str, seed: int) -> DataFrame:
    """Stored rows with ``log_weight``, ``draw`` (with Gumbel noise) and ``kept``."""
    unit = (F.shiftrightunsigned(F.xxhash64(F.col(f"`{key}`"), F.lit(seed)), 12) + F.lit(0.5)) / F.lit(2.0 ** 52)
    drawn = written(rows.withColumn("draw", F.col("log_weight") - F.log(-F.log(unit))), "weights")
    if keep is None:
        keep = drawn.where(F.col("log_weight") >= float(np.log(doubt))).count()
    least = kth_largest(drawn.where("draw is not null"), "draw", keep) if keep else None
    return drawn.withColumn("kept", F.coalesce(F.col("draw") >= F.lit(least).cast("double"), F.lit(False)))


def resample(docs: DataFrame, target: Column, keep: int | None = None, doubt: float = 1e-9, seed: int = 1,
             key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, ``log_weight``, ``draw`` (with Gumbel noise) and ``kept`` of every row.

    ``keep`` rows stay; by default as many as have a weight above ``doubt``, that is
    all but those that are surely not of the wanted kind.  Rows that tie with the last
    one kept also stay.  Rows with the same key share their noise.
    """
    weights = map_texts(docs, "log_weight double", weigher(docs, learn(docs, target, text)), key, text)
    return draw(weights, keep, doubt, key, seed)


def like_wanted(docs: DataFrame, target: Column, doubt: float = 1e-9, seed: int = 1, text: str = "text") -> DataFrame:
    """The rows that :func:`resample` keeps, whole; equal texts share their noise."""
    columns = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*columns)
    own = columns[docs.columns.index(text)]
    rows = with_texts(plain, "log_weight double", weigher(docs, learn(docs, target, text)), own)
    return draw(rows, None, doubt, own, seed).where("kept").select(*columns).toDF(*docs.columns)
