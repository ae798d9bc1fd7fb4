"""Token ids on disk as directly addressable codes.

An id is split into one-byte chunks, lowest first.  Level 0 holds the first chunk
of every id, level 1 the second chunk of those that have one, and so on.  A bitmap
per level says which ids go on, and a rank directory counts its set bits, so any
token is found by following ranks, without decoding its neighbours; a run of
tokens is a run at every level.

A store is a Parquet table of segments.  Each holds the tokens of some whole
documents in ascending key order, with the documents' keys and lengths.

A null text counts as empty.  Each text is followed by one end token.  Rows with
equal keys are stored one after another.  An empty table gives an empty store.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tarmac.llm.texts import map_texts
from tarmac.llm.word_ids import spaced_words, unit_coder

#: Bits that one entry of the rank directory covers.
BLOCK = 512
SEGMENT = ("range_no int, segment_no int, keys {kind}, lengths binary, n_tokens long, "
           "chunks array<binary>, goes_on array<binary>, ranks array<binary>")


class DirectCodes:
    """Chunk levels, continuation bitmaps and rank directories of a run of ids."""

    def __init__(self, chunks: list[bytes], goes_on: list[bytes], ranks: list[bytes]):
        self.chunks = [np.frombuffer(c, np.uint8) for c in chunks]
        self.goes_on = [np.frombuffer(b, np.uint8) for b in goes_on]
        self.ranks = [np.frombuffer(r, np.uint32) for r in ranks]

    @staticmethod
    def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
        chunks, goes_on, ranks = [], [], []
        while len(ids):
            chunks.append((ids & 255).astype(np.uint8).tobytes())
            more = ids > 255
            bits = np.packbits(more, bitorder="little")
            counts = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.uint32)
            goes_on.append(bits.tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(counts)]).astype(np.uint32).tobytes())
            ids = ids[more] >> 8
        return chunks, goes_on, ranks

    def _rank(self, level: int, at: int) -> int:
        """Ids before place ``at`` that go on to the next level."""
        block = at // BLOCK
        bits = self.goes_on[level][block * BLOCK // 8:(at + 7) // 8]
        return int(self.ranks[level][block]) + int(
            np.unpackbits(bits, count=at - block * BLOCK, bitorder="little").sum())

    def __getitem__(self, run: slice) -> np.ndarray:
        """The ids from ``run.start`` to ``run.stop``."""
        start, stop = run.start, run.stop
        ids, rows = np.zeros(stop - start, np.uint32), slice(None)
        for level, chunk in enumerate(self.chunks):
            if start == stop:
                break
            part = chunk[start:stop].astype(np.uint32) << 8 * level
            first = start // 8
            more = np.unpackbits(self.goes_on[level][first:(stop + 7) // 8],
                                 bitorder="little")[start - 8 * first:stop - 8 * first].astype(bool)
            ids[rows] += part
            rows = np.flatnonzero(more) if level == 0 else rows[more]
            start = self._rank(level, start)
            stop = start + len(rows)
        return ids


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int = 1,
                 segment_tokens: int = 1 << 20, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text and write the ids to ``path`` in ascending key order.

    Key ranges of about equal row counts are found on the key column alone; tokens,
    not texts, are then shuffled, and each range is written by one task.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.percentile_approx(key, [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges)
                       ).first()[0] or []
    cuts = sorted(set(cuts))

    def start():
        coder = unit_coder(vocabulary, spaced_words)
        end = np.array([end_id], coder.kind).tobytes()
        return lambda texts: (None, {"ids": [ids + end for ids in coder.encode(texts)]})

    def segments(batches):
        width = unit_coder(vocabulary, spaced_words).kind
        number, at, keys, parts, size = 0, None, [], [], 0

        def segment():
            ids = np.frombuffer(b"".join(parts), width)
            chunks, goes_on, ranks = DirectCodes.pack(ids)
            lengths = np.array([len(p) // width.itemsize for p in parts], np.int64).tobytes()
            return pa.RecordBatch.from_pylist([dict(
                range_no=at, segment_no=number, keys=keys, lengths=lengths, n_tokens=len(ids),
                chunks=chunks, goes_on=goes_on, ranks=ranks)], schema=schema)

        for batch in batches:
            schema = pa.schema([("range_no", pa.int32()), ("segment_no", pa.int32()),
                                ("keys", pa.list_(batch.schema.field(0).type)), ("lengths", pa.binary()),
                                ("n_tokens", pa.int64()), *((n, pa.list_(pa.binary()))
                                                            for n in ("chunks", "goes_on", "ranks"))])
            for k, ids, range_no in zip(*(c.to_pylist() for c in batch.columns)):
                if parts and (range_no != at or size >= segment_tokens * width.itemsize):
                    yield segment()
                    number, keys, parts, size = number + 1, [], [], 0
                at = range_no
                keys.append(k)
                parts.append(ids)
                size += len(ids)
        if parts:
            yield segment()

    kind = docs.schema[key].dataType.simpleString()
    below = F.array(*map(F.lit, cuts)) if cuts else F.array().cast(f"array<{kind}>")
    # places of the cuts: the number of cuts below a key is its range
    range_no = F.coalesce(F.size(F.filter(below, lambda c: c < F.col("k"))), F.lit(0)).cast("int")
    tokens = map_texts(docs, "ids binary", start, key, text).withColumnRenamed(key, "k")
    (tokens.select("k", "ids", range_no.alias("range_no"))
     .repartitionById(max(1, len(cuts) + 1), "range_no").sortWithinPartitions("range_no", "k")
     .mapInArrow(segments, SEGMENT.format(kind=f"array<{kind}>"))
     .write.option("compression", "zstd").parquet(path))


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Key, ``start`` (tokens of all documents before it), ``n_tokens`` and CRC-32 of each document."""
    stored = spark.read.parquet(path)
    # one row per segment, with its running total inside its range, then over the ranges
    sizes = stored.select("range_no", "segment_no", "n_tokens")
    until = lambda w: F.coalesce(F.sum("n_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = (sizes.groupBy("range_no").agg(F.sum("n_tokens").alias("n_tokens"))
              .select("range_no", until(Window.orderBy("range_no")).alias("range_start")))
    starts = (sizes.select("range_no", "segment_no", until(Window.partitionBy("range_no").orderBy("segment_no"))
                           .alias("inside"))
              .join(ranges, "range_no")
              .select("range_no", "segment_no", (F.col("inside") + F.col("range_start")).alias("first")))

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                keys = batch.column(0)[row].values
                lengths, chunks, goes_on, ranks = (batch.column(i)[row].as_py() for i in range(1, 5))
                codes, number = DirectCodes(chunks, goes_on, ranks), batch.column(5)[row].as_py()
                segment = batch.column(6)[row].as_py()
                sizes = np.frombuffer(lengths, np.int64)
                ends = np.cumsum(sizes)
                crcs = [zlib.crc32(codes[e - n:e].astype("<u4").tobytes()) for e, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(np.full(len(sizes), number, np.int32)),
                     pa.array(np.full(len(sizes), segment, np.int32)),
                     pa.array(ends - sizes), pa.array(sizes), pa.array(crcs, pa.int64())],
                    ["k", "range_no", "segment_no", "local", "n_tokens", "ids_crc32"])

    kind = stored.schema["keys"].dataType.elementType.simpleString()
    rows = (stored.select("keys", "lengths", "chunks", "goes_on", "ranks", "range_no", "segment_no")
            .mapInArrow(run, f"k {kind}, range_no int, segment_no int, local long, n_tokens long, ids_crc32 long"))
    return (rows.join(starts, ["range_no", "segment_no"])
            .select(F.col("k").alias(key), (F.col("first") + F.col("local")).alias("start"), "n_tokens", "ids_crc32"))
