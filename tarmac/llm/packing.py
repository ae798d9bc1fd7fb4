"""Pack documents into fixed-length training sequences by online best fit.

Each document's tokens and one end token form one item; an item longer than a
sequence is cut into full sequences, its first piece taking the remainder.  A
packer holds a fixed number of open sequences and finds the one that a piece
fills best in a bitset keyed by free space.  When a new sequence must open and
all places are taken, the fullest one closes.

A null text counts as empty: a piece with the end token alone.  Repeated rows
are packed as often as they occur.  An empty table gives an empty result.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tarmac.llm.bpe import UNITS
from tarmac.llm.texts import map_texts
from tarmac.llm.word_ids import unit_coder

PIECE = "piece int, start long, length long, ids_crc32 long"


class BestFit:
    """Bounded-space online best fit over sequences of ``capacity`` tokens."""

    def __init__(self, capacity: int, open_sequences: int):
        self.capacity, self.open_sequences = capacity, open_sequences
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces = 0  # bit n is set if an open sequence has n tokens free
        self.open = self.started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset for a piece of ``length`` tokens."""
        fitting = self.spaces >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open == self.open_sequences and length < self.capacity:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            free, sequence = self.capacity, self.started
            self.started += 1
        if free > length:
            self.by_space[free - length].append(sequence)
            self.spaces |= 1 << free - length
            self.open += 1
        return sequence, self.capacity - free

    def _take(self, free: int) -> int:
        sequence = self.by_space[free].pop()
        if not self.by_space[free]:
            self.spaces ^= 1 << free
        self.open -= 1
        return sequence


def cut(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0,
        key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` tokens: the key, piece, start, length, CRC-32 of the ids."""
    def start():
        coder = unit_coder(vocabulary, UNITS.findall)

        def pieces(texts: list) -> tuple:
            rows = []
            for row, found in enumerate(coder.encode(texts)):
                ids = np.append(np.frombuffer(found, coder.kind), end_id).astype("<u4")
                data, begin, piece = memoryview(ids.tobytes()), 0, 0
                end = len(ids) % capacity or capacity
                while begin < len(ids):
                    rows.append((row, piece, begin, end - begin, zlib.crc32(data[4 * begin:4 * end])))
                    begin, end, piece = end, end + capacity, piece + 1
            source, piece, begin, length, crc = map(list, zip(*rows))
            return source, {"piece": pa.array(piece, pa.int32()), "start": begin, "length": length,
                            "ids_crc32": crc}
        return pieces

    return map_texts(docs, PIECE, start, key, text)


def pack(docs: DataFrame, vocabulary: str, capacity: int = 2048, open_sequences: int = 1024,
         end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece with its ``sequence_id`` and ``offset``.

    Only piece lengths are shuffled, never texts.  Pieces come to the packers in
    the order of a hash of their key, so that lengths are mixed and a task that
    runs again gives the same sequences.
    """
    def run(batches):
        packer, first = BestFit(capacity, open_sequences), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [packer.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in placed], pa.int64()),
                 pa.array([o for _, o in placed], pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"])

    kind = docs.schema[key].dataType.simpleString()
    pieces = cut(docs, vocabulary, capacity, end_id, key, text).withColumnRenamed(key, "k")
    return (pieces.repartition("k", "piece").sortWithinPartitions(F.xxhash64("k", "piece"), "k", "piece")
            .mapInArrow(run, f"k {kind}, {PIECE}, sequence_id long, offset long")
            .withColumnRenamed("k", key))
