"""Exactly-once table sinks for ``foreachBatch``.

Each micro-batch writes its rows to its own ``batch_id=<N>`` folder with
overwrite, so a batch that Spark replays after a failure rewrites the same
folder instead of adding a second copy.  A replayed batch gets the same
rows because the stream's state is restored to the version before it.
Work per batch grows with the batch, not with the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tarmac.sources.store import _fs


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a
    glob that matches exactly that file."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Rows written by all batches of ``table``."""
    try:
        return spark.read.schema(
            StructType(schema.fields + [StructField("batch_id", LongType())])).parquet(table).drop("batch_id")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_batch(spark: SparkSession, table: str, schema: StructType, batch_id: int) -> DataFrame:
    """Rows written by one batch of ``table``."""
    return spark.read.schema(schema).parquet(f"{table}/batch_id={batch_id}")


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def append_batches(table: str, schema: StructType) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's rows to its own folder."""

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*schema.fieldNames()), table, batch_id)

    return run


def upsert_batches(table: str, schema: StructType) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for update-mode output: each batch writes
    the rows it changed; :func:`latest_rows` reads the newest row per key."""
    return append_batches(table, schema)


def latest_rows(spark: SparkSession, table: str, schema: StructType, key: Sequence[str]) -> DataFrame:
    """The newest row per key across the batches of an :func:`upsert_batches` table.

    Null keys form their own groups.  The newest row is chosen with a
    combinable aggregate, so a key updated in every batch costs one partial
    row per task.
    """
    key = list(key)
    values = [c for c in schema.fieldNames() if c not in key]
    try:
        rows = spark.read.schema(
            StructType(schema.fields + [StructField("batch_id", LongType())])).parquet(table)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    newest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return newest.select(*key, "_v.*").select(*schema.fieldNames())


class RunningSums:
    """Sums per key over all batches so far, kept beside a stream's table.

    The sums after batch ``n`` (counted from 1) cover as many of the last batches as the
    largest power of two that divides ``n``.  So the sums before any batch are in at most
    log2(n) + 1 folders, each with one row per key, and a batch rewrites few older sums.  A
    batch reads only folders of earlier batches and overwrites its own, so replaying it
    changes nothing.  Rows are stored in key order: a filter on the first key column reads
    only the files and row groups that can match.
    """

    def __init__(self, path: str, key: Sequence[str], values: Sequence[str], schema: StructType):
        self.path, self.key, self.values = path, list(key), list(values)
        self.schema = StructType([schema[c] for c in self.key] + [StructField(c, LongType()) for c in self.values])

    @staticmethod
    def folders(n: int, after: int = 0) -> list[int]:
        """The folders that together cover the batches from ``after`` + 1 to ``n``."""
        found = []
        while n > after:
            found.append(n)
            n -= n & -n
        return found

    def _read(self, spark: SparkSession, folders: list[int]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[f"{self.path}/upto={n}" for n in folders])

    def _sum(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.key).agg(*[F.sum(c).alias(c) for c in self.values])

    def before(self, spark: SparkSession, batch_id: int, where: Column | None = None) -> DataFrame:
        """One row per key with its sums over the batches before ``batch_id`` (from 0)."""
        rows = self._read(spark, self.folders(batch_id))
        return self._sum(rows if where is None else rows.where(where))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Take the rows of a batch into the sums."""
        n = batch_id + 1
        older = self._read(rows.sparkSession, self.folders(n - 1, after=n - (n & -n)))
        (self._sum(rows.select(*self.key, *self.values).unionByName(older)).orderBy(*self.key)
         .write.mode("overwrite").parquet(f"{self.path}/upto={n}"))
