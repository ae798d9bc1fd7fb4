"""Dense, repeatable positions in a total order, without a one-task window.

A window with no ``partitionBy`` (or one whose group holds a third of the
rows) runs in a single task.  Instead the rows are range-partitioned on the
order, each chunk is counted, the small table of chunk counts is turned into
offsets, and positions inside a chunk are added to the chunk's offset.  No
task sees more than one range chunk, however skewed the groups are.  Numbering
all rows (``dense_ids``) needs one shuffle; numbering within groups needs a second.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import ensure_checkpoint_dir, shuffle_partitions


def _sort_spec(col: Column | str) -> Column:
    return F.col(col).asc() if isinstance(col, str) else col


def positions(df: DataFrame, order: Sequence[Column | str], name: str,
              group: Sequence[str] = (), running: dict[str, Column] | None = None,
              partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` within ``group``.

    ``order`` must make rows unique within a group.  ``running`` maps output
    names to numeric expressions; each output is the sum of that expression
    over the rows strictly before the row in the same group.

    The chunked frame is checkpointed to the shared checkpoint folder so that
    chunk numbers stay the same when a lost task is recomputed.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    running = dict(running or {})
    parts = partitions or shuffle_partitions(spark)
    group = list(group)
    sort_cols = [F.col(g).asc() for g in group] + [_sort_spec(c) for c in order]

    measured = df.select("*", *[expr.alias(f"_val_{out}") for out, expr in running.items()])
    chunked = (measured.repartitionByRange(parts, *sort_cols)
               .withColumn("_chunk", F.spark_partition_id())
               .checkpoint(eager=True))

    stats = chunked.groupBy(*group, "_chunk").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(f"_val_{out}").alias(f"_tot_{out}") for out in running])
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = stats.select(
        *group, "_chunk",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_tot_{out}").over(before), F.lit(0)).alias(f"_off_{out}")
          for out in running])
    if not group:
        # One offset row per range chunk: bounded by the partition count.
        offsets = F.broadcast(offsets)
    joined = chunked.join(offsets, [*group, "_chunk"])

    within = Window.partitionBy(*group, "_chunk").orderBy(*[_sort_spec(c) for c in order])
    prior = within.rowsBetween(Window.unboundedPreceding, -1)
    out = joined.withColumn(name, (F.row_number().over(within) + F.col("_off_n")).cast("bigint"))
    for col_name in running:
        out = out.withColumn(
            col_name,
            (F.coalesce(F.sum(f"_val_{col_name}").over(prior), F.lit(0))
             + F.col(f"_off_{col_name}")).cast("bigint"))
    drop = ["_chunk", "_off_n"] + [f"_off_{c}" for c in running] + [f"_val_{c}" for c in running]
    return out.drop(*drop)


def dense_ids(df: DataFrame, order: Sequence[Column | str], name: str,
              partitions: int | None = None) -> DataFrame:
    """Number all rows 1, 2, 3 ... in ``order`` (which must be unique).

    The rows are sorted into range partitions, the only shuffle.  There
    ``monotonically_increasing_id`` holds the partition in its upper bits and the
    row's place in the lower 33, so a row's number is its place plus the rows of all
    partitions before it.  The checkpoint in between keeps both as they are when a
    lost task runs again.  One count per partition reaches the driver.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sort_cols = [_sort_spec(c) for c in order]
    placed = (df.repartitionByRange(partitions or shuffle_partitions(spark), *sort_cols)
              .sortWithinPartitions(*sort_cols)
              .withColumn("_place", F.monotonically_increasing_id())
              .checkpoint())
    chunk = F.shiftright("_place", 33).cast("int")
    counts = dict(placed.groupBy(chunk.alias("chunk")).count().collect())
    before = list(accumulate((counts.get(i, 0) for i in range(max(counts, default=0) + 1)), initial=0))
    offset = F.get(F.lit(before), chunk).cast("bigint")
    within = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn(name, offset + within + 1).drop("_place")
