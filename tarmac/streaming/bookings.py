"""Streaming jobs over booking records as they arrive.

Each job reads the bookings as a file stream with an explicit schema, keeps
its progress in a checkpoint folder and writes through an exactly-once sink
(:mod:`tarmac.streaming.sinks`), so a restart resumes where it stopped
without losing or repeating rows.  No watermark drops late rows: a record
that arrives days after its travel date still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.booking import CLASS_ORDER, flight_key_present, utc_day
from tarmac.functions.seats import STANDARD_LAYOUT, CabinLayout
from tarmac.operators.allocation import allocate
from tarmac.streaming.sinks import (
    RunningSums, append_batches, latest_rows, read_batch, read_batches, stream_source_path, upsert_batches,
    write_batch,
)
from tarmac.tables import BOOKINGS_SCHEMA

LATE_SCHEMA = T.StructType([
    T.StructField("passenger_id", T.LongType()),
    T.StructField("travel_date", T.DateType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("days_late", T.IntegerType()),
])

ROUTE_HOUR_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("bookings", T.LongType()),
    T.StructField("seats", T.LongType()),
])

SERVED_SCHEMA = T.StructType([
    T.StructField("passenger_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("travel_date", T.DateType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("first_seats", T.IntegerType()),
    T.StructField("business_seats", T.IntegerType()),
    T.StructField("economy_seats", T.IntegerType()),
])


def booking_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Bookings under ``path`` (a file or a folder of Parquet files) as a stream."""
    reader = spark.readStream.schema(BOOKINGS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_source_path(spark, path))


def _run(df: DataFrame, fn, checkpoint: str, output_mode: str = "append") -> None:
    query = (df.writeStream.outputMode(output_mode).foreachBatch(fn)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def ingest_bookings(spark: SparkSession, source: str, table: str, checkpoint: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Append arriving bookings to ``table``, one row per passenger_id.

    The stream drops ids it has seen (kept in its state store, with no
    watermark), so a copy that arrives in a later batch, after a restart or
    late, adds nothing.  Returns the table's rows.
    """
    rows = booking_stream(spark, source, files_per_batch).dropDuplicates(["passenger_id"])
    _run(rows, append_batches(table, BOOKINGS_SCHEMA), checkpoint)
    return read_batches(spark, table, BOOKINGS_SCHEMA)


def late_arrivals(spark: SparkSession, source: str, table: str, checkpoint: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Quarantine records received on a UTC day after their travel date, once per id."""
    arrival_day = utc_day(F.col("received_at"))
    late = (booking_stream(spark, source, files_per_batch)
            .where(F.col("travel_date").isNotNull() & (arrival_day > F.col("travel_date")))
            .dropDuplicates(["passenger_id"])
            .select("passenger_id", "travel_date", "received_at",
                    F.datediff(arrival_day, F.col("travel_date")).cast("int").alias("days_late")))
    _run(late, append_batches(table, LATE_SCHEMA), checkpoint)
    return read_batches(spark, table, LATE_SCHEMA)


def route_counts_hourly(spark: SparkSession, source: str, table: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Bookings and seats per route and UTC hour of arrival, updated as rows arrive.

    Copies of a booking count once: the stream drops repeated passenger_ids
    (kept in state, with no watermark, so a late copy is still recognised).
    The running counts live in the stream's state store; each batch writes
    the groups it changed, and the newest row per group is the count.
    """
    rows = booking_stream(spark, source, files_per_batch).dropDuplicates(["passenger_id"])
    counts = (rows.groupBy("source", "dest", F.window("received_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("bookings"),
                   F.sum(F.when(F.col("npass") >= 1, F.col("npass")).otherwise(0)).cast("bigint").alias("seats"))
              .select("source", "dest", F.col("w.start").alias("window_start"), "bookings", "seats"))
    _run(counts, upsert_batches(table, ROUTE_HOUR_SCHEMA), checkpoint, output_mode="update")
    return latest_rows(spark, table, ROUTE_HOUR_SCHEMA, ["source", "dest", "window_start"])


def allocate_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                    layout: CabinLayout = STANDARD_LAYOUT, files_per_batch: int | None = None) -> DataFrame:
    """Serve bookings first come, first served as they arrive.

    Each batch is allocated like a whole table, from the seats that earlier
    batches left on its flights; re-sent copies are dropped before.  The seats
    taken per flight are kept as running sums (``<table>_taken``), so a batch
    reads one small row per flight of its own travel days, never earlier
    bookings.  A replayed batch reads only what batches before it left, so it
    grants the same seats again.
    """
    flight = ["source", "dest", "travel_date"]
    taken = RunningSums(f"{table}_taken", ["travel_date", "source", "dest"], [f"{c}_seats" for c in CLASS_ORDER],
                        SERVED_SCHEMA)

    def serve(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        arrived = batch.withColumn("flight_id", F.struct(*flight)).persist()
        days = arrived.agg(F.min("travel_date").alias("first"), F.max("travel_date").alias("last")).first()
        left = (taken.before(session, batch_id, F.col("travel_date").between(days["first"], days["last"]))
                .join(arrived.select(*flight).distinct(), flight, "left_semi")
                .select(F.struct(*flight).alias("flight_id"),
                        *[(F.lit(layout.capacity(c)) - F.col(f"{c}_seats")).cast("int").alias(f"{c}_left")
                          for c in CLASS_ORDER]))
        write_batch(allocate(arrived, layout, tuple(flight), left).select(*SERVED_SCHEMA.fieldNames()),
                    table, batch_id)
        arrived.unpersist()
        taken.add(read_batch(session, table, SERVED_SCHEMA, batch_id), batch_id)

    rows = (booking_stream(spark, source, files_per_batch).where(flight_key_present())
            .dropDuplicates(["passenger_id"]))
    _run(rows, serve, checkpoint)
    return read_batches(spark, table, SERVED_SCHEMA)
