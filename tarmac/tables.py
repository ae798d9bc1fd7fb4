"""Reading the input tables and the schemas the store declares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Ten booking fields carried by the passengers table, in store order.
BOOKING_FIELDS = [
    "firstname", "lastname", "address", "age", "source", "dest",
    "travel_date", "requested_class", "booking_sec", "npass",
]

# Booking columns the allocation reads.
ALLOCATION_FIELDS = ["passenger_id", "source", "dest", "travel_date", "requested_class",
                     "booking_sec", "npass"]

PASSENGERS_SCHEMA = T.StructType([
    T.StructField("passenger_id", T.LongType()),
    T.StructField("firstname", T.StringType()),
    T.StructField("lastname", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("source", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("travel_date", T.DateType()),
    T.StructField("requested_class", T.StringType()),
    T.StructField("booking_sec", T.IntegerType()),
    T.StructField("npass", T.IntegerType()),
])

BOOKINGS_SCHEMA = T.StructType(
    PASSENGERS_SCHEMA.fields + [T.StructField("received_at", T.TimestampType())])

FLIGHTS_SCHEMA = T.StructType([
    T.StructField("flight_id", T.LongType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("travel_date", T.DateType()),
    T.StructField("first_class_seats", T.IntegerType()),
    T.StructField("business_class_seats", T.IntegerType()),
    T.StructField("economy_class_seats", T.IntegerType()),
])

SEATS_SCHEMA = T.StructType([
    T.StructField("seat_id", T.LongType()),
    T.StructField("flight_id", T.LongType()),
    T.StructField("seat_class", T.StringType()),
    T.StructField("seat_number", T.StringType()),
    T.StructField("is_reserved", T.BooleanType()),
])

RESERVATIONS_SCHEMA = T.StructType([
    T.StructField("reservation_id", T.LongType()),
    T.StructField("passenger_id", T.LongType()),
    T.StructField("flight_id", T.LongType()),
    T.StructField("seat_class", T.StringType()),
    T.StructField("seat_number", T.StringType()),
])

CHECKINS_SCHEMA = T.StructType([
    T.StructField("reservation_id", T.LongType()),
    T.StructField("passenger_id", T.LongType()),
    T.StructField("flight_id", T.LongType()),
    T.StructField("check_in", T.BooleanType()),
    T.StructField("check_in_date", T.DateType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def unique_bookings(bookings: DataFrame, *columns: str) -> DataFrame:
    """One row per passenger_id, with ``columns`` (all columns when none are named).

    Rows that share a passenger_id are re-sent exact copies of one record,
    so removing repeated rows leaves one row per booking.  The rows are
    hashed on passenger_id and de-duplicated by a hash aggregate on the row
    (no sort), which leaves the result partitioned by passenger_id for the
    joins on it that follow.  Name the columns a job needs so that only
    those are shuffled.
    """
    if columns:
        keep = ["passenger_id"] + [c for c in columns if c != "passenger_id"]
        bookings = bookings.select(*keep)
    return bookings.repartition("passenger_id").distinct()
