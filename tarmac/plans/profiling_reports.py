"""Profiles of the bookings table for data teams working at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.booking import class_or_invalid, flight_key_present
from tarmac.operators.profiling import approx_distinct, approx_quantiles, heavy_hitters, profile
from tarmac.tables import read_table, unique_bookings

BOOKING_TIME_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def profile_table(spark: SparkSession, data_dir: str, name: str = "bookings") -> DataFrame:
    """Row count, column count, types and nulls of a stored table."""
    return profile(read_table(spark, data_dir, name))


def approx_distinct_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of each bookings column."""
    return approx_distinct(read_table(spark, data_dir, "bookings"))


def approx_booking_time_quantiles(spark: SparkSession, data_dir: str,
                                  quantiles=BOOKING_TIME_QUANTILES) -> DataFrame:
    """Estimated booking-time quantiles per requested class."""
    b = unique_bookings(read_table(spark, data_dir, "bookings"), "requested_class", "booking_sec").select(
        class_or_invalid().alias("class"), "booking_sec")
    out = approx_quantiles(b, "class", "booking_sec", quantiles)
    return out.select("class", "q", F.col("booking_sec").cast("int").alias("booking_sec"))


def heavy_hitter_flights(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Routes and days that draw more than ``share`` of all booking rows."""
    b = read_table(spark, data_dir, "bookings").where(flight_key_present())
    return heavy_hitters(b, ["source", "dest", "travel_date"], share)
