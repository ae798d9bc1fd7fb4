"""Reports over bookings and their allocation.

All of them read the bookings table of a folder; those over the allocation
share one flight numbering and one allocation plan per call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.booking import class_key, class_or_invalid, is_valid_booking, utc_day, valid_npass
from tarmac.operators import allocation as alloc
from tarmac.operators.cleaning import drop_incomplete_rows as drop_incomplete
from tarmac.plans.booking_job import (
    ALLOCATION_SQL, MARK_RESERVED_SEATS_SQL, BookingInputs, mark_reserved_seats,
)
from tarmac.sources.code_list import airports_from_lines
from tarmac.tables import BOOKING_FIELDS, read_table, unique_bookings

def _granted():
    return F.col("first_seats") + F.col("business_seats") + F.col("economy_seats")


def _detailed_allocation(inputs: BookingInputs) -> DataFrame:
    return alloc.allocate(inputs.matched, inputs.layout,
                          keep=("source", "dest", "travel_date", "requested_class", "npass"))


def outcome_counts_per_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings, seats asked and seats granted per flight and outcome."""
    a = _detailed_allocation(BookingInputs(spark, data_dir))
    return a.groupBy("flight_id", "outcome").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(valid_npass()).cast("bigint").alias("seats_asked"),
        F.sum(_granted()).cast("bigint").alias("seats_granted"))


def route_demand_vs_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: flights, bookings, seats asked, granted and left unserved, cancellations."""
    a = _detailed_allocation(BookingInputs(spark, data_dir))
    out = a.groupBy(F.col("source").alias("origin"), F.col("dest").alias("destination")).agg(
        F.count_distinct("flight_id").alias("flights"),
        F.count(F.lit(1)).alias("bookings"),
        F.sum(valid_npass()).cast("bigint").alias("seats_asked"),
        F.sum(_granted()).cast("bigint").alias("seats_granted"),
        F.count_if(F.col("outcome") == "cancelled").alias("cancelled"))
    return out.select("origin", "destination", "flights", "bookings", "seats_asked",
                      "seats_granted", (F.col("seats_asked") - F.col("seats_granted")).alias("seats_unserved"),
                      "cancelled")


def class_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats and bookings by requested class and granted class."""
    a = _detailed_allocation(BookingInputs(spark, data_dir)).where(F.col("outcome") != "invalid")
    per_class = a.select(
        class_key().alias("requested"),
        F.explode(F.array(
            F.struct(F.lit("first").alias("granted"), F.col("first_seats").alias("seats")),
            F.struct(F.lit("business").alias("granted"), F.col("business_seats").alias("seats")),
            F.struct(F.lit("economy").alias("granted"), F.col("economy_seats").alias("seats")),
        )).alias("g")).select("requested", "g.granted", "g.seats").where(F.col("seats") > 0)
    return per_class.groupBy("requested", "granted").agg(
        F.sum("seats").cast("bigint").alias("seats"), F.count(F.lit(1)).alias("bookings"))


def daily_allocation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per travel day: flights, bookings, seats asked and granted, sold-out flights, cancellations."""
    inputs = BookingInputs(spark, data_dir)
    a = _detailed_allocation(inputs)
    per_flight = a.groupBy("flight_id", "travel_date").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(valid_npass()).cast("bigint").alias("seats_asked"),
        F.sum(_granted()).cast("bigint").alias("seats_granted"),
        F.count_if(F.col("outcome") == "cancelled").alias("cancelled"))
    total = inputs.layout.total
    return per_flight.groupBy("travel_date").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("bookings").cast("bigint").alias("bookings"),
        F.sum("seats_asked").cast("bigint").alias("seats_asked"),
        F.sum("seats_granted").cast("bigint").alias("seats_granted"),
        F.count_if(F.col("seats_granted") >= total).alias("sold_out"),
        F.sum("cancelled").cast("bigint").alias("cancelled"))


def seat_map_per_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free and reserved seats per flight and class, with the free labels in seat order.

    A group is one class of one flight, so it never holds more seats than
    the cabin has.
    """
    seats = mark_reserved_seats(spark, data_dir, match_class=True)
    return seats.groupBy("flight_id", "seat_class").agg(
        F.count_if(~F.col("is_reserved")).alias("free_seats"),
        F.count_if(F.col("is_reserved")).alias("reserved_seats"),
        F.transform(
            F.sort_array(F.collect_list(F.when(~F.col("is_reserved"),
                                               F.struct("seat_id", "seat_number")))),
            lambda s: s["seat_number"]).alias("free_labels"))


def oversold_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived flights whose valid demand exceeds their seats."""
    inputs = BookingInputs(spark, data_dir)
    total = inputs.layout.total
    demand = inputs.matched.groupBy("flight_id").agg(
        F.sum(valid_npass()).cast("bigint").alias("demand"))
    return (inputs.flights.join(demand.where(F.col("demand") > total), "flight_id")
            .select("flight_id", "origin", "destination", "travel_date", "demand",
                    (F.col("demand") - total).alias("excess")))


def invalid_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings whose class or party size the allocation cannot use."""
    b = unique_bookings(read_table(spark, data_dir, "bookings"), "requested_class", "npass")
    bad_class = class_key().isNull()
    bad_npass = F.col("npass").isNull() | (F.col("npass") < 1)
    reason = (F.when(bad_class & bad_npass, F.lit("both"))
              .when(bad_class, F.lit("class")).otherwise(F.lit("npass")))
    return (b.where(bad_class | bad_npass)
            .select("passenger_id", "requested_class", "npass", reason.alias("reason")))


def class_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How requested class is spelled and which class each spelling counts as."""
    b = unique_bookings(read_table(spark, data_dir, "bookings"), "requested_class")
    return b.groupBy("requested_class").agg(F.count(F.lit(1)).alias("bookings")).select(
        "requested_class", class_key().alias("normalized"), "bookings")


def party_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of party sizes by class (unknown classes as 'invalid')."""
    b = unique_bookings(read_table(spark, data_dir, "bookings"), "requested_class", "npass")
    return b.groupBy(class_or_invalid().alias("class"), "npass").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(F.coalesce(F.col("npass"), F.lit(0))).cast("bigint").alias("seats"))


def booking_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and seats asked per hour of booking time and class."""
    b = unique_bookings(read_table(spark, data_dir, "bookings"), "booking_sec", "requested_class", "npass")
    return b.groupBy(F.floor(F.col("booking_sec") / 3600).cast("int").alias("hour"),
                     class_or_invalid().alias("class")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(F.when(F.col("npass") >= 1, F.col("npass")).otherwise(0)).cast("bigint").alias("seats"))


def late_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking records that arrived after their travel day had ended (UTC)."""
    return late_rows(unique_bookings(read_table(spark, data_dir, "bookings"), "travel_date", "received_at"))


def late_rows(bookings: DataFrame) -> DataFrame:
    """Rows received on a UTC day after their travel date, with whole days late."""
    arrival_day = utc_day(F.col("received_at"))
    return (bookings.where(F.col("travel_date").isNotNull()
                           & (arrival_day > F.col("travel_date")))
            .select("passenger_id", "travel_date", "received_at",
                    F.datediff(arrival_day, F.col("travel_date")).cast("int").alias("days_late")))


def duplicate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings loaded more than once under different ids.

    Copies are found by grouping on all ten fields (nulls equal).  The
    groups are counted with a combinable aggregate, then joined back on the
    fields; a huge copy group stays one row on the group side and adaptive
    execution splits it on the booking side.
    """
    b = unique_bookings(read_table(spark, data_dir, "bookings"), *BOOKING_FIELDS)
    groups = (b.groupBy(*BOOKING_FIELDS)
              .agg(F.min("passenger_id").alias("group_id"), F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") >= 2))
    g = groups.select(*[F.col(c).alias(f"_g_{c}") for c in BOOKING_FIELDS], "group_id", "copies")
    cond = None
    for c in BOOKING_FIELDS:
        term = F.col(c).eqNullSafe(F.col(f"_g_{c}"))
        cond = term if cond is None else cond & term
    return b.join(g, cond).select("passenger_id", "group_id", "copies")


def distinct_projection(spark: SparkSession, data_dir: str,
                        columns: tuple[str, ...] = ("source", "dest", "travel_date", "requested_class")) -> DataFrame:
    """Chosen columns of the bookings with repeated rows removed (nulls equal)."""
    return read_table(spark, data_dir, "bookings").select(*columns).distinct()


def drop_incomplete_rows(spark: SparkSession, data_dir: str,
                         columns: tuple[str, ...] = ("source", "dest", "travel_date", "requested_class", "npass")) -> DataFrame:
    """Bookings rows that have every field the allocation needs."""
    return drop_incomplete(read_table(spark, data_dir, "bookings"), columns)


def unknown_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport codes used by bookings that the airports table does not know."""
    airports = airports_from_lines(read_table(spark, data_dir, "airport_codes"))
    b = unique_bookings(read_table(spark, data_dir, "bookings"), "source", "dest")
    used = b.select(F.explode(F.array(
        F.struct(F.lit("source").alias("role"), F.col("source").alias("code")),
        F.struct(F.lit("dest").alias("role"), F.col("dest").alias("code")))).alias("u")
    ).select("u.role", "u.code").where(F.col("code").isNotNull())
    counts = used.groupBy("role", "code").agg(F.count(F.lit(1)).alias("bookings"))
    return counts.join(airports, counts["code"] == airports["iata_code"], "left_anti")


# DuckDB statements that state what each query returns, over tables registered under their own
# names; tests compare each report with its statement.

_UNIQUE_BOOKINGS = "(SELECT DISTINCT ON (passenger_id) * FROM bookings)"
_CLASS = ("CASE WHEN lower(requested_class) IN ('economy', 'business', 'first') "
          "THEN lower(requested_class) END")

CLASS_SPELLING_REPORT_SQL = f"""
SELECT requested_class, {_CLASS} AS normalized, count(*) AS bookings
FROM {_UNIQUE_BOOKINGS} b GROUP BY requested_class
"""

PARTY_SIZE_DISTRIBUTION_SQL = f"""
SELECT coalesce({_CLASS}, 'invalid') AS class, npass, count(*) AS bookings,
       CAST(sum(coalesce(npass, 0)) AS BIGINT) AS seats
FROM {_UNIQUE_BOOKINGS} b GROUP BY ALL
"""

BOOKING_VOLUME_BY_HOUR_SQL = f"""
SELECT CAST(booking_sec // 3600 AS INTEGER) AS hour, coalesce({_CLASS}, 'invalid') AS class,
       count(*) AS bookings, CAST(sum(CASE WHEN npass >= 1 THEN npass ELSE 0 END) AS BIGINT) AS seats
FROM {_UNIQUE_BOOKINGS} b GROUP BY ALL
"""

INVALID_BOOKINGS_SQL = f"""
SELECT passenger_id, requested_class, npass,
       CASE WHEN {_CLASS} IS NULL AND (npass IS NULL OR npass < 1) THEN 'both'
            WHEN {_CLASS} IS NULL THEN 'class' ELSE 'npass' END AS reason
FROM {_UNIQUE_BOOKINGS} b
WHERE {_CLASS} IS NULL OR npass IS NULL OR npass < 1
"""

LATE_BOOKINGS_SQL = f"""
SELECT passenger_id, travel_date, received_at,
       CAST(date_diff('day', travel_date, CAST(received_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days_late
FROM {_UNIQUE_BOOKINGS} b
WHERE travel_date IS NOT NULL
  AND CAST(received_at AT TIME ZONE 'UTC' AS DATE) > travel_date
"""

DUPLICATE_BOOKINGS_SQL = f"""
WITH u AS {_UNIQUE_BOOKINGS},
g AS (
  SELECT firstname, lastname, address, age, source, dest, travel_date, requested_class,
         booking_sec, npass, min(passenger_id) AS group_id, count(*) AS copies
  FROM u GROUP BY ALL HAVING count(*) >= 2)
SELECT u.passenger_id, g.group_id, g.copies
FROM u JOIN g ON u.firstname IS NOT DISTINCT FROM g.firstname
  AND u.lastname IS NOT DISTINCT FROM g.lastname AND u.address IS NOT DISTINCT FROM g.address
  AND u.age IS NOT DISTINCT FROM g.age AND u.source IS NOT DISTINCT FROM g.source
  AND u.dest IS NOT DISTINCT FROM g.dest AND u.travel_date IS NOT DISTINCT FROM g.travel_date
  AND u.requested_class IS NOT DISTINCT FROM g.requested_class
  AND u.booking_sec IS NOT DISTINCT FROM g.booking_sec AND u.npass IS NOT DISTINCT FROM g.npass
"""

DISTINCT_PROJECTION_SQL = """
SELECT DISTINCT source, dest, travel_date, requested_class FROM bookings
"""

DROP_INCOMPLETE_ROWS_SQL = """
SELECT * FROM bookings
WHERE source IS NOT NULL AND dest IS NOT NULL AND travel_date IS NOT NULL
  AND requested_class IS NOT NULL AND npass IS NOT NULL
"""

UNKNOWN_AIRPORT_CODES_SQL = f"""
WITH airports AS (
  SELECT DISTINCT regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS iata_code FROM airport_codes),
u AS {_UNIQUE_BOOKINGS},
used AS (
  SELECT 'source' AS role, source AS code FROM u WHERE source IS NOT NULL
  UNION ALL SELECT 'dest', dest FROM u WHERE dest IS NOT NULL)
SELECT role, code, count(*) AS bookings FROM used
WHERE code NOT IN (SELECT iata_code FROM airports WHERE iata_code <> '')
GROUP BY ALL
"""

_FLIGHTS = """(SELECT row_number() OVER (ORDER BY source, dest, travel_date) AS flight_id,
       source AS origin, dest AS destination, travel_date
  FROM (SELECT DISTINCT source, dest, travel_date FROM bookings
        WHERE source IS NOT NULL AND dest IS NOT NULL AND travel_date IS NOT NULL))"""

OVERSOLD_FLIGHTS_SQL = f"""
WITH f AS {_FLIGHTS},
d AS (
  SELECT f.flight_id, CAST(sum(CASE WHEN {_CLASS} IS NOT NULL AND npass >= 1 THEN npass ELSE 0 END) AS BIGINT) AS demand
  FROM {_UNIQUE_BOOKINGS} b JOIN f ON b.source = f.origin AND b.dest = f.destination
    AND b.travel_date = f.travel_date
  GROUP BY f.flight_id)
SELECT f.flight_id, f.origin, f.destination, f.travel_date, d.demand, d.demand - 300 AS excess
FROM f JOIN d USING (flight_id) WHERE d.demand > 300
"""

_VALID_N = "CASE WHEN valid THEN npass ELSE 0 END"
_GRANTED_SQL = "first_seats + business_seats + economy_seats"

OUTCOME_COUNTS_PER_FLIGHT_SQL = f"""
SELECT flight_id, outcome, count(*) AS bookings, CAST(sum({_VALID_N}) AS BIGINT) AS seats_asked,
       CAST(sum({_GRANTED_SQL}) AS BIGINT) AS seats_granted
FROM ({ALLOCATION_SQL}) GROUP BY flight_id, outcome
"""

ROUTE_DEMAND_VS_CAPACITY_SQL = f"""
SELECT source AS origin, dest AS destination, count(DISTINCT flight_id) AS flights,
       count(*) AS bookings, CAST(sum({_VALID_N}) AS BIGINT) AS seats_asked,
       CAST(sum({_GRANTED_SQL}) AS BIGINT) AS seats_granted,
       CAST(sum({_VALID_N}) - sum({_GRANTED_SQL}) AS BIGINT) AS seats_unserved,
       count(*) FILTER (WHERE outcome = 'cancelled') AS cancelled
FROM ({ALLOCATION_SQL}) GROUP BY source, dest
"""

CLASS_TRANSITION_MATRIX_SQL = f"""
WITH a AS (SELECT * FROM ({ALLOCATION_SQL}) WHERE valid),
g AS (
  SELECT lower(requested_class) AS requested, 'first' AS granted, first_seats AS seats FROM a
  UNION ALL SELECT lower(requested_class), 'business', business_seats FROM a
  UNION ALL SELECT lower(requested_class), 'economy', economy_seats FROM a)
SELECT requested, granted, CAST(sum(seats) AS BIGINT) AS seats, count(*) AS bookings
FROM g WHERE seats > 0 GROUP BY ALL
"""

DAILY_ALLOCATION_SUMMARY_SQL = f"""
WITH per AS (
  SELECT flight_id, travel_date, count(*) AS bookings, sum({_VALID_N}) AS asked,
         sum({_GRANTED_SQL}) AS granted, count(*) FILTER (WHERE outcome = 'cancelled') AS cancelled
  FROM ({ALLOCATION_SQL}) GROUP BY flight_id, travel_date)
SELECT travel_date, count(*) AS flights, CAST(sum(bookings) AS BIGINT) AS bookings,
       CAST(sum(asked) AS BIGINT) AS seats_asked, CAST(sum(granted) AS BIGINT) AS seats_granted,
       count(*) FILTER (WHERE granted >= 300) AS sold_out, CAST(sum(cancelled) AS BIGINT) AS cancelled
FROM per GROUP BY travel_date
"""

SEAT_MAP_PER_FLIGHT_SQL = f"""
SELECT flight_id, seat_class, count(*) FILTER (WHERE NOT is_reserved) AS free_seats,
       count(*) FILTER (WHERE is_reserved) AS reserved_seats,
       coalesce(list(seat_number ORDER BY seat_id) FILTER (WHERE NOT is_reserved), []) AS free_labels
FROM ({MARK_RESERVED_SEATS_SQL}) GROUP BY flight_id, seat_class
"""
