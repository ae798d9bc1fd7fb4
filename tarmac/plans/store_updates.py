"""Jobs that carry an existing store on: new flights, a further round of bookings, repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.booking import flight_key_present
from tarmac.functions.seats import CabinLayout, read_layout
from tarmac.operators import allocation as alloc
from tarmac.operators.joins import left_join_nullable
from tarmac.operators.ordering import dense_ids
from tarmac.operators.row_changes import append_rows, update_rows
from tarmac.plans.booking_job import _store
from tarmac.plans.store_reports import with_held_flag
from tarmac.sources.store import TableStore
from tarmac.tables import ALLOCATION_FIELDS, read_table, unique_bookings

FLIGHT_KEY = ["origin", "destination", "travel_date"]
# Seats of a flight that was inserted without capacities.
CAPACITY_DEFAULTS = {"first_class_seats": 50, "business_class_seats": 100, "economy_class_seats": 150}


def highest_id(table: DataFrame, column: str) -> int:
    return table.agg(F.max(column)).first()[0] or 0


def with_booked_flights(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Flights and, with the next ids, every booked flight that they lack."""
    booked = (bookings.where(flight_key_present())
              .select(F.col("source").alias("origin"), F.col("dest").alias("destination"), "travel_date").distinct())
    new = dense_ids(booked.join(flights, FLIGHT_KEY, "left_anti"), FLIGHT_KEY, "flight_id")
    new = new.withColumn("flight_id", F.col("flight_id") + highest_id(flights, "flight_id"))
    return append_rows(flights, new, CAPACITY_DEFAULTS)


def insert_flights(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Insert the booked flights that the stored table lacks, with default capacities."""
    st = _store(spark, data_dir, "insert_flights", store)
    return st.materialize("flights", lambda: with_booked_flights(
        read_table(spark, data_dir, "stored_flights"), read_table(spark, data_dir, "bookings")))


def with_new_seats(seats: DataFrame, flights: DataFrame, stored_flights: DataFrame,
                   layout: CabinLayout) -> DataFrame:
    """Seats and, with higher ids, the free cabins of flights inserted after the stored ones."""
    top, last = highest_id(stored_flights, "flight_id"), highest_id(seats, "seat_id")
    new = flights.where(F.col("flight_id") > top).select((F.col("flight_id") - top).alias("flight_id"))
    cabins = alloc.build_seat_inventory(new, layout).withColumns(
        {"flight_id": F.col("flight_id") + top, "seat_id": F.col("seat_id") + last})
    return append_rows(seats, cabins)


def serve_waiting(bookings: DataFrame, flights: DataFrame, seats: DataFrame, reservations: DataFrame) -> DataFrame:
    """Reservations, numbered on from the highest, for bookings that have none yet.

    They get the seats still free on the newest flight of their route and day.
    Once those are stored and the seats marked, a second call grants nothing.
    """
    waiting = unique_bookings(bookings.select(*ALLOCATION_FIELDS)).join(
        reservations.select("passenger_id"), "passenger_id", "left_anti")
    newest = flights.groupBy(*FLIGHT_KEY).agg(F.max("flight_id").alias("flight_id"))
    free = alloc.free_seats(seats, reservations)
    # a flight without free seats is full
    served = alloc.allocate(alloc.match_flights(waiting, newest), CabinLayout(()), ("travel_date", "booking_sec"),
                            alloc.seats_left(free))
    new = alloc.build_reservations(served, free=free)
    return new.withColumn("reservation_id", F.col("reservation_id") + highest_id(reservations, "reservation_id"))


def next_booking_run(spark: SparkSession, data_dir: str, store: TableStore | None = None, seed: int = 0) -> DataFrame:
    """Serve waiting bookings from the seats that the store still has free.

    Returns the new reservations.  The store holds them, and the flights, seats,
    reservations and new check-ins after the round.  A table that is there is
    kept, so a restart goes on where the job stopped.
    """
    st = _store(spark, data_dir, "next_booking_run", store)
    bookings, old_flights, old_seats, reservations = (
        read_table(spark, data_dir, name)
        for name in ("bookings", "stored_flights", "stored_seats", "stored_reservations"))
    layout = read_layout(read_table(spark, data_dir, "cabin_layouts"))
    flights = st.materialize("flights", lambda: with_booked_flights(old_flights, bookings))
    seats = st.materialize("seats_before", lambda: with_new_seats(old_seats, flights, old_flights, layout))
    new = st.materialize("new_reservations", lambda: serve_waiting(bookings, flights, seats, reservations))
    st.materialize("reservations", lambda: append_rows(reservations, new))
    st.materialize("seats", lambda: update_rows(
        with_held_flag(seats, new), F.col("_held"), {"is_reserved": F.lit(True)}).select(*seats.columns))
    st.materialize("new_checkins", lambda: alloc.derive_checkins(new, flights, seed))
    return new


def merged_flights(flights: DataFrame) -> DataFrame:
    """``flight_id`` and ``kept_id``: the highest id among flights of one route and day.

    A flight without a route or day is its own.
    """
    newest = flights.dropna(subset=FLIGHT_KEY).groupBy(*FLIGHT_KEY).agg(F.max("flight_id").alias("kept_id"))
    return flights.join(newest, FLIGHT_KEY, "left").select(
        "flight_id", F.coalesce("kept_id", "flight_id").alias("kept_id"))


def reseat(reservations: DataFrame, layout: CabinLayout) -> DataFrame:
    """Leave each seat to its lowest reservation_id and seat the others anew.

    The others are served by id, each as a party of one.  ``result`` is kept, moved,
    cancelled (the flight is full) or invalid (no such seat; left as stored).
    """
    spark = reservations.sparkSession
    # one cabin: as many rows as a flight has seats
    cabin = alloc.build_seat_inventory(spark.range(1, 2).toDF("flight_id"), layout).select(
        F.col("seat_class").alias("_class"), F.col("seat_number").alias("_label"))
    placed = reservations.join(
        F.broadcast(cabin), (F.lower("seat_class") == F.col("_class")) & (F.col("seat_number") == F.col("_label")), "left")
    named = F.col("flight_id").isNotNull() & F.col("_class").isNotNull()
    invalid = placed.where(~named).select(*reservations.columns, F.lit("invalid").alias("result"))
    seated = placed.where(named).withColumn("seat_class", F.col("_class")).select(*reservations.columns)

    seat = ["flight_id", "seat_class", "seat_number"]
    holders = seated.groupBy(*seat).agg(F.min("reservation_id").alias("reservation_id"))
    kept = seated.join(holders.select("reservation_id"), "reservation_id", "left_semi")
    others = seated.join(holders.select("reservation_id"), "reservation_id", "left_anti")
    flights = others.select("flight_id").distinct()
    free = alloc.build_seat_inventory(flights, layout).join(holders, seat, "left_anti")
    parties = others.select(
        F.col("reservation_id").alias("passenger_id"), "flight_id", F.col("seat_class").alias("requested_class"),
        F.lit(1).alias("npass"), F.lit(None).cast("int").alias("booking_sec"),
        F.lit(None).cast("date").alias("travel_date"))
    served = alloc.allocate(parties, CabinLayout(()), ("travel_date", "booking_sec"), alloc.seats_left(free))
    new = alloc.granted_seats(served, free=free).select(
        F.col("passenger_id").alias("reservation_id"), "seat_class", "seat_number")
    moved = others.drop("seat_class", "seat_number").join(new, "reservation_id", "left").withColumn(
        "result", F.when(F.col("seat_number").isNull(), "cancelled").otherwise("moved"))
    return kept.withColumn("result", F.lit("kept")).unionByName(moved).unionByName(invalid)


def repair_double_sales(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge flights stored twice and reseat reservations whose seat was already sold."""
    st = _store(spark, data_dir, "repair_double_sales", store)
    flights = read_table(spark, data_dir, "stored_flights")
    merged = merged_flights(flights)
    st.materialize("flights", lambda: flights.join(merged.where("flight_id = kept_id"), "flight_id", "left_semi"))
    stored = read_table(spark, data_dir, "stored_reservations")
    moved = left_join_nullable(stored, merged.withColumnRenamed("flight_id", "_old"), "flight_id", "_old")
    current = moved.withColumn("flight_id", F.coalesce("kept_id", "flight_id")).select(
        "reservation_id", "passenger_id", "flight_id", "seat_class", "seat_number")
    return st.materialize("reservations", lambda: reseat(
        current, read_layout(read_table(spark, data_dir, "cabin_layouts"))))


# DuckDB statement of the flights after the insert.
INSERT_FLIGHTS_SQL = """
SELECT flight_id, origin, destination, travel_date, first_class_seats, business_class_seats, economy_class_seats
FROM stored_flights
UNION ALL
SELECT CAST((SELECT coalesce(max(flight_id), 0) FROM stored_flights)
            + row_number() OVER (ORDER BY source, dest, travel_date) AS BIGINT), source, dest, travel_date, 50, 100, 150
FROM (SELECT DISTINCT source, dest, travel_date FROM bookings
      WHERE source IS NOT NULL AND dest IS NOT NULL AND travel_date IS NOT NULL) b
WHERE NOT EXISTS (SELECT 1 FROM stored_flights f
                  WHERE f.origin = b.source AND f.destination = b.dest AND f.travel_date = b.travel_date)
"""
