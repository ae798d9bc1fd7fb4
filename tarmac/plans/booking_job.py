"""The booking job: passengers, airports, flights, seats, allocation,
reservations and check-ins, each stage restartable from its stored output."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.seats import STANDARD_LAYOUT, CabinLayout, read_layout
from tarmac.operators import allocation as alloc
from tarmac.operators import rebooking
from tarmac.session import tasks_by_rows
from tarmac.sources.code_list import airports_from_lines
from tarmac.sources.store import TableStore
from tarmac.tables import ALLOCATION_FIELDS, BOOKING_FIELDS, read_table, unique_bookings


class BookingInputs:
    """The input tables of one folder and the plans derived from them.

    Derived plans are built once per instance so that queries composed of
    several stages share one flight numbering and one allocation.
    """

    def __init__(self, spark: SparkSession, data_dir: str, layout_id: int = 1):
        self.spark = spark
        self.data_dir = data_dir
        self.layout_id = layout_id

    @cached_property
    def bookings(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "bookings")

    @cached_property
    def unique(self) -> DataFrame:
        return unique_bookings(self.bookings.select(*ALLOCATION_FIELDS))

    @cached_property
    def layout(self) -> CabinLayout:
        return read_layout(read_table(self.spark, self.data_dir, "cabin_layouts"), self.layout_id)

    @cached_property
    def flights(self) -> DataFrame:
        return alloc.derive_flights(self.bookings, self.layout)

    @cached_property
    def matched(self) -> DataFrame:
        return alloc.match_flights(self.unique, self.flights)

    @cached_property
    def allocation(self) -> DataFrame:
        return alloc.allocate(self.matched, self.layout)

    @cached_property
    def seats(self) -> DataFrame:
        return alloc.build_seat_inventory(self.flights, self.layout)

    @cached_property
    def reservations(self) -> DataFrame:
        return reservations_of(self.matched, self.layout)


def reservations_of(matched: DataFrame, layout: CabinLayout) -> DataFrame:
    """Serve matched bookings and number the seats they get."""
    return alloc.build_reservations(alloc.allocate(matched, layout, ("travel_date", "booking_sec")), layout)


def _store(spark: SparkSession, data_dir: str, job: str, store: TableStore | None) -> TableStore:
    if store is not None:
        return store
    base = TableStore.for_input(spark, data_dir)
    return TableStore(spark, f"{base.root}/{job}")


def passengers_of(bookings: DataFrame) -> DataFrame:
    """The passengers table: one row per booking id with the ten booking fields as given."""
    return unique_bookings(bookings.select("passenger_id", *BOOKING_FIELDS))


def load_passengers(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load bookings into the passengers table; a rerun replaces the table."""
    st = _store(spark, data_dir, "load_passengers", store)
    return st.write("passengers", passengers_of(read_table(spark, data_dir, "bookings")))


def load_airports(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build the airports table from the raw airport code list."""
    st = _store(spark, data_dir, "load_airports", store)
    return st.write("airports", airports_from_lines(read_table(spark, data_dir, "airport_codes")))


def derive_flights(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """One flight per booked route and day, numbered densely; written as the flights table."""
    st = _store(spark, data_dir, "derive_flights", store)
    inputs = BookingInputs(spark, data_dir)
    return st.write("flights", inputs.flights)


def build_seat_inventory(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Every seat of every derived flight, all free; skipped when the seats table has rows."""
    st = _store(spark, data_dir, "build_seat_inventory", store)
    inputs = BookingInputs(spark, data_dir)
    return st.materialize("seats", lambda: inputs.seats)


def match_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each booking with its derived flight."""
    return BookingInputs(spark, data_dir).matched.select("passenger_id", "flight_id")


def booking_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """First come, first served position and earlier valid demand per booking."""
    inputs = BookingInputs(spark, data_dir)
    return alloc.booking_queue(inputs.matched).select(
        "passenger_id", "flight_id", "queue_pos", "earlier_demand")


def queue_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every booking with a flight, listed as served: by travel day, booking time and id."""
    inputs = BookingInputs(spark, data_dir)
    named = unique_bookings(inputs.bookings, "firstname", "lastname", "source", "dest", "travel_date",
                            "requested_class", "booking_sec", "npass")
    queue = alloc.booking_queue(alloc.match_flights(named, inputs.flights))
    return queue.select("flight_id", "queue_pos", "passenger_id", "firstname", "lastname", "source", "dest",
                        "travel_date", "requested_class", "booking_sec", "npass").orderBy(
        "travel_date", F.col("booking_sec").asc_nulls_first(), "passenger_id")


def allocate_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats granted per class and the outcome of every booking with a flight."""
    return BookingInputs(spark, data_dir).allocation


def _with_outcome(spark: SparkSession, data_dir: str, *outcomes: str) -> DataFrame:
    return allocate_seats(spark, data_dir).where(F.col("outcome").isin(*outcomes))


def allocate_requested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings seated whole in the class they asked for."""
    return _with_outcome(spark, data_dir, "requested")


def allocate_upgraded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings seated whole in a higher class because their own was full."""
    return _with_outcome(spark, data_dir, "upgraded")


def allocate_downgraded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings seated whole in a lower class because no class at or above theirs had room."""
    return _with_outcome(spark, data_dir, "downgraded")


def allocate_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings seated across classes, fully (split) or partly (partial)."""
    return _with_outcome(spark, data_dir, "split", "partial")


def allocate_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid bookings that found no free seat on their flight."""
    return _with_outcome(spark, data_dir, "cancelled")


def rebook_cancelled(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Move bookings that found no seat to the next later flight of their route with room."""
    st = _store(spark, data_dir, "rebook_cancelled", store)
    inputs = BookingInputs(spark, data_dir)
    served = st.materialize("allocation", lambda: alloc.allocate(
        inputs.matched, keep=rebooking.BOOKING_COLUMNS))
    return rebooking.rebook(served, STANDARD_LAYOUT)


def build_reservations(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """One reservation per granted seat; skipped when the reservations table has rows."""
    st = _store(spark, data_dir, "build_reservations", store)
    inputs = BookingInputs(spark, data_dir)
    return st.materialize("reservations", lambda: inputs.reservations)


def mark_reserved_seats(spark: SparkSession, data_dir: str, match_class: bool = True,
                        store: TableStore | None = None) -> DataFrame:
    """Replace the seats table with every held seat marked reserved."""
    st = _store(spark, data_dir, "mark_reserved_seats", store)
    inputs = BookingInputs(spark, data_dir)
    seats = st.materialize("seats", lambda: inputs.seats)
    reservations = st.materialize("reservations", lambda: inputs.reservations)
    return st.write("seats", alloc.mark_reserved(seats, reservations, match_class))


def derive_checkins(spark: SparkSession, data_dir: str, seed: int = 0,
                    store: TableStore | None = None) -> DataFrame:
    """Repeatable check-ins for the stored reservations; written as the check-in table."""
    st = _store(spark, data_dir, "derive_checkins", store)
    checkins = alloc.derive_checkins(read_table(spark, data_dir, "stored_reservations"),
                                     read_table(spark, data_dir, "stored_flights"), seed)
    return st.write("checkins", checkins)


def fill_store(st: TableStore, passengers: Callable[[], DataFrame], codes: DataFrame, layout: CabinLayout,
               seed: int = 0) -> dict[str, DataFrame]:
    """The six tables of the store, each made from the stored ones before it and kept if it has rows."""
    booked = st.materialize("passengers", passengers)
    airports = st.materialize("airports", lambda: airports_from_lines(codes))
    flights = st.materialize("flights", lambda: alloc.derive_flights(booked, layout))
    matched = alloc.match_flights(booked, flights)
    with tasks_by_rows(st.spark, max(booked.count(), flights.count() * layout.total)):
        reservations = st.materialize("reservations", lambda: reservations_of(matched, layout))
        seats = st.materialize("seats", lambda: alloc.mark_reserved(
            alloc.build_seat_inventory(flights, layout), reservations, match_class=True))
        checkins = st.materialize("checkins", lambda: alloc.derive_checkins(reservations, flights, seed))
    return {"passengers": booked, "airports": airports, "flights": flights, "seats": seats,
            "reservations": reservations, "checkins": checkins}


def reservation_run(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                    seed: int = 0) -> DataFrame:
    """Run the whole booking job and report rows per written table.

    Each stage is skipped when its table already holds a committed,
    non-empty version, so a rerun or a restart after a stop continues where
    the last one ended and never duplicates rows.  Later stages read the
    stored tables of earlier ones, so ids stay consistent across restarts.
    """
    st = _store(spark, data_dir, "reservation_run", store)
    inputs = BookingInputs(spark, data_dir)
    tables = fill_store(st, lambda: passengers_of(inputs.bookings),
                        read_table(spark, data_dir, "airport_codes"), inputs.layout, seed)
    out = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


# DuckDB statements that state what each query returns, over tables registered under their own
# names; tests compare each stage with its statement.

DERIVE_FLIGHTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY source, dest, travel_date) AS BIGINT) AS flight_id,
       source AS origin, dest AS destination, travel_date,
       50 AS first_class_seats, 100 AS business_class_seats, 150 AS economy_class_seats
FROM (SELECT DISTINCT source, dest, travel_date FROM bookings
      WHERE source IS NOT NULL AND dest IS NOT NULL AND travel_date IS NOT NULL)
"""

MATCH_FLIGHTS_SQL = f"""
WITH f AS ({DERIVE_FLIGHTS_SQL})
SELECT b.passenger_id, f.flight_id
FROM (SELECT DISTINCT ON (passenger_id) * FROM bookings) b
JOIN f ON b.source = f.origin AND b.dest = f.destination AND b.travel_date = f.travel_date
"""

BOOKING_QUEUE_SQL = f"""
WITH f AS ({DERIVE_FLIGHTS_SQL}),
m AS (
  SELECT b.*, f.flight_id,
         CASE WHEN lower(b.requested_class) IN ('economy', 'business', 'first') AND b.npass >= 1
              THEN b.npass ELSE 0 END AS valid_n
  FROM (SELECT DISTINCT ON (passenger_id) * FROM bookings) b
  JOIN f ON b.source = f.origin AND b.dest = f.destination AND b.travel_date = f.travel_date)
SELECT passenger_id, flight_id,
       row_number() OVER w AS queue_pos,
       CAST(coalesce(sum(valid_n) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT)
         AS earlier_demand
FROM m
WINDOW w AS (PARTITION BY flight_id ORDER BY booking_sec ASC NULLS FIRST, passenger_id)
"""

LOAD_PASSENGERS_SQL = """
SELECT DISTINCT ON (passenger_id) passenger_id, firstname, lastname, address, age, source, dest,
       travel_date, requested_class, booking_sec, npass
FROM bookings
"""

LOAD_AIRPORTS_SQL = """
SELECT DISTINCT regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS iata_code FROM airport_codes
WHERE regexp_replace(line, '^\\s+|\\s+$', '', 'g') <> ''
"""

DERIVE_CHECKINS_SQL = """
WITH r AS (
  SELECT r.reservation_id, r.passenger_id, r.flight_id, f.travel_date,
         CAST(('0x' || substr(md5('0:' || CAST(r.reservation_id AS VARCHAR)), 1, 8)) AS UBIGINT) AS h
  FROM stored_reservations r JOIN stored_flights f USING (flight_id))
SELECT reservation_id, passenger_id, flight_id, h % 2 = 0 AS check_in,
       CASE WHEN h % 2 = 0 THEN travel_date END AS check_in_date,
       CASE WHEN h % 2 = 0 THEN CAST(travel_date AS TIMESTAMP)
            - to_hours(CAST(1 + (h // 2) % 4 AS BIGINT)) END AS check_in_ts
FROM r
"""

# The sequential model of the allocation: a recursive statement that serves
# one booking per flight per step, carrying the free seats of each class.
# It also returns the booking fields the summaries need.
ALLOCATION_SQL = f"""
WITH RECURSIVE
f AS ({DERIVE_FLIGHTS_SQL}),
m AS (
  SELECT b.passenger_id, f.flight_id, b.source, b.dest, b.travel_date, b.booking_sec, b.npass,
         b.requested_class, lower(b.requested_class) AS cls,
         coalesce(lower(b.requested_class) IN ('economy', 'business', 'first') AND b.npass >= 1, false) AS valid
  FROM (SELECT DISTINCT ON (passenger_id) * FROM bookings) b
  JOIN f ON b.source = f.origin AND b.dest = f.destination AND b.travel_date = f.travel_date),
q AS (
  SELECT flight_id, passenger_id, cls, npass AS n,
         row_number() OVER (PARTITION BY flight_id ORDER BY booking_sec ASC NULLS FIRST, passenger_id) AS rn
  FROM m WHERE valid),
s(flight_id, rn, fr, br, er, passenger_id, gf, gb, ge, tgt) AS (
  SELECT DISTINCT flight_id, 0, 50, 100, 150, NULL::BIGINT, 0, 0, 0, NULL::VARCHAR FROM q
  UNION ALL
  SELECT flight_id, rn, fr - gf, br - gb, er - ge, passenger_id, gf, gb, ge, tgt FROM (
    SELECT x.*,
      CASE WHEN tgt IS NULL THEN least(n - least(n, er) - least(n - least(n, er), br), fr)
           WHEN tgt = 'first' THEN n ELSE 0 END AS gf,
      CASE WHEN tgt IS NULL THEN least(n - least(n, er), br) WHEN tgt = 'business' THEN n ELSE 0 END AS gb,
      CASE WHEN tgt IS NULL THEN least(n, er) WHEN tgt = 'economy' THEN n ELSE 0 END AS ge
    FROM (
      SELECT s.flight_id, q.rn, s.fr, s.br, s.er, q.passenger_id, q.n,
        CASE
          WHEN q.cls = 'first' AND s.fr >= q.n THEN 'first'
          WHEN q.cls = 'business' AND s.br >= q.n THEN 'business'
          WHEN q.cls = 'economy' AND s.er >= q.n THEN 'economy'
          WHEN q.cls = 'economy' AND s.fr >= q.n THEN 'first'
          WHEN q.cls = 'economy' AND s.br >= q.n THEN 'business'
          WHEN q.cls = 'business' AND s.fr >= q.n THEN 'first'
          WHEN q.cls = 'business' AND s.er >= q.n THEN 'economy'
          WHEN q.cls = 'first' AND s.br >= q.n THEN 'business'
          WHEN q.cls = 'first' AND s.er >= q.n THEN 'economy'
        END AS tgt
      FROM s JOIN q ON q.flight_id = s.flight_id AND q.rn = s.rn + 1) x) y),
a AS (
  SELECT m.*, s.gf, s.gb, s.ge, s.tgt FROM m LEFT JOIN s ON s.passenger_id = m.passenger_id AND s.rn > 0)
SELECT passenger_id, flight_id,
  CASE WHEN NOT valid THEN 'invalid'
       WHEN tgt = cls THEN 'requested'
       WHEN tgt IS NOT NULL AND (CASE tgt WHEN 'first' THEN 3 WHEN 'business' THEN 2 ELSE 1 END)
            > (CASE cls WHEN 'first' THEN 3 WHEN 'business' THEN 2 ELSE 1 END) THEN 'upgraded'
       WHEN tgt IS NOT NULL THEN 'downgraded'
       WHEN gf + gb + ge = npass THEN 'split'
       WHEN gf + gb + ge > 0 THEN 'partial'
       ELSE 'cancelled' END AS outcome,
  CAST(coalesce(gf, 0) AS INTEGER) AS first_seats, CAST(coalesce(gb, 0) AS INTEGER) AS business_seats,
  CAST(coalesce(ge, 0) AS INTEGER) AS economy_seats,
  source, dest, travel_date, requested_class, npass, valid
FROM a
"""

_COLS = "passenger_id, flight_id, outcome, first_seats, business_seats, economy_seats"

ALLOCATE_SEATS_SQL = f"SELECT {_COLS} FROM ({ALLOCATION_SQL})"
ALLOCATE_REQUESTED_SQL = f"SELECT {_COLS} FROM ({ALLOCATION_SQL}) WHERE outcome = 'requested'"
ALLOCATE_UPGRADED_SQL = f"SELECT {_COLS} FROM ({ALLOCATION_SQL}) WHERE outcome = 'upgraded'"
ALLOCATE_DOWNGRADED_SQL = f"SELECT {_COLS} FROM ({ALLOCATION_SQL}) WHERE outcome = 'downgraded'"
ALLOCATE_SPLIT_SQL = f"SELECT {_COLS} FROM ({ALLOCATION_SQL}) WHERE outcome IN ('split', 'partial')"
ALLOCATE_CANCELLED_SQL = f"SELECT {_COLS} FROM ({ALLOCATION_SQL}) WHERE outcome = 'cancelled'"

# Seat position p (1..300) runs first (rows of ABCDE), business (ABCDE),
# economy (ABCDEF); a label is the row number then the letter.
BUILD_SEAT_INVENTORY_SQL = f"""
WITH f AS ({DERIVE_FLIGHTS_SQL}),
p AS (
  SELECT p, CASE WHEN p <= 50 THEN 'first' WHEN p <= 150 THEN 'business' ELSE 'economy' END AS c,
         CASE WHEN p <= 50 THEN p WHEN p <= 150 THEN p - 50 ELSE p - 150 END AS k
  FROM range(1, 301) t(p))
SELECT CAST((f.flight_id - 1) * 300 + p.p AS BIGINT) AS seat_id, f.flight_id, p.c AS seat_class,
       CAST((k - 1) // (CASE WHEN c = 'economy' THEN 6 ELSE 5 END) + 1 AS VARCHAR)
         || substr(CASE WHEN c = 'economy' THEN 'ABCDEF' ELSE 'ABCDE' END,
                   CAST((k - 1) % (CASE WHEN c = 'economy' THEN 6 ELSE 5 END) + 1 AS INTEGER), 1)
         AS seat_number,
       false AS is_reserved
FROM f, p
"""

BUILD_RESERVATIONS_SQL = f"""
WITH a AS (SELECT * FROM ({ALLOCATION_SQL})),
b AS (SELECT DISTINCT ON (passenger_id) passenger_id, booking_sec FROM bookings),
g AS (
  SELECT a.passenger_id, a.flight_id, a.travel_date, b.booking_sec, c.seat_class, c.class_pos, c.granted
  FROM a JOIN b USING (passenger_id),
  LATERAL (VALUES ('economy', 0, a.economy_seats), ('business', 1, a.business_seats),
                  ('first', 2, a.first_seats)) c(seat_class, class_pos, granted)
  WHERE c.granted > 0),
o AS (
  SELECT *, coalesce(sum(granted) OVER (PARTITION BY flight_id, seat_class
            ORDER BY booking_sec ASC NULLS FIRST, passenger_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM g),
s AS (
  SELECT o.*, before + i AS k FROM o, range(1, 301) t(i) WHERE i <= granted)
SELECT CAST(row_number() OVER (ORDER BY travel_date, booking_sec ASC NULLS FIRST, passenger_id,
                               class_pos, k) AS BIGINT) AS reservation_id,
       passenger_id, flight_id, seat_class,
       CAST((k - 1) // (CASE WHEN seat_class = 'economy' THEN 6 ELSE 5 END) + 1 AS VARCHAR)
         || substr(CASE WHEN seat_class = 'economy' THEN 'ABCDEF' ELSE 'ABCDE' END,
                   CAST((k - 1) % (CASE WHEN seat_class = 'economy' THEN 6 ELSE 5 END) + 1 AS INTEGER), 1)
         AS seat_number
FROM s
"""

MARK_RESERVED_SEATS_SQL = f"""
WITH seats AS ({BUILD_SEAT_INVENTORY_SQL}),
held AS (SELECT DISTINCT flight_id, seat_class, seat_number FROM ({BUILD_RESERVATIONS_SQL}))
SELECT s.seat_id, s.flight_id, s.seat_class, s.seat_number, h.flight_id IS NOT NULL AS is_reserved
FROM seats s LEFT JOIN held h USING (flight_id, seat_class, seat_number)
"""
