"""Row changes and round trips on the stored tables: INSERT, MERGE, UPDATE,
DELETE and CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.row_changes import insert_rows, upsert_rows
from tarmac.plans.booking_job import _store, passengers_of
from tarmac.plans.store_reports import with_held_flag
from tarmac.sources.store import TableStore
from tarmac.tables import BOOKINGS_SCHEMA, PASSENGERS_SCHEMA, read_table

# Bookings received before this instant form the existing passengers table
# in the insert example; later ones are the rows to insert.
INSERT_CUTOFF = "2025-06-01 00:00:00+00:00"


def update_seats(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Mark as reserved every stored seat that a stored reservation holds.

    Only seats whose flag changes are written; they and a list of files are the new version
    of the seats table, and the old one stays readable.
    """
    st = _store(spark, data_dir, "update_seats", store)
    st.materialize("seats", lambda: read_table(spark, data_dir, "stored_seats"))
    reservations = read_table(spark, data_dir, "stored_reservations")
    held = lambda seats: with_held_flag(seats, reservations).where("_held AND NOT is_reserved <=> true")
    st.update("seats", held, {"is_reserved": F.lit(True)})
    return st.read("seats")


def delete_rows(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Delete check-in records of reservations that never checked in.

    A row whose condition is null stays.  The new version of the table marks the deleted
    rows and writes none of the others.
    """
    st = _store(spark, data_dir, "delete_rows", store)
    st.materialize("checkins", lambda: read_table(spark, data_dir, "stored_checkins"))
    st.delete("checkins", "check_in = false AND check_in_date IS NULL")
    return st.read("checkins")


def insert_passengers(spark: SparkSession, data_dir: str, cutoff: str = INSERT_CUTOFF,
                      store: TableStore | None = None) -> DataFrame:
    """Insert later bookings into a passengers table built from earlier ones.

    Rows whose passenger_id is already present are skipped.
    """
    st = _store(spark, data_dir, "insert_passengers", store)
    b = read_table(spark, data_dir, "bookings")
    at = F.to_timestamp(F.lit(cutoff))
    target = st.write("passengers", passengers_of(b.where(F.col("received_at") < at)))
    new_rows = b.where(F.col("received_at") >= at)
    return st.write("passengers", insert_rows(target, new_rows, ["passenger_id"]))


def upsert_passengers(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge booking records into an initially empty passengers table by passenger_id.

    Merging the same records again changes nothing.
    """
    st = _store(spark, data_dir, "upsert_passengers", store)
    incoming = read_table(spark, data_dir, "bookings").select(*BOOKINGS_SCHEMA.fieldNames())
    target = st.write("passengers", spark.createDataFrame([], BOOKINGS_SCHEMA))
    return st.write("passengers", upsert_rows(target, incoming, ["passenger_id"], "received_at"))


def export_passengers_csv(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the passengers as headed CSV and read them back by an explicit schema."""
    st = _store(spark, data_dir, "export_passengers_csv", store)
    passengers = passengers_of(read_table(spark, data_dir, "bookings"))
    st.write("passengers_csv", passengers, fmt="csv")
    return st.read("passengers_csv", fmt="csv", schema=PASSENGERS_SCHEMA)


# DuckDB statements that state what each query returns, over tables registered under their own
# names; tests compare each change with its statement.

UPDATE_SEATS_SQL = """
SELECT s.seat_id, s.flight_id, s.seat_class, s.seat_number,
       CASE WHEN EXISTS (SELECT 1 FROM stored_reservations r WHERE r.flight_id = s.flight_id
                         AND r.seat_number = s.seat_number
                         AND lower(r.seat_class) = lower(s.seat_class)) THEN true
            ELSE s.is_reserved END AS is_reserved
FROM stored_seats s
"""

DELETE_ROWS_SQL = """
SELECT * FROM stored_checkins
WHERE NOT coalesce(check_in = false AND check_in_date IS NULL, false)
"""

INSERT_PASSENGERS_SQL = """
WITH p AS (
  SELECT DISTINCT ON (passenger_id) passenger_id, firstname, lastname, address, age, source, dest,
         travel_date, requested_class, booking_sec, npass
  FROM bookings WHERE received_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'),
n AS (
  SELECT DISTINCT ON (passenger_id) passenger_id, firstname, lastname, address, age, source, dest,
         travel_date, requested_class, booking_sec, npass
  FROM bookings WHERE received_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00')
SELECT * FROM p UNION ALL SELECT * FROM n WHERE passenger_id NOT IN (SELECT passenger_id FROM p)
"""

UPSERT_PASSENGERS_SQL = """
SELECT passenger_id, firstname, lastname, address, age, source, dest, travel_date,
       requested_class, booking_sec, npass, max(received_at) AS received_at
FROM bookings GROUP BY ALL
"""

EXPORT_PASSENGERS_CSV_SQL = """
SELECT DISTINCT ON (passenger_id) passenger_id, firstname, lastname, address, age, source, dest,
       travel_date, requested_class, booking_sec, npass
FROM bookings
"""
