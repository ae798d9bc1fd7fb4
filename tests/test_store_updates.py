"""Carrying a store on: inserted flights, further bookings, repaired double sales."""

import duckdb
import pytest
from pyspark.sql import functions as F

from tarmac.functions.seats import STANDARD_LAYOUT
from tarmac.plans import booking_job, store_updates as su
from tarmac.plans.store_reports import with_held_flag
from tarmac.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inserted_flights_match_sql(spark, data_root, store, folder):
    d = f"{data_root}/{folder}"
    con = duckdb.connect()
    for name in ("bookings", "stored_flights"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{d}/{name}.parquet'")
    got = su.insert_flights(spark, d, store)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(con.execute(su.INSERT_FLIGHTS_SQL).fetchall(), key=str)
    assert su.with_booked_flights(got, read_table(spark, d, "bookings")).count() == got.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_further_round_uses_free_seats_and_ends(spark, data_root, store, folder):
    d = f"{data_root}/{folder}"
    new = su.next_booking_run(spark, d, store)
    seat = ["flight_id", "seat_class", "seat_number"]
    assert new.count() > 0
    assert new.select(*seat).distinct().count() == new.count()
    old = read_table(spark, d, "stored_reservations").withColumn("seat_class", F.lower("seat_class"))
    assert new.join(old, seat, "left_semi").count() == 0
    assert new.join(old, "passenger_id", "left_semi").count() == 0
    taken = with_held_flag(store.read("seats_before"), new).where("_held AND (is_reserved OR is_reserved IS NULL)")
    assert taken.count() == 0
    assert sorted(map(tuple, su.next_booking_run(spark, d, store).collect())) == sorted(map(tuple, new.collect()))
    again = su.serve_waiting(read_table(spark, d, "bookings"), store.read("flights"), store.read("seats"),
                             store.read("reservations"))
    assert again.count() == 0


def _repaired(rows, layout):
    """One seat at a time, as a clerk would."""
    labels = {c.name: [f"{r}{x}" for r in range(1, c.rows + 1) for x in c.letters] for c in layout.classes}
    tries = {"economy": ("economy", "first", "business"), "business": ("business", "first", "economy"),
             "first": ("first", "business", "economy")}
    held, out, later = set(), {}, []
    for rid, flight, cls, label in sorted(rows, key=lambda r: r[0]):
        low = cls.lower() if cls else None
        if flight is None or label not in labels.get(low, ()):
            out[rid] = (flight, cls, label, "invalid")
        elif (flight, low, label) in held:
            later.append((rid, flight, low))
        else:
            held.add((flight, low, label))
            out[rid] = (flight, low, label, "kept")
    for rid, flight, low in later:
        place = next(((c, x) for c in tries[low] for x in labels[c] if (flight, c, x) not in held), None)
        out[rid] = (flight, *(place or (None, None)), "moved" if place else "cancelled")
        held.add((flight, *(place or ())))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repair_matches_sequential_model(spark, data_root, store, folder):
    d = f"{data_root}/{folder}"
    got = su.repair_double_sales(spark, d, store).collect()
    rows = duckdb.execute(f"""
        SELECT r.reservation_id, coalesce(m.kept, r.flight_id), r.seat_class, r.seat_number
        FROM '{d}/stored_reservations.parquet' r LEFT JOIN (
            SELECT flight_id, max(flight_id) OVER (PARTITION BY origin, destination, travel_date) AS kept
            FROM '{d}/stored_flights.parquet'
            WHERE origin IS NOT NULL AND destination IS NOT NULL AND travel_date IS NOT NULL) m
        USING (flight_id)""").fetchall()
    want = _repaired(rows, STANDARD_LAYOUT)
    assert len(got) == len(rows)
    assert {r["reservation_id"]: (r["flight_id"], r["seat_class"], r["seat_number"], r["result"]) for r in got} == want
    flights = store.read("flights").dropna(subset=su.FLIGHT_KEY)
    assert flights.select(*su.FLIGHT_KEY).distinct().count() == flights.count()


def test_full_flight_cancels_double_sales(spark):
    cabin = [(f"{r}{x}", c.name) for c in STANDARD_LAYOUT.classes for r in range(1, c.rows + 1) for x in c.letters]
    rows = [(i, i, 1, cls, label) for i, (label, cls) in enumerate(cabin)] + [(999, 5, 1, "first", "1A")]
    df = spark.createDataFrame(rows, "reservation_id long, passenger_id long, flight_id long, "
                                     "seat_class string, seat_number string")
    last = su.reseat(df, STANDARD_LAYOUT).where("reservation_id = 999").first()
    assert (last["result"], last["seat_class"], last["seat_number"]) == ("cancelled", None, None)


def test_queue_snapshot_lists_bookings_in_order(spark, sf0001):
    rows = booking_job.queue_snapshot(spark, sf0001).collect()
    unknown_first = lambda r: (r["travel_date"], r["booking_sec"] is not None, r["booking_sec"] or 0, r["passenger_id"])
    assert rows == sorted(rows, key=unknown_first)
    seen = {}
    for r in rows:
        seen[r["flight_id"]] = seen.get(r["flight_id"], 0) + 1
        assert r["queue_pos"] == seen[r["flight_id"]]
