"""The booking job is restartable: reruns, stopped writes and empty outputs."""

import os

from pyspark.sql import functions as F

from tarmac.plans import booking_job as bj


def _counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_rerun_and_restart_give_same_tables(spark, sf0001, store):
    first = _counts(bj.reservation_run(spark, sf0001, store))
    assert set(first) == {"passengers", "airports", "flights", "seats", "reservations", "checkins"}
    assert first["checkins"] == first["reservations"]
    assert first["seats"] == 300 * first["flights"]
    reservations = sorted(map(tuple, store.read("reservations").collect()))

    # A stop in the middle of writing leaves an uncommitted version behind,
    # and an output that exists but is empty must be rebuilt.
    os.makedirs(os.path.join(store.table_dir("reservations"), "v00099", "_temporary"))
    store.write("checkins", store.read("checkins").limit(0))
    again = _counts(bj.reservation_run(spark, sf0001, store))
    assert again == first
    assert sorted(map(tuple, store.read("reservations").collect())) == reservations
    marked = store.read("seats").where(F.col("is_reserved")).count()
    held = store.read("reservations").select("flight_id", "seat_class", "seat_number").distinct().count()
    assert marked == held


def test_flight_ids_repeat_across_runs(spark, sf0001, store):
    a = sorted(map(tuple, bj.derive_flights(spark, sf0001, store).collect()))
    b = sorted(map(tuple, bj.derive_flights(spark, sf0001, store).collect()))
    assert a == b
    assert [r[0] for r in a] == list(range(1, len(a) + 1))


def test_seat_inventory_is_skipped_when_present(spark, sf0001, store):
    seats = bj.build_seat_inventory(spark, sf0001, store)
    path = store.current_path("seats")
    again = bj.build_seat_inventory(spark, sf0001, store)
    assert store.current_path("seats") == path and again.count() == seats.count()
