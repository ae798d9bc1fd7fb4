"""First come, first served allocation: hand-traced cases, a brute-force
model over real and odd tables, and seat-level properties."""

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tarmac.functions.seats import STANDARD_LAYOUT, CabinClass, CabinLayout
from tarmac.operators import allocation as A
from tarmac.plans.booking_job import BookingInputs
from tests.fcfs_model import serve

# One row per class: economy ABCD, business ABC, first AB.
TINY = CabinLayout((CabinClass("first", 3, 1, "AB"), CabinClass("business", 2, 1, "ABC"),
                    CabinClass("economy", 1, 1, "ABCD")))

# flight, booking, class, npass, expected outcome, (first, business, economy)
TRACED = [
    (1, 1, "economy", 3, "requested", (0, 0, 3)),
    (1, 2, "economy", 2, "upgraded", (2, 0, 0)),
    (1, 3, "first", 2, "downgraded", (0, 2, 0)),
    (1, 4, "business", 2, "split", (0, 1, 1)),
    (1, 5, "economy", 1, "cancelled", (0, 0, 0)),
    (2, 6, "first", 5, "split", (0, 1, 4)),
    (2, 7, "business", 6, "partial", (2, 2, 0)),
    (3, 8, "FIRST", 2, "requested", (2, 0, 0)),
    (3, 9, "economy", 4, "requested", (0, 0, 4)),
    (3, 10, "economy", 2, "upgraded", (0, 2, 0)),
    (4, 11, "first", 4, "downgraded", (0, 0, 4)),
    (4, 12, "business", 2, "requested", (0, 2, 0)),
    (4, 13, "business", 2, "upgraded", (2, 0, 0)),
    (4, 14, "premium", 1, "invalid", (0, 0, 0)),
    (4, 15, None, 1, "invalid", (0, 0, 0)),
    (4, 16, "economy", None, "invalid", (0, 0, 0)),
    (4, 17, "economy", 0, "invalid", (0, 0, 0)),
    (4, 18, "economy", -1, "invalid", (0, 0, 0)),
    (4, 19, " economy ", 1, "invalid", (0, 0, 0)),
]


def _matched(spark, rows):
    return spark.createDataFrame(
        [(f, p, c, n, p * 10) for f, p, c, n, *_ in rows],
        "flight_id long, passenger_id long, requested_class string, npass int, booking_sec int")


def test_hand_traced_cases(spark):
    got = {r["passenger_id"]: r for r in A.allocate(_matched(spark, TRACED), TINY).collect()}
    for f, p, _, _, outcome, seats in TRACED:
        r = got[p]
        assert r["flight_id"] == f
        assert r["outcome"] == outcome, p
        assert (r["first_seats"], r["business_seats"], r["economy_seats"]) == seats, p


def test_invalid_rows_change_nothing(spark):
    valid = [r for r in TRACED if r[4] != "invalid"]
    a = {r["passenger_id"]: tuple(r) for r in A.allocate(_matched(spark, valid), TINY).collect()}
    b = {r["passenger_id"]: tuple(r) for r in A.allocate(_matched(spark, TRACED), TINY).collect()}
    assert all(b[k] == v for k, v in a.items())


def test_ties_and_unknown_times_follow_queue_order(spark):
    # Two bookings at the same time: the smaller id goes first; an unknown time goes before both.
    rows = [(1, 30, "first", 2, 100), (1, 20, "first", 2, 100), (1, 40, "first", 1, None)]
    df = spark.createDataFrame(rows, "flight_id long, passenger_id long, requested_class string, "
                                     "npass int, booking_sec int")
    got = {r["passenger_id"]: r["outcome"] for r in A.allocate(df, TINY).collect()}
    assert got == {40: "requested", 20: "downgraded", 30: "downgraded"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sequential_model(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = BookingInputs(spark, d).allocation.toPandas().set_index("passenger_id")
    b = duckdb.execute(f"SELECT DISTINCT ON (passenger_id) * FROM '{d}/bookings.parquet'").df()
    b = b[b.source.notna() & b.dest.notna() & b.travel_date.notna()]
    keys = (b[["source", "dest", "travel_date"]].drop_duplicates()
            .sort_values(["source", "dest", "travel_date"]).reset_index(drop=True))
    keys["flight_id"] = range(1, len(keys) + 1)
    want = serve(b.merge(keys, on=["source", "dest", "travel_date"]),
                 {c.name: c.capacity for c in STANDARD_LAYOUT.classes})
    assert len(got) == len(want)
    for pid, exp in want.items():
        r = got.loc[pid]
        assert (r.flight_id, r.outcome, r.first_seats, r.business_seats, r.economy_seats) == exp, pid


def test_granted_seats_follow_earlier_demand(spark, sf001):
    inputs = BookingInputs(spark, sf001)
    queue = A.booking_queue(inputs.matched).select("passenger_id", "earlier_demand")
    a = inputs.allocation.join(queue, "passenger_id").join(
        inputs.matched.select("passenger_id", "npass"), "passenger_id")
    granted = F.col("first_seats") + F.col("business_seats") + F.col("economy_seats")
    expected = F.greatest(F.lit(0), F.least(F.col("npass"), F.lit(300) - F.col("earlier_demand")))
    bad = a.where((F.col("outcome") != "invalid") & (granted != expected)).count()
    assert bad == 0


def test_reservations_are_consistent(spark, sf001):
    inputs = BookingInputs(spark, sf001)
    res = inputs.reservations
    assert res.select("reservation_id").distinct().count() == res.count()
    ids = [r[0] for r in res.select("reservation_id").orderBy("reservation_id").collect()]
    assert ids == list(range(1, len(ids) + 1))
    # No seat is granted twice and no class exceeds its capacity.
    assert res.groupBy("flight_id", "seat_class", "seat_number").count().where("count > 1").count() == 0
    seats = inputs.seats
    assert res.join(seats, ["flight_id", "seat_class", "seat_number"], "left_anti").count() == 0
    per = inputs.allocation.agg(F.sum(F.col("first_seats") + F.col("business_seats")
                                      + F.col("economy_seats"))).first()[0]
    assert per == res.count()


def test_reservations_hand_out_seats_in_position_order(spark):
    rows = [(1, 1, "economy", 3, "requested", ()), (1, 2, "economy", 2, "", ())]
    matched = _matched(spark, rows).withColumn("travel_date", F.lit("2025-01-01").cast("date"))
    alloc = A.allocate(matched, TINY, ("travel_date", "booking_sec"))
    res = A.build_reservations(alloc, TINY).orderBy("reservation_id").collect()
    assert [(r["passenger_id"], r["seat_class"], r["seat_number"]) for r in res] == [
        (1, "economy", "1A"), (1, "economy", "1B"), (1, "economy", "1C"),
        (2, "first", "1A"), (2, "first", "1B")]


def test_seat_inventory_layout(spark):
    flights = spark.createDataFrame([(1,), (2,)], "flight_id long")
    seats = A.build_seat_inventory(flights, STANDARD_LAYOUT)
    rows = seats.where("flight_id = 2").orderBy("seat_id").collect()
    assert len(rows) == 300
    assert (rows[0]["seat_id"], rows[0]["seat_class"], rows[0]["seat_number"]) == (301, "first", "1A")
    assert (rows[49]["seat_class"], rows[49]["seat_number"]) == ("first", "10E")
    assert (rows[50]["seat_class"], rows[50]["seat_number"]) == ("business", "1A")
    assert (rows[-1]["seat_class"], rows[-1]["seat_number"]) == ("economy", "25F")
    assert not any(r["is_reserved"] for r in rows)


def test_mark_reserved_with_and_without_class(spark):
    seats = spark.createDataFrame(
        [(1, 1, "first", "1A", False), (2, 1, "economy", "1A", False), (3, 1, "economy", "1B", False)],
        "seat_id long, flight_id long, seat_class string, seat_number string, is_reserved boolean")
    res = spark.createDataFrame([(1, 9, 1, "economy", "1A")],
                                "reservation_id long, passenger_id long, flight_id long, "
                                "seat_class string, seat_number string")
    by_class = {r["seat_id"]: r["is_reserved"] for r in A.mark_reserved(seats, res).collect()}
    label_only = {r["seat_id"]: r["is_reserved"] for r in A.mark_reserved(seats, res, False).collect()}
    assert by_class == {1: False, 2: True, 3: False}
    assert label_only == {1: True, 2: True, 3: False}


def test_allocation_does_not_depend_on_partitioning(spark, sf0001):
    inputs = BookingInputs(spark, sf0001)
    a = sorted(tuple(r) for r in inputs.allocation.collect())
    b = sorted(tuple(r) for r in A.allocate(inputs.matched.repartition(7, "passenger_id"),
                                            inputs.layout).collect())
    assert a == b


def test_checkin_hash_is_repeatable_and_timed_before_midnight(spark):
    res = spark.createDataFrame([(i, 100 + i, 1, "economy", "1A") for i in range(1, 200)],
                                "reservation_id long, passenger_id long, flight_id long, "
                                "seat_class string, seat_number string")
    flights = spark.createDataFrame([(1, pd.Timestamp("2025-03-01").date())], "flight_id long, travel_date date")
    rows = A.derive_checkins(res, flights, seed=0).collect()
    again = A.derive_checkins(res, flights, seed=0).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    checked = [r for r in rows if r["check_in"]]
    assert 0 < len(checked) < len(rows)
    for r in checked:
        hours = (pd.Timestamp("2025-03-01") - pd.Timestamp(r["check_in_ts"])).total_seconds() / 3600
        assert hours in (1, 2, 3, 4)
        assert str(r["check_in_date"]) == "2025-03-01"
    assert all(r["check_in_date"] is None and r["check_in_ts"] is None for r in rows if not r["check_in"])
