"""Later flights for bookings that found no seat, compared with serving them one by one."""

from collections import Counter, defaultdict
import datetime as dt

import pytest

from tarmac.functions.seats import STANDARD_LAYOUT
from tarmac.operators import allocation, rebooking
from tarmac.plans import booking_job
from tarmac.tables import ALLOCATION_FIELDS, read_table, unique_bookings
from tests.fcfs_model import outcome_of, seats_for

CLASSES = ("first", "business", "economy")


def _one_by_one(served):
    """Try every later flight for each cancelled booking in turn."""
    free = defaultdict(lambda: Counter({c: STANDARD_LAYOUT.capacity(c) for c in CLASSES}))
    ids = {}
    for r in served:
        flight = (r["source"], r["dest"], r["travel_date"])
        ids[flight] = r["flight_id"]
        free[flight].subtract({c: r[f"{c}_seats"] for c in CLASSES})
    order = lambda r: (r["travel_date"], r["booking_sec"] is not None, r["booking_sec"] or 0, r["passenger_id"])
    want = set()
    for r in sorted((r for r in served if r["outcome"] == "cancelled"), key=order):
        later = [f for f in ids if f[:2] == (r["source"], r["dest"]) and f[2] > r["travel_date"]
                 and free[f].total() >= r["npass"]]
        row = (None, None, "cancelled", 0, 0, 0)
        if later:
            new = min(later, key=lambda f: f[2])
            asked = r["requested_class"].lower()
            seats = seats_for(asked, r["npass"], free[new])
            free[new].subtract(seats)
            row = (ids[new], (new[2] - r["travel_date"]).days, outcome_of(asked, r["npass"], seats),
                   *(seats[c] for c in CLASSES))
        want.add((r["passenger_id"], r["flight_id"], *row))
    return want


def _allocation(bookings):
    flights = allocation.derive_flights(bookings)
    matched = allocation.match_flights(unique_bookings(bookings.select(*ALLOCATION_FIELDS)), flights)
    return allocation.allocate(matched, keep=rebooking.BOOKING_COLUMNS).cache()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_stored_bookings_match_one_by_one(spark, data_root, store, folder):
    got = booking_job.rebook_cancelled(spark, f"{data_root}/{folder}", store).collect()
    served = _allocation(read_table(spark, f"{data_root}/{folder}", "bookings")).collect()
    assert len(got) == len({r["passenger_id"] for r in got})
    assert set(map(tuple, got)) == _one_by_one(served)


def test_crowded_route_matches_one_by_one(spark):
    # made-up bookings: two sold-out days before three with little room, and a route without later flights
    day = dt.date(2024, 5, 1)
    rows = [(i, "AAA", "BBB", day + dt.timedelta(i % 2), ("first", "Economy", "business")[i % 3],
             None if i % 11 == 0 else i * 37 % 5000, 1 + i * i % 9) for i in range(600)]
    rows += [(1000 + i, "AAA", "BBB", day + dt.timedelta(3 + i % 3), "economy", i, 3 + i % 5) for i in range(140)]
    rows += [(2000 + i, "BBB", "AAA", day, "economy", i, 100) for i in range(9)]
    rows += [(3000, "AAA", "BBB", day, "economy", 9000, 301), (3001, "AAA", "BBB", day, "none", 1, 1)]
    # a party of 160, which no single class can hold, waits for the next day
    rows += [(4000 + i, "CCC", "DDD", day + dt.timedelta(i // 4), "economy", i, n) for i, n in enumerate([100, 100, 100, 160, 1])]
    bookings = spark.createDataFrame(rows, "passenger_id long, source string, dest string, travel_date date, "
                                           "requested_class string, booking_sec int, npass int")
    served = _allocation(bookings)
    got = set(map(tuple, rebooking.rebook(served, STANDARD_LAYOUT).collect()))
    assert got == _one_by_one(served.collect())
    assert {r[4] for r in got} >= {"requested", "split", "cancelled"}
    assert rebooking.rebook(served.limit(0), STANDARD_LAYOUT).count() == 0
