"""First come, first served seating stated as a table, to compare the allocation with."""

from __future__ import annotations

from collections import Counter

import pandas as pd

#: Classes that can take a whole party, in the order they are tried.
WHOLE_PARTY = {
    "economy": ("economy", "first", "business"),
    "business": ("business", "first", "economy"),
    "first": ("first", "business", "economy"),
}
#: Classes whose free seats a party is spread over if none can take it whole.
SPREAD = ("economy", "business", "first")


def seats_for(asked: str, party: int, free: Counter) -> Counter:
    """Seats per class that a party gets."""
    whole = [c for c in WHOLE_PARTY[asked] if free[c] >= party]
    if whole:
        return Counter({whole[0]: party})
    return Counter([c for c in SPREAD for _ in range(free[c])][:party])


def outcome_of(asked: str, party: int, seats: Counter) -> str:
    if seats.total() < party:
        return "partial" if seats else "cancelled"
    if len(seats) > 1:
        return "split"
    (given,) = seats
    return {0: "requested", 1: "upgraded", -1: "downgraded"}[
        (SPREAD.index(given) > SPREAD.index(asked)) - (SPREAD.index(given) < SPREAD.index(asked))]


def serve(bookings: pd.DataFrame, capacity: dict[str, int]) -> dict[int, tuple]:
    """passenger_id -> (flight_id, outcome, first, business, economy seats).

    ``bookings``: passenger_id, flight_id, requested_class, npass, booking_sec.  An
    unknown booking time comes first, and equal times go by passenger_id.
    """
    cabins: dict[int, Counter] = {}
    served = {}
    queue = bookings.assign(time=bookings["booking_sec"].fillna(-1)).sort_values(["time", "passenger_id"])
    for b in queue.to_dict("records"):
        free = cabins.setdefault(b["flight_id"], Counter(capacity))
        asked = str(b["requested_class"]).lower()
        seats, outcome = Counter(), "invalid"
        if asked in WHOLE_PARTY and (b["npass"] or 0) >= 1:
            seats = seats_for(asked, int(b["npass"]), free)
            outcome = outcome_of(asked, int(b["npass"]), seats)
            free -= seats
            cabins[b["flight_id"]] = free
        served[b["passenger_id"]] = (b["flight_id"], outcome, seats["first"], seats["business"], seats["economy"])
    return served
