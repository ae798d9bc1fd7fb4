"""Later flights for parties that found no seat on the flight they asked for.

Parties are served one after another by travel day, booking time (unknown first)
and booking id.  Each gets the earliest later flight of its route with room for all
of it.  Free seats only ever get fewer, and later parties have fewer flights left, so
once a party of some size finds no flight, no later party of that size on its route
does.  Parties of size n that are moved are therefore the first ones of that size, and
no more than the route's free seats divided by n.  Only these enter the sequential
choice of flights: their number depends on a route's seats, not on its demand.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.booking import CLASS_ORDER, queue_order
from tarmac.functions.seats import CabinLayout
from tarmac.operators.allocation import allocate
from tarmac.operators.ordering import positions

ROUTE = ["source", "dest"]
#: What :func:`rebook` needs to know of each booking beside its outcome.
BOOKING_COLUMNS = (*ROUTE, "travel_date", "booking_sec", "requested_class", "npass")


def remaining_seats(allocation: DataFrame, layout: CabinLayout) -> DataFrame:
    """Free seats per class (``<class>_left``) of each flight after an allocation."""
    return allocation.groupBy("flight_id", *ROUTE, "travel_date").agg(*[
        (F.lit(layout.capacity(c)) - F.sum(f"{c}_seats")).cast("int").alias(f"{c}_left") for c in CLASS_ORDER])


def _choose_flights(parties: pd.DataFrame, flights: pd.DataFrame) -> pd.DataFrame:
    """The flight that each party of one route gets; ``turn`` is its place in the order served."""
    parties = parties.sort_values(["day", "booking_sec", "passenger_id"], na_position="first")
    flights = flights.sort_values("day")
    days, ids, free = (flights[c].tolist() for c in ("day", "flight_id", "free"))
    nearest: dict[int, int] = {}  # per party size, the first flight that may still have room
    moved = []
    for turn, (party, day, size) in enumerate(zip(parties["passenger_id"], parties["day"], parties["npass"])):
        at = nearest.get(size, 0)
        while at < len(days) and (days[at] <= day or free[at] < size):
            at += 1
        nearest[size] = at
        if at < len(days):
            free[at] -= size
            moved.append((party, turn, ids[at], days[at] - day))
    return pd.DataFrame(moved, columns=["passenger_id", "turn", "new_flight_id", "days_later"])


def rebook(allocation: DataFrame, layout: CabinLayout) -> DataFrame:
    """One row per cancelled booking with the later flight and the seats it gets.

    ``allocation`` is what :func:`tarmac.operators.allocation.allocate` returns with
    :data:`BOOKING_COLUMNS` kept; store it first, as it is read several times.  Seats
    granted there stay granted.  A booking for which no later flight of its route has
    room stays ``cancelled``, without a flight or seats.
    """
    left = remaining_seats(allocation, layout)
    free = left.withColumn("free", sum(F.col(f"{c}_left") for c in CLASS_ORDER)).where("free > 0")
    cancelled = allocation.where("outcome = 'cancelled'")
    route_free = free.groupBy(*ROUTE).agg(F.sum("free").alias("route_free"))
    waiting = cancelled.select("passenger_id", *BOOKING_COLUMNS).join(route_free, ROUTE).where("npass <= route_free")
    ranked = positions(waiting, ["travel_date", *queue_order()], "place", group=[*ROUTE, "npass"])
    parties = ranked.where("place * npass <= route_free").withColumn("day", F.unix_date("travel_date"))
    flights = free.select(F.col("source").alias("origin"), F.col("dest").alias("destination"), "flight_id",
                          F.unix_date("travel_date").alias("day"), "free")
    chosen = (parties.select(*ROUTE, "passenger_id", "day", "booking_sec", "npass").groupBy(*ROUTE)
              .cogroup(flights.groupBy("origin", "destination"))
              .applyInPandas(_choose_flights, "passenger_id long, turn int, new_flight_id long, days_later int"))
    # on its new flight a party is served at its turn
    moved = (cancelled.select("passenger_id", "requested_class", "npass").join(chosen, "passenger_id")
             .withColumnsRenamed({"new_flight_id": "flight_id", "turn": "booking_sec"}))
    seated = allocate(moved, CabinLayout(()), ("days_later",), left.drop(*ROUTE, "travel_date"))
    new = seated.withColumnRenamed("flight_id", "new_flight_id")
    seats = [F.coalesce(f"new.{c}_seats", F.lit(0)).alias(f"{c}_seats") for c in reversed(CLASS_ORDER)]
    return cancelled.select("passenger_id", "flight_id").join(new.alias("new"), "passenger_id", "left").select(
        "passenger_id", "flight_id", "new_flight_id", "days_later",
        F.coalesce("outcome", F.lit("cancelled")).alias("outcome"), *seats)
