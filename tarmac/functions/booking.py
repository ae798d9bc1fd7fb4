"""Expressions over booking records: class spelling, validity, queue order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seat classes in rank order, lowest first: economy, business, first.
CLASS_ORDER = ["economy", "business", "first"]
CLASS_RANK = {name: rank for rank, name in enumerate(CLASS_ORDER, start=1)}


def class_key(col: Column | str = "requested_class") -> Column:
    """The lower-cased class when it names a seat class, else null.

    Padding is not removed: ' economy ' is not a known class.
    """
    low = F.lower(F.col(col) if isinstance(col, str) else col)
    return F.when(low.isin(*CLASS_ORDER), low)


def class_or_invalid(col: Column | str = "requested_class") -> Column:
    """The known class, or the literal 'invalid' for anything else (null included)."""
    return F.coalesce(class_key(col), F.lit("invalid"))


def class_rank(col: Column) -> Column:
    """1 for economy, 2 for business, 3 for first, null otherwise."""
    expr = None
    for name, rank in CLASS_RANK.items():
        expr = (F.when(col == name, F.lit(rank)) if expr is None
                else expr.when(col == name, F.lit(rank)))
    return expr


def is_valid_booking(cls: str = "requested_class", npass: str = "npass") -> Column:
    """A booking the allocation can serve: known class and at least one seat.

    Never null: a null class or party size makes the booking invalid.
    """
    return F.coalesce(class_key(cls).isNotNull() & (F.col(npass) >= 1), F.lit(False))


def valid_npass(npass: str = "npass", cls: str = "requested_class") -> Column:
    """Seats asked by a valid booking; 0 for an invalid one."""
    return F.when(is_valid_booking(cls, npass), F.col(npass)).otherwise(F.lit(0))


def queue_order(booking_sec: str = "booking_sec", passenger_id: str = "passenger_id") -> list[Column]:
    """First come, first served order within a flight.

    Booking time ascending with unknown times first, then booking id, so the
    order is total and repeatable.
    """
    return [F.col(booking_sec).asc_nulls_first(), F.col(passenger_id).asc()]


def flight_key_present(source: str = "source", dest: str = "dest",
                       travel_date: str = "travel_date") -> Column:
    return F.col(source).isNotNull() & F.col(dest).isNotNull() & F.col(travel_date).isNotNull()


def utc_day(at: Column | str) -> Column:
    """Day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int"))
