"""First come, first served seat allocation per flight.

The rules, applied to the bookings of one flight in queue order (booking
time with unknown times first, then booking id):

* a booking whose class is not economy, business or first (after
  lower-casing, no trimming) or whose party size is missing or below one is
  *invalid*: it gets nothing and consumes nothing;
* the whole party in the requested class if it fits: *requested*;
* else the whole party in the highest higher class that fits: *upgraded*;
* else the whole party in the nearest lower class that fits: *downgraded*;
* else free seats are taken from economy, then business, then first until
  the party is seated or none are left: *split* when fully seated,
  *partial* when partly (the seats are kept), *cancelled* when none.

How many seats a booking gets depends only on the seats asked before it:
``least(npass, greatest(0, capacity - earlier_demand))``.  So once a
flight's earlier demand reaches its capacity every later booking is
cancelled, and at most ``capacity`` valid bookings per flight can still
receive a seat.  Those are picked by a per-flight top-k that Spark limits
map-side before the shuffle, and only they enter the sequential fold, which
decides the class.  A flight that draws a third of all bookings therefore
still sends at most ``capacity`` rows per map task to its fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.booking import (
    CLASS_ORDER, class_key, class_rank, flight_key_present, is_valid_booking, queue_order,
)
from tarmac.functions.seats import STANDARD_LAYOUT, CabinLayout, class_at_position, seat_label
from tarmac.operators.ordering import dense_ids, positions

OUTCOMES = ["requested", "upgraded", "downgraded", "split", "partial", "cancelled", "invalid"]

ALLOCATION_COLUMNS = ["passenger_id", "flight_id", "outcome",
                      "first_seats", "business_seats", "economy_seats"]


def derive_flights(bookings: DataFrame, layout: CabinLayout = STANDARD_LAYOUT) -> DataFrame:
    """One flight per booked (source, dest, travel_date) with no null part.

    Values are compared exactly.  ``flight_id`` numbers flights 1, 2, 3 ... in
    ascending (origin, destination, travel_date) order, so a rerun over the
    same bookings gives the same ids.  Capacities come from the layout.
    """
    keys = (bookings.where(flight_key_present())
            .select(F.col("source").alias("origin"), F.col("dest").alias("destination"),
                    "travel_date")
            .distinct())
    numbered = dense_ids(keys, ["origin", "destination", "travel_date"], "flight_id")
    return numbered.select(
        "flight_id", "origin", "destination", "travel_date",
        F.lit(layout.capacity("first")).cast("int").alias("first_class_seats"),
        F.lit(layout.capacity("business")).cast("int").alias("business_class_seats"),
        F.lit(layout.capacity("economy")).cast("int").alias("economy_class_seats"))


def match_flights(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Attach ``flight_id`` to each booking by exact (source, dest, travel_date).

    Bookings with a null key part, or no flight, are dropped (inner join).
    Spark picks a broadcast join when the flights table is measured small
    enough at runtime, else a shuffle join whose hot keys adaptive execution
    splits.
    """
    f = flights.select(F.col("flight_id"), F.col("origin").alias("_o"),
                       F.col("destination").alias("_d"), F.col("travel_date").alias("_t"))
    return (bookings.where(flight_key_present())
            .join(f, (F.col("source") == F.col("_o")) & (F.col("dest") == F.col("_d"))
                  & (F.col("travel_date") == F.col("_t")))
            .drop("_o", "_d", "_t"))


def booking_queue(matched: DataFrame) -> DataFrame:
    """Queue position and earlier valid demand of every booking on its flight."""
    valid_n = F.when(is_valid_booking(), F.col("npass")).otherwise(F.lit(0)).cast("bigint")
    return positions(matched, queue_order(), "queue_pos", group=["flight_id"],
                     running={"earlier_demand": valid_n})


def _preference(cls: str) -> list[str]:
    """Classes to try for a whole party when its own is full: all others, highest first."""
    return [c for c in ("first", "business", "economy") if c != cls]


def _fold_sql() -> str:
    """The per-flight fold as a Spark SQL higher-order expression.

    The state starts from the columns first_left, business_left and economy_left
    and holds the free seats per class and the grants so far; each step serves one
    booking ``x`` (fields pid, cls, n) in queue order.
    """
    free = {"first": "acc.f", "business": "acc.b", "economy": "acc.e"}
    branches = []
    for cls in CLASS_ORDER:
        branches.append(f"WHEN x.cls = '{cls}' AND {free[cls]} >= x.n THEN '{cls}'")
    for cls in CLASS_ORDER:
        for other in _preference(cls):
            branches.append(f"WHEN x.cls = '{cls}' AND {free[other]} >= x.n THEN '{other}'")
    target = "CASE " + " ".join(branches) + " END"
    take_e = "least(x.n, acc.e)"
    take_b = f"least(x.n - {take_e}, acc.b)"
    take_f = f"least(x.n - {take_e} - {take_b}, acc.f)"
    grants = (
        "named_struct("
        f"'gf', CASE WHEN t IS NULL THEN {take_f} WHEN t = 'first' THEN x.n ELSE 0 END, "
        f"'gb', CASE WHEN t IS NULL THEN {take_b} WHEN t = 'business' THEN x.n ELSE 0 END, "
        f"'ge', CASE WHEN t IS NULL THEN {take_e} WHEN t = 'economy' THEN x.n ELSE 0 END)")
    step = (
        f"element_at(transform(array({target}), t -> "
        f"element_at(transform(array({grants}), g -> named_struct("
        "'f', acc.f - g.gf, 'b', acc.b - g.gb, 'e', acc.e - g.ge, "
        "'out', concat(acc.out, array(named_struct("
        "'passenger_id', x.pid, 'gf', g.gf, 'gb', g.gb, 'ge', g.ge, 'target', t))))), 1)), 1)")
    start = (
        "named_struct('f', first_left, 'b', business_left, 'e', economy_left, 'out', cast(array() as "
        "array<struct<passenger_id:bigint,gf:int,gb:int,ge:int,target:string>>))")
    return f"aggregate(queue, {start}, (acc, x) -> {step}, acc -> acc.out)"


def seats_left(free: DataFrame) -> DataFrame:
    """Free seats per class of each flight that has any, from one row per free seat."""
    return free.groupBy("flight_id").agg(*[
        F.count_if(F.col("seat_class") == c).cast("int").alias(f"{c}_left") for c in CLASS_ORDER])


def _serve_candidates(matched: DataFrame, layout: CabinLayout, left: DataFrame | None) -> DataFrame:
    """Fold the bookings that can still get a seat; one row per such booking."""
    limit = layout.total
    if left is not None:
        most = left.agg(F.max(sum(F.col(f"{c}_left") for c in CLASS_ORDER))).first()[0]
        limit = max(limit, most or 0)
    # Invalid bookings sort after every valid one and are dropped after the
    # top-k, so the ranks of valid bookings are their queue positions among
    # valid bookings, and no validity filter is pushed under the
    # de-duplication of the input.
    order = Window.partitionBy("flight_id").orderBy(
        (~F.col("_valid")).asc(), *queue_order())
    candidates = (matched.select("flight_id", "passenger_id", "booking_sec",
                                 class_key().alias("cls"), F.col("npass").alias("n"),
                                 is_valid_booking().alias("_valid"))
                  .withColumn("_rn", F.row_number().over(order))
                  .where((F.col("_rn") <= limit) & F.col("_valid")))
    queues = candidates.groupBy("flight_id").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("_rn").alias("rn"), F.col("passenger_id").alias("pid"),
            F.col("cls"), F.col("n")))).alias("queue"))
    whole = {f"{c}_left": F.lit(layout.capacity(c)) for c in CLASS_ORDER}
    if left is None:
        queues = queues.withColumns(whole)
    else:
        queues = queues.join(left, "flight_id", "left").withColumns(
            {name: F.coalesce(F.col(name), seats).cast("int") for name, seats in whole.items()})
    return queues.select("flight_id", F.inline(F.expr(_fold_sql())))


def allocate(matched: DataFrame, layout: CabinLayout = STANDARD_LAYOUT,
             keep: tuple[str, ...] = (), left: DataFrame | None = None) -> DataFrame:
    """Serve every matched booking; one row per booking with its outcome.

    ``matched`` holds one row per passenger_id with ``flight_id`` attached
    (see :func:`match_flights`).  Columns: passenger_id, flight_id, outcome,
    first_seats, business_seats, economy_seats, then the ``keep`` columns of
    ``matched``.

    ``left`` gives the seats still free on flights that were served before, as
    :func:`seats_left` does; a flight that it does not list has the whole cabin.
    """
    served = _serve_candidates(matched, layout, left)
    cls = class_key()
    total = F.col("gf") + F.col("gb") + F.col("ge")
    outcome = (
        F.when(~is_valid_booking(), F.lit("invalid"))
        .when(F.col("target").isNotNull() & (F.col("target") == cls), F.lit("requested"))
        .when(F.col("target").isNotNull() & (class_rank(F.col("target")) > class_rank(cls)),
              F.lit("upgraded"))
        .when(F.col("target").isNotNull(), F.lit("downgraded"))
        .when(F.col("gf").isNull() | (total == 0), F.lit("cancelled"))
        .when(total == F.col("npass"), F.lit("split"))
        .otherwise(F.lit("partial")))
    extra = [c for c in keep if c not in ("passenger_id", "flight_id", "requested_class", "npass")]
    joined = (matched.select("passenger_id", "flight_id", "requested_class", "npass", *extra)
              .join(served.drop("flight_id"), "passenger_id", "left"))
    return joined.select(
        "passenger_id", "flight_id", outcome.alias("outcome"),
        F.coalesce(F.col("gf"), F.lit(0)).cast("int").alias("first_seats"),
        F.coalesce(F.col("gb"), F.lit(0)).cast("int").alias("business_seats"),
        F.coalesce(F.col("ge"), F.lit(0)).cast("int").alias("economy_seats"),
        *keep)


def build_seat_inventory(flights: DataFrame, layout: CabinLayout = STANDARD_LAYOUT) -> DataFrame:
    """Every seat of every flight, all free.

    ``seat_id = (flight_id - 1) * seats_per_flight + position``; positions run
    first, business, economy, and by row, then letter inside a class.
    """
    per_flight = layout.total
    pos = F.col("_pos")
    cls, idx = class_at_position(layout, pos)
    return (flights.select("flight_id", F.explode(F.sequence(F.lit(1), F.lit(per_flight))).alias("_pos"))
            .select(((F.col("flight_id") - 1) * per_flight + pos).cast("bigint").alias("seat_id"),
                    "flight_id",
                    cls.alias("seat_class"),
                    seat_label(layout, cls, idx).alias("seat_number"),
                    F.lit(False).alias("is_reserved")))


def free_seats(seats: DataFrame, reservations: DataFrame) -> DataFrame:
    """Seats that nobody holds: flight_id, seat_class in lower case, seat_number, seat_id.

    Rows that name one seat (flight, class ignoring case, label) are that seat, under
    their lowest seat_id.  It is free if every such row says so and no reservation
    names it.  Rows without a flight, class or label are no seat.
    """
    key = ["flight_id", "seat_class", "seat_number"]
    named = seats.withColumn("seat_class", F.lower("seat_class")).dropna(subset=key)
    unreserved = F.coalesce(~F.col("is_reserved"), F.lit(False))
    return (named.groupBy(*key).agg(F.min("seat_id").alias("seat_id"), F.bool_and(unreserved).alias("_free"))
            .where("_free").drop("_free")
            .join(reservations.withColumn("seat_class", F.lower("seat_class")).select(*key), key, "left_anti"))


def granted_seats(allocation: DataFrame, layout: CabinLayout = STANDARD_LAYOUT,
                  free: DataFrame | None = None) -> DataFrame:
    """One row per granted seat, with its label.

    ``allocation`` also holds travel_date and booking_sec.  Inside a flight and
    class, seats go out in seat position order to the grants in queue order:
    from the whole cabin, or from the ``free`` seats (see :func:`free_seats`)
    by seat_id.  Only granted bookings are windowed by flight, and a flight has
    at most as many of them as seats.
    """
    per_class = allocation.select(
        "passenger_id", "flight_id", "travel_date", "booking_sec",
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("seat_class"), F.lit(i).alias("class_pos"),
                     F.col(f"{c}_seats").alias("granted"))
            for i, c in enumerate(CLASS_ORDER)]))).where(F.col("granted") > 0)
    before = (Window.partitionBy("flight_id", "seat_class").orderBy(*queue_order())
              .rowsBetween(Window.unboundedPreceding, -1))
    start = F.coalesce(F.sum("granted").over(before), F.lit(0)) + 1
    seats = (per_class.withColumn("_first_idx", start)
             .select("passenger_id", "flight_id", "travel_date", "booking_sec",
                     "seat_class", "class_pos",
                     F.explode(F.sequence(F.col("_first_idx"),
                                          F.col("_first_idx") + F.col("granted") - 1)).alias("_idx")))
    if free is None:
        return seats.withColumn("seat_number", seat_label(layout, F.col("seat_class"), F.col("_idx")))
    place = F.row_number().over(Window.partitionBy("flight_id", "seat_class").orderBy("seat_id"))
    numbered = free.select("flight_id", "seat_class", "seat_number", place.cast("long").alias("_idx"))
    return seats.join(numbered, ["flight_id", "seat_class", "_idx"])


def build_reservations(allocation: DataFrame, layout: CabinLayout = STANDARD_LAYOUT,
                       free: DataFrame | None = None) -> DataFrame:
    """One numbered reservation per granted seat (see :func:`granted_seats`).

    ``reservation_id`` numbers the seats by global queue order (travel date,
    booking time with unknown first, booking id), then class from economy up,
    then seat position.
    """
    numbered = dense_ids(
        granted_seats(allocation, layout, free),
        [F.col("travel_date").asc_nulls_first(), F.col("booking_sec").asc_nulls_first(),
         F.col("passenger_id").asc(), F.col("class_pos").asc(), F.col("_idx").asc()],
        "reservation_id")
    return numbered.select("reservation_id", "passenger_id", "flight_id", "seat_class", "seat_number")


def mark_reserved(seats: DataFrame, reservations: DataFrame, match_class: bool = True) -> DataFrame:
    """Set ``is_reserved`` on every seat that a reservation holds.

    With ``match_class`` false a granted label marks that label in every
    class of the flight, as a label-only update would.
    """
    keys = ["flight_id", "seat_number"] + (["seat_class"] if match_class else [])
    held = reservations.select(*keys).distinct().withColumn("_held", F.lit(True))
    return (seats.join(held, keys, "left")
            .select("seat_id", "flight_id", "seat_class", "seat_number",
                    F.coalesce(F.col("_held"), F.lit(False)).alias("is_reserved")))


def checkin_hash(seed: Column | int, reservation_id: Column) -> Column:
    """First 8 hex digits of md5('SEED:RESERVATION_ID') read as an unsigned integer."""
    seed_col = seed if isinstance(seed, Column) else F.lit(seed)
    text = F.concat(seed_col.cast("string"), F.lit(":"), reservation_id.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def derive_checkins(reservations: DataFrame, flights: DataFrame, seed: int = 0) -> DataFrame:
    """A repeatable check-in flag per reservation and, when checked in, a time
    one to four hours before midnight of the travel day.

    The flag and the lead time come from a hash of the seed and the
    reservation id, so reruns agree and no random state is kept.
    """
    h = checkin_hash(seed, F.col("reservation_id"))
    checked = (h % 2) == 0
    hours = (F.lit(1) + F.floor(h / 2) % 4).cast("int")
    joined = reservations.join(flights.select("flight_id", "travel_date"), "flight_id")
    return joined.select(
        "reservation_id", "passenger_id", "flight_id",
        checked.alias("check_in"),
        F.when(checked, F.col("travel_date")).alias("check_in_date"),
        F.when(checked, F.col("travel_date").cast("timestamp_ntz")
               - F.make_dt_interval(F.lit(0), hours)).alias("check_in_ts"))
