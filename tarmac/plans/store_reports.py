"""Reports and checks over the operational store left by an earlier run:
stored flights, seats, reservations and check-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.cleaning import preview
from tarmac.tables import read_table, unique_bookings

STORED_TABLES = ("stored_flights", "stored_seats", "stored_reservations", "stored_checkins", "bookings")


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def held_seat_keys(reservations: DataFrame) -> DataFrame:
    """Distinct (flight_id, seat_number, lower-cased class) held by some reservation."""
    return (reservations.select("flight_id", "seat_number",
                                F.lower("seat_class").alias("_cls"))
            .where(F.col("flight_id").isNotNull() & F.col("seat_number").isNotNull()
                   & F.col("_cls").isNotNull())
            .distinct()
            .withColumn("_held", F.lit(True)))


def with_held_flag(seats: DataFrame, reservations: DataFrame) -> DataFrame:
    """Seats with ``_held``: whether a reservation holds the seat (class compared ignoring case)."""
    held = held_seat_keys(reservations)
    s = seats.withColumn("_cls", F.lower("seat_class"))
    joined = s.join(held, ["flight_id", "seat_number", "_cls"], "left")
    return joined.withColumn("_held", F.coalesce(F.col("_held"), F.lit(False))).drop("_cls")


def seat_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free, reserved and unknown seats per stored flight and class."""
    s = _t(spark, data_dir, "stored_seats")
    return s.groupBy("flight_id", "seat_class").agg(
        F.count_if(F.col("is_reserved") == F.lit(False)).alias("free_seats"),
        F.count_if(F.col("is_reserved")).alias("reserved_seats"),
        F.count_if(F.col("is_reserved").isNull()).alias("unknown_seats"))


def filter_seats(spark: SparkSession, data_dir: str, reserved: bool = False) -> DataFrame:
    """Stored seats that are free (or, with ``reserved``, reserved); unknown flags never match."""
    return _t(spark, data_dir, "stored_seats").where(F.col("is_reserved") == F.lit(reserved))


def reservation_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored reservation with its flight's travel date."""
    r = _t(spark, data_dir, "stored_reservations")
    f = _t(spark, data_dir, "stored_flights").select("flight_id", "travel_date")
    return r.join(f, "flight_id").select("reservation_id", "passenger_id", "flight_id", "travel_date")


def count_reserved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored seats marked reserved."""
    return _t(spark, data_dir, "stored_seats").agg(
        F.count_if(F.col("is_reserved")).alias("reserved_seats"))


def reservation_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` stored reservations with the smallest ids (a per-task top-n, then a merge)."""
    return preview(_t(spark, data_dir, "stored_reservations"), n, ["reservation_id"])


def table_row_counts(spark: SparkSession, data_dir: str,
                     tables: tuple[str, ...] = STORED_TABLES) -> DataFrame:
    """Rows of each listed table, repeated rows counted each time."""
    out = None
    for name in tables:
        row = _t(spark, data_dir, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def flight_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacity, distinct reserved seats and load factor per stored flight."""
    f = _t(spark, data_dir, "stored_flights")
    r = _t(spark, data_dir, "stored_reservations")
    seats = (r.select("flight_id", F.lower("seat_class").alias("c"), "seat_number")
             .where(F.col("c").isNotNull() & F.col("seat_number").isNotNull())
             .distinct()
             .groupBy("flight_id").agg(F.count(F.lit(1)).alias("reserved_seats")))
    capacity = (F.col("first_class_seats") + F.col("business_class_seats")
                + F.col("economy_class_seats")).cast("int")
    return (f.select("flight_id", capacity.alias("capacity"))
            .join(seats, "flight_id", "left")
            .select("flight_id", "capacity",
                    F.coalesce(F.col("reserved_seats"), F.lit(0)).alias("reserved_seats"),
                    F.when(F.col("capacity") > 0,
                           F.coalesce(F.col("reserved_seats"), F.lit(0)) / F.col("capacity"))
                    .alias("load_factor")))


def double_booked_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats granted to more than one stored reservation."""
    r = _t(spark, data_dir, "stored_reservations")
    keyed = r.select("flight_id", F.lower("seat_class").alias("seat_class"), "seat_number",
                     "reservation_id", "passenger_id").dropna(
        subset=["flight_id", "seat_class", "seat_number"])
    return (keyed.groupBy("flight_id", "seat_class", "seat_number").agg(
        F.count(F.lit(1)).alias("reservations"),
        F.sort_array(F.collect_list("reservation_id")).alias("reservation_ids"),
        F.count_distinct("passenger_id").alias("passengers"))
        .where(F.col("reservations") > 1))


def reservation_seat_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats whose reserved flag disagrees with the reservations."""
    s = with_held_flag(_t(spark, data_dir, "stored_seats"), _t(spark, data_dir, "stored_reservations"))
    kind = (F.when(F.col("is_reserved").isNull(), F.lit("unknown_flag"))
            .when(F.col("is_reserved") & ~F.col("_held"), F.lit("flag_without_reservation"))
            .when(~F.col("is_reserved") & F.col("_held"), F.lit("reservation_on_free_seat")))
    return s.select("seat_id", "flight_id", kind.alias("kind")).where(F.col("kind").isNotNull())


def checkin_rate_per_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each flight's stored reservations that checked in."""
    r = _t(spark, data_dir, "stored_reservations").where(F.col("flight_id").isNotNull())
    c = _t(spark, data_dir, "stored_checkins").groupBy("reservation_id").agg(
        F.bool_or(F.coalesce(F.col("check_in"), F.lit(False))).alias("_in"))
    joined = r.select("reservation_id", "flight_id").join(c, "reservation_id", "left")
    out = joined.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("reservations"),
        F.count_if(F.col("_in")).alias("checked_in"),
        F.count_if(F.col("_in").isNull()).alias("no_record"))
    return out.withColumn("checkin_rate", F.col("checked_in") / F.col("reservations"))


def checkin_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-in records whose flag, date and flight's travel date disagree."""
    c = _t(spark, data_dir, "stored_checkins")
    f = _t(spark, data_dir, "stored_flights").select(
        "flight_id", F.col("travel_date").alias("_travel"), F.lit(True).alias("_known"))
    j = c.join(f, "flight_id", "left")
    problem = (F.when(~F.col("check_in") & F.col("check_in_date").isNotNull(), F.lit("date_without_checkin"))
               .when(F.col("check_in") & F.col("check_in_date").isNull(), F.lit("checkin_without_date"))
               .when(F.col("_known") & F.col("check_in_date").isNotNull()
                     & ~F.col("check_in_date").eqNullSafe(F.col("_travel")), F.lit("wrong_date")))
    return (j.select("reservation_id", "flight_id", "check_in", "check_in_date", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def passenger_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per booking, the flights and seats the store holds for it, against its party size."""
    r = _t(spark, data_dir, "stored_reservations").where(F.col("passenger_id").isNotNull())
    per = r.groupBy("passenger_id").agg(
        F.count_distinct("flight_id").alias("flights"),
        F.count(F.lit(1)).alias("seats"),
        F.sort_array(F.collect_list(
            F.concat(F.lower("seat_class"), F.lit(":"), F.col("seat_number")))).alias("seat_labels"))
    b = unique_bookings(_t(spark, data_dir, "bookings"), "npass")
    return (per.join(b, "passenger_id", "left")
            .withColumn("seated_as_booked", F.col("seats") == F.col("npass")))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that break the store's declared foreign keys, primary key and not-null rules."""
    flights = _t(spark, data_dir, "stored_flights").select("flight_id").distinct()
    passengers = _t(spark, data_dir, "bookings").select("passenger_id").distinct()
    seats = _t(spark, data_dir, "stored_seats")
    res = _t(spark, data_dir, "stored_reservations")
    chk = _t(spark, data_dir, "stored_checkins")

    def orphans(df, table, rule, col, parent, id_col):
        child = df.where(F.col(col).isNotNull()).select(F.col(id_col).alias("row_id"), F.col(col).alias("_k"))
        return (child.join(parent.withColumnRenamed(parent.columns[0], "_k"), "_k", "left_anti")
                .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "row_id"))

    parts = [
        orphans(seats, "stored_seats", "seats_flight", "flight_id", flights, "seat_id"),
        orphans(res, "stored_reservations", "reservations_flight", "flight_id", flights, "reservation_id"),
        orphans(res, "stored_reservations", "reservations_passenger", "passenger_id", passengers, "reservation_id"),
        orphans(chk, "stored_checkins", "checkins_flight", "flight_id", flights, "reservation_id"),
        orphans(chk, "stored_checkins", "checkins_passenger", "passenger_id", passengers, "reservation_id"),
    ]
    repeated = (chk.groupBy("reservation_id").agg(F.count(F.lit(1)).alias("_n"))
                .where((F.col("_n") > 1) & F.col("reservation_id").isNotNull()).select("reservation_id"))
    parts.append(chk.join(repeated, "reservation_id", "left_semi").select(
        F.lit("stored_checkins").alias("table_name"), F.lit("checkins_key").alias("rule"),
        F.col("reservation_id").alias("row_id")))
    parts.append(chk.where(F.col("passenger_id").isNull() | F.col("flight_id").isNull()
                           | F.col("check_in").isNull()).select(
        F.lit("stored_checkins").alias("table_name"), F.lit("checkins_not_null").alias("rule"),
        F.col("reservation_id").alias("row_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statements that state what each query returns, over tables registered under their own
# names; tests compare each report with its statement.

SEAT_AVAILABILITY_SQL = """
SELECT flight_id, seat_class,
       count(*) FILTER (WHERE is_reserved = false) AS free_seats,
       count(*) FILTER (WHERE is_reserved) AS reserved_seats,
       count(*) FILTER (WHERE is_reserved IS NULL) AS unknown_seats
FROM stored_seats GROUP BY ALL
"""

FILTER_SEATS_SQL = "SELECT * FROM stored_seats WHERE is_reserved = false"

RESERVATION_DATES_SQL = """
SELECT r.reservation_id, r.passenger_id, r.flight_id, f.travel_date
FROM stored_reservations r JOIN stored_flights f USING (flight_id)
"""

COUNT_RESERVED_SQL = "SELECT count(*) FILTER (WHERE is_reserved) AS reserved_seats FROM stored_seats"

RESERVATION_PREVIEW_SQL = "SELECT * FROM stored_reservations ORDER BY reservation_id LIMIT 10"

TABLE_ROW_COUNTS_SQL = """
SELECT 'stored_flights' AS table_name, count(*) AS row_count FROM stored_flights
UNION ALL SELECT 'stored_seats', count(*) FROM stored_seats
UNION ALL SELECT 'stored_reservations', count(*) FROM stored_reservations
UNION ALL SELECT 'stored_checkins', count(*) FROM stored_checkins
UNION ALL SELECT 'bookings', count(*) FROM bookings
"""

FLIGHT_LOAD_FACTOR_SQL = """
WITH s AS (
  SELECT flight_id, count(*) AS reserved_seats
  FROM (SELECT DISTINCT flight_id, lower(seat_class) AS c, seat_number FROM stored_reservations
        WHERE seat_class IS NOT NULL AND seat_number IS NOT NULL)
  GROUP BY flight_id)
SELECT f.flight_id,
       CAST(f.first_class_seats + f.business_class_seats + f.economy_class_seats AS INTEGER) AS capacity,
       coalesce(s.reserved_seats, 0) AS reserved_seats,
       CASE WHEN f.first_class_seats + f.business_class_seats + f.economy_class_seats > 0
            THEN coalesce(s.reserved_seats, 0) / (f.first_class_seats + f.business_class_seats
                                                  + f.economy_class_seats) END AS load_factor
FROM stored_flights f LEFT JOIN s USING (flight_id)
"""

DOUBLE_BOOKED_SEATS_SQL = """
SELECT flight_id, lower(seat_class) AS seat_class, seat_number, count(*) AS reservations,
       list_sort(list(reservation_id)) AS reservation_ids, count(DISTINCT passenger_id) AS passengers
FROM stored_reservations
WHERE flight_id IS NOT NULL AND seat_class IS NOT NULL AND seat_number IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

RESERVATION_SEAT_MISMATCH_SQL = """
WITH held AS (
  SELECT DISTINCT flight_id, seat_number, lower(seat_class) AS c FROM stored_reservations),
s AS (
  SELECT s.*, EXISTS (SELECT 1 FROM held h WHERE h.flight_id = s.flight_id
                      AND h.seat_number = s.seat_number AND h.c = lower(s.seat_class)) AS held
  FROM stored_seats s)
SELECT seat_id, flight_id,
       CASE WHEN is_reserved IS NULL THEN 'unknown_flag'
            WHEN is_reserved AND NOT held THEN 'flag_without_reservation'
            ELSE 'reservation_on_free_seat' END AS kind
FROM s WHERE is_reserved IS NULL OR is_reserved <> held
"""

CHECKIN_RATE_PER_FLIGHT_SQL = """
WITH c AS (SELECT reservation_id, bool_or(coalesce(check_in, false)) AS ok
           FROM stored_checkins GROUP BY reservation_id),
r AS (SELECT r.flight_id, c.ok FROM stored_reservations r LEFT JOIN c USING (reservation_id)
      WHERE r.flight_id IS NOT NULL)
SELECT flight_id, count(*) AS reservations, count(*) FILTER (WHERE ok) AS checked_in,
       count(*) FILTER (WHERE ok IS NULL) AS no_record,
       count(*) FILTER (WHERE ok) / count(*) AS checkin_rate
FROM r GROUP BY flight_id
"""

CHECKIN_CONSISTENCY_SQL = """
SELECT * FROM (
  SELECT c.reservation_id, c.flight_id, c.check_in, c.check_in_date,
         CASE WHEN NOT c.check_in AND c.check_in_date IS NOT NULL THEN 'date_without_checkin'
              WHEN c.check_in AND c.check_in_date IS NULL THEN 'checkin_without_date'
              WHEN f.flight_id IS NOT NULL AND c.check_in_date IS NOT NULL
                   AND c.check_in_date IS DISTINCT FROM f.travel_date THEN 'wrong_date' END AS problem
  FROM stored_checkins c LEFT JOIN stored_flights f USING (flight_id))
WHERE problem IS NOT NULL
"""

PASSENGER_ITINERARIES_SQL = """
WITH per AS (
  SELECT passenger_id, count(DISTINCT flight_id) AS flights, count(*) AS seats,
         list_sort(list(lower(seat_class) || ':' || seat_number)) AS seat_labels
  FROM stored_reservations WHERE passenger_id IS NOT NULL GROUP BY passenger_id),
b AS (SELECT DISTINCT ON (passenger_id) passenger_id, npass FROM bookings)
SELECT per.*, b.npass, per.seats = b.npass AS seated_as_booked
FROM per LEFT JOIN b USING (passenger_id)
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'stored_seats' AS table_name, 'seats_flight' AS rule, seat_id AS row_id FROM stored_seats
  WHERE flight_id IS NOT NULL AND flight_id NOT IN (SELECT flight_id FROM stored_flights)
UNION ALL SELECT 'stored_reservations', 'reservations_flight', reservation_id FROM stored_reservations
  WHERE flight_id IS NOT NULL AND flight_id NOT IN (SELECT flight_id FROM stored_flights)
UNION ALL SELECT 'stored_reservations', 'reservations_passenger', reservation_id FROM stored_reservations
  WHERE passenger_id IS NOT NULL AND passenger_id NOT IN (SELECT passenger_id FROM bookings)
UNION ALL SELECT 'stored_checkins', 'checkins_flight', reservation_id FROM stored_checkins
  WHERE flight_id IS NOT NULL AND flight_id NOT IN (SELECT flight_id FROM stored_flights)
UNION ALL SELECT 'stored_checkins', 'checkins_passenger', reservation_id FROM stored_checkins
  WHERE passenger_id IS NOT NULL AND passenger_id NOT IN (SELECT passenger_id FROM bookings)
UNION ALL SELECT 'stored_checkins', 'checkins_key', reservation_id FROM stored_checkins
  WHERE reservation_id IN (SELECT reservation_id FROM stored_checkins GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'stored_checkins', 'checkins_not_null', reservation_id FROM stored_checkins
  WHERE passenger_id IS NULL OR flight_id IS NULL OR check_in IS NULL
"""
