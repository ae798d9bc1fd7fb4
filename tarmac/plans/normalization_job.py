"""The analysis job: denormalize the store into one wide table, profile it,
test its dependencies and normal forms, split it into four tables and load
them."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators import dependencies as dep
from tarmac.operators import normal_forms as nf
from tarmac.operators.joins import left_join_nullable
from tarmac.operators.profiling import profile
from tarmac.plans.booking_job import _store
from tarmac.operators.set_counts import SetCounts, minimal_keys
from tarmac.session import tasks_by_rows
from tarmac.sources.catalog import create_database, load_csv_table
from tarmac.sources.store import TableStore
from tarmac.tables import read_table, unique_bookings

WIDE_SCHEMA = T.StructType([
    T.StructField("seat_id", T.LongType()),
    T.StructField("flight_id", T.LongType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("travel_date", T.DateType()),
    T.StructField("seat_class", T.StringType()),
    T.StructField("seat_number", T.StringType()),
    T.StructField("is_reserved", T.BooleanType()),
    T.StructField("reservation_id", T.LongType()),
    T.StructField("passenger_id", T.LongType()),
    T.StructField("firstname", T.StringType()),
    T.StructField("lastname", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("booking_sec", T.IntegerType()),
    T.StructField("npass", T.IntegerType()),
    T.StructField("requested_class", T.StringType()),
])

# The dependencies the store's designers declared for the wide table.
DECLARED_FDS: list[dep.FD] = [
    (("seat_id",), ("flight_id", "seat_class", "seat_number", "is_reserved", "reservation_id")),
    (("flight_id",), ("origin", "destination", "travel_date")),
    (("passenger_id",), ("firstname", "lastname", "address", "age", "booking_sec", "npass",
                         "requested_class")),
    (("reservation_id",), ("passenger_id",)),
]
WIDE_KEY = ("seat_id",)
COMPOSITE_SEAT_KEY = ("flight_id", "seat_class", "seat_number")
DEFAULT_CLOSURE_SETS = (("seat_id",), ("flight_id",), ("passenger_id",), ("reservation_id",))
DEFAULT_DELIMITERS = {"address": ","}

NORM_TABLES = {
    "flights_norm": ["flight_id", "origin", "destination", "travel_date"],
    "passengers_norm": ["passenger_id", "firstname", "lastname", "address", "age", "booking_sec",
                        "npass", "requested_class"],
    "reservations_norm": ["reservation_id", "passenger_id"],
    "seats_norm": ["seat_id", "flight_id", "seat_class", "seat_number", "is_reserved", "reservation_id"],
}


def norm_schema(name: str, link_reservations: bool = True) -> T.StructType:
    cols = NORM_TABLES[name]
    if name == "seats_norm" and not link_reservations:
        cols = cols[:-1]
    return T.StructType([WIDE_SCHEMA[c] for c in cols])


def denormalize(seats: DataFrame, flights: DataFrame, reservations: DataFrame,
                bookings: DataFrame) -> DataFrame:
    """One row per (seat, matching reservation) with flight and booking fields.

    Seats inner-join flights; reservations match on flight, label and class
    ignoring case; bookings (one per passenger_id) match on passenger_id.
    """
    f = flights.select("flight_id", "origin", "destination", "travel_date")
    r = reservations.select(
        F.col("flight_id").alias("_rf"), F.col("seat_number").alias("_rn"),
        F.lower("seat_class").alias("_rc"), "reservation_id", "passenger_id")
    b = unique_bookings(bookings, "firstname", "lastname", "address", "age", "booking_sec",
                        "npass", "requested_class").select(
        F.col("passenger_id").alias("_bp"), "firstname", "lastname", "address", "age",
        "booking_sec", "npass", "requested_class")
    s = seats.withColumn("_sc", F.lower("seat_class"))
    held = (s.join(f, "flight_id")
            .join(r, (F.col("flight_id") == F.col("_rf")) & (F.col("seat_number") == F.col("_rn"))
                  & (F.col("_sc") == F.col("_rc")), "left"))
    wide = left_join_nullable(held, b, "passenger_id", "_bp")
    return wide.select(*WIDE_SCHEMA.fieldNames())


def build_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return denormalize(read_table(spark, data_dir, "stored_seats"),
                       read_table(spark, data_dir, "stored_flights"),
                       read_table(spark, data_dir, "stored_reservations"),
                       read_table(spark, data_dir, "bookings"))


def wide_table(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The wide table for analysis: built once, reused while non-empty.

    The headed CSV export is written beside it (see :func:`export_wide_table`);
    analysis reads the Parquet copy, whose column statistics and pruning
    make the many profiling passes cheap.
    """
    st = _store(spark, data_dir, "normalization", store)
    with tasks_by_rows(spark, read_table(spark, data_dir, "bookings").count()):
        return st.materialize("wide", lambda: build_wide(spark, data_dir))


def export_wide_table(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Denormalize the store into one wide row per seat and reservation, exported as
    headed CSV (built only when missing or empty) and read back."""
    st = _store(spark, data_dir, "normalization", store)
    wide = wide_table(spark, data_dir, st)
    return st.materialize("wide_csv", lambda: wide, fmt="csv", schema=WIDE_SCHEMA)


def profile_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and column types of the wide table."""
    return profile(wide_table(spark, data_dir))


def validate_fds(spark: SparkSession, data_dir: str, fds=DECLARED_FDS) -> DataFrame:
    """Test the declared dependencies on the wide table's rows."""
    return dep.validate_fds(wide_table(spark, data_dir), fds)


def attribute_closure(spark: SparkSession, data_dir: str, attr_sets=DEFAULT_CLOSURE_SETS) -> DataFrame:
    """Columns determined by each given column set on the wide table."""
    return dep.attribute_closure(wide_table(spark, data_dir), attr_sets)


def partial_dependencies(spark: SparkSession, data_dir: str, key=COMPOSITE_SEAT_KEY) -> DataFrame:
    """Columns that depend on part of the composite seat key."""
    return dep.partial_dependencies(wide_table(spark, data_dir), key)


def transitive_dependencies(spark: SparkSession, data_dir: str, key=WIDE_KEY, fds=DECLARED_FDS) -> DataFrame:
    """Declared dependencies from non-key, non-unique determinants."""
    return dep.transitive_dependencies(wide_table(spark, data_dir), key, fds)


def candidate_keys(spark: SparkSession, data_dir: str, max_size: int = 3) -> DataFrame:
    """Minimal keys of up to ``max_size`` columns of the wide table."""
    return dep.candidate_keys(wide_table(spark, data_dir), max_size)


def _keys(counts: SetCounts, keys=None) -> list[list[str]]:
    return [list(k) for k in (minimal_keys(counts, 3) if keys is None else keys)]


def check_1nf(spark: SparkSession, data_dir: str, delimiters=None) -> DataFrame:
    """Multi-valued cells per column of the wide table."""
    return nf.check_1nf(wide_table(spark, data_dir),
                        DEFAULT_DELIMITERS if delimiters is None else delimiters)


def check_2nf(spark: SparkSession, data_dir: str, keys=None) -> DataFrame:
    """Second normal form violations of the wide table."""
    wide = wide_table(spark, data_dir)
    counts = SetCounts(wide)
    return nf.check_2nf(wide, _keys(counts, keys), counts)


def check_3nf(spark: SparkSession, data_dir: str, keys=None, fds=DECLARED_FDS) -> DataFrame:
    """Third normal form violations among the declared dependencies."""
    wide = wide_table(spark, data_dir)
    counts = SetCounts(wide)
    return nf.check_3nf(wide, _keys(counts, keys), fds, counts)


def check_bcnf(spark: SparkSession, data_dir: str, fds=DECLARED_FDS) -> DataFrame:
    """Declared dependencies whose left side is not a superkey."""
    return nf.check_bcnf(wide_table(spark, data_dir), fds)


def decompose(spark: SparkSession, data_dir: str, fds=DECLARED_FDS) -> DataFrame:
    """Lossless split of the wide table by the declared dependencies."""
    wide = wide_table(spark, data_dir)
    counts = SetCounts(wide)
    return nf.decomposition_report(wide, nf.decompose(wide, fds, counts), counts)


def fd_discovery(spark: SparkSession, data_dir: str, max_lhs: int = 2) -> DataFrame:
    """All minimal single-column dependencies with small left sides, found in the rows."""
    return dep.fd_discovery(wide_table(spark, data_dir), max_lhs)


def approx_fd_error(spark: SparkSession, data_dir: str, fds=DECLARED_FDS) -> DataFrame:
    """Share of rows that break each declared dependency."""
    return dep.fd_error(wide_table(spark, data_dir), fds)


def project_norm(wide: DataFrame, name: str, link_reservations: bool = True) -> DataFrame:
    """Distinct projection of the wide table for one normalized table."""
    cols = norm_schema(name, link_reservations).fieldNames()
    out = wide.select(*cols).distinct()
    if name == "passengers_norm":
        out = out.dropna(how="all")
    if name == "reservations_norm":
        out = out.dropna(how="any")
    return out


def flights_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flights of the wide table."""
    return project_norm(wide_table(spark, data_dir), "flights_norm")


def passengers_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bookings of the wide table, without the all-null row of free seats."""
    return project_norm(wide_table(spark, data_dir), "passengers_norm")


def reservations_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reservation-to-booking links of the wide table."""
    return project_norm(wide_table(spark, data_dir), "reservations_norm")


def seats_norm(spark: SparkSession, data_dir: str, link_reservations: bool = True) -> DataFrame:
    """Distinct seats of the wide table, with their reservation link by default."""
    return project_norm(wide_table(spark, data_dir), "seats_norm", link_reservations)


def _counts(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def write_norm_tables(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> dict[str, DataFrame]:
    """Write the four normalized tables as headed CSV, each only if missing or empty."""
    st = _store(spark, data_dir, "normalization", store)
    return split_wide(st, wide_table(spark, data_dir, st))


def split_wide(st: TableStore, wide: DataFrame) -> dict[str, DataFrame]:
    """Write the normalized tables of ``wide`` as headed CSV, each only if missing or empty."""
    return {name: st.materialize(name, lambda n=name: project_norm(wide, n), fmt="csv",
                                 schema=norm_schema(name))
            for name in NORM_TABLES}


def normalize_bookings(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Split the wide table into four normalized tables, write them and count their rows."""
    return _counts(write_norm_tables(spark, data_dir, store))


def _database(st: TableStore) -> str:
    """A database name of the store's own: a digest of its whole path."""
    return "tarmac_" + hashlib.sha256(st.root.encode()).hexdigest()[:24]


def load_normalized_tables(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Create the database and four typed tables, bulk-load them from their CSV files, count rows."""
    st = _store(spark, data_dir, "normalization", store)
    write_norm_tables(spark, data_dir, st)
    return _counts(load_split(spark, st))


def load_split(spark: SparkSession, st: TableStore) -> dict[str, DataFrame]:
    """Load the normalized tables that the store holds as CSV into typed catalog tables."""
    db = _database(st)
    create_database(spark, db, f"{st.root}/database")
    loaded = {}
    for name in NORM_TABLES:
        target = st.table_dir(f"{name}_loaded")
        loaded[name] = load_csv_table(spark, st.current_path(name), f"{db}.{name}",
                                      norm_schema(name), target)
    return loaded


def rejoin(tables: dict[str, DataFrame]) -> DataFrame:
    """Left-join the four normalized tables back into wide rows."""
    s, f = tables["seats_norm"], tables["flights_norm"]
    r = tables["reservations_norm"].withColumnRenamed("reservation_id", "_rr")
    p = tables["passengers_norm"].withColumnRenamed("passenger_id", "_pp")
    joined = left_join_nullable(s.join(f, "flight_id", "left"), r, "reservation_id", "_rr")
    joined = left_join_nullable(joined, p, "passenger_id", "_pp")
    return joined.select(*WIDE_SCHEMA.fieldNames())


def lossless_join_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rejoined normalized tables with the wide table as multisets."""
    wide = wide_table(spark, data_dir)
    back = rejoin({name: project_norm(wide, name) for name in NORM_TABLES})
    sides = wide.withColumns({"w": F.lit(1), "b": F.lit(0)}).unionByName(
        back.withColumns({"w": F.lit(0), "b": F.lit(1)}))
    # dealt out first, as hardly any rows are equal within a task of the join
    copies = sides.repartition(*wide.columns).groupBy(*wide.columns).agg(F.sum("w").alias("w"), F.sum("b").alias("b"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    found = copies.agg(
        total("w").alias("wide_rows"), total("b").alias("rejoined_rows"),
        total(F.greatest(F.col("w") - F.col("b"), F.lit(0))).alias("missing_rows"),
        total(F.greatest(F.col("b") - F.col("w"), F.lit(0))).alias("extra_rows"),
    ).withColumn("lossless", F.expr("missing_rows = 0 AND extra_rows = 0"))
    with tasks_by_rows(spark, 2 * wide.count()):
        return spark.createDataFrame(found.collect(), found.schema)


def normalization_run(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Run the whole analysis and return rows per loaded table.

    The verdict of each check (profile, dependencies, keys, normal forms,
    decomposition) becomes a table ``verdict_<check>`` of the store.
    """
    st = _store(spark, data_dir, "normalization", store)
    export_wide_table(spark, data_dir, st)
    wide = wide_table(spark, data_dir, st)
    counts = SetCounts(wide)
    keys = [list(k) for k in minimal_keys(counts, 3)]
    validated = dep.validate_fds(wide, DECLARED_FDS)
    checked = validated.collect()
    verdicts = {
        "profile": profile(wide),
        "validate_fds": spark.createDataFrame(checked, validated.schema),
        "candidate_keys": spark.createDataFrame([(",".join(k), len(k)) for k in keys],
                                                "key_columns string, size int"),
        "check_1nf": nf.check_1nf(wide, DEFAULT_DELIMITERS),
        "check_2nf": nf.check_2nf(wide, keys, counts),
        "check_3nf": nf.check_3nf(wide, keys, DECLARED_FDS, counts),
        "check_bcnf": nf.check_bcnf(wide, DECLARED_FDS, checked),
        "decompose": nf.decomposition_report(wide, nf.decompose(wide, DECLARED_FDS, counts), counts),
    }
    for name, verdict in verdicts.items():
        st.write(f"verdict_{name}", verdict)
    return load_normalized_tables(spark, data_dir, st)


# DuckDB statements that state what each query returns, over tables registered under their own
# names; tests compare each query with its statement.

EXPORT_WIDE_TABLE_SQL = """
SELECT s.seat_id, s.flight_id, f.origin, f.destination, f.travel_date, s.seat_class, s.seat_number,
       s.is_reserved, r.reservation_id, r.passenger_id, b.firstname, b.lastname, b.address, b.age,
       b.booking_sec, b.npass, b.requested_class
FROM stored_seats s
JOIN stored_flights f ON f.flight_id = s.flight_id
LEFT JOIN stored_reservations r ON r.flight_id = s.flight_id AND r.seat_number = s.seat_number
     AND lower(r.seat_class) = lower(s.seat_class)
LEFT JOIN (SELECT DISTINCT ON (passenger_id) * FROM bookings) b ON b.passenger_id = r.passenger_id
"""

FLIGHTS_NORM_SQL = f"""
SELECT DISTINCT flight_id, origin, destination, travel_date FROM ({EXPORT_WIDE_TABLE_SQL})
"""

PASSENGERS_NORM_SQL = f"""
SELECT DISTINCT passenger_id, firstname, lastname, address, age, booking_sec, npass, requested_class
FROM ({EXPORT_WIDE_TABLE_SQL})
WHERE NOT (passenger_id IS NULL AND firstname IS NULL AND lastname IS NULL AND address IS NULL
           AND age IS NULL AND booking_sec IS NULL AND npass IS NULL AND requested_class IS NULL)
"""

RESERVATIONS_NORM_SQL = f"""
SELECT DISTINCT reservation_id, passenger_id FROM ({EXPORT_WIDE_TABLE_SQL})
WHERE reservation_id IS NOT NULL AND passenger_id IS NOT NULL
"""

SEATS_NORM_SQL = f"""
SELECT DISTINCT seat_id, flight_id, seat_class, seat_number, is_reserved, reservation_id
FROM ({EXPORT_WIDE_TABLE_SQL})
"""

NORMALIZE_BOOKINGS_SQL = f"""
SELECT 'flights_norm' AS table_name, count(*) AS row_count FROM ({FLIGHTS_NORM_SQL})
UNION ALL SELECT 'passengers_norm', count(*) FROM ({PASSENGERS_NORM_SQL})
UNION ALL SELECT 'reservations_norm', count(*) FROM ({RESERVATIONS_NORM_SQL})
UNION ALL SELECT 'seats_norm', count(*) FROM ({SEATS_NORM_SQL})
"""

CHECK_1NF_SQL = f"""
WITH w AS ({EXPORT_WIDE_TABLE_SQL}),
c AS (SELECT count(*) FILTER (WHERE contains(address, ',')) AS n FROM w)
SELECT column_name, CAST(CASE WHEN column_name = 'address' THEN c.n ELSE 0 END AS BIGINT) AS multi_valued,
       CASE WHEN column_name = 'address' THEN c.n = 0 ELSE true END AS atomic
FROM (SELECT unnest(['seat_id', 'flight_id', 'origin', 'destination', 'travel_date', 'seat_class',
                     'seat_number', 'is_reserved', 'reservation_id', 'passenger_id', 'firstname',
                     'lastname', 'address', 'age', 'booking_sec', 'npass', 'requested_class'])
      AS column_name), c
"""


def _fd_sql(lhs: list[str], rhs: list[str]) -> str:
    """One FD's verdict: groups of the left side and those showing two right sides."""
    l_cols = ", ".join(lhs)
    r_key = ", ".join(rhs)
    return f"""
SELECT '{",".join(sorted(lhs))}' AS lhs, '{",".join(sorted(rhs))}' AS rhs,
       count(*) AS groups, count(*) FILTER (WHERE k > 1) AS violating_groups,
       count(*) FILTER (WHERE k > 1) = 0 AS holds
FROM (SELECT {l_cols}, count(DISTINCT ({r_key},)) AS k FROM ({EXPORT_WIDE_TABLE_SQL}) GROUP BY ALL)"""


VALIDATE_FDS_SQL = "\nUNION ALL\n".join(_fd_sql(list(l), list(r)) for l, r in DECLARED_FDS)
