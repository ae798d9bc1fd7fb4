"""SQL over the stored tables: single questions, and sessions that also change the tables."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.booking_job import _store
from tarmac.plans.store_reports import STORED_TABLES
from tarmac.sources.store import TableStore
from tarmac.tables import read_table

log = logging.getLogger(__name__)

# A question a user might type: reserved seats per stored flight.
SAMPLE_QUERY = """
SELECT f.flight_id, f.origin, f.destination, f.travel_date,
       count_if(s.is_reserved) AS reserved_seats, count(s.seat_id) AS seats
FROM stored_flights f LEFT JOIN stored_seats s ON s.flight_id = f.flight_id
GROUP BY f.flight_id, f.origin, f.destination, f.travel_date
"""

# A session that tidies the store: drops reservations of nobody, adds missing check-in records,
# frees seats of unknown state, and asks two questions, of which one names a table that is not there.
SAMPLE_SESSION = (
    "DELETE FROM stored_reservations WHERE passenger_id IS NULL",
    """INSERT INTO stored_checkins SELECT reservation_id, passenger_id, flight_id, FALSE, NULL
       FROM stored_reservations WHERE reservation_id NOT IN (SELECT reservation_id FROM stored_checkins)""",
    "UPDATE stored_seats SET is_reserved = FALSE WHERE is_reserved IS NULL",
    "SELECT * FROM stored_tickets",
    "SELECT flight_id FROM stored_seats WHERE NOT is_reserved",
)

INSERT = re.compile(r"\s*INSERT\s+INTO\s+(\w+)\s*(?:\(([\w\s,]+)\)\s*)?(.+)", re.I | re.S)
UPDATE = re.compile(r"\s*UPDATE\s+(\w+)\s+SET\s+(.+)", re.I | re.S)
DELETE = re.compile(r"\s*DELETE\s+FROM\s+(\w+)\s*(?:WHERE\s+(.+))?", re.I | re.S)
QUESTION = re.compile(r"\s*(?:\(|(?:SELECT|WITH|VALUES|FROM|TABLE)\b)", re.I)


@contextmanager
def views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> Iterator[None]:
    """Tables under their names in SQL, for as long as the block runs.

    Views that the caller has under these names are back afterwards.
    """
    own = {t.name: spark.table(t.name) for t in spark.catalog.listTables() if t.isTemporary and t.name in tables}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        yield
    finally:
        for name in tables:
            own[name].createOrReplaceTempView(name) if name in own else spark.catalog.dropTempView(name)


def run_sql(spark: SparkSession, data_dir: str, text: str = SAMPLE_QUERY, args: dict | None = None) -> DataFrame:
    """Run a SELECT typed by a user over the stored tables; errors go to the caller."""
    with views(spark, {name: read_table(spark, data_dir, name) for name in STORED_TABLES}):
        return spark.sql(text, args=args)


def split(text: str, separator: str) -> list[str]:
    """Parts of a text between separators that stand outside of brackets and quotes."""
    plain = re.sub(r"'(?:[^'\\]|\\.|'')*'", lambda m: "_" * len(m[0]), text)
    inside = None
    while inside != plain:
        inside, plain = plain, re.sub(r"\([^()]*\)", lambda m: "_" * len(m[0]), plain)
    cuts = [0, *(x for m in re.finditer(separator, plain, re.I) for x in m.span()), len(text)]
    return [text[a:b] for a, b in zip(cuts[::2], cuts[1::2])]


def run_statement(spark: SparkSession, store: TableStore, text: str, result: str) -> int:
    """Run one SELECT, INSERT, UPDATE or DELETE; the number of rows that it gave or changed.

    Rows of a SELECT become the table ``result``.  A change is a new version of its table,
    so readers see the table before or after it.
    """
    text = text.strip().rstrip(";")
    if found := DELETE.fullmatch(text):
        return store.delete(found[1], found[2] or "true")
    if found := UPDATE.fullmatch(text):
        changes, *condition = split(found[2], r"\bWHERE\b")
        parts = [x.partition("=") for x in split(changes, ",")]
        return store.update(found[1], condition[0] if condition else "true", {name.strip(): F.expr(value) for name, _, value in parts})
    if found := INSERT.fullmatch(text):
        rows = spark.sql(found[3])
        columns = [c.strip() for c in found[2].split(",")] if found[2] else store.read(found[1]).columns
        if len(columns) != len(rows.columns):
            raise ValueError(f"{len(rows.columns)} values for {len(columns)} columns of {found[1]}")
        rows = rows.toDF(*columns)
        missing = [c for c in store.read(found[1]).columns if c not in columns]
        return store.insert(found[1], rows.withColumns({c: F.lit(None) for c in missing}))
    if not QUESTION.match(text):
        raise ValueError("only SELECT, INSERT, UPDATE and DELETE can be run")
    return store.write(result, spark.sql(text)).count()


def sql_session(spark: SparkSession, data_dir: str, statements: Sequence[str] = SAMPLE_SESSION, store: TableStore | None = None) -> DataFrame:
    """Run a user's statements one after another over a copy of the stored tables.

    Each sees the changes of those before it.  One that fails changes nothing, and the session
    goes on; its error is logged and kept in the table ``session``.  The rows of SELECT number n
    are in the table ``result_<n>``.
    """
    st = _store(spark, data_dir, "sql_session", store)
    for name in STORED_TABLES:
        st.write(name, read_table(spark, data_dir, name))
    rows = []
    for number, text in enumerate(statements, 1):
        try:
            with views(spark, {name: st.read(name) for name in STORED_TABLES}):
                rows.append((number, True, run_statement(spark, st, text, f"result_{number}"), None))
        except (PySparkException, ValueError) as error:
            log.warning("statement %d failed: %s", number, error)
            rows.append((number, False, None, str(error)))
    session = spark.createDataFrame(rows, "statement_no int, succeeded boolean, row_count bigint, error string")
    return st.write("session", session).drop("error")


# DuckDB statement that states what the sample session returns.
SQL_SESSION_SQL = """
WITH kept AS (SELECT * FROM stored_reservations WHERE passenger_id IS NOT NULL)
SELECT 1::INT AS statement_no, true AS succeeded, (SELECT count(*) FROM stored_reservations WHERE passenger_id IS NULL) AS row_count
UNION ALL SELECT 2, true, (SELECT count(*) FROM kept WHERE reservation_id NOT IN (SELECT reservation_id FROM stored_checkins))
UNION ALL SELECT 3, true, (SELECT count(*) FROM stored_seats WHERE is_reserved IS NULL)
UNION ALL SELECT 4, false, NULL
UNION ALL SELECT 5, true, (SELECT count(*) FROM stored_seats WHERE NOT coalesce(is_reserved, false))
"""
