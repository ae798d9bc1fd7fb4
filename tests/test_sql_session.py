"""Typed SQL over the stored tables."""

import pytest
from pyspark.errors import PySparkException

from tarmac.plans import sql_session as ss
from tarmac.tables import read_table
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_session_matches_sql(spark, data_root, store, folder):
    d = f"{data_root}/{folder}"
    assert_same(ss.sql_session(spark, d, store=store), duck(d), ss.SQL_SESSION_SQL)
    assert store.read("stored_seats").where("is_reserved IS NULL").count() == 0
    assert store.read("result_5").columns == ["flight_id"]
    assert "stored_tickets" in store.read("session").where("statement_no = 4").first().error


def test_statements_see_earlier_changes_and_failed_ones_change_nothing(spark, sf0001, store):
    statements = [
        "UPDATE stored_flights SET origin = concat(origin, ', (where) '), economy_class_seats = (SELECT 7) WHERE flight_id IN (SELECT min(flight_id) FROM stored_flights)",
        "SELECT * FROM stored_flights WHERE origin LIKE '%where%' AND economy_class_seats = 7;",
        "UPDATE stored_flights SET no_such_column = 1",
        "update stored_flights set flight_id = assert_true(false)",
        "INSERT INTO stored_flights (flight_id, origin) VALUES (-1, 'XXX'), (-2, 'YYY')",
        "INSERT INTO stored_flights VALUES (1, 2)",
        "DELETE FROM stored_flights WHERE flight_id < 0 AND origin <> 'XXX'",
        "DROP everything",
        "DELETE FROM stored_checkins",
        "SELECT * FROM stored_checkins",
    ]
    got = [(r.succeeded, r.row_count) for r in ss.sql_session(spark, sf0001, statements, store).orderBy("statement_no").collect()]
    checkins = read_table(spark, sf0001, "stored_checkins").count()
    assert got == [(True, 1), (True, 1), (False, None), (False, None), (True, 2), (False, None), (True, 1), (False, None), (True, checkins), (True, 0)]
    flights = store.read("stored_flights")
    assert flights.count() == read_table(spark, sf0001, "stored_flights").count() + 1
    assert tuple(flights.where("flight_id = -1").first())[:4] == (-1, "XXX", None, None)


def test_question_over_stored_tables_keeps_the_callers_views(spark, sf0001):
    spark.range(3).createOrReplaceTempView("stored_seats")
    got = ss.run_sql(spark, sf0001)
    want = duck(sf0001).execute("""
        SELECT f.flight_id, count(*) FILTER (s.is_reserved), count(s.seat_id)
        FROM stored_flights f LEFT JOIN stored_seats s ON s.flight_id = f.flight_id GROUP BY ALL""").fetchall()
    assert sorted((r.flight_id, r.reserved_seats, r.seats) for r in got.collect()) == sorted(want)
    assert spark.table("stored_seats").count() == 3
    assert not any(t.name == "stored_flights" for t in spark.catalog.listTables())
    spark.catalog.dropTempView("stored_seats")
    with pytest.raises(PySparkException):
        ss.run_sql(spark, sf0001, "SELECT nothing FROM nowhere")
    assert ss.run_sql(spark, sf0001, "SELECT count(*) AS n FROM bookings WHERE npass >= :least", {"least": 1}).first().n > 0


def test_text_is_split_outside_of_brackets_and_quotes():
    assert ss.split("a = f(1, (2)), b = 'x, y(', c=1", ",") == ["a = f(1, (2))", " b = 'x, y('", " c=1"]
