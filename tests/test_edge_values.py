"""Results on edge values: time zones, near-numbers, empty tables and unknown classes."""

import pytest
from pyspark.sql import functions as F

from tarmac.functions.seats import read_layout
from tarmac.operators import dependencies, normal_forms
from tarmac.plans import booking_job, booking_reports
from tarmac.sources.workbook import _integer


def test_late_days_are_utc_days_in_any_session_zone(spark):
    rows = spark.sql("""SELECT 1L AS passenger_id, DATE'2025-03-01' AS travel_date, TIMESTAMP'2025-03-02 01:00:00+00:00' AS received_at
                        UNION ALL SELECT 2, DATE'2025-03-01', TIMESTAMP'2025-03-01 23:30:00+00:00'""")
    try:
        for zone in ("America/Los_Angeles", "Asia/Tokyo", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [(r.passenger_id, r.days_late) for r in booking_reports.late_rows(rows).collect()] == [(1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_only_whole_numbers_are_integers(spark):
    texts = ["34", "34.0", "-1", "34d", "1e2", "3.5", "0x1", "", None, "99999999999"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.n for r in df.select("i", _integer(F.col("t")).alias("n")).orderBy("i").collect()]
    assert got == [34, 34, -1] + [None] * 7


def test_dependencies_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "a int, b int")
    fds = [(("a",), ("b",))]
    assert [tuple(r) for r in dependencies.validate_fds(empty, fds).collect()] == [("a", "b", 0, 0, True)]
    assert normal_forms.check_bcnf(empty, fds).count() == 0


def test_a_layout_with_an_unknown_class_is_refused(spark):
    rows = [(1, c, 1, 2, "AB") for c in ("first", "business", "economy", "premium")]
    layouts = spark.createDataFrame(rows, "layout_id int, seat_class string, class_rank int, seat_rows int, seat_letters string")
    with pytest.raises(ValueError, match="premium"):
        read_layout(layouts)


def test_an_emptied_table_is_rebuilt(spark, sf0001, store):
    counts = lambda: {r.table_name: r.row_count for r in booking_job.reservation_run(spark, sf0001, store).collect()}
    first = counts()
    reserved = store.read("seats").where("is_reserved").count()
    for name in ("seats", "checkins", "reservations"):
        store.write(name, store.read(name).limit(0))
        assert counts() == first
    assert store.read("seats").where("is_reserved").count() == reserved == first["reservations"]
