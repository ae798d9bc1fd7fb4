"""Table profiles, estimates and sketches compared with values counted by hand or by SQL."""

import pytest

from tarmac.operators.profiling import profile
from tarmac.plans import profiling_reports as pr, normalization_job as nj
from tests.compare import duck


def test_profile_of_a_small_table(spark):
    rows = [(1, "a", None), (2, None, None), (2, None, None)]
    got = [tuple(r) for r in profile(spark.createDataFrame(rows, "id bigint, name string, day date")).collect()]
    assert sorted(got) == [(1, "id", "bigint", 3, 0, 3), (2, "name", "string", 3, 2, 3), (3, "day", "date", 3, 3, 3)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_supplied_bookings(spark, data_root, folder):
    d, con = f"{data_root}/{folder}", duck(f"{data_root}/{folder}")
    columns = [c[0] for c in con.execute("DESCRIBE bookings").fetchall()]
    n, *filled = con.execute(f"SELECT count(*), {', '.join(f'count({c})' for c in columns)} FROM bookings").fetchone()
    got = sorted(tuple(r) for r in pr.profile_table(spark, d).collect())
    assert [(r[1], r[3], r[4], r[5]) for r in got] == [(c, n, n - f, len(columns)) for c, f in zip(columns, filled)]

    exact = con.execute(f"SELECT {', '.join(f'count(DISTINCT {c})' for c in columns)} FROM bookings").fetchone()
    estimates = {r[0]: r[1] for r in pr.approx_distinct_per_column(spark, d).collect()}
    assert all(abs(estimates[c] - e) <= 0.05 * e + 1 for c, e in zip(columns, exact))


def test_profile_of_the_wide_table(spark, sf0001):
    wide = nj.wide_table(spark, sf0001)
    got = {r.column_name: (r.data_type, r.null_count) for r in nj.profile_wide_table(spark, sf0001).collect()}
    assert got == {f.name: (f.dataType.simpleString(), wide.where(wide[f.name].isNull()).count()) for f in wide.schema.fields}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_booking_time_quantiles_and_busy_flights(spark, data_root, folder):
    d, con = f"{data_root}/{folder}", duck(f"{data_root}/{folder}")
    times = con.execute("""
        SELECT CASE WHEN lower(requested_class) IN ('economy', 'business', 'first') THEN lower(requested_class) ELSE 'invalid' END, booking_sec
        FROM (SELECT DISTINCT passenger_id, requested_class, booking_sec FROM bookings) WHERE booking_sec IS NOT NULL""").fetchall()
    rows = pr.approx_booking_time_quantiles(spark, d).collect()
    assert {(r[0], r[1]) for r in rows} == {(c, q) for c, _ in times for q in pr.BOOKING_TIME_QUANTILES}
    for r in rows:
        own = [t for c, t in times if c == r[0]]
        assert r[2] in own
        # the share of rows at or below the value, and of those below it, enclose the quantile
        assert sum(t < r[2] for t in own) / len(own) - 0.01 <= r[1] <= sum(t <= r[2] for t in own) / len(own) + 0.01

    busy = con.execute("""
        WITH f AS (SELECT source, dest, travel_date, count(*) AS n FROM bookings
                   WHERE source IS NOT NULL AND dest IS NOT NULL AND travel_date IS NOT NULL GROUP BY ALL)
        SELECT * FROM f WHERE n > 0.01 * (SELECT sum(n) FROM f)""").fetchall()
    assert sorted(map(tuple, pr.heavy_hitter_flights(spark, d).collect())) == sorted(busy)
