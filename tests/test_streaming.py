"""Streaming jobs: batches, restarts and late copies."""

import os
import tempfile

import duckdb
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.plans.booking_reports import late_rows
from tarmac.plans.booking_job import BookingInputs
from tarmac.streaming import bookings as sb
from tarmac.streaming.sinks import RunningSums
from tarmac.tables import read_table, unique_bookings


def _split_input(spark, data_dir, parts):
    """Write the bookings as several files, re-sending some rows in later files."""
    folder = tempfile.mkdtemp(prefix="stream-in-")
    b = read_table(spark, data_dir, "bookings")
    pieces = b.randomSplit([1.0] * parts, seed=3)
    for i, piece in enumerate(pieces):
        resend = pieces[0].limit(20) if i == parts - 1 else piece.limit(0)
        piece.unionByName(resend).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return folder


def _files(folder, upto):
    target = tempfile.mkdtemp(prefix="stream-src-")
    for i in range(upto):
        src = os.path.join(folder, f"part{i}")
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(target, f"p{i}-{f}"))
    return target


def test_ingest_survives_restart_without_duplicates(spark, sf0001):
    parts = _split_input(spark, sf0001, 3)
    root = tempfile.mkdtemp(prefix="stream-out-")
    source = tempfile.mkdtemp(prefix="stream-src-")
    for step in (1, 3):
        for i in range(step):
            src = os.path.join(parts, f"part{i}")
            for f in os.listdir(src):
                dst = os.path.join(source, f"p{i}-{f}")
                if f.endswith(".parquet") and not os.path.exists(dst):
                    os.link(os.path.join(src, f), dst)
        out = sb.ingest_bookings(spark, source, root + "/t", root + "/ck", files_per_batch=1)
    want = unique_bookings(read_table(spark, sf0001, "bookings"))
    assert out.count() == want.count() == out.select("passenger_id").distinct().count()
    assert out.exceptAll(want.select(*out.columns)).count() == 0


def test_late_arrivals_equal_batch_report(spark, sf0001):
    root = tempfile.mkdtemp(prefix="stream-late-")
    src = _files(_split_input(spark, sf0001, 2), 2)
    got = sb.late_arrivals(spark, src, root + "/t", root + "/ck", files_per_batch=1)
    want = late_rows(unique_bookings(read_table(spark, sf0001, "bookings")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_route_counts_match_batch_counts(spark, sf0001):
    root = tempfile.mkdtemp(prefix="stream-route-")
    src = _files(_split_input(spark, sf0001, 3), 3)
    got = sb.route_counts_hourly(spark, src, root + "/t", root + "/ck", files_per_batch=1)
    path = f"{sf0001}/bookings.parquet"
    want = duckdb.execute(f"""
        SET TimeZone='UTC';
        SELECT source, dest, date_trunc('hour', received_at) AS w, count(*) AS n,
               sum(CASE WHEN npass >= 1 THEN npass ELSE 0 END) AS s
        FROM (SELECT DISTINCT ON (passenger_id) * FROM '{path}') GROUP BY ALL""").fetchall()
    def key(row):
        return tuple((v is None, str(v)) for v in row)

    want = sorted(((a, b, w.replace(tzinfo=None), n, int(s)) for a, b, w, n, s in want), key=key)
    have = sorted(((r[0], r[1], r[2], r[3], r[4]) for r in got.collect()), key=key)
    assert have == want


def test_stream_allocation_in_one_batch_equals_batch_allocation(spark, sf0001):
    root = tempfile.mkdtemp(prefix="stream-alloc-")
    got = sb.allocate_stream(spark, f"{sf0001}/bookings.parquet", root + "/t", root + "/ck")
    batch = BookingInputs(spark, sf0001).allocation
    a = sorted((r["passenger_id"], r["outcome"], r["first_seats"], r["business_seats"], r["economy_seats"])
               for r in got.collect())
    b = sorted((r["passenger_id"], r["outcome"], r["first_seats"], r["business_seats"], r["economy_seats"])
               for r in batch.collect())
    assert a == b


def test_stream_allocation_keeps_state_across_batches(spark, sf0001):
    root = tempfile.mkdtemp(prefix="stream-alloc2-")
    src = _files(_split_input(spark, sf0001, 3), 3)
    got = sb.allocate_stream(spark, src, root + "/t", root + "/ck", files_per_batch=1)
    per_flight = got.groupBy("source", "dest", "travel_date").agg(
        F.sum("first_seats").alias("f"), F.sum("business_seats").alias("b"),
        F.sum("economy_seats").alias("e"))
    assert per_flight.where("f > 50 OR b > 100 OR e > 150").count() == 0
    assert got.count() == got.select("passenger_id").distinct().count()
    flight, seats = ["travel_date", "source", "dest"], ["first_seats", "business_seats", "economy_seats"]
    taken = RunningSums(root + "/t_taken", flight, seats, sb.SERVED_SCHEMA).before(spark, 3)
    want = got.groupBy(*flight).agg(*[F.sum(c).alias(c) for c in seats])
    assert taken.count() == want.count() and taken.exceptAll(want).count() == 0
    # later batches find flights that earlier ones filled
    assert per_flight.where("f = 50 AND b = 100 AND e = 150").count() > 0


def test_running_sums_cover_all_earlier_batches(spark):
    schema = T.StructType([T.StructField("k", T.StringType())])
    sums = RunningSums(tempfile.mkdtemp(prefix="sums-") + "/s", ["k"], ["n"], schema)
    total = {}
    for i in range(9):
        assert {r.k: r.n for r in sums.before(spark, i).collect()} == total
        assert len(sums.folders(i)) <= i.bit_length()
        rows = spark.createDataFrame([("a", i), ("a", 1), (f"k{i % 3}", 10 ** i)], "k string, n long")
        for _ in range(1 + i % 2):  # every other batch is replayed
            sums.add(rows, i)
        for k, n in rows.collect():
            total[k] = total.get(k, 0) + n
    assert {r.k: r.n for r in sums.before(spark, 9, F.col("k") == "a").collect()} == {"a": total["a"]}
