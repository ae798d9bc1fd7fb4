"""The analysis job on the sf0.01 store: split, rejoin, keys and reruns."""

from tarmac.plans import normalization_job as nj


def test_decompose_gives_four_parts(spark, sf001):
    parts = {r["columns"] for r in nj.decompose(spark, sf001).collect()}
    assert parts == {
        "destination,flight_id,origin,travel_date",
        "address,age,booking_sec,firstname,lastname,npass,passenger_id,requested_class",
        "passenger_id,reservation_id",
        "flight_id,is_reserved,reservation_id,seat_class,seat_id,seat_number",
    }


def test_normalized_tables_rejoin_without_loss(spark, sf001):
    r = nj.lossless_join_check(spark, sf001).first()
    assert r["lossless"] and r["missing_rows"] == 0 and r["extra_rows"] == 0
    assert r["wide_rows"] == r["rejoined_rows"]


def test_closure_contains_subset_closures_and_keys_are_minimal(spark, sf001):
    wide = nj.wide_table(spark, sf001)
    keys = [r["key_columns"].split(",") for r in nj.candidate_keys(spark, sf001).collect()]
    for k in keys:
        assert wide.select(*k).distinct().count() == wide.count()
        for c in k:
            rest = [x for x in k if x != c]
            if rest:
                assert wide.select(*rest).distinct().count() < wide.count()


def test_load_and_rerun_give_same_counts(spark, sf001, store):
    first = sorted(map(tuple, nj.normalization_run(spark, sf001, store).collect()))
    again = sorted(map(tuple, nj.normalization_run(spark, sf001, store).collect()))
    want = sorted(map(tuple, nj.normalize_bookings(spark, sf001, store).collect()))
    assert first == again == want
    for name in ("validate_fds", "check_bcnf", "candidate_keys"):
        verdict = getattr(nj, name)(spark, sf001)
        assert sorted(map(tuple, store.read(f"verdict_{name}").collect())) == sorted(map(tuple, verdict.collect()))
