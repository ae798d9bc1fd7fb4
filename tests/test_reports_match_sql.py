"""Each report equals its DuckDB statement on the sf0.01 tables."""

import pytest

from tarmac.plans import booking_job as bj
from tarmac.plans import booking_reports as br
from tarmac.plans import normalization_job as nj
from tarmac.plans import store_reports as sr
from tarmac.plans import table_changes as tc
from tests.compare import assert_same, duck

CASES = [
    (bj.allocate_seats, bj.ALLOCATE_SEATS_SQL),
    (bj.allocate_requested, bj.ALLOCATE_REQUESTED_SQL),
    (bj.allocate_upgraded, bj.ALLOCATE_UPGRADED_SQL),
    (bj.allocate_downgraded, bj.ALLOCATE_DOWNGRADED_SQL),
    (bj.allocate_split, bj.ALLOCATE_SPLIT_SQL),
    (bj.allocate_cancelled, bj.ALLOCATE_CANCELLED_SQL),
    (br.outcome_counts_per_flight, br.OUTCOME_COUNTS_PER_FLIGHT_SQL),
    (br.route_demand_vs_capacity, br.ROUTE_DEMAND_VS_CAPACITY_SQL),
    (br.class_transition_matrix, br.CLASS_TRANSITION_MATRIX_SQL),
    (br.daily_allocation_summary, br.DAILY_ALLOCATION_SUMMARY_SQL),
    (bj.build_seat_inventory, bj.BUILD_SEAT_INVENTORY_SQL),
    (bj.build_reservations, bj.BUILD_RESERVATIONS_SQL),
    (bj.mark_reserved_seats, bj.MARK_RESERVED_SEATS_SQL),
    (br.seat_map_per_flight, br.SEAT_MAP_PER_FLIGHT_SQL),
    (br.class_spelling_report, br.CLASS_SPELLING_REPORT_SQL),
    (br.party_size_distribution, br.PARTY_SIZE_DISTRIBUTION_SQL),
    (br.booking_volume_by_hour, br.BOOKING_VOLUME_BY_HOUR_SQL),
    (br.invalid_bookings, br.INVALID_BOOKINGS_SQL),
    (br.late_bookings, br.LATE_BOOKINGS_SQL),
    (br.duplicate_bookings, br.DUPLICATE_BOOKINGS_SQL),
    (br.distinct_projection, br.DISTINCT_PROJECTION_SQL),
    (br.drop_incomplete_rows, br.DROP_INCOMPLETE_ROWS_SQL),
    (br.unknown_airport_codes, br.UNKNOWN_AIRPORT_CODES_SQL),
    (br.oversold_flights, br.OVERSOLD_FLIGHTS_SQL),
    (bj.derive_flights, bj.DERIVE_FLIGHTS_SQL),
    (bj.match_flights, bj.MATCH_FLIGHTS_SQL),
    (bj.booking_queue, bj.BOOKING_QUEUE_SQL),
    (bj.load_passengers, bj.LOAD_PASSENGERS_SQL),
    (bj.load_airports, bj.LOAD_AIRPORTS_SQL),
    (bj.derive_checkins, bj.DERIVE_CHECKINS_SQL),
    (sr.seat_availability, sr.SEAT_AVAILABILITY_SQL),
    (sr.filter_seats, sr.FILTER_SEATS_SQL),
    (sr.reservation_dates, sr.RESERVATION_DATES_SQL),
    (sr.count_reserved, sr.COUNT_RESERVED_SQL),
    (sr.reservation_preview, sr.RESERVATION_PREVIEW_SQL),
    (sr.table_row_counts, sr.TABLE_ROW_COUNTS_SQL),
    (sr.flight_load_factor, sr.FLIGHT_LOAD_FACTOR_SQL),
    (sr.double_booked_seats, sr.DOUBLE_BOOKED_SEATS_SQL),
    (sr.reservation_seat_mismatch, sr.RESERVATION_SEAT_MISMATCH_SQL),
    (sr.checkin_rate_per_flight, sr.CHECKIN_RATE_PER_FLIGHT_SQL),
    (sr.checkin_consistency, sr.CHECKIN_CONSISTENCY_SQL),
    (sr.passenger_itineraries, sr.PASSENGER_ITINERARIES_SQL),
    (sr.constraint_violations, sr.CONSTRAINT_VIOLATIONS_SQL),
    (tc.update_seats, tc.UPDATE_SEATS_SQL),
    (tc.delete_rows, tc.DELETE_ROWS_SQL),
    (tc.insert_passengers, tc.INSERT_PASSENGERS_SQL),
    (tc.upsert_passengers, tc.UPSERT_PASSENGERS_SQL),
    (tc.export_passengers_csv, tc.EXPORT_PASSENGERS_CSV_SQL),
    (nj.export_wide_table, nj.EXPORT_WIDE_TABLE_SQL),
    (nj.flights_norm, nj.FLIGHTS_NORM_SQL),
    (nj.passengers_norm, nj.PASSENGERS_NORM_SQL),
    (nj.reservations_norm, nj.RESERVATIONS_NORM_SQL),
    (nj.seats_norm, nj.SEATS_NORM_SQL),
    (nj.normalize_bookings, nj.NORMALIZE_BOOKINGS_SQL),
    (nj.check_1nf, nj.CHECK_1NF_SQL),
    (nj.validate_fds, nj.VALIDATE_FDS_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, con, query, sql):
    assert_same(query(spark, sf001), con, sql)


@pytest.mark.parametrize("query,sql", CASES[:26], ids=[q.__name__ for q, _ in CASES[:26]])
def test_matches_sql_on_odd_rows(spark, data_root, query, sql):
    odd = f"{data_root}/odd"
    assert_same(query(spark, odd), duck(odd), sql)
