"""The streaming jobs over a folder's bookings table, with their state kept
in the folder's table store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans.booking_job import _store
from tarmac.sources.store import TableStore
from tarmac.streaming import bookings as sb
from tarmac.tables import table_path


def _paths(spark, data_dir, job, store):
    st = _store(spark, data_dir, job, store)
    return table_path(data_dir, "bookings"), f"{st.root}/table", f"{st.root}/_checkpoint"


def stream_ingest_bookings(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Ingest bookings as a stream into the passengers table, dropping re-sent copies."""
    return sb.ingest_bookings(spark, *_paths(spark, data_dir, "stream_ingest_bookings", store))


def stream_route_counts_hourly(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Arriving bookings and seats per route and hour of arrival."""
    return sb.route_counts_hourly(spark, *_paths(spark, data_dir, "stream_route_counts_hourly", store))


def stream_late_arrivals(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Quarantine booking records received after their travel day ended."""
    return sb.late_arrivals(spark, *_paths(spark, data_dir, "stream_late_arrivals", store))


def stream_seat_allocation(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Allocate seats to arriving bookings with per-flight seat state across batches."""
    return sb.allocate_stream(spark, *_paths(spark, data_dir, "stream_seat_allocation", store))
