"""The whole way from raw booking workbooks to the filled store and its normalized tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.functions.seats import CabinLayout, read_layout
from tarmac.operators.ordering import dense_ids
from tarmac.plans import normalization_job as nj
from tarmac.plans.booking_job import _store, fill_store
from tarmac.session import tasks_by_rows
from tarmac.sources.store import TableStore
from tarmac.sources.workbook import records_from_rows
from tarmac.tables import BOOKING_FIELDS, read_table


def bookings_from_rows(rows: DataFrame) -> DataFrame:
    """Typed bookings from raw workbook rows, numbered as they stand in the workbooks.

    Equal records are separate bookings: people of one name may book alike.
    """
    numbered = dense_ids(records_from_rows(rows), ["workbook", "sheet", "row_no"], "passenger_id")
    return numbered.select("passenger_id", *BOOKING_FIELDS)


def tables_from_rows(rows: DataFrame, codes: DataFrame, layout: CabinLayout, st: TableStore,
                     seed: int = 0) -> DataFrame:
    """Fill ``st`` from raw workbook rows and return its wide table, one row per seat.

    The store then holds the six booking tables, the wide table (also as headed CSV) and
    the four normalized tables, which are loaded into the catalog too.  A table that has
    rows is kept, so a restart goes on where the last run stopped.
    """
    spark = rows.sparkSession
    with tasks_by_rows(spark, rows.count()):
        tables = fill_store(st, lambda: bookings_from_rows(rows), codes, layout, seed)
    with tasks_by_rows(spark, max(tables["seats"].count(), tables["passengers"].count())):
        wide = st.materialize("wide", lambda: nj.denormalize(
            tables["seats"], tables["flights"], tables["reservations"], tables["passengers"]))
        st.materialize("wide_csv", lambda: wide, fmt="csv", schema=nj.WIDE_SCHEMA)
        nj.split_wide(st, wide)
        nj.load_split(spark, st)
    return wide


def workbook_to_tables(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Run the booking and the analysis job on the raw rows of the booking workbooks."""
    st = _store(spark, data_dir, "workbook_to_tables", store)
    rows, codes, layouts = (read_table(spark, data_dir, n) for n in ("pnr_rows", "airport_codes", "cabin_layouts"))
    return tables_from_rows(rows, codes, read_layout(layouts), st)
