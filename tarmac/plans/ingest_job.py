"""Ingest of spreadsheet booking exports into the passengers table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.booking_job import _store
from tarmac.sources.store import TableStore
from tarmac.sources.workbook import ROWS_SCHEMA, read_spreadsheet_xml, records_from_rows, text_records
from tarmac.tables import read_table


def ingest_rows(rows: DataFrame, store: TableStore, overwrite: bool = False) -> DataFrame:
    """Type raw export rows and write them as the passengers table.

    The stage is skipped when a committed, non-empty table exists, unless
    ``overwrite`` is set.
    """
    return store.materialize("passengers", lambda: records_from_rows(rows), overwrite=overwrite)


def ingest_workbook_bookings(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                             overwrite: bool = False) -> DataFrame:
    """Typed booking records from the raw rows of the booking export workbooks."""
    st = _store(spark, data_dir, "ingest_workbook_bookings", store)
    rows = read_table(spark, data_dir, "pnr_rows").select(
        *[F.col(f.name).cast(f.dataType) for f in ROWS_SCHEMA.fields])
    return ingest_rows(rows, st, overwrite)


def ingest_workbook_files(spark: SparkSession, path: str, store: TableStore,
                          overwrite: bool = False) -> DataFrame:
    """Typed booking records straight from spreadsheet XML workbooks under ``path``."""
    return ingest_rows(read_spreadsheet_xml(spark, path), store, overwrite)


def convert_workbooks(spark: SparkSession, path: str, store: TableStore, overwrite: bool = False) -> DataFrame:
    """Convert the spreadsheet XML workbooks under ``path`` to headed CSV, text as it is.

    Skipped when a committed, non-empty CSV exists, unless ``overwrite`` is set.
    """
    records = text_records(read_spreadsheet_xml(spark, path))
    return store.materialize("records", lambda: records, overwrite, "csv", records.schema)
