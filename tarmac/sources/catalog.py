"""Typed catalog tables: create a database and tables, bulk-load CSV, scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarmac.sources.csv_io import read_csv
from tarmac.sources.store import TableStore


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def create_table(spark: SparkSession, name: str, schema: StructType, location: str,
                 replace: bool = True) -> DataFrame:
    """Declare a typed Parquet table over ``location`` (replacing an older declaration)."""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{location}'")
    return spark.table(name)


def point_table(spark: SparkSession, name: str, schema: StructType, location: str) -> DataFrame:
    """Let a typed table show the rows at ``location`` from now on.

    If the table exists with these columns, that is one step: whoever reads it sees the
    rows before or after.  Else it is declared anew.
    """
    if not spark.catalog.tableExists(name) or [(f.name, f.dataType) for f in spark.table(name).schema] != [(f.name, f.dataType) for f in schema]:
        return create_table(spark, name, schema, location)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def load_csv_table(spark: SparkSession, csv_path: str, name: str, schema: StructType,
                   location: str) -> DataFrame:
    """Bulk-load a headed CSV by position into a typed table whose versions are in ``location``.

    The header line is skipped and columns are typed by ``schema``.  The rows are written
    as a new version first, and the table shows the old ones until that is complete.
    """
    folder, _, table = location.rstrip("/").rpartition("/")
    store = TableStore(spark, folder)
    store.write(table, read_csv(spark, csv_path, schema))
    return point_table(spark, name, schema, store.current_path(table))


def scan_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Chosen columns of a catalog table (pruned at the scan)."""
    df = spark.table(name)
    return df.select(*columns) if columns else df
