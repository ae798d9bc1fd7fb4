"""What the rows of the store say about its schema: a normalized form of the wide table, and
which columns refer to keys of other tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import schema_design
from tarmac.operators.dependencies import names
from tarmac.operators.set_counts import SetCounts
from tarmac.plans.booking_job import _store
from tarmac.plans.normalization_job import wide_table
from tarmac.plans.store_reports import STORED_TABLES
from tarmac.session import tasks_by_rows
from tarmac.sources.store import TableStore
from tarmac.tables import read_table, unique_bookings


def _content(df: DataFrame) -> tuple:
    """Row count and a sum of row hashes: equal for tables with the same rows in any order."""
    columns = [F.struct(c) for c in sorted(df.columns)]
    return tuple(df.agg(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first())


def design_schema(spark: SparkSession, data_dir: str, max_lhs: int = 2, store: TableStore | None = None) -> DataFrame:
    """Split the wide table into a schema found from its rows; one row per part.

    Each part becomes a table ``part_<n>`` of the store.  Joined again, these must give the
    distinct rows of the wide table, or the job fails.
    """
    st = _store(spark, data_dir, "design_schema", store)
    wide = wide_table(spark, data_dir)
    counts = SetCounts(wide)
    whole = schema_design.design(counts, max_lhs)
    tables = {part: st.write(f"part_{i}", wide.select(*sorted(part.columns)).distinct()) for i, part in enumerate(whole.leaves(), 1)}
    if _content(whole.joined(tables.get)) != _content(wide.distinct()):
        raise ValueError("the parts do not rejoin to the table")
    rows = zip((names(part.columns) for part in tables), counts.count(part.columns for part in tables))
    return spark.createDataFrame(list(rows), "columns string, rows bigint")


def foreign_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the store whose values occur in a key column of another table."""
    tables = {name: read_table(spark, data_dir, name) for name in STORED_TABLES}
    tables["bookings"] = unique_bookings(tables["bookings"])
    with tasks_by_rows(spark, sum(read_table(spark, data_dir, name).count() for name in tables)):
        return schema_design.foreign_keys(tables)
