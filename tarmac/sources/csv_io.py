"""Headed CSV files that keep every character of every value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarmac.sources.store import csv_reader, csv_writer


def write_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write ``df`` as headed CSV: quotes doubled, no trimming, null as an empty field."""
    writer = csv_writer(df)
    if overwrite:
        writer = writer.mode("overwrite")
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read headed CSV written by :func:`write_csv`.

    With a schema the columns are typed by it; without one the types are
    inferred, which costs an extra pass and should be kept to exploration.
    """
    reader = csv_reader(spark, schema)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)
