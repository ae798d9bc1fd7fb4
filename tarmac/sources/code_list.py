"""Airport code lists: one code per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def strip_space(col: Column) -> Column:
    """Remove spaces, tabs and line breaks at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def airports_from_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Distinct stripped codes, case kept; blank lines skipped."""
    code = strip_space(F.col(column))
    return (lines.select(code.alias("iata_code"))
            .where(F.length("iata_code") > 0)
            .distinct())


def read_code_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file (or folder of files) of codes into the airports table."""
    return airports_from_lines(spark.read.text(path), "value")
