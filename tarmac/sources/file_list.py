"""Tables as lists of files, so that changing few rows leaves most files alone.

A version of a table names its data files.  Rows that were deleted, or replaced by an
updated row, stay in their file and are marked as gone: the mark holds the file and the
row's place in it.  An updated row carries the mark of the row that it replaces, so an
update writes one set of rows and nothing else.  Readers leave marked rows out with a join
that only touches files with marks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: A file's name below the table's folder: its version, and where that keeps changed rows.
NAME = r"(v\d+/(?:rows/)?[^/]+)$"
#: Where a row is: its file, below the table's folder, and its place there.
ADDRESS = ["_file", "_row"]
#: The address of the row that a stored row replaces or deletes.
GONE = ["_gone_file", "_gone_row"]


@dataclass(frozen=True)
class FileList:
    """The files of one version: data files with their number of marked rows, and files of marks."""

    folder: str
    files: dict[str, int]
    marks: list[str] = field(default_factory=list)

    @classmethod
    def stored(cls, spark: SparkSession, folder: str, path: str) -> "FileList":
        """A list that :meth:`save` wrote."""
        rows = spark.read.parquet(path).collect()
        return cls(folder, {r["file"]: r["gone"] for r in rows if r["gone"] is not None},
                   [r["file"] for r in rows if r["gone"] is None])

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [*self.files.items(), *[(name, None) for name in self.marks]]
        spark.createDataFrame(rows, "file string, gone bigint").coalesce(1).write.parquet(path)

    def below(self, uris: list[str]) -> list[str]:
        """Files given by their full address, as they are named in the list."""
        return [u[re.search(NAME, u).start(1):] for u in uris]

    def schema(self, spark: SparkSession) -> StructType:
        stored = spark.read.parquet(f"{self.folder}/{next(iter(self.files))}").schema
        return StructType([f for f in stored.fields if f.name not in GONE])

    def rows(self, spark: SparkSession, only: list[str] | None = None, addressed: bool = False) -> DataFrame:
        """Rows that are not gone, of all files or ``only`` some, with their address if wanted."""
        schema = self.schema(spark)
        names = self.files if only is None else only

        def scan(part: list[str], with_address: bool) -> DataFrame:
            found = spark.read.schema(schema).parquet(*[f"{self.folder}/{name}" for name in part])
            if not with_address:
                return found
            place = F.regexp_extract(F.col("_metadata.file_path"), NAME, 1)
            return found.select("*", place.alias("_file"), F.col("_metadata.row_index").alias("_row"))

        whole, cut = ([n for n in names if bool(self.files[n]) == marked] for marked in (False, True))
        parts = [scan(whole, addressed)] if whole or not cut else []
        if cut:
            gone = spark.read.schema("_gone_file string, _gone_row bigint").parquet(
                *[f"{self.folder}/{name}" for name in self.marks]).toDF(*ADDRESS)
            parts.append(scan(cut, True).join(gone, ADDRESS, "left_anti")
                         .select(*schema.fieldNames(), *ADDRESS * addressed))
        return parts[0] if len(parts) == 1 else parts[0].union(parts[1])
