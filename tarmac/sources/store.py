"""Restartable table outputs.

Each table lives in ``<root>/<name>/v<NNNNN>`` folders.  A version counts
only once Spark's commit has written its ``_SUCCESS`` marker, so a job that
stopped halfway leaves nothing that a rerun would mistake for output.
Replacing a table writes a new version beside the old one, which stays
readable until the new one is committed; this also lets a job rewrite a
table from its own current rows.

Inserting, updating or deleting rows writes a version that holds only these
rows (``rows``) and a list of all files that the table now consists of
(``files``, written last; see :mod:`tarmac.sources.file_list`).

Versions that neither a reader nor a newer version needs are removed, but
only those that the running program wrote itself.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.session import default_store_root
from tarmac.sources.file_list import ADDRESS, GONE, FileList


# Bumped whenever the files a job writes change shape, so that a store left
# by an older release is never reused.
LAYOUT_VERSION = 4

#: Version folders that this program has written, and those that it is reading.
_written: set[str] = set()
_reading: Counter[str] = Counter()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


class TableStore:
    """A folder of versioned tables, written as Parquet (or headed CSV).

    The newest ``keep`` versions of a table always stay.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 5):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep

    @classmethod
    def for_input(cls, spark: SparkSession, data_dir: str) -> "TableStore":
        """The store holding the outputs derived from the tables in ``data_dir``.

        Names, sizes and times of the input files are part of its name, so outputs
        of earlier files are never taken for those of changed ones.
        """
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(data_dir)
                 .agg(F.count("*"), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first())
        digest = hashlib.sha1(f"{data_dir.rstrip('/')} {tuple(files)}".encode()).hexdigest()[:12]
        return cls(spark, default_store_root(spark, f"input-{digest}-l{LAYOUT_VERSION}"))

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[tuple[int, bool]]:
        fs, base = _fs(self.spark, self.table_dir(name))
        if not fs.exists(base):
            return []
        found = []
        for status in fs.listStatus(base):
            leaf = status.getPath().getName()
            if status.isDirectory() and leaf.startswith("v") and leaf[1:].isdigit():
                inside = lambda name: fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), name))
                found.append((int(leaf[1:]), bool(inside("_SUCCESS") or inside("files/_SUCCESS"))))
        return sorted(found)

    def current_path(self, name: str) -> str | None:
        done = [v for v, ok in self._versions(name) if ok]
        return f"{self.table_dir(name)}/v{done[-1]:05d}" if done else None

    def _next_path(self, name: str) -> str:
        versions = self._versions(name)
        nxt = (versions[-1][0] + 1) if versions else 1
        return f"{self.table_dir(name)}/v{nxt:05d}"

    def read(self, name: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame | None:
        path = self.current_path(name)
        if path is None:
            return None
        reader = self.spark.read
        if fmt == "csv":
            return csv_reader(self.spark, schema).csv(path)
        if self._lists_files(path):
            return FileList.stored(self.spark, self.table_dir(name), f"{path}/files").rows(self.spark)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def has_rows(self, name: str, fmt: str = "parquet", schema: StructType | None = None) -> bool:
        df = self.read(name, fmt, schema)
        return df is not None and not df.isEmpty()

    def write(self, name: str, df: DataFrame, fmt: str = "parquet") -> DataFrame:
        """Commit ``df`` as the next version of ``name`` and return it read back."""
        path = self._next_path(name)
        _written.add(path)
        if fmt == "csv":
            csv_writer(df).csv(path)
        else:
            df.write.mode("errorifexists").parquet(path)
        self._retire(name)
        return csv_reader(self.spark, df.schema).csv(path) if fmt == "csv" else self.spark.read.parquet(path)

    def materialize(self, name: str, build: Callable[[], DataFrame], overwrite: bool = False,
                    fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
        """Reuse ``name`` when a committed, non-empty version exists; else build and write it."""
        if not overwrite:
            existing = self.read(name, fmt, schema)
            if existing is not None and not existing.isEmpty():
                return existing
        return self.write(name, build(), fmt)

    def _lists_files(self, path: str) -> bool:
        fs, files = _fs(self.spark, f"{path}/files")
        return bool(fs.exists(files))

    def _contents(self, name: str, path: str) -> FileList:
        """The files of a committed version."""
        folder = self.table_dir(name)
        if self._lists_files(path):
            return FileList.stored(self.spark, folder, f"{path}/files")
        found = FileList(folder, {})
        return FileList(folder, dict.fromkeys(found.below(self.spark.read.parquet(path).inputFiles()), 0))

    def _commit(self, name: str, path: str, files: FileList) -> None:
        files.save(self.spark, f"{path}/files")
        self._retire(name)

    def _change(self, name: str, which: Column | str | Callable[[DataFrame], DataFrame], assignments: dict[str, Column] | None) -> int:
        now = self._contents(name, self.current_path(name))
        rows = now.rows(self.spark, addressed=True)
        hit = which(rows) if not isinstance(which, (str, Column)) else rows.where(which)
        address = [F.col(a).alias(g) for a, g in zip(ADDRESS, GONE)]
        stored = now.schema(self.spark).fields
        if unknown := set(assignments or {}) - {f.name for f in stored}:
            raise ValueError(f"{name} has no column {', '.join(sorted(unknown))}")
        new = [(assignments or {}).get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in stored] if assignments else []
        path = self._next_path(name)
        _written.add(path)
        # rebalanced, so that a small change is one file however many files it touches
        hit.select(*new, *address).hint("rebalance").write.parquet(f"{path}/rows")
        changes = self.spark.read.parquet(f"{path}/rows")
        gone = dict(changes.groupBy(GONE[0]).count().collect())
        if gone:
            added = now.below(changes.inputFiles())
            files = {f: n + gone.get(f, 0) for f, n in now.files.items()} | (dict.fromkeys(added, 0) if assignments else {})
            self._commit(name, path, FileList(now.folder, files, now.marks + added))
        return sum(gone.values())

    def update(self, name: str, which: Column | str | Callable[[DataFrame], DataFrame], assignments: dict[str, Column]) -> int:
        """Set ``assignments`` on the rows that ``which`` picks, and return their number.

        ``which`` is a condition, or a function that filters the rows (by a semi-join, say)
        and gives each one once.  A row for which a condition is null stays as it is.
        """
        return self._change(name, which, assignments)

    def delete(self, name: str, which: Column | str | Callable[[DataFrame], DataFrame]) -> int:
        """Delete the rows that ``which`` picks (see :meth:`update`); return their number."""
        return self._change(name, which, None)

    def insert(self, name: str, rows: DataFrame) -> int:
        """Add rows, whose columns are matched by name, and return their number."""
        now = self._contents(name, self.current_path(name))
        path = self._next_path(name)
        _written.add(path)
        rows.select(*[F.col(f.name).cast(f.dataType) for f in now.schema(self.spark).fields]).write.parquet(f"{path}/rows")
        added = self.spark.read.parquet(f"{path}/rows")
        self._commit(name, path, FileList(now.folder, now.files | dict.fromkeys(now.below(added.inputFiles()), 0), now.marks))
        return added.count()

    def merge_marks(self, name: str, least: float = 0.1) -> int:
        """Write anew what is left of the files of which at least this share of the rows is
        marked as gone; return how many files these were."""
        now = self._contents(name, self.current_path(name))
        cut = {f: n for f, n in now.files.items() if n}
        if not cut:
            return 0
        sizes = dict(FileList(now.folder, dict.fromkeys(cut, 0)).rows(self.spark, addressed=True).groupBy("_file").count().collect())
        old = [f for f, n in cut.items() if n >= least * sizes[f]]
        if old:
            path = self._next_path(name)
            _written.add(path)
            now.rows(self.spark, old).hint("rebalance").write.parquet(f"{path}/rows")
            added = now.below(self.spark.read.parquet(f"{path}/rows").inputFiles())
            files = {f: n for f, n in now.files.items() if f not in old} | dict.fromkeys(added, 0)
            self._commit(name, path, FileList(now.folder, files, now.marks if any(files.values()) else []))
        return len(old)

    @contextmanager
    def reading(self, name: str) -> Iterator[DataFrame]:
        """The current rows, whose files stay for as long as the block runs."""
        path = self.current_path(name)
        _reading[path] += 1
        try:
            yield self.read(name)
        finally:
            _reading[path] -= 1

    def _retire(self, name: str) -> None:
        """Remove what no reader and none of the newest versions needs."""
        folder = self.table_dir(name)
        old = {p for p in _written if p.startswith(f"{folder}/v")}
        done = [f"{folder}/v{v:05d}" for v, ok in self._versions(name) if ok]
        if len(done) <= self.keep or not old:
            return
        needed = {*done[-self.keep:], *(p for p in done if _reading[p])}
        for path in list(needed):
            if self._lists_files(path):
                files = FileList.stored(self.spark, folder, f"{path}/files")
                needed |= {f"{folder}/{f.split('/')[0]}" for f in [*files.files, *files.marks]}
        for path in old & set(done) - needed:
            fs, target = _fs(self.spark, path)
            fs.delete(target, True)
            _written.discard(path)


def csv_writer(df: DataFrame, rows_per_file: int = 1_000_000):
    """A headed CSV writer that keeps every character of every value.

    Quotes are escaped by doubling, values are not trimmed, and an empty
    string is written as a quoted empty field so it differs from null.
    Values may hold line breaks, so one task must read a whole file back;
    no file gets more than ``rows_per_file`` rows.
    """
    return (df.write.mode("errorifexists")
            .option("maxRecordsPerFile", rows_per_file)
            .option("header", "true")
            .option("escape", '"')
            .option("quoteAll", "false")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("emptyValue", '""')
            .option("nullValue", "")
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))


def csv_reader(spark: SparkSession, schema: StructType | None):
    """Reader matching :func:`csv_writer`: header skipped, explicit schema, multi-line values."""
    reader = (spark.read
              .option("header", "true")
              .option("escape", '"')
              .option("multiLine", "true")
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false")
              .option("nullValue", "")
              .option("emptyValue", "")
              .option("mode", "FAILFAST")
              .option("dateFormat", "yyyy-MM-dd")
              .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    if schema is not None:
        reader = reader.schema(schema)
    return reader
