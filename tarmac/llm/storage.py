"""Folders for tables that an operator writes and reads again."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tarmac.session import ensure_checkpoint_dir


_noting: list[list[str]] = []


@contextmanager
def noted() -> Iterator[list[str]]:
    """The folders of all tables that are written while the block runs."""
    folders: list[str] = []
    _noting.append(folders)
    try:
        yield folders
    finally:
        _noting.remove(folders)


def remove_unread(folders: list[str], docs: DataFrame) -> None:
    """Remove noted folders, but not those that ``docs`` is read from, and take them off the list."""
    used = docs.inputFiles()
    spark = docs.sparkSession
    for folder in list(folders):
        if not any(folder.rsplit("/", 1)[-1] in f for f in used):
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            folders.remove(folder)


def new_folder(spark: SparkSession, name: str) -> str:
    """A new path in the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each query in the block as soon as it ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows, written as Parquet to the shared folder and read back.

    Cuts the lineage: a lost executor costs no recomputation of earlier stages, and their
    shuffle files are removed.
    """
    path = new_folder(df.sparkSession, name)
    for folders in _noting:
        folders.append(path)
    with shuffles_removed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
