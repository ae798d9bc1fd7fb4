"""Run a Python function over the texts of a table, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Rows = tuple[list[int] | None, dict[str, list]]


def map_texts(docs: DataFrame, columns: str, start: Callable[[], Callable[[list], Rows]],
              key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and new ``columns`` (in DDL) for the rows that a function makes.

    ``start`` runs once per task and returns the function.  That takes the texts of
    a batch (null stays None) and returns the source row of each result row (None:
    one each, in order) and the new columns.  Keys pass through as they are.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches):
        make = start()
        for batch in batches:
            if batch.num_rows:
                source, made = make(batch.column(1).to_pylist())
                keys = batch.column(0) if source is None else batch.column(0).take(pa.array(source, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [keys, *(v if isinstance(v, pa.Array) else pa.array(v) for v in made.values())],
                    ["k", *made])

    return (docs.selectExpr(f"`{key}` as k", f"`{text}` as t")
            .mapInArrow(run, f"k {kind}, {columns}").withColumnRenamed("k", key))


def with_texts(docs: DataFrame, columns: str, start: Callable[[], Callable[[list], Rows]], text: str = "text") -> DataFrame:
    """All rows with new ``columns``, one value for each row.

    ``start`` is as in :func:`map_texts`.  Nothing has to be joined back, so rows need no key.
    """
    place, names = docs.columns.index(text), [f.name for f in StructType.fromDDL(columns)]

    def run(batches):
        make = start()
        for batch in batches:
            if batch.num_rows:
                made = make(batch.column(place).to_pylist())[1]
                yield pa.RecordBatch.from_arrays([*batch.columns, *(made[n] if isinstance(made[n], pa.Array) else pa.array(made[n]) for n in names)],
                                                 [*batch.schema.names, *names])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, *StructType.fromDDL(columns).fields]))
