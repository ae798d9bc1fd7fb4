"""Row changes on stored tables: few files written, older versions and open readers intact."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tarmac.sources.csv_io import read_csv
from tarmac.sources.store import TableStore, csv_writer


def files_of(store, name, version):
    folder = os.path.join(store.table_dir(name), f"v{version:05d}")
    return [f for d, _, names in os.walk(folder) for f in names if f.startswith("part-") and not d.endswith("files")]


def values(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def hundred(spark, store):
    """A table of 100 files with 10 rows each; every tenth flag is null."""
    rows = spark.range(0, 1000, 1, 100).select("id", F.when(F.col("id") % 10 > 0, F.col("id") % 2 == 0).alias("flag"), F.lit("x").alias("t"))
    store.write("t", rows)
    assert len(files_of(store, "t", 1)) == 100
    return store


def test_update_writes_only_the_changed_rows(spark, hundred):
    before = values(hundred.read("t"))
    old = hundred.read("t")
    assert hundred.update("t", F.col("id") == 555, {"t": F.concat("t", F.lit("!")), "flag": F.lit(None)}) == 1
    assert len(files_of(hundred, "t", 2)) == 1
    assert values(hundred.read("t")) == sorted([(555, None, "x!") if r[0] == 555 else r for r in before], key=str)
    assert values(old) == before
    # the updated row can be found, changed and deleted in turn
    assert hundred.update("t", "t = 'x!'", {"id": F.lit(-1)}) == 1
    assert hundred.delete("t", "id = -1") == 1
    assert values(hundred.read("t")) == [r for r in before if r[0] != 555]


def test_delete_marks_rows_and_keeps_null_conditions(spark, hundred):
    before = values(hundred.read("t"))
    assert hundred.delete("t", "flag AND id < 100") == 40
    kept = [r for r in before if not (r[1] and r[0] < 100)]
    assert values(hundred.read("t")) == kept and len(files_of(hundred, "t", 2)) == 1
    assert hundred.delete("t", "id < 0") == 0 and hundred.current_path("t").endswith("v00002")
    # marks are merged only into files that lost enough rows
    assert hundred.merge_marks("t", least=0.5) == 0 and hundred.merge_marks("t", least=0.3) == 10
    assert values(hundred.read("t")) == kept
    assert hundred.merge_marks("t") == 0


def test_changes_by_join_and_insert(spark, hundred):
    chosen = spark.createDataFrame([(3,), (3,), (700,), (5000,)], "id bigint")
    assert hundred.update("t", lambda rows: rows.join(chosen, "id", "left_semi"), {"t": F.lit("hit")}) == 2
    assert hundred.insert("t", spark.createDataFrame([("new", 3)], "t string, id int").withColumn("flag", F.lit(True))) == 1
    assert values(hundred.read("t").where("t != 'x'")) == [(3, False, "hit"), (3, True, "new"), (700, None, "hit")]


def test_all_rows_of_a_table_can_go(spark, hundred):
    assert hundred.delete("t", "true") == 1000
    assert hundred.read("t").count() == 0 and hundred.read("t").columns == ["id", "flag", "t"]
    assert hundred.merge_marks("t") == 100 and hundred.read("t").count() == 0


def test_a_stopped_change_leaves_the_table_as_it_was(spark, hundred):
    with pytest.raises(Exception):
        hundred.update("t", "true", {"id": F.raise_error(F.lit("stopped halfway"))})
    assert hundred.current_path("t").endswith("v00001") and hundred.read("t").count() == 1000
    assert hundred.delete("t", "id = 1") == 1 and hundred.read("t").count() == 999


def test_old_versions_go_unless_they_are_read(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tarmac-keep-"), keep=3)
    store.write("t", spark.range(7))
    with store.reading("t") as rows:
        for i in range(20):
            store.write("t", spark.range(i))
            assert len(os.listdir(store.table_dir("t"))) <= 4
        assert rows.count() == 7
    # files of an old version stay as long as a newer one lists them
    for i in range(8):
        assert store.delete("t", F.col("id") == i) == 1
    assert store.read("t").count() == 11


def test_versions_of_other_programs_stay(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tarmac-keep-"), keep=1)
    spark.range(3).write.parquet(f"{store.table_dir('t')}/v00001")
    for _ in range(3):
        store.write("t", spark.range(2))
    assert sorted(os.listdir(store.table_dir("t"))) == ["v00001", "v00004"]


def test_csv_files_are_bounded(spark):
    path = tempfile.mkdtemp(prefix="tarmac-csv-") + "/out"
    csv_writer(spark.range(0, 1000, 1, 1), rows_per_file=300).csv(path)
    back = read_csv(spark, path, spark.range(1).schema)
    assert back.count() == 1000
    assert max(r["count"] for r in back.groupBy(F.input_file_name()).count().collect()) == 300
