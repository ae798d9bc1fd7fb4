"""Tasks get a bounded number of rows, however large the tables and however often a key is null."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarmac import session
from tarmac.operators.joins import left_join_nullable
from tarmac.plans import normalization_job as nj
from tarmac.plans import schema_discovery as sd
from tarmac.plans import workbook_run


@pytest.fixture()
def small_tasks(monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)


def test_rows_without_a_key_are_dealt_out(spark, small_tasks):
    left = spark.createDataFrame([(None if i % 4 else i, i) for i in range(800)], "k long, v long")
    right = spark.createDataFrame([(i, str(i)) for i in range(0, 800, 8)], "r long, name string").hint("merge")
    with session.tasks_by_rows(spark, 800):
        rows = left_join_nullable(left, right, "k", "r").withColumn("task", F.spark_partition_id()).collect()
    assert {(r["v"], r["k"], r["name"]) for r in rows} == {
        (i, None if i % 4 else i, None if i % 8 else str(i)) for i in range(800)} and len(rows) == 800
    assert max(Counter(r["task"] for r in rows).values()) < 200


def test_the_number_of_tasks_follows_the_rows_and_is_put_back(spark, small_tasks):
    before = session.shuffle_partitions(spark)
    with session.tasks_by_rows(spark, 100):
        assert session.shuffle_partitions(spark) == before
    with pytest.raises(KeyError), session.tasks_by_rows(spark, 1001):
        assert session.shuffle_partitions(spark) == 11
        raise KeyError
    assert session.shuffle_partitions(spark) == before


def _tasks_within(monkeypatch, spark, module, name):
    """The numbers of tasks that shuffles have when ``module.name`` is called."""
    seen, call = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda *a: seen.append(session.shuffle_partitions(spark)) or call(*a))
    return seen


def test_reference_search_has_tasks_by_rows(spark, sf0001, small_tasks, monkeypatch):
    seen = _tasks_within(monkeypatch, spark, sd.schema_design, "foreign_keys")
    assert sd.foreign_key_discovery(spark, sf0001).count() and min(seen) > 10


def test_workbook_run_has_tasks_by_rows(spark, sf0001, store, small_tasks, monkeypatch):
    seen = _tasks_within(monkeypatch, spark, nj, "denormalize")
    assert seen == [] and workbook_run.workbook_to_tables(spark, sf0001, store).count() <= 100 * seen[0]


def test_rejoined_rows_are_compared_in_tasks_by_rows(spark, sf0001, small_tasks, monkeypatch):
    wide = nj.wide_table(spark, sf0001)
    seen, by_rows = [], nj.tasks_by_rows
    monkeypatch.setattr(nj, "tasks_by_rows", lambda s, rows: seen.append(rows) or by_rows(s, rows))
    assert nj.lossless_join_check(spark, sf0001).first()["lossless"] and seen[-1] == 2 * wide.count()
