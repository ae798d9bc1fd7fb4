"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before it kept.  Its result is written to
shared storage and read back, so a later failure repeats one stage at most.  The tables
that a stage made on its way are removed when the next one starts, so write its result
before that.  An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from tarmac.llm import jobs, language, near_duplicates, packing, quality
from tarmac.llm.storage import noted, remove_unread, written

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Key of a row within one stage; document ids may be missing or repeated.
ROW = "_row"
_left_over: list[str] = []


def tidy(stage: Stage) -> Stage:
    """A stage that first removes what earlier ones left and its documents are not read from."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        remove_unread(_left_over, docs)
        with noted() as folders:
            result = stage(spark, docs, data_dir)
        _left_over.extend(folders)
        return result
    return run


def numbered(docs: DataFrame) -> DataFrame:
    """The rows with a key of their own, which stays the same whenever they are read.

    That is a row's place in its file, below the number that Spark gave the file.  Documents
    that are not read straight from such files are stored first.
    """
    numbers = [re.search(r"/part-(\d+)-[^/]*$", f) for f in docs.inputFiles()]
    try:
        if not numbers or None in numbers or len({m[1] for m in numbers}) < len(numbers):
            raise ValueError("files without a number of their own")
        place = docs.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias(ROW))
    except (AnalysisException, ValueError):
        place = written(docs, "rows").select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias(ROW))
    part = F.regexp_extract("_file", r"^part-(\d+)-", 1).cast("long")
    return place.withColumn(ROW, F.shiftleft(part, 40) + F.col(ROW)).drop("_file")


@tidy
def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are for the most part in known languages, be it one or several.

    If no document names its language, there is nothing to judge by and all are kept.
    """
    model = language.learn(docs)
    return language.in_known_languages(docs, model) if set(model.languages) - {"und"} else docs


@tidy
def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are written like those labelled as good."""
    return quality.like_wanted(jobs.with_quality(spark, docs, data_dir), F.col("wanted")).drop("wanted")


@tidy
def no_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    rows = numbered(docs)
    kept = near_duplicates.near_duplicates(rows, size=5, percent=80, key=ROW).where("kept")
    return rows.join(kept.select(ROW), ROW, "left_semi").drop(ROW)


@tidy
def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences of 2048 tokens."""
    return packing.pack(docs, jobs.vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", no_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, last = jobs.documents(spark, data_dir), []
    for name, stage in STAGES:
        result = stage(spark, docs, data_dir)
        with noted() as folders:
            docs = written(result, name.replace(" ", "-"))
        remove_unread(last, docs)
        last = folders
    remove_unread(_left_over, docs)
    return docs
