"""Corpus jobs over a folder of input tables: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tarmac.llm import (
    bpe, filter_audit, language, manifest, maxent_lm, near_duplicates, packing, quality, sharding, simhash, sketches,
    token_store, vector_search,
)
from tarmac.llm.storage import new_folder


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    return bpe.encode_decode(documents(spark, data_dir), vocabulary("byte_bpe_50k.json"))


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document on one of eight shards, and say where it would be with nine."""
    return (sharding.assign_shards(documents(spark, data_dir), shards=8)
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return packing.pack(documents(spark, data_dir), vocabulary("byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return vector_search.top_k(embeddings, F.col("vec_id") % 20 == 0)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token ids in document order and read every document back."""
    path = new_folder(spark, "tokens")
    token_store.write_tokens(documents(spark, data_dir), path, vocabulary("word_bpe_49k.json"))
    return token_store.read_tokens(spark, path)


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, learning from three documents in four."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.learn(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_shares")


def with_quality(spark: SparkSession, docs: DataFrame, data_dir: str, most: int = 100_000) -> DataFrame:
    """Documents with ``wanted``: among those labelled as good that the quality model learns from.

    These are all, or ``most`` of them, chosen by a hash of their ids.  That many ids take under
    a megabyte, so every task gets them and no text is moved.
    """
    good = (spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id").agg(F.min("quality").alias("quality"))
            .where("quality = 1 AND doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
            .select("doc_id", F.lit(True).alias("wanted")))
    return docs.join(F.broadcast(good), "doc_id", "left").select(*[docs[c] for c in docs.columns], F.coalesce("wanted", F.lit(False)).alias("wanted"))


def select_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh every document by its likeness to good ones and say which are kept."""
    docs = with_quality(spark, documents(spark, data_dir).select("doc_id", "text"), data_dir)
    return quality.resample(docs, F.col("wanted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and one to keep of each."""
    return near_duplicates.near_duplicates(documents(spark, data_dir), size=3, percent=85)


def fingerprint_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, and measure their likeness."""
    return sketches.compare_versions(documents(spark, data_dir))


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learning from six documents in seven."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = maxent_lm.score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each text filter removes from every source, in any order of the filters."""
    return filter_audit.audit(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proofs of all documents, tried on a copy of which every other one lost its line breaks."""
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(tampered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return manifest.manifest(documents(spark, data_dir), ["doc_id", "source", "lang", "n_chars", "text"], "source", "doc_id", {"text": text})


def similar_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in four bits at most."""
    return simhash.near_duplicates(documents(spark, data_dir))
