"""The corpus jobs: each reads a folder of tables and applies one operator."""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prizelake.llm import (collocations, conversation_trie, decontamination, exact_dedup, hilbert_shards, jaccard_join, line_dedup, lm_scoring,
                           mixing, packing, secrets, toxicity, vector_search)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the smallest id of its near-duplicate group."""
    return jaccard_join.near_duplicate_groups(_table(spark, source_dir, "documents"))


def exact_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the copy that stays of its text."""
    return exact_dedup.exact_duplicates(_table(spark, source_dir, "documents"))


def sharding_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 40 shards along a Hilbert curve of its metadata."""
    return hilbert_shards.hilbert_shards(_table(spark, source_dir, "documents"))


def source_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix by source weight takes."""
    return mixing.mix_sources(_table(spark, source_dir, "documents"))


def boilerplate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    return line_dedup.drop_boilerplate(_table(spark, source_dir, "documents")).select("doc_id", "source", "text", "lines_dropped")


def packing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens, with a checksum of its ids."""
    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        values, edges = ids.values.to_numpy(), ids.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(edges[:-1], edges[1:])], pa.int64())

    return (packing.pack_documents(_table(spark, source_dir, "documents"))
            .select("doc_id", "start", "length", checksum("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))


def toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    classifier = toxicity.train(docs, _table(spark, source_dir, "labels").where(~held_out))
    return (toxicity.score_toxicity(docs, classifier)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                    "lang", "toxic"))


def language_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return (lm_scoring.score_documents(_table(spark, source_dir, "documents"), ~held_out)
            .withColumn("held_out", held_out))


def vector_search_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return vector_search.nearest_neighbours(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def secret_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passwords, keys and other random strings in every document."""
    return secrets.scan_secrets(_table(spark, source_dir, "documents"))


def conversation_trie_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trie of shared openings, every conversation continuing the first of its twenty."""
    head = F.crc32(F.col("conv_id").cast("string")) % 4
    return conversation_trie.conversation_trie(_table(spark, source_dir, "conversations"),
                                               F.col("conv_id") - F.col("conv_id") % 20, head.cast("int"))


def benchmark_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which benchmark items' passages of ten words every document holds."""
    found = decontamination.find_passages(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_ids").cast("long").alias("n_near_items"))


def collocations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words in every language."""
    return collocations.collocations(_table(spark, source_dir, "documents"))
