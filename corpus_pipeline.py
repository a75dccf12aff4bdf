"""From raw documents to packed training sequences.

Each stage works on all documents that the one before it kept.  ``run`` writes
every stage's result below ``spark.checkpoint.dir`` and goes on from there, so a
lost executor repeats one stage at most.

A stage takes an empty table and gives an empty one.  Null texts count as empty.
A document without ``doc_id`` can't be told from others like it: it is never
taken for a copy, and the mix holds it once.  Rows that share a ``doc_id`` are
parts of one document and stay or go together; equal rows are reduced to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prizelake.llm import jaccard_join, line_dedup, mixing, packing, toxicity
from prizelake.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Learn from the labelled documents and leave out those above their language's cut."""
    classifier = toxicity.train(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return toxicity.score_toxicity(docs, classifier).where(~F.col("toxic")).select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut the lines that a source repeats on many of its documents."""
    cut = line_dedup.drop_boilerplate(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each near-duplicate group, keep the document with the smallest id."""
    groups = stored(jaccard_join.near_duplicate_groups(docs).select("doc_id", "component_id"), "near-duplicate-groups")
    ids = groups.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"), F.min("component_id").alias("component_id"))
    kept = docs.join(ids.where("doc_id <> component_id"), "doc_id", "left_anti")
    repeated = ids.where("rows > 1").select("doc_id")
    return (kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
            .union(kept.join(repeated, "doc_id", "left_semi").select(docs.columns).distinct()))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take every document as often as the mix by source weight holds it."""
    times = (mixing.mix_sources(docs).where("taken > 0 AND doc_id IS NOT NULL")
             .groupBy("doc_id").agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("times")))
    often = F.when(F.col("doc_id").isNull(), 1).otherwise(F.col("times"))
    return (docs.join(times, "doc_id", "left").withColumn("times", often).where("times > 0")
            .withColumn("times", F.explode(F.sequence(F.lit(1), "times"))).select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Lay the documents' tokens into sequences of 4096."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", keep_one_per_group),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
