"""Prepare a training corpus: each stage works on the documents that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtape.config import table, work_dir
from logtape.llm.benchmark_leaks import drop_leaking
from logtape.llm.mixing import mix_sources
from logtape.llm.near_duplicates import near_duplicate_classes
from logtape.llm.quality import resample
from logtape.llm.sharding import shard_documents

# A name that no input column can have, as the stages join on it.
ROW = "corpus pipeline: row hash"


def with_row(docs: DataFrame) -> DataFrame:
    """Add a hash of the whole row, by which an operator's results find back to it, whatever doc_id holds."""
    return docs.withColumn(ROW, F.xxhash64(*docs.columns, *[F.isnull(c) for c in docs.columns]))


def by_row(docs: DataFrame) -> DataFrame:
    """The documents as operators read them, named by their row's hash."""
    return with_row(docs).drop("doc_id").withColumnRenamed(ROW, "doc_id")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that importance resampling rejects."""
    return resample(docs, table(spark, sf_dir, "labels")).select(docs.columns)


def single_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    kept = near_duplicate_classes(by_row(docs)).where("keep").select(F.col("doc_id").alias(ROW))
    return with_row(docs).join(kept, ROW, "left_semi").dropDuplicates([ROW]).drop(ROW)


def unleaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return drop_leaking(docs, table(spark, sf_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat each document as often as the mix takes it; documents that it doesn't take go."""
    copies = mix_sources(by_row(docs)).groupBy(F.col("doc_id").alias(ROW)).agg(F.sum("copies").cast("int").alias("mix_copies"))
    return (with_row(docs).join(copies.where("mix_copies > 0"), ROW).dropDuplicates([ROW])
            .withColumn("mix_copy", F.explode(F.sequence(F.lit(1), "mix_copies"))).select(docs.columns))


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add to each document its shard and its place there; all shards hold nearly the same bytes."""
    copy = F.row_number().over(Window.partitionBy(ROW).orderBy(F.lit(1)))  # at most as many as the mix repeats a document
    placed = shard_documents(by_row(docs), shards=16).select(F.col("doc_id").alias(ROW), "shard", "slot")
    return (with_row(docs).withColumn("copy", copy)
            .join(placed.withColumn("copy", copy), [ROW, "copy"]).select(*docs.columns, "shard", "slot"))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", single_documents),
    ("benchmark decontamination", unleaked_documents),
    ("source mix", mixed_documents),
    ("shards", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored before the next one starts."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{work_dir(spark, 'corpus')}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
