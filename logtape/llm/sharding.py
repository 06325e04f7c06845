"""Deal documents to shards of near-equal bytes by a k-d tree over their metadata."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtape.config import table
from logtape.llm.common import cut_lineage, hashed_order, running_total

# Each dimension has 256 places. The length's places rise with its logarithm;
# names have no order, so each gets a fixed place of its own.
DIMENSIONS = {
    "length": lambda: F.least(F.lit(255), F.floor(F.log2("size") * 8)).cast("long"),
    "source": lambda: F.pmod(F.xxhash64("source"), F.lit(256)),
    "lang": lambda: F.pmod(F.xxhash64("lang"), F.lit(256)),
}
# A group of equal texts that outweighs this share of a shard is itself split.
LARGEST_GROUP = 0.25


def split_by_weight(points: DataFrame, shards: int) -> DataFrame:
    """Add ``shard``: the leaf of a k-d tree that each weighted point falls into.

    ``points`` has ``weight``, a spread-out ``place`` of 55 bits and the
    dimensions. Each node is cut along the dimension with the widest range, at
    the weighted median (or the like share, if it holds an odd number of
    shards), until every leaf is one shard. Equal coordinates are cut by place.
    """
    names = list(DIMENSIONS)
    points = cut_lineage(points.withColumns({"node": F.lit(0).cast("long"), "leaves": F.lit(shards).cast("long")}))
    rows = points.count()
    for _ in range(math.ceil(math.log2(shards))):
        ranges = [F.max(n) - F.min(n) for n in names]
        widest = F.lit(names[-1])
        for name, width in list(zip(names, ranges))[-2::-1]:
            widest = F.when(width >= F.greatest(*ranges), name).otherwise(widest)
        # One row for each shard at most.
        nodes = points.groupBy("node").agg(F.sum("weight").alias("total"), widest.alias("along"))
        along = F.coalesce(*[F.when(F.col("along") == n, F.col(n)) for n in names])
        keyed = points.join(F.broadcast(nodes), "node").withColumn("at", F.shiftleft(along, 55) + F.col("place"))
        left = F.floor(F.col("leaves") / 2)
        first = (F.col("before") + F.col("weight") / 2) * F.col("leaves") < F.col("total") * left
        cut = F.when(F.col("leaves") == 1, True).otherwise(first)
        points = cut_lineage(
            running_total(keyed, "node", "at", "weight", rows, prefix_bits=8)
            .withColumns({"node": F.when(cut, F.col("node")).otherwise(F.col("node") + left),
                          "leaves": F.when(F.col("leaves") == 1, F.col("leaves")).when(cut, left).otherwise(F.col("leaves") - left)})
            .drop("before", "at", "along", "total"))
    return points.withColumnRenamed("node", "shard")


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int = 256 << 20) -> DataFrame:
    """Put every document into a shard; all shards hold nearly the same bytes.

    Without ``shards`` there are as many as bring each down to ``target_bytes``.
    A document weighs its text's UTF-8 bytes plus 1. Equal texts share a shard
    unless they outweigh a quarter of it. ``slot`` numbers a shard's rows from 0
    without gaps. Returns doc_id, size, text_crc32, shard and slot for each row
    of ``docs``; repeated rows and null ids are placed like others, a null text
    weighs 1, and missing names share one place. Columns other than doc_id,
    text, source and lang are ignored. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"))
    docs = cut_lineage(docs.withColumns({n: place() for n, place in DIMENSIONS.items()}))
    rows, total = docs.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = shards or max(1, math.ceil(total / target_bytes))
    most = max(1.0, total / shards * LARGEST_GROUP)
    # Groups above the share number at most shards / LARGEST_GROUP.
    large = (docs.groupBy("group").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > most)
             .select("group", F.ceil(F.col("bytes") / most).alias("parts")))
    part = F.pmod(F.xxhash64("doc_id", "lang", F.col("source")), F.coalesce("parts", F.lit(1)))
    docs = docs.join(F.broadcast(large), "group", "left").withColumn("unit", F.xxhash64("group", part)).drop("parts")
    points = docs.groupBy("unit").agg(F.sum("size").alias("weight"), *[F.min(n).alias(n) for n in DIMENSIONS])
    points = split_by_weight(points.withColumn("place", F.shiftrightunsigned(F.xxhash64("unit"), 9)), shards)
    placed = (docs.join(points.select("unit", F.col("shard").cast("int").alias("shard")), "unit")
              .select("doc_id", "size", "text_crc32", "shard", hashed_order("unit", "doc_id").alias("order"), F.lit(1).cast("long").alias("one")))
    return (running_total(placed, "shard", "order", "one", rows)
            .select("doc_id", "size", "text_crc32", "shard", F.col("before").alias("slot")))


def documents_in_16_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    return (shard_documents(table(spark, tables_dir, "documents"), shards=16)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
