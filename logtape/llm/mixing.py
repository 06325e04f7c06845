"""Mix sources to target weights by apportioning equal blocks of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtape.config import table
from logtape.llm.common import WORD, cut_lineage, hashed_order, running_total

# Sources take these weights in turn, in order of their names.
WEIGHTS = (5.0, 2.0, 1.0)
# No document is repeated more often than this.
MAX_REPEATS = 3
BLOCK_WORDS = 256


def word_count(text: Column) -> Column:
    """Words are runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sources: DataFrame) -> DataFrame:
    """Add ``target``: each source's share of all words by weight, at most MAX_REPEATS times its size.

    What a capped source can't take goes to the others by weight. Sources reach
    their cap in order of cap per weight. If all before a source are capped, the
    words left over per unit of weight rise from source to source as long as
    caps bind and fall afterwards, so the highest level is the one that holds.
    ``sources`` has source_size and weight, one row for each source.
    """
    cap = F.col("source_size") * F.lit(float(MAX_REPEATS))
    everything = Window.partitionBy(F.lit(1))
    order = everything.orderBy(cap / F.col("weight"), "name").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.sum("source_size").over(everything) - F.sum(cap).over(order) + cap
    weight = F.sum("weight").over(everything) - F.sum("weight").over(order) + F.col("weight")
    return (sources.withColumn("level", left / weight)
            .withColumn("target", F.least(cap, F.max("level").over(everything) * F.col("weight"))).drop("level"))


def quotas(sources: DataFrame, shards: int, block_words: int) -> DataFrame:
    """Sainte-Laguë: seats go one by one to the source with the highest target / (2 * seats + 1).

    Returns for each source ``seats``, an array with the blocks it has in the
    first shard, in the first two, and so on: a longer sequence only adds
    seats, so each shard's quota is the difference. Rounding a source's exact
    share gives its seats up to half as many too many or too few as there are
    sources; only the quotients around that point are ranked.
    """
    everything = Window.partitionBy(F.lit(1))
    shared = (sources.withColumns({"all": F.sum("target").over(everything), "names": F.count("*").over(everything)})
              .withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
              .withColumn("blocks", F.round(F.col("all") / block_words * F.col("shard") / shards).cast("long"))
              .withColumn("near", F.round(F.coalesce(F.try_divide(F.col("target") * F.col("blocks"), F.col("all")), F.lit(0.0))).cast("long"))
              .withColumn("sure", F.greatest(F.lit(0).cast("long"), F.col("near") - F.col("names"))))
    open_seats = F.col("blocks") - F.sum("sure").over(Window.partitionBy("shard"))
    seat = (shared.withColumn("open", open_seats)
            .withColumn("seat", F.explode(F.sequence(F.col("sure") + 1, F.col("near") + F.col("names"))))
            .withColumn("quotient", F.col("target") / (2 * F.col("seat") - 1)))
    rank = F.row_number().over(Window.partitionBy("shard").orderBy(F.desc("quotient"), "name", "seat"))
    won = F.col("sure") + F.sum(F.when(F.col("rank") <= F.col("open"), 1).otherwise(0))
    return (seat.withColumn("rank", rank).groupBy("name", "shard", "sure").agg(won.alias("seats"))
            .groupBy("name").agg(F.transform(F.array_sort(F.collect_list(F.struct("shard", "seats"))), lambda x: x.seats).alias("seats")))


def mix_sources(docs: DataFrame, shards: int = 8, block_words: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """Take from each source the words that its weight asks for, in blocks of equal length.

    A source's documents are lined up in an order that ``seed`` fixes, and the
    line is cut into blocks of ``block_words`` words. Shards take the source's
    blocks from its start, each as many as its quota says; a source asked for
    more than it has starts over, up to MAX_REPEATS times in all. Only the
    document at the end of the last block is taken in part.

    Returns for each row of ``docs``: doc_id, source, size (words), source_size,
    target, taken (words, repeats counted), copies (taken documents, the last
    one counted if at least half of it is), and shards (the shard in which each
    of the document's passes begins). A null source is a source of its own,
    last in order. Null and empty texts have size 0 and are never taken.
    Repeated rows are documents of their own. Columns other than doc_id, text
    and source are ignored.
    """
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit("~"))  # the null source comes last
    docs = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), name.alias("name"),
                                   hashed_order(F.lit(seed), "doc_id", "text").alias("order")))
    turn = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy("name")) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (turn % len(WEIGHTS) + 1).cast("int"))
    sources = cut_lineage(targets(docs.groupBy("name").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)))
    sources = sources.join(quotas(sources, shards, block_words), "name").select("name", "source_size", "target", "seats")
    lined = running_total(docs, "name", "order", "size", docs.count()).join(sources, "name")
    reach = F.least(F.element_at("seats", -1) * block_words, F.col("source_size") * MAX_REPEATS)
    full = F.coalesce(F.floor(F.try_divide(F.col("reach"), F.col("source_size"))), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("reach") - F.col("full") * F.col("source_size") - F.col("before")))
    passes = F.sequence(F.lit(0), (F.col("full") + F.when(F.col("part") > 0, 0).otherwise(-1)).cast("int"))
    shard = lambda k: F.size(F.filter("seats", lambda s: s * block_words <= k * F.col("source_size") + F.col("before")))
    taken = F.col("full") * F.col("size") + F.col("part")
    return (lined.withColumn("reach", reach).withColumn("full", full).withColumn("part", part)
            .select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"),
                    F.when(F.col("size") > 0, F.col("full") + F.when(F.col("part") * 2 >= F.col("size"), 1).otherwise(0))
                    .otherwise(0).cast("int").alias("copies"),
                    F.when((F.col("size") > 0) & (taken > 0), F.transform(passes, shard))
                    .otherwise(F.array().cast("array<int>")).alias("shards")))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a mix of all sources takes."""
    return mix_sources(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies", "shards")
