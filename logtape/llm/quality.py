"""Keep documents that look like good ones, by importance resampling over hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtape.config import ship_package, table
from logtape.llm.common import cut_lineage, hashed_order, kth_largest
from logtape.llm.words import distinct, mix, owners, split_words, text_slices

BUCKETS = 1 << 20
# Labelled documents that the target model may be fitted on.
MAX_LABELLED = 100_000
# Text whose features are taken at once; they need several times as much memory.
SLICE_BYTES = 2 << 20
# Standard errors by which a count must differ from chance before it says anything. At 2.5 a word
# in a dozen documents already counts, and the chance finds among a text's words still cancel out.
CERTAINTY = 2.5


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct buckets of words, punctuation runs and pairs of both, and the texts' offsets.

    From its third occurrence in a row on, a word counts as a repeat mark, so
    that stuttering texts share a feature whatever they repeat.
    """
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), r"([^\pL\pN\s]+)", r" \1 ")
    words, offsets = split_words(texts)
    owner = owners(offsets)
    if len(words) > 2:
        again = np.zeros(len(words), bool)
        again[2:] = (words[2:] == words[1:-1]) & (words[1:-1] == words[:-2]) & (owner[2:] == owner[:-2])
        words = np.where(again, np.uint64(1), words)
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[owner[:-1] == owner[1:]] if len(words) else words
    first = owner[:-1][owner[:-1] == owner[1:]] if len(words) else owner
    keys = distinct(np.concatenate([owner, first]) * BUCKETS + (np.concatenate([mix(words), pairs]) % np.uint64(BUCKETS)).astype(np.int64))
    return keys % BUCKETS, np.searchsorted(keys, np.arange(len(offsets)) * BUCKETS)


def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each bucket the number of all texts and of target texts that have it, once for the whole task."""
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in text_slices(batches, size=SLICE_BYTES):
        buckets, offsets = features(batch.column("text"))
        wanted = batch.column("target").to_numpy(zero_copy_only=False)
        raw += np.bincount(buckets, minlength=BUCKETS)
        target += np.bincount(buckets[wanted[owners(offsets)]], minlength=BUCKETS)
    seen = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])], ["bucket", "raw", "target"])


def log_ratios(raw: np.ndarray, target: np.ndarray, share: float) -> np.ndarray:
    """log(target probability / raw probability) of each bucket, as near to 0 as its counts allow.

    ``share`` of all documents are target ones. Where a bucket's target count is
    within CERTAINTY standard errors of that share, both models give it the
    same probability; beyond, the ratio is taken at the end of that range.
    """
    expected = raw * share
    error = CERTAINTY * np.sqrt(expected * (1 - share))
    nearest = np.where(target < expected, np.minimum(target + error, expected), np.maximum(target - error, expected))
    return np.log(np.divide(nearest, expected, out=np.ones(len(raw)), where=expected > 0))


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> tuple[np.ndarray, DataFrame]:
    """Log ratios of all buckets, and ``docs`` with ``target``, which is true for the documents of the target model.

    The raw model counts all of ``docs``. The target model counts the documents
    that ``labels`` (doc_id, quality, toxic) calls good (quality 1, toxic 0),
    up to ``max_labelled`` of them, chosen by a hash of doc_id. An id that is
    labelled both good and bad is not a target.
    """
    good = (labels.where("doc_id is not null").groupBy("doc_id")
            .agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic")).where("quality = 1 and toxic = 0")
            .orderBy(hashed_order("doc_id"), "doc_id").limit(max_labelled).select("doc_id", F.lit(True).alias("target")))
    marked = docs.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left").withColumn("target", F.coalesce("target", F.lit(False)))
    counts = (marked.select("text", "target").mapInArrow(count_buckets, "bucket long, raw long, target long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow())
    rows, targets = marked.agg(F.count("*"), F.count_if("target")).first()
    ratios = np.zeros(BUCKETS)
    ratios[counts["bucket"].to_numpy()] = log_ratios(counts["raw"].to_numpy(), counts["target"].to_numpy(), targets / max(rows, 1))
    return ratios, marked


def with_weights(docs: DataFrame, ratios: np.ndarray, temperature: float, seed: int) -> DataFrame:
    """Add ``log_weight`` and ``perturbed``, the weight with the document's Gumbel noise."""
    model = docs.sparkSession.sparkContext.broadcast(ratios.astype(np.float32))

    @F.arrow_udf("double")
    def log_weight(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in texts:
            parts = [np.zeros(0)]
            for batch in text_slices(iter([pa.RecordBatch.from_arrays([array], ["text"])]), size=SLICE_BYTES):
                buckets, offsets = features(batch.column("text"))
                parts.append(np.bincount(owners(offsets), model.value[buckets], len(offsets) - 1))
            yield pa.array(np.concatenate(parts))

    uniform = (hashed_order(F.lit(seed), "doc_id", "text") + 1) / F.lit(2.0 ** 63 + 2048)
    return docs.withColumn("log_weight", log_weight("text")).withColumn(
        "perturbed", F.col("log_weight") - temperature * F.log(-F.log(uniform)))


def resample(docs: DataFrame, labels: DataFrame, keep: int | None = None, lost: float = 0.003,
             temperature: float = 0.05, seed: int = 1, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Sample documents without replacement in proportion to their importance weights.

    A document's log weight says how much likelier its text is under the target
    model than under the raw one. Gumbel noise times ``temperature`` is added to
    it and the highest ``keep`` sums win, which draws from the weights to the
    power of 1 / temperature. Without ``keep``, as many are kept as weigh at
    least what all but a share of ``lost`` of the target documents weigh.

    Returns the sampled rows of ``docs`` with all their columns, log_weight and
    perturbed; columns of these two names are replaced. Null and empty texts
    weigh 0 like ordinary ones; without labels or target documents all weigh 0
    and are kept. Rows that repeat doc_id and text share their noise, so that
    they stay or go together, and a tie at the end is kept whole.
    """
    ship_package(docs.sparkSession)
    ratios, marked = fit(docs, labels, max_labelled)
    scored = cut_lineage(with_weights(marked, ratios, temperature, seed).select("target", "log_weight", "perturbed"))
    if keep is None:
        least = scored.where("target").agg(F.percentile_approx("log_weight", lost, 10_000)).first()[0]
        keep = scored.where(F.col("log_weight") >= (float("-inf") if least is None else least)).count()
    last = kth_largest(scored, "perturbed", keep) if keep else float("inf")
    return with_weights(docs, ratios, temperature, seed).where(F.col("perturbed") >= last)


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that importance resampling keeps, with their weights."""
    return (resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
            .select("doc_id", "log_weight", "perturbed"))
