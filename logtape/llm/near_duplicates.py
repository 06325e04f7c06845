"""Group near-duplicate texts: consistent weighted sampling, banding and an exact weighted comparison."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtape.config import ship_package, table
from logtape.llm.common import cut_lineage
from logtape.llm.components import components
from logtape.llm.words import mix, ngrams, owners, split_words, text_slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Two texts at SIMILARITY share no band with a probability of 0.2 %.
BANDS, BAND_ROWS = 12, 4
# Words in a smaller share of the texts all weigh as much as one at this share.
RAREST_SHARE = 0.05
# A task compares up to about twice so many texts, and bytes of text, with each other.
BLOCK, BLOCK_BYTES = 1024, 16 << 20
# Size of the largest array that a comparison makes at once, in numbers.
ARRAY = 4 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_QUANTILES = (np.arange(1 << 16) + 0.5) / (1 << 16)


def _gamma_quantiles() -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution, by Newton's method on its distribution function."""
    x = np.sqrt(2 * _QUANTILES) - np.log1p(-_QUANTILES)
    for _ in range(60):
        x = np.maximum(x - (1 - (1 + x) * np.exp(-x) - _QUANTILES) / (x * np.exp(-x)), x / 4)
    return x


GAMMA = _gamma_quantiles().astype(np.float32)
LOG_GAMMA = np.log(GAMMA)


class Idf:
    """Inverse document frequency of word hashes, 1 - ln(share of texts); words that aren't listed are the rarest."""

    def __init__(self, words: np.ndarray, shares: np.ndarray):
        order = np.argsort(words)
        self.words, self.idf = words[order], 1 - np.log(shares[order])

    def of(self, words: np.ndarray) -> np.ndarray:
        rarest = 1 - np.log(RAREST_SHARE)
        if not len(self.words):
            return np.full(len(words), rarest)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.idf[at], rarest)


def counted_shingles(texts: pa.Array, idf: Idf) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles, the mean IDF of their words, how often they occur, and the position of the text, in its order."""
    words, offsets = split_words(texts)
    shingles, runs = ngrams(words, offsets, SHINGLE_WORDS)
    owner = owners(runs)
    sums = np.concatenate([[0.0], np.cumsum(np.round(idf.of(words) * 1024))])  # whole numbers add up exactly
    first = np.repeat(offsets[:-1] - runs[:-1], np.diff(runs)) + np.arange(len(shingles))
    last = np.minimum(first + SHINGLE_WORDS, np.repeat(offsets[1:], np.diff(runs)))
    weight = (sums[last] - sums[first]) / np.maximum(last - first, 1) / 1024
    keys = mix(shingles + owner.astype(np.uint64) * _ODD)
    order = np.argsort(keys)
    starts = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0])) if len(keys) else order
    counts, kept = np.diff(np.append(starts, len(keys))), order[starts]
    in_text = np.argsort(kept)
    kept = kept[in_text]
    return shingles[kept], weight[kept], counts[in_text], owner[kept]


def weighted_shingles(texts: pa.Array, idf: Idf) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles, their TF-IDF weights, and the position of the text, in its order."""
    shingles, weights, counts, owner = counted_shingles(texts, idf)
    return shingles, weights * counts, owner


def occurrences(texts: pa.Array, idf: Idf) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`weighted_shingles`, but with an entry for each occurrence: a shingle's second one is another shingle.

    The entries that two texts have in common then add up to the smaller weight of each shingle.
    """
    shingles, weights, counts, owner = counted_shingles(texts, idf)
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return mix(np.repeat(shingles, counts) + number.astype(np.uint64)), np.repeat(weights, counts), np.repeat(owner, counts)


def samples(shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Improved consistent weighted sampling: a row of samples for each text.

    A sample is the shingle and the step of its weight with the smallest value
    of ln c - r (t - beta + 1), where t = floor(ln weight / r + beta) and the
    shingle's hash draws r and c from Gamma(2, 1) and beta from [0, 1). Two texts
    have the same sample as often as their weighted Jaccard similarity says.
    The smallest value depends on shingle and step alone, so its bits name the sample.
    """
    log_weight = np.log(weights).astype(np.float32)
    found = np.empty((len(starts), BANDS * BAND_ROWS), np.int32)
    for k in range(BANDS * BAND_ROWS):
        bits = mix(shingles + mix(np.full(1, k + 1, np.uint64)))
        r = GAMMA[bits & np.uint64(0xFFFF)]
        beta = ((bits >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.float32) / np.float32(65536)
        step = np.floor(log_weight / r + beta)
        value = LOG_GAMMA[(bits >> np.uint64(32)) & np.uint64(0xFFFF)] - r * (step - beta + np.float32(1))
        found[:, k] = np.minimum.reduceat(value, starts).view(np.int32)
    return found


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each run of texts the number of texts that each word stands in."""
    for batch in text_slices(batches):
        words, offsets = split_words(batch.column("text"))
        order = np.lexsort((owners(offsets), words))
        words, owner = words[order], owners(offsets)[order]
        new = np.concatenate([[True], (np.diff(words) != 0) | (np.diff(owner) != 0)])[:len(words)]
        words, texts = np.unique(words[new], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(texts)], ["word", "texts"])


def word_idf(texts: DataFrame) -> Idf:
    """IDF over all texts. Its table lists words in RAREST_SHARE of the texts or more,
    which are at most the mean number of words in a text divided by that share."""
    total = texts.count()
    counts = (texts.select("text").mapInArrow(count_words, "word long, texts long").groupBy("word").agg(F.sum("texts").alias("texts"))
              .where(F.col("texts") >= max(2, RAREST_SHARE * total)).toArrow())
    return Idf(counts["word"].to_numpy().view(np.uint64), counts["texts"].to_numpy() / max(total, 1))


def sketches(texts: DataFrame, idf: Idf) -> DataFrame:
    """Key, bytes and samples of each text that has words, equal texts once."""
    shared = texts.sparkSession.sparkContext.broadcast(idf)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=1 << 20):
            shingles, weights, owner = weighted_shingles(batch.column("text"), shared.value)
            if len(shingles):
                starts = np.flatnonzero(np.concatenate([[True], np.diff(owner) != 0]))
                rows = samples(shingles, weights, starts)
                at = owner[starts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(batch.column(c).to_numpy()[at]) for c in ("key", "bytes")]
                    + [pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())],
                    ["key", "bytes", "samples"])

    return (texts.select("key", "text", F.octet_length("text").cast("long").alias("bytes"))
            .mapInArrow(sketch, "key long, bytes long, samples array<int>").dropDuplicates(["key"]))


def similar_texts(features: np.ndarray, weights: np.ndarray, owner: np.ndarray, n: int, threshold: float) -> np.ndarray:
    """Which of n texts are linked: a matrix that is true where the weighted Jaccard similarity reaches the threshold."""
    total = np.bincount(owner, weights, n)
    order = np.argsort(features)
    features, weights, owner = features[order], weights[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], np.diff(features) != 0]))
    sizes = np.diff(np.append(starts, len(features)))
    place = np.repeat(np.cumsum(sizes > 1) - 1, sizes)  # shingles of a single text have nothing in common
    shared = np.repeat(sizes > 1, sizes)
    place, root, owner = place[shared], np.sqrt(weights[shared]), owner[shared]
    common, step = np.zeros((n, n)), max(1, ARRAY // n)
    for low in range(0, int(place[-1]) + 1 if len(place) else 0, step):
        first, last = np.searchsorted(place, [low, low + step])
        has = np.zeros((n, min(step, int(place[-1]) + 1 - low)))
        has[owner[first:last], place[first:last] - low] = root[first:last]
        common += has @ has.T
    return common >= threshold * (total[:, None] + total[None, :] - common) - 1e-6


def lowest_linked(linked: np.ndarray) -> np.ndarray:
    """For each text the position of the first one that a chain of links joins it to."""
    lowest = np.arange(len(linked))
    while True:
        below = np.array([lowest[row].min(initial=at) for at, row in zip(lowest, linked)])
        below = below[below]
        if (below == lowest).all():
            return lowest
        lowest = below


def bands(samples: Column) -> list[Column]:
    return [F.xxhash64(F.lit(k), F.slice(samples, k * BAND_ROWS + 1, BAND_ROWS)) for k in range(BANDS)]


def in_groups(members: DataFrame) -> DataFrame:
    """The groups of texts to compare: ``group, key``.

    ``members`` has ``bucket, key, bytes``. Of buckets with the same texts one is enough. A
    bucket that is too large for one task is cut into blocks, and each pair of its blocks
    becomes a group, so that any two of its texts still meet.
    """
    hashed = F.xxhash64("key")
    buckets = (members.groupBy("bucket").agg(F.count("*").alias("texts"), F.sum("bytes").alias("bytes"), F.bit_xor("key").alias("x"), F.bit_xor(hashed).alias("y"))
               .where("texts > 1").groupBy("texts", "x", "y").agg(F.min("bucket").alias("bucket"), F.first("bytes").alias("bytes"))
               .select("bucket", F.ceil(F.greatest(F.col("texts") / BLOCK, F.col("bytes") / BLOCK_BYTES)).cast("int").alias("blocks")))
    own, other = F.pmod(F.xxhash64("key", "bucket"), F.col("blocks")), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = members.select("bucket", "key").join(buckets, "bucket")
    pairs = (placed.where("blocks > 1").select("bucket", "key", own.alias("own"), other.alias("other"))
             .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "key"))
    return placed.where("blocks = 1").select(F.col("bucket").alias("group"), "key").unionByName(pairs)


def links_in_groups(groups: DataFrame, idf: Idf, threshold: float) -> DataFrame:
    """Compare all texts of each group, and link each to the first that a chain of similar texts joins it to.

    ``groups`` has ``group, key, text``. A group of n texts gives fewer than n links.
    """
    shared = groups.sparkSession.sparkContext.broadcast(idf)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches):
            features, weights, owner = occurrences(batch.column("text"), shared.value)
            group, key = batch.column("group").to_numpy(), batch.column("key").to_numpy()
            starts = np.append(np.flatnonzero(np.concatenate([[True], np.diff(group) != 0])), len(group))
            edges = np.searchsorted(owner, starts)
            found = [key[:0]], [key[:0]]
            for low, high, a, b in zip(starts, starts[1:], edges, edges[1:]):
                lowest = lowest_linked(similar_texts(features[a:b], weights[a:b], owner[a:b] - low, high - low, threshold))
                joined = np.flatnonzero(lowest != np.arange(high - low))
                found[0].append(key[low + lowest[joined]])
                found[1].append(key[low + joined])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in found], ["a", "b"])

    return groups.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a long, b long")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted rows anew: each batch holds whole groups, and few bytes of text or a single group."""
    rest: list[pa.RecordBatch] = []
    for batch in text_slices(batches, size=1 << 20):
        group = batch.column("group").to_numpy()
        if rest and (rest[-1].column("group")[-1].as_py() != group[0] or group[0] != group[-1]):
            cut = int(np.searchsorted(group, group[0], "right")) if rest[-1].column("group")[-1].as_py() == group[0] else 0
            yield pa.Table.from_batches([*rest, batch.slice(0, cut)]).combine_chunks().to_batches()[0]
            rest, batch, group = [], batch.slice(cut), group[cut:]
        if not rest and len(group) and group[0] != group[-1]:
            cut = int(np.searchsorted(group, group[-1]))
            yield batch.slice(0, cut)
            batch = batch.slice(cut)
        if batch.num_rows:
            rest.append(batch)
    if rest:
        yield pa.Table.from_batches(rest).combine_chunks().to_batches()[0]


def text_classes(texts: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Classes of different texts that a chain of links joins: key and class for texts with a link.

    Texts that share a bucket are compared inside a task, on their shingles, so no pairs are
    ever listed: a bucket gives at most one link for each of its texts, and no pair that
    reaches the threshold is left out.
    """
    idf = word_idf(texts)
    known = sketches(texts, idf).select(F.explode(F.array(*bands(F.col("samples")))).alias("bucket"), "key", "bytes")
    groups = cut_lineage(in_groups(cut_lineage(known)))
    # Only texts with candidates are sent, each once however many copies it has.
    texts = cut_lineage(texts.join(groups.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"]))
    classes = components(links_in_groups(groups.join(texts, "key").select("group", "key", "text"), idf, threshold))
    return classes.select(F.col("node").alias("key"), F.col("component").alias("class"))


def near_duplicate_classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Put each document into the class of the documents it nearly equals.

    Two texts are linked if the weighted Jaccard similarity of their five-word
    shingles reaches ``threshold``; links chain. Returns one row for each row of
    ``docs``: doc_id, class_id (the smallest doc_id of the class), copies (its
    number of rows), and keep, which is true for one document of each class, the
    one with the smallest doc_id. Equal texts are always one class, empty ones
    included. A null text is a class of its own for each doc_id. Null ids count
    as larger than all others; rows that repeat doc_id and text are kept or
    dropped alike. Columns other than doc_id and text are ignored.
    """
    ship_package(docs.sparkSession)
    key = F.when(F.col("text").isNull(), F.xxhash64(F.lit("no text"), "doc_id")).otherwise(F.xxhash64("text"))
    docs = docs.select("doc_id", "text", key.alias("key"))
    classes = text_classes(docs.where("text is not null").select("key", "text"), threshold)
    rows = cut_lineage(docs.select("doc_id", "key").join(classes, "key", "left")
                       .select("doc_id", "key", F.coalesce("class", "key").alias("class")))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    heads = cut_lineage(rows.groupBy("class").agg(F.min(place).alias("head"), F.count("*").alias("copies")))
    # At most a thousand classes are so large; their rows stay where they are.
    large = F.col("copies") > max(100, rows.count() // 1000)
    of_large = F.broadcast(heads.where(large))
    others = rows.join(of_large.select("class"), "class", "left_anti").join(heads.where(~large), "class")
    return (rows.join(of_large, "class").unionByName(others)
            .select("doc_id", F.col("head.doc_id").alias("class_id"), "copies", (place == F.col("head")).alias("keep")))


def classify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicate_classes(table(spark, tables_dir, "documents"))
