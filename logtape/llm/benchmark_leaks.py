"""Find benchmark items in training text with a block-max index of BM25 weights."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtape.config import ship_package, table
from logtape.llm.words import distinct, ngrams, owners, split_words, text_slices

# A passage must reach this share of the score that an item gives itself.
MIN_SCORE = 0.5
# Share of the five-word shingles of question and answer that the passage must hold.
MIN_OVERLAP = 0.8
SHINGLE_WORDS = 5
K1, B = 1.2, 0.75
BLOCK_ITEMS = 32
MAX_INDEX_BYTES = 256 << 20
# Text that is searched at once; its table of passages and blocks of items needs many times as much memory.
SLICE_BYTES = 2 << 20


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes without case and punctuation."""
    return split_words(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN]+", " "))


def expand(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the ranges [start, end), and for each the number of its range."""
    sizes = ends - starts
    number = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts, sizes), number


class BlockMaxIndex:
    """Postings of the items' words in blocks of items, each with its highest weight.

    A weight is the BM25 score of a word for an item, divided by the score of
    the item's own text, so that a passage with all of an item's words gets 1.
    """

    def __init__(self, item_ids: list[int], texts: list[str]):
        words, offsets = plain_words(pa.array(texts, pa.large_string()))
        self.item_ids, self.words, self.offsets = np.array(item_ids, np.int64), words, offsets
        lengths = np.diff(offsets)
        self.half = max(int(lengths.max(initial=0)), SHINGLE_WORDS)
        self.blocks = -(-len(texts) // BLOCK_ITEMS)
        self.terms, term = np.unique(words, return_inverse=True)
        postings, times = np.unique(term * len(texts) + owners(offsets), return_counts=True)
        term, item = postings // len(texts), postings % len(texts)
        listed = np.bincount(term, minlength=len(self.terms))
        idf = np.log1p((len(texts) - listed + 0.5) / (listed + 0.5))
        weight = idf[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[item] / max(lengths.sum() / max(len(texts), 1), 1)))
        self.item, self.weight = item, weight / np.bincount(item, weight, len(texts))[item]
        self.block_keys, self.starts = np.unique(term * self.blocks + item // BLOCK_ITEMS, return_index=True)
        self.ends = np.append(self.starts[1:], len(item))
        self.highest = np.maximum.reduceat(self.weight, self.starts) if len(item) else self.weight
        self.first_block = np.searchsorted(self.block_keys, np.arange(len(self.terms) + 1) * self.blocks)

    def candidates(self, words: np.ndarray, half: np.ndarray, joined: np.ndarray, score: float) -> tuple[np.ndarray, np.ndarray]:
        """Passages and items whose score is reached. Passage i is the half passages i and, if joined[i], i + 1.

        Blocks whose highest weights can't add up to the score are never opened.
        """
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = self.terms[at] == words
        pairs = distinct(half[known] * len(self.terms) + at[known])
        half, term = pairs // len(self.terms), pairs % len(self.terms)
        block, number = expand(self.first_block[term], self.first_block[term + 1])
        bound = np.bincount(half[number] * self.blocks + self.block_keys[block] % self.blocks, self.highest[block],
                            len(joined) * self.blocks).reshape(-1, self.blocks)
        bound[:-1] += np.where(joined[:-1, None], bound[1:], 0)
        passage, opened = np.nonzero(bound >= score - 1e-9)
        first = np.searchsorted(half, np.arange(len(joined) + 1))
        at, number = expand(first[passage], first[passage + 1 + joined[passage]])
        pairs = distinct(number * len(self.terms) + term[at])  # a word counts once for a passage
        number, term = pairs // len(self.terms), pairs % len(self.terms)
        wanted = term * self.blocks + opened[number]
        at = np.minimum(np.searchsorted(self.block_keys, wanted), len(self.block_keys) - 1)
        listed = self.block_keys[at] == wanted
        posting, row = expand(self.starts[at[listed]], self.ends[at[listed]])
        scores = np.bincount(number[listed][row] * BLOCK_ITEMS + self.item[posting] % BLOCK_ITEMS, self.weight[posting], len(passage) * BLOCK_ITEMS)
        hits = np.flatnonzero(scores >= score - 1e-9)
        return passage[hits // BLOCK_ITEMS], opened[hits // BLOCK_ITEMS] * BLOCK_ITEMS + hits % BLOCK_ITEMS

    def parts(self, item: int) -> list[np.ndarray]:
        """Shingles of an item's question and of its answer, which is its last third."""
        words = self.words[self.offsets[item]:self.offsets[item + 1]]
        cut = len(words) - max(SHINGLE_WORDS, len(words) // 3)
        sides = [words[:cut], words[cut:]] if cut >= SHINGLE_WORDS else [words]
        return [ngrams(side, np.array([0, len(side)]), min(SHINGLE_WORDS, len(side)))[0] for side in sides]

    def leaks(self, texts: pa.Array, score: float, overlap: float) -> dict[tuple[int, int], tuple[float, float]]:
        """(text, item) of each verified leak, with the overlaps of question and answer."""
        found: dict[tuple[int, int], tuple[float, float]] = {}
        words, offsets = plain_words(texts)
        if not len(words) or not len(self.terms):
            return found
        halves = -(-np.diff(offsets) // self.half)
        first = np.cumsum(halves) - halves
        owner = owners(offsets)
        half = first[owner] + (np.arange(len(words)) - offsets[owner]) // self.half
        text = np.repeat(np.arange(len(halves)), halves)
        joined = np.append(text[1:] == text[:-1], False)
        for passage, item in zip(*(x.tolist() for x in self.candidates(words, half, joined, score))):
            owner = int(text[passage])
            start = offsets[owner] + (passage - first[owner]) * self.half
            window = words[start:min(start + 2 * self.half, offsets[owner + 1])]
            shares = [float(np.isin(part, ngrams(window, np.array([0, len(window)]), min(SHINGLE_WORDS, self.offsets[item + 1] - self.offsets[item]))[0]).mean())
                      for part in self.parts(item)]
            if min(shares) >= overlap and (shares[0], shares[-1]) > found.get((owner, item), (0.0, 0.0)):
                found[owner, item] = shares[0], shares[-1]
        return found


def build_index(items: DataFrame) -> BlockMaxIndex:
    """Index all items with at least one word. A benchmark beyond MAX_INDEX_BYTES of text must be given in parts."""
    items = items.where("text is not null").select("item_id", "text").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if size > MAX_INDEX_BYTES:
        raise ValueError(f"the items hold {size} bytes of text; give at most {MAX_INDEX_BYTES} at a time")
    rows = [r for r in items.orderBy("item_id", "text").collect() if any(c.isalnum() for c in r.text)]
    return BlockMaxIndex([-1 if r.item_id is None else r.item_id for r in rows], [r.text for r in rows])


def find_leaks(docs: DataFrame, items: DataFrame, score: float = MIN_SCORE, overlap: float = MIN_OVERLAP) -> DataFrame:
    """Documents that hold a benchmark item, one row for each document and item.

    Every document is read in half-overlapping passages of twice the longest
    item's words, so each item that a text holds lies within one passage.
    Passages that reach ``score`` of an item's own BM25 score are verified: they
    must hold ``overlap`` of the five-word shingles of its question and of its
    answer. Returns doc_id, item_id, question_overlap and answer_overlap. Null
    and empty texts hold nothing; null ids stay null, but an item without an id
    counts as -1; repeated rows give repeated results. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    index = docs.sparkSession.sparkContext.broadcast(build_index(items))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=SLICE_BYTES):
            found = index.value.leaks(batch.column("text"), score, overlap)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array([text for text, _ in found], pa.int64())),
                 pa.array(index.value.item_ids[[item for _, item in found]] if found else [], pa.int64()),
                 pa.array([a for a, _ in found.values()], pa.float64()), pa.array([b for _, b in found.values()], pa.float64())],
                ["doc_id", "item_id", "question_overlap", "answer_overlap"])

    return docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, question_overlap double, answer_overlap double")


def drop_leaking(docs: DataFrame, items: DataFrame, score: float = MIN_SCORE, overlap: float = MIN_OVERLAP) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item."""
    ship_package(docs.sparkSession)
    index = docs.sparkSession.sparkContext.broadcast(build_index(items))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, start = np.ones(batch.num_rows, bool), 0
            for part in text_slices(iter([batch.select(["text"])]), size=SLICE_BYTES):
                keep[[start + text for text, _ in index.value.leaks(part.column("text"), score, overlap)]] = False
                start += part.num_rows
            yield batch.filter(pa.array(keep))

    return docs.mapInArrow(clean, docs.schema)


def leaks_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
