"""Hashed words of whole Arrow batches, for the jobs that work on word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once inside a task; a longer text is a slice of its own.
SLICE_BYTES = 8 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``size`` bytes of text each.

    Memory in a task then depends on this size and on the longest single text,
    not on how many long texts happen to share a batch. Null texts become "".
    """
    for batch in batches:
        at = batch.schema.get_field_index(text)
        batch = batch.set_column(at, text, pc.fill_null(batch.column(at).cast(pa.large_string()), ""))
        ends = np.cumsum(pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def mix(hashes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and for each text where its words start and end.

    Words are runs of characters other than ASCII white space (space, tab, line
    feed, vertical tab, form feed, carriage return). ``offsets`` has one entry
    more than there are texts; an empty text has no words.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    offsets = np.asarray(lists.offsets).astype(np.int64)
    coded = lists.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
    offsets -= offsets[0]
    names = coded.dictionary.to_numpy(zero_copy_only=False)
    if not len(names):
        return np.zeros(0, np.uint64), offsets
    hashes = pd.util.hash_array(names.astype(object), categorize=False)[coded.indices.to_numpy()]
    blank = pc.equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[coded.indices.to_numpy()]
    if blank.any():
        offsets = np.concatenate([[0], np.cumsum(~blank)])[offsets]
        hashes = hashes[~blank]
    return hashes, offsets


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. Sorting is several times faster here than np.unique, which hashes."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])[:len(values)]]


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each word the position of its text."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ngrams(hashes: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of n words inside one text, and the texts' new offsets.

    A text of fewer than n words gives one run of all its words; a text without
    words gives none.
    """
    if n == 1 or not len(hashes):
        return hashes, offsets
    sizes = np.diff(offsets)
    runs = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    new = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(offsets[:-1] - new[:-1], runs) + np.arange(new[-1])
    last = np.repeat(offsets[1:], runs) - 1
    out = np.zeros(len(first), np.uint64)
    for k in range(n):
        at = first + k
        out = np.where(at <= last, mix(out * _ODD + hashes[np.minimum(at, last)]), out)
    return out, new
