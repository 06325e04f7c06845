"""Fill-in-the-middle examples: the middle of a text is moved to its end, for a model to learn from both sides.

A text is cut at two line ends. Marks are put in front of the three parts inside one
byte buffer, and neighbouring parts change places there by three reversals: each part
by itself, then both together. The same rotations in the opposite order give the text back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtape.config import ship_package, table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"  # as it was; prefix, suffix, middle; suffix, prefix, middle
SLICE_BYTES = 8 << 20
COLUMNS = "n long, form string, prefix_chars long, middle_chars long, output binary"


def rotate(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Let the parts before and after ``cut`` change places."""
    view = np.frombuffer(buffer, np.uint8)
    for a, b in (start, cut), (cut, end), (start, end):
        view[a:b] = view[a:b][::-1]


def characters(part: np.ndarray) -> int:
    """Code points in UTF-8 bytes."""
    return int(np.count_nonzero((part & 0xC0) != 0x80))


def rearrange_text(text: bytes, seed: str, rate: int, spm_rate: int) -> tuple:
    """One text's number of lines, form, size of prefix and middle, and output."""
    data = np.frombuffer(text, np.uint8)
    ends = np.flatnonzero(data == 10) + 1
    if len(data) and (not len(ends) or ends[-1] < len(data)):
        ends = np.append(ends, len(data))
    n = len(ends)
    drawn = hashlib.sha256(seed.encode()).hexdigest()
    first, second, chance, order = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or chance % 100 >= rate:
        return n, PLAIN, None, None, text
    starts = np.concatenate([[0], ends])
    low, high = (int(starts[cut]) for cut in sorted((first % (n + 1), second % (n + 1))))
    sizes = characters(data[:low]), characters(data[low:high])
    buffer = bytearray(text)
    buffer[high:high] = SUFFIX
    buffer[low:low] = MIDDLE
    buffer[:0] = PREFIX
    prefix_end, middle_end = low + 3, high + 6
    rotate(buffer, prefix_end, middle_end, len(buffer))
    if order % 100 >= spm_rate:
        return n, PSM, *sizes, bytes(buffer)
    rotate(buffer, 0, prefix_end, prefix_end + len(buffer) - middle_end)
    return n, SPM, *sizes, bytes(buffer)


def restore_text(output: bytes, form: str) -> bytes:
    """The text from which an output was made."""
    if form == PLAIN:
        return output
    buffer = bytearray(output)
    if form == SPM:
        rotate(buffer, 0, buffer.index(PREFIX), buffer.index(MIDDLE))
    suffix, middle = buffer.index(SUFFIX), buffer.index(MIDDLE)
    rotate(buffer, suffix, middle, len(buffer))
    after_middle = suffix + len(buffer) - middle
    for mark in after_middle, suffix, 0:
        del buffer[mark:mark + 3]
    return bytes(buffer)


def slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds few bytes, or one long text."""
    for batch in batches:
        start = size = 0
        for k, text in enumerate(batch.column(column)):
            size += len(text.as_buffer() or b"") if text.is_valid else 0
            if size > SLICE_BYTES:
                yield batch.slice(start, k + 1 - start)
                start, size = k + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)


def rearrange(docs: DataFrame, seed: int = 7, rate: int = 100, spm_rate: int = 50) -> DataFrame:
    """Turn texts into examples: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``n`` counts lines. ``rate`` percent of the texts are rearranged, of which ``spm_rate``
    percent begin with the suffix. ``seed`` and ``doc_id`` alone decide where a text is cut.
    Texts that already hold a mark stay plain, as do null and empty ones, whose output is
    empty. A null ``doc_id`` draws like the text "None"; repeated rows give equal rows. Texts
    are taken whole, one at a time. Other columns of ``docs`` are left out.
    """
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))

    def convert(batches):
        for batch in slices(batches, 1):
            made = [rearrange_text(text.as_py(), f"{seed}:{doc_id}", rate, spm_rate)
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))]
            types = pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, t) for c, t in zip(zip(*made), types)]],
                                             names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(convert, f"doc_id {id_type}, {COLUMNS}").withColumn("output", F.col("output").cast("string"))


def restore(examples: DataFrame) -> DataFrame:
    """Add ``restored``, the text before :func:`rearrange`, made from ``output`` and ``form`` alone."""
    ship_package(examples.sparkSession)

    @F.arrow_udf("binary")
    def original(output: pa.Array, form: pa.Array) -> pa.Array:
        return pa.array([restore_text(o.as_py(), f) for o, f in zip(output, form.to_pylist())], pa.binary())

    return examples.withColumn("restored", original(F.col("output").cast("binary"), "form").cast("string"))


def rearrange_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Examples of all documents as digests, together with those of the texts restored from them."""
    return restore(rearrange(table(spark, tables, "documents"))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"))
