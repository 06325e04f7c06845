import bz2
import json
import zlib

import pyarrow as pa
import pytest

from logtape.functions.container import scan
from logtape.sources.archive import BATCH_FILES, small_batches
from logtape.streaming.replay import replay_stream

SCHEMA = json.dumps({"type": "record", "name": "R", "fields": [{"name": "key", "type": "string"}]})


def container(codec, block, schema=SCHEMA):
    """A made-up container file with one block of two records."""
    text = lambda value: varint(len(value)) + value
    varint = lambda n: bytes([n * 2]) if n < 64 else bytes([n * 2 & 0x7F | 0x80, n * 2 >> 7])
    header = b"Obj\x01" + varint(2) + text(b"avro.schema") + text(schema.encode()) + text(b"avro.codec") + text(codec.encode()) + b"\x00"
    return header + b"s" * 16 + varint(2) + varint(len(block)) + block + b"s" * 16


PLAIN = b"\x02a\x02b"
RAW_DEFLATE = zlib.compressobj(wbits=-15)


@pytest.mark.parametrize("codec, block", [
    ("null", PLAIN),
    ("deflate", RAW_DEFLATE.compress(PLAIN) + RAW_DEFLATE.flush()),
    ("bzip2", bz2.compress(PLAIN)),
    ("snappy", pa.compress(PLAIN, codec="snappy", asbytes=True) + zlib.crc32(PLAIN).to_bytes(4, "big")),
])
def test_blocks_of_each_codec(codec, block):
    found = scan(container(codec, block))
    assert (found.state, [b.data for b in found.blocks], found.records) == ("ok", [PLAIN], 2)


def test_unreadable_files_are_told_apart():
    assert scan(container("lzx", PLAIN)).state == "unsupported_codec"
    assert scan(container("null", PLAIN, schema="no schema")).state == "not_container"
    assert scan(container("null", PLAIN)[:-3]).state == "truncated"


def test_each_batch_of_a_replay_sends_its_own_slice(spark, tmp_path):
    schedule = spark.createDataFrame([(0, "a"), (5, "b"), (12, "c"), (95, "d")], "due_ms bigint, value string")
    sink, place = str(tmp_path / "sink"), str(tmp_path / "place")
    assert replay_stream(spark, schedule, sink, place, slice_ms=10) == 3
    assert {(r.slice, r.value) for r in spark.read.parquet(sink).collect()} == {(0, "a"), (0, "b"), (1, "c"), (9, "d")}


def test_few_files_reach_a_python_function_at_once(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    sizes = lambda batches: (pa.RecordBatch.from_pydict({"rows": [batch.num_rows]}) for batch in batches)
    with small_batches(spark):
        rows = [r.rows for r in spark.range(0, 100, 1, 1).mapInArrow(sizes, "rows long").collect()]
    assert sum(rows) == 100 and max(rows) <= BATCH_FILES
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
