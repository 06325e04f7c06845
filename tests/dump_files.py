"""Dump files made up for tests, written out by hand from the Avro specification."""

import bz2
import json
import zlib

BASE = "/dumps/"
LISTING = "path string, modification_time timestamp, length long, content binary"
SYNC = b"0123456789abcdef"
BAD = b"\x01"  # a key of negative length
CODECS = {"null": lambda data: data, "deflate": lambda data: zlib.compress(data, wbits=-15), "bzip2": bz2.compress, "lzx": lambda data: data}


def long(n):
    n = n << 1 ^ n >> 63
    out = b""
    while n > 127:
        out += bytes([n & 127 | 128])
        n >>= 7
    return out + bytes([n])


def text(value):
    data = value.encode()
    return long(len(data)) + data


def record_schema(*fields, name="V"):
    return {"type": "record", "name": name, "fields": [{"name": n, "type": t} for n, t in fields]}


def entry(key, body, timestamp=0):
    return text(key) + body + long(timestamp)


def dump(value_schema, *blocks, codec="null"):
    """A container file with a block for each list of encoded records."""
    schema = record_schema(("key", "string"), ("value", value_schema), ("timestamp", "long"), name="DumpRecord")
    header = b"Obj\x01" + long(2) + text("avro.schema") + text(json.dumps(schema)) + text("avro.codec") + text(codec) + b"\x00" + SYNC
    packed = [(len(records), CODECS[codec](b"".join(records))) for records in blocks]
    return header + b"".join(long(n) + long(len(data)) + data + SYNC for n, data in packed)


def listing(spark, files, base=BASE):
    return spark.createDataFrame([(base + name, None, len(content), content) for name, content in files.items()], LISTING)
