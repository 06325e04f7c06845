"""Avro object container files held as bytes.

An archive listing holds each file's bytes in a column, so tasks split a file
into its blocks here and decode the blocks in parallel afterwards. A file is
``Obj\\x01``, a metadata map with the schema and codec, a 16-byte sync marker,
then blocks of (record count, byte size, records, sync marker).
"""

from __future__ import annotations

import bz2
import zlib
from dataclasses import dataclass, field

import pyarrow as pa

from logtape.functions.avro import AvroError, parse_schema, read_long

MAGIC = b"Obj\x01"
SYNC_SIZE = 16

# File states, in the order they are tested.
EMPTY = "empty"
NOT_CONTAINER = "not_container"
HEADER_ONLY = "header_only"
UNSUPPORTED_CODEC = "unsupported_codec"
TRUNCATED = "truncated"
OK = "ok"


@dataclass
class Block:
    index: int
    first_position: int
    count: int
    data: bytes


@dataclass
class ContainerScan:
    state: str
    schema_json: str | None = None
    codec: str | None = None
    blocks: list[Block] = field(default_factory=list)

    @property
    def records(self) -> int:
        return sum(b.count for b in self.blocks)


def read_header(buf):
    """Return (metadata dict, sync marker, position after the header)."""
    if bytes(buf[:4]) != MAGIC:
        raise AvroError("no container magic")
    pos = 4
    meta = {}
    while True:
        n, pos = read_long(buf, pos)
        if n == 0:
            break
        if n < 0:
            n = -n
            _, pos = read_long(buf, pos)
        for _ in range(n):
            klen, pos = read_long(buf, pos)
            if klen < 0 or pos + klen > len(buf):
                raise AvroError("metadata key runs past the end")
            key = bytes(buf[pos:pos + klen]).decode("utf-8", errors="replace")
            pos += klen
            vlen, pos = read_long(buf, pos)
            if vlen < 0 or pos + vlen > len(buf):
                raise AvroError("metadata value runs past the end")
            meta[key] = bytes(buf[pos:pos + vlen])
            pos += vlen
    if pos + SYNC_SIZE > len(buf):
        raise AvroError("header has no sync marker")
    sync = bytes(buf[pos:pos + SYNC_SIZE])
    return meta, sync, pos + SYNC_SIZE


def unsnap(data: bytes) -> bytes:
    """A Snappy block, which a CRC-32 of its content follows."""
    size = shift = 0
    for byte in data:
        size |= (byte & 0x7F) << shift
        shift += 7
        if byte < 0x80:
            break
    plain = pa.decompress(data[:-4], decompressed_size=size, codec="snappy", asbytes=True)
    if zlib.crc32(plain) != int.from_bytes(data[-4:], "big"):
        raise AvroError("block has a wrong checksum")
    return plain


# How blocks of each codec are read.
CODECS = {
    "null": lambda data: data,
    "deflate": lambda data: zlib.decompress(data, -15),
    "snappy": unsnap,
    "bzip2": bz2.decompress,
}


def is_schema(text: str) -> bool:
    try:
        parse_schema(text)
    except (AvroError, ValueError, KeyError, TypeError):
        return False
    return True


def scan(content: bytes | None) -> ContainerScan:
    """Split a container file into complete blocks, stopping at the first bad one."""
    if content is None or len(content) == 0:
        return ContainerScan(EMPTY)
    buf = memoryview(content)
    try:
        meta, sync, pos = read_header(buf)
        schema_json = meta["avro.schema"].decode("utf-8")
    except (AvroError, KeyError, UnicodeDecodeError):
        return ContainerScan(NOT_CONTAINER)
    if not is_schema(schema_json):
        return ContainerScan(NOT_CONTAINER)
    codec = meta.get("avro.codec", b"null").decode("utf-8", errors="replace")
    result = ContainerScan(OK, schema_json, codec)
    if pos == len(buf):
        result.state = HEADER_ONLY
        return result
    if codec not in CODECS:
        result.state = UNSUPPORTED_CODEC
        return result
    position = 0
    index = 0
    while pos < len(buf):
        try:
            count, p = read_long(buf, pos)
            size, p = read_long(buf, p)
        except AvroError:
            result.state = TRUNCATED
            break
        end = p + size
        if count < 0 or size < 0 or end + SYNC_SIZE > len(buf) or bytes(buf[end:end + SYNC_SIZE]) != sync:
            result.state = TRUNCATED
            break
        try:
            data = CODECS[codec](bytes(buf[p:end]))
        except (AvroError, zlib.error, OSError, ValueError):
            result.state = TRUNCATED
            break
        result.blocks.append(Block(index, position, count, data))
        position += count
        index += 1
        pos = end + SYNC_SIZE
    return result
