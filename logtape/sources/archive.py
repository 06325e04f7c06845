"""Flat dump archives: listing, health and block-parallel reading.

An archive is a folder of ``<topic>-<partition>.dump`` Avro container files,
listed as ``path, modification_time, length, content`` rows as Spark's
``binaryFile`` source gives them. Names decide what is replayed and where;
each file carries its own schema, so files are read one schema at a time.

An archive is read once. Each file is cut into its blocks, a cheap walk over block
headers. The blocks are then spread over tasks and decoded in parallel, so a file that
holds a third of the archive does not become one long task. The records are stored
together with what was found out about each file, for all later steps to read.
"""

from __future__ import annotations

import hashlib
import json
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from logtape.config import ship_package
from logtape.functions import avro, container
from logtape.functions.names import base_name, is_dump_file, parse_dump_file_name
from logtape.operators.records import partition_facts
from logtape.sources.hidden import link_hidden_files

DUMP = "dump"
IGNORED = "ignored"


def read_archive_listing(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """List a folder of dump files as ``path, modification_time, length, content``."""
    links = link_hidden_files(spark, folder)
    return (spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).options(**links.options)
            .load([folder, *links.paths])
            .select(links.true_path(F.col("path")).alias("path"), F.col("modificationTime").alias("modification_time"), "length", "content"))


def with_entry_names(files: DataFrame, base: str) -> DataFrame:
    """Add ``root`` (the capture folder under ``base``) and ``name`` (the rest of the path)."""
    prefix = base if base.endswith("/") else base + "/"
    pattern = "^(" + _regex_escape(prefix) + "[^/]*/)"
    root = F.regexp_extract("path", pattern, 1)
    return (files.withColumn("root", F.when(root != "", root))
            .withColumn("name", F.when(F.col("root").isNotNull(), F.expr("substring(path, length(root) + 1)"))
                        .otherwise(base_name("path"))))


def _regex_escape(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?{}[]\|()" else c for c in text)


def classify_entries(files: DataFrame, base: str) -> DataFrame:
    """Mark each listed entry ``dump`` or ``ignored`` and parse dump names.

    Only names directly in the capture folder count (the listing does not
    descend), and a name must parse to a topic and a 32-bit partition.
    Hidden names (a leading '_' or '.') are listed like any other.
    """
    named = with_entry_names(files, base)
    flat = ~F.col("name").contains("/")
    parsed = parse_dump_file_name(F.col("name"))
    is_dump = flat & parsed.isNotNull()
    return (named.withColumn("status", F.when(is_dump, F.lit(DUMP)).otherwise(F.lit(IGNORED)))
            .withColumn("topic", F.when(is_dump, parsed["topic"]))
            .withColumn("partition", F.when(is_dump, parsed["partition"])))


def archive_manifest(files: DataFrame, base: str) -> DataFrame:
    """One row per listed entry: its root, name, destination and status."""
    return classify_entries(files, base).select("path", "root", "name", "topic", "partition", "length", "status")


def file_name_checks(files: DataFrame) -> DataFrame:
    """Per entry, the base name, whether it has the dump form, and its parsed destination."""
    name = base_name("path")
    parsed = parse_dump_file_name(name)
    return files.select("path", name.alias("name"), is_dump_file(name).alias("is_dump"),
                        parsed["topic"].alias("topic"), parsed["partition"].alias("partition"))


# ----------------------------------------------------------------- reading

# A file whose blocks are complete, but which holds a record that can't be read.
BAD_RECORD = "bad_record"
READABLE = [container.OK, container.HEADER_ONLY, container.TRUNCATED, BAD_RECORD]

FILE = [("path", pa.string()), ("topic", pa.string()), ("partition", pa.int32())]
BLOCKS = pa.schema([*FILE, ("state", pa.string()), ("schema_json", pa.string()), ("block", pa.int32()),
                    ("first_position", pa.int64()), ("count", pa.int64()), ("data", pa.binary())])
# Rows without a state are records. The others say that a file ends at ``position``, and why.
ROWS = [*FILE, ("position", pa.int64()), ("state", pa.string()), ("value_schema", pa.string()), ("value_schema_json", pa.string()),
        ("schema_key", pa.int64()), ("key", pa.string()), ("timestamp", pa.int64())]
# What may be read of each value: the Avro JSON encoding, the Avro binary encoding, and a
# digest that is equal exactly when values are, whatever order their maps are stored in.
EXTRAS = {"value_json": pa.string(), "value_body": pa.binary(), "value_digest": pa.binary()}
BATCH_ROWS = 10_000
# Whole files or blocks that a task takes in at once. Memory in a task must not depend on how many it has to read.
BATCH_FILES = 32


@dataclass
class Archive:
    """The records of an archive, and its dump files.

    ``records`` has ``path, topic, partition, position, key, timestamp, schema_key`` and the
    extras asked for. ``files`` has ``path, topic, partition, state, records, value_schema,
    value_schema_json, schema_key``, with one row for each dump file, readable or not.
    """

    records: DataFrame
    files: DataFrame

    def schemas(self) -> DataFrame:
        """The value schemas of all files with records: ``schema_key, schema_json``."""
        return (self.files.where("records > 0").groupBy("schema_key").agg(F.min("value_schema_json").alias("schema_json")))


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    chunk = []
    for row in rows:
        chunk.append(row)
        if len(chunk) == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*chunk), schema.types)], schema=schema)
            chunk = []
    if chunk:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*chunk), schema.types)], schema=schema)


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each file a row of its own and one for each complete block."""
    for batch in batches:
        for path, topic, partition, content in zip(*batch.columns):
            found = container.scan(content.as_py())
            names = path.as_py(), topic.as_py(), partition.as_py()
            yield from _in_batches(iter([(*names, found.state, found.schema_json, -1, found.records, None, None)]), BLOCKS)
            for b in found.blocks:
                yield from _in_batches(iter([(*names, None, found.schema_json, b.index, b.first_position, b.count, b.data)]), BLOCKS)


@lru_cache(maxsize=1000)
def _value_schema(schema_json: str | None) -> tuple:
    """The full name, compact JSON and key of the type of an envelope's ``value``."""
    try:
        fields = json.loads(schema_json)["fields"]
        parsed = next(f.schema for f in avro.parse_schema(schema_json).fields if f.name == "value")
        value = next(f["type"] for f in fields if f["name"] == "value")
    except (avro.AvroError, ValueError, KeyError, TypeError, StopIteration):
        return None, None, None
    if isinstance(value, dict) and "." in (parsed.name or "") and "namespace" not in value and "." not in value.get("name", ""):
        value = dict(value, namespace=parsed.name.rsplit(".", 1)[0])
    text = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return parsed.name, text, int.from_bytes(hashlib.sha256(avro.normalized_json(text).encode()).digest()[:8], "big", signed=True)


@lru_cache(maxsize=1000)
def _envelope(schema_json: str) -> tuple:
    """How an envelope is read: its reader, the places of its fields and how its value is written."""
    schema = avro.parse_schema(schema_json)
    places = {f.name: i for i, f in enumerate(schema.fields)}
    value = schema.fields[places["value"]].schema if "value" in places else None
    return avro.make_reader(schema), places, value, value and avro.make_writer(value)


def _digest(schema: avro.Schema, value) -> bytes:
    text = json.dumps(avro.to_json_value(schema, value), sort_keys=True, ensure_ascii=False)
    return hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest()


def _decode_blocks(extras: tuple[str, ...], schema: pa.Schema):
    make = {"value_json": lambda schema, writer, value: avro.to_json(schema, value),
            "value_body": lambda schema, writer, value: avro.encode(writer, value),
            "value_digest": lambda schema, writer, value: _digest(schema, value)}
    makers = [make[name] for name in extras]
    nothing = (None,) * len(extras)

    def records(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row in zip(*batch.columns):  # not all at once, as that would copy every block of the batch
            *names, state, schema_json, _, first, count, data = [value.as_py() for value in row]
            value_schema = _value_schema(schema_json)
            if state is not None:
                yield *names, first, state, *value_schema, None, None, *nothing
                continue
            reader, places, value_type, writer = _envelope(schema_json)
            at = 0
            for position in range(first, first + count):
                try:
                    fields, at = reader(data, at)
                except (avro.AvroError, IndexError, OverflowError, RecursionError):
                    yield *names, position, BAD_RECORD, *value_schema, None, None, *nothing
                    break
                key, timestamp, value = (fields[places[name]] if name in places else None for name in ("key", "timestamp", "value"))
                made = [maker(value_type, writer, value) for maker in makers] if value_type else nothing
                yield *names, position, None, None, None, value_schema[2], key, timestamp, *made

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _in_batches(records(batch), schema)

    return decode


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Have jobs that run inside send BATCH_FILES rows at once to Python functions, as each row is a file or a block."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, BATCH_FILES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_archive(files: DataFrame, base: str, *extras: str, folder: str | None = None) -> Archive:
    """Read every dump file of a listing, each under its own schema; ``extras`` names columns of EXTRAS.

    A file gives its records up to the first one that can't be read, or up to its first
    incomplete block. What can't be read is said in ``files`` and fails no job. The records
    are stored in the checkpoint folder, or in a new ``folder`` that the caller can remove.
    """
    ship_package(files.sparkSession)
    entries = classify_entries(files, base).where(F.col("status") == DUMP).select("path", "topic", "partition", "content")
    columns = pa.schema([*ROWS, *[(name, EXTRAS[name]) for name in extras]])
    rows = (entries.mapInArrow(_split_files, from_arrow_schema(BLOCKS)).repartition("path", "block")
            .mapInArrow(_decode_blocks(extras, columns), from_arrow_schema(columns)))
    with small_batches(files.sparkSession):
        if folder:
            rows.write.parquet(folder)
            rows = files.sparkSession.read.parquet(folder)
        else:
            rows = rows.checkpoint()
    bad = F.col("state") == BAD_RECORD
    found = (rows.where("state is not null").groupBy("path", "topic", "partition")
             .agg(F.max(F.when(~bad, F.col("state"))).alias("state"), F.bool_or(bad).alias("ends_early"), F.min("position").alias("records"),
                  *[F.max(c).alias(c) for c in ("value_schema", "value_schema_json", "schema_key")])
             .withColumn("state", F.when(F.expr("state = 'ok' and ends_early"), BAD_RECORD).otherwise(F.col("state"))))
    records = rows.where("state is null").drop("state", "value_schema", "value_schema_json")
    early = partition_facts(found.where("ends_early").select("path", F.col("records").alias("end")))
    if not early.isEmpty():
        records = records.join(early, "path", "left").where("end is null or position < end").drop("end")
    return Archive(records, found.drop("ends_early"))
