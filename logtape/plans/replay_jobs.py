"""Replay jobs over a tables folder: list, read, schedule and republish archives.

The ``archive_files`` table is a file listing as Spark's ``binaryFile``
source gives it; every capture folder under :data:`ARCHIVE_BASE` is one flat
archive. Records are bound to the topic and partition in their file's name,
paced by their recorded gaps, re-encoded under the target registry and
written to a Kafka-shaped sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtape.config import table, work_dir
from logtape.operators import records as rec
from logtape.operators.schedule import pace
from logtape.plans import sending
from logtape.sources import archive as arc
from logtape.sources.registry import registry_rows

# The folder the archive listing was taken under; each folder below it is a capture.
ARCHIVE_BASE = "/srv/logdump/"
DAY_MS = 86_400_000


def _files(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "archive_files")


def archive_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Each archive entry with its capture folder, name, destination and status."""
    return arc.archive_manifest(_files(spark, tables), ARCHIVE_BASE)


def is_dump_file(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each entry's base name has the dump-file form."""
    return arc.file_name_checks(_files(spark, tables)).select("path", "name", "is_dump")


def parse_dump_file_name(spark: SparkSession, tables: str) -> DataFrame:
    """Each entry's base name parsed into the topic and partition it replays to."""
    return arc.file_name_checks(_files(spark, tables)).select("path", "name", "topic", "partition")


def _read(spark: SparkSession, tables: str, *extras: str) -> arc.Archive:
    return arc.read_archive(_files(spark, tables), ARCHIVE_BASE, *extras)


def read_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Every record of every readable dump file, in file order, under the file's own schema."""
    return _read(spark, tables).records.select("path", "topic", "partition", "position", "key", "timestamp")


def archive_file_health(spark: SparkSession, tables: str) -> DataFrame:
    """For every dump file: ok, empty, not a container, header only, truncated or with a bad record."""
    return _read(spark, tables).files.select("path", "state", "records", "value_schema")


def archive_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Per capture folder: entries, dump files, readable files, records, bytes and topics."""
    entries = arc.classify_entries(_files(spark, tables), ARCHIVE_BASE)
    health = _read(spark, tables).files.select("path", "state", "records")
    joined = entries.select("path", "root", "length", "status", "topic").join(health, "path", "left")
    is_dump = F.col("status") == arc.DUMP
    return (joined.groupBy("root")
            .agg(F.count("*").alias("entries"), F.count_if(is_dump).alias("dump_files"),
                 F.count_if(is_dump & F.col("state").isin(arc.READABLE)).alias("readable"),
                 F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"),
                 F.sum("length").cast("bigint").alias("bytes"),
                 F.array_sort(F.collect_set(F.when(is_dump, F.col("topic")))).alias("topics")))


def _schedule(spark: SparkSession, tables: str) -> DataFrame:
    return pace(_read(spark, tables).records, ["path"], ["position"])


def replay_schedule(spark: SparkSession, tables: str) -> DataFrame:
    """When each archived record is sent, from the start of its file, keeping recorded gaps."""
    return _schedule(spark, tables).select("path", "position", "topic", "partition", "timestamp", "gap_ms", "due_ms")


def record_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Each archived record's wait since the previous record of its file."""
    return _schedule(spark, tables).select("path", "position", "timestamp", "gap_ms")


def replay_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Per dump file: records, replay duration, clock steps back, missing times, longest gap."""
    archive = _read(spark, tables)
    per_file = (pace(archive.records, ["path"], ["position"]).groupBy("path")
                .agg(F.max("due_ms").alias("duration_ms"), F.count_if(F.col("timestamp") < F.col("prev_timestamp")).alias("backward_steps"),
                     F.count_if(F.col("timestamp") == -1).alias("missing_ts"), F.max("gap_ms").alias("max_gap_ms")))
    return (archive.files.join(per_file, "path", "left")
            .select("path", "topic", "partition", "records",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("duration_ms", "backward_steps", "missing_ts", "max_gap_ms")],
                    F.col("state").isin(arc.READABLE).alias("readable")))


def slice_plan(schedule: DataFrame, slice_ms: int = DAY_MS) -> DataFrame:
    """Messages, files and topic partitions released in each time slice of a schedule."""
    return (schedule.withColumn("slice", F.floor(F.col("due_ms") / F.lit(slice_ms)).cast("bigint"))
            .groupBy("slice")
            .agg(F.count("*").alias("messages"), F.count_distinct("path").alias("files"),
                 F.count_distinct("topic", "partition").alias("partitions")))


def replay_slice_plan(spark: SparkSession, tables: str, slice_ms: int = DAY_MS) -> DataFrame:
    """How a sliced replay spreads its load over time slices of ``slice_ms``."""
    return slice_plan(_schedule(spark, tables), slice_ms)


def to_replay_records(spark: SparkSession, tables: str) -> DataFrame:
    """Archived records as outgoing messages bound to the file name's topic and partition."""
    return rec.to_replay_records(_read(spark, tables, "value_json").records)


# ------------------------------------------------------------ target side


def _target(spark: SparkSession, tables: str) -> DataFrame:
    return registry_rows(table(spark, tables, "schema_registry"), "target")


def register_schemas(spark: SparkSession, tables: str) -> DataFrame:
    """Schemas the replay must register in the target registry before sending."""
    sent = _read(spark, tables).files.where("records > 0").select("topic", F.col("value_schema_json").alias("schema_json"))
    return sending.registrations(sending.used_schemas(sent).checkpoint(), _target(spark, tables)).drop("normalized")


def encode_records(spark: SparkSession, tables: str) -> DataFrame:
    """Outgoing keys and values in the wire frame under the target registry's ids."""
    archive = _read(spark, tables, "value_body")
    return (sending.encode(archive.records, archive.schemas(), _target(spark, tables))
            .select("path", "position", F.col("key_frame").alias("key"), F.col("value_frame").alias("value"), "value_body"))


def publish(spark: SparkSession, tables: str) -> DataFrame:
    """Write the encoded messages to a sink table and read the sink back."""
    archive = _read(spark, tables, "value_body")
    root = work_dir(spark, "publish")
    sending.send(archive.records, archive.schemas(), _target(spark, tables), root, "path", "position")
    return spark.read.parquet(f"{root}/sink")


def replay_archive_to_log(spark: SparkSession, tables: str) -> DataFrame:
    """Replay every archived record to its topic and partition under the target registry."""
    archive = _read(spark, tables, "value_body")
    paced = pace(archive.records, ["path"], ["position"])
    sent = sending.send(paced, archive.schemas(), _target(spark, tables), work_dir(spark, "replay"), "path", "position")
    return sent.select("path", "position", "topic", "partition", F.col("key_frame").alias("key"), "value_schema_id", "value_body", "due_ms")
