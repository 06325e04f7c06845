"""The capture (dump) path: from a raw log to ordered per-partition archives.

The chain is: distinct messages, drop internal topics, decode against the
source registry, halt each partition at its first undecodable message,
validate keys and values, pin each partition's schema, check values against
the pin and wrap what passes as envelopes. Every message that is not archived
gets exactly one reject row with the first reason that applies.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtape.config import AVRO
from logtape.functions import avro
from logtape.operators import records as rec
from logtape.operators import wire
from logtape.operators.schedule import RANGE_WIDTH
from logtape.sources.hidden import link_hidden_files
from logtape.sources.log import MESSAGE_ID, RAW_COLUMNS, distinct_messages
from logtape.sources.registry import collect_schemas, schemas_by_id

PARTITION = rec.PARTITION
ARCHIVED_COLUMNS = ["topic", "partition", "offset", "key", "timestamp", "schema_id"]
REJECT_COLUMNS = ["topic", "partition", "offset", "reason", "detail"]


@dataclass
class Capture:
    """The frames of one capture run, each derived from the decoded log."""

    decoded: DataFrame
    with_halts: DataFrame
    prefix: DataFrame
    validated: DataFrame
    pins: DataFrame
    conformed: DataFrame
    archived: DataFrame
    rejects: DataFrame
    schema_texts: dict


def decode_log(log: DataFrame, registry: DataFrame, include_internal: bool = False, identity: list[str] = MESSAGE_ID):
    """Distinct non-internal messages decoded against the source registry."""
    msgs = distinct_messages(log, identity)
    if not include_internal:
        msgs = rec.exclude_internal_topics(msgs)
    schemas = schemas_by_id(registry, "source")
    texts = collect_schemas(schemas)
    return wire.decode_records(msgs.select(*RAW_COLUMNS), schemas, texts), texts


def plan_capture(decoded: DataFrame, texts: dict, with_json: bool = False,
                 stored_pins: DataFrame | None = None, stored_halts: DataFrame | None = None,
                 on_error: str = "stop", store: bool = False) -> Capture:
    """Build every frame of the dump chain from decoded messages.

    ``stored_pins`` (``topic, partition, pinned_schema_id, pinned_offset``)
    replace the derived pin of the partitions they cover, and ``stored_halts``
    (``topic, partition, halted_at``) keep partitions halted earlier halted,
    as when a capture continues from a stored state. With ``on_error="skip"`` an
    undecodable message halts nothing. ``store`` writes the checked values once, for
    callers that read the archived messages and the rejects several times.
    """
    halts = rec.halt_offsets(decoded if on_error == "stop" else decoded.limit(0))
    if stored_halts is not None:
        kept_halts = stored_halts.select(*PARTITION, "halted_at")
        halts = halts.join(kept_halts.select(*PARTITION), PARTITION, "left_anti").unionByName(kept_halts)
    with_halts = decoded.join(rec.partition_facts(halts), PARTITION, "left")
    prefix = with_halts.where(F.col("halted_at").isNull() | (F.col("offset") < F.col("halted_at")))
    if on_error == "skip":
        prefix = prefix.where(F.col("error").isNull())
    validated = rec.validate_records(prefix)
    pins = rec.pin_schemas(validated)
    if stored_pins is not None:
        kept = stored_pins.where(F.col("pinned_schema_id").isNotNull()).select(
            *PARTITION, "pinned_schema_id", "pinned_offset")
        pins = pins.join(kept.select(*PARTITION), PARTITION, "left_anti").unionByName(kept)
    pins = rec.partition_facts(pins)
    accepted = validated.where(F.col("accepted"))
    conformed = rec.conform_to_pinned(accepted, pins, texts, with_json)
    if store:
        conformed = conformed.checkpoint()
    archived = (conformed.where(F.col("fits_by_name"))
                .withColumn("schema_id", F.col("pinned_schema_id")))
    none = F.lit(None).cast("string")
    rejects = (
        decoded.where(F.col("error").isNotNull())
        .select(*PARTITION, "offset", F.lit(rec.DECODE_ERROR).alias("reason"), F.col("error").alias("detail"))
        .unionByName(with_halts.where(F.col("error").isNull() & (F.col("offset") > F.col("halted_at")))
                     .select(*PARTITION, "offset", F.lit(rec.AFTER_HALT).alias("reason"), none.alias("detail")))
        .unionByName(validated.where(~F.col("accepted"))
                     .select(*PARTITION, "offset", "reason", none.alias("detail")))
        .unionByName(conformed.where(~F.coalesce(F.col("fits_by_name"), F.lit(False)))
                     .select(*PARTITION, "offset", F.lit(rec.SCHEMA_MISMATCH).alias("reason"), none.alias("detail"))))
    return Capture(decoded, with_halts, prefix, validated, pins, conformed, archived, rejects, texts)


def capture_log(log: DataFrame, registry: DataFrame, with_json: bool = False, checkpoint: bool = True) -> Capture:
    """Decode a log and plan its capture; the decoded log is checkpointed once.

    The body decode is the expensive step and every later frame reads it, so
    it is written to the session's checkpoint folder, which also cuts the
    lineage an executor loss would otherwise replay.
    """
    decoded, texts = decode_log(log, registry)
    if checkpoint:
        decoded = decoded.checkpoint()
    return plan_capture(decoded, texts, with_json)


# --------------------------------------------------------------- archives


def typed_envelopes(archived: DataFrame, texts: dict, pin_id: int) -> DataFrame:
    """Archived messages of one pin with ``value`` typed as that schema."""
    rows = archived.where(F.col("schema_id") == pin_id)
    return wire.decode_typed(rows, texts, texts[pin_id], out_col="value")


def pin_ids(archived: DataFrame) -> list[int]:
    """The distinct pinned schemas of archived rows; bounded by the registry size."""
    return sorted(r[0] for r in archived.select("schema_id").distinct().collect())


def write_native_archive(archived: DataFrame, pins: DataFrame, texts: dict, root: str,
                         batch_id: int = 0, spark: SparkSession | None = None) -> None:
    """Write ``root/topic=<t>/partition=<p>/batch=<n>/`` Avro files with the offset stored.

    Each pin's partitions are written with an explicit envelope schema, so a
    topic may hold folders of several schemas. A partition is hashed over
    several tasks by offset range, so a hot partition writes several files
    in parallel; offsets restore the order on read. Rewriting a batch id
    replaces only that batch's folders. The pins and their schemas are
    stored beside the archive in ``_pins`` and ``_schemas``.
    """
    spark = spark or archived.sparkSession
    ids = pin_ids(archived)
    for pin_id in ids:
        typed = typed_envelopes(archived, texts, pin_id)
        out = (typed.withColumn("batch", F.lit(batch_id).cast("bigint"))
               .withColumn("_range", F.floor(F.col("offset") / F.lit(RANGE_WIDTH)))
               .repartition("topic", "partition", "_range")
               .sortWithinPartitions("topic", "partition", "offset")
               .select("key", "value", "timestamp", "offset", "topic", "partition", "batch"))
        (out.write.format(AVRO).mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("avroSchema", avro.envelope_schema(texts[pin_id], with_offset=True))
         .option("compression", "snappy")
         .partitionBy("topic", "partition", "batch").save(root))
    schemas = spark.createDataFrame([(i, texts[i]) for i in ids], "schema_id int, schema_json string")
    schemas.write.mode("overwrite").parquet(f"{root}/_schemas")
    pins.select(*PARTITION, "pinned_schema_id", "pinned_offset").write.mode("overwrite").parquet(f"{root}/_pins")


NATIVE_KEY_SCHEMA = "key string, timestamp bigint, offset bigint, topic string, partition int, batch bigint"


def read_native_archive(spark: SparkSession, root: str) -> DataFrame:
    """The native archive as ``topic, partition, batch, offset, key, timestamp`` (no value)."""
    return spark.read.format(AVRO).schema(NATIVE_KEY_SCHEMA).load(root).select(
        "topic", "partition", "batch", "offset", "key", "timestamp")


def read_native_values(spark: SparkSession, root: str, schema_json: str, folders: list[str]) -> DataFrame:
    """The records of native-archive folders written under one value schema, with typed values."""
    value_type = avro.spark_type(avro.parse_schema(schema_json))
    schema = T.StructType([
        T.StructField("key", T.StringType()), T.StructField("value", value_type),
        T.StructField("timestamp", T.LongType()), T.StructField("offset", T.LongType()),
        T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
        T.StructField("batch", T.LongType())])
    return spark.read.format(AVRO).schema(schema).option("basePath", root).load(folders)


def topic_folder(root: str, topic: str) -> str:
    """The folder of one topic, escaped as Spark names it."""
    return f"{root}/topic={_escape(topic)}"


def partition_folder(root: str, topic: str, partition: int) -> str:
    """The folder of one partition in the native layout."""
    return f"{topic_folder(root, topic)}/partition={partition}"


def _escape(value: str) -> str:
    special = set('"#%\'*/:=?\\\x7f{[]^')
    return "".join(f"%{ord(c):02X}" if c in special or ord(c) < 0x20 else c for c in value)


def stage_flat_files(envelopes: DataFrame, value_schema_json: str, staging: str) -> None:
    """Write one uncompressed Avro file for each partition to a new folder, under the envelope schema."""
    out = (envelopes.repartition("topic", "partition")
           .sortWithinPartitions("topic", "partition", "offset")
           .select("key", "value", "timestamp", "topic", "partition"))
    (out.write.format(AVRO)
     .option("avroSchema", avro.envelope_schema(value_schema_json))
     .option("compression", "uncompressed")
     .partitionBy("topic", "partition").save(staging))


def publish_flat_files(spark: SparkSession, staging: str, root: str) -> None:
    """Move all staged files to ``root/<topic>-<partition>.dump`` and remove the staging folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = hpath(staging).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.globStatus(hpath(f"{staging}/*/topic=*/partition=*/*.avro")) or []:
        part_file = status.getPath()
        part_dir = part_file.getParent()
        topic = unquote(part_dir.getParent().getName()[len("topic="):])
        partition = part_dir.getName()[len("partition="):]
        target = f"{root}/{topic}-{partition}.dump"
        if not fs.rename(part_file, hpath(target)):
            raise OSError(f"can't move {part_file.toString()} to {target}")
    fs.delete(hpath(staging), True)


def write_flat_archive(spark: SparkSession, envelopes: DataFrame, value_schema_json: str, root: str) -> None:
    """Write one ``<topic>-<partition>.dump`` file per partition with only key, value, timestamp.

    Files move into place only after the write job has committed, so a failed
    job leaves no partial dump file.
    """
    staging = f"{root}/_staging-{uuid.uuid4().hex[:12]}"
    stage_flat_files(envelopes, value_schema_json, f"{staging}/all")
    publish_flat_files(spark, staging, root)


def write_flat_dump(spark: SparkSession, archived: DataFrame, texts: dict, root: str) -> DataFrame:
    """Write the flat archive of a capture: one file per partition under its pin.

    No file appears before the jobs of all schemas have succeeded.

    Returns one row per written file: ``file_name, topic, partition, records, schema_id``.
    """
    staging = f"{root}/_staging-{uuid.uuid4().hex[:12]}"
    for pin_id in pin_ids(archived):
        stage_flat_files(typed_envelopes(archived, texts, pin_id), texts[pin_id], f"{staging}/schema-{pin_id}")
    publish_flat_files(spark, staging, root)
    return (archived.groupBy(*PARTITION)
            .agg(F.count("*").alias("records"), F.first("schema_id").alias("schema_id"))
            .select(F.concat("topic", F.lit("-"), F.col("partition").cast("string"), F.lit(".dump")).alias("file_name"),
                    *PARTITION, "records", "schema_id"))


# ------------------------------------------------------------ read checks


def read_order_violations(scanned: DataFrame, order_col: str = "offset") -> DataFrame:
    """Per file, how often the read order goes against ``order_col``.

    ``scanned`` must carry ``_file``, ``_split`` (the split's start) and
    ``_seq`` (a monotonically increasing id taken straight after the scan).
    Rows are compared within each split, then splits' edges in file order,
    so no file needs to fit in one task.
    """
    w = Window.partitionBy("_file", "_split").orderBy("_seq")
    within = (scanned.withColumn("_prev", F.lag(order_col).over(w))
              .groupBy("_file", "_split")
              .agg(F.count_if(F.col(order_col) <= F.col("_prev")).alias("_bad"),
                   F.min_by(order_col, "_seq").alias("_first"), F.max_by(order_col, "_seq").alias("_last")))
    w2 = Window.partitionBy("_file").orderBy("_split")
    edges = within.withColumn("_edge_bad", (F.col("_first") <= F.lag("_last").over(w2)).cast("int"))
    return edges.groupBy("_file").agg((F.sum("_bad") + F.coalesce(F.sum("_edge_bad"), F.lit(0))).alias("violations"))


def scan_with_order(df: DataFrame) -> DataFrame:
    """Tag rows of a file scan with their file, split and read sequence."""
    return (df.withColumn("_file", F.col("_metadata.file_path"))
            .withColumn("_split", F.col("_metadata.file_block_start"))
            .withColumn("_seq", F.monotonically_increasing_id()))


# What all dump files have in common, whatever their values' schema.
FLAT_KEY_SCHEMA = "key string, timestamp bigint"


def read_flat_files(spark: SparkSession, root: str, pattern: str = "*.dump", schema: str | None = None) -> DataFrame:
    """Read flat dump files with Spark's Avro reader, numbering records in file order.

    Without ``schema`` the files must share one; with it, each file gives the
    named fields, so FLAT_KEY_SCHEMA reads any mix of files. ``position`` counts rows within
    each split in read order and adds the rows of the file's earlier splits,
    so a large file is read by many tasks and still numbered exactly.
    """
    links = link_hidden_files(spark, root)
    reader = spark.read.format(AVRO).option("pathGlobFilter", pattern).options(**links.options)
    df = (reader.schema(schema) if schema else reader).load([root, *links.paths])
    scanned = scan_with_order(df).withColumn("_file", links.true_path(F.col("_file")))
    scanned = scanned.withColumn("file_name", F.url_decode(F.replace(F.substring_index("_file", "/", -1), F.lit("+"), F.lit("%2B"))))
    w = Window.partitionBy("_file", "_split").orderBy("_seq")
    numbered = scanned.withColumn("_in_split", F.row_number().over(w) - 1)
    sizes = scanned.groupBy("_file", "_split").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    carried = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (numbered.join(carried, ["_file", "_split"])
            .withColumn("position", (F.col("_before") + F.col("_in_split")).cast("bigint"))
            .drop("_in_split", "_before", "_seq", "_split")
            .withColumnRenamed("_file", "path"))
