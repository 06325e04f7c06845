"""Capture jobs over a tables folder: decode, check, pin and archive the log.

Each job takes a session and the folder holding ``log_records``,
``schema_registry``, ``topic_partitions`` and ``capture_state`` as Parquet
tables, and returns a DataFrame. Jobs that write archives or state write them
to a fresh folder under the session's checkpoint folder and return what they
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtape.config import table, work_dir
from logtape.functions.names import parse_dump_file_name
from logtape.operators import records as rec
from logtape.operators import wire
from logtape.plans import capture as cap
from logtape.plans import growing_archive as grow
from logtape.sources.log import distinct_messages, read_log_table
from logtape.operators.schedule import ordinal, pace
from logtape.sources.registry import registry_latest_versions

PARTITION = rec.PARTITION


def _log(spark: SparkSession, tables: str) -> DataFrame:
    return read_log_table(spark, f"{tables.rstrip('/')}/log_records.parquet")


def _registry(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "schema_registry")


def _capture(spark: SparkSession, tables: str, with_json: bool = False) -> cap.Capture:
    return cap.capture_log(_log(spark, tables), _registry(spark, tables), with_json)


def decode_records(spark: SparkSession, tables: str) -> DataFrame:
    """Decode each non-internal message's key and value against the source registry."""
    decoded, _ = cap.decode_log(_log(spark, tables), _registry(spark, tables))
    return decoded.select(*wire.DECODED_COLUMNS)


def valid_prefix_stop(spark: SparkSession, tables: str) -> DataFrame:
    """Keep each partition's messages before its first undecodable one."""
    c = _capture(spark, tables)
    return c.prefix.select(*PARTITION, "offset", "halted_at")


def valid_prefix_skip(spark: SparkSession, tables: str) -> DataFrame:
    """Drop undecodable messages one by one, halting nothing."""
    decoded, _ = cap.decode_log(_log(spark, tables), _registry(spark, tables))
    return rec.valid_prefix(decoded, "skip").select(*PARTITION, "offset")


def validate_records(spark: SparkSession, tables: str) -> DataFrame:
    """Accept valid-prefix messages with a string key and a record value; give others a reason."""
    return _capture(spark, tables).validated.select(*PARTITION, "offset", "accepted", "reason")


def pin_schemas(spark: SparkSession, tables: str) -> DataFrame:
    """Each partition's writer schema from its first usable message."""
    return _capture(spark, tables).pins


def conform_by_name(spark: SparkSession, tables: str) -> DataFrame:
    """Check accepted values against the pin, matching fields by name."""
    c = _capture(spark, tables)
    return rec.conform_result(c.conformed, "by_name").select(*PARTITION, "offset", "fits", "reason", "same_schema")


def conform_positional(spark: SparkSession, tables: str) -> DataFrame:
    """Check accepted values against the pin field by position, as a fixed-schema writer does."""
    c = _capture(spark, tables)
    out = rec.conform_result(c.conformed, "positional")
    return out.select(*PARTITION, "offset", "fits", "reason", "same_schema",
                      (F.col("fits") & F.coalesce(F.col("renamed"), F.lit(False))).alias("swapped"))


def to_envelope(spark: SparkSession, tables: str) -> DataFrame:
    """The dump envelope of each archived message, its value as Avro JSON under the pin."""
    c = _capture(spark, tables, with_json=True)
    return rec.to_envelope(c.archived)


def dump_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Every non-internal message the dump leaves out, with the first reason that applies."""
    return _capture(spark, tables).rejects.select(*cap.REJECT_COLUMNS)


def _write_dump(spark: SparkSession, tables: str, label: str):
    c = _capture(spark, tables)
    root = work_dir(spark, label)
    cap.write_native_archive(c.archived, c.pins, c.schema_texts, f"{root}/archive")
    c.rejects.select(*cap.REJECT_COLUMNS).write.mode("overwrite").parquet(f"{root}/rejects")
    return c, f"{root}/archive"


def dump_log_to_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Batch dump to the native layout; returns the archived messages read back with their pin."""
    _, archive = _write_dump(spark, tables, "dump")
    pins = spark.read.parquet(f"{archive}/_pins")
    back = cap.read_native_archive(spark, archive)
    return (back.join(pins.select(*PARTITION, F.col("pinned_schema_id").alias("schema_id")), PARTITION, "left")
            .select(*cap.ARCHIVED_COLUMNS))


def write_archive_native(spark: SparkSession, tables: str) -> DataFrame:
    """Write envelopes to ``topic=/partition=/batch=`` folders and read the archive back."""
    _, archive = _write_dump(spark, tables, "native")
    return cap.read_native_archive(spark, archive)


def archive_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Write the dump to the native layout, read it back, and compare record by record."""
    c, archive = _write_dump(spark, tables, "roundtrip")
    written = c.archived
    texts = c.schema_texts
    pins = [(r["topic"], r["partition"], r["schema_id"])
            for r in written.select(*PARTITION, "schema_id").distinct().collect()]
    compared = []
    for pin_id in sorted({p[2] for p in pins}):
        folders = [cap.partition_folder(archive, t, p) for t, p, s in pins if s == pin_id]
        back = cap.scan_with_order(cap.read_native_values(spark, archive, texts[pin_id], folders))
        order = cap.read_order_violations(back)
        back = back.join(order, "_file", "left")
        sent = cap.typed_envelopes(written, texts, pin_id).select(
            *PARTITION, "offset", F.col("key").alias("w_key"), F.col("timestamp").alias("w_ts"),
            F.to_json(F.struct(F.col("value").alias("v"))).alias("w_value"))
        got = back.select(*PARTITION, "offset", "key", "timestamp", "violations",
                          F.to_json(F.struct(F.col("value").alias("v"))).alias("r_value"))
        both = sent.join(got, [*PARTITION, "offset"], "full_outer")
        compared.append(both)
    if not compared:
        return spark.createDataFrame([], "topic string, partition int, written bigint, read bigint, "
                                         "equal boolean, in_order boolean")
    allrows = compared[0]
    for more in compared[1:]:
        allrows = allrows.unionByName(more)
    same = (F.col("w_key").eqNullSafe(F.col("key")) & F.col("w_ts").eqNullSafe(F.col("timestamp"))
            & F.col("w_value").eqNullSafe(F.col("r_value")))
    return (allrows.groupBy(*PARTITION)
            .agg(F.count("w_ts").alias("written"), F.count("timestamp").alias("read"),
                 F.bool_and(same).alias("_same"), F.max("violations").alias("_violations"))
            .select(*PARTITION, "written", "read",
                    ((F.col("read") == F.col("written")) & F.col("_same")).alias("equal"),
                    (F.coalesce(F.col("_violations"), F.lit(0)) == 0).alias("in_order")))


def dump_log_flat_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Batch dump to one ``<topic>-<partition>.dump`` file per partition; lists the files read back."""
    c = _capture(spark, tables)
    root = work_dir(spark, "flat")
    cap.write_flat_dump(spark, c.archived, c.schema_texts, root)
    counts = cap.read_flat_files(spark, root, schema=cap.FLAT_KEY_SCHEMA).groupBy("file_name").agg(F.count("*").alias("records"))
    pins = c.pins.select(*PARTITION, F.col("pinned_schema_id").alias("schema_id"))
    return (_with_destination(counts).join(pins, PARTITION, "left")
            .select("file_name", *PARTITION, "records", "schema_id"))


def _with_destination(files: DataFrame) -> DataFrame:
    """Add the topic and partition that ``file_name`` names."""
    destination = parse_dump_file_name("file_name")
    return files.withColumn("topic", destination["topic"]).withColumn("partition", destination["partition"])


def dump_then_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Dump to a flat archive, read the files back and schedule their replay."""
    c = _capture(spark, tables)
    root = work_dir(spark, "dump-replay")
    cap.write_flat_dump(spark, c.archived, c.schema_texts, root)
    records = _with_destination(cap.read_flat_files(spark, root, schema=cap.FLAT_KEY_SCHEMA))
    scheduled = pace(records, ["path"], ["position"])
    offsets = ordinal(c.archived.select(*PARTITION, "offset"), PARTITION, "offset")
    return (scheduled.join(offsets, [*PARTITION, "position"], "left")
            .select(*PARTITION, "offset", "position", "key", "gap_ms", "due_ms"))


# ---------------------------------------------------------------- resumes


def _state(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "capture_state").dropDuplicates(PARTITION)


def _resume(spark: SparkSession, tables: str) -> str:
    """Continue a stopped capture from its stored state; returns the folder of its archive."""
    root = work_dir(spark, "resume")
    grow.adopt_state(spark, root, _state(spark, tables))
    grow.capture_run(_log(spark, tables), _registry(spark, tables), root)
    return root


def resume_capture(spark: SparkSession, tables: str) -> DataFrame:
    """Archive only what a stopped capture had not, under the pins it had fixed; returns what this run archived."""
    return grow.read_records(spark, _resume(spark, tables)).select(*cap.ARCHIVED_COLUMNS)


def next_capture_state(spark: SparkSession, tables: str) -> DataFrame:
    """The state that a resumed capture has left for its next restart, per partition."""
    return grow.read_state(spark, _resume(spark, tables)).partitions.drop("read_offset")


def resume_capture_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Per partition: where a restart resumes, what is pending, its pin and whether it is halted."""
    log = rec.exclude_internal_topics(distinct_messages(_log(spark, tables)))
    state = _state(spark, tables).where(~rec.is_internal())
    keys = log.select(*PARTITION).unionByName(state.select(*PARTITION)).distinct()
    s = state.select(*PARTITION, "committed_offset", "stopped_offset", "pinned_schema_id")
    resume = F.coalesce(F.col("committed_offset"), F.lit(-1)).cast("bigint")
    counted = (log.join(s.select(*PARTITION, "committed_offset"), PARTITION, "left")
               .groupBy(*PARTITION)
               .agg(F.count_if(F.col("offset") > F.coalesce(F.col("committed_offset"), F.lit(-1))).alias("pending"),
                    F.min("offset").alias("_first")))
    joined = keys.join(s, PARTITION, "left").join(counted, PARTITION, "left")
    return joined.select(
        *PARTITION, resume.alias("resume_after"),
        F.coalesce(F.col("pending"), F.lit(0)).cast("bigint").alias("pending"),
        F.col("stopped_offset").isNotNull().alias("halted"),
        F.col("pinned_schema_id").alias("pin"),
        F.when(F.col("_first").isNotNull(), (F.col("_first") > resume + 1) & (resume >= 0)).alias("retention_gap"))


# ------------------------------------------------------------ typed topics

PROFILE_COLUMNS = ["user_id", "display_name", "email", "locale", "attrs"]


def _topic_decoded(log: DataFrame, registry: DataFrame, topic: str) -> tuple[DataFrame, dict, str]:
    """A topic's decoded messages without errors, and the reader schema for its values.

    The reader is the subject's current value schema in the source registry,
    as a consumer looks it up; older versions resolve to it by field name.
    """
    decoded, texts = cap.decode_log(log.where(F.col("topic") == topic), registry)
    latest = (registry_latest_versions(registry.where(F.col("registry") == "source"))
              .where(F.col("subject") == f"{topic}-value").first())
    if latest is None or latest["schema_id"] is None:
        raise ValueError(f"the source registry has no live value schema for {topic}")
    return decoded.where(F.col("error").isNull()), texts, texts[latest["schema_id"]]


def user_profiles(log: DataFrame, registry: DataFrame) -> DataFrame:
    """The profiles in a log as typed rows, tombstones kept as deletions."""
    decoded, texts, reader = _topic_decoded(log, registry, "user-profiles")
    typed = wire.decode_typed(decoded, texts, reader)
    return typed.where(F.col("value_bytes").isNull() | F.col("value_ok")).select(
        "partition", "offset", "timestamp", "key", F.col("value_bytes").isNull().alias("tombstone"),
        *[F.col(f"value.{c}").alias(c) for c in PROFILE_COLUMNS])


def decode_user_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """The compacted user-profiles topic as typed rows, tombstones kept as deletions."""
    return user_profiles(_log(spark, tables), _registry(spark, tables))


def decode_device_readings(spark: SparkSession, tables: str) -> DataFrame:
    """The device-readings topic as typed Reading rows; values that do not resolve are left out."""
    decoded, texts, reader = _topic_decoded(_log(spark, tables), _registry(spark, tables), "device-readings")
    rows = decoded.where(F.col("value_bytes").isNotNull())
    typed = wire.decode_typed(rows, texts, reader)
    return typed.where(F.col("value_ok")).select(
        "partition", "offset", "timestamp", "key", F.col("value_schema_id").alias("schema_id"),
        "value.device_id", "value.seq", "value.reading", "value.ok", "value.unit")


def decode_order_events(spark: SparkSession, tables: str) -> DataFrame:
    """The order-events topic as typed rows, fields matched by name across both versions."""
    decoded, texts, reader = _topic_decoded(_log(spark, tables), _registry(spark, tables), "order-events")
    rows = decoded.where(F.col("value_bytes").isNotNull())
    typed = wire.decode_typed(rows, texts, reader)
    return typed.where(F.col("value_ok")).select(
        "partition", "offset", "timestamp", "key", F.col("value_schema_id").alias("schema_id"),
        "value.order_id", "value.customer_id", "value.status", "value.amount_cents", "value.currency",
        "value.tags", "value.note")
