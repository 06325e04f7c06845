"""Row-level operators of the capture path: filters, checks, pins and envelopes.

Each takes and returns a DataFrame. Per-partition facts (the first bad offset,
the pinned schema) are aggregated to one row per partition and joined back,
so no step ever needs a whole partition in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtape.operators import wire

PARTITION = ["topic", "partition"]

VALUE_NOT_RECORD = "value_not_record"
KEY_NOT_STRING = "key_not_string"
NULL_VALUE = "null_value"
NULL_KEY = "null_key"
SCHEMA_MISMATCH = "schema_mismatch"
DECODE_ERROR = "decode_error"
AFTER_HALT = "after_halt"

# Facts about more topic partitions than this aren't broadcast.
MAX_SENT_PARTITIONS = 200_000


def partition_facts(facts: DataFrame) -> DataFrame:
    """Store facts of one row for each topic partition, ready to be joined to the log.

    They are sent to all tasks, so that the log's payloads stay where they are
    and a hot partition stays spread. Beyond MAX_SENT_PARTITIONS the join is
    left to a shuffle.
    """
    facts = facts.checkpoint()
    return F.broadcast(facts) if facts.count() <= MAX_SENT_PARTITIONS else facts


def is_internal(topic: Column | str = "topic") -> Column:
    """A topic is internal when its first character is '_' (a literal, not a wildcard)."""
    t = F.col(topic) if isinstance(topic, str) else topic
    return t.startswith("_")


def exclude_internal_topics(df: DataFrame) -> DataFrame:
    """Drop the rows of internal topics; every other row is kept unchanged."""
    return df.where(~is_internal("topic"))


def halt_offsets(decoded: DataFrame) -> DataFrame:
    """Per partition, the smallest offset whose message has an error (``halted_at``)."""
    return (decoded.where(F.col("error").isNotNull())
            .groupBy(*PARTITION).agg(F.min("offset").alias("halted_at")))


def valid_prefix(decoded: DataFrame, on_error: str = "stop") -> DataFrame:
    """Keep the messages a reader gets before its partition halts.

    ``stop`` keeps the offsets below each partition's first error and adds
    ``halted_at`` (null for a partition without errors); ``skip`` drops only
    the bad messages themselves.
    """
    if on_error == "skip":
        return decoded.where(F.col("error").isNull())
    if on_error != "stop":
        raise ValueError("on_error is 'stop' or 'skip'")
    joined = decoded.join(partition_facts(halt_offsets(decoded)), PARTITION, "left")
    return joined.where(F.col("halted_at").isNull() | (F.col("offset") < F.col("halted_at")))


def reject_reason(value_present: Column, value_type: Column, key_present: Column, key_type: Column) -> Column:
    """The first check a message fails, in the order the dump writer applies them."""
    return (F.when(value_present & (value_type != "record"), F.lit(VALUE_NOT_RECORD))
            .when(key_present & (key_type != "string"), F.lit(KEY_NOT_STRING))
            .when(~value_present, F.lit(NULL_VALUE))
            .when(~key_present, F.lit(NULL_KEY)))


def validate_records(decoded: DataFrame) -> DataFrame:
    """Accept a message only when its key is a string and its value a record.

    Adds ``reason`` (null when accepted) and ``accepted``.
    """
    reason = reject_reason(F.col("value_bytes").isNotNull(), F.col("value_type"),
                           F.col("key_bytes").isNotNull(), F.col("key_type"))
    return decoded.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def pin_schemas(validated: DataFrame) -> DataFrame:
    """Each partition's writer schema, fixed by its first usable message.

    Usable messages are the accepted ones and those rejected only for a null
    key, which still opens the dump file. The aggregate combines map-side, so
    a hot partition costs no more than a cold one.
    """
    usable = validated.where(F.col("accepted") | (F.col("reason") == NULL_KEY))
    return (usable.groupBy(*PARTITION)
            .agg(F.min_by("value_schema_id", "offset").alias("pinned_schema_id"),
                 F.min("offset").alias("pinned_offset")))


def conform_to_pinned(accepted: DataFrame, pins: DataFrame, schema_texts: dict[int, str],
                      with_json: bool = False) -> DataFrame:
    """Check accepted values against their partition's pin under both matching rules.

    Adds ``pinned_schema_id``, ``same_schema``, ``fits_by_name``,
    ``fits_positional``, ``renamed`` and, with ``with_json``, ``value_json``:
    the value resolved by name to the pin in the Avro JSON encoding.
    """
    joined = accepted.join(pins.select(*PARTITION, "pinned_schema_id"), PARTITION, "inner")
    udf = wire.conform_udf(schema_texts, with_json)
    checked = joined.withColumn("_c", udf(F.col("value_bytes"), F.col("value_schema_id"), F.col("pinned_schema_id")))
    return (checked.withColumn("same_schema", F.col("value_schema_id") == F.col("pinned_schema_id"))
            .withColumn("fits_by_name", F.col("_c.fits_by_name"))
            .withColumn("fits_positional", F.col("_c.fits_positional"))
            .withColumn("renamed", F.col("_c.renamed"))
            .withColumn("value_json", F.col("_c.value_json"))
            .drop("_c"))


def conform_result(conformed: DataFrame, mode: str = "by_name") -> DataFrame:
    """``fits`` and ``reason`` for one matching rule (``by_name`` or ``positional``)."""
    fits = F.col("fits_by_name") if mode == "by_name" else F.col("fits_positional")
    return (conformed.withColumn("fits", F.coalesce(fits, F.lit(False)))
            .withColumn("reason", F.when(~F.col("fits"), F.lit(SCHEMA_MISMATCH))))


def to_envelope(archived: DataFrame) -> DataFrame:
    """The dump envelope of each archived message: key, value under the pin, timestamp."""
    return archived.select(*PARTITION, "offset", "key", "timestamp",
                           F.col("pinned_schema_id").alias("value_schema_id"), "value_json")


def to_replay_records(records: DataFrame) -> DataFrame:
    """Outgoing messages bound to the file name's topic and partition; no timestamp.

    The receiving broker stamps messages itself, so the recorded time is
    dropped on purpose; ``position`` keeps the file's order.
    """
    return records.select("path", "position", "topic", "partition", "key", "value_json")
