"""Sending messages to a target: register their schemas, encode them in the wire frame and write them to its log.

Every replay ends here. Its messages have ``topic, partition, key`` and ``value_body``, the
value in Avro binary, and name their value's schema by ``schema_key``. A table ``schemas``
holds the text of each such schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtape.operators import wire
from logtape.operators.records import partition_facts
from logtape.sources.registry import schema_info

STRING = '"string"'


def used_schemas(values: DataFrame) -> DataFrame:
    """The subjects and schemas of messages, from each topic's value schemas (``topic, schema_json``).

    Schemas are equal when their parsed JSON is; ``normalized`` has one form for each.
    """
    keys = values.select(F.concat("topic", F.lit("-key")).alias("subject"), F.lit(STRING).alias("schema_json"))
    used = keys.unionByName(values.select(F.concat("topic", F.lit("-value")).alias("subject"), "schema_json")).distinct()
    info = schema_info("schema_json")
    return (used.withColumn("normalized", info["normalized"]).withColumn("compact", info["compact"])
            .dropDuplicates(["subject", "normalized"]))


def registrations(used: DataFrame, target: DataFrame) -> DataFrame:
    """New registrations for the schemas a target subject does not hold yet.

    An equal schema anywhere in the target (soft-deleted included) keeps its
    id; other schemas get new ids above the target's highest, one per distinct
    schema. Versions go above the subject's highest, deleted ones included.
    """
    norm = target.withColumn("normalized", schema_info("schema_json")["normalized"])
    held = norm.where(~F.col("deleted")).select("subject", "normalized").distinct()
    missing = used.join(held, ["subject", "normalized"], "left_anti")
    known_ids = norm.groupBy("normalized").agg(F.min("schema_id").alias("known_id"))
    top_id = norm.agg(F.coalesce(F.max("schema_id"), F.lit(0)).alias("top_id"))
    top_version = norm.groupBy("subject").agg(F.max("version").alias("top_version"))
    with_known = missing.join(known_ids, "normalized", "left")
    fresh = (with_known.where(F.col("known_id").isNull()).select("normalized").distinct()
             .withColumn("_n", F.row_number().over(Window.orderBy("normalized")))
             .crossJoin(F.broadcast(top_id))
             .select("normalized", (F.col("top_id") + F.col("_n")).cast("int").alias("new_id")))
    versioned = (with_known.join(fresh, "normalized", "left").join(top_version, "subject", "left")
                 .withColumn("_k", F.row_number().over(Window.partitionBy("subject").orderBy("compact"))))
    return versioned.select(
        "subject", F.col("compact").alias("schema_json"),
        (F.coalesce(F.col("top_version"), F.lit(0)) + F.col("_k")).cast("int").alias("version"),
        F.coalesce("known_id", "new_id").cast("int").alias("schema_id"),
        F.col("known_id").isNotNull().alias("reused"),
        "normalized")


def target_ids(used: DataFrame, target: DataFrame, registered: DataFrame) -> DataFrame:
    """The id each (subject, schema) has in the target: that of a held version, else of its new registration."""
    norm = target.withColumn("normalized", schema_info("schema_json")["normalized"])
    held = norm.where(~F.col("deleted")).groupBy("subject", "normalized").agg(F.max_by("schema_id", "version").alias("schema_id"))
    ids = held.unionByName(registered.select("subject", "normalized", "schema_id"))
    return used.join(ids, ["subject", "normalized"]).select("subject", "normalized", "schema_id")


def encode(messages: DataFrame, schemas: DataFrame, target: DataFrame, registered_to: str | None = None) -> DataFrame:
    """Add keys and values in the wire frame under target ids: ``key_frame, value_frame, value_schema_id``.

    Schemas that the target lacks are registered first; ``registered_to`` stores these
    registrations.
    """
    values = messages.select("topic", "schema_key").distinct().join(F.broadcast(schemas), "schema_key").checkpoint()
    used = used_schemas(values.select("topic", "schema_json")).checkpoint()
    registered = registrations(used, target).checkpoint()
    if registered_to:
        registered.drop("normalized").write.parquet(registered_to)
    ids = target_ids(used, target, registered)
    of_keys = ids.where(F.col("normalized") == STRING).select(F.expr("left(subject, length(subject) - 4)").alias("topic"),
                                                              F.col("schema_id").alias("key_schema_id"), "subject")
    of_keys = of_keys.where("endswith(subject, '-key')").drop("subject")
    of_values = (values.withColumn("normalized", schema_info("schema_json")["normalized"]).withColumn("subject", F.concat("topic", F.lit("-value")))
                 .join(ids, ["subject", "normalized"]).select("topic", "schema_key", F.col("schema_id").alias("value_schema_id")))
    return (messages.join(partition_facts(of_values.join(of_keys, "topic")), ["topic", "schema_key"])
            .withColumn("key_frame", wire.frame(F.col("key_schema_id"), wire.encode_string(F.col("key"))))
            .withColumn("value_frame", wire.frame(F.col("value_schema_id"), F.col("value_body"))))


def write_sink(encoded: DataFrame, sink: str, *order: str) -> None:
    """Write encoded messages to a Kafka-shaped table, each partition's in ``order``.

    Consecutive files hold consecutive stretches, so a busy partition is written by
    several tasks. No timestamps are written: the target stamps messages itself.
    """
    place = ["topic", "partition", *order]
    (encoded.repartitionByRange(*place).sortWithinPartitions(*place)
     .select("topic", "partition", F.col("key_frame").alias("key"), F.col("value_frame").alias("value"))
     .write.mode("errorifexists").parquet(sink))


def send(messages: DataFrame, schemas: DataFrame, target: DataFrame, root: str, *order: str) -> DataFrame:
    """Register missing schemas in ``root/registered`` and write all messages to ``root/sink``; returns them encoded."""
    encoded = encode(messages, schemas, target, f"{root}/registered").checkpoint()
    write_sink(encoded, f"{root}/sink", *order)
    return encoded


def publish_kafka(encoded: DataFrame, servers: str) -> None:
    """Send messages with Spark's Kafka sink where the connector is installed.

    ``partition`` is given, so the broker does not rehash the key, and no
    timestamp column is sent, so the broker stamps each message itself.
    """
    (encoded.select("topic", "partition", F.col("key_frame").alias("key"), F.col("value_frame").alias("value")).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).save())
