"""The raw log: Kafka-shaped messages read as a batch or a stream.

A Kafka topic read through Spark's connector has the columns ``topic,
partition, offset, timestamp, key, value``. A table with the same columns
stands in for it, and the same code takes either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.LongType(), True),
    T.StructField("timestamp_type", T.IntegerType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

RAW_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]
MESSAGE_ID = ["topic", "partition", "offset"]


def read_log_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a log table under the fixed raw-log schema."""
    return spark.read.schema(RAW_LOG_SCHEMA).parquet(path)


def read_log_kafka(spark: SparkSession, servers: str, pattern: str = "[^_].*", streaming: bool = False) -> DataFrame:
    """Read a Kafka cluster from the earliest offsets where Spark's connector is installed.

    ``subscribePattern`` keeps internal topics out, as the connector pushes no
    filters down. Offsets are never committed back.
    """
    reader = spark.readStream if streaming else spark.read
    df = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
          .option("subscribePattern", pattern).option("startingOffsets", "earliest").load())
    return df.select("topic", "partition", "offset",
                     (F.unix_micros(F.col("timestamp")) // 1000).alias("timestamp"),
                     F.col("timestampType").alias("timestamp_type"), "key", "value")


def distinct_messages(log: DataFrame, identity: list[str] = MESSAGE_ID) -> DataFrame:
    """One row per (topic, partition, offset): repeated deliveries count once.

    Repeated deliveries are equal in every column, so keeping any one row per
    message id is exact, and hashing on the full id spreads a hot partition.
    ``identity`` names other columns for logs whose offsets aren't unique.
    """
    return log.dropDuplicates(identity)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The log as raw messages, each once, all topics included."""
    return distinct_messages(read_log_table(spark, path)).select(*RAW_COLUMNS)


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log folder as a stream from its earliest file, under the raw-log schema."""
    reader = spark.readStream.schema(RAW_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
