"""Streaming capture: land or archive a log as it arrives, exactly once.

Both jobs run as ``foreachBatch`` queries with a checkpoint. A topic partition
delivers its messages in offset order, so the last offset of each is all that a batch
has to know of earlier ones: what lies at or below it is a repeated delivery, or a
batch that is run again after a failure. The cost of a batch doesn't grow with the log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtape.operators import records as rec
from logtape.plans import capture as cap
from logtape.plans import growing_archive as grow
from logtape.sources.log import MESSAGE_ID, RAW_COLUMNS, distinct_messages

PARTITION = rec.PARTITION
REACHED = "topic string, partition int, read_offset bigint"


def _start(stream: DataFrame, batch_job: Callable, checkpoint: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(batch_job).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _reached_before(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """Each partition's last offset before a batch, as the latest earlier batch stored it."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = make(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = [int(s.getPath().getParent().getName().split("=")[1]) for s in fs.globStatus(make(f"{folder}/batch=*/_SUCCESS")) or []]
    earlier = [n for n in done if n < batch_id]
    if not earlier:
        return spark.createDataFrame([], REACHED)
    return spark.read.schema(REACHED).parquet(f"{folder}/batch={max(earlier)}")


def land_log_stream(stream: DataFrame, folder: str, checkpoint: str, available_now: bool = True):
    """Land a raw log stream as a table with one row per message.

    Returns the started query; rows land in ``folder/messages/batch=<n>``. A batch that is
    run again replaces its own rows.
    """
    spark = stream.sparkSession

    def land(batch: DataFrame, batch_id: int) -> None:
        reached = _reached_before(spark, f"{folder}/reached", batch_id).checkpoint()
        target = f"{folder}/messages/batch={batch_id}"
        distinct_messages(grow.new_messages(batch.select(*RAW_COLUMNS), reached)).write.mode("overwrite").parquet(target)
        latest = spark.read.schema(batch.select(*RAW_COLUMNS).schema).parquet(target).select(*PARTITION, F.col("offset").alias("read_offset"))
        (latest.unionByName(reached).groupBy(*PARTITION).agg(F.max("read_offset").alias("read_offset"))
         .write.mode("overwrite").parquet(f"{folder}/reached/batch={batch_id}"))

    return _start(stream, land, checkpoint, available_now)


def landed(spark: SparkSession, folder: str) -> DataFrame:
    """The messages that a stream has landed so far."""
    return spark.read.parquet(f"{folder}/messages").select(*RAW_COLUMNS)


def capture_stream(stream: DataFrame, registry: Callable[[], DataFrame], root: str, checkpoint: str,
                   available_now: bool = True, identity: list[str] = MESSAGE_ID):
    """Keep capturing a raw log stream into the archive under ``root``; returns the started query.

    Every micro-batch is a run of :func:`logtape.plans.growing_archive.capture_run`, so pins
    and halts last, and batch captures may continue the same archive. ``registry`` is
    called for each batch and gives the schemas registered by then.
    """
    def capture(batch: DataFrame, batch_id: int) -> None:
        grow.capture_run(batch.select(*RAW_COLUMNS), registry(), root, identity)

    return _start(stream, capture, checkpoint, available_now)


def captured(spark: SparkSession, root: str) -> DataFrame:
    """The archive a streaming capture wrote, with each row's pinned schema."""
    return grow.read_records(spark, root).select(*cap.ARCHIVED_COLUMNS)
