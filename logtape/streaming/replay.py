"""Paced replay as a stream of time slices.

The messages are first written once, by one distributed job, to a folder for each
micro-batch. A ``rate-micro-batch`` source then acts as the clock: micro-batch ``n``
moves the messages of its slices to the sink, all files and partitions of a slice
together and each slice after the one before. A message can be seen in the sink from
that moment on. A move takes no time that depends on the number of messages, so a
replay of thousands of slices needs no job for each.

By default only slices that hold messages count, so a long quiet stretch (or a
file whose clock jumps by years) costs no empty micro-batches;
``skip_empty=False`` steps through every slice instead, which is what a replay at
the recorded wall-clock pace needs. A retried batch does not send twice, and a
restart continues with the next batch id the checkpoint holds.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# A slice with more messages than this is written as several files.
FILE_ROWS = 500_000
# Writes checkpoints through Hadoop's FileSystem. Spark's default way more than doubles the time of a small micro-batch on local disks.
CHECKPOINT_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def with_slices(schedule: DataFrame, slice_ms: int) -> DataFrame:
    return schedule.withColumn("slice", F.floor(F.col("due_ms") / F.lit(slice_ms)).cast("bigint"))


def with_batches(sliced: DataFrame, slices_per_batch: int, skip_empty: bool) -> DataFrame:
    """Attach the micro-batch id that releases each message, and the number of files that its slice needs.

    With ``skip_empty`` the non-empty slices are numbered densely in time
    order and batch ``n`` takes numbers ``n*k`` to ``n*k + k - 1``. The
    numbering runs over the distinct slices only, so it grows with the time
    span and not with the row count.
    """
    k = F.lit(slices_per_batch)
    place = F.row_number().over(Window.orderBy("slice")) - 1 if skip_empty else F.col("slice")
    slices = sliced.groupBy("slice").agg(F.ceil(F.count("*") / F.lit(FILE_ROWS)).alias("files"))
    return sliced.join(slices.withColumn("batch", F.floor(place / k).cast("bigint")), "slice")


def stage_batches(batches: DataFrame, folder: str, columns: list[str], group: tuple[str, ...], order: tuple[str, ...]) -> int | None:
    """Write messages to folders by ``columns``, sorted by slice, group and order; returns the last batch, if there is any."""
    seen = Observation()
    share = F.when(F.col("files") > 1, F.struct("slice", F.pmod(F.xxhash64(*(group or ["due_ms"])), "files")))
    (batches.observe(seen, F.max("batch").alias("last")).withColumn("files", share).repartition("batch", "files")
     .sortWithinPartitions("batch", "slice", *group, *order).drop("files").write.partitionBy(*columns).parquet(folder))
    return seen.get["last"]


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a staged folder into the sink; one that the sink holds already, from an earlier try, is written anew."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path(target)):
        spark.read.parquet(source).write.mode("overwrite").parquet(target)
    elif not (fs.mkdirs(path(target).getParent()) and fs.rename(path(source), path(target))):
        raise OSError(f"can't move {source} to {target}")


def release_batch(spark: SparkSession, folder: str, batch: int, sink: str, slice_folders: bool) -> None:
    """Send a batch's messages, if it has any: its folder as a whole, or those of its slices in time order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    staged = path(f"{folder}/batch={batch}")
    fs = staged.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(staged):
        return
    if not slice_folders:
        return move_folder(spark, f"{folder}/batch={batch}", f"{sink}/batch={batch}")
    names = [status.getPath().getName() for status in fs.listStatus(staged)]
    for name in sorted(names, key=lambda n: int(n.removeprefix("slice="))):
        move_folder(spark, f"{folder}/batch={batch}/{name}", f"{sink}/{name}")


def clock(spark: SparkSession) -> DataFrame:
    """A stream of one row for each micro-batch, in a session of its own, as the way to write checkpoints is set for this query only."""
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.checkpointFileManagerClass", CHECKPOINT_FILES)
    return session.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()


def replay_stream(spark: SparkSession, schedule: DataFrame, sink: str, checkpoint: str, slice_ms: int,
                  slices_per_batch: int = 1, interval: str = "0 seconds", max_batches: int | None = None,
                  skip_empty: bool = True, group: tuple[str, ...] = (), order: tuple[str, ...] = (),
                  slice_folders: bool = True) -> int:
    """Release a schedule slice by slice into a sink table; returns the batches run.

    ``schedule`` needs ``due_ms``. Within a slice, messages that are equal in the columns
    ``group`` (a topic partition) go out in ``order``, and a busy slice is shared out among
    files by ``group``. The sink has a folder for each slice; where slices hold few messages,
    ``slice_folders=False`` saves most of the time with one folder for each micro-batch, whose
    files have ``slice`` as a column and are sorted by it.
    Micro-batch ``n`` releases the ``n``-th group of ``k = slices_per_batch``
    slices (non-empty ones only unless ``skip_empty`` is false); with
    ``k = 1``, ``skip_empty=False`` and ``interval`` equal to the slice
    length the replay runs at the recorded pace, for as long as that takes. The
    query stops once the last slice is out, or after ``max_batches`` (to model a
    stop).
    """
    folder = f"{sink.rstrip('/')}-staged-{uuid.uuid4().hex[:12]}"  # beside the sink, as files can't be moved to another file system
    batches = with_batches(with_slices(schedule, slice_ms), slices_per_batch, skip_empty)
    last = stage_batches(batches, folder, ["batch", "slice"] if slice_folders else ["batch"], group, order)
    done = {"batches": 0, "finished": last is None}

    def release(_: DataFrame, batch_id: int) -> None:
        release_batch(spark, folder, batch_id, sink, slice_folders)
        done["batches"] += not done["finished"]  # the clock may tick once more before it is stopped
        if batch_id >= last:
            done["finished"] = True

    if done["finished"]:
        return 0
    query = (clock(spark).writeStream.foreachBatch(release).option("checkpointLocation", checkpoint)
             .trigger(processingTime=interval).start())
    try:
        while not done["finished"] and (max_batches is None or done["batches"] < max_batches):
            if query.exception() is not None:
                raise query.exception()
            time.sleep(0.01)
    finally:
        query.stop()
    return done["batches"]
