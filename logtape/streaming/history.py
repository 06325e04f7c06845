"""A history of keyed messages, kept up to date by a stream: what each key said, from when until when.

::

    root/data/write=<id>/bucket=<b>/*.parquet
    root/versions/<v>/*.parquet, then _SUCCESS

Keys are dealt into buckets, and a batch rewrites only the buckets of its own keys. A
version lists the folder of every bucket. Readers take the newest complete version, so
they see a batch whole or not at all, and a batch that fails or is run again does no harm.
Folders that no version names any more stay where they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtape.streaming.capture import _start

KEY = ["partition", "key"]
BUCKETS = 64
# A key's messages are put in order in pieces of so many offsets, so that a busy key is shared among tasks.
PIECE = 1 << 16
LISTING = "bucket int, folder string"


def with_ends(messages: DataFrame) -> DataFrame:
    """Add ``valid_to``: the timestamp of the next message with the same partition and key, in offset order.

    ``messages`` has ``partition, key, offset, valid_from`` and one row for each message.
    """
    cut = messages.withColumn("piece", F.floor(F.col("offset") / PIECE))
    start = F.struct("valid_from")
    later = Window.partitionBy(*KEY).orderBy("piece")
    pieces = (cut.groupBy(*KEY, "piece").agg(F.min_by(start, "offset").alias("start"))
              .select(*KEY, "piece", F.lead("start").over(later).alias("after")))
    following = F.lead(start).over(Window.partitionBy(*KEY, "piece").orderBy("offset"))
    return (cut.withColumn("following", following).join(pieces, [*KEY, "piece"])
            .withColumn("valid_to", F.coalesce("following", "after")["valid_from"]).drop("piece", "following", "after"))


def _versions(spark: SparkSession, root: str, marker: str = "/_SUCCESS") -> list[int]:
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = make(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(make(f"{root}/versions/*{marker}")) or []
    return [int((s.getPath().getParent() if marker else s.getPath()).getName()) for s in found]


def _folders(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of each bucket in the newest complete version."""
    version = max(_versions(spark, root), default=None)
    if version is None:
        return {}
    return {r.bucket: r.folder for r in spark.read.schema(LISTING).parquet(f"{root}/versions/{version}").collect()}


def merge_messages(messages: DataFrame, root: str, buckets: int = BUCKETS) -> None:
    """Take messages into the history under ``root``; those that it has already change nothing.

    ``messages`` has ``partition, offset, key, timestamp, tombstone`` and any columns of
    values. They may come in any order; those without a key are left out. ``buckets`` must
    stay the same for the life of a history.
    """
    spark = messages.sparkSession
    new = (messages.where("key is not null").withColumnRenamed("timestamp", "valid_from")
           .withColumn("bucket", F.pmod(F.xxhash64(*KEY), F.lit(buckets)).cast("int")).checkpoint())
    touched = [r.bucket for r in new.select("bucket").distinct().collect()]
    if not touched:
        return
    folders = _folders(spark, root)
    known = [folders[b] for b in touched if b in folders]
    if known:
        old = spark.read.schema(new.drop("bucket").schema).parquet(*known)
        new = new.unionByName(old.withColumn("bucket", F.pmod(F.xxhash64(*KEY), F.lit(buckets)).cast("int")))
    data = f"{root}/data/write={uuid.uuid4().hex}"
    with_ends(new.dropDuplicates(["partition", "offset"])).write.partitionBy("bucket").parquet(data)
    folders |= {b: f"{data}/bucket={b}" for b in touched}
    version = max(_versions(spark, root, marker=""), default=0) + 1
    spark.createDataFrame(list(folders.items()), LISTING).coalesce(1).write.parquet(f"{root}/versions/{version}")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """One row for each message that isn't a tombstone, with ``valid_from`` and ``valid_to``; null while it holds."""
    folders = _folders(spark, root)
    if not folders:
        raise ValueError(f"{root} holds no history yet")
    return spark.read.parquet(*folders.values()).where("not tombstone").drop("tombstone")


def history_stream(stream: DataFrame, read_messages: Callable[[DataFrame], DataFrame], root: str, checkpoint: str, available_now: bool = True):
    """Keep the history under ``root`` up to date from a raw log stream; returns the started query.

    ``read_messages`` turns each batch of the log into what :func:`merge_messages` takes.
    """
    return _start(stream, lambda batch, _: merge_messages(read_messages(batch), root), checkpoint, available_now)
