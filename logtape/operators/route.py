"""Laying out a log so each topic partition is one task in offset order.

A Kafka partition is the unit of order: one writer appends a dump file and one
producer sends a file's records. ``route_by_partition`` gives Spark the same
layout with one shuffle; there is no order between partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def route_by_partition(df: DataFrame, num_tasks: int | None = None, order: str = "offset") -> DataFrame:
    """Hash rows to tasks by (topic, partition) and sort each task by partition and offset.

    Adds ``task`` (the Spark partition handling the row) and ``seq`` (the row's
    0-based place within that task), which rise with offset inside a partition.
    """
    parts = df.repartition(num_tasks, "topic", "partition") if num_tasks else df.repartition("topic", "partition")
    ordered = parts.sortWithinPartitions("topic", "partition", order)
    task = F.spark_partition_id()
    return (ordered.withColumn("task", task)
            .withColumn("seq", F.monotonically_increasing_id() - (task.cast("bigint") * F.lit(1 << 33))))
