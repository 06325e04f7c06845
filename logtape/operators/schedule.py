"""Replay pacing as window jobs: the wait before each record and its send time.

Per group (a file, or a topic partition) in log order the wait is
``max(0, timestamp - previous timestamp)``, zero for the first record, and the
due time is the running sum of waits. The previous record counts even when it
is late, so timestamps 1000, 5000, 2000, 6000 are due at 0, 4000, 4000, 8000.

A hot partition must not become one window task, so the order column is cut
into fixed-width ranges. Windows run within a range, and each range adds the
total carried from the ranges before it, including the wait at its boundary.
This gives the same result as one window over the whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtape.operators.records import partition_facts

# Rows of one group in one range are at most this many, as offsets and
# positions never repeat within a group.
RANGE_WIDTH = 1 << 20


def pace(df: DataFrame, group: list[str], order: list[str], ts: str = "timestamp",
         range_width: int = RANGE_WIDTH) -> DataFrame:
    """Add ``prev_timestamp``, ``gap_ms`` and ``due_ms`` per group in ``order``."""
    keys = group + ["_range"]
    ranged = df.withColumn("_range", F.floor(F.col(order[0]) / F.lit(range_width)).cast("bigint"))
    w_in = Window.partitionBy(*keys).orderBy(*order)
    inner = (ranged.withColumn("_prev_in", F.lag(ts).over(w_in))
             .withColumn("_gap_in", F.greatest(F.col(ts) - F.col("_prev_in"), F.lit(0)))
             .withColumn("_cum_in", F.sum(F.coalesce("_gap_in", F.lit(0)))
                         .over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    seq = F.struct(*order)
    ranges = (inner.groupBy(*keys)
              .agg(F.min_by(ts, seq).alias("_first_ts"), F.max_by(ts, seq).alias("_last_ts"),
                   F.sum(F.coalesce("_gap_in", F.lit(0))).alias("_inner_sum")))
    w_r = Window.partitionBy(*group).orderBy("_range")
    carried = (ranges.withColumn("_prev_last", F.lag("_last_ts").over(w_r))
               .withColumn("_boundary", F.greatest(F.col("_first_ts") - F.col("_prev_last"), F.lit(0)))
               .withColumn("_total", F.coalesce("_boundary", F.lit(0)) + F.col("_inner_sum"))
               .withColumn("_carry", F.coalesce(F.sum("_total").over(
                   w_r.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select(*keys, "_prev_last", "_boundary", "_carry"))
    joined = inner.join(carried, keys, "left")
    first_in_range = F.col("_prev_in").isNull()
    return (joined
            .withColumn("prev_timestamp", F.when(first_in_range, F.col("_prev_last")).otherwise(F.col("_prev_in")))
            .withColumn("gap_ms", F.when(first_in_range, F.coalesce("_boundary", F.lit(0)))
                        .otherwise(F.col("_gap_in")).cast("bigint"))
            .withColumn("due_ms", (F.col("_carry") + F.coalesce("_boundary", F.lit(0)) + F.col("_cum_in")).cast("bigint"))
            .drop("_range", "_prev_in", "_gap_in", "_cum_in", "_prev_last", "_boundary", "_carry"))


def record_gaps(records: DataFrame) -> DataFrame:
    """Each archived record's wait since the previous record of its file."""
    return pace(records, ["path"], ["position"]).select("path", "position", "timestamp", "gap_ms")


def replay_schedule(records: DataFrame) -> DataFrame:
    """When each archived record is sent, from the start of its file's replay."""
    return pace(records, ["path"], ["position"])


def log_schedule(log: DataFrame) -> DataFrame:
    """The replay schedule of a log, per topic partition by offset then timestamp."""
    return pace(log, ["topic", "partition"], ["offset", "timestamp"])


def ordinal(df: DataFrame, group: list[str], order: str, out: str = "position",
            range_width: int = RANGE_WIDTH) -> DataFrame:
    """Add the 0-based rank of each row by ``order`` within its group.

    Ranks are counted within fixed-width ranges of ``order`` and shifted by the
    rows of earlier ranges, so a hot group is ranked by many tasks.
    """
    keys = group + ["_range"]
    ranged = df.withColumn("_range", F.floor(F.col(order) / F.lit(range_width)).cast("bigint"))
    inner = ranged.withColumn("_rank_in", F.row_number().over(Window.partitionBy(*keys).orderBy(order)) - 1)
    sizes = ranged.groupBy(*keys).agg(F.count("*").alias("_n"))
    w = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    return (inner.join(carried, keys, "left")
            .withColumn(out, (F.col("_before") + F.col("_rank_in")).cast("bigint"))
            .drop("_range", "_rank_in", "_before"))


def latest_so_far(df: DataFrame, group: list[str], order: str, ts: str = "timestamp", out: str = "latest",
                  range_width: int = RANGE_WIDTH) -> DataFrame:
    """Add the largest ``ts`` of each row and those before it in its group.

    As in :func:`pace`, windows run within ranges of ``order``, and each range starts from
    the largest value of those before it.
    """
    keys = group + ["_range"]
    ranged = df.withColumn("_range", F.floor(F.col(order) / F.lit(range_width)).cast("bigint"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy(*keys).agg(F.max(ts).alias("_top")).withColumn("_before", F.max("_top").over(earlier)).drop("_top")
    within = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranged.withColumn(out, F.max(ts).over(within)).join(carried, keys)
            .withColumn(out, F.greatest(out, "_before")).drop("_range", "_before"))


def line_up(df: DataFrame, group: list[str], order: list[str], out: str = "place") -> DataFrame:
    """Number the rows of each group from 0 in ``order``, without gaps; group columns hold no nulls.

    Rows are sorted over all tasks and numbered where they lie, and each stretch of a group
    adds the rows of its earlier stretches. A group may span any number of tasks.
    """
    laid = (df.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
            .withColumn("_stretch", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    earlier = Window.partitionBy(*group).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (laid.groupBy(*group, "_stretch").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
                 .select(*group, "_stretch", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")))
    return (laid.join(partition_facts(stretches), [*group, "_stretch"])
            .withColumn(out, F.col("_at") + F.col("_shift")).drop("_stretch", "_at", "_shift"))
