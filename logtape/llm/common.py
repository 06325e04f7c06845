"""Helpers that the corpus operators share: stored steps and distributed running totals."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtape.config import work_dir

# A run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store a step in the cluster's checkpoint folder, where a lost executor can't take it along."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(work_dir(df.sparkSession, "checkpoints"))
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """Have a table of at most so many rows sent to all executors; a larger one is joined by a shuffle."""
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= rows else df


def hashed_order(*columns: str | Column) -> Column:
    """A fixed pseudo-random place for each row, from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def running_total(df: DataFrame, group: str, order: str, amount: str, rows: int, prefix_bits: int = 0) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over a group's rows that come earlier in ``order``.

    A window over a whole group would put it into one task. Here the top bits of
    ``order`` cut each group into pieces of about the square root of ``rows``;
    the pieces' sums are added up first, then each piece's rows. ``order`` is a
    long from 0 to 2^63 - 1 whose bits after the first ``prefix_bits`` are
    evenly spread, and ``group`` has no nulls.
    """
    bits = min(62, prefix_bits + math.ceil(math.log2(max(rows, 2)) / 2))
    cut = df.withColumn("_piece", F.shiftright(order, 63 - bits))
    earlier = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (cut.groupBy(group, "_piece").agg(F.sum(amount).alias("_sum"))
              .select(group, "_piece", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(group, "_piece").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (cut.join(pieces, [group, "_piece"])
            .withColumn("before", F.col("_start") + F.sum(amount).over(inside) - F.col(amount))
            .drop("_piece", "_start"))


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a numeric column without nulls, k from 1 to the row count.

    Quantile sketches narrow the values down to a range of few rows, of which
    only the wanted one is sorted out; no task holds more than such a range.
    """
    low, high, above = -math.inf, math.inf, 0
    while True:
        rest = df.where((F.col(column) > low) & (F.col(column) <= high))
        n = rest.count()
        if n <= 10_000:
            return rest.orderBy(F.desc(column)).limit(k - above).agg(F.min(column)).first()[0]
        share = 1 - (k - above) / n
        cuts = rest.approxQuantile(column, [max(0.0, share - 0.02), min(1.0, share + 0.02)], 0.005)
        over = rest.where(F.col(column) > cuts[1]).count()
        reach = rest.where(F.col(column) > cuts[0]).count()
        if over < k - above <= reach:
            if reach - over == n:
                return cuts[1]
            low, high, above = cuts[0], cuts[1], above + over
        elif k - above <= over:
            low, above = cuts[1], above
        else:
            high, above = cuts[0], above + reach
        if low == high:
            return high
