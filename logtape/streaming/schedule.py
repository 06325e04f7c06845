"""Incremental replay schedule: pacing carried across micro-batches.

Each group (a file or a topic partition) keeps one small state row: the last
order key, timestamp and due time it has seen. A micro-batch sorts the group's
new rows (across all their Arrow chunks), measures the first gap from the
stored timestamp and continues the running sum, so the result equals the
batch schedule whatever the batch boundaries. Rows must arrive in order per
group from one micro-batch to the next, as a log partition does.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logtape.config import ship_package

STATE = T.StructType([
    T.StructField("last_order", T.LongType()),
    T.StructField("last_timestamp", T.LongType()),
    T.StructField("due_ms", T.LongType()),
])


def schedule_stream(stream: DataFrame, group: list[str], order: list[str], ts: str = "timestamp") -> DataFrame:
    """Add ``gap_ms`` and ``due_ms`` to a stream with per-group state (no timeout needed)."""
    ship_package(stream.sparkSession)
    keep = group + order + ([ts] if ts not in order else [])
    fields = [stream.schema[c] for c in keep]
    out_schema = T.StructType(fields + [T.StructField("gap_ms", T.LongType()), T.StructField("due_ms", T.LongType())])

    def pace(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(chunks), ignore_index=True)
        rows = rows.sort_values(order, kind="mergesort")
        if state.exists:
            _, last_ts, due = state.get
        else:
            last_ts, due = None, 0
        stamps = rows[ts].astype("int64").tolist()
        gaps, dues = [], []
        for t in stamps:
            gap = 0 if last_ts is None else max(0, t - last_ts)
            due += gap
            gaps.append(gap)
            dues.append(due)
            last_ts = t
        state.update((int(rows[order[0]].iloc[-1]), int(last_ts), int(due)))
        out = rows[keep].copy()
        out["gap_ms"] = gaps
        out["due_ms"] = dues
        yield out

    return stream.select(*keep).groupBy(*group).applyInPandasWithState(
        pace, out_schema, STATE, "append", GroupStateTimeout.NoTimeout)
