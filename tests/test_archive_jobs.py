"""Typed tables, pseudonymised copies and lag reports, from small made-up inputs."""

import random
from datetime import datetime, timedelta

from dump_files import  long, text
from logtape.plans.log_reports import capture_lag
from logtape.sources.archive import read_archive

NAN = b"\x00\x00\x00\x00\x00\x00\xf8\x7f"
ONE = b"\x00\x00\x00\x00\x00\x00\xf0\x3f"


def test_lag_lasts_since_the_last_report_without_one(spark):
    chance, start = random.Random(1), datetime(2026, 3, 1)
    rows, expected = [], {}
    for partition in range(20):
        since = None
        lags = []
        for batch in range(0, 60, 3):
            committed, end = 100 + batch, chance.choice([None, 0, 101 + batch, 102 + batch, 150 + batch])
            rows.append(("t", partition, batch, committed, end, start + timedelta(minutes=batch)))
            if end is None:
                continue
            lags.append(max(end - 1 - committed, 0))
            since = (since or rows[-1][5]) if lags[-1] else None
            expected[partition] = (committed, end, lags[-1], since, max(lags))
    rows.append(("none", 0, 1, 1, None, start))
    chance.shuffle(rows)
    progress = spark.createDataFrame(rows + rows[:50], "topic string, partition int, batch_id long, committed_offset long, log_end_offset long, committed_at timestamp")
    assert {r.partition: tuple(r)[2:] for r in capture_lag(progress).collect()} == expected
