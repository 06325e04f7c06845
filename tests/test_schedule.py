import random

from logtape.operators import schedule


def brute_force(rows):
    """Per group in order: wait = max(0, ts - previous ts), due = running sum."""
    out = {}
    by_group = {}
    for g, o, ts in rows:
        by_group.setdefault(g, []).append((o, ts))
    for g, items in by_group.items():
        prev, due = None, 0
        for o, ts in sorted(items):
            gap = 0 if prev is None else max(0, ts - prev)
            due += gap
            out[(g, o)] = (prev, gap, due)
            prev = ts
    return out


def _check(spark, rows, range_width):
    df = spark.createDataFrame(rows, "path string, position long, timestamp long")
    got = schedule.pace(df, ["path"], ["position"], range_width=range_width).collect()
    want = brute_force(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r["prev_timestamp"], r["gap_ms"], r["due_ms"]) == want[(r["path"], r["position"])]


def test_late_records_count_as_previous(spark):
    rows = [("f", i, ts) for i, ts in enumerate([1000, 5000, 2000, 6000])]
    df = spark.createDataFrame(rows, "path string, position long, timestamp long")
    got = sorted((r["position"], r["due_ms"]) for r in schedule.pace(df, ["path"], ["position"]).collect())
    assert [d for _, d in got] == [0, 4000, 4000, 8000]


def test_ranges_match_one_window(spark):
    rng = random.Random(7)
    rows = []
    for g in ["a", "b", "hot"]:
        n = 400 if g == "hot" else 40
        ts, pos = 10_000, 0
        for _ in range(n):
            ts += rng.randint(-300, 900)
            pos += rng.choice([1, 1, 2, 15])
            rows.append((g, pos, ts))
    # small ranges force many boundaries, including empty ranges between rows
    _check(spark, rows, range_width=7)
    _check(spark, rows, range_width=1 << 20)


def test_ordinal_is_dense_rank_across_ranges(spark):
    rows = [("g", o, 0) for o in [5, 1, 90, 33, 34, 2, 1000]] + [("h", 4, 0)]
    df = spark.createDataFrame(rows, "path string, offset long, timestamp long")
    got = {(r["path"], r["offset"]): r["position"]
           for r in schedule.ordinal(df, ["path"], "offset", range_width=10).collect()}
    assert [got[("g", o)] for o in [1, 2, 5, 33, 34, 90, 1000]] == list(range(7))
    assert got[("h", 4)] == 0
