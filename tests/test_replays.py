"""Replays of small made-up archives, with bytes, ids and counts worked out by hand or by plain Python."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dump_files import BAD, BASE, dump, entry, listing, long, record_schema, text
from logtape.operators.schedule import latest_so_far, line_up
from logtape.plans import sending
from logtape.sources.archive import read_archive
from test_capture_chain import KEY, SCHEMAS, frame

NUMBER = record_schema(("n", "long"))
TAGS = record_schema(("n", ["null", "double"]), ("tags", {"type": "map", "values": "string"}))
REGISTRY = "registry string, subject string, version int, schema_id int, schema_json string, deleted boolean"


def numbers(*ns, key="k", timestamp=0):
    return [entry(key, long(n), timestamp) for n in ns]


def records(archive):
    return sorted((r.path[len(BASE):], r.position, r.key, r.timestamp) for r in archive.records.collect())


def test_files_are_read_up_to_what_cannot_be_read(spark):
    good = numbers(1, 2, timestamp=-1)
    whole = dump(NUMBER, good, numbers(3, key="ü"))
    archive = read_archive(listing(spark, {
        "c/.hidden-1.dump": whole, "c/_a-0.dump": dump(NUMBER, good, codec="deflate"), "c/b-0.dump": dump(NUMBER, good, codec="bzip2"),
        "c/odd-0.dump": dump(NUMBER, good, codec="lzx"), "c/bad-0.dump": dump(NUMBER, good, [*good, BAD, *good], good),
        "c/cut-0.dump": whole[:-1], "c/none-0.dump": dump(NUMBER), "c/empty-0.dump": b"", "c/junk-0.dump": b"junk", "c/notes.txt": whole,
    }), BASE)
    pair = [(0, "k", -1), (1, "k", -1)]
    expected = {".hidden-1": [*pair, (2, "ü", 0)], "_a-0": pair, "b-0": pair, "bad-0": [*pair, (2, "k", -1), (3, "k", -1)], "cut-0": pair}
    assert records(archive) == sorted((f"c/{name}.dump", *row) for name, rows in expected.items() for row in rows)
    states = {r.path[len(BASE) + 2:-5]: (r.state, r.records) for r in archive.files.collect()}
    assert states == {".hidden-1": ("ok", 3), "_a-0": ("ok", 2), "b-0": ("ok", 2), "odd-0": ("unsupported_codec", 0), "bad-0": ("bad_record", 4),
                      "cut-0": ("truncated", 2), "none-0": ("header_only", 0), "empty-0": ("empty", 0), "junk-0": ("not_container", 0)}


def test_sent_messages_carry_the_ids_of_the_target(spark, tmp_path):
    spaced = json.dumps(NUMBER, indent=2)
    target = spark.createDataFrame([("target", "a-value", 3, 7, spaced, False), ("target", "a-value", 4, 9, '"long"', True),
                                    ("target", "b-key", 1, 300, '"string"', True)], REGISTRY)
    tagged = entry("é" * 70, long(0) + long(2) + text("z") + text("1") + text("a") + text("2") + b"\x00")
    archive = read_archive(listing(spark, {"c/a-0.dump": dump(NUMBER, numbers(5, 6)), "c/b-2.dump": dump(TAGS, [tagged])}), BASE, "value_body")
    sending.send(archive.records, archive.schemas(), target, str(tmp_path), "path", "position")
    registered = {(r.subject, r.version, r.schema_id, r.reused) for r in spark.read.parquet(f"{tmp_path}/registered").collect()}
    assert registered == {("a-key", 1, 300, True), ("b-key", 2, 300, True), ("b-value", 1, 301, False)}
    found = [tuple(map(bytes, r)) for r in spark.read.parquet(f"{tmp_path}/sink").orderBy("topic", "value").select("key", "value").collect()]
    key = b"\x00\x00\x00\x01\x2c"  # id 300
    assert found == [(key + b"\x02k", b"\x00\x00\x00\x00\x07\x0a"), (key + b"\x02k", b"\x00\x00\x00\x00\x07\x0c"),
                     (key + b"\x98\x02" + "é".encode() * 70, b"\x00\x00\x00\x01\x2d" + b"\x00\x04\x02z\x021\x02a\x022\x00")]


@pytest.fixture(scope="module")
def replayed(spark):
    """An archive and what was taken of the target, with random losses, repeats and foreign messages."""
    chance = random.Random(3)
    sent, received, states = {}, {}, {}
    for place in range(8):
        pool = [(chance.choice("xyz"), chance.randrange(4)) for _ in range(60)]
        sent[f"c/t-{place}.dump"] = pool
        arrived = [m for m in pool if chance.random() < 0.8] + chance.choices(pool, k=5) + [("f", 1)] * (place % 3)
        chance.shuffle(arrived)
        received[f"c/t-{place}.dump"] = arrived
    sent["c/t-007.dump"] = [("x", 1)] * 3  # goes to the same partition as another file
    del received["c/t-0.dump"]

    def files(messages, base, ending=()):
        made = {name: dump(NUMBER, [entry(k, long(n), i) for i, (k, n) in enumerate(rows)], *([[e] for e in ending] if name == "c/t-1.dump" else []))
                for name, rows in messages.items()}
        return read_archive(listing(spark, made, base), base, "value_digest", "value_body")

    return sent, received, files(sent, BASE), files(received, "/taken/", [BAD])


def by_partition(messages):
    counts = {}
    for name, rows in messages.items():
        counts.setdefault(int(name[4:-5]), Counter()).update(rows)
    return counts


def test_values_are_equal_whatever_the_order_of_their_maps(spark):
    nan = long(1) + b"\x00\x00\x00\x00\x00\x00\xf8\x7f"
    one, other = text("a") + text("1"), text("b") + text("2")
    bodies = [nan + long(2) + one + other + b"\x00", nan + long(1) + other + long(1) + one + b"\x00", nan + long(1) + one + b"\x00"]
    archive = read_archive(listing(spark, {"c/t-0.dump": dump(TAGS, [entry("k", body) for body in bodies])}), BASE, "value_digest")
    first, second, third = [bytes(r.value_digest) for r in archive.records.orderBy("position").collect()]
    assert first == second != third


def test_a_value_is_written_under_its_partitions_schema(spark):
    from logtape.operators import wire
    rows = spark.createDataFrame([(frame(2, b"\x06"), 2, 3), (frame(3, b"\x06\x02\x02x"), 3, 2)], "value binary, written int, pin int")
    bodies = rows.select(wire.body_under_pin(SCHEMAS)("value", "written", "pin").alias("b")).collect()
    assert [bytes(r.b) for r in bodies] == [b"\x06\x00", b"\x06"]


def test_running_values_over_many_ranges_and_tasks(spark):
    chance = random.Random(5)
    rows = [("hot" if i % 3 else f"g{i % 5}", i, chance.randrange(1000)) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, i long, timestamp long").repartition(7)
    top, place, expected = {}, Counter(), set()
    for g, i, t in rows:
        top[g] = max(top.get(g, 0), t)
        expected.add((g, i, top[g]))
    assert {(r.g, r.i, r.latest) for r in latest_so_far(df, ["g"], "i", range_width=50).collect()} == expected
    expected = set()
    for g, i, t in sorted(rows, key=lambda r: (r[2], r[1])):
        expected.add((i, place[g]))
        place[g] += 1
    assert {(r.i, r.place) for r in line_up(df, ["g"], ["timestamp", "i"]).collect()} == expected
    assert line_up(df.limit(0), ["g"], ["i"]).count() == 0
