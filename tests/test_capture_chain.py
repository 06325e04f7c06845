"""The capture chain on a small made-up log, with message bytes written out by hand."""

import json

import pytest

from logtape.plans import capture as cap
from logtape.sources.log import RAW_LOG_SCHEMA


def record(*fields):
    return json.dumps({"type": "record", "name": "R", "fields": list(fields)})


NUMBER = {"name": "n", "type": "long"}
NOTE = {"name": "note", "type": ["null", "string"], "default": None}
SCHEMAS = {1: '"string"', 2: record(NUMBER), 3: record(NUMBER, NOTE)}


def frame(schema_id, body):
    return b"\x00" + schema_id.to_bytes(4, "big") + body


KEY = frame(1, b"\x02a")
MESSAGES = [
    ("t", 0, 0, KEY, frame(2, b"\x0a")),  # n = 5: pins schema 2
    ("t", 0, 1, KEY, None),
    ("t", 0, 2, KEY, frame(3, b"\x0e\x02\x02x")),  # n = 7, note = "x", which schema 2 lacks
    ("t", 0, 3, KEY, b"\x01broken"),
    ("t", 0, 4, KEY, frame(2, b"\x0a")),
    ("t", 1, 0, KEY, frame(1, b"\x02a")),
    ("t", 1, 1, None, frame(3, b"\x0a\x00")),  # pins schema 3 although its key is missing
    ("t", 1, 2, KEY, frame(2, b"\x0a")),
    ("t", 1, 2, KEY, frame(2, b"\x0a")),  # delivered twice
    ("_internal", 0, 0, KEY, frame(2, b"\x0a")),
]


@pytest.fixture(scope="module")
def capture(spark):
    log = spark.createDataFrame([(t, p, o, 1000 + o, 0, k, v) for t, p, o, k, v in MESSAGES], RAW_LOG_SCHEMA)
    registry = spark.createDataFrame([("source", f"s{i}", 1, i, text, False) for i, text in SCHEMAS.items()],
                                     "registry string, subject string, version int, schema_id int, schema_json string, deleted boolean")
    return cap.capture_log(log, registry)


def test_each_message_is_archived_or_rejected_once(capture):
    archived = sorted((r.topic, r.partition, r.offset, r.key, r.schema_id) for r in capture.archived.collect())
    assert archived == [("t", 0, 0, "a", 2), ("t", 0, 2, "a", 2), ("t", 1, 2, "a", 3)]
    rejects = sorted((r.topic, r.partition, r.offset, r.reason, r.detail) for r in capture.rejects.collect())
    assert rejects == [("t", 0, 1, "null_value", None), ("t", 0, 3, "decode_error", "bad_magic"), ("t", 0, 4, "after_halt", None),
                       ("t", 1, 0, "value_not_record", None), ("t", 1, 1, "null_key", None)]


def test_pins_come_from_the_first_usable_message(capture):
    assert sorted(tuple(r) for r in capture.pins.select("topic", "partition", "pinned_schema_id", "pinned_offset").collect()) == [
        ("t", 0, 2, 0), ("t", 1, 3, 1)]


def test_the_log_is_not_shuffled_by_partition(capture):
    plan = capture.conformed._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_flat_files_of_several_schemas_are_read_back(spark, capture, tmp_path):
    root = str(tmp_path / "dump")
    cap.write_flat_dump(spark, capture.archived, capture.schema_texts, root)
    back = cap.read_flat_files(spark, root, schema=cap.FLAT_KEY_SCHEMA)
    assert sorted((r.file_name, r.position, r.key, r.timestamp) for r in back.collect()) == [
        ("t-0.dump", 0, "a", 1000), ("t-0.dump", 1, "a", 1002), ("t-1.dump", 0, "a", 1002)]
    values = cap.read_flat_files(spark, root, "t-0.dump")
    assert [r.value.n for r in values.orderBy("position").collect()] == [5, 7]
