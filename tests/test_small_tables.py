"""Jobs over a small made-up log and archive, with results worked out by hand."""

import json

import pytest

from dump_files import dump, entry, listing, long, record_schema, text
from logtape.plans import capture_jobs, log_reports, replay_jobs
from logtape.plans.replay_jobs import ARCHIVE_BASE
from logtape.sources.log import RAW_LOG_SCHEMA, read_log_stream
from test_capture_chain import KEY, MESSAGES, SCHEMAS, frame

FLAG = record_schema(("on", "boolean"), ("note", ["null", "string"]), ("raw", "bytes"), ("more", {"type": "map", "values": "int"}), name="Flag")
FLAGGED = [("u", 2, 90, KEY, frame(4, b"\x01" + long(1) + text('"é"') + long(2) + b"\x00\xff" + b"\x00")),
           ("u", 2, 7, KEY, frame(4, b"\x00" + long(0) + long(0) + long(1) + text("k") + long(-3) + b"\x00"))]
ALL = MESSAGES + FLAGGED


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    log = spark.createDataFrame([(t, p, o, 1000 + o, 0, k, v) for t, p, o, k, v in ALL], RAW_LOG_SCHEMA)
    log.write.parquet(f"{folder}/log_records.parquet")
    texts = SCHEMAS | {4: json.dumps(FLAG)}
    spark.createDataFrame([("source", f"s{i}", 1, i, schema, False, None) for i, schema in texts.items()],
                          "registry string, subject string, version int, schema_id int, schema_json string, deleted boolean, registered_at timestamp"
                          ).write.parquet(f"{folder}/schema_registry.parquet")
    number = record_schema(("n", "long"))
    files = {"capture-1/a-b-3.dump": dump(number, [entry("k", long(5), 70), entry("é", long(-1), 60)]), "capture-1/_x-0.dump": dump(number),
             "capture-1/.DUMP": b"", "capture-1/a-0.dump.bak": b"", "capture-1/sub/a-0.dump": dump(number), "capture-1/a-2147483648.dump": b"",
             "capture-2/a-007.dump": b"junk"}
    listing(spark, files, ARCHIVE_BASE).write.parquet(f"{folder}/archive_files.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_partitions_of_the_log(spark, tables):
    assert rows(log_reports.list_partitions(spark, tables), "topic", "partition", "records", "first_offset", "last_offset") == [
        ("_internal", 0, 1, 0, 0), ("t", 0, 5, 0, 4), ("t", 1, 3, 0, 2), ("u", 2, 2, 7, 90)]


def test_each_message_is_read_once(spark, tables, tmp_path):
    expected = sorted({(t, p, o, 1000 + o, k, v) for t, p, o, k, v in ALL}, key=str)
    columns = ["topic", "partition", "offset", "timestamp", "key", "value"]
    as_bytes = lambda found: sorted(((*r[:4], *(None if x is None else bytes(x) for x in r[4:])) for r in found), key=str)
    assert as_bytes(rows(log_reports.read_log(spark, tables), *columns)) == expected
    query = (read_log_stream(spark, f"{tables}/log_records.parquet", 1).writeStream.trigger(availableNow=True)
             .option("checkpointLocation", f"{tmp_path}/progress").start(f"{tmp_path}/landed"))
    query.awaitTermination()
    landed = as_bytes(rows(spark.read.parquet(f"{tmp_path}/landed"), *columns))
    assert len(landed) == len(ALL) and sorted(set(landed), key=str) == expected


def test_each_partition_is_laid_out_in_one_task_by_offset(spark, tables):
    found = log_reports.route_by_partition(spark, tables).collect()
    assert len(found) == 10
    for partition in {r.partition for r in found}:
        own = sorted((r for r in found if r.partition == partition), key=lambda r: r.seq)
        assert len({r.task for r in own}) == 1
        assert [r.offset for r in own] == {0: [0, 1, 2, 3, 4], 1: [0, 1, 2], 2: [7, 90]}[partition]


def test_envelopes_hold_values_as_avro_json(spark, tables):
    found = {(r.topic, r.partition, r.offset): r for r in capture_jobs.to_envelope(spark, tables).collect()}
    assert {place: (r.key, r.timestamp, r.value_schema_id, json.loads(r.value_json)) for place, r in found.items()} == {
        ("t", 0, 0): ("a", 1000, 2, {"n": 5}), ("t", 0, 2): ("a", 1002, 2, {"n": 7}), ("t", 1, 2): ("a", 1002, 3, {"n": 5, "note": None}),
        ("u", 2, 7): ("a", 1007, 4, {"on": False, "note": None, "raw": "", "more": {"k": -3}}),
        ("u", 2, 90): ("a", 1090, 4, {"on": True, "note": {"string": '"é"'}, "raw": "\x00ÿ", "more": {}})}


def test_names_decide_what_is_replayed(spark, tables):
    root = f"{ARCHIVE_BASE}capture-1/"
    assert rows(replay_jobs.archive_manifest(spark, tables), "root", "name", "topic", "partition", "status") == sorted([
        (root, "a-b-3.dump", "a-b", 3, "dump"), (root, "_x-0.dump", "_x", 0, "dump"), (root, ".DUMP", None, None, "ignored"),
        (root, "a-0.dump.bak", None, None, "ignored"), (root, "sub/a-0.dump", None, None, "ignored"),
        (root, "a-2147483648.dump", None, None, "ignored"), (f"{ARCHIVE_BASE}capture-2/", "a-007.dump", "a", 7, "dump")], key=str)


def test_outgoing_messages_go_where_the_name_says_without_their_time(spark, tables):
    found = replay_jobs.to_replay_records(spark, tables)
    assert "timestamp" not in found.columns
    path = f"{ARCHIVE_BASE}capture-1/a-b-3.dump"
    assert rows(found, "path", "position", "topic", "partition", "key", "value_json") == [
        (path, 0, "a-b", 3, "k", '{"n":5}'), (path, 1, "a-b", 3, "é", '{"n":-1}')]


def test_fields_matched_by_position_need_equal_types(spark, tmp_path):
    plain, optional, renamed = (json.dumps(record_schema(f, name="R")) for f in (("s", "string"), ("s", ["null", "string"]), ("other", "string")))
    registry = [("source", f"s{i}", 1, i, schema, False, None) for i, schema in {1: '"string"', 2: plain, 3: optional, 4: renamed}.items()]
    spark.createDataFrame(registry, "registry string, subject string, version int, schema_id int, schema_json string, deleted boolean, registered_at timestamp"
                          ).write.parquet(f"{tmp_path}/schema_registry.parquet")
    values = [frame(2, text("a")), frame(3, long(1) + text("b")), frame(4, text("c"))]
    spark.createDataFrame([("t", 0, i, 0, 0, KEY, v) for i, v in enumerate(values)], RAW_LOG_SCHEMA).write.parquet(f"{tmp_path}/log_records.parquet")
    assert rows(capture_jobs.conform_positional(spark, str(tmp_path)), "offset", "fits") == [(0, True), (1, False), (2, True)]
