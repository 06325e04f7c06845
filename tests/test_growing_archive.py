"""Repeated captures into one archive, on a small made-up log with message bytes written out by hand."""

import pytest

from logtape.plans import capture as cap
from logtape.sources.log import RAW_LOG_SCHEMA, read_log_stream
from logtape.streaming.capture import capture_stream, captured, land_log_stream, landed
from test_capture_chain import KEY, MESSAGES, SCHEMAS, frame

TOPIC = "a+b/ü=%2"


def log_of(spark, messages):
    return spark.createDataFrame([(t, p, o, 1000 + o, 0, k, v) for t, p, o, k, v in messages], RAW_LOG_SCHEMA)


def registry_of(spark, schemas=SCHEMAS):
    return spark.createDataFrame([("source", f"s{i}", 1, i, text, False) for i, text in schemas.items()],
                                 "registry string, subject string, version int, schema_id int, schema_json string, deleted boolean")


def rows(df):
    return sorted((r.topic, r.partition, r.offset, r.key, r.timestamp, r.schema_id) for r in df.collect())


def rejected(df):
    return sorted((r.topic, r.partition, r.offset, r.reason) for r in df.collect())


@pytest.fixture(scope="module")
def messages():
    more = [(TOPIC, 7, o, KEY, frame(2, bytes([2 * o]))) for o in range(6)]
    return MESSAGES + more


@pytest.fixture(scope="module")
def whole(spark, messages):
    return cap.capture_log(log_of(spark, messages), registry_of(spark))


def test_a_stream_archives_what_a_single_dump_does(spark, tmp_path, messages, whole):
    place = str(tmp_path)
    for name, chosen in ("a", [m for m in messages if m[2] < 4]), ("b", [m for m in messages if m[2] > 1]):
        log_of(spark, chosen).coalesce(1).write.parquet(f"{place}/log/{name}")
        stream = read_log_stream(spark, f"{place}/log/*", 1)
        capture_stream(stream, lambda: registry_of(spark), f"{place}/out", f"{place}/check").awaitTermination()
    assert sorted(map(tuple, captured(spark, f"{place}/out").select("topic", "partition", "offset", "key", "timestamp", "schema_id").collect())) \
        == rows(whole.archived)
    land_log_stream(read_log_stream(spark, f"{place}/log/*", 1), f"{place}/landed", f"{place}/landing").awaitTermination()
    assert sorted(tuple(r)[:3] for r in landed(spark, f"{place}/landed").collect()) == sorted({m[:3] for m in messages})
