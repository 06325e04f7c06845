"""Dump files of topics with odd, made-up names survive being written and read back."""

from logtape.plans import capture as cap
from logtape.sources.archive import read_archive, read_archive_listing
from test_capture_chain import SCHEMAS

TOPICS = [".hidden", "..", "a b", "télé", "50%+20%", "visible.x", "plain-1"]


def test_every_topic_is_read_back(spark, tmp_path):
    root = f"file:{tmp_path}/dumps/capture-1"
    rows = [(topic, 3, offset, f"{topic} {offset}", (offset,), offset) for topic in TOPICS for offset in range(2)]
    envelopes = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key string, value struct<n: bigint>, timestamp bigint")
    cap.write_flat_archive(spark, envelopes, SCHEMAS[2], root)
    expected = sorted((f"{topic}-3.dump", offset, key, value[0]) for topic, _, offset, key, value, _ in rows)
    found = cap.read_flat_files(spark, root).collect()
    assert sorted((r.file_name, r.position, r.key, r.value.n) for r in found) == expected
    base = f"file:{tmp_path}/dumps/"
    records = read_archive(read_archive_listing(spark, base), base).records.collect()
    assert sorted((r.topic, r.partition, r.position, r.key) for r in records) == sorted((t, 3, o, k) for t, _, o, k, _, _ in rows)
