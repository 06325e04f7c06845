"""Histories of keyed messages, from made-up messages in any order."""

import random

import pytest

from logtape.streaming import history

SCHEMA = "partition int, offset long, key string, timestamp long, tombstone boolean, name string"


def made_up_messages():
    chance = random.Random(5)
    keys = ["a", "A", "a ", "é", "", None]
    return [(p, o, chance.choice(keys), chance.choice([None, *range(90)]), chance.random() < 0.3, f"{p}/{o}") for p in range(3) for o in range(0, 120, 2)]


def expected(messages):
    rows, following = {}, {}
    for partition, offset, key, timestamp, tombstone, name in sorted(messages, key=lambda m: m[:2], reverse=True):
        if key is not None:
            if not tombstone:
                rows[partition, offset] = (key, timestamp, following.get((partition, key)), name)
            following[partition, key] = timestamp
    return rows


@pytest.mark.parametrize("batches", [1, 3])
def test_any_order_and_split_give_the_same_history(spark, tmp_path, monkeypatch, batches):
    monkeypatch.setattr(history, "PIECE", 16)
    messages = made_up_messages()
    mixed = messages + messages[:40]
    random.Random(batches).shuffle(mixed)
    root = str(tmp_path)
    for n in range(batches):
        history.merge_messages(spark.createDataFrame(mixed[n::batches], SCHEMA), root, buckets=4)
    found = history.read_history(spark, root).select("partition", "offset", "key", "valid_from", "valid_to", "name").collect()
    assert len(found) == len(expected(messages)) and {(r[0], r[1]): tuple(r)[2:] for r in found} == expected(messages)


def test_readers_see_whole_batches_only(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(ValueError):
        history.read_history(spark, root)
    history.merge_messages(spark.createDataFrame([(0, 1, "a", 5, False, "x")], SCHEMA), root)
    history.merge_messages(spark.createDataFrame([], SCHEMA), root)
    history.merge_messages(spark.createDataFrame([(0, 2, "a", 7, True, None)], SCHEMA), root)
    assert [(r.valid_from, r.valid_to) for r in history.read_history(spark, root).collect()] == [(5, 7)]
    (tmp_path / "versions/2/_SUCCESS").unlink()  # as if the last batch had failed while it wrote its version
    assert [(r.valid_from, r.valid_to) for r in history.read_history(spark, root).collect()] == [(5, None)]
    history.merge_messages(spark.createDataFrame([(0, 2, "a", 7, True, None)], SCHEMA), root)
    assert [(r.valid_from, r.valid_to) for r in history.read_history(spark, root).collect()] == [(5, 7)]
