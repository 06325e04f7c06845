"""A sliced replay of a small made-up schedule."""

from logtape.streaming.replay import CHECKPOINT_FILES, clock, replay_stream


def test_slices_keep_each_partitions_order(spark, tmp_path):
    rows = [("t", p, o, o // 10 * 1000 + o % 3) for p in range(3) for o in range(60)]
    schedule = spark.createDataFrame(rows[::-1], "topic string, partition int, offset long, due_ms long").repartition(5)
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    in_order = {"group": ("topic", "partition"), "order": ("offset",)}
    assert replay_stream(spark, schedule, sink, checkpoint, 1000, slices_per_batch=2, max_batches=1, **in_order) >= 1
    replay_stream(spark, schedule, sink, checkpoint, 1000, slices_per_batch=2, **in_order)
    seen = []
    for file in sorted((tmp_path / "sink").glob("slice=*/*.parquet")):
        messages = [(r.partition, r.offset) for r in spark.read.parquet(str(file)).coalesce(1).collect()]
        assert messages == sorted(messages) and {o // 10 for _, o in messages} == {int(file.parent.name[6:])}
        seen += messages
    assert sorted(seen) == sorted((p, o) for _, p, o, _ in rows)


def test_batches_of_many_sparse_slices_go_out_as_one_folder(spark, tmp_path):
    rows = [("t", o % 3, o, o * 700) for o in range(200)]
    schedule = spark.createDataFrame(rows[::-1], "topic string, partition int, offset long, due_ms long").repartition(5)
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    options = {"slices_per_batch": 30, "group": ("topic", "partition"), "order": ("offset",), "slice_folders": False}
    replay_stream(spark, schedule, sink, checkpoint, 1000, max_batches=1, **options)
    replay_stream(spark, schedule, sink, checkpoint, 1000, **options)
    files = sorted((tmp_path / "sink").glob("batch=*/*.parquet"))
    assert [f.parent.name for f in files] == [f"batch={n}" for n in range(5)]
    sent = [r for f in files for r in spark.read.parquet(str(f)).coalesce(1).collect()]
    assert [(r.slice, r.partition, r.offset) for r in sent] == sorted((due // 1000, p, o) for _, p, o, due in rows)
    replay_stream(spark, schedule, sink, str(tmp_path / "new"), 1000, **options)
    assert spark.read.parquet(sink).count() == len(rows)


def test_only_the_replay_itself_writes_its_checkpoints_the_quick_way(spark):
    setting = "spark.sql.streaming.checkpointFileManagerClass"
    assert clock(spark).sparkSession.conf.get(setting) == CHECKPOINT_FILES
    assert spark.conf.get(setting, None) != CHECKPOINT_FILES
