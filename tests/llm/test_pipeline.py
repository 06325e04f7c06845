import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_hash string, log_weight string, shard_key int"
WORDS = [a + b + c for a in "bdfgkl" for b in "aeiou" for c in "mnprst"]


def story(seed, words=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture
def tables(spark, tmp_path):
    """Made-up tables: stories, a near copy, an exact copy, a leaked item, spam, odd rows and columns named like the stages' own."""
    item = story(9999, 30)
    texts = {i: story(i) for i in range(400)}
    texts |= {i: story(i) + " spamword offer" for i in range(400, 440)}
    texts |= {500: texts[1] + " end", 501: texts[2], 502: story(502) + " " + item + " " + story(503), 504: None, 505: ""}
    docs = [(i, text, "en", "big" if i % 3 else f"s{i % 5}", len(text or ""), "mine", "own", i % 7) for i, text in texts.items()]
    docs.append((None, story(600), None, None, None, None, None, None))
    spark.createDataFrame(docs + docs[:1], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 400), 0) for i in range(0, 440, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def ids(df):
    return {r.doc_id for r in df.select("doc_id").distinct().collect()}


def test_each_stage_decides_on_what_it_gets(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    good = corpus_pipeline.good_documents(spark, docs, tables)
    single = corpus_pipeline.single_documents(spark, docs, tables)
    clean = corpus_pipeline.unleaked_documents(spark, docs, tables)
    assert good.columns == single.columns == clean.columns == docs.columns
    assert not ids(good) & set(range(400, 440)) and len(ids(good)) > 380
    kept = ids(single)
    assert len({1, 500} & kept) == len({2, 501} & kept) == 1 and kept | {1, 2, 500, 501} == ids(docs)
    assert ids(docs) - ids(clean) == {502}
    mixed = corpus_pipeline.mixed_documents(spark, docs, tables)
    assert mixed.columns == docs.columns and mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 6
    sharded = corpus_pipeline.sharded_documents(spark, docs, tables)
    assert sharded.count() == docs.count() and sharded.select("shard", "slot").distinct().count() == docs.count()


def test_whole_run(spark, tables):
    found = corpus_pipeline.run(spark, tables)
    kept = ids(found)
    assert not kept & {*range(400, 440), 502} and len({1, 500} & kept) <= 1 and len(kept) > 200
    assert {r.row_hash for r in found.select("row_hash").distinct().collect()} <= {"mine", None}
    assert found.select("shard", "slot").distinct().count() == found.count()


def test_empty_documents(spark, tables, tmp_path):
    spark.read.parquet(f"{tables}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{tmp_path}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
