import pytest
from pyspark.sql import functions as F

from logtape.llm.quality import resample


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_most_bad_documents_go_and_good_ones_stay(spark, data_dir, size):
    """The classifier sees four fifths of the good labels and no bad ones; it is judged by all others."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{size}/{name}.parquet") for name in ("documents", "labels"))
    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    good = F.expr("quality = 1 and toxic = 0")
    seen = good & (F.crc32(F.col("doc_id").cast("string")) % 5 > 0)
    kept = resample(docs, labels.where(seen)).select("doc_id", F.lit(1).alias("kept"))
    unseen = labels.where(~seen).join(docs.select("doc_id"), "doc_id").join(kept, "doc_id", "left")
    found = unseen.groupBy(good.alias("good")).agg((F.count("kept") / F.count("*")).alias("kept")).collect()
    shares = {r.good: r.kept for r in found}
    assert shares[True] > 0.93 and shares[False] < 0.35
