from pyspark.sql import functions as F

from logtape.functions import names


def test_dump_file_name_and_parse_round_trip(spark):
    rows = [("orders", 0), ("a-b-c", 12), ("", 3), ("t.dump", 2147483647)]
    df = spark.createDataFrame(rows, "topic string, partition int")
    out = (df.withColumn("name", names.dump_file_name("topic", "partition"))
           .withColumn("back", names.parse_dump_file_name("name"))
           .collect())
    for r in out:
        assert r["name"] == f"{r['topic']}-{r['partition']}.dump"
        assert (r["back"]["topic"], r["back"]["partition"]) == (r["topic"], r["partition"])


def test_is_dump_file_and_parse_odd_names(spark):
    cases = {
        "orders-7.dump": ("orders", 7),
        "orders-007.dump": ("orders", 7),
        "a-b-2.dump": ("a-b", 2),
        "-5.dump": ("", 5),
        "orders-7.DUMP": None,
        "orders-7.dump.tmp": None,
        "orders-x.dump": None,
        "orders7.dump": None,
        "orders-99999999999.dump": None,
        "orders-2147483648.dump": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "name string")
    got = {r["name"]: r for r in df.select(
        "name", names.is_dump_file("name").alias("ok"),
        names.parse_dump_file_name("name").alias("p")).collect()}
    for name, want in cases.items():
        r = got[name]
        if want is None:
            assert r["p"] is None, name
        else:
            assert r["ok"], name
            assert (r["p"]["topic"], r["p"]["partition"]) == want
    assert got[None]["ok"] is False and got[None]["p"] is None
    assert got["orders-99999999999.dump"]["ok"] is True


def test_base_name(spark):
    df = spark.createDataFrame([("/a/b/c-1.dump",), ("plain",), ("/dir/",)], "path string")
    got = [r[0] for r in df.select(names.base_name(F.col("path"))).collect()]
    assert got == ["c-1.dump", "plain", ""]
