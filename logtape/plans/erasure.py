"""Erase users from dump archives: their records go, and everything else stays as it is."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtape.config import AVRO, table, work_dir
from logtape.functions import avro, container
from logtape.operators import wire
from logtape.operators.records import partition_facts
from logtape.plans.archive_jobs import PROFILES, stage_dump_files
from logtape.plans.replay_jobs import ARCHIVE_BASE
from logtape.sources import archive as arc

RECORD = ["path", "position"]
# The text field of a value that names its user.
USER_FIELD = "user_id"


@contextmanager
def passing_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """The name of a new folder that is removed afterwards, whether the work in it succeeds or not."""
    folder = f"{parent.rstrip('/')}/_passing-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def replace_files(spark: SparkSession, moves: dict[str, str]) -> None:
    """Move each file to its target in one step, so that readers find the old file or the new one, but never none."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    overwrite[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    for source, target in moves.items():
        target = hadoop.Path(target)
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        target.getFileSystem(conf).mkdirs(target.getParent())
        hadoop.FileContext.getFileContext(target.toUri(), conf).rename(hadoop.Path(source), target, overwrite)


def typed_records(archive: arc.Archive, schema_key: int, text: str) -> DataFrame:
    """The records of one schema with their values typed, and ``user``: what the value's user field says."""
    typed = wire.decode_typed(archive.records.where(F.col("schema_key") == schema_key), {schema_key: text}, text,
                              "value_body", "schema_key", framed=False)
    kind = typed.schema["value"].dataType
    named = isinstance(kind, T.StructType) and USER_FIELD in kind.names and kind[USER_FIELD].dataType == T.StringType()
    return typed.withColumn("user", F.col("value")[USER_FIELD] if named else F.lit(None).cast("string"))


def stage_remaining(typed: DataFrame, erased: DataFrame, changed: DataFrame, base: str, text: str, staging: str, schema_key: int) -> None:
    """Write the changed files of one schema without their erased records, and a file without records for those that lose all."""
    rest = (typed.join(changed.select("path"), "path", "left_semi").join(erased, RECORD, "left_anti")
            .withColumn("entry", F.substring("path", F.lit(len(base) + 1), F.length("path"))))
    stage_dump_files(rest, text, f"{staging}/full/schema={schema_key}")
    (typed.select("key", "value", "timestamp").limit(0).coalesce(1).write.format(AVRO)
     .option("avroSchema", avro.envelope_schema(text)).option("compression", "uncompressed").save(f"{staging}/none/schema={schema_key}"))


def staged_files(spark: SparkSession, staging: str) -> tuple[dict[str, str], dict[int, str]]:
    """Where the new file of each entry lies, and for each schema a file without records."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(staging).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = lambda pattern: [status.getPath() for status in fs.globStatus(hadoop.Path(f"{staging}/{pattern}")) or []]
    full = {unquote(p.getParent().getName()[len("entry="):]): p.toString() for p in found("full/schema=*/entry=*/*.avro")}
    return full, {int(p.getParent().getName()[len("schema="):]): p.toString() for p in found("none/schema=*/*.avro")}


def copy_file(spark: SparkSession, source: str, target: str) -> str:
    """Copy a small file."""
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    fs = hadoop.Path(source).getFileSystem(conf)
    hadoop.FileUtil.copy(fs, hadoop.Path(source), fs, hadoop.Path(target), False, conf)
    return target


def erase_users(files: DataFrame, users: DataFrame, base: str, root: str, report: str) -> DataFrame:
    """Erase all records whose key, or whose value's text field ``user_id``, equals a listed user.

    ``files`` lists an archive under ``base``, and ``users`` has one column of texts, which are compared exactly; null
    equals nobody. Files that lose records are written anew to their names under ``root``. With ``root`` equal to ``base`` that
    replaces them, each in one step once all new files are written and counted, so a failure leaves every file readable,
    old or new, and a repeated run does what is left. Other files aren't touched. A file that loses all records
    stays as one without records.

    Stores two tables under ``report``: ``files``, which is returned, with ``path, topic, partition, records, erased,
    rewritten`` for each dump file that opens, and ``unsearched``, with the ``path`` and ``reason`` of each entry that was
    ignored for its name or not read to its end. What the job stores of the archive on its way is removed at its end.
    Shuffle files on executors' disks go when the session ends.
    """
    spark = files.sparkSession
    users = users.toDF("user").where("user is not null").distinct()
    with passing_folder(spark, report) as read, passing_folder(spark, root) as staging:
        archive = arc.read_archive(files, base, "value_body", folder=f"{read}/rows")
        texts = {r.schema_key: r.schema_json for r in archive.schemas().collect()}
        erased = spark.createDataFrame([], "path string, position bigint, schema_key bigint")
        for k, text in texts.items():
            named = typed_records(archive, k, text).select(*RECORD, "schema_key", F.explode(F.array("key", "user")).alias("user"))
            named.join(users, "user", "left_semi").select(erased.columns).distinct().write.parquet(f"{read}/erased/schema={k}")
        if texts:
            erased = spark.read.schema(erased.schema).parquet(f"{read}/erased/schema=*")
        changed = partition_facts(erased.groupBy("path", "schema_key").agg(F.count("*").alias("erased")))
        for k in [r.schema_key for r in changed.select("schema_key").distinct().collect()]:
            stage_remaining(typed_records(archive, k, texts[k]), erased.select(RECORD), changed, base, texts[k], staging, k)

        full, none = staged_files(spark, staging)
        entry = F.concat(F.lit(base), "entry").alias("path")
        left = spark.createDataFrame([], "path string, left bigint")
        if full:
            left = (spark.read.format(AVRO).schema("key string, schema bigint, entry string").load(f"{staging}/full")
                    .groupBy("entry").agg(F.count("*").alias("left")).select(entry, "left"))
        opened = archive.files.where(F.col("state").isin(arc.READABLE))
        (opened.join(changed.select("path", "erased"), "path", "left").join(left, "path", "left")
         .withColumn("rewritten", F.col("erased").isNotNull()).withColumn("erased", F.coalesce("erased", F.lit(0)))
         .select("path", "topic", "partition", F.when(F.col("rewritten"), F.coalesce("left", F.lit(0))).otherwise(F.col("records")).alias("records"),
                 "erased", "rewritten", F.col("records").alias("before")).write.parquet(f"{read}/counts"))
        counts = spark.read.parquet(f"{read}/counts")
        if not counts.where("records + erased != before").isEmpty():
            raise RuntimeError("new files don't hold the records that should remain; the archive is unchanged")
        counts.drop("before").write.parquet(f"{report}/files")
        unread = archive.files.where(~F.col("state").isin(container.OK, container.HEADER_ONLY)).select("path", F.col("state").alias("reason"))
        ignored = arc.archive_manifest(files, base).where(F.col("status") == arc.IGNORED).select("path", F.lit("ignored_name").alias("reason"))
        unread.union(ignored).write.parquet(f"{report}/unsearched")

        moves = {source: f"{root}{name}" for name, source in full.items()}
        for i, r in enumerate(changed.select("path", "schema_key").toLocalIterator()):
            if r.path[len(base):] not in full:
                moves[copy_file(spark, none[r.schema_key], f"{staging}/none-{i}")] = f"{root}{r.path[len(base):]}"
        replace_files(spark, moves)
    return spark.read.parquet(f"{report}/files")


def erase_from_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Erase the users whose profile key ends in 7 from all dump folders; the new files lie in a folder of their own."""
    files, report = table(spark, tables, "archive_files"), work_dir(spark, "erasure")
    with passing_folder(spark, report) as read:
        keys = arc.read_archive(files, ARCHIVE_BASE, folder=read).records.where((F.col("topic") == PROFILES) & F.col("key").endswith("7"))
        return erase_users(files, keys.select("key"), ARCHIVE_BASE, f"{report}/archive/", report)
