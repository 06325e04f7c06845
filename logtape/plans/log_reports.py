"""Reports over the raw log and its decoded form: health, skew, keys and time.

Every report counts distinct messages, so repeated deliveries count once.
Aggregates combine map-side; per-key rankings are taken in two phases (within
hash buckets of keys, then over the bucket winners), so neither a hot key nor
a topic with many keys lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtape.config import table
from logtape.functions.names import dump_file_name as dump_file_name_col
from logtape.operators import records as rec
from logtape.operators.route import route_by_partition as route
from logtape.operators.schedule import pace
from logtape.plans import capture as cap
from logtape.sources.log import distinct_messages, read_log_table
from logtape.sources.log import read_log as read_log_frame
from logtape.sources.registry import registry_latest_versions as latest_versions
from logtape.sources.registry import registry_rows
from logtape.sources.registry import schema_catalog as catalog

PARTITION = rec.PARTITION
KEY_BUCKETS = 64


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    return read_log_table(spark, f"{tables.rstrip('/')}/log_records.parquet")


def _messages(spark: SparkSession, tables: str, internal: bool = True) -> DataFrame:
    msgs = distinct_messages(_raw(spark, tables))
    return msgs if internal else rec.exclude_internal_topics(msgs)


def _registry(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "schema_registry")


def _decoded(spark: SparkSession, tables: str) -> DataFrame:
    decoded, _ = cap.decode_log(_raw(spark, tables), _registry(spark, tables))
    return decoded


def payload_bytes() -> Column:
    return F.coalesce(F.length("key"), F.lit(0)) + F.coalesce(F.length("value"), F.lit(0))


# ------------------------------------------------------------------- log


def read_log(spark: SparkSession, tables: str) -> DataFrame:
    """The log as raw messages under the fixed schema, each message once."""
    return read_log_frame(spark, f"{tables.rstrip('/')}/log_records.parquet")


def exclude_internal_topics(spark: SparkSession, tables: str) -> DataFrame:
    """The log without internal topics, repeated rows kept as they are."""
    return rec.exclude_internal_topics(_raw(spark, tables))


# The same result in SQL over the ``log_records`` table, used to test the job.
LIST_PARTITIONS_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset
FROM (SELECT DISTINCT topic, "partition", "offset" FROM log_records) AS messages
GROUP BY topic, "partition"
"""


def list_partitions(spark: SparkSession, tables: str) -> DataFrame:
    """The topic partitions present in the log, with message counts and offset range."""
    return (_messages(spark, tables).groupBy(*PARTITION)
            .agg(F.count("*").alias("records"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset")))


def dump_file_name(spark: SparkSession, tables: str) -> DataFrame:
    """The archive file name of each captured topic partition."""
    parts = _messages(spark, tables, internal=False).select(*PARTITION).distinct()
    return parts.withColumn("file_name", dump_file_name_col("topic", "partition"))


def route_by_partition(spark: SparkSession, tables: str) -> DataFrame:
    """Non-internal messages laid out one task per topic partition, in offset order."""
    return route(_messages(spark, tables, internal=False)).select(*PARTITION, "offset", "task", "seq")


def capture_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Which topic partitions a capture covers: catalog rows joined with partitions that hold records."""
    catalog_rows = table(spark, tables, "topic_partitions").dropDuplicates(PARTITION).select(
        *PARTITION, "leader", F.lit(True).alias("in_catalog"))
    counts = _messages(spark, tables).groupBy(*PARTITION).agg(F.count("*").alias("records"))
    joined = catalog_rows.join(counts, PARTITION, "full_outer")
    records = F.coalesce(F.col("records"), F.lit(0)).cast("bigint")
    internal = rec.is_internal()
    return joined.select(*PARTITION, F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog"),
                         records.alias("records"), internal.alias("internal"),
                         (~internal & (records > 0)).alias("captured"), "leader")


def duplicate_delivery_report(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated deliveries per topic partition, and messages whose copies disagree."""
    content = F.struct("key", "value", "timestamp", "timestamp_type")
    per_message = (_raw(spark, tables).groupBy(*PARTITION, "offset")
                   .agg(F.count("*").alias("copies"), F.min(content).alias("_lo"), F.max(content).alias("_hi")))
    return (per_message.groupBy(*PARTITION)
            .agg(F.sum("copies").cast("bigint").alias("rows"), F.count("*").alias("messages"),
                 F.max("copies").cast("bigint").alias("max_copies"),
                 F.count_if(~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicts"))
            .select(*PARTITION, "rows", "messages", (F.col("rows") - F.col("messages")).alias("repeats"),
                    "max_copies", "conflicts"))


def offset_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per partition, the retained offset range, offsets absent inside it and tombstones."""
    return (_messages(spark, tables).groupBy(*PARTITION)
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count("*").alias("messages"), F.count_if(F.col("value").isNull()).alias("tombstones"))
            .select(*PARTITION, "first_offset", "last_offset", "messages",
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing"),
                    "tombstones"))


def catalog_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Disagreements between the broker catalog and the log, and unhealthy catalogued partitions."""
    catalog_rows = table(spark, tables, "topic_partitions").dropDuplicates(PARTITION).select(
        *PARTITION, "leader", "replicas", "in_sync_replicas", F.lit(True).alias("_cat"))
    counts = _messages(spark, tables).groupBy(*PARTITION).agg(F.count("*").alias("_records"))
    joined = catalog_rows.join(counts, PARTITION, "full_outer")
    records = F.coalesce(F.col("_records"), F.lit(0)).cast("bigint")
    cat = F.col("_cat").isNotNull()
    under = (F.size(F.array_distinct("in_sync_replicas")) < F.size(F.array_distinct("replicas")))
    issues = F.filter(F.array(
        F.when(~cat, F.lit("not_in_catalog")),
        F.when(cat & records.__eq__(0), F.lit("no_records")),
        F.when(cat & F.col("leader").isNull(), F.lit("offline")),
        F.when(cat & F.col("leader").isNotNull() & under, F.lit("under_replicated"))), lambda x: x.isNotNull())
    return joined.select(*PARTITION, F.explode(issues).alias("issue"), records.alias("records"))


def late_record_report(spark: SparkSession, tables: str) -> DataFrame:
    """Producer clock trouble per partition: steps back, missing times, append-time records."""
    sched = pace(_messages(spark, tables), PARTITION, ["offset", "timestamp"])
    drop = F.col("prev_timestamp") - F.col("timestamp")
    return (sched.groupBy(*PARTITION)
            .agg(F.count("*").alias("messages"),
                 F.count_if(F.col("timestamp") < F.col("prev_timestamp")).alias("backward_steps"),
                 F.coalesce(F.max(F.when(drop > 0, drop)), F.lit(0)).cast("bigint").alias("max_backward_ms"),
                 F.count_if(F.col("timestamp") == -1).alias("missing_ts"),
                 F.count_if(F.col("timestamp_type") == 1).alias("append_time"),
                 F.max("due_ms").alias("replay_ms")))


def hourly_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Messages, bytes, partitions and tombstones per topic and UTC hour of record time."""
    msgs = _messages(spark, tables, internal=False).where(F.col("timestamp") != -1)
    hour = F.timestamp_seconds(F.floor(F.col("timestamp") / F.lit(3_600_000)) * F.lit(3600))
    return (msgs.withColumn("hour", hour).groupBy("topic", "hour")
            .agg(F.count("*").alias("messages"), F.sum(payload_bytes()).cast("bigint").alias("bytes"),
                 F.count_distinct("partition").alias("partitions"),
                 F.count_if(F.col("value").isNull()).alias("tombstones")))


def gap_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of replay waits per partition."""
    sched = pace(_messages(spark, tables, internal=False), PARTITION, ["offset", "timestamp"])
    q = F.percentile_approx("gap_ms", [0.5, 0.9, 0.99], 10000)
    return (sched.groupBy(*PARTITION).agg(F.count("*").alias("messages"), q.alias("_q"))
            .select(*PARTITION, "messages", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"), F.col("_q")[2].cast("bigint").alias("p99")))


# -------------------------------------------------------------- decoded


def reject_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Messages the dump left out per topic partition and reason, with their share."""
    c = cap.capture_log(_raw(spark, tables), _registry(spark, tables))
    totals = c.decoded.groupBy(*PARTITION).agg(F.count("*").alias("_total"))
    return (c.rejects.groupBy(*PARTITION, "reason")
            .agg(F.count("*").alias("messages"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"))
            .join(totals, PARTITION)
            .select(*PARTITION, "reason", "messages", "first_offset", "last_offset",
                    (F.col("messages") / F.col("_total")).alias("share")))


def decode_error_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Undecodable messages per topic partition, payload side and error code."""
    bad = _decoded(spark, tables).where(F.col("error").isNotNull())
    side = F.when(F.col("key_error").isNotNull(), F.lit("key")).otherwise(F.lit("value"))
    sid = F.when(F.col("key_error").isNotNull(), F.col("key_schema_id")).otherwise(F.col("value_schema_id"))
    return (bad.withColumn("side", side).withColumn("_sid", sid)
            .groupBy(*PARTITION, "side", "error")
            .agg(F.count("*").alias("messages"), F.min("offset").alias("first_offset"),
                 F.array_sort(F.collect_set("_sid")).alias("schema_ids")))


def schema_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per pinned partition: drift from the pin and what each matching rule rejects."""
    c = cap.capture_log(_raw(spark, tables), _registry(spark, tables))
    other = F.col("value_schema_id") != F.col("pinned_schema_id")
    drift = (c.conformed.groupBy(*PARTITION)
             .agg(F.count("*").alias("accepted"), F.count_if(other).alias("other_schema"),
                  F.array_sort(F.collect_set(F.when(other, F.col("value_schema_id")))).alias("other_ids"),
                  F.count_if(~F.coalesce("fits_by_name", F.lit(False))).alias("mismatch_by_name"),
                  F.count_if(~F.coalesce("fits_positional", F.lit(False))).alias("mismatch_positional"),
                  F.count_if(F.coalesce("fits_positional", F.lit(False)) & F.coalesce("renamed", F.lit(False)))
                  .alias("renamed_fits")))
    zero = F.lit(0).cast("bigint")
    return (c.pins.join(drift, PARTITION, "left")
            .select(*PARTITION, "pinned_schema_id", F.coalesce("accepted", zero).alias("accepted"),
                    F.coalesce("other_schema", zero).alias("other_schema"),
                    F.coalesce("other_ids", F.array().cast("array<int>")).alias("other_ids"),
                    F.coalesce("mismatch_by_name", zero).alias("mismatch_by_name"),
                    F.coalesce("mismatch_positional", zero).alias("mismatch_positional"),
                    F.coalesce("renamed_fits", zero).alias("renamed_fits")))


def schema_usage_by_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Which value schemas each topic was written with, how often and when."""
    registry = _registry(spark, tables)
    source = registry_rows(registry, "source").groupBy("schema_id").agg(F.bool_and("deleted").alias("_all_deleted"))
    decoded = _decoded(spark, tables).where(F.col("value_schema_id").isNotNull())
    real = F.when(F.col("timestamp") != -1, F.col("timestamp"))
    usage = (decoded.groupBy("topic", "value_schema_id")
             .agg(F.count("*").alias("messages"), F.count_distinct("partition").alias("partitions"),
                  F.min(real).alias("first_ms"), F.max(real).alias("last_ms")))
    joined = usage.join(F.broadcast(source), usage["value_schema_id"] == source["schema_id"], "left")
    return joined.select("topic", "value_schema_id", "messages", "partitions",
                         F.col("schema_id").isNotNull().alias("registered"),
                         F.coalesce("_all_deleted", F.lit(False)).alias("deleted"), "first_ms", "last_ms")


def halt_report(spark: SparkSession, tables: str) -> DataFrame:
    """Partitions halted by an undecodable message: where, why and how much was lost."""
    decoded = _decoded(spark, tables)
    halts = (decoded.where(F.col("error").isNotNull()).groupBy(*PARTITION)
             .agg(F.min("offset").alias("halted_at"), F.min_by("error", "offset").alias("error")))
    joined = decoded.select(*PARTITION, "offset", F.col("error").alias("_err")).join(halts, PARTITION)
    return (joined.groupBy(*PARTITION, "halted_at", "error")
            .agg(F.count_if(F.col("offset") < F.col("halted_at")).alias("kept"),
                 F.count_if(F.col("offset") >= F.col("halted_at")).alias("lost"),
                 F.count_if(F.col("_err").isNotNull() & (F.col("offset") > F.col("halted_at"))).alias("bad_after"))
            .select(*PARTITION, "halted_at", "error", "kept", "lost",
                    (F.col("lost") / (F.col("kept") + F.col("lost"))).alias("lost_share"), "bad_after"))


def _key_counts(decoded: DataFrame, group: list[str]) -> DataFrame:
    return decoded.where(F.col("key").isNotNull()).groupBy(*group, "key").agg(F.count("*").alias("messages"))


def top_n(counts: DataFrame, group: list[str], n: int) -> DataFrame:
    """The ``n`` heaviest keys per group (ties by key), ranked in two phases.

    Keys are first ranked within hash buckets, and only each bucket's top ``n``
    reach the final ranking, which is exact because a group's top ``n`` are
    among its buckets' top ``n``.
    """
    order = [F.col("messages").desc(), F.col("key").asc()]
    bucketed = counts.withColumn("_bucket", F.abs(F.xxhash64("key")) % KEY_BUCKETS)
    first = (bucketed.withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order)))
             .where(F.col("_r") <= n).drop("_r", "_bucket"))
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("int"))
            .where(F.col("rank") <= n))


def partition_skew_report(spark: SparkSession, tables: str) -> DataFrame:
    """How messages and keys spread over partitions, naming each partition's heaviest key."""
    decoded = _decoded(spark, tables)
    per_part = decoded.groupBy(*PARTITION).agg(
        F.count("*").alias("messages"),
        F.sum(F.coalesce(F.length("key_bytes"), F.lit(0)) + F.coalesce(F.length("value_bytes"), F.lit(0)))
        .cast("bigint").alias("bytes"))
    total = per_part.agg(F.sum("messages").alias("_all"))
    heaviest = (_key_counts(decoded, PARTITION).groupBy(*PARTITION)
                .agg(F.min(F.struct((-F.col("messages")).alias("neg"), F.col("key"))).alias("_top")))
    return (per_part.crossJoin(F.broadcast(total)).join(heaviest, PARTITION, "left")
            .select(*PARTITION, "messages", (F.col("messages") / F.col("_all")).alias("share"), "bytes",
                    F.col("_top.key").alias("top_key"), (-F.col("_top.neg")).cast("bigint").alias("top_key_messages")))


def top_keys_per_topic(spark: SparkSession, tables: str) -> DataFrame:
    """The ten keys with most messages in each topic, with their share of keyed messages."""
    counts = _key_counts(_decoded(spark, tables), ["topic"])
    totals = counts.groupBy("topic").agg(F.sum("messages").alias("_keyed"))
    return (top_n(counts, ["topic"], 10).join(totals, "topic")
            .select("topic", "rank", "key", "messages", (F.col("messages") / F.col("_keyed")).alias("share")))


def distinct_keys_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct keys per topic (HyperLogLog++, 1% standard error) and exact keyed messages."""
    keyed = _decoded(spark, tables).where(F.col("key").isNotNull())
    return keyed.groupBy("topic").agg(F.approx_count_distinct("key", 0.01).cast("bigint").alias("distinct_keys"),
                                      F.count("*").alias("keyed_messages"))


def heavy_keys_approx(spark: SparkSession, tables: str, share: float = 0.01) -> DataFrame:
    """Every key carrying at least ``share`` of its topic's keyed messages.

    Counts are exact: a map-side combined count per key is no larger than the
    key set, and the threshold needs only each topic's total.
    """
    counts = _key_counts(_decoded(spark, tables), ["topic"])
    totals = counts.groupBy("topic").agg(F.sum("messages").alias("_keyed"))
    return (counts.join(totals, "topic").where(F.col("messages") >= F.lit(share) * F.col("_keyed"))
            .select("topic", "key", "messages"))


# ------------------------------------------------------------- registry


def registry_latest_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Each subject's current schema: its highest version not soft-deleted."""
    return latest_versions(_registry(spark, tables))


def schema_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Each registry id resolved to one schema, with the subjects sharing it."""
    return catalog(_registry(spark, tables))


def capture_lag(progress: DataFrame) -> DataFrame:
    """Per partition, how far its latest report trails the log end, since when, and the largest lag of any report.

    ``behind_since`` is the first report after the last one without a lag. Reports that
    got no answer about the log end don't count.
    """
    end = F.col("log_end_offset") - 1 - F.col("committed_offset")
    reports = progress.where("log_end_offset is not null").withColumn("lag", F.greatest(end, F.lit(0)))
    caught_up = reports.groupBy(*PARTITION).agg(F.max(F.when(F.col("lag") == 0, F.col("batch_id"))).alias("caught_up"))
    behind = F.when(F.expr("caught_up is null or batch_id > caught_up"), F.col("batch_id"))
    latest = [F.max_by(c, "batch_id").alias(c) for c in ("committed_offset", "log_end_offset", "lag")]
    return (reports.join(rec.partition_facts(caught_up), PARTITION).groupBy(*PARTITION)
            .agg(*latest, F.min_by("committed_at", behind).alias("behind_since"), F.max("lag").alias("max_lag"))
            .select(*PARTITION, "committed_offset", "log_end_offset", "lag", "behind_since", "max_lag"))


def capture_lag_report(spark: SparkSession, tables: str) -> DataFrame:
    """How far a running capture trails the log, per topic partition, and since when."""
    return capture_lag(table(spark, tables, "capture_progress"))
