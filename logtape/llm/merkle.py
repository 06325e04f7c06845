"""A Merkle manifest of a dataset: one digest for all documents, and a proof for each of them.

Every document is a leaf. The leaves of one source form a tree in which 16
neighbours share a parent, whose digest is taken from theirs; the tops of all
sources form another such tree, whose top is the root. Whoever knows the root can
check a single document by the digests of its siblings on the way up.

Nodes are labelled so that parents come after their children. Digests travel to
parents by time-forward processing: each is sent to its parent's label, and a
priority queue hands it over when that label's turn comes. Between tasks, Spark's
sorted shuffle is that queue, which spills to disk; inside a task, where a block of
256 neighbours climbs two levels at once, it is a heap. A sweep in the reverse order
then takes each node's siblings down to its children, so that every leaf learns its
way to the root. No task holds more than one block, however large a source is.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from logtape.config import ship_package, table
from logtape.llm.common import broadcast_if_small, cut_lineage

RUN = 16  # neighbours that share a parent
BLOCK = RUN * RUN  # neighbours that a task takes up two levels at once
BATCH_ROWS = 2_000
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PATH = "array<struct<before: string, after: string>>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value after its length in bytes, so that no two rows read the same; "-" for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


# ------------------------------------------------------------- inside a task


def levels_to_climb(size: int) -> int:
    """How many levels a block goes up at once in a tree that still has so many nodes side by side."""
    return 0 if size == 1 else 1 if size <= RUN else 2


def deliver_up(digests: list[str], levels: int) -> tuple[str, dict]:
    """The digest on top of a block, and the children's digests that each of its inner nodes received."""
    queue = [(0, place, own) for place, own in enumerate(digests)]
    received = {}
    while queue[0][0] < levels:
        parent = queue[0][0] + 1, queue[0][1] // RUN
        children = []
        while queue and (queue[0][0] + 1, queue[0][1] // RUN) == parent:
            children.append(heapq.heappop(queue)[2])
        received[parent] = children
        heapq.heappush(queue, (*parent, digest("".join(children))))
    return queue[0][2], received


def deliver_down(received: dict, levels: int, above: list) -> dict:
    """For each node of a block, the siblings before and after it on every level from its own up to the root."""
    paths = {(levels, 0): above}
    for (level, place), children in sorted(received.items(), reverse=True):
        for k in range(len(children)):
            siblings = "".join(children[:k]), "".join(children[k + 1:])
            paths[level - 1, place * RUN + k] = [siblings, *paths[level, place]]
    return paths


def fold(own: str, path: list) -> str:
    """The root that follows from a leaf's digest and its siblings."""
    for before, after in path:
        own = digest(before + own + after)
    return own


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The rows of one block after the other; rows come sorted, with tree and block first."""
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    for _, block in itertools.groupby(rows, itemgetter(0, 1)):
        yield list(block)


# ------------------------------------------------------------ between tasks


def line_up(rows: DataFrame, *order: str) -> DataFrame:
    """Number each tree's rows from 0 in ``order`` as ``place``, and add the tree's ``size``.

    Sorted stretches are numbered where they lie. Only their lengths, one for each
    stretch and tree, are added up, so a tree may span any number of tasks.
    """
    laid = cut_lineage(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                       .withColumn("stretch", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()))
    earlier = Window.partitionBy("tree").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (laid.groupBy("tree", "stretch").agg(F.min("at").alias("first"), F.count("*").alias("n"))
                 .select("tree", "stretch", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("n").over(Window.partitionBy("tree")).alias("size")))
    return (laid.join(broadcast_if_small(stretches), ["tree", "stretch"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("stretch", "at", "shift"))


def block_of_place() -> Column:
    return F.expr(f"place div {BLOCK}").alias("block")


def in_blocks(rows: DataFrame) -> DataFrame:
    """Deal rows to tasks by block, sorted by place; ``tree`` and ``block`` are the first columns."""
    rest = [c for c in rows.columns if c not in ("tree", "block")]
    return rows.select("tree", "block", *rest).repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def block_sweep(rows: DataFrame, block_results, columns: str) -> DataFrame:
    """Run a function that turns one block's rows into result rows over all blocks of a sorted table."""
    returned = T.StructType.fromDDL(columns)
    schema = to_arrow_schema(returned)

    def sweep(batches):
        results = (row for block in blocks_of(batches) for row in block_results(block))
        while chunk := list(itertools.islice(results, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*chunk), schema.types)], schema=schema)

    return rows.mapInArrow(sweep, returned)


def climb(nodes: DataFrame) -> DataFrame:
    """The nodes up to two levels higher: one for each block of 256 places."""
    def top(block):
        tree, number, _, size, _ = block[0]
        yield tree, number, -(-size // BLOCK), deliver_up([row[4] for row in block], levels_to_climb(size))[0]

    placed = nodes.select("tree", block_of_place(), "place", "size", "digest")
    return block_sweep(in_blocks(placed), top, "tree string, place long, size long, digest string")


def grow(leaves: DataFrame) -> list[DataFrame]:
    """All stored steps from the leaves up to one top for each tree."""
    steps = [leaves]
    while len(steps) == 1 or (steps[-1].agg(F.max("size")).first()[0] or 1) > 1:
        steps.append(cut_lineage(climb(steps[-1])))
    return steps


def send_down(nodes: DataFrame, messages: DataFrame, result, columns: str) -> DataFrame:
    """Hand each block the way from its top to the root, and each node its own way.

    ``messages`` has ``tree, place, path, subroot, root`` of the nodes above. A message
    is sorted in front of its block, so it is there when the block's turn comes.
    ``result(node, path, subroot, root)`` makes a row of ``columns`` for each node, which
    is its tree, place, digest and further columns.
    """
    more = [c for c in nodes.columns if c not in ("tree", "place", "size", "digest")]
    below = nodes.select("tree", block_of_place(), "place", "size", F.lit(None).cast(PATH).alias("path"),
                         F.lit(None).cast("string").alias("subroot"), F.lit(None).cast("string").alias("root"), "digest", *more)
    above = messages.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), "path", "subroot", "root")

    def results(block):
        message, *inside = block
        levels = levels_to_climb(inside[0][3])
        _, received = deliver_up([row[7] for row in inside], levels)
        paths = deliver_down(received, levels, [(step["before"], step["after"]) for step in message[4]])
        for k, row in enumerate(inside):
            yield result((row[0], row[2], *row[7:]), paths[0, k], *message[5:7])

    return block_sweep(in_blocks(below.unionByName(above, allowMissingColumns=True)), results, columns)


def as_structs(path: list) -> list[dict]:
    return [{"before": before, "after": after} for before, after in path]


def pass_on(steps: list[DataFrame], messages: DataFrame) -> DataFrame:
    """Bring messages for the tops of trees down to the nodes right above the leaves."""
    for nodes in reversed(steps[1:-1]):
        messages = send_down(nodes, messages, lambda node, path, subroot, root: (*node[:2], as_structs(path), subroot, root),
                             f"tree string, place long, path {PATH}, subroot string, root string")
    return messages


def manifest(docs: DataFrame, now: Column | None = None, proofs: bool = False) -> DataFrame:
    """Digests of all documents and of the dataset, and what checking each document gives.

    ``docs`` has ``doc_id, source, lang, n_chars, text``; further columns don't count.
    ``now`` is an expression for the texts as they are found later, the same ones if not
    given. The result has ``doc_id``, the document's own digest ``leaf``, its source's
    ``subroot``, the dataset's ``root``, ``proof_sha256`` over all siblings on the way, and
    ``folded_root``, which follows from the text found and those siblings: it equals
    ``root`` exactly if the text is still the same. ``proofs`` adds the siblings themselves:
    those before and after the document on each level.

    Nulls in any column are told apart from empty texts, and a null source is a source. A
    source's documents ascend by ``doc_id``, nulls first; equal ids ascend by digest, and
    repeated rows are leaves of their own. Texts are hashed whole, whatever their length.
    An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    leaf = row_digest(*[F.col(c) for c in FIELDS])
    found = leaf if now is None else row_digest(*[F.col(c) for c in FIELDS[:-1]], now)
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))  # a null source comes first
    leaves = cut_lineage(docs.select(tree.alias("tree"), F.col("doc_id").alias("id"), leaf.alias("digest"), found.alias("found")))
    sources = grow(line_up(leaves, "id", "digest"))
    dataset = grow(line_up(sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name"))

    top = dataset[-1].select("tree", "place", F.array().cast(PATH).alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    tops = send_down(dataset[0], pass_on(dataset, top),
                     lambda node, path, _, root: (node[3], 0, as_structs(path), node[2], root),
                     f"tree string, place long, path {PATH}, subroot string, root string")

    def check(node, path, subroot, root):
        _, _, own, doc_id, found = node
        row = doc_id, own, subroot, root, digest("".join(b + a for b, a in path)), fold(found, path)
        return (*row, as_structs(path)) if proofs else row

    return send_down(sources[0], pass_on(sources, tops), check,
                     f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, leaf string, subroot string, root string, "
                     f"proof_sha256 string, folded_root string" + (f", proof {PATH}" if proofs else ""))


def verify_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The manifest of all documents, and which of them pass after a fifth had its capitals lowered."""
    docs = table(spark, tables, "documents")
    damaged = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    now = F.when(damaged, F.translate("text", CAPITALS, CAPITALS.lower())).otherwise(F.col("text"))
    return manifest(docs, now).withColumn("verified", F.col("folded_root") == F.col("root"))
