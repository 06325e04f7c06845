"""Nearest neighbours by inner product: stable projections in a kd-tree, verified until a chi-square test holds."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtape.config import ship_package, table
from logtape.llm.common import cut_lineage

PROJECTED = 8
LEAF_ROWS = 64
# A neighbour is missed with this probability at most.
MISSED = 0.05
# Vectors that one tree holds, and queries that search it at a time.
TREE_ROWS, QUERY_ROWS = 16_384, 1_024


def chi_square_limit(missed: float) -> float:
    """The value that a chi-square variable with PROJECTED (an even number) degrees exceeds with this probability."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        beyond = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(PROJECTED // 2))
        low, high = (x, high) if beyond > missed else (low, x)
    return high


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Split points at the median of their widest dimension until a leaf holds LEAF_ROWS or fewer."""
    done, open_nodes = [], [np.arange(len(points))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= LEAF_ROWS:
            done.append(np.sort(rows))
            continue
        widest = np.ptp(points[rows], axis=0).argmax()
        rows = rows[np.argpartition(points[rows, widest], len(rows) // 2)]
        open_nodes += [rows[:len(rows) // 2], rows[len(rows) // 2:]]
    return done


def merge(best: np.ndarray, scores: np.ndarray, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
    """Let newly found (query, row, score) entries take their places among each query's best."""
    query, rows, products = (np.concatenate(part) for part in zip(*found))
    touched, k = np.unique(query), best.shape[1]
    query = np.concatenate([np.repeat(touched, k), query])
    rows, products = np.concatenate([best[touched].ravel(), rows]), np.concatenate([scores[touched].ravel(), products])
    order = np.lexsort((rows, -products, query))
    first = order[np.searchsorted(query[order], touched)[:, None] + np.arange(k)]
    best[touched], scores[touched] = rows[first], products[first]


def search(queries: np.ndarray, query_keys: np.ndarray, vectors: np.ndarray, keys: np.ndarray, k: int, longest: float,
           missed: float = MISSED) -> tuple[np.ndarray, np.ndarray]:
    """Positions and inner products of each query's k best vectors, best first; ties go to the earlier vector.

    A further coordinate gives all vectors the length ``longest``, so the largest
    inner product is the smallest distance. Leaves are visited in order of their
    distance in the projection, and all their vectors are verified. If a vector
    nearer than the k-th best were still to come, its squared projected distance
    divided by its squared distance would follow a chi-square distribution; once
    the next leaf is so far away that this is less likely than ``missed``, the
    search ends. The test is made after 1, 2, 4, 8 and so on leaves, for all
    queries at once, so that each leaf is multiplied with many queries together.
    Missing places have position -1.
    """
    lengths = np.sqrt((vectors * vectors).sum(1))
    lifted = np.column_stack([vectors, np.sqrt(np.maximum(longest ** 2 - lengths ** 2, 0))])
    query_lengths = np.sqrt((queries * queries).sum(1))
    scale = longest / query_lengths
    projection = np.random.default_rng(1).standard_normal((lifted.shape[1], PROJECTED))
    points, targets = lifted @ projection, (queries * scale[:, None]) @ projection[:-1]
    leaves = kd_leaves(points)
    low, high = (np.array([f(points[rows], axis=0) for rows in leaves]) for f in (np.min, np.max))
    away = sum(np.maximum(np.maximum(low[:, d] - targets[:, d, None], targets[:, d, None] - high[:, d]), 0) ** 2 for d in range(PROJECTED))
    turn = np.argsort(np.argsort(away, axis=1), axis=1)
    limit = chi_square_limit(missed)
    best = np.full((len(queries), k), -1)
    scores = np.full((len(queries), k), -np.inf)
    # Products of equal vectors may differ in their last bits, so they are compared in steps of this size.
    grain = longest * query_lengths[:, None] * 2.0 ** -35
    visited = 0
    while visited < len(leaves):
        until = max(1, 2 * visited)
        distance = 2 * longest ** 2 - 2 * scale * scores[:, -1]  # of the k-th best
        due = (turn >= visited) & (turn < until) & (away < limit * distance[:, None])
        found, waiting = [], 0
        for leaf in np.flatnonzero(due.any(axis=0)):
            asked, rows = np.flatnonzero(due[:, leaf]), leaves[leaf]
            products = np.round(queries[asked] @ vectors[rows].T / grain[asked]) * grain[asked]
            last, last_row = scores[asked, -1:], best[asked, -1:]
            better = (products > last) | ((products == last) & (rows < last_row))
            query, at = np.nonzero(better & (keys[rows] != query_keys[asked, None]))
            found.append((asked[query], rows[at], products[query, at]))
            waiting += len(query)
            if waiting > 1 << 20:
                merge(best, scores, found)
                found, waiting = [], 0
        if waiting:
            merge(best, scores, found)
        visited = until
    exact = np.where(best >= 0, (vectors[best] * queries[:, None]).sum(2), -np.inf)
    order = np.lexsort((best, -exact), axis=1)
    return np.take_along_axis(best, order, 1), np.take_along_axis(exact, order, 1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, missed: float = MISSED) -> DataFrame:
    """For each query vector the k others with the largest inner products.

    ``vectors`` has vec_id and embedding. Every query searches a tree over each
    block of vectors; blocks of queries and of vectors meet in tasks of bounded
    size. Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision. Ties go to the smaller vec_id. Rows without a vec_id and
    vectors that are null, empty, zero or hold a null or non-finite component
    take no part; vectors are compared with those of their own length. Equal
    rows count once; different vectors under one id are separate rows, and a
    query never finds itself. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("embedding", lambda x: x != 0)
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    vectors = cut_lineage(vectors.where(F.col("vec_id").isNotNull() & usable).select("vec_id", "embedding", is_query.alias("query")).distinct()
                          .select("*", F.size("embedding").alias("dims"), F.xxhash64("vec_id", "embedding").alias("key"), square.alias("square")))
    rows, queries, longest = vectors.agg(F.count("*"), F.count_if("query"), F.max("square")).first()
    trees, groups = (max(1, math.ceil(n / most)) for n, most in ((rows, TREE_ROWS), (queries, QUERY_ROWS)))
    longest = math.sqrt(longest or 0.0)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod("key", F.lit(n)).cast("int")
    columns = ["dims", "vec_id", "key", "embedding"]
    placed = (vectors.select(*columns, F.lit(False).alias("query"), part(trees).alias("tree"), every(groups).alias("group"))
              .union(vectors.where("query").select(*columns, F.lit(True), every(trees).alias("tree"), part(groups).alias("group"))))

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        asked = block.column("query").to_numpy()
        ids, keys = block.column("vec_id").to_numpy(), block.column("key").to_numpy()
        values = block.column("embedding").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
        if asked.all() or not asked.any():
            return pa.table({"key": ids[:0], "query_id": ids[:0], "vec_id": ids[:0], "score": values[:0, 0]})
        best, scores = search(values[asked], keys[asked], values[~asked], keys[~asked], k, longest, missed)
        found = best >= 0
        query = np.nonzero(found)[0]
        return pa.table({"key": keys[asked][query], "query_id": ids[asked][query], "vec_id": ids[~asked][best[found]], "score": scores[found]})

    found = placed.groupBy("dims", "tree", "group").applyInArrow(search_block, "key long, query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_of_every_20th(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of each embedding whose vec_id is divisible by 20."""
    return nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
