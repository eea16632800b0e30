"""Approximate nearest neighbours by stable random projections and a kd-tree.

Vectors gain one coordinate that makes them equally long, so the largest inner product is
the smallest distance. ``PROJECTED`` Gaussian (2-stable) projections index each block of
vectors in a kd-tree. For a query, the tree's leaves are taken by their distance in the
projected space and their vectors verified in full. The squared projected distance of a
vector at distance ``d`` is ``d * d`` times a chi-square variable, so the search stops once a
vector nearer than the last one found would by now have shown up with ``CERTAINTY``.

Every vector is indexed. Queries go to each block, in portions, and the blocks' best are merged.

Defined cases: vectors that are null, zero or hold null or non-finite components take no
part; vectors of different lengths are never compared; rows that repeat id and vector count
once; equal scores go by the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.common import read_table, record_batch, sorted_groups, stored

PROJECTED = 8
CERTAINTY = 0.97
LEAF = 32
#: Vectors of one block, and queries that one task puts to it.
BLOCK, PORTION = 20_000, 1000
#: Queries whose leaves are verified together.
TOGETHER = 100


def chi_square(x: np.ndarray) -> np.ndarray:
    """The distribution function of a chi-square variable with ``PROJECTED`` (even) degrees of freedom."""
    half = x / 2
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(PROJECTED // 2))


def kd_leaves(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """An order of the points by leaves of a kd-tree, each leaf's start in it, and its box."""
    parts, leaves = [np.arange(len(points))], []
    while parts:
        own = parts.pop()
        if len(own) <= LEAF:
            leaves.append(own)
            continue
        axis = int(np.ptp(points[own], axis=0).argmax())
        own = own[np.argpartition(points[own, axis], len(own) // 2)]
        parts += [own[: len(own) // 2], own[len(own) // 2 :]]
    starts = np.append(0, np.cumsum([len(x) for x in leaves]))
    return np.concatenate(leaves), starts, *(np.array([f(points[x], axis=0) for x in leaves]) for f in (np.min, np.max))


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int, longest: float) -> Iterator[tuple]:
    """``(query id, id, score)`` of the ``k`` nearest found for each query.

    A leaf is verified for all queries whose turn it is at in one matrix product; these
    scores only choose the vectors whose scores are then worked out one by one.
    """
    draw = np.random.default_rng(17).standard_normal((vectors.shape[1] + 1, PROJECTED))
    extra = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    order, starts, low, high = kd_leaves(np.column_stack((vectors, extra)) @ draw)
    vectors, ids = vectors[order], ids[order]
    for a in range(0, len(queries), TOGETHER):
        some, names = queries[a : a + TOGETHER], own[a : a + TOGETHER]
        scores = verified_scores(vectors, starts, low, high, some, some @ draw[:-1], names[:, None] == ids, k, longest)
        for query, name, score in zip(some, names.tolist(), scores):
            least = np.partition(score, -k)[-k] if len(score) > k else -np.inf
            near = np.flatnonzero((score > -np.inf) & (score >= least - 1e-9 * longest * np.sqrt((query**2).sum())))
            exact = (vectors[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], -exact))[:k]
            yield from zip([name] * len(best), ids[near[best]].tolist(), exact[best].tolist())


def verified_scores(
    vectors: np.ndarray, starts: np.ndarray, low: np.ndarray, high: np.ndarray, queries: np.ndarray, points: np.ndarray, barred: np.ndarray, k: int, longest: float
) -> np.ndarray:
    """Each query's inner products with the vectors verified for it; minus infinity for all others and where ``barred``."""
    away = (np.maximum(0, np.maximum(low - points[:, None], points[:, None] - high)) ** 2).sum(axis=2)
    by = np.argsort(away, axis=1)
    turn = np.argsort(by, axis=1)
    fixed = (queries**2).sum(axis=1) + longest**2
    scores = np.full((len(queries), len(vectors)), -np.inf)
    live, at, step = np.arange(len(queries)), 0, 8
    while len(live):
        now = (turn[live] >= at) & (turn[live] < at + step)
        for leaf in np.flatnonzero(now.any(axis=0)).tolist():
            asking, own = live[now[:, leaf]], slice(starts[leaf], starts[leaf + 1])
            scores[asking, own] = queries[asking] @ vectors[own].T
        scores[barred] = -np.inf
        at, step = at + step, 4 * step
        if at >= by.shape[1]:
            break
        if len(vectors) > k:
            last = np.maximum(fixed[live] - 2 * np.partition(scores[live], -k, axis=1)[:, -k], 1e-12)
            live = live[chi_square(away[live, by[live, at]] / last) < CERTAINTY]
    return scores


def neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``, both ``(vec_id, embedding)``."""
    out = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def usable(df: DataFrame) -> DataFrame:
        values = F.col("embedding").cast("array<double>")
        fine = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
        return df.select("vec_id", values.alias("embedding")).where(fine & F.col("vec_id").isNotNull()).dropDuplicates()

    rows = stored(usable(vectors).withColumn("size", F.size("embedding")), "vectors")
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    n, longest = rows.agg(F.count(F.lit(1)), F.sqrt(F.max(squares))).first()
    asked = stored(usable(queries).withColumn("size", F.size("embedding")), "queries")
    blocks, portions = 1 + n // BLOCK, 1 + asked.count() // PORTION

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["block", "portion", "size"]):
            matrix = group["embedding"].combine_chunks().values.to_numpy().reshape(group.num_rows, -1)
            ids, is_query = group["vec_id"].to_numpy(), group["is_query"].to_numpy()
            if is_query.any() and not is_query.all():
                found = list(search(matrix[~is_query], ids[~is_query], matrix[is_query], ids[is_query], k, longest))
                if found:
                    yield record_batch(out, *zip(*found))

    def dealt(df: DataFrame, is_query: bool) -> DataFrame:
        number = F.xxhash64("vec_id")
        block, portion = (F.pmod(number, F.lit(n).cast("long")) for n in (blocks, portions))
        if is_query:
            block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))
        else:
            portion = F.explode(F.sequence(F.lit(0), F.lit(portions - 1)).cast("array<long>"))
        places = block.alias("block"), portion.alias("portion")
        return df.select("vec_id", "embedding", "size", F.lit(is_query).alias("is_query"), *places)

    keys = ["block", "portion", "size"]
    both = dealt(rows, False).unionByName(dealt(asked, True)).repartition(*keys).sortWithinPartitions(*keys)
    found = both.mapInArrow(task, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours(vectors, vectors.where("vec_id % 20 = 0"))
