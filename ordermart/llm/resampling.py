"""Quality selection by importance resampling.

Two generative models over hashed n-grams, one of good documents and one of all, give each
document a log importance weight: how much likelier it is under the first. Documents are
then sampled without replacement by those weights, as the ``k`` largest sums of weight and
Gumbel noise. The number sampled, ``k``, is counted over all documents: those whose weight
passes the point that best tells good from poor labelled documents.

N-grams are runs of four bytes, and pairs of neighbouring words as either fresh or repeated.
The model of all text is counted over all documents, the target over a bounded sample of
those labelled good. Noise depends on the document's id and text, so a repeated task draws it again.

Defined cases: a null or very short text has weight 0; without good labels all weights
are 0; equal rows share weight and noise; with an empty table nothing is sampled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.common import by_bytes, encoded, read_table, stored, text_key
from ordermart.llm.shingles import word_hashes

BUCKETS = 1 << 16
#: Added to every bucket's count.
SMOOTHING = 1.0
#: Labelled documents that the target model and the cut are taken from, at most half of each label.
LABELLED_DOCUMENTS = 20_000
#: Candidates among which the last sampled document is found by sorting.
SORTED_ROWS = 10_000


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of all texts, and its text's place."""
    bodies = encoded(texts)
    sizes = np.array([len(b) for b in bodies], np.int64)
    body = np.frombuffer(b"".join(bodies) + bytes(3), np.uint8).astype(np.uint32)
    n = len(body) - 3
    code = body[:n] | body[1 : n + 1] << 8 | body[2 : n + 2] << 16 | body[3 : n + 3] << 24
    bucket = (code * np.uint32(2654435761)) >> np.uint32(16)
    owner = np.repeat(np.arange(len(bodies)), sizes)
    whole = np.append(owner[3:], np.full(min(3, n), -1)) == owner
    words, ends = word_hashes(texts, lower=False)
    word_owner = np.repeat(np.arange(len(bodies)), np.diff(ends))
    pair = word_owner[1:] == word_owner[:-1]
    again = (words[1:] == words[:-1])[pair].astype(np.uint32)
    return np.concatenate((bucket[whole] | 2, again)), np.concatenate((owner[whole], word_owner[1:][pair]))


def gram_counts(docs: DataFrame) -> np.ndarray:
    """Counts of all n-grams of ``docs (text, good)``: one row for all, one for good documents."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in by_bytes(batches, "text", 4 << 20):
            bucket, owner = grams(batch["text"])
            total[0] += np.bincount(bucket, minlength=BUCKETS)
            good = batch["good"].to_numpy(zero_copy_only=False).astype(bool)
            total[1] += np.bincount(bucket[good[owner]], minlength=BUCKETS)
        at = np.flatnonzero(total[0])
        yield pa.record_batch([at, total[0][at], total[1][at]], names=["bucket", "n", "good"])

    rows = docs.mapInArrow(task, "bucket long, n long, good long").groupBy("bucket").agg(F.sum("n"), F.sum("good")).collect()
    counts = np.zeros((2, BUCKETS))
    for bucket, n, good in rows:
        counts[:, bucket] = n, good
    return counts


def weighted(docs: DataFrame, ratios: np.ndarray, *carried: str) -> DataFrame:
    """The ``carried`` columns of ``docs`` with the log importance ``weight`` of each text."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", 4 << 20):
            bucket, owner = grams(batch["text"])
            weight = np.bincount(owner, weights=ratios[bucket], minlength=batch.num_rows)
            yield pa.record_batch([*(batch[c] for c in carried), pa.array(weight)], names=[*carried, "weight"])

    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in carried)
    return docs.select(*carried, "text").mapInArrow(task, f"{kinds}, weight double")


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight that tells good from poor with the fewest errors, each label counting in full."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights)
    weights, good = weights[order], good[order]
    lost = np.append(0, np.cumsum(good)) / good.sum()
    caught = np.append(0, np.cumsum(~good)) / (~good).sum()
    at = int(np.argmax(caught - 2 * lost))  # losing a good document costs twice
    return float((weights[max(at - 1, 0)] + weights[min(at, len(weights) - 1)]) / 2)


def kth_largest(scores: DataFrame, k: int) -> float:
    """The ``k``-th largest ``score``, by counting in ever finer bins."""
    low, high = scores.agg(F.min("score"), F.max("score")).first()
    while low < high:
        inside = scores.where(F.col("score").between(low, high))
        if inside.count() <= SORTED_ROWS:
            return inside.orderBy(F.desc("score")).limit(k).agg(F.min("score")).first()[0]
        width = (high - low) / 1000
        bins = inside.groupBy(F.floor((F.col("score") - low) / width).alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("low"), F.max("score").alias("high"))
        for row in sorted(bins.collect(), reverse=True):
            if row.n >= k:
                break
            k -= row.n
        if (row.low, row.high) == (low, high):
            return low
        low, high = row.low, row.high
    return low


def noisy(weights: DataFrame) -> DataFrame:
    """``weights`` with a ``score``: the weight and Gumbel noise drawn by the keys ``k1, k2``."""
    even = (F.pmod(F.xxhash64("k1", "k2"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    return weights.withColumn("score", F.col("weight") - F.log(-F.log(even)))


def fit(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Log ratios of the two models per bucket, and the weight from which documents count towards ``k``.

    ``docs`` is the text to select from; ``labelled`` holds the documents that
    ``labels (doc_id, quality)`` speak of.
    """
    quality = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    by = F.xxhash64("doc_id", F.lit(3))
    few = [quality.where(F.col("quality") == q).orderBy(by).limit(LABELLED_DOCUMENTS // 2) for q in (0, 1)]
    known = labelled.select("doc_id", "text").join(F.broadcast(few[0].unionByName(few[1])), "doc_id")
    target = gram_counts(known.select("text", (F.col("quality") == 1).alias("good")))[1]
    if not target.any():
        return np.zeros(BUCKETS), -np.inf
    raw, target = gram_counts(docs.select("text", F.lit(False).alias("good")))[0] + SMOOTHING, target + SMOOTHING
    ratios = np.log(target / target.sum()) - np.log(raw / raw.sum())
    pairs = weighted(known, ratios, "quality").toPandas()
    return ratios, best_cut(pairs["weight"].to_numpy(), pairs["quality"].to_numpy() == 1)


def sampled(docs: DataFrame, labelled: DataFrame, labels: DataFrame, *carried: str) -> DataFrame:
    """The ``carried`` columns of ``docs`` with each document's ``weight``, ``score`` with noise, and ``kept``."""
    ratios, cut = fit(docs, labelled, labels)
    keyed = docs.withColumns(dict(zip(("k1", "k2"), text_key())))
    scores = stored(noisy(weighted(keyed, ratios, "k1", "k2")).select("weight", "score"), "weights")
    k = scores.where(F.col("weight") >= F.lit(cut)).count()
    last = kth_largest(scores, k) if k else np.inf
    return noisy(weighted(keyed, ratios, *carried, "k1", "k2")).drop("k1", "k2").withColumn("kept", F.col("score") >= F.lit(float(last)))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's importance weight and whether it is sampled."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return sampled(docs, docs, read_table(spark, folder, "labels"), "doc_id")


def resampled(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """The ``docs`` that are sampled, as they are."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    return sampled(rows, labelled, labels, "row").where("kept").select("row.*")
