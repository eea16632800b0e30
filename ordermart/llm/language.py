"""Language identification by sparse multinomial logistic regression on character n-grams.

N-grams of two and three characters (UTF-8 bytes, lower case) fall into hashed buckets and
weigh by TF-IDF, with document frequencies counted over all learning documents. The weights
are trained on a bounded sample of distinct texts, in which every language has its share, by
follow-the-regularised-leader with an L1 and an L2
penalty, which leaves most of them zero. A temperature fitted on documents kept out of the
training turns scores into calibrated probabilities.

Defined cases: a null text or one without a letter is ``und`` with score 0; without any
learning document every text is ``und``; ties go to the language first in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.common import by_bytes, encoded, read_table

BUCKETS = 1 << 16
#: Documents that the weights are trained on; a fifth of them fit the temperature instead.
TRAINING_DOCUMENTS = 5000
PASSES = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.02
UNKNOWN = "und"


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of all texts, and its text's place."""
    bodies = encoded(pc.utf8_lower(texts))
    sizes = np.array([len(b) for b in bodies], np.int64)
    body = np.frombuffer(b"".join(bodies) + bytes(2), np.uint8).astype(np.uint32)
    n = len(body) - 2
    two = body[:n] | body[1 : n + 1] << 8
    three = two | body[2:] << 16 | np.uint32(1 << 24)
    owner = np.repeat(np.arange(len(bodies), dtype=np.int32), sizes)
    last = np.append(owner[1:], -1)[:n] != owner
    last_two = last | np.append(last[1:], True)[:n]
    buckets = [(code * np.uint32(2654435761)) >> np.uint32(16) for code in (two[~last], three[~last_two])]
    return np.concatenate(buckets), np.concatenate((owner[~last], owner[~last_two]))


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of ``docs`` each bucket occurs, and the number of documents."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(BUCKETS, np.int64), 0
        for batch in by_bytes(batches, "text", 4 << 20):
            bucket, owner = grams(batch["text"])
            pairs = np.sort(owner.astype(np.int64) << 16 | bucket)
            once = pairs[np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)]]
            total += np.bincount(once & (BUCKETS - 1), minlength=BUCKETS)
            n += batch.num_rows
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(np.append(at, -1)), pa.array(np.append(total[at], n))], names=["bucket", "n"])

    found = np.zeros(BUCKETS + 1, np.int64)
    for bucket, n in docs.select("text").mapInArrow(task, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return found[:-1], int(found[-1])


def language_shares(sizes: dict[str, int], most: int) -> dict[str, int]:
    """How many of each language's texts to take: all of a small one's, and like numbers of the others'."""
    shares = {}
    for i, (lang, n) in enumerate(sorted(sizes.items(), key=lambda x: (x[1], x[0]))):
        shares[lang] = min(n, max(1, (most - sum(shares.values())) // (len(sizes) - i)))
    return shares


def training_rows(docs: DataFrame) -> list:
    """``(lang, buckets, counts)`` of the sample, in the order of a hash of the text."""
    # 53 bits of the hash: distinct texts lie evenly between 0 and 1 << 53.
    docs = docs.select("lang", "text", F.shiftrightunsigned(F.xxhash64("text"), 11).alias("place"))
    sizes = dict(docs.select("lang", "place").distinct().groupBy("lang").agg(F.count(F.lit(1))).collect())
    shares = language_shares(sizes, TRAINING_DOCUMENTS)
    if not shares:
        return []
    # A little more than the share lies below each limit, and what is over is dropped at the end.
    limits = [(lang, int(min(1.0, (n + 6 * n**0.5 + 20) / sizes[lang]) * (1 << 53))) for lang, n in shares.items()]
    limits = docs.sparkSession.createDataFrame(limits, "lang string, below long")
    sample = docs.join(F.broadcast(limits), "lang").where("place < below").groupBy("lang", "place").agg(F.min("text").alias("text"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket, owner = grams(batch["text"])
            pairs, counts = np.unique(owner.astype(np.int64) << 16 | bucket, return_counts=True)
            ends = np.searchsorted(pairs >> 16, np.arange(batch.num_rows + 1))
            columns = [[v[a:b].tolist() for a, b in zip(ends, ends[1:])] for v in (pairs & (BUCKETS - 1), counts)]
            yield pa.record_batch([batch["place"], batch["lang"], *(pa.array(c, pa.list_(pa.int32())) for c in columns)], names=["place", "lang", "buckets", "counts"])

    rows = []
    for r in sorted(sample.mapInArrow(task, "place long, lang string, buckets array<int>, counts array<int>").collect(), key=lambda r: (r.place, r.lang)):
        if shares[r.lang]:
            shares[r.lang] -= 1
            rows.append(r)
    return rows


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


class Model:
    """``table`` holds each bucket's weight per language, times its inverse document frequency."""

    def __init__(self, languages: list[str], table: np.ndarray, temperature: float):
        self.languages, self.table, self.temperature = languages, table, temperature


def train(rows: list, frequencies: np.ndarray, documents: int) -> Model:
    languages = sorted({r.lang for r in rows})
    rarity = np.log((1 + documents) / (1 + frequencies)) + 1
    examples = []
    for r in rows:
        if r.buckets:
            at, counts = np.array(r.buckets), np.array(r.counts, float)
            examples.append((at, 100 * counts / counts.sum() * rarity[at], languages.index(r.lang)))
    if not examples:
        return Model([], np.zeros((BUCKETS, 0), np.float32), 1.0)
    kept_out, learned = [], []
    left = np.bincount([label for *_, label in examples]) // 5  # of each language, so that none is kept out as a whole
    for example in examples:
        (kept_out if left[example[2]] > 0 else learned).append(example)
        left[example[2]] -= 1
    shape = (BUCKETS, len(languages))
    z, squares, weights = np.zeros(shape), np.zeros(shape), np.zeros(shape)
    for _ in range(PASSES):
        for at, x, label in learned:
            own_z, own_squares = z[at], squares[at]
            w = -np.sign(own_z) * np.maximum(np.abs(own_z) - L1, 0) / ((BETA + np.sqrt(own_squares)) / ALPHA + L2)
            gap = softmax(x @ w)
            gap[label] -= 1
            slope = x[:, None] * gap
            grown = own_squares + slope**2
            z[at] = own_z + slope - (np.sqrt(grown) - np.sqrt(own_squares)) / ALPHA * w
            squares[at] = grown
    weights = -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(squares)) / ALPHA + L2)
    scores = np.array([x @ weights[at] for at, x, _ in kept_out]).reshape(-1, len(languages))
    truth = np.array([label for *_, label in kept_out], int)
    options = np.geomspace(0.1, 20, 60)
    loss = [-np.log(softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).sum() for t in options]
    return Model(languages, (weights * rarity[:, None]).astype(np.float32), float(options[int(np.argmin(loss))]))


def identified(docs: DataFrame, model: Model, *carried: str) -> DataFrame:
    """The ``carried`` columns of ``docs`` with each text's ``lang_pred`` and ``score``."""
    names = np.array([*model.languages, UNKNOWN], object)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", 4 << 20):
            bucket, owner = grams(batch["text"])
            n = batch.num_rows
            totals = np.maximum(np.bincount(owner, minlength=n), 1)
            scores = [np.bincount(owner, weights=model.table[:, c][bucket], minlength=n) for c in range(len(model.languages))]
            lettered = pc.match_substring_regex(batch["text"].fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
            if scores:
                odds = softmax(100 * np.stack(scores, axis=1) / totals[:, None] / model.temperature)
                best, score = odds.argmax(axis=1), np.where(lettered, odds.max(axis=1), 0)
            else:
                best, score = np.zeros(n, int), np.zeros(n)
            found = names[np.where(lettered, best, len(names) - 1)]
            yield pa.record_batch([*(batch[c] for c in carried), pa.array(found, pa.string()), pa.array(score)], names=[*carried, "lang_pred", "score"])

    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in carried)
    return docs.select(*carried, "text").mapInArrow(task, f"{kinds}, lang_pred string, score double")


def fit(docs: DataFrame) -> Model:
    """A model of the languages of ``docs (text, lang)``; rows without a language are left out."""
    known = docs.where("lang is not null and text is not null")
    return train(training_rows(known), *document_frequencies(known))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them (by a checksum of the id)."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    return identified(docs, fit(docs.where("not held_out")), "doc_id", "held_out")
