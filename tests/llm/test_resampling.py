"""Importance weights of whole documents against n-grams counted one by one."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from ordermart.llm import resampling


def buckets(text: str | None) -> list[int]:
    """Four-byte strings by multiplicative hash, and pairs of neighbouring words as repeated (1) or not (0)."""
    body, words = (text or "").encode(), (text or "").split()
    strings = [int.from_bytes(body[i : i + 4], "little") * 2654435761 % 2**32 >> 16 | 2 for i in range(len(body) - 3)]
    return strings + [int(a == b) for a, b in zip(words, words[1:])]


def test_weights_equal_plain_counts(spark, scratch):
    draw = random.Random(4)
    good = lambda: " ".join(draw.choices(["clear", "prose", "reads", "über", "well"], k=30))
    poor = lambda: " ".join(draw.choices(["x1x1", "click", "click", "%%%%"], k=30))
    texts = [good() if i % 2 else poor() for i in range(80)] + [None, "", "abc", "one one one one"]
    texts += [texts[1]] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    labels = [(i, i % 2, 0) for i in range(40)] + [(41, None, 0), (9999, 1, 0)]
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    size = resampling.BUCKETS
    everything = Counter(b for t in texts for b in buckets(t))
    target = Counter(b for i in range(1, 40, 2) for b in buckets(texts[i]))
    share = lambda counts, b: (counts[b] + 1) / (sum(counts.values()) + size)
    expected = [sum(math.log(share(target, b) / share(everything, b)) for b in buckets(t)) for t in texts]

    rows = {r.doc_id: r for r in resampling.quality_sample(spark, scratch).collect()}
    assert [rows[i].weight for i in range(len(texts))] == pytest.approx(expected)
    kept, left = ([r for r in rows.values() if r.kept is k] for k in (True, False))
    assert min(r.score for r in kept) > max(r.score for r in left)
    assert all(rows[i].kept == (i % 2 == 1) for i in range(80))
