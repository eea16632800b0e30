"""Quality rules and importance resampling on texts made up for the test."""

import random
from itertools import product

import numpy as np
import pyarrow as pa

from ordermart.llm import line_labels, resampling

SCHEMA = "doc_id long, text string, row string"


def labelled_texts(spark, n: int = 120):
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("aeiourstln") for _ in range(draw.randint(2, 7)))
    prose = lambda: "\n".join(" ".join(word() for _ in range(30)) + "." for _ in range(3))
    junk = lambda: "\n".join(" | ".join(word().upper() + "***" for _ in range(20)) for _ in range(3))
    rows = [(i, prose() if i % 4 else junk(), "own") for i in range(n)]
    odd = [(None, prose(), None), (n, None, "x"), (n + 1, "", "x"), (n + 1, "", "x")]
    labels = [(i, int(i % 4 > 0)) for i in range(n)] + [(5, None), (None, 1)]
    return spark.createDataFrame(rows + odd, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int")


def test_base_counts():
    text = "One two\n three # four\n\nOne two\none two three four five six one two three four five six é"
    lines = line_labels.Lines(pa.array([text, None, "", "a b c d e a b c d e"]))
    assert lines.per_document(lines.words).tolist() == [20, 0, 0, 10]
    assert lines.per_document(lines.counts["char"]).tolist() == [len("".join(text.split())), 0, 0, 10]
    assert lines.per_document(lines.counts["symbol"]).tolist() == [1, 0, 0, 0]
    assert lines.per_document(lines.repeated).tolist() == [1, 0, 0, 0]
    assert lines.repeat_words().tolist() == [12, 0, 0, 10]


def test_decoding_finds_the_best_path():
    draw = np.random.default_rng(1)
    weights, moves = draw.normal(size=(line_labels.FEATURES, 2)), draw.normal(size=(2, 2))
    sizes = [1, 5, 3, 5]
    owner = np.repeat(np.arange(4), sizes)
    features = draw.integers(0, line_labels.FEATURES, (len(owner), 4))
    got, at = line_labels.decode(features, owner, weights, moves), 0
    score = weights[features].sum(axis=1)
    for size in sizes:
        value = lambda path: sum(score[at + i, c] for i, c in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:]))
        assert tuple(got[at : at + size]) == max(product((0, 1), repeat=size), key=value)
        at += size


def test_both_filters_keep_prose_and_drop_junk(spark):
    docs, labels = labelled_texts(spark)
    for select in (line_labels.passing, resampling.resampled):
        kept = select(docs, docs, labels)
        assert kept.columns == docs.columns
        ids = [r.doc_id for r in kept.collect()]
        good = [i for i in range(120) if i % 4]
        assert len(set(good) & set(ids)) >= 0.95 * len(good) and None in ids
        assert not [i for i in ids if i is not None and i < 120 and i % 4 == 0]
        assert select(docs.limit(0), docs, labels).collect() == []
        assert select(docs, docs, labels.limit(0)).count() > 0


def test_lines_far_down_are_learned_from(spark, monkeypatch):
    """Made up for the test: documents alike for 300 lines, after which the bad ones hold only capitals."""
    seen = []
    monkeypatch.setattr(line_labels, "train", lambda features, owner, labels: seen.append((len(features), max(np.bincount(owner)))))
    docs = [(i, "plain words here\n" * 300 + ("LOUD WORDS HERE\n" * 50 if i % 2 else "")) for i in range(6)]
    labels = [(i, 1 - i % 2) for i in range(6)]
    line_labels.fit(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int"))
    assert seen == [(6 * 300 + 3 * 50, line_labels.CHAIN_LINES)]


def test_last_sampled_score(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SORTED_ROWS", 5)
    values = [float(i % 50) for i in range(300)] + [1e6, -1e6]
    scores = spark.createDataFrame([(v,) for v in values], "score double")
    for k in (1, 2, 100, 302):
        assert resampling.kth_largest(scores, k) == sorted(values, reverse=True)[k - 1]
