"""Periodic runs against a search of all stretches and periods."""

import hashlib
import random

import numpy as np

from ordermart.llm import runs


def lyndon(words: list[int], i: int) -> int:
    """Longest stretch from ``i`` on that is smaller than all its own endings."""
    return max(j - i for j in range(i + 1, len(words) + 1) if all(words[i:j] < words[k:j] for k in range(i + 1, j)))


def all_runs(words: list, shortest: int) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            if length >= max(shortest, 2 * q) and not any(s <= start and start + length <= s + n_ and q % p == 0 for s, n_, p in found):
                found.append((start, length, q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def text_with_runs(draw: random.Random, n: int) -> list[str]:
    words: list[str] = []
    while len(words) < n:
        if draw.random() < 0.5:
            words += (draw.choices("abcde", k=draw.randint(1, 12)) * 9)[: draw.randint(1, 60)]
        else:
            words += draw.choices("abcdefghijklmnop", k=draw.randint(1, 20))
    return words[:n]


def test_lyndon_array_equals_its_definition():
    draw = random.Random(1)
    for _ in range(300):
        words = draw.choices(range(draw.randint(1, 4)), k=draw.randint(1, 30))
        other = draw.choices(range(3), k=5)
        got = runs.lyndon_array(np.array([-1, *words, -2, *other])).tolist()
        assert got == [0, *(lyndon(words, i) for i in range(len(words))), 0, *(lyndon(other, i) for i in range(5))]


def test_runs_equal_all_stretches():
    draw = random.Random(2)
    for _ in range(150):
        texts = [text_with_runs(draw, draw.choice([0, 1, 11, 12, 13, 40, 150])) for _ in range(4)]
        flat = np.array([ord(w) - 97 for t in texts for w in t], np.int64)
        ends = np.cumsum([0, *map(len, texts)])
        expected = [(ends[k] + s, n, q) for k, t in enumerate(texts) for s, n, q in all_runs(t, 12)]
        assert runs.runs_of(flat, ends).tolist() == [list(r) for r in expected]


def test_report_of_a_table(spark):
    # Texts made up for the test: missing, blank, repeated, beyond ASCII, with a very long run.
    draw = random.Random(3)
    texts = [None, "", " \n", "one", "ha " * 12, "ha " * 11, "é ü " * 9 + "x", "no\x0brun\x0chere", "a b c d e f\n" * 50_000]
    texts += [" ".join(text_with_runs(draw, 200)) for _ in range(40)] + ["ha " * 12]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in runs.run_report(docs).collect()}
    assert len(got) == len(texts)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in enumerate(texts):
        words = (text or "").split()
        found = [(0, 300_000, 6)] if len(words) > 1000 else all_runs(words, 12)
        best = max(found, key=lambda r: (r[1], -r[0], -r[2]), default=(None, None, None))
        dropped = {j for s, n, q in found for j in range(s + q, s + n)}
        row = got[i]
        assert (row.n_runs, row.start, row.length, row.period) == (len(found), *best)
        assert row.exponent_milli == (best[1] and 1000 * best[1] // best[2])
        assert row.runs_sha256 == sha("".join(f"{s},{n},{q}\n" for s, n, q in found))
        assert row.collapsed_sha256 == sha(" ".join(w for j, w in enumerate(words) if j not in dropped))
    assert runs.run_report(docs.limit(0)).collect() == []
