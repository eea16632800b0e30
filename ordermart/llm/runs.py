"""Runs of repeated word sequences in texts, and the texts without the repeats.

A run is a stretch of words in which words one period apart are equal, at least twice the
period long, that no neighbouring word extends.

1. Every run of interest repeats some six words one period on, so only stretches made of
   repeated six-word windows are looked at. This leaves out no run, and most prose.
2. The first phase of Baier's suffix sorting groups the places of a text by the longest
   Lyndon word that starts there, which gives the Lyndon array without a suffix array. It is
   run under the order of the words and under its reverse.
3. Each run has one of these Lyndon words as its root. Roots are extended both ways by longest
   common extensions, read from the ranks of all spans whose length is a power of two.

Defined cases: null, empty and blank texts have no words and no runs; rows that repeat are
treated each; an empty table gives no rows. Memory grows with the longest text: its periodic
words take 4 bytes for each doubling of their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.common import by_bytes, ranges, words_of
from ordermart.llm.shingles import mixed

#: The shortest run looked for, and the windows that each such run repeats one period on.
SHORTEST = 12
WINDOW = SHORTEST // 2
#: Bytes of text worked on at once, or one longer text.
BATCH_BYTES = 4_000_000


def periodic_places(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Marks the words that may be in a run; a run's words are all marked, without a gap.

    A window stays only while it occurs again within its own unbroken stretch.
    """
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    hashes = text.astype(np.uint64)
    padded = np.append(words.astype(np.uint64), np.zeros(WINDOW, np.uint64))
    for i in range(WINDOW):
        hashes = mixed(hashes + padded[i : i + len(words)] + np.uint64(0x9E3779B97F4A7C15))
    at = np.flatnonzero(np.arange(len(words)) + WINDOW <= ends[1:][text])
    at = at[np.argsort(hashes[at], kind="stable")]
    twin = hashes[at[1:]] == hashes[at[:-1]]
    while True:
        again = np.append(twin, False) | np.append(False, twin)
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, at[again], 1)
        np.add.at(change, at[again] + WINDOW, -1)
        marked = np.cumsum(change[:-1]) > 0
        stretch = np.cumsum(~marked | np.append(True, text[1:] != text[:-1])[: len(words)])
        still = twin & (stretch[at[1:]] == stretch[at[:-1]])
        if (still == twin).all():
            return marked
        twin = still


def lyndon_array(words: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word at each place; 0 for negative words, one of which precedes each text.

    Places with the same Lyndon prefix so far form a group; groups are finished from the
    greatest down. A finished group's prefix is appended to that of the nearest unfinished
    place to its left, as many times as it follows there, which splits that place's group.
    """
    found = [0] * len(words)
    order = np.argsort(words, kind="stable")
    order = order[np.count_nonzero(words < 0) :]
    if not len(order):
        return np.array(found, np.int64)
    begins = np.flatnonzero(np.diff(words[order])) + 1
    members = [part.tolist() for part in np.split(order, begins)]
    bottom = len(members)  # what lies below the smallest group
    below, above = [bottom, *range(bottom)], [*range(1, bottom + 1), 0]
    length, live = [1] * (bottom + 1), [*map(len, members), 0]
    members.append([])
    group = [-1] * len(words)
    for g, places in enumerate(members):
        for i in places:
            group[i] = g
    left = list(range(len(words)))  # itself if unfinished, else a place on the way to the nearest unfinished one
    g = bottom - 1
    while g != bottom:
        own = [i for i in members[g] if group[i] == g] if live[g] else ()
        members[g], size = (), length[g]
        for i in own:
            found[i], left[i] = size, i - 1
        follow: dict[int, int] = {}
        for i in own:
            j = i - 1
            while left[j] != j:
                left[j] = j = left[left[j]]
            left[i] = j
            if group[j] >= 0:
                follow[j] = follow.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in follow.items():
            moves.setdefault((times, group[j]), []).append(j)
        for times, old in sorted(moves, reverse=True) if len(moves) > 1 else moves:
            places = moves[times, old]
            if live[old] == len(places):
                length[old] += times * size
                continue
            new, up = len(members), above[old]
            members.append(places)
            length.append(length[old] + times * size)
            live.append(len(places))
            live[old] -= len(places)
            below.append(old)
            above.append(up)
            above[old] = below[up] = new
            for j in places:
                group[j] = new
        g = below[g]
    return np.array(found, np.int64)


class Extensions:
    """Longest common extensions of places of a sequence, to the right and to the left."""

    def __init__(self, words: np.ndarray, longest: int):
        self.ranks = [pd.factorize(words)[0].astype(np.int32)]
        while 2 << len(self.ranks) - 1 <= longest:
            last, half = self.ranks[-1], 1 << len(self.ranks) - 1
            self.ranks.append(pd.factorize(last[:-half].astype(np.int64) << 32 | last[half:])[0].astype(np.int32))

    def right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on, where ``a < b``."""
        first = b
        for k in reversed(range(len(self.ranks))):
            ranks = self.ranks[k]
            same = (b < len(ranks)) & (ranks[np.minimum(a, len(ranks) - 1)] == ranks[np.minimum(b, len(ranks) - 1)])
            a, b = a + (same << k), b + (same << k)
        return b - first

    def left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b``, where ``a < b``."""
        first = a
        for k in reversed(range(len(self.ranks))):
            ranks, step = self.ranks[k], 1 << k
            same = (a >= step) & (ranks[np.maximum(a - step, 0)] == ranks[np.maximum(b - step, 0)])
            a, b = a - (same << k), b - (same << k)
        return first - a


def runs_of(words: np.ndarray, ends: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """All runs of numbered words as rows ``start, length, period``, by start and then period.

    ``ends`` parts the texts, after a first 0; starts count from the first word of all.
    ``shortest`` is at least ``SHORTEST``.
    """
    if not len(words):
        return np.zeros((0, 3), np.int64)
    marked = periodic_places(words, ends)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    at = np.flatnonzero(marked)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    # The marked stretches side by side, each after a word of its own: -1, -2 and so on.
    begins = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (text[at[1:]] != text[at[:-1]])))
    sizes = np.diff(np.append(begins, len(at)))
    number = np.repeat(np.arange(len(begins)), sizes)
    place = np.arange(len(at)) + number + 1
    joined = np.zeros(len(at) + len(begins), np.int64)
    joined[begins + np.arange(len(begins))] = -1 - np.arange(len(begins))
    joined[place] = words[at]
    top = int(words.max())
    up, down = lyndon_array(joined), lyndon_array(np.where(joined < 0, joined, top - joined))
    other = place[up[place] != down[place]]
    roots, period = np.append(place, other), np.append(up[place], down[other])
    reach = Extensions(joined, int(sizes.max()))
    before = reach.left(roots, roots + period)
    length = before + period + reach.right(roots, np.minimum(roots + period, len(joined)))
    full = length >= np.maximum(shortest, 2 * period)
    start = at[np.searchsorted(place, (roots - before)[full])]
    return np.unique(np.stack([start, period[full], length[full]], axis=1), axis=0)[:, [0, 2, 1]]


def without_repeats(count: int, runs: np.ndarray) -> np.ndarray:
    """Marks the words that stay when each run keeps its first period only."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """The runs of each document ``(doc_id, text)`` and its text without their repeats.

    Gives ``doc_id, n_words, runs`` (structs of ``start``, ``length`` and ``period`` in words, by
    start and period) and ``collapsed``, the words that stay joined by one space.
    """
    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            split, ends = words_of(batch["text"].fill_null(""))
            number = split.indices.to_numpy()
            runs = runs_of(number, ends, shortest)
            kept = without_repeats(len(number), runs)
            owner = np.searchsorted(ends, runs[:, 0], side="right") - 1
            starts = runs[:, 0] - ends[owner]
            structs = pa.StructArray.from_arrays([starts, runs[:, 1], runs[:, 2]], names=["start", "length", "period"])
            lists = pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(ends))).astype(np.int32), structs)
            yield pa.record_batch([batch["doc_id"], np.diff(ends), lists, joined_words(split, kept, ends)], names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(task, schema)


def joined_words(words: pa.DictionaryArray, kept: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Each text's ``kept`` words joined by one space."""
    letters = np.frombuffer(words.dictionary.buffers()[2] or b"", np.uint8)
    bounds = np.frombuffer(words.dictionary.buffers()[1], np.int32)
    number = words.indices.to_numpy()[kept]
    per_text = np.append(0, np.cumsum(kept))[ends]
    sizes = (bounds[1:] - bounds[:-1])[number].astype(np.int64)
    room = np.append(0, np.cumsum(sizes + 1))  # each word with a space before it
    out = np.full(room[-1], ord(" "), np.uint8)
    out[ranges(room[:-1] + 1, sizes)] = letters[ranges(bounds[:-1][number].astype(np.int64), sizes)]
    first = per_text[:-1][np.diff(per_text) > 0]
    keep = np.ones(len(out), bool)
    keep[room[first]] = False
    ends_at = room[per_text] - np.append(0, np.cumsum(np.diff(per_text) > 0))
    return pa.Array.from_buffers(pa.string(), len(ends) - 1, [None, pa.py_buffer(ends_at.astype(np.int32)), pa.py_buffer(out[keep])])


def run_report(docs: DataFrame) -> DataFrame:
    """Of each document: its number of runs, its longest run, and digests of all runs and of the collapsed text.

    The longest run is the first of that length, with the smallest period. ``exponent_milli``
    says how often it repeats, in thousandths. Documents without runs have nulls there.
    """
    best = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return periodic_runs(docs).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("best.length * 1000 div -best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
