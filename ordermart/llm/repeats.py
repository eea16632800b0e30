"""Removal of long byte strings that occur more than once in a corpus.

A byte of a document goes if it lies in any string of ``length`` bytes that also starts
somewhere else, in the same document or another. Strings never cross documents, and all
are judged on the input.

1. *Anchors.* Of every window of ``length`` bytes, the smallest hash over its ``ANCHOR``-byte
   pieces depends on the window's bytes alone, so equal windows have equal anchors. Runs of
   neighbouring windows with one anchor are kept together. An anchor found once holds no
   repeated window, unless its piece repeats within the run (``loops``: "so so so ...");
   runs of one anchor with equal bytes repeat as a whole.
2. *Suffix blocks.* What remains are anchors with differing surroundings. One copy of each
   run goes to the anchor's block. There a Burrows-Wheeler transform is expanded breadth
   first by backward extension: prefixes common to neighbouring suffixes come out by
   increasing length, and the expansion stops at ``length``. Neighbours that have not been
   told apart by then share a whole window.
3. An anchor with more surroundings than one block takes (a notice in a large part of all
   documents) is anchored anew with whole windows as pieces; then equal anchors mean equal
   windows, and counting settles it.
4. Each document's repeated windows are joined to its text, which loses them.

Defined cases: a null text is empty; texts shorter than ``length`` stay as they are;
rows that repeat both id and text are separate occurrences; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.common import by_bytes, encoded, ranges, read_table, record_batch, stored, text_key

LENGTH = 200
ANCHOR = 64
#: Most differing surroundings of one anchor that a block takes.
MOST_SURROUNDINGS = 4000
#: Bytes of text a suffix block gathers before it is worked out.
BLOCK_BYTES = 1 << 20
#: Symbols of a suffix that one integer holds.
PACKED = 7

RUN = "k1 long, k2 long, start int, windows int, anchor long, digest long, loops boolean"
SPAN = "k1 long, k2 long, start int, windows int"
SLICE = "k1 long, k2 long, start int, anchor long, single boolean, body binary"


def piece_hashes(body: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size``-byte piece of ``body``."""

    def doubled(width: int) -> tuple[np.ndarray, int]:
        if width == 1:
            return body.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15
        half, power = doubled(width // 2)
        both = half[: len(half) - width // 2] * np.uint64(power) + half[width // 2 :]
        power = power * power % 2**64
        if width % 2:
            both = both[:-1] * np.uint64(0x9E3779B97F4A7C15) + body[width - 1 :]
            power = power * 0x9E3779B97F4A7C15 % 2**64
        return both, power

    h, _ = doubled(size)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def anchored_runs(body: bytes, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Start, number of windows, anchor, digest and ``loops`` of each run of windows with one anchor."""
    pieces, width = piece_hashes(np.frombuffer(body, np.uint8), anchor), length - anchor + 1
    least = window_minima(pieces, width)
    highest = ~window_minima(~np.pad(least, width - 1), width)  # over the windows that hold a piece
    chosen = pieces[pieces == highest]
    again = chosen[1:][chosen[1:] == chosen[:-1]]
    cuts = np.flatnonzero(least[1:] != least[:-1]) + 1
    starts, ends = np.append(0, cuts), np.append(cuts, len(least))
    view = memoryview(body)
    digests = [xxhash.xxh3_64_intdigest(view[a : b + length - 1]) for a, b in zip(starts.tolist(), ends.tolist())]
    anchors = least[starts]
    loops = np.isin(anchors, again)
    return starts, ends - starts, anchors.view(np.int64), np.array(digests, np.uint64).view(np.int64), loops


def runs_of(rows: DataFrame, length: int, anchor: int) -> DataFrame:
    """The runs of every row ``(k1, k2, start, body)``; ``start`` is where the body begins."""
    kinds = {"k1": pa.int64(), "k2": pa.int64(), "start": pa.int32(), "windows": pa.int32()}
    out = pa.schema(kinds | {"anchor": pa.int64(), "digest": pa.int64(), "loops": pa.bool_()})

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "body", 8 << 20):
            found = [[] for _ in out]
            for k1, k2, begin, body in zip(batch["k1"].to_pylist(), batch["k2"].to_pylist(), batch["start"].to_pylist(), encoded(batch["body"])):
                if len(body) >= length:
                    starts, *more = anchored_runs(body, length, anchor)
                    same = np.ones(len(starts), np.int64)
                    for column, values in zip(found, (same * k1, same * k2, starts + begin, *more)):
                        column.append(values)
            if found[0]:
                yield record_batch(out, *map(np.concatenate, found))

    return rows.select("k1", "k2", "start", "body").mapInArrow(task, RUN)


def sort_order(values: np.ndarray, most: int) -> np.ndarray:
    """The order that sorts ``values``, none over ``most``; sorting packed integers is faster than ``argsort``."""
    bits = len(values).bit_length()
    if most.bit_length() + bits > 63:
        return np.argsort(values)
    return np.sort(values << bits | np.arange(len(values))) & (1 << bits) - 1


def suffix_order(symbols: np.ndarray, piece: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix array, its inverse, and where neighbours differ within ``PACKED`` symbols.

    ``symbols`` holds byte values plus one and a 0 after each piece; a 0 sorts by its piece
    number, so all suffixes differ. ``ends`` is the position of each position's own 0.
    """
    n = len(symbols)
    padded = np.concatenate((symbols, np.zeros(PACKED, np.int64)))
    key = np.zeros(n, np.int64)
    for i in range(PACKED):
        key = (key << 9) | np.where(np.arange(n) + i <= ends, padded[i : i + n], 0)
    order = np.argsort(key)
    key = key[order]
    told_apart = np.ones(n + 1, bool)
    told_apart[1:n] = (key[1:] != key[:-1]) | (key[1:] & 511 == 0)
    first = told_apart.copy()
    first[1:n] = key[1:] != key[:-1]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first[:n], np.arange(n), 0))
    width, pieces = PACKED, int(piece[-1]) + 1
    while True:
        open_ = np.flatnonzero(~(first[:n] & first[1:]))  # places of the order shared by several suffixes
        if not len(open_):
            return order, rank, told_apart
        at = order[open_]
        ahead = at + width
        inside = ahead <= ends[at]
        second = np.where(inside, pieces + rank[np.where(inside, ahead, 0)], piece[at])
        both = rank[at] * (n + pieces) + second
        by = sort_order(both, n * (n + pieces))
        at, both = at[by], both[by]
        order[open_] = at
        new = np.append(True, both[1:] != both[:-1])
        first[open_[new]] = True
        rank[at] = np.maximum.accumulate(np.where(new, open_, 0))
        width *= 2


def repeated_starts(pieces: list[bytes], length: int) -> np.ndarray:
    """Marks each position of the pieces, laid end to end with one gap after each, where a
    ``length``-byte string starts that also starts at another position."""
    sizes = np.array([len(p) + 1 for p in pieces])
    symbols = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64) + 1
    stops = np.cumsum(sizes) - 1
    symbols[stops] = 0
    piece = np.repeat(np.arange(len(pieces)), sizes)
    order, rank, told_apart = suffix_order(symbols, piece, stops[piece])
    n = len(symbols)
    before = symbols[order - 1]  # the transform; a piece's first suffix has a gap before it
    back = rank[order - 1]  # where the suffix one symbol longer stands
    left = np.flatnonzero(told_apart[:n])
    right = np.flatnonzero(told_apart[1:])
    for _ in range(PACKED, length):
        one = left == right
        single = left[one]
        single = back[single[before[single] > 0]]
        many_left, many_size = left[~one], (right - left + 1)[~one]
        inside = ranges(many_left, many_size)
        owner = np.repeat(np.arange(len(many_left)), many_size)
        keep = before[inside] > 0
        to, group = back[inside[keep]], owner[keep] * 512 + before[inside[keep]]
        by = sort_order(to, n)
        to, group = to[by], group[by]
        turn = np.flatnonzero(group[1:] != group[:-1])
        lefts = to[np.append(0, turn + 1)] if len(to) else to
        rights = to[np.append(turn, len(to) - 1)] if len(to) else to
        left, right = np.concatenate((single, lefts)), np.concatenate((single, rights))
        new = ~told_apart[right + 1]
        left, right = left[new], right[new]
        if not len(left):
            break
        told_apart[right + 1] = True
    marks = np.zeros(n, bool)
    marks[order] = ~(told_apart[:n] & told_apart[1:])
    return marks


def spans_in_blocks(slices: DataFrame, length: int) -> DataFrame:
    """Repeated windows of the slices marked ``single``; slices of one anchor are compared."""
    out = pa.schema([("k1", pa.int64()), ("k2", pa.int64()), ("start", pa.int32()), ("windows", pa.int32())])

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        bodies = [r[4] for r in rows]
        marks = repeated_starts(bodies, length)
        found, at = [], 0
        for (k1, k2, start, single, body) in rows:
            own = marks[at : at + len(body)]
            at += len(body) + 1
            if single and own.any():
                edges = np.flatnonzero(np.diff(np.concatenate(([0], own.view(np.int8), [0]))))
                found += [(k1, k2, start + a, b - a) for a, b in edges.reshape(-1, 2).tolist()]
        return record_batch(out, *(zip(*found) if found else [[]] * 4))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, last = [], 0, None
        for batch in batches:
            for anchor, *row in zip(*(batch[c].to_pylist() for c in ("anchor", "k1", "k2", "start", "single", "body"))):
                if size >= BLOCK_BYTES and anchor != last:
                    yield solve(rows)
                    rows, size = [], 0
                rows.append(row)
                size, last = size + len(row[-1]), anchor
        if rows:
            yield solve(rows)

    return slices.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(task, SPAN)


def cut_slices(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the ``wanted`` runs, taken out of their documents."""
    per_text = wanted.groupBy("k1", "k2").agg(F.collect_list(F.struct("start", "windows", "anchor", "single")).alias("runs"))
    run = F.col("run")
    return (
        texts.join(per_text, ["k1", "k2"])
        .dropDuplicates(["k1", "k2"])
        .select("k1", "k2", "body", F.explode("runs").alias("run"))
        .select(
            "k1",
            "k2",
            run.start.alias("start"),
            run.anchor.alias("anchor"),
            run.single.alias("single"),
            F.substring(F.col("body"), run.start + 1, run.windows + F.lit(length - 1)).alias("body"),
        )
    )


def repeated_spans(texts: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, most: int = MOST_SURROUNDINGS) -> DataFrame:
    """Starts of repeated windows as runs ``(k1, k2, start, windows)`` of ``texts (k1, k2, body)``."""
    runs = stored(runs_of(texts.withColumn("start", F.lit(0)), length, anchor), "runs")
    shared = (
        runs.groupBy("anchor")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("digest").alias("low"),
            F.max("digest").alias("high"),
            F.max("loops").alias("looped"),
        )
        .where("n > 1 or looped")
        .select("anchor", F.expr("low != high or n = 1").alias("mixed"))
    )
    found = stored(runs.join(shared, "anchor"), "shared-runs")
    alike = found.where("not mixed").select("k1", "k2", "start", "windows")

    mixed = found.where("mixed")
    classes = stored(
        mixed.groupBy("anchor", "digest").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("k1", "k2", "start", "windows")).alias("first")
        ),
        "surroundings",
    )
    copied = mixed.join(classes.where("n > 1").select("anchor", "digest"), ["anchor", "digest"], "left_semi")
    crowded = classes.groupBy("anchor").agg(F.count(F.lit(1)).alias("classes"), F.max(F.col("n") == 1).alias("any_single"))
    wanted = classes.join(crowded.where("any_single"), "anchor").select(
        "anchor", "first.*", (F.col("n") == 1).alias("single"), (F.col("classes") > most).alias("crowded")
    )
    slices = stored(
        cut_slices(texts, wanted.withColumn("single", F.struct("single", "crowded")), length).select(
            "k1", "k2", "start", "anchor", "single.*", "body"
        ),
        "slices",
    )
    compared = spans_in_blocks(slices.where("not crowded").drop("crowded"), length)

    whole = runs_of(slices.where("crowded"), length, length)
    again = whole.groupBy("anchor").agg(F.sum("windows").alias("n")).where("n > 1")
    counted = whole.join(again, "anchor", "left_semi")
    spans = [alike, *(x.select("k1", "k2", "start", "windows") for x in (copied, compared, counted))]
    return spans[0].unionByName(spans[1]).unionByName(spans[2]).unionByName(spans[3])


def covered(spans: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """The maximal byte ranges under windows starting at ``start`` to ``start + windows - 1``."""
    out: list[list[int]] = []
    for start, windows in sorted(spans):
        end = start + windows + length - 1
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def with_windows(rows: DataFrame, length: int = LENGTH, **limits: int) -> DataFrame:
    """``rows (k1, k2, body, ...)`` with ``windows``: their repeated windows, or null."""
    spans = repeated_spans(rows.select("k1", "k2", "body"), length, **limits)
    each = spans.groupBy("k1", "k2").agg(F.collect_set(F.struct("start", "windows")).alias("windows"))
    return rows.join(each, ["k1", "k2"], "left")


def keyed(docs: DataFrame) -> DataFrame:
    """The whole row as ``row``, its key, and its text's bytes as ``body``."""
    return docs.select(F.struct("*").alias("row"), *text_key(), F.coalesce("text", F.lit("")).cast("binary").alias("body"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses: bytes, maximal runs, and a digest of the bytes that stay."""
    rows = keyed(read_table(spark, folder, "documents").select("doc_id", "text"))
    out = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for doc_id, body, windows in zip(*(batch[c].to_pylist() for c in ("doc_id", "body", "windows"))):
                gone = covered([(w["start"], w["windows"]) for w in windows or ()], LENGTH)
                kept, at = hashlib.sha256(), 0
                for a, b in gone:
                    kept.update(body[at:a])
                    at = b
                kept.update(body[at:])
                made.append((doc_id, len(body), sum(b - a for a, b in gone), len(gone), kept.hexdigest()))
            yield record_batch(out, *zip(*made)) if made else record_batch(out, *[[]] * 5)

    return with_windows(rows).select("row.doc_id", "body", "windows").mapInArrow(
        task, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` without the repeated bytes of their texts; other columns stay, ``n_chars`` follows.

    A removed range shrinks to whole characters. A text that loses nothing is returned
    as it is, and a text of repeats alone becomes empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for body, windows in zip(batch["body"].to_pylist(), batch["windows"].to_pylist()):
                parts, at = [], 0
                for a, b in covered([(w["start"], w["windows"]) for w in windows or ()], length):
                    while a < b and body[a] & 0xC0 == 0x80:
                        a += 1
                    while a < b < len(body) and body[b] & 0xC0 == 0x80:
                        b -= 1
                    parts.append(body[at:a])
                    at = b
                texts.append(b"".join([*parts, body[at:]]).decode())
            yield pa.record_batch([batch["row"], pa.array(texts, pa.string())], names=["row", "kept_text"])

    rows = keyed(docs)
    kind = rows.schema["row"].dataType
    done = with_windows(rows, length).select("row", "body", "windows").mapInArrow(cut, f"row {kind.simpleString()}, kept_text string")
    text = F.when(F.col("row.text").isNull(), F.col("row.text")).otherwise(F.col("kept_text"))
    new = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return done.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
