"""Packing of tokenised documents into sequences of a fixed length by minimum bin slack.

Each sequence is filled with the fullest combination of pieces that fits it: a bitset holds
the sums that the available lengths reach, and the combination that leaves the least room,
always with the longest piece still there, is taken out. Pieces of one length are
interchangeable, so the plan works on the number of pieces of each length, never on the
pieces: it takes each combination as often as the counts allow. Its size depends on the
sequence length alone, however many documents there are.

The pieces of each length are then numbered in parallel, in slots of a hash, and the number
tells a piece its sequence and place.

Defined cases: a null text is empty and packs as the end token alone; documents longer than
a sequence are cut into full pieces and a rest; repeated rows are packed each; an empty
table gives no rows.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.bpe import WordCodec, encode_texts, vocabulary_text
from ordermart.llm.common import read_table, stored

SEQUENCE = 2048
END_ID = 0
#: About how many pieces of one length one task numbers.
SLOT_ROWS = 100_000


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of the longest length and others, within ``counts``, that leaves the least of ``room``."""
    longest = max(counts)
    room -= longest
    mask = (1 << room + 1) - 1
    sums = [(0, 1)]  # after each piece: its length, the sums reached so far
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length] - (length == longest), room // length)):
            reached = sums[-1][1] | sums[-1][1] << length & mask
            if reached == sums[-1][1]:
                break
            sums.append((length, reached))
        if sums[-1][1] >> room:
            break
    total = sums[-1][1].bit_length() - 1
    taken = {longest: 1}
    for (length, _), (_, before) in zip(sums[:0:-1], sums[-2::-1]):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + 1
            total -= length
    return taken


def fill_plan(counts: dict[int, int], room: int = SEQUENCE) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: rows ``(length, first, end, each, offset, sequence)``.

    Pieces numbered ``first`` to ``end - 1`` among their length fill the sequences from
    ``sequence`` on, ``each`` pieces to a sequence, side by side from ``offset``.
    """
    left, used, plan, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        taken = fullest(left, room)
        times = min(left[length] // n for length, n in taken.items())
        offset = 0
        for length, n in taken.items():
            plan.append((length, used[length], used[length] + n * times, n, offset, sequence))
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
            offset += n * length
        sequence += times
    return plan


def place(pieces: DataFrame, room: int = SEQUENCE) -> DataFrame:
    """``pieces``, which have a ``length`` of 1 to ``room``, with ``sequence_id`` and ``offset``.

    Columns ``doc_id`` and ``piece`` order the pieces of one length. ``pieces`` is read
    several times and should be stored.
    """
    spark = pieces.sparkSession
    slots = 1 + pieces.count() // SLOT_ROWS
    pieces = pieces.withColumn("slot", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slots)))
    per_slot = pieces.groupBy("length", "slot").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in per_slot.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(fill_plan(counts, room), "length long, first long, end long, each long, place long, sequence long")
    earlier = Window.partitionBy("length").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_slot.select("length", "slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "slot").orderBy("doc_id", "piece")
    numbered = (
        pieces.withColumn("number", F.row_number().over(own) - 1)
        .join(starts, ["length", "slot"])
        .withColumn("number", F.col("number") + F.col("before"))
        .drop("slot", "before")
    )
    since = F.col("number") - F.col("first")
    return (
        numbered.join(F.broadcast(plan), "length")  # a few rows per length up to ``room``
        .where("number >= first and number < end")
        .withColumn("sequence_id", F.col("sequence") + F.floor(since / F.col("each")))
        .withColumn("offset", F.col("place") + since % F.col("each") * F.col("length"))
        .drop("number", *plan.columns[1:])
    )


def pack(docs: DataFrame, vocabulary: str, room: int = SEQUENCE) -> DataFrame:
    """The pieces of ``docs (doc_id, text)`` with their place in sequences of ``room`` tokens."""

    def pieces(doc_id, ids: np.ndarray, _: WordCodec) -> list[tuple]:
        ids = np.append(ids, np.uint32(END_ID))
        cut = [ids[a : a + room] for a in range(0, len(ids), room)]
        return [(doc_id, i, i * room, len(p), zlib.crc32(p)) for i, p in enumerate(cut)]

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return place(stored(encode_texts(docs, vocabulary, schema, pieces), "pieces"), room)


def packed_documents(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack(read_table(spark, folder, "documents"), vocabulary_text(vocabulary_path))
