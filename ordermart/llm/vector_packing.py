"""Packing of training examples into sequences under several limits at once.

A sequence may hold so many tokens, so many segments and so many loss-bearing tokens. An
example is a vector of these three, and so is the room left in a sequence, each as a share of
its limit. The example whose vector has the largest dot product with the room left goes in
next: it uses most of what there is most of. When none fits whole, the one that fills most
of the room is cut, and its rest waits for a later sequence.

Each task packs the examples of its own partition from a pool of bounded size, so there is
no shuffle and nothing to plan ahead. A sequence that ends short of its tokens, because a limit
or the partition ends it, is dealt out to sequences whose lengths are powers of two, which
need no padding.

Defined cases: null texts are empty and pack as the end token alone; examples longer than a
sequence fill sequences of their own and leave a rest; repeated rows are packed each; an
empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.bpe import codec_for, vocabulary_text
from ordermart.llm.common import read_table, record_batch

END_ID = 1
#: Examples that a task chooses from; each choice looks at all of them.
POOL = 4000


class Limits(NamedTuple):
    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


class Pieces:
    """Examples, or what is left of them, to choose from."""

    def __init__(self, ids: list[np.ndarray], silent: list[int]):
        self.ids = ids
        self.start = [0] * len(ids)
        #: Tokens left of each, and how many of these come first and bear no loss.
        self.tokens = np.array(list(map(len, ids)), np.int64)
        self.silent = np.array(silent, np.int64)
        self.left = np.arange(len(ids))

    def choose(self, room: Limits, limits: Limits) -> tuple[int, int]:
        """The piece with the largest dot product with the room left, and how many tokens of it go in."""
        tokens, silent = self.tokens[self.left], self.silent[self.left]
        fitting = np.minimum(np.minimum(tokens, room.tokens), silent + room.loss_tokens)
        value = fitting * (room.tokens / limits.tokens**2) + np.maximum(fitting - silent, 0) * (room.loss_tokens / limits.loss_tokens**2)
        whole = fitting == tokens
        best = int(np.where(whole, value, -1.0).argmax() if whole.any() else value.argmax())  # a segment counts alike for all
        return int(self.left[best]), int(fitting[best])

    def take(self, i: int, size: int) -> int:
        """Remove the first ``size`` tokens of piece ``i``; returns where in the example they start."""
        start = self.start[i]
        self.start[i] += size
        self.tokens[i] -= size
        self.silent[i] = max(self.silent[i] - size, 0)
        if not self.tokens[i]:
            self.left = self.left[self.left != i]
        return start


class Packer:
    """Fills one sequence after the other; a sequence stays open from pool to pool."""

    def __init__(self, limits: Limits, first_id: int):
        self.limits, self.room, self.next_id = limits, limits, first_id
        self.open: list[tuple[tuple, np.ndarray, int]] = []  # the example's own values, its ids there, their start

    def add(self, own: list[tuple], pieces: Pieces) -> Iterator[tuple]:
        """Pack all ``pieces``; rows of the sequences that close."""
        while len(pieces.left):
            i, size = pieces.choose(self.room, self.limits)
            if not size:
                yield from self.close()
                continue
            loss = max(size - int(pieces.silent[i]), 0)
            start = pieces.take(i, size)
            self.open.append((own[i], pieces.ids[i][start : start + size], start))
            self.room = Limits(self.room.tokens - size, self.room.segments - 1, self.room.loss_tokens - loss)
            if not (self.room.tokens and self.room.segments):
                yield from self.close()

    def close(self) -> Iterator[tuple]:
        """Rows ``(*own, start, length, ids_crc32, sequence_id, offset)`` of what is open.

        A full sequence is one; any other is dealt out by the powers of two that make up its length.
        """
        length = self.limits.tokens - self.room.tokens
        sizes = [length] if not self.room.tokens else [1 << b for b in reversed(range(length.bit_length())) if length >> b & 1]
        offset = 0
        for own, ids, start in self.open:
            while len(ids):
                part = ids[: sizes[0] - offset]
                yield *own, start, len(part), zlib.crc32(part), self.next_id, offset
                ids, start, offset = ids[len(part) :], start + len(part), offset + len(part)
                if offset == sizes[0]:
                    sizes.pop(0)
                    offset, self.next_id = 0, self.next_id + 1
        self.open, self.room = [], self.limits


def pack_examples(examples: DataFrame, vocabulary: str, limits: Limits = Limits()) -> DataFrame:
    """The pieces of ``examples (doc_id, text)`` and their places in sequences within ``limits``.

    If there is a column ``prompt``, its tokens come first and bear no loss. An end token follows each text.
    """
    schema = "doc_id long, doc_tokens long, start long, length long, ids_crc32 long, sequence_id long, offset long"
    out = pa.schema([(c.split()[0], pa.int64()) for c in schema.split(", ")])
    shared = examples.sparkSession.sparkContext.broadcast(vocabulary)

    def encoded_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, np.ndarray, int]]:
        codec = codec_for(shared.value)
        for batch in batches:
            before, bounds = codec.encode(batch["prompt"])
            ids, ends = codec.encode(batch["text"])
            places = zip(bounds.tolist(), bounds[1:].tolist(), ends.tolist(), ends[1:].tolist())
            for doc_id, (a, b, c, d) in zip(batch["doc_id"].to_pylist(), places):
                yield doc_id, np.concatenate([before[a:b], ids[c:d], [END_ID]]).astype("<u4"), b - a

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits, TaskContext.get().partitionId() << 40)
        pool: list[tuple[int | None, np.ndarray, int]] = []

        def packed() -> list[tuple]:
            return list(packer.add([(doc_id, len(ids)) for doc_id, ids, _ in pool], Pieces([p[1] for p in pool], [p[2] for p in pool])))

        for example in encoded_examples(batches):
            pool.append(example)
            if len(pool) == POOL:
                rows, pool = packed(), []
                if rows:
                    yield record_batch(out, *zip(*rows))
        rows = packed() + list(packer.close())
        if rows:
            yield record_batch(out, *zip(*rows))

    prompt = F.col("prompt") if "prompt" in examples.columns else F.lit(None).cast("string")
    return examples.select("doc_id", prompt.alias("prompt"), "text").mapInArrow(task, schema)


def packed_examples(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """All documents as examples without prompts, packed into sequences of at most 2,048 tokens and 64 segments."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    order = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    return pack_examples(docs, vocabulary_text(vocabulary_path)).select(*order)
