"""Fill-in-middle rearrangement of documents, by piece tables.

A document is a list of descriptors, each a span of an immutable buffer: the text, or one of
the three sentinels. Cutting the text splits its descriptor, an arrangement permutes the
list, and the inverse permutation restores it. No text is copied until it is written out,
and digests stream over the descriptors.

A text is cut in two places into prefix, middle and suffix and written in one of two forms:
``psm`` (prefix, suffix, middle) or ``spm`` (suffix, prefix, middle), each part after its
sentinel. Places and form are drawn from a hash of the document's id, so they are the same
on every run and cluster.

Defined cases: null and empty texts, texts that contain a sentinel, and the share of
documents that is left out stay ``plain``, that is as they are; a null id draws like an empty
one; rows that repeat are rearranged each and alike; a part may be empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ordermart.llm.common import read_table, record_batch

SENTINELS = ("<P>", "<S>", "<M>")
#: The order in which each form writes the pieces: sentinels 0 to 2, then prefix, middle, suffix.
ARRANGEMENTS = {"psm": (0, 3, 1, 5, 2, 4), "spm": (1, 5, 0, 3, 2, 4)}
#: Characters that a digest takes in at once.
BLOCK = 1 << 20


class PieceTable:
    """A text as ``pieces``: spans ``(buffer, start, end)`` of buffers that never change."""

    def __init__(self, *buffers: str):
        self.buffers = buffers
        self.pieces = [(i, 0, len(b)) for i, b in enumerate(buffers)]

    def cut(self, buffer: int, at: int) -> None:
        """Split the last piece of ``buffer`` that reaches place ``at`` of it."""
        i = max(i for i, (b, start, end) in enumerate(self.pieces) if b == buffer and start <= at <= end)
        _, start, end = self.pieces[i]
        self.pieces[i : i + 1] = [(buffer, start, at), (buffer, at, end)]

    def arrange(self, order: Sequence[int]) -> None:
        self.pieces = [self.pieces[i] for i in order]

    def restore(self, order: Sequence[int]) -> None:
        """Undo ``arrange(order)``."""
        self.arrange(sorted(range(len(order)), key=order.__getitem__))

    def text(self) -> str:
        return "".join(self.buffers[b][start:end] for b, start, end in self.pieces)

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for b, start, end in self.pieces:
            for at in range(start, end, BLOCK):
                digest.update(self.buffers[b][at : min(at + BLOCK, end)].encode())
        return digest.hexdigest()


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on the id and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def rearrange(text: str, drawn: Sequence[int], rate: int, suffix_first: int) -> tuple[str, PieceTable, int | None, int | None]:
    """A text's form, its pieces in that form, and the lengths of its prefix and middle."""
    if not text or any(s in text for s in SENTINELS) or drawn[2] % 100 >= rate:
        return "plain", PieceTable(text), None, None
    first, second = sorted(x % (len(text) + 1) for x in drawn[:2])
    table = PieceTable(*SENTINELS, text)
    table.cut(3, first)
    table.cut(3, second)
    form = "spm" if drawn[3] % 100 < suffix_first else "psm"
    table.arrange(ARRANGEMENTS[form])
    return form, table, first, second - first


def original(output: str, form: str) -> PieceTable:
    """The text that ``output`` was made from, as pieces of it."""
    table = PieceTable(output)
    if form == "plain":
        return table
    at = 0
    for i in ARRANGEMENTS[form]:
        if i < len(SENTINELS):
            at = output.index(SENTINELS[i], at)
            if at:
                table.cut(0, at)
            at += len(SENTINELS[i])
            table.cut(0, at)
    table.restore(ARRANGEMENTS[form])
    table.pieces = table.pieces[len(SENTINELS) :]
    return table


def rearranged(docs: DataFrame, rate: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """``docs (doc_id, text)`` in fill-in-middle form: the new text ``output``, its digest and how it was made.

    ``rate`` percent of the documents are rearranged, ``suffix_first`` percent of these as ``spm``.
    Lengths are in code points, and null for plain documents.
    """
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    out = pa.schema([(c.split()[0], kind) for c, kind in zip(schema.split(", "), kinds)])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                text = text or ""
                form, table, prefix, middle = rearrange(text, draws(doc_id, seed), rate, suffix_first)
                rows.append((doc_id, len(text), form, prefix, middle, table.text(), table.sha256()))
            if rows:
                yield record_batch(out, *zip(*rows))

    return docs.select("doc_id", "text").mapInArrow(task, schema)


def restored(rows: DataFrame, keep_text: bool = True) -> DataFrame:
    """``rows`` of ``rearranged`` with the text they were made from, rebuilt from ``output`` and ``form`` alone.

    Adds ``restored_sha256`` and, unless ``keep_text`` is false, the text as ``restored`` in place of ``output``.
    """
    kept = [c for c in rows.columns if c != "output"]
    added = ["restored", "restored_sha256"] if keep_text else ["restored_sha256"]
    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept), *(f"{c} string" for c in added)])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = [original(o, f) for o, f in zip(batch["output"].to_pylist(), batch["form"].to_pylist())]
            columns = {c: batch[c] for c in kept}
            if keep_text:
                columns["restored"] = pa.array([t.text() for t in tables], pa.string())
            yield pa.record_batch(columns | {"restored_sha256": pa.array([t.sha256() for t in tables], pa.string())})

    return rows.mapInArrow(task, schema)


def rearranged_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's form, cuts and digests of its rearranged and of its restored text."""
    return restored(rearranged(read_table(spark, folder, "documents")), keep_text=False)
