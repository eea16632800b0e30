"""Helpers shared by the text operators: row keys, stored intermediates, Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.session import scratch_dir, use_utc

#: Rows handed to Python at once; documents can be long, so batches are kept short.
ROWS_PER_BATCH = 1000
#: What separates words: the six ASCII white-space characters (``bytes.split`` splits on the same).
WORD_GAP = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: What a byte is to the split of texts into words.
SPACE, LETTER, MARK = 1, 2, 3
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t\n\v\f\r")] = SPACE
KIND[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = LETTER
KIND[list(b",.;:!?")] = MARK
LOWER_BYTE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    use_utc(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    What follows then starts from files that every executor reaches, so a lost executor
    repeats only the work after this point.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(doc_id: str = "doc_id", text: str = "text") -> list:
    """Two hash columns ``k1, k2`` that together identify a document row by id and text.

    Rows that repeat both share the key; nulls are allowed in either column.
    """
    return [F.xxhash64(F.col(doc_id), F.col(text)).alias("k1"), F.xxhash64(F.col(text)).alias("k2")]


def encoded(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column, null as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def record_batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + size)`` for every pair."""
    ends = np.cumsum(sizes)
    if not len(ends):
        return np.zeros(0, np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - sizes), sizes)


def words_of(texts: pa.Array, plain: bool = False) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All texts' words, numbered, and the ends of each text's words after a first 0.

    Words lie between ASCII white space. If ``plain``, A-Z are put in lower case and words
    also cut between an ASCII letter and a mark after it. Texts must not be null.
    """
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    kind = KIND[raw]
    full = kind != SPACE
    first = np.append(True, kind[:-1] == SPACE)[: len(raw)]
    if plain:
        first[1:] |= (kind[1:] == MARK) & (kind[:-1] == LETTER)
    bounds = bounds - bounds[0]
    first[bounds[bounds < len(raw)]] = True
    begins = np.append(np.flatnonzero(first[full]), np.count_nonzero(full)).astype(np.int32)
    letters = raw[full]
    words = pa.Array.from_buffers(pa.binary(), len(begins) - 1, [None, pa.py_buffer(begins), pa.py_buffer(LOWER_BYTE[letters] if plain else letters)])
    return words.dictionary_encode(), np.append(0, np.cumsum(first & full))[bounds]


def ascii_lower(column):
    """``column`` with A-Z in lower case and every other character as it is."""
    return F.translate(column, UPPER, LOWER)


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose ``column`` holds about ``most`` bytes, or one longer row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy().astype(np.int64)
        group = (np.cumsum(lengths) - lengths) // most
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(lengths)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key as one table, from batches in which equal keys are neighbours."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[k].to_numpy(zero_copy_only=False) for k in keys]
        turn = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            turn |= c[1:] != c[:-1]
        if waiting and any(waiting[-1][k][-1] != batch[k][0] for k in keys):
            yield pa.Table.from_batches(waiting)
            waiting = []
        cuts = [0, *(np.flatnonzero(turn) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if a:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(a, b - a))
    if waiting:
        yield pa.Table.from_batches(waiting)
