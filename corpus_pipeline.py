"""Documents to training sequences: filter, deduplicate and pack a corpus.

Each stage takes the documents that the one before kept and returns those it keeps, with
the same columns; the last returns the packed pieces. Between stages the documents are
written as Parquet and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.llm import line_labels, near_duplicates, packing, repeats, resampling
from ordermart.llm.bpe import vocabulary_text
from ordermart.llm.common import read_table, stored


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents sampled by how much likelier good text makes them."""
    return resampling.resampled(docs, read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def apply_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and are mostly content lines."""
    return line_labels.passing(docs, read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group alike in at least 80 % of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs, 5, 0.8)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of 200 bytes and more that occur again elsewhere."""
    return repeats.without_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents with their places in sequences of 2,048 tokens."""
    return packing.pack(docs, vocabulary_text())


STAGES = [
    ("quality classifier", select_quality),
    ("quality rules", apply_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the ``documents`` of ``folder`` on."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
