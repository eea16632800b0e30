"""Access to the delivered and stored tables kept as Parquet in one folder.

The folder holds one Parquet dataset per table:

* ``delivery_files``: one row per delivered file (``file_id`` grows with arrival).
* ``customer_rows``: one row per CSV record of a customers file, fields ``f1``..``f6``
  named by the file's ``header_line``.
* ``order_lines``: one row per ``<order>`` element of an orders file, all fields text.
* ``customer_master`` and ``order_master``: the stored, typed tables that loads append to.

Readers return lazy DataFrames; Catalyst prunes the columns each job uses down to the
Parquet scan. The two row tables are parsed with CPU-heavy expressions, so when a scan
yields fewer splits than the cluster has cores (a small table in one large row group)
its rows are first spread by a hash of their unique ``(file_id, line_no)`` key (unlike a
round-robin spread, this needs no sort to stay deterministic on retry); a large table
already has enough splits and is read as is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.session import use_utc

DELIVERED = ("delivery_files", "customer_rows", "order_lines")
STORED = ("customer_master", "order_master")


class Tables:
    """Lazy readers for the tables in ``root`` (a local or cluster path)."""

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    @property
    def delivery_files(self) -> DataFrame:
        return self.read("delivery_files")

    def spread(self, df: DataFrame) -> DataFrame:
        cores = self.spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            return df.repartition(cores, "file_id", "line_no")
        return df

    @property
    def customer_rows(self) -> DataFrame:
        return self.spread(self.read("customer_rows"))

    @property
    def order_lines(self) -> DataFrame:
        return self.spread(self.read("order_lines"))

    @property
    def customer_master(self) -> DataFrame:
        return self.read("customer_master")

    @property
    def order_master(self) -> DataFrame:
        return self.read("order_master")
