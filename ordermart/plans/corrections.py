"""Stored orders that follow later deliveries, with a history of what was replaced.

Layout of the folder::

    <folder>/orders/<run>/      the whole corrected table after a run
    <folder>/replaced/run=<run>/  the rows that the run replaced
    <folder>/runs/              one file per finished run, naming it and the files it applied

A run counts once its entry in ``runs``, which is written last, is there; what a stopped run
left is never read, and its files are applied by the next run. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.session import folder_exists

VALUES = ("mobile_number", "order_date_time", "sku_id", "sku_count", "total_amount")
#: Values whose change makes a correction; the SKU fields follow along.
COMPARED = ("mobile_number", "order_date_time", "total_amount")
ORDERS = (
    "order_id string, mobile_number string, order_date_time timestamp, sku_id string, sku_count int, total_amount decimal(12,2), "
    "file_id bigint, corrections bigint"
)
REPLACED = ORDERS + ", replaced_by bigint, run string"
RUNS = "number int, run string, file_id bigint"


def offered_versions(lines: DataFrame) -> DataFrame:
    """Each order as every file has it: the file's first line of the order."""
    first = lines.groupBy("order_id", "file_id").agg(F.min(F.struct("line_no", *VALUES)).alias("line"))
    return first.select("order_id", *[f"line.{v}" for v in VALUES], "file_id", F.lit(0).cast("bigint").alias("corrections"))


def successive_rows(stored: DataFrame, offered: DataFrame) -> DataFrame:
    """The rows that an order has in turn while ``offered`` versions are applied by ``file_id``.

    ``replaced_by`` names the file that replaced a row and is null for the row that stays. A version
    without mobile or total may lack values, so it only starts an order. The last version that
    counted always agrees with the stored row in the compared values, so comparing each version
    with the one before is enough. An order has at most one version per file.
    """
    versions = stored.withColumn("new", F.lit(False)).unionByName(offered.withColumn("new", F.lit(True)))
    in_order = Window.partitionBy("order_id").orderBy("new", "file_id")
    complete = (F.col("mobile_number") != "") & (F.col("total_amount") != 0)
    counting = versions.withColumn("first", F.row_number().over(in_order) == 1).where(F.col("first") | complete)
    differs = F.col("first")
    for value in COMPARED:
        differs = differs | ~F.col(value).eqNullSafe(F.lag(value).over(in_order))
    rows = counting.withColumn("differs", differs).where("differs")
    before = F.first("corrections").over(in_order) + F.row_number().over(in_order) - 1
    return rows.select(
        "order_id", *VALUES, "file_id", before.cast("bigint").alias("corrections"), F.lead("file_id").over(in_order).alias("replaced_by")
    )


class CorrectedOrders:
    """The corrected orders in ``folder``, started from the ``base`` table of stored orders."""

    def __init__(self, spark: SparkSession, folder: str, base: DataFrame):
        self.spark, self.folder, self.base = spark, folder.rstrip("/"), base

    def runs(self) -> DataFrame:
        """The files applied so far, with the run that applied them."""
        path = f"{self.folder}/runs"
        return self.spark.read.schema(RUNS).parquet(path) if folder_exists(self.spark, path) else self.spark.createDataFrame([], RUNS)

    def orders(self) -> DataFrame:
        """One row per order; ``file_id`` is null while the row is still that of the base table."""
        last = self.runs().orderBy(F.desc("number")).first()
        if last is None:
            return self.base.select("order_id", *VALUES, F.lit(None).cast("bigint").alias("file_id"), F.lit(0).cast("bigint").alias("corrections"))
        return self.spark.read.schema(ORDERS).parquet(f"{self.folder}/orders/{last.run}")

    def replaced(self) -> DataFrame:
        """Every row that was replaced, with the file that did it."""
        if self.runs().isEmpty():
            return self.spark.createDataFrame([], REPLACED)
        return self.spark.read.schema(REPLACED).parquet(f"{self.folder}/replaced").join(self.runs().select("run").distinct(), "run", "left_semi")

    def apply(self, lines: DataFrame) -> int:
        """Apply the typed ``lines`` of files not applied before, and return how many files that were.

        Only orders that the new files offer are compared; the others are copied. The offered
        versions are written first, so that their size decides how they are joined with the store.
        """
        run = uuid.uuid4().hex
        done = self.runs()
        new = offered_versions(lines.join(done.select("file_id"), "file_id", "left_anti"))
        new.write.parquet(f"{self.folder}/offered/{run}")
        offered = self.spark.read.schema(ORDERS).parquet(f"{self.folder}/offered/{run}")
        files = offered.select("file_id").distinct()
        count = files.count()
        if not count:
            return 0
        stored, ids = self.orders(), offered.select("order_id")
        successive_rows(stored.join(ids, "order_id", "left_semi"), offered).write.parquet(f"{self.folder}/successive/{run}")
        rows = self.spark.read.schema(ORDERS + ", replaced_by bigint").parquet(f"{self.folder}/successive/{run}")
        rows.where("replaced_by is not null").write.parquet(f"{self.folder}/replaced/run={run}")
        current = rows.where("replaced_by is null").drop("replaced_by")
        stored.join(ids, "order_id", "left_anti").unionByName(current).write.parquet(f"{self.folder}/orders/{run}")
        number = (done.agg(F.max("number")).first()[0] or 0) + 1
        entry = files.select(F.lit(number).alias("number"), F.lit(run).alias("run"), "file_id")
        entry.coalesce(1).write.mode("append").parquet(f"{self.folder}/runs")
        return count
