"""How deliveries restate the monthly figures, and the upkeep of those figures day by day.

An order counts in the month of its header, its earliest line. A delivery day changes the
figures only through orders whose header it replaces, so the history of headers, one row per order
and replacement, is all that has to be kept: the figures after any day, and what the day changed,
are sums over it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.months import DEFAULT_REPORT_TZ, year_month
from ordermart.session import folder_exists
from ordermart.sources.orders import DUCKDB_ORDER_STEPS

HISTORY = "order_id string, delivery_day date, order_date_time timestamp, file_id long, line_no int, total_amount decimal(12,2)"
#: What makes one line of an order come before another as its header.
EARLIEST = ("order_date_time", "file_id", "line_no", "total_amount")


def with_delivery_day(lines: DataFrame, delivery_files: DataFrame, tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    """``lines`` with the local day their file was delivered on; lines of unlisted files are left out."""
    day = F.to_date(F.from_utc_timestamp("delivered_at", tz))
    return lines.join(delivery_files.select("file_id", day.alias("delivery_day")), "file_id")


def header_history(lines: DataFrame) -> DataFrame:
    """Each order's header as of every delivery day that set or replaced it.

    Lines are first reduced to the earliest of each order and day.
    """
    daily = lines.groupBy("order_id", "delivery_day").agg(F.min(F.struct(*EARLIEST)).alias("line"))
    before = Window.partitionBy("order_id").orderBy("delivery_day").rowsBetween(Window.unboundedPreceding, -1)
    replaced = daily.withColumn("old", F.min("line").over(before)).where("old is null or line < old")
    return replaced.select("order_id", "delivery_day", "line.*")


def monthly_restatements(history: DataFrame, tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    """Months whose orders or revenue a delivery day changed: the new figures and the changes."""
    by_day = Window.partitionBy("order_id").orderBy("delivery_day")
    now = F.struct(year_month(F.col("order_date_time"), tz).alias("ym"), F.lit(1).alias("orders"), F.col("total_amount").alias("revenue"))
    taken = F.struct(F.col("old.ym").alias("ym"), F.lit(-1).alias("orders"), (-F.col("old.revenue")).cast("decimal(12,2)").alias("revenue"))
    steps = history.select("order_id", "delivery_day", now.alias("now")).withColumn("old", F.lag("now").over(by_day))
    parts = steps.select("delivery_day", F.explode(F.filter(F.array("now", taken), lambda p: p.ym.isNotNull())).alias("part"))
    changes = parts.groupBy("delivery_day", "part.ym").agg(F.sum("part.orders").alias("orders_change"), F.sum("part.revenue").alias("revenue_change"))
    so_far = Window.partitionBy("ym").orderBy("delivery_day")
    figures = changes.withColumns({"orders": F.sum("orders_change").over(so_far), "revenue": F.sum("revenue_change").over(so_far)})
    return figures.where("orders_change != 0 or revenue_change != 0").select(
        "delivery_day", "ym", "orders", F.col("revenue").cast("double"), "orders_change", F.col("revenue_change").cast("double")
    )


class MonthlyFigures:
    """The header history in a folder, brought up to date one delivery day after the other."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def history(self) -> DataFrame:
        """Rows that a stopped run wrote twice count once."""
        if not folder_exists(self.spark, self.folder):
            return self.spark.createDataFrame([], HISTORY)
        return self.spark.read.schema(HISTORY).parquet(self.folder).dropDuplicates(["order_id", "delivery_day"])

    def add_day(self, day: datetime.date, lines: DataFrame) -> bool:
        """Take in all typed ``lines`` delivered on ``day``, which no later day precedes; false if it was done before."""
        target = f"{self.folder}/delivery_day={day.isoformat()}"
        if folder_exists(self.spark, f"{target}/_SUCCESS"):
            return False
        earliest = lines.groupBy("order_id").agg(F.min(F.struct(*EARLIEST)).alias("line"))
        earlier = self.history().where(F.col("delivery_day") < F.lit(day))
        known = earlier.groupBy("order_id").agg(F.min(F.struct(*EARLIEST)).alias("old"))
        new = earliest.join(known, "order_id", "left").where("old is null or line < old").select("order_id", "line.*")
        new.write.mode("append").parquet(target)
        return True

    def restatements(self, tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
        return monthly_restatements(self.history(), tz)


# The restatements in DuckDB SQL, computed anew for every day; used by the tests.
DUCKDB_MONTHLY_RESTATEMENTS = DUCKDB_ORDER_STEPS + """
, dated AS (
  SELECT l.*, CAST(timezone('Asia/Kolkata', d.delivered_at) AS DATE) AS delivery_day FROM lines l JOIN delivery_files d ON d.file_id = l.file_id
), firsts AS (
  SELECT order_id, delivery_day, order_date_time, file_id, line_no, total_amount FROM dated
  QUALIFY row_number() OVER (PARTITION BY order_id, delivery_day ORDER BY order_date_time, file_id, line_no) = 1
), days AS (SELECT DISTINCT delivery_day FROM firsts
), as_of AS (
  SELECT t.delivery_day, f.order_date_time, f.total_amount FROM days t JOIN firsts f ON f.delivery_day <= t.delivery_day
  QUALIFY row_number() OVER (PARTITION BY t.delivery_day, f.order_id ORDER BY f.order_date_time, f.file_id, f.line_no) = 1
), figures AS (
  SELECT delivery_day, strftime(timezone('Asia/Kolkata', timezone('UTC', order_date_time)), '%Y-%m') AS ym, count(*) AS orders, sum(total_amount) AS revenue FROM as_of GROUP BY 1, 2
), grid AS (
  SELECT t.delivery_day, m.ym, coalesce(f.orders, 0) AS orders, coalesce(f.revenue, 0) AS revenue
  FROM days t CROSS JOIN (SELECT DISTINCT ym FROM figures) m LEFT JOIN figures f ON f.delivery_day = t.delivery_day AND f.ym = m.ym
), changed AS (
  SELECT *, orders - coalesce(lag(orders) OVER w, 0) AS orders_change, revenue - coalesce(lag(revenue) OVER w, 0) AS revenue_change
  FROM grid WINDOW w AS (PARTITION BY ym ORDER BY delivery_day)
)
SELECT delivery_day, ym, orders, CAST(revenue AS DOUBLE) AS revenue, orders_change, CAST(revenue_change AS DOUBLE) AS revenue_change
FROM changed WHERE orders_change <> 0 OR revenue_change <> 0
"""
