"""Data-quality reports over the deliveries and the stored tables.

They surface what the loader's rules hide: orders whose lines disagree, replays the
insert-if-absent load ignores, identical duplicate lines, late deliveries, region
spellings that split KPI groups, masked values shared by several mobiles, and region
changes the load never applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import mask_mobile
from ordermart.operators.dedup import first_arrival_lines
from ordermart.sources.orders import DUCKDB_ORDER_STEPS

PARSED_FIELDS = ("order_id", "mobile_number", "order_date_time", "sku_id", "sku_count", "total_amount")


def order_header_conflicts(lines: DataFrame) -> DataFrame:
    """Orders whose lines disagree on mobile, time or total.

    Equal lines are counted together first: most orders are then one row, and only those rows are
    repeated for the three distinct counts. These group by (order, value), so a large order is
    spread over many tasks.
    """
    alike = lines.groupBy("order_id", "mobile_number", "order_date_time", "total_amount").agg(F.count(F.lit(1)).alias("lines"))
    stats = alike.groupBy("order_id").agg(
        F.sum("lines").cast("bigint").alias("line_count"),
        F.count_distinct("mobile_number").cast("bigint").alias("mobiles"),
        F.count_distinct("order_date_time").cast("bigint").alias("times"),
        F.count_distinct("total_amount").cast("bigint").alias("totals"),
    )
    return stats.where((F.col("mobiles") > 1) | (F.col("times") > 1) | (F.col("totals") > 1))


def replayed_order_conflicts(lines: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Delivered orders already stored with a different mobile, time or total, comparing
    the stored row with the first-arriving delivered line."""
    offered = first_arrival_lines(lines).select(
        "order_id",
        "file_id",
        F.col("mobile_number").alias("offered_mobile"),
        F.col("order_date_time").alias("offered_time"),
        F.col("total_amount").alias("offered_total"),
    )
    stored = stored_orders.select(
        "order_id",
        F.col("mobile_number").alias("stored_mobile"),
        F.col("order_date_time").alias("stored_time"),
        F.col("total_amount").cast("decimal(12,2)").alias("stored_total"),
    )
    joined = offered.join(stored, "order_id")
    differs = (
        ~F.col("stored_mobile").eqNullSafe(F.col("offered_mobile"))
        | ~F.col("stored_time").eqNullSafe(F.col("offered_time"))
        | ~F.col("stored_total").eqNullSafe(F.col("offered_total"))
    )
    return joined.where(differs).select(
        "order_id", "file_id", "stored_mobile", "offered_mobile", "stored_time", "offered_time", "stored_total", "offered_total"
    )


def duplicate_order_lines(lines: DataFrame) -> DataFrame:
    """Groups of lines identical in all six parsed fields, with at least two copies."""
    return (
        lines.groupBy(*PARSED_FIELDS)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"), F.count_distinct("file_id").cast("bigint").alias("files"))
        .where(F.col("copies") >= 2)
    )


def late_order_lines(lines: DataFrame, delivery_files: DataFrame, min_delay_hours: float) -> DataFrame:
    """Lines whose file was delivered more than ``min_delay_hours`` after the order time."""
    files = delivery_files.select("file_id", "delivered_at")
    delay = (F.unix_micros("delivered_at") - F.unix_micros("order_date_time")) / F.lit(3600.0 * 1e6)
    return (
        lines.select("file_id", "line_no", "order_id", "order_date_time")
        .join(files, "file_id")
        .withColumn("delay_hours", delay.cast("double"))
        .where(F.col("delay_hours") > F.lit(float(min_delay_hours)))
        .select("file_id", "line_no", "order_id", "order_date_time", "delivered_at", "delay_hours")
    )


def region_spellings(cleaned_customers: DataFrame) -> DataFrame:
    """Region spellings with their case-folded form, records per spelling, and how many
    spellings share the folded form."""
    per_spelling = (
        cleaned_customers.where(F.col("region").isNotNull())
        .groupBy(F.lower("region").alias("folded"), F.col("region").alias("spelling"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )
    per_folded = per_spelling.groupBy("folded").agg(F.count(F.lit(1)).cast("bigint").alias("spellings"))
    return per_spelling.join(per_folded, "folded").select("folded", "spelling", "rows", "spellings")


def masked_mobile_collisions(headers: DataFrame) -> DataFrame:
    """Masked values produced by two or more distinct header mobiles."""
    mobiles = headers.select("mobile_number").distinct()
    return (
        mobiles.groupBy(mask_mobile("mobile_number").alias("masked"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("mobiles"))
        .where(F.col("mobiles") >= 2)
    )


def customer_region_drift(customers: DataFrame, stored_customers: DataFrame) -> DataFrame:
    """Delivered records for stored mobiles whose region differs from the stored one
    (NULL equals only NULL; case matters)."""
    stored = stored_customers.select("mobile_number", F.col("region").alias("stored_region"))
    return (
        customers.select("file_id", "line_no", "mobile_number", F.col("region").alias("delivered_region"))
        .join(stored, "mobile_number")
        .where(~F.col("stored_region").eqNullSafe(F.col("delivered_region")))
        .select("file_id", "line_no", "mobile_number", "stored_region", "delivered_region")
    )


# ---- The same results in DuckDB SQL (default parameters), used by the tests --------------
DUCKDB_ORDER_HEADER_CONFLICTS = DUCKDB_ORDER_STEPS + """
SELECT order_id, count(*) AS line_count, count(DISTINCT mobile_number) AS mobiles,
       count(DISTINCT order_date_time) AS times, count(DISTINCT total_amount) AS totals
FROM lines GROUP BY 1
HAVING count(DISTINCT mobile_number) > 1 OR count(DISTINCT order_date_time) > 1 OR count(DISTINCT total_amount) > 1
"""

DUCKDB_DUPLICATE_ORDER_LINES = DUCKDB_ORDER_STEPS + """
SELECT order_id, mobile_number, order_date_time, sku_id, sku_count, total_amount,
       count(*) AS copies, count(DISTINCT file_id) AS files
FROM lines GROUP BY 1, 2, 3, 4, 5, 6 HAVING count(*) >= 2
"""

DUCKDB_MASKED_MOBILE_COLLISIONS = DUCKDB_ORDER_STEPS + """
SELECT CASE WHEN length(mobile_number) <= 4 THEN mobile_number ELSE repeat('X', length(mobile_number) - 4) || right(mobile_number, 4) END AS masked, count(*) AS mobiles
FROM (SELECT DISTINCT mobile_number FROM headers) GROUP BY 1 HAVING count(*) >= 2
"""

DUCKDB_LATE_ORDER_LINES = DUCKDB_ORDER_STEPS + """
SELECT l.file_id, l.line_no, l.order_id, l.order_date_time, timezone('UTC', d.delivered_at) AS delivered_at,
       CAST(epoch_us(timezone('UTC', d.delivered_at)) - epoch_us(l.order_date_time) AS DOUBLE) / 3600e6 AS delay_hours
FROM lines l JOIN delivery_files d ON d.file_id = l.file_id
WHERE CAST(epoch_us(timezone('UTC', d.delivered_at)) - epoch_us(l.order_date_time) AS DOUBLE) / 3600e6 > 48
"""

DUCKDB_REPLAYED_ORDER_CONFLICTS = DUCKDB_ORDER_STEPS + """
, offered AS (
  SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_id, line_no) = 1
)
SELECT o.order_id, o.file_id, m.mobile_number AS stored_mobile, o.mobile_number AS offered_mobile,
       timezone('UTC', m.order_date_time) AS stored_time, o.order_date_time AS offered_time,
       m.total_amount AS stored_total, o.total_amount AS offered_total
FROM offered o JOIN order_master m ON m.order_id = o.order_id
WHERE m.mobile_number IS DISTINCT FROM o.mobile_number
   OR timezone('UTC', m.order_date_time) IS DISTINCT FROM o.order_date_time
   OR m.total_amount IS DISTINCT FROM o.total_amount
"""
