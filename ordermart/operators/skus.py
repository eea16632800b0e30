"""SKU analytics at line grain: units per month, top SKUs, basket sizes and pairs of
SKUs bought together.

Baskets are nearly always small (an order has a handful of lines), but the blank order id
gathers every line delivered without one, so one "order" may hold a large share of all
SKUs. Its pairs are looked up, not listed; those of other large baskets are dealt out to many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.months import DEFAULT_REPORT_TZ, year_month
from ordermart.session import scratch_dir
from ordermart.sources.orders import DUCKDB_ORDER_STEPS

# SKUs of one basket that one task pairs with all others of it.
SKUS_PER_PART = 64


def sku_units_by_month(lines: DataFrame, tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    """Units (sum of ``sku_count``) and lines per (month, SKU), every line as delivered."""
    return lines.groupBy(year_month(F.col("order_date_time"), tz).alias("ym"), "sku_id").agg(
        F.sum("sku_count").cast("bigint").alias("units"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )


def top_skus(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` SKUs with the most units, with line and distinct order counts.

    The ranking is a top-k over per-SKU aggregates (``TakeOrderedAndProject``: each task
    keeps at most ``k`` rows); the rank is numbered over those ``k`` rows only.
    """
    per_sku = lines.groupBy("sku_id").agg(
        F.sum("sku_count").cast("bigint").alias("units"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
    )
    top = per_sku.orderBy(F.desc("units"), F.asc("sku_id")).limit(k)
    w = Window.orderBy(F.desc("units"), F.asc("sku_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sku_id", "units", "lines", "orders")


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """How many orders have each number of distinct SKUs ('' counts as a SKU)."""
    sizes = lines.select("order_id", "sku_id").distinct().groupBy("order_id").agg(F.count(F.lit(1)).alias("skus"))
    return sizes.groupBy(F.col("skus").cast("int").alias("skus")).agg(F.count(F.lit(1)).cast("bigint").alias("orders"))


def basket_pairs(baskets: DataFrame) -> DataFrame:
    """Every unordered pair ``(sku_a, sku_b)`` of each order of ``baskets (order_id, sku_id, parts)``.

    The SKUs of a basket are split into ``parts``, each joined with the whole basket; an order of
    usual size is one part.
    """
    one = baskets.select("order_id", F.pmod(F.xxhash64("sku_id"), "parts").cast("int").alias("part"), F.col("sku_id").alias("sku_a"))
    other = baskets.select("order_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("sku_id").alias("sku_b"))
    return one.join(other, ["order_id", "part"]).where("sku_a < sku_b").select("sku_a", "sku_b")


def sku_pair_cooccurrence(lines: DataFrame, min_orders: int = 2, skus_per_part: int = SKUS_PER_PART) -> DataFrame:
    """Unordered pairs of distinct non-blank SKUs with the number of orders holding both;
    pairs in fewer than ``min_orders`` orders are left out.

    A SKU in fewer than ``min_orders`` orders is in no such pair and is dropped first. Pairs of a
    basket grow with the square of its size, so the ``min_orders - 1`` largest baskets (the blank
    order id's, above all) are not paired: they are too few to make a pair count alone. A pair found
    in the other orders is looked up in them instead.
    """
    spark = lines.sparkSession
    path, sized = scratch_dir(spark, "order-skus"), scratch_dir(spark, "baskets")
    lines.where(F.col("sku_id") != "").select("order_id", "sku_id").distinct().write.parquet(path)
    members = spark.read.schema("order_id string, sku_id string").parquet(path)
    frequent = members.groupBy("sku_id").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    members = members.join(frequent.select("sku_id"), "sku_id", "left_semi")
    parts = F.ceil(F.count(F.lit(1)) / skus_per_part).cast("int").alias("parts")
    members.join(members.groupBy("order_id").agg(parts, F.count(F.lit(1)).alias("n")).where("n > 1"), "order_id").write.parquet(sized)
    baskets = spark.read.schema("order_id string, sku_id string, parts int, n bigint").parquet(sized)

    by_size = baskets.where("parts > 1").select("order_id", "n").distinct().orderBy(F.desc("n"), "order_id")
    large = by_size.limit(max(min_orders - 1, 0)).select("order_id")
    counts = basket_pairs(baskets.join(large, "order_id", "left_anti")).groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("others"))
    holders = baskets.join(large, "order_id", "left_semi").groupBy("sku_id").agg(F.collect_list("order_id").alias("large"))
    for sku in ("sku_a", "sku_b"):
        counts = counts.join(holders.select(F.col("sku_id").alias(sku), F.col("large").alias(f"large_{sku}")), sku, "left")
    both = F.coalesce(F.array_size(F.array_intersect("large_sku_a", "large_sku_b")), F.lit(0))
    return counts.select("sku_a", "sku_b", (F.col("others") + both).alias("orders")).where(F.col("orders") >= min_orders)


# ---- The same results in DuckDB SQL (default parameters), used by the tests --------------
DUCKDB_SKU_UNITS_BY_MONTH = DUCKDB_ORDER_STEPS + """
SELECT strftime(timezone('Asia/Kolkata', timezone('UTC', order_date_time)), '%Y-%m') AS ym, sku_id, sum(sku_count) AS units, count(*) AS lines FROM lines GROUP BY 1, 2
"""

DUCKDB_TOP_SKUS = DUCKDB_ORDER_STEPS + """
SELECT CAST(row_number() OVER (ORDER BY units DESC, sku_id) AS INTEGER) AS rank, sku_id, units, lines, orders FROM (
  SELECT sku_id, sum(sku_count) AS units, count(*) AS lines, count(DISTINCT order_id) AS orders FROM lines GROUP BY 1
) QUALIFY rank <= 20
"""

DUCKDB_BASKET_SIZE_DISTRIBUTION = DUCKDB_ORDER_STEPS + """
SELECT CAST(skus AS INTEGER) AS skus, count(*) AS orders
FROM (SELECT order_id, count(DISTINCT sku_id) AS skus FROM lines GROUP BY 1) GROUP BY 1
"""

DUCKDB_SKU_PAIR_COOCCURRENCE = DUCKDB_ORDER_STEPS + """
, members AS (SELECT DISTINCT order_id, sku_id FROM lines WHERE sku_id <> '')
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS orders
FROM members a JOIN members b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""
