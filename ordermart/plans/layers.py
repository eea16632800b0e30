"""Lasting layers of the order data: raw, stage and curated.

* ``raw``: every line as delivered.
* ``stage``: the typed lines of accepted files; ``rejected`` holds those of the others aside, as
  delivered. Both are dealt out from ``parsed``, which has every line.
* ``curated``: one row per order with its basket and customer, in a folder per month.

The delivered text is parsed once; what follows reads typed columns. Readers of ``stage`` and
``curated`` need not parse again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.months import DEFAULT_REPORT_TZ, year_month
from ordermart.functions.timestamps import DEFAULT_SOURCE_TZ
from ordermart.sources.customers import DUCKDB_CUSTOMER_CTES
from ordermart.sources.orders import DUCKDB_ORDER_CTES, PARSED_COLUMNS, line_parses, parse_lines

CURATED = ("order_id", "ym", "mobile_number", "order_date_time", "total_amount", "line_count", "units", "customer_id", "region")


def orders_with_basket(lines: DataFrame) -> DataFrame:
    """Order headers with ``line_count`` and ``units`` of the file that their earliest line came from.

    Lines are summed per order and file first, so an order delivered again is not counted twice
    and a busy order id leaves one row per file and map task.
    """
    line = F.struct("order_date_time", "file_id", "line_no", "mobile_number", "total_amount")
    per_file = lines.groupBy("order_id", "file_id").agg(F.min(line).alias("line"), F.count(F.lit(1)).alias("line_count"), F.sum("sku_count").alias("units"))
    per_order = per_file.groupBy("order_id").agg(F.min(F.struct("line", "line_count", "units")).alias("o"))
    return per_order.select("order_id", "o.line.mobile_number", "o.line.order_date_time", "o.line.total_amount", "o.line_count", "o.units")


def curated_orders(lines: DataFrame, customers: DataFrame, tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    """One row per order: month, header, basket, and the customer with its mobile."""
    orders = orders_with_basket(lines).withColumn("ym", year_month(F.col("order_date_time"), tz))
    return orders.join(customers.select("mobile_number", "customer_id", "region"), "mobile_number", "left").select(*CURATED)


def build_order_layers(
    spark: SparkSession, order_lines: DataFrame, customers: DataFrame, folder: str, tz: str = DEFAULT_REPORT_TZ, source_tz: str = DEFAULT_SOURCE_TZ
) -> DataFrame:
    """Write the layers below ``folder``, which must not hold any yet, and return the curated one.

    ``customers`` has one row per mobile.
    """
    def layer(name: str, df: DataFrame, by: str | None = None) -> DataFrame:
        path = f"{folder.rstrip('/')}/{name}"
        writer = df.write if by is None else df.hint("rebalance", by).write.partitionBy(by)
        writer.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    raw = layer("raw", order_lines)
    parsed = layer("parsed", parse_lines(raw, source_tz).select(*PARSED_COLUMNS, line_parses().alias("ok")))
    bad_files = layer("rejected_files", parsed.where("not ok").select("file_id").distinct())
    layer("rejected", raw.join(bad_files, "file_id", "left_semi"))
    stage = layer("stage", parsed.join(bad_files, "file_id", "left_anti").select(*PARSED_COLUMNS))
    return layer("curated", curated_orders(stage, customers, tz), "ym").select(*CURATED)


# The curated layer in DuckDB SQL, used by the tests.
DUCKDB_CURATED_ORDERS = "WITH " + DUCKDB_ORDER_CTES + ", " + DUCKDB_CUSTOMER_CTES + """
, firsts AS (
  SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date_time, file_id, line_no) = 1
), baskets AS (SELECT order_id, file_id, count(*) AS line_count, CAST(sum(sku_count) AS BIGINT) AS units FROM lines GROUP BY 1, 2)
SELECT f.order_id, strftime(timezone('Asia/Kolkata', timezone('UTC', f.order_date_time)), '%Y-%m') AS ym, f.mobile_number, f.order_date_time, f.total_amount,
       b.line_count, b.units, c.customer_id, c.region
FROM firsts f JOIN baskets b ON b.order_id = f.order_id AND b.file_id = f.file_id LEFT JOIN first_customers c ON c.mobile_number = f.mobile_number
"""
