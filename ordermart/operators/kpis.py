"""The four order KPIs over delivered lines (the DataFrame family).

Money is always summed over order headers, never over lines: ``total_amount`` is the
whole order's total repeated on each of its lines. Sums stay decimal and are cast to
double at the end. Masking is applied after grouping and sorting, so grouping and order
always use the real mobile.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.months import DEFAULT_REPORT_TZ, year_month
from ordermart.functions.text import mask_mobile
from ordermart.sources.customers import DUCKDB_CUSTOMER_CTES
from ordermart.sources.orders import DUCKDB_ORDER_CTES, DUCKDB_ORDER_STEPS

GRANULARITIES = ("header", "line")
DEFAULT_WINDOW_DAYS = 30


def check_granularity(granularity: str) -> str:
    if granularity not in GRANULARITIES:
        raise ValueError(f"granularity must be one of {GRANULARITIES}, got {granularity!r}")
    return granularity


def _money(c: Column) -> Column:
    return F.sum(c).cast("double")


def repeat_customers(orders: DataFrame, mask: bool = True) -> DataFrame:
    """Mobiles with more than one row in ``orders`` (headers, or lines for the by-line
    variant), ordered by count descending then unmasked mobile."""
    counts = (
        orders.groupBy("mobile_number")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .where(F.col("order_count") > 1)
        .orderBy(F.desc("order_count"), F.asc("mobile_number"))
    )
    shown = mask_mobile("mobile_number") if mask else F.col("mobile_number")
    return counts.select(shown.alias("mobile_number"), F.col("order_count").cast("bigint"))


def monthly_order_trends(orders: DataFrame, tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    """Rows (headers or lines) per calendar month of their time in ``tz``; empty months
    are absent."""
    return (
        orders.groupBy(year_month(F.col("order_date_time"), tz).alias("ym"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
        .orderBy("ym")
    )


def regional_revenue(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Header revenue per customer region; unknown customers and NULL regions share the
    NULL group.

    Spend is pre-aggregated per mobile before the join, so a mobile that carries a large
    share of all orders reaches the join as one row.
    """
    per_mobile = headers.groupBy("mobile_number").agg(F.sum("total_amount").alias("spend"))
    joined = per_mobile.join(customers.select("mobile_number", "region"), "mobile_number", "left")
    return (
        joined.groupBy("region")
        .agg(_money(F.col("spend")).alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc_nulls_last("region"))
    )


def window_start(now: datetime, window_days: int) -> datetime:
    return now - timedelta(days=window_days)


def filter_recent_orders(headers: DataFrame, now: datetime, window_days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Headers at or after ``now - window_days * 24h``; there is no upper bound."""
    return headers.where(F.col("order_date_time") >= F.lit(window_start(now, window_days)))


def top_customers_window(
    headers: DataFrame, now: datetime, window_days: int = DEFAULT_WINDOW_DAYS, mask: bool = True
) -> DataFrame:
    """Spend per mobile over the window, every such mobile, largest first."""
    spend = (
        filter_recent_orders(headers, now, window_days)
        .groupBy("mobile_number")
        .agg(_money(F.col("total_amount")).alias("spend_window"))
        .orderBy(F.desc("spend_window"), F.asc("mobile_number"))
    )
    shown = mask_mobile("mobile_number") if mask else F.col("mobile_number")
    return spend.select(shown.alias("mobile_number"), "spend_window")


# ---- The same results in DuckDB SQL (default parameters), used by the tests --------------
_DUCKDB_BOTH = "WITH " + DUCKDB_ORDER_CTES + ", " + DUCKDB_CUSTOMER_CTES

DUCKDB_REPEAT_CUSTOMERS = DUCKDB_ORDER_STEPS + """
SELECT CASE WHEN length(mobile_number) <= 4 THEN mobile_number ELSE repeat('X', length(mobile_number) - 4) || right(mobile_number, 4) END AS mobile_number, count(*) AS order_count
FROM headers GROUP BY mobile_number HAVING count(*) > 1
"""

DUCKDB_REPEAT_CUSTOMERS_BY_LINE = DUCKDB_ORDER_STEPS + """
SELECT CASE WHEN length(mobile_number) <= 4 THEN mobile_number ELSE repeat('X', length(mobile_number) - 4) || right(mobile_number, 4) END AS mobile_number, count(*) AS order_count
FROM lines GROUP BY mobile_number HAVING count(*) > 1
"""

DUCKDB_MONTHLY_ORDER_TRENDS = DUCKDB_ORDER_STEPS + """
SELECT strftime(timezone('Asia/Kolkata', timezone('UTC', order_date_time)), '%Y-%m') AS ym, count(*) AS orders FROM headers GROUP BY 1
"""

DUCKDB_MONTHLY_ORDER_TRENDS_BY_LINE = DUCKDB_ORDER_STEPS + """
SELECT strftime(timezone('Asia/Kolkata', timezone('UTC', order_date_time)), '%Y-%m') AS ym, count(*) AS orders FROM lines GROUP BY 1
"""

DUCKDB_REGIONAL_REVENUE = _DUCKDB_BOTH + """
SELECT c.region, CAST(sum(h.total_amount) AS DOUBLE) AS revenue
FROM headers h LEFT JOIN first_customers c ON c.mobile_number = h.mobile_number
GROUP BY c.region
"""

DUCKDB_FILTER_RECENT_ORDERS = DUCKDB_ORDER_STEPS + """
SELECT * FROM headers WHERE order_date_time >= TIMESTAMP '2025-11-07 00:00:00' - INTERVAL 30 DAY
"""

DUCKDB_TOP_CUSTOMERS_WINDOW = DUCKDB_ORDER_STEPS + """
SELECT CASE WHEN length(mobile_number) <= 4 THEN mobile_number ELSE repeat('X', length(mobile_number) - 4) || right(mobile_number, 4) END AS mobile_number, CAST(sum(total_amount) AS DOUBLE) AS spend_window
FROM headers WHERE order_date_time >= TIMESTAMP '2025-11-07 00:00:00' - INTERVAL 30 DAY
GROUP BY mobile_number
"""
