"""Order analytics over headers: monthly revenue and activity, cohorts, per-customer
profiles, per-region leaders, a daily trailing window and a monthly forecast.

Every grouping runs as a partial plus final hash aggregate, so a hot mobile or region is
reduced on the map side before the shuffle. Per-key state that must be gathered (a
mobile's set of active months) is bounded by the number of calendar months, not by the
number of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.months import DEFAULT_REPORT_TZ, months_between_ym, year_month
from ordermart.sources.customers import DUCKDB_CUSTOMER_CTES
from ordermart.sources.orders import DUCKDB_ORDER_CTES, DUCKDB_ORDER_STEPS


def _with_ym(headers: DataFrame, tz: str) -> DataFrame:
    return headers.withColumn("ym", year_month(F.col("order_date_time"), tz))


def monthly_revenue(headers: DataFrame, tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    """Orders, revenue and average order value per month, one total per order."""
    return (
        _with_ym(headers, tz)
        .groupBy("ym")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("_rev"))
        .select(
            "ym",
            F.col("orders").cast("bigint"),
            F.col("_rev").cast("double").alias("revenue"),
            (F.col("_rev").cast("double") / F.col("orders")).alias("avg_order_value"),
        )
        .orderBy("ym")
    )


def monthly_active_customers(headers: DataFrame, tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    """Distinct ordering mobiles per month ('' counts as one mobile)."""
    return (
        _with_ym(headers, tz)
        .groupBy("ym")
        .agg(F.count_distinct("mobile_number").cast("bigint").alias("customers"))
        .orderBy("ym")
    )


def monthly_revenue_by_region(headers: DataFrame, customers: DataFrame, tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    """Orders and revenue per (month, region); unknown customers and NULL regions form
    one NULL region. Headers are first reduced per (mobile, month) so the join sees one
    row per mobile and month."""
    per_mobile = _with_ym(headers, tz).groupBy("mobile_number", "ym").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("spend")
    )
    joined = per_mobile.join(customers.select("mobile_number", "region"), "mobile_number", "left")
    return joined.groupBy("ym", "region").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("spend").cast("double").alias("revenue"),
    )


def region_revenue_share_by_month(revenue: DataFrame) -> DataFrame:
    """Each region's share of its month's revenue, from the result of ``monthly_revenue_by_region``.

    The share is null in months that sum to 0.
    """
    month = F.sum("revenue").over(Window.partitionBy("ym"))
    return revenue.select("ym", "region", "revenue", F.when(month != 0, F.col("revenue") / month).alias("share"))


def order_lines_by_hour_of_day(lines: DataFrame, headers: DataFrame, tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    """Orders and order lines per local weekday (Monday is 1) and hour; orders by their header's time."""
    local = F.from_utc_timestamp("order_date_time", tz)
    slot = [(F.weekday(local) + 1).alias("weekday"), F.hour(local).alias("hour")]
    orders = headers.groupBy(*slot).agg(F.count(F.lit(1)).alias("orders"))
    counts = lines.groupBy(*slot).agg(F.count(F.lit(1)).alias("lines")).join(orders, ["weekday", "hour"], "left")
    return counts.select("weekday", "hour", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), "lines")


def customer_order_profile(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Per header mobile: order count, first and last order time, spend, and the id and
    region of the customer with exactly that mobile (NULL when none)."""
    per_mobile = headers.groupBy("mobile_number").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        F.min("order_date_time").alias("first_order_at"),
        F.max("order_date_time").alias("last_order_at"),
        F.sum("total_amount").cast("double").alias("spend"),
    )
    return per_mobile.join(customers.select("mobile_number", "customer_id", "region"), "mobile_number", "left").select(
        "mobile_number", "order_count", "first_order_at", "last_order_at", "spend", "customer_id", "region"
    )


def customer_first_order_cohorts(headers: DataFrame, tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    """Cohorts by the month of a mobile's first order, with active members per later month.

    Each mobile's distinct active months are gathered once (at most one entry per
    calendar month); the cohort is the smallest, and each (cohort, month) pair is then
    counted across mobiles.
    """
    months = _with_ym(headers, tz).groupBy("mobile_number").agg(F.collect_set("ym").alias("months"))
    pairs = months.select(
        F.array_min("months").alias("cohort_ym"), F.explode("months").alias("active_ym")
    )
    return pairs.groupBy("cohort_ym", "active_ym").agg(F.count(F.lit(1)).cast("bigint").alias("customers")).select(
        "cohort_ym",
        "active_ym",
        months_between_ym(F.col("cohort_ym"), F.col("active_ym")).alias("months_since"),
        "customers",
    )


def top_customers_by_region(headers: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` biggest spenders per region (NULL region included), ranked by spend then
    mobile. Spend is summed per mobile before the region join (a mobile has one region),
    and the per-region limit runs on the map side too (``WindowGroupLimit``), so a large
    region sends at most ``k`` rows per task through the shuffle."""
    per_mobile = headers.groupBy("mobile_number").agg(F.sum("total_amount").cast("double").alias("spend"))
    spend = per_mobile.join(customers.select("mobile_number", "region"), "mobile_number", "left")
    w = Window.partitionBy("region").orderBy(F.desc("spend"), F.asc("mobile_number"))
    return (
        spend.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("region", F.col("rank").cast("int"), "mobile_number", "spend")
    )


def rolling_30d_revenue_daily(headers: DataFrame, window_days: int = 30) -> DataFrame:
    """For every UTC day from the first to the last header day: revenue and orders of
    the trailing ``window_days`` days ending with that day.

    Headers are first reduced to one row per day. Each daily row then contributes to the
    ``window_days`` days it falls within (an explode by a fixed factor), so the trailing
    sums are plain grouped sums with no single-partition window.
    """
    daily = (
        headers.groupBy(F.to_date("order_date_time").alias("day"))
        .agg(F.sum("total_amount").alias("rev"), F.count(F.lit(1)).alias("n"))
    )
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    spread = daily.select(
        F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), window_days - 1))).alias("day"), "rev", "n"
    )
    sums = spread.groupBy("day").agg(F.sum("rev").alias("rev"), F.sum("n").alias("n"))
    return calendar.join(sums, "day", "left").select(
        "day",
        F.coalesce(F.col("rev").cast("double"), F.lit(0.0)).alias("revenue_30d"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("orders_30d"),
    )


def _ym_of_index(idx):
    # Inverse of months_between_ym("2000-01", ym).
    return F.format_string("%04d-%02d", (F.floor(idx / 12) + 2000).cast("int"), (idx % 12 + 1).cast("int"))


def monthly_orders_forecast(
    trend: DataFrame, horizon: int = 3, history_months: int = 12, complete_before: str | None = None
) -> DataFrame:
    """Least-squares linear trend over the last ``history_months`` complete months of a
    monthly order series ``(ym, orders)``, projected ``horizon`` months ahead. Months that the
    series leaves out had no orders.

    ``complete_before`` (``yyyy-MM``) marks the first month that may still be filling
    up; it and later months are left out of the fit. By default the last month of the
    series is left out. Returns every month of the series with its fitted value, plus the
    forecast months (``orders`` NULL, ``is_forecast`` true).

    The series holds one row per calendar month, so the fit runs as whole-series window
    aggregates over that bounded input.
    """
    whole = Window.partitionBy()
    found = trend.select("orders", months_between_ym(F.lit("2000-01"), F.col("ym")).alias("idx"))
    following = F.lead("idx", 1).over(Window.orderBy("idx"))
    gap = F.explode(F.sequence(F.col("idx"), F.coalesce(F.col("next") - 1, F.col("idx"))))
    months = found.withColumn("next", following).select("orders", F.col("idx").alias("from"), gap.alias("idx"))
    indexed = months.select(_ym_of_index(F.col("idx")).alias("ym"), F.when(F.col("idx") == F.col("from"), F.col("orders")).otherwise(0).alias("orders"), "idx")
    if complete_before is None:
        cut = F.max("idx").over(whole)
    else:
        cut = months_between_ym(F.lit("2000-01"), F.lit(complete_before))
    staged = indexed.withColumn("cut", cut)
    in_fit = (F.col("idx") < F.col("cut")) & (F.col("idx") >= F.col("cut") - history_months)
    fitted = staged.select(
        "ym",
        "orders",
        "idx",
        F.regr_slope(F.when(in_fit, F.col("orders")), F.when(in_fit, F.col("idx"))).over(whole).alias("slope"),
        F.regr_intercept(F.when(in_fit, F.col("orders")), F.when(in_fit, F.col("idx"))).over(whole).alias("intercept"),
        F.max("idx").over(whole).alias("last_idx"),
    )
    history = fitted.select(
        "ym",
        F.col("orders").cast("bigint").alias("orders"),
        (F.col("intercept") + F.col("slope") * F.col("idx")).alias("forecast"),
        F.lit(False).alias("is_forecast"),
    )
    future = (
        fitted.where(F.col("idx") == F.col("last_idx"))
        .select(
            "slope",
            "intercept",
            F.explode(F.sequence(F.col("last_idx") + 1, F.col("last_idx") + horizon)).alias("idx"),
        )
        .select(
            _ym_of_index(F.col("idx")).alias("ym"),
            F.lit(None).cast("bigint").alias("orders"),
            F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("idx")).alias("forecast"),
            F.lit(True).alias("is_forecast"),
        )
    )
    return history.unionByName(future).orderBy("ym")


# ---- The same results in DuckDB SQL (default parameters), used by the tests --------------
_DUCKDB_BOTH = "WITH " + DUCKDB_ORDER_CTES + ", " + DUCKDB_CUSTOMER_CTES

DUCKDB_MONTHLY_REVENUE = DUCKDB_ORDER_STEPS + """
SELECT strftime(timezone('Asia/Kolkata', timezone('UTC', order_date_time)), '%Y-%m') AS ym, count(*) AS orders, CAST(sum(total_amount) AS DOUBLE) AS revenue,
       CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order_value
FROM headers GROUP BY 1
"""

DUCKDB_MONTHLY_ACTIVE_CUSTOMERS = DUCKDB_ORDER_STEPS + """
SELECT strftime(timezone('Asia/Kolkata', timezone('UTC', order_date_time)), '%Y-%m') AS ym, count(DISTINCT mobile_number) AS customers FROM headers GROUP BY 1
"""

DUCKDB_MONTHLY_REVENUE_BY_REGION = _DUCKDB_BOTH + """
SELECT strftime(timezone('Asia/Kolkata', timezone('UTC', h.order_date_time)), '%Y-%m') AS ym, c.region, count(*) AS orders, CAST(sum(h.total_amount) AS DOUBLE) AS revenue
FROM headers h LEFT JOIN first_customers c ON c.mobile_number = h.mobile_number
GROUP BY 1, 2
"""

DUCKDB_CUSTOMER_ORDER_PROFILE = _DUCKDB_BOTH + """
SELECT h.mobile_number, count(*) AS order_count, min(h.order_date_time) AS first_order_at,
       max(h.order_date_time) AS last_order_at, CAST(sum(h.total_amount) AS DOUBLE) AS spend,
       any_value(c.customer_id) AS customer_id, any_value(c.region) AS region
FROM headers h LEFT JOIN first_customers c ON c.mobile_number = h.mobile_number
GROUP BY h.mobile_number
"""

DUCKDB_CUSTOMER_FIRST_ORDER_COHORTS = DUCKDB_ORDER_STEPS + """
, active AS (SELECT DISTINCT mobile_number, strftime(timezone('Asia/Kolkata', timezone('UTC', order_date_time)), '%Y-%m') AS ym FROM headers)
, cohort AS (SELECT mobile_number, min(ym) AS cohort_ym FROM active GROUP BY 1)
SELECT c.cohort_ym, a.ym AS active_ym,
       CAST((CAST(substr(a.ym, 1, 4) AS INTEGER) * 12 + CAST(substr(a.ym, 6, 2) AS INTEGER))
          - (CAST(substr(c.cohort_ym, 1, 4) AS INTEGER) * 12 + CAST(substr(c.cohort_ym, 6, 2) AS INTEGER)) AS INTEGER) AS months_since,
       count(*) AS customers
FROM active a JOIN cohort c USING (mobile_number)
GROUP BY 1, 2, 3
"""

DUCKDB_TOP_CUSTOMERS_BY_REGION = _DUCKDB_BOTH + """
, spend AS (
  SELECT c.region, h.mobile_number, CAST(sum(h.total_amount) AS DOUBLE) AS spend
  FROM headers h LEFT JOIN first_customers c ON c.mobile_number = h.mobile_number
  GROUP BY 1, 2
)
SELECT region, CAST(rank AS INTEGER) AS rank, mobile_number, spend FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY spend DESC, mobile_number) AS rank FROM spend
) WHERE rank <= 10
"""

DUCKDB_ROLLING_30D_REVENUE_DAILY = DUCKDB_ORDER_STEPS + """
, days AS (
  SELECT CAST(unnest(generate_series(min(CAST(order_date_time AS DATE)), max(CAST(order_date_time AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM headers
)
SELECT d.day, coalesce(CAST(sum(h.total_amount) AS DOUBLE), 0.0) AS revenue_30d, count(h.order_id) AS orders_30d
FROM days d LEFT JOIN headers h
  ON h.order_date_time >= CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 30 DAY
 AND h.order_date_time < CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY
GROUP BY d.day
"""

DUCKDB_REGION_REVENUE_SHARE_BY_MONTH = f"""
WITH revenue AS ({DUCKDB_MONTHLY_REVENUE_BY_REGION})
SELECT ym, region, revenue, revenue / nullif(sum(revenue) OVER (PARTITION BY ym), 0) AS share FROM revenue
"""

DUCKDB_ORDER_LINES_BY_HOUR_OF_DAY = DUCKDB_ORDER_STEPS + """
, slots AS (
  SELECT timezone('Asia/Kolkata', timezone('UTC', order_date_time)) AS local, 0 AS orders, 1 AS lines FROM lines
  UNION ALL SELECT timezone('Asia/Kolkata', timezone('UTC', order_date_time)), 1, 0 FROM headers
)
SELECT CAST(isodow(local) AS INTEGER) AS weekday, CAST(hour(local) AS INTEGER) AS hour, CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(lines) AS BIGINT) AS lines
FROM slots GROUP BY 1, 2
"""
