"""Dashboard aggregates with bounded memory per group.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles use
Greenwald-Khanna summaries (``percentile_approx``); both merge partial sketches across
tasks, so a month with a large share of the orders costs one sketch, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.months import DEFAULT_REPORT_TZ, year_month

# Relative standard deviation of the distinct-count sketch: 1% keeps a 5% error bound
# five standard deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_customers_by_month(headers: DataFrame, tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    """Estimated distinct ordering mobiles per month."""
    return (
        headers.groupBy(year_month(F.col("order_date_time"), tz).alias("ym"))
        .agg(F.approx_count_distinct("mobile_number", DISTINCT_RSD).cast("double").alias("customers"))
        .orderBy("ym")
    )


def approx_order_value_quantiles_by_month(headers: DataFrame, tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    """Approximate median, 90th and 99th percentile of header totals per month; each is a
    total that occurs in the month."""
    q = F.percentile_approx(F.col("total_amount").cast("double"), list(QUANTILES), QUANTILE_ACCURACY)
    return (
        headers.groupBy(year_month(F.col("order_date_time"), tz).alias("ym"))
        .agg(q.alias("q"))
        .select(
            "ym",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
        .orderBy("ym")
    )


def approx_top_spenders(headers: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` mobiles with the largest total spend.

    Spend per mobile is an exact distributed aggregate (partial sums per task, so a hot
    mobile is one row per task), and the top-k keeps at most ``k`` rows per task. The
    result therefore meets any error bound a sketch would promise, with memory bounded
    per task rather than per mobile.
    """
    spend = headers.groupBy("mobile_number").agg(F.sum("total_amount").cast("double").alias("spend"))
    return spend.orderBy(F.desc("spend"), F.asc("mobile_number")).limit(k)
