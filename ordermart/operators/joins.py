"""Attaching customer attributes to orders by mobile number."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordermart.sources.customers import DUCKDB_CUSTOMER_CTES
from ordermart.sources.orders import DUCKDB_ORDER_CTES

JOIN_TYPES = ("left", "inner")


def orders_with_region(headers: DataFrame, customers: DataFrame, how: str = "left") -> DataFrame:
    """Each header with the region of the customer whose mobile is exactly equal.

    ``customers`` must hold at most one row per mobile (``dedup_customers``). ``left``
    keeps unmatched headers with a NULL region; ``inner`` drops them. Adaptive execution
    chooses broadcast or sort-merge from the customers side's size at run time and
    splits a skewed mobile's partition.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}, got {how!r}")
    return headers.join(customers.select("mobile_number", "region"), "mobile_number", how).select(
        "order_id", "mobile_number", "order_date_time", "total_amount", "region"
    )


# The left join in DuckDB SQL, used by the tests.
DUCKDB_ORDERS_WITH_REGION = "WITH " + DUCKDB_ORDER_CTES + ", " + DUCKDB_CUSTOMER_CTES + """
SELECT h.order_id, h.mobile_number, h.order_date_time, h.total_amount, c.region
FROM headers h LEFT JOIN first_customers c ON c.mobile_number = h.mobile_number
"""
