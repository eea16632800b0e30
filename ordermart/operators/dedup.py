"""Keep-first reductions: one representative row per key.

All of them are ``row_number() == 1`` over a key window. Catalyst turns this into a
``WindowGroupLimit`` on both sides of the shuffle, so each map task forwards at most one
row per key and a hot key (the blank order id, a busy mobile) does not pile up in one
reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.sources.orders import DUCKDB_ORDER_STEPS

HEADER_COLUMNS = ("order_id", "mobile_number", "order_date_time", "total_amount")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The first row per ``keys`` under ``order`` (which must make the choice unique)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def order_headers(lines: DataFrame) -> DataFrame:
    """One header per order id from its earliest line; ties go to the earliest arrival
    ``(file_id, line_no)``. SKU columns are not carried."""
    return keep_first(lines, ["order_id"], ["order_date_time", "file_id", "line_no"]).select(*HEADER_COLUMNS)


def first_arrival_lines(lines: DataFrame) -> DataFrame:
    """The first-arriving line ``(file_id, line_no)`` per order id, all columns."""
    return keep_first(lines, ["order_id"], ["file_id", "line_no"])


def first_arrival_headers(lines: DataFrame) -> DataFrame:
    """One header per order id from its first-arriving line, whatever its time: the
    representative the stored orders table keeps."""
    return first_arrival_lines(lines).select(*HEADER_COLUMNS)


def dedup_customers(customers: DataFrame) -> DataFrame:
    """One customer per exact mobile across all files, the first in arrival order."""
    return keep_first(customers, ["mobile_number"], ["file_id", "line_no"]).select(
        "mobile_number", "customer_id", "customer_name", "region", "file_id", "line_no"
    )


# ---- The same results in DuckDB SQL, used by the tests -----------------------------------
DUCKDB_ORDER_HEADERS = DUCKDB_ORDER_STEPS + "SELECT * FROM headers"

DUCKDB_FIRST_ARRIVAL_HEADERS = DUCKDB_ORDER_STEPS + """
SELECT order_id, mobile_number, order_date_time, total_amount FROM lines
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_id, line_no) = 1
"""
