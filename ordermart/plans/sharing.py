"""Copies of the order data that may leave the company.

A customer's mobile is replaced by a token, its keyed hash (HMAC-SHA-256). Equal mobiles have equal
tokens in every run with the same secret, so figures per customer stay right. Mobiles are few enough
to hash them all, which is why a plain hash would not protect them; without the secret that
does not help. Keep the secret apart from the shared copy.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK = 64  # bytes that SHA-256 takes in at a time


def keyed_token(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a text under ``secret``, in lowercase hex."""
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def share_orders(spark: SparkSession, orders: DataFrame, lines: DataFrame, customers: DataFrame, secret: str, folder: str) -> DataFrame:
    """Write ``orders`` (with region), ``lines`` and ``customers`` below ``folder`` with tokens for mobiles.

    Customers keep their region alone. The columns are listed here one by one, so that a column
    added to the input does not leave with the copy. Returns the written orders.
    """
    token = keyed_token(F.coalesce("mobile_number", F.lit("")), secret).alias("customer_token")
    shared = {
        "orders": orders.select("order_id", token, "order_date_time", "total_amount", "region"),
        "lines": lines.select("file_id", "line_no", "order_id", token, "order_date_time", "sku_id", "sku_count", "total_amount"),
        "customers": customers.select(token, "region"),
    }
    for name, rows in shared.items():
        rows.write.parquet(f"{folder.rstrip('/')}/{name}")
    return spark.read.schema(shared["orders"].schema).parquet(f"{folder.rstrip('/')}/orders")
