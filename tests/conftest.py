"""Shared fixtures: one local Spark session, a scratch folder per test, and helpers that
write small tables in the delivered-table layout."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession

DELIVERY_FILES = "file_id bigint, file_name string, kind string, header_line string, delivered_at timestamp"
CUSTOMER_ROWS = "file_id bigint, line_no int, f1 string, f2 string, f3 string, f4 string, f5 string, f6 string"
ORDER_LINES = (
    "file_id bigint, line_no int, order_id string, mobile_number string, order_date_time string, "
    "sku_id string, sku_count string, total_amount string"
)
CUSTOMER_MASTER = "customer_id string, customer_name string, mobile_number string, region string"
ORDER_MASTER = (
    "order_id string, mobile_number string, order_date_time timestamp, sku_id string, sku_count int, "
    "total_amount decimal(12,2)"
)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ordermart-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ordermart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="ordermart-case-")


def data_dir(sf: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, sf)


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


def write_tables(spark, root: str, delivery_files=(), customer_rows=(), order_lines=(), customer_master=(), order_master=()):
    """Write the five tables of a folder from Python rows."""
    for name, rows, schema in (
        ("delivery_files", delivery_files, DELIVERY_FILES),
        ("customer_rows", customer_rows, CUSTOMER_ROWS),
        ("order_lines", order_lines, ORDER_LINES),
        ("customer_master", customer_master, CUSTOMER_MASTER),
        ("order_master", order_master, ORDER_MASTER),
    ):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


def customer_file(file_id: int, header: str, records: list[tuple], delivered=None):
    """A customers delivery: its delivery_files row and its customer_rows rows."""
    name = f"customers_{file_id}.csv"
    df_row = (file_id, name, "customers", header, delivered or utc(2025, 11, 1))
    rows = []
    for i, rec in enumerate(records, start=1):
        fields = list(rec) + [None] * (6 - len(rec))
        rows.append((file_id, i, *fields[:6]))
    return df_row, rows


def order_file(file_id: int, lines: list[tuple], delivered=None):
    """An orders delivery; each line is (order_id, mobile, time, sku_id, sku_count, amount)."""
    name = f"orders_{file_id}.xml"
    df_row = (file_id, name, "orders", None, delivered or utc(2025, 11, 2))
    return df_row, [(file_id, i, *line) for i, line in enumerate(lines, start=1)]
