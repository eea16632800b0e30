"""The five-customer, three-order sample delivery and its known KPI results."""

from __future__ import annotations

import pytest

from ordermart import jobs
from tests.conftest import customer_file, order_file, utc, write_tables

NOW = utc(2025, 11, 7)

CUSTOMERS = [
    ("CUST-001", "Asha Rao", "9123456781", "West"),
    ("CUST-002", "Bilal Khan", "9123456782", "North"),
    ("CUST-003", "Chitra Iyer", "9123456783", "South"),
    ("CUST-004", "Dev Mehta", "9123456784", "West"),
    ("CUST-005", "Esha Nair", "9123456785", "Central"),
]
# (order, mobile, local time, total, [(sku, count), ...])
ORDERS = [
    ("ORD-2025-0001", "9123456781", "2025-10-12T09:15:32", "7450", [("SKU-1001", 2), ("SKU-1004", 1), ("SKU-1010", 3)]),
    ("ORD-2025-0002", "9123456781", "2025-11-01T14:22:10", "5299", [("SKU-1002", 1), ("SKU-1007", 2), ("SKU-1011", 1)]),
    ("ORD-2025-0003", "9123456782", "2025-09-30T18:45:55", "8930",
     [("SKU-1003", 4), ("SKU-1008", 1), ("SKU-1010", 2), ("SKU-1012", 1)]),
]


@pytest.fixture(scope="module")
def sample(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("sample"))
    c_file, c_rows = customer_file(1, "customer_id,customer_name,mobile_number,region", CUSTOMERS)
    lines = [(o, m, t, sku, str(n), total) for o, m, t, total, skus in ORDERS for sku, n in skus]
    o_file, o_rows = order_file(2, lines)
    return write_tables(spark, root, [c_file, o_file], c_rows, o_rows)


def pairs(df):
    return [tuple(r) for r in df.collect()]


def test_frame_kpis(spark, sample):
    assert pairs(jobs.repeat_customers(spark, sample)) == [("XXXXXX6781", 2)]
    assert pairs(jobs.monthly_order_trends(spark, sample)) == [("2025-09", 1), ("2025-10", 1), ("2025-11", 1)]
    assert pairs(jobs.regional_revenue(spark, sample)) == [("West", 12749.0), ("North", 8930.0)]
    assert pairs(jobs.top_customers_window(spark, sample, now=NOW)) == [("XXXXXX6781", 12749.0)]
    assert pairs(jobs.repeat_customers_by_line(spark, sample)) == [("XXXXXX6781", 6), ("XXXXXX6782", 4)]
    assert pairs(jobs.monthly_order_trends_by_line(spark, sample)) == [("2025-09", 4), ("2025-10", 3), ("2025-11", 3)]
