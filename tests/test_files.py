"""Raw CSV and XML delivery files read into the table layout give the same KPIs."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F
from ordermart.functions.numbers import parse_amount
from ordermart.plans.report import RunParams
from ordermart.sources.orders import order_line_rejects, read_order_lines
from tests.conftest import  utc

CSV = """customer_id,customer_name,mobile_number,region
CUST-001,Asha Rao,9123456781,West
CUST-002,"Khan, Bilal",9123456782,North
CUST-003,Chitra Iyer,9123456783,South
CUST-004,Dev Mehta,9123456784,West
CUST-005,Esha Nair,9123456785,Central
"""


def order(oid, mobile, ts, sku, count, total):
    return (f"  <order>\n    <order_id>{oid}</order_id>\n    <mobile_number>{mobile}</mobile_number>\n"
            f"    <order_date_time>{ts}</order_date_time>\n    <sku_id>{sku}</sku_id>\n"
            f"    <sku_count>{count}</sku_count>\n    <total_amount>{total}</total_amount>\n  </order>\n")


XML = "<orders>\n  <!-- a comment -->\n" + "".join([
    order("ORD-2025-0001", "9123456781", "2025-10-12T09:15:32", "SKU-1001", 2, 7450),
    order("ORD-2025-0001", "9123456781", "2025-10-12T09:15:32", "SKU-1004", 1, 7450),
    order("ORD-2025-0001", "9123456781", "2025-10-12T09:15:32", "SKU-1010", 3, 7450),
    order("ORD-2025-0002", "9123456781", "2025-11-01T14:22:10", "SKU-1002", 1, 5299),
    order("ORD-2025-0002", "9123456781", "2025-11-01T14:22:10", "SKU-1007", 2, 5299),
    order("ORD-2025-0002", "9123456781", "2025-11-01T14:22:10", "SKU-1011", 1, 5299),
    order("ORD-2025-0003", "9123456782", "2025-09-30T18:45:55", "SKU-1003", 4, 8930),
    order("ORD-2025-0003", "9123456782", "2025-09-30T18:45:55", "SKU-1008", 1, 8930),
    order("ORD-2025-0003", "9123456782", "2025-09-30T18:45:55", "SKU-1010", 2, 8930),
    order("ORD-2025-0003", "9123456782", "2025-09-30T18:45:55", "SKU-1012", 1, 8930),
]) + "</orders>\n"


def test_rejecting_files_does_not_shuffle_the_lines(spark, scratch):
    lines = spark.range(100).selectExpr(
        "id % 5 as file_id", "cast(id as int) line_no", "string(id) order_id", "'9' mobile_number",
        "'2025-10-12T09:15:32' order_date_time", "'S' sku_id", "'1' sku_count", "if(id = 7, 'n/a', '1.5') total_amount",
    )
    accepted = read_order_lines(lines)
    assert accepted.count() == 80
    assert "Exchange hashpartitioning" not in accepted._jdf.queryExecution().executedPlan().toString()


def test_lines_are_parsed_once(spark, scratch):
    spark.range(6).selectExpr(
        "id % 3 as file_id", "cast(id as int) line_no", "string(id) order_id", "'9' mobile_number",
        "'2025-10-12T09:15:32' order_date_time", "'S' sku_id", "if(id = 4, 'x', '1') sku_count", "'1.5' total_amount",
    ).write.parquet(f"{scratch}/delivered")
    accepted = read_order_lines(spark.read.parquet(f"{scratch}/delivered"))
    assert sorted(r.order_id for r in accepted.collect()) == ["0", "2", "3", "5"]
    assert not [f for f in accepted.inputFiles() if "/delivered/" in f]  # typed lines are read, not the delivered texts


def test_huge_exponents_end_quickly(spark):
    values = [("1e-10000000",), ("1e10000000",), ("0e99999",), ("7e3",)]
    got = [r[0] for r in spark.createDataFrame(values, "s string").select(parse_amount(F.col("s"))).collect()]
    assert got == [Decimal(0), None, Decimal(0), Decimal(7000)]
