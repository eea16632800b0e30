"""A dirty delivery that tells the two KPI families apart, and a second delivery."""

from __future__ import annotations

import pytest

from ordermart import jobs
from tests.conftest import customer_file, order_file, utc, write_tables

NOW = utc(2025, 11, 7)

CUSTOMERS = [
    ("E1", " Ana ", "900 000 1111", "West", "spaces"),
    ("E2", "Ben", "9000001111", "East", "duplicate mobile so dropped"),
    ("E3", "Cy", "8000001111", "NA", "NA is a real region and the mask collides with E1"),
    ("E4", "Di", "0123", "", "leading zero and NULL region"),
    ("E5", "Ed", "", "South", "blank mobile"),
    ("E6", "Flo", "7000002222", "North", "no orders"),
]
LINES = [
    ("A", "9000001111", "2025-10-20T10:00:00", None, None, "100"),
    ("A", "9000001111", "2025-10-20T10:00:00", None, None, "100"),
    ("B", "900 000 1111", "2025-09-30T18:45:00Z", None, None, "50"),
    ("C", "8000001111", "2025-10-25 12:00:00", None, None, "70"),
    ("C", "8000001111", "2025-09-01 12:00:00", None, None, "30"),
    ("D", "0123", "2025-10-08T05:30:00", None, None, "20"),
    ("E", "0123", "2025-10-08T05:29:59", None, None, "5"),
    ("F", "5550009999", "2026-01-01T00:00:00", None, None, "40"),
    ("G", None, "2025-10-15T00:00:00", None, None, None),
    ("H", "8000001111", "2025-11-01T00:00:00-04:00", None, None, "60.25"),
]


@pytest.fixture(scope="module")
def dirty(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("dirty"))
    c_file, c_rows = customer_file(10, " Cust_ID ,Full_Name,PHONE,Zone,notes", CUSTOMERS)
    o_file, o_rows = order_file(11, LINES)
    return write_tables(spark, root, [c_file, o_file], c_rows, o_rows)


def pairs(df):
    return [tuple(r) for r in df.collect()]


def test_frame_family(spark, dirty):
    assert pairs(jobs.repeat_customers(spark, dirty)) == [("0123", 2), ("XXXXXX1111", 2), ("XXXXXX1111", 2)]
    assert pairs(jobs.repeat_customers_by_line(spark, dirty)) == [("XXXXXX1111", 3), ("XXXXXX1111", 3), ("0123", 2)]
    assert pairs(jobs.monthly_order_trends(spark, dirty)) == [("2025-09", 1), ("2025-10", 5), ("2025-11", 1), ("2026-01", 1)]
    assert pairs(jobs.monthly_order_trends(spark, dirty, tz="UTC")) == [
        ("2025-09", 2), ("2025-10", 4), ("2025-11", 1), ("2025-12", 1)]
    assert pairs(jobs.monthly_order_trends_by_line(spark, dirty)) == [
        ("2025-09", 1), ("2025-10", 7), ("2025-11", 1), ("2026-01", 1)]
    assert pairs(jobs.regional_revenue(spark, dirty)) == [("West", 150.0), ("NA", 90.25), (None, 65.0), ("South", 0.0)]
    assert pairs(jobs.top_customers_window(spark, dirty, now=NOW)) == [
        ("XXXXXX1111", 100.0), ("XXXXXX1111", 60.25), ("XXXXXX9999", 40.0), ("0123", 20.0), ("", 0.0)]


def test_reasons_for_skipped_records(spark, scratch):
    root = f"{scratch}/reasons"
    c1, r1 = customer_file(1, "id,name,mobile", [("K1", "a", "111"), ("K2", "b", "111"), ("K3", "c", "222")])
    c2, r2 = customer_file(2, "id,name,mobile", [
        ("K9", "d", "222"),   # mobile stored by file 1
        ("K1", "e", "333"),   # id stored by file 1
        ("K8", "f", "444"),   # inserted
        ("K8", "g", "555"),   # id repeated in this file
        ("", "h", "666"),     # blank ids never conflict
        ("", "i", "777"),
    ])
    write_tables(spark, root, [c1, c2], r1 + r2)
    got = {(r["file_id"], r["line_no"]): r["reason"] for r in jobs.skipped_customer_rows(spark, root).collect()}
    assert got == {(1, 2): "mobile_repeated_in_file", (2, 1): "mobile_stored", (2, 2): "id_stored",
                   (2, 4): "id_repeated_in_file"}
    inserted = {(r["file_id"], r["line_no"]) for r in jobs.insert_new_customers(spark, root).collect()}
    assert inserted == {(1, 1), (1, 3), (2, 3), (2, 5), (2, 6)}


def test_rejections(spark, scratch):
    root = f"{scratch}/rejects"
    good, good_rows = order_file(1, [("X", "1", "2025-10-12T09:15:32", "S", "2", "10")])
    bad, bad_rows = order_file(2, [("Y", "2", "2025-10-12T09:15:32", "S", "2.0", "10"),
                                   ("Z", "3", "2025-02-30T10:00:00", "S", "1", "1,250.00")])
    nohead, nohead_rows = customer_file(3, "cust_id,name,cell_no", [("K", "n", "999")])
    write_tables(spark, root, [good, bad, nohead], nohead_rows, good_rows + bad_rows)
    assert [r["order_id"] for r in jobs.read_orders_xml(spark, root).collect()] == ["X"]
    rejects = sorted(tuple(r)[2:] for r in jobs.order_line_rejects(spark, root).collect())
    assert rejects == [(1, "sku_count", "2.0"), (2, "order_date_time", "2025-02-30T10:00:00"), (2, "total_amount", "1,250.00")]
    files = [tuple(r) for r in jobs.customer_file_rejects(spark, root).collect()]
    assert files == [(3, "customers_3.csv", "mobile_number", 1)]
    assert jobs.resolve_customer_columns(spark, root).count() == 0
    counts = {r["file_id"]: (r["status"], r["offered"], r["inserted"]) for r in jobs.ingest_counts_by_file(spark, root).collect()}
    assert counts == {1: ("loaded", 1, 1), 2: ("rejected", 0, 0), 3: ("rejected", 0, 0)}
