"""Return times with one busy mobile, restatements kept day by day, and versions of a customer."""

from __future__ import annotations

import statistics
from decimal import Decimal

from ordermart.operators import customers
from ordermart.plans import layers, restatements
from tests.conftest import CUSTOMER_MASTER, DELIVERY_FILES, ORDER_LINES, utc

LINES = "order_id string, delivery_day date, order_date_time timestamp, file_id bigint, line_no int, total_amount decimal(12,2)"


def test_equal_values_score_alike(spark):
    rows = [(f"o{i}-{j}", str(i), utc(2025, 1, 1 + i // 3), Decimal(10)) for i in range(10) for j in range(1 + i // 5)]
    headers = spark.createDataFrame(rows, "order_id string, mobile_number string, order_date_time timestamp, total_amount decimal(12,2)")
    got = {int(r.mobile_number): (r.recency_score, r.frequency_score) for r in customers.customer_rfm_scores(headers).collect()}
    assert got == {i: (1 + 5 * (i // 3 * 3) // 10, 1 if i < 5 else 3) for i in range(10)}
    assert customers.customer_rfm_scores(headers.limit(0)).collect() == []


def test_days_add_up_and_a_repeated_day_changes_nothing(spark, scratch):
    """Order 1 moves to September on the second day; order 2 is delivered again unchanged."""
    day = [utc(2025, 10, d).date() for d in (2, 3, 4)]
    rows = [
        ("1", day[0], utc(2025, 10, 1, 9), 1, 1, Decimal("10.50")), ("2", day[0], utc(2025, 10, 1, 9), 1, 2, Decimal(5)),
        ("1", day[1], utc(2025, 9, 30, 9), 2, 1, Decimal(12)), ("2", day[1], utc(2025, 10, 1, 9), 2, 2, Decimal(7)),
        ("3", day[2], utc(2025, 9, 1, 9), 3, 1, Decimal(0)),
    ]
    lines = spark.createDataFrame(rows, LINES)
    expected = [
        (day[0], "2025-10", 2, 15.5, 2, 15.5), (day[1], "2025-09", 1, 12.0, 1, 12.0),
        (day[1], "2025-10", 1, 5.0, -1, -10.5), (day[2], "2025-09", 2, 12.0, 1, 0.0),
    ]
    at_once = restatements.monthly_restatements(restatements.header_history(lines))
    assert sorted(map(tuple, at_once.collect())) == expected
    figures = restatements.MonthlyFigures(spark, f"{scratch}/figures")
    for d in (0, 1, 1, 0, 2):
        figures.add_day(day[d], lines.where(lines.delivery_day == day[d]))
    assert not figures.add_day(day[1], lines)
    assert sorted(map(tuple, figures.restatements().collect())) == expected


def test_a_return_to_old_values_is_a_new_version(spark):
    files = spark.createDataFrame([(i, "c.csv", "customers", "", utc(2025, 1, i)) for i in (1, 2, 3, 4)], DELIVERY_FILES)
    stored = spark.createDataFrame([("C2", "Asha", "9", "West"), ("C1", "Asha", "9", "West"), ("C3", "B", "", None)], CUSTOMER_MASTER)
    delivered = spark.createDataFrame(
        [(1, "C1", "Asha", "9", "West"), (2, "C1", "Asha", "9", None), (3, "C1", "Asha", "9", None), (4, "C1", "Asha", "9", "West"), (4, "", "", "", None)],
        "file_id bigint, customer_id string, customer_name string, mobile_number string, region string",
    )
    got = [tuple(r)[1:] for r in customers.customer_history(delivered, files, stored).orderBy("version").collect()]
    assert [(v, region, n) for v, _, _, region, _, _, n in got] == [(1, "West", 2), (2, None, 2), (3, "West", 1)]
    times = [None if t is None else t.day for row in got for t in row[4:6]]
    assert times == [None, 2, 2, 4, 4, None]


def test_layers_keep_every_line(spark, scratch):
    """Made up for the test: an order delivered twice, and a file with an amount that is no number."""
    line = lambda file_id, n, order_id, count, total: (file_id, n, order_id, "9", "2025-10-12T09:15:32", "S", count, total)
    raw = [line(1, 1, "A", "2", "10"), line(1, 2, "A", "3", "10"), line(2, 1, "A", "9", "11"), line(3, 1, "B", "1", "n/a"), line(3, 2, "C", "1", "1")]
    people = spark.createDataFrame([("C1", "Asha", "9", "West")], CUSTOMER_MASTER)
    got = layers.build_order_layers(spark, spark.createDataFrame(raw, ORDER_LINES), people, f"{scratch}/layers").collect()
    assert [(r.order_id, r.ym, r.total_amount, r.line_count, r.units, r.customer_id) for r in got] == [("A", "2025-10", Decimal(10), 2, 5, "C1")]
    counts = {name: spark.read.parquet(f"{scratch}/layers/{name}").count() for name in ("raw", "stage", "rejected")}
    assert counts == {"raw": 5, "stage": 3, "rejected": 2}
