"""Whole KPI runs, the summary, CSV outputs read back, the SQL run and the JDBC copy."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.operators import analytics
from ordermart.plans import report
from tests.conftest import data_dir, utc

NOW = utc(2025, 11, 7)


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def test_run_rows_follow_kpi_order(spark, root, scratch):
    run = {}
    for r in jobs.run_kpis_memory(spark, root, folder=f"{scratch}/run").collect():
        run.setdefault(r["kpi"], []).append((r["position"], r["label"], r["value"]))
    for k in run:
        run[k].sort()
        assert [p for p, _, _ in run[k]] == list(range(1, len(run[k]) + 1))
    assert [(l, v) for _, l, v in run["repeat_customers"]] == [
        (r[0], float(r[1])) for r in jobs.repeat_customers(spark, root).collect()]
    assert [(l, v) for _, l, v in run["monthly_order_trends"]] == [
        (r[0], float(r[1])) for r in jobs.monthly_order_trends(spark, root).collect()]
    assert [(l, v) for _, l, v in run["regional_revenue"]] == [tuple(r) for r in jobs.regional_revenue(spark, root).collect()]
    assert [(l, v) for _, l, v in run["top_customers"]] == [tuple(r) for r in jobs.top_customers_window(spark, root, now=NOW).collect()]
    summary = jobs.kpi_summary(spark, root)
    for r in summary.collect():
        assert (r["position"], r["label"], r["value"]) == run[r["section"]][r["position"] - 1]
        assert r["tz_name"] == "Asia/Kolkata" and r["order_granularity"] == "header" and r["mask_pii"]
    assert spark.read.parquet(f"{scratch}/run/summary").count() == summary.count()
    back = {}
    for r in jobs.write_kpi_csv(spark, root, folder=f"{scratch}/csv").collect():
        back.setdefault(r["file"], []).append((r["position"], r["label"], float(r["value"])))
    names = report.csv_folder_names(report.RunParams(NOW))
    for kpi, rows in run.items():
        got = sorted(back[names[kpi]])
        assert got == [(p, "" if l is None else l, v) for p, l, v in rows]


def test_line_granularity_and_refusal(spark, root):
    sections = {r["section"] for r in jobs.kpi_summary(spark, root, granularity="line").collect()}
    assert sections == {"repeat_customers", "monthly_order_trends", "regional_revenue", "top_customers"}
    with pytest.raises(ValueError):
        jobs.kpi_summary(spark, root, granularity="weekly")


def test_blank_folder_writes_nothing(spark, root):
    assert jobs.write_kpi_csv(spark, root, folder="  ").count() == 0


def test_sql_run(spark, root):
    got = {}
    for r in jobs.run_kpis_sql(spark, root).collect():
        got.setdefault(r["kpi"], []).append((r["position"], r["label"], r["value"]))
    want = [(r[0], float(r[1])) for r in jobs.sql_repeat_customers(spark, root).collect()]
    assert [(l, v) for _, l, v in sorted(got["sql_repeat_customers"])] == want
    assert len(got["sql_top_customers"]) <= 10


def test_reconciliation(spark, root):
    rows = jobs.kpi_family_reconciliation(spark, root).collect()
    frame = {r[0]: r[1] for r in jobs.regional_revenue(spark, root).collect()}
    table = {r[0]: r[1] for r in jobs.sql_regional_revenue(spark, root).collect()}
    assert {r["region"] for r in rows} == set(frame) | set(table)
    for r in rows:
        assert abs(r["difference"] - (frame.get(r["region"], 0.0) - table.get(r["region"], 0.0))) < 1e-6


def test_jdbc_copy_matches_parquet(spark, root):
    got = {r["table_name"]: r for r in jobs.jdbc_tables(spark, root).collect()}
    c = spark.read.parquet(f"{root}/customer_master.parquet")
    o = spark.read.parquet(f"{root}/order_master.parquet")
    assert (got["customers"]["row_count"], got["customers"]["distinct_keys"]) == (c.count(), c.count())
    assert got["orders"]["row_count"] == o.count()
    total = float(o.agg({"total_amount": "sum"}).first()[0])
    assert abs(got["orders"]["amount_total"] - total) < 1e-6


def test_forecast_extends_the_series(spark, root):
    rows = jobs.monthly_orders_forecast(spark, root, horizon=3).collect()
    history = [r for r in rows if not r["is_forecast"]]
    future = [r for r in rows if r["is_forecast"]]
    assert len(history) == jobs.monthly_order_trends(spark, root).count()
    assert len(future) == 3 and all(r["orders"] is None and r["forecast"] >= 0 for r in future)
    assert future[0]["ym"] > history[-1]["ym"]


def test_forecast_counts_months_without_orders_as_zero(spark):
    trend = spark.createDataFrame([("2024-11", 30), ("2024-12", 20), ("2025-03", 40), ("2025-04", 1)], "ym string, orders bigint")
    rows = analytics.monthly_orders_forecast(trend, horizon=2).collect()
    assert [(r.ym, r.orders) for r in rows] == [
        ("2024-11", 30), ("2024-12", 20), ("2025-01", 0), ("2025-02", 0), ("2025-03", 40), ("2025-04", 1), ("2025-05", None), ("2025-06", None),
    ]
    # The line through 30, 20, 0, 0 and 40 is level at 18.
    assert [round(r.forecast, 6) for r in rows] == [18.0] * 8


def test_long_kpis_keep_their_order_in_several_files(spark, scratch):
    rows = spark.range(5000).selectExpr("concat('m', id % 50) label", "double(id % 977) value", "id").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        kpi = report.OrderedKpi("repeat_customers", rows, (F.desc("value"), F.asc("id")), ("mobile_number", "order_count"), whole=True)
        paths = report.write_kpi_csv([kpi], report.RunParams(utc(2025, 11, 7)), f"{scratch}/kpis")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len([f for f in os.listdir(paths[0]) if f.endswith(".csv")]) > 1
    got = [(r.position, r.label, r.value) for r in report.read_kpi_csv(spark, paths).orderBy("position").collect()]
    expected = sorted(rows.collect(), key=lambda r: (-r.value, r.id))
    assert got == [(i, r.label, str(int(r.value))) for i, r in enumerate(expected, 1)]
