"""Whole KPI runs, their CSV outputs and the run summary.

A run computes the four KPIs of one family with shared parameters. Each KPI's rows keep
their KPI order through a ``position`` column.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.deliveries import Deliveries
from ordermart.functions.months import DEFAULT_REPORT_TZ
from ordermart.functions.text import mask_mobile
from ordermart.operators import kpis
from ordermart.operators.positions import with_positions
from ordermart.plans import sql_kpis
from ordermart.sources.customers import DUCKDB_CUSTOMER_CTES
from ordermart.sources.orders import DUCKDB_ORDER_CTES

KPI_NAMES = ("repeat_customers", "monthly_order_trends", "regional_revenue", "top_customers")
SQL_KPI_NAMES = ("sql_repeat_customers", "sql_monthly_order_trends", "sql_regional_revenue", "sql_top_customers")
SUMMARY_ROWS = 10


@dataclass(frozen=True)
class RunParams:
    now: datetime
    tz: str = DEFAULT_REPORT_TZ
    granularity: str = "header"
    window_days: int = kpis.DEFAULT_WINDOW_DAYS
    mask: bool = True

    def __post_init__(self):
        kpis.check_granularity(self.granularity)


@dataclass(frozen=True)
class OrderedKpi:
    """A KPI result with its sort order; ``label`` and ``value`` are its two columns."""

    name: str
    rows: DataFrame  # label, value and the order columns
    order: tuple[Column, ...]
    columns: tuple[str, str]  # the KPI's own column names
    whole: bool = False  # whether the value is a count


def frame_kpis(d: Deliveries, p: RunParams) -> list[OrderedKpi]:
    """The four frame KPIs as labelled, ordered results."""
    grain = d.headers if p.granularity == "header" else d.lines
    repeat = grain.groupBy("mobile_number").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    shown = mask_mobile("mobile_number") if p.mask else F.col("mobile_number")
    trends = kpis.monthly_order_trends(grain, p.tz)
    regions = kpis.regional_revenue(d.headers, d.first_customers)
    top = (
        kpis.filter_recent_orders(d.headers, p.now, p.window_days)
        .groupBy("mobile_number")
        .agg(F.sum("total_amount").cast("double").alias("spend"))
    )
    return [
        OrderedKpi(
            "repeat_customers",
            repeat.select(shown.alias("label"), F.col("n").cast("double").alias("value"), "mobile_number", "n"),
            (F.desc("n"), F.asc("mobile_number")),
            ("mobile_number", "order_count"),
            whole=True,
        ),
        OrderedKpi(
            "monthly_order_trends",
            trends.select(F.col("ym").alias("label"), F.col("orders").cast("double").alias("value"), "ym"),
            (F.asc("ym"),),
            ("ym", "orders"),
            whole=True,
        ),
        OrderedKpi(
            "regional_revenue",
            regions.select(F.col("region").alias("label"), F.col("revenue").alias("value"), "region", "revenue"),
            (F.desc("revenue"), F.asc_nulls_last("region")),
            ("region", "revenue"),
        ),
        OrderedKpi(
            "top_customers",
            top.select(shown.alias("label"), F.col("spend").alias("value"), "mobile_number", "spend"),
            (F.desc("spend"), F.asc("mobile_number")),
            ("mobile_number", "spend_window"),
        ),
    ]


def sql_kpis_ordered(spark: SparkSession, orders: DataFrame, customers: DataFrame, now: datetime, limit: int = 10) -> list[OrderedKpi]:
    repeat = sql_kpis.sql_repeat_customers(spark, orders)
    trends = sql_kpis.sql_monthly_order_trends(spark, orders)
    regions = sql_kpis.sql_regional_revenue(spark, orders, customers)
    top = sql_kpis.sql_top_customers(spark, orders, now, limit)
    return [
        OrderedKpi("sql_repeat_customers", repeat.select(F.col("mobile_number").alias("label"), F.col("order_count").cast("double").alias("value"), "mobile_number", "order_count"), (F.desc("order_count"), F.asc("mobile_number")), ("mobile_number", "order_count")),
        OrderedKpi("sql_monthly_order_trends", trends.select(F.col("ym").alias("label"), F.col("orders").cast("double").alias("value"), "ym"), (F.asc("ym"),), ("ym", "orders")),
        OrderedKpi("sql_regional_revenue", regions.select(F.col("region").alias("label"), F.col("revenue").alias("value"), "region", "revenue"), (F.desc("revenue"), F.asc_nulls_last("region")), ("region", "revenue")),
        OrderedKpi("sql_top_customers", top.select(F.col("mobile_number").alias("label"), F.col("spend_30d").alias("value"), "mobile_number", "spend_30d"), (F.desc("spend_30d"), F.asc("mobile_number")), ("mobile_number", "spend_30d")),
    ]


def all_rows(results: list[OrderedKpi]) -> DataFrame:
    """Every row of every KPI: ``(kpi, position, label, value)``."""
    parts = [
        with_positions(k.rows, k.order).select(F.lit(k.name).alias("kpi"), "position", "label", "value")
        for k in results
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def first_rows(results: list[OrderedKpi], n: int = SUMMARY_ROWS) -> DataFrame:
    """The first ``n`` rows of each KPI: a distributed top-n, then numbering of n rows."""
    parts = []
    for k in results:
        top = k.rows.orderBy(*k.order).limit(n)
        parts.append(
            top.select(
                F.lit(k.name).alias("section"),
                F.row_number().over(Window.orderBy(*k.order)).cast("int").alias("position"),
                "label",
                "value",
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def kpi_summary(d: Deliveries, p: RunParams) -> DataFrame:
    """Run parameters and the first ten rows of each frame KPI, one table."""
    return first_rows(frame_kpis(d, p)).select(
        "section",
        "position",
        F.col("label").cast("string"),
        F.col("value").cast("double"),
        F.lit(p.tz).alias("tz_name"),
        F.lit(p.granularity).alias("order_granularity"),
        F.lit(p.window_days).cast("int").alias("window_days"),
        F.lit(p.now).cast("timestamp").alias("now"),
        F.lit(p.mask).alias("mask_pii"),
    )


def run_frame_kpis(d: Deliveries, p: RunParams, folder: str) -> DataFrame:
    """Whole run: the four KPIs of ``d`` as CSV folders and the summary below ``folder``, and every KPI row.

    ``d`` is read several times and should be materialized. A blank folder writes nothing.
    """
    results = frame_kpis(d, p)
    if write_kpi_csv(results, p, folder):
        kpi_summary(d, p).write.mode("overwrite").parquet(f"{folder.rstrip('/')}/summary")
    return all_rows(results)


def csv_folder_names(p: RunParams) -> dict[str, str]:
    return {
        "repeat_customers": "repeat_customers",
        "monthly_order_trends": "monthly_order_trends",
        "regional_revenue": "regional_revenue",
        "top_customers": f"top_customers_last_{p.window_days}_days",
    }


CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_kpi_csv(results: list[OrderedKpi], p: RunParams, folder: str) -> list[str]:
    """Write each full KPI, in its order and with a header of its column names, to its
    own folder below ``folder`` (replacing earlier output). A blank folder writes nothing.

    The sorted result is range-partitioned and each partition writes a file, so the files'
    names follow the KPI's order. Counts are written as whole numbers.
    """
    if not folder or not folder.strip():
        return []
    names = csv_folder_names(p)
    written = []
    for k in results:
        out = f"{folder.rstrip('/')}/{names[k.name]}"
        k.rows.orderBy(*k.order).select(
            F.col("label").alias(k.columns[0]), F.col("value").cast("long" if k.whole else "double").alias(k.columns[1])
        ).write.mode("overwrite").options(**CSV_OPTIONS).csv(out)
        written.append(out)
    return written


def read_kpi_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Records read back from written KPI folders: ``(file, position, label, value)``.

    Files are read whole (``multiLine``), so a file's rows have consecutive ids; the files'
    counts, one row each, tell how many records come before it.
    """
    schema = "label string, value string"
    frames = []
    for path in paths:
        df = spark.read.options(**CSV_OPTIONS, multiLine="true").schema(schema).csv(path)
        df = df.select("*", F.col("_metadata.file_name").alias("part"), F.monotonically_increasing_id().alias("id"))
        parts = df.groupBy("part").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
        before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        frames.append(
            df.join(parts.select("part", "first", before.alias("before")), "part").select(
                F.lit(path.rstrip("/").rsplit("/", 1)[-1]).alias("file"),
                (F.col("before") + F.col("id") - F.col("first") + 1).alias("position"),
                F.coalesce("label", F.lit("")).alias("label"),
                "value",
            )
        )
    if not frames:
        return spark.createDataFrame([], "file string, position bigint, label string, value string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def kpi_family_reconciliation(frame_revenue: DataFrame, table_revenue: DataFrame) -> DataFrame:
    """Region-by-region comparison of the two regional revenue results; the NULL region
    matches the NULL region."""
    f = frame_revenue.select(F.col("region").alias("fr"), F.col("revenue").alias("frame_revenue"))
    t = table_revenue.select(F.col("region").alias("tr"), F.col("revenue").alias("table_revenue"))
    joined = f.join(t, F.col("fr").eqNullSafe(F.col("tr")), "full")
    fv = F.coalesce("frame_revenue", F.lit(0.0))
    tv = F.coalesce("table_revenue", F.lit(0.0))
    return joined.select(
        F.coalesce("fr", "tr").alias("region"),
        fv.alias("frame_revenue"),
        tv.alias("table_revenue"),
        (fv - tv).alias("difference"),
    )


# The reconciliation in DuckDB SQL, used by the tests.
DUCKDB_KPI_FAMILY_RECONCILIATION = "WITH " + DUCKDB_ORDER_CTES + ", " + DUCKDB_CUSTOMER_CTES + """
, frame AS (
  SELECT c.region, CAST(sum(h.total_amount) AS DOUBLE) AS revenue
  FROM headers h LEFT JOIN first_customers c ON c.mobile_number = h.mobile_number GROUP BY c.region
), stored AS (
  SELECT c.region, CAST(sum(o.total_amount) AS DOUBLE) AS revenue
  FROM order_master o JOIN customer_master c ON c.mobile_number = o.mobile_number GROUP BY c.region
)
SELECT coalesce(f.region, s.region) AS region, coalesce(f.revenue, 0.0) AS frame_revenue,
       coalesce(s.revenue, 0.0) AS table_revenue, coalesce(f.revenue, 0.0) - coalesce(s.revenue, 0.0) AS difference
FROM frame f FULL OUTER JOIN stored s ON f.region IS NOT DISTINCT FROM s.region
"""
