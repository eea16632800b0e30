"""Runnable jobs: each takes a session and the folder holding the tables, and returns
the result as a lazy DataFrame.

Jobs pin the parameters that the operators leave open (reporting zone, window, the
``now`` of a run) to documented defaults, so repeated runs give the same answer.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.deliveries import Deliveries
from ordermart.functions.months import DEFAULT_REPORT_TZ
from ordermart.functions.text import mask_mobile, remove_all_whitespace, order_mobile
from ordermart.operators import analytics, approx, customers, delivery_checks, forecasts, identity, kpis, quality, skus
from ordermart.operators.dedup import HEADER_COLUMNS
from ordermart.operators.joins import orders_with_region
from ordermart.plans import corrections, ingest, jdbc, layers, report, restatements, sharing, sql_kpis
from ordermart.plans import store as store_rules
from ordermart.plans.store import Store
from ordermart.session import scratch_dir
from ordermart.sources import customers as customer_source
from ordermart.sources import orders as order_source
from ordermart.tables import Tables

log = logging.getLogger(__name__)

# The instant a run treats as "now" unless told otherwise: within the order history, so
# the spend window is populated and some orders fall after it.
DEFAULT_NOW = datetime(2025, 11, 7, tzinfo=timezone.utc)


# ---- sources and cleaning -------------------------------------------------------------


def read_orders_xml(spark: SparkSession, root: str) -> DataFrame:
    return Deliveries(spark, root).lines


def order_line_rejects(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Write every failing order-line value to a quarantine table (a fresh folder below
    the shared checkpoint folder unless one is given) and return the table."""
    t = Tables(spark, root)
    out = scratch_dir(spark, "quarantine") if quarantine is None else quarantine
    order_source.order_line_rejects(t.order_lines, t.delivery_files).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def coerce_order_fields(spark: SparkSession, root: str) -> DataFrame:
    return order_source.coerce_order_fields(Tables(spark, root).order_lines)


def normalize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return order_source.normalize_timestamps(Tables(spark, root).order_lines)


def resolve_customer_columns(spark: SparkSession, root: str) -> DataFrame:
    d = Deliveries(spark, root)
    customer_source.log_rejected_headers(d.tables.delivery_files)
    return d.resolved_customers


def customer_file_rejects(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customer_source.customer_file_rejects(t.delivery_files, t.customer_rows)


def clean_customer_fields(spark: SparkSession, root: str) -> DataFrame:
    return Deliveries(spark, root).cleaned_customers


def read_customers_csv(spark: SparkSession, root: str) -> DataFrame:
    d = Deliveries(spark, root)
    customer_source.log_dedup_counts(d.tables.delivery_files, d.tables.customer_rows)
    return d.customers


def normalize_mobile(spark: SparkSession, root: str) -> DataFrame:
    d = Deliveries(spark, root)
    from_customers = d.resolved_customers.select(
        F.lit("customers").alias("source"),
        "file_id",
        "line_no",
        F.col("mobile_number").alias("raw"),
        remove_all_whitespace("mobile_number").alias("mobile_number"),
    )
    from_orders = d.tables.order_lines.select(
        F.lit("orders").alias("source"),
        "file_id",
        "line_no",
        F.col("mobile_number").alias("raw"),
        order_mobile("mobile_number").alias("mobile_number"),
    )
    return from_customers.unionByName(from_orders)


def mask_mobile_job(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).customer_master.select("customer_id", mask_mobile("mobile_number").alias("masked"))


# ---- dedup and joins ----------------------------------------------------------------------


def order_headers(spark: SparkSession, root: str) -> DataFrame:
    return Deliveries(spark, root).headers


def first_arrival_headers(spark: SparkSession, root: str) -> DataFrame:
    return Deliveries(spark, root).arrival_headers


def dedup_customers(spark: SparkSession, root: str) -> DataFrame:
    d = Deliveries(spark, root)
    counts = d.customers.agg(F.count(F.lit(1)).alias("before"), F.count_distinct("mobile_number").alias("after")).first()
    if counts["before"] != counts["after"]:
        log.info("customers deduplicated by mobile across files: %d -> %d", counts["before"], counts["after"])
    return d.first_customers


def orders_with_region_job(spark: SparkSession, root: str, how: str = "left") -> DataFrame:
    d = Deliveries(spark, root)
    return orders_with_region(d.headers, d.first_customers, how)


def filter_recent_orders(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW, window_days: int = 30) -> DataFrame:
    return kpis.filter_recent_orders(Deliveries(spark, root).headers, now, window_days).select(*HEADER_COLUMNS)


# ---- frame KPIs ---------------------------------------------------------------------------


def repeat_customers(spark: SparkSession, root: str, mask: bool = True) -> DataFrame:
    return kpis.repeat_customers(Deliveries(spark, root).headers, mask)


def repeat_customers_by_line(spark: SparkSession, root: str, mask: bool = True) -> DataFrame:
    return kpis.repeat_customers(Deliveries(spark, root).lines, mask)


def monthly_order_trends(spark: SparkSession, root: str, tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    return kpis.monthly_order_trends(Deliveries(spark, root).headers, tz)


def monthly_order_trends_by_line(spark: SparkSession, root: str, tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    return kpis.monthly_order_trends(Deliveries(spark, root).lines, tz)


def regional_revenue(spark: SparkSession, root: str) -> DataFrame:
    d = Deliveries(spark, root)
    return kpis.regional_revenue(d.headers, d.first_customers)


def top_customers_window(
    spark: SparkSession, root: str, now: datetime = DEFAULT_NOW, window_days: int = 30, mask: bool = True
) -> DataFrame:
    return kpis.top_customers_window(Deliveries(spark, root).headers, now, window_days, mask)


# ---- SQL family over the stored tables ---------------------------------------------------


def sql_repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    return sql_kpis.sql_repeat_customers(spark, Tables(spark, root).order_master)


def sql_monthly_order_trends(spark: SparkSession, root: str) -> DataFrame:
    return sql_kpis.sql_monthly_order_trends(spark, Tables(spark, root).order_master)


def sql_regional_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sql_kpis.sql_regional_revenue(spark, t.order_master, t.customer_master)


def sql_top_customers(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW, limit: int = 10) -> DataFrame:
    return sql_kpis.sql_top_customers(spark, Tables(spark, root).order_master, now, limit)


def stored_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sql_kpis.stored_monthly_revenue(spark, Tables(spark, root).order_master)


def orphan_order_mobiles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sql_kpis.orphan_order_mobiles(spark, t.order_master, t.customer_master)


def customers_without_orders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sql_kpis.customers_without_orders(spark, t.order_master, t.customer_master)


# ---- analytics ----------------------------------------------------------------------------


def monthly_revenue(spark: SparkSession, root: str, tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    return analytics.monthly_revenue(Deliveries(spark, root).headers, tz)


def monthly_active_customers(spark: SparkSession, root: str, tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    return analytics.monthly_active_customers(Deliveries(spark, root).headers, tz)


def monthly_revenue_by_region(spark: SparkSession, root: str, tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    d = Deliveries(spark, root)
    return analytics.monthly_revenue_by_region(d.headers, d.first_customers, tz)


def customer_order_profile(spark: SparkSession, root: str) -> DataFrame:
    d = Deliveries(spark, root)
    return analytics.customer_order_profile(d.headers, d.first_customers)


def customer_first_order_cohorts(spark: SparkSession, root: str, tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    return analytics.customer_first_order_cohorts(Deliveries(spark, root).headers, tz)


def top_customers_by_region(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    d = Deliveries(spark, root)
    return analytics.top_customers_by_region(d.headers, d.first_customers, k)


def rolling_30d_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rolling_30d_revenue_daily(Deliveries(spark, root).headers)


def monthly_orders_forecast(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    trend = kpis.monthly_order_trends(Deliveries(spark, root).headers)
    return analytics.monthly_orders_forecast(trend, horizon)


def approx_distinct_customers_by_month(spark: SparkSession, root: str, tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    return approx.approx_distinct_customers_by_month(Deliveries(spark, root).headers, tz)


def approx_order_value_quantiles_by_month(spark: SparkSession, root: str, tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    return approx.approx_order_value_quantiles_by_month(Deliveries(spark, root).headers, tz)


def approx_top_spenders(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return approx.approx_top_spenders(Deliveries(spark, root).headers, k)


def region_revenue_share_by_month(spark: SparkSession, root: str, tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    return analytics.region_revenue_share_by_month(monthly_revenue_by_region(spark, root, tz))


def order_lines_by_hour_of_day(spark: SparkSession, root: str, tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    d = Deliveries(spark, root)
    return analytics.order_lines_by_hour_of_day(d.lines, d.headers, tz)


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    d = Deliveries(spark, root)
    return customers.customer_history(d.customers, d.tables.delivery_files, d.tables.customer_master)


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_rfm_scores(stored_headers(spark, root))


def repeat_purchase_interval(spark: SparkSession, root: str, tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    return customers.repeat_purchase_interval(stored_headers(spark, root), tz)


def customer_return_scores(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW, window_days: int = 30) -> DataFrame:
    return forecasts.customer_return_scores(Deliveries(spark, root).headers, now, window_days)


def unified_customers(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the cluster of each id and mobile (to a fresh folder below the shared checkpoint
    folder unless one is given) and return one record per party."""
    d = Deliveries(spark, root)
    records = d.cleaned_customers.unionByName(d.tables.customer_master, allowMissingColumns=True)
    clustered = identity.with_cluster_key(spark, records)
    out = folder or scratch_dir(spark, "customer-clusters")
    identity.cluster_members(clustered).write.parquet(out)
    return identity.unified_customers(clustered, spark.read.parquet(out), d.headers)


def stored_headers(spark: SparkSession, root: str) -> DataFrame:
    """Order headers written to the shared work folder, for jobs that read them several times."""
    path = scratch_dir(spark, "headers")
    headers = Deliveries(spark, root).headers
    headers.write.parquet(path)
    return spark.read.schema(headers.schema).parquet(path)


def monthly_restatements(spark: SparkSession, root: str, tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    d = Deliveries(spark, root)
    lines = restatements.with_delivery_day(d.lines, d.tables.delivery_files)
    return restatements.monthly_restatements(restatements.header_history(lines), tz)


def build_order_layers(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Build the layers in a fresh folder below the shared checkpoint folder unless one is given."""
    d = Deliveries(spark, root)
    return layers.build_order_layers(spark, d.tables.order_lines, d.first_customers, folder or scratch_dir(spark, "order-layers"))


# ---- SKUs -----------------------------------------------------------------------------------


def sku_units_by_month(spark: SparkSession, root: str, tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    return skus.sku_units_by_month(Deliveries(spark, root).lines, tz)


def top_skus(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return skus.top_skus(Deliveries(spark, root).lines, k)


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return skus.basket_size_distribution(Deliveries(spark, root).lines)


def sku_pair_cooccurrence(spark: SparkSession, root: str, min_orders: int = 2) -> DataFrame:
    return skus.sku_pair_cooccurrence(Deliveries(spark, root).lines, min_orders)


def sku_demand_forecast(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    return forecasts.sku_demand_forecast(Deliveries(spark, root).lines, now)


# ---- data quality -------------------------------------------------------------------------


def order_header_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_header_conflicts(Deliveries(spark, root).lines)


def replayed_order_conflicts(spark: SparkSession, root: str) -> DataFrame:
    d = Deliveries(spark, root)
    return quality.replayed_order_conflicts(d.lines, d.tables.order_master)


def duplicate_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_order_lines(Deliveries(spark, root).lines)


# Lines delivered more than two days after the order was placed count as late.
DEFAULT_LATE_HOURS = 48.0


def late_order_lines(spark: SparkSession, root: str, min_delay_hours: float = DEFAULT_LATE_HOURS) -> DataFrame:
    d = Deliveries(spark, root)
    return quality.late_order_lines(d.lines, d.tables.delivery_files, min_delay_hours)


def check_deliveries(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Failing records are written to a fresh folder below the shared checkpoint folder unless one is given."""
    d = Deliveries(spark, root)
    t = d.tables
    known = d.cleaned_customers.select("mobile_number").unionByName(t.customer_master.select("mobile_number"))
    out = folder or scratch_dir(spark, "failing-records")
    return delivery_checks.check_deliveries(spark, t.delivery_files, t.order_lines, t.customer_rows, known, out)


def rejected_file_impact(spark: SparkSession, root: str) -> DataFrame:
    """The orders of rejected files are written to the shared work folder, so that their size is
    known when all other orders are searched for them."""
    t = Tables(spark, root)
    status = order_source.order_file_status(t.order_lines)
    path = scratch_dir(spark, "rejected-orders")
    rejected = delivery_checks.rejected_orders(t.order_lines, status)
    rejected.write.parquet(path)
    held = order_source.accepted_order_lines(t.order_lines, status).select("order_id").unionByName(t.order_master.select("order_id"))
    return delivery_checks.rejected_file_impact(spark.read.schema(rejected.schema).parquet(path), t.delivery_files, held)


def region_spellings(spark: SparkSession, root: str) -> DataFrame:
    return quality.region_spellings(Deliveries(spark, root).cleaned_customers)


def masked_mobile_collisions(spark: SparkSession, root: str) -> DataFrame:
    return quality.masked_mobile_collisions(Deliveries(spark, root).headers)


def customer_region_drift(spark: SparkSession, root: str) -> DataFrame:
    d = Deliveries(spark, root)
    return quality.customer_region_drift(d.customers, d.tables.customer_master)


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    d = Deliveries(spark, root)
    records = d.cleaned_customers.select("customer_id", "mobile_number").unionByName(
        d.tables.customer_master.select("customer_id", "mobile_number")
    )
    return identity.customer_identity_clusters(spark, records)


# ---- loads into the stored tables --------------------------------------------------------


def fresh_store(spark: SparkSession, root: str) -> tuple[Tables, Store]:
    """A new store folder below the shared checkpoint folder, over the folder's stored
    tables as they were before any load."""
    t = Tables(spark, root)
    return t, Store(spark, scratch_dir(spark, "store"), t.customer_master, t.order_master)


def run_ingest(spark: SparkSession, root: str) -> DataFrame:
    t, store = fresh_store(spark, root)
    return ingest.load(spark, t, store)


def ingest_counts_by_file(spark: SparkSession, root: str) -> DataFrame:
    t, store = fresh_store(spark, root)
    ingest.load(spark, t, store)
    return ingest.per_file(store.manifest())


# Interruptions injected by the restart job: the second batch stops after writing its
# customers, then the retried batch stops after writing its orders.
RESTART_STOPS = [(1, "customers"), (0, "orders")]


def ingest_resume_after_stop(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    t, store = fresh_store(spark, root)
    n_files = t.delivery_files.count()
    per_batch = max(1, -(-n_files // batches))
    return ingest.load_until_done(spark, t, store, per_batch, RESTART_STOPS)


def insert_new_customers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    store = Store(spark, scratch_dir(spark, "store"), base_customers=t.customer_master)
    ingest.load(spark, t, store, kinds=("customers",))
    return store.appended_customers().select(*ingest.INSERTED_CUSTOMER_COLUMNS)


def insert_new_orders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    store = Store(spark, scratch_dir(spark, "store"), base_orders=t.order_master)
    ingest.load(spark, t, store, kinds=("orders",))
    return store.appended_orders().select(*ingest.INSERTED_ORDER_COLUMNS)


def apply_order_corrections(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Apply all deliveries to the stored orders, kept in a fresh folder below the shared checkpoint
    folder unless one is given; files applied there before are skipped."""
    d = Deliveries(spark, root)
    orders = corrections.CorrectedOrders(spark, folder or scratch_dir(spark, "corrected-orders"), d.tables.order_master)
    orders.apply(d.lines)
    return orders.orders()


def skipped_customer_rows(spark: SparkSession, root: str) -> DataFrame:
    d = Deliveries(spark, root)
    return ingest.skipped_customer_rows(d.cleaned_customers, d.customers, insert_new_customers(spark, root), d.tables.customer_master)


def conform_tables(spark: SparkSession, root: str) -> DataFrame:
    _, store = fresh_store(spark, root)
    return store_rules.conform_tables(store.customers(), store.orders())


# Good for trials only, since everyone can read it here. Give a secret of your own before a copy is shared.
TRIAL_SECRET = "ordermart-trial"


def share_orders_without_pii(spark: SparkSession, root: str, secret: str = TRIAL_SECRET, folder: str | None = None) -> DataFrame:
    """Write orders, lines and customers with tokens for mobiles (to a fresh folder below the shared
    checkpoint folder unless one is given) and return the orders."""
    if secret == TRIAL_SECRET:
        log.warning("tokens are made with the public trial secret; do not share this copy")
    d = Deliveries(spark, root)
    orders = orders_with_region(d.headers, d.first_customers)
    return sharing.share_orders(spark, orders, d.lines, d.first_customers, secret, folder or scratch_dir(spark, "shared-orders"))


# ---- whole runs and reports ---------------------------------------------------------------


def kpi_summary(
    spark: SparkSession, root: str, now: datetime = DEFAULT_NOW, tz: str = DEFAULT_REPORT_TZ,
    granularity: str = "header", window_days: int = 30, mask: bool = True,
) -> DataFrame:
    params = report.RunParams(now, tz, granularity, window_days, mask)
    return report.kpi_summary(Deliveries(spark, root).materialize(), params)


def write_kpi_csv(
    spark: SparkSession, root: str, folder: str | None = None, now: datetime = DEFAULT_NOW,
    tz: str = DEFAULT_REPORT_TZ, granularity: str = "header", window_days: int = 30, mask: bool = True,
) -> DataFrame:
    """Write the four frame KPIs as CSV folders (a fresh folder below the shared
    checkpoint folder unless one is given) and return the records read back."""
    params = report.RunParams(now, tz, granularity, window_days, mask)
    out = scratch_dir(spark, "kpi-csv") if folder is None else folder
    d = Deliveries(spark, root).materialize()
    paths = report.write_kpi_csv(report.frame_kpis(d, params), params, out)
    return report.read_kpi_csv(spark, paths)


def run_kpis_memory(
    spark: SparkSession, root: str, folder: str | None = None, now: datetime = DEFAULT_NOW,
    tz: str = DEFAULT_REPORT_TZ, granularity: str = "header", window_days: int = 30, mask: bool = True,
) -> DataFrame:
    """Whole frame-family run: parse both feeds once, write the four KPI CSV folders and
    the run summary, and return every KPI row."""
    params = report.RunParams(now, tz, granularity, window_days, mask)
    out = scratch_dir(spark, "kpi-run") if folder is None else folder
    return report.run_frame_kpis(Deliveries(spark, root).materialize(), params, out)


def run_kpis_sql(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW, limit: int = 10) -> DataFrame:
    t = Tables(spark, root)
    return report.all_rows(report.sql_kpis_ordered(spark, t.order_master, t.customer_master, now, limit))


def kpi_family_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    d = Deliveries(spark, root)
    frame = kpis.regional_revenue(d.headers, d.first_customers)
    table = sql_kpis.sql_regional_revenue(spark, d.tables.order_master, d.tables.customer_master)
    return report.kpi_family_reconciliation(frame, table)


def jdbc_tables(spark: SparkSession, root: str, url: str | None = None, props: dict | None = None) -> DataFrame:
    """Copy the stored tables over JDBC and report what the database holds.

    Without a URL the copy goes to an embedded in-memory Derby database inside the
    Spark JVM (no server); it is visible to that JVM only, so it suits local sessions.
    """
    t = Tables(spark, root)
    if url is None:
        url = f"jdbc:derby:memory:ordermart_{uuid.uuid4().hex[:12]};create=true"
        props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", **(props or {})}
    return jdbc.copy_and_read_back(spark, t.customer_master, t.order_master, url, props)
