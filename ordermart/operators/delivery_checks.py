"""Checks of every delivered file, and what is missing while rejected files are not resent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.sources.customers import DUCKDB_CUSTOMER_CTES, clean_customer_fields, header_positions, resolve_customer_columns
from ordermart.sources.orders import DUCKDB_ORDER_CTES, DUCKDB_ORDER_STEPS, line_parses, parse_lines

ORDER_RULES = ("time", "count", "amount", "order_id", "mobile", "sku", "customer", "repeated")
CUSTOMER_RULES = ("header", "customer_id", "customer_name", "mobile", "region", "repeated")


def broken_rules(rules: dict[str, Column]) -> Column:
    """The names of the rules whose condition holds for a record."""
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))


def failing_order_lines(order_lines: DataFrame, known_mobiles: DataFrame) -> DataFrame:
    """Order lines of all files that break a rule, with the list of their ``rules``.

    ``known_mobiles`` holds the ``mobile_number`` of every customer. A line's order is repeated if
    an earlier file has it too.
    """
    parsed = parse_lines(order_lines)
    # Only orders found in several files are joined back to the lines.
    files = parsed.where("order_id != ''").groupBy("order_id").agg(F.min("file_id").alias("first_file"), F.max("file_id").alias("last_file"))
    several = files.where("first_file < last_file").select("order_id", "first_file")
    unknown = parsed.select("mobile_number").where("mobile_number != ''").distinct().join(known_mobiles, "mobile_number", "left_anti")
    joined = parsed.join(several, "order_id", "left").join(unknown.withColumn("unknown", F.lit(True)), "mobile_number", "left")
    rules = {
        "time": ~F.col("order_date_time_ok"),
        "count": ~F.col("sku_count_ok"),
        "amount": ~F.col("total_amount_ok"),
        "order_id": F.col("order_id") == "",
        "mobile": F.col("mobile_number") == "",
        "sku": F.col("sku_id") == "",
        "customer": F.col("unknown"),
        "repeated": F.col("file_id") > F.col("first_file"),
    }
    record = ("file_id", "line_no", "order_id", "mobile_number", "sku_id", "raw_order_date_time", "raw_sku_count", "raw_total_amount")
    return joined.select(*record, broken_rules(rules).alias("rules")).where(F.size("rules") > 0)


def failing_customer_rows(delivery_files: DataFrame, customer_rows: DataFrame) -> DataFrame:
    """Customer records that break a rule, with the list of their ``rules``.

    Every record of a file with an unusable header breaks ``header`` and is not looked at further.
    """
    cleaned = clean_customer_fields(resolve_customer_columns(delivery_files, customer_rows))
    first_line = F.min("line_no").over(Window.partitionBy("file_id", "mobile_number"))
    rules = {
        "customer_id": F.col("customer_id") == "",
        "customer_name": F.col("customer_name") == "",
        "mobile": F.col("mobile_number") == "",
        "region": F.col("region").isNull(),
        "repeated": (F.col("mobile_number") != "") & (F.col("line_no") > F.col("first_line")),
    }
    failing = cleaned.withColumn("first_line", first_line).withColumn("rules", broken_rules(rules)).drop("first_line")
    unusable = header_positions(delivery_files).where("not accepted").select("file_id")
    headless = customer_rows.join(unusable, "file_id", "left_semi").select("file_id", "line_no", F.array(F.lit("header")).alias("rules"))
    return failing.where(F.size("rules") > 0).unionByName(headless, allowMissingColumns=True)


def check_deliveries(
    spark: SparkSession, delivery_files: DataFrame, order_lines: DataFrame, customer_rows: DataFrame, known_mobiles: DataFrame, folder: str
) -> DataFrame:
    """For each delivered file and rule of its kind, how many records were checked and failed.

    Every failing record is written once, with its rules, below ``folder`` (``orders`` and
    ``customers``), which must not hold any yet; the figures are counted from there.
    """
    files = delivery_files.select("file_id", "kind")
    accepted = header_positions(delivery_files).select("file_id", "accepted")
    failing = {"orders": failing_order_lines(order_lines, known_mobiles), "customers": failing_customer_rows(delivery_files, customer_rows)}
    records = {"orders": order_lines, "customers": customer_rows}
    parts = []
    for kind, rules in (("orders", ORDER_RULES), ("customers", CUSTOMER_RULES)):
        path = f"{folder.rstrip('/')}/{kind}"
        failing[kind].write.parquet(path)
        aside = spark.read.schema(failing[kind].schema).parquet(path)
        failed = aside.select("file_id", F.explode("rules").alias("rule")).groupBy("file_id", "rule").agg(F.count(F.lit(1)).alias("failed"))
        sizes = records[kind].groupBy("file_id").agg(F.count(F.lit(1)).alias("records"))
        expected = files.where(F.col("kind") == kind).join(sizes, "file_id", "left").join(accepted, "file_id", "left")
        by_rule = expected.withColumn("rule", F.explode(F.array(*map(F.lit, rules))))
        parts.append(by_rule.join(failed, ["file_id", "rule"], "left"))
    looked_at = F.when((F.col("rule") == "header") | F.coalesce("accepted", F.lit(True)), F.col("records"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(name) for c, name in ((looked_at, "checked"), (F.col("failed"), "failed"))]
    return parts[0].unionByName(parts[1]).select("file_id", "rule", *counts)


def rejected_orders(order_lines: DataFrame, status: DataFrame) -> DataFrame:
    """One row per rejected file and order in it: its lines, those that cannot be parsed, and its total.

    The total is that of the order's first line with a readable amount, 0 without one.
    """
    rejected = status.where("not accepted").select("file_id")
    lines = parse_lines(order_lines).join(rejected, "file_id", "left_semi")
    first = F.min(F.when(F.col("total_amount_ok"), F.struct("line_no", "total_amount")))
    return lines.groupBy("file_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~line_parses()).alias("bad_lines"),
        F.coalesce(first["total_amount"], F.lit(0)).cast("decimal(12,2)").alias("total_amount"),
    )


def rejected_file_impact(rejected: DataFrame, delivery_files: DataFrame, held: DataFrame) -> DataFrame:
    """For each rejected file, its orders that are held nowhere else and their revenue.

    ``rejected`` comes from ``rejected_orders``; ``held`` has the ``order_id`` of all orders that
    accepted files or stored tables hold, repeats allowed. It is the large side, so it is cut
    down to the rejected orders before anything is grouped.
    """
    found = held.join(rejected.select("order_id"), "order_id", "left_semi").distinct().withColumn("held", F.lit(True))
    missing = F.col("held").isNull()
    per_file = rejected.join(found, "order_id", "left").groupBy("file_id").agg(
        F.sum("lines").alias("lines"),
        F.sum("bad_lines").alias("bad_lines"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(missing).alias("missing_orders"),
        F.sum(F.when(missing, F.col("total_amount")).otherwise(0)).cast("double").alias("missing_revenue"),
    )
    names = delivery_files.select("file_id", "file_name", "delivered_at")
    return per_file.join(names, "file_id", "left").select(
        "file_id", "file_name", "delivered_at", "lines", "bad_lines", "orders", "missing_orders", "missing_revenue"
    )


# ---- The same results in DuckDB SQL, used by the tests -----------------------------------
DUCKDB_CHECK_DELIVERIES = "WITH " + DUCKDB_ORDER_CTES + ", " + DUCKDB_CUSTOMER_CTES + """
, known AS (SELECT mobile_number FROM first_customers UNION SELECT mobile_number FROM customer_master
), order_checks AS (
  SELECT file_id, order_date_time IS NULL AS "time", sku_count IS NULL AS "count", total_amount IS NULL AS amount, order_id = '' AS order_id,
         mobile_number = '' AS mobile, sku_id = '' AS sku, mobile_number <> '' AND mobile_number NOT IN (SELECT mobile_number FROM known) AS customer,
         order_id <> '' AND file_id > min(file_id) OVER (PARTITION BY order_id) AS repeated
  FROM parsed
), order_figures AS (
  SELECT file_id, r.rule, count(*) AS checked, count(*) FILTER (WHERE r.bad) AS failed
  FROM order_checks CROSS JOIN LATERAL (VALUES ('time', "time"), ('count', "count"), ('amount', amount), ('order_id', order_id), ('mobile', mobile),
    ('sku', sku), ('customer', customer), ('repeated', repeated)) AS r(rule, bad) GROUP BY 1, 2
), customer_checks AS (
  SELECT file_id, customer_id = '' AS customer_id, customer_name = '' AS customer_name, mobile_number = '' AS mobile, region IS NULL AS region,
         mobile_number <> '' AND line_no > min(line_no) OVER (PARTITION BY file_id, mobile_number) AS repeated
  FROM cleaned
), customer_figures AS (
  SELECT file_id, r.rule, count(*) AS checked, count(*) FILTER (WHERE r.bad) AS failed
  FROM customer_checks CROSS JOIN LATERAL (VALUES ('customer_id', customer_id), ('customer_name', customer_name), ('mobile', mobile),
    ('region', region), ('repeated', repeated)) AS r(rule, bad) GROUP BY 1, 2
  UNION ALL
  SELECT file_id, 'header', count(*), count(*) FILTER (WHERE p.id_pos IS NULL OR p.name_pos IS NULL OR p.mobile_pos IS NULL)
  FROM customer_rows JOIN pos p USING (file_id) GROUP BY 1
), rules AS (
  SELECT 'orders' AS kind, unnest(['time', 'count', 'amount', 'order_id', 'mobile', 'sku', 'customer', 'repeated']) AS rule
  UNION ALL SELECT 'customers', unnest(['header', 'customer_id', 'customer_name', 'mobile', 'region', 'repeated'])
)
SELECT d.file_id, r.rule, coalesce(f.checked, 0) AS checked, coalesce(f.failed, 0) AS failed
FROM delivery_files d JOIN rules r USING (kind)
LEFT JOIN (SELECT 'orders' AS kind, * FROM order_figures UNION ALL SELECT 'customers', * FROM customer_figures) f
  ON f.kind = d.kind AND f.file_id = d.file_id AND f.rule = r.rule
"""

DUCKDB_REJECTED_FILE_IMPACT = DUCKDB_ORDER_STEPS + """
, bad AS (
  SELECT *, order_date_time IS NULL OR sku_count IS NULL OR total_amount IS NULL AS fails FROM parsed WHERE file_id IN (SELECT file_id FROM rejected)
), totals AS (
  SELECT file_id, order_id, coalesce(arg_min(total_amount, line_no) FILTER (WHERE total_amount IS NOT NULL), 0) AS total,
         order_id NOT IN (SELECT order_id FROM lines UNION ALL SELECT order_id FROM order_master) AS missing
  FROM bad GROUP BY 1, 2
), sums AS (
  SELECT file_id, count(*) AS orders, count(*) FILTER (WHERE missing) AS missing_orders,
         CAST(coalesce(sum(total) FILTER (WHERE missing), 0) AS DOUBLE) AS missing_revenue
  FROM totals GROUP BY 1
), counts AS (SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE fails) AS bad_lines FROM bad GROUP BY 1)
SELECT s.file_id, d.file_name, timezone('UTC', d.delivered_at) AS delivered_at, c.lines, c.bad_lines, s.orders, s.missing_orders, s.missing_revenue
FROM sums s JOIN counts c USING (file_id) LEFT JOIN delivery_files d USING (file_id)
"""
