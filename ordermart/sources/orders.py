"""Parsing and validation of delivered order lines.

An orders file arrives as one ``<order>`` element per SKU line; each element's text
fields land as one ``order_lines`` row keyed by ``(file_id, line_no)``. A file is the
unit of acceptance: one unparseable value anywhere in it rejects the whole file, so that
a half-loaded delivery never reaches the stored tables or the KPIs.

Validation is set-based: the failing lines are reduced to the (small) set of rejected
file ids, which the lines, parsed once, are anti-joined against. That set is written first, so the join
broadcasts it when it is small and falls back to a shuffle join when it is not.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.numbers import parse_amount, parse_count
from ordermart.functions.text import DUCKDB_WHITESPACE, clean_text, order_mobile, strip_outer
from ordermart.functions.timestamps import DEFAULT_SOURCE_TZ, with_parsed_timestamp
from ordermart.session import scratch_dir

PARSED_COLUMNS = ("file_id", "line_no", "order_id", "mobile_number", "order_date_time", "sku_id", "sku_count", "total_amount")
CHECKED_FIELDS = ("order_date_time", "sku_count", "total_amount")


def parse_lines(lines: DataFrame, source_tz: str = DEFAULT_SOURCE_TZ) -> DataFrame:
    """Every line with typed fields and one ``<field>_ok`` flag per checked field.

    ``order_id`` and ``sku_id`` are stripped (NULL becomes ''), the mobile follows the
    order-feed rule, and failing values are NULL. The raw text of the checked fields is
    kept as ``raw_<field>`` for the quarantine report.
    """
    stripped = lines.select(
        "file_id",
        "line_no",
        clean_text("order_id").alias("order_id"),
        order_mobile("mobile_number").alias("mobile_number"),
        clean_text("sku_id").alias("sku_id"),
        F.col("order_date_time").alias("raw_order_date_time"),
        F.col("sku_count").alias("raw_sku_count"),
        F.col("total_amount").alias("raw_total_amount"),
        strip_outer(F.col("sku_count")).alias("_count_text"),
        strip_outer(F.col("total_amount")).alias("_amount_text"),
    )
    typed = with_parsed_timestamp(stripped, "raw_order_date_time", "order_date_time", "has_offset", source_tz)
    typed = typed.withColumns(
        {
            "sku_count": parse_count(F.col("_count_text")),
            "total_amount": parse_amount(F.col("_amount_text")),
        }
    ).drop("_count_text", "_amount_text")
    return typed.withColumns(
        {
            "order_date_time_ok": F.col("order_date_time").isNotNull(),
            "sku_count_ok": F.col("sku_count").isNotNull(),
            "total_amount_ok": F.col("total_amount").isNotNull(),
        }
    )


def line_parses() -> F.Column:
    """Whether all checked fields of a line of ``parse_lines`` could be read."""
    return F.col("order_date_time_ok") & F.col("sku_count_ok") & F.col("total_amount_ok")


def order_file_status(lines: DataFrame, source_tz: str = DEFAULT_SOURCE_TZ) -> DataFrame:
    """``(file_id, accepted, n_lines)`` of every orders file; one unparseable value rejects its file.

    One row per file leaves each map task. The result is written out: its small size is then
    known when it is joined, and the lines are not shuffled for it.
    """
    spark = lines.sparkSession
    path = scratch_dir(spark, "order-files")
    per_file = parse_lines(lines, source_tz).groupBy("file_id")
    per_file.agg(F.bool_and(line_parses()).alias("accepted"), F.count(F.lit(1)).alias("n_lines")).write.parquet(path)
    return spark.read.schema("file_id bigint, accepted boolean, n_lines bigint").parquet(path)


def accepted_order_lines(lines: DataFrame, status: DataFrame, source_tz: str = DEFAULT_SOURCE_TZ) -> DataFrame:
    """Typed lines of the files that ``status`` does not reject."""
    rejected = status.where(~F.col("accepted")).select("file_id")
    return parse_lines(lines, source_tz).join(rejected, "file_id", "left_anti").select(*PARSED_COLUMNS)


def read_order_lines(lines: DataFrame, source_tz: str = DEFAULT_SOURCE_TZ) -> DataFrame:
    """Typed lines of accepted files only; a file with any failing line gives nothing.

    Parsing costs far more than reading typed lines. So the lines are parsed once and written to the
    shared work folder; the check of the files and everything that uses the result read them there.
    """
    spark = lines.sparkSession
    parsed = parse_lines(lines, source_tz).select(*PARSED_COLUMNS)
    path, rejected = scratch_dir(spark, "parsed-lines"), scratch_dir(spark, "rejected-files")
    # Most order ids and times differ, so that dictionaries of them cost more time than they save.
    parsed.write.option("parquet.enable.dictionary", "false").parquet(path)
    typed = spark.read.schema(parsed.schema).parquet(path)
    failing = reduce(or_, (F.col(field).isNull() for field in CHECKED_FIELDS))
    typed.where(failing).select("file_id").distinct().write.parquet(rejected)
    return typed.join(spark.read.schema("file_id bigint").parquet(rejected), "file_id", "left_anti").select(*PARSED_COLUMNS)


def coerce_order_fields(lines: DataFrame) -> DataFrame:
    """Ids, SKU, count and amount of every line of every file, with an ``ok`` flag that is
    false when the count or the amount cannot be parsed."""
    parsed = parse_lines(lines)
    return parsed.select(
        "file_id",
        "line_no",
        "order_id",
        "sku_id",
        "sku_count",
        "total_amount",
        (F.col("sku_count_ok") & F.col("total_amount_ok")).alias("ok"),
    )


def normalize_timestamps(lines: DataFrame, source_tz: str = DEFAULT_SOURCE_TZ) -> DataFrame:
    """UTC instant and offset flag of every line's timestamp; NULL where it fails."""
    raw = lines.select("file_id", "line_no", F.col("order_date_time").alias("_raw"))
    return with_parsed_timestamp(raw, "_raw", "order_date_time", "has_offset", source_tz).select(
        "file_id", "line_no", "order_date_time", "has_offset"
    )


def order_line_rejects(lines: DataFrame, delivery_files: DataFrame, source_tz: str = DEFAULT_SOURCE_TZ) -> DataFrame:
    """One row per (line, failing field) with the raw text and the file's name.

    This is the quarantine report: it names every value that must be fixed before the
    file can be resent. Lines that parse give no row, even inside a rejected file.
    """
    stacked = parse_lines(lines, source_tz).select(
        "file_id",
        "line_no",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("field"), F.col(f"raw_{f}").alias("raw_value"), F.col(f"{f}_ok").alias("ok"))
                    for f in CHECKED_FIELDS
                ]
            )
        ).alias("v"),
    ).where(~F.col("v.ok"))
    names = delivery_files.select("file_id", "file_name")
    return stacked.join(names, "file_id", "left").select(
        F.col("file_id").cast("bigint").alias("file_id"),
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        F.col("v.field").alias("field"),
        F.col("v.raw_value").alias("raw_value"),
    )


# ---- The same results in DuckDB SQL, used by the tests -----------------------------------
# Common table expressions (without the leading WITH): ``parsed`` (every line, NULL where a
# value fails), ``rejected`` (files with a failing value), ``lines`` (accepted lines) and
# ``headers`` (earliest line per order id). Times are naive UTC timestamps.
_WS = DUCKDB_WHITESPACE


def _strip(x: str) -> str:
    return "regexp_replace(" + x + ", '^" + _WS + "+|" + _WS + "+$', '', 'g')"


_DUCKDB_ISO = r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|([+-])(\d{2}):?(\d{2}))?"
_DUCKDB_SPACED = r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})"
_DUCKDB_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _pick(field: str) -> str:
    return f"CASE WHEN is_iso THEN iso.{field} WHEN is_sp THEN sp.{field} END"


DUCKDB_ORDER_CTES = f"""
stripped AS (
  SELECT file_id, line_no,
         {_strip("coalesce(order_id, '')")} AS order_id,
         {_strip("replace(coalesce(mobile_number, ''), ' ', '')")} AS mobile_number,
         {_strip("coalesce(sku_id, '')")} AS sku_id,
         order_date_time AS raw_order_date_time, sku_count AS raw_sku_count, total_amount AS raw_total_amount,
         {_strip("order_date_time")} AS ts_text,
         {_strip("sku_count")} AS count_text,
         {_strip("total_amount")} AS amount_text
  FROM order_lines
), shaped AS (
  SELECT *,
         coalesce(contains(ts_text, 'T') AND regexp_full_match(ts_text, '{_DUCKDB_ISO}'), false) AS is_iso,
         coalesce(NOT contains(ts_text, 'T') AND regexp_full_match(ts_text, '{_DUCKDB_SPACED}'), false) AS is_sp,
         regexp_extract(ts_text, '^{_DUCKDB_ISO}$', ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z', 'sg', 'oh', 'om']) AS iso,
         regexp_extract(ts_text, '^{_DUCKDB_SPACED}$', ['y', 'mo', 'd', 'h', 'mi', 's']) AS sp
  FROM stripped
), fielded AS (
  SELECT *,
         {_pick("y")} AS y, {_pick("mo")} AS mo, {_pick("d")} AS d, {_pick("h")} AS h, {_pick("mi")} AS mi,
         coalesce(nullif({_pick("s")}, ''), '0') AS s,
         CASE WHEN is_iso THEN iso.f ELSE '' END AS f,
         CASE WHEN is_iso THEN iso.z ELSE '' END AS z,
         CASE WHEN is_iso AND iso.z NOT IN ('', 'Z')
              THEN (CASE WHEN iso.sg = '-' THEN -1 ELSE 1 END) * (TRY_CAST(iso.oh AS INTEGER) * 3600 + TRY_CAST(iso.om AS INTEGER) * 60)
              ELSE 0 END AS off_s
  FROM shaped
), walled AS (
  SELECT *,
         CASE WHEN is_iso OR is_sp THEN try_strptime(y || '-' || mo || '-' || d || ' ' || h || ':' || mi || ':' || s, '%Y-%m-%d %H:%M:%S') END AS wall,
         CASE WHEN f = '' THEN 0 ELSE TRY_CAST(rpad(substr(f, 1, 6), 6, '0') AS INTEGER) END AS us
  FROM fielded
), parsed AS (
  SELECT file_id, line_no, order_id, mobile_number, sku_id, raw_order_date_time, raw_sku_count, raw_total_amount,
         CASE WHEN wall IS NOT NULL AND abs(off_s) < 86400 THEN
              CASE WHEN z <> '' THEN wall - to_seconds(off_s) + to_microseconds(us)
                   ELSE timezone('UTC', timezone('Asia/Kolkata', wall)) + to_microseconds(us) END
         END AS order_date_time,
         CASE WHEN wall IS NOT NULL AND abs(off_s) < 86400 THEN z <> '' END AS has_offset,
         CASE WHEN count_text IS NULL OR count_text = '' THEN 0
              WHEN regexp_full_match(count_text, '[+-]?[0-9]+') THEN TRY_CAST(count_text AS INTEGER) END AS sku_count,
         CASE WHEN amount_text IS NULL OR amount_text = '' THEN CAST(0 AS DECIMAL(12,2))
              WHEN regexp_full_match(amount_text, '{_DUCKDB_DECIMAL}') THEN TRY_CAST(amount_text AS DECIMAL(12,2)) END AS total_amount
  FROM walled
), rejected AS (
  SELECT DISTINCT file_id FROM parsed
  WHERE order_date_time IS NULL OR sku_count IS NULL OR total_amount IS NULL
), lines AS (
  SELECT file_id, line_no, order_id, mobile_number, order_date_time, sku_id, sku_count, total_amount
  FROM parsed WHERE file_id NOT IN (SELECT file_id FROM rejected)
), headers AS (
  SELECT order_id, mobile_number, order_date_time, total_amount FROM lines
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date_time, file_id, line_no) = 1
)
"""
DUCKDB_ORDER_STEPS = "WITH " + DUCKDB_ORDER_CTES

DUCKDB_READ_ORDERS_XML = DUCKDB_ORDER_STEPS + "SELECT * FROM lines"

DUCKDB_COERCE_ORDER_FIELDS = DUCKDB_ORDER_STEPS + """
SELECT file_id, line_no, order_id, sku_id, sku_count, total_amount,
       sku_count IS NOT NULL AND total_amount IS NOT NULL AS ok
FROM parsed
"""

DUCKDB_NORMALIZE_TIMESTAMPS = DUCKDB_ORDER_STEPS + """
SELECT file_id, line_no, order_date_time, has_offset FROM parsed
"""

DUCKDB_ORDER_LINE_REJECTS = DUCKDB_ORDER_STEPS + """
SELECT p.file_id, d.file_name, p.line_no, f.field, f.raw_value
FROM parsed p
CROSS JOIN LATERAL (VALUES ('order_date_time', p.raw_order_date_time, p.order_date_time IS NULL),
                           ('sku_count', p.raw_sku_count, p.sku_count IS NULL),
                           ('total_amount', p.raw_total_amount, p.total_amount IS NULL)) AS f(field, raw_value, failed)
LEFT JOIN delivery_files d ON d.file_id = p.file_id
WHERE f.failed
"""
