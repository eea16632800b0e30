"""Header resolution, cleaning and per-file dedup of delivered customer records.

Every customers file names its columns in its own header: aliases vary, and so do
order, case and outer spaces. A header is resolved once per file (a small per-file
table), and its field positions are then applied to the file's records by a join on
``file_id``; records are never matched by position across files.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.text import DUCKDB_WHITESPACE, blank_to_null, clean_text, remove_all_whitespace, strip_outer

log = logging.getLogger(__name__)

# Accepted header names per target column, highest priority first.
CUSTOMER_ALIASES: dict[str, tuple[str, ...]] = {
    "customer_id": ("customer_id", "cust_id", "id"),
    "customer_name": ("customer_name", "name", "full_name"),
    "mobile_number": ("mobile_number", "mobile", "phone", "msisdn", "contact"),
    "region": ("region", "state", "zone", "area"),
}
REQUIRED = ("customer_id", "customer_name", "mobile_number")
CUSTOMER_COLUMNS = ("file_id", "line_no", "customer_id", "customer_name", "mobile_number", "region")


def header_names(header_line: str) -> Column:
    """The names in a CSV header, in lower case and without outer white space; quoted names may hold commas."""
    outside_quotes = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'

    def name(field: Column) -> Column:
        quoted = F.regexp_extract(field, r'(?s)^\s*"(.*)"\s*$', 1)
        return F.lower(strip_outer(F.when(field.contains('"'), F.replace(quoted, F.lit('""'), F.lit('"'))).otherwise(field)))

    return F.transform(F.split(F.col(header_line), outside_quotes), name)


def header_positions(delivery_files: DataFrame) -> DataFrame:
    """One row per customers file: the 1-based field position of each target column
    (NULL when no alias is present), the list of missing required targets, and whether
    the file is accepted."""
    names = header_names("header_line")
    cols: dict[str, Column] = {}
    for target, aliases in CUSTOMER_ALIASES.items():
        cols[f"{target}_pos"] = F.coalesce(
            *[F.nullif(F.array_position(names, F.lit(a)), F.lit(0)) for a in aliases]
        ).cast("int")
    missing = F.concat_ws(
        ",", *[F.when(F.col(f"{t}_pos").isNull(), F.lit(t)) for t in REQUIRED]
    )
    return (
        delivery_files.where(F.col("kind") == "customers")
        .select("file_id", "file_name", "header_line", *[v.alias(k) for k, v in cols.items()])
        .withColumn("missing", missing)
        .withColumn("accepted", F.col("missing") == "")
    )


def customer_file_rejects(delivery_files: DataFrame, customer_rows: DataFrame) -> DataFrame:
    """Customers files whose header lacks an alias for id, name or mobile, with the
    missing targets and how many records the file holds."""
    rejected = header_positions(delivery_files).where(~F.col("accepted"))
    counts = customer_rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("row_count"))
    return rejected.join(counts, "file_id", "left").select(
        F.col("file_id").cast("bigint"),
        "file_name",
        "missing",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
    )


def log_rejected_headers(delivery_files: DataFrame) -> None:
    """Log each rejected customers file with the aliases that were tried."""
    for row in header_positions(delivery_files).where(~F.col("accepted")).select("file_name", "missing").toLocalIterator():
        tried = {t: CUSTOMER_ALIASES[t] for t in row["missing"].split(",")}
        log.warning("customers file %s rejected: no column for %s", row["file_name"], tried)


def _field_at(fields: list[str], pos: Column) -> Column:
    """The value of the ``pos``-th of the columns ``fields``, NULL beyond the last."""
    return F.get(F.array(*fields), pos - 1)


def resolve_customer_columns(delivery_files: DataFrame, customer_rows: DataFrame) -> DataFrame:
    """Records of accepted files with their fields mapped to the four target columns,
    values unchanged; a missing region, or a field the record lacks, is NULL."""
    accepted = header_positions(delivery_files).where(F.col("accepted")).select(
        "file_id", *[f"{t}_pos" for t in CUSTOMER_ALIASES]
    )
    fields = [f"f{i}" for i in range(1, len(customer_rows.columns) + 1) if f"f{i}" in customer_rows.columns]
    return customer_rows.join(accepted, "file_id").select(
        F.col("file_id").cast("bigint").alias("file_id"),
        F.col("line_no").cast("int").alias("line_no"),
        *[_field_at(fields, F.col(f"{t}_pos")).alias(t) for t in CUSTOMER_ALIASES],
    )


def clean_customer_fields(resolved: DataFrame) -> DataFrame:
    """NULL to '', outer whitespace stripped, all whitespace removed from the mobile, and
    a blank region to NULL ('NA' and 'null' stay text)."""
    return resolved.select(
        "file_id",
        "line_no",
        clean_text("customer_id").alias("customer_id"),
        clean_text("customer_name").alias("customer_name"),
        remove_all_whitespace("mobile_number").alias("mobile_number"),
        blank_to_null(clean_text("region")).alias("region"),
    )


def first_per_file_mobile(cleaned: DataFrame) -> DataFrame:
    """Within each file, the first record (lowest ``line_no``) per cleaned mobile."""
    w = Window.partitionBy("file_id", "mobile_number").orderBy("line_no")
    return cleaned.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def read_customers(delivery_files: DataFrame, customer_rows: DataFrame) -> DataFrame:
    """Resolved, cleaned and per-file deduplicated customer records of accepted files."""
    cleaned = clean_customer_fields(resolve_customer_columns(delivery_files, customer_rows))
    return first_per_file_mobile(cleaned).select(*CUSTOMER_COLUMNS)


def per_file_dedup_counts(delivery_files: DataFrame, customer_rows: DataFrame) -> DataFrame:
    """Records per accepted file before and after the per-file mobile dedup."""
    cleaned = clean_customer_fields(resolve_customer_columns(delivery_files, customer_rows))
    return cleaned.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("before"),
        F.count_distinct("mobile_number").alias("after"),
    )


def log_dedup_counts(delivery_files: DataFrame, customer_rows: DataFrame) -> None:
    """Log before and after counts of every file whose dedup dropped records."""
    counts = per_file_dedup_counts(delivery_files, customer_rows).where(F.col("before") != F.col("after"))
    for row in counts.toLocalIterator():
        log.info("customers file %s: deduplicated by mobile %d -> %d", row["file_id"], row["before"], row["after"])


# ---- The same results in DuckDB SQL, used by the tests -----------------------------------
_DUCKDB_WS = DUCKDB_WHITESPACE


def _duckdb_first_alias(target: str) -> str:
    return "coalesce(" + ", ".join(f"nullif(list_position(names, '{a}'), 0)" for a in CUSTOMER_ALIASES[target]) + ")"


def _duckdb_field(pos: str) -> str:
    return "CASE " + pos + " " + " ".join(f"WHEN {i} THEN f{i}" for i in range(1, 7)) + " END"


# Common table expressions (without the leading WITH) for resolved, cleaned and kept records.
DUCKDB_CUSTOMER_CTES = f"""
hdr AS (
  SELECT file_id, file_name,
         list_transform(string_split(header_line, ','),
                        lambda x: lower(regexp_replace(x, '^{_DUCKDB_WS}+|{_DUCKDB_WS}+$', '', 'g'))) AS names
  FROM delivery_files WHERE kind = 'customers'
), pos AS (
  SELECT file_id, file_name,
         {_duckdb_first_alias("customer_id")} AS id_pos,
         {_duckdb_first_alias("customer_name")} AS name_pos,
         {_duckdb_first_alias("mobile_number")} AS mobile_pos,
         {_duckdb_first_alias("region")} AS region_pos
  FROM hdr
), resolved AS (
  SELECT r.file_id, r.line_no,
         {_duckdb_field("p.id_pos")} AS customer_id,
         {_duckdb_field("p.name_pos")} AS customer_name,
         {_duckdb_field("p.mobile_pos")} AS mobile_number,
         {_duckdb_field("p.region_pos")} AS region
  FROM customer_rows r JOIN pos p ON p.file_id = r.file_id
  WHERE p.id_pos IS NOT NULL AND p.name_pos IS NOT NULL AND p.mobile_pos IS NOT NULL
), cleaned AS (
  SELECT file_id, line_no,
         regexp_replace(coalesce(customer_id, ''), '^{_DUCKDB_WS}+|{_DUCKDB_WS}+$', '', 'g') AS customer_id,
         regexp_replace(coalesce(customer_name, ''), '^{_DUCKDB_WS}+|{_DUCKDB_WS}+$', '', 'g') AS customer_name,
         regexp_replace(coalesce(mobile_number, ''), '{_DUCKDB_WS}+', '', 'g') AS mobile_number,
         nullif(regexp_replace(coalesce(region, ''), '^{_DUCKDB_WS}+|{_DUCKDB_WS}+$', '', 'g'), '') AS region
  FROM resolved
), kept AS (
  SELECT * FROM cleaned
  QUALIFY row_number() OVER (PARTITION BY file_id, mobile_number ORDER BY line_no) = 1
), first_customers AS (
  SELECT * FROM kept
  QUALIFY row_number() OVER (PARTITION BY mobile_number ORDER BY file_id, line_no) = 1
)
"""
DUCKDB_CUSTOMER_STEPS = "WITH " + DUCKDB_CUSTOMER_CTES

DUCKDB_RESOLVE_CUSTOMER_COLUMNS = DUCKDB_CUSTOMER_STEPS + """
SELECT file_id, line_no, customer_id, customer_name, mobile_number, region FROM resolved
"""

DUCKDB_CUSTOMER_FILE_REJECTS = DUCKDB_CUSTOMER_STEPS + """
SELECT p.file_id, p.file_name,
       concat_ws(',', CASE WHEN id_pos IS NULL THEN 'customer_id' END,
                      CASE WHEN name_pos IS NULL THEN 'customer_name' END,
                      CASE WHEN mobile_pos IS NULL THEN 'mobile_number' END) AS missing,
       (SELECT count(*) FROM customer_rows r WHERE r.file_id = p.file_id) AS row_count
FROM pos p
WHERE id_pos IS NULL OR name_pos IS NULL OR mobile_pos IS NULL
"""

DUCKDB_CLEAN_CUSTOMER_FIELDS = DUCKDB_CUSTOMER_STEPS + "SELECT * FROM cleaned"

DUCKDB_READ_CUSTOMERS_CSV = DUCKDB_CUSTOMER_STEPS + "SELECT * FROM kept"

DUCKDB_DEDUP_CUSTOMERS = DUCKDB_CUSTOMER_STEPS + """
SELECT mobile_number, customer_id, customer_name, region, file_id, line_no FROM kept
QUALIFY row_number() OVER (PARTITION BY mobile_number ORDER BY file_id, line_no) = 1
"""

DUCKDB_REGION_SPELLINGS = DUCKDB_CUSTOMER_STEPS + """
SELECT folded, spelling, rows, count(*) OVER (PARTITION BY folded) AS spellings
FROM (SELECT lower(region) AS folded, region AS spelling, count(*) AS rows
      FROM cleaned WHERE region IS NOT NULL GROUP BY 1, 2)
"""

DUCKDB_CUSTOMER_REGION_DRIFT = DUCKDB_CUSTOMER_STEPS + """
SELECT k.file_id, k.line_no, k.mobile_number, m.region AS stored_region, k.region AS delivered_region
FROM kept k JOIN customer_master m ON m.mobile_number = k.mobile_number
WHERE m.region IS DISTINCT FROM k.region
"""
