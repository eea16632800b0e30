"""What customers' records and orders say about them over time: versions, scores, return times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.months import DEFAULT_REPORT_TZ, year_month
from ordermart.operators.positions import group_medians, smallest_values
from ordermart.sources.customers import DUCKDB_CUSTOMER_STEPS
from ordermart.sources.orders import DUCKDB_ORDER_STEPS

#: What makes a new version of a customer when it changes.
VERSIONED = ("customer_id", "customer_name", "region")
SCORES = 5
DAY_MICROS = 86_400_000_000


def customer_history(customers: DataFrame, delivery_files: DataFrame, stored: DataFrame) -> DataFrame:
    """Dated versions of each mobile's id, name and region.

    The ``stored`` record comes first, then those of ``customers`` (one per file and mobile)
    as delivered. A version ends where the next record differs in any value, null from text
    included; a return to old values is a new version. Blank mobiles have no history.
    """
    record = ("mobile_number", *VERSIONED)
    first_stored = stored.groupBy("mobile_number").agg(F.min(F.struct(*VERSIONED)).alias("r")).select("mobile_number", "r.*")
    before = first_stored.withColumns({"at": F.lit(None).cast("timestamp"), "file_id": F.lit(None).cast("long")})
    delivered = customers.join(delivery_files.select("file_id", F.col("delivered_at").alias("at")), "file_id")
    records = before.unionByName(delivered.select(*record, "at", "file_id")).where("mobile_number != ''")

    # At most one record per file, so a mobile has no more rows than there are deliveries.
    in_order = Window.partitionBy("mobile_number").orderBy(F.asc_nulls_first("at"), F.asc_nulls_first("file_id"))
    same = F.row_number().over(in_order) > 1
    for c in VERSIONED:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(in_order))
    numbered = records.withColumn("starts", F.when(same, 0).otherwise(1)).withColumn("version", F.sum("starts").over(in_order).cast("int"))
    versions = numbered.groupBy("mobile_number", "version").agg(
        *[F.any_value(c).alias(c) for c in VERSIONED],
        F.max(F.when(F.col("starts") == 1, F.col("at"))).alias("valid_from"),
        F.count(F.lit(1)).alias("records"),
    )
    following = Window.partitionBy("mobile_number").orderBy("version")
    return versions.select("mobile_number", "version", *VERSIONED, "valid_from", F.lead("valid_from").over(following).alias("valid_to"), "records")


def customer_rfm_scores(headers: DataFrame) -> DataFrame:
    """Scores of 1 to 5 for how recently, how often and for how much each mobile ordered.

    A score tells how many fifths of all mobiles have a strictly smaller value, so equal values
    score alike. A value has ``k`` smaller ones exactly if it is above the ``k``-th smallest, so four
    order statistics per measure are enough and no ranking of all mobiles is needed.
    """
    per_mobile = headers.groupBy("mobile_number").agg(
        F.max("order_date_time").alias("last_order_at"), F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("spend")
    )
    mobiles = per_mobile.count()
    limits = sorted({-(-mobiles * fifth // SCORES) for fifth in range(1, SCORES)}) if mobiles else []
    scores = {}
    for name, value in (("recency_score", "last_order_at"), ("frequency_score", "order_count"), ("spend_score", "spend")):
        score = F.lit(1)
        if mobiles:
            marks = dict(zip(limits, smallest_values(per_mobile, value, limits)))
            for fifth in range(1, SCORES):
                score = score + (F.col(value) > F.lit(marks[-(-mobiles * fifth // SCORES)])).cast("int")
        scores[name] = score.cast("int")
    return per_mobile.select(
        "mobile_number", "last_order_at", "order_count", F.col("spend").cast("double").alias("spend"), *[s.alias(n) for n, s in scores.items()]
    )


def repeat_purchase_interval(headers: DataFrame, tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    """Days between consecutive orders of a mobile, by the month of its first order.

    A busy mobile's orders are compared day by day, and the gaps between its days apart, so
    they never meet in one task; medians are read at their positions.
    """
    orders = headers.select("mobile_number", F.unix_micros("order_date_time").alias("at"))
    orders = orders.withColumn("day", F.floor(F.col("at") / DAY_MICROS))
    within = Window.partitionBy("mobile_number", "day").orderBy("at")
    inside = orders.withColumn("since", F.lag("at").over(within)).select("mobile_number", "since", "at")
    days = orders.groupBy("mobile_number", "day").agg(F.min("at").alias("at"), F.max("at").alias("last"))
    between = days.withColumn("since", F.lag("last").over(Window.partitionBy("mobile_number").orderBy("day"))).select("mobile_number", "since", "at")
    intervals = inside.unionByName(between).where("since is not null")

    month = year_month(F.timestamp_micros("first"), tz)
    cohorts = orders.groupBy("mobile_number").agg(F.min("at").alias("first")).select("mobile_number", month.alias("cohort_ym"))
    length = (F.col("at") - F.col("since")) / F.lit(float(DAY_MICROS))
    dated = intervals.join(cohorts, "mobile_number").select("cohort_ym", length.alias("days"))
    seconds = intervals.groupBy("mobile_number").agg(F.min(F.struct("since", "at")).alias("i")).select("mobile_number", "i.*")
    second = seconds.join(cohorts, "mobile_number").select("cohort_ym", length.alias("days"))

    totals = dated.groupBy("cohort_ym").agg(F.count(F.lit(1)).alias("intervals"), F.avg("days").alias("avg_days"))
    sizes = cohorts.groupBy("cohort_ym").agg(F.count(F.lit(1)).alias("customers"))
    repeats = second.groupBy("cohort_ym").agg(F.count(F.lit(1)).alias("repeat_customers"))
    out = sizes.join(repeats, "cohort_ym", "left").join(totals, "cohort_ym", "left")
    out = out.join(group_medians(dated, "cohort_ym", "days", "median_days"), "cohort_ym", "left")
    out = out.join(group_medians(second, "cohort_ym", "days", "median_days_to_second"), "cohort_ym", "left")
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("repeat_customers", "intervals")]
    return out.select("cohort_ym", "customers", *zero, "avg_days", "median_days", "median_days_to_second")


# ---- The same results in DuckDB SQL (default parameters), used by the tests --------------
DUCKDB_CUSTOMER_HISTORY = DUCKDB_CUSTOMER_STEPS + """
, records AS (
  SELECT mobile_number, customer_id, customer_name, region, NULL AS ts, NULL AS file_id FROM customer_master
  QUALIFY row_number() OVER (PARTITION BY mobile_number ORDER BY customer_id) = 1
  UNION ALL
  SELECT k.mobile_number, k.customer_id, k.customer_name, k.region, timezone('UTC', d.delivered_at), k.file_id
  FROM kept k JOIN delivery_files d ON d.file_id = k.file_id
), marked AS (
  SELECT *, row_number() OVER w AS n,
         lag(customer_id) OVER w IS DISTINCT FROM customer_id OR lag(customer_name) OVER w IS DISTINCT FROM customer_name
         OR lag(region) OVER w IS DISTINCT FROM region OR row_number() OVER w = 1 AS starts
  FROM records WHERE mobile_number <> ''
  WINDOW w AS (PARTITION BY mobile_number ORDER BY ts NULLS FIRST, file_id NULLS FIRST)
), numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY mobile_number ORDER BY n) AS version FROM marked
), versions AS (
  SELECT mobile_number, CAST(version AS INTEGER) AS version, arg_min(customer_id, n) AS customer_id, arg_min(customer_name, n) AS customer_name,
         min(region) AS region, max(CASE WHEN starts THEN ts END) AS valid_from, count(*) AS records
  FROM numbered GROUP BY mobile_number, version
)
SELECT mobile_number, version, customer_id, customer_name, region, valid_from,
       lead(valid_from) OVER (PARTITION BY mobile_number ORDER BY version) AS valid_to, records
FROM versions
"""

DUCKDB_CUSTOMER_RFM_SCORES = DUCKDB_ORDER_STEPS + """
, per_mobile AS (
  SELECT mobile_number, max(order_date_time) AS last_order_at, count(*) AS order_count, sum(total_amount) AS spend FROM headers GROUP BY 1
)
SELECT mobile_number, last_order_at, order_count, CAST(spend AS DOUBLE) AS spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM per_mobile
"""

DUCKDB_REPEAT_PURCHASE_INTERVAL = DUCKDB_ORDER_STEPS + """
, ordered AS (
  SELECT mobile_number, order_date_time AS ts, lag(order_date_time) OVER w AS since, row_number() OVER w AS n,
         min(order_date_time) OVER (PARTITION BY mobile_number) AS first
  FROM headers WINDOW w AS (PARTITION BY mobile_number ORDER BY order_date_time)
), dated AS (
  SELECT strftime(timezone('Asia/Kolkata', timezone('UTC', first)), '%Y-%m') AS cohort_ym, n, (epoch_us(ts) - epoch_us(since)) / 86400000000.0 AS days FROM ordered
)
SELECT cohort_ym, count(*) FILTER (WHERE n = 1) AS customers, count(*) FILTER (WHERE n = 2) AS repeat_customers, count(*) FILTER (WHERE n > 1) AS intervals,
       avg(days) AS avg_days, median(days) AS median_days, median(days) FILTER (WHERE n = 2) AS median_days_to_second
FROM dated GROUP BY cohort_ym
"""
