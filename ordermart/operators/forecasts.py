"""Forecasts from the order history before a given moment: who orders again, and what will be sold.

Both learn from the past alone: what happened after earlier moments is known, and it decides how
the history before ``now`` is weighed.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.session import scratch_dir

DAY_SECONDS = 86_400.0
#: Spans of days before a moment in which a mobile's orders are counted.
RECENT_DAYS = (30, 90, 365)
#: Past moments to learn return rates from, in windows before now.
PAST_WINDOWS = (1, 2, 3, 4, 5, 6)

WEEKS = 4
#: Weeks after which past sales count half; the one that would have forecast best is taken.
HALF_LIVES = (1, 2, 4, 8, 16, 32, 64)
#: Past moments to compare the half-lives at, in weeks before now.
PAST_WEEKS = (4, 8, 12)


def _written(df: DataFrame, name: str) -> DataFrame:
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def history_at(moment: datetime, window_days: int) -> Column:
    """What a mobile's orders before ``moment`` look like, and whether one follows within the window.

    Null if there is no order before it.
    """
    at, t = F.lit(moment), F.col("order_date_time")
    before = t < at
    days = lambda since: (F.unix_micros(at) - F.unix_micros(since)) / F.lit(DAY_SECONDS * 1e6)
    counts = [F.log1p(F.count_if(before & (t >= F.lit(moment - timedelta(days=d))))).alias(f"orders_{d}") for d in RECENT_DAYS]
    age = days(F.min(F.when(before, t)))
    facts = F.struct(
        F.log1p(F.count_if(before)).alias("orders"),
        *counts,
        F.log1p(days(F.max(F.when(before, t)))).alias("since_last"),
        F.log1p(age).alias("since_first"),
        F.log(F.count_if(before) / (age + window_days)).alias("rate"),
        (F.count_if((t >= at) & (t < F.lit(moment + timedelta(days=window_days)))) > 0).cast("double").alias("returned"),
    )
    return F.when(F.count_if(before) > 0, facts)


def customer_return_scores(headers: DataFrame, now: datetime, window_days: int = 30) -> DataFrame:
    """For every non-blank mobile with an order before ``now``, the probability of another within the window.

    A logistic regression on a mobile's order counts, rate and times learns from whole windows
    before ``now``. All moments are computed in one grouping, so a busy mobile is reduced before the
    shuffle. Without any history before the earlier windows, all get 0.5.
    """
    moments = [now - timedelta(days=window_days * w) for w in (0, *PAST_WINDOWS)]
    past = headers.where((F.col("mobile_number") != "") & (F.col("order_date_time") < F.lit(now)))
    per_mobile = past.groupBy("mobile_number").agg(*[history_at(m, window_days).alias(f"at_{w}") for w, m in enumerate(moments)])
    per_mobile = _written(per_mobile, "return-history")

    current = per_mobile.select("mobile_number", "at_0.*").drop("returned")
    learned = per_mobile.select(F.explode(F.array(*[f"at_{w}" for w in PAST_WINDOWS])).alias("h")).where("h is not null").select("h.*")
    if learned.isEmpty():
        return current.select("mobile_number", F.lit(0.5).alias("probability"))
    facts = VectorAssembler(inputCols=[c for c in current.columns if c != "mobile_number"], outputCol="facts")
    model = LogisticRegression(featuresCol="facts", labelCol="returned", regParam=1e-4, maxIter=50).fit(facts.transform(learned))
    scored = model.transform(facts.transform(current))
    return scored.select("mobile_number", vector_to_array("probability")[1].alias("probability"))


def sku_demand_forecast(lines: DataFrame, now: datetime) -> DataFrame:
    """Units of every non-blank SKU expected in each of the next four weeks.

    The forecast is the mean of past weeks, where a week counts half as much as one a half-life
    later. The half-life is the one that would have forecast best 4, 8 and 12 weeks ago, by squared
    errors relative to a SKU's sales, so that neither the busiest nor the many rare SKUs decide alone.
    """
    week = F.floor((F.unix_micros(F.lit(now)) - F.unix_micros("order_date_time") - 1) / F.lit(7 * DAY_SECONDS * 1e6))
    sold = lines.where("sku_id != ''").select("sku_id", week.alias("age"), "sku_count")
    # Weeks from now on are dropped after writing: a filter on the time would parse it once more.
    weekly = _written(sold.groupBy("sku_id", "age").agg(F.sum("sku_count").alias("units")), "weekly-units").where("age >= 0")
    oldest = weekly.agg(F.max("age")).first()[0] or 0

    def mean(half_life: int, since: int) -> Column:
        """The weighted mean of the weeks that were over ``since`` weeks ago."""
        keep = 0.5 ** (1 / half_life)
        weights = (1 - keep ** max(1, oldest - since + 1)) / (1 - keep)
        weighted = F.sum(F.when(F.col("age") >= since, F.col("units") * F.pow(F.lit(keep), F.col("age") - since)))
        return F.greatest(F.lit(0.0), F.coalesce(weighted, F.lit(0.0)) / weights)

    trials = []
    for since in PAST_WEEKS:
        followed = F.sum(F.when((F.col("age") < since) & (F.col("age") >= since - WEEKS), F.col("units")))
        forecasts = F.array(*[F.struct(F.lit(h).alias("half_life"), mean(h, since).alias("units")) for h in HALF_LIVES])
        tried = weekly.groupBy("sku_id").agg(F.coalesce(followed, F.lit(0)).alias("followed"), F.sum(F.abs("units")).alias("size"), forecasts.alias("f"))
        trials.append(tried.select("followed", "size", F.inline("f")))
    error = F.pow(F.col("units") * WEEKS - F.col("followed"), 2) / (F.col("size") + 1)
    errors = reduce(DataFrame.unionByName, trials).groupBy("half_life").agg(F.sum(error).alias("error"))
    best = errors.orderBy("error", F.desc("half_life")).first()
    forecast = weekly.groupBy("sku_id").agg(mean(best.half_life if best else max(HALF_LIVES), 0).alias("units"))
    return forecast.select("sku_id", F.explode(F.sequence(F.lit(1), F.lit(WEEKS))).alias("week"), "units")
