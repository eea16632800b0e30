"""Analytics, SKU, quality and approximate queries against pandas recomputations from
the same parsed inputs, on the smallest folder and the folder of odd rows."""

from __future__ import annotations

import itertools
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from ordermart import jobs
from ordermart.deliveries import Deliveries
from ordermart.operators import skus
from tests.conftest import data_dir

TZ = "Asia/Kolkata"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def frames(request, spark):
    root = data_dir(request.param)
    d = Deliveries(spark, root)
    lines = d.lines.toPandas()
    headers = d.headers.toPandas()
    for df in (lines, headers):
        df["ym"] = pd.to_datetime(df["order_date_time"]).dt.tz_localize("UTC").dt.tz_convert(TZ).dt.strftime("%Y-%m")
        df["amount"] = df["total_amount"].astype(float)
    return root, d, lines, headers


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def close(a, b):
    return abs(a - b) <= 1e-6 * max(1.0, abs(b))


def test_order_headers_keep_earliest_line(spark, frames):
    root, d, lines, headers = frames
    exp = lines.sort_values(["order_date_time", "file_id", "line_no"]).drop_duplicates("order_id")
    got = headers.set_index("order_id")
    assert len(got) == lines["order_id"].nunique()
    for r in exp.itertuples():
        g = got.loc[r.order_id]
        assert (g.mobile_number, g.order_date_time, g.total_amount) == (r.mobile_number, r.order_date_time, r.total_amount)


def test_monthly_revenue_and_active(spark, frames):
    root, d, lines, headers = frames
    exp = headers.groupby("ym").agg(orders=("order_id", "size"), revenue=("amount", "sum"), customers=("mobile_number", "nunique"))
    got = {r["ym"]: r for r in jobs.monthly_revenue(spark, root).collect()}
    assert set(got) == set(exp.index)
    for ym, e in exp.iterrows():
        assert got[ym]["orders"] == e.orders and close(got[ym]["revenue"], e.revenue)
        assert close(got[ym]["avg_order_value"], e.revenue / e.orders)
    active = {r["ym"]: r["customers"] for r in jobs.monthly_active_customers(spark, root).collect()}
    assert active == exp["customers"].to_dict()
    approx = {r["ym"]: r["customers"] for r in jobs.approx_distinct_customers_by_month(spark, root).collect()}
    assert set(approx) == set(active)
    assert all(abs(approx[k] - active[k]) <= 0.05 * active[k] for k in active)


def test_cohorts(spark, frames):
    root, d, lines, headers = frames
    first = headers.groupby("mobile_number")["ym"].min().rename("cohort")
    act = headers[["mobile_number", "ym"]].drop_duplicates().join(first, on="mobile_number")
    exp = act.groupby(["cohort", "ym"]).size().to_dict()
    got = {(r["cohort_ym"], r["active_ym"]): (r["customers"], r["months_since"]) for r in jobs.customer_first_order_cohorts(spark, root).collect()}
    assert {k: v[0] for k, v in got.items()} == exp
    for (c, a), (_, m) in got.items():
        assert m == (int(a[:4]) * 12 + int(a[5:])) - (int(c[:4]) * 12 + int(c[5:]))


def test_rolling_window(spark, frames):
    root, d, lines, headers = frames
    day = pd.to_datetime(headers["order_date_time"]).dt.floor("D")
    got = {pd.Timestamp(r["day"]): (r["revenue_30d"], r["orders_30d"]) for r in jobs.rolling_30d_revenue_daily(spark, root).collect()}
    days = pd.date_range(day.min(), day.max(), freq="D")
    assert set(got) == set(days)
    for dd in days[:: max(1, len(days) // 40)]:
        m = (day > dd - pd.Timedelta(days=30)) & (day <= dd)
        assert got[dd][1] == int(m.sum()) and close(got[dd][0], headers.loc[m, "amount"].sum())


def test_sku_queries(spark, frames):
    root, d, lines, headers = frames
    sizes = lines.groupby("order_id")["sku_id"].nunique().value_counts().to_dict()
    assert {r["skus"]: r["orders"] for r in jobs.basket_size_distribution(spark, root).collect()} == sizes
    per = lines.groupby("sku_id").agg(units=("sku_count", "sum"), lines=("line_no", "size"), orders=("order_id", "nunique"))
    per = per.reset_index().sort_values(["units", "sku_id"], ascending=[False, True]).head(20)
    got = [(r["rank"], r["sku_id"], r["units"], r["lines"], r["orders"]) for r in jobs.top_skus(spark, root).collect()]
    assert sorted(got) == [(i + 1, r.sku_id, r.units, r.lines, r.orders) for i, r in enumerate(per.itertuples())]
    units = lines.groupby(["ym", "sku_id"]).agg(units=("sku_count", "sum"), n=("line_no", "size")).reset_index()
    assert rows(jobs.sku_units_by_month(spark, root)) == sorted(
        ((r.ym, r.sku_id, r.units, r.n) for r in units.itertuples()), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize("small_max,min_orders", [(64, 2), (3, 2), (3, 1), (2, 3)])
def test_sku_pairs_match_brute_force(spark, frames, small_max, min_orders):
    root, d, lines, headers = frames
    counts = defaultdict(int)
    for _, g in lines[lines["sku_id"] != ""].groupby("order_id"):
        for a, b in itertools.combinations(sorted(set(g["sku_id"])), 2):
            counts[(a, b)] += 1
    exp = {k: v for k, v in counts.items() if v >= min_orders}
    got = {(r[0], r[1]): r[2] for r in skus.sku_pair_cooccurrence(d.lines, min_orders, small_max).collect()}
    assert got == exp


def test_sku_pairs_of_the_largest_order_are_not_listed(spark, monkeypatch):
    listed, pairs = [], skus.basket_pairs
    monkeypatch.setattr(skus, "basket_pairs", lambda baskets: listed.append(pairs(baskets)) or listed[0])
    baskets = {"": range(200), "a": (1, 2, 3), "b": (2, 3), **{f"one-{i}": (i,) for i in range(200)}}
    lines = spark.createDataFrame([(order, f"s{i}") for order, held in baskets.items() for i in held], "order_id string, sku_id string")
    got = {tuple(r) for r in skus.sku_pair_cooccurrence(lines).collect()}
    assert got == {("s1", "s2", 2), ("s1", "s3", 2), ("s2", "s3", 3)}
    assert listed[0].count() == 4  # not the 19,900 pairs of the blank order id


def test_identity_clusters(spark, frames):
    root, d, lines, headers = frames
    recs = pd.concat([d.cleaned_customers.select("customer_id", "mobile_number").toPandas(),
                      d.tables.customer_master.select("customer_id", "mobile_number").toPandas()])
    recs = recs[(recs.customer_id != "") | (recs.mobile_number != "")]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in recs.itertuples():
        keys = [k for k in (("m", r.mobile_number) if r.mobile_number else None, ("i", r.customer_id) if r.customer_id else None) if k]
        for k in keys:
            find(k)
        if len(keys) == 2:
            parent[find(keys[0])] = find(keys[1])
    groups = defaultdict(list)
    for r in recs.itertuples():
        k = ("m", r.mobile_number) if r.mobile_number else ("i", r.customer_id)
        groups[find(k)].append(r)
    exp = {}
    for members in groups.values():
        mobiles = sorted({m.mobile_number for m in members if m.mobile_number})
        ids = sorted({m.customer_id for m in members if m.customer_id})
        key = f"m:{mobiles[0]}" if mobiles else f"i:{ids[0]}"
        exp[key] = (len(members), len(ids), len(mobiles))
    got = {r[0]: (r[1], r[2], r[3]) for r in jobs.customer_identity_clusters(spark, root).collect()}
    assert got == exp


def test_quantiles_and_top_spenders(spark, frames):
    root, d, lines, headers = frames
    for r in jobs.approx_order_value_quantiles_by_month(spark, root).collect():
        vals = np.sort(headers.loc[headers.ym == r["ym"], "amount"].to_numpy())
        n = len(vals)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = np.nonzero(np.isclose(vals, v))[0] + 1
            assert len(ranks) and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)
    spend = headers.groupby("mobile_number")["amount"].sum().sort_values(ascending=False)
    got = {r[0]: r[1] for r in jobs.approx_top_spenders(spark, root, 25).collect()}
    assert len(got) == min(25, len(spend))
    kth = spend.iloc[len(got) - 1]
    assert all(m in got for m, v in spend.items() if v >= 1.01 * kth)
    assert all(close(v, spend[m]) for m, v in got.items())


def test_quality_reports(spark, frames):
    root, d, lines, headers = frames
    g = lines.groupby("order_id").agg(n=("line_no", "size"), m=("mobile_number", "nunique"),
                                     t=("order_date_time", "nunique"), a=("total_amount", "nunique"))
    g = g[(g.m > 1) | (g.t > 1) | (g.a > 1)]
    got = {r[0]: tuple(r[1:]) for r in jobs.order_header_conflicts(spark, root).collect()}
    assert got == {k: (r.n, r.m, r.t, r.a) for k, r in g.iterrows()}
    fields = ["order_id", "mobile_number", "order_date_time", "sku_id", "sku_count", "total_amount"]
    dup = lines.groupby(fields).agg(c=("line_no", "size"), f=("file_id", "nunique")).reset_index()
    dup = dup[dup.c >= 2]
    got = {tuple(r[:6]): (r[6], r[7]) for r in jobs.duplicate_order_lines(spark, root).collect()}
    assert got == {tuple(getattr(r, f) for f in fields): (r.c, r.f) for r in dup.itertuples()}
    masked = headers["mobile_number"].drop_duplicates().map(lambda m: m if len(m) <= 4 else "X" * (len(m) - 4) + m[-4:])
    vc = masked.value_counts()
    assert {r[0]: r[1] for r in jobs.masked_mobile_collisions(spark, root).collect()} == vc[vc >= 2].to_dict()


def test_region_outputs_agree(spark, frames):
    root, d, lines, headers = frames
    regional = {r[0]: r[1] for r in jobs.regional_revenue(spark, root).collect()}
    by_month = defaultdict(float)
    for r in jobs.monthly_revenue_by_region(spark, root).collect():
        by_month[r["region"]] += r["revenue"]
    assert set(by_month) == set(regional) and all(close(by_month[k], regional[k]) for k in regional)
    assert jobs.orders_with_region_job(spark, root).count() == len(headers)
    top = jobs.top_customers_by_region(spark, root, 3).collect()
    per_region = defaultdict(list)
    for r in top:
        per_region[r["region"]].append((r["rank"], r["spend"]))
    for region, ranked in per_region.items():
        assert [k for k, _ in sorted(ranked)] == list(range(1, len(ranked) + 1))
        assert [v for _, v in sorted(ranked)] == sorted((v for _, v in ranked), reverse=True)
    profile = jobs.customer_order_profile(spark, root).toPandas()
    assert len(profile) == headers["mobile_number"].nunique()
    assert close(profile["spend"].sum(), headers["amount"].sum())
