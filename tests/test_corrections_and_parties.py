"""Corrected orders, the single customer view, shared copies and forecasts, against plain recomputations."""

from __future__ import annotations

import hashlib
import hmac
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.deliveries import Deliveries
from ordermart.operators import forecasts
from ordermart.plans import sharing
from ordermart.plans.corrections import VALUES, CorrectedOrders
from tests.conftest import ORDER_MASTER, data_dir, utc

HEADERS = "order_id string, mobile_number string, order_date_time timestamp, total_amount decimal(12,2)"
LINES = "file_id bigint, line_no int, " + ORDER_MASTER


def corrected_one_by_one(stored, lines):
    """The stored rows after each file in turn, and the rows that were replaced."""
    now = {r.order_id: (*[r[v] for v in VALUES], None, 0) for r in stored}
    replaced, seen = [], set()
    for r in sorted(lines, key=lambda r: (r.file_id, r.line_no)):
        if (r.order_id, r.file_id) in seen:
            continue
        seen.add((r.order_id, r.file_id))
        new, old = tuple(r[v] for v in VALUES), now.get(r.order_id)
        if old is None:
            now[r.order_id] = (*new, r.file_id, 0)
        elif r.mobile_number != "" and r.total_amount != 0 and (new[0], new[1], new[4]) != (old[0], old[1], old[4]):
            replaced.append((r.order_id, *old, r.file_id))
            now[r.order_id] = (*new, r.file_id, old[6] + 1)
    return {(k, *v) for k, v in now.items()}, set(replaced)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_corrections_equal_a_file_by_file_run(spark, scratch, sf):
    """At once and in two runs, the second of which offers all files again."""
    d = Deliveries(spark, data_dir(sf))
    lines = d.lines.checkpoint()
    rows, stored = lines.collect(), d.tables.order_master
    expected, replaced = corrected_one_by_one(stored.collect(), rows)
    middle = sorted({r.file_id for r in rows})[len({r.file_id for r in rows}) // 2]
    for name, parts in (("once", [lines]), ("twice", [lines.where(F.col("file_id") < middle), lines])):
        orders = CorrectedOrders(spark, f"{scratch}/{name}", stored)
        for part in parts:
            orders.apply(part)
        assert {tuple(r) for r in orders.orders().collect()} == expected
        history = orders.replaced().select("order_id", *VALUES, "file_id", "corrections", "replaced_by").collect()
        assert len(history) == len(replaced) and {tuple(r) for r in history} == replaced
        assert orders.apply(lines) == 0


def test_incomplete_versions_never_replace(spark, scratch):
    """Order A changes and changes back; versions without mobile or total are passed over, but may start order B."""
    at = utc(2025, 10, 1)
    version = lambda file_id, order_id, mobile, total, sku="S": (file_id, 1, order_id, mobile, at, sku, 1, Decimal(total))
    stored = spark.createDataFrame([("A", "9", at, "S", 1, Decimal(10)), ("C", "7", at, "S", 1, Decimal(1))], ORDER_MASTER)
    offered = [
        version(1, "A", "9", 10, "other"), version(2, "A", "", 12), version(3, "A", "9", 0), version(4, "A", "9", 12), version(5, "A", "9", 10),
        version(2, "B", "", 0), version(3, "B", "", 5), version(6, "B", "8", 5),
    ]
    orders = CorrectedOrders(spark, f"{scratch}/orders", stored)
    assert orders.replaced().collect() == [] and orders.orders().count() == 2
    assert orders.apply(spark.createDataFrame(offered, LINES)) == 6
    got = {r.order_id: (r.mobile_number, r.total_amount, r.file_id, r.corrections) for r in orders.orders().collect()}
    assert got == {"A": ("9", 10, 5, 2), "B": ("8", 5, 6, 1), "C": ("7", 1, None, 0)}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_one_record_per_party(spark, scratch, sf):
    root = data_dir(sf)
    d = Deliveries(spark, root)
    stored = sorted(d.tables.customer_master.collect(), key=lambda r: r.customer_id.encode())
    records = stored + sorted(d.cleaned_customers.collect(), key=lambda r: (r.file_id, r.line_no))
    parent = {}

    def root_of(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    keys = lambda r: [k for k in (("0", r.mobile_number), ("1", r.customer_id)) if k[1] != ""]
    for r in records:
        nodes = sorted((root_of(k) for k in keys(r)), key=lambda k: (k[0], k[1].encode()))
        for node in nodes[1:]:
            parent[node] = nodes[0]
    orders = defaultdict(list)
    for h in d.headers.collect():
        if ("0", h.mobile_number) in parent:
            orders[root_of(("0", h.mobile_number))].append(h)
    expected = {}
    for r in records:
        if keys(r):
            key = root_of(keys(r)[0])
            party = expected.setdefault(key, [None, None])
            party[0] = r.customer_name or party[0]
            party[1] = r.region or party[1]
    want = {
        ("m:" if k[0] == "0" else "i:") + k[1]: (
            *party, len(orders[k]), float(sum(h.total_amount for h in orders[k])),
            min((h.order_date_time for h in orders[k]), default=None), max((h.order_date_time for h in orders[k]), default=None),
        )
        for k, party in expected.items()
    }
    got = jobs.unified_customers(spark, root, f"{scratch}/members").collect()
    assert len(got) == len(want) and {r.cluster_key: tuple(r)[1:] for r in got} == want
    members = spark.read.parquet(f"{scratch}/members")
    assert members.count() == members.select("kind", "value").distinct().count() == len(parent)


@pytest.mark.parametrize("secret", ["made up for the test", "a long secret, also made up " * 5])
def test_tokens_are_keyed_hashes(spark, secret):
    mobiles = ["", "9000000001", "+91-9 é"]
    df = spark.createDataFrame([(m,) for m in mobiles], "m string").select("m", sharing.keyed_token(F.col("m"), secret).alias("t"))
    assert {r.m: r.t for r in df.collect()} == {m: hmac.new(secret.encode(), m.encode(), hashlib.sha256).hexdigest() for m in mobiles}
    with pytest.raises(ValueError):
        sharing.keyed_token(F.col("m"), "")


def test_a_shared_copy_names_nobody(spark, scratch):
    root = data_dir("sf0.001")
    shared = jobs.share_orders_without_pii(spark, root, "made up for the test", f"{scratch}/shared").alias("s")
    d = Deliveries(spark, root)
    pairs = shared.join(d.headers.alias("h"), "order_id").select("h.mobile_number", "s.customer_token").distinct().collect()
    assert len(pairs) == len({p[0] for p in pairs}) == len({p[1] for p in pairs}) and shared.count() == d.headers.count()
    columns = {name: spark.read.parquet(f"{scratch}/shared/{name}").columns for name in ("orders", "lines", "customers")}
    assert columns["customers"] == ["customer_token", "region"]
    assert not {"mobile_number", "customer_id", "customer_name"} & {c for cs in columns.values() for c in cs}


def test_regular_customers_return_and_later_orders_do_not_count(spark):
    now = utc(2025, 11, 7)
    weekly = [(f"w{m}-{i}", f"w{m}", now - timedelta(days=7 * i + 1), Decimal(1)) for m in range(20) for i in range(50)]
    once = [(f"o{m}", f"o{m}", now - timedelta(days=200 + m), Decimal(1)) for m in range(60)]
    later = [(f"x{m}", f"o{m}", now + timedelta(days=m), Decimal(1)) for m in range(30)] + [("x", "new", now, Decimal(1)), ("y", "", once[0][2], Decimal(1))]
    scores = lambda rows: {r[0]: r[1] for r in forecasts.customer_return_scores(spark.createDataFrame(rows, HEADERS), now).collect()}
    got = scores(weekly + once)
    assert len(got) == 80 and all(0 <= p <= 1 for p in got.values())
    assert min(p for m, p in got.items() if m[0] == "w") > 0.8 and max(p for m, p in got.items() if m[0] == "o") < 0.2
    assert scores(weekly + once + later) == pytest.approx(got)
    assert scores([("a", "1", now - timedelta(days=1), Decimal(1))]) == {"1": 0.5}
    assert scores([]) == {}


def test_steady_and_changed_demand(spark):
    now = utc(2025, 11, 7)
    line = lambda sku, weeks_ago, units: (1, 1, "o", "9", now - timedelta(days=7 * weeks_ago, hours=-1), sku, units, Decimal(1))
    rows = [line("steady", w, 10) for w in range(1, 60)] + [line("returned", 2, -5), line("", 2, 3)]
    later = [(1, 1, "o", "9", now, "steady", 500, Decimal(1)), (1, 1, "o", "9", now, "new", 5, Decimal(1))]
    forecast = lambda rows: {(r.sku_id, r.week): r.units for r in forecasts.sku_demand_forecast(spark.createDataFrame(rows, LINES), now).collect()}
    got = forecast(rows)
    assert got == pytest.approx({(s, w): u for s, u in (("steady", 10.0), ("returned", 0.0)) for w in range(1, 5)})
    assert forecast(rows + later) == pytest.approx(got)
    stepped = forecast([line("stepped", w, 10 if w > 16 else 40) for w in range(1, 60)])
    assert stepped["stepped", 1] > 35
    assert forecast([]) == {}
