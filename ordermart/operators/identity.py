"""Customer identity clusters: records that share an id or a mobile, directly or through
a chain, describe one party.

Ids and mobiles are the nodes of a graph and every record with both links its two nodes.
Connected components are found by distributed min-label propagation with pointer
jumping: each round every node takes the smallest label among itself and its neighbours,
then the label of its label. Each round is a pair of joins and a grouped min, and its
result is checkpointed to the shared checkpoint folder so the lineage stays one round
deep and a lost executor recomputes at most one round. The loop ends when no label
changes; the number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.session import checkpoint_dir

log = logging.getLogger(__name__)

# Mobile nodes sort before id nodes, so a component's smallest node is its smallest
# mobile when it has one, else its smallest id.
_MOBILE_TAG, _ID_TAG = "0", "1"


def _node(tag: str, value: str) -> F.Column:
    return F.when(F.col(value) != "", F.concat(F.lit(tag), F.col(value)))


def connected_labels(spark: SparkSession, edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, label)`` where ``label`` is the smallest node of the node's component.

    ``edges`` has string columns ``a`` and ``b``; ``nodes`` has ``node`` and may hold
    isolated nodes.
    """
    checkpoint_dir(spark)
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = both.checkpoint()
    labels = (
        nodes.select("node")
        .unionByName(both.select(F.col("a").alias("node")))
        .distinct()
        .select("node", F.col("node").alias("label"))
    ).checkpoint()
    rounds = 0
    while True:
        rounds += 1
        nbr = (
            both.join(labels.select(F.col("node").alias("b"), F.col("label").alias("nl")), "b")
            .groupBy("a")
            .agg(F.min("nl").alias("nl"))
        )
        stepped = labels.join(nbr.withColumnRenamed("a", "node"), "node", "left").select(
            "node", F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        jumped = (
            stepped.alias("s")
            .join(stepped.alias("p"), F.col("s.label") == F.col("p.node"))
            .select(F.col("s.node").alias("node"), F.least(F.col("s.label"), F.col("p.label")).alias("label"))
        ).checkpoint()
        changed = (
            jumped.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old")).count()
        )
        labels = jumped
        log.info("identity clusters: round %d, %d labels changed", rounds, changed)
        if changed == 0:
            return labels


def with_cluster_key(spark: SparkSession, records: DataFrame) -> DataFrame:
    """``records`` with the ``cluster_key`` of the party each belongs to.

    ``records`` has ``customer_id`` and ``mobile_number`` (blank is ''); two records are linked by an
    equal non-blank id or mobile. Records whose id and mobile are both blank are left out.
    ``cluster_key`` is ``m:`` plus the smallest mobile in the cluster, or ``i:`` plus the smallest
    id when it has no mobile.
    """
    m_node, i_node = _node(_MOBILE_TAG, "mobile_number"), _node(_ID_TAG, "customer_id")
    edges = records.select(m_node.alias("a"), i_node.alias("b")).where("a is not null and b is not null")
    keyed = records.withColumn("node", F.coalesce(m_node, i_node)).where("node is not null")
    labels = connected_labels(spark, edges, keyed.select("node"))
    kind = F.when(F.col("label").startswith(_MOBILE_TAG), "m:").otherwise("i:")
    key = F.concat(kind, F.substring("label", 2, 1 << 30))
    return keyed.join(labels, "node").withColumn("cluster_key", key).drop("node", "label")


def customer_identity_clusters(spark: SparkSession, records: DataFrame) -> DataFrame:
    """One row per cluster of customer records: its records and distinct non-blank ids and mobiles."""
    return with_cluster_key(spark, records).groupBy("cluster_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_distinct(F.when(F.col("customer_id") != "", F.col("customer_id"))).cast("bigint").alias("customer_ids"),
        F.count_distinct(F.when(F.col("mobile_number") != "", F.col("mobile_number"))).cast("bigint").alias("mobiles"),
    )


def cluster_members(clustered: DataFrame) -> DataFrame:
    """Which cluster each non-blank ``mobile_number`` and ``customer_id`` (the ``kind``) belongs to."""
    values = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in ("mobile_number", "customer_id")])
    return clustered.select("cluster_key", F.explode(values).alias("v")).select("v.*", "cluster_key").where("value != ''").distinct()


def unified_customers(clustered: DataFrame, members: DataFrame, headers: DataFrame) -> DataFrame:
    """One record per party: its latest name and region that are filled in, and all its orders.

    ``clustered`` has the records with their ``cluster_key`` and arrival (``file_id``, ``line_no``,
    null for stored ones, which are the oldest). Orders are summed per mobile before they are
    joined, so a busy mobile is one row.
    """
    def latest(value: str) -> F.Column:
        age = F.struct("file_id", "line_no", "customer_id", F.col(value).alias("value"))
        return F.max(F.when(F.col(value) != "", age))["value"].alias(value)

    parties = clustered.groupBy("cluster_key").agg(latest("customer_name"), latest("region"))
    per_mobile = headers.groupBy("mobile_number").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("total"), F.min("order_date_time").alias("first"), F.max("order_date_time").alias("last")
    )
    mobiles = members.where("kind = 'mobile_number'").select(F.col("value").alias("mobile_number"), "cluster_key")
    ordered = mobiles.join(per_mobile, "mobile_number").groupBy("cluster_key").agg(
        F.sum("orders").alias("order_count"),
        F.sum("total").cast("double").alias("spend"),
        F.min("first").alias("first_order_at"),
        F.max("last").alias("last_order_at"),
    )
    return parties.join(ordered, "cluster_key", "left").select(
        "cluster_key", "customer_name", "region", F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"), "first_order_at", "last_order_at",
    )
