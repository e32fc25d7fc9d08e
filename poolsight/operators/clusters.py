"""Cluster accounts that share devices, using connected components of the customer graph.

Each iteration compresses paths within size-bounded partitions and then, if components still span
partitions, applies the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations is logarithmic in the longest path length.
"""

from __future__ import annotations

import math

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from poolsight.functions import components
from poolsight.functions.frames import allow_skew_join
from poolsight.operators.activity import is_real_customer
from poolsight.settings import RULES, Rules
from poolsight.sources.files import checkpointed

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(components)

# Device ids that mean "unknown" and must not link accounts.
PLACEHOLDER_DEVICES = ("", "00:00:00:00:00:00")
EDGES_PER_TASK = 1_000_000


def account_device_clusters(
    requests: DataFrame, rules: Rules = RULES, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each customer's cluster id (its minimum customer id) and its customer and device counts."""
    customer_devices = (
        requests.filter(is_real_customer(rules))
        .filter(~col("device_id").isin(*PLACEHOLDER_DEVICES))
        .select("customer_id", "device_id")
        .distinct()
    )
    # A device's owner is its minimum customer id. Its other customers link only to that owner.
    with_owner = _with_group_totals(
        customer_devices, "device_id", "min(customer_id) AS owner"
    )
    device_counts = checkpointed(with_owner.groupBy("customer_id", "owner").count())
    edges = device_counts.filter("customer_id <> owner").selectExpr(
        "customer_id AS high", "owner AS low"
    )
    roots = connected_components(edges, edges_per_task).selectExpr(
        "high AS customer_id", "low"
    )
    members = (
        device_counts.groupBy("customer_id")
        .agg(expr("sum(IF(customer_id = owner, count, 0L)) AS devices"))
        .join(roots, "customer_id", "left")
        .selectExpr(
            "customer_id", "coalesce(low, customer_id) AS cluster_id", "devices"
        )
    )
    size_aggs = ("count(*) AS cluster_customers", "sum(devices) AS cluster_devices")
    with_sizes = _with_group_totals(members, "cluster_id", *size_aggs)
    return with_sizes.select(
        "customer_id", "cluster_id", "cluster_customers", "cluster_devices"
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Reduce (high, low) edges to one edge from each node to the minimum node of its component.

    Edges are repartitioned across all cores, with more partitions if one would otherwise exceed
    `edges_per_task`.
    """
    num_cores = edges.sparkSession.sparkContext.defaultParallelism
    num_edges = edges.count()
    while True:
        num_partitions = max(num_cores, math.ceil(num_edges / edges_per_task))
        partitioned_edges = edges.repartitionByRange(num_partitions, "low", "high")
        edges = checkpointed(
            partitioned_edges.mapInArrow(components.link_to_smallest, edges.schema)
        )
        num_edges, num_unconverged = _convergence_counts(edges)
        if not num_unconverged:
            return edges
        edges = checkpointed(_small_star(checkpointed(_large_star(edges))))


def _convergence_counts(edges: DataFrame) -> tuple[int, int]:
    """Count the edges and the unconverged nodes: those with a smaller neighbor and degree above 1."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, downward)")
    nodes = endpoints.groupBy("node").agg(
        expr("sum(downward) AS edges"),
        expr("sum(downward) > 0 AND count(*) > 1 AS unsettled"),
    )
    num_edges, num_unconverged = nodes.selectExpr(
        "sum(edges)", "count_if(unsettled)"
    ).first()
    return num_edges or 0, num_unconverged


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    neighbors = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
    with_min_node = _with_group_totals(
        neighbors, "node", "min(least(node, other)) AS low"
    )
    return (
        with_min_node.filter("other > node")
        .selectExpr("other AS high", "low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    with_min_node = _with_group_totals(edges, "high", "min(low) AS root")
    return with_min_node.selectExpr(
        "IF(low = root, high, low) AS high", "root AS low"
    ).distinct()


def _with_group_totals(df: DataFrame, key: str, *agg_exprs: str) -> DataFrame:
    """Join each row to its group's aggregates, given as aliased SQL expressions in `agg_exprs`.

    Partial aggregation runs before the shuffle and the join supports skew splitting, so a very large
    device or cluster is spread across many tasks.
    """
    return df.join(allow_skew_join(df.groupBy(key).agg(*map(expr, agg_exprs))), key)
