"""Order lineage: rebill and retry chains, and orders linked by a shared billing email."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.logic import all_not_null, is_true
from tallyspark.functions.rules import is_current
from tallyspark.functions.text import empty_as_null, normal_email, words
from tallyspark.operators.frames import salted_join, union_by_name
from tallyspark.operators.graph import connected_components, resolve_roots
from tallyspark.sinks.folder import materialize
from tallyspark.sources.schemas import ORDER

# Salt groups to avoid skew: a shared in-house email links a large share of orders into one group.
GROUP_SALT_BUCKETS = 1024


def find_root_ancestors(wh_orders: DataFrame) -> DataFrame:
    """Return each current order's root ancestor and whether that root is a test order.

    `outcome` is 'rooted' if the root has no ancestor, 'dangling' if it references one that is
    missing from the warehouse, and 'cycle' if the chain contains a cycle.
    """
    ancestor_id = F.min(empty_as_null(F.col("ancestor_order_id")))
    orders = materialize(
        _aggregate_current_orders(
            wh_orders, _encode_order_node(ancestor_id).alias("parent")
        )
    )
    has_parent = F.col("parent").isNotNull()
    root_struct = F.struct(
        F.when(has_parent, "dangling").otherwise("rooted").alias("outcome"),
        F.col("order_id").alias("root_order_id"),
        F.col("is_test").alias("root_is_test"),
    )
    parents = orders.select(
        F.col("node").alias("parent"), root_struct.alias("parent_as_root")
    )
    parent_exists = F.col("parent_as_root").isNotNull()
    parent_edges = salted_join(
        orders.filter(has_parent), parents, ["parent"], "node"
    ).select(
        "node",
        F.col("parent").alias("target"),
        parent_exists.cast("int").alias("depth"),
        (~parent_exists | (F.col("parent_as_root.outcome") == "rooted")).alias(
            "is_final"
        ),
        F.coalesce("parent_as_root", root_struct).alias("root"),
    )
    is_final = F.col("is_final")
    descendants = resolve_roots(parent_edges).select(
        *_decode_order_node(F.col("node")),
        *[F.when(is_final, F.col(name)).alias(name) for name in ("depth", "root")],
    )
    root_orders = orders.filter(~has_parent).select(
        *ORDER, F.lit(0).alias("depth"), root_struct.alias("root")
    )
    return union_by_name(root_orders, descendants).select(
        *ORDER,
        F.coalesce("root.outcome", F.lit("cycle")).alias("outcome"),
        "root.root_order_id",
        "depth",
        "root.root_is_test",
    )


def group_linked_orders(wh_orders: DataFrame, drops: DataFrame) -> DataFrame:
    """Group a tenant's current orders that are linked by ancestry or by a billing email.

    Each email is a graph node, so its orders need one edge each rather than one per pair.
    """
    orders = materialize(_aggregate_current_orders(wh_orders))
    ancestry_edges = wh_orders.filter(is_current()).select(
        _encode_order_node(F.col("order_id")).alias("node"),
        _encode_order_node(empty_as_null(F.col("ancestor_order_id"))).alias("other"),
    )
    email_edges = drops.select(
        words(F.col("client_id"), "@", normal_email(F.col("bill_email"))).alias("node"),
        _encode_order_node(F.col("order_id")).alias("other"),
    )
    candidate_edges = (
        union_by_name(ancestry_edges, email_edges)
        .filter(all_not_null("node", "other"))
        .distinct()
    )
    order_nodes = orders.select(F.col("node").alias("other"))
    edges = materialize(
        salted_join(candidate_edges, order_nodes, ["other"], "node", "inner")
    )
    members = materialize(
        orders.join(connected_components(edges), "node", "left")
        .distinct()
        .select(*ORDER, "is_test", F.coalesce("component", "node").alias("component"))
    )
    return _with_group_totals(members).select(
        *ORDER, "group_id", "group_orders", "is_test", "group_test_orders"
    )


def _with_group_totals(members: DataFrame) -> DataFrame:
    """Add group totals using a two-stage salted aggregation, joined back on the salted key."""
    salted = members.withColumn(
        "part", F.pmod(F.xxhash64("order_id"), GROUP_SALT_BUCKETS)
    )
    component_window = Window.partitionBy("component")
    totals = salted.groupBy("part", "component").agg(
        F.min(F.min("order_id")).over(component_window).alias("group_id"),
        F.sum(F.count("*")).over(component_window).alias("group_orders"),
        F.sum(F.count_if("is_test")).over(component_window).alias("group_test_orders"),
    )
    return salted.join(totals, ["part", "component"])


def _encode_order_node(order_id: Column) -> Column:
    """Build a node ID that is unique across tenants and sorts each tenant's nodes together."""
    return words(F.col("client_id"), "#", order_id)


def _decode_order_node(node: Column) -> list[Column]:
    parts = F.split(node, "#", 2)
    return [parts[0].cast("bigint").alias("client_id"), parts[1].alias("order_id")]


def _aggregate_current_orders(
    wh_orders: DataFrame, *extra_aggregations: Column
) -> DataFrame:
    return (
        wh_orders.filter(is_current() & F.col("order_id").isNotNull())
        .groupBy(*ORDER)
        .agg(F.bool_or(is_true("is_test")).alias("is_test"), *extra_aggregations)
        .withColumn("node", _encode_order_node(F.col("order_id")))
    )
