"""Tests that compare the graph jobs with brute-force reference results."""

import random
from collections import defaultdict

import pytest

from tallyspark.operators import graph, lineage
from tallyspark.plans import sql
from tallyspark.session import session_settings
from tests.compare import create_duckdb_connection, sort_rows, collect_rows
from tests.made_up import stored

# Limit Arrow batches to a few edges so that even a small graph needs several iterations.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "8",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def compute_expected_components(nodes, edges) -> list[set]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    unvisited, components = set(nodes), []
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in adjacency[node]
            } - component
        unvisited -= component
        components.append(component)
    return components


def make_edge_case_graphs() -> dict[str, list[tuple[int, int]]]:
    rng = random.Random(3)
    shuffled = rng.sample(range(400), 400)
    return {
        "sorted path": [(node, node + 1) for node in range(400)],
        "shuffled path": list(zip(shuffled, shuffled[1:])),
        "hub": [(0, node) for node in range(400)],
        "sparse": sorted(
            {(rng.randrange(600), rng.randrange(600)) for _ in range(400)}
        ),
    }


@pytest.mark.parametrize("shape", make_edge_case_graphs())
def test_connected_components_are_merged_across_chunks(spark, shape):
    edges = [(f"{src:04}", f"{dst:04}") for src, dst in make_edge_case_graphs()[shape]]
    with session_settings(spark, SMALL_BATCH_CONF):
        edges_df = spark.createDataFrame(edges, "node string, other string")
        labels = collect_rows(graph.connected_components(edges_df, chunk_bytes=1))
    members = defaultdict(set)
    for node, component in labels:
        members[component].add(node)
    expected = compute_expected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(sorted, members.values())) == sorted(map(sorted, expected))


@pytest.mark.parametrize("source", ["sample", "hostile"])
def test_linked_order_groups_match_breadth_first_search(request, source):
    tables = request.getfixturevalue(source)

    def fetch_rows(columns, statement):
        query = f"SELECT {columns} FROM ({sql.build_statement(statement)}) WHERE order_id IS NOT NULL"
        return create_duckdb_connection(tables.folder).execute(query).fetchall()

    current_rows = fetch_rows(
        "client_id, order_id, ancestor_order_id, is_test", "current_warehouse_rows"
    )
    orders = {(tenant, order) for tenant, order, _, _ in current_rows}
    test_orders = {
        (tenant, order) for tenant, order, _, is_test in current_rows if is_test
    }
    edges = [
        ((t, order), (t, parent))
        for t, order, parent, _ in current_rows
        if parent and (t, parent) in orders
    ]
    edges += [
        ((tenant, order), (tenant, email, "address"))
        for tenant, order, email in fetch_rows(
            "client_id, order_id, email", "parsed_drops"
        )
        if email and (tenant, order) in orders
    ]
    expected = []
    for component in compute_expected_components(orders, edges):
        group = component & orders
        group_id, test_count = min(group)[1], len(group & test_orders)
        expected += [
            (*order, group_id, len(group), order in test_orders, test_count)
            for order in group
        ]

    groups_df = lineage.group_linked_orders(tables["wh_orders"], tables["order_drops"])
    assert collect_rows(groups_df) == sort_rows(expected)


def test_orders_sharing_a_missing_ancestor_are_not_linked(make_tables):
    tables = make_tables(
        wh_orders=[stored(order_id, ancestor_order_id="gone") for order_id in "ab"]
    )
    groups_df = lineage.group_linked_orders(tables["wh_orders"], tables["order_drops"])
    assert collect_rows(groups_df, "order_id", "group_id") == [("a", "a"), ("b", "b")]


def test_find_root_ancestors_resolves_long_chains_and_detects_cycles(make_tables):
    chain = [stored(f"c{i}", ancestor_order_id=f"c{i - 1}") for i in range(1, 1500)]
    cycle = [stored(f"r{i}", ancestor_order_id=f"r{(i + 1) % 700}") for i in range(700)]
    edge_cases = [
        stored("c0", ancestor_order_id="gone", is_test=True),
        stored("into the ring", ancestor_order_id="r5"),
        stored("itself", ancestor_order_id="itself"),
    ]
    roots_df = lineage.find_root_ancestors(
        make_tables(wh_orders=chain + cycle + edge_cases)["wh_orders"]
    )
    cyclic_order_ids = [row["order_id"] for row in cycle + edge_cases[1:]]
    assert collect_rows(roots_df.drop("client_id")) == sort_rows(
        [(f"c{depth}", "dangling", "c0", depth, True) for depth in range(1500)]
        + [(order_id, "cycle", None, None, None) for order_id in cyclic_order_ids]
    )
