"""Graph algorithms on DataFrames with string node ids.

Both algorithms take O(log n) iterations. Each iteration is materialized to the shared directory,
which truncates lineage and limits recomputation after an executor loss to one iteration.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.frames import salted_join, union_by_name
from tallyspark.sinks.folder import materialize

# Bytes of edge data that a task buffers before contracting them as one chunk.
CHUNK_BYTES = 128 * 1024 * 1024


def resolve_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each node to its root using pointer jumping.

    Each row records that `node` reaches `target` in `depth` steps, and whether that `is_final`.
    Every non-final target must have its own row. Any other columns describe the target and are
    propagated with it. Rows that are still not final in the result lead into a cycle.
    """
    is_final = F.col("is_final")
    pointers = materialize(pointers)
    pending = pointers.filter(~is_final)
    # Only the initial targets are ever looked up, so the other final rows can stay out of the loop.
    targets = pending.select(F.col("target").alias("node")).distinct()
    final_targets = materialize(pointers.filter(is_final).join(targets, "node"))
    resolved = []

    previous_count = None
    pending_count = pending.count()
    # The pending node nearest to a root always resolves, so no progress means only cycles remain.
    while pending_count and pending_count != previous_count:
        advanced = materialize(
            _advance_pointers(pending, union_by_name(pending, final_targets, *resolved))
        )
        resolved.append(advanced.filter(is_final))
        pending = advanced.filter(~is_final)
        previous_count = pending_count
        pending_count = pending.count()
    return union_by_name(pointers.filter(is_final), *resolved, pending)


def connected_components(edges: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Label every node of the undirected edges `node -- other` with a member of its `component`.

    Each task contracts its partition's edges in bounded chunks and picks a leader for each local
    component. A node with different leaders in different chunks links those leaders, and these
    edges form the next, much smaller graph. Leaders are chosen by a hash that is reseeded in every
    iteration, so long paths shrink as fast as other shapes. No component has to fit in one task.

    The edges should be distinct. The result has a row per node for each chunk that contained it.
    """
    levels = []
    for seed in itertools.count():
        # Nodes that sort together tend to be linked, so range partitioning cuts fewer edges than hashing.
        local_components = materialize(
            edges.repartitionByRange("node", "other")
            .select(
                "node",
                "other",
                F.xxhash64("node", F.lit(seed)).alias("node_rank"),
                F.xxhash64("other", F.lit(seed)).alias("other_rank"),
            )
            .mapInArrow(
                _make_chunk_contractor(chunk_bytes),
                "node string, leader string, rank bigint",
            )
        )
        levels.append(
            local_components.select("node", F.col("leader").alias("component"))
        )
        boundary_nodes = materialize(
            local_components.groupBy("node").count().filter(F.col("count") > 1)
        )
        if boundary_nodes.isEmpty():
            break
        # The window holds one row for each chunk in which the node occurs.
        min_leader = F.min(F.struct("rank", "leader")).over(Window.partitionBy("node"))[
            "leader"
        ]
        leader_edges = (
            local_components.join(boundary_nodes, "node")
            .select(min_leader, "leader")
            .toDF("node", "other")
        )
        edges = leader_edges.filter(F.col("node") != F.col("other"))

    resolved = levels.pop()
    for labels in reversed(levels):
        label_mapping = resolved.distinct().toDF("component", "final")
        resolved = salted_join(labels, label_mapping, ["component"], "node").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return resolved


def _advance_pointers(pointers: DataFrame, lookup: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, redirecting each pending row to its target's target."""
    propagated_cols = [name for name in lookup.columns if name != "node"]
    next_hops = lookup.select(
        F.col("node").alias("target"), F.struct(*propagated_cols).alias("onward")
    )
    updates = {name: F.col("onward")[name] for name in propagated_cols}
    updates["depth"] = F.try_add("depth", "onward.depth")
    updated_cols = [updates[name].alias(name) for name in propagated_cols]
    return salted_join(pointers, next_hops, ["target"], "node").select(
        "node", *updated_cols
    )


def _make_chunk_contractor(
    chunk_bytes: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the `mapInArrow` closure. It is pickled by value, so executors need not import it."""

    def find_leaders(edges: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            edges["node"].chunks + edges["other"].chunks
        ).dictionary_encode()
        ids = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
        ranks[ids] = np.concatenate(
            [edges["node_rank"].to_numpy(), edges["other_rank"].to_numpy()]
        )

        # With nodes indexed in rank order, the smallest index in a component is its leader.
        by_rank = np.argsort(ranks)
        src, dst = np.argsort(by_rank)[ids].reshape(2, -1)
        leader = np.arange(len(ranks))
        while (src != dst).any():
            np.minimum.at(leader, np.maximum(src, dst), np.minimum(src, dst))
            while ((next_leader := leader[leader]) != leader).any():
                leader = next_leader
            src, dst = leader[src], leader[dst]
        nodes = endpoints.dictionary.take(by_rank)
        return pa.record_batch(
            {
                "node": nodes,
                "leader": nodes.take(leader),
                "rank": ranks[by_rank][leader],
            }
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, buffered_bytes = [], 0
        for batch in batches:
            chunk.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= chunk_bytes:
                yield find_leaders(pa.Table.from_batches(chunk))
                chunk, buffered_bytes = [], 0
        if chunk:
            yield find_leaders(pa.Table.from_batches(chunk))

    return contract_partition
