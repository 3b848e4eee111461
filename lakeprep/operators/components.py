"""Connected components by iterative graph contraction."""

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from lakeprep.operators.skew import salted_join
from lakeprep.scratch import materialize, release

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINKS_PER_CHUNK = 2_000_000


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node, numbered from 0, with the smallest node ID in its component."""
    labels = np.arange(num_nodes)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        src, dst = labels[src], labels[dst]
    return labels


def _find_chunk_leaders(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node in its component within one chunk of edges."""
    edges = pa.Table.from_batches(chunk)
    ranks = np.concatenate([edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()])
    nodes = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    _, first_indices, endpoints = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    nodes = nodes[first_indices]
    leader_indices = label_components(len(nodes), *endpoints.reshape(2, -1))
    return pa.record_batch({"node": nodes, "leader": nodes[leader_indices]})


def _find_local_leaders(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    """Find components per chunk without a shuffle. A node gets one leader per chunk it is in."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk.append(batch.slice(start, chunk_size))
                num_edges += chunk[-1].num_rows
                if num_edges >= chunk_size:
                    yield _find_chunk_leaders(chunk)
                    chunk, num_edges = [], 0
        if chunk:
            yield _find_chunk_leaders(chunk)

    ranked = edges.withColumns(
        {f"{endpoint}_rank": _rank(endpoint, seed) for endpoint in ("a", "b")}
    )
    return ranked.mapInArrow(process_partition, "node bigint, leader bigint")


def _rank(node_col: str, seed: int):
    """Return a seeded pseudorandom node rank. Hashes of a single long never collide."""
    return xxhash64(lit(seed), node_col)


def _remap_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace the IDs in ``node_col`` using ``mapping``, leaving unmapped IDs unchanged."""
    joined = salted_join(df, mapping.toDF(node_col, "_moved_to"), [node_col], "left")
    return joined.withColumn(node_col, coalesce("_moved_to", node_col)).select(
        *df.columns
    )


def connected_components(
    edges: DataFrame, chunk_size: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Return each ``node`` of the edges ``(a, b)`` with the ``leader`` of its component.

    Each iteration contracts every node into the lowest-ranked node that any task connected it to,
    then drops self-loops. Random ranks eliminate a constant fraction of the nodes per iteration
    on any graph, including long chains, so it takes O(log(nodes)) iterations. Contraction stops
    when the remaining edges fit into one chunk.
    """
    mappings, edges = [], materialize(edges)
    while (num_chunks := math.ceil(edges.count() / chunk_size)) > 1:
        local_leaders = materialize(
            _find_local_leaders(edges.coalesce(num_chunks), len(mappings), chunk_size)
        )
        best_leader = min_by("leader", _rank("leader", len(mappings)))
        mapping = materialize(
            local_leaders.groupBy("node").agg(best_leader.alias("leader"))
        )
        mappings.append(mapping)
        contracted = _remap_nodes(
            _remap_nodes(local_leaders.toDF("a", "b"), "a", mapping), "b", mapping
        )
        prev_edges = edges
        edges = materialize(contracted.filter(col("a") != col("b")).distinct())
        release(prev_edges, local_leaders)

    components = materialize(
        _find_local_leaders(edges.coalesce(1), len(mappings), chunk_size)
    )
    release(edges)
    for mapping in reversed(mappings):
        prev_components = components
        components = materialize(_remap_nodes(mapping, "leader", components))
        release(prev_components, mapping)
    return components


def group_by_shared_values(
    memberships: DataFrame, member_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Transitively group members that share a value of ``value_cols``.

    Returns one row per member with ``group_id``, the smallest member of its group. Members are
    linked to the smallest member with each value rather than pairwise, so a value shared by n
    members costs n edges. ``memberships`` is scanned several times and must not contain nulls.
    """
    min_member = F.min(member_col).alias("b")
    max_member = F.max(member_col).alias("_last")
    member_bounds = memberships.groupBy(*value_cols).agg(min_member, max_member)
    shared_values = member_bounds.filter(col("b") != col("_last")).drop("_last")
    edges = salted_join(memberships, shared_values, value_cols).select(
        col(member_col).alias("a"), "b"
    )
    components = connected_components(edges.filter(col("a") != col("b")).distinct())

    group_ids = components.groupBy("leader").agg(F.min("node").alias("group_id"))
    connected_members = salted_join(
        components.toDF(member_col, "leader"), group_ids, ["leader"]
    ).drop("leader")
    all_members = memberships.select(member_col, col(member_col).alias("group_id"))
    return (
        connected_members.unionByName(all_members)
        .groupBy(member_col)
        .agg(F.min("group_id").alias("group_id"))
    )
