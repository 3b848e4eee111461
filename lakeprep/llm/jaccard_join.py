"""An exact Jaccard self-join on word shingles, using dual traversal of signature trees.

Documents with the same shingle count and the same shared shingles are equivalent for the join, so
they are collapsed into one weighted node. This covers exact duplicates and near duplicates that
differ only in words unique to them. Nodes are blocked on their rarest shingles. Large blocks are
split into tiles, and each task joins the trees of two tiles and emits link counts and a spanning
forest, never the pairs themselves.

Counting links in a large group of distinct near duplicates requires joining every pair of its
tiles. When only the components are needed, neighbouring tiles are joined first, and nodes connected
by that pass are not compared with each other.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lakeprep.llm.arrays import unpack_segments, lengths_to_segment_ids
from lakeprep.llm.documents import to_keyed_rows
from lakeprep.llm.shingles import CHUNK_BYTES, find_shared_shingles
from lakeprep.llm.signature_tree import (
    SignatureTree,
    build_bitmaps,
    common_bits,
    find_similar_pairs,
    tree_height,
)
from lakeprep.operators.components import connected_components, label_components
from lakeprep.operators.ordering import first_per_group
from lakeprep.operators.skew import salted_join
from lakeprep.scratch import materialize, scratch_scope

TILE_NODES = 768

# A node with more shared shingles than this counts as multiple nodes when sizing tiles.
_SHINGLES_PER_NODE = 256
_MIN_TILE_NODES = 32
_PAIRS_PER_TASK = 8

_NODE_COLUMNS = ("node", "weight", "n_shingles", "shared", "blocks")


def _join_tiles(
    block: int, is_self_join: bool, nodes: pa.Table, threshold: Fraction
) -> pa.Table:
    """Return each linked node's component ``root`` and ``n_links`` within this tile pair."""
    shingles, offsets = unpack_segments(nodes["shared"])
    bitmaps = build_bitmaps(
        shingles, lengths_to_segment_ids(np.diff(offsets)), len(nodes)
    )
    sizes = nodes["n_shingles"].to_numpy()
    height = tree_height(len(nodes))
    is_left = nodes["is_left"].to_numpy()
    left = SignatureTree(bitmaps, sizes, np.flatnonzero(is_left), height)
    right = (
        left
        if is_self_join
        else SignatureTree(bitmaps, sizes, np.flatnonzero(~is_left), height)
    )
    a, b = find_similar_pairs(left, right, threshold)

    # Count a pair that shares several blocks only in the first of them.
    blocks = pc.list_flatten(nodes["blocks"]).to_numpy()
    node_indices = lengths_to_segment_ids(
        pc.list_value_length(nodes["blocks"]).to_numpy()
    )
    earlier_blocks = build_bitmaps(
        blocks[blocks < block], node_indices[blocks < block], len(nodes)
    )
    is_first_shared_block = common_bits(earlier_blocks, earlier_blocks, a, b) == 0
    a = a[is_first_shared_block]
    b = b[is_first_shared_block]

    ids = nodes["node"].to_numpy()
    weights = nodes["weight"].to_numpy()
    n_links = np.bincount(a, weights[b], len(ids)) + np.bincount(
        b, weights[a], len(ids)
    )
    roots = ids[label_components(len(ids), a, b)]
    result = pa.table({"node": ids, "root": roots, "n_links": n_links.astype(np.int64)})
    return result.filter(n_links > 0)


def _tile_counts(members: DataFrame, tile_nodes: int) -> DataFrame:
    """Compute the ``open_tiles`` and ``settled_tiles`` counts of each block with pairs to compare.

    Tiles are smaller than the size limit requires only when a block holds a large fraction of all
    members, so that its tile pairs are distributed over the same fraction of tasks.
    """
    node_size = greatest(col("n_shared") / _SHINGLES_PER_NODE, lit(1))
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs_per_member = _PAIRS_PER_TASK * n_partitions / max(members.count(), 1)

    def count_tiles(condition: Column) -> Column:
        n_members = count_if(condition)
        tiles_for_size = F.sum(when(condition, node_size)) / tile_nodes
        tiles_for_parallelism = least(
            sqrt(2 * pairs_per_member * n_members), n_members / _MIN_TILE_NODES
        )
        return least(ceil(greatest(tiles_for_size, tiles_for_parallelism)), n_members)

    block_counts = members.groupBy("block").agg(
        count("*").alias("members"),
        count_tiles(~col("is_settled")).alias("open_tiles"),
        count_tiles(col("is_settled")).alias("settled_tiles"),
    )
    return materialize(block_counts.filter("members > 1 AND open_tiles > 0"))


def _find_tile_links(
    members: DataFrame,
    tile_counts: DataFrame,
    threshold: Fraction,
    neighbours_only: bool = False,
) -> DataFrame:
    """Join each open tile with every tile in its block.

    With ``neighbours_only``, join it only with itself and the next tile.
    """
    own_tile = col("own")
    n_open = col("open_tiles")
    n_settled = col("settled_tiles")
    first_tile = lit(0)
    last_tile = n_open - 1 + when(own_tile < n_open, n_settled).otherwise(0)
    if neighbours_only:
        first_tile = greatest(first_tile, own_tile - 1)
        last_tile = least(last_tile, own_tile + 1)
    node_hash = xxhash64("node")
    settled_tile = when(col("is_settled"), n_open + pmod(node_hash, n_settled))
    paired = (
        salted_join(members, tile_counts, ["block"], rows_per_share=16 * TILE_NODES)
        .withColumn("own", settled_tile.otherwise(pmod(node_hash, n_open)))
        .withColumn("other", explode(sequence(first_tile, last_tile)))
        .select(
            *_NODE_COLUMNS,
            "block",
            least(own_tile, "other").alias("low"),
            greatest(own_tile, "other").alias("high"),
            (own_tile <= col("other")).alias("is_left"),
        )
    )

    def join_tile_pair(key: tuple[pa.Scalar, ...], tile_pair: pa.Table) -> pa.Table:
        block, low, high = (part.as_py() for part in key)
        return _join_tiles(block, low == high, tile_pair, threshold)

    tile_pairs = paired.groupBy("block", "low", "high")
    return materialize(
        tile_pairs.applyInArrow(
            join_tile_pair, "node bigint, root bigint, n_links bigint"
        )
    )


def _find_component_leaders(links: DataFrame) -> DataFrame:
    return connected_components(
        links.filter("node != root").select("node", "root").toDF("a", "b")
    )


def _find_links(
    nodes: DataFrame, threshold: Fraction, tile_nodes: int, count_all: bool
) -> DataFrame:
    """Find enough links to determine the connected components, or all links if ``count_all``."""
    members = nodes.select(*_NODE_COLUMNS, "n_shared", explode("blocks").alias("block"))
    members = members.withColumn("is_settled", lit(False))
    tile_counts = _tile_counts(members, tile_nodes)
    links = _find_tile_links(
        members, tile_counts, threshold, neighbours_only=not count_all
    )
    pending_blocks = tile_counts.filter(col("open_tiles") > 2).select("block")
    if count_all or pending_blocks.isEmpty():
        return links

    pending_members = salted_join(members, pending_blocks, ["block"]).join(
        _find_component_leaders(links), "node", "left"
    )
    pending_members = materialize(
        pending_members.withColumn("leader", coalesce("leader", "node"))
    )
    component_sizes = pending_members.groupBy("block", "leader").count()
    largest_components = component_sizes.groupBy("block").agg(
        F.max(struct("count", "leader"))["leader"].alias("main")
    )
    members = salted_join(pending_members, materialize(largest_components), ["block"])
    members = members.withColumn("is_settled", col("leader") == col("main"))
    return links.union(
        _find_tile_links(members, _tile_counts(members, tile_nodes), threshold)
    )


def _assign_components(
    docs: DataFrame,
    words: int,
    similarity: float,
    chunk_bytes: int,
    tile_nodes: int,
    count_all: bool,
) -> DataFrame:
    """Assign each row to a component, including its ``key`` and the component's ``first_key``."""
    if words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingles need a word, and the similarity must be above 0 and at most 1"
        )
    threshold = Fraction(similarity).limit_denominator()
    shingled_docs = materialize(
        find_shared_shingles(docs, words, threshold, chunk_bytes)
    )
    candidates = shingled_docs.filter(col("profile").isNotNull())
    nodes = materialize(
        candidates.groupBy("profile")
        .agg(
            count("*").alias("weight"),
            F.min("doc_id").alias("component_id"),
            F.min("key").alias("first_key"),
            *(
                any_value(name).alias(name)
                for name in ("n_shingles", "shared", "blocks")
            ),
        )
        .withColumn("n_shared", shiftright(length("shared"), 3).cast("bigint"))
        .withColumn("node", monotonically_increasing_id())
    )
    links = _find_links(nodes, threshold, tile_nodes, count_all)

    intersection_size = col("n_shared")
    union_size = 2 * col("n_shingles") - col("n_shared")
    has_internal_links = (
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    )
    n_internal_links = when(has_internal_links, col("weight") - 1).otherwise(0)
    linked_nodes = materialize(
        nodes.join(
            links.groupBy("node").agg(F.sum("n_links").alias("outside")), "node", "left"
        )
        .join(_find_component_leaders(links), "node", "left")
        .select(
            "profile",
            "component_id",
            "first_key",
            coalesce("leader", "node").alias("leader"),
            (zeroifnull("outside") + n_internal_links).alias("n_links"),
        )
        .filter(col("n_links") > 0)
    )
    min_exprs = [F.min(name).alias(name) for name in ("component_id", "first_key")]
    components = linked_nodes.groupBy("leader").agg(*min_exprs)
    profile_components = salted_join(
        linked_nodes.drop("component_id", "first_key"), components, ["leader"]
    )

    doc_columns = ["doc_id", "key", "n_shingles", "profile"]
    singletons = shingled_docs.filter(col("profile").isNull()).select(*doc_columns)
    return (
        salted_join(
            candidates.select(*doc_columns), profile_components, ["profile"], "left"
        )
        .unionByName(singletons, allowMissingColumns=True)
        .select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id").alias("component_id"),
            zeroifnull("n_links").alias("n_links"),
            "key",
            coalesce("first_key", "key").alias("first_key"),
        )
    )


def find_jaccard_components(
    docs: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    chunk_bytes: int = CHUNK_BYTES,
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` per input row.

    Text is split on ASCII whitespace, with A to Z lowercased. Each row is represented by its
    distinct shingles of ``words`` words, compared by a 54-bit hash. A shorter text is one shingle,
    and a text with no words has no shingles or links. Two rows are linked if their Jaccard
    similarity is greater than or equal to ``similarity``. ``component_id`` is the smallest id in
    the connected component, or null if all its ids are null. Links depend only on the text, so
    duplicate rows link to each other.
    """
    with scratch_scope() as keep:
        assignments = _assign_components(
            docs, words, similarity, chunk_bytes, tile_nodes, count_all=True
        )
        return keep(assignments.drop("key", "first_key"))


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    chunk_bytes: int = CHUNK_BYTES,
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each ``find_jaccard_components`` component.

    All columns are preserved. Texts with no words are never treated as near duplicates. Rows with
    the same id and text are deduplicated to one.
    """
    with scratch_scope() as keep:
        assignments = _assign_components(
            docs, words, similarity, chunk_bytes, tile_nodes, count_all=False
        )
        duplicate_keys = keep(
            assignments.filter(col("key") != col("first_key")).select("key")
        )
    retained_rows = to_keyed_rows(docs).join(duplicate_keys, "key", "left_anti")
    return first_per_group(retained_rows, ["key"], ["key"]).select("row.*")
