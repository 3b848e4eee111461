"""Finds every repeated substring of a given length, using suffix arrays over small shards.

A window is the substring of that length at one position. Equal windows are always assigned to the
same shard, which keeps the result exact across shards:

1. Each window's anchor is its minimizer, the lowest-ranked half-length substring inside it. Equal
   windows have equal anchors, so a window whose anchor occurs only once is unique.
2. The remaining windows are routed by anchor. An infrequent anchor is routed by the text block of
   one of its occurrences (its ``home``), so a copied passage is shuffled as a single piece.
3. Identical pieces are capped at two copies. Each shard's suffix array and LCP array then identify
   repeated windows by comparing bytes; hashes are only used for routing.
4. A route that exceeds the shard size is split again, with each window as its own anchor.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from lakeprep.functions.expressions import let
from lakeprep.llm.arrays import (
    GOLDEN_RATIO,
    LOW_BYTES,
    sliding_uint64,
    flatten_bytes,
    hash_spans,
    find_run_offsets,
    sorted_distinct,
    find_true_runs,
)
from lakeprep.llm.documents import doc_id, row_key, text_or_empty
from lakeprep.llm.suffix_array import flag_repeated_windows
from lakeprep.operators.skew import salted_join
from lakeprep.scratch import materialize, release, scratch_scope

SHARD_BYTES = 1 << 20

# Average shard utilization. Leaves headroom for large routes and suits the CPU cache.
_FILL_FACTOR = 0.4
_WINDOWS_PER_BATCH = 1 << 16
_STRETCH_BITS = 13
_OCCURRENCE_THRESHOLD = 48


def _find_minimizers(data: np.ndarray, length: int, anchor_bytes: int) -> np.ndarray:
    """Return the start of each window's lowest-ranked anchor, taking the leftmost on ties."""
    n_positions = len(data) - anchor_bytes + 1
    n_candidates = length - anchor_bytes + 1
    ranks = sliding_uint64(data)[:n_positions] & LOW_BYTES[min(anchor_bytes, 8)]
    ranks *= GOLDEN_RATIO
    ranks &= ~LOW_BYTES[4]
    ranks |= np.arange(n_positions, dtype=np.uint64)
    covered = 1
    while step := min(covered, n_candidates - covered):
        ranks = np.minimum(ranks[:-step], ranks[step:])
        covered = covered + step
    return ranks.astype(np.uint32)


def _iter_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield runs of windows sharing an anchor: text index, start, stop, hash and occurrences."""
    text_bounds = sorted_distinct(np.append(offsets, offsets - length + 1))
    for base in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        batch = data[base : base + _WINDOWS_PER_BATCH + length - 1]
        minimizers = _find_minimizers(batch, length, anchor_bytes)
        bounds_in_batch = text_bounds[
            slice(*text_bounds.searchsorted([base, base + len(minimizers)]))
        ]
        splits = sorted_distinct(
            np.append(find_run_offsets(minimizers) + base, bounds_in_batch)
        )
        text_idx = offsets.searchsorted(splits[:-1], "right") - 1
        in_bounds = splits[:-1] + length <= offsets[text_idx + 1]
        text_idx, start, stop = (
            text_idx[in_bounds],
            splits[:-1][in_bounds],
            splits[1:][in_bounds],
        )
        anchor_starts = minimizers[start - base].astype(np.int64)
        hashes = hash_spans(
            batch, anchor_starts, np.full(len(anchor_starts), anchor_bytes)
        ).view(np.int64)
        start, stop = start - offsets[text_idx], stop - offsets[text_idx]

        # Periodic text repeats the same anchor every few bytes, so merge those runs.
        change_points = [
            find_run_offsets(values) for values in (hashes, text_idx, start // length)
        ]
        group_offsets = sorted_distinct(np.concatenate(change_points))
        first = group_offsets[:-1]
        last = group_offsets[1:] - 1
        yield text_idx[first], start[first], stop[last], hashes[first], np.diff(
            group_offsets
        )


def _extract_anchors(texts: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    def extract_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if runs := list(
                _iter_anchor_runs(*flatten_bytes(batch["data"]), length, anchor_bytes)
            ):
                text_idx, *columns = map(np.concatenate, zip(*runs))
                names = ["key", "start", "stop", "anchor", "occurrences"]
                yield pa.record_batch([batch["key"].take(text_idx), *columns], names)

    run_schema = "start bigint, stop bigint, anchor bigint, occurrences bigint"
    return texts.mapInArrow(
        extract_runs, f"key {dict(texts.dtypes)['key']}, {run_schema}"
    )


def _merge_spans(spans: DataFrame, *group_cols: str) -> DataFrame:
    """Return sorted ``spans`` per ``key``, merging those that touch or overlap within a group."""
    window_spec = Window.partitionBy("key", *group_cols).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.repartition("key")
        .withColumn("after_gap", col("start") > prev_max_stop)
        .withColumn("gaps", count_if("after_gap").over(window_spec))
        .groupBy("key", *group_cols, "gaps")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("start", "stop", *group_cols))).alias(
                "spans"
            )
        )
    )


def _pieces(texts: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    """Return the pieces of text that may contain repeats: ``key, offset, route, data, piece``."""
    runs = materialize(_extract_anchors(texts, length, anchor_bytes))
    block_hash = xxhash64("key", shiftright("start", _STRETCH_BITS))
    is_infrequent = col("occurrences") <= _OCCURRENCE_THRESHOLD
    repeated_anchors = materialize(
        runs.groupBy("anchor")
        .agg(F.sum("occurrences").alias("occurrences"), F.min(block_hash).alias("home"))
        .filter(col("occurrences") > 1)
        .select("anchor", when(is_infrequent, col("home")).alias("home"))
    )
    routed_runs = salted_join(runs, repeated_anchors, ["anchor"]).select(
        "key",
        "start",
        "stop",
        coalesce("home", "anchor").alias("route"),
        when(col("home").isNull(), col("start")).alias("alone"),
    )
    candidate_spans = materialize(_merge_spans(routed_runs, "route", "alone"))
    release(runs, repeated_anchors)

    def extract_piece(data: Column, span: Column) -> Column:
        piece = data.substr(span.start + 1, span.stop - span.start + length - 1)
        return struct(
            span.start.alias("offset"), span.route.alias("route"), piece.alias("data")
        )

    pieces_expr = let(
        col("data"),
        lambda data: transform("spans", lambda span: extract_piece(data, span)),
    )
    pieces = texts.join(candidate_spans, "key").select("key", inline(pieces_expr))
    return materialize(pieces.withColumn("piece", unhex(sha2("data", 256))))


def _search_shards(distinct: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Shard the distinct pieces and return their repeated windows as ``key, start, stop``."""

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.take(np.repeat(np.arange(len(shard)), shard["copies"].to_numpy()))
        data, offsets = flatten_bytes(shard["data"].combine_chunks())
        starts, counts = find_true_runs(flag_repeated_windows(data, offsets, length))
        piece_idx = offsets.searchsorted(starts, "right") - 1
        starts = starts - offsets[piece_idx]
        repeats = pa.table(
            [shard["key"].take(piece_idx), starts, starts + counts], output_cols
        )
        return repeats.group_by(output_cols, use_threads=False).aggregate([])

    output_cols = ["key", "start", "stop"]
    n_shards = math.ceil(
        (distinct.agg(F.sum("bytes")).first()[0] or 1) / (_FILL_FACTOR * shard_bytes)
    )
    sharded = distinct.withColumn("shard", pmod("route", lit(n_shards)))
    return sharded.groupBy("shard").applyInArrow(
        search_shard, "key binary, start bigint, stop bigint"
    )


def _find_repeated_ranges(
    texts: DataFrame, length: int, anchor_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return ranges ``key, start, stop`` where repeated windows begin in ``(key, data)`` texts."""
    pieces = _pieces(texts, length, anchor_bytes)
    distinct = materialize(
        pieces.groupBy(col("piece").alias("key"), "route", "data")
        .agg(least(count("*"), lit(2)).alias("copies"))
        .withColumn("bytes", F.length("data") * col("copies"))
    )
    route_sizes = distinct.groupBy("route").agg(F.sum("bytes").alias("load"))
    skewed_routes = materialize(
        route_sizes.filter(col("load") > shard_bytes).select("route")
    )

    # No further split is needed for full-length anchors: each has one distinct piece, and a
    # ``home`` route is bounded by its text block.
    if anchor_bytes == length or skewed_routes.isEmpty():
        repeats = _search_shards(distinct, length, shard_bytes)
    else:
        unskewed_pieces = salted_join(distinct, skewed_routes, ["route"], "left_anti")
        skewed_pieces = materialize(
            salted_join(distinct, skewed_routes, ["route"], "left_semi")
            .select("key", explode(array_repeat("data", col("copies").cast("int"))))
            .toDF("key", "data")
            .repartition("key")
        )
        repeats = _find_repeated_ranges(skewed_pieces, length, length, shard_bytes)
        repeats = repeats.union(_search_shards(unskewed_pieces, length, shard_bytes))

    repeats = materialize(repeats).withColumnRenamed("key", "piece")
    repeats_with_offsets = salted_join(
        pieces.select("key", "offset", "piece"), repeats, ["piece"]
    )
    absolute_bounds = [
        (col("offset") + col(bound)).alias(bound) for bound in ("start", "stop")
    ]
    return repeats_with_offsets.select("key", *absolute_bounds)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the sorted spans.

    The remaining parts are concatenated as strings, which Spark does not decode.
    """
    starts = array_prepend(spans.stop, lit(0).cast("bigint"))
    stops = array_append(spans.start, F.length(data).cast("bigint"))
    parts = zip_with(
        starts,
        stops,
        lambda start, stop: data.substr(start + 1, stop - start).cast("string"),
    )
    return array_join(parts, "").cast("binary")


def remove_repeated_substrings(
    docs: DataFrame, length: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    Returns one row per input row: ``doc_id, n_bytes, removed_spans, kept_bytes, kept_text``. Spans
    are maximal ``(start, stop)`` ranges of UTF-8 bytes. All occurrences are removed, including
    overlapping ones and repeats within a document. Substrings never cross document boundaries.
    In ``kept_text``, partially removed characters become U+FFFD. Ids do not affect matching:
    duplicate rows count as repeats of each other, and null ids are passed through. Texts shorter
    than ``length`` are unchanged.
    """
    if length < 2:
        raise ValueError("repeated strings must be at least two bytes long")
    texts = docs.select(
        doc_id(), row_key(), text_or_empty().cast("binary").alias("data")
    )
    with scratch_scope() as keep:
        start_ranges = _find_repeated_ranges(
            texts.drop("doc_id"), length, length // 2, shard_bytes
        )
        removed_spans = keep(
            _merge_spans(start_ranges.withColumn("stop", col("stop") + length - 1))
        )

    spans = col("spans")
    remaining_bytes = let(col("data"), lambda data: _remove_spans(data, spans))
    return (
        texts.join(removed_spans, "key", "left")
        .select(
            "doc_id",
            F.length("data").cast("bigint").alias("n_bytes"),
            coalesce(spans, array()).alias("removed_spans"),
            when(spans.isNull(), col("data"))
            .otherwise(remaining_bytes)
            .alias("kept_bytes"),
        )
        .withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))
    )
