"""Plans training batches within a token budget, using length buckets that minimise padding."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    col,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    xxhash64,
)

from lakeprep.llm.arrays import lengths_to_offsets
from lakeprep.llm.documents import doc_id
from lakeprep.operators.ordering import with_row_numbers
from lakeprep.scratch import materialize


def compute_bucket_bounds(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> np.ndarray:
    """Return the upper bounds of at most ``buckets`` buckets that minimise total padding.

    ``lengths`` and ``counts`` form a histogram, which must be sorted by ascending length.

    Uses dynamic programming: ``cost[j]`` is the minimum padded size of the ``j`` shortest lengths
    with the buckets used so far. The optimal start of the last bucket is non-decreasing in ``j``,
    so each layer is solved by divide and conquer in ``O(n log n)``.
    """
    n_lengths = len(lengths)
    cum_counts = lengths_to_offsets(counts)
    if n_lengths <= buckets:
        return lengths
    cost = np.append(0, lengths * cum_counts[1:])
    backpointers = []
    for buckets_used in range(1, buckets):
        prev_cost = cost
        cost = cost.copy()
        best_start = np.zeros(n_lengths + 1, np.int64)
        stack = [(buckets_used + 1, n_lengths, buckets_used, n_lengths - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                starts = slice(min_start, min(max_start, end - 1) + 1)
                totals = prev_cost[starts] + lengths[end - 1] * (
                    cum_counts[end] - cum_counts[starts]
                )
                start = best_start[end] = min_start + int(totals.argmin())
                cost[end] = totals[start - min_start]
                stack += [
                    (low, end - 1, min_start, start),
                    (end + 1, high, start, max_start),
                ]
        backpointers.append(best_start)

    ends = [n_lengths]
    for best_start in reversed(backpointers):
        ends.append(best_start[ends[-1]])
    return lengths[np.array(ends[::-1]) - 1]


def _split_into_sequences(docs: DataFrame, max_length: int) -> DataFrame:
    last_token = greatest(col("total") - 1, lit(0))
    starts = sequence(lit(0).cast("bigint"), last_token, lit(max_length))
    sequences = docs.select("*", posexplode(starts).alias("piece", "token_start"))
    length = least(col("total") - col("token_start"), lit(max_length))
    return sequences.select("doc_id", "piece", "token_start", length.alias("n_tokens"))


def _lookup_by_bucket(values: np.ndarray) -> Column:
    return get(lit(values.tolist()).cast("array<bigint>"), "bucket")


def plan_batches(
    token_counts: DataFrame,
    max_length: int = 2_048,
    buckets: int = 16,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """Assign every token to a batch, given each document's ``doc_id`` and ``n_tokens``.

    A document longer than ``max_length`` is split into sequences, never truncated. Returns one row
    per sequence: ``doc_id, piece, token_start, n_tokens, bucket, padded_length, batch_id, slot``.
    A batch holds sequences from one bucket, totalling at most ``batch_tokens`` after padding, and
    only a bucket's last batch can be partial. Sequences are assigned in order of a hash of their
    id, regardless of input partitioning. Duplicate rows and null ids get no special treatment. A
    document with a null or non-positive count gets one zero-token row, with nulls in the last four
    columns.

    Only the length histogram, of at most ``max_length`` rows, is collected to the driver.
    """
    if not (buckets > 0 and 0 < max_length <= batch_tokens):
        raise ValueError(
            "there must be a bucket, and a batch must hold the longest sequence"
        )
    total_tokens = greatest(col("n_tokens").cast("bigint"), lit(0)).alias("total")
    sequences = _split_into_sequences(
        materialize(token_counts.select(doc_id(), total_tokens)), max_length
    )
    non_empty_df = sequences.filter(col("n_tokens") > 0)

    histogram = sorted(non_empty_df.groupBy("n_tokens").count().collect())
    lengths, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    bounds = compute_bucket_bounds(lengths, counts, buckets)
    rank_offsets = lengths_to_offsets(counts)[
        np.searchsorted(lengths, np.append(0, bounds), "right")
    ]
    batch_sizes = batch_tokens // bounds
    batch_offsets = lengths_to_offsets(-(-np.diff(rank_offsets) // batch_sizes))

    bounds_col = lit(bounds.tolist()).cast("array<bigint>")
    bucket = array_size(F.filter(bounds_col, lambda bound: bound < col("n_tokens")))
    sort_keys = ["bucket", xxhash64("doc_id", "piece"), "doc_id", "piece", "n_tokens"]
    ranked_df = with_row_numbers(
        non_empty_df.withColumn("bucket", bucket), "rank", sort_keys, start=0
    )
    rank = col("rank") - _lookup_by_bucket(rank_offsets)
    batch_size = _lookup_by_bucket(batch_sizes)
    batched_df = ranked_df.select(
        *sequences.columns,
        "bucket",
        _lookup_by_bucket(bounds).alias("padded_length"),
        (
            _lookup_by_bucket(batch_offsets) + call_function("div", rank, batch_size)
        ).alias("batch_id"),
        (rank % batch_size).alias("slot"),
    )
    return batched_df.unionByName(
        sequences.filter(col("n_tokens") == 0), allowMissingColumns=True
    )
