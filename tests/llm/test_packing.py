from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakeprep.llm.packing import compute_bucket_bounds, plan_batches
from lakeprep.llm.queries import token_counts, training_batches
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpus import with_clashing_columns

SCHEMA = "doc_id bigint, n_tokens bigint"


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), max_size=10),
    st.integers(1, 5),
)
def test_bucket_bounds_minimize_padding(histogram, buckets):
    def count_padded_tokens(bounds):
        return sum(
            n * min(b for b in bounds if b >= length) for length, n in histogram.items()
        )

    lengths = sorted(histogram)
    counts = [histogram[length] for length in lengths]
    bounds = compute_bucket_bounds(
        np.array(lengths, int), np.array(counts, int), buckets
    )
    candidates = (
        splits for size in range(buckets) for splits in combinations(lengths[:-1], size)
    )
    assert len(bounds) <= buckets
    assert count_padded_tokens(bounds) == min(
        count_padded_tokens([*splits, *lengths[-1:]]) for splits in candidates
    )


def test_batches_preserve_all_tokens_within_budget(spark, dice, many_tasks):
    rows = [(n, 40 if n % 3 == 0 else dice.randint(1, 350)) for n in range(900)]
    counts_df = create_df(spark, rows, SCHEMA)
    plan = plan_batches(
        counts_df.repartition(5), max_length=100, buckets=4, batch_tokens=1_000
    )

    batches = defaultdict(list)
    tokens_by_doc = Counter()
    for piece in plan.collect():
        assert (
            piece.token_start == 100 * piece.piece
            and piece.n_tokens <= piece.padded_length
        )
        batches[piece.batch_id].append(piece)
        tokens_by_doc[piece.doc_id] += piece.n_tokens
    assert tokens_by_doc == dict(rows) and sorted(batches) == list(range(len(batches)))

    partial_batch_widths = []
    for pieces in batches.values():
        (width,) = {piece.padded_length for piece in pieces}
        assert sorted(piece.slot for piece in pieces) == list(range(len(pieces)))
        assert len(pieces) * width <= 1_000
        partial_batch_widths += [width] * (len(pieces) < 1_000 // width)
    assert len(partial_batch_widths) == len(set(partial_batch_widths))
    assert_rows_equal(
        plan_batches(counts_df, max_length=100, buckets=4, batch_tokens=1_000), plan
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, 0), (3, -4), (None, 5), (4, 5), (4, 5)]
    counts_df = with_clashing_columns(create_df(spark, rows, "doc_id bigint, size int"))
    plan = plan_batches(
        counts_df.withColumn("n_tokens", col("size")), batch_tokens=2_048
    )
    unbatched_rows = [(doc_id, 0, 0, 0, None, None, None) for doc_id in (1, 2, 3)]
    batched_rows = [(doc_id, 0, 0, 5, 0, 5, 0) for doc_id in (None, 4, 4)]
    assert_rows_equal(plan.drop("slot"), unbatched_rows + batched_rows)
    assert_rows_equal(plan.select("slot").dropna(), [(0,), (1,), (2,)])
    assert plan_batches(create_df(spark, [], SCHEMA)).collect() == []


def test_corpus_preserves_all_tokens_with_low_padding_overhead(spark, data_dir):
    plan = training_batches(spark, data_dir)
    counts_df = token_counts(spark, data_dir).select("doc_id", "n_tokens")
    assert_rows_equal(plan.groupBy("doc_id").sum("n_tokens"), counts_df)
    assert plan.agg(F.sum("padded_length") / F.sum("n_tokens")).first()[0] < 1.1
