"""Exact deduplication that avoids shuffling heavily duplicated texts.

A Misra-Gries summary finds candidate heavy-hitter digests. An exact count verifies them and selects
the id to keep for each. These ids are broadcast, so their duplicates are resolved map-side. Every
other digest has at most ``2 * n_rows / (counters + 1)`` rows and goes through a regular shuffle.

Texts are compared by SHA-256 digest. A null text is treated as an empty string.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    lower,
    sha2,
    struct,
    unhex,
)

from lakeprep.llm.documents import doc_id, text_or_empty
from lakeprep.operators.ordering import first_per_group
from lakeprep.operators.skew import HOT_KEY_ROWS
from lakeprep.scratch import materialize

# The broadcast table holds one row of under 100 bytes per counter.
FEWEST_COUNTERS, MOST_COUNTERS = 1_000, 500_000


def misra_gries(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Summarise a stream of ``digest`` values in at most ``counters`` rows with a ``weight``.

    Each weight underestimates the true count by at most ``n_rows / (counters + 1)``.
    """
    summary = []
    for batch in batches:
        weighted_batch = batch.append_column("weight", pa.repeat(1, batch.num_rows))
        tables = [
            pa.table(part.columns, ["digest", "weight"])
            for part in (*summary, weighted_batch)
        ]
        merged = pa.concat_tables(tables).group_by("digest", use_threads=False)
        merged = merged.aggregate([("weight", "sum")])
        weights = merged["weight_sum"].to_numpy()
        if len(weights) > counters:
            weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
        decremented = pa.table({"digest": merged["digest"], "weight": weights})
        summary = decremented.filter(weights > 0).to_batches()
    yield from summary


def find_heavy_hitters(digests: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the exact ``keep_id`` and ``group_size`` of at most ``counters`` duplicated digests.

    The result includes every digest with more than ``2 * n_rows / (counters + 1)`` rows. By default
    there are enough counters that no remaining digest is a hot key.
    """
    n_rows = digests.count()
    if counters is None:
        counters = min(max(2 * n_rows // HOT_KEY_ROWS, FEWEST_COUNTERS), MOST_COUNTERS)
    if not 0 < counters <= MOST_COUNTERS:
        raise ValueError(f"counters must be from 1 to {MOST_COUNTERS}")
    summaries = digests.select("digest").mapInArrow(
        lambda batches: misra_gries(batches, counters), "digest binary, weight bigint"
    )
    merged = summaries.groupBy("digest").agg(F.sum("weight").alias("weight"))
    # The weights sum to at most ``n_rows``, so at most ``counters`` digests pass this filter.
    candidates = merged.filter(col("weight") * (counters + 1) > n_rows).select("digest")
    exact_counts = (
        digests.join(broadcast(candidates), "digest")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )
    return materialize(exact_counts.filter(col("group_size") > 1))


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def find_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` per input row.

    The largest id in each group of identical texts is kept. Null ids rank last, so ``keep_id`` is
    null only if every id in the group is null. Identical rows each count towards ``group_size`` and
    get the same result, so ``kept`` is true for every copy of the retained row.
    """
    digests = materialize(docs.select(doc_id(), _text_digest()))
    heavy_hitters = broadcast(find_heavy_hitters(digests, counters))
    digest_window = Window.partitionBy("digest")
    infrequent_rows = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    resolved = digests.join(heavy_hitters, "digest").unionByName(infrequent_rows)
    return resolved.select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Deduplicate by text, preserving all columns.

    Keep the row that ``find_exact_duplicates`` marks as ``kept``, breaking ties arbitrarily.
    """
    heavy_hitters = find_heavy_hitters(
        materialize(docs.select(doc_id(), _text_digest())), counters
    )
    rows = docs.select(doc_id(), _text_digest(), struct("*").alias("row"))
    is_candidate = col("group_size").isNull() | col("doc_id").eqNullSafe(col("keep_id"))
    candidates = rows.join(broadcast(heavy_hitters), "digest", "left").filter(
        is_candidate
    )
    return first_per_group(candidates, ["digest"], [desc_nulls_last("doc_id")]).select(
        "row.*"
    )
