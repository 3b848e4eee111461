import hashlib
from collections import Counter, defaultdict

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lakeprep.llm.exact_dedup import (
    find_exact_duplicates,
    drop_exact_duplicates,
    find_heavy_hitters,
    misra_gries,
)
from lakeprep.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.helpers import assert_rows_equal, to_tuples
from tests.llm.corpus import documents, make_edge_case_rows


def expected_groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, group in ids_by_text.items():
        keep_id = max((doc_id for doc_id in group if doc_id is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, keep_id, len(group), doc_id == keep_id, digest) for doc_id in group
        )


@given(
    st.lists(st.lists(st.binary(max_size=1), min_size=1), max_size=6), st.integers(1, 4)
)
def test_misra_gries_undercount_is_bounded(batches, counters):
    stream = [pa.record_batch({"digest": batch}) for batch in batches]
    rows = [
        row for summary in misra_gries(stream, counters) for row in summary.to_pylist()
    ]
    weights = {row["digest"]: row["weight"] for row in rows}
    exact_counts = Counter(digest for batch in batches for digest in batch)
    assert len(rows) <= counters
    for digest, count in exact_counts.items():
        assert (
            0 <= count - weights.get(digest, 0) <= exact_counts.total() / (counters + 1)
        )


def test_deduplicates_heavy_hitters_and_regular_groups_consistently(spark, many_tasks):
    rows = [(n, "hot" if n % 3 == 0 else f"text {n % 200}") for n in range(900)]
    docs = documents(spark, rows)
    digests = docs.select("doc_id", col("text").cast("binary").alias("digest"))
    heavy_hitters = to_tuples(find_heavy_hitters(digests, counters=6))
    assert len(heavy_hitters) <= 6 and (b"hot", 897, 300) in heavy_hitters

    expected = list(expected_groups(rows))
    assert_rows_equal(find_exact_duplicates(docs, counters=6), expected)
    assert_rows_equal(
        drop_exact_duplicates(docs, counters=6),
        [rows[row[0]] for row in expected if row[3]],
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    expected = list(expected_groups(make_edge_case_rows()))
    assert_rows_equal(find_exact_duplicates(odd_docs), expected)
    deduped = drop_exact_duplicates(odd_docs)
    assert deduped.columns == odd_docs.columns
    assert_rows_equal(
        deduped.select("doc_id"), [row[:1] for row in set(expected) if row[3]]
    )
    assert (
        find_exact_duplicates(no_docs).isEmpty()
        and drop_exact_duplicates(no_docs).isEmpty()
    )


def test_corpus_matches_sql(spark, data_dir, duck):
    assert_rows_equal(exact_duplicates(spark, data_dir), duck(EXACT_DUPLICATES_SQL))
