import hashlib
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeprep.llm import substring_dedup
from lakeprep.llm.queries import repeated_substring_stats
from lakeprep.llm.substring_dedup import remove_repeated_substrings
from lakeprep.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.helpers import assert_rows_equal, read_source_rows
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)

REPETITIVE_BYTE_CHUNKS = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"\0", b"\xff", b"ab" * 10]), max_size=40
)


def expected_cuts(rows, length):
    """Yield the expected deduplication result per document by counting every byte window in the corpus."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[start : start + length] for t in texts for start in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"x" * length
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


@settings(max_examples=300, deadline=None)
@given(REPETITIVE_BYTE_CHUNKS.map(b"".join) | st.binary())
def test_suffix_array_and_lcp_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda n: text[n:])
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in pairwise([len(text), *expected])
    ]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


@pytest.mark.parametrize("length", [9, 40])
def test_finds_repeated_substrings_across_shards(spark, dice, many_tasks, length):
    originals = [generate_text(dice, dice.randint(1, 120)) for _ in range(60)]
    copies = [
        apply_random_edits(dice, text, num_edits)
        for text in originals[:20]
        for num_edits in (0, 2)
    ]
    intra_doc_repeats = [f"{text} and {text}" for text in originals[20:25]]
    rows = list(
        enumerate(
            [*originals[:20], *originals[25:], *copies, *intra_doc_repeats, "ab" * 300]
        )
    )
    result_df = remove_repeated_substrings(
        documents(spark, rows), length, shard_bytes=8_000
    )
    assert_rows_equal(result_df.drop("kept_text"), expected_cuts(rows, length))


def test_ignores_partial_windows_and_windows_spanning_documents(spark):
    texts = ["0123456789", "<0123456789>", "abcdefghi", "abcdefghi", "k" * 10, "z" * 11]
    rows = list(enumerate([*texts, "ABCDEFGHIé", "ABCDEFGHIè"]))
    result_df = remove_repeated_substrings(documents(spark, rows), 10).select(
        "doc_id", "kept_text"
    )
    assert_rows_equal(
        result_df,
        enumerate(["", "<>", "abcdefghi", "abcdefghi", "k" * 10, "", "�", "�"]),
    )


def test_frequent_passage_in_distinct_contexts_is_split_across_shards(
    spark, dice, monkeypatch
):
    passage = generate_text(dice, 9)[:38]
    max_route_sizes = []
    original_search = substring_dedup._search_shards

    def search_spy(distinct_df, *args):
        route_sizes = distinct_df.groupBy("route").sum("bytes").collect()
        max_route_sizes.append(max((size for _, size in route_sizes), default=0))
        return original_search(distinct_df, *args)

    monkeypatch.setattr(substring_dedup, "_search_shards", search_spy)
    rows = [
        (n, generate_text(dice, 8) + passage + generate_text(dice, 8))
        for n in range(1_500)
    ]
    result_df = remove_repeated_substrings(
        documents(spark, rows), 40, shard_bytes=8_000
    )
    assert_rows_equal(result_df.drop("kept_text"), expected_cuts(rows, 40))
    assert len(max_route_sizes) == 2 and max(max_route_sizes) <= 8_000


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    result_df = remove_repeated_substrings(odd_docs, 50)
    assert_rows_equal(
        result_df.drop("kept_text"), expected_cuts(make_edge_case_rows(), 50)
    )
    assert remove_repeated_substrings(no_docs).collect() == []


def test_corpus_stats_match_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_source_rows(data_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in expected_cuts(rows, 200)
    ]
    assert_rows_equal(repeated_substring_stats(spark, data_dir), expected)
