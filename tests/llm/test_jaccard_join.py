from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeprep.llm import jaccard_join, shingles, signature_tree
from lakeprep.llm.arrays import unpack_segments, lengths_to_segment_ids
from lakeprep.llm.jaccard_join import drop_near_duplicates, find_jaccard_components
from lakeprep.llm.queries import similar_documents
from lakeprep.llm.signature_tree import (
    SignatureTree,
    build_bitmaps,
    find_similar_pairs,
    tree_height,
)
from tests.helpers import assert_rows_equal, read_source_rows
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)


def expected_components(rows, shingle_size, threshold_percent):
    """Compute the expected components by comparing every pair of rows that share a shingle."""
    shingle_sets, postings = [], defaultdict(list)
    for row_index, (_, text) in enumerate(rows):
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
        for shingle in shingle_sets[-1]:
            postings[shingle].append(row_index)

    components = [{row_index} for row_index in range(len(rows))]
    degrees = Counter()
    candidate_groups = set(map(tuple, postings.values()))
    for a, b in {pair for group in candidate_groups for pair in combinations(group, 2)}:
        if 100 * len(shingle_sets[a] & shingle_sets[b]) >= threshold_percent * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            degrees.update([a, b])
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    for row_index, (doc_id, _) in enumerate(rows):
        ids = {rows[member][0] for member in components[row_index]} - {None}
        yield doc_id, len(shingle_sets[row_index]), min(ids, default=None), degrees[
            row_index
        ]


def build_signature_tree(sets, members):
    sizes = np.array([len(tokens) for tokens in sets])
    tokens = np.concatenate(list(map(list, sets)))
    bitmaps = build_bitmaps(tokens, lengths_to_segment_ids(sizes), len(sets))
    return SignatureTree(bitmaps, sizes, np.array(members, int), tree_height(len(sets)))


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=40),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_traversal_finds_exactly_the_similar_pairs(sets, threshold):
    def find_sorted_pairs(left, right):
        return sorted(
            tuple(sorted(pair))
            for pair in zip(*find_similar_pairs(left, right, threshold))
        )

    pairs = combinations(enumerate(sets), 2)
    expected = [
        (a, b) for (a, x), (b, y) in pairs if len(x & y) >= threshold * len(x | y)
    ]
    ids = range(len(sets))
    full_tree, even_tree, odd_tree = (
        build_signature_tree(sets, members) for members in (ids, ids[::2], ids[1::2])
    )
    assert find_sorted_pairs(full_tree, full_tree) == expected
    assert find_sorted_pairs(even_tree, odd_tree) == [
        (a, b) for a, b in expected if (a + b) % 2
    ]


def test_traversal_prunes_unrelated_subtrees(monkeypatch):
    sets = [set(range(20 * (n // 2), 20 * (n // 2) + 10)) for n in range(512)]
    comparison_counts = []
    original_common_bits = signature_tree.common_bits

    def spy_common_bits(left, right, a, b):
        comparison_counts.append(len(a))
        return original_common_bits(left, right, a, b)

    monkeypatch.setattr(signature_tree, "common_bits", spy_common_bits)
    tree = build_signature_tree(sets, range(512))
    assert len(find_similar_pairs(tree, tree, Fraction(4, 5))[0]) == 256
    assert sum(comparison_counts) < 4 * len(sets)


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80), (1, 50)])
def test_finds_all_edges_with_small_chunks_and_tiles(
    spark, dice, many_tasks, words, percent
):
    base_text = generate_text(dice, 90)
    chain = [generate_text(dice, 90)]
    while len(chain) < 25:
        chain.append(apply_random_edits(dice, chain[-1], 1))
    texts = [
        apply_random_edits(dice, base_text, dice.randint(0, 3)) for _ in range(90)
    ] + chain
    texts += [
        f"{base_text[:80]} {generate_text(dice, dice.randint(0, 40))}"
        for _ in range(100)
    ]
    texts += ["One two", "one\tTWO ", "one two three", "É", "é"]
    texts += ["x\x0by\x0cz\r", "x y z", "x\xa0y z"]
    dice.shuffle(texts)
    rows = list(enumerate(texts))
    docs = documents(spark, rows)
    expected = list(expected_components(rows, words, percent))

    options = dict(
        words=words, similarity=percent / 100, chunk_bytes=9_000, tile_nodes=16
    )
    assert_rows_equal(find_jaccard_components(docs, **options), expected)
    representatives = [
        rows[doc_id] for doc_id, _, component, _ in expected if doc_id == component
    ]
    assert_rows_equal(drop_near_duplicates(docs, **options), representatives)


def test_avoids_all_pairs_comparison_within_component(spark, dice, monkeypatch):
    open_tiles = []
    original_tile_counts = jaccard_join._tile_counts
    words = generate_text(dice, 250).split()

    def spy_tile_counts(members, tile_nodes):
        tiles = original_tile_counts(members, tile_nodes)
        open_tiles.append(max((row.open_tiles for row in tiles.collect()), default=0))
        return tiles

    monkeypatch.setattr(jaccard_join, "_tile_counts", spy_tile_counts)
    rows = [(i, " ".join(words[:i] + words[i + 1 :])) for i in range(200)]
    assert_rows_equal(
        drop_near_duplicates(documents(spark, rows), tile_nodes=16), rows[:1]
    )
    assert open_tiles[0] > 10 and open_tiles[1] <= 1


def test_bucket_flushes_excess_postings_early_with_same_ranks(monkeypatch):
    def build_entries(chunk):
        texts = [f"common pair{chunk // 2} own{chunk}".encode(), b"common"]
        return shingles._partition_entries(
            pa.record_batch({"data": texts}), chunk, words=1, buckets=1
        )

    def collect_ranks():
        batches = list(shingles._count_bucket_shingles(map(build_entries, range(60))))
        rows = [row for batch in batches for row in batch.to_pylist() if row["ranks"]]
        unpacked = [
            [unpack_segments(pa.array([row[name]]))[0] for name in ("entries", "ranks")]
            for row in rows
        ]
        ranked = [
            (row["chunk"], *pair)
            for row, arrays in zip(rows, unpacked)
            for pair in zip(*arrays)
        ]
        return len(batches), sorted(ranked)

    monkeypatch.setattr(shingles, "_HOLDERS_KEPT", 4)
    n_baseline_batches, baseline_ranks = collect_ranks()
    monkeypatch.setattr(shingles, "_ENTRIES_BEFORE_THINNING", 10)
    n_flushed_batches, flushed_ranks = collect_ranks()
    assert (
        flushed_ranks == baseline_ranks
        and len(baseline_ranks) == 180
        and n_flushed_batches > n_baseline_batches
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 3))

    rows = list(
        enumerate(
            [
                make_text("a", 17),
                make_text("a", 20),
                make_text("b", 84),
                make_text("b", 99),
            ]
        )
    )
    result = find_jaccard_components(documents(spark, rows), words=4, similarity=0.85)
    assert_rows_equal(
        result, [(0, 17, 0, 1), (1, 20, 0, 1), (2, 84, 2, 0), (3, 99, 3, 0)]
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    assert_rows_equal(
        find_jaccard_components(odd_docs),
        expected_components(make_edge_case_rows(), 5, 80),
    )
    deduped = drop_near_duplicates(odd_docs)
    duplicate = dict(make_edge_case_rows())[6]
    assert deduped.columns == odd_docs.columns
    assert_rows_equal(
        deduped.select("doc_id", "text"),
        set(make_edge_case_rows()) - {(7, duplicate), (None, duplicate)},
    )
    assert (
        find_jaccard_components(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )


def test_corpus_matches_brute_force_reference(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_source_rows(data_dir, "documents")
    ]
    assert_rows_equal(
        similar_documents(spark, data_dir), expected_components(rows, 4, 85)
    )
