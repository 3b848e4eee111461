import re
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, length

from lakeprep.llm import line_dedup
from lakeprep.llm.line_dedup import (
    drop_repeated_chunks,
    split_line_chunks,
    remove_repeated_chunks,
)
from lakeprep.llm.queries import deduplicated_lines
from tests.helpers import (
    assert_rows_equal,
    evaluate_expression,
    get_executed_plan,
    to_tuples,
    read_source_rows,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def compute_chunks(spark, texts, **options):
    return evaluate_expression(
        spark, split_line_chunks(col("v"), **options).text, texts
    )


def expected_texts(spark, rows):
    """Compute the expected output with a sequential scan that tracks consecutive pairs of non-blank lines."""
    distinct_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    seen, results = {}, {}
    for row, chunks in zip(
        distinct_rows, compute_chunks(spark, [text or "" for _, text in distinct_rows])
    ):
        all_lines = (row[1] or "").split("\n")
        non_blank_indices = [
            i for i, line in enumerate(all_lines) if line.strip(" \t\r")
        ]
        boundaries, removed = [0, *non_blank_indices[1:], len(all_lines)], set()
        for n, pair in enumerate(pairwise(all_lines[i] for i in non_blank_indices)):
            first_row, first_index = seen.setdefault(pair, (row, n))
            if first_row is not row or n >= first_index + 2:
                removed.update(range(boundaries[n], boundaries[n + 2]))
        chunk_by_line = [n for n, chunk in enumerate(chunks) for _ in chunk.split("\n")]
        deduped_text = "\n".join(
            line for i, line in enumerate(all_lines) if i not in removed
        )
        counts = len({chunk_by_line[i] for i in removed}), len(removed)
        results[row] = (row[0], deduped_text if removed else row[1], *counts)
    return [results[row] for row in rows]


def lines(rng, count):
    return [generate_text(rng, 5) for _ in range(count)]


@pytest.mark.parametrize("min_lines", [2, 4])
def test_chunks_round_trip_and_respect_min_lines(spark, dice, min_lines):
    texts = ["\n".join(lines(dice, count)) for count in range(40)] + [
        "\n\n\n",
        "a\r\nb\r\n",
    ]
    texts += ["\n".join(dice.choices("ab", [9, 1], k=count)) for count in range(80)]
    for text, chunks in zip(texts, compute_chunks(spark, texts, min_lines=min_lines)):
        assert "\n".join(chunks) == text
        assert (
            len(chunks) == 1
            or min(chunk.count("\n") for chunk in chunks) >= min_lines - 1
        )


def test_removes_duplicate_passage_at_any_offset(spark, dice, many_tasks):
    passage = lines(dice, 60)
    contexts = [(lines(dice, offset), lines(dice, 3)) for offset in range(9)]
    rows = [
        (n, "\n".join([*before, *passage, *after]))
        for n, (before, after) in enumerate(contexts)
    ]
    result = remove_repeated_chunks(documents(spark, rows))
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))

    first, *others = sorted(to_tuples(result))
    assert first == (*rows[0], 0, 0)
    for (_, text, _, removed_lines), (before, after) in zip(others, contexts[1:]):
        assert removed_lines >= 48 and {*before, *after} <= set(text.split("\n"))


@pytest.mark.parametrize("min_lines", [2, 3])
def test_chunking_of_identical_lines_is_shift_invariant(spark, dice, min_lines):
    passage = [*lines(dice, 30), *["buy now"] * 41, *lines(dice, 30)]
    texts = ["\n".join([*lines(dice, offset), *passage]) for offset in range(4)]
    chunked_texts = compute_chunks(spark, texts, min_lines=min_lines)
    first, *others = (
        [chunk for chunk in chunks if "buy now" in chunk] for chunks in chunked_texts
    )
    assert len(first) > 30 // min_lines and others == [first] * 3


def test_removes_interior_of_run_of_identical_lines(spark):
    docs = documents(
        spark, [(1, "title\n" + "buy now\n" * 20_000 + "end"), (2, "\n" * 50)]
    )
    deduped_text, blank_text = (
        row[1] for row in sorted(to_tuples(remove_repeated_chunks(docs)))
    )
    assert (
        re.fullmatch(r"title\n(buy now\n){2,8}end", deduped_text)
        and blank_text == "\n" * 50
    )


@pytest.mark.parametrize("min_lines", [2, 3])
def test_fully_removes_short_duplicate_passages_in_any_context(spark, dice, min_lines):
    rows, expected = [], []
    for size in [1, 2, 3, 4, 5, 6] * 10:
        passage = lines(dice, size)
        for copy_index, separator in enumerate(["\n", "\n", "\n\n"]):
            before = lines(dice, dice.randint(0, 4))
            after = lines(dice, dice.randint(1, 4))
            retained_lines = [] if copy_index and size >= min_lines else passage
            expected.append(
                (len(rows), separator.join([*before, *retained_lines, *after]))
            )
            rows.append((len(rows), separator.join([*before, *passage, *after])))
    result = remove_repeated_chunks(documents(spark, rows), min_lines)
    assert_rows_equal(result.select("doc_id", "text"), expected)


def test_low_cardinality_lines_match_sequential_reference(spark, dice):
    pool = [*lines(dice, 25), "", " "]
    rows = [
        (n, "\n".join(dice.choices(pool, k=dice.randint(0, 15)))) for n in range(400)
    ]
    assert_rows_equal(
        remove_repeated_chunks(documents(spark, rows)), expected_texts(spark, rows)
    )


def test_empties_duplicate_with_blank_lines_between_paragraphs(spark, dice):
    texts = [
        separator.join(lines(dice, 20))
        for separator in ("\n\n", "\r\n\r\n", "\n \t\n\n")
    ]
    texts.append("\n\n" + "\n\n".join(lines(dice, 20)) + "\n\n")
    rows = list(enumerate(texts * 2))
    result = remove_repeated_chunks(documents(spark, rows)).drop("n_removed_chunks")
    originals = [(n, text, 0) for n, text in rows[: len(texts)]]
    duplicates = [(n, "", text.count("\n") + 1) for n, text in rows[len(texts) :]]
    assert_rows_equal(result, originals + duplicates)


def test_fingerprint_collisions_do_not_remove_distinct_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_fingerprint", length)
    rows = [(1, "a\nb"), (2, "c\nd"), (3, "a\nb")]
    result = remove_repeated_chunks(documents(spark, rows))
    assert_rows_equal(result, [(1, "a\nb", 0, 0), (2, "c\nd", 0, 0), (3, "", 1, 2)])


def test_drops_emptied_documents_and_updates_n_chars(spark, dice):
    shared_text = "\n".join(lines(dice, 30))
    rows = [
        (1, shared_text),
        (2, shared_text),
        (3, f"new\n{shared_text}"),
        (4, ""),
        (5, "one"),
        (6, "one"),
    ]
    docs = documents(spark, rows).withColumn("n_chars", length("text"))
    deduped = sorted(to_tuples(drop_repeated_chunks(docs)))
    assert [row[0] for row in deduped] == [1, 3, 4, 5, 6]
    assert all(len(text) == n_chars for _, text, n_chars in deduped) and deduped[1][
        2
    ] < len(shared_text)


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    result = remove_repeated_chunks(odd_docs)
    count_columns = ["n_removed_chunks", "n_removed_lines"]
    assert_rows_equal(
        result.select("doc_id", "text", *count_columns),
        expected_texts(spark, make_edge_case_rows()),
    )
    assert_rows_equal(
        result.select("row", "chunks").distinct(), [("own row", "own chunks")]
    )
    assert remove_repeated_chunks(no_docs).isEmpty()


def test_corpus_matches_sequential_reference(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_source_rows(data_dir, "documents")
    ]
    assert_rows_equal(deduplicated_lines(spark, data_dir), expected_texts(spark, rows))
