import re

import pyarrow as pa

from lakeprep.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from lakeprep.llm.queries import benchmark_leaks
from lakeprep.llm.templates import LITERAL, NAME, NUMBER, UNIT, tokenize_and_classify
from tests.helpers import assert_rows_equal, create_df, read_source_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

ITEMS_SCHEMA = "item_id bigint, text string"

# Synthetic benchmark question.
QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and then {} walks {} {} to the river, while {} stays at home "
    "with {} of the goats. How far does {} walk before meeting {} again?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", 3, "km", "Ann", 12, "km", "Bob", 5, "Ann", "Bob"
)
CONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Zoë", "1,200.5", "miles", "Zoë", "seven", "miles", "Li", 9, "Zoë", "Li"
)
INCONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Cy", 4, "kg", "Di", 4, "hours", "Cy", 4, "Ed", "Flo"
)


def test_tokenizer_classifies_words():
    words = tokenize_and_classify(pa.array(["Ann ran 3.5km, TWO miles; a mile 7", "m"]))
    kinds = [
        NAME,
        LITERAL,
        NUMBER,
        UNIT,
        NUMBER,
        UNIT,
        LITERAL,
        LITERAL,
        NUMBER,
        LITERAL,
    ]
    assert words.kinds.tolist() == kinds and words.offsets.tolist() == [0, 9, 10]
    assert (words.starts[2], words.stops[2], words.starts[9]) == (8, 11, 0)


def test_detects_copies_and_consistent_variants(spark, dice, many_tasks):
    insertions = [
        ORIGINAL_QUESTION,
        ORIGINAL_QUESTION.upper().replace(" ", " !\n"),
        ORIGINAL_QUESTION.lower()[:75],
        CONSISTENT_VARIANT,
        INCONSISTENT_VARIANT,
        "to the market and then Ann walks 12",
    ]
    rows = [
        (n, f"{generate_text(dice, 30)} {text} {generate_text(dice, 30)}")
        for n, text in enumerate(insertions)
    ]
    docs = documents(spark, rows)
    leaks = find_leaks(
        docs,
        create_df(
            spark,
            [(70, ORIGINAL_QUESTION), (71, generate_text(dice, 30))],
            ITEMS_SCHEMA,
        ),
    )

    report = build_contamination_report(docs, leaks).drop("matched_words")
    contaminated_rows = [(n, True, [70], n == 3) for n in range(4)]
    assert_rows_equal(
        report, [*contaminated_rows, (4, False, [], False), (5, False, [], False)]
    )
    assert_rows_equal(drop_contaminated(docs, leaks), rows[4:])
    leak = leaks.filter("key.id = 3").first()
    assert rows[3][1][leak.start : leak.stop] == CONSISTENT_VARIANT.removesuffix("?")


def test_merges_multiword_name_or_number_into_one_slot():
    words = tokenize_and_classify(
        pa.array(["Mary Jane has twenty-one, 4 by Al", "Bo", ""])
    ).joined()
    assert words.kinds.tolist() == [NAME, LITERAL, NUMBER, NUMBER, LITERAL, NAME, NAME]
    assert words.places.tolist() == [
        0,
        2,
        3,
        5,
        6,
        7,
        0,
    ] and words.offsets.tolist() == [0, 6, 7, 7]
    assert (words.starts[2], words.stops[2]) == (14, 24)


def test_matches_slot_values_with_different_word_counts(spark, dice):
    # Synthetic benchmark question.
    template = "{0} buys {2} pears from {1} and then gives {3} back to {1} so that {0} keeps how many?"
    short = template.format("Ann", "Bob", 9, 4)
    long = template.format("Mary Jane Hill", "Jean-Luc", "two hundred", "twenty-one")
    for item, variant in [(short, long), (long, short)]:
        text = f"{generate_text(dice, 30)} {variant} {generate_text(dice, 30)}"
        docs = documents(spark, [(1, text)])
        items = create_df(spark, [(7, item)], ITEMS_SCHEMA)
        (leak,) = find_leaks(docs, items).collect()
        assert leak.reparameterised and leak.matched_words == len(short.split())
        assert text[leak.start : leak.stop] == variant.removesuffix("?")


def test_ignores_common_phrase_containing_long_name(spark, dice):
    phrase = "as it was in {} at the time"
    item = f"{generate_text(dice, 20)} {phrase.format('Upper West Side New York City')} {generate_text(dice, 20)}"
    docs = documents(
        spark,
        [
            (
                1,
                f"{generate_text(dice, 20)} {phrase.format('Rome')} {generate_text(dice, 20)}",
            )
        ],
    )
    assert find_leaks(docs, create_df(spark, [(7, item)], ITEMS_SCHEMA)).isEmpty()


def test_detects_reparameterised_items_with_many_slots(spark, dice):
    # Synthetic benchmark questions.
    templates = [
        "{0} has {3} {6}, {1} {4} {6} and {2} {5} {6}. Who has most?",
        "{0} {3} {6}, {1} {4} {6}, {2} {5} {6}. Who wins?",
        "{3}, {4}, {5}, {0}, {1}, {2} were all we saw of it: {0} {3} {6}, {1} {4} {6}, {2} {5} {6}",
    ]
    originals = [
        template.format("Ann", "Bob", "Cy", 3, 5, 7, "kg") for template in templates
    ]
    consistent = [
        template.format("Mary Jane", "Li", "Ed", 12, "two", 9.5, "lbs")
        for template in templates
    ]
    inconsistent = [
        template.format("Di", "Di", "Di", 4, 4, 4, "lbs") for template in templates
    ]
    texts = [
        f"{generate_text(dice, 30)} {text} {generate_text(dice, 30)}"
        for text in consistent + inconsistent
    ]
    items = create_df(spark, list(enumerate(originals)), ITEMS_SCHEMA)
    leaks = find_leaks(documents(spark, list(enumerate(texts))), items)
    expected = [(n, n, len(text.split()), True) for n, text in enumerate(originals)]
    assert_rows_equal(
        leaks.select("key.id", "item_id", "matched_words", "reparameterised"), expected
    )


def test_generic_template_matches_only_with_original_values(spark):
    originals = ["Rome is in Italy", "1, 2, 3, 5, 8, 13, 21, 34, 55"]
    texts = [*originals, "Ann is in Denver", "9, 8, 7, 6, 5, 4, 3, 2, 1"]
    items = create_df(spark, list(enumerate(originals)), ITEMS_SCHEMA)
    leaks = find_leaks(documents(spark, list(enumerate(texts))), items)
    assert_rows_equal(leaks.select("key.id", "item_id"), [(0, 0), (1, 1)])


def test_short_items_require_full_match(spark):
    items = create_df(
        spark, [(1, "name the tallest living tree"), (2, "yes or no")], ITEMS_SCHEMA
    )
    texts = [
        "Now name the tallest living tree.",
        "name the tallest living",
        "tree",
        "yes or no",
    ]
    leaks = find_leaks(documents(spark, list(enumerate(texts))), items)
    assert_rows_equal(leaks.select("key.id", "item_id"), [(0, 1)])


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    leaked_text = dict(make_edge_case_rows())[6]
    items = create_df(
        spark,
        [(1, None), (2, ""), (3, leaked_text), (3, leaked_text), (None, leaked_text)],
        ITEMS_SCHEMA,
    )
    leaks = find_leaks(odd_docs, items)
    assert_rows_equal(leaks.groupBy("item_id").count(), [(3, 3), (None, 3)])
    report = build_contamination_report(odd_docs, leaks).select("doc_id", "item_ids")
    assert_rows_equal(
        report,
        [(n, [3] if text == leaked_text else []) for n, text in make_edge_case_rows()],
    )
    clean_docs = drop_contaminated(odd_docs, leaks)
    assert (
        clean_docs.columns == odd_docs.columns
        and clean_docs.count() == len(make_edge_case_rows()) - 4
    )

    assert find_leaks(odd_docs, items.limit(0)).collect() == []
    assert (
        build_contamination_report(no_docs, find_leaks(no_docs, items)).collect() == []
    )


def test_corpus_leaks_are_bounded_by_long_and_short_ngram_overlap(spark, data_dir):
    def extract_ngrams(text, n):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(*(words[i:] for i in range(n))))

    def find_overlapping_ids(n):
        items = read_source_rows(data_dir, "benchmark")
        benchmark_ngrams = set().union(
            *(extract_ngrams(item["text"], n) for item in items)
        )
        return {
            row["doc_id"]
            for row in docs
            if extract_ngrams(row["text"], n) & benchmark_ngrams
        }

    docs = read_source_rows(data_dir, "documents")
    report = benchmark_leaks(spark, data_dir).collect()
    flagged = {row.doc_id for row in report if row.contaminated}
    assert (
        len(report) == len(docs)
        and flagged
        and find_overlapping_ids(13) <= flagged <= find_overlapping_ids(8)
    )
