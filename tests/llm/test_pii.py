"""All addresses and numbers in these tests are synthetic."""

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size

from lakeprep.llm.bilstm_crf import BiLstmCrf
from lakeprep.llm.pii import (
    STRIDE,
    bootstrap_tagger,
    find_spans,
    mask_pii,
    train_tagger,
    with_pii_spans,
)
from lakeprep.llm.pii_examples import generate_labelled_example
from lakeprep.llm.pii_patterns import PII_KINDS, passes_luhn, find_pattern_spans
from lakeprep.llm.queries import pii_report
from tests.helpers import assert_rows_equal, create_df, read_source_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a@.-_+ (0é😀٣",
    "a@b.c",
    "1.2",
    ".255",
    ".0256",
    "4111 1111",
    "1111",
    "+12345",
    "0" * 7,
]


def find_reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digit_count = len(re.findall("[0-9]", match[0]))
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card" and 13 <= digit_count <= 19 and passes_luhn(match[0])
                )
                or (kind == "phone" and 9 <= digit_count <= 15)
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(3)
    return bootstrap_tagger(
        documents(spark, [(n, generate_text(rng, 300)) for n in range(50)])
    )


@settings(max_examples=1_000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == list(find_reference_spans(text))


def test_luhn_checksum_and_very_long_input():
    assert passes_luhn("4111-1111-1111-1111") and passes_luhn("378282246310005")
    assert not passes_luhn("4111111111111112")
    assert find_pattern_spans("9" * 300_000 + ".1.1.1 " + "a" * 300_000 + "@") == []


def test_crf_gradients_and_decoding_match_brute_force():
    model = BiLstmCrf(
        *(weights.astype(float) for weights in BiLstmCrf.untrained(4, 3, 2, 3))
    )
    rng = np.random.default_rng(1)
    model.transition[:], model.emission[:] = rng.normal(size=(3, 3)), 9 * model.emission
    symbols = rng.integers(4, size=(4, 5))
    tags = rng.integers(3, size=(4, 5))

    def score_all_paths():
        for emissions in model.scores(symbols).transpose(2, 0, 1):
            yield {
                path: emissions[range(4), path].sum()
                + sum(model.transition[pair] for pair in pairwise(path))
                for path in product(range(3), repeat=4)
            }

    def compute_loss():
        pairs = zip(score_all_paths(), map(tuple, tags.T))
        return sum(
            np.logaddexp.reduce(list(scores.values())) - scores[gold_path]
            for scores, gold_path in pairs
        )

    assert list(map(tuple, model.decode(symbols).T)) == [
        max(s, key=s.get) for s in score_all_paths()
    ]
    for weights, gradient in zip(model, model.gradients(symbols, tags)):
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        base_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_precision_and_recall_on_held_out_spans(tagger, dice):
    texts, labelled_spans = zip(
        *(generate_labelled_example(generate_text(dice, 300), dice) for _ in range(20))
    )
    expected = {(n, span) for n, spans in enumerate(labelled_spans) for span in spans}
    results = enumerate(find_spans(tagger, pa.array(texts)))
    predicted = {
        (n, span)
        for n, (_, pattern_spans, model_spans) in results
        for span in pattern_spans + model_spans
    }
    assert len(predicted & expected) > 0.9 * max(len(predicted), len(expected))


def test_spans_are_not_split_at_window_boundaries(tagger):
    offsets = range(STRIDE - 20, STRIDE + 5)
    texts = pa.array(
        [f"{('ba ke ' * 50)[:offset]} (303) 555-0188 li mo" for offset in offsets]
    )
    for offset, (_, pattern_spans, model_spans) in zip(
        offsets, find_spans(tagger, texts)
    ):
        assert (pattern_spans, model_spans) == (
            [],
            [("phone", offset + 1, offset + 15)],
        )


def test_spans_use_code_point_offsets_and_are_masked(spark, tagger):
    docs_df = documents(
        spark, [(1, "😀 4111 1111 1111 1112 ra 10.0.0.1@example.org si 2024-03-01")]
    )
    (spans,) = with_pii_spans(docs_df, tagger).select("pii").first()
    assert spans == [
        ("email", 25, 45, True),
        ("ip", 25, 33, True),
        ("card", 2, 21, False),
    ]
    assert (
        docs_df.select(mask_pii(tagger)).first()[0]
        == "😀 [CARD] ra [EMAIL] si 2024-03-01"
    )


def test_tagger_learns_from_annotations(spark, dice):
    def make_example():
        prefix = generate_text(dice, dice.randint(1, 20))
        text = f"{prefix} 0{dice.randint(10, 99)}/{dice.randint(10_000, 99_999)} {generate_text(dice, 9)}"
        return text, [
            {"kind": "phone", "start": len(prefix) + 1, "end": len(prefix) + 10}
        ]

    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    model = train_tagger(
        create_df(spark, [(None, None), *(make_example() for _ in range(100))], schema)
    )
    text, (span,) = make_example()
    assert next(find_spans(model, pa.array([text]))) == (
        text,
        [],
        [tuple(span.values())],
    )


def test_handles_edge_cases_and_empty_input(tagger, odd_docs, no_docs):
    tagged_df = with_pii_spans(odd_docs, tagger)
    assert tagged_df.columns == odd_docs.columns
    assert_rows_equal(
        tagged_df.select("doc_id", size("pii")),
        [(row[0], 0) for row in make_edge_case_rows()],
    )
    assert with_pii_spans(no_docs, bootstrap_tagger(no_docs)).collect() == []


def test_report_includes_all_pattern_matches_and_does_not_flag_plain_text(
    spark, data_dir
):
    results = {row.doc_id: row for row in pii_report(spark, data_dir).collect()}
    for row in read_source_rows(data_dir, "documents"):
        spans, result = list(find_reference_spans(row["text"] or "")), results.pop(
            row["doc_id"]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert result[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        )
        assert (
            result.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(result.spans.split(","))
        assert re.search("[0-9@]", row["text"] or "") or not result.spans
    assert not results
