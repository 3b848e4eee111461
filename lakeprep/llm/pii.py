"""Detects and masks PII by combining pattern matching with a character-level BiLSTM-CRF.

The tagger processes every text in full, in overlapping windows that are decoded independently.
Predictions are then merged: each character gets its tag from the window with the most surrounding
context, tagged runs are joined across windows, and each run's PII kind is chosen by majority vote.
Pattern matches are always kept, and the tagger only adds spans outside them.
"""

import random
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from lakeprep.llm.arrays import (
    CharacterLookupTable,
    to_code_points,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)
from lakeprep.llm.bilstm_crf import BiLstmCrf
from lakeprep.llm.documents import map_text_batches
from lakeprep.llm.pii_examples import generate_labelled_example
from lakeprep.llm.pii_patterns import PII_KINDS, Span, find_pattern_spans
from lakeprep.llm.training import Adam, sample_texts

# Each window tags STRIDE characters and reads MARGIN characters of context on either side.
STRIDE, MARGIN = 256, 24

_MIN_SPAN_LENGTH = 7
_WINDOWS_PER_BATCH = 768
_BATCH_BYTES = 2 << 20
_TRAINING_WINDOW, _TRAINING_BATCH = 80, 64

_SPAN_TYPE = "struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>"
_SPAN_FIELDS = dict(
    kind=pa.string(), start=pa.int64(), end=pa.int64(), by_pattern=pa.bool_()
)

_BLANK = ord(" ")
_FOREIGN_LETTER = 1
_FOREIGN_SIGN = 2


def _encode_character(character: str) -> int:
    """Encode a character as lowercase ASCII, with one id for all digits and one for whitespace."""
    if character.isspace() or character.isdigit():
        return _BLANK if character.isspace() else ord("0")
    if character.isascii() and character.isprintable():
        return ord(character.lower())
    return _FOREIGN_LETTER if character.isalpha() else _FOREIGN_SIGN


_encode_characters = CharacterLookupTable(_encode_character)


def _encode_and_pad(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode texts into one space-padded array and return it with their start and end offsets.

    Each text is padded by at least ``MARGIN`` to a multiple of ``STRIDE``, so texts start on a
    stride boundary and are separated by at least a window's margin.
    """
    codes, offsets = to_code_points(texts)
    lengths = np.diff(offsets)
    starts = lengths_to_offsets(-(-(lengths + MARGIN) // STRIDE)) * STRIDE
    char_ids = np.full(starts[-1], _BLANK, np.int8)
    char_ids[concat_ranges(starts[:-1], lengths)] = _encode_characters(codes)
    return char_ids, starts[:-1], starts[:-1] + lengths


def fit_tagger(
    examples: Sequence[tuple[str, Iterable[Span]]],
    hidden_size: int = 12,
    steps: int = 400,
) -> BiLstmCrf:
    """Train a tagger on random windows sampled from ``(text, spans)`` examples."""
    model = BiLstmCrf.untrained(
        symbols=128, tags=len(PII_KINDS) + 1, inputs=7, hidden=hidden_size
    )
    char_ids, starts, ends = _encode_and_pad(
        pa.array([text for text, _ in examples] or [""])
    )
    tags = np.zeros_like(char_ids)
    for start, end, (_, spans) in zip(starts, ends, examples):
        for span in spans:
            tags[start:end][span.start : span.end] = PII_KINDS.index(span.kind) + 1

    # Sample half of the windows around labelled characters to offset class imbalance.
    pii_indices = np.flatnonzero(tags) if tags.any() else len(tags)
    rng = np.random.default_rng(0)
    optimiser = Adam(model, 0.03, steps)
    for _ in range(steps):
        anchors = [
            rng.choice(population, _TRAINING_BATCH // 2)
            for population in (pii_indices, len(tags))
        ]
        window_starts = np.concatenate(anchors) - rng.integers(
            _TRAINING_WINDOW, size=_TRAINING_BATCH
        )
        indices = (window_starts + np.arange(_TRAINING_WINDOW)[:, None]) % len(char_ids)
        gradients = model.gradients(char_ids[indices], tags[indices])
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in gradients))
        optimiser.step([grad / max(grad_norm, _TRAINING_BATCH) for grad in gradients])
    return model


def train_tagger(
    labelled_df: DataFrame, max_rows: int = 2_000, max_bytes: int = 2 << 20
) -> BiLstmCrf:
    """Fit a tagger to a sample of ``text`` and ``spans``, capped at ``max_rows`` and ``max_bytes``.

    A span is a struct of ``kind`` (one of ``PII_KINDS``) and code point offsets ``start`` and
    ``end``.
    """
    sample = sample_texts(labelled_df.select("text", "spans"), max_rows, max_bytes)
    return fit_tagger(
        [
            (
                row["text"],
                [Span(*map(span.get, Span._fields)) for span in row["spans"] or []],
            )
            for row in sample.to_pylist()
        ]
    )


def bootstrap_tagger(
    docs: DataFrame, max_rows: int = 2_000, max_bytes: int = 1 << 20
) -> BiLstmCrf:
    """Train a tagger on unannotated documents, using ``generate_labelled_example`` for labels."""
    texts = sample_texts(docs.select("text"), max_rows, max_bytes)["text"].to_pylist()
    rng = random.Random(0)
    examples = []
    total_size = 0
    while texts and total_size < max_bytes:
        examples.append(
            generate_labelled_example(texts[len(examples) % len(texts)], rng)
        )
        total_size += len(examples[-1][0]) + STRIDE
    return fit_tagger(examples)


def _predict_tags(model: BiLstmCrf, char_ids: np.ndarray) -> np.ndarray:
    padded = np.pad(char_ids, MARGIN, constant_values=_BLANK)
    windows = sliding_window_view(padded, STRIDE + 2 * MARGIN)[::STRIDE]
    batches = np.array_split(windows, -(-len(windows) // _WINDOWS_PER_BATCH))
    decoded = (
        model.decode(np.ascontiguousarray(batch.T, np.intp)) for batch in batches
    )
    return np.concatenate([tags[MARGIN:-MARGIN].T.ravel() for tags in decoded])


def _iter_tagger_spans(
    text: str, tags: np.ndarray, pattern_spans: Iterable[Span]
) -> Iterator[Span]:
    """Yield tagged spans outside the pattern matches, skipping short or purely alphabetic ones."""
    for span in pattern_spans:
        tags[span.start : span.end] = 0
    starts, lengths = find_true_runs(tags != 0)
    for start, end in zip(starts.tolist(), (starts + lengths).tolist()):
        span_text = text[start:end]
        kind = PII_KINDS[np.bincount(tags[start:end]).argmax() - 1]
        if (
            len(span_text.strip()) >= _MIN_SPAN_LENGTH
            and not "".join(span_text.split()).isalpha()
        ):
            yield Span(
                kind, end - len(span_text.lstrip()), start + len(span_text.rstrip())
            )


def find_spans(
    model: BiLstmCrf, texts: pa.Array
) -> Iterator[tuple[str, list[Span], list[Span]]]:
    """Yield each text with its pattern matches and the additional spans found by the tagger."""
    char_ids, starts, ends = _encode_and_pad(texts)
    tags = _predict_tags(model, char_ids)
    for text, start, end in zip(texts.to_pylist(), starts, ends):
        pattern_spans = find_pattern_spans(text)
        text_tags = tags[start:end]
        yield text, pattern_spans, (
            list(_iter_tagger_spans(text, text_tags, pattern_spans))
            if text_tags.any()
            else []
        )


def with_pii_spans(docs: DataFrame, model: BiLstmCrf) -> DataFrame:
    """Add a ``pii`` column of ``(kind, start, end, by_pattern)`` spans.

    Spans are sorted by kind in ``PII_KINDS`` order, then by start, and depend only on the row's
    text. A null or empty text gets an empty array.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        rows = []
        for _, pattern_spans, tagger_spans in find_spans(model, texts):
            spans = [(*span, True) for span in pattern_spans] + [
                (*span, False) for span in tagger_spans
            ]
            rows.append(
                sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1]))
            )
        return pa.array(rows, pa.list_(pa.struct(_SPAN_FIELDS)))

    return docs.withColumn(
        "pii", map_text_batches(detect_batch, f"array<{_SPAN_TYPE}>", _BATCH_BYTES)
    )


def mask_pii(model: BiLstmCrf) -> Column:
    """Return ``text`` with each PII span replaced by a placeholder such as ``[EMAIL]``.

    Overlapping spans share one placeholder.
    """

    def mask_text(text: str, spans: list[Span]) -> str:
        parts, cursor = [], 0
        for kind, start, end in sorted(spans, key=lambda span: span.start):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                mask_text(text, matched + tagged)
                for text, matched, tagged in find_spans(model, texts)
            ]
        )

    return map_text_batches(mask_batch, "string", _BATCH_BYTES)
