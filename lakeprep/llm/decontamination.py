"""Detect benchmark items in documents, even when their numbers, units and names were changed.

Documents and items are split into word windows, hashed both verbatim and as templates, and joined
on the hash. Matches with the same document-to-item offset form an alignment. Its template matches
count only if the slots are consistent: item values must map one-to-one to document values.
A multi-word value occupies a single slot, so "Ann" can match "Mary Jane".
A template window with too few literal words to identify an item is widened until it has enough.
A size-bounded Bloom filter drops nearly all non-matching corpus windows before the join.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    least,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from lakeprep.llm.arrays import (
    hash_windows,
    lengths_to_offsets,
    concat_ranges,
    iter_batch_slices,
    make_span_hasher,
)
from lakeprep.llm.documents import (
    KEY_TYPE,
    doc_id,
    to_keyed_rows,
    valid_utf8_text,
    row_key,
)
from lakeprep.llm.templates import LITERAL, Words, tokenize_and_classify
from lakeprep.operators.skew import salted_join
from lakeprep.scratch import materialize, scratch_scope

MIN_ITEM_WORDS = 4

_BATCH_BYTES = 1 << 19
# The filter has between 2**16 and 2**22 words of 64 bits, which is at most 32 MB.
_BLOOM_FILTER_BITS = 16, 22
_PROBE_SHIFTS = 0, 6, 12

_WINDOW_SCHEMA = f"""
    key {KEY_TYPE}, hash bigint, position bigint, is_whole_text boolean, n_words bigint,
    start bigint, stop bigint, places array<bigint>, slots array<bigint>"""


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    index_bits = int(np.clip((4 * windows.count()).bit_length(), *_BLOOM_FILTER_BITS))
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {n}) & 63))" for n in _PROBE_SHIFTS
    )
    cell_index = shiftrightunsigned("hash", 64 - index_bits).alias("cell")
    cell_masks = (
        windows.groupBy(cell_index).agg(bit_or(expr(mask_expr)).alias("mask")).toArrow()
    )
    cells = np.zeros(1 << index_bits, np.int64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["mask"].to_numpy()
    return cells.view(np.uint64)


def _probe_bloom_filter(hashes: np.ndarray, bloom: np.ndarray | None) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    if bloom is None:
        return np.arange(len(hashes))
    cells = bloom.take((hashes >> 65 - len(bloom).bit_length()).view(np.int64))
    indices = np.flatnonzero(cells != 0)
    for shift in _PROBE_SHIFTS:
        indices = indices[cells[indices] >> (hashes[indices] >> shift & 63) & 1 == 1]
    return indices


def _to_list_array(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    offsets = lengths_to_offsets(lengths).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values[concat_ranges(starts, lengths)])


def _min_fixed_words(width: int) -> int:
    return max((width + 1) // 2, MIN_ITEM_WORDS)


def _find_text_indices(words: Words, positions: np.ndarray) -> np.ndarray:
    return words.offsets.searchsorted(positions, "right") - 1


def _iter_widened_spans(
    words: Words, window_size: int, widths: Sequence[int] | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield starts and stops of template spans that replace windows with too few literal words.

    Each such window is widened to the right, and separately to the left, until it has enough. An
    item with too few in total is used whole. For documents, yield every span with one of the item
    ``widths``. For items (``widths`` is None), spans anchored at a literal word or at either end of
    the text are enough to cover the item.
    """
    min_literals = _min_fixed_words(window_size)
    is_literal = words.kinds == LITERAL
    literals_before = lengths_to_offsets(is_literal)
    positions = np.flatnonzero(
        literals_before[window_size:] - literals_before[:-window_size] < min_literals
    )
    positions = positions[
        positions + window_size
        <= words.offsets[_find_text_indices(words, positions) + 1]
    ]
    text_indices = _find_text_indices(words, positions)
    window_stops = positions + window_size
    text_starts = words.offsets[text_indices]
    text_stops = words.offsets[text_indices + 1]

    # Pad with sentinels so that running out of literal words gives an out-of-bounds position.
    literal_positions = np.pad(
        np.flatnonzero(is_literal), min_literals, constant_values=(-1, len(is_literal))
    )
    left = literal_positions[literals_before[window_stops]]
    right = literal_positions[literals_before[positions] + 2 * min_literals - 1] + 1
    for starts, stops, is_anchored in (
        (positions, right, is_literal[positions] | (positions == text_starts)),
        (
            left,
            window_stops,
            is_literal[window_stops - 1] | (window_stops == text_stops),
        ),
    ):
        is_valid = is_anchored if widths is None else np.isin(stops - starts, widths)
        is_valid &= (text_starts <= starts) & (stops <= text_stops)
        yield starts[is_valid], stops[is_valid]

    for width in (
        [text_stops - text_starts]
        if widths is None
        else (n for n in widths if n >= window_size)
    ):
        in_bounds = positions + width <= text_stops
        starts = positions[in_bounds]
        stops = (positions + width)[in_bounds]
        n_literals = literals_before[stops] - literals_before[starts]
        is_valid = (n_literals > 0) & (n_literals < min_literals)
        yield starts[is_valid], stops[is_valid]


def _iter_hashed_spans(
    words: Words,
    as_template: bool,
    window_size: int,
    widths: Sequence[int] | None,
    bloom: np.ndarray | None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield starts, stops and hashes of verbatim windows, or of templates with enough literals."""
    slots_before = lengths_to_offsets((words.kinds != LITERAL) & as_template)
    terms = words.template() if as_template else words.spellings
    for width in range(MIN_ITEM_WORDS, window_size + 1):
        if widths is None or width in widths:
            hashes = hash_windows(terms, width)
            positions = _probe_bloom_filter(hashes, bloom)
            n_slots = slots_before[positions + width] - slots_before[positions]
            in_bounds = (
                positions + width
                <= words.offsets[_find_text_indices(words, positions) + 1]
            )
            positions = positions[
                in_bounds
                & (n_slots >= as_template)
                & (width - n_slots >= _min_fixed_words(width))
            ]
            yield positions, positions + width, hashes[positions]
    if as_template:
        span_hasher = make_span_hasher(terms)
        for starts, stops in _iter_widened_spans(words, window_size, widths):
            hashes = span_hasher(starts, stops)
            hits = _probe_bloom_filter(hashes, bloom)
            yield starts[hits], stops[hits], hashes[hits]


def _iter_window_batches(
    keys: pa.Array,
    verbatim_words: Words,
    window_size: int,
    widths: Sequence[int] | None,
    bloom: np.ndarray | None,
) -> Iterator[pa.RecordBatch]:
    """Yield record batches of verbatim windows, then of template windows."""
    for as_template, words in (
        (False, verbatim_words),
        (True, verbatim_words.joined()),
    ):
        is_slot = (words.kinds != LITERAL) & as_template
        slots_before = lengths_to_offsets(is_slot)
        slot_values = words.spellings[is_slot].view(np.int64)
        for starts, stops, hashes in _iter_hashed_spans(
            words, as_template, window_size, widths, bloom
        ):
            text_indices = _find_text_indices(words, starts)
            n_slots = slots_before[stops] - slots_before[starts]
            yield pa.record_batch(
                {
                    "key": keys.take(text_indices),
                    "hash": hashes.view(np.int64),
                    "position": starts - words.offsets[text_indices],
                    "is_whole_text": np.diff(words.offsets)[text_indices]
                    == stops - starts,
                    "n_words": np.diff(verbatim_words.offsets)[text_indices],
                    "start": words.starts[starts],
                    "stop": words.stops[stops - 1],
                    "places": _to_list_array(words.places, starts, stops - starts),
                    "slots": _to_list_array(slot_values, slots_before[starts], n_slots),
                }
            )


def _extract_windows(
    texts: DataFrame,
    window_size: int,
    widths: Sequence[int] | None = None,
    bloom: np.ndarray | None = None,
) -> DataFrame:
    """Extract item windows, or document windows if given the items' ``widths`` and Bloom filter."""

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], _BATCH_BYTES):
                keys = batch["key"][row_slice]
                words = tokenize_and_classify(batch["text"][row_slice])
                yield from filter(
                    len, _iter_window_batches(keys, words, window_size, widths, bloom)
                )

    return texts.select(row_key(), valid_utf8_text().alias("text")).mapInArrow(
        extract_partition, _WINDOW_SCHEMA
    )


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _align_matches(
    doc_windows: DataFrame, item_windows: DataFrame, min_consistency: float
) -> DataFrame:
    """Group matches by document, item and offset, listing the matched item words in ``covered``."""
    item = struct("key", "position", "places", "n_words", "slots").alias("item")
    matches = salted_join(doc_windows, item_windows.select("hash", item), ["hash"])
    word_positions = col("item.places")
    substitutions = zip_with(
        "item.slots", "slots", lambda a, b: struct(a.alias("old"), b.alias("new"))
    )
    alignments = matches.groupBy(
        "key",
        col("item.key").alias("item_key"),
        col("item.n_words").alias("item_words"),
        col("position") - col("item.position"),
    ).agg(
        _collect_array_union(word_positions).alias("as_template"),
        _collect_array_union(when(array_size("slots") == 0, word_positions)).alias(
            "as_spelled"
        ),
        _collect_array_union(substitutions).alias("swaps"),
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
    )
    # A one-to-one mapping has as many distinct pairs as there are distinct values on each side.
    n_values = least(
        *(array_size(array_distinct(f"swaps.{side}")) for side in ("old", "new"))
    )
    is_consistent = n_values >= min_consistency * array_size("swaps")
    covered = when(is_consistent, col("as_template")).otherwise(col("as_spelled"))
    return alignments.withColumn("covered", covered).filter(array_size("covered") > 0)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_words: int = 13,
    min_coverage: float = 0.6,
    min_consistency: float = 0.8,
) -> DataFrame:
    """Return one row per document ``key`` and ``benchmark (item_id, text)`` item found in it.

    The other columns are ``item_id, matched_words, item_words, reparameterised, start, stop``,
    where the last two are character offsets bounding the matches. An item has leaked if matching
    windows cover at least ``min_words`` of its words or a ``min_coverage`` fraction of them. A
    substituted value counts as one word. An item shorter than a window must match in full. Items
    with no text or fewer than ``MIN_ITEM_WORDS`` words never match.

    A match with substituted values needs ``MIN_ITEM_WORDS`` literal words or half a window,
    whichever is greater; capitalised words are not literals. An item with fewer must match in full.
    If it has no literals, or its template is also shorter than a window, the template would match
    unrelated text ("Rome is in Italy"), so the item is detected only with its original values.
    """
    if window_size < MIN_ITEM_WORDS:
        raise ValueError(f"a window has at least {MIN_ITEM_WORDS} words")
    items = benchmark.select(col("item_id").alias("doc_id"), "text").distinct()
    with scratch_scope() as keep:
        width = array_size("places")
        item_windows = _extract_windows(items, window_size)
        item_windows = materialize(
            item_windows.filter((width >= window_size) | col("is_whole_text"))
        )
        widths = item_windows.agg(collect_set(width)).first()[0]
        doc_windows = _extract_windows(
            docs, window_size, widths, _build_bloom_filter(item_windows)
        )
        doc_windows = materialize(
            doc_windows.drop("is_whole_text", "n_words", "places")
        )

        matched_words = col("matched_words")
        leaks = (
            _align_matches(doc_windows, item_windows, min_consistency)
            .groupBy("key", "item_key", "item_words")
            .agg(
                array_size(_collect_array_union(col("covered"))).alias("matched_words"),
                array_size(_collect_array_union(col("as_spelled"))).alias(
                    "spelled_words"
                ),
                F.min("start").alias("start"),
                F.max("stop").alias("stop"),
            )
            .filter(
                (matched_words >= min_words)
                | (matched_words >= min_coverage * col("item_words"))
            )
            .withColumn("reparameterised", matched_words > col("spelled_words"))
        )
        item_ids = items.select(row_key(), doc_id()).toDF("item_key", "item_id")
        columns = [
            "item_id",
            "matched_words",
            "item_words",
            "reparameterised",
            "start",
            "stop",
        ]
        return keep(
            salted_join(materialize(leaks), item_ids, ["item_key"]).select(
                "key", *columns
            )
        )


def build_contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id, contaminated, item_ids, matched_words, reparameterised`` per input row.

    Each row is evaluated on its own text, regardless of its id. Empty texts are never contaminated.
    An item with a null id still counts as contamination, but is omitted from ``item_ids``.
    """
    leaks_by_doc = leaks.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("matched_words").alias("matched_words"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    return (
        docs.select(doc_id(), row_key())
        .join(leaks_by_doc, "key", "left")
        .select(
            "doc_id",
            col("item_ids").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            zeroifnull("matched_words").cast("bigint").alias("matched_words"),
            coalesce("reparameterised", lit(False)).alias("reparameterised"),
        )
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows not flagged by ``find_leaks``, preserving all columns and duplicate rows."""
    return (
        to_keyed_rows(docs)
        .join(leaks.select("key"), "key", "left_anti")
        .select("row.*")
    )
