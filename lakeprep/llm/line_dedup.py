"""Removes repeated runs of lines from a corpus using only built-in Spark functions.

Texts are split with content-defined chunking, at local minima of a rolling hash over the line
hashes. A boundary depends on a few neighbouring lines rather than on their position, so a passage
is split the same way wherever it occurs. A short passage, or the edge of a long one, shares its
chunks with the surrounding text, so a minimum-length run is also matched starting at every line.
Both kinds of span are matched by fingerprint, and removed only if they are byte-identical to the
first occurrence.
"""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    least,
    lit,
    md5,
    sequence,
    shiftleft,
    shiftrightunsigned,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from lakeprep.functions.expressions import all_of, let, map_adjacent_pairs
from lakeprep.llm.documents import to_keyed_rows, row_key, text_or_empty
from lakeprep.operators.skew import salted_join
from lakeprep.scratch import materialize, scratch_scope


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """Return the cyclic polynomial hash of the ``window`` line hashes ending at each line."""

    def hash_window(_, line_index: Column) -> Column:
        terms = (
            _rotate_left(zeroifnull(get(hashes, line_index - lag)), lag)
            for lag in range(window)
        )
        return reduce(lambda acc, term: acc.bitwiseXOR(term), terms)

    return transform(hashes, hash_window)


def _find_chunk_boundaries(hashes: Column, min_lines: int) -> Column:
    """Return the first line index of each chunk, followed by the line count.

    The rolling hash at a boundary is lower than the ``min_lines - 1`` hashes on either side, which
    enforces the minimum chunk length. A run of equal hashes has no such minimum, so it is split
    every ``min_lines`` lines, counting from the start of the run.
    """
    line_count = array_size(hashes)

    def is_run_boundary(line_index: Column) -> Column:
        return ~get(hashes, line_index).eqNullSafe(get(hashes, line_index - 1))

    def find_boundaries_in_run(start: Column, stop: Column) -> Column:
        offsets = (offset for offset in range(1 - min_lines, min_lines) if offset)
        is_local_min = all_of(
            get(hashes, start) < get(hashes, start + offset) for offset in offsets
        )
        first = start + min_lines - 1
        last = stop - min_lines
        evenly_spaced = sequence(first, last, lit(min_lines))
        return (
            when(first <= last, evenly_spaced)
            .when(is_local_min, array(start))
            .otherwise(array())
        )

    run_boundaries = F.filter(sequence(lit(0), line_count), is_run_boundary)
    candidates = flatten(
        let(run_boundaries, lambda arr: map_adjacent_pairs(arr, find_boundaries_in_run))
    )
    inner_boundaries = F.filter(
        candidates, lambda i: i.between(min_lines, line_count - min_lines)
    )
    return concat(array(lit(0)), inner_boundaries, array(line_count))


def _array_indices(items: Column) -> Column:
    return transform(items, lambda _, i: i)


def _span_indices(span: Column) -> Column:
    return sequence(span.start, span.stop - 1)


class _Lines(NamedTuple):
    """All lines of a text (``every``) and the indices of the non-blank ones (``filled``).

    Span offsets count non-blank lines only.
    """

    every: Column
    filled: Column

    def extent(self, start: Column, stop: Column) -> Column:
        """Return a span's line indices, including blank lines that follow it or start the text."""
        first = when(start > 0, self.filled[start]).otherwise(0)
        return sequence(
            first, coalesce(get(self.filled, stop), array_size(self.every)) - 1
        )

    def text(self, indices: Column) -> Column:
        # Avoid slice(), which would copy all lines of the text once per span.
        return array_join(transform(indices, lambda i: self.every[i]), "\n")

    def content(self, span: Column) -> Column:
        """Return the text of a span's non-blank lines, which is used to compare spans."""
        return self.text(transform(_span_indices(span), lambda i: self.filled[i]))


def _with_lines(text: Column, func: Callable[[_Lines], Column]) -> Column:
    def bind_lines(all_lines: Column) -> Column:
        non_blank = F.filter(
            _array_indices(all_lines), lambda i: btrim(all_lines[i], lit(" \t\r")) != ""
        )
        return let(non_blank, lambda indices: func(_Lines(all_lines, indices)))

    return let(split(text, "\n"), bind_lines)


def split_line_chunks(text: Column, min_lines: int = 2, window: int = 2) -> Column:
    """Split a text into ``(text, start, stop)`` chunks; joining them with line feeds restores it.

    Only non-blank lines are hashed and indexed. A blank line is grouped with the preceding line.
    """

    def build_chunks(lines: _Lines) -> Column:
        def build_chunk(start: Column, stop: Column) -> Column:
            chunk_text = lines.text(lines.extent(start, stop)).alias("text")
            return struct(chunk_text, start.alias("start"), stop.alias("stop"))

        line_hashes = transform(lines.filled, lambda i: xxhash64(lines.every[i]))
        rolling_hashes = let(line_hashes, lambda arr: _rolling_hashes(arr, window))
        boundaries = let(
            rolling_hashes, lambda arr: _find_chunk_boundaries(arr, min_lines)
        )
        return let(boundaries, lambda arr: map_adjacent_pairs(arr, build_chunk))

    return _with_lines(text, build_chunks)


def _fingerprint(text: Column) -> Column:
    return unhex(md5(text))


def _fingerprint_spans(
    key: Column, text: Column, min_lines: int, window: int
) -> Column:
    """Return ``(start, stop, context, fingerprint)`` for each chunk and run of ``min_lines`` lines.

    Runs at the same offset within identical chunks share a ``context``. They need not be compared
    with each other, since their chunks already are. Every other span has a unique context.
    """

    def build_spans(lines: _Lines) -> Column:
        line_count = array_size(lines.filled)

        def build_span(start: Column, stop: Column, context: Column) -> Column:
            return struct(
                start.alias("start"), stop.alias("stop"), context.alias("context")
            )

        def build_chunk_spans(chunk: Column) -> Column:
            is_long = chunk.stop - chunk.start > min_lines

            def build_run(start: Column, chunk_hash: Column) -> Column:
                stop = start + min_lines
                is_inside = is_long & (stop <= chunk.stop)
                context = when(is_inside, xxhash64(chunk_hash, start - chunk.start))
                return build_span(start, stop, context.otherwise(xxhash64(key, start)))

            starts = sequence(
                chunk.start, least(chunk.stop - 1, line_count - min_lines)
            )
            runs = let(
                xxhash64(chunk.text),
                lambda h: transform(starts, lambda i: build_run(i, h)),
            )
            chunk_span = build_span(chunk.start, chunk.stop, xxhash64(key, chunk.start))
            return when(is_long, array_append(runs, chunk_span)).otherwise(runs)

        def add_fingerprint(span: Column) -> Column:
            return span.withField("fingerprint", _fingerprint(lines.content(span)))

        spans = flatten(
            transform(split_line_chunks(text, min_lines, window), build_chunk_spans)
        )
        return when(line_count >= min_lines, transform(spans, add_fingerprint))

    return _with_lines(text, build_spans)


def _find_duplicate_candidates(
    docs: DataFrame, min_lines: int, window: int
) -> DataFrame:
    """Collect candidate duplicate spans into a ``suspects`` array for each ``key``.

    Each candidate includes the ``text`` of the first occurrence with the same fingerprint.
    """
    texts = docs.select(row_key(), text_or_empty().alias("text"))
    spans = inline(_fingerprint_spans(col("key"), col("text"), min_lines, window))
    first_occurrence = F.min(struct("key", "start", "stop", "context")).alias("first")
    with scratch_scope() as keep:
        occurrences = materialize(texts.select("key", spans))
        first_spans_by_key = materialize(
            occurrences.groupBy("fingerprint")
            .agg(
                first_occurrence,
                (F.min("context") != F.max("context")).alias("is_repeated"),
            )
            .filter("is_repeated")
            .groupBy(col("first.key").alias("key"))
            .agg(collect_list(struct("first", "fingerprint")).alias("wanted"))
        )

        def add_span_text(lines: _Lines) -> Column:
            return transform(
                "wanted", lambda x: x.withField("text", lines.content(x.first))
            )

        spans_with_text = _with_lines(col("text"), add_span_text)
        originals = materialize(
            texts.join(first_spans_by_key, "key")
            .select(inline(spans_with_text))
            .distinct()
        )
        overlaps_first = (col("key") == col("first.key")) & (
            col("start") < col("first.stop")
        )
        return keep(
            salted_join(occurrences, originals, ["fingerprint"])
            .filter((col("context") != col("first.context")) & ~overlaps_first)
            .groupBy("key")
            .agg(collect_set(struct("start", "stop", "text")).alias("suspects"))
        )


def _compute_line_removals(docs: DataFrame, min_lines: int, window: int) -> DataFrame:
    """Return each ``row`` with a ``cut`` struct describing the result of deduplication.

    ``cut`` holds the new ``text`` and the counts of affected ``chunks`` and removed ``lines``. It
    is null if there is nothing to remove.
    """
    if min_lines < 2 or window < 1:
        raise ValueError("a chunk has at least two lines and a window at least one")
    rows = to_keyed_rows(docs).join(
        _find_duplicate_candidates(docs, min_lines, window), "key", "left"
    )

    text = col("row.text").cast("string")

    def repeat_chunk_id(chunk: Column, chunk_id: Column) -> Column:
        return array_repeat(chunk_id, chunk.stop - chunk.start)

    def remove_spans(lines: _Lines, spans: Column) -> Column:
        removed_indices = flatten(
            transform(spans, lambda span: lines.extent(span.start, span.stop))
        )
        span_indices = flatten(transform(spans, _span_indices))
        line_chunk_ids = flatten(
            transform(split_line_chunks(text, min_lines, window), repeat_chunk_id)
        )
        affected_chunk_ids = let(
            line_chunk_ids, lambda arr: transform(span_indices, lambda i: arr[i])
        )
        result = struct(
            lines.text(
                array_except(_array_indices(lines.every), removed_indices)
            ).alias("text"),
            array_size(array_distinct(affected_chunk_ids)).alias("chunks"),
            array_size(array_distinct(removed_indices)).alias("lines"),
        )
        return when(array_size(spans) > 0, result)

    def deduplicate(lines: _Lines) -> Column:
        duplicates = F.filter(
            "suspects", lambda candidate: lines.content(candidate) == candidate.text
        )
        return let(duplicates, lambda spans: remove_spans(lines, spans))

    return rows.withColumn(
        "cut", when(col("suspects").isNotNull(), _with_lines(text, deduplicate))
    )


def _build_output_columns(docs: DataFrame, **overrides: Column) -> list[Column]:
    """Unpack the input columns from ``row``, applying the deduplicated text and any overrides."""
    input_columns = {name: col("row")[name] for name in docs.columns}
    columns = input_columns | overrides | {"text": coalesce("cut.text", "row.text")}
    return [value.alias(name) for name, value in columns.items()]


def remove_repeated_chunks(
    docs: DataFrame, min_lines: int = 2, window: int = 2
) -> DataFrame:
    """Remove repeated lines from ``text`` and add ``n_removed_chunks`` and ``n_removed_lines``.

    Any run of at least ``min_lines`` non-blank lines is kept only at its first occurrence, ordered
    by id (nulls last) and then position. This also applies within a document, but overlapping runs
    are not duplicates of each other. Lines are split on line feeds and compared byte by byte. Blank
    lines are not compared, and are grouped with the preceding non-blank line, or the first one if
    none precedes. A chunk is counted as removed if any of its lines are.

    All rows are returned. A text that is null or has nothing to remove is unchanged; a fully
    removed text becomes empty. Rows with the same id and text count as one and get the same result.
    """
    n_chunks, n_lines = (
        zeroifnull(f"cut.{field}").cast("bigint") for field in ("chunks", "lines")
    )
    columns = _build_output_columns(
        docs, n_removed_chunks=n_chunks, n_removed_lines=n_lines
    )
    return _compute_line_removals(docs, min_lines, window).select(columns)


def drop_repeated_chunks(
    docs: DataFrame, min_lines: int = 2, window: int = 2
) -> DataFrame:
    """Deduplicate like ``remove_repeated_chunks`` and drop the rows that become blank.

    Returns only the input columns. Rows that were already blank are kept. If there is an
    ``n_chars`` column, it is recomputed for rows whose text changes.
    """
    overrides = {}
    if "n_chars" in docs.columns:
        length = F.length("cut.text").cast(docs.schema["n_chars"].dataType)
        overrides["n_chars"] = coalesce(length, "row.n_chars")
    is_emptied = col("cut.text").rlike(r"\S").eqNullSafe(False)
    return (
        _compute_line_removals(docs, min_lines, window)
        .filter(~is_emptied)
        .select(_build_output_columns(docs, **overrides))
    )
