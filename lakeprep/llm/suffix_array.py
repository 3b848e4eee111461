"""Builds a shard's suffix array by induced sorting (SA-IS), and its permuted LCP array.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting", and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (both 2009).
"""

import numpy as np

from lakeprep.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)

_PENDING = -1
_SHORTEST_STEP = 96
_LOOK_AHEAD = 2_048
_LONGEST_STEP = 16_384


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start position of every suffix of a byte array, in lexicographic order."""
    if not len(data):
        return np.zeros(0, np.int32)
    return _sort_suffixes(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of a text that ends in a sentinel smaller than all other symbols."""
    is_s_type = _is_s_type(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type)

    substring_order = buckets.induce(
        lms_positions[_stable_sort_with_indices(text[lms_positions])[1]]
    )
    sorted_lms = substring_order.compress(is_lms.take(substring_order))
    lms_idx = np.cumsum(is_lms, dtype=np.int32).take(sorted_lms) - 1
    lengths = np.append(np.diff(lms_positions) + 1, 1).take(lms_idx)
    lms_names = lengths_to_offsets(~_equals_next(text, sorted_lms, lengths))
    if lms_names[-1] + 1 < len(lms_positions):
        reduced_text = np.empty(len(lms_positions), np.int32)
        reduced_text[lms_idx] = lms_names
        sorted_lms = lms_positions.take(_sort_suffixes(reduced_text))
    return buckets.induce(sorted_lms)


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Flag suffixes smaller than the next. A run of equal symbols takes the type of its last."""
    is_s_type = np.append(text[:-1] < text[1:], True)
    run_starts, run_lengths = find_true_runs(text[:-1] == text[1:])
    is_s_run = is_s_type[run_starts + run_lengths]
    is_s_type[concat_ranges(run_starts[is_s_run], run_lengths[is_s_run])] = True
    return is_s_type


def _stable_sort_with_indices(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stably sorted symbols and their original indices."""
    packed = np.left_shift(symbols, 32, dtype=np.int64)
    packed |= np.arange(len(symbols))
    packed.sort()
    return packed >> 32, packed & 0xFFFFFFFF


def _equals_next(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return whether each substring except the last equals the next one in the list."""
    equal = lengths[:-1] == lengths[1:]
    active, offset = np.flatnonzero(equal), 0
    while len(active):
        symbols, next_symbols = (
            text[offset:].take(pos.take(active)) for pos in (starts, starts[1:])
        )
        matches = equal[active] = symbols == next_symbols
        offset += 1
        active = active.compress(matches & (lengths.take(active) > offset))
    return equal


class _Buckets:
    """Suffix array layout: one bucket per first symbol, with L-type suffixes before S-type ones."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        alphabet_size = int(text.max()) + 1
        type_counts = np.bincount(2 * text + is_s_type, minlength=2 * alphabet_size)
        self.text = text
        self.bounds = lengths_to_offsets(type_counts)[::2]
        self.larger_pending = np.repeat(
            np.tile(np.int32([_PENDING, 0]), alphabet_size), type_counts
        )

        # For each suffix, its predecessor's bucket if the predecessor is L-type (larger_before) or
        # S-type (smaller_before), and -1 otherwise.
        s_type_mask = -is_s_type[:-1].astype(np.int32)
        self.larger_before = np.append(np.int32(-1), text[:-1] | s_type_mask)
        self.smaller_before = np.append(np.int32(-1), text[:-1] | ~s_type_mask)

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Induce the order of L-type, then S-type suffixes from the leftmost S-type (LMS) ones."""
        # Suffix 0 has no predecessor, so it can double as the empty-slot marker.
        slots = self.larger_pending.copy()
        symbols = self.text.take(lms_positions)
        cumulative_counts = np.cumsum(
            np.bincount(symbols, minlength=len(self.bounds) - 1)
        )
        slots[
            (self.bounds[1:] - cumulative_counts).take(symbols)
            + np.arange(len(lms_positions))
        ] = lms_positions
        _scan(slots, self.larger_before, self.bounds[:-1].copy())

        reversed_slots = (slots | ~self.larger_pending)[::-1].copy()
        reversed_slots[-1] = len(slots) - 1
        _scan(reversed_slots, self.smaller_before, len(slots) - self.bounds[1:])
        return reversed_slots[::-1]


def _scan(
    slots: np.ndarray, predecessor_buckets: np.ndarray, heads: np.ndarray
) -> None:
    """Scan left to right, inserting each suffix's predecessor at the head of its own bucket.

    All slots up to the next pending one are known, so they are processed as one vectorized batch.
    For small batches, as in periodic text, a plain loop is faster.
    """
    cursor, batch_size = 0, _LOOK_AHEAD
    while cursor < len(slots):
        batch = slots[cursor : cursor + batch_size]
        if batch[first_pending := batch.argmin()] == _PENDING:
            batch = batch[:first_pending]
        if len(batch) < _SHORTEST_STEP:
            batch = slots[cursor : cursor + _SHORTEST_STEP]
            _induce_sequential(
                *map(memoryview, (batch, slots, predecessor_buckets, heads))
            )
        else:
            _induce_vectorized(batch, slots, predecessor_buckets, heads)
        cursor = cursor + len(batch)
        batch_size = min(2 * len(batch) + _LOOK_AHEAD, _LONGEST_STEP)


def _induce_sequential(
    suffixes: memoryview,
    slots: memoryview,
    predecessor_buckets: memoryview,
    heads: memoryview,
) -> None:
    for suffix in suffixes:
        if (bucket := predecessor_buckets[suffix]) >= 0:
            slots[heads[bucket]] = suffix - 1
            heads[bucket] += 1


def _induce_vectorized(
    suffixes: np.ndarray,
    slots: np.ndarray,
    predecessor_buckets: np.ndarray,
    heads: np.ndarray,
) -> None:
    buckets = predecessor_buckets.take(suffixes)
    inducing_idx = (buckets >= 0).nonzero()[0]
    buckets, order = _stable_sort_with_indices(buckets[inducing_idx])
    target_idx = heads[buckets] + np.arange(len(order)) - buckets.searchsorted(buckets)
    slots[target_idx] = suffixes[inducing_idx[order]] - 1
    heads[buckets] = target_idx + 1


def compute_permuted_lcp(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's common prefix length with the previous sorted suffix.

    If both suffixes are preceded by the same byte, the value is the previous one minus 1. Only the
    remaining (irreducible) values are computed by comparison, eight bytes at a time.
    """
    size = len(data)
    prev_suffix = np.empty(size, np.int32)
    prev_suffix[suffixes] = np.append(np.int32(size), suffixes)[:size]
    prev_byte = np.concatenate([[-1], data[:-1], [-2]], dtype=np.int16)
    active = np.flatnonzero(prev_byte[:size] != prev_byte.take(prev_suffix))

    blocks = sliding_uint64(data)
    match_ends = np.zeros(size, np.int32)
    matched = 0
    while len(active):
        # Compare more blocks per iteration as the number of active matches shrinks.
        offsets = matched + 8 * np.arange(_LOOK_AHEAD // len(active) + 1)[:, None]
        left, right = (
            np.minimum(pos + offsets, size) for pos in (active, prev_suffix[active])
        )
        diff_bits = blocks[left] ^ blocks[right]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        equal_bytes = np.minimum(equal_bytes, size - np.maximum(left, right))
        match_ends[active] = np.where(
            equal_bytes < 8, left + equal_bytes, size + 1
        ).min(axis=0)
        active, matched = active[match_ends[active] > size], matched + 8 * len(offsets)
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def flag_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Flag the start of each repeated ``length``-byte window, ignoring windows that span texts."""
    suffixes = build_suffix_array(data)
    is_group_start = (compute_permuted_lcp(data, suffixes) < length).take(suffixes)
    window_counts = np.maximum(np.diff(offsets) - length + 1, 0)
    run_lengths = np.column_stack(
        [window_counts, np.diff(offsets) - window_counts]
    ).ravel()
    in_bounds = (
        np.tile([True, False], len(window_counts)).repeat(run_lengths).take(suffixes)
    )

    starts = suffixes.compress(in_bounds)
    group_ids = np.cumsum(is_group_start, dtype=np.int32).compress(in_bounds)
    equals_prev = np.diff(group_ids, prepend=np.int32(-1), append=np.int32(-1)) == 0
    repeated = np.zeros(len(data), bool)
    repeated[starts] = equals_prev[:-1] | equals_prev[1:]
    return repeated
