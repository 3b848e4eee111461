"""NumPy utilities for flattened text batches and ragged arrays."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flattened ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[find_run_offsets(values)[:-1]]


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment. Empty segments sum to zero."""
    return np.diff(lengths_to_offsets(values)[offsets])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array, which must have no nulls."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value, which Spark can move without unpacking."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_segments(
    packed: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``pack_segments`` into uint64 values and segment offsets."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    data, offsets = flatten_bytes(packed)
    return np.require(data.view(np.uint64), requirements=["ALIGNED"]), offsets // 8


def iter_batch_slices(
    texts: pa.Array, max_bytes: int, max_rows: int | None = None
) -> Iterator[slice]:
    """Yield row slices within the byte and row limits. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + (max_rows or len(texts)))
        yield slice(start, stop)
        start = stop


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at each byte offset, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span of an array, in eight-byte blocks."""
    blocks = sliding_uint64(values.view(np.uint8))
    starts = starts * values.itemsize
    lengths = lengths * values.itemsize
    hashes = mix64(blocks[starts] & LOW_BYTES[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_tail_blocks = (lengths[long_spans] - 1) >> 3
        span_ids = np.repeat(long_spans, n_tail_blocks)
        offsets = concat_ranges(1, n_tail_blocks) << 3
        tail_blocks = (
            blocks[starts[span_ids] + offsets]
            & LOW_BYTES[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        tail_blocks += offsets.astype(np.uint64) * GOLDEN_RATIO
        hashes[long_spans] += np.add.reduceat(
            mix64(tail_blocks), lengths_to_offsets(n_tail_blocks)[:-1]
        )
    return mix64(hashes + lengths.astype(np.uint64))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = np.full(n_windows, width, np.uint64)
    for step in range(width):
        windows += hashes[step : step + n_windows]
        windows *= GOLDEN_RATIO
    return mix64(windows)


def make_span_hasher(
    hashes: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that hashes each ``[start, stop)`` span of ``hashes`` in constant time."""
    inverse = np.uint64(pow(int(GOLDEN_RATIO), -1, 1 << 64))
    powers, inverses = (
        np.full(len(hashes), base).cumprod() for base in (GOLDEN_RATIO, inverse)
    )
    prefix_sums = np.append(np.uint64(0), (hashes * powers).cumsum())
    return lambda starts, stops: mix64(
        (prefix_sums[stops] - prefix_sums[starts]) * inverses[starts]
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and string offsets of valid, non-null UTF-8 strings."""
    code_points = np.frombuffer(
        str(flatten_bytes(texts)[0].data, "utf-8").encode("utf-32-le"), np.int32
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def to_delimited_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``to_code_points`` with each text wrapped in newlines, so no word spans two texts."""
    newline = pa.scalar("\n", texts.type)
    empty = pa.scalar("", texts.type)
    return to_code_points(pc.binary_join_element_wise(newline, texts, newline, empty))


class CharacterLookupTable:
    """A lazily populated lookup table that maps characters to non-negative integers."""

    def __init__(self, encode_char: Callable[[str], int], dtype: type = np.int8):
        self._number_of = encode_char
        self._dtype = dtype
        self._numbers = None

    def __reduce__(self):
        return type(self), (self._number_of, self._dtype)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        if self._numbers is None:
            self._numbers = np.full(0x110000, -1, self._dtype)
        values = self._numbers.take(code_points)
        if values.min(initial=0) >= 0:
            return values
        for code_point in sorted_distinct(code_points[values < 0]).tolist():
            self._numbers[code_point] = self._number_of(chr(code_point))
        return self._numbers.take(code_points)
