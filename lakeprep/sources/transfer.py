"""Executor-side I/O for listing, reading and writing files as raw bytes. Spark does the parsing.

Spark's built-in file sources do not suit a loader that must account for every file: they skip
empty files and names starting with ``_`` or ``.``, fail the whole job on one corrupt archive, and
cannot take their input paths from another DataFrame.
"""

import contextlib
import gzip
import os
import re
import sys
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime, timedelta
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# Splits a buffer into complete records and a remainder, or returns None if it needs more data.
BlockSplitter = Callable[[bytes], tuple[bytes, bytes] | None]

# Reads a byte range from a file, advancing both offsets to the next record boundary.
RangeReader = Callable[[pa.NativeFile, int, int], bytes]

# Error reported for content that may be valid but exceeds a size limit.
TOO_LARGE = "too large to parse"

MAX_BLOCK_BYTES = 512 << 20
ENTRIES_PER_BATCH = 4_096
_MAX_SEARCH_BYTES = 16 << 20
_BATCH_BYTES = 8 << 20
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_IS_JSON_STRUCTURAL_BYTE = bytes(byte in b'[]{},"' for byte in range(256))
_DEPTH_CHANGE = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)

_FILE_FIELDS = [
    ("relative_path", pa.string()),
    ("size_bytes", pa.int64()),
    ("last_modified", pa.timestamp("us", tz="UTC")),
]
_ENTRY_SCHEMA = pa.schema([*_FILE_FIELDS, ("is_folder", pa.bool_())])
_BLOCK_SCHEMA = pa.schema(
    [
        *_FILE_FIELDS,
        ("block", pa.int64()),
        ("content", pa.binary()),
        ("error", pa.string()),
    ]
)


class RecordBoundaryNotFoundError(Exception):
    """No record boundary at which to split the file was found within the search limit."""


def _connect(uri: str) -> tuple[fs.FileSystem, str]:
    file_system, root = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return file_system, root.rstrip("/")


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _list_entries(file_system: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Yield a folder's direct children. Local listings are paginated; Arrow cannot page others."""
    if not isinstance(file_system, fs.LocalFileSystem):
        yield from file_system.get_file_info(fs.FileSelector(folder))
        return
    with os.scandir(folder) as entries:
        while paths := [entry.path for entry in islice(entries, ENTRIES_PER_BATCH)]:
            yield from file_system.get_file_info(paths)


def walk(uri: str, entry_budget: int, folders: Batches) -> Batches:
    """List files recursively until ``entry_budget`` is reached, then yield unvisited subfolders."""
    file_system, root = _connect(uri)

    def iter_entries(remaining: int) -> Iterator[tuple]:
        for folder in _rows(folders):
            pending = [folder["relative_path"]]
            while pending:
                for info in _list_entries(file_system, f"{root}/{pending.pop()}"):
                    path = info.path[len(root) + 1 :]
                    is_folder = info.type == fs.FileType.Directory
                    remaining -= 1
                    if is_folder and remaining > 0:
                        pending.append(path)
                    elif is_folder or info.is_file:
                        yield path, info.size, info.mtime, is_folder
                while pending and remaining <= 0:
                    yield pending.pop(), None, None, True

    entries = iter_entries(entry_budget)
    while batch := list(islice(entries, ENTRIES_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch)), schema=_ENTRY_SCHEMA)


def cut_after_match(pattern: bytes, buffered: bytes) -> tuple[bytes, bytes] | None:
    """Split the buffer after the leading complete records matched by ``pattern``."""
    match = re.match(pattern, buffered, re.DOTALL)
    return (
        (buffered[: match.end()], buffered[match.end() :])
        if match and match.end()
        else None
    )


def _scan_json_structure(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets, bytes and resulting depths of structural tokens outside strings."""
    masked = text.replace(b"\\\\", b"__").replace(b'\\"', b"__")
    offsets = np.flatnonzero(
        np.frombuffer(masked.translate(_IS_JSON_STRUCTURAL_BYTE), bool)
    )
    tokens = np.frombuffer(masked, np.uint8)[offsets]
    outside_string = ~np.logical_xor.accumulate(tokens == ord('"'))
    offsets = offsets[outside_string]
    tokens = tokens[outside_string]
    return offsets, tokens, np.cumsum(_DEPTH_CHANGE[tokens], dtype=np.int32)


def cut_json_array(key: bytes | None, buffered: bytes) -> tuple[bytes, bytes] | None:
    """Split partial JSON between array elements into a complete document and the start of another.

    The array is the top-level value or, if given, its ``key`` member. Both parts keep the text
    before the array and some of its elements, so both are valid if and only if the original is.
    """
    offsets, tokens, depths = _scan_json_structure(buffered)
    depth, suffix = (2, b"]}") if key else (1, b"]")
    prefix_pattern = rb'[{,]\s*"' + re.escape(key) + rb'"\s*:\s*' if key else rb"\s*"
    for open_idx in np.flatnonzero((tokens == ord("[")) & (depths == depth)):
        # The key's closing quote is the only token between the preceding comma and the bracket.
        prefix = buffered[: offsets[open_idx] + 1]
        if re.fullmatch(
            prefix_pattern, prefix[offsets[max(open_idx - 2, 0)] if key else 0 : -1]
        ):
            in_array = np.logical_and.accumulate(depths[open_idx:] >= depth)
            is_separator = (
                in_array
                & (tokens[open_idx:] == ord(","))
                & (depths[open_idx:] == depth)
            )
            for comma_offset in offsets[open_idx:][is_separator][:-3:-1]:
                before = buffered[len(prefix) : comma_offset]
                after = buffered[comma_offset + 1 :]
                if before.strip() and after.lstrip()[:1] not in b"]":
                    return prefix + before + suffix, prefix + after
    return None


def _find_next_boundary(file: pa.NativeFile, position: int, pattern: bytes) -> int:
    """Return the end offset of the next match from ``position``, or EOF. Position 0 returns 0."""
    window_bytes = 1 << 16
    while 0 < position < file.size():
        if match := re.search(pattern, file.read_at(window_bytes, position)):
            return position + match.end()
        if position + window_bytes >= file.size():
            return file.size()
        if (window_bytes := window_bytes * 4) > _MAX_SEARCH_BYTES:
            raise RecordBoundaryNotFoundError
    return min(position, file.size())


def slice_text(record_end: bytes, file: pa.NativeFile, start: int, end: int) -> bytes:
    start = _find_next_boundary(file, start, record_end)
    end = _find_next_boundary(file, end, record_end)
    return file.read_at(end - start, start) if start < end else b""


def slice_json_array(file: pa.NativeFile, start: int, end: int) -> bytes:
    """Read part of an object array, using the first object's leading key to find boundaries."""
    first_key_match = re.match(rb'\s*\[\s*(\{\s*"[^"]*")', file.read_at(1 << 10, 0))
    if not first_key_match:
        raise RecordBoundaryNotFoundError
    pattern = rb"\}\s*,(?=\s*" + re.escape(first_key_match[1]) + rb")"
    start = _find_next_boundary(file, start, pattern)
    end = _find_next_boundary(file, end, pattern)
    if start == end:
        return b"[]"
    text = (b"[" if start else b"") + file.read_at(end - start, start)
    return text if end == file.size() else text.removesuffix(b",") + b"]"


def _read_blocks_sequentially(
    stream, block_bytes: int, cut: BlockSplitter | None
) -> Iterator[bytes]:
    buffered = b""
    while chunk := stream.read(max(block_bytes, len(buffered))):
        buffered += chunk
        if cut and (parts := cut(buffered)):
            block, buffered = parts
            yield block
        if len(buffered) > MAX_BLOCK_BYTES:
            raise RecordBoundaryNotFoundError
    yield buffered


def _read_file_blocks(
    file: pa.NativeFile,
    request: dict,
    block_bytes: int,
    slicer: RangeReader | None,
    cut: BlockSplitter | None,
) -> Iterator[tuple[int, bytes | None, str | None]]:
    index = request["block"] or 0
    try:
        if request["block"] is not None:
            yield index, slicer(
                file, index * block_bytes, (index + 1) * block_bytes
            ), None
            return
        if not request["is_large"]:
            block_bytes, cut = request["size_bytes"] + 1, None
        stream = gzip.GzipFile(fileobj=file) if request["is_packed"] else file
        for content in _read_blocks_sequentially(stream, block_bytes, cut):
            yield index, content, None
            index += 1
    except (gzip.BadGzipFile, EOFError, zlib.error) as exc:
        yield index, None, f"damaged gzip data: {exc}"
    except RecordBoundaryNotFoundError:
        yield index, None, TOO_LARGE


def _to_record_batches(blocks: Iterable[dict]) -> Batches:
    rows, batch_bytes = [], 0
    for row in blocks:
        rows.append(row)
        batch_bytes += len(row["content"] or b"") + 1024
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _BLOCK_SCHEMA)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _BLOCK_SCHEMA)


def fetch(
    uri: str,
    block_bytes: int,
    slicer: RangeReader | None,
    cut: BlockSplitter | None,
    requests: Batches,
) -> Batches:
    """Read the requested files or single blocks, decompressing files flagged ``is_packed``.

    Corrupt content is reported in ``error``. File system errors are raised instead, so that
    Spark retries the task and a valid file is never rejected because of them.
    """
    file_system, root = _connect(uri)

    def iter_blocks() -> Iterator[dict]:
        for request in _rows(requests):
            with file_system.open_input_file(
                f"{root}/{request['relative_path']}"
            ) as file:
                file_blocks = _read_file_blocks(file, request, block_bytes, slicer, cut)
                for index, content, error in file_blocks:
                    yield {
                        **request,
                        "block": index,
                        "content": content,
                        "error": error,
                    }

    return _to_record_batches(iter_blocks())


def _join_path(root: str, relative_path: str) -> str:
    if {"", ".", ".."} & set(relative_path.split("/")):
        raise ValueError(f"not a plain relative path: {relative_path!r}")
    return f"{root}/{relative_path}"


def store(
    uri: str, partial_uri: str, source_uri: str | None, files: Batches
) -> Batches:
    """Atomically write each row's ``content``, or copy its file from ``source_uri`` if given."""
    file_system, root = _connect(uri)
    _, temp_root = _connect(partial_uri)
    source_fs, source_root = _connect(source_uri or uri)
    count = 0
    for count, file in enumerate(_rows(files), 1):
        target_path = _join_path(root, file["relative_path"])
        temp_path = f"{temp_root}/{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            if source_uri is None:
                stream.write(file["content"])
            else:
                source_path = _join_path(source_root, file["relative_path"])
                with source_fs.open_input_file(source_path) as source:
                    while chunk := source.read(1 << 20):
                        stream.write(chunk)
        if file.get("last_modified") and isinstance(file_system, fs.LocalFileSystem):
            mtime_ns = (
                (file["last_modified"] - _EPOCH) // timedelta(microseconds=1) * 1000
            )
            os.utime(temp_path, ns=(mtime_ns, mtime_ns))
        file_system.create_dir(target_path.rpartition("/")[0])
        file_system.move(temp_path, target_path)
    yield pa.record_batch({"files": [count]})


def discard(uri: str, files: Batches) -> Batches:
    """Delete files from an inbox, ignoring missing files so that task retries are safe."""
    file_system, root = _connect(uri)
    count = 0
    for count, file in enumerate(_rows(files), 1):
        with contextlib.suppress(FileNotFoundError):
            file_system.delete_file(_join_path(root, file["relative_path"]))
    yield pa.record_batch({"files": [count]})
