"""Reduces each document's set of word shingles to those shared with other documents.

A shingle unique to one document cannot be in any intersection, so it only adds to the set size.
To find the shared ones, documents are read in chunks and every shingle is shuffled to the hash
bucket that counts it. Each shingle is encoded as a 64-bit entry: a 54-bit hash followed by the
document's slot (its index in the chunk). A chunk's entries for one bucket are packed into one row.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from lakeprep.llm.arrays import (
    pack_segments,
    flatten_bytes,
    unpack_segments,
    hash_spans,
    hash_windows,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    iter_batch_slices,
    sorted_distinct,
    find_true_runs,
)
from lakeprep.llm.documents import KEY_TYPE, doc_id, row_key, text_or_empty

CHUNK_BYTES = 2 << 20

_CHUNKS_PER_BUCKET = 4
_SLOT_BITS = 10
_SLOT_MASK = np.uint64((1 << _SLOT_BITS) - 1)
# Limit skew from common shingles: max entries per shingle that a chunk sends and a bucket retains.
_HOLDERS_SENT, _HOLDERS_KEPT = 8, 4_096
_ENTRIES_BEFORE_THINNING = 3_000_000
_LEADER_BITS = 58

_DOCUMENT_SCHEMA = f"doc_id bigint, key {KEY_TYPE}, n_shingles bigint"
_MESSAGE_SCHEMA = (
    f"chunk bigint, entries binary, documents array<struct<{_DOCUMENT_SCHEMA}>>"
)


def build_shingle_entries(texts: pa.Array, words: int) -> np.ndarray:
    """Return sorted entries for a chunk of binary texts, one per distinct shingle in each text."""
    empty = pa.scalar(b"", texts.type)
    space = pa.scalar(b" ", texts.type)
    data, offsets = flatten_bytes(pc.binary_join_element_wise(texts, empty, space))
    starts, lengths = find_true_runs(
        (data != ord(" ")) & ((data < 0x09) | (data > 0x0D))
    )
    lowercased = data | ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(0x20)
    hashes = hash_spans(lowercased, starts, lengths)

    word_offsets = starts.searchsorted(offsets)
    word_counts = np.diff(word_offsets)
    slots = lengths_to_segment_ids(word_counts).view(np.uint64)
    shingles = hash_windows(hashes, words)
    start_slots = slots[: len(shingles)]
    end_slots = slots[words - 1 :]
    entries = [(shingles & ~_SLOT_MASK | start_slots)[start_slots == end_slots]]
    for n_words in range(1, words):
        short_docs = np.flatnonzero(word_counts == n_words)
        doc_hashes = hash_windows(
            hashes[concat_ranges(word_offsets[short_docs], word_counts[short_docs])],
            n_words,
        )[::n_words]
        entries.append(doc_hashes & ~_SLOT_MASK | short_docs.view(np.uint64))
    return sorted_distinct(np.concatenate(entries))


def _partition_entries(
    batch: pa.RecordBatch, chunk: int, words: int, buckets: int
) -> pa.RecordBatch:
    """Return one row of entries per bucket, plus a row with the documents and withheld entries."""
    entries = build_shingle_entries(batch["data"], words)
    shingle_counts = np.bincount(
        (entries & _SLOT_MASK).view(np.int64), minlength=len(batch)
    )
    documents = batch.drop_columns("data").append_column(
        "n_shingles", pa.array(shingle_counts)
    )

    shingles = entries >> _SLOT_BITS
    is_withheld = np.zeros(len(entries), bool)
    is_withheld[_HOLDERS_SENT:] = shingles[_HOLDERS_SENT:] == shingles[:-_HOLDERS_SENT]
    sent_entries = entries[~is_withheld]
    bucket_ids = ((sent_entries >> 32) * np.uint64(buckets) >> 32).view(np.int64)
    bucket_offsets = find_run_offsets(bucket_ids)
    reordered = np.append(sent_entries, entries[is_withheld])
    doc_offsets = np.append(
        np.zeros(len(bucket_offsets), np.int32), np.int32(len(batch))
    )
    return pa.record_batch(
        {
            "chunk": np.full(len(bucket_offsets), chunk),
            "entries": pack_segments(
                reordered, np.append(bucket_offsets, len(entries))
            ),
            "documents": pa.ListArray.from_arrays(
                doc_offsets, documents.to_struct_array()
            ),
            "bucket": np.append(
                bucket_ids[bucket_offsets[:-1]], hash((chunk,)) % buckets
            ),
        }
    )


def _rank_entries(
    entries: np.ndarray, chunk_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's rank (0 if unshared) and whether it exceeds the per-shingle cap.

    Ranks order shingles by log document frequency, then by leader: the first document containing
    the shingle. A shingle's rank is final once it exceeds the cap.
    """
    order = np.argsort(entries >> _SLOT_BITS, kind="stable")
    doc_freqs = np.diff(find_run_offsets(entries[order] >> _SLOT_BITS))
    shared_idx = order[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    first_idx = shared_idx[lengths_to_offsets(doc_freqs)[:-1]]
    leaders = (
        chunk_ids[first_idx].view(np.uint64) << _SLOT_BITS
        | entries[first_idx] & _SLOT_MASK
    )
    log_freqs = np.log2(np.minimum(doc_freqs, _HOLDERS_KEPT)).astype(np.uint64)

    ranks = np.zeros_like(entries)
    exceeds_cap = np.zeros(len(entries), bool)
    ranks[shared_idx] = np.repeat(log_freqs << _LEADER_BITS | leaders, doc_freqs)
    exceeds_cap[shared_idx] = concat_ranges(0, doc_freqs) >= _HOLDERS_KEPT
    return ranks, exceeds_cap


def _count_bucket_shingles(
    bucket: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's shared entries and their ranks, passing document rows through."""
    buffer = []
    buffer_size = 0
    flush_threshold = _ENTRIES_BEFORE_THINNING
    for batch, next_batch in pairwise(chain(bucket, [None])):
        has_documents = pc.list_value_length(batch["documents"]).to_numpy() > 0
        document_rows = batch.filter(has_documents)
        entry_rows = batch.filter(~has_documents)
        null_ranks = pa.nulls(len(document_rows), pa.binary())
        yield document_rows.drop_columns("bucket").append_column("ranks", null_ranks)

        entries, offsets = unpack_segments(entry_rows["entries"])
        buffer.append(
            (entries, np.repeat(entry_rows["chunk"].to_numpy(), np.diff(offsets)))
        )
        buffer_size += len(entries)
        if next_batch is None or buffer_size > flush_threshold:
            entries, chunk_ids = map(np.concatenate, zip(*buffer))
            ranks, exceeds_cap = _rank_entries(entries, chunk_ids)
            to_flush = ranks > 0 if next_batch is None else exceeds_cap
            yield _build_response_batch(
                entries[to_flush],
                chunk_ids[to_flush],
                ranks[to_flush],
                batch["documents"].type,
            )
            buffer = [(entries[~to_flush], chunk_ids[~to_flush])]
            buffer_size = np.count_nonzero(~to_flush)
            flush_threshold = max(flush_threshold, 2 * buffer_size)


def _build_response_batch(
    entries: np.ndarray,
    chunk_ids: np.ndarray,
    ranks: np.ndarray,
    documents: pa.DataType,
) -> pa.RecordBatch:
    chunk_offsets = find_run_offsets(chunk_ids)
    return pa.record_batch(
        {
            "chunk": chunk_ids[chunk_offsets[:-1]],
            "entries": pack_segments(entries, chunk_offsets),
            "documents": pa.nulls(len(chunk_offsets) - 1, documents),
            "ranks": pack_segments(ranks, chunk_offsets),
        }
    )


def _assemble_documents(chunk: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a chunk's documents, with shared shingles for those that can reach the threshold."""
    responses = chunk.filter(chunk["ranks"].is_valid())
    document_rows = chunk.filter(chunk["ranks"].is_null())
    documents = pa.Table.from_struct_array(pc.list_flatten(document_rows["documents"]))
    entries = unpack_segments(responses["entries"])[0]
    ranks = unpack_segments(responses["ranks"])[0]
    withheld_entries = unpack_segments(document_rows["entries"])[0]
    order = np.argsort(entries)
    ranks = np.append(
        ranks, ranks[order[entries[order].searchsorted(withheld_entries) - 1]]
    )
    entries = np.append(entries, withheld_entries)

    order = np.argsort(entries << 64 - _SLOT_BITS | entries >> _SLOT_BITS)
    shingles = entries[order] >> _SLOT_BITS
    ranks = ranks[order]
    shared_counts = np.bincount(
        (entries & _SLOT_MASK).view(np.int64), minlength=len(documents)
    )
    offsets = lengths_to_offsets(shared_counts)

    shared, profiles, blocks = ([None] * len(documents) for _ in range(3))
    for slot, n_shingles in enumerate(documents["n_shingles"].to_pylist()):
        slack = shared_counts[slot] - math.ceil(threshold * n_shingles)
        if n_shingles and slack >= 0:
            doc_slice = slice(offsets[slot], offsets[slot + 1])
            prefix_ranks = np.partition(ranks[doc_slice], slack)[: slack + 1]
            blocks[slot] = sorted_distinct(prefix_ranks % (1 << _LEADER_BITS)).view(
                np.int64
            )
            shared[slot] = shingles[doc_slice].tobytes()
            profiles[slot] = hashlib.sha256(
                n_shingles.to_bytes(8) + shared[slot]
            ).digest()[:16]
    return (
        documents.append_column("shared", pa.array(shared, pa.binary()))
        .append_column("profile", pa.array(profiles, pa.binary()))
        .append_column("blocks", pa.array(blocks, pa.list_(pa.int64())))
    )


def find_shared_shingles(
    docs: DataFrame, words: int, threshold: Fraction, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return one row per input row: ``doc_id, key, n_shingles, shared, profile, blocks``.

    ``shared`` packs the shingles that also occur in another row, and ``profile`` is a digest of
    ``shared`` and ``n_shingles``. ``blocks`` holds the blocking keys for prefix filtering: the
    leaders of the row's rarest shingles. Any pair that reaches the threshold shares a block,
    because the rarest shingle in its intersection is in both prefixes. The last three columns are
    null for a row with too few shared shingles to reach the threshold with any other row.
    """
    texts = docs.select(
        doc_id(), row_key(), text_or_empty().cast("binary").alias("data")
    )
    total_bytes = texts.agg(F.sum(length("data"))).first()[0] or 1
    buckets = math.ceil(total_bytes / (_CHUNKS_PER_BUCKET * chunk_bytes))

    def partition_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk_ids = count(TaskContext.get().partitionId() << 24)
        for batch in batches:
            for row_slice in iter_batch_slices(
                batch["data"], chunk_bytes, 1 << _SLOT_BITS
            ):
                yield _partition_entries(
                    batch[row_slice], next(chunk_ids), words, buckets
                )

    def assemble_chunk(chunk: pa.Table) -> pa.Table:
        return _assemble_documents(chunk, threshold)

    # Sort so that a retried task builds the same chunks and picks the same leaders.
    bucketed = texts.sortWithinPartitions("key").mapInArrow(
        partition_batches, f"{_MESSAGE_SCHEMA}, bucket bigint"
    )
    bucketed = bucketed.repartition("bucket").sortWithinPartitions("bucket", "chunk")
    ranked = bucketed.groupBy("bucket").applyInArrow(
        _count_bucket_shingles, f"{_MESSAGE_SCHEMA}, ranks binary"
    )
    output_schema = (
        f"{_DOCUMENT_SCHEMA}, shared binary, profile binary, blocks array<bigint>"
    )
    return ranked.groupBy("chunk").applyInArrow(assemble_chunk, output_schema)
