"""Counts tokens for byte-level BPE vocabularies, with merges vectorized across pre-tokens.

The distinct pre-tokens of a few megabytes of text are stored as one ragged array of symbols. Each
iteration merges all occurrences of every pre-token's lowest-ranked pair and drops pre-tokens with
no merges left. The remaining symbols are counted without ever building a token list.
A long pre-token would need an iteration for nearly every rank, so it is split into short pieces.
"""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from lakeprep.llm.arrays import (
    CharacterLookupTable,
    pack_segments,
    to_code_points,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    sum_segments,
)
from lakeprep.llm.documents import map_text_batches

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Suffixes that byte-level pre-tokenization keeps together with a leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_NO_MERGE = np.iinfo(np.uint32).max
_BATCH_BYTES = 2 << 20
_LONG_BYTES, _PIECE_BYTES = 256, 32


def _classify_character(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
    matches = (
        kind
        for kind, example in examples.items()
        if len(split(example + character)) == 1
    )
    return next(matches, _SPACE)


_classify_characters = CharacterLookupTable(_classify_character)


def find_pre_token_offsets(texts: pa.Array) -> np.ndarray:
    """Return the byte offsets of the pre-tokens in the concatenated texts.

    A pre-token is a contraction or a run of one character class. The last character of a whitespace
    run is split off unless it ends the text; if it is a space, it joins the next pre-token.
    """
    code_points, offsets = to_code_points(texts)
    classes = _classify_characters(code_points)
    size = len(code_points)
    is_text_boundary = np.zeros(size + 3, bool)
    is_text_boundary[offsets] = True

    is_start = is_text_boundary.copy()
    class_changed = (classes[1:] != classes[:-1]) & ~is_text_boundary[1:size]
    is_start[1:size] |= class_changed & (code_points[:-1] != ord(" "))
    is_start[: len(class_changed)] |= class_changed & (classes[:-1] == _SPACE)

    apostrophes = np.flatnonzero(is_start[:size] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for step, letter in enumerate(suffix, 1):
            positions = positions[~is_text_boundary[positions + step]]
            positions = positions[code_points[positions + step] == ord(letter)]
        is_start[positions + 1] = False
        is_start[positions + len(suffix) + 1] = True

    byte_offsets = np.flatnonzero(
        np.append(flatten_bytes(texts)[0] & 0xC0 != 0x80, True)
    )
    return byte_offsets[is_start[: size + 1]]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else one from U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    visible = (chr(byte).isprintable() and byte != ord(" ") for byte in range(256))
    return [
        chr(byte) if is_visible else next(substitutes)
        for byte, is_visible in enumerate(visible)
    ]


@dataclass(frozen=True)
class ByteBpe:
    """A BPE vocabulary: byte-to-symbol mapping, symbol widths, and each merge's pair and result."""

    byte_symbols: np.ndarray
    widths: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    added_tokens: tuple[str, ...]

    @classmethod
    def load(cls, path: str | None = None) -> "ByteBpe":
        """Read a ``tokenizers`` JSON file; by default ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        config = json.loads(Path(path).read_bytes())
        _require_plain_byte_bpe(config)
        vocab, merges = config["model"]["vocab"], config["model"]["merges"]
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        merge_ids = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        left, right, merged = np.array(merge_ids, np.int32).reshape(-1, 3).T
        widths = np.zeros(max(vocab.values()) + 1, np.int32)
        widths[list(vocab.values())] = list(map(len, vocab))
        return cls(
            np.array([vocab[character] for character in _bytes_to_unicode()], np.int32),
            widths,
            pd.Index(_encode_pair_keys(left, right)),
            merged.copy(),
            tuple(token["content"] for token in config["added_tokens"]),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(_encode_pair_keys(left, right)).astype(np.uint32)

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Apply BPE to each byte sequence; return its symbol count and first and last symbols."""
        counts = np.diff(offsets)
        active = np.arange(len(offsets) - 1)
        first, last = np.zeros((2, len(counts)), np.int32)
        # Terminate each sequence with a sentinel that never merges.
        symbols = np.insert(self.byte_symbols[data], offsets[1:], -1)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(active):
            lengths = counts[active] + 1
            seq_offsets = lengths_to_offsets(lengths)
            min_ranks = np.minimum.reduceat(ranks, seq_offsets[:-1])
            done = np.flatnonzero(min_ranks == _NO_MERGE)
            first[active[done]] = symbols[seq_offsets[done]]
            last[active[done]] = symbols[seq_offsets[done + 1] - 2]

            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != _NO_MERGE
            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )

            symbols[merge_idx] = self.merged[ranks[merge_idx]]
            keep_mask[merge_idx + 1] = False
            is_merged = np.zeros(len(symbols), bool)
            is_merged[merge_idx] = True
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            merge_idx = np.flatnonzero(is_merged[keep_idx])
            ranks[merge_idx - 1] = self._ranks(
                symbols[merge_idx - 1], symbols[merge_idx]
            )
            ranks[merge_idx] = self._ranks(symbols[merge_idx], symbols[merge_idx + 1])

            active = active[min_ranks != _NO_MERGE]
            counts[active] = np.diff(np.flatnonzero(symbols < 0), prepend=-1) - 1
        return counts, first, last

    def _count_in_pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the same counts as ``_merge`` by splitting sequences where no merge would cross.

        A split is valid if the two adjacent symbols stay separate when BPE is applied to just their
        bytes. Invalid splits are dropped and the pieces merged again until every split is valid.
        """
        splits = np.setdiff1d(np.arange(0, len(data), _PIECE_BYTES), offsets)
        drop_count = 1
        while True:
            piece_offsets = np.union1d(offsets, splits)
            counts, first, last = self._merge(data, piece_offsets)
            next_piece = piece_offsets.searchsorted(splits)
            left = last[next_piece - 1]
            right = first[next_piece]
            widths = self.widths[left] + self.widths[right]
            boundary_bytes = data[concat_ranges(splits - self.widths[left], widths)]
            is_invalid = (
                self._merge(boundary_bytes, lengths_to_offsets(widths))[1] != left
            )
            if not is_invalid.any():
                return sum_segments(counts, piece_offsets.searchsorted(offsets))
            # Failures cascade in periodic text, so each retry drops more splits per failure.
            invalid_cumsum = np.cumsum(np.pad(is_invalid, (drop_count, 0)))
            splits, drop_count = splits[
                invalid_cumsum[drop_count:] == invalid_cumsum[:-drop_count]
            ], min(8 * drop_count, len(splits))

    def surviving_symbols(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of symbols in each pre-token after all merges are applied."""
        is_long = pc.binary_length(pre_tokens).to_numpy() > _LONG_BYTES
        counts = np.zeros(len(pre_tokens), np.int64)
        counts[~is_long] = self._merge(*flatten_bytes(pre_tokens.filter(~is_long)))[0]
        counts[is_long] = self._count_in_pieces(
            *flatten_bytes(pre_tokens.filter(is_long))
        )
        return counts

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(texts)
        pre_token_offsets = find_pre_token_offsets(texts)
        encoded = pack_segments(data, pre_token_offsets).dictionary_encode()
        counts = self.surviving_symbols(encoded.dictionary)[encoded.indices.to_numpy()]
        return sum_segments(counts, np.searchsorted(pre_token_offsets, offsets))

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text. Each occurrence of an added token counts as one token."""
        if not self.added_tokens:
            return pa.array(self._count_ordinary(texts))
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        parts = pc.split_pattern_regex(
            texts, "|".join(rf"\Q{token}\E" for token in longest_first)
        )
        offsets = lengths_to_offsets(pc.list_value_length(parts).to_numpy())
        return pa.array(
            sum_segments(self._count_ordinary(parts.flatten()) + 1, offsets) - 1
        )


def _encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) * np.iinfo(np.int32).max + right


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a consecutive run, as in "aaaa", since merges cannot overlap."""
    if not (np.diff(positions) == 1).any():
        return positions
    run_offsets = find_run_offsets(positions - np.arange(len(positions)))
    return positions[concat_ranges(0, np.diff(run_offsets)) & 1 == 0]


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE vocabularies can be counted")


def with_token_counts(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Add an ``n_tokens`` column with the token count, without BOS/EOS tokens or truncation.

    Rows are counted independently, regardless of id; null and empty texts have zero tokens.
    """
    return docs.withColumn(
        "n_tokens", map_text_batches(vocabulary.count, "bigint", _BATCH_BYTES)
    )
