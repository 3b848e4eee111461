"""A toxicity classifier that applies a linear softmax to mean-pooled subword embeddings.

Each word is represented by its character n-grams, including word boundaries, and embeddings are
looked up by n-gram hash. An unseen misspelling therefore shares most embeddings with the correct
word. The embeddings and softmax are trained jointly. Subwords that are equally frequent in both
classes keep a zero embedding, which prevents overfitting to the few toxic examples.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from lakeprep.llm.arrays import (
    CharacterLookupTable,
    to_delimited_code_points,
    lengths_to_segment_ids,
    iter_batch_slices,
)
from lakeprep.llm.documents import doc_id, map_text_batches
from lakeprep.llm.training import (
    Adam,
    to_binary_labels,
    sample_bottom_k,
    sample_texts,
    sigmoid,
)
from lakeprep.scratch import materialize, scratch_scope

THRESHOLD = 0.3

_SHORTEST, _LONGEST = 3, 6
_SCREEN_BITS = 19
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Feature selection thresholds: the minimum toxic-to-clean frequency ratio of a subword, and its
# minimum log-likelihood gain as a fraction of log(number of candidate subwords).
_LEAST_RATIO, _LEAST_GAIN = 2.0, 0.4
# Repeats within a text count as evidence, but are capped so that one spammy text cannot dominate.
_MAX_REPEATS = 3
# Pad each mean with this many zero vectors so that one chance n-gram cannot decide a short text.
_PADDING = 300
# Toxic words are a small fraction of a text, so scale their mean up to the order of 1.
_SCALE = 300.0
_BATCH_BYTES = 1 << 17


def _encode_character(character: str) -> int:
    return ord(character.lower()[0]) if character.isalnum() else 0


_encode_characters = CharacterLookupTable(_encode_character, np.int32)


def hash_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes by length and position (0 if there is none), and the text offsets."""
    code_points, offsets = to_delimited_code_points(texts)
    symbols = _encode_characters(code_points).view(np.uint32)
    in_word = symbols != 0
    ngram_hashes = np.zeros((_LONGEST - _SHORTEST + 1, len(symbols)), np.uint32)
    hashes = ((symbols[:-1] + 1) * _HASH_MULTIPLIER + symbols[1:]) * _HASH_MULTIPLIER
    is_valid = np.ones(len(hashes), bool)
    for row, length in enumerate(range(_SHORTEST, _LONGEST + 1)):
        hashes = (hashes[:-1] + symbols[length - 1 :]) * _HASH_MULTIPLIER
        is_valid = is_valid[:-1] & in_word[length - 2 : -1]
        np.multiply(hashes, is_valid, out=ngram_hashes[row, : len(hashes)])
    return ngram_hashes, offsets


def _iter_subword_occurrences(texts: pa.Array) -> Iterator[np.ndarray]:
    for batch_slice in iter_batch_slices(texts, _BATCH_BYTES):
        hashes, offsets = hash_subwords(texts[batch_slice])
        packed_keys = (lengths_to_segment_ids(np.diff(offsets)) << 32 | hashes)[
            hashes != 0
        ]
        unique_keys, counts = np.unique(packed_keys, return_counts=True)
        yield unique_keys.astype(np.uint32).repeat(np.minimum(counts, _MAX_REPEATS))


def _count_subwords(texts: pa.Array) -> pd.Series:
    """Count subword occurrences by hash, capped at ``_MAX_REPEATS`` per text."""
    total = pd.Series(index=np.zeros(0, np.uint32), dtype=float)
    for batch_slice in iter_batch_slices(texts, 8 * _BATCH_BYTES):
        occurrences = np.concatenate(
            list(_iter_subword_occurrences(texts[batch_slice]))
        )
        hashes, counts = np.unique(occurrences, return_counts=True)
        total = total.add(pd.Series(counts, hashes), fill_value=0)
    return total


def _select_toxic_subwords(
    texts: pa.Array, labels: np.ndarray, max_subwords: int
) -> pd.Series:
    """Select toxic subwords with a likelihood-ratio test and return their log frequency ratios."""
    toxic_counts, all_clean_counts = (
        _count_subwords(texts.filter(labels == label)) for label in (1, 0)
    )
    clean_counts = all_clean_counts.reindex(toxic_counts.index, fill_value=0)
    prior = (toxic_counts.sum() + 1) / (toxic_counts.sum() + all_clean_counts.sum() + 2)
    rate = toxic_counts / (toxic_counts + clean_counts)
    gain = toxic_counts * np.log(rate / prior) + clean_counts * np.log(
        (1 - rate).clip(1e-9) / (1 - prior)
    )
    ratio = (toxic_counts / prior + 1) / (clean_counts / (1 - prior) + 1)
    is_informative = (ratio >= _LEAST_RATIO) & (
        gain > _LEAST_GAIN * np.log1p(len(toxic_counts))
    )
    return np.log(ratio[gain[is_informative].nlargest(max_subwords).index]).sort_index()


@dataclass(frozen=True)
class SubwordModel:
    """A classifier with an ``embeddings`` row per subword and a ``weights`` column per class."""

    vocabulary: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        embedding_dim: int = 8,
        max_subwords: int = 20_000,
        num_steps: int = 200,
        weight_decay: float = 0.1,
    ) -> "SubwordModel":
        """Minimise cross-entropy, regularising less informative subwords more strongly.

        If there are no toxic examples, no text is scored as toxic.
        """
        log_ratios = _select_toxic_subwords(texts, labels, max_subwords)
        vectors = np.zeros((len(log_ratios), embedding_dim))
        weights = np.random.default_rng(0).normal(0, 0.1, (embedding_dim, 2))
        bias = np.log(np.bincount(labels, minlength=2) + [1, 0.1])
        model = cls(log_ratios.index.to_numpy(), vectors.copy(), weights, bias)
        if log_ratios.empty:
            return model

        text_ids, vocab_ids, frequencies = model._bags(texts)
        scales = (log_ratios / log_ratios.max()).to_numpy()[:, None]
        optimiser = Adam([vectors, weights, bias], 0.1, num_steps)
        for _ in range(num_steps):
            error = (
                model._probabilities(text_ids, vocab_ids, frequencies, len(texts))
                - labels
            )
            logit_grads = np.outer(
                np.bincount(vocab_ids, frequencies * error[text_ids], len(vectors)),
                [-1, 1],
            )
            optimiser.step(
                [
                    scales * logit_grads @ weights.T + weight_decay * vectors,
                    model.embeddings.T @ logit_grads + weight_decay * weights,
                    error.sum() * np.array([-1, 1]),
                ]
            )
            model.embeddings[:] = scales * vectors
        return model

    @cached_property
    def _screen(self) -> np.ndarray:
        """A prefilter, indexed by leading bits, for hashes that may be in the vocabulary."""
        prefilter = np.zeros(1 << _SCREEN_BITS, bool)
        prefilter[self.vocabulary >> 32 - _SCREEN_BITS] = True
        return prefilter

    def _bags(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return sparse features in COO form: text index, vocabulary index and pooling weight."""
        parts = []
        for batch_slice in iter_batch_slices(texts, _BATCH_BYTES):
            hashes, offsets = hash_subwords(texts[batch_slice])
            ngram_counts = (hashes != 0).sum(axis=0, dtype=np.uint8)
            padded_sizes = (
                np.add.reduceat(ngram_counts, offsets[:-1], dtype=np.int64) + _PADDING
            )

            candidates = np.flatnonzero(self._screen.take(hashes >> 32 - _SCREEN_BITS))
            vocab_ids = (
                self.vocabulary.searchsorted(hashes.ravel()[candidates], "right") - 1
            )
            packed_keys = (
                offsets.searchsorted(candidates % offsets[-1], "right") - 1 << 32
                | vocab_ids
            )
            in_vocab = self.vocabulary[vocab_ids] == hashes.ravel()[candidates]
            packed_keys, counts = np.unique(packed_keys[in_vocab], return_counts=True)
            text_ids, vocab_ids = np.divmod(packed_keys, 1 << 32)
            parts.append(
                (
                    text_ids + batch_slice.start,
                    vocab_ids,
                    _SCALE * counts / padded_sizes[text_ids],
                )
            )
        return map(np.concatenate, zip(*parts))

    def _probabilities(
        self,
        text_ids: np.ndarray,
        vocab_ids: np.ndarray,
        frequencies: np.ndarray,
        num_texts: int,
    ) -> np.ndarray:
        """Compute the binary softmax. By linearity, pooling logits equals pooling embeddings."""
        margins = self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])
        return sigmoid(
            np.bincount(text_ids, frequencies * margins[vocab_ids], num_texts)
            + self.bias[1]
            - self.bias[0]
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's toxicity probability. Texts without words use the bias alone."""
        return pa.array(self._probabilities(*self._bags(texts), len(texts)))

    def score(self) -> Column:
        return map_text_batches(self.predict, "double", 16 * _BATCH_BYTES)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    texts = docs.select(doc_id(), "text")
    class_filters = (col("label") == 0, col("label") == 1)
    sample_hash = xxhash64("doc_id")
    with scratch_scope():
        matched_labels = materialize(
            to_binary_labels(labels, "toxic").join(texts, "doc_id", "left_semi")
        )
        sampled_labels = (
            sample_bottom_k(matched_labels.where(condition), sample_hash, max_rows)
            for condition in class_filters
        )
        labelled = materialize(
            texts.join(broadcast(DataFrame.union(*sampled_labels)), "doc_id")
        )
        samples = [
            sample_texts(labelled.where(condition), max_rows, max_bytes)
            for condition in class_filters
        ]
    sample = pa.concat_tables(samples)
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 5_000, max_bytes: int = 16 << 20
) -> SubwordModel:
    """Fit a model to the labelled documents, using the ``toxic`` column of ``labels``.

    The training sample holds deduplicated, untruncated texts and is limited to ``max_rows``
    and ``max_bytes`` per class.
    """
    model = SubwordModel.fit(*_sample_training_data(docs, labels, max_rows, max_bytes))
    # Arrow would otherwise keep the sample's memory for as long as the application runs.
    pa.default_memory_pool().release_unused()
    return model


def with_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add a non-null ``toxicity`` score from 0 to 1 that depends only on the row's text."""
    return docs.withColumn("toxicity", model.score())


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving duplicates."""
    return docs.where(model.score() < threshold)
