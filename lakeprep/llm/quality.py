"""Scores document quality from two signals: the text itself and the site it comes from.

A logistic regression classifier scores each text on character, word and line statistics. Scores are
then pooled by path within host, by host, and over the corpus, in a hierarchy of Beta priors whose
strengths are estimated from the between-site variance. A sparse path shrinks toward its host and a
sparse host toward the corpus. The path's posterior replaces the base rate in the classifier's odds.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    log,
    lower,
    split,
    struct,
    tanh,
    try_divide,
    try_parse_url,
    var_pop,
    xxhash64,
    zip_with,
)

from lakeprep.functions.expressions import array_sum, to_column
from lakeprep.llm.arrays import (
    CharacterLookupTable,
    to_delimited_code_points,
    hash_spans,
    lengths_to_segment_ids,
    sum_segments,
    sorted_distinct,
    find_true_runs,
)
from lakeprep.llm.documents import doc_id, map_text_batches
from lakeprep.llm.training import to_binary_labels, sample_bottom_k, sigmoid
from lakeprep.operators.skew import salted_join
from lakeprep.scratch import materialize, scratch_scope

_BREAK, _SPACE, _LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = _CLASSES = range(7)
_PROSE_PUNCTUATION = ".,;:?'\"()-’“”«»。、"
_BATCH_BYTES = 1 << 19

# Bounds on prior strength, as a pseudo-count of documents. Epsilon keeps scores away from 0 and 1.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e6
_PROBABILITY_EPSILON = 1e-6


def _classify_character(character: str) -> int:
    if character.isspace():
        return _BREAK if character == "\n" else _SPACE
    if character.isalnum():
        return (
            _DIGIT if character.isdigit() else _UPPER if character.isupper() else _LOWER
        )
    return _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL


_classify_characters = CharacterLookupTable(_classify_character)


def _extract_run_features(
    codes: np.ndarray, offsets: np.ndarray, run_mask: np.ndarray
) -> list[np.ndarray]:
    """Compute count, length and repetition features for the words or lines of each text."""
    starts, lengths = find_true_runs(run_mask)
    run_offsets = starts.searchsorted(offsets)
    counts = np.diff(run_offsets)
    hashes = hash_spans(codes.astype(np.uint8), starts, lengths)
    run_keys = lengths_to_segment_ids(counts) << 32 | (hashes >> 32).view(np.int64)
    n_distinct = np.bincount(sorted_distinct(run_keys) >> 32, minlength=len(counts))
    equals_prev = np.diff(run_keys, prepend=-1) == 0
    numerators = [
        counts - n_distinct,
        sum_segments(equals_prev, run_offsets),
        sum_segments(lengths < 4, run_offsets),
    ]
    ratios = [numerator / np.maximum(counts, 1) for numerator in numerators]
    mean_length = sum_segments(lengths, run_offsets) / np.maximum(counts, 1)
    return [
        *ratios,
        *np.sqrt(ratios),
        np.log1p(mean_length),
        np.log1p(counts),
        8 / (counts + 8),
    ]


def shape_features(texts: pa.Array) -> pa.Array:
    """Compute character class ratios and word and line statistics for each text."""
    codes, offsets = to_delimited_code_points(texts)
    classes = _classify_characters(codes)
    sizes = np.diff(offsets)
    n_classes = len(_CLASSES)
    class_counts = np.bincount(
        lengths_to_segment_ids(sizes) * n_classes + classes,
        minlength=len(sizes) * n_classes,
    )
    ratios = class_counts.reshape(len(sizes), -1).T / sizes
    word_features = _extract_run_features(codes, offsets, classes > _SPACE)
    line_features = _extract_run_features(codes, offsets, classes > _BREAK)
    features = np.column_stack(
        [*ratios, *np.sqrt(ratios), *word_features, *line_features]
    ).astype(np.float32)
    return pa.FixedSizeListArray.from_arrays(features.ravel(), features.shape[1])


@dataclass(frozen=True)
class ShapeClassifier:
    """Logistic regression on ``shape_features``; ``base_odds`` is the training set's log-odds."""

    weights: np.ndarray
    intercept: float
    base_odds: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, steps: int = 25
    ) -> "ShapeClassifier":
        """Fit using Newton's method with a unit Gaussian prior on the standardised weights."""
        mean = features.mean(axis=0)
        std = features.std(axis=0) + 1e-3
        design = np.column_stack([(features - mean) / std, np.ones(len(labels))])
        weights = np.zeros(design.shape[1])
        for _ in range(steps):
            probs = sigmoid(design @ weights)
            hessian = (design.T * (probs * (1 - probs))) @ design + np.eye(len(weights))
            step = np.linalg.solve(hessian, design.T @ (probs - labels) + weights)
            weights -= step / max(1, np.abs(step).max())
        coefficients = weights[:-1] / std
        base_log_odds = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        return cls(
            coefficients, float(weights[-1] - coefficients @ mean), float(base_log_odds)
        )

    def log_odds(self, features_col: str) -> Column:
        terms = zip_with(features_col, lit(self.weights.tolist()), lambda a, b: a * b)
        return array_sum(terms) + self.intercept


def _fit_classifier(
    features_df: DataFrame, labels: DataFrame, max_rows: int
) -> ShapeClassifier:
    labelled_df = features_df.join(to_binary_labels(labels, "quality"), "doc_id")
    sample_df = sample_bottom_k(labelled_df, xxhash64("doc_id"), max_rows)
    sample = sample_df.select("features", "label").toArrow()
    n_features = shape_features(pa.array([""])).type.list_size
    if not len(sample):
        return ShapeClassifier(np.zeros(n_features), 0.0, 0.0)
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, n_features)
    return ShapeClassifier.fit(features.astype(float), sample["label"].to_numpy())


def _log_odds_to_probability(log_odds: Column) -> Column:
    return 0.5 + (0.5 - _PROBABILITY_EPSILON) * tanh(log_odds / 2)


def _estimate_prior_strength(
    groups: DataFrame, level: str, parent: str, within_var: float
) -> float:
    """Estimate the weight of the parent's mean as a pseudo-count, by the method of moments.

    Group means deviate from the parent's through both sampling noise and true differences. The
    strength is the ratio of the within-group variance to the true between-group variance.
    """
    size = col(f"{level}_size")
    parent_size = col(f"{parent}_size")
    deviation = col(f"{level}_good") / size - col(f"{parent}_good") / parent_size
    dof = 1 - size / parent_size
    excess_var = try_divide(
        F.sum(size * deviation**2 - within_var * dof), F.sum(size * dof)
    )
    between_var = groups.agg(excess_var).first()[0] or 0
    strength = within_var / between_var if between_var > 0 else _STRONGEST_PRIOR
    return min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)


def _compute_path_priors(scored_df: DataFrame) -> DataFrame:
    """Return the ``host_posterior`` and the path's Beta pseudo-counts for each ``site``.

    ``good`` is the positive pseudo-count and ``weight`` is the total.
    """
    score = col("classifier_score")
    path_stats = materialize(
        scored_df.groupBy("site").agg(
            count("*").alias("path_size"),
            F.sum(score).alias("path_good"),
            (var_pop(score) * count("*")).alias("scatter"),
        )
    )
    pooled_var = try_divide(F.sum("scatter"), F.sum(col("path_size") - 1))
    n_docs, score_sum, within_var = path_stats.agg(
        F.sum("path_size"), F.sum("path_good"), pooled_var
    ).first()
    n_docs, score_sum = n_docs or 1, score_sum or 0.5
    mean = score_sum / n_docs
    within_var = mean * (1 - mean) if within_var is None else within_var

    path_stats = path_stats.withColumn("host", struct("site.host"))
    host_stats = materialize(
        path_stats.groupBy("host")
        .agg(
            F.sum("path_size").alias("host_size"), F.sum("path_good").alias("host_good")
        )
        .withColumns({"corpus_size": lit(n_docs), "corpus_good": lit(score_sum)})
    )
    path_stats = materialize(salted_join(path_stats, host_stats, ["host"]))
    host_strength = _estimate_prior_strength(host_stats, "host", "corpus", within_var)
    path_strength = _estimate_prior_strength(path_stats, "path", "host", within_var)

    # Derive a path's prior from the host's other paths to avoid double-counting documents.
    host_posterior = (host_strength * mean + col("host_good") - col("path_good")) / (
        host_strength + col("host_size") - col("path_size")
    )
    return path_stats.select(
        "site",
        host_posterior.alias("host_posterior"),
        (path_strength * host_posterior + col("path_good")).alias("good"),
        (path_strength + col("path_size")).alias("weight"),
    )


def extract_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract a URL's host and first path segment for ``score_quality``; null if malformed."""
    host, path = (try_parse_url(to_column(url), lit(part)) for part in ("HOST", "PATH"))
    return lower(host), get(split(path, "/"), 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    max_rows: int = 50_000,
) -> DataFrame:
    """Return ``doc_id, classifier_score, host_posterior, path_posterior, score`` per input row.

    All four scores are probabilities of good quality. The classifier is fitted on at most
    ``max_rows`` documents that have a ``quality`` label in ``labels``; if there are none, every
    score is 0.5. The posteriors are leave-one-out estimates pooled over all documents. A null host
    or path forms its own group, empty texts are scored like any other, and duplicate rows each
    count as an observation.
    """
    site_columns = [
        to_column(host).cast("string").alias("host"),
        to_column(path).cast("string").alias("path"),
    ]
    features = map_text_batches(shape_features, "array<float>", _BATCH_BYTES).alias(
        "features"
    )
    with scratch_scope() as keep:
        features_df = materialize(
            docs.select(doc_id(), struct(*site_columns).alias("site"), features)
        )
        classifier = _fit_classifier(features_df, labels, max_rows)
        scored_df = materialize(
            features_df.select(
                "doc_id", "site", classifier.log_odds("features").alias("log_odds")
            )
        ).withColumn("classifier_score", _log_odds_to_probability(col("log_odds")))

        posterior = (col("good") - col("classifier_score")) / (col("weight") - 1)
        log_likelihood_ratio = col("log_odds") - classifier.base_odds
        return keep(
            salted_join(scored_df, _compute_path_priors(scored_df), ["site"]).select(
                "doc_id",
                "classifier_score",
                "host_posterior",
                posterior.alias("path_posterior"),
                _log_odds_to_probability(
                    log_likelihood_ratio + log(posterior / (1 - posterior))
                ).alias("score"),
            )
        )
