"""Training utilities for the small NumPy models: bounded sampling, holdout split and optimiser."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length, xxhash64

from lakeprep.llm.documents import doc_id, read_table, valid_utf8_text
from lakeprep.operators.ordering import first_per_group
from lakeprep.scratch import materialize, scratch_scope


def held_out() -> Column:
    """Flag the deterministic 25% of document IDs whose labels are held out for evaluation."""
    return (
        (crc32(doc_id().cast("string").cast("binary")) % 4)
        .eqNullSafe(2)
        .alias("held_out")
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels in ``data_dir``, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~held_out())


def to_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and a 0/1 ``label``, dropping IDs with all-null or conflicting labels."""
    label = (col(label_col).cast("int") != 0).cast("int")
    label_bounds = labels.groupBy(doc_id()).agg(
        F.min(label).alias("label"), F.max(label).alias("most")
    )
    return label_bounds.filter("doc_id IS NOT NULL AND label = most").drop("most")


def sample_bottom_k(df: DataFrame, sample_hash: Column, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest 64-bit ``sample_hash``.

    A map-side filter drops hashes far above the cutoff, so few rows reach a single task.
    """
    fraction = min((2 * max_rows + 100) / max(df.count(), 1), 1)
    return (
        df.filter(sample_hash <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def sample_texts(df: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Deterministically sample rows with distinct, untruncated texts, within both limits.

    Selection uses only hashes and sizes, so only the selected texts are shuffled.
    """
    df = df.withColumn("text", valid_utf8_text()).withColumn("draw", xxhash64("text"))
    sizes = df.select("draw", octet_length("text").alias("bytes"))
    with scratch_scope():
        distinct = materialize(sizes.filter(col("bytes") <= max_bytes).distinct())
        candidates = sample_bottom_k(distinct, col("draw"), max_rows).toArrow()
    selected_hashes = candidates.filter(
        np.cumsum(candidates["bytes"]) <= max_bytes
    ).select(["draw"])
    sample = df.join(
        broadcast(df.sparkSession.createDataFrame(selected_hashes)), "draw"
    )
    return (
        first_per_group(sample, ["draw"], df.columns)
        .toArrow()
        .sort_by("draw")
        .drop("draw")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """An in-place Adam optimiser whose learning rate decays linearly to 0 over ``num_steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, num_steps: int
    ):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = num_steps
        self._taken = 0
        self._moments = [
            np.zeros((2, *param.shape), param.dtype) for param in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        learning_rate *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for param, (first_moment, second_moment), gradient in zip(
            self._parameters, self._moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
