"""Shared training utilities for the learned operators: bounded sampling and a gradient optimizer."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.sources.files import materialize


def downsample_rows(
    df: DataFrame, keys: Sequence[str], target_rows: float
) -> DataFrame:
    """Downsample to roughly ``target_rows`` rows by lowest hash of ``keys``. Smaller inputs are kept in full."""
    return df.filter(
        F.xxhash64(*keys) / 2.0**64 + 0.5 <= target_rows / max(df.count(), 1)
    )


def downsample_groups(
    df: DataFrame, group_col: str, keys: Sequence[str], target_rows: Mapping[str, float]
) -> DataFrame:
    """Downsample each group in ``target_rows`` as ``downsample_rows`` does. Intended for a small number of groups."""
    group_counts = dict(df.groupBy(group_col).count().collect())
    fractions = [
        F.when(F.col(group_col) == group, target / group_counts.get(group, 1))
        for group, target in target_rows.items()
    ]
    return df.filter(F.xxhash64(*keys) / 2.0**64 + 0.5 <= F.coalesce(*fractions))


def sample_rows(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows whose unique ``keys`` have the lowest hashes, regardless of partitioning.

    The input is downsampled first, so the combined task output is only slightly larger than the sample.
    """
    return (
        downsample_rows(df, keys, 1.2 * max_rows + 100)
        .orderBy(F.xxhash64(*keys), *keys)
        .limit(max_rows)
    )


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return a materialized sample of up to ``max_rows`` documents with ``id``, ``text`` and a boolean ``label``.

    Ids are sampled before the text is joined in, to avoid shuffling the corpus. Null ids and labels are
    ignored. Rows are deduplicated by id, keeping the majority label (true on a tie) and the first text
    in sort order.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    majority_labels = (
        labels.select(
            F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
        )
        .dropna()
        .groupBy("id")
        .agg((F.avg("label") >= 0.5).alias("label"))
        .join(texts.select("id").distinct(), "id")
    )
    sampled_labels = materialize(
        sample_rows(materialize(majority_labels), ["id"], max_rows)
    )
    return materialize(
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015). The learning rate decays linearly to zero over ``steps``."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float, steps: int):
        self.parameters = parameters
        self.rate = rate
        self.steps = steps
        self.taken = 0
        self.means = [np.zeros_like(param) for param in parameters]
        self.squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Apply one optimization step and return the per-element step sizes, for proximal updates."""
        rate = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        step_sizes = []
        for param, gradient, mean, mean_square in zip(
            self.parameters, gradients, self.means, self.squares, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.01 * (gradient**2 - mean_square)
            step_sizes.append(
                rate / (np.sqrt(mean_square / (1 - 0.99**self.taken)) + 1e-8)
            )
            param -= step_sizes[-1] * mean / (1 - 0.9**self.taken)
        return step_sizes
