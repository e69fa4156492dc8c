"""Text quality scoring with a linear-chain conditional random field (CRF) that labels each line good or bad.

A line's unary potential depends on its own features and those of its neighbours, and a pairwise potential rewards
adjacent lines that share a label. A text's score is the length-weighted mean of its line marginals. Training
needs only document-level labels: it fits this mean directly, differentiating through forward-backward by
perturbation, as in Domke, "Learning Graphical Model Parameters with Approximate Marginal Inference" (2013).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.llm.line_features import LINE_FEATURES, extract_line_features
from phreatic.llm.texts import annotate_texts, lengths_to_offsets
from phreatic.llm.training import Adam, sample_labelled_documents, sigmoid

RESULT_SCHEMA = "score double, lines array<struct<start: long, end: long, p_good: double, good: boolean>>"

LABEL_NOISE = 0.02
"""Assumed fraction of incorrect labels, which bounds the loss from any single label."""

_TRAINING_STEPS = 80
_PERTURBATION = 1e-5
_BLOCK_LINES = 256


class _MessagePasser:
    """Passes messages along chains in one direction, given each line's ``position`` from the start of its chain.

    Chains are split into blocks that are processed together, one line per step. A block's incoming message comes from
    the product of the previous block's 2 x 2 transfer matrices, so a long text takes one step per block, not per line.
    """

    def __init__(self, position: np.ndarray):
        block_index, block_offset = np.divmod(position, _BLOCK_LINES)
        self.entries = np.flatnonzero((block_index > 0) & (block_offset == 0))
        self.hops = _group_indices_by_value(block_index[self.entries])
        self.steps = _group_indices_by_value(block_offset)

    def messages(self, potentials: np.ndarray, cohesion: float) -> np.ndarray:
        """Return each line's incoming message from the preceding lines, as log odds."""
        incoming = np.zeros(len(potentials))
        if self.hops:
            transfers = _compute_transfer_matrices(
                potentials[self.entries + np.arange(-_BLOCK_LINES, 0)[:, None]],
                cohesion,
            )
            for block_indices in self.hops:
                line_indices = self.entries[block_indices]
                from_good = transfers[:, 0, block_indices]
                from_bad = transfers[:, 1, block_indices]
                log_good, log_bad = np.logaddexp(
                    from_good + incoming[line_indices - _BLOCK_LINES], from_bad
                )
                incoming[line_indices] = log_good - log_bad
        for line_indices in self.steps:
            log_good, log_bad = _propagate_message(
                potentials[line_indices - 1] + incoming[line_indices - 1], 0, cohesion
            )
            incoming[line_indices] = log_good - log_bad
        return incoming


def _propagate_message(
    log_good: np.ndarray, log_bad: np.ndarray | float, cohesion: float
) -> tuple[np.ndarray, np.ndarray]:
    return np.logaddexp(log_good + cohesion, log_bad), np.logaddexp(
        log_good, log_bad + cohesion
    )


def _compute_transfer_matrices(potentials: np.ndarray, cohesion: float) -> np.ndarray:
    """Return log weights indexed by (label after block, first label, block), given a potentials column per block."""
    log_weights = np.array([[[0.0], [-np.inf]], [[-np.inf], [0.0]]])
    for line_potentials in potentials:
        log_weights = np.array(
            _propagate_message(
                log_weights[0] + line_potentials, log_weights[1], cohesion
            )
        )
        log_weights -= log_weights[0, 0].copy()
    return log_weights


def _group_indices_by_value(values: np.ndarray) -> list[np.ndarray]:
    """Return one index array for each value 1, 2, ... in ``values``, skipping 0."""
    return np.split(
        np.argsort(values, kind="stable"), np.cumsum(np.bincount(values))[:-1]
    )[1:]


class LineChains:
    """The lines of a batch of texts, flattened into one array with an independent chain per text."""

    def __init__(self, line_counts: np.ndarray, line_lengths: np.ndarray):
        self.counts = line_counts
        self.text_of = np.repeat(np.arange(len(line_counts)), line_counts)
        self.shares = (
            line_lengths
            / np.bincount(self.text_of, line_lengths, len(line_counts))[self.text_of]
        )
        position = (
            np.arange(len(line_lengths)) - lengths_to_offsets(line_counts)[self.text_of]
        )
        self.is_first = position == 0
        self.forward, self.backward = _MessagePasser(position), _MessagePasser(
            (line_counts[self.text_of] - 1 - position)[::-1]
        )

    def with_neighbours(self, features: np.ndarray) -> np.ndarray:
        """Append the previous and next lines' features, first-line and last-line flags, and a bias term."""
        is_first = self.is_first[:, None]
        is_last = np.roll(self.is_first, -1)[:, None]
        prev_features = np.roll(features, 1, axis=0) * ~is_first
        next_features = np.roll(features, -1, axis=0) * ~is_last
        return np.hstack(
            [
                features,
                prev_features,
                next_features,
                is_first,
                is_last,
                np.ones_like(is_first),
            ]
        )

    def marginals(self, potentials: np.ndarray, cohesion: float) -> np.ndarray:
        """Return the probability that each line is good, using forward-backward in log odds.

        A labelling's score sums the ``potentials`` of its good lines, plus ``cohesion`` per matching adjacent pair.
        """
        backward = self.backward.messages(potentials[::-1], cohesion)[::-1]
        return sigmoid(
            self.forward.messages(potentials, cohesion) + potentials + backward
        )

    def means(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of ``values`` per text, weighted by line length, or 0 for a text with no lines."""
        return np.bincount(self.text_of, self.shares * values, len(self.counts)).astype(
            float
        )


@dataclass(frozen=True)
class QualityModel:
    """CRF parameters. ``weights`` apply to line and neighbour features standardised by ``centre`` and ``spread``."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cohesion: float

    def label(self, texts: list[str]) -> list:
        """Score the texts and label their lines, returning the columns of ``RESULT_SCHEMA``."""
        lines = extract_line_features(texts)
        chains = LineChains(lines.counts, lines.ends - lines.starts)
        potentials = (
            chains.with_neighbours((lines.features - self.centre) / self.spread)
            @ self.weights
        )
        p_good = chains.marginals(potentials, self.cohesion)
        labelled_lines = pa.StructArray.from_arrays(
            [lines.starts, lines.ends, p_good, p_good >= 0.5],
            ["start", "end", "p_good", "good"],
        )
        offsets = lengths_to_offsets(lines.counts).astype(np.int32)
        return [
            chains.means(p_good).clip(0, 1),
            pa.ListArray.from_arrays(offsets, labelled_lines),
        ]


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 5000,
    max_lines: int = 200_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train on at most ``max_rows`` documents (see ``sample_labelled_documents``) and ``max_lines`` total lines.

    Texts are never truncated to fit. With no labels, the model predicts a probability of 0.5 for every line.
    """

    def extract_feature_columns(texts: list[str]) -> list[pa.Array]:
        lines = extract_line_features(texts)
        offsets = lengths_to_offsets(lines.counts).astype(np.int32)
        return [
            pa.ListArray.from_arrays(offsets, lines.ends - lines.starts),
            pa.ListArray.from_arrays(
                offsets * len(LINE_FEATURES), lines.features.ravel()
            ),
        ]

    sample_df = sample_labelled_documents(
        documents, labels, label_col, max_rows, id_col, text_col
    )
    sample_df = sample_df.join(
        F.broadcast(_select_ids_within_budget(sample_df, max_lines)), "id"
    )
    train_data = annotate_texts(
        sample_df,
        "text",
        "lengths array<long>, features array<float>",
        extract_feature_columns,
    )
    train_data = (
        train_data.filter(F.size("lengths") > 0).drop("text").toArrow().sort_by("id")
    )
    line_lengths = train_data["lengths"].combine_chunks()
    features = (
        train_data["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(LINE_FEATURES))
    )
    chains = LineChains(
        line_lengths.value_lengths().to_numpy(), line_lengths.flatten().to_numpy()
    )
    return _fit(chains, features.astype(float), train_data["label"].to_numpy())


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1), the labelled ``lines``, and ``predicted`` (1 if ``score >= threshold``, else 0).

    Every non-blank line is labelled, and is good if ``p_good >= 0.5``. Offsets are in code points, end exclusive.
    Null or blank texts have no lines and score 0. Duplicate rows are preserved, empty input returns an
    empty result, and existing columns with the output names are overwritten.
    """
    scored_df = annotate_texts(documents, text_col, RESULT_SCHEMA, model.label)
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _select_ids_within_budget(sample_df: DataFrame, max_lines: int) -> DataFrame:
    """Greedily select document ids in hash order, skipping documents that would exceed the ``max_lines`` budget."""
    line_count = F.coalesce(F.regexp_count("text", F.lit("\n")), F.lit(0)) + 1
    doc_sizes = (
        sample_df.select(
            "id", F.xxhash64("id").alias("turn"), line_count.alias("lines")
        )
        .toArrow()
        .sort_by("turn")
    )
    keep_mask, remaining_lines = [], max_lines
    for size in doc_sizes["lines"].to_pylist():
        keep_mask.append(size <= remaining_lines)
        remaining_lines -= size * keep_mask[-1]
    return sample_df.sparkSession.createDataFrame(
        doc_sizes.select(["id"]).filter(pa.array(keep_mask, pa.bool_()))
    )


def _fit(chains: LineChains, features: np.ndarray, labels: np.ndarray) -> QualityModel:
    feature_mean = features.sum(axis=0) / max(len(features), 1)
    feature_scale = (
        np.sqrt(((features - feature_mean) ** 2).sum(axis=0) / max(len(features), 1))
        + 0.05
    )
    inputs = chains.with_neighbours((features - feature_mean) / feature_scale)
    weights = np.zeros(inputs.shape[1])
    cohesion = np.ones(1)
    optimizer = Adam([weights, cohesion], rate=0.2, steps=_TRAINING_STEPS)
    for _ in range(optimizer.steps):
        potentials = inputs @ weights
        p_good = chains.marginals(potentials, cohesion[0])
        predictions = LABEL_NOISE + (1 - 2 * LABEL_NOISE) * chains.means(p_good)
        grad_marginals = ((predictions - labels) / (predictions * (1 - predictions)))[
            chains.text_of
        ] * chains.shares
        # The marginals' Jacobian is a symmetric covariance matrix, so a finite difference along the gradient applies it.
        grad_potentials = (
            chains.marginals(potentials + _PERTURBATION * grad_marginals, cohesion[0])
            - p_good
        ) / _PERTURBATION
        grad_cohesion = (
            grad_marginals
            @ (chains.marginals(potentials, cohesion[0] + _PERTURBATION) - p_good)
            / _PERTURBATION
        )
        optimizer.step([grad_potentials @ inputs + weights, grad_cohesion + cohesion])
    return QualityModel(feature_mean, feature_scale, weights, float(cohesion[0]))
