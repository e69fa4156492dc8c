"""Toxicity classifier: logistic regression on character n-grams scaled by their naive Bayes log-count ratios.

The scaling follows Wang and Manning, "Baselines and Bigrams" (2012). Features are binary indicators of n-gram
presence, so an insult carries the same weight regardless of text length.
"""

import math
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.llm.texts import (
    annotate_texts,
    map_characters,
    lengths_to_offsets,
    iter_text_chunks,
    encode_utf8,
)
from phreatic.llm.training import Adam, sample_labelled_documents, sigmoid
from phreatic.sources.files import materialize

GradientFn = Callable[[np.ndarray, float], np.ndarray]
"""Maps coefficients and bias to the log loss gradient: errors summed over each feature's rows, then over all rows."""

NGRAM_LENGTHS = (3, 4, 5)
HASH_BITS = 22

MIN_G_STATISTIC = 15.1
"""G-test critical value at p = 0.0001. A very long text contains nearly every harmless n-gram, so even the
small weights of n-grams below this threshold would accumulate."""

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TRAINING_STEPS = 200


class Vocabulary:
    """Selected n-gram hashes, with a lookup for their occurrences in texts."""

    def __init__(self, ngram_hashes: np.ndarray):
        self.grams = ngram_hashes
        self._numbers = None

    def occurrences(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, feature index) pairs for the vocabulary n-grams in ``texts``."""
        if self._numbers is None:
            self._numbers = np.zeros(
                1 << HASH_BITS, np.min_scalar_type(len(self.grams))
            )
            self._numbers[self.grams] = np.arange(1, len(self.grams) + 1)
        matches = []
        for text_indices, ngram_hashes in _hash_ngrams(texts):
            feature_ids = self._numbers.take(ngram_hashes)
            match_indices = np.flatnonzero(feature_ids)
            matches.append(
                (text_indices[match_indices], feature_ids[match_indices] - 1)
            )
        return _distinct_pairs(matches)


@dataclass(frozen=True)
class ToxicityModel:
    """Trained model with a log-count ratio and a scaled-feature weight for each n-gram in ``vocabulary``."""

    vocabulary: Vocabulary
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        text_indices, feature_indices = self.vocabulary.occurrences(texts)
        return sigmoid(
            self.bias
            + np.bincount(
                text_indices, (self.ratios * self.weights)[feature_indices], len(texts)
            )
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 20_000,
    collected_features: int = 10_000_000,
    sparsity: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train on the full text of at most ``max_rows`` labelled documents; see ``sample_labelled_documents``.

    Spark computes per-class document frequencies and selects the n-grams associated with the label; see
    ``MIN_G_STATISTIC``. Training runs on the driver if the rows total at most ``collected_features`` features.
    Otherwise Spark aggregates the gradient at each step, with the same result. ``sparsity`` scales an L1 penalty
    that prevents overfitting to label noise. With no labels every text scores 1/3; with a single class, all texts
    score the same. If labels are so few that no n-gram reaches twice ``MIN_G_STATISTIC``, the threshold drops to
    half the highest G statistic, with a minimum of 1.
    """
    sample_df = sample_labelled_documents(
        documents, labels, label_col, max_rows, id_col, text_col
    )
    ngram_hashes, ratios = _compute_log_count_ratios(sample_df)

    def extract_features(texts: list[str]) -> list[pa.Array]:
        text_indices, feature_indices = vocabulary.occurrences(texts)
        offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        return [
            pa.ListArray.from_arrays(
                offsets.astype(np.int32), feature_indices.astype(np.int32)
            )
        ]

    vocabulary = Vocabulary(ngram_hashes)
    features_df = materialize(
        annotate_texts(sample_df, "text", "features array<int>", extract_features).drop(
            "text"
        )
    )
    num_clean, num_toxic, total_features = features_df.agg(
        F.count_if(~F.col("label")), F.count_if("label"), F.sum(F.size("features"))
    ).first()
    if (total_features or 0) <= collected_features:
        gradient_fn = _make_local_gradient_fn(features_df.toArrow().sort_by("id"))
    else:
        gradient_fn = partial(_compute_gradient_distributed, features_df.drop("id"))
    weights, bias = _fit(gradient_fn, num_clean, num_toxic, ratios, sparsity)
    return ToxicityModel(vocabulary, ratios, weights, bias)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each row's full text, and ``predicted``, which is 1 if ``score >= threshold``.

    Null or empty texts score the same as a text with no known n-grams. Duplicate rows each get a result,
    empty input produces empty output, and existing columns with these names are replaced.
    """
    scored_df = annotate_texts(
        documents, text_col, "score double", lambda texts: [model.scores(texts)]
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _char_to_symbol(character: str) -> int:
    """Lowercase letters, preserve emoji and symbols used as letter substitutes, and map other punctuation to spaces."""
    is_word_char = (
        character.isalnum()
        or character in "*@$"
        or unicodedata.category(character) in ("So", "Mn", "Mc")
    )
    return ord(character.lower()[0] if is_word_char else " ")


def _hash_ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of all n-grams, for each length in ``NGRAM_LENGTHS``."""
    symbols = map_characters(
        "".join(f" {text} " for text in texts), _char_to_symbol, np.uint32
    )
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) + 2 for text in texts]
    )
    rolling_hashes = symbols * _HASH_MULTIPLIER
    for offset in range(1, max(NGRAM_LENGTHS)):
        rolling_hashes = (rolling_hashes[:-1] + symbols[offset:]) * _HASH_MULTIPLIER
        if offset + 1 in NGRAM_LENGTHS:
            is_same_text = text_indices[:-offset] == text_indices[offset:]
            yield text_indices[offset:][is_same_text], rolling_hashes[
                is_same_text
            ] >> np.uint32(32 - HASH_BITS)


def _distinct_pairs(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(
        np.concatenate(
            [
                text_indices.astype(np.int64) << HASH_BITS | values
                for text_indices, values in parts
            ]
        )
    )
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> HASH_BITS, pairs & (1 << HASH_BITS) - 1


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic documents containing each n-gram within a partition."""
    counts = np.zeros((2, 1 << HASH_BITS), np.int32)
    for batch in batches:
        labels = batch["label"].to_numpy(zero_copy_only=False)
        for label, class_counts in enumerate(counts):
            for chunk in iter_text_chunks(batch["text"].filter(labels == label)):
                np.add.at(
                    class_counts,
                    _distinct_pairs(list(_hash_ngrams(chunk)))[1],
                    np.int32(1),
                )
    ngram_hashes = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {
            "gram": ngram_hashes,
            "clean": counts[0, ngram_hashes],
            "toxic": counts[1, ngram_hashes],
        }
    )


def _compute_log_count_ratios(sample_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the n-grams that meet the G statistic threshold, and their smoothed log-count ratios."""
    counts_df = materialize(
        sample_df.select("label", encode_utf8("text").alias("text"))
        .mapInArrow(_count_document_frequencies, "gram long, clean int, toxic int")
        .groupBy("gram")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    clean = F.col("clean").cast("double")
    toxic = F.col("toxic").cast("double")
    num_rows, num_toxic = sample_df.agg(F.count("*"), F.count_if("label")).first()
    clean_total, toxic_total = counts_df.agg(F.sum(clean + 1), F.sum(toxic + 1)).first()
    cells = [
        clean,
        toxic,
        num_rows - num_toxic - clean,
        num_toxic - toxic,
        F.lit(num_rows),
    ]
    marginals = [
        clean + toxic,
        num_rows - clean - toxic,
        F.lit(num_toxic),
        F.lit(num_rows - num_toxic),
    ]
    g_statistic = 2 * (sum(map(_x_log_x, cells)) - sum(map(_x_log_x, marginals)))
    ratio = F.log((toxic + 1) / F.lit(toxic_total)) - F.log(
        (clean + 1) / F.lit(clean_total)
    )
    stats_df = counts_df.select(
        "gram", ratio.alias("ratio"), g_statistic.alias("evidence")
    )
    # Very small samples cannot reach significance, so relax the threshold based on the highest observed statistic.
    threshold = float(
        np.clip(
            (stats_df.agg(F.max("evidence")).first()[0] or 0) / 2, 1, MIN_G_STATISTIC
        )
    )
    selected_ngrams = (
        stats_df.filter(F.col("evidence") >= threshold)
        .drop("evidence")
        .toArrow()
        .sort_by("gram")
    )
    return selected_ngrams["gram"].to_numpy(), selected_ngrams["ratio"].to_numpy()


def _x_log_x(count: Column) -> Column:
    return count * F.log(F.greatest(count, F.lit(1)))


def _make_local_gradient_fn(rows: pa.Table) -> GradientFn:
    features = rows["features"].combine_chunks()
    labels = rows["label"].to_numpy()
    row_indices = np.repeat(np.arange(len(labels)), features.value_lengths().to_numpy())
    feature_indices = features.flatten().to_numpy().astype(np.intp)

    def compute_gradient(coefficients: np.ndarray, bias: float) -> np.ndarray:
        errors = (
            sigmoid(
                bias
                + np.bincount(row_indices, coefficients[feature_indices], len(labels))
            )
            - labels
        )
        return np.append(
            np.bincount(feature_indices, errors[row_indices], len(coefficients)),
            errors.sum(),
        )

    return compute_gradient


def _compute_gradient_distributed(
    rows: DataFrame, coefficients: np.ndarray, bias: float
) -> np.ndarray:
    """Compute the gradient (see ``GradientFn``) in one pass over ``rows``, collecting only one value per feature."""

    def compute_partition_gradient(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gradient = np.zeros(len(coefficients) + 1)
        for batch in batches:
            gradient += _make_local_gradient_fn(pa.table(batch))(coefficients, bias)
        nonzero_indices = np.flatnonzero(gradient)
        yield pa.record_batch(
            {"place": nonzero_indices, "error": gradient[nonzero_indices]}
        )

    partial_sums_df = rows.mapInArrow(
        compute_partition_gradient, "place long, error double"
    )
    totals = (
        partial_sums_df.groupBy("place").agg(F.sum("error").alias("error")).toArrow()
    )
    return np.bincount(
        totals["place"].to_numpy(), totals["error"].to_numpy(), len(coefficients) + 1
    )


def _fit(
    gradient_fn: GradientFn,
    num_clean: int,
    num_toxic: int,
    ratios: np.ndarray,
    sparsity: float,
) -> tuple[np.ndarray, float]:
    """Minimize the summed log loss by proximal gradient descent.

    The L1 penalty scales with the square root of the row count because gradient noise grows at that rate.
    """
    weights = np.zeros(len(ratios))
    bias = np.array([math.log((num_toxic + 1) / (num_clean + 2))])
    l1_penalty = sparsity * math.sqrt(num_clean + num_toxic)
    optimizer = Adam([weights, bias], rate=0.05, steps=_TRAINING_STEPS)
    for _ in range(optimizer.steps):
        gradient = gradient_fn(ratios * weights, float(bias[0]))
        step_sizes, _ = optimizer.step(
            [ratios * gradient[:-1] + weights, gradient[-1:]]
        )
        weights -= np.clip(weights, -step_sizes * l1_penalty, step_sizes * l1_penalty)
    return weights, float(bias[0])
