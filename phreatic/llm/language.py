"""Language identification by lowest cross-entropy under character n-gram models, with a rejection threshold."""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.llm.kneser_ney import (
    MAX_ORDER,
    SYMBOL_BITS,
    CharacterModel,
    MappedModel,
    hash_ngrams,
    build_mapped_models,
)
from phreatic.llm.texts import (
    annotate_texts,
    lengths_to_offsets,
    iter_text_chunks,
    encode_utf8,
)
from phreatic.sources.files import materialize

LanguageModels = Mapping[str, CharacterModel | MappedModel]
RejectionThresholds = Mapping[str, tuple[float, float]]
"""Maps each language to its mean cross-entropy and the margin allowed above that mean."""

UNDETERMINED = "und"
RESULT_SCHEMA = "lang_pred string, score double, rejected boolean, cross_entropy double, n_symbols long"

CALIBRATION_FOLDS = 10
"""Number of training folds. One is held out from the models used to calibrate the rejection thresholds."""

SHORT_TEXT_LENGTH = 2000
"""Text length, in symbols, at which sampling noise and topic contribute equally to cross-entropy variance."""

# Calibration priors and their weights, expressed as pseudo-counts of texts.
NOVEL_BITS, MEAN_PRIOR_TEXTS = SYMBOL_BITS / 2, 1
SPREAD_BITS, SPREAD_PRIOR_TEXTS = 0.05, 4

_MAX_PENDING_COUNTS = 1 << 20


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one model and one rejection threshold per language."""

    models: LanguageModels
    order: int
    limits: RejectionThresholds = field(default_factory=dict)

    def identify(self, texts: list[str]) -> list[tuple]:
        """Predict the language of each text and return one tuple per ``RESULT_SCHEMA`` column."""
        rows = map(
            partial(_predict_language, list(self.models), self.limits),
            *_compute_cross_entropies(self.models, self.order, texts),
        )
        return list(zip(*rows, strict=True))


def train_language_identifier(
    documents: DataFrame,
    order: int = MAX_ORDER,
    task_ngrams: int = 2_000_000,
    false_rejection_rate: float = 0.01,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageIdentifier:
    """Train a Kneser-Ney model per language on all labelled rows, including duplicates.

    N-grams are counted in Spark over the full input and are not pruned. Up to ``task_ngrams`` n-grams are collected
    and sent to the tasks. Larger models are estimated in Spark and memory-mapped on the executors, with the same
    result and the same single pass. Rejection thresholds use Cantelli's inequality: for any distribution, at most
    ``false_rejection_rate`` of a language's texts exceed its threshold, provided its mean and variance are accurate.
    Both are estimated with the same formula at any sample size; see ``_compute_rejection_thresholds``.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}.")
    labelled = documents.filter(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"),
        F.least(F.pmod(F.xxhash64(text_col), F.lit(CALIBRATION_FOLDS)), F.lit(1)).alias(
            "fold"
        ),
        F.col(text_col).alias("text"),
    )
    counts = materialize(
        _count_ngrams_by_fold(labelled, order)
        .groupBy("lang", "gram")
        .agg(
            F.sum("n").alias("n"), F.sum(F.col("n") * F.col("fold")).alias("n_fitting")
        )
    )
    fits_in_memory = counts.count() <= task_ngrams
    build_models = (
        partial(_build_in_memory_models, counts.toArrow())
        if fits_in_memory
        else partial(_build_mapped_models, counts)
    )
    calibration_identifier, full_identifier = (
        LanguageIdentifier(build_models(count_col, order), order)
        for count_col in ("n_fitting", "n")
    )
    moments = _compute_moments(
        identify_languages(labelled.filter("fold = 0"), calibration_identifier)
    )
    return replace(
        full_identifier,
        limits=_compute_rejection_thresholds(
            _estimate_cross_entropies(counts), moments, false_rejection_rate
        ),
    )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, ``rejected``, ``cross_entropy`` and ``n_symbols`` to each row.

    The full text is scored. Rejected texts still report the closest language, with ties broken alphabetically.
    Null texts and texts without letters are labelled ``und``, score 0 and are rejected. If the identifier has no
    models, all other texts are also ``und`` but are not rejected. Duplicate rows are preserved, empty input
    gives empty output, and existing columns with the output names are overwritten.
    """
    return annotate_texts(documents, text_col, RESULT_SCHEMA, identifier.identify)


def _compute_cross_entropies(
    models: LanguageModels, order: int, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return bits per symbol, shaped ``[texts, languages]``, and each text's symbol count (0 if it has no letters)."""
    hashes, lengths = hash_ngrams(texts, order)
    encoded = pa.array(hashes).dictionary_encode()
    unique_hashes = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy().astype(np.intp)
    non_empty = lengths > 0
    starts = lengths_to_offsets(lengths)[:-1][non_empty]
    bits = np.zeros((len(texts), len(models)))
    for column, model in enumerate(models.values()):
        bits[non_empty, column] = (
            np.add.reduceat(model.surprises(unique_hashes).take(indices), starts)
            / lengths[non_empty]
        )
    return bits, lengths * [any(map(str.isalpha, text)) for text in texts]


def _predict_language(
    languages: Sequence[str], limits: RejectionThresholds, bits: np.ndarray, length: int
) -> tuple:
    """Return the ``RESULT_SCHEMA`` row for one text, given its cross-entropy under each language."""
    if not length or not languages:
        return UNDETERMINED, 0.0, not length, None, 0
    language = languages[bits.argmin()]
    min_bits = bits.min()
    mean_bits, margin = limits.get(
        language, (math.inf, 0.0)
    )  # Thresholds are only missing during calibration.
    threshold = mean_bits + margin * math.sqrt(1 + SHORT_TEXT_LENGTH / length)
    # Add an "unknown" class at the threshold. Scale by sqrt(length) because symbols are not independent.
    candidate_bits = np.append(bits, threshold)
    odds = np.exp2((candidate_bits.min() - candidate_bits) * math.sqrt(length))
    return (
        language,
        odds[bits.argmin()] / odds.sum(),
        bool(min_bits > threshold),
        min_bits,
        length,
    )


def _count_ngrams_by_fold(labelled: DataFrame, order: int) -> DataFrame:
    texts = labelled.select("lang", "fold", encode_utf8("text").alias("text"))
    return texts.mapInArrow(
        partial(_count_partition_ngrams, order=order),
        "lang string, fold long, gram long, n long",
    )


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language and fold, pre-aggregating within the partition in a bounded buffer."""
    pending, pending_size = defaultdict(list), 0
    for batch in batches:
        keys = zip(batch["lang"].to_pylist(), batch["fold"].to_pylist(), strict=True)
        indices_by_key = defaultdict(list)
        for index, key in enumerate(keys):
            indices_by_key[key].append(index)
        for key, indices in indices_by_key.items():
            for chunk in iter_text_chunks(batch["text"].take(indices)):
                ngrams, counts = np.unique(
                    hash_ngrams(chunk, order)[0], return_counts=True
                )
                pending[key].append(
                    pa.table({"gram": ngrams.view(np.int64), "n": counts})
                )
                pending_size += len(ngrams)
                if pending_size > _MAX_PENDING_COUNTS:
                    yield from _sum_pending_counts(pending)
                    pending, pending_size = defaultdict(list), 0
    yield from _sum_pending_counts(pending)


def _sum_pending_counts(
    pending: dict[tuple[str, int], list[pa.Table]],
) -> Iterator[pa.RecordBatch]:
    for (lang, fold), partial_counts in pending.items():
        sums = (
            pa.concat_tables(partial_counts)
            .group_by("gram", use_threads=False)
            .aggregate([("n", "sum")])
        )
        keys = {"lang": pa.repeat(lang, len(sums)), "fold": pa.repeat(fold, len(sums))}
        yield from pa.table(
            keys | {"gram": sums["gram"], "n": sums["n_sum"]}
        ).to_batches()


def _group_by_language(table: pa.Table) -> Iterator[tuple[str, pa.Table]]:
    """Yield each language and its rows, in alphabetical order of language."""
    languages = table["lang"].combine_chunks().dictionary_encode()
    for index, language in sorted(
        enumerate(languages.dictionary.to_pylist()), key=lambda entry: entry[1]
    ):
        yield language, table.filter(languages.indices.to_numpy() == index)


def _build_in_memory_models(
    counts: pa.Table, count_col: str, order: int
) -> LanguageModels:
    return {
        language: CharacterModel.from_counts(
            group["gram"].to_numpy().view(np.uint64), group[count_col].to_numpy(), order
        )
        for language, group in _group_by_language(
            counts.filter(counts[count_col].to_numpy() > 0)
        )
    }


def _build_mapped_models(
    counts: DataFrame, count_col: str, order: int
) -> LanguageModels:
    return build_mapped_models(
        counts.select("lang", "gram", F.col(count_col).alias("n")).filter("n > 0"),
        order,
    )


def _estimate_cross_entropies(counts: DataFrame) -> dict[str, float]:
    """Estimate each language's cross-entropy on new text from its n-gram counts alone.

    The estimate is the empirical entropy plus a penalty of ``NOVEL_BITS`` per unseen n-gram. The rate of unseen
    n-grams is the Good-Turing estimate: the relative frequency of n-grams seen exactly once.
    """
    contexts = counts.groupBy("lang", F.shiftrightunsigned("gram", SYMBOL_BITS)).agg(
        F.expr("sum(n) AS total"),
        F.expr("sum(n * log2(n)) AS saved"),
        F.expr("count_if(n = 1) AS once"),
    )
    bits = F.expr(
        f"sum(total * log2(total) - saved + {NOVEL_BITS}D * once) / sum(total)"
    )
    return dict(contexts.groupBy("lang").agg(bits).collect())


def _compute_moments(
    holdout_predictions: DataFrame,
) -> dict[str, tuple[int, float, float, float]]:
    """Compute per-language cross-entropy statistics over correctly classified texts.

    Each tuple holds the degrees of freedom, total weight, weighted sum and weighted sum of squared deviations.
    """
    weight = 1 / (1 + SHORT_TEXT_LENGTH / F.col("n_symbols"))
    bits = F.col("cross_entropy")
    sum_squares = F.sum(weight * bits * bits) - F.sum(weight * bits) ** 2 / F.sum(
        weight
    )
    moments = (
        holdout_predictions.filter("lang_pred = lang AND n_symbols > 0")
        .select("lang", "cross_entropy", "n_symbols")
        .distinct()
        .groupBy("lang")
        .agg(F.count("*") - 1, F.sum(weight), F.sum(weight * bits), sum_squares)
    )
    return {row.lang: row[1:] for row in moments.collect()}


def _compute_rejection_thresholds(
    prior_means: Mapping[str, float],
    moments: Mapping[str, tuple],
    false_rejection_rate: float,
) -> RejectionThresholds:
    """Compute thresholds, shrinking each language's mean toward its prior and its variance toward the pooled variance.

    Means are not pooled because scripts with thousands of characters have several times the cross-entropy of alphabets.
    """

    def shrink_to_prior(
        prior: float, prior_weight: int, total: float, sample_weight: float
    ) -> float:
        return (prior * prior_weight + total) / (prior_weight + sample_weight)

    total_dof, _, _, total_sum_squares = np.sum(
        [np.zeros(4), *moments.values()], axis=0
    )
    pooled_variance = shrink_to_prior(
        SPREAD_BITS**2, SPREAD_PRIOR_TEXTS, total_sum_squares, total_dof
    )
    thresholds = {}
    for language, prior in prior_means.items():
        dof, weight, weighted_bits, sum_squares = moments.get(language, (0, 0, 0, 0))
        margin = math.sqrt(
            (1 / false_rejection_rate - 1)
            * shrink_to_prior(pooled_variance, SPREAD_PRIOR_TEXTS, sum_squares, dof)
        )
        thresholds[language] = round(
            shrink_to_prior(prior, MEAN_PRIOR_TEXTS, weighted_bits, weight), 9
        ), round(margin, 9)
    return thresholds
