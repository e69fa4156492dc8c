"""Importance resampling: select the documents most similar to a target corpus.

This follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Both corpora are
bags of hashed word n-grams. Scores are fixed-point integers (thousandths), so results do not depend on summation order.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.llm.draws import gumbel_noise
from phreatic.llm.quickselect import find_kth_smallest_key
from phreatic.llm.texts import (
    annotate_texts,
    split_words,
    iter_text_chunks,
    encode_utf8,
)
from phreatic.operators.ordering import number_skewed_groups
from phreatic.sources.files import materialize

SCALE = 1000

# Lookup table for updating a CRC-32 with one space, indexed by the checksum's low byte.
_CRC_AFTER_SPACE = np.array(
    [zlib.crc32(b" ", low_byte) for low_byte in range(256)], np.uint32
)


@dataclass(frozen=True)
class HashedNgramFeatures:
    """N-grams of 1 to ``longest`` words from ``split_words``, hashed with CRC-32 into ``buckets`` buckets."""

    longest: int = 2
    buckets: int = 10_000

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word count of each text, and the text index and hash bucket of each n-gram."""
        words_by_text = list(map(split_words, texts))
        words = list(chain.from_iterable(words_by_text))
        n_words = np.array(list(map(len, words_by_text)))
        word_to_text = np.repeat(np.arange(len(texts)), n_words)
        checksums = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
        text_indices, hashes = [word_to_text], [checksums]
        for offset in range(1, self.longest):
            # Update the checksums incrementally to avoid building n-gram strings.
            prefix_checksums = _CRC_AFTER_SPACE[checksums & 0xFF] ^ (checksums >> 8)
            checksums = np.fromiter(
                map(zlib.crc32, words[offset:], prefix_checksums.tolist()), np.uint32
            )
            within_text = word_to_text[offset:] == word_to_text[:-offset]
            text_indices.append(word_to_text[offset:][within_text])
            hashes.append(checksums[within_text])
        return (
            n_words,
            np.concatenate(text_indices),
            np.concatenate(hashes) % self.buckets,
        )


DEFAULT_FEATURES = HashedNgramFeatures()


def resample(
    documents: DataFrame,
    target_df: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    features: HashedNgramFeatures = DEFAULT_FEATURES,
    keep_text: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Weight documents against ``target_df`` with ``add_importance_weights``, then apply ``sample_by_weight``.

    The corpus is scanned twice and not shuffled. The text column is dropped unless ``keep_text`` is set, so
    that only small rows are materialized and sorted.
    """
    log_ratios = compute_log_ratios(
        *(
            count_features_by_bucket(df, features, text_col)
            for df in (documents, target_df)
        )
    )
    weighted_df = add_importance_weights(documents, log_ratios, features, text_col)
    return sample_by_weight(
        weighted_df if keep_text else weighted_df.drop(text_col),
        percent,
        min_words,
        seed,
        id_col,
    )


def count_features_by_bucket(
    documents: DataFrame,
    features: HashedNgramFeatures = DEFAULT_FEATURES,
    text_col: str = "text",
) -> np.ndarray:
    """Count n-grams per hash bucket across all texts, including duplicate rows. Empty input returns zeros."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for chunk in chain.from_iterable(
            iter_text_chunks(batch[0]) for batch in batches
        ):
            counts += np.bincount(features.of(chunk)[2], minlength=features.buckets)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partial_counts_df = documents.select(
        encode_utf8(text_col).alias("text")
    ).mapInArrow(count_partition, "bucket long, n long")
    bucket_counts = (
        partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.zeros(features.buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    return totals


def compute_log_ratios(
    source_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return the fixed-point log ratio of target to source probability per bucket, with add-one smoothing."""
    source_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (source_counts, target_counts)
    )
    ratios = (
        (target_counts + 1.0) * source_total / ((source_counts + 1.0) * target_total)
    )
    return np.floor(SCALE * np.log(ratios)).astype(np.int64)


def add_importance_weights(
    documents: DataFrame,
    log_ratios: np.ndarray,
    features: HashedNgramFeatures = DEFAULT_FEATURES,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the mean log ratio of the text's n-grams, rounded down.

    Null texts and texts without words get weight 0. Existing columns with the output names are overwritten.
    """

    def compute_weights(texts: list[str]) -> list[np.ndarray]:
        n_words, text_indices, buckets = features.of(texts)
        n_features = np.bincount(text_indices, minlength=len(texts))
        totals = np.bincount(
            text_indices, log_ratios[buckets], minlength=len(texts)
        ).astype(np.int64)
        return [n_words, n_features, totals // np.maximum(n_features, 1)]

    return annotate_texts(
        documents,
        text_col,
        "n_words long, n_features long, weight long",
        compute_weights,
    )


def sample_by_weight(
    weighted_df: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    id_col: str = "doc_id",
) -> DataFrame:
    """Add ``score`` (weight plus Gumbel noise) to every row, and a 1-based ``rank`` to the selected rows.

    Selects exactly the top ``percent`` by score, rounded down, of the rows with at least ``min_words`` words.
    Quickselect finds the cutoff, so only selected rows are sorted. Ties are broken by ascending id, nulls last.
    Duplicate rows are counted and ranked separately, so some copies may not be selected. Empty input
    returns an empty result, and existing columns with the output names are overwritten.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"Cannot draw {percent}% of the rows.")
    doc_id = F.col(id_col)
    scored_df = weighted_df.withColumn(
        "score", F.col("weight") + F.floor(SCALE * gumbel_noise(seed, doc_id))
    )
    sort_keys = {
        "descending": -F.col("score"),
        "unnamed": doc_id.isNull(),
        "id": doc_id,
        "n_words": F.col("n_words"),
        "serial": F.monotonically_increasing_id(),
    }
    keyed_df = materialize(
        scored_df.select(
            F.struct("*").alias("row"),
            *(value.alias(name) for name, value in sort_keys.items()),
        )
    )

    is_candidate = F.col("n_words") >= min_words
    sample_size = keyed_df.filter(is_candidate).count() * percent // 100
    is_selected = F.lit(False)
    if sample_size:
        is_selected = is_candidate & (
            F.struct(*sort_keys)
            <= find_kth_smallest_key(
                keyed_df.filter(is_candidate), list(sort_keys), sample_size
            )
        )
    selected_df = number_skewed_groups(
        keyed_df.filter(is_selected).withColumn("drawn", F.lit(True)),
        ["drawn"],
        list(sort_keys),
    )
    ranked_df = selected_df.unionByName(
        keyed_df.filter(~is_selected), allowMissingColumns=True
    )
    return ranked_df.select(
        F.col("row").withField("rank", F.col("position") + 1).alias("row")
    ).select("row.*")
