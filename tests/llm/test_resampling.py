"""Test importance resampling and quickselect against pure-Python reference implementations."""

import hashlib
import math
import re
import zlib
from collections import Counter
from random import Random

import pytest

from phreatic.llm import jobs
from phreatic.llm.quickselect import find_kth_smallest_key
from phreatic.llm.resampling import HashedNgramFeatures, sample_by_weight, resample
from tests.llm.support import (
    TEXT_SCHEMA,
    make_documents_df,
    make_df,
    random_prose,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import data_dir, index_by_key

COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def gumbel_noise(doc_id: int | None) -> int:
    hash_value = int(
        hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[
            :8
        ],
        16,
    )
    return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 4294967296)))


def reference_resample(
    rows: list[tuple],
    target: list[str | None],
    max_order: int = 2,
    n_buckets: int = 10_000,
) -> Counter:
    def tokenize(text: str | None) -> list[str]:
        lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    def hash_features(text: str | None) -> list[int]:
        tokens = tokenize(text)
        ngrams = [
            tokens[i : i + n]
            for n in range(1, max_order + 1)
            for i in range(len(tokens) - n + 1)
        ]
        return [zlib.crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]

    source_counts = Counter(
        bucket for _, text in rows for bucket in hash_features(text)
    )
    target_counts = Counter(bucket for text in target for bucket in hash_features(text))
    source_total = source_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    log_ratios = [
        math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in range(n_buckets)
    ]
    short_docs, candidates = [], []
    for doc_id, text in rows:
        feature_weights = [log_ratios[bucket] for bucket in hash_features(text)]
        weight = sum(feature_weights) // len(feature_weights) if feature_weights else 0
        (candidates if len(tokenize(text)) >= 20 else short_docs).append(
            (doc_id, len(feature_weights), weight, weight + gumbel_noise(doc_id))
        )
    candidates.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    sample_size = 25 * len(candidates) // 100
    return Counter(
        (*row, rank if rank <= sample_size else None)
        for rank, row in enumerate(candidates + short_docs, start=1)
    )


def count_result_rows(result) -> Counter:
    return Counter(map(tuple, result.select(COLUMNS).collect()))


@pytest.mark.parametrize(
    "features", [HashedNgramFeatures(), HashedNgramFeatures(longest=3, buckets=97)]
)
def test_resampling_matches_reference_on_edge_cases(spark, features):
    rng = Random(2)
    texts = [
        None,
        "",
        "?!",
        "One",
        "É é ÉA_b\0c",
        "w " * 19,
        "w " * 20,
        random_prose(rng, 200_000),
    ]
    rows = list(
        enumerate(
            [*texts, *(random_prose(rng, rng.randint(1, 80)) for _ in range(120))]
        )
    )
    rows += [*rows[20:60], (None, rows[30][1]), (None, None)]
    target = [None, "", *(random_prose(rng, 30, "ka lo mi zu") for _ in range(20))]
    df = with_conflicting_columns(
        make_df(spark, TEXT_SCHEMA, rows),
        "rank",
        "score",
        "weight",
        "row",
        "id",
        "serial",
        "row_no",
    )
    result = resample(
        df.repartition(5), make_documents_df(spark, target), features=features
    )

    assert count_result_rows(result) == reference_resample(
        rows, target, features.longest, features.buckets
    )
    assert result.select(
        "row", "id", "serial", "row_no", "`a.b c`"
    ).distinct().collect() == [("clash",) * 5]


def test_samples_documents_similar_to_target_and_keeps_text(spark):
    rng = Random(3)
    texts = [
        random_prose(rng, 60, "zu bi fo" if n % 4 == 0 else "ka lo mi")
        for n in range(400)
    ]
    target_df = make_documents_df(
        spark, [random_prose(rng, 300, "zu bi fo") for _ in range(80)]
    )
    sampled = index_by_key(
        resample(make_documents_df(spark, texts), target_df, 10, keep_text=True).filter(
            "rank > 0"
        ),
        "doc_id",
        "text",
    )

    assert len(sampled) == 40 and sum(n % 4 == 0 for n in sampled) >= 34
    assert all(text == texts[n] for n, text in sampled.items())


def test_breaks_ties_by_smallest_id_and_assigns_distinct_ranks_to_duplicates(spark):
    schema = "doc_id long, n_words long, weight long"
    tied_df = make_df(
        spark, schema, [(n, 20, -gumbel_noise(n)) for n in [5, None, 3, 9, 1, 7]]
    )
    assert index_by_key(sample_by_weight(tied_df, 50), "doc_id", "rank") == {
        1: 1,
        3: 2,
        5: 3,
        7: None,
        9: None,
        None: None,
    }

    duplicates_df = sample_by_weight(make_df(spark, schema, [(1, 20, 0)] * 11), 50)
    assert Counter(row["rank"] for row in duplicates_df.collect()) == {
        None: 6,
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        5: 1,
    }


def test_handles_empty_inputs_and_too_few_candidates(spark):
    rows = [(n, "word " * 30) for n in range(3)]
    assert count_result_rows(
        resample(make_df(spark, TEXT_SCHEMA, rows), make_documents_df(spark, []))
    ) == reference_resample(rows, [])
    assert (
        resample(
            make_documents_df(spark, []), make_documents_df(spark, ["text"])
        ).count()
        == 0
    )


@pytest.mark.parametrize(("k", "pivots"), [(1, 24), (130, 2), (420, 24), (600, 24)])
def test_quickselect_matches_full_sort(spark, k, pivots):
    rng = Random(4)
    keys = [(rng.randint(-20, 20), rng.choice("abcé")) for _ in range(400)] + [
        (3, "hot")
    ] * 200
    key = find_kth_smallest_key(
        make_df(spark, "a long, b string", keys), ["a", "b"], k, pivots
    )

    assert tuple(spark.range(1).select(key).first()[0]) == sorted(keys)[k - 1]


def test_quickselect_rejects_k_greater_than_row_count(spark):
    with pytest.raises(ValueError, match="no key number 4"):
        find_kth_smallest_key(spark.range(3), ["id"], 4)


def test_job_matches_reference_on_sample_corpus(spark):
    rows = [(row["doc_id"], row["text"]) for row in load_sample_table("documents")]
    result = jobs.importance_sample(spark, data_dir("sf0.01"))

    assert count_result_rows(result) == reference_resample(
        rows, [row["text"] for row in load_sample_table("benchmark")]
    )
    assert {dtype for _, dtype in result.dtypes} == {"bigint"}
