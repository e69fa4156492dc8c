"""Tests for the toxicity and quality classifiers and their training sample. Insults and junk text are synthetic."""

import re
import zlib
from collections import Counter
from functools import reduce
from itertools import product
from random import Random

import numpy as np
import pytest

from phreatic.llm import jobs
from phreatic.llm.line_features import LINE_FEATURES, extract_line_features
from phreatic.llm.quality import LineChains, score_quality, train_quality_model
from phreatic.llm.toxicity import score_toxicity, train_toxicity_model
from phreatic.llm.training import sample_labelled_documents
from tests.llm.support import (
    TEXT_SCHEMA,
    make_documents_df,
    make_df,
    random_prose,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import data_dir, index_by_key, records

LABEL_SCHEMA = "doc_id long, label int"


def random_toxic_text(random: Random) -> str:
    return f"{random_prose(random, random.randint(1, 80))} {random.choice(['grobnik', 'Zwutch!'])} {random_prose(random, 5)}"


def random_paragraphs(random: Random, num_lines: int) -> str:
    return "\n".join(
        random_prose(random, random.randint(5, 40)) for _ in range(num_lines)
    )


def random_junk_text(random: Random, num_lines: int) -> str:
    corrupt_line = random.choice(
        [lambda line: line.replace(" ", " | "), lambda line: f"{line.split()[0]} " * 30]
    )
    return "\n".join(
        map(corrupt_line, random_paragraphs(random, num_lines).splitlines())
    )


def make_labelled_data(spark, make_positive, make_negative) -> tuple:
    """Build documents and labels for 300 texts with 2% label noise, plus a null and an empty text."""
    random = Random(1)
    texts = [
        make_positive(random) if doc_id % 3 == 0 else make_negative(random)
        for doc_id in range(300)
    ]
    labels = [
        (doc_id, int((doc_id % 3 == 0) != (doc_id % 50 == 7))) for doc_id in range(302)
    ]
    return with_conflicting_columns(
        make_documents_df(spark, [*texts, None, ""]), "label", "id"
    ), make_df(spark, LABEL_SCHEMA, labels)


@pytest.fixture(scope="module")
def toxicity(spark):
    return train_toxicity_model(
        *make_labelled_data(
            spark, random_toxic_text, lambda random: random_prose(random, 50)
        ),
        "label",
    )


@pytest.fixture(scope="module")
def quality(spark):
    training_data = make_labelled_data(
        spark,
        lambda r: random_paragraphs(r, r.randint(1, 8)),
        lambda r: random_junk_text(r, r.randint(1, 8)),
    )
    return train_quality_model(*training_data, "label", max_lines=1000)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    documents_df = make_documents_df(spark, map(str, range(500)))
    labels_df = make_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(900)])
    first, second = (
        index_by_key(
            sample_labelled_documents(
                documents_df.repartition(n),
                labels_df.repartition(n),
                "label",
                40,
                "doc_id",
                "text",
            ),
            "id",
            "text",
        )
        for n in (1, 5)
    )
    assert first == second and len(first) == 40


def test_sample_deduplicates_ids_and_uses_majority_label(spark):
    documents_df = make_df(
        spark,
        TEXT_SCHEMA,
        [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")],
    )
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [(1, 0), (1, 0), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (9, 1)],
    )
    sample_df = sample_labelled_documents(
        documents_df, labels_df, "label", 10, "doc_id", "text"
    )
    assert index_by_key(sample_df, "id", "text", "label") == {
        1: ("a", False),
        2: (None, True),
    }


def test_detects_insults_in_unseen_texts_of_any_length(spark, toxicity):
    random = Random(2)
    toxic = [
        *(random_toxic_text(random) for _ in range(50)),
        random_prose(random, 200_000) + " GROBNIK",
    ]
    clean = [
        *(random_prose(random, 60) for _ in range(50)),
        random_prose(random, 200_000),
        None,
        "",
        "x",
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(
            make_documents_df(spark, toxic + clean), "score", "predicted"
        ),
        toxicity,
    )

    assert index_by_key(scored_df, "doc_id", "predicted") == dict(
        enumerate([1] * len(toxic) + [0] * len(clean))
    )


def test_vocabulary_retains_rare_insults_alongside_frequent_ones(spark):
    def embed_in_prose(word: str) -> str:
        return f"{random_prose(random, random.randint(0, 8))} {word} {random_prose(random, random.randint(0, 3))}".strip()

    random = Random(7)
    insults = [
        "".join(random.choices("абвгдежзиклмнопрстуфхцчшэюя", k=8)) for _ in range(500)
    ]
    toxic = insults[:200] * 20 + insults[200:] * 12
    clean = [random_prose(random, 1) for _ in range(12_000)]
    labels_df = make_df(
        spark, LABEL_SCHEMA, enumerate([1] * len(toxic) + [0] * len(clean))
    )
    model = train_toxicity_model(
        make_documents_df(spark, map(embed_in_prose, toxic + clean)), labels_df, "label"
    )

    assert set(model.vocabulary.occurrences(insults)[0]) == set(range(len(insults)))
    max_clean_score = model.scores([random_prose(random, 20) for _ in range(500)]).max()
    assert max_clean_score < 0.5 and max_clean_score < model.scores(insults).min()


def test_distributed_training_matches_driver_training(spark, monkeypatch):
    monkeypatch.setattr(
        "phreatic.llm.toxicity._TRAINING_STEPS", 8
    )  # Each step is a Spark job.
    training_data = make_labelled_data(
        spark, random_toxic_text, lambda random: random_prose(random, 50)
    )
    driver_model = train_toxicity_model(*training_data, "label")
    distributed_model = train_toxicity_model(
        *training_data, "label", collected_features=0
    )

    assert driver_model.weights.any()
    assert [*distributed_model.weights, distributed_model.bias] == pytest.approx(
        [*driver_model.weights, driver_model.bias]
    )


def test_ratios_and_scores_match_reference_ngram_implementation(spark):
    def hash_ngrams(text: str | None) -> set[int]:
        padded = " " + re.sub("[^a-z]", " ", (text or "").lower()) + " "
        ngrams = {
            padded[start : start + n]
            for n in (3, 4, 5)
            for start in range(len(padded) - n + 1)
        }
        return {
            reduce(lambda acc, char: (acc + ord(char)) * 0x9E3779B1 % 2**32, ngram, 0)
            >> 10
            for ngram in ngrams
        }

    documents_df, labels_df = make_labelled_data(
        spark, random_toxic_text, lambda random: random_prose(random, 50)
    )
    text_by_id = index_by_key(documents_df, "doc_id", "text")
    label_by_id = index_by_key(labels_df, "doc_id", "label")
    docs_by_class = [
        [
            hash_ngrams(text)
            for doc_id, text in text_by_id.items()
            if label_by_id[doc_id] == label
        ]
        for label in (0, 1)
    ]
    clean, toxic = counts_by_class = [
        Counter(ngram for doc_ngrams in docs for ngram in doc_ngrams)
        for docs in docs_by_class
    ]

    def compute_g_statistic(ngram: int) -> float:
        observed = np.array(
            [
                [counts[ngram], len(docs) - counts[ngram]]
                for counts, docs in zip(counts_by_class, docs_by_class, strict=True)
            ]
        )
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        return (
            2
            * observed[observed > 0]
            @ np.log(observed[observed > 0] / expected[observed > 0])
        )

    normalizer = (clean.total() + len(clean + toxic)) / (
        toxic.total() + len(clean + toxic)
    )
    ratios = {
        ngram: np.log((toxic[ngram] + 1) / (clean[ngram] + 1) * normalizer)
        for ngram in sorted(clean + toxic)
        if compute_g_statistic(ngram) >= 15.1
    }
    model = train_toxicity_model(documents_df, labels_df, "label")
    assert dict(
        zip(model.vocabulary.grams.tolist(), model.ratios, strict=True)
    ) == pytest.approx(ratios)

    coefficients = {
        ngram: ratio * weight
        for (ngram, ratio), weight in zip(ratios.items(), model.weights, strict=True)
    }
    log_odds = {
        doc_id: model.bias
        + sum(coefficients.get(ngram, 0) for ngram in hash_ngrams(text))
        for doc_id, text in text_by_id.items()
    }
    scores = index_by_key(score_toxicity(documents_df, model), "doc_id", "score")
    assert scores == pytest.approx(
        {doc_id: 1 / (1 + np.exp(-value)) for doc_id, value in log_odds.items()}
    )


@pytest.mark.parametrize("label", [0, 1])
@pytest.mark.parametrize(
    ("train", "score"),
    [(train_toxicity_model, score_toxicity), (train_quality_model, score_quality)],
)
def test_single_class_training_and_inclusive_threshold(spark, train, score, label):
    documents_df = make_documents_df(
        spark, [random_prose(Random(n), 20) for n in range(12)]
    )
    model = train(
        documents_df,
        make_df(spark, LABEL_SCHEMA, [(n, label) for n in range(12)]),
        "label",
    )
    first_doc_df = documents_df.filter("doc_id = 0")
    result = score(first_doc_df, model).first()

    assert result.predicted == label
    assert [
        score(first_doc_df, model, threshold).first().predicted
        for threshold in (result.score, result.score + 1e-9)
    ] == [1, 0]


def test_learns_simple_case_from_few_labels(spark):
    documents_df = make_documents_df(
        spark,
        ["you grobnik", "a grobnik too", "grobnik", "you too", "a good day", "good"],
    )
    model = train_toxicity_model(
        documents_df,
        make_df(spark, LABEL_SCHEMA, enumerate([1, 1, 1, 0, 0, 0])),
        "label",
    )
    assert (model.scores(["such a grobnik", "such a day"]) >= 0.5).tolist() == [
        True,
        False,
    ]


def test_scores_are_independent_of_other_texts_in_batch(toxicity, quality):
    texts = ["grob", "nik", "", "a | b\n\na | b", "Zwutch, lo mine."]

    assert toxicity.scores(texts).tolist() == [
        toxicity.scores([text])[0] for text in texts
    ]
    assert quality.label(texts)[0] == pytest.approx(
        [quality.label([text])[0][0] for text in texts]
    )


def test_line_features():
    lines = extract_line_features(["  Go go go 42 |\r\n\n \nEnd.\nEnd.", "", "x"])
    first, _, repeated, _ = (
        dict(zip(LINE_FEATURES, row, strict=True)) for row in lines.features
    )

    assert lines.counts.tolist() == [3, 0, 1]
    assert list(zip(lines.starts, lines.ends, strict=True)) == [
        (2, 15),
        (20, 24),
        (25, 29),
        (0, 1),
    ]
    shares = [
        first[f"{name}_share"]
        for name in (
            "upper_case",
            "digit",
            "symbol",
            "stuttered_word",
            "letterless_word",
        )
    ]
    assert shares == pytest.approx([1 / 13, 2 / 13, 1 / 13, 1 / 5, 2 / 5])
    assert (
        first["repeats_earlier_line"],
        repeated["repeats_earlier_line"],
        repeated["ends_in_punctuation"],
    ) == (0, 1, 1)


def test_marginals_match_brute_force_enumeration():
    line_counts = [4, 0, 1, 6]
    potentials = np.random.default_rng(3).normal(0, 2, sum(line_counts))
    expected = []
    for doc_potentials in np.split(potentials, np.cumsum(line_counts)[:-1]):
        paths = np.array(list(product([0, 1], repeat=len(doc_potentials))))
        path_weights = np.exp(
            paths @ doc_potentials + 1.5 * (np.diff(paths) == 0).sum(axis=1)
        )
        expected.extend(path_weights @ paths / path_weights.sum())

    assert LineChains(np.array(line_counts), np.ones(sum(line_counts))).marginals(
        potentials, 1.5
    ) == pytest.approx(expected)


@pytest.mark.parametrize(("spread", "cohesion"), [(2, 1.5), (0.01, 9), (40, -3)])
def test_long_text_marginals_match_sequential_forward_backward(spread, cohesion):
    def compute_forward_messages(doc_potentials: np.ndarray) -> np.ndarray:
        transition = np.exp(cohesion * np.eye(2))
        messages = [np.ones(2)]
        for potential in doc_potentials:
            message = messages[-1] * [np.exp(potential), 1] @ transition
            messages.append(message / message.sum())
        return np.array(messages)[:-1]

    line_counts = [255, 256, 0, 257, 3, 512, 5000]
    potentials = np.random.default_rng(3).normal(0, spread, sum(line_counts))
    expected = []
    for doc_potentials in np.split(potentials, np.cumsum(line_counts)[:-1]):
        good, bad = (
            compute_forward_messages(doc_potentials)
            * compute_forward_messages(doc_potentials[::-1])[::-1]
        ).T
        expected.extend(
            good * np.exp(doc_potentials) / (good * np.exp(doc_potentials) + bad)
        )

    chains = LineChains(np.array(line_counts), np.ones(sum(line_counts)))
    assert chains.marginals(potentials, cohesion) == pytest.approx(expected, abs=1e-9)
    assert len(chains.forward.steps) + len(chains.forward.hops) < 300


def test_quality_scores_match_brute_force_enumeration(spark, quality):
    def compute_reference_score(text: str) -> float:
        features = (
            extract_line_features([text]).features - quality.centre
        ) / quality.spread
        padded = np.pad(features, [(1, 1), (0, 0)])
        context_features = [
            [
                *features[n],
                *padded[n],
                *padded[n + 2],
                n == 0,
                n == len(features) - 1,
                1,
            ]
            for n in range(len(features))
        ]
        paths = np.array(list(product([0, 1], repeat=len(features))))
        path_scores = paths @ (
            context_features @ quality.weights
        ) + quality.cohesion * (np.diff(paths) == 0).sum(axis=1)
        p_good = np.average(
            paths, axis=0, weights=np.exp(path_scores - path_scores.max())
        )
        return np.average(
            p_good, weights=[len(line.strip()) for line in text.splitlines()]
        )

    random = Random(5)
    texts = [
        f"{random_paragraphs(random, 1 + n % 3)}\n{random_junk_text(random, 1 + n % 4)}\n{random_paragraphs(random, 1)}"
        for n in range(12)
    ]
    scores = index_by_key(
        score_quality(make_documents_df(spark, texts), quality), "doc_id", "score"
    )
    assert scores == pytest.approx(dict(enumerate(map(compute_reference_score, texts))))


def test_lines_are_labelled_individually_and_weighted_by_length(spark, quality):
    random = Random(4)
    texts = [
        f"{random_paragraphs(random, 8)}\n\n{random_junk_text(random, 8)}",
        random_paragraphs(random, 5000),
        random_junk_text(random, 3),
        None,
        " \n",
    ]
    mixed, *others = records(
        score_quality(
            with_conflicting_columns(make_documents_df(spark, texts), "lines", "score"),
            quality,
        ),
        "doc_id",
    )

    labels = [line["good"] for line in mixed["lines"]]
    assert labels[:6] == [True] * 6 and labels[-6:] == [False] * 6
    lengths = [line["end"] - line["start"] for line in mixed["lines"]]
    assert mixed["score"] == pytest.approx(
        np.average([line["p_good"] for line in mixed["lines"]], weights=lengths)
    )
    assert [(row["predicted"], len(row["lines"])) for row in others] == [
        (1, 5000),
        (0, 3),
        (0, 0),
        (0, 0),
    ]


def test_handles_empty_labels_and_empty_input(spark):
    documents_df = make_df(spark, TEXT_SCHEMA, [(None, "twice"), (None, "twice")])
    labels_df = make_df(spark, LABEL_SCHEMA, [])
    toxicity_model = train_toxicity_model(documents_df, labels_df, "label")
    quality_model = train_quality_model(documents_df, labels_df, "label")

    assert [
        row["score"] for row in records(score_toxicity(documents_df, toxicity_model))
    ] == pytest.approx([1 / 3] * 2)
    assert [
        row["score"] for row in records(score_quality(documents_df, quality_model))
    ] == [0.5, 0.5]
    assert (
        score_toxicity(documents_df.limit(0), toxicity_model).count()
        == score_quality(documents_df.limit(0), quality_model).count()
        == 0
    )


@pytest.mark.parametrize(
    ("job", "label", "threshold"),
    [(jobs.toxicity_scores, "toxic", 0.5), (jobs.quality_scores, "quality", 0.3)],
)
def test_jobs_are_accurate_on_held_out_labels(spark, job, label, threshold):
    true_labels = {
        row["doc_id"]: row[label] for row in load_sample_table("labels", "sf0.1")
    }
    results = records(job(spark, data_dir("sf0.1")))

    assert len(results) == len(load_sample_table("documents", "sf0.1"))
    for row in results:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
    for class_label in (0, 1):
        is_correct = [
            row["predicted"] == class_label
            for row in results
            if row["held_out"] and true_labels.get(row["doc_id"]) == class_label
        ]
        assert np.mean(is_correct) > 0.8
