import re
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from phreatic.llm import jobs
from phreatic.llm.kneser_ney import CharacterModel, MappedModel, hash_ngrams
from phreatic.llm.language import identify_languages, train_language_identifier
from tests.llm.support import (
    make_documents_df,
    make_df,
    random_prose,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import data_dir, index_by_key, get_physical_plan, records

LABELLED_SCHEMA = "text string, lang string"
# Syllables for three synthetic languages, plus a fourth that is excluded from training.
SYLLABLES = {
    "aa": "ka lo mi ne ru sa te",
    "bb": "ka lo sch ung ei ber ö",
    "cc": "да ло ми не ру са",
}
UNKNOWN_SYLLABLES = "zy xq wj fp gd hv"


def reference_probability(ngram_counts: Counter, ngram: str) -> float:
    """Compute the interpolated Kneser-Ney probability from its recursive definition."""
    if not ngram:
        return 2.0**-16
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in ngram_counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in ngram_counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(ngram_counts.values()).count(n) for n in (1, 2))
    discount = (n1 + 1) / (n1 + 2 * n2 + 2)
    return (
        (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(successor_counts) * lower_order_prob
        )
        / sum(successor_counts)
        if successor_counts
        else lower_order_prob
    )


def make_corpus(seed: int, docs_per_language: int) -> list[tuple[str, str]]:
    rng = Random(seed)
    return [
        (random_prose(rng, rng.randint(8, 200), syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(docs_per_language)
    ]


@pytest.fixture(scope="module")
def training(spark):
    return make_df(
        spark,
        LABELLED_SCHEMA,
        [
            *make_corpus(1, 300),
            (None, "aa"),
            ("", "dd"),
            (random_prose(Random(1), 50, UNKNOWN_SYLLABLES), None),
        ],
    )


@pytest.fixture(scope="module")
def identifier(training):
    return train_language_identifier(
        with_conflicting_columns(training, "calibrates", "gram", "n")
    )


def test_hashed_ngram_probabilities_match_reference():
    def extract_trigrams(text: str) -> list[str]:
        return [f"  {text} "[i : i + 3] for i in range(len(text) + 1)]

    train_text = "the cat sat on the mat that the rat ate"
    test_text = "a hat é then"
    model = CharacterModel.from_counts(
        *np.unique(hash_ngrams([train_text], 3)[0], return_counts=True), 3
    )
    hashes, lengths = hash_ngrams(["", "12 ?", "A  hat, É... then!"], 3)

    assert lengths.tolist() == [0, 0, len(test_text) + 1]
    assert model.probabilities(hashes) == pytest.approx(
        [
            reference_probability(Counter(extract_trigrams(train_text)), g)
            for g in extract_trigrams(test_text)
        ]
    )
    for context in hashes >> np.uint64(16) << np.uint64(16):
        assert model.probabilities(
            context + np.arange(2**16, dtype=np.uint64)
        ).sum() == pytest.approx(1)


def test_classifies_unseen_texts_and_rejects_unknown_language(spark, identifier):
    rng = Random(3)
    rows = [
        *make_corpus(2, 100),
        *((random_prose(rng, 30, UNKNOWN_SYLLABLES), None) for _ in range(20)),
    ]

    for row in records(
        identify_languages(make_df(spark, LABELLED_SCHEMA, rows), identifier)
    ):
        assert row["lang_pred"] == (row["lang"] or row["lang_pred"]) in SYLLABLES
        assert row["rejected"] == (row["lang"] is None) == (row["score"] < 0.5)


@pytest.mark.parametrize("few", [1, 4, 40])
def test_accepts_low_resource_language_and_rejects_unseen_script(spark, training, few):
    rng = Random(6)
    rare_syllables = "πα λο μι νε ρυ σα τε"
    unseen_syllables = "ბა გო დი ვე ზუ"
    # Add one mislabelled text when there are enough training samples.
    extra_texts = [random_prose(rng, 60, rare_syllables) for _ in range(few)] + [
        random_prose(rng, 200, SYLLABLES["bb"])
    ] * (few > 10)
    identifier = train_language_identifier(
        training.union(
            make_df(spark, LABELLED_SCHEMA, [(text, "ee") for text in extra_texts])
        )
    )

    languages, _, rejected, *_ = identifier.identify(
        [random_prose(rng, 30, rare_syllables) for _ in range(50)]
    )
    assert set(languages) == {"ee"} and not any(rejected)
    _, scores, rejected, *_ = identifier.identify(
        [random_prose(rng, n_words, unseen_syllables) for n_words in range(5, 200, 4)]
    )
    assert all(rejected) and max(scores) < 0.5
    assert (
        set(identifier.limits) == set(identifier.models)
        and np.isfinite(list(identifier.limits.values())).all()
    )
    assert identifier.limits["ee"][1] > 0


@pytest.mark.parametrize("few", [4, 9, 10, 40])
def test_rejects_unknown_language_in_same_alphabet_with_small_training_set(spark, few):
    rng = Random(few)
    known_syllables = SYLLABLES["aa"]
    unknown_syllables = "ak ol im en ur as et"
    rows = [(random_prose(rng, 100, known_syllables), "aa") for _ in range(few)]
    identifier = train_language_identifier(make_df(spark, LABELLED_SCHEMA, rows))

    for syllables in (known_syllables, unknown_syllables):
        _, scores, rejected, *_ = identifier.identify(
            [random_prose(rng, 60, syllables) for _ in range(100)]
        )
        assert (
            set(rejected)
            == {score < 0.5 for score in scores}
            == {syllables == unknown_syllables}
        )


def test_predictions_match_reference_models(spark):
    def extract_trigrams(text: str) -> list[str]:
        padded = "  " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
        return [padded[i : i + 3] for i in range(len(padded) - 2)]

    rows = make_corpus(7, 2)
    texts = [text[:40] for text, _ in make_corpus(8, 2)]
    ngram_counts = {
        lang: Counter(
            ngram
            for text, label in rows
            if label == lang
            for ngram in extract_trigrams(text)
        )
        for lang in SYLLABLES
    }
    identifier = train_language_identifier(
        make_df(spark, LABELLED_SCHEMA, rows), order=3
    )

    for row in records(identify_languages(make_documents_df(spark, texts), identifier)):
        cross_entropy = {
            lang: -np.log2(
                [
                    reference_probability(ngram_counts[lang], g)
                    for g in extract_trigrams(row["text"])
                ]
            ).mean()
            for lang in ngram_counts
        }
        assert (row["lang_pred"], row["cross_entropy"]) == (
            min(cross_entropy, key=cross_entropy.get),
            pytest.approx(min(cross_entropy.values())),
        )


def test_scores_full_text_and_marks_text_without_letters_undetermined(
    spark, identifier
):
    rng = Random(4)
    mostly_bb = random_prose(rng, 3000, SYLLABLES["aa"]) + random_prose(
        rng, 200_000, SYLLABLES["bb"]
    )
    df = with_conflicting_columns(
        make_documents_df(spark, [None, "", "12 + 3 ́", mostly_bb, mostly_bb]),
        "score",
        "lang_pred",
    )

    actual = index_by_key(
        identify_languages(df, identifier), "doc_id", "lang_pred", "score", "rejected"
    )
    assert actual[0] == actual[1] == actual[2] == ("und", 0.0, True)
    assert actual[3] == actual[4] == ("bb", pytest.approx(1, abs=0.01), False)


def test_mapped_models_match_in_memory_models_in_single_pass(spark, training):
    rng = Random(5)
    # Hangul is in the upper half of the symbol range, so its hashes are negative as Spark's signed longs.
    hangul_rows = [(random_prose(rng, 30, "하 흐 히 후 헤"), "ee") for _ in range(20)]
    training = training.union(make_df(spark, LABELLED_SCHEMA, hangul_rows))
    in_memory = train_language_identifier(training)
    mapped = train_language_identifier(training, task_ngrams=1100)
    texts = [text for text, _ in make_corpus(5, 10) + hangul_rows[:3] * 2] + [
        None,
        "",
        "12 ́",
        random_prose(rng, 30, UNKNOWN_SYLLABLES),
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, texts), "digest", "bits", "lang", "score"
    )

    expected, actual = (
        records(identify_languages(df, lang_identifier), "doc_id")
        for lang_identifier in (in_memory, mapped)
    )
    assert {type(model) for model in mapped.models.values()} == {MappedModel}
    plan = get_physical_plan(identify_languages(df, mapped))
    assert "Join" not in plan and plan.count("ArrowEvalPython") == 1
    assert actual == [pytest.approx(row, abs=1e-4) for row in expected]
    assert list(actual[0]) == list(expected[0])
    assert {row["rejected"] for row in actual} == {True, False}


def test_handles_ties_and_empty_training_set(spark):
    tied_df = make_df(
        spark, LABELLED_SCHEMA, [("same words", "yy"), ("same words", "xx")]
    )

    assert train_language_identifier(tied_df).identify(["words"])[:3] == [
        ("xx",),
        (pytest.approx(0.5),),
        (False,),
    ]
    untrained = train_language_identifier(tied_df.limit(0))
    actual = index_by_key(
        identify_languages(tied_df, untrained), "lang", "lang_pred", "rejected"
    )
    assert actual == dict.fromkeys(["xx", "yy"], ("und", False))
    assert identify_languages(tied_df.limit(0), untrained).count() == 0


def test_job_is_accurate_on_held_out_documents(spark):
    languages = {row["doc_id"]: row["lang"] for row in load_sample_table("documents")}
    predictions = records(jobs.language_id(spark, data_dir("sf0.01")))
    held_out = [row for row in predictions if row["held_out"]]

    assert len(predictions) == len(languages)
    assert {row["doc_id"] for row in held_out} == {
        n for n in languages if zlib.crc32(str(n).encode()) % 4 == 2
    }
    assert (
        np.mean([row["lang_pred"] == languages[row["doc_id"]] for row in held_out])
        > 0.98
    )
    assert np.mean([row["rejected"] for row in held_out]) <= 0.01
