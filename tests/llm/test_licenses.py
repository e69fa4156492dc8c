import re
from random import Random

import pytest

from phreatic.llm import jobs
from phreatic.llm.license_templates import BASE_PHRASES
from phreatic.llm.licenses import scan_licenses
from tests.llm.support import (
    TEXT_SCHEMA,
    make_documents_df,
    make_df,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import data_dir, index_by_key, get_physical_plan, records

BASE_COLUMNS = ["n_words", "n_base", "first_word", "last_word", "base_labels"]
NOTICE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"


def reference_license_match(text: str | None) -> tuple:
    words = [
        word.decode()
        for word in re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    ]
    matches = [
        (start, label)
        for label, phrase in BASE_PHRASES
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_phrases_match_brute_force(spark):
    rng = Random(1)
    fragments = [
        "under the",
        "MIT license",
        "Apache",
        "License, Version 2.0",
        "CC BY-NC",
        "cc",
        "by",
        "nc",
        "é",
        "\n",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(150)]
    texts += [
        None,
        "",
        "...",
        "cc by",
        "cc by nc",
        "cc by nc",
        "UNDER THE MİT LICENSE",
        "cc by nc " * 3000,
    ]
    texts += ["filler " * 200_000 + "under the MIT license"]

    actual = index_by_key(
        scan_licenses(make_documents_df(spark, texts)), "doc_id", *BASE_COLUMNS
    )
    assert actual == {
        doc_id: reference_license_match(text) for doc_id, text in enumerate(texts)
    }


def test_matches_edited_notice_as_one_span_and_ignores_fragments(spark):
    texts = [
        f"x {NOTICE} y",
        NOTICE.replace("eight", "eight and also"),
        NOTICE.replace("eight ", ""),
        NOTICE.replace("eight", "eight" + " far" * 20),
        "one two three four five six",
        f"{NOTICE} {NOTICE}",
    ]
    spans_by_doc = index_by_key(
        scan_licenses(make_documents_df(spark, texts), notices=[("count", NOTICE)]),
        "doc_id",
        "spans",
    )

    assert [
        [(span["start"], span["end"], span["score"]) for span in spans_by_doc[n]]
        for n in range(len(texts))
    ] == [
        [(1, 17, 1.0)],
        [(0, 18, 16 / 18)],
        [(0, 15, 15 / 16)],
        [],
        [],
        [(0, 16, 1.0), (16, 32, 1.0)],
    ]


def test_distinguishes_license_names_differing_by_one_word(spark):
    result = scan_licenses(
        make_documents_df(
            spark,
            ["the GNU General Public License, version 3; or under the MIT license"],
        )
    )
    assert index_by_key(result, "doc_id", "base_labels", "labels", "score") == {
        0: ("mit", "gpl-3,mit", 1.0)
    }


@pytest.mark.parametrize("partitions", [1, 3])
def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, partitions):
    docs = (
        [(1, "cc by nc, cc by nc")] * 3
        + [(1, "other")]
        + [(None, "x cc by nc"), (2, None)] * 2
    )
    docs = make_df(spark, TEXT_SCHEMA, docs).repartition(partitions)
    result = scan_licenses(
        with_conflicting_columns(
            docs, "words", "position", "label", "score", "origin", "copies"
        )
    )

    assert [
        (row["doc_id"], row["n_base"], row["score"])
        for row in records(result, "doc_id", "n_base")
    ] == [
        *[(None, 1, 1.0)] * 2,
        (1, 0, 0.0),
        *[(1, 2, 1.0)] * 3,
        *[(2, 0, 0.0)] * 2,
    ]
    assert scan_licenses(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(docs, notices=[("short", "two words")])


def test_job_matches_brute_force_in_single_scan_without_python_udfs(spark):
    result = jobs.license_scan(spark, data_dir("sf0.01"))

    plan = get_physical_plan(result)
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", plan)
    assert index_by_key(result, "doc_id", *BASE_COLUMNS) == {
        row["doc_id"]: reference_license_match(row["text"])
        for row in load_sample_table("documents")
    }
