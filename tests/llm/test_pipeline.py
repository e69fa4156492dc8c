"""Test the corpus pipeline. The email address in the test data is fictitious."""

from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from phreatic.sources.files import materialize
from tests.llm.support import make_df, random_prose, with_conflicting_columns
from tests.support import make_arrow_table, records

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = random_prose(Random(1), 15)


@pytest.fixture
def folder(tmp_path):
    benchmark = make_arrow_table(
        "item_id long, text string", [{"item_id": 1, "text": QUESTION}]
    )
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, []), tmp_path / "documents.parquet"
    )
    return str(tmp_path)


def test_each_stage_affects_only_targeted_rows(spark, folder):
    rng = Random(2)
    texts = dict(enumerate(random_prose(rng, 100) for _ in range(300)))
    long_text = random_prose(rng, 30_000)
    texts |= {
        300: None,
        301: "",
        302: "12 34",
        303: long_text,
        304: long_text + " kalo",
        305: texts[0].upper(),
    }
    texts |= {
        306: f"{random_prose(rng, 50)} {QUESTION}",
        307: f"{random_prose(rng, 200)} kalo@mine.example.com",
    }
    rows = [
        (n, text, "aa", f"src{n % 7}", len(text or "")) for n, text in texts.items()
    ]
    rows += [
        rows[1],
        (308, random_prose(rng, 100, "zy xq wj fp"), None, "src0", None),
        (None, random_prose(rng, 99), None, None, None),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows),
        "score",
        "rejected",
        "row",
        "spans",
        "count",
    )

    columns = docs.columns
    snapshots = [records(docs, "doc_id")]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, folder))
        snapshots.append(records(docs, "doc_id"))
    input_rows, language_filtered, deduplicated, decontaminated, redacted, mixed = (
        snapshots
    )

    assert language_filtered == [
        row for row in input_rows if row["doc_id"] not in (300, 301, 302, 308)
    ]
    assert [row["doc_id"] for row in deduplicated] == [None, *range(300), 303, 306, 307]
    assert decontaminated == [row for row in deduplicated if row["doc_id"] != 306]
    assert [row["text"] for row in redacted] == [
        row["text"].replace("kalo@mine.example.com", "<EMAIL>")
        for row in decontaminated
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in redacted)
    assert (
        0
        < sum(row["n_tokens"] for row in mixed)
        <= 0.6 * sum(len(row["text"].split()) for row in redacted)
    )
    assert {row["text"] for row in mixed} <= {row["text"] for row in redacted}
    assert {row["epoch"] for row in mixed} == {0, 1}


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, folder, name, stage):
    rng = Random(3)
    rows = [(n, random_prose(rng, 60), "aa", f"src{n % 7}", 1) for n in range(60)]
    rows += [
        rows[0],
        (60, None, "aa", "src0", 7),
        (61, "", None, None, None),
        (None, random_prose(rng, 60), "aa", "", 1),
    ]
    rows += [(62, random_prose(rng, 30_000), "aa", "src0", 1)]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows),
        "domain",
        "epoch",
        "score",
        "row",
        "spans",
        "stays",
        "copies",
    )
    result = stage(spark, docs, folder)
    input_rows = records(docs, "doc_id")
    actual = records(result, "doc_id")

    if name == "mixing":
        assert {(row["doc_id"], row["text"]) for row in actual} <= {
            row[:2] for row in rows if row[1]
        }
        assert {row["domain"] for row in actual} == {"web", "books", "science"}
        return
    expected = {
        "language_id": [row for row in input_rows if row["text"]],
        "simhash_near_dedup": [
            row
            for row in {row["doc_id"]: row for row in input_rows}.values()
            if row["doc_id"] != 61
        ],
        "decontamination": input_rows,
        "pii": [
            row if row["text"] is None else row | {"n_chars": len(row["text"])}
            for row in input_rows
        ],
    }
    assert result.columns == docs.columns and actual == expected[name]


def test_language_filter_uses_predictions_instead_of_labels(spark, folder):
    rng = Random(4)
    syllables = {"aa": "ka lo mi ne", "bb": "sch ung ei ber"}
    rows = [
        (n, random_prose(rng, 60, syllables[lang]), lang, None, None)
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [*rows, (41, random_prose(rng, 60, syllables["bb"]), None, None, None)],
    )

    filtered_df = corpus_pipeline.filter_by_language(spark, docs, folder, wanted=["bb"])
    assert [row["doc_id"] for row in records(filtered_df, "doc_id")] == list(
        range(1, 42, 2)
    )


def test_handles_empty_corpus(spark, folder):
    assert corpus_pipeline.run(spark, folder).count() == 0
