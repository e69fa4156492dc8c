"""Test fill-in-the-middle against a reference implementation and with round trips."""

import hashlib
import re
from random import Random

import pytest
from pyspark.sql import functions as F

from phreatic.llm import jobs
from phreatic.llm.infilling import Sentinels, fill_in_middle, restore_text
from tests.llm.support import (
    TEXT_SCHEMA,
    make_documents_df,
    make_df,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import data_dir, index_by_key, get_physical_plan, records

COLUMNS = ["n_units", "form", "prefix_chars", "middle_chars", "output"]
UNIT_PATTERNS = {
    "\n": r"[^\n]*\n|[^\n]+",
    " ": "[^ ]* |[^ ]+",
    "": "(?s).",
    "\n\n": r"(?s).*?\n\n|.+",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    "\n",
    "\n\n\n",
    "one",
    "a\r\nb\rc d\n",
    "x\n<M>\ny",
    "<\nP>\n<S\n>",
    "\0\n😀é\n",
    "<<\n<",
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_infill(
    doc_id: object, text: str | None, unit_end: str = "\n", percent: int = 100
) -> tuple:
    text, digest = text or "", sha256(f"7:{doc_id}")
    units = re.findall(UNIT_PATTERNS[unit_end], text)
    h1, h2, h3, h4 = (int(digest[start : start + 8], 16) for start in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= percent:
        return len(units), "plain", None, None, text
    low, high = sorted([h1 % (len(units) + 1), h2 % (len(units) + 1)])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    if h4 % 100 < 50:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@pytest.mark.parametrize("unit_end", UNIT_PATTERNS)
def test_infilling_matches_reference_and_round_trips(spark, unit_end):
    rng = Random(1)
    random_texts = [
        "".join(rng.choices("ab é😀<>PM\n\n", k=rng.randint(0, 30))) for _ in range(300)
    ]
    texts = [*EDGE_CASE_TEXTS * 4, "long line é\n" * 200_000, *random_texts, None]
    result = fill_in_middle(
        make_documents_df(spark, texts), unit_end, percent=90
    ).withColumn("restored", restore_text())

    expected = {
        n: (*reference_infill(n, text, unit_end, 90), text or "")
        for n, text in enumerate(texts)
    }
    assert index_by_key(result, "doc_id", *COLUMNS, "restored") == expected
    assert {row[1] for row in expected.values()} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("unit_end", ["\n", ""])
def test_handles_empty_input_and_null_or_empty_text(spark, unit_end):
    assert fill_in_middle(make_documents_df(spark, []), unit_end).count() == 0
    result = fill_in_middle(make_documents_df(spark, [None, ""]), unit_end)
    assert index_by_key(result, "doc_id", *COLUMNS) == dict.fromkeys(
        [0, 1], (0, "plain", None, None, "")
    )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text = "a\nb\nc\nd\n"
    df = with_conflicting_columns(
        make_df(spark, TEXT_SCHEMA, [(None, text), (-3, text), (-3, text)]),
        "form",
        "output",
        "_result0",
    )
    result = records(fill_in_middle(df), "doc_id")

    assert [tuple(row[name] for name in COLUMNS) for row in result] == [
        reference_infill(n, text) for n in ("", -3, -3)
    ]
    assert {(row["text"], row["_result0"], row["a.b c"]) for row in result} == {
        (text, "clash", "clash")
    }


def test_handles_custom_sentinels_and_invalid_utf8(spark):
    sentinels = Sentinels("[pre]", "[suf]", "[mid]")
    # The 0xFF byte deliberately makes the text invalid UTF-8.
    df = spark.range(20).select(
        F.col("id").alias("doc_id"),
        F.lit(b"<P>\n\xff\n[\n").cast("string").alias("text"),
    )
    result = fill_in_middle(df, sentinels=sentinels).select(
        "form", restore_text(sentinels=sentinels)
    )

    assert set(map(tuple, result.collect())) == {
        ("psm", "<P>\n\ufffd\n[\n"),
        ("spm", "<P>\n\ufffd\n[\n"),
    }


@pytest.mark.parametrize(
    "markers", [("<a>", "<a>", "<m>"), ("", "<s>", "<m>"), ("|p|", "|s|", "|m|")]
)
def test_rejects_ambiguous_sentinels(markers):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*markers)


def test_job_matches_reference_on_sample_corpus(spark):
    result = jobs.infilling_examples(spark, data_dir("sf0.01"))

    expected = {}
    for row in load_sample_table("documents"):
        *split_metadata, output = reference_infill(row["doc_id"], row["text"])
        expected[row["doc_id"]] = (
            *split_metadata,
            sha256(output),
            sha256(row["text"] or ""),
        )
    assert index_by_key(result, *result.columns) == expected
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("ArrowEvalPython") == 1
    )
