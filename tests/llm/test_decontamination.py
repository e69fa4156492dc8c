import hashlib
import re
from collections import defaultdict
from collections.abc import Callable
from random import Random

import pytest

from phreatic.llm import jobs
from phreatic.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    TEXT_SCHEMA,
    make_documents_df,
    make_df,
    random_prose,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import data_dir, index_by_key, get_physical_plan, records

ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> tuple:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def make_reference_checker(
    items: list[tuple], width: int
) -> Callable[[str | None], tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, passage in items:
        words = tokenize_words(passage)
        for start in range(max(len(words) - width + 1, 1) if words else 0):
            item_ids_by_ngram[words[start : start + width]].add(item_id)
    ngram_lengths = {len(ngram) for ngram in item_ids_by_ngram}

    def check_overlap(text: str | None) -> tuple:
        words = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[words[start : start + length]]
        return (
            len(words),
            len(matched_positions),
            sorted(map(str, matched_item_ids - {None})),
        )

    return check_overlap


@pytest.mark.parametrize("width", [1, 4, 10])
def test_matches_brute_force(spark, width):
    random = Random(1)

    def make_text(num_words: int) -> str:
        return "".join(
            random.choice(["a", "B", "ab", "é", "É", "7"])
            + random.choice([" ", ", ", "\n"])
            for _ in range(num_words)
        )

    items = [(item_id, make_text(random.randint(2, 12))) for item_id in range(20)]
    items += [
        items[0],
        (30, items[1][1]),
        (31, None),
        (32, "?!"),
        (None, "only here"),
        (3, "second passage"),
    ]
    texts = [
        *(make_text(random.randint(0, 60)) for _ in range(200)),
        None,
        "",
        "Only here.",
        "second  passage",
        make_text(3000),
    ]
    check_overlap = make_reference_checker(items, width)

    result_df = find_contamination(
        make_documents_df(spark, texts), make_df(spark, ITEM_SCHEMA, items), width
    )
    assert index_by_key(result_df, "doc_id", "n_words", "n_hit", "item_ids") == dict(
        enumerate(map(check_overlap, texts))
    )


def test_large_benchmark_is_matched_in_single_scan(spark):
    random = Random(2)
    items = [(item_id, random_prose(random, 120)) for item_id in range(4000)]
    texts = [
        f"{random_prose(random, 50)} {random.choice(items)[1][: 4 * doc_id]}"
        for doc_id in range(100)
    ]
    benchmark_df = make_df(spark, ITEM_SCHEMA, items)
    result_df = find_contamination(make_documents_df(spark, texts), benchmark_df)

    assert sum(len(passage) for _, passage in items) > 3_000_000
    assert (
        "Join" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("ArrowEvalPython") == 1
    )
    expected = dict(enumerate(map(make_reference_checker(items, 10), texts)))
    assert index_by_key(result_df, "doc_id", "n_words", "n_hit", "item_ids") == expected
    with pytest.raises(ValueError, match="max_benchmark_chars"):
        find_contamination(
            make_documents_df(spark, texts), benchmark_df, max_benchmark_chars=1000
        )


def test_span_offsets_refer_to_original_text(spark):
    benchmark_df = make_df(
        spark,
        "item_id string, question string, answer string",
        [("q", "What is é+1?", "It is two")],
    )
    text = "😀 " + "filler " * 300_000 + "-- WHAT  is\né + 1 ... so: it is TWO!"
    [row] = records(
        find_contamination(
            make_documents_df(spark, [text]),
            benchmark_df,
            item_text_cols=["question", "answer"],
        )
    )

    assert [text[span["start"] : span["end"]] for span in row["spans"]] == [
        "WHAT  is\né + 1",
        "it is TWO",
    ]
    assert (row["n_hit"], row["item_ids"], row["contaminated"]) == (7, ["q"], True)


def test_drop_contaminated_preserves_clean_rows(spark):
    input_df = make_df(
        spark,
        TEXT_SCHEMA,
        [(1, "a leak"), (2, "a leaky tap"), (2, "a leaky tap"), (None, None)],
    )
    input_df = with_conflicting_columns(input_df, "spans", "contaminated", "row")
    benchmark_df = make_df(spark, ITEM_SCHEMA, [(1, "a leak")])

    assert records(drop_contaminated(input_df, benchmark_df), "doc_id") == records(
        input_df.filter("doc_id <=> 1 IS FALSE"), "doc_id"
    )
    assert drop_contaminated(input_df, benchmark_df.limit(0)).count() == 4
    assert find_contamination(input_df.limit(0), benchmark_df).count() == 0


def test_job_matches_brute_force_without_shuffle(spark):
    check_overlap = make_reference_checker(
        [(row["item_id"], row["text"]) for row in load_sample_table("benchmark")], 10
    )
    expected = {}
    for row in load_sample_table("documents"):
        n_words, n_hit, item_ids = check_overlap(row["text"])
        expected[row["doc_id"]] = (
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
    result_df = jobs.benchmark_overlap(spark, data_dir("sf0.01"))

    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("ArrowEvalPython") == 1
    )
    assert (
        index_by_key(
            result_df,
            "doc_id",
            "n_words",
            "n_hit",
            "n_items",
            "items_sha256",
            "contaminated",
        )
        == expected
    )
    assert any(row[-1] for row in expected.values())
