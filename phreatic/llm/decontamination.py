"""Benchmark decontamination using a single Aho-Corasick automaton to match all test passages in one pass."""

from collections.abc import Sequence
from itertools import chain, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.llm.automaton import Automaton
from phreatic.llm.shipping import broadcast
from phreatic.llm.texts import (
    WORD_TRANSLATION_TABLE,
    annotate_texts,
    to_code_points,
    lengths_to_offsets,
    split_words,
)
from phreatic.sources.files import materialize

SPANS_SCHEMA = "array<struct<start_word: long, end_word: long, start: long, end: long>>"
RESULT_SCHEMA = f"n_words long, item_ids array<string>, spans {SPANS_SCHEMA}"

_TEXT_SEPARATOR = b" "


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_benchmark_chars: int = 50_000_000,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Annotate each document with the spans that match ``window_words`` consecutive words of a benchmark item.

    The full text is scanned. Words are runs of ASCII letters, digits and non-ASCII characters, and matching
    ignores ASCII case. Each of ``item_text_cols`` (e.g. a question and its answer) is a separate passage. A
    passage shorter than the window must match in full.

    Adds ``n_words``, ``item_ids`` (sorted strings), ``spans`` (word and code point offsets into the original
    text, end exclusive), ``n_hit`` and ``contaminated``, replacing any existing columns with those names.

    Null or empty texts have no words, and null or empty passages match nothing. A passage without an id still
    matches but is omitted from ``item_ids``. All items that share a window are listed, without duplicates.
    Duplicate documents each get a result. An empty benchmark matches nothing, and empty input gives empty output.

    The benchmark is compiled into one automaton (about 20 bytes per character) that is sent to each Python worker
    once. To bound memory use, a benchmark over ``max_benchmark_chars`` raises ``ValueError`` before it is collected.
    """
    passages = benchmark.select(
        F.col(item_id_col).cast("string").alias("item_id"),
        F.explode(
            F.array(*(F.col(name).cast("string") for name in item_text_cols))
        ).alias("passage"),
    )
    passages = materialize(passages.filter("passage <> ''").distinct())
    total_chars = passages.agg(F.sum(F.length("passage"))).first()[0] or 0
    if total_chars > max_benchmark_chars:
        raise ValueError(
            f"The benchmark has {total_chars} characters. Raise max_benchmark_chars if memory allows."
        )
    rows = passages.collect()
    automaton = Automaton.build(
        (split_words(row.passage) for row in rows), window_words
    )
    matcher_broadcast = broadcast(
        documents.sparkSession, (automaton, [row.item_id for row in rows])
    )

    scanned = annotate_texts(
        documents,
        text_col,
        RESULT_SCHEMA,
        lambda texts: _scan_texts(texts, *matcher_broadcast.value),
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["start_word"],
    )
    return scanned.withColumns({"n_hit": n_hit, "contaminated": F.size("spans") > 0})


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, text_col: str = "text", **options
) -> DataFrame:
    """Return the uncontaminated rows unchanged. ``options`` are passed to ``find_contamination``."""
    packed = documents.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return (
        find_contamination(packed, benchmark, **options)
        .filter("NOT contaminated")
        .select("row.*")
    )


def _scan_texts(
    texts: list[str], automaton: Automaton, item_ids: list[str | None]
) -> list[tuple]:
    """Return the ``RESULT_SCHEMA`` columns. Texts are joined with a non-word separator and scanned in one pass."""
    words_by_text = [[*split_words(text), _TEXT_SEPARATOR] for text in texts]
    offsets = lengths_to_offsets(list(map(len, words_by_text)))
    states = automaton.run(list(chain.from_iterable(words_by_text)))
    hits = np.flatnonzero(automaton.longest[states])

    rows = []
    for i, (start, end) in enumerate(pairwise(np.searchsorted(hits, offsets).tolist())):
        matched_ids, spans = set(), []
        if start < end:
            text_hits = hits[start:end]
            matched_ids = {
                item_ids[passage]
                for passage in automaton.passages_at(states[text_hits])
            } - {None}
            spans = _add_text_offsets(
                texts[i],
                _merge_windows(
                    text_hits + 1 - offsets[i], automaton.longest[states[text_hits]]
                ),
            )
        rows.append((len(words_by_text[i]) - 1, sorted(matched_ids), spans))
    return list(zip(*rows, strict=True))


def _merge_windows(ends: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping windows into word ranges. ``ends`` must be in ascending order."""
    min_starts = np.minimum.accumulate((ends - lengths)[::-1])[::-1]
    has_gap = min_starts[1:] > ends[:-1]
    return list(
        zip(
            min_starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
            strict=True,
        )
    )


def _add_text_offsets(text: str, word_ranges: list[tuple[int, int]]) -> list[tuple]:
    """Extend each word range with its code point offsets in the original text."""
    in_word = (
        np.frombuffer(WORD_TRANSLATION_TABLE, np.uint8).take(
            to_code_points(text), mode="clip"
        )
        != 0x20
    )
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    return [
        (start_word, end_word, starts[start_word], ends[end_word - 1])
        for start_word, end_word in word_ranges
    ]
