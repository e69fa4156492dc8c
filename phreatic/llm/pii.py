"""PII detection and redaction using a character-level tagger and deterministic rules for standard formats."""

import logging
import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import cycle, islice
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.llm.pii_rules import PII_KINDS, Span, find_base_spans, confirmed
from phreatic.llm.pii_spellings import generate_hard_negative, generate_variant
from phreatic.llm.tagger import PAD_CHAR, Tagger, encode
from phreatic.llm.texts import annotate_texts, unique_column_name
from phreatic.llm.training import downsample_groups
from phreatic.sources.files import materialize

logger = logging.getLogger(__name__)

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"

EXAMPLE_CHARS = 80
"""Length of the tagger's training windows, in characters."""

Example = tuple[str, bytes]
"""A text window and its per-character tags."""

# Phone numbers get the largest share of any kind because they have the most formats and non-PII lookalikes.
_EXAMPLE_SHARES = {
    "email": 0.125,
    "ip": 0.125,
    "card": 0.125,
    "phone": 0.25,
    "other_number": 0.05,
    "anywhere": 0.325,
}
_AUGMENTATION_RATES = {
    "email": 0.5,
    "ip": 0.4,
    "card": 0.7,
    "phone": 0.8,
    "other_number": 0.0,
    "anywhere": 0.9,
}


def label_by_rules(
    documents: DataFrame, target_rows: int = 20_000, text_col: str = "text"
) -> DataFrame:
    """Sample an unlabelled corpus and return ``text`` with rule-based ``spans`` for standard-format PII.

    The rules scan every document. The sample contains at most ``target_rows`` distinct texts, stratified equally
    across the PII kinds and texts without spans so that rare kinds are represented.
    Card numbers are labelled regardless of their checksum, which is validated after tagging. Empty input
    returns an empty sample.
    """

    def label_batch(texts: list[str]) -> list[list[list[Span]]]:
        return [[find_base_spans(text, checksums=False) for text in texts]]

    texts = documents.select(
        F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text")
    )
    annotated_df = annotate_texts(texts, "text", f"spans {SPANS_SCHEMA}", label_batch)
    kinds_df = materialize(
        annotated_df.select(
            "key", F.explode_outer(F.array_distinct("spans.kind")).alias("kind")
        ).distinct()
    )
    target_sizes = dict.fromkeys(
        [*PII_KINDS, "none"], target_rows / (len(PII_KINDS) + 1)
    )
    sampled_keys_df = downsample_groups(
        kinds_df.fillna({"kind": "none"}), "kind", ["key"], target_sizes
    )
    sample_df = materialize(
        texts.join(F.broadcast(sampled_keys_df), "key", "left_semi")
        .select("text")
        .distinct()
    )
    return annotate_texts(sample_df, "text", f"spans {SPANS_SCHEMA}", label_batch)


def train_pii_tagger(
    labelled_df: DataFrame,
    max_examples: int = 6000,
    hidden_size: int = 10,
    steps: int = 900,
    batch_size: int = 64,
    seed: int = 0,
    text_col: str = "text",
    spans_col: str = "spans",
) -> Tagger | None:
    """Train a tagger on texts labelled with ``PII_KINDS`` spans, or return None if there are no such spans.

    Spark extracts windows around spans, around other numbers and at random offsets. At most ``max_examples``
    are used for training. Each kind present gets a fixed share, and rare kinds are oversampled to fill it.
    Most examples are then augmented with format variants or hard negatives. Null or empty texts
    and null spans are ignored, so empty input returns None.
    """
    input_df = labelled_df.select(
        F.make_valid_utf8(text_col).alias("text"), F.col(spans_col).alias("spans")
    )
    examples_df = materialize(
        input_df.filter("text <> ''")
        .mapInArrow(_extract_example_batches, "role string, text string, tags binary")
        .distinct()
    )
    target_sizes = {
        role: max(int(share * max_examples), 1)
        for role, share in _EXAMPLE_SHARES.items()
    }
    sizes_with_margin = {role: 1.2 * size + 100 for role, size in target_sizes.items()}
    sampled_rows = (
        downsample_groups(examples_df, "role", ["text", "tags"], sizes_with_margin)
        .orderBy(F.xxhash64("text", "tags"))
        .collect()
    )
    if not any(example.role in PII_KINDS for example in sampled_rows):
        logger.warning(
            "No text has a labelled span, so there is no tagger and only the plain forms will be found."
        )
        return None
    train_examples = list(
        _augment_examples(
            [(role, text, bytes(tags)) for role, text, tags in sampled_rows],
            target_sizes,
            Random(seed),
        )
    )
    char_ids = encode(
        "".join(text.ljust(EXAMPLE_CHARS, PAD_CHAR) for text, _ in train_examples)
    )
    tags = np.frombuffer(
        b"".join(tags.ljust(EXAMPLE_CHARS, b"\0") for _, tags in train_examples),
        np.uint8,
    )
    random = np.random.default_rng(seed)
    tagger = Tagger.untrained(len(PII_KINDS) + 1, hidden_size, random)
    tagger.fit(
        char_ids.reshape(-1, EXAMPLE_CHARS).T,
        tags.reshape(-1, EXAMPLE_CHARS).T,
        steps,
        batch_size,
        random,
    )
    return tagger


def find_pii(
    documents: DataFrame, tagger: Tagger | None, text_col: str = "text"
) -> DataFrame:
    """Add ``base_spans`` from the rules, ``tagged_spans`` from the tagger, and their union as ``spans``.

    The tagger scans each text in full. A predicted span must pass validation for its kind, and is
    omitted from ``spans`` if a base span covers it. Spans are ``(kind, start, end)`` in code points,
    end exclusive, sorted by ``PII_KINDS`` order and then by start. Null or empty texts have no spans.
    Spans of different kinds may overlap. Duplicate rows are preserved, empty input returns an empty
    result, and existing columns with the output names are overwritten.
    """
    result_schema = (
        f"base_spans {SPANS_SCHEMA}, tagged_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}"
    )
    return annotate_texts(
        documents, text_col, result_schema, partial(_detect_spans, tagger=tagger)
    )


def redact_pii(
    documents: DataFrame, tagger: Tagger | None, text_col: str = "text"
) -> DataFrame:
    """Replace each ``find_pii`` span with a placeholder such as ``<EMAIL>``, merging overlapping spans.

    Null texts, texts without spans and all other columns are unchanged. Empty input returns an empty result.
    Passwords, keys and names are not supported PII kinds and are not redacted.
    """

    def redact_batch(texts: list[str]) -> list[list[str | None]]:
        *_, spans_by_text = _detect_spans(texts, tagger)
        return [
            [
                _mask_spans(text, spans) if spans else None
                for text, spans in zip(texts, spans_by_text, strict=True)
            ]
        ]

    redacted_col = unique_column_name(documents, "changed")
    annotated_df = annotate_texts(
        documents, text_col, f"{redacted_col} string", redact_batch
    )
    return annotated_df.withColumn(text_col, F.coalesce(redacted_col, text_col)).drop(
        redacted_col
    )


def _detect_spans(texts: list[str], tagger: Tagger | None) -> list[tuple]:
    def sort_spans(spans: set[Span]) -> list[Span]:
        return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span))

    rows = []
    for text, tags in zip(
        texts, tagger.tag(texts) if tagger else [np.zeros(0)] * len(texts), strict=True
    ):
        base_spans = find_base_spans(text)
        tagged_spans = {
            span
            for candidate in _tags_to_spans(tags)
            for span in confirmed(text, *candidate)
        }
        rows.append(
            (
                base_spans,
                sort_spans(tagged_spans),
                sort_spans(
                    {
                        *base_spans,
                        *_filter_uncovered_spans(tagged_spans, base_spans, len(text)),
                    }
                ),
            )
        )
    return list(zip(*rows, strict=True))


def _tags_to_spans(tags: np.ndarray) -> Iterator[Span]:
    boundaries = (
        np.flatnonzero(np.diff(tags, prepend=0, append=0)).tolist()
        if tags.any()
        else []
    )
    for start, end in zip(boundaries, boundaries[1:], strict=False):
        if tags[start]:
            yield PII_KINDS[tags[start] - 1], start, end


def _filter_uncovered_spans(
    spans: set[Span], base_spans: list[Span], text_length: int
) -> Iterator[Span]:
    covered = np.zeros(text_length if spans else 0, bool)
    for _, start, end in base_spans:
        covered[start:end] = True
    return (span for span in spans if not covered[span[1] : span[2]].all())


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= offset:
            parts += [text[offset:start], f"<{kind.upper()}>"]
        offset = max(offset, end)
    return "".join(parts) + text[offset:]


def _extract_example_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch["text"], batch["spans"], strict=True)
        examples = [
            example
            for text, spans in rows
            for example in _extract_examples(text.as_py(), spans.as_py() or [])
        ]
        yield pa.record_batch(
            [list(column) for column in zip(*examples, strict=True)],
            ["role", "text", "tags"],
        )


def _extract_examples(
    text: str, labels: list[dict | None]
) -> Iterator[tuple[str, str, bytes]]:
    """Yield ``(role, window, per-character tags)``. Sampling is seeded from the text, so reruns are deterministic."""
    random = Random(zlib.crc32(text.encode()))
    spans = [(label["kind"], label["start"], label["end"]) for label in labels if label]
    spans = [
        span
        for span in spans
        if None not in span
        and span[0] in PII_KINDS
        and 0 <= span[1] < span[2] <= len(text)
    ]
    tags = bytearray(len(text))
    for kind, start, end in spans:
        tags[start:end] = [PII_KINDS.index(kind) + 1] * (end - start)

    def sample_window(role: str, start: int, end: int) -> tuple[str, str, bytes]:
        """Sample a window around ``text[start:end]``, occasionally placing the span at the window's edge."""
        window_start = max(
            start
            - random.randint(0, max(EXAMPLE_CHARS - end + start, 0))
            * (random.random() > 0.1),
            0,
        )
        window_end = min(
            end + EXAMPLE_CHARS * (random.random() > 0.1), window_start + EXAMPLE_CHARS
        )
        return role, text[window_start:window_end], bytes(tags[window_start:window_end])

    yield from (sample_window(*span) for span in spans)
    for offset in [
        offset
        for offset in map(text.find, "0123456789")
        if offset >= 0 and not tags[offset]
    ][:1]:
        yield sample_window("other_number", offset, offset)
    offset = random.randrange(len(text))
    yield sample_window("anywhere", offset, offset)


def _augment_examples(
    examples: list[tuple[str, str, bytes]], target_sizes: dict[str, int], random: Random
) -> Iterator[Example]:
    """Yield ``target_sizes[role]`` examples per role, randomly replacing some with format variants or hard negatives.

    Both are embedded in the same untagged contexts, so the tagger can only distinguish them by their format.
    """
    contexts = [
        text[slice(*run.span())]
        for _, text, tags in examples
        for run in re.finditer(b"\0{20,}", tags)
    ] or [""]
    for role, size in target_sizes.items():
        tag = bytes([PII_KINDS.index(role) + 1 if role in PII_KINDS else 0])
        for _, text, tags in islice(
            cycle(example for example in examples if example[0] == role), size
        ):
            if random.random() < _AUGMENTATION_RATES[role] and (
                runs := list(re.finditer(tag + b"+", tags))
            ):
                original_value = max(
                    (text[slice(*run.span())] for run in runs), key=len
                )
                generate_value = (
                    partial(generate_variant, role, original_value)
                    if role in PII_KINDS
                    else generate_hard_negative
                )
                text, tags = _build_synthetic_example(
                    [
                        generate_value(random)
                        for _ in range(random.choice([1, 1, 2, 3]))
                    ],
                    tag,
                    contexts,
                    random,
                )
            yield text[:EXAMPLE_CHARS], tags[:EXAMPLE_CHARS]


def _build_synthetic_example(
    values: list[str], tag: bytes, contexts: list[str], random: Random
) -> Example:
    """Build an example from as many ``values`` as fit in a window, with random-length, possibly empty context."""
    while len(values) > 1 and len("   ".join(values)) > EXAMPLE_CHARS - 4:
        values = values[1:]
    context_budget = max(EXAMPLE_CHARS - 4 - len("   ".join(values)), 0) // len(values)
    text, tags = "", b""
    for value in values:
        if text or random.random() > 0.1:
            text += (
                random.choice(contexts)[: random.randint(1, context_budget + 1)].strip()
                + " "
            )
        tags = tags.ljust(len(text), b"\0") + tag * len(value)
        text += value + random.choice([" ", " ", ", ", ". "])
    text = text + random.choice(contexts) if random.random() > 0.15 else text.rstrip()
    return text, tags.ljust(len(text), b"\0")
