"""Deterministic rules for detecting standard-format PII and validating spans predicted by the tagger."""

import re
import string
from collections.abc import Iterator

Span = tuple[str, int, int]

PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_PLAIN_NUMBER_PATTERNS = {
    # Match only from the first digit of a run, so scanning a long number takes linear time.
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(\.[0-9]++){3}"),
    "card": re.compile(r"[0-9]([ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_VARIANT_PATTERNS = {
    "email": re.compile(
        r"(?<![\w.%+-])[\w.%+-]+(@| ?[\[(]at[\])] ?)[\w-]+((\.| ?[\[(]dot[\])] ?)[\w-]+)+"
    ),
    "ip": re.compile(r"(?<![\w.])[0-9]{1,3}((\.|\[\.\])[0-9]{1,3}){3}(?!\w|\.[0-9])"),
    "card": re.compile(
        r"(?<!\w)([0-9]{14,19}|[0-9]{4}([ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?!\w)"
    ),
    "phone": re.compile(
        r"(?<![\w+])(\+[0-9]{1,3} ?)?(\([0-9]{2,4}\) ?|[0-9]{2,4}[ -])[0-9]{3,4}[ -][0-9]{4}(?!\w)"
    ),
}
_SEARCH_MARGIN_CHARS = 24
_THOUSANDS_PATTERN = re.compile(r"[1-9][0-9]{0,2}([.,][0-9]{3})+([.,][0-9]{2})?")
_AT_PATTERN = re.compile(r" ?(?:@|[\[({]at[\])}]) ?| at ", re.IGNORECASE)
_DOT_PATTERN = re.compile(r" ?[\[({](?:dot|\.)[\])}] ?| dot ", re.IGNORECASE)


def find_base_spans(text: str, checksums: bool = True) -> list[Span]:
    """Return ``(kind, start, end)`` for valid standard-format PII, by kind; leftmost and non-overlapping per kind."""
    return [
        span
        for span in _find_plain_candidates(text)
        if _is_valid(span[0], text[span[1] : span[2]], 16, checksums)
    ]


def confirmed(text: str, kind: str, start: int, end: int) -> list[Span]:
    """Validate a predicted span and return the spans of the valid PII values it contains.

    Validation uses the normalised value, regardless of format. Known variant patterns are only used to correct
    spans that truncate a value or contain several.
    """
    variant_spans = list(_find_variant_spans(text, kind, start, end))
    snapped_start, snapped_end = _snap_to_word_boundaries(text, kind, start, end)
    if not _is_plausible_value(kind, text[snapped_start:snapped_end]) or any(
        span[1] <= snapped_start and snapped_end <= span[2] for span in variant_spans
    ):
        return variant_spans
    overlapping = [
        (kind, snapped_start, snapped_end),
        *(
            span
            for span in variant_spans
            if span[1] < snapped_end and snapped_start < span[2]
        ),
    ]
    merged_span = (
        kind,
        min(span[1] for span in overlapping),
        max(span[2] for span in overlapping),
    )
    return [merged_span, *(span for span in variant_spans if span not in overlapping)]


def _find_variant_spans(text: str, kind: str, start: int, end: int) -> Iterator[Span]:
    """Yield the exact spans of valid variant-pattern matches that lie mostly within the given span."""
    for match in _VARIANT_PATTERNS[kind].finditer(
        text, max(start - _SEARCH_MARGIN_CHARS, 0), end + _SEARCH_MARGIN_CHARS
    ):
        overlap = min(end, match.end()) - max(start, match.start())
        if (
            2 * overlap > len(match[0])
            and match.end() < end + _SEARCH_MARGIN_CHARS
            and _is_valid(kind, match[0], 14)
        ):
            yield kind, *match.span()


def _snap_to_word_boundaries(
    text: str, kind: str, start: int, end: int
) -> tuple[int, int]:
    """Trim a span to its value, then extend it so that it does not split a number or a word in an email address."""
    is_value_char = str.isalnum if kind == "email" else str.isdecimal
    value_offsets = [
        offset for offset in range(start, end) if is_value_char(text[offset])
    ]
    if not value_offsets:
        return start, start
    start, end = value_offsets[0], value_offsets[-1] + 1
    while start and is_value_char(text[start - 1]):
        start -= 1
    while end < len(text) and is_value_char(text[end]):
        end += 1
    if kind == "phone":
        start -= text.endswith("+", 0, start)
        start -= text.endswith("(", 0, start) and text.count(
            ")", start, end
        ) > text.count("(", start, end)
    return start, end


def _is_plausible_value(kind: str, value: str) -> bool:
    if kind == "email":
        local_part, _, domain = _AT_PATTERN.sub(
            "@", _DOT_PATTERN.sub(".", value)
        ).partition("@")
        return (
            bool(local_part)
            and "." in domain
            and "@" not in domain
            and len((local_part + domain).split()) == 1
        )
    if kind == "phone" and _THOUSANDS_PATTERN.fullmatch(value):
        return False
    digit_groups = [
        "".join(str(int(digit)) for digit in group)
        for group in re.findall(r"\d+", value)
    ]
    return (kind != "ip" or len(digit_groups) == 4) and _is_valid(
        kind, " ".join(digit_groups), 14
    )


def _find_plain_candidates(text: str) -> Iterator[Span]:
    min_start = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        min_start = match.start()
        if start < match.start():
            yield "email", start, match.end()
            min_start = match.end()
    if any(digit in text for digit in string.digits):
        for kind, pattern in _PLAIN_NUMBER_PATTERNS.items():
            yield from ((kind, *match.span()) for match in pattern.finditer(text))


def _is_valid(
    kind: str, value: str, min_card_digits: int, checksums: bool = True
) -> bool:
    digit_groups = re.findall("[0-9]+", value)
    digits = "".join(digit_groups)
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in digit_groups
        )
    if kind == "card":
        return min_card_digits <= len(digits) <= 19 and (
            not checksums or _passes_luhn(digits)
        )
    return kind != "phone" or 8 <= len(digits) <= 15


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )
