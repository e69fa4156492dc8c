"""Language-agnostic feature extraction for lines of text."""

from typing import NamedTuple

import numpy as np

from phreatic.llm.texts import to_code_points, map_characters, lengths_to_offsets

LINE_FEATURES = (
    "log_words",
    "log_lines_in_text",
    "log_word_length",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "stuttered_word_share",
    "repeated_pair_share",
    "ends_in_punctuation",
    "repeats_earlier_line",
    "letterless_word_share",
)

_BREAK, _SPACE, _LETTER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = _KINDS = range(7)
_SHORT_WORD_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LineFeatures(NamedTuple):
    """Non-blank line counts per text, with the offsets and ``LINE_FEATURES`` values of each non-blank line."""

    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


def extract_line_features(texts: list[str]) -> LineFeatures:
    joined = "".join(f"{text}\n" for text in texts)
    char_classes = map_characters(joined, _classify_char, np.uint8)
    in_word = char_classes > _SPACE
    word_starts, word_ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    )
    is_line_start = (
        np.diff(
            np.searchsorted(np.flatnonzero(char_classes == _BREAK), word_starts),
            prepend=-1,
        )
        > 0
    )
    word_to_line = np.cumsum(is_line_start) - 1
    word_counts = np.bincount(word_to_line)
    line_starts = word_starts[is_line_start]
    line_ends = word_ends[np.cumsum(word_counts) - 1]
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    line_to_text = np.searchsorted(text_starts, line_starts, side="right") - 1
    line_counts = np.bincount(line_to_text, minlength=len(texts))

    def average_by_line(values: np.ndarray) -> np.ndarray:
        return np.bincount(word_to_line, values) / word_counts

    def compute_char_share(char_class: int) -> np.ndarray:
        return np.add.reduceat(
            char_classes == char_class, line_starts, dtype=np.int32
        ) / (line_ends - line_starts)

    code_points = to_code_points(joined) * in_word
    word_hashes = np.add.reduceat(
        _hash_bigrams(code_points), word_starts, dtype=np.uint32
    )
    bigram_hashes = np.where(is_line_start, word_hashes, _hash_bigrams(word_hashes))
    line_hashes = np.add.reduceat(
        bigram_hashes, np.flatnonzero(is_line_start), dtype=np.uint32
    )
    features = [
        np.log(word_counts),
        np.log(line_counts[line_to_text]),
        np.log(average_by_line(word_ends - word_starts)),
        *map(compute_char_share, (_UPPER, _DIGIT, _PUNCTUATION, _SYMBOL)),
        average_by_line(word_ends - word_starts <= _SHORT_WORD_LENGTH),
        average_by_line((word_hashes == np.roll(word_hashes, 1)) & ~is_line_start),
        average_by_line(_is_repeat_in_group(word_to_line, bigram_hashes)),
        char_classes[line_ends - 1] == _PUNCTUATION,
        _is_repeat_in_group(line_to_text, line_hashes),
        average_by_line(
            ~np.logical_or.reduceat(
                (char_classes == _LETTER) | (char_classes == _UPPER), word_starts
            )
        ),
    ]
    offsets = text_starts[line_to_text]
    return LineFeatures(
        line_counts,
        line_starts - offsets,
        line_ends - offsets,
        np.column_stack(features).astype(np.float32),
    )


def _classify_char(character: str) -> int:
    if character.isspace():
        return _BREAK if character == "\n" else _SPACE
    if character.isalpha():
        return _UPPER if character.isupper() else _LETTER
    if character.isdigit():
        return _DIGIT
    return _PUNCTUATION if character in ".,;:!?'\"()-¿¡«»‘’“”…。，！？" else _SYMBOL


def _hash_bigrams(values: np.ndarray) -> np.ndarray:
    """Hash each value with its predecessor. A pair of zeros hashes to zero."""
    mixed = (values + np.roll(values, 1) * _HASH_MULTIPLIER) * _HASH_MULTIPLIER
    return (mixed ^ mixed >> np.uint32(15)) * _HASH_MULTIPLIER


def _is_repeat_in_group(group_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that duplicate an earlier hash in the same group."""
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[np.unique(group_ids << 32 | hashes, return_index=True)[1]] = False
    return is_duplicate
