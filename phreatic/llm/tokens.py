"""Count tokens and encode text as token ids."""

import json
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from phreatic.llm.texts import iter_row_slices, iter_text_chunks, encode_utf8

ID_BYTES = 4

KNOWN_BYTES = 32 << 20
"""An ``Encoder`` clears its word cache once the cached words and their ids exceed this size."""

_WORD_SLICE_BYTES = 4 << 20
_WORD_BATCH_SIZE = 256
_PUNCTUATION = ".,;:!?"
# Latin, Greek and Cyrillic: no two of their letters compose into a single character.
_ALPHABET_CODE_POINTS = range(0x530)


def word_count(text_col: str = "text") -> Column:
    """Count whitespace-delimited words."""
    return F.regexp_count(text_col, F.lit(r"\S+"))


def subword_count(tokenizer_file: str, text_col: str = "text") -> Column:
    """Count tokens using a ``tokenizers`` JSON file, which only needs to exist on the driver.

    Special token strings are treated as ordinary text. This is much slower than ``word_count``, so store the
    result as a column if it is needed more than once.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _load_tokenizer(tokenizer_json)
        tokenizer.encode_special_tokens = True
        for batch in batches:
            texts = (text for chunk in iter_text_chunks(batch) for text in chunk)
            yield pa.array(
                [
                    len(tokenizer.encode(text, add_special_tokens=False))
                    for text in texts
                ],
                pa.int64(),
            )

    return count_tokens(encode_utf8(text_col))


class Encoder:
    """Encodes texts as token ids using a ``tokenizers`` JSON file, which only needs to exist on the driver.

    Appends ``end_id`` to each text and adds no other tokens. Set ``by_word`` if the tokenizer discards whitespace and
    handles words independently: each distinct word is then encoded once, giving the same ids several times faster.
    """

    def __init__(self, tokenizer_file: str, end_id: int, by_word: bool = False):
        self.definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self.ending = end_id.to_bytes(ID_BYTES, "little")
        self.by_word = by_word
        self.known_words = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.binary())
        if (
            by_word
            and _load_tokenizer(self.definition)
            .encode(" \t\n\v\f\r", add_special_tokens=False)
            .ids
        ):
            raise ValueError(
                f"{tokenizer_file} gives white space ids, so it cannot encode word by word."
            )

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return _load_tokenizer(self.definition)

    @cached_property
    def plain(self) -> "_PlainWords":
        return _PlainWords(self.definition, self.tokenizer)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield each text's token ids as little-endian uint32 bytes, without truncation. Nulls are treated as empty."""
        texts = texts.fill_null("")
        if self.by_word:
            encoded = (
                self._encode_by_word(texts[row_slice])
                for row_slice in iter_row_slices(texts, _WORD_SLICE_BYTES)
            )
        else:
            encoded = (
                self._encode_each(texts[row_slice])
                for row_slice in iter_row_slices(texts)
            )
        yield from (ids.as_py() + self.ending for ids in chain.from_iterable(encoded))
        pa.default_memory_pool().release_unused()

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        num_distinct = len(words.dictionary)
        ids = self._look_up(pa.concat_arrays(self.plain.split(words.dictionary)))
        encoded_words = pc.binary_join_element_wise(
            ids[:num_distinct], ids[num_distinct:], b""
        ).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, encoded_words), b""
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, running the tokenizer only on cache misses."""
        if self.known_words.nbytes + self.known_ids.nbytes > KNOWN_BYTES:
            self.known_words, self.known_ids = self.known_words[:0], self.known_ids[:0]
        num_cached = len(self.known_words)
        dict_array = pa.concat_arrays([self.known_words, words]).dictionary_encode()
        new_words = dict_array.dictionary[num_cached:]
        ids = pa.nulls(len(new_words), pa.binary())
        is_plain = self.plain.covers(new_words)
        for mask, encode in (
            (is_plain, self.plain.encode),
            (pc.invert(is_plain), self._encode_each),
        ):
            subset = new_words.filter(mask)
            batches = [
                encode(subset.slice(start, _WORD_BATCH_SIZE))
                for start in range(0, len(subset), _WORD_BATCH_SIZE)
            ]
            ids = pc.replace_with_mask(ids, mask, pa.concat_arrays([ids[:0], *batches]))
        self.known_words, self.known_ids = dict_array.dictionary, pa.concat_arrays(
            [self.known_ids, ids]
        )
        return self.known_ids.take(dict_array.indices[num_cached:])

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encodings = self.tokenizer.encode_batch_fast(
            texts.to_numpy(False).tolist(), add_special_tokens=False
        )
        ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        return _to_binary_array(ids.values.to_numpy(), ids.offsets.to_numpy())


class _PlainWords:
    """Fast path for alphabetic words, for tokenizers that lowercase their input and use an end-of-word suffix.

    These words can skip the normalizer and the split pattern, and many can be encoded in one call. Supported
    letters are detected by testing each one; for other tokenizers, no letters qualify.
    """

    def __init__(self, tokenizer_json: str, tokenizer: Tokenizer):
        config = json.loads(tokenizer_json)
        steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        steps[:] = [
            {"type": "WhitespaceSplit"} if step["type"] == "Split" else step
            for step in steps
        ]
        self.bare = _load_tokenizer(
            json.dumps(config | {"normalizer": None, "added_tokens": []})
        )
        suffix = config["model"].get("end_of_word_suffix") or " "
        vocabulary = self.bare.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

        def is_plain(word: str) -> bool:
            ids = _encode_text(self.bare, f"{pc.utf8_lower(word)} {_PUNCTUATION}")
            return (
                np.array_equal(ids, _encode_text(tokenizer, word + _PUNCTUATION))
                and self.ends_word[ids].sum() == 2
            )

        self.letters = "".join(
            letter
            for letter in map(chr, _ALPHABET_CODE_POINTS)
            if letter.isalpha() and is_plain(letter * 2)
        )

    def covers(self, words: pa.Array) -> pa.Array:
        return pc.and_(
            pc.not_equal(words, ""), pc.equal(pc.utf8_ltrim(words, self.letters), "")
        )

    def split(self, words: pa.Array) -> list[pa.Array]:
        """Split each plain word into a lowercased stem and trailing punctuation. Other words are left unchanged."""
        stems = pc.ascii_rtrim(words, _PUNCTUATION)
        is_plain = self.covers(stems)
        suffixes = pc.utf8_ltrim(words, self.letters)
        return [
            pc.if_else(is_plain, pc.utf8_lower(stems), words),
            pc.if_else(is_plain, suffixes, ""),
        ]

    def encode(self, words: pa.Array) -> pa.Array:
        ids = _encode_text(self.bare, " ".join(words.to_numpy(False)))
        return _to_binary_array(
            ids, np.append(0, np.flatnonzero(self.ends_word[ids]) + 1)
        )


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32
    )


def _to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = (offsets * ID_BYTES).astype(np.int32), ids.astype("<u4")
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
