"""Fill-in-the-middle (FIM): move the middle of each text to the end to train a model for infilling.

Spark samples the split points, and Arrow kernels rearrange each batch of texts. No shuffle is required.
"""

from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phreatic.llm.draws import seeded_numbers
from phreatic.llm.texts import lengths_to_offsets, iter_row_slices, with_struct_fields

RESULT_SCHEMA = (
    "n_units long, form string, prefix_chars long, middle_chars long, output string"
)

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"


@dataclass(frozen=True)
class Sentinels:
    """Tokens that mark the start of each part. They must not overlap, or the output would be ambiguous."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        has_nested_marker = any(
            inner in outer for inner, outer in permutations(markers, 2)
        )
        has_partial_overlap = any(
            a.endswith(b[:size])
            for a, b in product(markers, repeat=2)
            for size in range(1, len(b))
        )
        if has_nested_marker or has_partial_overlap:
            raise ValueError(f"The sentinels {markers} overlap.")


DEFAULT_SENTINELS = Sentinels()


def fill_in_middle(
    documents: DataFrame,
    unit_end: str = "\n",
    percent: int = 100,
    suffix_first_percent: int = 50,
    seed: int = 7,
    sentinels: Sentinels = DEFAULT_SENTINELS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Apply FIM to each full text, adding ``output``, ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars``.

    A unit runs up to and including ``unit_end``, or to the end of the text; with ``""`` each character is a unit.
    Two split points on unit boundaries are sampled from ``seed`` and the id, so any part may be empty. ``percent``
    of the texts are rearranged: ``suffix_first_percent`` of those as suffix, prefix, middle (``spm``), the others
    as prefix, suffix, middle (``psm``). The rest stay ``plain``, with null lengths. Lengths are in code points.

    Null text is treated as empty. Texts that are empty or contain a sentinel stay plain. Invalid UTF-8 becomes
    U+FFFD. A null id is treated as ``""``, and duplicate rows get identical results. Empty input gives empty
    output. Existing columns with the new names are replaced, and all others are preserved.
    """
    schema = StructType.fromDDL(RESULT_SCHEMA)
    first_split_rand, second_split_rand, sample_rand, order_rand = seeded_numbers(
        seed, F.col(id_col), 4
    )
    sampled_form = (
        F.when(sample_rand % 100 >= percent, PLAIN)
        .when(order_rand % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )

    @F.arrow_udf(schema)
    def rearrange_batch(
        texts: pa.Array, forms: pa.Array, first_rands: pa.Array, second_rands: pa.Array
    ) -> pa.Array:
        split_rands = np.stack(
            [first_rands.to_numpy(), second_rands.to_numpy()], axis=1
        )
        return pa.concat_arrays(
            [
                _rearrange_texts(
                    texts[rows], forms[rows], split_rands[rows], unit_end, sentinels
                )
                for rows in iter_row_slices(texts)
            ]
        )

    text = F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    return with_struct_fields(
        documents,
        rearrange_batch(text, sampled_form, first_split_rand, second_split_rand),
        schema.names,
    )


def restore_text(
    output_col: str = "output",
    form_col: str = "form",
    sentinels: Sentinels = DEFAULT_SENTINELS,
) -> Column:
    """Reconstruct the exact input text of ``fill_in_middle`` from its output and form columns."""

    def extract_between(start_marker: str, end_marker: str) -> Column:
        return F.substring_index(
            F.substring_index(output_col, end_marker, 1), start_marker, -1
        )

    prefix, suffix, middle = astuple(sentinels)
    middle_text = F.substring_index(output_col, middle, -1)
    return (
        F.when(
            F.col(form_col) == PREFIX_FIRST,
            F.concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            F.col(form_col) == SUFFIX_FIRST,
            F.concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(F.col(output_col))
    )


def _rearrange_texts(
    texts: pa.Array,
    forms: pa.Array,
    split_rands: np.ndarray,
    unit_end: str,
    sentinels: Sentinels,
) -> pa.Array:
    """Apply FIM to a batch of texts and return a struct array matching ``RESULT_SCHEMA``."""
    units, parent_indices = _split_units(texts, unit_end)
    unit_counts = np.bincount(parent_indices, minlength=len(texts))
    positions = pc.subtract(
        np.arange(len(units)), pc.take(lengths_to_offsets(unit_counts), parent_indices)
    )
    in_prefix, before_suffix = (
        pc.less(positions, pc.take(ends, parent_indices))
        for ends in np.sort(split_rands % (unit_counts[:, None] + 1)).T
    )

    def join_units(mask: pa.Array) -> pa.Array:
        sizes = np.bincount(pc.filter(parent_indices, mask), minlength=len(texts))
        return pc.binary_join(
            pa.LargeListArray.from_arrays(
                lengths_to_offsets(sizes), pc.filter(units, mask)
            ),
            "",
        )

    prefix, middle, suffix = map(
        join_units,
        (in_prefix, pc.and_not(before_suffix, in_prefix), pc.invert(before_suffix)),
    )

    is_ineligible = pc.equal(texts, "")
    for marker in astuple(sentinels):
        is_ineligible = pc.or_(is_ineligible, pc.match_substring(texts, marker))
    forms = pc.if_else(is_ineligible, PLAIN, forms)
    is_plain = pc.equal(forms, PLAIN)

    marked_prefix = (sentinels.prefix, prefix)
    marked_suffix = (sentinels.suffix, suffix)
    marked_middle = (sentinels.middle, middle)
    output = pc.case_when(
        pc.make_struct(is_plain, pc.equal(forms, SUFFIX_FIRST)),
        texts,
        pc.binary_join_element_wise(*marked_suffix, *marked_prefix, *marked_middle, ""),
        pc.binary_join_element_wise(*marked_prefix, *marked_suffix, *marked_middle, ""),
    )
    lengths = (
        pc.if_else(is_plain, None, pc.utf8_length(part).cast(pa.int64()))
        for part in (prefix, middle)
    )
    names = ["n_units", "form", "prefix_chars", "middle_chars", "output"]
    return pa.StructArray.from_arrays(
        [pa.array(unit_counts), forms, *lengths, output], names
    )


def _split_units(texts: pa.Array, unit_end: str) -> tuple[pa.Array, pa.Array]:
    """Return the flattened units of all texts and the parent row index of each unit."""
    unit_lists = (
        pc.split_pattern(texts, unit_end) if unit_end else _split_characters(texts)
    )
    undelimited_units = pc.list_flatten(unit_lists)
    parent_indices = pc.list_parent_indices(unit_lists)
    is_last = np.diff(parent_indices, append=len(texts)) > 0
    units = pc.binary_join_element_wise(
        undelimited_units, pc.if_else(is_last, "", unit_end), ""
    )
    is_nonempty = pc.not_equal(units, "")
    return pc.filter(units, is_nonempty), pc.filter(parent_indices, is_nonempty)


def _split_characters(texts: pa.Array) -> pa.Array:
    """Split each text into code points by rebuilding the byte offsets, as Arrow cannot split on an empty pattern."""
    utf8_buffer = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[
        0
    ].as_buffer()
    starts = np.flatnonzero(np.frombuffer(utf8_buffer, np.uint8) & 0xC0 != 0x80)
    offsets = pa.py_buffer(np.append(starts, utf8_buffer.size).astype(np.int32))
    characters = pa.StringArray.from_buffers(len(starts), offsets, utf8_buffer)
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()), characters
    )
