"""Arithmetic on bit-sliced numbers, based on Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (2001).

A bit-sliced number is an array of shape ``[..., slices, words]``. Slice ``s`` is a bitmap of the rows in which
bit ``s`` is set, so each word operation processes 64 rows.
"""

import numpy as np


def pack_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack ``[..., rows]`` flags into ``[..., words]`` bitmaps of 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    packed = np.packbits(
        np.pad(flags.astype(np.uint8), padding), axis=-1, bitorder="little"
    )
    return np.ascontiguousarray(packed).view("<u8")


def get_set_bit_indices(bitmap: np.ndarray) -> np.ndarray:
    """Return the row indices set in a single bitmap, in ascending order."""
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def slice_attributes(values: np.ndarray) -> np.ndarray:
    """Bit-slice unsigned ``[attributes, rows]`` values into ``[attributes, slices, words]``."""
    width = max(int(values.max()).bit_length(), 1)
    return np.stack(
        [pack_bitmap(values >> np.uint64(bit) & np.uint64(1)) for bit in range(width)],
        axis=1,
    )


def weighted_sums(attributes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the sum of ``|weight| * attribute`` for each row of ``weights``, as ``[queries, slices, words]``.

    Attributes with a negative weight are complemented, which ranks rows the same way as subtracting them.
    """
    _, width, num_words = attributes.shape
    magnitudes = np.abs(weights)
    shifts = np.arange(int(magnitudes.max()).bit_length())
    sum_width = width + len(shifts) + len(attributes).bit_length()
    attrs_by_sign = np.stack([attributes, ~attributes])
    addends = np.zeros((2, len(weights), sum_width, num_words), np.uint64)
    for query, (magnitude, is_negative) in enumerate(
        zip(magnitudes, (weights < 0).astype(int), strict=True)
    ):
        partial_sums = np.zeros((len(shifts), 2, sum_width, num_words), np.uint64)
        for shift in shifts:
            attr_idx = np.flatnonzero(magnitude >> shift & 1)
            pair = _carry_save_add(
                attrs_by_sign[is_negative[attr_idx], attr_idx],
                width + len(attr_idx).bit_length(),
            )
            partial_sums[shift, : len(pair), shift : shift + pair.shape[1]] = pair
        pair = _carry_save_add(
            partial_sums.reshape(-1, sum_width, num_words), sum_width
        )
        addends[: len(pair), query] = pair
    return _ripple_add(*addends)


def select_top_k_rows(
    sums: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-query bitmaps of the rows guaranteed to be in the top ``k`` and the rows tied at the cutoff."""
    selected = np.zeros_like(candidates)
    tied = candidates
    for bit in reversed(range(sums.shape[1])):
        higher = tied & sums[:, bit]
        within_k = (np.bitwise_count(selected | higher).sum(axis=1) <= k)[:, None]
        selected = np.where(within_k, selected | higher, selected)
        tied = np.where(within_k, tied & ~higher, higher)
    return selected, tied


def decode_values(slices: np.ndarray, row_indices: np.ndarray) -> list[int]:
    """Decode a ``[slices, words]`` bit-sliced number into integers at the given row indices."""
    bits = slices[:, row_indices // 64] >> (row_indices % 64).astype(
        np.uint64
    ) & np.uint64(1)
    packed = np.packbits(bits.T.astype(np.uint8), axis=1, bitorder="little")
    return [int.from_bytes(value.tobytes(), "little") for value in packed]


def _carry_save_add(terms: np.ndarray, max_width: int) -> np.ndarray:
    """Reduce ``terms`` to at most two addends with the same sum, which must fit in ``max_width`` slices."""
    while len(terms) > 2:
        num_terms, width, num_words = terms.shape
        third = num_terms // 3
        a = terms[:third]
        b = terms[third : 2 * third]
        c = terms[2 * third : 3 * third]
        reduced = np.zeros(
            (num_terms - third, min(width + 1, max_width), num_words), np.uint64
        )
        a_xor_b = a ^ b
        reduced[:third, :width] = a_xor_b ^ c
        reduced[third : 2 * third, 1:] = (a & b | a_xor_b & c)[
            :, : reduced.shape[1] - 1
        ]
        reduced[2 * third :, :width] = terms[3 * third :]
        terms = reduced
    return terms


def _ripple_add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total, carry = a ^ b, np.zeros_like(a[:, 0])
    for bit in range(total.shape[1]):
        carry_out = a[:, bit] & b[:, bit] | total[:, bit] & carry
        total[:, bit] ^= carry
        carry = carry_out
    return total
