"""Running vectorised Python over a text column, a bounded amount of text at a time."""

from collections.abc import Callable, Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_CHARS = 1 << 20
CHUNK_TEXTS = 1 << 10
"""A task works on this much at once. A longer text is a chunk of its own and is never cut."""

WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
"""Per byte: ASCII letters in lower case, digits and all beyond ASCII unchanged, and anything else a space."""


def annotate_texts(
    documents: DataFrame,
    text_col: str,
    fields: str,
    compute: Callable[[list[str]], Sequence],
) -> DataFrame:
    """Add the columns declared in ``fields``, which ``compute`` derives from a list of texts.

    There is no shuffle and only the text is sent to Python. A null text arrives as ``""``. A column
    that has the name of a new one is replaced; all others are kept.
    """
    schema = StructType.fromDDL(fields)
    members = list(to_arrow_type(schema))

    def as_structs(columns: Sequence) -> pa.Array:
        arrays = [
            pa.array(column, member.type)
            for column, member in zip(columns, members, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=members)

    @F.arrow_udf(schema)
    def computed(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [as_structs(compute(chunk)) for chunk in iter_text_chunks(texts)]
        )

    return with_struct_fields(documents, computed(encode_utf8(text_col)), schema.names)


def with_struct_fields(
    rows: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named fields of a costly ``struct`` as columns, computing it once."""
    # The optimizer would copy a plain column into every filter on it; it does not look through a generator.
    result = unique_column_name(rows, "result")
    once = rows.select("*", F.explode_outer(F.array(struct)).alias(result))
    return once.withColumns({name: F.col(result)[name] for name in names}).drop(result)


def encode_utf8(text_col: str) -> Column:
    """The text in the form that ``text_chunks`` takes."""
    return F.col(text_col).cast("string").cast("binary")


def iter_text_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """The decoded ``texts`` in order, in chunks. Null is empty, and invalid UTF-8 becomes U+FFFD."""
    chunk, size = [], 0
    for value in texts:
        text = (value.as_py() or b"").decode(errors="replace")
        if chunk and (size + len(text) > CHUNK_CHARS or len(chunk) == CHUNK_TEXTS):
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def iter_row_slices(texts: pa.Array, size: int = CHUNK_CHARS) -> Iterator[slice]:
    """Runs of whole rows with about ``size`` bytes of text, for work that stays in Arrow. No text may be null."""
    run_of_row = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // size
    borders = [0, *(np.flatnonzero(np.diff(run_of_row)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(borders))


def unique_column_name(rows: DataFrame, stem: str) -> str:
    """A name for a working column that none of the columns of ``rows`` has."""
    taken = {name.lower() for name in rows.columns}
    return next(name for number in count() if (name := f"_{stem}{number}") not in taken)


def split_words(text: str) -> list[bytes]:
    """The runs of ASCII letters, digits and other than ASCII characters, in UTF-8 and without ASCII case."""
    return text.encode().translate(WORD_TRANSLATION_TABLE).split()


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def map_characters(text: str, symbol: Callable[[str], int], dtype: type) -> np.ndarray:
    """``symbol`` of every character, called once per distinct one."""
    points = to_code_points(text)
    table = np.zeros(points.max(initial=0) + 1, dtype)
    present = np.flatnonzero(np.bincount(points))
    table[present] = [symbol(chr(point)) for point in present]
    return table.take(points)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of consecutive pieces starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
