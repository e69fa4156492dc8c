"""Exact top-k inner-product search over a bit-sliced index.

The index is a table with one row per block of vectors, and is searched without being shuffled. Queries are
distributed to the executors as files, and each task evaluates them against its own blocks in bounded batches.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phreatic.llm import bit_slices
from phreatic.llm.shipping import DistributedTable, distribute_table
from phreatic.sources.files import materialize

INDEX_SCHEMA = "block long, ids array<long>, floors array<long>, slices binary"

_QUERY_BATCH_SIZE = 128
_BLOCK_BUFFER_BYTES = 128 << 20
_BLOCKS_PER_MERGE = 4096


def build_index(
    vectors_df: DataFrame,
    scale: int = 1024,
    block_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Build a bit-sliced index that can be saved as a table, quantising each component ``x`` to ``floor(scale * x)``.

    Each block stores its sorted ``ids``, per-dimension minimums as ``floors``, and the bit ``slices``
    of the offsets from those minimums. Rows with a null id or vector, or a null or non-finite component, are
    dropped. Ids are deduplicated, keeping the smallest vector. Shorter vectors, including empty ones, are
    zero-padded. A quantised component that overflows 64 bits raises an error. Empty input returns an empty index, and
    other columns are ignored.
    """
    quantised_df = _quantise_vectors(vectors_df, scale, id_col, vector_col)
    blocks_df = (
        _deduplicate_by_id(quantised_df)
        .groupBy(
            F.pmod(
                F.xxhash64("id"),
                F.lit(max(math.ceil(quantised_df.count() / block_rows), 1)),
            ).alias("block")
        )
        .agg(F.sort_array(F.collect_list(F.struct("id", "vector"))).alias("rows"))
        .select(
            "block",
            F.col("rows.id").alias("ids"),
            F.col("rows.vector").alias("vectors"),
        )
    )
    return blocks_df.mapInArrow(_bit_slice_blocks, INDEX_SCHEMA)


def search_top_k(
    index_df: DataFrame,
    queries: DataFrame,
    k: int = 10,
    exclude_own: bool = True,
    scale: int = 1024,
    block_rows: int = _QUERY_BATCH_SIZE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` by integer inner product: ``query_id``, 1-based ``rank``, the id and ``score``.

    Ties are broken by ascending id, and all candidates are returned if there are fewer than ``k``. ``exclude_own``
    excludes the indexed row with the query's id. Queries are preprocessed as in ``build_index``, and the result
    is empty if either input is empty. A score that overflows 64 bits raises an error instead of producing a
    wrong result. Each task processes ``block_rows`` queries per batch and emits only its local top ``k`` per query.
    """
    index_df = materialize(index_df)
    distributed_queries = distribute_table(
        _deduplicate_by_id(_quantise_vectors(queries, scale, id_col, vector_col))
    )
    search = partial(
        _search_partition,
        queries=distributed_queries,
        block_rows=block_rows,
        k=k,
        exclude_own=exclude_own,
    )
    matches_df = index_df.mapInArrow(
        search, "query_id long, id long, score long, block long"
    )
    if index_df.count() > _BLOCKS_PER_MERGE:
        matches_df = _keep_top_k(
            matches_df, k, F.floor(F.col("block") / _BLOCKS_PER_MERGE)
        )
    return _keep_top_k(matches_df, k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score"
    )


def _keep_top_k(matches_df: DataFrame, k: int, *partition_cols: Column) -> DataFrame:
    rank_window = Window.partitionBy("query_id", *partition_cols).orderBy(
        F.desc("score"), "id"
    )
    return matches_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _quantise_vectors(
    vectors_df: DataFrame, scale: int, id_col: str, vector_col: str
) -> DataFrame:
    """Return the ``id`` and quantised integer ``vector`` of each valid row."""

    def quantise(x: Column) -> Column:
        overflow_error = F.raise_error(
            F.format_string("The component %s is too large to quantise.", x)
        )
        return F.when(F.abs(x * scale) < 2.0**63, F.floor(x * scale)).otherwise(
            overflow_error
        )

    typed_df = vectors_df.select(
        F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>")
    ).toDF("id", "vector")
    valid_df = typed_df.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: F.abs(x) < math.inf)
    )
    return valid_df.withColumn("vector", F.transform("vector", quantise))


def _deduplicate_by_id(vectors_df: DataFrame) -> DataFrame:
    return vectors_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _to_matrix(vectors: pa.ListArray, columns: int | None = None) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded or truncated to ``columns``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), columns or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :columns]


def _bit_slice_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            values = _to_matrix(batch["vectors"][row_index].values)
            min_values = values.min(axis=0)
            slices = bit_slices.slice_attributes(
                (values - min_values).view(np.uint64).T
            )
            block_metadata = batch.slice(row_index, 1).select(["block", "ids"])
            yield block_metadata.append_column("floors", [min_values]).append_column(
                "slices", [slices.tobytes()]
            )


def _search_partition(
    batches: Iterator[pa.RecordBatch],
    queries: DistributedTable,
    block_rows: int,
    k: int,
    exclude_own: bool,
) -> Iterator[pa.RecordBatch]:
    for blocks in _buffer_blocks(batches):
        for query_batch in queries.batches(block_rows):
            matches = chain.from_iterable(
                _search_block(block, query_batch, k, exclude_own) for block in blocks
            )
            candidates = np.array(list(matches), np.int64).reshape(-1, 3)
            candidates = candidates[
                np.lexsort([candidates[:, 1], ~candidates[:, 2], candidates[:, 0]])
            ]
            top_k = candidates[
                np.arange(len(candidates))
                - np.searchsorted(candidates[:, 0], candidates[:, 0])
                < k
            ]
            block = pa.repeat(blocks[0]["block"], len(top_k))
            yield pa.record_batch(
                [*top_k.T, block], ["query_id", "id", "score", "block"]
            )


def _buffer_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.StructScalar]]:
    """Yield the partition's index blocks in groups of about ``_BLOCK_BUFFER_BYTES`` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.extend(batch.to_struct_array())
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BLOCK_BUFFER_BYTES:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _search_block(
    block: pa.StructScalar, query_batch: pa.RecordBatch, k: int, exclude_own: bool
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(query id, id, score)`` for each query's top ``k`` rows in one block."""
    ids, min_values = (block[name].values.to_numpy() for name in ("ids", "floors"))
    slices = np.frombuffer(block["slices"].as_py(), "<u8").reshape(
        len(min_values), -1, math.ceil(len(ids) / 64)
    )
    query_ids = query_batch["id"].to_numpy()
    weights = _to_matrix(query_batch["vector"], len(min_values))
    sums = bit_slices.weighted_sums(slices, weights)
    candidates = bit_slices.pack_bitmap((ids != query_ids[:, None]) | (not exclude_own))
    above_cutoff, at_cutoff = bit_slices.select_top_k_rows(sums, candidates, k)
    # Slices encode offsets above each minimum; complemented slices encode offsets below the largest representable value.
    upper_bounds = min_values.astype(object) + (2 ** slices.shape[1] - 1)
    base_scores = (
        weights.astype(object) * np.where(weights < 0, upper_bounds, min_values)
    ).sum(axis=1)
    for query_index, query_id in enumerate(query_ids):
        # Rows are sorted by id, so taking the first rows at the cutoff breaks ties by ascending id.
        row_indices = np.concatenate(
            [
                bit_slices.get_set_bit_indices(above_cutoff[query_index]),
                bit_slices.get_set_bit_indices(at_cutoff[query_index]),
            ]
        )[:k]
        for row_index, score_offset in zip(
            row_indices,
            bit_slices.decode_values(sums[query_index], row_indices),
            strict=True,
        ):
            yield query_id, ids[row_index], base_scores[query_index] + score_offset
