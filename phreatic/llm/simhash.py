"""Near-duplicate detection using SimHash and covering locality-sensitive hashing, which has no false negatives.

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016).
"""

from collections.abc import Iterator
from functools import partial
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.llm.bloom import split_by_bloom_filter
from phreatic.llm.texts import annotate_texts, unique_column_name
from phreatic.operators.graph import connected_components
from phreatic.operators.relational import join_lookup
from phreatic.sources.files import materialize

HASH_SEED = 42
_CHUNK_SIZE = 1 << 16


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns the id, the signed 64-bit ``fingerprint`` and ``component_id`` (the smallest id in the group) for
    every input row. Only distinct fingerprints are compared, so exact duplicates add no comparisons.
    ``block_size`` bounds the work per task and does not affect the result.

    Texts are never truncated, and a text with fewer than ``shingle_words`` words forms a single shingle. Null
    or blank texts have fingerprint zero and are grouped like any other. Bits with a tied shingle vote are 0.
    ``component_id`` is null only if all ids in the group are null. Duplicate rows each get a result, empty
    input produces empty output, and other columns are ignored.
    """
    texts_df = documents.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text")
    )
    return _assign_components(
        texts_df, shingle_words, max_distance, block_size
    ).withColumnRenamed("id", id_col)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each ``find_near_duplicate_groups`` group.

    Null ids sort last. Ties on id are broken by a hash of the row, and identical rows are reduced to one.
    All columns are preserved regardless of name, and empty input produces empty output. Only rows that a
    Bloom filter flags as candidates for removal are joined; all others pass through without a shuffle.
    """
    key_col = unique_column_name(documents, "key")
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    row_key = F.struct(
        F.col(id_col).isNull().alias("unnamed"),
        F.col(id_col).alias("id"),
        row_hash.alias("content"),
    )
    texts_df = documents.select(row_key.alias("id"), F.col(text_col).alias("text"))
    groups_df = _assign_components(texts_df, shingle_words, max_distance, block_size)
    duplicates_df = materialize(
        groups_df.groupBy(F.col("id").alias(key_col))
        .agg(
            F.expr("bool_or(id = component_id) AS stays"), F.count("*").alias("copies")
        )
        .filter("NOT stays OR copies > 1")
    )
    candidates_df, passthrough_df = split_by_bloom_filter(
        documents, F.col(id_col), duplicates_df.select(F.col(key_col)["id"])
    )
    keyed_df = candidates_df.withColumn(key_col, row_key)
    retained_keys_df = duplicates_df.filter("stays")
    deduplicated_df = keyed_df.join(duplicates_df, key_col, "left_anti")
    if not retained_keys_df.isEmpty():
        deduplicated_df = deduplicated_df.union(
            keyed_df.join(retained_keys_df, key_col, "left_semi").dropDuplicates(
                [key_col]
            )
        )
    return passthrough_df.union(deduplicated_df.drop(key_col))


def compute_fingerprint(text: str, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes."""
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(width)), strict=False),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _CHUNK_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _CHUNK_SIZE].view(np.uint8)
        ).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def build_covering_masks(radius: int, fixed: int = 0) -> list[int]:
    """Build a covering family of ``2 ** (radius + 1) - 1`` signed masks over the bits not set in ``fixed``.

    Each bit is assigned a non-zero binary vector of length ``radius + 1``, and mask ``v`` selects the bits whose
    vector has an odd dot product with ``v``. For any ``radius`` vectors, some non-zero ``v`` is orthogonal to
    them all, so two fingerprints that differ in at most ``radius`` bits are equal under at least one mask.
    """
    vectors = range(1, 2 ** (radius + 1))
    vector_by_bit = dict(
        zip((bit for bit in range(64) if not fixed >> bit & 1), cycle(vectors))
    )
    masks = [
        sum(
            (vector & v).bit_count() % 2 << bit for bit, vector in vector_by_bit.items()
        )
        for v in vectors
    ]
    return [mask - (mask >> 63 << 64) for mask in masks]


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct fingerprints, connecting the same components as all close pairs.

    Oversized buckets are split again using the bits outside their mask. This leaves about a quarter of the
    bits unconstrained, which bounds bucket size for any input. Buckets with more than ``block_size`` members are
    split into blocks, and each block pair is compared. A block pair emits a spanning forest instead of all matches.
    """
    masks = build_covering_masks(max_distance)
    members_df = materialize(
        _find_candidate_buckets(
            fingerprints.withColumn("bucket", F.lit(0)), F.lit(masks)
        )
    )
    is_oversized = F.col("count") > len(masks) * block_size
    if not members_df.filter(is_oversized).isEmpty():
        secondary_masks = F.lit(
            [build_covering_masks(max_distance, fixed=mask) for mask in masks]
        )[F.col("table")]
        members_df = members_df.filter(~is_oversized).unionByName(
            _find_candidate_buckets(members_df.filter(is_oversized), secondary_masks)
        )
    block_pairs_df = (
        members_df.withColumn("blocks", F.ceil(F.col("count") / block_size))
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), "blocks"))
        .groupBy("bucket", "blocks", "block")
        .agg(F.collect_list("fingerprint").alias("members"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .filter("partner <> block OR blocks = 1")
        .groupBy("bucket", F.least("block", "partner"), F.greatest("block", "partner"))
        .agg(F.flatten(F.collect_list("members")).alias("members"))
    )
    return block_pairs_df.select("members").mapInArrow(
        partial(_build_spanning_forests, max_distance=max_distance), "a long, b long"
    )


def _find_candidate_buckets(df: DataFrame, masks: Column) -> DataFrame:
    """Split each ``bucket`` by every mask and keep the new buckets with a fingerprint ``count`` above one."""
    members_df = df.select(
        "fingerprint", "bucket", F.posexplode(masks).alias("table", "mask")
    ).select(
        "fingerprint",
        "table",
        F.xxhash64("bucket", "table", F.expr("fingerprint & mask")).alias("bucket"),
    )
    return join_lookup(
        members_df, members_df.groupBy("bucket").count().filter("count > 1"), "bucket"
    )


def _assign_components(
    texts_df: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    def fingerprint_chunk(chunk: list[str]) -> list[list[int]]:
        return [[compute_fingerprint(text, shingle_words) for text in chunk]]

    fingerprints_df = materialize(
        annotate_texts(texts_df, "text", "fingerprint long", fingerprint_chunk).drop(
            "text"
        )
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )
    components_df = connected_components(
        link_fingerprints(distinct_df, max_distance, block_size)
    )
    assigned_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    component_ids_df = assigned_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    lookup_df = join_lookup(assigned_df, component_ids_df, "component").select(
        "fingerprint", "component_id"
    )
    return join_lookup(fingerprints_df, lookup_df, "fingerprint").select(
        "id", "fingerprint", "component_id"
    )


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints within each block pair and link each one to the smallest in its component."""
    for batch in batches:
        block_pairs = batch.column("members")
        sizes = block_pairs.value_lengths().to_numpy()
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(np.cumsum(sizes) // _CHUNK_SIZE)) + 1),
            len(sizes),
        ]
        for start, end in zip(boundaries, boundaries[1:], strict=False):
            members = block_pairs[start:end].flatten().to_numpy()
            nodes, node_indices = np.unique(members, return_inverse=True)
            roots = np.arange(len(nodes))
            for left, right in _find_close_pairs(
                members, sizes[start:end], max_distance
            ):
                roots = _union_components(
                    roots, node_indices[left], node_indices[right]
                )
            is_child = roots != np.arange(len(nodes))
            yield pa.record_batch({"a": nodes[is_child], "b": nodes[roots[is_child]]})


def _find_close_pairs(
    members: np.ndarray, sizes: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of close members within each block pair, vectorised by index offset (1, then 2, and so on)."""
    bits = members.view(np.uint64)
    left = np.arange(len(members))
    num_following = np.repeat(np.cumsum(sizes), sizes) - left - 1
    for offset in range(1, sizes.max(initial=0)):
        left = left[num_following[left] >= offset]
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        yield matches, matches + offset


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge new edges into the union-find ``roots`` and return the smallest node in each node's component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
