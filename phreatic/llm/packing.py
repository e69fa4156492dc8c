"""Pack documents into training sequences of several lengths and group the sequences into load-balanced steps.

Each task packs the documents it tokenizes, one bounded pool at a time. Only its final, partially filled sequence is
shuffled and repacked with those of other tasks. This avoids partition skew by id, source or length.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phreatic.llm.shipping import broadcast
from phreatic.llm.tokens import ID_BYTES, Encoder
from phreatic.operators.ordering import number_skewed_groups
from phreatic.sources.files import materialize, write_folder

SEQUENCE_LENGTH_TIERS = (512, 1024, 2048, 4096)

POOL_TOKENS = 1 << 22
POOL_PIECES = 1 << 14
"""A task packs its pool when it reaches either limit. Larger pools find more exact fits and split fewer documents."""

_get_length = attrgetter("length")


class _Piece(NamedTuple):
    """A slice of ``length`` consecutive tokens from a document, beginning at token offset ``start``."""

    id: object
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes | memoryview

    def cut(self, length: int) -> tuple["_Piece", "_Piece"]:
        ids = memoryview(self.token_ids)
        byte_offset = length * ID_BYTES
        remainder = self._replace(
            start=self.start + length,
            length=self.length - length,
            token_ids=ids[byte_offset:],
        )
        return self._replace(length=length, token_ids=ids[:byte_offset]), remainder


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    tiers: Sequence[int] = SEQUENCE_LENGTH_TIERS,
    pool_tokens: int = POOL_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one materialized row per sequence.

    Each document is assigned to the shortest of the ``tiers`` that fits it. Documents exceeding the longest tier
    are first split into full sequences of that length. Tiers are packed from longest to shortest. Each sequence
    greedily takes the longest documents that fit, first from its own tier and then from shorter ones. Any remaining
    space is filled with a prefix of the shortest remaining document. As a result, every sequence is exactly as long
    as its tier, except for about one per thousand tasks.

    The output columns are ``sequence_id``, ``tier``, ``padding``, ``cost``, ``pieces`` and ``token_ids``.
    ``token_ids`` holds little-endian unsigned 32-bit ids, without padding. Each entry in ``pieces`` has the document's
    ``id`` and ``doc_tokens``, its ``start`` in the document, its ``length`` and its ``offset`` in the sequence.
    ``cost`` is the cost of attention restricted to each piece: the sum of squared piece lengths.

    Every token belongs to exactly one piece. Null and empty texts encode to just the end token. Null ids are
    preserved, and duplicate rows are packed separately. Input order breaks length ties and determines which
    documents share a pool, so shuffle the input first to mix them. Empty input gives empty output, and other
    columns are ignored.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1:
        raise ValueError("Packing needs at least one tier, and each must hold a token.")
    texts = documents.select(
        F.col(id_col).alias("id"),
        F.make_valid_utf8(F.col(text_col).cast("string")).alias("text"),
    )
    piece_fields = f"id: {texts.schema['id'].dataType.simpleString()}, start: long, length: long, doc_tokens: long"
    schema = StructType.fromDDL(
        f"tier long, padding long, cost long, pieces array<struct<{piece_fields}, offset: long>>, token_ids binary"
    )
    pack = partial(
        _pack_partition,
        tiers=tiers,
        pool_tokens=pool_tokens,
        schema=to_arrow_schema(schema),
    )
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_encoder = broadcast(documents.sparkSession, encoder)

    def encode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[_Piece]:
        for batch in batches:
            for doc_id, ids in zip(
                batch["id"].to_pylist(),
                broadcast_encoder.value.encode(batch["text"]),
                strict=True,
            ):
                yield _Piece(doc_id, 0, len(ids) // ID_BYTES, len(ids) // ID_BYTES, ids)

    def read_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[_Piece]:
        return (_Piece(**row) for batch in batches for row in batch.to_pylist())

    def materialize_with_ids(sequences: DataFrame, pass_index: int) -> DataFrame:
        sequence_id = (2 * F.monotonically_increasing_id() + pass_index).alias(
            "sequence_id"
        )
        return materialize(
            sequences.select(sequence_id, "*", F.spark_partition_id().alias("task"))
        )

    packed = materialize_with_ids(
        texts.mapInArrow(lambda batches: pack(encode_documents(batches)), schema), 0
    )
    unfilled = packed.where("padding > 0").repartition(
        F.floor(F.col("task") * tiers[-1] / pool_tokens)
    )
    leftover_pieces = unpack_sequences(
        unfilled.sortWithinPartitions("sequence_id")
    ).select(*_Piece._fields)
    repacked = materialize_with_ids(
        leftover_pieces.mapInArrow(lambda batches: pack(read_pieces(batches)), schema),
        1,
    )
    return packed.where("padding = 0").union(repacked).drop("task")


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its ``sequence_id`` and its slice of ``token_ids``."""

    def add_token_ids(piece: Column) -> Column:
        byte_offset, byte_length = (
            piece[name].cast("int") * ID_BYTES for name in ("offset", "length")
        )
        return piece.withField(
            "token_ids", F.substring("token_ids", byte_offset + 1, byte_length)
        )

    return sequences.select(
        "sequence_id", F.inline(F.transform("pieces", add_token_ids))
    )


def plan_steps(
    sequences: DataFrame, workers: int = 8, worker_tokens: int = 32_768, seed: int = 7
) -> DataFrame:
    """Assign each ``sequence_id`` to a training ``step``, numbered consecutively from 0, and a ``worker``.

    Each step holds enough randomly chosen sequences of one ``tier`` to give every worker ``worker_tokens`` tokens;
    a tier's last step holds the remainder. Sequences are assigned to workers in snake order by ``cost`` to avoid
    stragglers. Each tier's steps are spread evenly over the run. Ties go to the shorter tier and the smaller id.
    """
    tier_counts = dict(sequences.groupBy("tier").count().collect())
    if any(worker_tokens % tier for tier in tier_counts):
        raise ValueError(
            f"{worker_tokens} tokens a worker are not a whole number of sequences in every tier."
        )
    step_tokens = workers * worker_tokens
    steps_per_tier = {
        tier: math.ceil(count * tier / step_tokens)
        for tier, count in tier_counts.items()
    }

    shuffled = sequences.select(
        "sequence_id",
        "tier",
        "cost",
        F.xxhash64("sequence_id", F.lit(seed)).alias("lot"),
    )
    grouped = number_skewed_groups(
        shuffled, ["tier"], ["lot", "sequence_id"]
    ).withColumn("group", F.expr(f"position * tier div {step_tokens}"))
    cost_window = Window.partitionBy("tier", "group").orderBy(
        F.desc("cost"), "sequence_id"
    )
    snake_position = (F.row_number().over(cost_window) - 1) % (2 * workers)

    # In a tier with n groups, group g is scheduled at (g + 1/2) / n of the run.
    # Its step is the number of groups scheduled before it across all tiers.
    tier_steps_sql = " + ".join(
        ["0", *(f"if(tier = {tier}, {n}L, 0)" for tier, n in steps_per_tier.items())]
    )
    preceding_step_exprs = [
        f"((2 * group + 1) * {n} + own - int(tier <= {tier})) div (2 * own)"
        for tier, n in steps_per_tier.items()
    ]
    return grouped.withColumns(
        {"own": F.expr(tier_steps_sql), "turn": snake_position}
    ).select(
        "sequence_id",
        "tier",
        F.expr(" + ".join(["0L", *preceding_step_exprs])).alias("step"),
        F.least("turn", 2 * workers - 1 - F.col("turn")).alias("worker"),
    )


def build_worker_batches(
    sequences: DataFrame, plan: DataFrame, pad_id: int = 0
) -> DataFrame:
    """Build one batch row per ``step`` and ``worker`` in ``plan``, with at most ``worker_tokens`` tokens each.

    ``token_ids`` is a flattened matrix with one row of ``tier`` ids per entry in ``sequence_ids``, right-padded with
    ``pad_id``; ``padding`` holds the pad counts. ``boundaries`` lists the offsets that attention must not cross,
    from 0 to the matrix size: the start of every piece and of any padding. Workers without sequences have no row.
    """
    pad_bytes = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    tier = F.col("tier")
    starts = F.array_compact(
        F.array_append(
            "pieces.offset", F.when(F.col("padding") > 0, tier - F.col("padding"))
        )
    )
    padded_ids = F.rpad("token_ids", (tier * ID_BYTES).cast("int"), pad_bytes)
    member = F.struct(
        "sequence_id", "padding", starts.alias("starts"), padded_ids.alias("ids")
    )
    assigned = sequences.join(
        plan.select("sequence_id", "step", "worker"), "sequence_id"
    )
    batches = assigned.groupBy("step", "worker", "tier").agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )
    batch_offsets = F.transform(
        "members",
        lambda row, index: F.transform(
            row["starts"], lambda offset: index * tier + offset
        ),
    )
    return batches.select(
        "step",
        "worker",
        "tier",
        F.col("members.sequence_id").alias("sequence_ids"),
        "members.padding",
        F.array_append(F.flatten(batch_offsets), F.size("members") * tier).alias(
            "boundaries"
        ),
        F.aggregate(
            "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
    )


def write_shards(batches: DataFrame, path: str, shard_steps: int = 1024) -> None:
    """Write the output of ``build_worker_batches`` to the new directory ``path``, partitioned by worker and shard.

    Each partition is one Parquet file sorted by step. Step ``s`` is stored under
    ``worker=<w>/shard=<s div shard_steps>``, so a resuming trainer only needs to open one directory.
    """
    if shard_steps < 1:
        raise ValueError(f"A shard must hold at least one step, not {shard_steps}.")
    partition_cols = ["worker", "shard"]
    sharded = batches.withColumn(
        "shard", F.expr(f"step div {shard_steps}")
    ).repartition(*partition_cols)
    write_folder(
        sharded.sortWithinPartitions(*partition_cols, "step"),
        path,
        partition_by=partition_cols,
    )


def _pack_partition(
    pieces: Iterator[_Piece], tiers: list[int], pool_tokens: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Pack a partition one pool at a time, carrying each pool's last, possibly unfilled sequence into the next."""
    pool, buffered_tokens = [], 0
    for piece in pieces:
        pool.append(piece)
        buffered_tokens += piece.length
        if buffered_tokens >= pool_tokens or len(pool) % POOL_PIECES == 0:
            *full_sequences, (_, pool) = _pack_pool(pool, tiers)
            buffered_tokens = sum(map(_get_length, pool))
            yield _sequences_to_batch(full_sequences, schema)
    yield _sequences_to_batch(list(_pack_pool(pool, tiers)), schema)


def _pack_pool(
    pool: list[_Piece], tiers: list[int]
) -> Iterator[tuple[int, list[_Piece]]]:
    """Bin-pack a pool and yield ``(tier, pieces)`` for each sequence. Only the last sequence may be unfilled."""
    pending_by_tier = {tier: [] for tier in tiers}

    def assign_to_tier(piece: _Piece) -> None:
        insort(
            pending_by_tier[tiers[bisect_left(tiers, piece.length)]],
            piece,
            key=_get_length,
        )

    for piece in pool:
        while piece.length > tiers[-1]:
            prefix, piece = piece.cut(tiers[-1])
            yield tiers[-1], [prefix]
        assign_to_tier(piece)

    for tier_index, tier in reversed(list(enumerate(tiers))):
        candidate_lists = [pending_by_tier[size] for size in tiers[tier_index::-1]]
        while pending_by_tier[tier]:
            sequence, free_space = [], tier
            for candidates in candidate_lists:
                while n_fitting := bisect_right(
                    candidates, free_space, key=_get_length
                ):
                    sequence.append(candidates.pop(n_fitting - 1))
                    free_space -= sequence[-1].length
            if free_space and (
                shortest_tier_pieces := next(
                    filter(None, pending_by_tier.values()), None
                )
            ):
                filler, remainder = shortest_tier_pieces.pop(0).cut(free_space)
                sequence.append(filler)
                assign_to_tier(remainder)
            yield tier, sequence


def _sequences_to_batch(
    sequences: list[tuple[int, list[_Piece]]], schema: pa.Schema
) -> pa.RecordBatch:
    rows = []
    for tier, pieces in sequences:
        *offsets, n_tokens = accumulate(map(_get_length, pieces), initial=0)
        piece_metadata = [
            (*piece[:-1], offset) for piece, offset in zip(pieces, offsets, strict=True)
        ]
        cost = sum(piece.length**2 for piece in pieces)
        rows.append(
            (
                tier,
                tier - n_tokens,
                cost,
                piece_metadata,
                b"".join(piece.token_ids for piece in pieces),
            )
        )
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(list(schema))))
