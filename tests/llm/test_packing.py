"""Test that sequence packing assigns each token to exactly one piece, fills sequences and balances steps."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from phreatic.llm import jobs, tokens
from phreatic.llm.packing import (
    pack_documents,
    plan_steps,
    unpack_sequences,
    build_worker_batches,
    write_shards,
)
from phreatic.llm.tokens import Encoder
from tests.llm.support import (
    TEXT_SCHEMA,
    make_documents_df,
    make_df,
    random_prose,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import data_dir, records


def vocabulary(name: str = "word_bpe_49k") -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}.json"


def reference_token_ids(
    texts: list[str | None], tokenizer_name: str = "word_bpe_49k"
) -> list[bytes]:
    tokenizer = Tokenizer.from_file(vocabulary(tokenizer_name))
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [np.array([*ids, 2], "<u4").tobytes() for ids in encoded]


def group_rows(rows: list[dict], *key_columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return groups


@pytest.fixture
def encoder():
    return Encoder(vocabulary(), 2, by_word=True)


@pytest.fixture
def layout(spark, encoder):
    """Return a helper that packs documents of the given token counts into (tier, [(id, length), ...]) sequences."""

    def pack(lengths: list[int], tiers: list[int]) -> list[tuple]:
        packed = pack_documents(
            make_documents_df(spark, ["a " * (n - 1) for n in lengths]).coalesce(1),
            encoder,
            tiers,
        )
        return sorted(
            (row["tier"], [(p["id"], p["length"]) for p in row["pieces"]])
            for row in records(packed)
        )

    return pack


@pytest.mark.parametrize("known_bytes", [tokens.KNOWN_BYTES, 0])
def test_per_word_encoding_matches_full_text_encoding(
    encoder, monkeypatch, known_bytes
):
    monkeypatch.setattr(tokens, "KNOWN_BYTES", known_bytes)
    rng = Random(5)
    spaces = " \t\n\v\f\r\x1c\x85\xa0\u2003\u200b"
    combining = "\u0301\u0308\u1100\u1161"
    parts = [*spaces, *combining, *"\0aeΣİß1.'😀", "'s", "'ll", "<|endoftext|>"]
    texts = [
        None,
        "",
        *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)),
    ]
    alphabet = [*map(chr, range(0x41, 0x560)), *"aeinrst" * 100, *" .,;:!?" * 30]
    texts += [
        "".join(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(20_000)
    ]

    for batch in (texts[:2000], texts[1000:], [None], []):
        assert list(
            encoder.encode(pa.array(batch, pa.string()))
        ) == reference_token_ids(batch)


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    texts = ["two  spaces\n\nand lines ", None]
    encoded = Encoder(vocabulary("byte_bpe_50k"), 2).encode(pa.array(texts))

    assert list(encoded) == reference_token_ids(texts, "byte_bpe_50k")
    with pytest.raises(ValueError, match="word by word"):
        Encoder(vocabulary("byte_bpe_50k"), 2, by_word=True)


def test_assigns_tiers_by_length_and_fills_gaps_with_shorter_documents(layout):
    assert layout([13, 10, 6, 3, 7, 1, 2, 2], [4, 8, 16]) == [
        (4, [(7, 2), (6, 2)]),
        (8, [(4, 7), (5, 1)]),
        (16, [(0, 13), (3, 3)]),
        (16, [(1, 10), (2, 6)]),
    ]


def test_splits_document_only_when_oversized_or_no_document_fits_gap(layout):
    assert layout([36], [4, 16]) == [(4, [(0, 4)]), (16, [(0, 16)]), (16, [(0, 16)])]
    assert layout([14, 6], [4, 8, 16]) == [(4, [(1, 4)]), (16, [(0, 14), (1, 2)])]


def test_packing_round_trips_across_partitions_and_pools(spark, encoder):
    rng = Random(6)
    texts = [
        None,
        "",
        " ",
        random_prose(rng, 20_000),
        *(random_prose(rng, int(rng.paretovariate(0.9))) for _ in range(600)),
    ]
    packed = pack_documents(
        make_documents_df(spark, texts).repartition(12),
        encoder,
        [8, 32, 64],
        pool_tokens=800,
    )

    pieces_by_doc = group_rows(records(unpack_sequences(packed), "id", "start"), "id")
    assert [
        b"".join(piece["token_ids"] for piece in pieces)
        for pieces in pieces_by_doc.values()
    ] == reference_token_ids(texts)
    sequences = records(packed)
    assert len({row["sequence_id"] for row in sequences}) == len(sequences)
    assert {row["tier"] for row in sequences} == {8, 32, 64}
    assert sum(len(row["token_ids"]) != 4 * row["tier"] for row in sequences) <= 1


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_input(
    spark, encoder
):
    df = with_conflicting_columns(
        make_df(spark, TEXT_SCHEMA, [(None, "a b"), (1, "a"), (1, "a"), (2, None)]),
        "id",
        "tier",
        "task",
    )
    pieces = unpack_sequences(pack_documents(df, encoder)).select(
        "id", "start", "length", "doc_tokens"
    )

    assert Counter(map(tuple, pieces.collect())) == {
        (None, 0, 3, 3): 1,
        (1, 0, 2, 2): 2,
        (2, 0, 1, 1): 1,
    }
    assert (
        plan_steps(pack_documents(make_documents_df(spark, []), encoder)).count() == 0
    )


def test_plan_uses_one_tier_per_step_balances_load_and_interleaves_tiers(spark):
    rng = Random(7)
    tiers = [16] * 96 + [8] * 96 + [4] * 70
    rows = [(n, tier, rng.randint(tier, tier**2)) for n, tier in enumerate(tiers)]
    sequences = make_df(spark, "sequence_id long, tier long, cost long", rows)
    plan = records(
        plan_steps(sequences, workers=4, worker_tokens=64), "step", "sequence_id"
    )
    steps = group_rows(plan, "step", "tier")

    assert sorted(row["sequence_id"] for row in plan) == list(range(len(rows)))
    assert list(steps) == list(enumerate([16, 8, 4, 16, 16, 8, 16, 4, 16, 8, 16]))
    for (step, tier), step_rows in steps.items():
        loads = [
            [rows[row["sequence_id"]][2] for row in worker_rows]
            for worker_rows in group_rows(step_rows, "worker").values()
        ]
        costs = [cost for load in loads for cost in load]
        if step != 7:
            assert [len(load) * tier for load in loads] == [64] * 4
            assert max(map(sum, loads)) - min(map(sum, loads)) <= max(costs) - min(
                costs
            )
    assert plan == records(
        plan_steps(sequences.repartition(3), workers=4, worker_tokens=64),
        "step",
        "sequence_id",
    )
    with pytest.raises(ValueError, match="whole number"):
        plan_steps(sequences, worker_tokens=24)


def test_job_matches_reference_on_sample_corpus(spark):
    corpus = load_sample_table("documents")
    expected = dict(
        zip(
            (row["doc_id"] for row in corpus),
            reference_token_ids([row["text"] for row in corpus]),
            strict=True,
        )
    )
    pieces = records(jobs.packed_sequences(spark, data_dir("sf0.01")), "start")

    pieces_by_doc = group_rows(pieces, "doc_id")
    assert len(pieces_by_doc) == len(expected)
    for (doc_id,), group in pieces_by_doc.items():
        ids = expected[doc_id]
        assert [p["start"] for p in group] + [len(ids) // 4] == list(
            accumulate((p["length"] for p in group), initial=0)
        )
        for p in group:
            assert p["ids_crc32"] == zlib.crc32(
                ids[4 * p["start"] : 4 * (p["start"] + p["length"])]
            )
            assert p["doc_tokens"] == len(ids) // 4
    padding_lengths = []
    for (_, tier), group in group_rows(
        sorted(pieces, key=lambda p: p["offset"]), "sequence_id", "tier"
    ).items():
        *offsets, end = accumulate((p["length"] for p in group), initial=0)
        assert [p["offset"] for p in group] == offsets and end <= tier <= 4096
        padding_lengths.append(tier - end)
    assert sum(map(bool, padding_lengths)) <= 1


def test_worker_shards_preserve_step_order_and_piece_boundaries(
    spark, encoder, tmp_path
):
    rng, pad_id = Random(2), 70_000
    texts = [
        None,
        "",
        *(" ".join(map(str, range(rng.randint(1, 60)))) for _ in range(80)),
    ]
    sequences = pack_documents(make_documents_df(spark, texts), encoder, [16, 64])
    batches = build_worker_batches(
        sequences, plan_steps(sequences, workers=2, worker_tokens=128), pad_id
    )
    write_shards(batches, str(tmp_path / "shards"), shard_steps=4)

    segments = []
    for file in (tmp_path / "shards").glob("worker=*/shard=*/*.parquet"):
        rows = pq.ParquetFile(file).read().to_pylist()
        first_step = 4 * int(file.parent.name.removeprefix("shard="))
        assert [row["step"] for row in rows] == list(
            range(first_step, first_step + len(rows))
        )
        for row in rows:
            ids = np.frombuffer(row["token_ids"], "<u4")
            assert (
                len(ids)
                == row["tier"] * len(row["sequence_ids"])
                == row["boundaries"][-1]
                <= 128
            )
            assert (ids.reshape(-1, row["tier"]) == pad_id).sum(axis=1).tolist() == row[
                "padding"
            ]
            segments += [
                part.tobytes() for part in np.split(ids, row["boundaries"][1:-1])
            ]

    pieces = [bytes(row["token_ids"]) for row in records(unpack_sequences(sequences))]
    padding = [
        np.full(row["padding"], pad_id, "<u4").tobytes()
        for row in records(sequences.filter("padding > 0"))
    ]
    assert padding and Counter(segments) == Counter(pieces + padding)
    assert build_worker_batches(
        sequences.limit(0), plan_steps(sequences.limit(0))
    ).isEmpty()
