import re
from itertools import combinations
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from phreatic.llm import jobs
from phreatic.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    compute_fingerprint,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    TEXT_SCHEMA,
    make_documents_df,
    make_df,
    random_prose,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import data_dir, index_by_key, records

ALL_BITS = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * bits.count("1") > len(hashes)))
            for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_near_duplicate_pairs(fingerprints: dict[int, int]) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) & ALL_BITS).bit_count() <= 3
    ]


@pytest.mark.parametrize(
    "text",
    ["", " \t\n", "One", "a B", "a b c d", "É\x1cé x\x0by z Z", "a b c " * 30_000],
)
def test_fingerprint_matches_reference(text):
    assert compute_fingerprint(text, 3) & ALL_BITS == reference_fingerprint(text)


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    assert (
        compute_fingerprint("One two THREE", 3)
        == spark.range(1).select(F.xxhash64(F.lit("one two three"))).first()[0]
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_hamming_radius(radius):
    masks = build_covering_masks(radius)
    for bits in combinations(range(64), radius):
        diff_mask = sum(1 << bit for bit in bits)
        assert any(mask & diff_mask == 0 for mask in masks)


def test_two_level_masks_cover_at_least_48_bits():
    for mask in build_covering_masks(3):
        assert all(
            ((mask | secondary_mask) & ALL_BITS).bit_count() >= 48
            for secondary_mask in build_covering_masks(3, fixed=mask)
        )


@pytest.mark.parametrize("block_size", [2, 8, 1024])
def test_connected_components_match_brute_force_for_any_block_size(spark, block_size):
    rng = Random(2)
    fingerprints = {rng.getrandbits(64) for _ in range(40)}
    for centre, bit_width in zip(sorted(fingerprints), [10, 14, 30, 64], strict=False):
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(bit_width), n % 6))
            for n in range(120)
        }
    signed = [value - (value >> 63 << 64) for value in fingerprints]

    edges = link_fingerprints(
        make_df(spark, "fingerprint long", zip(signed)), 3, block_size
    ).collect()
    expected = connected_components(
        signed, find_near_duplicate_pairs(dict(zip(signed, signed, strict=True)))
    )
    assert connected_components(signed, [tuple(edge) for edge in edges]) == expected
    assert 40 < len(set(expected.values())) < len(signed) - 100


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text = random_prose(Random(3), 3000)
    rows = [
        (5, text),
        (4, text + " more"),
        (None, text),
        (7, None),
        (8, " "),
        (9, "twice"),
        (9, "twice"),
        (9, "else"),
    ]
    df = with_conflicting_columns(
        make_df(spark, TEXT_SCHEMA, rows), "fingerprint", "component_id", "count", "id"
    )

    groups = [
        tuple(row)
        for row in find_near_duplicate_groups(df)
        .select("doc_id", "component_id")
        .collect()
    ]
    assert sorted(groups, key=str) == [
        (4, 4),
        (5, 4),
        (7, 7),
        (8, 7),
        (9, 9),
        (9, 9),
        (9, 9),
        (None, 4),
    ]
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert [
        (row["doc_id"], row["text"])
        for row in records(deduplicated_df, "doc_id", "text")
    ] == [
        (4, text + " more"),
        (7, None),
        (9, "else"),
        (9, "twice"),
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_job_matches_brute_force(spark):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in load_sample_table("documents")
    }
    groups = connected_components(
        list(fingerprints), find_near_duplicate_pairs(fingerprints)
    )

    actual = index_by_key(
        jobs.simhash_groups(spark, data_dir("sf0.01")),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == {
        doc_id: (f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    }
    assert len(set(groups.values())) < len(groups)
