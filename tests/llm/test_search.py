import math

import numpy as np
import pytest

from phreatic.llm import bit_slices, jobs, search
from tests.llm.support import make_df, load_sample_table, with_conflicting_columns
from tests.support import data_dir, get_physical_plan

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_search(
    rows: list[tuple], query_stride: int, k: int = 10
) -> list[tuple]:
    quantised = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    matches = []
    for query_id in sorted(
        vec_id for vec_id in quantised if vec_id % query_stride == 0
    ):
        scores = [
            (
                -sum(a * b for a, b in zip(quantised[query_id], vector, strict=False)),
                vec_id,
            )
            for vec_id, vector in quantised.items()
            if vec_id != query_id
        ]
        matches += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return matches


def collect_matches(result) -> list[tuple]:
    return sorted(map(tuple, result.collect()))


@pytest.mark.parametrize(
    ("attributes", "rows", "largest"),
    [(1, 1, 2), (3, 64, 4), (70, 130, 2000), (5, 9, 2**40)],
)
def test_bit_sliced_arithmetic_matches_integer_arithmetic(attributes, rows, largest):
    rng = np.random.default_rng(rows)
    values = rng.integers(largest, size=(attributes, rows))
    weights = np.vstack(
        [
            rng.integers(-largest, largest, size=(3, attributes)),
            np.zeros((1, attributes), int),
        ]
    )
    sliced = bit_slices.slice_attributes(values.astype(np.uint64))
    sums = bit_slices.weighted_sums(sliced, weights)
    above_cutoff, tied = bit_slices.select_top_k_rows(
        sums, bit_slices.pack_bitmap(np.ones((len(weights), rows), bool)), 5
    )

    for query, query_weights in enumerate(weights):
        terms = np.where(
            query_weights[:, None] < 0, 2 ** sliced.shape[1] - 1 - values, values
        )
        expected = (
            np.abs(query_weights).astype(object) @ terms.astype(object)
        ).tolist()
        assert bit_slices.decode_values(sums[query], np.arange(rows)) == expected
        top_k_rows = [
            *bit_slices.get_set_bit_indices(above_cutoff[query]),
            *bit_slices.get_set_bit_indices(tied[query]),
        ][:5]
        assert sorted(top_k_rows) == sorted(
            sorted(range(rows), key=lambda row: -expected[row])[:5]
        )


def test_handles_ties_and_edge_case_vectors_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "_BLOCKS_PER_MERGE", 3)
    rng = np.random.default_rng(4)
    rows = [
        (vec_id, (rng.integers(-2, 3, size=3) / 3).tolist())
        for vec_id in range(-50, 250)
    ]
    rows += [
        (300, None),
        (310, [1.0, None]),
        (320, [math.nan]),
        (330, [-math.inf]),
        (340, []),
        (350, [0.0] * 3),
    ]
    rows += [(360, [9e4, -1e-9]), (370, [0.5] * 7), (None, [1.0] * 3), rows[0], rows[0]]
    vectors = with_conflicting_columns(
        make_df(spark, VECTOR_SCHEMA, rows), "id", "vector", "block", "score"
    )

    result = search.search_top_k(
        search.build_index(vectors, block_rows=40),
        vectors.filter("vec_id % 10 = 0"),
        block_rows=16,
    )
    assert collect_matches(result) == brute_force_search(rows, 10)


def test_handles_fewer_than_k_candidates(spark):
    vectors = make_df(spark, VECTOR_SCHEMA, [(0, [1.0]), (1, [-1.0])])
    index = search.build_index(vectors)
    empty_df = vectors.limit(0)

    assert collect_matches(
        search.search_top_k(index, vectors.filter("vec_id = 0"), exclude_own=False)
    ) == [
        (0, 1, 0, 2**20),
        (0, 2, 1, -(2**20)),
    ]
    assert (
        search.search_top_k(index, empty_df).count()
        == search.search_top_k(search.build_index(empty_df), vectors).count()
        == 0
    )


@pytest.mark.parametrize(
    ("component", "error"), [(1e20, "too large to quantise"), (1e12, "OverflowError")]
)
def test_raises_when_component_or_score_overflows_int64(spark, component, error):
    vectors = make_df(spark, VECTOR_SCHEMA, [(0, [1e12]), (1, [component])])
    with pytest.raises(Exception, match=error):
        search.search_top_k(search.build_index(vectors), vectors).collect()


def test_job_matches_brute_force(spark):
    result = jobs.nearest_vectors(spark, data_dir("sf0.1"))

    plan = get_physical_plan(result)
    assert not any(operator in plan for operator in ("Cartesian", "Broadcast", "Join"))
    assert "Exchange" not in plan[plan.index("MapInArrow") :]
    assert (
        result.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:bigint>"
    )
    rows = [
        (row["vec_id"], row["embedding"])
        for row in load_sample_table("embeddings", "sf0.1")
    ]
    assert collect_matches(result) == brute_force_search(rows, 100)
