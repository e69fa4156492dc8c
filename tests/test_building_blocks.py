"""Test the generic operators against brute-force implementations on random, skewed data."""

import datetime
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from phreatic.operators import graph, ordering
from phreatic.operators.relational import (
    with_columns_evaluated_once,
    first_per_key,
    join_lookup,
    assign_join_keys,
    filter_records,
    union_all,
)
from phreatic.sources.files import materialize
from tests.support import index_by_key, get_physical_plan, override_conf


@pytest.fixture
def chance():
    return random.Random(7)


def random_skewed_key(rng: random.Random) -> int:
    return 0 if rng.random() < 0.5 else rng.randrange(1, 12)


def collect_sorted_tuples(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_filter_records_matches_by_value_and_prefix(spark):
    df = spark.createDataFrame(
        [("a-1", "x"), ("a-2", "y"), ("b-1", "x"), (None, "x")],
        "code string, kind string",
    )
    assert collect_sorted_tuples(filter_records(df, {"code": "a-"}, kind="x")) == [
        ("a-1", "x")
    ]
    assert filter_records(df).count() == 4


def test_first_per_key_keeps_entire_row_including_nulls(spark):
    data = [(1, 2, "late"), (1, 1, None), (None, 5, "a"), (None, 6, "b")]
    df = spark.createDataFrame(data, "k int, n int, v string")
    assert collect_sorted_tuples(first_per_key(df, ["k"], "n")) == [
        (1, 1, None),
        (None, 5, "a"),
    ]


def test_column_evaluated_once_is_not_inlined_into_filters(spark):
    df = with_columns_evaluated_once(
        materialize(spark.range(5)), digest=F.md5(F.col("id").cast("string"))
    )
    plan = get_physical_plan(df.filter("digest > 'a' AND digest < 'f' AND id > 1"))
    assert plan.count("md5(") == 1
    assert "GreaterThan(id,1)" in plan


def test_join_lookup_allows_aqe_skew_handling_unlike_plain_join(spark):
    df = spark.range(0, 300_000, numPartitions=8)
    df = df.selectExpr("if(id % 3 = 0, 0, id % 1000) AS k", "md5(id || '') AS v")
    counts_df = df.groupBy("k").count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }

    def uses_skew_join(joined_df) -> bool:
        aggregated_df = joined_df.agg(F.max("v"), F.sum("count"))
        aggregated_df.collect()
        return "skew=true" in get_physical_plan(aggregated_df)

    with override_conf(spark, skew_join_conf):
        assert uses_skew_join(join_lookup(df, counts_df, "k"))
        assert not uses_skew_join(df.join(counts_df, "k"))


def test_join_keys_match_exactly_the_linked_pairs_with_one_key_per_hub(spark, chance):
    edges = {("hub", f"r{n}") for n in range(30)} | {
        (f"l{n}", "sink") for n in range(30)
    }
    edges |= {
        (f"l{chance.randrange(9)}", f"r{chance.randrange(9)}") for _ in range(20)
    } | {("same", "same")}
    keys = assign_join_keys(
        spark.createDataFrame(sorted(edges), "a string, b string"), "a", "b"
    ).collect()
    assert {
        (x.a, y.b) for x in keys for y in keys if x.meeting_key == y.meeting_key
    } == edges
    assert len({key.meeting_key for key in keys if key.a == "hub"}) == 1
    assert len({key.meeting_key for key in keys if key.b == "sink"}) == 1


@pytest.mark.parametrize(
    "task_rows", [0, 200, 10_000], ids=["all spread", "hot key spread", "none spread"]
)
def test_group_positions_are_independent_of_partitioning(spark, chance, task_rows):
    data = [(random_skewed_key(chance), chance.randrange(400)) for _ in range(1500)] + [
        (0, 123)
    ] * 700
    chance.shuffle(data)
    df = spark.createDataFrame(data, "k int, t int")
    numbered_df = ordering.with_group_position(df, ["k"], ["t"], task_rows)
    expected = [
        (k, t, n)
        for k in range(12)
        for n, t in enumerate(sorted(t for key, t in data if key == k))
    ]
    assert collect_sorted_tuples(numbered_df) == sorted(expected, key=repr)


def test_group_of_exact_duplicates_is_numbered_across_partitions(spark):
    df = materialize(
        spark.range(0, 40_000, numPartitions=8).selectExpr("1 AS k", "5 AS t")
    )
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = ordering.with_group_position(df, ["k"], ["t"], task_rows=100)
        rows = numbered_df.select(
            "position", F.spark_partition_id().alias("task")
        ).collect()
    assert sorted(row.position for row in rows) == list(range(40_000))
    assert max(Counter(row.task for row in rows).values()) <= 20_000


@pytest.mark.parametrize("task_rows", [3, 10_000])
def test_chunks_are_full_except_the_last(spark, task_rows):
    df = spark.createDataFrame(
        [(size, n) for size in (1, 4, 5, 13) for n in range(size)], "k int, t int"
    )
    sorted_values = F.sort_array(F.collect_list("t"))
    splits = ordering.split_by_group_size(df, ["k"], task_rows)
    chunks_df = union_all(
        ordering.aggregate_chunks(split, ["k"], ["t"], 4, sorted_values)
        for split in splits
    )
    expected = [
        (k, start // 4, list(range(k))[start : start + 4])
        for k in (1, 4, 5, 13)
        for start in range(0, k, 4)
    ]
    assert collect_sorted_tuples(chunks_df) == sorted(expected, key=repr)


def test_aggregate_chunks_rejects_zero_chunk_size(spark):
    with pytest.raises(ValueError, match="at least one row"):
        ordering.aggregate_chunks(
            ordering.SkewSplit(spark.range(1), crowded=False), ["id"], ["id"], 0
        )


def test_preceding_max_propagates_across_blocks(spark, chance):
    seq_nums = chance.sample(
        range(-ordering.MAX_ROWS_PER_TASK * 3, ordering.MAX_ROWS_PER_TASK * 9), 400
    )
    data = [
        (
            random_skewed_key(chance),
            seq_num,
            chance.choice([None, chance.randrange(1000)]),
        )
        for seq_num in seq_nums
    ]
    result_df = ordering.with_preceding_max(
        spark.createDataFrame(data, "k int, n bigint, v int"), ["k"], "n", "v", "best"
    )

    def expected_max(key: int, seq_num: int) -> int | None:
        return max(
            (v for k, n, v in data if k == key and n < seq_num and v is not None),
            default=None,
        )

    assert collect_sorted_tuples(result_df) == sorted(
        ((k, n, v, expected_max(k, n)) for k, n, v in data), key=repr
    )


def test_join_as_of_returns_latest_value_on_or_before_date(spark):
    def day(n: int) -> datetime.date:
        return datetime.date(2024, 1, n)

    data = [(1, day(5), 10.0), (1, day(8), 11.0), (2, day(1), 9.0)]
    changes_df = spark.createDataFrame(data, "k int, day date, v double")
    days_df = spark.createDataFrame(
        [(1, day(n)) for n in (4, 5, 5, 7, 8, 30)], "k int, day date"
    )
    value_by_day = index_by_key(
        ordering.join_as_of(days_df, changes_df, ["k"], "v"), "day", "v"
    )
    assert value_by_day == {
        day(4): None,
        day(5): 10.0,
        day(7): 10.0,
        day(8): 11.0,
        day(30): 11.0,
    }


def test_join_nearest_matches_across_block_boundaries(spark, chance):
    probes = {
        (random_skewed_key(chance), chance.randrange(-200, 200)) for _ in range(600)
    }
    candidates = {
        (random_skewed_key(chance), chance.randrange(-200, 200)) for _ in range(200)
    }
    input_dfs = [
        spark.createDataFrame(sorted(rows), "k int, second bigint")
        for rows in (probes, candidates)
    ]
    matched_df = ordering.join_nearest(*input_dfs, "k", 10).select(
        "k", "second", "partner.second"
    )
    matches_by_probe = {
        (k, t): [
            (abs(c - t), c) for key, c in candidates if key == k and abs(c - t) <= 10
        ]
        for k, t in probes
    }
    assert collect_sorted_tuples(matched_df) == sorted(
        (
            (k, t, min(matches)[1])
            for (k, t), matches in matches_by_probe.items()
            if matches
        ),
        key=repr,
    )


def test_find_roots_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = [(n, n + 1) for n in range(70)]
    cycle_with_tail = [(100, 101), (101, 102), (102, 100), (103, 100), (104, 103)]
    edges_df = spark.createDataFrame(
        [*chain, *cycle_with_tail, (200, 69)], "node int, target int"
    )
    expected = (
        {n: (70, 70 - n) for n in range(70)}
        | dict.fromkeys(range(100, 105), (None, None))
        | {200: (70, 2)}
    )
    assert index_by_key(graph.find_roots(edges_df), "node", "root", "hops") == expected


def test_connected_components_match_brute_force(spark, chance):
    path = chance.sample(range(1000, 1060), 60)
    edges = [(chance.randrange(150), chance.randrange(150)) for _ in range(90)] + list(
        zip(path, path[1:])
    )
    edges += [(2999, n) for n in range(2000, 2040)] + [(5000, 5000), (None, 1)]
    groups = {}
    for a, b in edges[:-1]:
        merged = groups.get(a, {a}) | groups.get(b, {b})
        groups |= dict.fromkeys(merged, merged)
    components_df = graph.connected_components(
        spark.createDataFrame(edges, "a int, b int")
    )
    assert index_by_key(components_df, "node", "component") == {
        n: min(group) for n, group in groups.items() if n != min(group)
    }
