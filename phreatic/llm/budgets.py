"""Exact token budget allocation over a weighted tree: in memory for small trees, or in Spark for any size."""

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.operators.ordering import with_group_position
from phreatic.operators.relational import join_lookup
from phreatic.sources.files import materialize

Path = tuple[str | None, ...]


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a training data mixture.

    ``levels`` lists the columns that define the tree, from the top down. A node's weight is relative to its siblings.
    It is looked up by full path in ``path_weights``, then by value in ``weights[level]``, and defaults to 1.
    A weight of 0 excludes the node. The budget is ``total_tokens`` if set, otherwise ``share`` of all available tokens.
    No document is used more than ``max_epochs`` times.
    """

    levels: tuple[str, ...] = ("domain", "lang", "source")
    weights: Mapping[str, Mapping[str | None, float]] = field(default_factory=dict)
    path_weights: Mapping[Path, float] = field(default_factory=dict)
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def weight(self, path: Path) -> Fraction:
        weight = self.path_weights.get(
            path, self.weights.get(self.levels[len(path) - 1], {}).get(path[-1], 1)
        )
        if weight < 0:
            raise ValueError(f"The weight of {path} is negative.")
        return Fraction(str(weight))

    def budget(self, available_tokens: int) -> int:
        return (
            round(self.share * available_tokens)
            if self.total_tokens is None
            else self.total_tokens
        )


def allocate_budgets(
    available_tokens: Mapping[Path, int], config: MixtureConfig
) -> dict[Path, int]:
    """Compute each leaf's token budget, given its available tokens.

    A node's shortfall is redistributed to its siblings by weight. Only the shortfall that they cannot cover moves
    up to the parent's siblings. If the whole tree lacks capacity, the mixture is smaller than requested.
    """
    children = defaultdict(list)
    capacity = defaultdict(int)
    for leaf in sorted(
        available_tokens, key=lambda path: [(value is None, value) for value in path]
    ):
        nodes = [leaf[:depth] for depth in range(1, len(leaf) + 1)]
        for node in nodes if all(map(config.weight, nodes)) else []:
            if node not in capacity:
                children[node[:-1]].append(node)
            capacity[node] += available_tokens[leaf] * config.max_epochs
    budgets = {(): config.budget(sum(available_tokens.values()))}
    for parent, nodes in children.items():
        budgets |= _apportion_budget(
            budgets[parent], {node: config.weight(node) for node in nodes}, capacity
        )
    return {leaf: budgets.get(leaf, 0) for leaf in available_tokens}


def allocate_budgets_distributed(
    leaves_df: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Add a ``budget`` column for each ``leaf`` and its ``available`` tokens, matching ``allocate_budgets``.

    The tree is processed one level at a time, and a node's children are never collected into a single task.
    """
    weighted_df = materialize(
        _with_weights(leaves_df, config).filter(F.array_min("weights") > 0)
    )
    total = config.budget(leaves_df.agg(F.sum("available")).first()[0] or 0)
    budgets = leaves_df.sparkSession.range(1).select(
        F.array().cast("array<string>"), F.lit(total).cast("long")
    )
    for depth in range(len(config.levels)):
        nodes = (
            weighted_df.groupBy(
                F.slice("leaf", 1, depth + 1).alias("node"),
                F.col("weights")[depth].alias("weight"),
            )
            .agg((F.sum("available") * config.max_epochs).alias("capacity"))
            .withColumns(
                {"parent": F.slice("node", 1, depth), "name": F.col("node")[depth]}
            )
        )
        budgets = _round_shares(
            _mark_saturated_nodes(
                join_lookup(nodes, budgets.toDF("parent", "budget"), "parent")
            )
        )
    return leaves_df.join(budgets.toDF("leaf", "budget"), "leaf", "left").fillna(
        0, "budget"
    )


def _apportion_budget(
    budget: int, weights: dict[Path, Fraction], capacity: Mapping[Path, int]
) -> dict[Path, int]:
    """Split ``budget`` into integer shares by weight, capped at capacity, using the largest remainder method."""
    shares = {}
    remaining_budget = Fraction(budget)
    remaining_weight = sum(weights.values())
    for node in sorted(weights, key=lambda node: capacity[node] / weights[node]):
        shares[node] = min(
            capacity[node], remaining_budget * weights[node] / remaining_weight
        )
        remaining_budget = remaining_budget - shares[node]
        remaining_weight = remaining_weight - weights[node]
    leftover_tokens = int(sum(share % 1 for share in shares.values()))
    rounded_up = set(
        sorted(weights, key=lambda node: -(shares[node] % 1))[:leftover_tokens]
    )
    return {node: int(share) + (node in rounded_up) for node, share in shares.items()}


def _with_weights(df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add the ``weights`` along each leaf's path, scaled to integers by a common factor."""
    level_weights = [
        {(name,): w for name, w in config.weights.get(level, {}).items()}
        for level in config.levels
    ]
    exact_weights = {
        w: Fraction(str(w))
        for weights in [*level_weights, config.path_weights]
        for w in weights.values()
    }
    if min(exact_weights, default=0) < 0:
        raise ValueError("A weight is negative.")
    scale = math.lcm(*(weight.denominator for weight in exact_weights.values()))

    def build_lookup(weights: Mapping[Path, float], key: str) -> DataFrame:
        rows = [
            (list(path), Decimal(int(exact_weights[weight] * scale)))
            for path, weight in weights.items()
        ]
        return df.sparkSession.createDataFrame(
            rows, f"{key} array<string>, of_{key} decimal(38, 0)"
        ).coalesce(1)

    weighted_df = df.withColumn("weights", F.array())
    path_weights_df = build_lookup(config.path_weights, "path")
    for depth, name_weights in enumerate(level_weights, start=1):
        weight = F.coalesce("of_path", "of_name", F.lit(Decimal(scale)))
        weighted_df = (
            weighted_df.withColumns(
                {"path": F.slice("leaf", 1, depth), "name": F.slice("leaf", depth, 1)}
            )
            .join(path_weights_df, "path", "left")
            .join(build_lookup(name_weights, "name"), "name", "left")
            .select(
                "leaf",
                "available",
                F.concat("weights", F.array(weight)).alias("weights"),
            )
        )
    return weighted_df


def _mark_saturated_nodes(nodes_df: DataFrame) -> DataFrame:
    """Flag saturated nodes as ``full`` and add the parent's remaining budget (``rest``) and weight (``rest_weight``).

    Each iteration caps every node whose share exceeds its capacity. This halves either the excess or the remaining
    weight, so the loop converges quickly.
    """
    state_df = nodes_df.withColumn("full", F.lit(False))
    while True:
        remaining_df = state_df.groupBy("parent").agg(
            F.expr("max(budget) - sum(if(full, capacity, 0)) AS rest"),
            F.expr("sum(if(full, 0, weight)) AS rest_weight"),
        )
        joined_df = materialize(join_lookup(state_df, remaining_df, "parent"))
        exceeds_capacity = F.expr("NOT full AND capacity * rest_weight < rest * weight")
        if joined_df.filter(exceeds_capacity).isEmpty():
            return joined_df
        state_df = joined_df.select(
            *nodes_df.columns, (F.col("full") | exceeds_capacity).alias("full")
        )


def _round_shares(nodes_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its integer share, using the largest remainder method as in ``_apportion_budget``."""
    df = nodes_df.filter("NOT full").selectExpr(
        "*",
        "rest * weight div rest_weight AS share",
        "-(rest * weight % rest_weight) AS lack",
        "name IS NULL AS unnamed",
    )
    leftover_df = df.groupBy("parent").agg(F.expr("max(rest) - sum(share) AS spare"))
    ranked_df = join_lookup(
        with_group_position(df, ["parent"], ["lack", "unnamed", "name"]),
        leftover_df,
        "parent",
    )
    rounded_df = ranked_df.selectExpr("node", "share + int(position < spare) AS budget")
    return materialize(
        rounded_df.union(nodes_df.filter("full").select("node", "capacity"))
    )
