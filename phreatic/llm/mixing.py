"""Mix data sources to target weights using hierarchical token budgets.

The token budget is allocated top-down over a tree, usually of domains, languages and sources. Each leaf fills its
budget with full epochs over its documents, then fills the remainder with a partial epoch in seeded random order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phreatic.llm.budgets import (
    MixtureConfig,
    allocate_budgets,
    allocate_budgets_distributed,
)
from phreatic.llm.texts import unique_column_name
from phreatic.llm.tokens import word_count
from phreatic.sources.files import materialize

MAX_BROADCAST_LEAVES = 200_000
"""Trees with up to this many leaves are budgeted on the driver and broadcast. Larger trees stay distributed."""

_BUCKET_ROWS = 50_000


def mix_sources(
    documents: DataFrame,
    config: MixtureConfig,
    token_count: Column | None = None,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return each sampled row once per zero-based ``epoch`` that includes it, with its ``n_tokens``.

    ``token_count`` gives the size of a row and defaults to ``word_count``. Texts are not shuffled for trees of up to
    ``MAX_BROADCAST_LEAVES`` leaves; larger trees give the same result using regular joins. Rows with a null or zero
    token count are never sampled, and null is treated like any other tree node. Rows that share an id within a leaf
    are included or excluded together. Documents are never truncated: sampling for a leaf stops at the first document
    that exceeds its remaining budget. Ties between siblings for a leftover token are broken alphabetically. Empty
    input gives empty output, and existing columns with the output names are overwritten.
    """
    token_count = word_count() if token_count is None else token_count
    return apply_mixture(
        documents,
        plan_mixture(documents, config, token_count, id_col),
        config,
        token_count,
        id_col,
    )


def plan_mixture(
    documents: DataFrame,
    config: MixtureConfig,
    token_count: Column,
    id_col: str = "doc_id",
) -> DataFrame:
    """Compute ``available`` tokens, ``budget``, ``full_epochs`` and the partial-epoch cutoff (``cut``) per ``leaf``.

    The partial epoch takes the longest prefix of whole documents that fits, so each leaf falls short of its budget
    by less than one document.
    """
    doc_sizes = materialize(
        documents.select(
            _leaf_key(config).alias("leaf"),
            F.col(id_col).alias("id"),
            token_count.cast("long").alias("tokens"),
        )
    ).filter("tokens > 0")
    leaves = doc_sizes.groupBy("leaf").agg(
        F.sum("tokens").alias("available"), F.count("*").alias("rows")
    )
    n_leaves, max_leaf_rows = leaves.agg(F.count("*"), F.max("rows")).first()
    leaf_budgets = _assign_leaf_budgets(leaves.drop("rows"), n_leaves, config)
    plan = materialize(
        leaf_budgets.selectExpr(
            "*", "budget div available AS full_epochs", "budget % available AS room"
        )
    )
    sort_key = _epoch_sort_key(config, F.col("full_epochs"), F.col("id"))
    candidates = doc_sizes.join(_broadcast_if_small(plan, n_leaves), "leaf").withColumn(
        "draw", sort_key
    )
    cutoffs = _find_sampling_cutoffs(candidates, n_leaves, max_leaf_rows or 0)
    return materialize(plan.drop("room").join(cutoffs, "leaf"))


def apply_mixture(
    documents: DataFrame,
    plan: DataFrame,
    config: MixtureConfig,
    token_count: Column,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return the ``mix_sources`` output for a ``plan`` built by ``plan_mixture`` with the same arguments."""
    rule_col, size_col, epoch_col = (
        unique_column_name(documents, base_name)
        for base_name in ("rule", "size", "epoch")
    )
    rules = plan.select(F.struct("leaf", "full_epochs", "cut").alias(rule_col))
    full_epochs = F.col(rule_col)["full_epochs"]
    n_epochs = full_epochs + (
        _epoch_sort_key(config, full_epochs, F.col(id_col)) < F.col(rule_col)["cut"]
    ).cast("long")
    return (
        documents.join(
            _broadcast_if_small(rules, plan.count()),
            _leaf_key(config) == F.col(rule_col)["leaf"],
        )
        .filter(n_epochs > 0)
        .withColumn(size_col, token_count.cast("long"))
        .withColumn(
            epoch_col,
            F.explode(
                F.when(
                    F.col(size_col) > 0, F.sequence(F.lit(0), n_epochs.cast("int") - 1)
                )
            ),
        )
        .withColumns({"epoch": F.col(epoch_col), "n_tokens": F.col(size_col)})
        .drop(rule_col, size_col, epoch_col)
    )


def _leaf_key(config: MixtureConfig) -> Column:
    return F.array(*(F.col(level).cast("string") for level in config.levels))


def _epoch_sort_key(
    config: MixtureConfig, epoch: Column, document_id: Column
) -> Column:
    """Return the seeded hash that orders documents within an epoch."""
    return F.xxhash64(F.lit(config.seed), epoch, document_id)


def _assign_leaf_budgets(
    leaves: DataFrame, n_leaves: int, config: MixtureConfig
) -> DataFrame:
    if n_leaves > MAX_BROADCAST_LEAVES:
        return allocate_budgets_distributed(materialize(leaves), config)
    available = {tuple(leaf): total for leaf, total in leaves.collect()}
    rows = [
        (list(leaf), available[leaf], budget)
        for leaf, budget in allocate_budgets(available, config).items()
    ]
    return leaves.sparkSession.createDataFrame(
        rows, "leaf array<string>, available long, budget long"
    ).coalesce(1)


def _broadcast_if_small(df: DataFrame, n_leaves: int) -> DataFrame:
    return F.broadcast(df) if n_leaves <= MAX_BROADCAST_LEAVES else df


def _find_sampling_cutoffs(
    candidates: DataFrame, n_leaves: int, max_leaf_rows: int
) -> DataFrame:
    """Find each leaf's ``cut``: the lowest ``draw`` where cumulative ``tokens`` exceed the remaining budget (``room``).

    To avoid sorting an entire leaf, token counts are summed in buckets by the leading bits of the sort key. Only
    the bucket in which the budget is exceeded is then scanned key by key.
    """

    def find_first_over_budget(df: DataFrame, order_col: str) -> DataFrame:
        totals = df.groupBy("leaf", "room", order_col).agg(
            F.sum("tokens").alias("tokens")
        )
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("leaf").orderBy(order_col)
        ) - F.col("tokens")
        return (
            totals.withColumn("room", F.col("room") - preceding_tokens)
            .filter("room >= 0 AND room < tokens")
            .drop("tokens")
        )

    bucketed = candidates.withColumn(
        "bucket",
        F.shiftright("draw", 64 - max((max_leaf_rows // _BUCKET_ROWS).bit_length(), 6)),
    )
    cutoff_buckets = materialize(find_first_over_budget(bucketed, "bucket"))
    cutoff_bucket_rows = bucketed.drop("room").join(
        _broadcast_if_small(cutoff_buckets, n_leaves), ["leaf", "bucket"]
    )
    return find_first_over_budget(cutoff_bucket_rows, "draw").select(
        "leaf", F.col("draw").alias("cut")
    )
