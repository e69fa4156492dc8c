"""Find duplicate level dossiers and merge their observations into a single dossier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.functions.columns import array_size_or_zero, deterministic_uuid
from phreatic.functions.json import (
    REMOVE,
    get_json_string,
    json_object_or_empty,
    patch_json,
    to_json,
)
from phreatic.functions.text import format_list
from phreatic.operators.dossiers import OBJECT_ID, parse_list_column
from phreatic.operators.envelopes import (
    select_outbox_columns,
    build_target_key,
    build_task_payload,
)
from phreatic.operators.faults import ValidationResult, make_error
from phreatic.operators.graph import connected_components, find_roots
from phreatic.operators.ordering import collect_ordered_lists, with_row_numbers
from phreatic.operators.relational import (
    first_per_key,
    join_lookup,
    filter_records,
    union_all,
    with_parsed_json,
)
from phreatic.operators.task_log import OWN_CORRECTION, filter_additions, reset_tasks
from phreatic.sources.files import materialize

MERGE_KEY = ["row_no", "item_no"]
REPLAY_KEY = [*MERGE_KEY, "source_uuid", "step"]

_TUBE_KEY = ["gmw_bro_id", "tube_number"]
_DUPLICATE_KEY = [*_TUBE_KEY, "quality_regime"]


def explode_duplicate_ids(sheet: DataFrame) -> DataFrame:
    """Explode each list in the duplicates sheet into ``current_id`` rows, with its first id as ``target_id``."""
    id_lists = parse_list_column(sheet, "bro_ids").valid.select(
        "row_no", F.get("items", 0).alias("target_id"), "items"
    )
    exploded_ids = id_lists.select(
        "row_no", "target_id", F.posexplode("items").alias("item_no", "current_id")
    )
    return exploded_ids.select(
        "row_no", F.col("item_no").cast("bigint"), "target_id", "current_id"
    )


def parse_merges(sheet: DataFrame) -> DataFrame:
    """Return the merges as listed in the sheet: each subsequent id in a list merges into the first."""
    return explode_duplicate_ids(sheet).filter("item_no > 0")


def resolve_merges(sheet: DataFrame) -> ValidationResult:
    """Return one merge per retired dossier, directly into its final target. Cycles are rejected."""
    unique_merges = _deduplicate_merges(sheet)
    chains = unique_merges.join(resolve_merge_chains(sheet), "current_id")
    return ValidationResult(
        chains.filter("NOT in_cycle").selectExpr(
            *MERGE_KEY, "final_target AS target_id", "current_id"
        ),
        chains.filter("in_cycle").select(
            *unique_merges.columns, make_error("bro_ids", "cycle").alias("faults")
        ),
    )


def plan_merges(merges: DataFrame, dossiers: DataFrame, tasks: DataFrame) -> DataFrame:
    """For each merge, report whether the dossier to retire has observations to move, and in how many tasks."""
    addition_counts = (
        filter_additions(tasks).groupBy("bro_id").agg(F.count("*").alias("logged"))
    )
    non_empty_dossiers = (
        dossiers.filter(F.array_size("observations") > 0)
        .join(addition_counts, "bro_id", "left")
        .select(
            F.col("bro_id").alias("current_id"), F.zeroifnull("logged").alias("logged")
        )
    )
    return join_lookup(merges, non_empty_dossiers, "current_id", "left").select(
        *MERGE_KEY,
        "target_id",
        "current_id",
        F.when(F.col("logged").isNull(), "skipped").otherwise("moved").alias("action"),
        F.zeroifnull("logged").alias("tasks_moved"),
    )


def build_replay_tasks(merges: DataFrame, tasks: DataFrame) -> DataFrame:
    """Build two new tasks per addition of a moved dossier: ``step`` 0 deletes it, 1 registers it in the target."""
    additions = filter_additions(tasks).withColumns(
        {"source_uuid": F.col("uuid"), "current_id": F.col("bro_id")}
    )
    moves = merges.filter("action = 'moved'").select(
        *MERGE_KEY, "target_id", "current_id"
    )
    tasks_to_move = with_parsed_json(
        join_lookup(reset_tasks(additions), moves, "current_id"), parsed="metadata"
    )

    request_reference = F.replace(
        get_json_string("parsed", "requestReference"),
        F.col("current_id"),
        F.col("target_id"),
    )
    target_patch = {"correctionReason": REMOVE, "broId": F.col("target_id")}
    registration_metadata = F.when(
        request_reference.isNull(), patch_json("metadata", target_patch)
    ).otherwise(
        patch_json("metadata", {**target_patch, "requestReference": request_reference})
    )
    deletion_metadata = patch_json(
        "metadata", {"correctionReason": F.lit(OWN_CORRECTION)}
    )
    is_delete = F.col("step") == 0
    return (
        tasks_to_move.withColumn("step", F.explode(F.lit([0, 1]).cast("array<bigint>")))
        .withColumns(
            {
                "request_type": F.when(is_delete, "delete").otherwise("registration"),
                "metadata": F.when(is_delete, deletion_metadata).otherwise(
                    registration_metadata
                ),
            }
        )
        .drop("parsed")
    )


def build_replay_outbox_rows(replay_tasks: DataFrame) -> DataFrame:
    """Convert the output of ``build_replay_tasks`` to outbox rows. Each registration depends on its deletion."""
    excluded_cols = {
        *REPLAY_KEY,
        "target_id",
        "current_id",
        "metadata",
        "sourcedocument_data",
    }
    envelope_cols = [name for name in replay_tasks.columns if name not in excluded_cols]
    id_cols = [*MERGE_KEY, "source_uuid", "target_id"]
    return select_outbox_columns(
        replay_tasks,
        task_id=deterministic_uuid(*id_cols, "step"),
        after_task_id=F.when(
            F.col("step") == 1, deterministic_uuid(*id_cols, F.lit(0))
        ),
        source=to_json(F.struct(*REPLAY_KEY)),
        target=build_target_key(["source_uuid", "step"]),
        payload=build_task_payload(
            F.col("metadata"),
            json_object_or_empty("sourcedocument_data"),
            envelope_cols,
        ),
    )


def surplus_dossiers(dossiers: DataFrame, sheet: DataFrame) -> DataFrame:
    """Return redundant level dossiers per tube and regime, with the dossier to keep as ``target_id``.

    The target is the dossier with the most observations, with ties broken by earliest registration.
    """
    level_dossiers = filter_records(dossiers, bro_domain="GLD").dropna(
        subset=_DUPLICATE_KEY
    )
    level_dossiers = level_dossiers.withColumn(
        "observation_count", array_size_or_zero("observations")
    )
    sort_key = F.expr(
        "struct(-observation_count, registered_at IS NULL, registered_at, bro_id)"
    )
    groups = level_dossiers.groupBy(*_DUPLICATE_KEY).agg(
        F.min(sort_key)["bro_id"].alias("target_id"), F.count("*").alias("group_size")
    )
    listed_ids = (
        explode_duplicate_ids(sheet)
        .selectExpr("current_id AS bro_id", "true AS listed")
        .distinct()
    )
    return (
        join_lookup(level_dossiers, groups.filter("group_size > 1"), _DUPLICATE_KEY)
        .filter("bro_id <> target_id")
        .join(listed_ids, "bro_id", "left")
        .select(
            "bro_id",
            "target_id",
            *_DUPLICATE_KEY,
            "group_size",
            "observation_count",
            "listed",
        )
        .fillna(False, "listed")
    )


def build_merge_worklist(duplicates: DataFrame) -> DataFrame:
    """Build a duplicates sheet from ``surplus_dossiers``: one list string per group, with the target first."""
    id_lists = collect_ordered_lists(
        duplicates.select("target_id", "bro_id"), ["target_id"], ["bro_id"], "bro_id"
    )
    formatted_lists = id_lists.select(
        format_list(F.array_prepend("members", F.col("target_id"))).alias("bro_ids")
    )
    return with_row_numbers(formatted_lists, "bro_ids")


def resolve_merge_chains(sheet: DataFrame) -> DataFrame:
    """Resolve each retired dossier to its final target after all listed merges are applied."""
    edges = materialize(
        _deduplicate_merges(sheet).selectExpr(
            "current_id AS node", "target_id AS target"
        )
    )
    return edges.join(find_roots(edges), "node").selectExpr(
        "node AS current_id",
        "target AS direct_target",
        "root AS final_target",
        "hops",
        "root IS NULL AS in_cycle",
    )


def _deduplicate_merges(sheet: DataFrame) -> DataFrame:
    """Keep the first listed merge for each dossier, ignoring self-merges."""
    return first_per_key(
        explode_duplicate_ids(sheet).filter("current_id <> target_id"),
        ["current_id"],
        F.struct(MERGE_KEY),
    )


def cluster_duplicate_candidates(dossiers: DataFrame, sheet: DataFrame) -> DataFrame:
    """Group level dossiers into connected components, linked by tube, name or worklist row."""
    level_dossiers = filter_records(dossiers, bro_domain="GLD").select(
        "bro_id", *_DUPLICATE_KEY, OBJECT_ID
    )
    listed_ids = (
        explode_duplicate_ids(sheet)
        .selectExpr("row_no", "current_id AS bro_id")
        .join(level_dossiers, "bro_id", "left_semi")
    )

    def build_edges(df: DataFrame, *key_cols: str) -> DataFrame:
        """Link each row to the lowest id with the same key: the connectivity of all pairs with a linear edge count."""
        min_ids = df.groupBy(*key_cols).agg(F.min("bro_id").alias("b"))
        return join_lookup(df, min_ids, key_cols).selectExpr("bro_id AS a", "b")

    edges = union_all(
        [
            build_edges(level_dossiers, *_DUPLICATE_KEY),
            build_edges(level_dossiers, OBJECT_ID, "quality_regime"),
            build_edges(listed_ids, "row_no"),
        ]
    )
    components = connected_components(edges).withColumnRenamed("node", "bro_id")
    grouped_dossiers = level_dossiers.join(components, "bro_id", "left").withColumn(
        "group_id", F.coalesce("component", "bro_id")
    )
    group_sizes = grouped_dossiers.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.count_distinct(*_TUBE_KEY).alias("tube_count"),
    )
    return join_lookup(grouped_dossiers, group_sizes, "group_id").select(
        "bro_id", "group_id", "group_size", "tube_count"
    )
