"""Jobs that train on historical data to score new rows for review. Each saves its model and evaluation metrics."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.operators import screening
from phreatic.sources.files import materialize
from phreatic.sources.stored import get_next_version_path
from phreatic.workspace import Workspace

__all__ = ["learn_reading_rejection", "learn_task_failure"]

DEFAULT_CUTOFF = "2024-01-01"


def learn_reading_rejection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a rejection model on sensor readings before ``cutoff``, and score all later readings for review."""
    workspace = Workspace(spark, data_dir, out_dir)
    features = screening.extract_reading_features(
        workspace.table("readings"), workspace.table("level_series")
    )
    return _train_and_score(workspace, "reading_rejection", features, cutoff)


def learn_task_failure(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a failure model on tasks before ``cutoff``, and score all later tasks by failure risk."""
    workspace = Workspace(spark, data_dir, out_dir)
    features = screening.extract_task_features(workspace.table("upload_tasks"))
    return _train_and_score(workspace, "task_failure", features, cutoff)


def _train_and_score(
    workspace: Workspace, name: str, features: DataFrame, cutoff: str
) -> DataFrame:
    """Train a model, save it to ``models/<name>``, and publish the ``<name>_scores`` and ``<name>_quality`` tables."""
    features = materialize(features)
    is_training = F.col("at") < F.lit(cutoff).cast("timestamp_ntz")
    model_path = get_next_version_path(
        workspace.spark, workspace.path(f"models/{name}")
    )
    screening.fit_model(features.filter(is_training)).save(model_path)
    stored_model = PipelineModel.load(model_path)
    scored = workspace.publish(
        f"{name}_scores", screening.score(stored_model, features.filter(~is_training))
    )
    workspace.publish(
        f"{name}_quality",
        screening.evaluate_model(scored).withColumn("model", F.lit(model_path)),
    )
    return scored
