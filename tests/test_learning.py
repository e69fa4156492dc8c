"""Tests for the ML models, which are evaluated on a holdout period that follows the training period."""

import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.ml import PipelineModel

from phreatic.operators import screening
from phreatic.plans import learning
from tests.rows import NOON, make_reading, make_series, task
from tests.support import data_dir, index_by_key, records, table

SECONDS_PER_HOUR = 3600


def area_under_roc(rows: list[dict]) -> float:
    """Compute ROC AUC as the probability that a positive row scores above a negative one, counting ties as half."""
    negatives, positives = (
        sorted(row["score"] for row in rows if row["label"] == label)
        for label in (0, 1)
    )
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / (len(positives) * len(negatives))


@pytest.mark.parametrize(
    ("job", "name", "scale", "needed"),
    [
        (learning.learn_reading_rejection, "reading_rejection", "sf0.01", 0.9),
        (learning.learn_task_failure, "task_failure", "sf0.1", 0.65),
    ],
)
def test_holdout_auc_meets_threshold_and_matches_reported_metric(
    spark, workspace, tmp_path, job, name, scale, needed
):
    predictions = records(job(spark, data_dir(scale), str(tmp_path / "out")))

    (metrics,) = records(workspace.stored(f"{name}_quality").read())
    assert all(0 <= row["score"] <= 1 for row in predictions)
    assert area_under_roc(predictions) >= needed
    assert metrics["area_under_roc"] == pytest.approx(
        area_under_roc(predictions), abs=0.005
    )
    assert PipelineModel.load(metrics["model"]).stages


def test_features_are_independent_of_block_boundaries(spark, monkeypatch):
    rng = random.Random(3)
    hours = [*range(40), *sorted(rng.sample(range(50, 400), 30))]
    readings_df = table(
        spark,
        "readings",
        [
            make_reading(hour, hour * SECONDS_PER_HOUR, f"{rng.expovariate(1):.3f}")
            for hour in hours
        ],
    )

    def extract_features(block_seconds: int) -> dict:
        monkeypatch.setattr(screening, "BLOCK_SECONDS", block_seconds)
        return index_by_key(
            screening.extract_reading_features(
                readings_df, table(spark, "level_series", [make_series()])
            ),
            "reading_id",
            "traits",
        )

    assert extract_features(15 * SECONDS_PER_HOUR) == extract_features(10**12)


def test_holdout_labels_do_not_leak_into_scores(given, run):
    def make_readings(flag_holdout_spikes: bool) -> list[dict]:
        rng = random.Random(2)
        rows = [
            make_reading(-1, 0, series_id=2),
            make_reading(-2, 0, "None"),
            make_reading(-3, "noon"),
        ]
        for hour in range(-1500, 300):
            is_spike = rng.random() < 0.05
            is_flagged = is_spike and (flag_holdout_spikes or hour < -348)
            rows.append(
                make_reading(
                    hour + 2000,
                    hour * SECONDS_PER_HOUR,
                    f"{is_spike + rng.gauss(0, 0.002):.3f}",
                    flag=6 * is_flagged,
                )
            )
        return rows + rows[-20:]

    given(
        level_series=[make_series(), make_series(2)],
        readings=make_readings(flag_holdout_spikes=True),
    )
    predictions_df = run(learning.learn_reading_rejection)
    assert area_under_roc(records(predictions_df)) > 0.99

    given(
        level_series=[make_series(), make_series(2)],
        readings=make_readings(flag_holdout_spikes=False),
    )
    unflagged_scores = index_by_key(
        run(learning.learn_reading_rejection), "reading_id", "score"
    )
    assert unflagged_scores == pytest.approx(
        index_by_key(predictions_df, "reading_id", "score"), abs=1e-9
    )
    assert len(unflagged_scores) == 348 + 300 + 1


def test_tasks_are_scored_without_history_or_feature_values(given, run):
    minimal_task = {"uuid": "blank", "status": "PENDING", "created_at": NOON}
    given(upload_tasks=[task("a", "{", "[", status="FAILED"), minimal_task])
    scores = index_by_key(run(learning.learn_task_failure), "uuid", "label", "score")
    assert scores == {"a": (1, pytest.approx(0.5)), "blank": (None, pytest.approx(0.5))}
