"""Models that learn from past verdicts which readings and tasks deserve a look before they are sent.

Both describe a row by a few categorical ``traits`` and are naive Bayes classifiers. Such a model is
made of counts: it takes one pass over the history, and comes out the same however that is partitioned.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.functions.columns import first_match
from phreatic.functions.json import get_key_variants, get_json_string
from phreatic.functions.pairs import is_rejected
from phreatic.functions.times import SECONDS_PER_DAY, seconds_to_utc_timestamp
from phreatic.operators.hydrographs import filter_valid_measurements
from phreatic.operators.ordering import window_block_id, collect_neighbouring_values
from phreatic.operators.readings import filter_by_series_type
from phreatic.operators.relational import join_lookup, spread, with_parsed_json
from phreatic.operators.series import SENSOR_SERIES
from phreatic.operators.task_log import ACCEPTED_STATUSES
from phreatic.sources.files import materialize

NEIGHBOUR_COUNT = 3
"""Instants on either side of a reading that show what its level should have been."""

BLOCK_SECONDS = 30 * SECONDS_PER_DAY
"""The stretch of a series that one task orders. It has no effect on the result."""

NUM_HASH_FEATURES = 1 << 12


def extract_reading_features(readings: DataFrame, series: DataFrame) -> DataFrame:
    """Per sensor reading: its time ``at``, its ``label`` and ``traits`` that say how far it stands out.

    The traits use times and levels only.
    """
    label = first_match([(is_rejected("flag"), 1), (F.col("flag").isin(0, 1), 0)]).cast(
        "bigint"
    )
    sensed = filter_valid_measurements(
        filter_by_series_type(readings, series, SENSOR_SERIES)
    )
    reading = F.struct("reading_id", "level", label.alias("label")).alias("reading")
    sensed = sensed.select(
        "series_id", window_block_id("second", BLOCK_SECONDS), "second", reading
    )

    # One shuffle drops copies, gathers the revisions of each instant and lines the instants up.
    instants = (
        spread(sensed, ["series_id", "block"], readings.count())
        .groupBy("series_id", "block", "second")
        .agg(F.collect_set("reading").alias("revisions"))
        .withColumn("level", F.array_max("revisions")["level"])
    )
    placed = collect_neighbouring_values(
        instants,
        "series_id",
        "second",
        "level",
        NEIGHBOUR_COUNT,
        BLOCK_SECONDS,
        ["revisions"],
    )
    surroundings = placed.withColumn("around", F.sort_array("around")).selectExpr(
        "series_id",
        "second",
        "inline(revisions)",
        "size(around) AS neighbours",
        "get(around, cast((size(around) - 1) / 2 AS int)) AS lower_median",
        "get(around, cast(size(around) / 2 AS int)) AS upper_median",
    )
    excess = F.expr("greatest(lower_median - level, level - upper_median, 0)")
    traits = _encode_features(
        excess=_log2_bucket(excess * 1000),
        spread=_log2_bucket(F.expr("(upper_median - lower_median) * 1000")),
        neighbours=F.col("neighbours"),
    )
    return surroundings.select(
        "reading_id",
        "series_id",
        seconds_to_utc_timestamp("second").alias("at"),
        "label",
        traits.alias("traits"),
    )


def extract_task_features(tasks: DataFrame) -> DataFrame:
    """Per task: its time ``at``, its ``label`` and ``traits`` that were known before it was sent."""
    parsed = with_parsed_json(tasks, parsed="metadata")
    traits = _encode_features(
        **{
            name: F.col(name)
            for name in (
                "data_owner",
                "bro_domain",
                "registration_type",
                "request_type",
            )
        },
        regime=get_json_string("parsed", *get_key_variants("quality_regime")),
    )
    label = first_match(
        [
            (F.col("status") == "FAILED", 1),
            (F.col("status").isin(*ACCEPTED_STATUSES), 0),
        ]
    ).cast("bigint")
    return parsed.select(
        "uuid",
        F.col("created_at").alias("at"),
        label.alias("label"),
        traits.alias("traits"),
    )


def fit_model(history: DataFrame) -> PipelineModel:
    """A classifier of ``label`` from hashed ``traits``; unlabelled rows are ignored."""
    counted = (
        history.dropna(subset="label")
        .groupBy("traits", "label")
        .agg(F.count("*").alias("weight"))
    )
    # One blank example of each label keeps the fit defined when the history lacks a label, or is empty.
    prior = history.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "array()", "id", "1L"
    )
    stages = [
        HashingTF(
            inputCol="traits", outputCol="features", numFeatures=NUM_HASH_FEATURES
        ),
        NaiveBayes(weightCol="weight"),
    ]
    return Pipeline(stages=stages).fit(materialize(counted.union(prior)))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Replace ``at`` and ``traits`` by a ``score`` from 0 to 1. It ranks rows, but is not a calibrated chance."""
    kept = rows.drop("at", "traits").columns
    judged = model.transform(rows.select("traits").distinct())
    scores = materialize(
        judged.select("traits", vector_to_array("probability")[1].alias("score"))
    )
    return join_lookup(rows, scores, "traits").select(*kept, "score")


def evaluate_model(scored: DataFrame) -> DataFrame:
    """One row: the labelled rows, the positive ones, and the area under the ROC curve if both occur."""
    labelled = scored.dropna(subset="label")
    counted = labelled.groupBy("score", "label").agg(F.count("*").alias("weight"))
    area = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="weight"
    ).evaluate(counted)
    return labelled.agg(
        F.count("*").alias("labelled"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.when(F.min("label") < F.max("label"), area).alias("area_under_roc"),
    )


def _encode_features(**values: Column) -> Column:
    """``name=value`` for each value; a null gives just ``name`` and so is a category of its own."""
    return F.array(
        *(
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in values.items()
        )
    )


def _log2_bucket(amount: Column) -> Column:
    """The number of doublings in a non-negative amount."""
    return F.floor(F.log2(amount + 1))
