"""Five-stage pipeline that turns raw documents into a training mixture, materializing each stage's output.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory (see ``phreatic.llm.jobs``). All
but the last preserve the input columns, regardless of their names. Texts are never truncated, duplicate rows are
treated identically unless a stage states otherwise, and empty input produces empty output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.llm import decontamination, jobs, language, mixing, pii, simhash
from phreatic.session import apply_defaults
from phreatic.sources.files import materialize


def filter_by_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Drop documents that match no corpus language, including those whose text is null or has no letters.

    If ``wanted`` is given, also drop documents predicted to be in any other language. Documents without a ``lang``
    label are classified like the rest. If no document is labeled and ``wanted`` is None, every text that contains
    a letter is kept.
    """
    apply_defaults(spark)
    identifier = language.train_language_identifier(docs)
    packed_df = docs.select(F.struct("*").alias("row"), "text")
    valid_df = language.identify_languages(packed_df, identifier).filter("NOT rejected")
    return (
        valid_df
        if wanted is None
        else valid_df.filter(F.col("lang_pred").isin(*wanted))
    ).select("row.*")


def deduplicate_by_simhash(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per SimHash group.

    Null ids sort last. Null and blank texts form a single group.
    """
    apply_defaults(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_contamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and recompute ``n_chars``. No rows are dropped, and null texts keep their original count."""
    apply_defaults(spark)
    redacted_df = pii.redact_pii(docs, pii.train_pii_tagger(pii.label_by_rules(docs)))
    return redacted_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per sampled occurrence of a document, with its ``domain``, ``epoch`` and ``n_tokens``.

    Existing columns with those names are overwritten. Texts without words are dropped; a null language or source
    forms its own group.
    """
    apply_defaults(spark)
    return mixing.mix_sources(jobs.with_domain(docs), jobs.MIXTURE_CONFIG)


STAGES = [
    ("language_id", filter_by_language),
    ("simhash_near_dedup", deduplicate_by_simhash),
    ("decontamination", drop_benchmark_contamination),
    ("pii", redact_personal_data),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written to Parquet and read back."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
