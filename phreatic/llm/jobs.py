"""Jobs that run each operator on a corpus directory and return the results as flat columns.

The directory contains ``<table>.parquet`` for ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages``
(page_id, url, html). A job needs only the tables that it reads.
"""

import datetime
import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.llm import (
    crawls,
    decontamination,
    infilling,
    language,
    licenses,
    mixing,
    packing,
    pii,
    quality,
    resampling,
    search,
    simhash,
    toxicity,
)
from phreatic.llm.budgets import MixtureConfig
from phreatic.llm.pii_rules import PII_KINDS
from phreatic.llm.tokens import Encoder
from phreatic.session import apply_defaults
from phreatic.sources.files import new_scratch_path

__all__ = [
    "benchmark_overlap",
    "importance_sample",
    "infilling_examples",
    "language_id",
    "license_scan",
    "nearest_vectors",
    "packed_sequences",
    "personal_data",
    "quality_scores",
    "simhash_groups",
    "source_mixture",
    "toxicity_scores",
    "warc_round_trip",
]

# Default mixture: the domains of the curated sources, and the sampling weights per domain and language.
SOURCE_DOMAINS = {
    "src1": "books",
    "src2": "books",
    "src3": "books",
    "src4": "science",
    "src5": "science",
}
DEFAULT_DOMAIN = "web"
MIXTURE_CONFIG = MixtureConfig(
    weights={"domain": {"web": 6, "books": 2, "science": 2}, "lang": {"en": 3}},
    share=0.6,
    max_epochs=2,
)

# Default tokenizer file, relative to $TOKENIZER_DIR, and its end-of-document token id.
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in ``fold``, assigned by the CRC32 of its id modulo ``n_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def with_domain(
    documents: DataFrame, source_domains: Mapping[str, str] = SOURCE_DOMAINS
) -> DataFrame:
    """Add a ``domain`` column based on each document's source. Unmapped sources get ``DEFAULT_DOMAIN``."""
    domain_cases = [
        F.when(F.col("source") == source, domain)
        for source, domain in source_domains.items()
    ]
    return documents.withColumn(
        "domain", F.coalesce(*domain_cases, F.lit(DEFAULT_DOMAIN))
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licenses that each document names or quotes, with their spans."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn("spans", _format_spans("spans", "label", "start", "end"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Search all vectors for the ten nearest neighbors of each one whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search.search_top_k(
        search.build_index(vectors), vectors.filter(F.col("vec_id") % query_every == 0)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, along with counts by kind and a digest of the rule-based spans."""
    documents = read_table(spark, data_dir, "documents")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii.find_pii(
        documents, pii.train_pii_tagger(pii.label_by_rules(documents))
    ).select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        F.sha2(_format_spans("base_spans", "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans("spans", "kind", "start", "end").alias("spans"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents is held out of training for evaluation."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    identifier = language.train_language_identifier(documents.filter("NOT held_out"))
    predictions = language.identify_languages(documents, identifier)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "rejected", "cross_entropy"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize benchmark contamination per document: matched word count, matched items and spans."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _format_spans("spans", "start", "end").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the labels is held out of training for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity_model(
        documents, _read_training_labels(spark, data_dir)
    )
    return _with_holdout_flag(toxicity.score_toxicity(documents, model))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A fifth of the labels is held out of training for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.train_quality_model(
        documents, _read_training_labels(spark, data_dir)
    )
    return _with_holdout_flag(quality.score_quality(documents, model))


def warc_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC to the new directory ``archive_dir``, then read back and summarize each record."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = archive_dir or new_scratch_path(spark, "archives")
    crawls.archive_pages(
        pages, archive_dir, f"{datetime.datetime.now(datetime.UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    records = crawls.read_page_records(
        spark,
        archive_dir,
        payload_bytes=F.length("payload").cast("long"),
        payload_digest=crawls.payload_digest("payload"),
    )
    page_id, refers_to = (
        F.col(name).cast(pages.schema["page_id"].dataType)
        for name in ("page_id", "refers_to")
    )
    return records.select(
        page_id, "payload_bytes", "payload_digest", "record_type", refers_to
    )


def source_mixture(
    spark: SparkSession, data_dir: str, recipe: MixtureConfig = MIXTURE_CONFIG
) -> DataFrame:
    """Build the training mixture, with one row per sampled document and epoch."""
    mixture = mixing.mix_sources(
        with_domain(read_table(spark, data_dir, "documents")), recipe
    )
    return mixture.select("doc_id", "epoch", *recipe.levels, "n_tokens")


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line-level fill-in-the-middle split, with digests of the output and restored text."""
    return infilling.fill_in_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restore_text(), 256).alias("restored_sha256"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its assigned training step."""
    encoder = encoder or Encoder(
        f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}", EOS_TOKEN_ID, by_word=True
    )
    sequences = packing.pack_documents(
        read_table(spark, data_dir, "documents"), encoder
    )
    chunks = packing.unpack_sequences(sequences).selectExpr(
        "id AS doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    return chunks.join(packing.plan_steps(sequences), "sequence_id").select(
        *chunks.columns, "tier", "step", "worker"
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark, and rank the quarter that is sampled."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    resampled = resampling.resample(documents, read_table(spark, data_dir, "benchmark"))
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")


def _format_spans(spans_col: str, *fields: str) -> Column:
    """Format spans as a comma-separated string, with the ``fields`` of each span joined by colons."""
    return F.array_join(
        F.transform(
            spans_col, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~in_fold(0, 5))


def _with_holdout_flag(scored: DataFrame) -> DataFrame:
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )
