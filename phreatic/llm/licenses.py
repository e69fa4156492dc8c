"""License detection by diagonal voting, using only built-in Spark functions.

Each word n-gram is hashed and joined to its positions in the templates. Each hit votes for the diagonal
``document position - template position``. An exact match puts all its votes on one diagonal; an inserted
or deleted word shifts the remaining votes to an adjacent diagonal.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phreatic.llm.license_templates import BASE_PHRASES, NOTICES

Templates = Sequence[tuple[str, str]]

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

VERBATIM_WORDS = 10
"""Templates of up to this many words must match exactly, because license names can differ by a single word."""

MAX_BROADCAST_WORDS = 500_000
"""Maximum total word count for broadcasting the templates. Above this, Spark chooses the join strategy."""

# Count duplicate rows per input partition, so no task has to emit more copies of a result than a single task read.
_DOCUMENT_COLS = ["id", "text_hash", "origin", "n_words"]
_DOCUMENT_TEMPLATE_COLS = [
    *_DOCUMENT_COLS,
    "template",
    "label",
    "is_base",
    "template_words",
]


def scan_licenses(
    documents: DataFrame,
    phrases: Templates = BASE_PHRASES,
    notices: Templates = NOTICES,
    ngram_size: int = 3,
    max_drift: int = 4,
    min_score: float = 0.75,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find ``(label, text)`` templates in full texts of any length, ignoring ASCII case and punctuation.

    ``phrases`` must match exactly, and every occurrence is counted. Longer ``notices`` allow fuzzy matches:
    diagonals up to ``max_drift`` apart are merged into one span, which is accepted if the matched words cover
    at least ``min_score`` of both the template and the span.

    Returns the id, ``n_words``, the number of phrase matches (``n_base``), the start positions of the first and
    last of them (``first_word``, ``last_word``), ``base_labels`` and all ``labels`` (sorted, comma-separated),
    the best ``score``, and ``spans`` as zero-based, end-exclusive word offsets. Null, empty and unmatched texts
    have no matches or labels and score 0. Templates that match at the same position are all reported. Duplicate
    rows are preserved, null ids are treated like any other id, empty input gives empty output, and other columns
    are ignored.
    """
    texts = documents.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_hash"),
        F.spark_partition_id().alias("origin"),
        _tokenize(text_col).alias("words"),
    )
    template_ngrams = _build_template_ngrams(
        documents.sparkSession, phrases, notices, ngram_size
    )
    # Keep each text's first row even if unmatched, so a single scan covers every text and counts duplicates.
    hits = (
        _explode_ngrams(texts, ngram_size)
        .join(template_ngrams, "gram_hash", "left")
        .filter("template IS NOT NULL OR coalesce(position, 0) = 0")
    )
    spans = _merge_nearby_diagonals(
        _group_hits_by_diagonal(hits, ngram_size), max_drift
    )
    return _aggregate_by_document(
        _verify_spans(spans, ngram_size, min_score)
    ).withColumnRenamed("id", id_col)


def _tokenize(text_col: str) -> Column:
    lowercased = F.translate(
        F.coalesce(text_col, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _explode_ngrams(texts: DataFrame, ngram_size: int) -> DataFrame:
    """Return one row per word ``position`` with the ``gram`` starting there, null-padded at the end of the text."""
    shifted_words = [
        F.slice("words", offset + 1, F.size("words")).alias(f"word{offset}")
        for offset in range(ngram_size)
    ]
    return (
        texts.withColumn("n_words", F.size("words").cast("long"))
        .select(
            "*",
            F.posexplode_outer(F.arrays_zip(*shifted_words)).alias("position", "gram"),
        )
        .drop("words")
        .withColumn("gram_hash", F.xxhash64("gram"))
    )


def _build_template_ngrams(
    spark: SparkSession, phrases: Templates, notices: Templates, ngram_size: int
) -> DataFrame:
    templates = [*dict.fromkeys(phrases), *notices]
    word_counts = [len(re.findall(WORD_PATTERN, text.lower())) for _, text in templates]
    if min(word_counts, default=0) < ngram_size:
        raise ValueError(
            f"At least one template is needed, and each must have {ngram_size} words or more."
        )
    template_structs = [
        F.struct(
            F.lit(label).alias("label"),
            F.lit(text).alias("text"),
            F.lit((label, text) in phrases).alias("base"),
        )
        for label, text in templates
    ]
    tokenized = (
        spark.range(0, 1, numPartitions=1)
        .select(
            F.posexplode(F.array_distinct(F.array(*template_structs))).alias(
                "template", "entry"
            )
        )
        .select(
            "template",
            "entry.label",
            F.col("entry.base").alias("is_base"),
            _tokenize("entry.text").alias("words"),
        )
    )
    ngrams = (
        _explode_ngrams(tokenized, ngram_size)
        .filter(F.col("position") + ngram_size <= F.col("n_words"))
        .withColumnsRenamed(
            {
                "n_words": "template_words",
                "position": "template_position",
                "gram": "template_gram",
            }
        )
    )
    return F.broadcast(ngrams) if sum(word_counts) <= MAX_BROADCAST_WORDS else ngrams


def _group_hits_by_diagonal(hits: DataFrame, ngram_size: int) -> DataFrame:
    """Collect the matched template positions per diagonal, comparing the words to exclude hash collisions."""
    matched_position = F.when(
        F.col("gram") == F.col("template_gram"), F.col("template_position")
    )
    diagonals = hits.groupBy(
        *_DOCUMENT_TEMPLATE_COLS,
        (F.col("position") - F.col("template_position")).cast("long").alias("diagonal"),
    ).agg(
        F.collect_set(matched_position).alias("votes"),
        F.expr("count_if(coalesce(position, 0) = 0) AS copies"),
    )
    is_exact_match = F.size("votes") == F.col("template_words") - ngram_size + 1
    return diagonals.withColumn(
        "verbatim_at", F.when(is_exact_match, F.col("diagonal"))
    )


def _merge_nearby_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge each run of nearby diagonals into one candidate span. Exact matches remain separate spans."""
    window = Window.partitionBy(*_DOCUMENT_TEMPLATE_COLS, "verbatim_at").orderBy(
        "diagonal"
    )
    exceeds_drift = F.col("diagonal") - F.lag("diagonal").over(window) > max_drift
    return (
        diagonals.repartition(*_DOCUMENT_COLS)
        .withColumn("apart", exceeds_drift)
        .withColumn("chain", F.count_if("apart").over(window))
        .groupBy(*_DOCUMENT_TEMPLATE_COLS, "verbatim_at", "chain")
        .agg(
            F.array_distinct(F.flatten(F.collect_set("votes"))).alias("votes"),
            F.min(F.col("diagonal") + F.array_min("votes")).alias("start"),
            F.max(F.col("diagonal") + F.array_max("votes")).alias("last_gram"),
            F.max("copies").alias("copies"),
        )
    )


def _verify_spans(spans: DataFrame, ngram_size: int, min_score: float) -> DataFrame:
    """Score each candidate and add ``span``, which is null if it does not match its template closely enough."""
    covered_positions = F.array_distinct(
        F.flatten(
            F.transform("votes", lambda pos: F.sequence(pos, pos + ngram_size - 1))
        )
    )
    end = F.col("last_gram") + ngram_size
    length = end - F.col("start")
    score = F.least(F.size(covered_positions), length) / F.greatest(
        "template_words", length
    )
    allows_fuzzy_match = ~F.col("is_base") & (F.col("template_words") > VERBATIM_WORDS)
    is_accepted = F.col("verbatim_at").isNotNull() | (
        allows_fuzzy_match & (score >= min_score)
    )
    span = F.struct("start", end.alias("end"), "label", score.alias("score"))
    return spans.withColumn("span", F.when(is_accepted, span))


def _aggregate_by_document(spans: DataFrame) -> DataFrame:
    def concat_labels(label: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(label)), ",")

    base_span = F.when(F.col("is_base"), F.col("span"))
    return (
        spans.groupBy(*_DOCUMENT_COLS)
        .agg(
            F.count(base_span).alias("n_base"),
            F.min(base_span["start"]).alias("first_word"),
            F.max(base_span["start"]).alias("last_word"),
            concat_labels(base_span["label"]).alias("base_labels"),
            concat_labels(F.col("span.label")).alias("labels"),
            F.coalesce(F.max("span.score"), F.lit(0.0)).alias("score"),
            F.sort_array(F.collect_list("span")).alias("spans"),
            F.max("copies").alias("copies"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .drop("text_hash", "origin", "copies", "copy")
    )
