"""Write web pages to WARC archives with payload deduplication, and read them back."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.llm.bloom import split_by_bloom_filter
from phreatic.llm.warc import read_warc, write_warc
from phreatic.operators.relational import join_lookup, union_all
from phreatic.sources.files import materialize

PAGE_HEADER = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

BROADCAST_EXCEPTIONS = 100_000
"""Maximum number of revisits and duplicate rows to broadcast (about 100 bytes each). Does not affect the output."""

_COPIES_AT_ONCE = 50_000


def archive_pages(
    pages: DataFrame,
    path: str,
    crawl_time: str,
    min_revisit_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one WARC record per row under ``path``, dated ``crawl_time`` (``yyyy-MM-ddTHH:mm:ssZ``).

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id (nulls last)
    becomes the response record and the others become revisit records. Each duplicate row adds another revisit
    with its own record id. Payloads are never truncated.

    Null html is written as an empty payload, and a missing URL is replaced by a URN. Other columns are ignored.
    Empty input produces a directory with no archives.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    captures = (
        pages.select(
            F.col(id_col).alias("id"),
            F.col(url_col).alias("url"),
            payload.alias("payload"),
        )
        # Deduplicate on SHA-256 because SHA-1, which WARC uses for digests, has known collisions.
        .withColumn("content", F.unhex(F.sha2("payload", 256))).withColumn(
            "record", F.md5(F.to_json(F.struct("id", "url", "content")))
        )
    )
    record_counts = materialize(
        captures.groupBy(
            "record",
            "id",
            "content",
            (F.length("payload") >= min_revisit_bytes).alias("shares"),
        ).count()
    )
    originals = (
        record_counts.filter("shares")
        .groupBy("content")
        .agg(
            F.min(F.struct(F.col("id").isNull(), "id", "record"))["record"].alias(
                "original"
            )
        )
    )
    duplicates = materialize(
        join_lookup(record_counts, originals, "content", "left")
        .select("record", "count", F.nullif("original", "record").alias("refers_to"))
        .filter("refers_to IS NOT NULL OR count > 1")
    )
    with_digests = captures.withColumns(
        {"digest": payload_digest("payload"), "payload_bytes": F.length("payload")}
    )
    records = _join_exceptions(with_digests, duplicates, record_counts)
    if not duplicates.filter("count > 1").isEmpty():
        repeated_records = materialize(
            records.filter("count > 1").dropDuplicates(["record"])
        )
        records = union_all(
            [
                records.filter("coalesce(count, 1) = 1"),
                repeated_records,
                _expand_duplicate_revisits(repeated_records),
            ]
        )
    write_warc(
        records.select(_build_warc_headers(crawl_time), _build_http_response()), path
    )


def read_page_records(
    spark: SparkSession, path: str, **of_payload: Column
) -> DataFrame:
    """Return one row per archived page: ``page_id`` (as a string), ``url``, ``record_type`` and ``refers_to``.

    For a revisit, ``refers_to`` is the id of the original page. Each ``of_payload`` entry adds a column derived
    from ``payload``, such as its length or the payload itself. It is computed once per response, and revisits
    inherit the result.
    """
    page_cols = ["page_id", F.col("target_uri").alias("url"), "record_type"]
    derived_cols = [expr.alias(name) for name, expr in of_payload.items()]
    responses = materialize(
        read_warc(spark, path, "record_type = 'response'", [PAGE_HEADER]).select(
            "record_id", *page_cols, *derived_cols
        )
    )
    revisits = read_warc(
        spark, path, "record_type = 'revisit'", [PAGE_HEADER], payloads=False
    )
    originals = responses.select(
        "record_id", F.col("page_id").alias("refers_to"), *of_payload
    )
    resolved = join_lookup(
        revisits.select(F.col("refers_to").alias("record_id"), *page_cols),
        originals,
        "record_id",
        "left",
    )
    return resolved.unionByName(responses, allowMissingColumns=True).drop("record_id")


def payload_digest(payload: Column | str) -> Column:
    """Return the SHA-1 digest in uppercase base32. Every ten hex digits map to eight base32 characters."""
    hex_digest = F.sha1(payload)
    groups = [
        F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    letters = string.ascii_uppercase
    return F.translate(
        F.concat(*groups), string.digits + letters[:22], letters + "234567"
    )


def _join_exceptions(
    captures: DataFrame, duplicates: DataFrame, listed: DataFrame
) -> DataFrame:
    """Left-join ``duplicates`` (revisits and repeated rows) to ``captures`` while shuffling almost no payloads.

    ``listed`` holds the keys of ``captures``. If ``duplicates`` is too large to broadcast, a Bloom filter lets
    most responses bypass the join. A second filter, built from the responses that matched the first, separates
    out nearly all revisits so that they can be joined without their payloads.
    """
    if duplicates.count() <= BROADCAST_EXCEPTIONS:
        return captures.join(F.broadcast(duplicates), "record", "left")
    duplicate_ids = materialize(
        listed.join(duplicates, "record", "left_semi").select("id")
    )
    (candidates, responses), (candidate_keys, _) = (
        split_by_bloom_filter(df, F.col("id"), duplicate_ids)
        for df in (captures, listed)
    )
    response_keys = materialize(
        candidate_keys.join(
            duplicates.dropna(subset="refers_to"), "record", "left_anti"
        ).select("record")
    )
    possible_responses, revisits = split_by_bloom_filter(
        candidates, F.col("record"), response_keys
    )
    return union_all(
        [
            responses,
            union_all([possible_responses, revisits.drop("payload")]).join(
                duplicates, "record", "left"
            ),
        ]
    )


def _expand_duplicate_revisits(repeated_records: DataFrame) -> DataFrame:
    """Generate ``count - 1`` revisits per row, without payloads. Large counts are split across tasks to avoid skew."""
    last_copy = F.col("count") - 1
    first_copy = F.col("first_copy")
    return (
        repeated_records.drop("payload")
        .withColumn(
            "first_copy",
            F.explode(F.sequence(F.lit(1), last_copy, F.lit(_COPIES_AT_ONCE))),
        )
        .repartition(
            repeated_records.sparkSession.sparkContext.defaultParallelism,
            "record",
            first_copy,
        )
        .withColumn(
            "copy",
            F.explode(
                F.sequence(
                    first_copy, F.least(first_copy + _COPIES_AT_ONCE - 1, last_copy)
                )
            ),
        )
        .withColumn("refers_to", F.coalesce("refers_to", "record"))
        .withColumn("record", F.md5(F.concat_ws(":", "record", "copy")))
    )


def _format_urn(record_col: str) -> Column:
    return F.regexp_replace(
        record_col, "(.{8})(.{4})(.{4})(.{4})(.{12})", "urn:uuid:$1-$2-$3-$4-$5"
    )


def _build_warc_headers(crawl_time: str) -> Column:
    is_revisit = F.col("refers_to").isNotNull()
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.concat(F.lit("<"), _format_urn("record"), F.lit(">")),
        "WARC-Date": F.lit(crawl_time),
        "WARC-Target-URI": F.coalesce(
            F.nullif("url", F.lit("")), _format_urn("record")
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.concat(F.lit("<"), _format_urn("refers_to"), F.lit(">")),
        PAGE_HEADER: F.col("id").cast("string"),
        "Content-Type": F.lit("application/http;msgtype=response"),
    }
    return F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
        "headers"
    )


def _build_http_response() -> Column:
    http_headers = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        "payload_bytes",
    ).cast("binary")
    return (
        F.when(F.col("refers_to").isNull(), F.concat(http_headers, "payload"))
        .otherwise(http_headers)
        .alias("block")
    )
