"""Tests for WARC reading and writing. All archives are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import io
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import datasource
from pyspark.sql import functions as F

from phreatic.llm import bloom, crawls, jobs
from phreatic.llm.crawls import archive_pages, read_page_records
from phreatic.llm.warc import HEADER_COLUMNS, WarcReader, WarcWriter, read_warc
from phreatic.llm.warc_records import encode_record, parse_http_payload, read_records
from tests.llm.support import make_df, load_sample_table, with_conflicting_columns
from tests.support import data_dir, index_by_key, get_physical_plan

PAGE_SCHEMA = "page_id long, url string, html string"
CRAWL_TIME = "2025-01-01T00:00:00Z"


def make_warc_record(record_type: str, block: bytes, *headers: str) -> bytes:
    header_lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *headers,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(header_lines).encode() + block + b"\r\n\r\n"


RECORDS = [
    make_warc_record(
        "warcinfo", b"software: test", "Note: folded", "\tover lines", "Note: again"
    ),
    make_warc_record(
        "response",
        b"HTTP/1.1 404 Gone\r\nA: b\r\n\r\n" + make_warc_record("decoy", b""),
        "Content-Type: application/http",
    ),
    make_warc_record(
        "resource", Random(1).randbytes(50_000), "WARC-Target-URI: https://a.example/x"
    ),
]


def make_warc_reader(folder: Path, partition_bytes: int = 100) -> WarcReader:
    return WarcReader(
        str(folder), pa.schema([]), HEADER_COLUMNS, True, True, partition_bytes
    )


@pytest.mark.parametrize(
    "pack",
    [
        b"".join,
        lambda parts: b"".join(map(gzip.compress, parts)),
        lambda parts: gzip.compress(b"".join(parts)),
    ],
)
@pytest.mark.parametrize("wanted", ["warcinfo", "resource"])
def test_reads_uncompressed_per_record_gzip_and_whole_file_gzip(pack, wanted):
    actual = list(
        read_records(
            io.BytesIO(pack(RECORDS * 2)),
            lambda headers: headers["warc-type"] == wanted,
        )
    )

    assert [headers["warc-type"] for _, headers, _ in actual] == [
        "warcinfo",
        "response",
        "resource",
    ] * 2
    assert actual[0][1]["note"] == "folded over lines, again"
    for (_, headers, block), raw_record in zip(actual, RECORDS * 2, strict=True):
        assert (
            raw_record.endswith(b"\r\n\r\n" + block + b"\r\n\r\n")
            if headers["warc-type"] == wanted
            else block is None
        )


def test_filtered_out_block_is_not_decompressed():
    random_bytes = Random(2).randbytes(100_000)
    skipped_record = encode_record([("Kind", "no")], random_bytes, 1)
    selected_record = encode_record([("Kind", "a\r\nb"), ("Gone", None)], b"x", 1)
    corrupted_record = skipped_record[:50_000] + bytes(len(skipped_record) - 50_000)

    assert (
        gzip.decompress(selected_record)
        == b"WARC/1.1\r\nKind: a%0D%0Ab\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
    )
    actual = read_records(
        io.BytesIO(corrupted_record + selected_record),
        lambda headers: headers["kind"] != "no",
    )
    assert [(offset, block) for offset, _, block in actual] == [
        (0, None),
        (len(corrupted_record), b"x"),
    ]


def test_decodes_transfer_and_content_encodings():
    compressed = gzip.compress(b"page")
    chunks = b"3\r\n%b\r\n%x;note\r\n%b\r\n0\r\n\r\n" % (
        compressed[:3],
        len(compressed) - 3,
        compressed[3:],
    )
    headers = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"

    assert parse_http_payload(headers + chunks) == (200, b"page")
    assert parse_http_payload(headers + b"plain after all") == (200, b"plain after all")
    assert parse_http_payload(b"GET / HTTP/1.1") == (None, b"")


@pytest.mark.parametrize(
    ("condition", "passing"),
    [
        (datasource.EqualTo(("record_type",), "request"), ["request"]),
        (datasource.Not(datasource.EqualTo(("record_type",), "request")), ["response"]),
        (
            datasource.Not(datasource.EqualNullSafe(("record_type",), "request")),
            ["response", None],
        ),
        (datasource.In(("record_type",), ("response", "other")), ["response"]),
        (datasource.StringStartsWith(("record_type",), "res"), ["response"]),
        (datasource.IsNull(("record_type",)), [None]),
    ],
)
def test_header_filters_are_pushed_down_with_sql_null_semantics(
    tmp_path, condition, passing
):
    reader = make_warc_reader(tmp_path)
    unsupported_filters = [
        datasource.EqualTo(("http_status",), 200),
        datasource.Not(datasource.In(("date",), ("x", None))),
    ]

    assert reader.pushFilters([condition, *unsupported_filters]) == unsupported_filters
    assert [
        record_type
        for record_type in ("request", "response", None)
        if reader.wants({"warc-type": record_type} if record_type else {})
    ] == passing


def test_small_files_share_a_partition(tmp_path):
    for name, size in {
        "a.warc": 500,
        "b.warc.gz": 60,
        "c.warc": 30,
        "d.warc": 30,
        "e.warc.gz.open": 9,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    partition_files = [
        [Path(path).name for path in partition.value]
        for partition in make_warc_reader(tmp_path).partitions()
    ]
    assert partition_files == [["a.warc"], ["b.warc.gz", "c.warc"], ["d.warc"]]


def test_only_files_from_committed_attempts_are_visible(tmp_path):
    writer = WarcWriter(f"file:{tmp_path}", file_bytes=1, level=1)
    batch = pa.record_batch(
        {
            "headers": pa.nulls(2, pa.map_(pa.string(), pa.string())),
            "block": [b"x", None],
        }
    )
    _ = writer.write(iter([batch]))
    retry_commit_message = writer.write(iter([batch]))
    assert make_warc_reader(tmp_path).partitions()[0].value == []

    writer.commit([retry_commit_message])
    assert len(make_warc_reader(tmp_path, 1000).partitions()[0].value) == 2


def test_filters_are_pushed_down_without_leaking_between_queries(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(RECORDS))
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(RECORDS[2])[:-20_000])
    filtered_df = read_warc(
        spark, str(tmp_path / "plain.warc"), "record_type <> 'resource'", ["Note"]
    )

    assert " Filter " not in get_physical_plan(filtered_df)
    assert index_by_key(
        filtered_df.filter("note IS NULL"), "offset", "http_status", "payload"
    ) == {len(RECORDS[0]): (404, make_warc_record("decoy", b""))}
    assert filtered_df.count() == 2
    unfiltered_df = spark.read.format("warc").load(str(tmp_path / "plain.warc"))
    assert (
        unfiltered_df.filter("record_type = 'response'").count(),
        unfiltered_df.count(),
    ) == (1, 3)
    with pytest.raises(PySparkException, match="cut.warc.gz is damaged"):
        read_warc(spark, str(tmp_path)).count()


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_page = "<p>é😀</p>\r\n\r\nWARC/1.1\r\n" * 200_000
    pages = [
        (3, "https://a.example/\r\nX: y", long_page),
        (None, "u", long_page),
        (-1, None, long_page),
    ]
    pages += [
        (4, "u", None),
        (5, "u", ""),
        (6, "u", "twice"),
        (6, "u", "twice"),
        (7, "u", "twice"),
    ]
    archive_pages(
        with_conflicting_columns(
            make_df(spark, PAGE_SCHEMA, pages), "payload", "record", "count"
        ),
        str(tmp_path),
        CRAWL_TIME,
        1,
    )

    result_df = read_page_records(
        spark, str(tmp_path), html=F.col("payload").cast("string")
    )
    columns = ["page_id", "record_type", "refers_to", "html"]
    assert list(
        map(
            tuple, result_df.select(columns).orderBy("page_id", "record_type").collect()
        )
    ) == [
        (None, "revisit", "-1", long_page),
        ("-1", "response", None, long_page),
        ("3", "revisit", "-1", long_page),
        ("4", "response", None, ""),
        ("5", "response", None, ""),
        ("6", "response", None, "twice"),
        ("6", "revisit", "6", "twice"),
        ("7", "revisit", "6", "twice"),
    ]
    assert (
        sum(
            gzip.decompress(path.read_bytes()).count(b"twice")
            for path in tmp_path.glob("*.warc.gz")
        )
        == 1
    )


def test_each_duplicate_row_gets_a_distinct_revisit_record(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(crawls, "_COPIES_AT_ONCE", 3)
    pages = [(1, "u", "same")] * 8 + [(2, "u", "same")] * 2 + [(3, "u", "other")]
    archive_pages(make_df(spark, PAGE_SCHEMA, pages), str(tmp_path), CRAWL_TIME)

    result_df = read_page_records(
        spark, str(tmp_path), html=F.col("payload").cast("string")
    )
    assert sorted(
        map(
            tuple,
            result_df.select("page_id", "record_type", "refers_to", "html").collect(),
        )
    ) == [
        ("1", "response", None, "same"),
        *[("1", "revisit", "1", "same")] * 7,
        *[("2", "revisit", "1", "same")] * 2,
        ("3", "response", None, "other"),
    ]
    assert read_warc(spark, str(tmp_path), payloads=False).select(
        "record_id"
    ).distinct().count() == len(pages)


def test_empty_input_produces_no_records(spark, tmp_path):
    archive_pages(make_df(spark, PAGE_SCHEMA, []), str(tmp_path / "new"), CRAWL_TIME)
    assert read_warc(spark, str(tmp_path / "new")).count() == 0


def test_round_trip_job_matches_input_pages(spark):
    first_id_by_payload, expected = {}, {}
    for page in sorted(load_sample_table("pages"), key=lambda page: page["page_id"]):
        payload = page["html"].encode()
        first_id = first_id_by_payload.setdefault(payload, page["page_id"])
        type_and_reference = (
            ("response", None) if first_id == page["page_id"] else ("revisit", first_id)
        )
        expected[page["page_id"]] = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_reference,
        )

    result_df = jobs.warc_round_trip(spark, data_dir("sf0.01"))
    assert (
        index_by_key(
            result_df,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
        == expected
    )


@pytest.mark.parametrize("length", [1_048_559, 2_000_000])
def test_long_headers_round_trip_without_truncation(spark, tmp_path, length):
    urls = ["https://a.example/".ljust(length, "x"), "https://b.example/"]
    folder = str(tmp_path / "archives")
    archive_pages(
        make_df(
            spark, PAGE_SCHEMA, [(n, url, f"page {n}") for n, url in enumerate(urls)]
        ),
        folder,
        CRAWL_TIME,
    )

    responses_df = read_warc(spark, folder, "record_type = 'response'")
    assert index_by_key(responses_df, "target_uri", "payload") == {
        urls[0]: b"page 0",
        urls[1]: b"page 1",
    }


@pytest.mark.parametrize("slots", [1, 1000])
def test_revisits_above_broadcast_threshold_produce_same_records(
    spark, tmp_path, monkeypatch, slots
):
    def archive_and_collect(name: str) -> list[tuple]:
        archive_pages(
            make_df(spark, PAGE_SCHEMA, pages), str(tmp_path / name), CRAWL_TIME
        )
        result_df = read_warc(spark, str(tmp_path / name))
        return sorted(
            map(
                tuple,
                result_df.select(
                    "record_id", "record_type", "refers_to", "payload"
                ).collect(),
            )
        )

    pages = [(n, f"u{n}", f"page {n if n % 3 else n % 12}") for n in range(300)]
    pages += [
        *pages[:4],
        (None, None, None),
        (None, "v", "page 1"),
        (12, "other", "its own"),
    ]
    broadcast_records = archive_and_collect("few")
    monkeypatch.setattr(crawls, "BROADCAST_EXCEPTIONS", 0)
    monkeypatch.setattr(bloom, "MAX_SLOTS", slots)

    assert archive_and_collect("many") == broadcast_records and len(
        broadcast_records
    ) == len(pages)
