"""A Spark data source for WARC archives on any file system supported by ``pyarrow.fs``."""

import io
import operator
import os
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phreatic.llm.warc_records import (
    Headers,
    encode_record,
    parse_http_payload,
    read_records,
)
from phreatic.sources.files import qualify_path

PARTITION_BYTES = 32 << 20
FILE_BYTES = 256 << 20
GZIP_LEVEL = 3

# Maps each column name to the WARC header it holds.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_OTHER_COLUMNS = "headers map<string, string>, path string, offset long, http_status int, payload binary"

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, options: value in options,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 1 << 22
_BATCH_ROWS = 1 << 11


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    extra_headers: Sequence[str] = (),
    payloads: bool = True,
    partition_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Read records matching ``where`` from an archive, or all ``.warc`` and ``.warc.gz`` files under a directory.

    The result has the ``HEADER_COLUMNS``, a column for each of ``extra_headers`` (``Page-ID`` becomes
    ``page_id``), the full ``headers`` map, ``path``, ``offset``, ``http_status`` and the decoded ``payload``.
    Filters on header columns are pushed down to the reader, which skips the blocks of non-matching records;
    with ``payloads=False`` it skips every block. Missing headers are null. Small files are packed into
    partitions of about ``partition_bytes``. A directory with no archives returns no rows, and a corrupt
    archive raises an error that includes its path.
    """
    _register_data_source(spark)
    options = {
        "extraHeaders": ",".join(extra_headers),
        "payloads": payloads,
        "partitionBytes": partition_bytes,
    }
    records = (
        spark.read.format("warc")
        .options(**options, pushdown=True)
        .load(qualify_path(spark, path))
    )
    records = records if where is None else records.where(where)
    # Spark 4.1 reuses one reader per ``load``, so a filter pushed down for one query would leak into later ones.
    # The generator expression blocks any further filter pushdown.
    return records.select(F.inline(F.array(F.struct("*"))))


def write_warc(
    records: DataFrame, path: str, file_bytes: int = FILE_BYTES, level: int = GZIP_LEVEL
) -> None:
    """Write rows with a ``headers`` map and a binary ``block`` as gzip archives of about ``file_bytes`` each.

    Files are committed only after all tasks succeed, and existing files in the directory are kept. A null
    block is written as empty, null headers are omitted, and control characters in headers are percent-encoded.
    """
    _register_data_source(records.sparkSession)
    writer = records.select("headers", "block").write.format("warc").mode("append")
    writer.options(fileBytes=file_bytes, level=level).save(
        qualify_path(records.sparkSession, path)
    )


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(datasource.DataSource):
    """Data source for the ``warc`` format. Options are the ``read_warc`` and ``write_warc`` arguments in camelCase.

    The ``pushdown`` option is safe only if the loaded table serves a single query, which ``read_warc`` ensures.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            [
                *(f"`{column}` string" for column in self._header_columns()),
                _OTHER_COLUMNS,
            ]
        )

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"],
            to_arrow_schema(schema),
            self._header_columns(),
            payloads=self.options.get("payloads", "true").lower() == "true",
            pushdown=self.options.get("pushdown", "false").lower() == "true",
            partition_bytes=int(self.options.get("partitionBytes", PARTITION_BYTES)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are never overwritten; append, or write to a new folder."
            )
        file_bytes = self.options.get("fileBytes", FILE_BYTES)
        level = self.options.get("level", GZIP_LEVEL)
        return WarcWriter(self.options["path"], int(file_bytes), int(level))

    def _header_columns(self) -> dict[str, str]:
        extra_headers = filter(
            None, self.options.get("extraHeaders", "").lower().split(",")
        )
        return HEADER_COLUMNS | {
            header.replace("-", "_"): header for header in extra_headers
        }


class WarcReader(datasource.DataSourceReader):
    def __init__(
        self,
        path: str,
        schema: pa.Schema,
        columns: dict[str, str],
        payloads: bool,
        pushdown: bool,
        partition_bytes: int,
    ):
        self.file_system, self.path = _resolve_filesystem(path)
        self.schema = schema
        self.columns = columns
        self.payloads = payloads
        self.pushdown = pushdown
        self.partition_bytes = partition_bytes
        self.tests: list[Callable[[Headers], bool | None]] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        """Push down supported filters on header columns and return the rest for Spark to evaluate."""
        predicates = [
            self.pushdown and self._test_for(condition) for condition in filters
        ]
        self.tests = [predicate for predicate in predicates if predicate]
        return [
            condition
            for condition, predicate in zip(filters, predicates, strict=True)
            if not predicate
        ]

    def partitions(self) -> list[datasource.InputPartition]:
        """Pack whole files into partitions, largest first.

        Files are not splittable, because payload bytes can look exactly like a record boundary.
        """
        file_groups, remaining_bytes = [], 0
        for archive in sorted(
            self._archives(), key=lambda archive: (-archive.size, archive.path)
        ):
            if not file_groups or archive.size > remaining_bytes:
                file_groups.append([])
                remaining_bytes = self.partition_bytes
            file_groups[-1].append(archive.path)
            remaining_bytes -= archive.size
        return [datasource.InputPartition(paths) for paths in file_groups or [[]]]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += len(row["payload"] or b"")
            if batch_bytes >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _archives(self) -> list[fs.FileInfo]:
        path_info = self.file_system.get_file_info(self.path)
        if path_info.is_file:
            return [path_info]
        entries = self.file_system.get_file_info(
            fs.FileSelector(self.path, recursive=True)
        )
        return [
            entry
            for entry in entries
            if entry.is_file and entry.path.endswith((".warc", ".warc.gz"))
        ]

    def _rows(self, path: str) -> Iterator[dict]:
        with io.BufferedReader(
            self.file_system.open_input_file(path), _BUFFER_BYTES
        ) as file:
            try:
                for offset, headers, block in read_records(
                    file, lambda hdrs: self.payloads and self.wants(hdrs)
                ):
                    if block is None and not self.wants(headers):
                        continue
                    is_http = block is not None and headers.get(
                        "content-type", ""
                    ).startswith("application/http")
                    status, payload = (
                        parse_http_payload(block) if is_http else (None, block)
                    )
                    row = {
                        column: headers.get(header)
                        for column, header in self.columns.items()
                    }
                    yield dict(
                        row,
                        headers=headers,
                        path=path,
                        offset=offset,
                        http_status=status,
                        payload=payload,
                    )
            except (ValueError, zlib.error) as error:
                raise ValueError(
                    f"{path} is damaged before byte {file.tell()}: {error}"
                ) from error

    def wants(self, headers: Headers) -> bool:
        return all(predicate(headers) for predicate in self.tests)

    def _test_for(
        self, condition: datasource.Filter
    ) -> Callable[[Headers], bool | None] | None:
        """Convert a filter to a header predicate with SQL three-valued logic, or return ``None`` if unsupported."""
        if isinstance(condition, datasource.Not):
            inner = self._test_for(condition.child)
            return inner and (
                lambda headers: (
                    None if (result := inner(headers)) is None else not result
                )
            )
        header = self.columns.get(".".join(condition.attribute))
        if header and isinstance(condition, datasource.IsNull | datasource.IsNotNull):
            return lambda headers: (header in headers) == isinstance(
                condition, datasource.IsNotNull
            )
        if header and isinstance(condition, datasource.EqualNullSafe):
            return lambda headers: headers.get(header) == condition.value
        compare = _COMPARISONS.get(type(condition))
        if (
            not header
            or not compare
            or isinstance(condition, datasource.In)
            and None in condition.value
        ):
            return None
        return lambda headers: (
            compare(headers[header], condition.value) if header in headers else None
        )


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    paths: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes separate temporary files per task attempt. Only files from committed attempts get their final names."""

    def __init__(self, path: str, file_bytes: int, level: int):
        self.file_system, self.path = _resolve_filesystem(path)
        self.file_bytes = file_bytes
        self.level = level

    def write(self, batches: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        self.file_system.create_dir(self.path)
        members = (
            encode_record(headers.as_py() or [], block.as_py() or b"", self.level)
            for batch in batches
            for headers, block in zip(batch["headers"], batch["block"], strict=True)
        )
        message = _WarcCommitMessage([])
        for first_member in members:
            message.paths.append(f"{self.path}/part-{uuid.uuid4().hex}.warc.gz.open")
            with self.file_system.open_output_stream(
                message.paths[-1], None, _BUFFER_BYTES
            ) as file:
                for member in chain([first_member], members):
                    file.write(member)
                    if file.tell() >= self.file_bytes:
                        break
        return message

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        self.file_system.create_dir(self.path)
        for path in chain.from_iterable(message.paths for message in messages):
            self.file_system.move(path, path.removesuffix(".open"))

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            self.file_system.delete_file(path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, has_scheme, rest = path.partition(":/")
    if has_scheme and scheme != "file":
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), (
        "/" + rest.lstrip("/") if has_scheme else os.path.abspath(path)
    )
