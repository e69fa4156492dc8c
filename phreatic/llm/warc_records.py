"""Encode and parse individual WARC records (ISO 28500), uncompressed or in gzip members."""

import io
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

Headers = dict[str, str]

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with the "sl" extra field that crawlers write: the member size, then the uncompressed size.
_SIZED_GZIP_HEADER = "<4s6x6sII"
_SIZED_GZIP_BYTES = struct.calcsize(_SIZED_GZIP_HEADER)
_SIZED_GZIP_MARKERS = (_GZIP_MAGIC + b"\x08\x04", b"\x0c\x00sl\x08\x00")
_RECORD_MAGIC = b"WARC/"
_READ_BYTES = 1 << 12


def encode_record(
    headers: Iterable[tuple[str, str | None]], block: bytes, level: int
) -> bytes:
    """Encode a record as a gzip member with its size in the gzip header. Null WARC headers are omitted."""
    lines = [
        f"{name}: {value}"
        for name, value in headers
        if value is not None and name.lower() != "content-length"
    ]
    lines = [
        re.sub(r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    ]
    record = (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )
    size = len(record) & 0xFFFFFFFF
    body = zlib.compress(record, level, wbits=-zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(record), size
    )
    return (
        struct.pack(
            _SIZED_GZIP_HEADER,
            *_SIZED_GZIP_MARKERS,
            _SIZED_GZIP_BYTES + len(body),
            size,
        )
        + body
    )


def read_records(
    file: BinaryIO, needs_block: Callable[[Headers], bool]
) -> Iterator[tuple[int, Headers, bytes | None]]:
    """Yield ``(offset, headers, block)`` for each record, with lowercase header names.

    Headers are parsed first, and the block is ``None`` if ``needs_block`` returns false. Such blocks are skipped
    with a seek in uncompressed files and in gzip members that declare their size; in other members they must
    be decompressed to find where they end.
    """
    while prefix := file.read(_SIZED_GZIP_BYTES):
        offset = file.seek(-len(prefix), io.SEEK_CUR)
        stream, member_size, content_size = file, 0, 0
        if prefix.startswith(_GZIP_MAGIC):
            stream = io.BufferedReader(_GzipMemberReader(file), buffer_size=1024)
            *markers, gzip_size, raw_size = struct.unpack(
                _SIZED_GZIP_HEADER, prefix.ljust(_SIZED_GZIP_BYTES)
            )
            member_size, content_size = (
                (gzip_size, raw_size)
                if tuple(markers) == _SIZED_GZIP_MARKERS
                else (0, 0)
            )
        while parsed := _read_headers(stream):
            start, headers = parsed
            length = int(headers["content-length"])
            block = (
                b"".join(_read_chunks(stream, length)) if needs_block(headers) else None
            )
            yield start if stream is file else offset, headers, block
            if block is not None:
                continue
            if stream is file:
                file.seek(length, io.SEEK_CUR)
            elif (
                member_size
                and stream.tell() + length + len(b"\r\n\r\n") == content_size
            ):
                file.seek(offset + member_size)
                break
            else:
                sum(map(len, _read_chunks(stream, length)))


def parse_http_payload(block: bytes) -> tuple[int | None, bytes]:
    """Return the status and body of an HTTP message, with best-effort chunked decoding and decompression."""
    head, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    head, body = head.lower(), b"".join(body)
    status = re.match(rb"http/\S+ +([0-9]{3})\b", head)
    try:
        if re.search(rb"\ntransfer-encoding:.*chunked", head):
            body = _decode_chunked_body(body)
        if re.search(rb"\ncontent-encoding:\s*(x-gzip|gzip|deflate)", head):
            body = zlib.decompress(body, zlib.MAX_WBITS | 32)
    except (ValueError, zlib.error):
        pass
    return status and int(status[1]), body


def _decode_chunked_body(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while size := int(stream.readline().split(b";")[0], 16):
        chunks += _read_chunks(stream, size)
        stream.readline()
    return b"".join(chunks)


def _read_headers(stream: BinaryIO) -> tuple[int, Headers] | None:
    """Return the next record's start offset and headers, or ``None`` at EOF. Header length is not limited."""
    while (prefix := stream.readline(len(_RECORD_MAGIC))).isspace():
        pass
    if not prefix:
        return None
    if prefix != _RECORD_MAGIC:
        raise ValueError(f"expected a record but found {prefix + stream.read(15)!r}")
    start = stream.tell() - len(prefix)
    headers = {}
    name = None
    stream.readline()
    while (line := stream.readline().decode(errors="replace")).strip():
        if name and line[0] in " \t":
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name, value = name.strip().lower(), value.strip()
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid Content-Length")
    return start, headers


def _read_chunks(stream: BinaryIO, length: int) -> Iterator[bytes]:
    while length > 0:
        chunk = stream.read(min(length, 1 << 20))
        if not chunk:
            raise ValueError("a record is cut off")
        length -= len(chunk)
        yield chunk


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses one gzip member. Once it is exhausted, the file is positioned at the next member."""

    def __init__(self, file: BinaryIO):
        self.file = file
        self.inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        self.position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self.position

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self.inflater.eof:
            compressed = self.inflater.unconsumed_tail or self.file.read(_READ_BYTES)
            if not compressed:
                raise ValueError("a gzip member is cut off")
            decompressed = self.inflater.decompress(compressed, len(buffer))
            if self.inflater.eof:
                self.file.seek(-len(self.inflater.unused_data), io.SEEK_CUR)
        buffer[: len(decompressed)] = decompressed
        self.position += len(decompressed)
        return len(decompressed)
