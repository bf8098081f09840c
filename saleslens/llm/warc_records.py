"""Byte-level parsing and serialization of WARC records (ISO 28500), plain or gzip-compressed.

Each record's header is parsed first, and its content block is skipped unless requested. Records
written here are gzip members that store their own length in an extra field, which other readers
ignore. This allows their blocks to be skipped without decompression.
"""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import BinaryIO

# A gzip header with one 8-byte extra field, "ML". The member length follows this prefix.
_SIZED_MEMBER_PREFIX = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00ML\x08\x00"
_MEMBER_LENGTH_FORMAT = "<Q"
_MEMBER_HEADER_BYTES = len(_SIZED_MEMBER_PREFIX) + struct.calcsize(
    _MEMBER_LENGTH_FORMAT
)
_GZIP_MAGIC = _SIZED_MEMBER_PREFIX[:2]
_COMPRESSION_LEVEL = 3

# Decompress in small increments so that reads rarely go far past the header.
_HEADER_STEP_BYTES = 512
_READ_BYTES = 2**14

_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"\ntransfer-encoding:[ \t]*chunked\s", re.IGNORECASE
)
_CHUNK_SIZE_PATTERN = re.compile(
    rb"(?:\A|\r?\n)([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n"
)

# Header fields keyed by lowercase name, and a callable that lazily reads the block. The callable
# is valid only until the iterator advances to the next record.
Record = tuple[dict[str, str], Callable[[], bytes]]


def compress_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as a gzip member, percent-encoding line breaks in header fields."""
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
    ]
    lines = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    record = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"
    body = zlib.compress(record, _COMPRESSION_LEVEL, -zlib.MAX_WBITS)
    body += struct.pack("<II", zlib.crc32(record), len(record) % 2**32)
    return (
        _SIZED_MEMBER_PREFIX
        + struct.pack(_MEMBER_LENGTH_FORMAT, _MEMBER_HEADER_BYTES + len(body))
        + body
    )


def read_records(file: BinaryIO, start: int, end: int) -> Iterator[Record]:
    """Yield a buffered file's records between two record boundaries, raising on corrupt data.

    Range reads require length-prefixed gzip members; other files are read to EOF.
    """
    while start < end:
        file.seek(start)
        prefix = file.read(_MEMBER_HEADER_BYTES)
        file.seek(start)
        if not prefix.startswith(_SIZED_MEMBER_PREFIX):
            is_gzip = prefix.startswith(_GZIP_MAGIC)
            yield from _iter_records(
                gzip.GzipFile(None, "rb", 0, file) if is_gzip else file
            )
            return
        member = io.BufferedReader(_GzipMemberReader(file), _HEADER_STEP_BYTES)
        fields = _read_header(member)
        yield fields, partial(_read_block, member, fields)
        start += struct.unpack_from(
            _MEMBER_LENGTH_FORMAT, prefix, len(_SIZED_MEMBER_PREFIX)
        )[0]


def split_http_message(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its header (including the trailing blank line) and body.

    Crawlers store messages as received, so chunked transfer encoding is decoded here. A body with
    malformed chunks is returned unchanged. Compressed content is not decompressed.
    """
    header_end = _BLANK_LINE_PATTERN.search(block).end()
    header = block[:header_end]
    body = block[header_end:]
    if _CHUNKED_ENCODING_PATTERN.search(header):
        chunks, offset = [], 0
        while offset < len(body) and (
            size_match := _CHUNK_SIZE_PATTERN.match(body, offset)
        ):
            if not (chunk_size := int(size_match[1], 16)):
                return header, b"".join(chunks)
            offset = size_match.end() + chunk_size
            chunks.append(body[size_match.end() : offset])
    return header, body


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses the gzip member at the file's current position."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(_READ_BYTES)
            if not compressed:
                raise EOFError("the archive ends inside a record")
            decompressed = self._inflater.decompress(compressed, len(buffer))
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _iter_records(stream: BinaryIO) -> Iterator[Record]:
    while fields := _read_header(stream):
        block_start = stream.tell()
        yield fields, partial(_read_block, stream, fields)
        if stream.tell() == block_start:
            stream.seek(int(fields["content-length"]), io.SEEK_CUR)
            _read_record_terminator(stream)


def _read_header(stream: BinaryIO) -> dict[str, str]:
    """Parse the next header, or return an empty dict at EOF. Repeated fields are comma-joined."""
    while (line := stream.readline()).isspace():
        pass
    if not line:
        return {}
    if not line.startswith(b"WARC/"):
        raise ValueError(
            f"a record begins with {line[:40]!r} instead of a WARC version"
        )
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid Content-Length")
    return fields


def _read_block(stream: BinaryIO, fields: Mapping[str, str]) -> bytes:
    block = stream.read(int(fields["content-length"]))
    _read_record_terminator(stream)
    return block


def _read_record_terminator(stream: BinaryIO) -> None:
    if not stream.read(2).isspace():
        raise ValueError("a record does not end where its Content-Length says")
