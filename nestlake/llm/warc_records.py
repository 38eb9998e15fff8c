"""Encode and parse WARC 1.1 records, one per gzip member, and find record boundaries from any file offset."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_HEADER_TERMINATOR = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/1."
_READ_BYTES = 1 << 14

# Deflate stores incompressible data, such as an archive embedded in a payload, verbatim in blocks smaller
# than this. A run of consecutive embedded gzip members therefore cannot exceed this size.
_MAX_EMBEDDED_COPY_BYTES = 1 << 16


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an expected record offset are not a valid WARC record."""


class WarcRecord(NamedTuple):
    """A WARC record with lowercase header names and its byte range ``[offset, end)`` in the file."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def compute_payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def compress_record(
    headers: Mapping[str, object], block: bytes, level: int = 6
) -> bytes:
    """Serialize a record as a single gzip member, omitting ``headers`` whose value is None."""
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    header_text = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}"])
    return zlib.compress(
        b"".join([header_text.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]),
        level,
        _GZIP_WBITS,
    )


def parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP message into its headers and body, skipping the start line."""
    header_bytes, _, body = message.partition(_HEADER_TERMINATOR)
    lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }, body


def iter_records_in_range(
    file: BinaryIO, file_size: int, start: int, stop: int
) -> Iterator[WarcRecord]:
    """Yield the records that begin in the byte range ``[start, stop)``. The last may extend past ``stop``.

    Ranges that partition a file yield each record exactly once. Corruption raises ``CorruptArchiveError``.
    The first boundary after the range is also validated, since the next range would otherwise skip a
    corrupt record there as a false positive.
    """
    offset = _find_first_record_offset(file, file_size, start, stop) if start else 0
    if offset is None:
        return
    while offset < stop:
        record = _read_record_at(file, offset)
        yield record
        offset = record.end
    _validate_record_boundary(file, file_size, offset)


def _find_first_record_offset(
    file: BinaryIO, file_size: int, start: int, stop: int
) -> int | None:
    for chunk_offset in range(start, stop, _READ_BYTES):
        file.seek(chunk_offset)
        chunk = file.read(min(_READ_BYTES, stop - chunk_offset) + len(_GZIP_MAGIC) - 1)
        for candidate in re.finditer(_GZIP_MAGIC, chunk):
            try:
                _validate_record_boundary(
                    file, file_size, chunk_offset + candidate.start()
                )
            except CorruptArchiveError:
                continue
            return chunk_offset + candidate.start()
    return None


def _validate_record_boundary(file: BinaryIO, file_size: int, offset: int) -> None:
    """Raise unless consecutive records from ``offset`` reach EOF or extend far enough to rule out an embedded archive."""
    validation_end = min(offset + _MAX_EMBEDDED_COPY_BYTES, file_size)
    while offset < validation_end:
        offset = _read_record_at(file, offset).end


def _read_record_at(file: BinaryIO, offset: int) -> WarcRecord:
    """Decompress one gzip member, verifying its CRC, and parse its headers. Fail fast if it is not a WARC record."""
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    try:
        while (
            not decompressor.eof
            and _VERSION_PREFIX.startswith(content[: len(_VERSION_PREFIX)])
            and (chunk := file.read(_READ_BYTES))
        ):
            content += decompressor.decompress(chunk)
    except zlib.error as error:
        raise CorruptArchiveError(f"no gzip member at byte {offset}") from error
    headers, body = parse_message(bytes(content))
    content_length = str(len(body) - len(_HEADER_TERMINATOR))
    if not (
        decompressor.eof
        and content.startswith(_VERSION_PREFIX)
        and headers.get("content-length") == content_length
    ):
        raise CorruptArchiveError(
            f"the member at byte {offset} is not one whole record"
        )
    return WarcRecord(
        offset,
        file.tell() - len(decompressor.unused_data),
        headers,
        body[: -len(_HEADER_TERMINATOR)],
    )
