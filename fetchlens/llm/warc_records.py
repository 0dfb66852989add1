"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import zlib
from collections.abc import Mapping
from typing import NamedTuple

from fetchlens.llm.zip_directory import ArchiveError

GZIP_MAGIC = b"\x1f\x8b"

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 1


class WarcRecord(NamedTuple):
    """A parsed record. Header names are lowercase, and an HTTP payload is the raw message body."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    head = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        head + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        _COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )


def parse_record(data: bytes) -> WarcRecord:
    """Parse a single gzipped or uncompressed record."""
    try:
        if data.startswith(GZIP_MAGIC):
            data = zlib.decompress(data, _GZIP_WBITS)
    except zlib.error as error:
        raise ArchiveError(f"a record cannot be decompressed: {error}") from error
    headers, body = _split_headers(data)
    length = headers.get("content-length", "")
    if (
        not data.startswith(b"WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise ArchiveError("an index entry does not point to a whole WARC record")
    block = body[: int(length)]
    if headers.get("content-type", "").startswith("application/http"):
        return WarcRecord(headers, *_split_headers(block))
    return WarcRecord(headers, {}, block)


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_HEADER_TERMINATOR)
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, body
