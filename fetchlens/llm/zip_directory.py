"""Locate the members of a ZIP file using a few range reads.

Record layouts follow PKWARE's ".ZIP File Format Specification", section 4.3.
"""

import io
import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    """A record's signature and a ``struct`` format that unpacks only the required fields."""

    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)


_EOCD = _RecordLayout(b"PK\x05\x06", "<4xH4xHIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<16xI12xQQQ")
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or its format does not support range reads."""


class ZipMember(NamedTuple):
    """A file in the archive, whose data occupies ``stored_bytes`` bytes from ``data_offset``."""

    name: str
    method: int
    data_offset: int
    stored_bytes: int
    full_bytes: int


def read_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the archive's members in central directory order."""
    num_entries, size, offset = _locate_directory(file)
    directory = io.BufferedReader(file.get_stream(offset, size), 1 << 16)
    for _ in range(num_entries):
        entry = _unpack_record(_DIRECTORY_ENTRY, directory.read(_DIRECTORY_ENTRY.size))
        flags, method, compressed_size, file_size, *lengths, header_offset = entry
        name, extra, _comment = map(directory.read, lengths)
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name!r} is encrypted")
        file_size, compressed_size, header_offset = _apply_zip64_extra(
            [file_size, compressed_size, header_offset], extra
        )
        # The local header's name and extra field lengths may differ from the central directory's.
        header_size = _LOCAL_HEADER.size + sum(
            _read_record(file, _LOCAL_HEADER, header_offset)
        )
        name = name.decode("utf-8" if flags & _UTF8_NAME else "cp437")
        yield ZipMember(
            name, method, header_offset + header_size, compressed_size, file_size
        )


def _locate_directory(file: pa.NativeFile) -> list[int]:
    """Return the central directory's entry count, size and offset."""
    tail_bytes = min(file.size(), _ZIP64_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_bytes, file.size() - tail_bytes)
    # The signature may also appear in a comment, but only the real EOCD's comment ends at EOF.
    end = max(0, len(tail) - _EOCD.size + len(_EOCD.signature))
    while (start := tail.rfind(_EOCD.signature, 0, end)) >= 0:
        disk_number, *directory_info, comment_bytes = struct.unpack_from(
            _EOCD.fields, tail, start
        )
        if start + _EOCD.size + comment_bytes == len(tail):
            break
        end = start
    else:
        raise ArchiveError("there is no end of a central directory")
    locator = tail[:start][-_ZIP64_LOCATOR.size :]
    if locator.startswith(_ZIP64_LOCATOR[0]):
        disk_number, *directory_info = _read_record(
            file, _ZIP64_EOCD, *_unpack_record(_ZIP64_LOCATOR, locator)
        )
    if disk_number:
        raise ArchiveError("the archive is split over several files")
    return directory_info


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field."""
    if not (num_overflowed := values.count(_ZIP64_SENTINEL)):
        return values
    while len(extra) >= 4 + 8 * num_overflowed:
        field_id, length = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(struct.unpack_from(f"<{num_overflowed}Q", extra, 4))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + length :]
    raise ArchiveError("an entry lacks its ZIP64 field")


def _read_record(file: pa.NativeFile, layout: _RecordLayout, offset: int) -> tuple:
    return _unpack_record(layout, file.read_at(layout.size, min(offset, file.size())))


def _unpack_record(layout: _RecordLayout, data: bytes) -> tuple:
    if len(data) != layout.size or not data.startswith(layout.signature):
        raise ArchiveError(
            f"expected a ZIP record that starts with {layout.signature!r}"
        )
    return struct.unpack(layout.fields, data)
