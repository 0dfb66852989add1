"""Read web archives that are packaged as ZIP files (WACZ), without extracting them.

A WACZ file contains WARC files under ``archive/``, stored without ZIP compression, and CDXJ indexes
of their records under ``indexes/``. :func:`read_index` turns the ZIP directory and the indexes into
a table of byte ranges, and :func:`read_records` fetches those ranges. Filter the table in between
to read a subset of records. Both steps run on executors, and large archives are split across tasks.

Tasks open files through ``pyarrow.fs``, so archive URIs must use a scheme that it supports.
"""

import gzip
import io
import json
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby, islice

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from fetchlens.llm.batches import Batches
from fetchlens.llm.warc_records import parse_record
from fetchlens.llm.zip_directory import (
    DEFLATED,
    STORED,
    ArchiveError,
    ZipMember,
    read_members,
)
from fetchlens.session import get_shuffle_partitions

# Records that start in the same block of this size are fetched with a single range request.
RANGE_BYTES = 1 << 20

_INDEX_NAME_PATTERN = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_ROWS_PER_BATCH = 10_000
_BUFFER_BYTES = 1 << 16
_STRING_MAP_TYPE = pa.map_(pa.string(), pa.string())
_INDEX_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "member": pa.string(),
        "url": pa.string(),
        "timestamp": pa.string(),
        "mime": pa.string(),
        "digest": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": _STRING_MAP_TYPE,
        "http_headers": _STRING_MAP_TYPE,
        "payload": pa.binary(),
    }
)


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``*.wacz`` files in a folder, as URIs in an ``archive`` column."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files.select(col("_metadata.file_path").alias("archive"))


def read_index(archives: DataFrame) -> DataFrame:
    """Return one row per index entry of each distinct, non-null ``archive``.

    ``offset`` and ``length`` locate the record in the ZIP file itself. An archive that is corrupt,
    has no index, or applies ZIP compression to its WARC files raises :class:`ArchiveError`.
    """
    num_partitions = get_shuffle_partitions(archives.sparkSession)
    archive_uris = (
        archives.select("archive")
        .dropna()
        .repartition(num_partitions, "archive")
        .distinct()
    )
    return archive_uris.mapInArrow(_list_entries, from_arrow_schema(_INDEX_SCHEMA))


def read_records(index: DataFrame) -> DataFrame:
    """Fetch and parse the WARC record for each index row.

    Returns ``archive``, ``offset``, the ``headers`` and ``http_headers`` maps (with lowercase
    keys), and ``payload``.
    """
    ranges = index.select(
        "archive",
        expr(f"offset div {RANGE_BYTES}").alias("stretch"),
        "offset",
        "length",
    )
    return (
        # Rows are tiny but expensive to process, so AQE must not coalesce these partitions.
        ranges.repartition(
            get_shuffle_partitions(index.sparkSession), "archive", "stretch"
        )
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(_fetch_records, from_arrow_schema(_RECORD_SCHEMA))
    )


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))


@contextmanager
def _open_archive(archive: str) -> Iterator[pa.NativeFile]:
    filesystem, path = resolve_uri(archive)
    with filesystem.open_input_file(path) as file:
        try:
            yield file
        except ArchiveError as error:
            raise ArchiveError(f"{archive}: {error}") from error


def _list_entries(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch["archive"].to_pylist():
            with _open_archive(archive) as file:
                entries = (
                    {**entry, "archive": archive} for entry in _iter_index_entries(file)
                )
                while rows := list(islice(entries, _ROWS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(rows, _INDEX_SCHEMA)


def _iter_index_entries(file: pa.NativeFile) -> Iterator[dict]:
    members = {member.name: member for member in read_members(file)}
    indexes = [
        member
        for name, member in members.items()
        if _INDEX_NAME_PATTERN.fullmatch(name)
    ]
    if not indexes:
        raise ArchiveError("there is no CDXJ index")
    for index in indexes:
        for line in _iter_index_lines(file, index):
            if line.strip() and not line.startswith(b"!"):
                yield _parse_index_entry(line, members)


def _parse_index_entry(line: bytes, members: dict[str, ZipMember]) -> dict:
    try:
        _, timestamp, fields = line.decode().split(" ", 2)
        entry = json.loads(fields)
        member = members[f"archive/{entry['filename']}"]
        offset = int(entry["offset"])
        length = int(entry["length"])
    except (KeyError, ValueError) as error:
        raise ArchiveError(f"the index entry {line[:200]!r} is unusable") from error
    if member.method != STORED:
        raise ArchiveError(
            f"{member.name} is compressed by ZIP, so its records have no ranges"
        )
    if not 0 <= offset < offset + length <= member.stored_bytes:
        raise ArchiveError(f"an index entry lies outside {member.name}")
    location = {
        "member": member.name,
        "offset": member.data_offset + offset,
        "length": length,
    }
    return entry | location | {"timestamp": timestamp}


def _iter_index_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the lines of an uncompressed, gzipped or ZIP-deflated index."""
    is_gzip = member.name.endswith(".gz")
    if member.method != STORED and (is_gzip or member.method != DEFLATED):
        raise ArchiveError(f"{member.name} is compressed in an unsupported way")
    stream = file.get_stream(member.data_offset, member.stored_bytes)
    stream = io.BufferedReader(stream, _BUFFER_BYTES)
    if member.method == STORED:
        yield from gzip.open(stream) if is_gzip else stream
        return
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    partial_line = b""
    while chunk := stream.read(_BUFFER_BYTES):
        *lines, partial_line = (partial_line + decompressor.decompress(chunk)).split(
            b"\n"
        )
        yield from lines
    yield partial_line


def _fetch_records(batches: Batches) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for archive, archive_rows in groupby(rows, lambda row: row["archive"]):
        with _open_archive(archive) as file:
            for _, block_rows in groupby(archive_rows, lambda row: row["stretch"]):
                ranges = [
                    (row["offset"], row["offset"] + row["length"]) for row in block_rows
                ]
                base_offset = ranges[0][0]
                data = file.read_at(
                    max(end for _, end in ranges) - base_offset, base_offset
                )
                records = [
                    parse_record(
                        data[start - base_offset : end - base_offset]
                    )._asdict()
                    | {"archive": archive, "offset": start}
                    for start, end in ranges
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
