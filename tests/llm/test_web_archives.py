"""Web archive tests. All pages are synthetic, and some archives are deliberately corrupted."""

import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from fetchlens.llm import queries, sql
from fetchlens.llm.archive_reader import find_archives, read_index, read_records
from fetchlens.llm.page_archives import (
    read_manifest,
    read_pages,
    resolve_revisits,
    write_archives,
)
from fetchlens.llm.warc_records import format_record, parse_record
from fetchlens.llm.zip_directory import ArchiveError, read_members
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    make_edge_case_documents,
    prose,
    table,
    add_conflicting_columns,
)

PAGES = [
    *(
        (page_id, f"https://example.com/{page_id}", prose(page_id))
        for page_id in range(100)
    ),
    *(
        (page_id, "https://example.com/hot", prose(-1_000))
        for page_id in [*range(100, 160), 100]
    ),
    *((page_id, None, "é" * 50) for page_id in (201, 200, None)),
    *((page_id, "", "x" * 99) for page_id in (202, 203, 203)),
    (
        204,
        "https://example.com/ü b\r\nWARC-Type: revisit",
        "a\r\n\r\nWARC/1.1\r\n\r\nPK\x05\x06",
    ),
    *((page_id, None, html) for page_id, html in make_edge_case_documents()),
]


def test_query_matches_reference_sql(spark, medium_data):
    expected = run_sql(sql.ARCHIVED_PAGES, medium_data)
    assert_same_rows(queries.archived_pages(spark, medium_data), expected)


@pytest.mark.parametrize("rows", [PAGES, []])
def test_query_matches_reference_sql_on_edge_cases_and_empty_input(
    spark, tmp_path, rows
):
    pages_df = add_conflicting_columns(table(spark, rows, "page_id", "url", "html"))
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    expected = run_sql(sql.ARCHIVED_PAGES, tmp_path)
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)


def test_archives_round_trip_payloads_and_open_with_standard_tools(spark, tmp_path):
    output_dir = tmp_path / "my crawl"
    pages_df = table(spark, PAGES, "page_id", "url", "html")
    write_archives(pages_df, str(output_dir), records_per_archive=50)
    num_records = 0
    for archive_path in output_dir.glob("archives/*"):
        with zipfile.ZipFile(archive_path) as archive:
            for resource in json.loads(archive.read("datapackage.json"))["resources"]:
                digest = hashlib.sha256(archive.read(resource["path"])).hexdigest()
                assert resource["hash"] == f"sha256:{digest}"
            warc = gzip.decompress(archive.read("archive/data.warc.gz"))
            num_records += warc.count(b"WARC-Record-ID")
    assert num_records == len(PAGES)

    (output_dir / "archives" / "left-by-a-lost-task.wacz").write_bytes(b"PK")
    archived_df = read_pages(read_manifest(spark, str(output_dir)))
    actual = resolve_revisits(archived_df, html=col("payload").cast("string")).collect()
    expected = Counter((page_id, html or "") for page_id, _, html in PAGES)
    assert Counter((row.page_id, row.html) for row in actual) == expected
    with pytest.raises(PySparkException, match="lacks its response"):
        resolve_revisits(archived_df.filter("page_id = 201"))
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(output_dir))


def make_external_archive(
    index_name: str, index_compression: int, warc_compression: int = zipfile.ZIP_STORED
):
    """Build a WACZ with invalid bytes between two plain WARC records, so only range reads succeed."""
    records = [
        gzip.decompress(format_record({"WARC-Type": "resource"}, payload))
        for payload in (b"A", b"B")
    ]
    locations = zip("ab", (0, len(records[0]) + 7), map(len, records), strict=True)
    entries = (
        dict(url=url, offset=str(offset), length=length, filename="ü.warc")
        for url, offset, length in locations
    )
    index = "\n".join(
        ["!meta 0 {}", *(f"key 2025 {json.dumps(entry)}" for entry in entries)]
    ).encode()
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        index = gzip.compress(index) if index_name.endswith(".gz") else index
        archive.writestr(f"indexes/{index_name}", index, index_compression)
        archive.writestr("archive/ü.warc", b"rubbish".join(records), warc_compression)
    return buffer.getvalue()


def test_reads_selected_records_from_external_archives(spark, tmp_path):
    (tmp_path / "a b.wacz").write_bytes(
        make_external_archive("index.cdx.gz", zipfile.ZIP_STORED)
    )
    (tmp_path / "c.wacz").write_bytes(
        make_external_archive("index.cdxj", zipfile.ZIP_DEFLATED)
    )
    index_df = read_index(find_archives(spark, str(tmp_path)))
    assert [
        row.payload for row in read_records(index_df.filter("url = 'b'")).collect()
    ] == [b"B"] * 2


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (make_external_archive("index.txt", zipfile.ZIP_STORED), "no CDXJ index"),
        (
            make_external_archive(
                "index.cdx", zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED
            ),
            "no ranges",
        ),
        (
            make_external_archive("index.cdx", zipfile.ZIP_STORED)[:-5],
            "no end of a central directory",
        ),
    ],
    ids=["no index", "compressed twice", "cut off"],
)
def test_invalid_archive_error_includes_file_name(spark, tmp_path, content, complaint):
    (tmp_path / "bad.wacz").write_bytes(content)
    with pytest.raises(PySparkException, match=f"bad.wacz: .*{complaint}"):
        read_index(find_archives(spark, str(tmp_path))).collect()


@pytest.mark.parametrize("zip64_from", [0, 40, zipfile.ZIP64_LIMIT])
def test_locates_members_with_and_without_zip64(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    files = {"empty": b"", "short": b"12345", "ordner/länger": bytes(range(200))}
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        archive.comment = b"PK\x05\x06" + b"a comment that looks like the end record"
        for name, data in files.items():
            archive.writestr(name, data)
    actual = {
        member.name: buffer.getvalue()[member.data_offset :][: member.stored_bytes]
        for member in read_members(pa.BufferReader(buffer.getvalue()))
    }
    assert actual == files


def test_locates_member_at_offset_beyond_4_gib(tmp_path):
    with (tmp_path / "sparse.zip").open("wb") as file:
        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w") as archive:
            archive.writestr("far", b"away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        (member,) = read_members(file)
        assert file.read_at(member.stored_bytes, member.data_offset) == b"away"


def test_rejects_corrupted_record():
    record = format_record({"WARC-Type": "resource"}, b"0123456789")
    for corrupted_record in (
        record[:-3],
        gzip.decompress(record)[:-8],
        b"Content-Length: 0\r\n\r\n",
    ):
        with pytest.raises(ArchiveError):
            parse_record(corrupted_record)
