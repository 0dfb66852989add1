"""Write fetched pages to ZIP-packaged web archives (WACZ) and read them back.

Each page becomes a WARC record whose payload is its HTML in UTF-8; null HTML is treated as empty.
Payloads of at least ``min_revisit_bytes`` are deduplicated: the first page by id, then URL, gets
the ``response`` record. All other pages with that payload, including duplicate rows, get a
``revisit`` record that refers to it.
"""

import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    first,
    lit,
    md5,
    raise_error,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from fetchlens.llm.archive_reader import resolve_uri, read_index, read_records
from fetchlens.llm.batches import Batches
from fetchlens.llm.columns import nulls_last_sort_key, text_or_empty
from fetchlens.llm.heavy_keys import aggregate_heavy_keys, skew_aware_join
from fetchlens.llm.warc_records import format_record
from fetchlens.sources.files import FileSystem
from fetchlens.sources.scratch import materialize

MIN_REVISIT_BYTES = 100
# Limits the size of the index that each task holds in memory.
RECORDS_PER_ARCHIVE = 100_000

_WARC_NAME = "data.warc.gz"
_PLACEHOLDER_URL = "about:invalid"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_ROWS_PER_BATCH = 256


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new folder and return its manifest.

    URLs are percent-encoded, and a missing URL becomes ``about:invalid``. ``captured_at`` is in
    UTC and defaults to the current time.

    Each task attempt writes uniquely named files, and only files from successful attempts are
    committed to the manifest. Use :func:`read_manifest` instead of listing the folder.
    """
    spark = pages.sparkSession
    fs = FileSystem(spark, folder)
    if fs.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds archives")
    fs.make_folder(f"{folder}/archives")
    output_uri = (
        fs.hadoop.resolvePath(fs.path(f"{folder}/archives")).toUri().toASCIIString()
    )
    write_fn = partial(
        _write_partition,
        output_uri,
        captured_at or datetime.now(UTC),
        records_per_archive,
    )
    records = _plan_records(pages, min_revisit_bytes)
    records.mapInArrow(write_fn, "archive string, records long").write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``archive`` written by :func:`write_archives` and its number of ``records``."""
    return spark.read.parquet(f"{folder}/manifest")


def read_pages(archives: DataFrame) -> DataFrame:
    """Read page records from archives. Revisits have a ``response_id`` and an empty ``payload``."""
    headers = col("headers")
    return read_records(read_index(archives)).select(
        headers["page-id"].cast("long").alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("response_id"),
        "payload",
    )


def resolve_revisits(pages: DataFrame, **exprs: Column) -> DataFrame:
    """Evaluate ``exprs`` on the responses from :func:`read_pages` and join the results to revisits.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the response's page id, for
    revisits) and one column per expression. Fails if a revisit's response is not in ``pages``.
    """
    is_revisit = col("record_type") == "revisit"
    response_struct = struct(
        col("page_id").alias("response_page"),
        *(expr.alias(name) for name, expr in exprs.items()),
    )
    records = materialize(
        pages.select(
            "page_id",
            "url",
            "record_type",
            coalesce("response_id", "record_id").alias("response_id"),
            when(~is_revisit, response_struct).alias("response"),
        )
    )
    responses = records.filter(~is_revisit)
    revisits = records.filter(is_revisit).drop("response")
    referenced_ids = revisits.select("response_id").distinct()
    missing_response_error = raise_error(lit("a revisit lacks its response"))
    lookup = referenced_ids.join(responses, "response_id", "left").select(
        "response_id", coalesce("response", missing_response_error).alias("response")
    )
    return responses.unionByName(
        skew_aware_join(revisits, materialize(lookup), "response_id")
    ).select(
        "page_id",
        "url",
        "record_type",
        when(is_revisit, col("response.response_page")).alias("refers_to"),
        *(col("response")[name].alias(name) for name in exprs),
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign each page a response or revisit record, using one shuffle on the payload digest.

    Pages whose record type is already known are salted to avoid skew: those with small payloads,
    and duplicates of frequent payloads. The latter also drop their payload before the shuffle.
    """
    payload = text_or_empty("html").cast("binary")
    rank = col("rank")
    canonical_rank = col("winner")
    hashed_pages = pages.select(
        struct(*nulls_last_sort_key("page_id"), "url").alias("rank"),
        sha2(payload, 256).alias("digest"),
        F.length(payload).alias("payload_bytes"),
        payload.alias("payload"),
    )
    is_small = col("payload_bytes") < min_revisit_bytes
    digests = materialize(hashed_pages.filter(~is_small).select("digest", "rank"))
    heavy_keys = aggregate_heavy_keys(digests, "digest", "rank")
    is_known_duplicate = coalesce(rank != canonical_rank, lit(False))
    digest_window = Window.partitionBy("digest", "salt").orderBy("rank")
    is_revisit = ~is_small & ((rank != canonical_rank) | (col("place") > 1))

    def build_record_id(page_key: Column, row_number: Column) -> Column:
        id_hash = md5(concat_ws(" ", "digest", to_json(page_key), row_number))
        return regexp_replace(
            id_hash, "(.{8})(.{4})(.{4})(.{4})(.+)", "<urn:uuid:$1-$2-$3-$4-$5>"
        )

    return (
        hashed_pages.join(heavy_keys, "digest", "left")
        .withColumn("salt", when(is_small | is_known_duplicate, xxhash64(rank)))
        .withColumn("payload", when(~is_known_duplicate, col("payload")))
        .withColumns(
            {
                "place": F.row_number().over(digest_window),
                "winner": coalesce(canonical_rank, first(rank).over(digest_window)),
            }
        )
        .select(
            "rank.page_id",
            "rank.url",
            "digest",
            "payload_bytes",
            build_record_id(rank, col("place")).alias("record_id"),
            when(is_revisit, build_record_id(canonical_rank, lit(1))).alias(
                "response_id"
            ),
            when(is_revisit, canonical_rank["url"]).alias("response_url"),
            when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
        )
    )


def _write_partition(
    folder: str, captured_at: datetime, records_per_archive: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
        for page in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
    )
    for first_page in pages:
        archive_uri = f"{folder}/{uuid.uuid4().hex}.wacz"
        fs, path = resolve_uri(archive_uri)
        with fs.open_output_stream(path, buffer_size=1 << 20) as stream:
            archive_pages = chain([first_page], islice(pages, records_per_archive - 1))
            record_count = _write_wacz(stream, archive_pages, captured_at)
        yield pa.record_batch({"archive": [archive_uri], "records": [record_count]})


def _write_wacz(
    stream: pa.NativeFile, pages: Iterator[dict], captured_at: datetime
) -> int:
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines = []
    page_entries = [{"format": "json-pages-1.0"}]
    offset = 0
    checksum = hashlib.sha256()
    with zipfile.ZipFile(stream, "w") as package:
        with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
            for page in pages:
                url = _encode_url(page["url"])
                record = _format_page_record(page, url, date)
                warc.write(record)
                checksum.update(record)
                index_lines.append(
                    _format_index_line(page, url, timestamp, offset, len(record))
                )
                page_entries.append({"url": url, "ts": date})
                offset += len(record)
        resources = [
            _build_resource_entry(f"archive/{_WARC_NAME}", checksum.hexdigest(), offset)
        ]
        lines_by_path = {
            "indexes/index.cdxj": sorted(index_lines),
            "pages/pages.jsonl": map(json.dumps, page_entries),
        }
        for path, lines in lines_by_path.items():
            content = "".join(f"{line}\n" for line in lines).encode()
            package.writestr(path, content)
            resources.append(
                _build_resource_entry(
                    path, hashlib.sha256(content).hexdigest(), len(content)
                )
            )
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _encode_url(url: str | None) -> str:
    return quote(url or _PLACEHOLDER_URL, safe=_URL_SAFE_CHARS)


def _format_page_record(page: dict, url: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "revisit" if page["response_id"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if page["response_id"]:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": page["response_id"],
            "WARC-Refers-To-Target-URI": _encode_url(page["response_url"]),
            "WARC-Refers-To-Date": date,
        }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['payload_bytes']}\r\n\r\n"
    )
    return format_record(headers, http_headers.encode() + page["payload"])


def _format_index_line(
    page: dict, url: str, timestamp: str, offset: int, length: int
) -> str:
    host, _, path = url.lower().split("://", 1)[-1].partition("#")[0].partition("/")
    surt_key = ",".join(reversed(host.removeprefix("www.").split("."))) + ")/" + path
    fields = {
        "url": url,
        "mime": "warc/revisit" if page["response_id"] else "text/html",
        "status": 200,
        "digest": f"sha256:{page['digest']}",
        "filename": _WARC_NAME,
        "offset": offset,
        "length": length,
    }
    return f"{surt_key} {timestamp} {json.dumps(fields)}"


def _build_resource_entry(path: str, sha256: str, size: int) -> dict:
    name = path.rpartition("/")[2]
    return {"name": name, "path": path, "hash": f"sha256:{sha256}", "bytes": size}
