"""Write web pages to WARC archives and read them back, one file per task.

Executors open the files through PyArrow, so the folder can be on any shared file system that both
PyArrow and Spark support.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tablepulse.llm.batches import SLICE_BYTES, ship_package, iter_slices
from tablepulse.llm.warc_format import (
    Record,
    WarcError,
    compute_warc_digest,
    parse_digest,
    read_records,
    to_gzip_member,
)
from tablepulse.operators.joins import lookup_join
from tablepulse.sources.files import Location
from tablepulse.sources.scratch import materialize

# The standard WARC profile for revisit records with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "fault": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: Location,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> int:
    """Write one record per row to ``.warc.gz`` files in a new folder and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response, and the others as revisit records without a payload. Rows that tie for
    that id, and rows with a null id, are all responses. Null HTML becomes an empty payload, a null
    URL is omitted, and spaces and control characters in URLs are percent-encoded. Empty input
    produces an empty folder. Files get their final name only when complete, so retries are safe.
    """
    if folder.exists():
        raise FileExistsError(f"{folder.path} exists already")
    payload = coalesce(col(html_column).cast("string").cast("binary"), lit(b""))
    hashed_pages = pages.select(
        col(id_column).cast("bigint").alias("page_id"),
        make_valid_utf8(col(url_column).cast("string")).alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    originals = materialize(
        hashed_pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    revisit_target = when(col("page_id") < col("original.page_id"), col("original"))
    records = hashed_pages.join(originals, "content", "left").select(
        "page_id", "url", "payload", revisit_target.alias("original")
    )
    fs, path = folder.hadoop()
    fs.mkdirs(path)
    ship_package(folder.spark)
    write_fn = partial(
        _write_archive, fs.makeQualified(path).toUri().toString(), captured_at
    )
    return (
        records.mapInArrow(write_fn, "records bigint").agg(F.sum("records")).first()[0]
        or 0
    )


def read_archives(
    folder: Location, payloads: bool = True, strict: bool = True
) -> DataFrame:
    """Recursively read a folder's ``.warc.gz`` files into one row per record, verifying digests.

    A revisit has a null ``payload``, but carries the size and hex digest of the original payload,
    and the original page's id in ``refers_to``. If ``payloads`` is false, payloads are verified but
    not returned. A corrupt file raises an error if ``strict``; otherwise reading that file stops
    with a row that reports the error in ``fault``. A folder without archives returns no rows.
    """
    ship_package(folder.spark)
    reader = folder.spark.read.options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    # Spark lists the files and assigns them to tasks by size; each task streams their contents.
    files = reader.format("binaryFile").load(folder.path).select("_metadata.file_path")
    return files.mapInArrow(
        partial(_read_files, payloads, strict), from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit record's ``payload`` from a response with the same digest."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    payloads = records.where("record_type = 'response'").select(
        "payload_digest", "payload"
    )
    revisits = records.where(is_revisit).drop("payload")
    resolved = lookup_join(
        revisits, payloads.dropDuplicates(["payload_digest"]), ["payload_digest"]
    )
    return records.where(~is_revisit).unionByName(resolved)


def _write_archive(
    folder: str, captured_at: datetime, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for chunk in iter_slices(batch)
        for page in chunk.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    task = TaskContext.get()
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    fs, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.attempt-{task.taskAttemptId()}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        for count, page in enumerate(chain([first_page], pages), 1):
            stream.write(_serialize_page(date, **page))
    fs.move(temp_path, f"{path}/part-{task.partitionId():06d}.warc.gz")
    yield pa.record_batch({"records": [count]})


def _serialize_page(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    digest = compute_warc_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    if not original:
        return to_gzip_member(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(date, digest, **original),
        "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return to_gzip_member(fields | revisit_fields, http_header)


def _record_id(date: str, digest: str, page_id: int | None, url: str | None) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{url} {page_id} {date} {digest}').urn}>"


def _escape_url(url: str | None) -> str | None:
    return url and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _read_files(
    payloads: bool, strict: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for archive in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
        fs, path = _resolve_filesystem(archive)
        rows, buffered_bytes = [], 0
        try:
            with fs.open_input_stream(
                path, compression=None, buffer_size=2**20
            ) as stream:
                for record in read_records(stream):
                    rows.append(
                        {"archive": archive, **_record_to_row(record, payloads)}
                    )
                    buffered_bytes += len(record.block) + sum(
                        map(len, record.fields.values())
                    )
                    if buffered_bytes > SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        except WarcError as error:
            if strict:
                raise WarcError(f"{archive}: {error}") from error
            rows.append({"archive": archive, "fault": str(error)})
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(record: Record, payloads: bool) -> dict:
    fields, (headers, payload) = record.fields, record.message()
    is_revisit = fields.get("warc-type") == "revisit"
    digest_field = fields.get("warc-payload-digest")
    if is_revisit:
        size = _parse_int(headers.get("content-length"))
        digest = digest_field and parse_digest(digest_field)[1]
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).digest()
    return {
        "offset": record.offset,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": _parse_int(fields.get("warc-page-id")),
        "url": fields.get("warc-target-uri"),
        "refers_to": _parse_int(fields.get("warc-refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest.hex() if digest else None,
        "payload": payload if payloads and not is_revisit else None,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop uses its own S3 schemes (s3a, s3n) and leaves non-ASCII characters unescaped.
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="%/:@"))
