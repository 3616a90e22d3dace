"""Round-trip tests for WARC archives, using synthetic pages and deliberately corrupted archives."""

import gzip
import hashlib
import io
from datetime import datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PythonException

from tablepulse.llm.warc import read_archives, resolve_revisits, write_archives
from tablepulse.llm.warc_format import WarcError, read_records, to_gzip_member
from tests.llm.corpus import edge_case_rows, table, with_clashing_columns
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    configured,
    collect_sorted,
)

NOON = datetime(2025, 7, 1, 12)
MEMBER = to_gzip_member({"WARC-Type": "resource"}, b"content")


def make_pages(spark, rows):
    return with_clashing_columns(
        table(spark, "page_id bigint, html string, url string", rows)
    )


def replace_in_member(old, new):
    return gzip.compress(gzip.decompress(MEMBER).replace(old, new))


def test_round_trip_preserves_edge_case_payloads(spark, folder):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40
    rows = [
        *edge_case_rows(),
        (-1, warc_like_html),
        (50, warc_like_html),
        (50, warc_like_html),
        (None, warc_like_html),
    ]
    output_dir = folder / "crawl é 100%"
    assert write_archives(make_pages(spark, rows), output_dir, NOON) == len(rows)
    records_df = resolve_revisits(read_archives(output_dir))
    payloads = [(page_id, (html or "").encode()) for page_id, html in rows]
    assert_same_rows(
        records_df.select(
            "page_id", "payload", "payload_bytes", "payload_digest"
        ).collect(),
        [
            (page_id, body, len(body), hashlib.sha1(body).hexdigest())
            for page_id, body in payloads
        ],
    )


def test_large_duplicates_become_revisit_records_of_max_page_id(spark, folder):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (1, large_html),
        (7, large_html),
        (3, large_html),
        (4, small_html),
        (5, small_html),
    ]
    with configured(spark, FORCE_SHUFFLE_CONF):
        write_archives(make_pages(spark, rows), folder, NOON)
    assert collect_sorted(
        read_archives(folder), "page_id", "record_type", "refers_to", "payload_bytes"
    ) == [
        (1, "revisit", 7, 1000),
        (3, "revisit", 7, 1000),
        (4, "response", None, 999),
        (5, "response", None, 999),
        (7, "response", None, 1000),
    ]


def test_each_record_is_an_independent_gzip_member(spark, folder):
    rows = [
        (n, f"<p>{n}</p>", f"http://a.example/é {n}\r\nWARC-Type: x") for n in range(9)
    ]
    write_archives(make_pages(spark, rows), folder, NOON)
    for record in read_archives(folder).collect():
        assert (
            record.url == f"http://a.example/é%20{record.page_id}%0D%0AWARC-Type:%20x"
        )
        bytes_from_offset = Path(record.archive.removeprefix("file:")).read_bytes()[
            record.offset :
        ]
        expected_prefix = (
            f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: {record.record_id}\r\n"
        )
        assert gzip.decompress(bytes_from_offset).startswith(expected_prefix.encode())


def test_parses_members_of_any_size_across_read_boundaries():
    rng = Random(6)
    blocks = [rng.randbytes(size) for size in (0, 1, 2**14, 10**6)] + [bytes(10**7)]
    stream = io.BytesIO(b"".join(to_gzip_member({}, block) for block in blocks))
    assert [record.block for record in read_records(stream)] == blocks


def test_reads_third_party_records_with_folded_headers_and_sha256_digests():
    digest = hashlib.sha256(b"abc").hexdigest()
    header = f"WARC/1.0\r\nwarc-block-digest: SHA256:{digest}\r\nNote: a\r\n b\r\ncontent-length: 3"
    (record,) = read_records(
        io.BytesIO(gzip.compress(f"{header}\r\n\r\nabc\r\n\r\n".encode()))
    )
    assert (record.fields["note"], record.block) == ("a b", b"abc")


@pytest.mark.parametrize(
    "damaged, fault",
    [
        (MEMBER[:-3], "ends within"),
        (MEMBER[:-8] + bytes(4) + MEMBER[-4:], "data check"),
        (b"plain text", "header check"),
        (replace_in_member(b"content", b"CONTENT"), "block-digest"),
        (replace_in_member(b"Length: 7", b"Length: 6"), "Content-Length says"),
        (replace_in_member(b"Length: 7", b"Length: 70"), "Content-Length says"),
        (replace_in_member(b"Length: 7", b"Length: -7"), "lacks"),
        (
            to_gzip_member({"WARC-Payload-Digest": "sha1:" + "A" * 32}, b"x"),
            "payload-digest",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_member_raises_warc_error(damaged, fault):
    with pytest.raises(WarcError, match=f"byte {len(MEMBER)}: .*{fault}"):
        list(read_records(io.BytesIO(MEMBER + damaged)))


def test_corrupt_archive_raises_in_strict_mode_and_is_reported_otherwise(spark, folder):
    Path(folder.path).mkdir()
    Path(folder.path, "cut.warc.gz").write_bytes(MEMBER + MEMBER[:30])
    records = collect_sorted(read_archives(folder, strict=False), "fault", "payload")
    assert [(bool(error), body) for error, body in records] == [
        (False, b"content"),
        (True, None),
    ]
    with pytest.raises(PythonException, match="cut.warc.gz"):
        read_archives(folder).collect()


def test_writes_empty_table_and_rejects_existing_output_dir(spark, folder):
    assert write_archives(make_pages(spark, []), folder, NOON) == 0
    assert read_archives(folder).collect() == []
    with pytest.raises(FileExistsError):
        write_archives(make_pages(spark, []), folder, NOON)
