"""Test WARC round trips and parsing of handcrafted files. All pages and URLs are synthetic."""

import gzip
import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException

from indexledger.llm import queries
from indexledger.llm.warc import read_archives, resolve_revisits, write_archives
from tests.llm.corpus import PAGES, generate_prose
from tests.support import assert_rows, make_df, read_parquet

HTTP = "Content-Type: application/http;msgtype=response"
MESSAGE = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
    b"5;note=1\r\nhello\r\nB\r\n\r\n0\r\n world\r\n0\r\nExpires: never\r\n\r\n"
)


def record(block: bytes, *fields: str) -> bytes:
    header = "\r\n".join(["WARC/1.0", *fields, f"Content-Length: {len(block)}"])
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_segments(
    record_id: str, message: bytes = MESSAGE, total: int | None = None
) -> list[bytes]:
    response_fields = ["WARC-Type: response", f"WARC-Record-ID: {record_id}", HTTP]
    continuation_fields = [
        "WARC-Type: continuation",
        f"WARC-Segment-Origin-ID: {record_id}",
    ]
    total_length_field = f"WARC-Segment-Total-Length: {total or len(message)}"
    return [
        record(message[:52], *response_fields, "WARC-Segment-Number: 1"),
        record(message[52:63], *continuation_fields, "WARC-Segment-Number: 2"),
        record(
            message[63:],
            *continuation_fields,
            "WARC-Segment-Number: 3",
            total_length_field,
        ),
    ]


def test_report_lists_each_page_and_resolves_revisits(spark, corpus_dir):
    pages = [
        (p["page_id"], (p["html"] or "").encode())
        for p in read_parquet(corpus_dir, "pages")
    ]
    ids_by_payload = defaultdict(set)
    for page_id, payload in pages:
        ids_by_payload[payload].update(
            {page_id} - {None} if len(payload) >= 1000 else ()
        )
    expected = []
    for page_id, payload in pages:
        original_id = max(ids_by_payload[payload], default=page_id)
        record_info = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *record_info,
                None,
            )
        )
    assert_rows(queries.archived_pages(spark, corpus_dir), expected)


def test_segmented_pages_round_trip_across_multiple_files(spark, tmp_path):
    warc_like = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n\0é" * 9
    texts = [
        "x" * 999,
        "x" * 999,
        "é" * 500,
        "é" * 500,
        "é" * 500,
        warc_like,
        generate_prose(0, 3000),
        "",
    ]
    pages = [(n, f"http://example.org/{n}", text) for n, text in enumerate(texts)]
    pages += [pages[4], (None, "http://example.org/nameless", texts[4])]
    archive_dir = str(tmp_path / "archives")
    pages_df = make_df(spark, pages, PAGES).repartition(3)
    write_archives(pages_df, archive_dir, segment_bytes=333, records_per_file=7)

    files = list((tmp_path / "archives").glob("part-*"))
    assert len(files) > 5 and all(file.name.endswith(".warc.gz") for file in files)
    for content in (file.read_bytes() for file in files):
        first_record = zlib.decompressobj(31).decompress(content)
        assert first_record.count(b"WARC-Type:") == 1 and first_record.endswith(
            b"\r\n\r\n"
        )
        assert gzip.decompress(content).startswith(b"WARC/1.1\r\n")

    records_df = resolve_revisits(read_archives(spark, archive_dir), ["payload"])
    assert_rows(records_df.selectExpr("page_id", "url", "string(payload)"), pages)
    revisits_df = records_df.filter("record_type = 'revisit'").select(
        "page_id", "original_page_id"
    )
    assert_rows(revisits_df, [(2, 4), (3, 4), (None, 4)])


def test_url_cannot_inject_headers(spark, tmp_path):
    pages = [(1, "http://example.org/a b\r\nWARC-Type: revisit", None), (2, None, "x")]
    write_archives(make_df(spark, pages, PAGES), str(tmp_path / "archives"))
    assert_rows(
        read_archives(spark, str(tmp_path)).select("url", "record_type", "payload"),
        [
            ("http://example.org/a%20b%0D%0AWARC-Type:%20revisit", "response", b""),
            ("about:blank", "response", b"x"),
        ],
    )


def test_reassembles_segments_in_order_and_reports_corruption(spark, tmp_path):
    # All but the first two records are deliberately corrupted.
    records = [
        record(b"HTTP/1.0 200 OK\r\n\r\n5\r\nplain", "WARC-Record-ID: plain", HTTP),
        *build_segments("whole"),
        build_segments("whole")[1],
        *build_segments("no middle")[::2],
        *build_segments("no start")[1:],
        *build_segments("no end")[:2],
        *build_segments("too short", total=500),
        *build_segments("two versions"),
        build_segments("two versions", MESSAGE.upper())[1],
        *build_segments("bad size", MESSAGE.replace(b"B\r\n", b"A\r\n")),
        *build_segments("no last chunk", MESSAGE[:67]),
        record(
            b"changed",
            "WARC-Record-ID: bad digest",
            f"WARC-Payload-Digest: sha1:{'A' * 32}",
        ),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(records[::-2]))
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(b"".join(records[-2::-2])))
    assert_rows(
        read_archives(spark, str(tmp_path)).select("record_id", "payload", "problem"),
        [
            ("plain", b"5\r\nplain", None),
            ("whole", b"hello\r\n0\r\n world", None),
            *(
                (name, None, "missing segments")
                for name in ("no middle", "no start", "no end")
            ),
            ("too short", None, "wrong total length"),
            ("two versions", None, "conflicting segments"),
            *((name, None, "broken chunks") for name in ("bad size", "no last chunk")),
            ("bad digest", None, "wrong digest"),
        ],
    )


def test_truncated_file_raises_error_with_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(record(MESSAGE, HTTP)[:-20])
    with pytest.raises(PySparkException, match="cut.warc is not a readable WARC file"):
        read_archives(spark, str(tmp_path)).collect()
