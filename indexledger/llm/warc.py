"""Write web pages to WARC archives and read archives back into complete payloads.

Large records are split into segments, which can span files. The reader groups segments by origin
record, sorts them and validates completeness before decoding the HTTP message, because HTTP chunk
boundaries do not align with segment boundaries. Unsegmented records are never shuffled.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    length,
    min_by,
    sort_array,
    struct,
    when,
)

from indexledger.llm.arrow_rows import flat_map_rows
from indexledger.llm.documents import text_bytes
from indexledger.llm.warc_records import (
    CHUNKED_HTML_HEAD,
    chunked,
    format_record,
    http_payload,
    parse_records,
)
from indexledger.session import materialize
from indexledger.sources.paths import list_child_names, rename

# Maps output column names to WARC header fields.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "page_id": "page-id",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
    "content_type": "content-type",
}
_HEADER_SCHEMA = ", ".join(f"{name} string" for name in _HEADER_FIELDS)
_RECORD_SCHEMA = f"header struct<{_HEADER_SCHEMA}>, payload binary, problem string"
_INVALID_URL_CHARS = re.compile(r"[\s\x00-\x1f\x7f]")
_MAX_MEMBER_BYTES = (1 << 24) - 1


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    segment_bytes: int = 32_768,
    records_per_file: int = 2000,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to `.warc.gz` files in a new directory.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is written as a response and the rest as revisits of it. Rows tied for that id are all
    responses, and null ids sort lowest. A null `html` becomes an empty payload, a null `url` becomes
    `about:blank`, and whitespace in URLs is percent-encoded. Duplicate rows yield duplicate records.

    Responses use chunked transfer encoding and are split into segments of `segment_bytes`, which
    together with `records_per_file` bounds the file size. Each record is a separate gzip member.
    """
    if segment_bytes < 1:
        raise ValueError("a segment must hold at least one byte")
    hashed_pages = pages.select(
        col("page_id").cast("long"), "url", text_bytes("html").alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    originals = (
        hashed_pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    # Materializing lets Spark broadcast the originals if small, or else split skewed join keys.
    joined = hashed_pages.join(
        materialize(originals, "original-pages"), "digest", "left"
    )
    revisit_target = when(
        ~col("page_id").eqNullSafe(col("original.page_id")), col("original")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    members = flat_map_rows(
        joined.select(
            "page_id", "url", "payload", "digest", revisit_target.alias("original")
        ),
        partial(_gzip_members, date, segment_bytes),
        "member binary",
    )
    # The text sink writes bytes unchanged, and its commit protocol discards failed task attempts.
    # The line separator restores the trailing zero byte that was stripped from each gzip member.
    lines = members.select(col("member").cast("string"))
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep="\0"
    )
    for name in list_child_names(pages.sparkSession, output_dir):
        if name.endswith(".txt"):
            base_path = f"{output_dir}/{name.removesuffix('.txt')}"
            rename(pages.sparkSession, f"{base_path}.txt", f"{base_path}.warc.gz")


def read_archives(spark: SparkSession, input_path: str) -> DataFrame:
    """Read `.warc` and `.warc.gz` files into one row per record, reassembling segments.

    The columns are `record_id`, `record_type`, `url`, `page_id`, `refers_to`, `stated_digest`,
    `content_type`, `payload` and `problem`. The payload is null for revisits and for records with a
    `problem`: missing or conflicting segments, a total length mismatch, malformed chunks or a
    SHA-1 mismatch. An invalid archive fails the job with an error that includes its path.
    Each task holds one raw file and one decompressed record in memory.
    """
    files = spark.read.load(
        input_path,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    ).select("path", "content")
    segments = flat_map_rows(
        files,
        _read_segments,
        f"origin string, header struct<{_HEADER_SCHEMA}>, number long, total long, block binary",
    )
    grouped = segments.groupBy("origin").agg(
        min_by("header", "number").alias("header"),
        count_if(col("number") == 1).alias("copies"),
        sort_array(collect_set(struct("number", "total", "block"))).alias("parts"),
    )
    unsegmented = flat_map_rows(files, _read_unsegmented_records, _RECORD_SCHEMA)
    records = unsegmented.unionByName(
        flat_map_rows(grouped, _reassemble_segments, _RECORD_SCHEMA)
    )
    return records.select("header.*", "payload", "problem").withColumn(
        "page_id", col("page_id").try_cast("long")
    )


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Populate each revisit's `columns` and `original_page_id` from the record it references.

    They are null if that record is missing. Materialize `records` first; it is scanned three times.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.filter(~is_revisit).selectExpr(
        "record_id AS refers_to", "page_id AS original_page_id", *columns
    )
    lookup = materialize(originals.dropDuplicates(["refers_to"]), "original-records")
    revisits = (
        records.filter(is_revisit).drop(*columns).join(lookup, "refers_to", "left")
    )
    return records.filter(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return _INVALID_URL_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def _gzip_members(
    date: str, segment_bytes: int, *page: object
) -> Iterator[tuple[bytes]]:
    """Yield a page's gzipped records without the last byte (ISIZE's high byte, always zero)."""
    for fields, block in _page_records(segment_bytes, *page):
        record = format_record(fields | {"WARC-Date": date}, block)
        parts = (
            record[i : i + _MAX_MEMBER_BYTES]
            for i in range(0, len(record), _MAX_MEMBER_BYTES)
        )
        yield (b"".join(zlib.compress(part, level=1, wbits=31) for part in parts)[:-1],)


def _page_records(
    segment_bytes: int,
    page_id: int,
    url: str,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> Iterator[tuple[dict, bytes]]:
    record_id = _record_id(page_id, url, digest)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": _labelled(bytes.fromhex(digest)),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        revisit_fields = {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        }
        yield fields | revisit_fields, CHUNKED_HTML_HEAD
        return

    block = CHUNKED_HTML_HEAD + chunked(payload)
    offsets = range(0, len(block), segment_bytes)
    yield fields | {"WARC-Segment-Number": 1 if len(offsets) > 1 else None}, block[
        :segment_bytes
    ]
    for segment_number, offset in enumerate(offsets[1:], 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(record_id, segment_number),
            "WARC-Target-URI": _target_uri(url),
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(offsets) else None
            ),
        }
        yield continuation_fields, block[offset : offset + segment_bytes]


def _labelled(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _iter_records(
    path: str, content: bytes, segmented: bool
) -> Iterator[tuple[dict, dict, bytes]]:
    """Yield (header columns, fields, block) for a file's segmented or unsegmented records."""
    try:
        for fields, block in parse_records(content):
            if ("warc-segment-number" in fields) == segmented:
                yield {
                    name: fields.get(field) for name, field in _HEADER_FIELDS.items()
                }, fields, block
    except (ValueError, EOFError, OSError, zlib.error) as error:
        raise ValueError(f"{path} is not a readable WARC file: {error}") from error


def _read_unsegmented_records(path: str, content: bytes) -> Iterator[tuple]:
    for header, _, block in _iter_records(path, content, segmented=False):
        yield header, *_extract_payload(header, block)


def _read_segments(path: str, content: bytes) -> Iterator[tuple]:
    for header, fields, block in _iter_records(path, content, segmented=True):
        origin = fields.get("warc-segment-origin-id", header["record_id"])
        number = fields["warc-segment-number"]
        total_length = fields.get("warc-segment-total-length")
        yield origin, header, int(number), (
            int(total_length) if total_length else None
        ), block


def _reassemble_segments(
    origin: str, header: dict, copies: int, parts: list[dict]
) -> list[tuple]:
    segment_numbers = [part["number"] for part in parts]
    block = b"".join(part["block"] for part in parts)
    if len(set(segment_numbers)) < len(segment_numbers):
        result = None, "conflicting segments"
    elif (
        segment_numbers != list(range(1, len(parts) + 1)) or parts[-1]["total"] is None
    ):
        result = None, "missing segments"
    elif len(block) != parts[-1]["total"]:
        result = None, "wrong total length"
    else:
        result = _extract_payload(header, block)
    return [(header | {"record_id": origin}, *result)] * max(copies, 1)


def _extract_payload(header: dict, block: bytes) -> tuple[bytes | None, str | None]:
    """Extract and validate a complete record's payload, returning `(payload, problem)`."""
    if header["record_type"] == "revisit":
        return None, None
    is_http = (header["content_type"] or "").startswith("application/http")
    try:
        payload = http_payload(block) if is_http else block
    except ValueError:
        return None, "broken chunks"
    expected = (header["stated_digest"] or "").lower()
    sha1 = hashlib.sha1(payload).digest()
    if expected.startswith("sha1:") and expected not in (
        _labelled(sha1).lower(),
        f"sha1:{sha1.hex()}",
    ):
        return None, "wrong digest"
    return payload, None
