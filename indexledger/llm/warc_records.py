"""Serialize and parse WARC records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

import gzip
import io
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CHUNKED_HTML_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_CHUNK_BYTES = 4096
_GZIP_MAGIC = b"\x1f\x8b"


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([header.encode(), block, b"\r\n\r\n"])


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield `(fields, block)` per record of a plain or gzipped archive, lowercasing field names."""
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 18)
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:20]!r}")
        fields = _read_fields(stream)
        length = int(fields.get("content-length", ""))
        block = stream.read(length)
        if len(block) != length:
            raise ValueError("the last record is cut short")
        yield fields, block


def chunked(payload: bytes) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = (
        payload[i : i + _CHUNK_BYTES] for i in range(0, len(payload), _CHUNK_BYTES)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def http_payload(message: bytes) -> bytes:
    """Return the HTTP message body with chunk framing, chunk extensions and trailers removed."""
    stream = io.BytesIO(message)
    stream.readline()
    if (
        not _read_fields(stream)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        return stream.read()
    chunks = []
    while size := int(stream.readline().partition(b";")[0], 16):
        chunks.append(stream.read(min(size, len(message))))
        if len(chunks[-1]) != size or stream.readline().strip():
            raise ValueError("a chunk does not have its stated size")
    return b"".join(chunks)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the first blank line, unfolding indented continuation lines."""
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip():
        if line[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {line.lstrip()}".lstrip()
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.lstrip()
    return fields
