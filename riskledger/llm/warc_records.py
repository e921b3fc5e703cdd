"""Serialise and parse WARC 1.1 records and the HTTP responses they contain."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"

_CRLF = b"\r\n"
_CHUNK_BYTES = 4096
_READ_BYTES = 1 << 20
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class Record(NamedTuple):
    """A WARC record's header fields and content block. Field names are lowercased on read."""

    fields: Mapping[str, object]
    block: bytes | None

    def to_bytes(self) -> bytes:
        header = _encode_header(
            "WARC/1.1", {**self.fields, "Content-Length": len(self.block)}
        )
        return b"".join([header, self.block, _CRLF, _CRLF])


def read_records(stream: BinaryIO, max_bytes: int) -> Iterator[Record]:
    """Yield the records in an archive, raising ValueError on invalid framing.

    A block larger than ``max_bytes`` is skipped in chunks, and its record has ``block=None``.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not open with a WARC version")
        header_lines = []
        while (line := stream.readline()).rstrip(_CRLF):
            header_lines.append(line)
        fields = _fields(header_lines)
        length = remaining = int(fields.get("content-length", -1))
        chunks = []
        while remaining > 0 and (chunk := stream.read(min(remaining, _READ_BYTES))):
            remaining -= len(chunk)
            chunks += [chunk] if length <= max_bytes else []
        terminator = stream.read(len(RECORD_END))
        if remaining or not RECORD_END.startswith(terminator):
            raise ValueError("a record does not end where its Content-Length says")
        yield Record(fields, b"".join(chunks) if length <= max_bytes else None)
        if terminator != RECORD_END:
            raise ValueError("the archive breaks off")


def segments(record: Record, max_bytes: int) -> Iterator[Record]:
    """Yield the record, split into segments if its block exceeds ``max_bytes``."""
    total_length = len(record.block)
    origin_id = record.fields["WARC-Record-ID"]
    if total_length <= max_bytes:
        yield record
        return
    yield Record({**record.fields, "WARC-Segment-Number": 1}, record.block[:max_bytes])
    for segment_number, start in enumerate(
        range(max_bytes, total_length, max_bytes), 2
    ):
        fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id[:-1]}#{segment_number}>",
            "WARC-Date": record.fields["WARC-Date"],
            "WARC-Target-URI": record.fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                total_length if start + max_bytes >= total_length else None
            ),
        }
        yield Record(fields, record.block[start : start + max_bytes])


def join_segments(parts: list[Record]) -> bytes:
    """Reassemble a block from sorted, deduplicated segments. Raise ValueError if incomplete."""
    segment_numbers = [part.fields["warc-segment-number"] for part in parts]
    if list(map(int, segment_numbers)) != list(range(1, len(parts) + 1)):
        raise ValueError(
            f"segments are missing or conflict: found {', '.join(segment_numbers)}"
        )
    block = b"".join(part.block for part in parts)
    total_length = parts[-1].fields.get("warc-segment-total-length")
    if total_length is None:
        raise ValueError("the last segment is missing")
    if int(total_length) != len(block):
        raise ValueError(
            f"the segments hold {len(block)} bytes instead of {total_length}"
        )
    return block


def build_http_header(**headers: object) -> bytes:
    fields = {name.replace("_", "-").title(): value for name, value in headers.items()}
    return _encode_header(
        "HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", **fields}
    )


def build_chunked_response(payload: bytes) -> bytes:
    chunks = (
        payload[start : start + _CHUNK_BYTES]
        for start in range(0, len(payload), _CHUNK_BYTES)
    )
    encoded_chunks = (b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))
    return b"".join([build_http_header(transfer_encoding="chunked"), *encoded_chunks])


def parse_http_response(block: bytes) -> tuple[dict[str, str], bytes]:
    """Return an HTTP response's header fields and body, decoding any chunked transfer encoding."""
    header, blank_line, body = block.partition(_CRLF * 2)
    if not (blank_line and header.startswith(b"HTTP/")):
        raise ValueError("the block is not an HTTP response")
    fields = _fields(header.split(_CRLF)[1:])
    is_chunked = fields.get("transfer-encoding", "").lower().endswith("chunked")
    return fields, _decode_chunked_body(body) if is_chunked and body else body


def _decode_chunked_body(body: bytes) -> bytes:
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        size = int(size_match[1], 16)
        if size == 0:
            return b"".join(chunks)
        offset = size_match.end() + size + len(_CRLF)
        if body[offset - len(_CRLF) : offset] != _CRLF:
            break
        chunks.append(body[size_match.end() : size_match.end() + size])
    raise ValueError("the chunked framing is broken")


def _encode_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse header fields, keyed by lowercase name. An indented line continues the previous one."""
    fields, name = {}, None
    for line in lines:
        text = line.decode(errors="replace")
        if name and text.startswith((" ", "\t")):
            fields[name] += " " + text.strip(" \t\r\n")
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip(" \t\r\n")
    return fields
