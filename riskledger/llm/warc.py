"""Write web pages to WARC archives, and read archives back with their segments reassembled."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskledger.errors import InputError, SettingError
from riskledger.functions.sql import exprs
from riskledger.llm import warc_records
from riskledger.llm.arrays import batch_by_size
from riskledger.llm.tasks import (
    SMALL_BATCH_CONF,
    Batches,
    split_batches_by_bytes,
    iter_rows,
    map_batches,
    stored,
)
from riskledger.llm.warc_records import Record
from riskledger.operators.joins import lookup, union_all
from riskledger.session import (
    bind_to_session,
    create_isolated_session,
    run_concurrently,
)
from riskledger.sources import filesystem

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 1 << 20
_BATCHES_PER_FILE = 32
# Spark's text writer commits files safely on any file system, but appends a separator to each
# row. A gzip member under 16 MiB ends in a zero byte, so the separator can supply that byte.
_SEPARATOR = "\0"
_MAX_SEGMENT_BYTES = 1 << 23

# Spark's text reader decompresses a file and splits it on this delimiter. The last chunk of an
# intact file is then the final line feed, which the reader omits if it encounters corruption.
_RECORD_DELIMITER = warc_records.RECORD_END[:-1]
_ONE_FILE_PER_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}

_CAPTURE_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
        "problem": pa.string(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {"origin": pa.string(), "number": pa.string(), "record": pa.binary()}
)
_READ_SCHEMA = pa.schema([*_CAPTURE_SCHEMA, *_SEGMENT_SCHEMA, ("opened", pa.string())])
_SPARK_TYPES = {pa.string(): "string", pa.int64(): "bigint", pa.binary(): "binary"}


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    segment_bytes: int = 1 << 14,
    min_revisit_bytes: int = 1000,
) -> None:
    """Write each row's ``page_id``, ``url`` and ``html`` as a record to ``.warc.gz`` files.

    ``path`` must be a new directory. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the largest id becomes the response and the rest become revisit records.
    Responses use chunked transfer encoding, and those longer than ``segment_bytes`` are split
    into continuation records. Each record is a separate gzip member.

    Null html is treated as empty. The header for a null url or id is omitted, and a null id sorts
    lowest. Whitespace in a url is percent-encoded. Duplicate rows are all written, and all rows
    tied for the largest id become responses. Other columns are ignored. Empty input produces a
    directory with no records.
    """
    if not 0 < segment_bytes <= _MAX_SEGMENT_BYTES:
        raise SettingError(f"segment_bytes must be 1 to {_MAX_SEGMENT_BYTES}")
    hashed_pages = pages.selectExpr(
        "CAST(page_id AS bigint) AS page_id",
        "CAST(url AS string) AS url",
        "binary(coalesce(CAST(html AS string), '')) AS payload",
    ).selectExpr("*", "unhex(sha1(payload)) AS digest")
    originals = (
        hashed_pages.filter(f"length(payload) >= {min_revisit_bytes:d}")
        .groupBy("digest")
        .agg(*exprs("max(struct(page_id, url)) AS original", "count(*) AS n"))
        .filter("n > 1")
        .drop("n")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    members = map_batches(
        lookup(hashed_pages, stored(originals), "digest"),
        partial(_encode_gzip_members, date, segment_bytes),
        "members binary",
    )
    writer = members.selectExpr("string(members)").write
    writer.option("maxRecordsPerFile", _BATCHES_PER_FILE).text(path, "none", _SEPARATOR)
    _rename_part_files(pages.sparkSession, path)


def read_warc(
    spark: SparkSession, path: str, max_record_bytes: int = 1 << 27
) -> DataFrame:
    """Read one row per response or revisit from the ``.warc`` and ``.warc.gz`` files at ``path``.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload``,
    ``payload_bytes``, ``payload_digest`` (hex SHA-1), ``refers_to_record``, ``refers_to`` and
    ``problem``. A revisit has the size and digest of the full payload, but no payload.

    Segments may be spread across files in any order. Only segments are shuffled: they are grouped
    by origin, sorted by number and validated against the total length. A record with missing
    segments, invalid framing, a digest mismatch or a block larger than ``max_record_bytes`` has a
    ``problem`` and no payload. A corrupt file or interrupted read yields the records read so far
    plus one error row. Each file is streamed once by a single task, so it may be of any size.
    """
    if not filesystem.exists(spark, path):
        raise InputError(f"There are no archives at {path}")
    if filesystem.glob(spark, path, "part-*.txt"):
        raise InputError(f"The archives at {path} were not written to the end")
    glob_options = {"pathGlobFilter": "*.{warc,warc.gz}"}
    reader = create_isolated_session(spark, _ONE_FILE_PER_TASK_CONF).read
    chunks = reader.load(
        path,
        "text",
        lineSep=_RECORD_DELIMITER.decode(),
        ignoreCorruptFiles=True,
        **glob_options,
    )
    chunks = chunks.selectExpr("_metadata.file_path AS file", "binary(value) AS piece")
    parse = partial(_read_files, max_record_bytes)
    parsed = stored(
        map_batches(bind_to_session(chunks, spark), parse, _to_ddl(_READ_SCHEMA)),
        SMALL_BATCH_CONF,
    )
    sorted_segments = (
        parsed.filter("number IS NOT NULL")
        .selectExpr("origin", "try_cast(number AS bigint) AS number", "record")
        .repartition("origin")
        .sortWithinPartitions("origin", "number", "record")
    )
    unreadable_files = (
        spark.read.load(path, "binaryFile", **glob_options)
        .filter("length > 0")
        .selectExpr("_metadata.file_path AS opened")
        .join(parsed.filter("opened IS NOT NULL"), "opened", "left_anti")
        .selectExpr("opened || ': nothing in it can be read' AS problem")
    )
    unsegmented = parsed.filter("number IS NULL AND opened IS NULL").select(
        _CAPTURE_SCHEMA.names
    )
    return union_all(
        [
            unsegmented,
            map_batches(
                sorted_segments, _reassemble_segments, _to_ddl(_CAPTURE_SCHEMA)
            ),
            unreadable_files,
        ]
    )


def _encode_gzip_members(date: str, segment_bytes: int, batches: Batches) -> Batches:
    members = (
        {"member": zlib.compress(segment.to_bytes(), level=1, wbits=31)}
        for page in iter_rows(batches)
        for segment in warc_records.segments(_build_record(page, date), segment_bytes)
    )
    for batch in _batch_rows(members, pa.schema({"member": pa.binary()})):
        content = b"".join(batch["member"].to_pylist())
        if not content.endswith(_SEPARATOR.encode()):
            content += gzip.compress(b"", mtime=0)
        yield pa.record_batch({"members": [content[:-1]]})


def _build_record(page: dict, date: str) -> Record:
    digest = page["digest"]
    original = page["original"]
    is_response = original is None or original["page_id"] == page["page_id"]
    fields = {
        "WARC-Type": "response" if is_response else "revisit",
        "WARC-Record-ID": _make_record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if is_response:
        return Record(fields, warc_records.build_chunked_response(page["payload"]))
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original, digest),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "Refers-To-Page-ID": original["page_id"],
    }
    return Record(
        fields, warc_records.build_http_header(content_length=len(page["payload"]))
    )


def _make_record_id(page: dict, digest: bytes) -> str:
    """Derive a deterministic id from the content, so task retries and revisit records agree."""
    name = f"{page['page_id']} {page['url']!r} {digest.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_target_uri(url: str | None) -> str | None:
    return url and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _rename_part_files(spark: SparkSession, directory: str) -> None:
    def rename(name: str) -> None:
        part_path = filesystem.join(directory, name)
        filesystem.rename(spark, part_path, part_path.removesuffix(".txt") + ".warc.gz")

    part_files = [
        name
        for name in filesystem.list_entry_names(spark, directory)
        if name.startswith("part-")
    ]
    run_concurrently(spark, rename, part_files)


class _ConcatenatedStream(io.RawIOBase):
    """A byte stream that reconstructs a file from the text reader's delimited chunks."""

    def __init__(self, pieces: Iterator[bytes]) -> None:
        self._pieces = pieces
        self._current = io.BytesIO(next(pieces))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (n_read := self._current.readinto(buffer)):
            if (chunk := next(self._pieces, None)) is None:
                break
            self._current = io.BytesIO(_RECORD_DELIMITER + chunk)
        return n_read


def _read_files(max_bytes: int, batches: Batches) -> Batches:
    """Emit an ``opened`` marker row per file, and a row per unsegmented capture or segment."""

    def iter_parsed_rows() -> Iterator[dict | None]:
        chunks = iter_rows(split_batches_by_bytes(batches, "piece", _BATCH_BYTES))
        for file, file_chunks in groupby(chunks, itemgetter("file")):
            yield {"opened": file}
            stream = io.BufferedReader(
                _ConcatenatedStream(map(itemgetter("piece"), file_chunks))
            )
            try:
                for record in warc_records.read_records(stream, max_bytes):
                    yield (
                        _build_segment_row(record)
                        if _is_segment(record)
                        else _build_capture_row([record])
                    )
            except ValueError as error:
                yield {"problem": f"{file}: {error}"}

    return _batch_rows(filter(None, iter_parsed_rows()), _READ_SCHEMA)


def _is_segment(record: Record) -> bool:
    return record.block is not None and "warc-segment-number" in record.fields


def _build_segment_row(record: Record) -> dict:
    fields = record.fields
    return {
        "origin": fields.get("warc-segment-origin-id", fields.get("warc-record-id")),
        "number": fields["warc-segment-number"],
        "record": Record({**fields, "content-length": None}, record.block).to_bytes(),
    }


def _reassemble_segments(batches: Batches) -> Batches:
    """Reassemble each record from its deduplicated segments, emitting one row per stored copy."""

    def iter_captures() -> Iterator[dict | None]:
        for _, rows in groupby(iter_rows(batches), itemgetter("origin")):
            segment_counts = [
                (
                    next(warc_records.read_records(io.BytesIO(raw), len(raw))),
                    sum(1 for _ in copies),
                )
                for raw, copies in groupby(rows, itemgetter("record"))
            ]
            segments, n_copies = zip(*segment_counts)
            capture = _build_capture_row(list(segments))
            yield from (capture for _ in range(n_copies[0]))

    return _batch_rows(filter(None, iter_captures()), _CAPTURE_SCHEMA)


def _build_capture_row(parts: list[Record]) -> dict | None:
    """Build a row from a whole record or its segments. Return None if it is not a page capture."""
    fields = parts[0].fields
    if fields.get("warc-type") not in ("response", "revisit", "continuation"):
        return None
    row = {
        "record_id": fields.get("warc-segment-origin-id", fields.get("warc-record-id")),
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "refers_to_record": fields.get("warc-refers-to"),
    }
    try:
        for column, field_name in (
            ("page_id", "page-id"),
            ("refers_to", "refers-to-page-id"),
        ):
            row[column] = int(fields[field_name]) if field_name in fields else None
        block = (
            warc_records.join_segments(parts)
            if _is_segment(parts[0])
            else parts[0].block
        )
        if block is None:
            raise ValueError(
                f"its block of {fields['content-length']} bytes is too long to read"
            )
        return row | _extract_payload_columns(fields, block)
    except ValueError as error:
        return row | {"problem": str(error)}


def _extract_payload_columns(fields: dict[str, str], block: bytes) -> dict:
    http_fields, payload = warc_records.parse_http_response(block)
    algorithm, _, value = fields.get("warc-payload-digest", "").partition(":")
    expected_digest = None
    if algorithm.lower() == "sha1":
        expected_digest = (
            value.lower() if len(value) == 40 else base64.b32decode(value, True).hex()
        )
    if fields["warc-type"] == "revisit":
        size = http_fields.get("content-length")
        return {
            "payload_bytes": int(size) if size else None,
            "payload_digest": expected_digest,
        }
    digest = hashlib.sha1(payload).hexdigest()
    if expected_digest not in (None, digest):
        raise ValueError("the payload does not match its digest")
    return {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest}


def _batch_rows(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    """Group rows into record batches of about 1 MiB."""

    def estimate_size(row: dict) -> int:
        return 100 + sum(
            len(value) for value in row.values() if isinstance(value, bytes)
        )

    for batch in batch_by_size(rows, estimate_size, _BATCH_BYTES):
        yield pa.RecordBatch.from_pylist(batch, schema)


def _to_ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{field.name} {_SPARK_TYPES[field.type]}" for field in schema)
