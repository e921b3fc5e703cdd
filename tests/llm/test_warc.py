from __future__ import annotations

import gzip
import hashlib

import pytest

from riskledger.errors import InputError
from riskledger.llm import queries
from riskledger.llm.warc import read_warc, write_warc
from riskledger.session import create_small_dataframe
from tests.llm.corpora import make_edge_case_documents, add_conflicting_columns
from tests.support import assert_same_rows, spark_settings, task_metrics

RESPONSE = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    b"5;note=x\r\nhello\r\nA\r\n, archive!\r\n0\r\nTrailer: y\r\n\r\n"
)
WRONG_DIGEST = "WARC-Payload-Digest: sha1:" + "A" * 32


def pages(spark, rows):
    return create_small_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)


def record(block, *fields):
    header = "\r\n".join(["WARC/1.0", *fields, f"Content-Length: {len(block)}", "", ""])
    return header.encode() + block + b"\r\n\r\n"


def make_segmented_records(record_id, block=RESPONSE, total=len(RESPONSE)):
    response_fields = ("WARC-Type: response", f"WARC-Record-ID: <{record_id}>")
    continuation_fields = (
        "WARC-Type: continuation",
        f"WARC-Segment-Origin-ID: <{record_id}>",
    )
    return [
        record(block[:30], *response_fields, "WARC-Segment-Number: 1"),
        record(block[30:60], *continuation_fields, "WARC-Segment-Number: 2"),
        record(
            block[60:],
            *continuation_fields,
            "WARC-Segment-Number: 3",
            f"WARC-Segment-Total-Length: {total}",
        ),
    ]


@pytest.mark.parametrize("segment_bytes", [40, 1 << 14])
def test_edge_case_pages_round_trip(spark, many_partitions, tmp_path, segment_bytes):
    rows = [
        (page_id, "https://example.com/é", html)
        for page_id, html in make_edge_case_documents()[:-1]
    ]
    rows += [(1, None, "\r\n\r\nWARC/1.1\r\n0\r\n\r\n"), (2, "", "<p>")]
    output_dir = str(tmp_path / "out")
    write_warc(
        add_conflicting_columns(pages(spark, rows), ["payload", "digest"]),
        output_dir,
        None,
        segment_bytes,
    )
    columns = (
        "page_id url payload payload_bytes payload_digest record_type problem".split()
    )
    payloads = [(html or "").encode() for *_, html in rows]
    expected = [
        (
            page_id,
            url,
            payload,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            "response",
            None,
        )
        for (page_id, url, _), payload in zip(rows, payloads)
    ]
    assert_same_rows(read_warc(spark, output_dir).select(columns), expected)
    files = (tmp_path / "out").glob("*.warc.gz")
    content = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert content.startswith(b"WARC/1.1\r\n") and b"WARC-Type: continuation" in content


def test_large_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (n, "https://example.com/a\r\nPage-ID: 0", large_html)
        for n in (1, 3, None, 2, 2)
    ]
    rows += [(4, "u", small_html), (5, "u", small_html)]
    write_warc(pages(spark, rows), str(tmp_path / "out"))
    records = read_warc(spark, str(tmp_path / "out"))
    expected = [(n, 1000, "revisit", 3) for n in (1, None, 2, 2)]
    expected += [
        (n, size, "response", None) for n, size in ((3, 1000), (4, 999), (5, 999))
    ]
    assert_same_rows(
        records.select("page_id", "payload_bytes", "record_type", "refers_to"), expected
    )
    by_id = {row.page_id: row for row in records.collect()}
    assert by_id[1].refers_to_record == by_id[3].record_id
    assert by_id[1].payload_digest == by_id[3].payload_digest


def test_reassembles_segments_across_files_and_reports_errors(spark, tmp_path):
    # The corruption in these archives is synthetic.
    first, second, third = make_segmented_records("whole")
    corrupt_records = [
        *make_segmented_records("gap")[::2],
        *make_segmented_records("headless")[1:],
        *make_segmented_records("endless")[:2],
        *make_segmented_records("short", total=999),
        *make_segmented_records("framing", RESPONSE.replace(b"A\r\n", b"B\r\n")),
        record(
            RESPONSE, "WARC-Type: response", "WARC-Record-ID: <digest>", WRONG_DIGEST
        ),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join([third, record(b"x", "WARC-Type: warcinfo"), *corrupt_records])
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(second + first) + gzip.compress(first)[:30]
    )
    rows = {row.record_id: row for row in read_warc(spark, str(tmp_path)).collect()}
    reassembled = rows.pop("<whole>")
    assert (reassembled.payload, reassembled.problem) == (b"hello, archive!", None)
    assert "b.warc.gz" in rows.pop(None).problem
    assert set(rows) == {
        "<gap>",
        "<headless>",
        "<endless>",
        "<short>",
        "<framing>",
        "<digest>",
    }
    assert all(row.problem and row.payload is None for row in rows.values())


def test_corruption_skips_only_remainder_of_affected_file(spark, tmp_path):
    # The corruption in these archives is synthetic.
    valid_record = record(RESPONSE, "WARC-Type: response")
    length_header = f"Content-Length: {len(RESPONSE)}".encode()
    invalid_lengths = {"huge": b"9" * 30, "large": b"9" * 11, "minus": b"-5", "x": b"x"}
    corrupt_tails = {
        name: valid_record.replace(length_header, b"Content-Length: " + value)
        + valid_record
        for name, value in invalid_lengths.items()
    }
    corrupt_tails |= {"cut": valid_record[:-20], "junk": b"no record"}
    files = {
        f"{name}.warc": valid_record + tail for name, tail in corrupt_tails.items()
    }
    files |= {f"{name}.gz": gzip.compress(content) for name, content in files.items()}
    files |= {
        f"{n}.warc.gz": gzip.compress(valid_record) + gzip.compress(valid_record)[:n]
        for n in (12, 60)
    }
    files["garbled.warc.gz"] = gzip.compress(valid_record) + b"no gzip member at all"
    for name, content in {
        **files,
        "other.warc.gz": b"no gzip at all",
        "sound.warc": valid_record,
    }.items():
        (tmp_path / name).write_bytes(content)
    rows = read_warc(spark, str(tmp_path)).collect()
    payloads = [row.payload for row in rows if not row.problem]
    assert payloads == [b"hello, archive!"] * (len(files) + 1)
    reported_files = [
        row.problem.split(": ")[0].split("/")[-1] for row in rows if row.problem
    ]
    assert sorted(reported_files) == sorted([*files, "other.warc.gz"])


def test_reads_file_in_single_pass_and_skips_oversized_payload(spark, tmp_path):
    valid_record = record(RESPONSE, "WARC-Type: response")
    oversized_record = record(
        b"HTTP/1.1 200 OK\r\n\r\n" + valid_record * 20_000,
        "WARC-Type: response",
        "Page-ID: 7",
    )
    (tmp_path / "big.warc").write_bytes(
        valid_record * 500 + oversized_record + valid_record * 500
    )
    with (
        spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}),
        task_metrics(spark, tmp_path / "events") as tasks,
    ):
        records = read_warc(spark, str(tmp_path / "big.warc"), max_record_bytes=1000)
    assert len(tasks) == 1
    actual = records.selectExpr(
        "page_id", "payload_bytes", "contains(problem, 'too long')"
    )
    assert_same_rows(actual, [(None, 15, None)] * 1000 + [(7, None, True)])


def test_query_with_revisit_records_matches_reference(spark, tmp_path):
    bodies = [None, "", "x" * 999, "x" * 1000, "é" * 500, "<p>" * 9000]
    rows = [(n * 7 % 31, "u", bodies[n % 6]) for n in range(30)] + [
        (40, "u", "y" * 2000)
    ]
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        max_page_id = max(other_id for other_id, _, body in rows if body == html)
        is_revisit = len(payload) >= 1000 and page_id != max_page_id
        type_and_reference = (
            ("revisit", max_page_id) if is_revisit else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
                None,
            )
        )
    assert_same_rows(queries.warc_round_trip(spark, str(tmp_path)), expected)


def test_missing_empty_and_incomplete_archives(spark, tmp_path):
    with pytest.raises(InputError):
        read_warc(spark, str(tmp_path / "out"))
    write_warc(pages(spark, []), str(tmp_path / "out"))
    assert read_warc(spark, str(tmp_path / "out")).count() == 0
    (tmp_path / "out" / "part-00001.txt").touch()
    with pytest.raises(InputError, match="not written to the end"):
        read_warc(spark, str(tmp_path / "out"))
