"""Read records from CSV files with quoted line breaks, using multiple tasks per file.

A task that starts in the middle of a file cannot tell whether it is inside a quoted field, which is
why Spark's built-in reader uses one task per multiline file. This module splits each byte range
into blocks of whole lines and computes each block's final quote state for both possible initial
states. Propagating these flags in file order gives every block its actual initial state. Blocks are
then parsed independently, and only fragments of records that span block boundaries are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from riskledger.functions.sql import exprs, literal
from riskledger.operators.joins import lookup
from riskledger.operators.ordering import over
from riskledger.session import create_scratch_dir, distribute_library
from riskledger.sources import filesystem
from riskledger.sources.tables import write_table

# Records above this size are assumed to contain an unclosed quote.
MAX_RECORD_BYTES = 1 << 26

_BLOCK_BYTES = 1 << 20
_HEADER_BYTES = 1 << 16
# Keep row groups small because a reader loads an entire row group of blocks into memory.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 1 << 24,
    "parquet.page.size.row.check.min": 1,
}

# A quote opens a field only as its first character. Possessive quantifiers avoid stack overflows.
_STRAY_QUOTE = r'(?<=[^,\r\n])"'
_OPEN_FIELD = r'"(?:[^"]++|"")*+'
_PIECE = rf'(?:[^"\r\n]++|{_STRAY_QUOTE}|{_OPEN_FIELD}"?+)++'
_ONE_PIECE = rf"\A{_PIECE}\z"
_ENDS_OPEN = rf'\A(?:[^"]++|{_STRAY_QUOTE}|{_OPEN_FIELD}")*+"'


def ends_in_quotes(text: str) -> str:
    """Return a SQL predicate for whether CSV text that starts outside quotes ends inside them."""
    return f"""contains({text}, '"') AND {text} RLIKE {literal(_ENDS_OPEN)}"""


def line_end_of(spark: SparkSession, file: str) -> str:
    """Detect a file's line separator: CR if the header ends in a bare CR, otherwise LF."""
    header_bytes = filesystem.read_first_bytes(spark, file, _HEADER_BYTES)
    return "\r" if re.match(rb"[\r\n]*+[^\r\n]++\r(?!\n)", header_bytes) else "\n"


def read_records(
    spark: SparkSession, files: Sequence[str], line_end: str = "\n"
) -> DataFrame:
    """Read each non-header ``record`` with its ``file`` and a ``seq`` key that sorts in file order.

    Records end at LF, CRLF or CR. Quoted line breaks are preserved and blank records are dropped.
    A record whose quote is still open at the end of the file, or after ``MAX_RECORD_BYTES``, is
    flagged ``is_unclosed`` and returned as fragments. Blocks are split at ``line_end`` (LF or CR).
    Both give the same records, but a file without that separator is read as a single block.

    Blocks are materialized because Spark may choose different byte ranges each time it plans a scan.
    """
    blocks = write_table(
        _read_blocks(spark, files, line_end),
        create_scratch_dir(spark),
        _SMALL_ROW_GROUPS,
    )
    block_states = write_table(
        _find_header_and_continuation_blocks(blocks), create_scratch_dir(spark)
    )
    blocks_with_state = lookup(blocks, block_states, "block")
    single_block_records = (
        _pieces(blocks_with_state)
        .filter("begun_in IS NULL")
        .selectExpr("*", "false AS is_unclosed")
    )
    fragments = _pieces(blocks_with_state.filter("origin IS NOT NULL OR opens")).filter(
        "begun_in IS NOT NULL"
    )
    assembled_records = _assemble_records(
        write_table(fragments, create_scratch_dir(spark), _SMALL_ROW_GROUPS)
    )
    records = single_block_records.select(assembled_records.columns).union(
        assembled_records
    )
    return records.filter(r"NOT is_header AND btrim(record, ' \t') != ''").drop(
        "is_header"
    )


def _read_blocks(spark: SparkSession, files: Sequence[str], line_end: str) -> DataFrame:
    """Read files as blocks of lines, with flags describing each block's quote state transitions.

    ``opens`` means the block ends inside quotes if it starts outside them. ``stay`` means it ends
    inside quotes if it starts inside them. For a block that starts inside quotes, ``is_crossed``
    means no record ends within it.
    """
    paths = [filesystem.escape_glob(file) for file in files]
    lines = spark.read.text(paths, lineSep=line_end).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "binary(value) AS line",
    )
    quote_prefixed_text = """'"' || text"""
    group_lines = partial(_group_lines_into_blocks, line_end.encode())
    distribute_library(spark)
    return (
        lines.mapInArrow(
            group_lines, "file string, split long, number long, text binary"
        )
        .selectExpr("* EXCEPT (text)", "string(text) AS text")
        .selectExpr(
            "*",
            "monotonically_increasing_id() AS block",
            f"{ends_in_quotes('text')} AS opens",
            f"{ends_in_quotes(quote_prefixed_text)} AS stay",
            f"{quote_prefixed_text} RLIKE {literal(_ONE_PIECE)} AS is_crossed",
            r"text RLIKE r'[^\r\n]' AS is_filled",
        )
    )


def _group_lines_into_blocks(
    line_end: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_numbers = count()
    for batch in batches:
        lines = pc.binary_join_element_wise(batch["line"], b"", line_end)
        offset_buckets = pa.array(np.cumsum(pc.binary_length(lines)) // _BLOCK_BYTES)
        run_ends = (
            pc.run_end_encode(key).run_ends
            for key in (batch["file"], batch["split"], offset_buckets)
        )
        for start, stop in pairwise(np.unique(np.concatenate([[0], *run_ends]))):
            text = pc.binary_join(pa.ListArray.from_arrays([start, stop], lines), b"")
            block = batch.select(["file", "split"]).slice(start, 1)
            yield block.append_column("number", [next(block_numbers)]).append_column(
                "text", text
            )


def _find_header_and_continuation_blocks(blocks: DataFrame) -> DataFrame:
    """Find blocks that contain a header or continue a record started in block ``origin``.

    Each block preserves the quote state, toggles it, or resets it to a fixed value regardless of
    its initial state. The state at any position therefore follows from the last reset and the
    number of toggles since.
    """
    preceding_window = """OVER (PARTITION BY file ORDER BY split, number
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    is_flipped = f"count_if(opens AND NOT stay) {preceding_window} % 2 = 1"
    last_reset_state = f"last(if(opens = stay, opens != is_flipped, NULL), true) {preceding_window} IS TRUE"
    record_start_block = (
        f"last(if(is_inside AND is_crossed, NULL, block), true) {preceding_window}"
    )
    nonempty_block_count = f"count_if(is_filled) {over(['file'], ['split', 'number'])}"
    return (
        blocks.selectExpr("* EXCEPT (text)", f"{is_flipped} AS is_flipped")
        .selectExpr("*", f"({last_reset_state}) != is_flipped AS is_inside")
        .selectExpr(
            "block",
            f"if(is_inside, {record_start_block}, NULL) AS origin",
            f"is_filled AND {nonempty_block_count} = 1 AS has_header",
        )
        .filter("origin IS NOT NULL OR has_header")
    )


def _pieces(blocks: DataFrame) -> DataFrame:
    """Split blocks into complete records and record fragments.

    For a fragment, ``begun_in`` identifies the block where its record starts. Every block ends
    with a line separator, which is kept only if the block's last record is incomplete.
    """
    extract_expr = (
        f"""regexp_extract_all(nvl2(origin, '"', '') || text, {literal(_PIECE)}, 0)"""
    )
    return (
        blocks.selectExpr(
            "* EXCEPT (text)", f"posexplode({extract_expr}) AS (place, piece)"
        )
        .selectExpr(
            "*",
            "place = 0 AND origin IS NOT NULL AS continues",
            r"endswith(piece, '\n') OR endswith(piece, '\r') AS is_unfinished",
        )
        .selectExpr(
            "file",
            """struct(substring_index(file, '/', -1) AS file, split,
                      shiftleft(number, 32) + place AS row) AS seq""",
            "if(continues, substr(piece, 2), piece) AS record",
            "place = 0 AND has_header IS TRUE AS is_header",
            "is_unfinished",
            "CASE WHEN continues THEN origin WHEN is_unfinished THEN block END AS begun_in",
        )
    )


def _assemble_records(fragments: DataFrame) -> DataFrame:
    """Concatenate fragments into records, except for unclosed records, which may span a whole file."""
    is_unclosed = (
        f"bool_and(is_unfinished) OR sum(octet_length(record)) > {MAX_RECORD_BYTES}"
    )
    unclosed_flags = fragments.groupBy("begun_in").agg(
        *exprs(f"{is_unclosed} AS is_unclosed")
    )
    record_aggs = exprs(
        "min(seq) AS seq",
        "array_join(sort_array(collect_list(struct(seq, record))).record, '') AS record",
        "bool_or(is_header) AS is_header",
    )
    return (
        lookup(fragments, unclosed_flags, "begun_in")
        .groupBy(
            "file", "begun_in", "is_unclosed", *exprs("if(is_unclosed, seq, NULL)")
        )
        .agg(*record_aggs)
        .select("file", "seq", "record", "is_header", "is_unclosed")
    )
