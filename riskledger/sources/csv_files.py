"""CSV files with headers: the shared dialect, exports and readers for the four source tables."""

from __future__ import annotations

import csv
import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, from_csv, inline

from riskledger.errors import InputError, OutputError
from riskledger.functions.sql import exprs
from riskledger.functions.text import split_csv_fields, parse_csv_value, null_if_marker
from riskledger.operators.joins import union_all
from riskledger.session import run_concurrently, create_scratch_dir
from riskledger.sources import filesystem
from riskledger.sources.csv_ranges import ends_in_quotes, line_end_of, read_records
from riskledger.sources.schemas import SOURCE_COLUMNS, to_ddl
from riskledger.sources.tables import (
    COMPACT_PARQUET_OPTIONS,
    Sources,
    require_columns,
    write_table,
)

logger = logging.getLogger(__name__)

# Escape quotes by doubling rather than with a backslash, and preserve surrounding whitespace.
_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Capture the raw text of records with too few or too many fields in ``_uneven``.
_PARSE_OPTIONS = {**_DIALECT_OPTIONS, "columnNameOfCorruptRecord": "_uneven"}

# Cap file size: output may contain quoted line breaks, so each file is read back by a single task.
_RECORDS_PER_FILE = 4_000_000

_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Marker, staging and checksum entries that Spark writes alongside its part files.
_METADATA_FILE_PATTERNS = "_SUCCESS,_temporary,__magic*,.spark-staging-*,.*.crc"

# Spark reads a quoted empty string as null unless ``nullValue`` is set to something else.
_NULL_SENTINEL = "\0null\0"

# The path is a URI, so a plus sign is literal and must not be decoded as a space.
_FILE_PATH_EXPR = "url_decode(replace(file, '+', '%2B')) AS file"
_FILE_ORDER_EXPR = """struct(_metadata.file_name AS file, _metadata.file_block_start AS split,
                        monotonically_increasing_id() AS row)"""


class CsvLayout(NamedTuple):
    """A file's column names and, if it contains multiline records, its line separator."""

    header: tuple[str, ...]
    line_end: str | None


def write_csv(
    df: DataFrame, path: str, partition_col: str | None = None, compressed: bool = False
) -> None:
    """Write CSV part files with headers, overwriting any previous export at ``path``.

    Raise ``OutputError`` if the path contains anything other than Spark CSV output. If
    ``partition_col`` is set, partition by it and overwrite only the partitions being written. If
    ``compressed`` is set, write gzip files, which ``read_written_csv`` also supports.
    """
    output_pattern = f"{partition_col}=*" if partition_col else "part-*.csv*"
    if not filesystem.contains_only(
        df.sparkSession, path, f"{{{output_pattern},{_METADATA_FILE_PATTERNS}}}"
    ):
        raise OutputError(f"{path} holds something other than an earlier export")
    options = {
        **_DIALECT_OPTIONS,
        "lineSep": "\n",
        "maxRecordsPerFile": _RECORDS_PER_FILE,
    }
    writer = df.write.mode("overwrite").options(
        **options, **(_GZIP_OPTIONS if compressed else {})
    )
    if partition_col:
        writer = writer.partitionBy(partition_col).option(
            "partitionOverwriteMode", "dynamic"
        )
    writer.csv(path)


def read_written_csv(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read ``write_csv`` output losslessly, distinguishing empty strings from nulls."""
    read_options = {"lineSep": "\n", "multiLine": True, "nullValue": _NULL_SENTINEL}
    return spark.read.csv(
        path, to_ddl(columns), enforceSchema=False, **read_options, **_DIALECT_OPTIONS
    )


def inspect_files(
    spark: SparkSession, files: Sequence[str]
) -> dict[str, CsvLayout | None]:
    """Detect each non-empty file's layout in one parallel scan, mapping corrupt files to None.

    A corrupt file fails the whole scan, so the file list is bisected until that file is isolated.
    """
    if not files:
        return {}
    try:
        return _scan_layouts(spark, files)
    except (PySparkException, Py4JJavaError) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
    if len(files) == 1:
        return {files[0]: None}
    mid = len(files) // 2
    return inspect_files(spark, files[:mid]) | inspect_files(spark, files[mid:])


def load_records(
    spark: SparkSession,
    layouts: Mapping[str, CsvLayout],
    columns: Mapping[str, str],
    quarantine: str | None = None,
) -> DataFrame:
    """Return valid records with their ``file``, a ``seq`` sort key in file order, and ``columns``.

    Columns are matched by name. Null markers and columns missing from a file or short record become
    null. Records with extra fields, an invalid number or an unclosed quote are dropped with a
    warning. If ``quarantine`` is set, they are appended to that Parquet directory with their
    ``reason`` and ``text``.

    The CSV is parsed once and staged as Parquet on shared storage. Files with the same layout share
    a scan, and large files are split across tasks even if they contain quoted line breaks.
    """
    files_by_layout = defaultdict(list)
    for file, layout in layouts.items():
        files_by_layout[layout].append(file)
    parsed_df = union_all(
        _parse_files(spark, files, layout, columns)
        for layout, files in files_by_layout.items()
    )
    records_df = write_table(
        parsed_df, create_scratch_dir(spark), COMPACT_PARQUET_OPTIONS
    )
    rejected_df = records_df.filter("reason IS NOT NULL").selectExpr(
        _FILE_PATH_EXPR, "reason", "text"
    )
    reject_counts = (
        rejected_df.groupBy("reason").agg(*exprs("count(*)", "min(file)")).collect()
    )
    for reason, count, file in reject_counts:
        logger.warning(
            "Leaving out %d records for %s, first in %s", count, reason, file
        )
    if reject_counts and quarantine:
        rejected_df.write.parquet(quarantine, mode="append")
    return records_df.filter("reason IS NULL").selectExpr(
        _FILE_PATH_EXPR, "seq", *columns
    )


def read_csv_source(
    spark: SparkSession, folder: str, name: str, quarantine: str | None = None
) -> DataFrame:
    """Read ``<folder>/<name>.csv``, a file or directory of part files, using ``load_records``.

    Raise an error if a file is missing, corrupt or lacks a required column. Rejected records are
    written to ``<quarantine>/<name>``.
    """
    path = filesystem.join(folder, f"{name}.csv")
    layouts = inspect_files(spark, filesystem.data_files(spark, path))
    if not layouts:
        raise InputError(f"Cannot read {path}: it is missing or empty")
    for file, layout in layouts.items():
        if layout is None:
            raise InputError(f"Cannot read {file}: it is damaged")
        require_columns(file, layout.header, SOURCE_COLUMNS[name])
    quarantine_path = quarantine and filesystem.join(quarantine, name)
    return load_records(spark, layouts, SOURCE_COLUMNS[name], quarantine_path).drop(
        "file"
    )


def read_csv_sources(
    spark: SparkSession, folder: str, quarantine: str | None = None
) -> Sources:
    read_source = partial(read_csv_source, spark, folder, quarantine=quarantine)
    return Sources(*run_concurrently(spark, read_source, SOURCE_COLUMNS))


def _scan_layouts(spark: SparkSession, files: Sequence[str]) -> dict[str, CsvLayout]:
    """Detect each file's header and, for multiline files, its line separator.

    Every valid header contains ``id_cliente``, so other lines are blanked before aggregation.
    """
    lines_df = spark.read.text(
        [filesystem.escape_glob(file) for file in files]
    ).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS row",
        "value",
    )
    summaries = (
        lines_df.filter("value != ''")
        .groupBy(
            "file",
            "split",
            *exprs("if(contains(value, 'id_cliente'), value, '') AS header"),
        )
        .agg(
            *exprs("min(row) AS row", f"bool_or({ends_in_quotes('value')}) AS is_open")
        )
        .groupBy("file")
        .agg(
            *exprs(
                "min_by(header, struct(split, row)) AS header",
                "bool_or(is_open) AS is_open",
            )
        )
        .selectExpr(_FILE_PATH_EXPR, "header", "is_open")
        .collect()
    )
    multiline_files = [summary.file for summary in summaries if summary.is_open]
    line_ends = dict(
        zip(
            multiline_files,
            run_concurrently(spark, partial(line_end_of, spark), multiline_files),
        )
    )
    return {
        file: CsvLayout(tuple(next(csv.reader([header]))), line_ends.get(file))
        for file, header, _ in summaries
    }


def _parse_files(
    spark: SparkSession,
    files: Sequence[str],
    layout: CsvLayout,
    columns: Mapping[str, str],
) -> DataFrame:
    fields = [f"_{i}" for i in range(len(layout.header))]
    field_by_column = {
        name: (
            fields[layout.header.index(name)]
            if name in layout.header
            else "string(NULL)"
        )
        for name in columns
    }
    invalid_number_cases = " ".join(
        f"WHEN {name} IS NULL AND {null_if_marker(field_by_column[name])} IS NOT NULL THEN 'bad_{name}'"
        for name, data_type in columns.items()
        if data_type != "string"
    )
    has_extra_fields = f"size({split_csv_fields('_uneven')}) > {len(fields)}"
    text_expr = (
        f"coalesce(_uneven, to_csv(struct({', '.join(fields)}), map('escape', '\"')))"
    )
    value_exprs = (
        f"{parse_csv_value(field_by_column[name], data_type)} AS {name}"
        for name, data_type in columns.items()
    )
    reason_expr = f"""CASE WHEN is_unclosed THEN 'unclosed_quote' WHEN {has_extra_fields} THEN 'extra_fields'
                      {invalid_number_cases} END"""
    if layout.line_end:
        raw_df = _parse_record_fields(
            read_records(spark, files, layout.line_end), fields
        )
    else:
        raw_df = _read_single_line_fields(spark, files, fields)
    return (
        raw_df.selectExpr("*", *value_exprs)
        .selectExpr("*", f"{reason_expr} AS reason")
        .selectExpr(
            "file",
            "seq",
            *columns,
            "reason",
            f"if(reason IS NULL, NULL, {text_expr}) AS text",
        )
    )


def _read_single_line_fields(
    spark: SparkSession, files: Sequence[str], fields: list[str]
) -> DataFrame:
    paths = [filesystem.escape_glob(file) for file in files]
    return spark.read.csv(
        paths, _build_string_schema(fields), **_PARSE_OPTIONS
    ).selectExpr(
        "*",
        "_metadata.file_path AS file",
        f"{_FILE_ORDER_EXPR} AS seq",
        "false AS is_unclosed",
    )


def _parse_record_fields(records_df: DataFrame, fields: list[str]) -> DataFrame:
    parsed_col = from_csv(
        expr("if(is_unclosed, NULL, record)"),
        _build_string_schema(fields),
        _PARSE_OPTIONS,
    )
    return records_df.select("*", inline(array(parsed_col))).selectExpr(
        "* EXCEPT (_uneven, record)", "if(is_unclosed, record, _uneven) AS _uneven"
    )


def _build_string_schema(fields: list[str]) -> str:
    return to_ddl(dict.fromkeys([*fields, "_uneven"], "string"))
