"""Deliveries: many small CSV files from the four sources, each with its own header.

A delivery is a row with ``id_archivo``, ``nombre`` and the full file content as ``contenido``.
Spark's CSV reader applies one header to all files and cannot report which record it dropped or
why, so files are parsed and cast with column expressions instead.
"""

from __future__ import annotations

from collections import Counter
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from riskledger.errors import InputError
from riskledger.functions.sql import array_of, exprs
from riskledger.functions.text import (
    split_csv_fields,
    split_csv_records,
    null_if_marker,
    parse_number,
)
from riskledger.operators.joins import anti_join, lookup, union_all
from riskledger.session import create_small_dataframe
from riskledger.sources import filesystem
from riskledger.sources.schemas import DELIVERIES, SOURCE_COLUMNS, TABLE_COLUMNS, to_ddl

# Union of the columns of all four sources. A record populates only those of its own source.
RECORD_COLUMNS = {
    name: dtype
    for columns in SOURCE_COLUMNS.values()
    for name, dtype in columns.items()
}
ACCEPTED_CONDITION = "record_no IS NOT NULL AND reason IS NULL"

_NUMERIC_COLUMNS = {
    name: dtype for name, dtype in RECORD_COLUMNS.items() if dtype != "string"
}
_RECORDS_PER_CHUNK = 1_000
_FILE_COLUMNS = ("id_archivo", "nombre", "status", "missing_columns")


def read_delivery_folder(
    spark: SparkSession, folder: str, seen: DataFrame | None = None
) -> DataFrame:
    """Read deliveries laid out as ``<folder>/<id_archivo>/<nombre>``, one file per delivery ID.

    Invalid UTF-8 bytes become replacement characters, so one bad file does not fail the read.
    Folders whose delivery ID is in ``seen`` are neither listed nor opened.
    """
    if not filesystem.is_folder(spark, folder):
        raise InputError(f"Cannot read deliveries at {folder}: it is no folder")
    path_rows = [(path,) for path in filesystem.data_files(spark, folder)]
    folders_df = create_small_dataframe(spark, path_rows, "path string").selectExpr(
        "path", "try_cast(substring_index(path, '/', -1) AS bigint) AS id_archivo"
    )
    new_folders_df = (
        folders_df if seen is None else anti_join(folders_df, seen, "id_archivo")
    )
    paths = [filesystem.escape_glob(row.path) for row in new_folders_df.collect()]
    if not paths:
        return create_small_dataframe(spark, [], to_ddl(TABLE_COLUMNS[DELIVERIES]))
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    names_df = create_small_dataframe(
        spark,
        _parse_delivery_uris(files_df.inputFiles()),
        "id_archivo bigint, nombre string",
    )
    id_expr = "bigint(split_part(_metadata.file_path, '/', -2)) AS id_archivo"
    contents_df = files_df.selectExpr(
        id_expr, "make_valid_utf8(string(content)) AS contenido"
    )
    # The scan skips zero-byte files, but they must still be reported.
    empty_files_df = anti_join(names_df, contents_df, "id_archivo")
    return union_all([empty_files_df, lookup(contents_df, names_df, "id_archivo")])


def parse_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Parse each valid file into one row per record.

    Invalid files and files without records yield a single row with a null ``record_no``. Every row
    carries its file's ``status``. Record rows also have the raw ``text``, the typed columns and,
    if rejected, a ``reason``: 'extra_fields' or 'bad_<column>'.

    Files are split into records within their input partition. The records are then repartitioned
    in chunks for the more expensive field parsing, so one huge file does not cause task skew.
    """
    # Columns from other sources get index -1, which evaluates to null for every record.
    column_indexes_expr = (
        f"transform({array_of(RECORD_COLUMNS)}, name ->"
        " if(array_contains(required, name), int(array_position(header, name)), 0) - 1) AS places"
    )
    body_expr = "if(status = 'ok', slice(records, 2, size(records)), NULL)"
    aliases = (
        f"{name}_text" if name in _NUMERIC_COLUMNS else name for name in RECORD_COLUMNS
    )
    field_exprs = (
        f"{null_if_marker(f'get(fields, places[{i}])')} AS {name}"
        for i, name in enumerate(aliases)
    )
    numeric_exprs = (
        f"{parse_number(f'{name}_text', dtype)} AS {name}"
        for name, dtype in _NUMERIC_COLUMNS.items()
    )
    invalid_number_cases = " ".join(
        f"WHEN {name} IS NULL AND {name}_text IS NOT NULL THEN 'bad_{name}'"
        for name in _NUMERIC_COLUMNS
    )
    reason_expr = f"CASE WHEN size(fields) > n_columns THEN 'extra_fields' {invalid_number_cases} END AS reason"
    return (
        _validate_files(deliveries_df)
        .selectExpr(
            *_FILE_COLUMNS,
            column_indexes_expr,
            "size(header) AS n_columns",
            f"{body_expr} AS body",
        )
        .selectExpr("* EXCEPT (body)", "posexplode_outer(body) AS (i, text)")
        .repartition(*exprs("id_archivo", f"i div {_RECORDS_PER_CHUNK}"))
        .sortWithinPartitions("nombre", "id_archivo", "i")
        .selectExpr("*", f"{split_csv_fields('text')} AS fields")
        .selectExpr("*", *field_exprs)
        .selectExpr("*", *numeric_exprs)
        .selectExpr(
            *_FILE_COLUMNS, "i + 1L AS record_no", "text", reason_expr, *RECORD_COLUMNS
        )
    )


def summarize_file_statuses(parsed_df: DataFrame) -> DataFrame:
    """Return each file's status and, if it is 'ok', its accepted and rejected record counts."""
    return parsed_df.groupBy(*_FILE_COLUMNS).agg(
        *exprs(
            "if(status = 'ok', count(record_no) - count(reason), NULL) AS n_accepted",
            "if(status = 'ok', count(reason), NULL) AS n_rejected",
        )
    )


def get_accepted_records(parsed_df: DataFrame, source: str) -> DataFrame:
    accepted_df = parsed_df.filter(f"nombre = '{source}.csv' AND {ACCEPTED_CONDITION}")
    return accepted_df.selectExpr("id_archivo", "record_no", *SOURCE_COLUMNS[source])


def rejected_records(parsed_df: DataFrame) -> DataFrame:
    rejected_df = parsed_df.filter("reason IS NOT NULL")
    return rejected_df.selectExpr("id_archivo", "record_no", "nombre", "reason", "text")


def _validate_files(deliveries_df: DataFrame) -> DataFrame:
    required_column_cases = " ".join(
        f"WHEN '{source}.csv' THEN {array_of(sorted(columns))}"
        for source, columns in SOURCE_COLUMNS.items()
    )
    return (
        deliveries_df.selectExpr(
            "id_archivo",
            "nombre",
            f"CASE nombre {required_column_cases} END AS required",
            f"{split_csv_records('contenido')} AS records",
        )
        .selectExpr("*", f"{split_csv_fields('get(records, 0)')} AS header")
        .selectExpr(
            "*",
            "nullif(array_join(array_except(required, header), ','), '') AS missing_columns",
        )
        .selectExpr(
            "*",
            """CASE WHEN required IS NULL THEN 'unknown_name' WHEN header IS NULL THEN 'empty'
                    WHEN missing_columns IS NOT NULL THEN 'missing_columns'
                    ELSE 'ok' END AS status""",
        )
    )


def _parse_delivery_uris(uris: list[str]) -> list[tuple[int, str]]:
    """Extract the delivery ID and file name from each URI."""
    files = []
    for uri in uris:
        delivery_id, name = uri.split("/")[-2:]
        if not delivery_id.isdecimal():
            raise InputError(
                f"{uri} does not lie in a folder named by its delivery number"
            )
        files.append((int(delivery_id), unquote(name)))
    duplicate_ids = [
        delivery_id
        for delivery_id, count in Counter(n for n, _ in files).items()
        if count > 1
    ]
    if duplicate_ids:
        raise InputError(
            f"These delivery numbers hold more than one file: {sorted(duplicate_ids)}"
        )
    return files
