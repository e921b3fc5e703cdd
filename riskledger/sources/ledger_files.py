"""Read ledger CSV files written by this library or by external systems."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskledger.errors import InputError
from riskledger.operators.joins import lookup
from riskledger.session import run_concurrently, create_small_dataframe
from riskledger.sources import filesystem
from riskledger.sources.csv_files import CsvLayout, inspect_files, load_records
from riskledger.sources.schemas import EVENT_COLUMNS, LEDGER_COLUMNS
from riskledger.sources.tables import require_columns

logger = logging.getLogger(__name__)

# Maps legacy column names in older ledger files to their canonical names.
HEADER_ALIASES = {"diasDesdeIngreso": "dias_desde_ingreso", "Sucursal": "sucursal"}


def read_ledger_files(
    spark: SparkSession, paths: Sequence[str], quarantine: str | None = None
) -> DataFrame:
    """Union ledgers of any layout into one typed table, with each one's full path as ``archivo``.

    Each path is a file or a folder of part files. Columns are resolved by name, and a missing label
    or branch column is null. A ledger that is missing, partly corrupt or lacks required columns is
    skipped entirely, with a warning. ``load_records`` reports and quarantines malformed records.
    """
    listings = run_concurrently(spark, partial(filesystem.data_files, spark), paths)
    detected_layouts = inspect_files(
        spark, sorted({file for files in listings for file in files})
    )
    valid_layouts, file_ledger_pairs = {}, []
    for path, files in zip(paths, listings):
        try:
            part_layouts = _get_ledger_parts(
                path, {f: detected_layouts[f] for f in files if f in detected_layouts}
            )
        except InputError as error:
            logger.warning("Skipping a ledger. %s", error)
            continue
        valid_layouts |= part_layouts
        ledger_path = filesystem.qualify_path(spark, path)
        file_ledger_pairs += [(file, ledger_path) for file in part_layouts]
    if not valid_layouts:
        raise InputError(f"None of the {len(paths)} ledger files could be read")
    records_df = load_records(spark, valid_layouts, LEDGER_COLUMNS, quarantine)
    ledger_df = lookup(
        records_df,
        create_small_dataframe(spark, file_ledger_pairs, "file string, archivo string"),
        "file",
    )
    return ledger_df.select(*LEDGER_COLUMNS, "archivo")


def _get_ledger_parts(
    path: str, layouts: Mapping[str, CsvLayout | None]
) -> dict[str, CsvLayout]:
    if not layouts:
        raise InputError(f"{path} is missing or empty")
    part_layouts = {}
    for file, layout in layouts.items():
        if layout is None:
            raise InputError(f"{file} is damaged")
        header = tuple(HEADER_ALIASES.get(name, name) for name in layout.header)
        require_columns(file, header, EVENT_COLUMNS)
        part_layouts[file] = layout._replace(header=header)
    return part_layouts
