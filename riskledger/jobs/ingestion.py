"""Ingest full CSV extracts or incremental deliveries of the four sources into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskledger.operators.joins import anti_join, union_all
from riskledger.operators.ordering import with_row_index_from_counter
from riskledger.session import run_concurrently, create_scratch_dir
from riskledger.sources import deliveries
from riskledger.sources.csv_files import read_csv_sources
from riskledger.sources.schemas import SOURCE_COLUMNS
from riskledger.sources.store import IncrementalTables, Store, Table
from riskledger.sources.tables import (
    COMPACT_PARQUET_OPTIONS,
    Sources,
    table_path,
    write_table,
)

_RECORD_KEY = {"id_archivo": "bigint", "record_no": "bigint"}
QUARANTINE_TABLES = {
    "rejected_records": Table(
        {**_RECORD_KEY, "nombre": "string", "reason": "string", "text": "string"}
    ),
    "files": Table(
        {
            "id_archivo": "bigint",
            "nombre": "string",
            "status": "string",
            "missing_columns": "string",
            "n_accepted": "bigint",
            "n_rejected": "bigint",
        }
    ),
}


def import_csv_sources(
    spark: SparkSession, csv_dir: str, data_dir: str, quarantine: str | None = None
) -> Sources:
    """Write the four CSV sources as new Parquet tables for use by stores, streams and queries.

    ``seq`` numbers each source's valid records from 1 in file order, regardless of how many tasks
    read the file. Nothing is written unless all four sources can be read.
    """

    def write_source(source: tuple[str, DataFrame]) -> DataFrame:
        name, df = source
        indexed_df = with_row_index_from_counter(
            df, ["seq.file", "seq.split"], "seq.row"
        )
        numbered_df = indexed_df.selectExpr("place + 1 AS seq", *SOURCE_COLUMNS[name])
        return write_table(
            numbered_df, table_path(data_dir, name), COMPACT_PARQUET_OPTIONS
        )

    sources = read_csv_sources(spark, csv_dir, quarantine)
    return Sources(*run_concurrently(spark, write_source, zip(SOURCE_COLUMNS, sources)))


class SourceStore(IncrementalTables[DataFrame]):
    """One typed table per source plus quarantine tables, loaded incrementally from deliveries.

    Loading is idempotent per delivery number, so the same directory can be reprocessed as files
    arrive. A file resent under a new number is loaded again.
    """

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        tables = {
            name: Table({**_RECORD_KEY, **cols})
            for name, cols in SOURCE_COLUMNS.items()
        }
        super().__init__(spark, store_dir, tables | QUARANTINE_TABLES)

    def apply_folder(self, delivery_dir: str) -> None:
        """Load unprocessed deliveries from ``<delivery_dir>/<id_archivo>/<nombre>``."""
        self.apply(
            deliveries.read_delivery_folder(
                self.store.spark, delivery_dir, seen=self.files()
            )
        )

    def sources(self) -> Sources:
        """Return the four source tables, with a ``seq`` that sorts by delivery, then by record."""
        seq_expr = f"struct({', '.join(_RECORD_KEY)}) AS seq"
        tables = SOURCE_COLUMNS.items()
        return Sources(
            *(
                self.store.read(name).selectExpr(seq_expr, *cols)
                for name, cols in tables
            )
        )

    def records(self) -> DataFrame:
        """Return the union of all accepted records, with nulls for columns a source lacks."""
        source_dfs = (
            self.store.read(name).selectExpr("*", f"'{name}.csv' AS nombre")
            for name in SOURCE_COLUMNS
        )
        return union_all(source_dfs).selectExpr(
            *_RECORD_KEY, "nombre", *deliveries.RECORD_COLUMNS
        )

    def files(self) -> DataFrame:
        """Return the validation status of every processed delivery."""
        return self.store.read("files")

    def rejected_files(self) -> DataFrame:
        return self.files().filter("status != 'ok'").drop("n_accepted", "n_rejected")

    def rejected_records(self) -> DataFrame:
        return self.store.read("rejected_records")

    def _changes(self, load: DataFrame) -> dict[str, DataFrame]:
        parsed_df = parse_new_deliveries(self.store, load)
        accepted = {
            name: deliveries.get_accepted_records(parsed_df, name)
            for name in SOURCE_COLUMNS
        }
        return accepted | build_quarantine_changes(parsed_df)


def parse_new_deliveries(store: Store, deliveries_df: DataFrame) -> DataFrame:
    """Parse and materialize deliveries not yet recorded in the store's ``QUARANTINE_TABLES``."""
    unprocessed_df = anti_join(deliveries_df, store.read("files"), "id_archivo")
    return write_table(
        deliveries.parse_deliveries(unprocessed_df), create_scratch_dir(store.spark)
    )


def build_quarantine_changes(parsed_df: DataFrame) -> dict[str, DataFrame]:
    return {
        "rejected_records": deliveries.rejected_records(parsed_df),
        "files": deliveries.summarize_file_statuses(parsed_df),
    }
