"""Read tables as streams and run streaming queries on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskledger.errors import InputError
from riskledger.sources import filesystem
from riskledger.sources.schemas import TABLE_COLUMNS, to_ddl
from riskledger.sources.store import IncrementalTables
from riskledger.sources.tables import table_path


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema."""
    path = table_path(data_dir, name)
    if not filesystem.exists(spark, path):
        raise InputError(f"Cannot stream table {name}: {path} does not exist")
    reader = spark.readStream.schema(to_ddl(TABLE_COLUMNS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a folder or a glob, so pass a single file as a glob.
    single_file_glob = filesystem.join(data_dir, f"{{{name}}}.parquet")
    return reader.parquet(
        path if filesystem.is_folder(spark, path) else single_file_glob
    )


def build_stream_writer(
    stream_df: DataFrame, target: IncrementalTables[DataFrame]
) -> DataStreamWriter:
    """Build a writer that applies each micro-batch to ``target`` exactly once.

    Commits are tagged with the batch ID. A batch replayed after a restart was either fully
    committed, and is skipped, or left no visible data. The checkpoint is stored in the target's
    folder so that neither can outlive the other.
    """
    checkpoint_path = filesystem.join(target.store.folder, "_checkpoint")
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_path)
    return writer.foreachBatch(
        lambda batch, batch_id: target.apply(batch, f"batch-{batch_id}")
    )


def process_available(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
