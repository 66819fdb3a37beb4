"""Replay archived tables in their original file format.

Raw lines and deliveries are archived as Parquet tables. Restoring them to files, row for row,
lets batch and streaming jobs reprocess an archive through the same code path as live input.
"""

from math import ceil

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from halfstar.functions.partitions import row_index_in_partition
from halfstar.sources.files import Folder, file_fingerprint
from halfstar.sources.store import PendingSnapshot, Store
from halfstar.sources.streams import read_file_stream
from halfstar.sources.tables import LINE_TABLES, Tables

REPLAY_BATCHES = 3
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def restore_files(
    tables: Tables, name: str, folder: str, min_files: int = 1, may_change: bool = True
) -> str:
    """Restore an archived table to files under `folder` and return their directory.

    Line tables are written as text and all others as Parquet. Repeated calls reuse the same files,
    so downstream jobs can resume. If the archive has changed, new files are written, or ValueError
    is raised when `may_change` is False.
    """
    fingerprint = file_fingerprint(tables.spark, tables.path(name))
    store = Store(tables.spark, f"{folder}/replayed_{name}")
    if (
        not may_change
        and store.latest().notes.get("inputs", fingerprint) != fingerprint
    ):
        raise ValueError(
            f"{folder} holds a replay of other {name}; choose a new folder"
        )

    def write_files(pending: PendingSnapshot) -> None:
        df = tables.read(name)
        rows_per_file = max(ceil(df.count() / min_files), 1)
        writer = (
            _text_writer(df, rows_per_file)
            if name in LINE_TABLES
            else df.write.format("parquet")
        )
        writer.option("maxRecordsPerFile", rows_per_file).save(
            pending.new_folder("files")
        )

    return store.publish(write_files, inputs=fingerprint).folder("files")


def _text_writer(lines_df: DataFrame, rows_per_file: int) -> DataFrameWriter:
    # Readers strip a file's leading byte order mark (BOM), so double it if the first line has one.
    row_in_file = row_index_in_partition() % rows_per_file
    needs_bom = (row_in_file == 0) & F.col("line").startswith(BYTE_ORDER_MARK)
    line = F.when(needs_bom, F.concat(F.lit(BYTE_ORDER_MARK), "line")).otherwise(
        F.col("line")
    )
    return lines_df.select(line).write.format("text")


def replay_stream(
    tables: Tables, name: str, folder: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay an archived table as a stream of approximately `num_batches` micro-batches."""
    spark = tables.spark
    # Reject a changed archive: the stream would treat its files as new and double-count their rows.
    path = restore_files(tables, name, folder, min_files=num_batches, may_change=False)
    files_per_batch = ceil(Folder(spark, path).count("part-*") / num_batches)
    return read_file_stream(spark, path, name, files_per_batch)
