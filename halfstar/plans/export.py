"""Export a result table as CSV and Parquet for downstream tools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.sources.csv import read_csv, write_csv
from halfstar.sources.store import PendingSnapshot, Store, Snapshot


def export_table(df: DataFrame, out_dir: str) -> Snapshot:
    """Atomically publish `df` in both formats, superseding any previous export.

    Consumers should read the "csv" and "parquet" entries of the result's `current_paths`. The
    library never deletes from `out_dir`, so previous exports remain in their own directories,
    which `superseded_paths` lists.
    """

    def write(draft: PendingSnapshot) -> None:
        # Write the CSV from the Parquet output so the rows are computed once and both copies match.
        write_csv(draft.write("parquet", df), draft.new_folder("csv"))

    return Store(df.sparkSession, out_dir).publish(write)


def read_export(snapshot: Snapshot) -> DataFrame:
    """Read the CSV and Parquet copies and union them with a `file_format` column."""
    parquet_df = snapshot.read("parquet")
    csv_df = read_csv(snapshot.spark, snapshot.folder("csv"), parquet_df.schema)
    csv_with_format = csv_df.select(F.lit("csv").alias("file_format"), "*")
    return csv_with_format.union(parquet_df.select(F.lit("parquet"), "*"))
