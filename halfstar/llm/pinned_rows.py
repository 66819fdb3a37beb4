"""Join small per-row results back to large rows without shuffling the large side."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.sizing import fits_hash_join, shuffle_partitions
from halfstar.sources.scratch import scratch_path

# A row bucket (the `parcel` column) has up to 2 ** ROW_BUCKET_BITS consecutive rows from one task.
ROW_BUCKET_BITS = 13


def _row_bucket_id() -> Column:
    return F.shiftright("pin", ROW_BUCKET_BITS).alias("parcel")


def materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Materialize `df` as a `row` struct, a unique row ID (`pin`) and a row bucket ID (`parcel`).

    The table is bucketed by `parcel`. This needs no shuffle and writes at most one file per row
    bucket, yet Spark knows the partitioning on read. Bucketing requires a catalog table, so the
    catalog entry is dropped as soon as the table has been resolved.
    """
    spark = df.sparkSession
    table_name = f"halfstar_pinned_{uuid4().hex}"
    indexed = df.select(
        F.monotonically_increasing_id().alias("pin"), F.struct("*").alias("row")
    )
    writer = indexed.select("*", _row_bucket_id()).write.bucketBy(
        shuffle_partitions(spark), "parcel"
    )
    writer.saveAsTable(
        table_name, "parquet", path=scratch_path(spark, "pinned"), compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def join_annotations(indexed: DataFrame, annotations: DataFrame) -> DataFrame:
    """Attach to each row of `indexed` its matching `annotations` row as a `note` struct.

    `annotations` must be materialized and have exactly one row for every `pin`. Each row bucket's
    annotations are shuffled as a single array to the partition that holds its rows.
    """
    annotation = F.struct(*annotations.drop("pin").columns).alias("note")
    sorted_annotations = F.sort_array(F.collect_list(F.struct("pin", annotation)))
    grouped = annotations.groupBy(_row_bucket_id()).agg(
        sorted_annotations.note.alias("notes")
    )
    join_hint = "shuffle_hash" if fits_hash_join(annotations) else "merge"
    row_annotation = F.col("notes")[(F.col("pin") % (1 << ROW_BUCKET_BITS)).cast("int")]
    # Use explode: Catalyst could defer a plain projection and carry the whole array with every row.
    exploded = F.explode(F.array(row_annotation)).alias("note")
    return indexed.join(grouped.hint(join_hint), "parcel").select(
        "pin", "row", exploded
    )
