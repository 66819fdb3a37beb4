"""Streaming file sources with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.tables import LINE_TABLES, SCHEMAS
from halfstar.sources.text import LINE_SCHEMA


def read_file_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the files arriving in `folder` as a stream of the table `name`.

    Line tables are read from text files into a `line` column. All other tables are read as Parquet.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if name in LINE_TABLES:
        return reader.schema(LINE_SCHEMA).text(str(folder))
    return reader.schema(SCHEMAS[name]).parquet(str(folder))
