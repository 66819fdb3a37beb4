"""Parquet reader for text corpora, and the text column helpers shared by all operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.sizing import repartition_if_small


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a table, such as "documents" or "pages", from `data_dir`."""
    return repartition_if_small(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def sanitize_text(column: str = "text") -> Column:
    """Return the text as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster `lower` when the text is pure ASCII."""
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def document_key(*columns: str) -> Column:
    """Build a composite key from `doc_id` and a hash of `columns`.

    The hash distinguishes documents with null or duplicate ids. The key is a struct so that joins
    on it are null-safe.
    """
    return F.struct("doc_id", F.xxhash64(*columns).alias("content"))
