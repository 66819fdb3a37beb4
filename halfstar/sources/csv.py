"""Lossless CSV reading and writing.

By default Spark trims values, escapes with backslashes and reads empty strings as null. Here
quotes are doubled per RFC 4180, null is an empty field, and an empty string is a pair of quotes.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files, each with a header."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a directory written by `write_csv`."""
    # An empty field is read as null regardless of `nullValue`. Use a random sentinel that matches
    # no real value so that quoted empty strings are not read as null too.
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.csv(path, nullValue=uuid4().hex, multiLine=True, mode="FAILFAST")
