"""Parsers for headerless text exports with unquoted, "::"-delimited fields.

    ratings:    user_id::movie_id::rating::rated_at
    catalogue:  movie_id::title::genres

Malformed lines never fail a job. Unparseable fields become null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.numbers import (
    MAX_STARS,
    MIN_STARS,
    parse_decimal,
    parse_integer,
)
from halfstar.sources.tables import RATING_COLUMNS

SEPARATOR = "::"
LINE_SCHEMA = "line string"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 text file or directory into a single `line` column."""
    return spark.read.schema(LINE_SCHEMA).text(str(path))


def parse_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line, adding `n_fields` and the four typed rating columns."""
    fields = F.col("fields")
    parsed_struct = F.struct(
        F.size(fields).alias("n_fields"),
        parse_integer(F.get(fields, 0)).alias("user_id"),
        parse_integer(F.get(fields, 1)).alias("movie_id"),
        parse_decimal(F.get(fields, 2)).alias("rating"),
        parse_integer(F.get(fields, 3)).alias("rated_at"),
    )
    # Use a generator to block predicate pushdown. With a plain projection, every pushed-down
    # filter would split and parse the line again.
    split_df = lines_df.withColumn("fields", F.split("line", SEPARATOR))
    return split_df.select(*lines_df.columns, F.inline(F.array(parsed_struct)))


def _is_valid_rating() -> Column:
    has_ids = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
    return (F.col("n_fields") == len(RATING_COLUMNS)) & has_ids


def parse_valid_ratings(lines_df: DataFrame) -> DataFrame:
    """Return ratings from lines with four fields and two valid IDs. Supports streaming input."""
    return (
        parse_rating_lines(lines_df).where(_is_valid_rating()).select(*RATING_COLUMNS)
    )


def parse_ratings_with_rejects(lines_df: DataFrame) -> DataFrame:
    """Parse every line into the rating columns, populating `line` only for rejected rows."""
    rejected_line = F.when(~_is_valid_rating(), F.col("line")).alias("line")
    return parse_rating_lines(lines_df).select(*RATING_COLUMNS, rejected_line)


def find_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that fail validation, with the first failed check in `problem`."""
    rating = F.col("rating")
    problem = (
        F.when(F.col("n_fields") != len(RATING_COLUMNS), "field_count")
        .when(~_is_valid_rating(), "bad_id")
        .when(rating.isNull(), "bad_rating")
        .when(F.col("rated_at").isNull(), "bad_time")
        .when(~rating.between(MIN_STARS, MAX_STARS), "off_scale")
        .when(rating == 0, "zero_rating")
    )
    audited_df = parse_rating_lines(lines_df).select(
        *lines_df.columns, problem.alias("problem")
    )
    return audited_df.where(F.col("problem").isNotNull())


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid ratings from a ratings file."""
    return parse_valid_ratings(read_lines(spark, path))


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Read a movie catalogue file, one row per line.

    Lines are split on the first two separators. A missing title or genres field is an empty string.
    """
    fields = F.split("line", SEPARATOR, 3)
    return read_lines(spark, path).select(
        parse_integer(F.get(fields, 0)).alias("movie_id"),
        F.coalesce(F.get(fields, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(fields, 2), F.lit("")).alias("genres"),
    )
