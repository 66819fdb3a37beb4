"""Schemas and readers for the rating service's Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RATING_KEY_COLUMNS = ("user_id", "movie_id")
RATING_COLUMNS = (*RATING_KEY_COLUMNS, "rating", "rated_at")

LINE_TABLES = ("rating_lines", "movie_lines")

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "movies": "movie_id bigint, title string, genres string",
    "new_ratings": (
        "delivery_id bigint, user_id bigint, movie_id bigint, rating double, rated_at bigint, "
        "received_at timestamp_ntz"
    ),
    "score_requests": (
        "request_id bigint, user_id bigint, movie_id bigint, requested_at timestamp_ntz"
    ),
    "rating_lines": "line_no bigint, line string",
    "movie_lines": "line_no bigint, line string",
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at `path` using the schema of the table `name`."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class Tables:
    """A directory that stores each table as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    @property
    def ratings(self) -> DataFrame:
        """The rating history. It has no primary key; `rating` and `rated_at` are nullable."""
        return self.read("ratings")

    @property
    def movies(self) -> DataFrame:
        """The movie catalogue, one row per `movie_id`. Some rated movies may be missing."""
        return self.read("movies")

    @property
    def new_ratings(self) -> DataFrame:
        """Ratings delivered after the history was stored, one row per `delivery_id`."""
        return self.read("new_ratings")

    @property
    def score_requests(self) -> DataFrame:
        """User-movie pairs to score. `user_id` is null for anonymous visitors."""
        return self.read("score_requests")
