"""Streaming jobs that ingest and aggregate incoming ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.dates import epoch_to_date
from halfstar.functions.genres import single_genres
from halfstar.operators.prepare import enrich, is_complete, filter_rated
from halfstar.operators.totals import mean_rating, totals_by, with_means
from halfstar.operators.upserts import KeyedTable
from halfstar.sources.files import content_fingerprint
from halfstar.sources.store import PendingSnapshot, Snapshot
from halfstar.sources.tables import RATING_KEY_COLUMNS, RATING_COLUMNS
from halfstar.sources.text import parse_valid_ratings
from halfstar.streaming.job import StreamJob


class RatingIngest(StreamJob):
    """Enriches new ratings, appending complete rows to "ratings" and the rest to "quarantine"."""

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame) -> None:
        super().__init__(spark, folder)
        self._movies = movies

    def write_batch(self, batch_df: DataFrame, pending: PendingSnapshot) -> None:
        enriched_df = enrich(
            batch_df.select("delivery_id", *RATING_COLUMNS), self._movies
        ).persist()
        try:
            pending.append("ratings", enriched_df.where(is_complete(enriched_df)))
            pending.append("quarantine", enriched_df.where(~is_complete(enriched_df)))
        finally:
            enriched_df.unpersist()

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read("ratings")


class LatestRatings(StreamJob):
    """Maintains the latest rating and the delivery count for each user-movie pair.

    Ratings are ordered by `rated_at`, with nulls as oldest. Ties go to the highest `delivery_id`.
    """

    TABLE = KeyedTable(
        "latest_ratings", RATING_KEY_COLUMNS, {"winner": "max", "n_deliveries": "sum"}
    )

    def write_batch(self, batch_df: DataFrame, pending: PendingSnapshot) -> None:
        record = F.struct("rated_at", "delivery_id", "rating")
        updates_df = filter_rated(batch_df).withColumns(
            {"winner": record, "n_deliveries": F.lit(1)}
        )
        self.TABLE.upsert(pending, updates_df)

    def result(self, snapshot: Snapshot) -> DataFrame:
        latest_cols = ("winner.rating", "winner.rated_at", "winner.delivery_id")
        return self.TABLE.read(snapshot).select(
            *RATING_KEY_COLUMNS, *latest_cols, "n_deliveries"
        )


class RatingDistribution(StreamJob):
    """Maintains the rating count per star value from raw rating lines."""

    READS = "rating_lines"
    TABLE = KeyedTable("rating_counts", ["rating"], {"n": "sum"})

    def write_batch(self, batch_df: DataFrame, pending: PendingSnapshot) -> None:
        self.TABLE.upsert(
            pending,
            filter_rated(parse_valid_ratings(batch_df)).withColumn("n", F.lit(1)),
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return self.TABLE.read(snapshot)


class MovieStats(StreamJob):
    """Maintains each movie's rating count and mean. `n_new` counts only the streamed ratings."""

    TABLE = KeyedTable(
        "movie_totals", ["movie_id"], {"n": "sum", "n_new": "sum", "total": "sum"}
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        history_id: str | None = None,
    ) -> None:
        """Backfill the totals from `history` on the first start only.

        Restarting with different totals raises ValueError, because the new rows may or may not
        have been streamed already. Restarting with the same `history_id`, such as a
        `file_fingerprint`, skips reading the history.
        """
        super().__init__(spark, folder)
        totals_df = totals_by(history, "movie_id").withColumn(
            "n_new", F.lit(0).cast("bigint")
        )

        def backfill_totals(pending: PendingSnapshot) -> None:
            self.TABLE.upsert(pending, totals_df)
            fingerprint = content_fingerprint(self.TABLE.read(pending))
            pending.notes.update(history=fingerprint, history_id=history_id)

        metadata = self.store.latest().notes
        if "history" not in metadata:
            self.store.update(backfill_totals, "history")
        elif history_id is None or history_id != metadata.get("history_id"):
            if metadata["history"] != content_fingerprint(totals_df):
                raise ValueError(
                    f"{folder} was started from another history; choose a new folder"
                )

    def write_batch(self, batch_df: DataFrame, pending: PendingSnapshot) -> None:
        self.TABLE.upsert(
            pending, totals_by(batch_df, "movie_id").withColumn("n_new", F.col("n"))
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        avg_rating = mean_rating().alias("avg_rating")
        return self.TABLE.read(snapshot).select("movie_id", "n", "n_new", avg_rating)


class GenreTrend(StreamJob):
    """Maintains the rating count and mean per individual genre and UTC review date."""

    TABLE = KeyedTable(
        "genre_days", ["genre", "review_date"], {"n": "sum", "total": "sum"}
    )

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame) -> None:
        super().__init__(spark, folder)
        self._genres = movies.select("movie_id", "genres")

    def write_batch(self, batch_df: DataFrame, pending: PendingSnapshot) -> None:
        review_date = epoch_to_date(F.col("rated_at")).alias("review_date")
        daily_df = totals_by(batch_df, "movie_id", review_date).where(
            F.col("review_date").isNotNull()
        )
        genre = F.explode(single_genres(F.col("genres")))
        self.TABLE.upsert(
            pending, daily_df.join(self._genres, "movie_id").withColumn("genre", genre)
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return with_means(self.TABLE.read(snapshot), *self.TABLE.key)
