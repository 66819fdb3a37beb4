"""Streaming jobs that score with a fitted bias model, pinned when the job first starts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.metrics import squared_error
from halfstar.models.additive import predict_pairs
from halfstar.models.bias import BiasModel
from halfstar.models.features import RequestFeatures
from halfstar.operators.prepare import filter_rated
from halfstar.operators.upserts import KeyedTable
from halfstar.sources.store import PendingSnapshot, Snapshot
from halfstar.sources.tables import RATING_KEY_COLUMNS
from halfstar.streaming.job import StreamJob


class ScoringJob(StreamJob):
    """A streaming job pinned to one weighted additive model.

    On first start, the job copies the model and the catalogue's genres into its own tables.
    Restarts load that copy and ignore `model` and `movies`, so a user-movie pair always gets the
    same prediction. To use a newer model, start a job in a new directory. `model` may also be a
    factory function, which is called only on first start.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: BiasModel | Callable[[], BiasModel],
        movies: DataFrame,
    ) -> None:
        super().__init__(spark, folder)

        def save_model(pending: PendingSnapshot) -> None:
            features = RequestFeatures.of(model() if callable(model) else model, movies)
            features.model.save(pending)
            pending.write("movie_lookup", features.movie_lookup)

        snapshot = self.store.update(save_model, "model")
        self._features = RequestFeatures(
            BiasModel.load(snapshot), snapshot.read("movie_lookup")
        )


class RequestScorer(ScoringJob):
    """Scores each request and appends the result to the "predictions" table."""

    READS = "score_requests"

    def write_batch(self, batch_df: DataFrame, pending: PendingSnapshot) -> None:
        scored_df = predict_pairs(batch_df, self._features)
        pending.append(
            "predictions",
            scored_df.select("request_id", *RATING_KEY_COLUMNS, "prediction"),
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read("predictions")


class ErrorMonitor(ScoringJob):
    """Tracks RMSE per received date for the model and for a baseline that always predicts `mu`."""

    TABLE = KeyedTable(
        "daily_errors",
        ["received_date"],
        {"n": "sum", "squared_error": "sum", "baseline_squared_error": "sum"},
    )

    def write_batch(self, batch_df: DataFrame, pending: PendingSnapshot) -> None:
        rating = F.col("rating")
        errors_df = predict_pairs(filter_rated(batch_df), self._features).select(
            F.col("received_at").cast("date").alias("received_date"),
            F.lit(1).alias("n"),
            squared_error(rating, F.col("prediction")).alias("squared_error"),
            squared_error(rating, F.col("mu")).alias("baseline_squared_error"),
        )
        self.TABLE.upsert(pending, errors_df)

    def result(self, snapshot: Snapshot) -> DataFrame:
        n = F.col("n")
        return self.TABLE.read(snapshot).select(
            "received_date",
            n,
            F.sqrt(F.col("squared_error") / n).alias("rmse"),
            F.sqrt(F.col("baseline_squared_error") / n).alias("baseline_rmse"),
        )
