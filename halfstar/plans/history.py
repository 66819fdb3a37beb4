"""Apply incremental loads to a stored rating history.

Loads are idempotent by `load_id`: rerunning one is a no-op, even if it is re-sent with different
rows. A load without an id is identified by its content, so two loads with identical rows are
applied only once. An interrupted job leaves the previous table unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.prepare import filter_rated
from halfstar.operators.upserts import KeyedTable
from halfstar.sources.files import resolve_load_id
from halfstar.sources.store import Store
from halfstar.sources.tables import RATING_KEY_COLUMNS


class RatingLog:
    """Append-only log of all loaded rating rows, including duplicates and nulls."""

    TABLE = "ratings"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._store = Store(spark, folder)

    def create(self, history: DataFrame, fingerprint: str | None = None) -> None:
        """Reinitialize the log from `history`, unless created with the same input `fingerprint`."""
        self._store.publish_table(self.TABLE, history, fingerprint)

    def append(self, load_df: DataFrame, load_id: str | None = None) -> None:
        """Append a load, matching columns by name. New columns are null for existing rows."""
        self._store.update(
            lambda draft: draft.append(self.TABLE, load_df),
            resolve_load_id(load_df, load_id),
        )

    def read(self) -> DataFrame:
        return self._store.latest().read(self.TABLE)


class CurrentRatings:
    """Deduplicated table holding the latest rating for each user and movie.

    Null timestamps sort as oldest. Timestamp ties prefer incremental rows over historical rows,
    then the highest `delivery_id`, then the highest rating. Rows with a null rating are ignored.
    """

    TABLE = KeyedTable(
        "current_ratings", RATING_KEY_COLUMNS, {"winner": "max", "in_history": "max"}
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._store = Store(spark, folder)

    def create(self, history: DataFrame, fingerprint: str | None = None) -> None:
        """Reinitialize the table from `history`, unless created with the same input `fingerprint`."""
        candidates = self._contenders(
            history.withColumn("delivery_id", F.lit(None).cast("bigint"))
        )
        self._store.publish(
            lambda draft: self.TABLE.upsert(draft, candidates), fingerprint
        )

    def merge(self, load_df: DataFrame, load_id: str | None = None) -> None:
        """Upsert a load, writing only the user-movie keys it contains."""
        candidates = self._contenders(load_df)
        resolved_load_id = resolve_load_id(load_df, load_id)
        self._store.update(
            lambda draft: self.TABLE.upsert(draft, candidates), resolved_load_id
        )

    def compact(self) -> None:
        """Compact all merged loads into the base table so that reads are a plain scan again."""
        self._store.update(self.TABLE.compact)

    def read(self) -> DataFrame:
        """Return the current ratings with an `outcome` of "inserted", "updated" or "kept"."""
        outcome = (
            F.when(~F.col("in_history"), "inserted")
            .when(F.col("winner.delivery_id").isNotNull(), "updated")
            .otherwise("kept")
        )
        latest_columns = ("winner.rating", "winner.rated_at", "winner.delivery_id")
        df = self.TABLE.read(self._store.latest())
        return df.select(*RATING_KEY_COLUMNS, *latest_columns, outcome.alias("outcome"))

    @staticmethod
    def _contenders(df: DataFrame) -> DataFrame:
        # Structs compare field by field with nulls first, so field order defines the precedence.
        return filter_rated(df).select(
            *RATING_KEY_COLUMNS,
            F.struct("rated_at", "delivery_id", "rating").alias("winner"),
            F.col("delivery_id").isNull().alias("in_history"),
        )
