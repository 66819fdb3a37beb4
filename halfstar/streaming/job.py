"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from halfstar.sources.store import PendingSnapshot, Store, Snapshot

STREAM_METADATA_KEY = "stream"

# Batch ID used to initialise a job's tables before any data has arrived.
INITIAL_BATCH_ID = -1


class StreamJob(ABC):
    """Applies each micro-batch of a stream to the tables in `folder` exactly once.

    Spark's checkpoint records the files in each batch and replays an incomplete batch after a
    restart. The store commits the batch ID atomically with the data and skips replayed batches.

    There is no watermark because late data is always accepted. State is kept in the tables, where
    other jobs can read it, rather than as unbounded streaming state.
    """

    # Name of the job's input table, as defined in `halfstar.sources.tables`.
    READS = "new_ratings"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.store = Store(spark, f"{folder}/tables")
        self._checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, pending: PendingSnapshot) -> None:
        """Write one micro-batch's changes to the pending snapshot."""

    @abstractmethod
    def result(self, snapshot: Snapshot) -> DataFrame:
        """Read the job's result from a snapshot of its tables."""

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to call while the stream runs."""
        return self.result(self.store.latest())

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering at `every` (e.g. "1 minute") or until caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream_df.writeStream.option("checkpointLocation", self._checkpoint)
        return writer.foreachBatch(self.commit_batch).trigger(**trigger).start()

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if self.store.latest().last_batch(STREAM_METADATA_KEY) is None:
            self.commit_batch(
                self.spark.createDataFrame([], stream_df.schema), INITIAL_BATCH_ID
            )
        return self.read()

    def commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch to the tables, skipping it if it is already committed."""
        last_id = self.store.latest().last_batch(STREAM_METADATA_KEY)
        last_id = INITIAL_BATCH_ID if last_id is None else last_id
        if batch_id not in (last_id, last_id + 1):
            raise RuntimeError(
                f"{self._checkpoint} is at batch {batch_id} but the tables are at {last_id}; "
                "they must be kept, moved and restored together"
            )
        self.store.update(
            partial(self.write_batch, batch_df), STREAM_METADATA_KEY, batch_id
        )
