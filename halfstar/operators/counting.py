"""Count rows as they are written, so that no extra job is needed to read them back."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class RowCounter:
    """Count the rows matching each named condition during the first write of `self.rows`.

    Write `self.rows` with no further shuffle, so that Spark counts each task once, even if retried.
    """

    def __init__(self, df: DataFrame, **conditions: Column) -> None:
        self._names = list(conditions)
        self._observation = Observation()
        count_exprs = [
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        self.rows = df.observe(self._observation, *count_exprs)

    def counts(self) -> dict[str, int]:
        """Return the counts by condition name. Blocks until the write finishes."""
        # If Spark determines the result is empty, it drops the observation and reports no metrics.
        if not self._observation._jo.getRow().size():
            return dict.fromkeys(self._names, 0)
        return self._observation.get
