"""Column expressions for a row's position within its partition."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_index_in_partition() -> Column:
    """Return the 0-based index in the partition (low 33 bits of `monotonically_increasing_id`)."""
    return F.monotonically_increasing_id() % (1 << 33)
