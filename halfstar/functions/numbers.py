"""Column expressions for parsing numbers and for clamping and rounding to the rating scale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating scale.
MIN_STARS = 0.0
MAX_STARS = 5.0
STAR_STEP = 0.5

# The only numeric formats accepted in the input text files.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def parse_integer(text: Column) -> Column:
    """Parse a plain 64-bit integer, ignoring surrounding spaces; null if invalid."""
    return _parse(text, INTEGER_PATTERN, "bigint")


def parse_decimal(text: Column) -> Column:
    """Parse a number such as "4" or "3.5", ignoring surrounding spaces; null if invalid."""
    return _parse(text, DECIMAL_PATTERN, "double")


def _parse(text: Column, pattern: str, data_type: str) -> Column:
    # Validate the format first: a cast alone would also accept "NaN", "+4", "1e3" and "4d".
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(pattern), trimmed.try_cast(data_type))


def double(value: float | None) -> Column:
    """Return a literal of type double, even when `value` is None."""
    return F.lit(value).cast("double")


def clamp(value: Column, low: float = MIN_STARS, high: float = MAX_STARS) -> Column:
    """Clamp `value` to [low, high]. Preserves nulls, unlike `least` and `greatest`."""
    return F.when(value >= high, high).when(value <= low, low).otherwise(value)


def round_to_step(value: Column, step: float = STAR_STEP) -> Column:
    """Round to the nearest multiple of `step`, with ties to even: 3.25 to 3 and 3.75 to 4."""
    return F.rint(value / step) * step
