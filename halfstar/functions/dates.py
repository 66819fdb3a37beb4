"""Column expressions for rating dates and movie release years."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Unix epoch seconds for 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1 to 9999.

    Uses day arithmetic because casting a timestamp to a date depends on the session time zone.
    """
    days = F.floor(seconds / SECONDS_PER_DAY).try_cast("int")
    return F.when(
        seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
        F.date_from_unix_date(days),
    )


def review_year(seconds: Column) -> Column:
    """Extract the UTC calendar year from epoch seconds."""
    return F.year(epoch_to_date(seconds))


def title_year(title: Column) -> Column:
    """Extract the release year from a title, or null if there is none.

    Matches the first four consecutive ASCII digits in the last five characters only, so that
    "2049 Nights (1968)" yields 1968.
    """
    return F.regexp_substr(F.right(title, F.lit(5)), F.lit("[0-9]{4}")).cast("int")


def years_since_release(review_yr: Column, release_yr: Column) -> Column:
    """Return calendar years from release to review; negative if the review predates the release."""
    return review_yr - release_yr
