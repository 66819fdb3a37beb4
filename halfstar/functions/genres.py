"""Helpers for parsing a movie's pipe-delimited genres string, such as "Comedy|Drama"."""

import re
from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F

# Genres used as model features. Together they cover most ratings.
MAIN_GENRES = ("Drama", "Comedy", "Action", "Thriller")

# Prefixes of non-genre columns, which genre column names must not collide with.
_RESERVED_COLUMN_WORDS = frozenset(
    "genre genres is movie n rated rating review title user".split()
)
_MAX_SLUG_LENGTH = 30


def slug(genre: str) -> str:
    """Convert a genre to a slug for use in column names: "Sci-Fi" becomes "sci_fi".

    A checksum is appended if the name is not capitalised words joined by hyphens, or if it starts
    with a reserved word. This prevents column name collisions for arbitrary genre names.
    """
    words = re.findall("[a-z]+", genre.lower())
    if (
        words
        and genre == "-".join(map(str.title, words))
        and words[0] not in _RESERVED_COLUMN_WORDS
    ):
        return "_".join(words)
    return f"{'_'.join(words)[:_MAX_SLUG_LENGTH]}__{crc32(genre.encode()):08x}"


def flag_name(genre: str) -> str:
    """Return the name of the genre's 0/1 indicator column."""
    return f"is_{slug(genre)}"


def mention_count(text: Column, genre: str) -> Column:
    """Count case-sensitive substring occurrences of `genre` in `text`; 0 for null."""
    removed_bytes = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(genre)))
    return F.coalesce((removed_bytes / len(genre.encode())).cast("int"), F.lit(0))


def has_genre(text: Column, genre: str) -> Column:
    """Check that `genre` occurs exactly once: "Comedy" matches "Dark Comedy", not "Comedy|Comedy"."""
    return mention_count(text, genre) == 1


def matching_genres(text: Column, genres: Sequence[str]) -> Column:
    """Return an array of the `genres` that match `text` according to `has_genre`."""
    matches = F.array(*[F.when(has_genre(text, genre), genre) for genre in genres])
    return F.array_compact(matches.cast("array<string>"))


def single_genres(text: Column) -> Column:
    """Split on "|" into an array of distinct, non-empty genres, without normalising them."""
    return F.array_remove(F.array_distinct(F.split(text, r"\|")), "")
