"""Tests for the column expressions, on edge cases that expose subtly wrong implementations."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from halfstar.functions.dates import (
    MIN_EPOCH_SECONDS,
    MAX_EPOCH_SECONDS,
    epoch_to_date,
    title_year,
)
from halfstar.functions.genres import (
    matching_genres,
    has_genre,
    mention_count,
    single_genres,
    slug,
)
from halfstar.functions.metrics import rmse
from halfstar.functions.numbers import (
    clamp,
    parse_decimal,
    parse_integer,
    round_to_step,
)
from tests.support import settings


@pytest.fixture
def check(spark):
    def assert_outputs(function, data_type: str, expected: dict) -> None:
        input_df = spark.tvf.explode(
            F.array(*[F.lit(value).cast(data_type) for value in expected])
        )
        assert (
            dict(input_df.select("col", function(F.col("col"))).collect()) == expected
        )

    return assert_outputs


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Anchorage"])
def test_dates_are_utc_in_any_session_time_zone(spark, check, zone):
    expected = {
        946684800: date(2000, 1, 1),
        946684799: date(1999, 12, 31),
        0: date(1970, 1, 1),
        -1: date(1969, 12, 31),
        None: None,
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        check(epoch_to_date, "bigint", expected)


def test_out_of_range_dates_are_null(check):
    in_range = {MIN_EPOCH_SECONDS: date(1, 1, 1), MAX_EPOCH_SECONDS: date(9999, 12, 31)}
    out_of_range = dict.fromkeys(
        [MIN_EPOCH_SECONDS - 1, MAX_EPOCH_SECONDS + 1, 2**63 - 1, -(2**63)]
    )
    check(epoch_to_date, "bigint", in_range | out_of_range)


def test_title_year_is_parsed_from_last_five_characters(check):
    expected = {
        "2001 Nights (1968)": 1968,
        "Serial 46138": 4613,
        "Range (1990-1994)": 1994,
        "1999": 1999,
        "Zero (0007)": 7,
        "Emoji 1995\N{CLAPPER BOARD}": 1995,
        "Space (1995) ": None,
        "\N{FULLWIDTH DIGIT ONE}" * 4: None,
        "199": None,
        "": None,
        None: None,
    }
    check(title_year, "string", expected)


def test_has_genre_requires_exactly_one_occurrence(check):
    expected_counts = {
        "Comedy|Drama": 1,
        "Dark Comedy": 1,
        "Comedy|Dark Comedy": 2,
        "comedy": 0,
        None: 0,
    }
    check(lambda text: mention_count(text, "Comedy"), "string", expected_counts)
    expected_flags = {text: n == 1 for text, n in expected_counts.items()}
    check(lambda text: has_genre(text, "Comedy"), "string", expected_flags)


def test_genre_names_are_not_treated_as_regex(check):
    check(
        lambda text: mention_count(text, "(no. 1)"),
        "string",
        {"(no. 1)": 1, "nox 1": 0},
    )
    assert slug("Sci-Fi") == "sci_fi"


def test_genre_slugs_are_unique_valid_column_names():
    genres = [
        "Sci-Fi",
        "Sci Fi",
        "sci-fi",
        "Sci_Fi",
        " Sci-Fi",
        "Movie",
        "a.`b`",
        "剧情",
        "😀",
        " ",
    ]
    slugs = set(map(slug, genres))
    assert len(slugs) == len(genres) and "movie" not in slugs
    assert all(name.isascii() and name.isidentifier() for name in slugs)


def test_genres_as_arrays(check):
    expected_genres = {"Drama||Drama| Drama|": ["Drama", " Drama"], "": [], None: None}
    check(single_genres, "string", expected_genres)
    expected_matches = {"War|Comedy-Drama": ["Drama", "Comedy"], "War": [], None: []}
    check(
        lambda text: matching_genres(text, ["Drama", "Comedy"]),
        "string",
        expected_matches,
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsing_accepts_only_plain_notation(spark, check, ansi):
    malformed = dict.fromkeys(
        ["", "NA", "NaN", "+1", "1e3", "3,5", "1 2", "\t1", "1\n", None]
    )
    integers = {
        " 007 ": 7,
        "-1": -1,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1.0": None,
    }
    decimals = {
        " 04.50 ": 4.5,
        "-1": -1.0,
        "3.": None,
        ".5": None,
        "4d": None,
        "Infinity": None,
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        check(parse_integer, "string", integers | malformed)
        check(parse_decimal, "string", decimals | malformed)


def test_clamp_preserves_null(check):
    check(clamp, "double", {-0.1: 0.0, 2.2: 2.2, 5.0: 5.0, 7.0: 5.0, None: None})


def test_ties_round_to_whole_star(check):
    expected = {
        3.25: 3.0,
        3.75: 4.0,
        3.26: 3.5,
        3.74: 3.5,
        -0.75: -1.0,
        5.3: 5.5,
        None: None,
    }
    check(round_to_step, "double", expected)


def test_rmse_for_constant_prediction_and_empty_input(spark):
    rmse_expr = rmse(F.col("id"), F.lit(1))
    assert spark.range(4).agg(rmse_expr).first()[0] == pytest.approx(1.5**0.5)
    assert spark.range(0).agg(rmse_expr).first()[0] is None
