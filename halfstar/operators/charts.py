"""Compute the data for histograms, box plots and trend lines, for use with any plotting tool."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.genres import MAIN_GENRES
from halfstar.functions.metrics import least_squares_line
from halfstar.functions.numbers import (
    MAX_STARS,
    MIN_STARS,
    STAR_STEP,
    clamp,
    round_to_step,
)
from halfstar.operators import summaries
from halfstar.operators.joins import semi_join
from halfstar.operators.prepare import (
    join_movies,
    filter_rated,
    ratings_by_genre,
    with_release_year,
)
from halfstar.operators.ranking import with_row_number, preview
from halfstar.operators.totals import roll_up_totals, mean_rating, totals_by
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import RATING_KEY_COLUMNS

# Histograms: the bin width when all values are equal, and the tolerance that keeps a value on a
# bin edge in the lower bin despite floating-point error.
ZERO_RANGE_BIN_WIDTH = 0.1
BIN_EDGE_TOLERANCE = 1e-8

# Box plots: the maximum whisker length, as a multiple of the interquartile range (IQR).
WHISKER_IQR_FACTOR = 1.5

# Trend lines: the number of points drawn, and the z-score of a 95% confidence band.
LINE_POINTS = 80
CONFIDENCE_Z_SCORE = 1.96

# Scatter plots: the number of predictions shown.
PREVIEW_ROWS = 200


def histograms(df: DataFrame, series: Mapping[str, Column], bins: int) -> DataFrame:
    """Compute a histogram per named expression: `series`, `bin_index`, `bin_center`, `bin_width`, `n`.

    The bin width is the series' range divided by `bins - 1`. Bins are right-closed and centered on
    multiples of the width. Empty bins within the range are included. Nulls are ignored.
    """
    series_map = F.create_map(
        *[part for name, value in series.items() for part in (F.lit(name), value)]
    )
    exploded = F.explode(series_map.cast("map<string, double>")).alias(
        "series", "value"
    )
    values_df = df.select(exploded).dropna(subset="value")
    low, high = F.min("value"), F.max("value")
    width = F.when(high > low, (high - low) / (bins - 1)).otherwise(
        ZERO_RANGE_BIN_WIDTH
    )
    ranges_df = values_df.groupBy("series").agg(
        low.alias("low"), high.alias("high"), width.alias("bin_width")
    )

    def get_bin_index(name: str) -> Column:
        return F.ceil(F.col(name) / F.col("bin_width") - 0.5 - BIN_EDGE_TOLERANCE)

    def build_bin_rows(source_df: DataFrame, index: Column, n: int) -> DataFrame:
        return source_df.select(
            "series", index.alias("bin_index"), "bin_width", F.lit(n).alias("n")
        )

    # Safe to broadcast: `ranges_df` has one row per series, regardless of the data size.
    binned_df = build_bin_rows(
        values_df.join(F.broadcast(ranges_df), "series"), get_bin_index("value"), 1
    )
    zero_fill_df = build_bin_rows(
        ranges_df, F.explode(F.sequence(get_bin_index("low"), get_bin_index("high"))), 0
    )
    grouped_bins = binned_df.union(zero_fill_df).groupBy("series", "bin_index")
    counts_df = grouped_bins.agg(
        F.max("bin_width").alias("bin_width"), F.sum("n").alias("n")
    )
    center = (F.col("bin_index") * F.col("bin_width")).alias("bin_center")
    return counts_df.select("series", "bin_index", center, "bin_width", "n")


def mean_histogram(totals: DataFrame, count_column: str, bins: int = 10) -> DataFrame:
    """Compute the histogram of mean ratings from a user or movie totals table."""
    counts_df = histograms(totals, {"mean": mean_rating()}, bins)
    return counts_df.drop("series").withColumnRenamed("n", count_column)


def user_genre_histograms(
    user_genre_totals: DataFrame, genres: Sequence[str] = MAIN_GENRES, bins: int = 30
) -> DataFrame:
    """Compute a histogram of users' mean ratings per genre, each binned over its own range."""
    counts_df = histograms(
        user_genre_totals, {genre: mean_rating(genre) for genre in genres}, bins
    )
    return counts_df.withColumnsRenamed({"series": "genre", "n": "n_users"})


def box_statistics(rating_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts from the count `n` per keys and `rating`.

    Each group has one row per distinct rating value, regardless of the number of ratings.
    Quartiles are interpolated linearly. Whiskers end at the most extreme non-outlier ratings.
    """
    rating, n = F.col("rating"), F.col("n")
    window = Window.partitionBy(*keys)
    cumulative_df = rating_counts.withColumns(
        {"size": F.sum(n).over(window), "up_to": F.sum(n).over(window.orderBy(rating))}
    )

    def quantile(probability: float) -> Column:
        offset = (F.col("size") - 1) * probability
        lower = F.min(F.when(F.col("up_to") > F.floor(offset), rating)).over(window)
        upper = F.min(F.when(F.col("up_to") > F.ceil(offset), rating)).over(window)
        return lower + (offset - F.floor(offset)) * (upper - lower)

    quartiles = {"q1": quantile(0.25), "median": quantile(0.5), "q3": quantile(0.75)}
    max_whisker_length = (F.col("q3") - F.col("q1")) * WHISKER_IQR_FACTOR
    is_inlier = rating.between(
        F.col("q1") - max_whisker_length, F.col("q3") + max_whisker_length
    )
    return (
        cumulative_df.withColumns(quartiles)
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("n"),
            *[F.max(name).alias(name) for name in quartiles],
            F.min(F.when(is_inlier, rating)).alias("whisker_low"),
            F.max(F.when(is_inlier, rating)).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(n)).alias("n_outliers"),
        )
    )


def user_genre_box_stats(
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    genres: Sequence[str] = MAIN_GENRES,
) -> DataFrame:
    """Compute box plot statistics per genre for each user in `users`, such as the most active."""
    user_ratings = semi_join(
        ratings.select(*RATING_KEY_COLUMNS, "rating"), users, "user_id"
    )
    rating_counts = totals_by(
        ratings_by_genre(user_ratings, movies, genres), "user_id", "genre", "rating"
    )
    return box_statistics(rating_counts, ["user_id", "genre"])


def title_box_stats(
    ratings: DataFrame,
    movies: DataFrame,
    year: int | None = summaries.FEATURED_YEAR,
    k: int = summaries.TOP_TITLES,
    weight: Column | int = 1,
) -> DataFrame:
    """Compute box plot statistics for a release year's most-rated titles, ranked by ascending median.

    Each row of `ratings` counts as `weight` ratings. Only that year's rows are aggregated.
    """
    year_movies = with_release_year(movies).where(F.col("movie_year") == year)
    titles_df = materialize(year_movies.select("movie_id", "title"))
    year_ratings = join_movies(filter_rated(ratings), titles_df, "inner")
    rating_counts = materialize(
        year_ratings.groupBy("title", "rating").agg(F.sum(F.lit(weight)).alias("n"))
    )
    top_title_counts = semi_join(
        rating_counts, summaries.top_titles(rating_counts, k), "title"
    )
    stats_df = box_statistics(top_title_counts, ["title"])
    ranked_df = with_row_number(stats_df, ["median", "title"], "int")
    return ranked_df.select("title", "place", *stats_df.columns[1:])


def popularity_trend_line(
    movie_totals: DataFrame,
    n_points: int = LINE_POINTS,
    z_score: float = CONFIDENCE_Z_SCORE,
) -> DataFrame:
    """Fit a regression line of movies' mean rating on their rating count, with a confidence band.

    The result is empty unless there are at least three movies and two distinct counts.
    """
    x, y = F.col("n").cast("double"), mean_rating()
    regression_df = movie_totals.agg(
        *least_squares_line(y, x),
        F.count("*").alias("m"),
        F.min(x).alias("first"),
        F.max(x).alias("last"),
        F.avg(x).alias("centre"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
    )
    n_movies = F.col("m")
    slope = F.col("slope")
    sxx = F.col("sxx")
    grid_x = F.col("n_ratings")
    offset = (F.col("last") - F.col("first")) * (F.col("point_no") - 1) / (n_points - 1)
    grid_df = (
        regression_df.where((n_movies > 2) & slope.isNotNull())
        .withColumn("point_no", F.explode(F.sequence(F.lit(1), F.lit(n_points))))
        .withColumn("n_ratings", F.col("first") + offset)
    )
    fit = F.col("intercept") + slope * grid_x
    residual_variance = F.greatest(F.col("syy") - slope * slope * sxx, F.lit(0.0)) / (
        n_movies - 2
    )
    std_error = F.sqrt(
        residual_variance * (1 / n_movies + F.pow(grid_x - F.col("centre"), 2) / sxx)
    )
    return grid_df.select(
        "point_no",
        "n_ratings",
        fit.alias("fit"),
        std_error.alias("std_error"),
        (fit - z_score * std_error).alias("band_low"),
        (fit + z_score * std_error).alias("band_high"),
    )


def prediction_histogram(scored_df: DataFrame) -> DataFrame:
    """Count `prediction` values by nearest half star, including those outside the rating scale."""
    rounded_prediction = round_to_step(F.col("prediction")).alias("predicted_rating")
    return scored_df.groupBy(rounded_prediction).agg(F.count("*").alias("n"))


def star_histogram(scored_df: DataFrame) -> DataFrame:
    """Count the actual and predicted ratings nearest to each half star on the rating scale."""

    def build_entry(stars: Column, n_actual: int, n_predicted: int) -> Column:
        return F.struct(
            round_to_step(clamp(stars)).alias("stars"),
            F.lit(n_actual).alias("n_actual"),
            F.lit(n_predicted).alias("n_predicted"),
        )

    row_entries = F.array(
        build_entry(F.col("rating"), 1, 0), build_entry(F.col("prediction"), 0, 1)
    )
    steps_df = scored_df.sparkSession.range(
        int((MAX_STARS - MIN_STARS) / STAR_STEP) + 1
    )
    zero_fill_df = steps_df.select(
        F.inline(F.array(build_entry(MIN_STARS + F.col("id") * STAR_STEP, 0, 0)))
    )
    entries_df = scored_df.select(F.inline(row_entries)).union(zero_fill_df)
    return roll_up_totals(entries_df, "stars", columns=["n_actual", "n_predicted"])


def actual_vs_predicted(scored_df: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `n` scored rows ordered by user, movie and the other columns, with `place`."""
    return preview(scored_df, RATING_KEY_COLUMNS, n)
