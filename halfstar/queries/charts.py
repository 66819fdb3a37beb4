"""Chart data for the rating history: histograms, box plots and the popularity trend line."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import charts
from halfstar.operators.totals import totals_by, user_genre_totals
from halfstar.queries import sql_parts as sql
from halfstar.queries.summaries import TOP_TITLES_OF_YEAR_SQL, TOP_USERS_SQL, top_users
from halfstar.sources.tables import Tables

USER_MEANS = (
    f"SELECT 'all' AS series, avg(rating) AS x FROM ({sql.RATED_ROWS}) GROUP BY user_id"
)
MOVIE_MEANS = f"SELECT 'all' AS series, avg(rating) AS x FROM ({sql.RATED_ROWS}) GROUP BY movie_id"
USER_GENRE_MEANS = f"""
SELECT genre AS series, avg(rating) AS x FROM ({sql.RATED_BY_MAIN_GENRE}) GROUP BY user_id, genre"""


def user_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 10-bin histogram of mean rating per user."""
    return charts.mean_histogram(
        totals_by(Tables(spark, data_dir).ratings, "user_id"), "n_users"
    )


USER_MEAN_HISTOGRAM_SQL = f"""
SELECT bin_index, bin_center, bin_width, n AS n_users FROM ({sql.histogram(USER_MEANS, 10)})"""


def movie_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 10-bin histogram of mean rating per movie."""
    return charts.mean_histogram(
        totals_by(Tables(spark, data_dir).ratings, "movie_id"), "n_movies"
    )


MOVIE_MEAN_HISTOGRAM_SQL = f"""
SELECT bin_index, bin_center, bin_width, n AS n_movies FROM ({sql.histogram(MOVIE_MEANS, 10)})"""


def user_genre_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of mean rating per user for each main genre."""
    tables = Tables(spark, data_dir)
    return charts.user_genre_histograms(
        user_genre_totals(tables.ratings, tables.movies)
    )


USER_GENRE_HISTOGRAMS_SQL = f"""
SELECT series AS genre, bin_index, bin_center, bin_width, n AS n_users
FROM ({sql.histogram(USER_GENRE_MEANS, 30)})"""


def user_genre_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of the 12 most active users' ratings in each main genre."""
    tables = Tables(spark, data_dir)
    return charts.user_genre_box_stats(
        tables.ratings, tables.movies, top_users(spark, data_dir)
    )


USER_GENRE_BOXES_SQL = sql.box_stats(
    f"{sql.RATED_BY_MAIN_GENRE} AND user_id IN (SELECT user_id FROM ({TOP_USERS_SQL}))",
    "user_id, genre",
)


def title_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for the 10 most-rated titles of 1995, ranked by median rating."""
    tables = Tables(spark, data_dir)
    return charts.title_box_stats(tables.ratings, tables.movies)


TOP_TITLE_RATINGS = (
    f"{sql.RATED_ROWS} AND title IN (SELECT title FROM ({TOP_TITLES_OF_YEAR_SQL}))"
)
TITLE_BOXES_SQL = f"""
SELECT title, (row_number() OVER (ORDER BY median, title))::INT AS place, * EXCLUDE (title)
FROM ({sql.box_stats(TOP_TITLE_RATINGS, "title")})"""


def popularity_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares fit of movie mean rating on rating count, with a 95% confidence band."""
    return charts.popularity_trend_line(
        totals_by(Tables(spark, data_dir).ratings, "movie_id")
    )


POPULARITY_TREND_LINE_SQL = f"""
WITH points AS (SELECT count(*) AS x, avg(rating) AS y FROM ({sql.RATED_ROWS}) GROUP BY movie_id),
fitted AS (
    SELECT *, regr_slope(y, x) OVER () AS slope, regr_intercept(y, x) OVER () AS intercept,
           avg(x) OVER () AS mean_x
    FROM points),
line AS (
    SELECT slope, intercept, mean_x, count(*) AS m, min(x) AS least_x, max(x) AS greatest_x,
           sum((x - mean_x) ** 2) AS sxx, sum((y - intercept - slope * x) ** 2) AS rss
    FROM fitted GROUP BY ALL HAVING m > 2 AND least_x < greatest_x)
SELECT point_no, least_x + (greatest_x - least_x) * (point_no - 1) / 79 AS n_ratings,
       intercept + slope * n_ratings AS fit,
       sqrt(rss / (m - 2)) * sqrt(1 / m + (n_ratings - mean_x) ** 2 / sxx) AS std_error,
       fit - 1.96 * std_error AS band_low, fit + 1.96 * std_error AS band_high
FROM (SELECT *, unnest(generate_series(1, 80))::INT AS point_no FROM line)"""
