"""Rating counts, means, top-N rankings and trends by movie, user, genre and year."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import summaries, totals
from halfstar.queries import sql_parts as sql
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import Tables

COUNT_AND_MEAN = "count(*) AS n, avg(rating) AS avg_rating"
RATED_AND_DATED = f"SELECT * FROM ({sql.RATED_ROWS}) WHERE rated_at IS NOT NULL"


def _movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return totals.movie_totals(tables.ratings, tables.movies)


def _yearly_movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return totals.yearly_movie_totals(tables.ratings, tables.movies)


def movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie with its title and mean rating, ranked by rating count."""
    return summaries.movie_stats(_movie_totals(spark, data_dir))


MOVIE_STATS_SQL = f"""
SELECT movie_id, title, {COUNT_AND_MEAN}, row_number() OVER (ORDER BY n DESC, movie_id) AS place
FROM ({sql.RATED_ROWS}) GROUP BY movie_id, title"""


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean per user."""
    return summaries.user_stats(
        totals.totals_by(Tables(spark, data_dir).ratings, "user_id")
    )


USER_STATS_SQL = (
    f"SELECT user_id, {COUNT_AND_MEAN} FROM ({sql.RATED_ROWS}) GROUP BY user_id"
)


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean per individual genre, ranked by descending count."""
    return summaries.genre_summary(_movie_totals(spark, data_dir))


GENRE_SUMMARY_SQL = f"""
SELECT genre, {COUNT_AND_MEAN}, (row_number() OVER (ORDER BY n DESC, genre))::INT AS place
FROM (SELECT rating, {sql.SINGLE_GENRES} AS genre FROM ({sql.RATED_ROWS})) GROUP BY genre"""


def user_genre_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean per user and main genre."""
    tables = Tables(spark, data_dir)
    return summaries.user_genre_means(
        totals.user_genre_totals(tables.ratings, tables.movies)
    )


USER_GENRE_MEANS_SQL = f"""
SELECT user_id, genre, {COUNT_AND_MEAN} FROM ({sql.RATED_BY_MAIN_GENRE}) GROUP BY user_id, genre"""


def release_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean per release year, along with the overall mean."""
    return summaries.release_year_stats(_movie_totals(spark, data_dir))


RELEASE_YEAR_STATS_SQL = f"""
WITH used AS (SELECT * FROM ({sql.RATED_ROWS}) WHERE movie_year IS NOT NULL)
SELECT movie_year, {COUNT_AND_MEAN}, (SELECT avg(rating) FROM used) AS overall_mean
FROM used GROUP BY movie_year"""


def review_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean by number of years between release and review."""
    return summaries.review_age_stats(_yearly_movie_totals(spark, data_dir))


REVIEW_AGE_STATS_SQL = f"""
SELECT n_years_release_review, {COUNT_AND_MEAN} FROM ({sql.RATED_ROWS})
WHERE n_years_release_review IS NOT NULL GROUP BY n_years_release_review"""


def peak_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release year with the most ratings, including ties."""
    return summaries.peak_release_year(_movie_totals(spark, data_dir))


PEAK_RELEASE_YEAR_SQL = f"""
SELECT movie_year, n FROM ({sql.top_counts(sql.RATED_ROWS, "movie_year", 1)})"""


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 users by rating count, including ties."""
    return summaries.top_users(
        totals.totals_by(Tables(spark, data_dir).ratings, "user_id")
    )


TOP_USERS_SQL = sql.top_counts(sql.RATED_ROWS, "user_id", 12)


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 titles by rating count, including ties."""
    return summaries.top_titles(_movie_totals(spark, data_dir))


TOP_TITLES_SQL = sql.top_counts(sql.RATED_ROWS, "title", 10)


def top_titles_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 titles released in 1995 by rating count, including ties."""
    return summaries.top_titles_of_year(_movie_totals(spark, data_dir))


TOP_TITLES_OF_YEAR_SQL = sql.top_counts(
    f"{sql.RATED_ROWS} AND movie_year = 1995", "title", 10
)


def top_title_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating per review year for the top 10 titles by rating count."""
    return summaries.top_title_trend(materialize(_yearly_movie_totals(spark, data_dir)))


TOP_TITLE_YEARLY_TREND_SQL = f"""
SELECT title, review_year, {COUNT_AND_MEAN} FROM ({RATED_AND_DATED})
WHERE title IN (SELECT title FROM ({sql.top_counts(RATED_AND_DATED, "title", 10)}))
GROUP BY title, review_year"""


def top_user_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating per review year for the top 10 users by rating count."""
    return summaries.top_user_trend(Tables(spark, data_dir).ratings)


TOP_USER_YEARLY_TREND_SQL = f"""
SELECT user_id, review_year, {COUNT_AND_MEAN} FROM ({RATED_AND_DATED})
WHERE user_id IN (SELECT user_id FROM ({sql.top_counts(RATED_AND_DATED, "user_id", 10)}))
GROUP BY user_id, review_year"""
