"""Reproducible samples and splits of the rating history."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import sampling, splits
from halfstar.queries import sql_parts as sql
from halfstar.sources.tables import Tables


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 10% sample stratified by rating quartile, with an exact size per stratum."""
    return sampling.stratified_sample(Tables(spark, data_dir).ratings)


STRATIFIED_SAMPLE_SQL = f"""
SELECT * EXCLUDE (picked) FROM ({sql.marked_stratified_sample("ratings", seed=1)}) WHERE picked"""


def sample_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings not in `stratified_sample`, for training when the sample is held out."""
    return sampling.sample_complement(Tables(spark, data_dir).ratings)


SAMPLE_COMPLEMENT_SQL = f"""
SELECT * FROM ratings EXCEPT ALL SELECT * EXCLUDE (stratum_max) FROM ({STRATIFIED_SAMPLE_SQL})"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 10% of the ratings for validation.

    Sampled rows stay in the training split if their user or movie would otherwise be missing from it.
    """
    return splits.holdout_split(Tables(spark, data_dir).ratings)


HOLDOUT_SPLIT_SQL = f"""
WITH marked AS MATERIALIZED ({sql.marked_stratified_sample("ratings", seed=1)})
SELECT * EXCLUDE (stratum_max),
       if(picked AND user_id IN (SELECT user_id FROM marked WHERE NOT picked)
                 AND movie_id IN (SELECT movie_id FROM marked WHERE NOT picked),
          'validation', 'train') AS split
FROM marked"""


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating to the train, test or validation split."""
    return splits.three_way_split(Tables(spark, data_dir).ratings)


THREE_WAY_SPLIT_SQL = f"""
WITH held AS MATERIALIZED (SELECT * EXCLUDE (picked) FROM ({HOLDOUT_SPLIT_SQL})),
remaining AS (SELECT * EXCLUDE (split) FROM held WHERE split = 'train')
SELECT * FROM held WHERE split = 'validation'
UNION ALL
SELECT * EXCLUDE (stratum_max, picked), if(picked, 'test', 'train')
FROM ({sql.marked_stratified_sample("remaining", seed=2)})"""


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's size, mean rating and count of rows with keys not seen in training."""
    return splits.audit_splits(three_way_split(spark, data_dir))


SPLIT_AUDIT_SQL = f"""
WITH assigned AS MATERIALIZED ({THREE_WAY_SPLIT_SQL}),
train AS (SELECT * FROM assigned WHERE split = 'train')
SELECT split, count(*) AS n_rows, count(*) / (SELECT count(*) FROM ratings) AS share,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS avg_rating,
       count(*) FILTER (user_id NOT IN (SELECT user_id FROM train)) AS n_unseen_user_rows,
       count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM train)) AS n_unseen_movie_rows
FROM assigned GROUP BY split"""
