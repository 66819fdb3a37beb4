"""DuckDB SQL fragments shared by the reference queries.

They use row-level logic and plain window functions, deliberately differing from the Spark
implementation that they validate.
"""

MAIN_GENRE_LIST = "['Drama', 'Comedy', 'Action', 'Thriller']"
RELEASE_YEAR = "try_cast(regexp_extract(right(title, 5), '[0-9]{4}') AS INT)"
REVIEW_DATE = """
    CASE WHEN rated_at BETWEEN epoch(DATE '0001-01-01') AND epoch(DATE '10000-01-01') - 1
         THEN CAST(make_timestamp(rated_at * 1000000) AS DATE) END"""
SINGLE_GENRES = (
    "unnest([g FOR g IN list_distinct(string_split(genres, '|')) IF g <> ''])"
)
WEIGHTED_PREDICTION = "mu + movie_bias + genre_bias + 0.25 * user_bias"
CUMULATIVE_PREDICTION = (
    "mu + movie_bias + user_bias + n_ratings_bias + movie_year_bias + genre_bias"
)
GENRE_BIASES = "drama_bias, comedy_bias, action_bias, thriller_bias, genre_bias"
BIAS_FEATURE_COLUMNS = f"movie_bias, user_bias, movie_year_bias, {GENRE_BIASES}"
USER_MEANS = """
    avg(rating) AS user_mean,
    avg(rating) FILTER (is_drama = 1) AS drama_mean,
    avg(rating) FILTER (is_comedy = 1) AS comedy_mean,
    avg(rating) FILTER (is_action = 1) AS action_mean,
    avg(rating) FILTER (is_thriller = 1) AS thriller_mean"""


def count_in_genres(name: str) -> str:
    """Return SQL that counts occurrences of the string expression `name` in `genres`."""
    return f"coalesce(len(string_split(genres, {name})) - 1, 0)"


def parse_integer(field: str) -> str:
    """Return SQL that parses a plain decimal integer string as BIGINT, or null if invalid."""
    return f"try_cast(regexp_extract({field}, '^ *(-?[0-9]+) *$', 1) AS BIGINT)"


def enriched_ratings(
    ratings_table: str = "ratings", movies_table: str = "movies"
) -> str:
    """Return SQL that left-joins ratings to movie metadata and adds the derived columns."""
    return f"""
    SELECT r.*, title, genres, {REVIEW_DATE} AS review_date,
           year(review_date)::INT AS review_year, {RELEASE_YEAR} AS movie_year,
           review_year - movie_year AS n_years_release_review
    FROM {ratings_table} r LEFT JOIN {movies_table} USING (movie_id)"""


GENRE_FLAGS = (
    ", ".join(
        f"({count_in_genres(repr(genre))} = 1)::INT AS is_{genre.lower()}"
        for genre in ("Drama", "Comedy", "Action", "Thriller")
    )
    + ", is_drama + is_comedy + is_action + is_thriller AS n_main_genres"
)

RATED_ROWS = f"SELECT * FROM ({enriched_ratings()}) WHERE rating IS NOT NULL"

RATED_BY_MAIN_GENRE = f"""
    SELECT * FROM (SELECT *, unnest({MAIN_GENRE_LIST}) AS genre FROM ({RATED_ROWS}))
    WHERE {count_in_genres("genre")} = 1"""


def usable_ratings(ratings_table: str = "ratings") -> str:
    """Return SQL for the enriched ratings that the bias model can use, with genre flags."""
    return f"""
    SELECT * FROM (SELECT *, {GENRE_FLAGS} FROM ({enriched_ratings(ratings_table)}))
    WHERE rating IS NOT NULL AND rated_at IS NOT NULL AND movie_year IS NOT NULL
      AND n_main_genres > 0"""


def features(
    table: str = "ratings", means_from: str = "ratings", mu_from: str = "ratings"
) -> str:
    """Return SQL that adds all bias features to the usable rows of `table`.

    Only users and movies found in `means_from` are included. Some biases may be null.
    """
    return f"""
    WITH fitted AS ({usable_ratings(means_from)}),
    by_movie AS (SELECT movie_id, count(*) AS n, avg(rating) AS movie_mean FROM fitted GROUP BY 1),
    by_year AS (SELECT movie_year, avg(rating) AS year_mean FROM fitted GROUP BY 1),
    by_user AS (SELECT user_id, {USER_MEANS} FROM fitted GROUP BY 1),
    line AS (
        SELECT regr_slope(movie_mean, n) AS slope, regr_intercept(movie_mean, n) AS intercept
        FROM by_movie HAVING count(DISTINCT n) > 1),
    scored AS (SELECT *, (SELECT avg(rating) FROM ({usable_ratings(mu_from)})) AS mu FROM ({usable_ratings(table)}))
    SELECT scored.*,
           drama_mean + comedy_mean + action_mean + thriller_mean IS NOT NULL AS has_all_genres,
           movie_mean - mu AS movie_bias,
           user_mean - mu AS user_bias,
           year_mean - mu AS movie_year_bias,
           (SELECT avg(movie_mean) FROM by_movie) - mu AS n_ratings_bias,
           (SELECT intercept FROM line) + n * (SELECT slope FROM line) AS y_hat_nratings,
           0 + is_drama * (drama_mean - mu) AS drama_bias,
           0 + is_comedy * (comedy_mean - mu) AS comedy_bias,
           0 + is_action * (action_mean - mu) AS action_bias,
           0 + is_thriller * (thriller_mean - mu) AS thriller_bias,
           (drama_bias + comedy_bias + action_bias + thriller_bias) / n_main_genres AS genre_bias
    FROM scored
    JOIN by_movie USING (movie_id) JOIN by_user USING (user_id) JOIN by_year USING (movie_year)"""


def complete_features(
    table: str = "ratings", means_from: str = "ratings", mu_from: str = "ratings"
) -> str:
    """Return the `features` query filtered to users who rated all four main genres."""
    return (
        f"SELECT * FROM ({features(table, means_from, mu_from)}) WHERE has_all_genres"
    )


def leaderboard(features_query: str) -> str:
    """Return SQL for the RMSE of the eight additive models on a query of complete features."""
    prediction_exprs = {
        "Average Rating": "mu",
        "Movie Bias Model": "mu + movie_bias",
        "User Bias Model": "mu + user_bias",
        "Number of Ratings Bias Model": "y_hat_nratings",
        "Movie Year Bias": "mu + movie_year_bias",
        "User Genre Bias": "mu + genre_bias",
        "Cumulative Bias Model": f"least(5, greatest(0, {CUMULATIVE_PREDICTION}))",
        "Movie, User, and Genre Bias Model": WEIGHTED_PREDICTION,
    }
    rmse_query = " UNION ALL ".join(
        f"""SELECT '{method}' AS method, {position} AS place, count(*) AS n_rows,
                   sqrt(avg((rating - ({prediction})) ** 2)) AS rmse FROM scored_rows"""
        for position, (method, prediction) in enumerate(
            prediction_exprs.items(), start=1
        )
    )
    return f"WITH scored_rows AS MATERIALIZED ({features_query}) {rmse_query}"


def marked_stratified_sample(table: str, seed: int) -> str:
    """Return SQL that adds `stratum_max` and a `picked` flag marking a 10% stratified sample."""
    return f"""
    WITH cuts AS (
        SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS cuts
        FROM {table}),
    with_tops AS (
        SELECT *, (SELECT if(len(cuts) > 1, cuts[2:], cuts) FROM cuts) AS tops FROM {table}),
    strata AS (
        SELECT * EXCLUDE (tops), list_min([t FOR t IN tops IF t >= rating]) AS stratum_max
        FROM with_tops)
    SELECT *,
           rating IS NOT NULL AND row_number() OVER (
               PARTITION BY stratum_max
               ORDER BY md5('{seed}:' || user_id || ':' || movie_id), rating, rated_at NULLS FIRST
           ) <= (count(*) OVER (PARTITION BY stratum_max) + 9) // 10 AS picked
    FROM strata"""


def top_counts(query: str, key: str, k: int) -> str:
    """Return SQL for the `k` most frequent keys with count `n` and rank `place`, including ties."""
    return f"""
    SELECT {key}, count(*) AS n, (rank() OVER (ORDER BY count(*) DESC))::INT AS place
    FROM ({query}) WHERE {key} IS NOT NULL GROUP BY {key} QUALIFY place <= {k}"""


def histogram(query: str, num_bins: int) -> str:
    """Return SQL for a histogram of `x` for each `series` in `query`."""
    return f"""
    WITH widths AS (
        SELECT *, coalesce(nullif(max(x) OVER s - min(x) OVER s, 0) / {num_bins - 1}, 0.1) AS bin_width
        FROM ({query}) WINDOW s AS (PARTITION BY series)),
    binned AS (SELECT *, ceil(x / bin_width - 0.5 - 1e-8)::BIGINT AS bin_index FROM widths),
    grid AS (
        SELECT series, bin_width,
               unnest(generate_series(min(binned.bin_index), max(binned.bin_index))) AS bin_index
        FROM binned GROUP BY series, bin_width)
    SELECT series, bin_index, bin_index * grid.bin_width AS bin_center, grid.bin_width,
           count(x) AS n
    FROM grid LEFT JOIN binned USING (series, bin_index)
    GROUP BY series, bin_index, grid.bin_width"""


def box_stats(query: str, group_keys: str) -> str:
    """Return SQL for box plot statistics of `rating` for each group in `query`."""
    return f"""
    WITH quartiles AS (
        SELECT {group_keys}, quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median,
               quantile_cont(rating, 0.75) AS q3
        FROM ({query}) GROUP BY ALL),
    placed AS (
        SELECT *, rating BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM ({query}) JOIN quartiles USING ({group_keys}))
    SELECT {group_keys}, count(*) AS n, q1, median, q3,
           min(rating) FILTER (inside) AS whisker_low, max(rating) FILTER (inside) AS whisker_high,
           count(*) FILTER (NOT inside) AS n_outliers
    FROM placed GROUP BY ALL"""


def pair_predictions(pairs_table: str) -> str:
    """Return SQL that adds the weighted model's biases and prediction to `pairs_table`.

    Biases default to zero for keys not seen in training.
    """
    return f"""
    WITH fitted AS ({usable_ratings()}),
    by_movie AS (SELECT movie_id, avg(rating) AS movie_mean FROM fitted GROUP BY 1),
    by_user AS (SELECT user_id, {USER_MEANS} FROM fitted GROUP BY 1),
    asked AS (
        SELECT *, {GENRE_FLAGS}, (SELECT avg(rating) FROM fitted) AS mu
        FROM {pairs_table} LEFT JOIN movies USING (movie_id))
    SELECT asked.*,
           coalesce(movie_mean - mu, 0) AS movie_bias,
           coalesce(user_mean - mu, 0) AS user_bias,
           (0 + is_drama * coalesce(drama_mean - mu, 0) + is_comedy * coalesce(comedy_mean - mu, 0)
            + is_action * coalesce(action_mean - mu, 0)
            + is_thriller * coalesce(thriller_mean - mu, 0)) / greatest(n_main_genres, 1)
               AS genre_bias,
           {WEIGHTED_PREDICTION} AS prediction
    FROM asked LEFT JOIN by_movie USING (movie_id) LEFT JOIN by_user USING (user_id)"""


def refitted_predictions(eval_table: str, train_table: str) -> str:
    """Return SQL that scores each evaluation row with a model trained on rows with the same `fit`.

    `train_table` must hold usable ratings. `eval_table` must include the genre flags and a
    `shrinkage` column.
    """
    genres = ("drama", "comedy", "action", "thriller")
    genre_sums = ", ".join(
        f"sum(is_{genre}) AS {genre}_n, sum(is_{genre} * (rating - mu)) AS {genre}_sum"
        for genre in genres
    )

    def bias_expr(prefix: str) -> str:
        return f"coalesce({prefix}_sum / nullif({prefix}_n + shrinkage, 0), 0)"

    return f"""
    WITH overall AS (SELECT fit, count(*) AS n_train, avg(rating) AS mu FROM {train_table} GROUP BY ALL),
    centred AS (SELECT * FROM {train_table} JOIN overall USING (fit)),
    by_movie AS (
        SELECT fit, movie_id, count(*) AS movie_n, sum(rating - mu) AS movie_sum
        FROM centred GROUP BY ALL),
    by_user AS (
        SELECT fit, user_id, count(*) AS user_n, sum(rating - mu) AS user_sum, {genre_sums}
        FROM centred GROUP BY ALL)
    SELECT *, {bias_expr("movie")} AS movie_bias, {bias_expr("user")} AS user_bias,
           ({" + ".join(f"is_{genre} * {bias_expr(genre)}" for genre in genres)})
               / greatest(n_main_genres, 1) AS genre_bias,
           {WEIGHTED_PREDICTION} AS prediction
    FROM {eval_table} LEFT JOIN overall USING (fit)
    LEFT JOIN by_movie USING (fit, movie_id) LEFT JOIN by_user USING (fit, user_id)"""
