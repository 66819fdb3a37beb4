"""Random forest regression on the bias features.

MLlib trains forests whose bootstrap samples fit in memory. Larger forests are trained with the same
rules by `halfstar.models.levelwise`, which does not cache the samples. Both return an MLlib model.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from math import ceil, log2
from statistics import median
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.metrics import mse, rmse, squared_error
from halfstar.functions.numbers import double
from halfstar.models import levelwise
from halfstar.models.additive import weighted_prediction
from halfstar.models.binning import find_bin_thresholds, bin_features
from halfstar.models.descent import forest_prediction_column
from halfstar.models.error_curve import squared_error_sums
from halfstar.models.features import ALL_FEATURES, VARYING_FEATURES, feature_names
from halfstar.models.tree_export import as_mllib_model
from halfstar.operators.sampling import stratified_sample
from halfstar.sources.scratch import materialize, release_shuffles, scratch_scope
from halfstar.sources.store import PendingSnapshot, Snapshot

FOREST_SEED = 3

# Fractions of the training rows used for the pilot forests and the sampled final forest.
PILOT_FRACTION = 0.002
FINAL_FRACTION = 0.1

# Every task emits statistics for every active node, so it needs enough rows to amortize that cost.
# Task count and task size both scale with the square root of the row count, up to the maximum size.
# Below that limit the task count is a power of two, which divides evenly across most machines.
MIN_ROWS_PER_TASK = 8_000
MAX_ROWS_PER_TASK = 1_000_000

# A hash bucket is skewed if it exceeds the median bucket size by this fraction of a task's rows.
HASH_BUCKETS = 4096
CROWDING_SHARE = 0.1

# MLlib caches several values per row and tree. This many (row, tree) pairs take about 1 GB.
MAX_CACHED_DRAWS = 50_000_000


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Each tree uses a bootstrap sample, regardless of the data size."""

    features: tuple[str, ...] = VARYING_FEATURES
    n_trees: int = 50
    max_depth: int = 10
    max_bins: int = 64
    min_leaf_ratings: int = 5
    seed: int = FOREST_SEED

    @property
    def features_per_split(self) -> int:
        """One third of the feature count, the usual default for regression."""
        return max(len(self.features) // 3, 1)

    def for_genres(self, genres: Sequence[str]) -> "ForestSettings":
        """Return these settings with the default genre features replaced by those of `genres`."""
        names = feature_names(genres)
        if names == ALL_FEATURES:
            return self
        excluded = set(feature_names(())) - set(self.features)
        return replace(
            self, features=tuple(name for name in names if name not in excluded)
        )


FINAL = ForestSettings()
PILOT = ForestSettings(features=ALL_FEATURES, n_trees=300)


def training_sample(
    features: DataFrame, fraction: float, rating_counts: DataFrame | None = None
) -> DataFrame:
    """Return a stratified sample of a feature table. Its biases are still based on all rows."""
    return stratified_sample(features, fraction, FOREST_SEED, rating_counts).drop(
        "stratum_max"
    )


def assemble_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Assemble the named columns, in order, into a `features` vector column."""
    return VectorAssembler(inputCols=list(names), outputCol="features").transform(df)


class TrainingRows(NamedTuple):
    """Deterministically partitioned and sorted training rows, with their count and minimum rating.

    Bootstrap samples are drawn by row position. The layout depends only on the row values, so any
    input order or session gives the same forest, and a retried task draws the same samples.
    """

    rows: DataFrame
    n_rows: int
    lowest: float | None

    @classmethod
    def of(cls, df: DataFrame) -> "TrainingRows":
        """Count the rows per hash bucket, then repartition them in a single shuffle.

        A heavily duplicated row shows up as a skewed bucket. Duplicates are counted only in those
        buckets, and are distributed round-robin across tasks to avoid partition skew.
        """
        columns, count = df.columns, F.col("count")
        bucket = F.pmod(F.xxhash64(*columns), HASH_BUCKETS)
        bucket_stats = df.groupBy(bucket).agg(F.count("*"), F.min("rating")).collect()
        if not bucket_stats:
            return cls(df, 0, None)
        buckets, sizes, min_ratings = zip(*bucket_stats)
        n_rows = sum(sizes)
        n_balanced_tasks = 2 ** max(round(log2(n_rows / MIN_ROWS_PER_TASK) / 2), 0)
        n_tasks = max(n_balanced_tasks, ceil(n_rows / MAX_ROWS_PER_TASK))

        median_size = median([*sizes, *[0] * (HASH_BUCKETS - len(sizes))])
        skew_threshold = median_size + CROWDING_SHARE * n_rows / n_tasks
        skewed = [key for key, size in zip(buckets, sizes) if size > skew_threshold]
        if not skewed:
            partitioned = df.repartitionById(n_tasks, F.pmod(F.hash(*columns), n_tasks))
            return cls(
                partitioned.sortWithinPartitions(*columns), n_rows, min(min_ratings)
            )

        skewed_counts = df.where(bucket.isin(skewed)).groupBy(columns).count()
        counted = (
            df.where(~bucket.isin(skewed))
            .withColumn("count", F.lit(1))
            .union(skewed_counts)
        )
        salts = F.sequence(F.lit(0), F.least(count, F.lit(n_tasks)) - 1)
        task_id = F.pmod(F.hash(*columns) + F.col("turn"), n_tasks).cast("int")
        partitioned = counted.withColumn("turn", F.explode(salts)).repartitionById(
            n_tasks, task_id
        )
        copies = F.explode(F.sequence(F.col("turn"), count - 1, F.lit(n_tasks)))
        expanded = partitioned.sortWithinPartitions(*columns).withColumn("copy", copies)
        return cls(expanded.select(columns), n_rows, min(min_ratings))


@dataclass(frozen=True)
class Forest:
    """A fitted forest and its feature names. `model` is None if there were no training rows.

    The trees predict the offset from `lowest`, the minimum training rating. A tree whose bootstrap
    sample happens to be empty predicts 0, so its prediction also stays within the rating range.
    """

    features: tuple[str, ...]
    n_trees: int
    n_train: int
    lowest: float | None
    model: RandomForestRegressionModel | None
    saved_in: str | None = field(default=None, compare=False)

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        settings: ForestSettings = FINAL,
        when_binned: Callable[[], object] = lambda: None,
    ) -> "Forest":
        """Train a forest to predict `rating` on all rows of `features`, used as given.

        The input is read several times, so materialize it first if it is expensive to compute.
        A large forest is trained on a smaller, binned copy. `when_binned` is called once that copy
        is materialized, after which `features` is no longer read.
        """
        labelled = features.select("rating", *settings.features)
        rows, n_train, lowest = TrainingRows.of(labelled)
        if _should_fit_levelwise(n_train, settings):
            model = _fit_levelwise(labelled, lowest, settings, when_binned)
        else:
            model = _fit_with_mllib(rows, lowest, settings) if n_train else None
        return cls(settings.features, settings.n_trees, n_train, lowest, model)

    def save(self, snapshot: PendingSnapshot) -> "Forest":
        """Save the model and its feature names, and return the forest with the path recorded."""
        snapshot.notes["forest"] = {
            "features": self.features,
            "n_trees": self.n_trees,
            "n_train": self.n_train,
            "lowest": self.lowest,
        }
        if not self.model:
            return self
        self.model.save(snapshot.new_folder("forest"))
        return replace(self, saved_in=snapshot.folder("forest"))

    @classmethod
    def load(cls, snapshot: Snapshot) -> "Forest":
        """Load a forest written by `save`."""
        metadata = snapshot.notes["forest"]
        path = snapshot.folder("forest") if metadata["n_train"] else None
        fields = {
            "lowest": 0.0,
            **metadata,
            "features": tuple(metadata["features"]),
            "saved_in": path,
        }
        return cls(**fields, model=path and RandomForestRegressionModel.load(path))

    def predict(self, features: DataFrame) -> DataFrame:
        """Add a `prediction` column, the mean over all trees. Features are matched by name."""
        if not self.model:
            return features.withColumn("prediction", double(None))
        if self.saved_in:
            mean = forest_prediction_column(
                features.sparkSession, self.model, self.saved_in, self.features
            )
            return features.withColumn("prediction", mean + self.lowest)
        scored = self.model.transform(assemble_features(features, self.features)).drop(
            "features"
        )
        return scored.withColumn("prediction", F.col("prediction") + self.lowest)

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the squared error reduction, or all 0 without splits."""
        scores = (
            self.model.featureImportances.toArray()
            if self.model
            else [0] * len(self.features)
        )
        return {name: float(score) for name, score in zip(self.features, scores)}

    def importance_table(
        self, spark: SparkSession, also: Sequence[str] = ()
    ) -> DataFrame:
        """Return `feature`, `n_train`, `importance` and `place`, by descending importance.

        Features in `also` that the forest was not trained on are listed with importance 0.
        """
        scores = dict.fromkeys(also, 0.0) | self.importances()
        ranked = sorted(scores.items(), key=lambda item: (-item[1], item[0]))
        rows = [
            F.struct(
                F.lit(name).alias("feature"),
                F.lit(self.n_train).cast("bigint").alias("n_train"),
                F.lit(score).alias("importance"),
                F.lit(rank).alias("place"),
            )
            for rank, (name, score) in enumerate(ranked, start=1)
        ]
        return spark.tvf.inline(F.array(*rows))

    def summary(self, held_out: DataFrame) -> DataFrame:
        """Return one row with the forest's size, held-out error and explained variance."""
        return self.summary_of_predictions(self.predict(held_out))

    def summary_of_predictions(self, scored: DataFrame) -> DataFrame:
        """Compute `summary` for rows already scored by `predict`."""
        return prediction_errors(scored).select(
            F.lit(self.n_trees).alias("n_trees"),
            F.lit(len(self.features)).alias("n_features"),
            F.lit(self.n_train).cast("bigint").alias("n_train"),
            "n_rows",
            "rating_variance",
            "additive_mse",
            "mse",
            (1 - F.try_divide("mse", "rating_variance")).alias("variance_explained"),
        )

    def leakage_check(
        self, clean_df: DataFrame, leaked_df: DataFrame, row_id: str
    ) -> DataFrame:
        """Return one row comparing RMSE on the same rows with and without target leakage.

        `clean_df` has features computed from the training set, and `leaked_df` from the evaluated
        rows themselves. `row_id` names a column that is unique in both feature tables.
        """
        clean = self.predict(clean_df).select(
            row_id, "rating", F.col("prediction").alias("train")
        )
        leaked = self.predict(leaked_df).select(
            row_id, F.col("prediction").alias("self")
        )
        errors = [
            rmse(F.col("rating"), F.col(source)).alias(f"rmse_{source}_stats")
            for source in ("train", "self")
        ]
        return clean.join(leaked, row_id).agg(F.count("*").alias("n_rows"), *errors)

    def error_curve(self, held_out: DataFrame) -> DataFrame:
        """Return the held-out `mse` of the first `n_trees` trees, alongside the `mu` baseline."""
        tree_counts = held_out.sparkSession.range(1, self.n_trees + 1, numPartitions=1)
        sums = tree_counts.select(
            F.col("id").cast("int").alias("n_trees"),
            F.lit(0).alias("n_rows"),
            F.lit(0.0).alias("baseline"),
            F.lit(0.0).alias("error"),
        )
        if self.model:
            rating = F.col("rating")
            extra_cols = {
                "label": rating - self.lowest,
                "baseline": squared_error(rating, F.col("mu")),
            }
            features = F.struct(*[F.col(name).cast("double") for name in self.features])
            labelled = held_out.withColumns({**extra_cols, "features": features})
            sums = sums.unionByName(
                squared_error_sums(self.model, labelled, self.saved_in)
            )
        return sums.groupBy("n_trees").agg(
            F.lit(self.n_train).cast("bigint").alias("n_train"),
            F.sum("n_rows").alias("n_rows"),
            F.try_divide(F.sum("baseline"), F.sum("n_rows")).alias("baseline_mse"),
            F.try_divide(F.sum("error"), F.sum("n_rows")).alias("mse"),
        )


def _build_regressor(settings: ForestSettings) -> RandomForestRegressor:
    return RandomForestRegressor(
        numTrees=settings.n_trees,
        featureSubsetStrategy=str(settings.features_per_split),
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_leaf_ratings,
        bootstrap=True,
        cacheNodeIds=True,
        seed=settings.seed,
    )


def _fit_with_mllib(
    df: DataFrame, lowest: float, settings: ForestSettings
) -> RandomForestRegressionModel:
    labelled = df.withColumn("label", F.col("rating") - lowest)
    return _build_regressor(settings).fit(
        assemble_features(labelled, settings.features)
    )


def _should_fit_levelwise(n_rows: int, settings: ForestSettings) -> bool:
    is_supported = (
        settings.max_depth <= levelwise.MAX_DEPTH
        and settings.max_bins <= levelwise.MAX_BINS
    )
    return is_supported and n_rows * settings.n_trees > MAX_CACHED_DRAWS


def _fit_levelwise(
    df: DataFrame,
    lowest: float,
    settings: ForestSettings,
    when_binned: Callable[[], object],
) -> RandomForestRegressionModel:
    thresholds = find_bin_thresholds(df, settings.features, settings.max_bins)
    release_shuffles(df.sparkSession)
    with scratch_scope(df.sparkSession):
        binned = materialize(bin_features(df, settings.features, thresholds))
        when_binned()
        trees = levelwise.grow_trees(
            TrainingRows.of(binned).rows,
            thresholds,
            lowest,
            n_trees=settings.n_trees,
            max_depth=settings.max_depth,
            n_draws=settings.features_per_split,
            min_leaf=settings.min_leaf_ratings,
            seed=settings.seed,
        )
    return as_mllib_model(
        df.sparkSession, trees, thresholds, _build_regressor(settings)
    )


def prediction_errors(scored: DataFrame) -> DataFrame:
    """Return one row with the MSE of `prediction`, the weighted model and the `mu` baseline."""
    rating = F.col("rating")
    return scored.agg(
        F.count("*").alias("n_rows"),
        F.var_pop(rating).alias("rating_variance"),
        mse(rating, F.col("mu")).alias("baseline_mse"),
        mse(rating, weighted_prediction()).alias("additive_mse"),
        mse(rating, F.col("prediction")).alias("mse"),
    )
