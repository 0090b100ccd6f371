"""A random forest trained on log pick time, since durations are right-skewed.

Each tree is bootstrapped from the full training set. MLlib fits training sets of up to ``get_max_task_rows`` rows.
Because it keeps several copies of every row in memory, larger sets use the equivalent trees in ``models.binned``.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartclock.models import NothingToLearnError
from cartclock.models.binned import OUTPUT, BinnedRows, BinnedTrees
from cartclock.models.encoding import (
    FEATURES_COLUMN,
    Encoder,
    get_fit_partition_count,
    repartition_deterministically,
)
from cartclock.models.trees import TreeParams
from cartclock.operators.cleaning import filter_positive_duration
from cartclock.operators.frames import repeat_rows
from cartclock.operators.ranking import with_global_rank
from cartclock.schema import DURATION, PREDICTED_SECONDS
from cartclock.session import run_concurrently, get_max_task_rows
from cartclock.sources import files, versions
from cartclock.sources.tables import create_small_df
from cartclock.workspace import materialize

log = logging.getLogger(__name__)

IMPORTANCE_SCHEMA = "feature string, importance double, place int"


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. ``feature_share`` is the fraction of features considered at each split."""

    trees: int = 300
    max_depth: int = 10
    feature_share: float = 1.0
    min_leaf_rows: int = 1
    groves: int = 8
    seed: int = 0


STUDY_FOREST = ForestSettings()
# Nearly as accurate as the study's forest, for jobs that fit several forests or score a stream.
LIGHT_FOREST = ForestSettings(trees=32, groves=4)


@dataclass(frozen=True)
class TrainingSet:
    """Materialized training examples, one per pick, that can be reused to fit several forests.

    Labels are mean-centered log durations, so a tree whose bootstrap sample happens to be empty
    predicts 0, which corresponds to the mean.
    """

    encoder: Encoder
    examples: DataFrame | BinnedRows
    rows: int
    zero_rows: int
    min_seconds: float
    max_seconds: float
    mean_log_seconds: float

    @classmethod
    def prepare(cls, picks: DataFrame, encoder: Encoder) -> "TrainingSet":
        """Build a training set from valid picks. Zero durations are excluded and counted."""
        duration = F.col(DURATION)
        positive_duration = F.when(duration > 0, duration)
        # A decimal sum is exact, so it doesn't depend on row order.
        log_sum = F.sum(F.log(positive_duration).cast("decimal(16,14)")).cast("double")
        aggregates = [
            F.count(positive_duration),
            F.count_if(duration <= 0),
            F.min(positive_duration),
            F.max(positive_duration),
            log_sum,
        ]
        row_count, zero_count, min_seconds, max_seconds, log_total = picks.agg(
            *aggregates
        ).first()
        log.info(
            "Training on %d picks; %d with a duration of zero are left out",
            row_count,
            zero_count,
        )
        if row_count == 0:
            raise NothingToLearnError("No training pick has a positive duration")

        encoded_df = encoder.add_codes(filter_positive_duration(picks))
        label = F.log(duration) - log_total / row_count
        build_examples = (
            BinnedRows.of
            if row_count > get_max_task_rows(picks.sparkSession)
            else _to_labeled_vectors
        )
        return cls(
            encoder,
            build_examples(encoded_df, encoder, label, row_count),
            row_count,
            zero_count,
            min_seconds,
            max_seconds,
            log_total / row_count,
        )


def _to_labeled_vectors(
    coded: DataFrame, encoder: Encoder, label: Column, rows: int
) -> DataFrame:
    # Number the duplicates to make every row distinct, so that heavily duplicated rows don't skew the partitions.
    counts_df = coded.groupBy(*encoder.numbers, *encoder.codes, DURATION).agg(
        F.count("*").alias("_copies")
    )
    numbered_df = repeat_rows(counts_df, F.col("_copies"), "_copy").drop("_copies")
    assembled_df = encoder.assemble(
        repartition_deterministically(
            numbered_df, get_fit_partition_count(rows, at_least=2)
        ),
        encoder.numbers,
    )
    return materialize(assembled_df.select(FEATURES_COLUMN, label.alias("label")))


@dataclass(frozen=True)
class Groves:
    """MLlib sub-forests that are fitted concurrently, since a single fit leaves the cluster idle between levels."""

    models: list[RandomForestRegressionModel]

    @classmethod
    def grow(cls, examples: DataFrame, settings: ForestSettings) -> "Groves":
        """Fit each sub-forest on all examples."""
        num_subforests = min(settings.groves, settings.trees)

        def fit_subforest(index: int) -> RandomForestRegressionModel:
            return RandomForestRegressor(
                numTrees=len(range(index, settings.trees, num_subforests)),
                maxDepth=settings.max_depth,
                featureSubsetStrategy=(
                    "all"
                    if settings.feature_share == 1
                    else str(float(settings.feature_share))
                ),
                minInstancesPerNode=settings.min_leaf_rows,
                cacheNodeIds=True,
                # MLlib adds the partition index to the seed, so the sub-forests' seeds must be far apart.
                seed=(settings.seed * num_subforests + index) << 32,
                featuresCol=FEATURES_COLUMN,
                predictionCol=f"_grove_{index}",
            ).fit(examples)

        return cls(
            run_concurrently(
                examples.sparkSession,
                (partial(fit_subforest, index) for index in range(num_subforests)),
            )
        )

    def __len__(self) -> int:
        return sum(model.getNumTrees for model in self.models)

    def add_output(self, rows: DataFrame, encoder: Encoder) -> DataFrame:
        """Add ``OUTPUT``, the mean of the trees' predictions."""
        scored_df = encoder.add_vector(rows)
        for model in self.models:
            scored_df = model.transform(scored_df)
        weighted_sum = sum(
            F.col(model.getPredictionCol()) * model.getNumTrees for model in self.models
        )
        return scored_df.withColumn(OUTPUT, weighted_sum / len(self))

    def gains(self) -> np.ndarray:
        """Return each feature's share of a tree's error reduction, summed over the trees."""
        return sum(
            model.featureImportances.toArray() * model.getNumTrees
            for model in self.models
        )

    def save(self, spark: SparkSession, path: str) -> dict:
        """Write the sub-forests under a path that is being published, and return the metadata ``load`` needs."""
        run_concurrently(
            spark,
            (
                partial(model.save, f"{path}/grove-{index}")
                for index, model in enumerate(self.models)
            ),
        )
        return {"groves": len(self.models)}

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict) -> "Groves":
        """Load the sub-forests written by ``save``."""
        model_paths = [f"{path}/grove-{index}" for index in range(metadata["groves"])]
        return cls(
            run_concurrently(
                spark,
                (
                    partial(RandomForestRegressionModel.load, model_path)
                    for model_path in model_paths
                ),
            )
        )


@dataclass(frozen=True)
class Forest:
    """A fitted forest, with its feature encoder and the range and log mean of the training durations."""

    encoder: Encoder
    ensemble: Groves | BinnedTrees
    min_seconds: float
    max_seconds: float
    mean_log_seconds: float

    @classmethod
    def fit(
        cls, picks: DataFrame, encoder: Encoder, settings: ForestSettings = STUDY_FOREST
    ) -> "Forest":
        """Fit a forest to valid picks. Raises ``NothingToLearnError`` if none has a positive duration."""
        return cls.grow(TrainingSet.prepare(picks, encoder), settings)

    @classmethod
    def grow(cls, training_set: TrainingSet, settings: ForestSettings) -> "Forest":
        """Fit a forest to a prepared training set."""
        if isinstance(training_set.examples, BinnedRows):
            params = TreeParams(
                settings.max_depth,
                settings.feature_share,
                settings.min_leaf_rows,
                settings.seed,
            )
            ensemble = BinnedTrees.grow(training_set.examples, settings.trees, params)
        else:
            ensemble = Groves.grow(training_set.examples, settings)
        return cls(
            training_set.encoder,
            ensemble,
            training_set.min_seconds,
            training_set.max_seconds,
            training_set.mean_log_seconds,
        )

    @classmethod
    def grow_each_depth(
        cls, training_set: TrainingSet, settings: ForestSettings, depths: Sequence[int]
    ) -> list["Forest"]:
        """Fit one forest per depth. Binned trees are fitted only once, then pruned to each shallower depth."""
        if not isinstance(training_set.examples, BinnedRows):
            fit_tasks = (
                partial(cls.grow, training_set, replace(settings, max_depth=depth))
                for depth in depths
            )
            return run_concurrently(training_set.examples.sparkSession, fit_tasks)
        deepest_forest = cls.grow(
            training_set, replace(settings, max_depth=max(depths, default=0))
        )
        return [
            replace(deepest_forest, ensemble=deepest_forest.ensemble.up_to(depth))
            for depth in depths
        ]

    @property
    def trees(self) -> int:
        """The number of trees."""
        return len(self.ensemble)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``, the exponentiated log prediction, to a batch or streaming DataFrame."""
        log_seconds = self.mean_log_seconds + F.col(OUTPUT)
        # Clamp to the training range. A mean of training values can fall outside it only through rounding error.
        seconds = F.least(
            F.greatest(F.exp(log_seconds), F.lit(self.min_seconds)),
            F.lit(self.max_seconds),
        )
        return self.ensemble.add_output(rows, self.encoder).select(
            *rows.columns, seconds.alias(PREDICTED_SECONDS)
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's importance (its share of the forest's error reduction) and rank."""
        gains = self.ensemble.gains()
        normalized_gains = gains / gains.sum() if gains.any() else gains
        importances_df = create_small_df(
            spark,
            enumerate(normalized_gains.tolist()),
            "position bigint, importance double",
        )
        named_df = (
            self.encoder.feature_names(spark)
            .join(importances_df, "position")
            .drop("position")
        )
        return with_global_rank(named_df, [F.desc("importance"), "feature"])

    def save(self, spark: SparkSession, folder: str) -> None:
        """Publish the forest and its known categories as the folder's current model version."""
        duration_stats = [self.min_seconds, self.max_seconds, self.mean_log_seconds]
        with versions.publish(spark, folder) as path:
            metadata = {**self.ensemble.save(spark, path), "seen": duration_stats}
            self.encoder.save(spark, path)
            files.write_text(spark, f"{path}/forest.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Forest":
        """Load the folder's current model version."""
        path = versions.get_current_version_path(spark, folder)
        metadata = json.loads(files.read_text(spark, f"{path}/forest.json"))
        ensemble_cls = Groves if "groves" in metadata else BinnedTrees
        return cls(
            Encoder.load(spark, path),
            ensemble_cls.load(spark, path, metadata),
            *metadata["seen"],
        )
