"""Challenger regressors and anomaly detectors, for benchmarking the forest and the outlier flags.

Each model family is a function that fits on training picks and returns a scorer, which adds one column to a
DataFrame of picks: ``predicted_seconds`` for a regressor, ``score`` for a detector. Both kinds expect the
scaled columns added by ``fit_input_scaler``.
"""

import logging
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartclock.functions.numbers import band_number
from cartclock.models.binned import fit_bins
from cartclock.models.encoding import Encoder
from cartclock.models.forest import LIGHT_FOREST, Forest, ForestSettings
from cartclock.models.network import StreamedNetwork
from cartclock.models.outliers import OutlierSettings, detect
from cartclock.models.yardsticks import predict_by_medians
from cartclock.operators.correlation import co_moments
from cartclock.operators.distributions import BAND_EDGES, equal_bin_histogram
from cartclock.operators.features import PICK_FEATURES
from cartclock.operators.quantiles import exact_quantiles
from cartclock.schema import DURATION, MEASURES, PREDICTED_SECONDS
from cartclock.session import get_max_task_rows
from cartclock.workspace import materialize

log = logging.getLogger(__name__)

Scorer = Callable[[DataFrame], DataFrame]
Family = Callable[[DataFrame], Scorer]

_SMOOTH_COLUMNS = [f"smooth_{name}" for name in MEASURES]
_SEED = 0
_NETWORK_HIDDEN_AND_OUTPUT_SIZES = (8, len(BAND_EDGES))


@dataclass(frozen=True)
class TrainingBudget:
    """Training limits for the iterative regressors. By default, boosting uses as many trees as the forest."""

    forest: ForestSettings = LIGHT_FOREST
    boosting_rounds: int = LIGHT_FOREST.trees
    network_iterations: int = 100
    network_tolerance: float = 1e-4
    """The network stops early once its relative loss improvement falls below this value."""


def fit_input_scaler(train: DataFrame) -> Scorer:
    """Fit a scaler that adds each measure on a standardised log scale, which all non-tree models need."""
    measures = (F.coalesce(name, F.lit(0.0)) for name in MEASURES)
    log_measures = [F.signum(measure) * F.log1p(F.abs(measure)) for measure in measures]
    moments = train.agg(
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in log_measures)
    ).first()
    scaled = [
        (value - mean) / (stddev if stddev > 1e-9 else 1.0)
        for value, (mean, stddev) in zip(log_measures, moments)
    ]
    return lambda picks: picks.withColumns(dict(zip(_SMOOTH_COLUMNS, scaled)))


def _fit_vectorizer(train: DataFrame) -> Scorer:
    encoder = Encoder.fit(train, [*_SMOOTH_COLUMNS, "box_type"])
    return lambda picks: encoder.add_vector(picks).withColumn("label", F.log(DURATION))


def _make_log_target_scorer(model: Model, preprocess: Scorer) -> Scorer:
    return lambda picks: model.transform(preprocess(picks)).withColumn(
        PREDICTED_SECONDS, F.exp("prediction")
    )


def geometric_mean(train: DataFrame) -> Scorer:
    """Predict the geometric mean of the training durations for every pick."""
    mean_seconds = train.agg(F.exp(F.avg(F.log(DURATION)))).first()[0]
    return lambda picks: picks.withColumn(PREDICTED_SECONDS, F.lit(mean_seconds))


def group_medians(train: DataFrame) -> Scorer:
    """Predict the median duration for the pick's quantity and box type."""
    return lambda picks: predict_by_medians(train, picks, ["to_pick", "box_type"])


def ridge_regression(train: DataFrame) -> Scorer:
    """Fit a linear model. A small L2 penalty makes the solution unique despite collinear one-hot features."""
    vectorize = _fit_vectorizer(train)
    return _make_log_target_scorer(
        LinearRegression(regParam=1e-4, solver="normal").fit(vectorize(train)),
        vectorize,
    )


def random_forest(train: DataFrame, budget: TrainingBudget) -> Scorer:
    """Fit the pick-time random forest."""
    return Forest.fit(train, Encoder.fit(train, PICK_FEATURES), budget.forest).predict


def boosted_trees(train: DataFrame, budget: TrainingBudget) -> Scorer:
    """Fit shallow gradient-boosted trees.

    Trees can't distinguish rows that fall into the same bins. Above ``get_max_task_rows``, such rows are aggregated
    into their weighted mean. This preserves every split's gain and keeps the cost per pass from growing with row count.
    """
    vectorize = _fit_vectorizer(train)
    row_count = train.count()
    gbt = GBTRegressor(maxIter=budget.boosting_rounds, maxDepth=4, seed=_SEED)
    if row_count <= get_max_task_rows(train.sparkSession):
        return _make_log_target_scorer(gbt.fit(vectorize(train)), vectorize)
    bins = fit_bins(train, _SMOOTH_COLUMNS, row_count)
    geomean_duration = F.exp(F.avg(F.log(DURATION))).alias(DURATION)
    aggregated_df = (
        train.withColumns(bins)
        .groupBy(*_SMOOTH_COLUMNS, "box_type")
        .agg(geomean_duration, F.count("*").alias("rows"))
    )
    model = gbt.setWeightCol("rows").fit(materialize(vectorize(aggregated_df)))
    return _make_log_target_scorer(
        model, lambda picks: vectorize(picks.withColumns(bins))
    )


def neural_network(train: DataFrame, budget: TrainingBudget) -> Scorer:
    """Fit a multilayer perceptron with one hidden layer.

    MLlib's perceptron only supports classification, so it is trained on the duration band. The prediction
    weights each band's mean log duration by its probability.
    """
    band = band_number(F.col(DURATION), (*BAND_EDGES, math.inf)) - 1
    band_means = dict(train.groupBy(band).agg(F.avg(F.log(DURATION))).collect())
    fit_network = (
        _fit_streamed_network
        if train.count() > get_max_task_rows(train.sparkSession)
        else _fit_cached_network
    )
    add_probabilities, iterations = fit_network(train, band, budget)
    if iterations >= budget.network_iterations:
        log.warning(
            "The network was still improving after %d iterations",
            budget.network_iterations,
        )

    probabilities = {band_idx: F.col("chances")[band_idx] for band_idx in band_means}
    expected_log = sum(
        probabilities[band_idx] * mean for band_idx, mean in band_means.items()
    ) / sum(probabilities.values())
    return lambda picks: add_probabilities(picks).withColumn(
        PREDICTED_SECONDS, F.exp(expected_log)
    )


def _fit_cached_network(
    train: DataFrame, band: Column, budget: TrainingBudget
) -> tuple[Scorer, int]:
    vectorize = _fit_vectorizer(train)
    examples = vectorize(train).withColumn("label", band)
    layers = [len(examples.first().features), *_NETWORK_HIDDEN_AND_OUTPUT_SIZES]
    network = MultilayerPerceptronClassifier(
        layers=layers,
        maxIter=budget.network_iterations,
        tol=budget.network_tolerance,
        seed=_SEED,
    ).fit(examples)

    def add_probabilities(picks: DataFrame) -> DataFrame:
        return network.transform(vectorize(picks)).withColumn(
            "chances", vector_to_array("probability")
        )

    return add_probabilities, network.summary().totalIterations


def _fit_streamed_network(
    train: DataFrame, band: Column, budget: TrainingBudget
) -> tuple[Scorer, int]:
    examples = train.withColumn("label", band)
    encoder = Encoder.fit(train, [*_SMOOTH_COLUMNS, "box_type"])
    stopping_criteria = budget.network_iterations, budget.network_tolerance
    network = StreamedNetwork.fit(
        examples, encoder, _NETWORK_HIDDEN_AND_OUTPUT_SIZES, *stopping_criteria, _SEED
    )
    return network.add_chances, network.iterations


def cluster_based(train: DataFrame) -> Scorer:
    """Score by the cluster-based local outlier factor (CBLOF)."""
    model = detect(train, MEASURES, OutlierSettings(standardise=True)).model
    return lambda picks: model.flag(picks).drop("cluster", "outlier")


def mahalanobis(train: DataFrame) -> Scorer:
    """Score by the Mahalanobis distance from the training mean."""
    moments = {
        (row.column_a, row.column_b): row
        for row in co_moments(train, product(_SMOOTH_COLUMNS, repeat=2)).collect()
    }
    covariance = np.array(
        [
            [moments[a, b].products / moments[a, b].pair_count for b in _SMOOTH_COLUMNS]
            for a in _SMOOTH_COLUMNS
        ]
    )
    # Regularize the diagonal so that the matrix stays invertible if a measure is constant.
    whitening = np.linalg.inv(
        np.linalg.cholesky(covariance + 1e-6 * np.eye(len(_SMOOTH_COLUMNS)))
    )
    centred = [F.col(name) - moments[name, name].mean_a for name in _SMOOTH_COLUMNS]
    whitened = (
        sum(value * weight for value, weight in zip(centred, weights))
        for weights in whitening.tolist()
    )
    score = F.sqrt(sum(component**2 for component in whitened))
    return lambda picks: picks.withColumn("score", score)


def quantile_fences(train: DataFrame) -> Scorer:
    """Score by the largest absolute deviation of any measure from its median, scaled by its interdecile range."""
    measures_df = train.unpivot([], _SMOOTH_COLUMNS, "name", "value")
    quantiles = exact_quantiles(
        measures_df, ["name"], "value", {"low": 0.1, "median": 0.5, "high": 0.9}
    ).collect()
    score = F.greatest(
        *(
            F.abs(F.col(name) - median) / (high - low or 1.0)
            for name, low, median, high in quantiles
        )
    )
    return lambda picks: picks.withColumn("score", score)


def histogram_based(train: DataFrame, bins: int = 20) -> Scorer:
    """Score by the histogram-based outlier score (HBOS): log inverse bin frequency, summed over the measures."""
    histogram = (
        equal_bin_histogram(train, _SMOOTH_COLUMNS, bins).orderBy("bin").collect()
    )
    measure_scores = []
    for name in _SMOOTH_COLUMNS:
        measure_bins = [row for row in histogram if row.column_name == name]
        low = measure_bins[0].lower_edge
        high = measure_bins[-1].upper_edge
        counts = [row.value_count for row in measure_bins]
        # The underflow and overflow buckets hold values outside the training range.
        bucket = F.when(F.col(name) == high, bins).otherwise(
            F.width_bucket(name, F.lit(low), F.lit(high), bins)
        )
        measure_scores.append(
            F.log(
                (max(counts) + 1)
                / (F.get(F.lit([0, *counts, 0]), bucket.cast("int")) + 1)
            )
        )
    return lambda picks: picks.withColumn("score", sum(measure_scores))


def get_regressor_families(
    budget: TrainingBudget = TrainingBudget(),
) -> dict[str, Family]:
    """Return the regressor families, keyed by name."""
    return {
        "random_forest": partial(random_forest, budget=budget),
        "boosted_trees": partial(boosted_trees, budget=budget),
        "neural_network": partial(neural_network, budget=budget),
        "ridge_regression": ridge_regression,
        "group_medians": group_medians,
        "geometric_mean": geometric_mean,
    }


DETECTORS: Mapping[str, Family] = {
    "cluster_based": cluster_based,
    "mahalanobis": mahalanobis,
    "quantile_fences": quantile_fences,
    "histogram_based": histogram_based,
}
