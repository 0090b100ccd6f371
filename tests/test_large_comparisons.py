"""Test that boosted trees and the neural network train on all rows of a large dataset without MLlib caching every row."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from cartclock.models import blocks, challengers, network
from cartclock.schema import DURATION, MEASURES, PREDICTED_SECONDS
from cartclock.session import TASK_ROWS_SETTING
from tests.samples import settings

TRAINING_BUDGET = challengers.TrainingBudget(boosting_rounds=2, network_iterations=15)


@pytest.fixture
def train(spark):
    picks = spark.range(3_000, numPartitions=2).selectExpr(
        *(f"double(id % 3) AS {name}" for name in MEASURES),
        "if(id % 2 = 0, 'A', NULL) AS box_type",
        f"if(id % 2 = 0, 30D, if(id % 3 = 0, 2.5D, 10D)) AS {DURATION}",
    )
    with settings(spark, {TASK_ROWS_SETTING: "1000"}):
        yield challengers.fit_input_scaler(picks)(picks)


def _compute_max_log_error(predictions):
    return predictions.agg(
        F.max(F.abs(F.log(F.col(PREDICTED_SECONDS) / F.col(DURATION))))
    ).first()[0]


def test_boosting_aggregates_training_set_into_weighted_rows(train, monkeypatch):
    fit_inputs, original_fit = [], GBTRegressor.fit
    monkeypatch.setattr(
        GBTRegressor,
        "fit",
        lambda regressor, df: fit_inputs.append(df) or original_fit(regressor, df),
    )
    assert (
        _compute_max_log_error(challengers.boosted_trees(train, TRAINING_BUDGET)(train))
        < 1e-9
    )
    assert fit_inputs[0].agg(F.count("*"), F.sum("rows")).first() == (6, 3_000)


def test_neural_network_trains_on_streamed_rows(train, monkeypatch):
    monkeypatch.setattr(
        MultilayerPerceptronClassifier,
        "fit",
        lambda *_: pytest.fail("all rows would be cached"),
    )
    assert (
        _compute_max_log_error(
            challengers.neural_network(train, TRAINING_BUDGET)(train)
        )
        < 0.2
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shape = network._NetworkShape(numbers=1, values=2, hidden=3, classes=4)
    columns = {
        "x": rng.random(50, np.float32),
        "code": np.arange(50) % 3,
        "label": np.arange(50) % 4,
    }
    packed_batches = list(blocks._pack_batches([pa.record_batch(columns)]))
    weights = rng.normal(size=shape.size)

    def compute_partition_sums(weights):
        return next(
            network._compute_partition_gradient(shape, weights, packed_batches)
        )["part"].to_numpy()

    numerical_gradient = [
        (
            compute_partition_sums(weights + step)[1]
            - compute_partition_sums(weights - step)[1]
        )
        / 0.02
        for step in 0.01 * np.eye(shape.size)
    ]
    np.testing.assert_allclose(
        compute_partition_sums(weights)[2:], numerical_gradient, atol=0.002
    )
