"""Simple, interpretable baseline models of pick time that a forest must outperform to justify its cost."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartclock.models import NothingToLearnError
from cartclock.operators.correlation import co_moments
from cartclock.operators.quantiles import exact_quantiles, compute_quantile
from cartclock.operators.skew import join_lookup
from cartclock.schema import DURATION, PREDICTED_SECONDS
from cartclock.session import run_concurrently
from cartclock.workspace import materialize

# Terms are treated as linearly dependent if their correlation matrix has an eigenvalue below this threshold.
_DEPENDENCE_TOLERANCE = 1e-10


def predict_by_medians(
    train_df: DataFrame, test_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``predicted_seconds`` to ``test_df``: the median training duration of picks with the same keys.

    Falls back to the overall training median if a key is null or the key combination is unseen.
    """
    non_null_keys_df = train_df.dropna(subset=list(keys))
    overall_median, medians_df = run_concurrently(
        train_df.sparkSession,
        [
            lambda: compute_quantile(train_df, DURATION, 0.5),
            lambda: materialize(
                exact_quantiles(
                    non_null_keys_df, keys, DURATION, {PREDICTED_SECONDS: 0.5}
                )
            ),
        ],
    )
    prediction = F.coalesce(PREDICTED_SECONDS, F.lit(overall_median))
    return join_lookup(test_df, medians_df, keys).withColumn(
        PREDICTED_SECONDS, prediction
    )


@dataclass(frozen=True)
class LinearModel:
    """An unregularized ordinary least-squares model and its training row count."""

    intercept: float
    coefficients: dict[str, float]
    rows: int

    @classmethod
    def fit(cls, df: DataFrame, terms: Sequence[str], target: str) -> "LinearModel":
        """Regress ``target`` on ``terms``, ignoring rows with nulls, in one scan that aggregates the normal equations.

        Raises ``NothingToLearnError`` if there is no unique solution.
        """
        columns = [*terms, target]
        pairs = co_moments(
            df.dropna(subset=columns), combinations_with_replacement(columns, 2)
        ).collect()
        means = np.zeros(len(columns))
        cross_products = np.zeros((len(columns), len(columns)))
        for pair in pairs:
            if not pair.pair_count:
                raise NothingToLearnError(
                    "There are no complete rows to fit a linear model to"
                )
            i = columns.index(pair.column_a)
            j = columns.index(pair.column_b)
            means[i] = pair.mean_a
            cross_products[i, j] = cross_products[j, i] = (
                pair.squares_a if i == j else pair.products
            )

        norms = np.sqrt(np.diag(cross_products)[:-1])
        if not norms.all():
            raise NothingToLearnError(
                "A term is constant, so it can't be told from the intercept"
            )
        correlations = cross_products[:-1, :-1] / np.outer(norms, norms)
        if np.linalg.eigvalsh(correlations).min() < _DEPENDENCE_TOLERANCE:
            raise NothingToLearnError("The terms are linearly dependent")
        slopes = np.linalg.solve(correlations, cross_products[:-1, -1] / norms) / norms
        intercept = float(means[-1] - slopes @ means[:-1])
        return cls(intercept, dict(zip(terms, slopes.tolist())), pairs[0].pair_count)

    def prediction(self) -> Column:
        """Return a column expression for the predicted value."""
        return sum(
            (F.col(term) * slope for term, slope in self.coefficients.items()),
            F.lit(self.intercept),
        )
