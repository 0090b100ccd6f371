"""Model-agnostic evaluation metrics for any DataFrame with ``true_seconds`` and ``predicted_seconds``."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartclock.functions import accuracy
from cartclock.functions.accuracy import Measure, AccuracyCounts
from cartclock.operators.quantiles import aggregate_with_quantiles
from cartclock.schema import PREDICTED_SECONDS, TRUE_SECONDS

# Error margins, in seconds, at which predictions are scored.
STUDY_MARGINS = (1.0, 1.5, 2.0, 3.0, 5.0)


def filter_complete_pairs(df: DataFrame) -> DataFrame:
    """Return the rows where both the true and the predicted duration are non-null."""
    return df.filter(F.isnotnull(TRUE_SECONDS) & F.isnotnull(PREDICTED_SECONDS))


def compute_percentage_errors(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return ``pair_count``, ``aggregates``, and the mean and exact median percentage error per group.

    Pairs with a non-positive true duration are excluded from the error metrics but included in ``pair_count``.
    """
    errors_df = filter_complete_pairs(df).withColumn(
        "_error", accuracy.percentage_error(*_get_true_and_predicted_columns())
    )
    pair_count = F.count("*").alias("pair_count")
    mape = F.avg("_error").alias("mape")
    return aggregate_with_quantiles(
        errors_df, keys, "_error", {"median_ape": 0.5}, pair_count, *aggregates, mape
    )


def score(
    df: DataFrame,
    keys: Sequence[str] = (),
    measure: str | Measure = "pooled_banded",
    margins: Sequence[float] = STUDY_MARGINS,
) -> DataFrame:
    """Return one row per group and margin, with an accuracy measure and the percentage errors.

    ``measure`` is a name in ``ACCURACY_MEASURES`` or a custom function. ``skipped_count`` is the number
    of pairs excluded from the percentage errors.
    """
    measure_fn = accuracy.resolve_measure(measure)
    margin_aggregates = _pack_margin_aggregates(
        margins,
        lambda margin: {
            "accuracy": measure_fn(*_get_true_and_predicted_columns(), margin)
        },
    )
    skipped_count = F.count_if(F.col(TRUE_SECONDS) <= 0).alias("skipped_count")
    metrics_df = compute_percentage_errors(
        df, keys, skipped_count, margin_aggregates
    ).filter(F.col("pair_count") > 0)
    output_columns = [
        "margin",
        "pair_count",
        "skipped_count",
        "accuracy",
        "mape",
        "median_ape",
    ]
    return metrics_df.select("*", F.inline("_margins")).select(*keys, *output_columns)


def compute_hit_rates(
    df: DataFrame,
    keys: Sequence[str],
    count_hits: Callable[[Column, Column, float], AccuracyCounts],
    margins: Sequence[float],
) -> DataFrame:
    """Return pair_count, hit_count and accuracy per group and margin, for a hit criterion that applies to all rows."""

    def build_aggregates(margin: float) -> dict[str, Column]:
        counts = count_hits(*_get_true_and_predicted_columns(), margin)
        return {
            "pair_count": counts.size,
            "hit_count": counts.hits,
            "accuracy": counts.rate,
        }

    return _aggregate_by_margin(df, keys, margins, build_aggregates)


def compute_band_hit_rates(
    df: DataFrame, keys: Sequence[str], margins: Sequence[float]
) -> DataFrame:
    """Return each band's pair count and hit rate per group and margin, plus the macro average of the rates."""

    def build_aggregates(margin: float) -> dict[str, Column]:
        bands = accuracy.count_by_macro_band(*_get_true_and_predicted_columns(), margin)
        return {
            **{f"{name}_count": band.size for name, band in bands.items()},
            **{f"{name}_rate": band.rate for name, band in bands.items()},
            "accuracy": accuracy.macro_banded(
                *_get_true_and_predicted_columns(), margin
            ),
        }

    return _aggregate_by_margin(df, keys, margins, build_aggregates)


def _get_true_and_predicted_columns() -> tuple[Column, Column]:
    return F.col(TRUE_SECONDS), F.col(PREDICTED_SECONDS)


def _pack_margin_aggregates(
    margins: Sequence[float], build_aggregates: Callable[[float], Mapping[str, Column]]
) -> Column:
    """Pack the aggregates for all margins into one array of structs, so they are computed in a single pass."""
    entries = (
        {"margin": F.lit(float(margin)), **build_aggregates(float(margin))}
        for margin in margins
    )
    structs = (
        F.struct(*(value.alias(name) for name, value in entry.items()))
        for entry in entries
    )
    return F.array(*structs).alias("_margins")


def _aggregate_by_margin(
    df: DataFrame,
    keys: Sequence[str],
    margins: Sequence[float],
    build_aggregates: Callable[[float], Mapping[str, Column]],
) -> DataFrame:
    aggregated_df = (
        filter_complete_pairs(df)
        .groupBy(*keys)
        .agg(_pack_margin_aggregates(margins, build_aggregates))
    )
    return aggregated_df.select(*keys, F.inline("_margins"))
