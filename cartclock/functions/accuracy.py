"""Accuracy metrics: aggregate expressions for the percentage of predicted durations within a tolerance."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartclock.functions.numbers import percent

# A metric function takes the true seconds, the predicted seconds and an error margin.
Measure = Callable[[Column, Column, float], Column]

# Duration thresholds for short and long picks, in seconds, and the relative error tolerance for long picks.
SHORT_PICK_SECONDS = 10
LONG_PICK_SECONDS = 20
LONG_PICK_TOLERANCE = 0.15


class AccuracyCounts(NamedTuple):
    """Aggregate expressions counting the evaluated rows (``size``) and those within tolerance (``hits``)."""

    size: Column
    hits: Column

    @property
    def rate(self) -> Column:
        """The hit rate as a percentage, or null if there are no rows."""
        return percent(self.hits, self.size)


def count_by_band(
    true: Column, predicted: Column, margin: float, middle_slack: float
) -> dict[str, AccuracyCounts]:
    """Count rows and hits in the low, middle and high duration bands, which have increasing error tolerances.

    The middle band's upper bound applies to the prediction, not the true duration. A long pick predicted as
    short therefore counts in two bands, and a medium pick predicted as long counts in none.
    """
    abs_error = F.abs(true - predicted)
    rules = {
        "low": (true <= SHORT_PICK_SECONDS, abs_error < margin),
        "middle": (
            (true > SHORT_PICK_SECONDS) & (predicted <= LONG_PICK_SECONDS),
            abs_error <= margin + middle_slack,
        ),
        "high": (true > LONG_PICK_SECONDS, abs_error < true * LONG_PICK_TOLERANCE),
    }
    return {
        band: AccuracyCounts(F.count_if(in_band), F.count_if(in_band & is_hit))
        for band, (in_band, is_hit) in rules.items()
    }


def count_by_macro_band(
    true: Column, predicted: Column, margin: float
) -> dict[str, AccuracyCounts]:
    """Return per-band counts for the macro average, which allows two extra seconds of error in the middle band."""
    return count_by_band(true, predicted, margin, middle_slack=2)


def relative_tally(true: Column, predicted: Column, margin: float) -> AccuracyCounts:
    """Count predictions within a relative tolerance ``margin`` of the true duration, bounds inclusive."""
    return AccuracyCounts(
        F.count("*"),
        F.count_if(predicted.between(true * (1 - margin), true * (1 + margin))),
    )


def absolute_tally(true: Column, predicted: Column, margin: float) -> AccuracyCounts:
    """Count predictions with an absolute error below ``margin`` seconds."""
    return AccuracyCounts(F.count("*"), F.count_if(F.abs(true - predicted) < margin))


def pooled_banded(true: Column, predicted: Column, margin: float) -> Column:
    """Return the micro-averaged hit rate across bands, allowing one extra second of error in the middle band."""
    row_counts, hit_counts = zip(
        *count_by_band(true, predicted, margin, middle_slack=1).values()
    )
    return percent(sum(hit_counts), sum(row_counts))


def macro_banded(true: Column, predicted: Column, margin: float) -> Column:
    """Return the unweighted mean of the three bands' hit rates, or null if any band is empty."""
    band_counts = count_by_macro_band(true, predicted, margin).values()
    return sum(counts.rate for counts in band_counts) / len(band_counts)


def relative(true: Column, predicted: Column, margin: float) -> Column:
    """Return the percentage of predictions within a relative tolerance ``margin`` of the true duration."""
    return relative_tally(true, predicted, margin).rate


def absolute(true: Column, predicted: Column, margin: float) -> Column:
    """Return the percentage of predictions with an absolute error below ``margin`` seconds."""
    return absolute_tally(true, predicted, margin).rate


ACCURACY_MEASURES: dict[str, Measure] = {
    "pooled_banded": pooled_banded,
    "macro_banded": macro_banded,
    "relative": relative,
    "absolute": absolute,
}


def resolve_measure(measure: str | Measure) -> Measure:
    """Look up an accuracy metric by name, or return a custom callable unchanged."""
    if callable(measure):
        return measure
    if measure not in ACCURACY_MEASURES:
        raise ValueError(
            f"Unknown accuracy measure {measure!r}; choose from {', '.join(ACCURACY_MEASURES)}"
        )
    return ACCURACY_MEASURES[measure]


def percentage_error(true: Column, predicted: Column) -> Column:
    """Return the per-row absolute percentage error, or null unless the true duration is positive."""
    return F.when(true > 0, percent(F.abs(true - predicted), true))


def squared_log_error(true: Column, predicted: Column) -> Column:
    """Return the per-row squared log error, or null unless both durations are positive."""
    return F.pow(F.log(true) - F.log(predicted), 2)


def duration_band(true: Column) -> Column:
    """Bucket a pick as 'low', 'middle' or 'high' using only its true duration."""
    return (
        F.when(true <= SHORT_PICK_SECONDS, "low")
        .when(true <= LONG_PICK_SECONDS, "middle")
        .when(true > LONG_PICK_SECONDS, "high")
    )
