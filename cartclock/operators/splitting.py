"""Chronological train/test splits, so that a model is always tested on dates after its training dates."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartclock.functions.times import day_of
from cartclock.schema import START

# Fractions are applied in sequence: 70% of the dates are for development, and 70% of those are for training.
STUDY_SPLIT = (0.7, 0.7)
HALF_SPLIT = (0.5, 0.5)


@dataclass(frozen=True)
class Calendar:
    """The distinct pick start dates, as days since the Unix epoch in ascending order."""

    days: tuple[int, ...]

    @classmethod
    def of(cls, picks_df: DataFrame) -> "Calendar":
        """Collect the distinct start dates of valid picks. The result is bounded by the date range, not the row count."""
        date_rows = picks_df.select(F.unix_date(day_of(START))).distinct().collect()
        return cls(tuple(sorted(day for (day,) in date_rows)))

    def is_early(self, fractions: Sequence[float] = STUDY_SPLIT) -> Column:
        """Return a predicate for picks that start on the earliest (training) dates, rounding down after each fraction."""
        num_train_dates = len(self.days)
        for fraction in _validate_fractions(fractions):
            num_train_dates = int(num_train_dates * fraction)
        if num_train_dates == 0:
            return F.lit(False)
        return F.col(START) < F.date_from_unix_date(
            F.lit(self.days[num_train_dates - 1] + 1)
        ).cast("timestamp_ntz")


def split_by_date(
    picks_df: DataFrame, fractions: Sequence[float] = STUDY_SPLIT
) -> tuple[DataFrame, DataFrame]:
    """Split picks into a training set from the earliest dates and a test set from all later dates."""
    is_training = Calendar.of(picks_df).is_early(fractions)
    return picks_df.filter(is_training), picks_df.filter(~is_training)


def split_label(is_training: Column) -> Column:
    """Return 'train' where ``is_training`` is true, otherwise 'test'."""
    return F.when(is_training, "train").otherwise("test")


def assign_date_splits(
    picks_df: DataFrame, splits: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Return each start date with its sequence number, pick count and train/test label for each of ``splits``."""
    dates_df = picks_df.groupBy(day_of(START).alias("pick_date")).agg(
        F.count("*").alias("pick_count")
    )
    date_window = Window.orderBy("pick_date")
    date_number = F.row_number().over(date_window)

    def build_label_column(fractions: Sequence[float]) -> Column:
        num_train_dates = F.count("*").over(
            date_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        for fraction in _validate_fractions(fractions):
            num_train_dates = F.floor(num_train_dates * fraction)
        return split_label(date_number <= num_train_dates)

    label_columns = (
        build_label_column(fractions).alias(name) for name, fractions in splits.items()
    )
    return dates_df.select(
        "pick_date", date_number.alias("date_number"), "pick_count", *label_columns
    )


def filter_by_dates(picks_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Return the picks that start on a ``pick_date`` in ``dates_df``. The broadcast is bounded by the date range."""
    distinct_dates_df = F.broadcast(
        dates_df.select(F.col("pick_date").alias("_wanted_date")).distinct()
    )
    return picks_df.join(
        distinct_dates_df, day_of(START) == F.col("_wanted_date"), "left_semi"
    )


def _validate_fractions(fractions: Sequence[float]) -> Sequence[float]:
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError(f"Split fractions must lie between 0 and 1: {fractions}")
    return fractions
