"""Exploratory queries on the distribution of pick duration and its relationship to other columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartclock.functions.times import day_of, mean_seconds, month_start, total_seconds
from cartclock.jobs.explore import (
    Analysis,
    Correlations,
    GroupStatistic,
    Histogram,
    CategoryShares,
    explore,
)
from cartclock.jobs.study import staged_features
from cartclock.operators import distributions, summaries
from cartclock.operators.cleaning import filter_by_year
from cartclock.operators.features import (
    PRODUCT,
    SERIAL_NUMBER,
    with_rounded_measures,
    with_serial_number,
)
from cartclock.operators.frames import numeric_value
from cartclock.operators.frequencies import (
    RarityThresholds,
    collapse_rare_ids,
    with_frequencies,
)
from cartclock.operators.quantiles import aggregate_with_quantiles
from cartclock.operators.ranking import top_n_per_group
from cartclock.operators.splitting import filter_by_dates
from cartclock.operators.summaries import MEDIAN_QUANTILE, pick_count
from cartclock.plans.inputs import STUDY_YEAR, read_valid_picks
from cartclock.schema import (
    DURATION,
    END,
    ID_COLUMNS,
    MEASURES,
    SNAPSHOT_COLUMNS,
    START,
)
from cartclock.sources.tables import read_table
from cartclock.workspace import materialize

FIRST_LOOK = (
    GroupStatistic("pick_amount_in_order", "mean"),
    GroupStatistic("pick_amount_in_order", "median"),
    CategoryShares("art_id", segment="box_type"),
    Histogram("tour_amount", width=5),
    Correlations((*MEASURES, "tour_id", "art_id", "box_type")),
)


def explore_columns(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    analyses: Sequence[Analysis | Mapping] = FIRST_LOOK,
) -> DataFrame:
    """Compute group statistics, shares, histograms and correlations on any columns of a year's feature table.

    Returns one row per analysis, segment and item, with the number of picks each value is based on.
    """
    return explore(
        staged_features(read_table(spark, data_dir, "picks"), year), analyses
    )


def describe_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of pick duration per year. The quartiles are exact."""
    picks = read_valid_picks(spark, data_dir).withColumn("start_year", F.year(START))
    return summaries.describe_duration_stats(picks, ["start_year"])


def whole_second_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count picks by duration, rounded down to whole seconds. Durations with no picks are omitted."""
    return (
        read_valid_picks(spark, data_dir)
        .groupBy(F.floor(DURATION).alias("whole_seconds"))
        .agg(pick_count())
    )


def daily_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, mean and max pick duration per start date, to help identify unusually slow days."""
    grouped_by_date = read_valid_picks(spark, data_dir).groupBy(
        day_of(START).alias("pick_date")
    )
    return grouped_by_date.agg(
        pick_count(),
        F.min(DURATION).alias("min_seconds"),
        mean_seconds(DURATION).alias("mean_seconds"),
        F.max(DURATION).alias("max_seconds"),
    )


def duration_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the picks in each band of ``duration_bands``, with 0 for empty bands."""
    picks = read_valid_picks(spark, data_dir)
    return distributions.band_counts(picks, distributions.band_edges(picks))


def histogram_by_width(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("to_pick", DURATION),
    width: float = 5.0,
) -> DataFrame:
    """Compute a histogram per column with bins of size ``width`` starting at its minimum, including empty bins."""
    return distributions.fixed_width_histogram(
        read_valid_picks(spark, data_dir), columns, width, {DURATION: 6}
    )


def histogram_ten_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with ten equal-width bins for each measure and for the duration."""
    return distributions.equal_bin_histogram(
        read_valid_picks(spark, data_dir), [*MEASURES, DURATION]
    )


def box_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank box types by frequency, with each one's percentage of the picks that have a non-null box type.

    Values that differ in case, whitespace or Unicode normalisation form are distinct types, here and in all
    other queries.
    """
    return distributions.category_shares(read_valid_picks(spark, data_dir), "box_type")


def box_share_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of box types per cart position, as percentages that sum to 100 per position."""
    picks = read_valid_picks(spark, data_dir)
    return distributions.segment_shares(
        picks, "box_position_on_cart", "box_type", total_as="position_count"
    )


def band_share_by_box_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each box type's picks that falls in each duration band."""
    picks = read_valid_picks(spark, data_dir)
    banded_df = distributions.with_duration_band(picks, distributions.band_edges(picks))
    return distributions.segment_shares(
        banded_df, "box_type", "band", total_as="box_count"
    )


def slowest_picks(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the ``count`` longest picks per month, with their article and quantity."""
    picks = read_valid_picks(spark, data_dir).withColumn(
        "pick_month", month_start(START)
    )
    detail_columns = ["los_pick_id", "art_id", "to_pick"]
    order_by = [F.desc(DURATION), START, *map(F.asc_nulls_last, detail_columns)]
    slowest_df = top_n_per_group(picks, ["pick_month"], order_by, count)
    return slowest_df.select("pick_month", "place", *detail_columns, START, DURATION)


def picks_on_slow_days(spark: SparkSession, data_dir: str, days: int = 5) -> DataFrame:
    """Return all picks on the slowest days, to check whether a spike is due to a few outliers or the whole day."""
    picks = read_valid_picks(spark, data_dir)
    return filter_by_dates(picks, summaries.get_slowest_days(picks, days)).select(
        *SNAPSHOT_COLUMNS
    )


def trim_outbursts(
    spark: SparkSession, data_dir: str, factor: float = 2.0
) -> DataFrame:
    """Preview the removal of outliers longer than ``factor`` times the overall mean duration.

    Returns, per month, the number of picks that would be removed and the mean before and after.
    """
    picks = read_valid_picks(spark, data_dir).withColumn(
        "pick_month", month_start(START)
    )
    return summaries.compute_trimming_effect(picks, "pick_month", factor)


def median_by_box_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median duration per box type. The median is used because it is robust to outliers."""
    return summaries.median_duration(read_valid_picks(spark, data_dir), "box_type")


def mean_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean duration per rounded article weight."""
    return summaries.mean_duration(
        with_rounded_measures(read_valid_picks(spark, data_dir)), "rounded_weight"
    )


def duration_by_article(
    spark: SparkSession, data_dir: str, rarity: RarityThresholds = RarityThresholds()
) -> DataFrame:
    """Return the mean and median duration per article.

    Articles with too few picks for their own statistics are grouped under id -1, and ``article_count`` is the
    number of distinct articles in each group.
    """
    frequencies_df = with_frequencies(
        read_valid_picks(spark, data_dir).select("art_id", DURATION), ["art_id"]
    )
    collapsed_df = frequencies_df.withColumns(
        {"article": F.col("art_id"), "art_id": rarity.collapsed("art_id")}
    )
    article_count = F.count_distinct("article").alias("article_count")
    return summaries.mean_and_median_duration(collapsed_df, ["art_id"], article_count)


def duration_by_tour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tour's pick and order counts, start and end times, and total and median pick duration.

    Picks that overlap in time each count in full towards ``total_seconds``.
    """
    return aggregate_with_quantiles(
        read_valid_picks(spark, data_dir).filter(F.isnotnull("tour_id")),
        ["tour_id"],
        DURATION,
        MEDIAN_QUANTILE,
        pick_count(),
        F.count_distinct("los_order_id").alias("order_count"),
        F.min(START).alias("first_start"),
        F.max(END).alias("last_end"),
        total_seconds(DURATION).alias("total_seconds"),
    )


def duration_by_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median duration by the pick's sequence number within its order.

    Single-pick orders are grouped under sequence number -1.
    """
    picks = read_valid_picks(spark, data_dir).select(
        "los_order_id", "los_pick_id", START, DURATION
    )
    numbered_df = materialize(
        with_serial_number(picks, tie_breakers=[DURATION]).select(
            SERIAL_NUMBER, DURATION
        )
    )
    return summaries.mean_and_median_duration(numbered_df, [SERIAL_NUMBER])


def duration_driver_report(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR, count: int = 10
) -> DataFrame:
    """Compare pick duration at the lowest and highest values of each column that may influence it.

    Returns one year's median duration for the ``count`` lowest and highest values of each column, plus the
    mean for weight. Weight and volume are rounded for use as grouping keys, and tours with very few picks are
    grouped under id -1.
    """
    picks = filter_by_year(read_valid_picks(spark, data_dir), year).dropna(
        subset=list(ID_COLUMNS)
    )
    collapsed_df = collapse_rare_ids(
        with_frequencies(picks, ["tour_id"]), columns=["tour_id"]
    )
    rounded = {
        "volume": F.col("rounded_volume"),
        "weight": F.col("rounded_weight"),
        PRODUCT: F.col("rounded_product"),
    }
    drivers = ["box_type", "to_pick", "tour_id", *rounded, "box_position_on_cart"]
    stats_df = summaries.duration_at_extremes(
        with_rounded_measures(collapsed_df).withColumns(rounded), drivers, count
    )

    key_columns = ["driver", "place", "key_text", "key_number"]
    wide_df = stats_df.select(
        "column_name",
        "place",
        "text_value",
        numeric_value(),
        "median_seconds",
        "mean_seconds",
    )
    long_df = wide_df.toDF(*key_columns, "median", "mean").unpivot(
        key_columns, None, "statistic", "seconds"
    )
    is_reported = (F.col("statistic") == "median") | (F.col("driver") == "weight")
    return long_df.filter(is_reported).select(
        "driver", "statistic", "place", "key_text", "key_number", "seconds"
    )
