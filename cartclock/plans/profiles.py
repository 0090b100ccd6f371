"""Queries that profile the pick log: column statistics, missing values, duplicates, correlations and samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartclock.functions.numbers import volume_weight_product
from cartclock.functions.times import month_start
from cartclock.jobs.profile import as_one_table, write_profile
from cartclock.jobs.study import staged_features
from cartclock.operators import correlation, profiling, sketches
from cartclock.operators.cleaning import filter_by_year
from cartclock.operators.distributions import band_edges, with_duration_band
from cartclock.operators.features import NUMERIC_FEATURES, PRODUCT
from cartclock.operators.repeats import find_duplicate_ids
from cartclock.operators.sampling import draw_sample
from cartclock.plans.inputs import SAMPLE_SEED, STUDY_YEAR, read_valid_picks
from cartclock.schema import DURATION, ID_COLUMNS, LOG_COLUMNS, MEASURES, START
from cartclock.sources.tables import read_table
from cartclock.workspace import generate_output_path, materialize

# Exclude picks of 30 minutes or longer, as these outliers would distort the regression line.
TREND_LIMIT = 1800.0


def profile_report(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Generate the full profiling report for one year, including data quality alerts.

    Each section is published as a Parquet table. Returns all metrics in long format, with columns section,
    column_name, item, measure and value.
    """
    picks = profiling.profiled_columns(
        filter_by_year(read_valid_picks(spark, data_dir), year)
    )
    return as_one_table(
        write_profile(picks, folder or generate_output_path(spark, "profile"))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of statistics per column, including null and distinct counts, quantiles and skewness.

    All statistics are exact. Box type is a string column, so it has only null and distinct counts.
    """
    picks = profiling.profiled_columns(read_valid_picks(spark, data_dir))
    return profiling.column_statistics(
        materialize(profiling.count_values(picks)), picks.schema
    )


def frequent_values(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the ``count`` most frequent values per profiled column, to identify dominant and default values."""
    picks = profiling.profiled_columns(read_valid_picks(spark, data_dir))
    return profiling.most_frequent(profiling.count_values(picks), count)


def extreme_values(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """List the lowest and highest values of each numeric column, with their frequencies."""
    picks = profiling.profiled_columns(read_valid_picks(spark, data_dir)).select(
        *profiling.PROFILED_NUMBERS
    )
    return profiling.most_extreme(profiling.count_values(picks), count)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the valid picks in one row, including the percentages of null cells and duplicate rows.

    Duplicates are identified by the profiled columns only, ignoring pick ids and timestamps.
    """
    picks = profiling.profiled_columns(read_valid_picks(spark, data_dir))
    return profiling.overview(profiling.count_copies(picks))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows by their combination of null columns. An empty string denotes rows with no nulls."""
    return profiling.missing_together(
        read_table(spark, data_dir, "picks").select(*LOG_COLUMNS)
    )


def missing_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missingness correlation for each pair of log columns. High values suggest a common cause."""
    return correlation.missingness_correlations(
        read_table(spark, data_dir, "picks").select(*LOG_COLUMNS)
    )


def repeated_pick_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate pick ids in the log, with their first and last export dates.

    A ``version_count`` above 1 means that the duplicates have conflicting values.
    """
    return find_duplicate_ids(read_table(spark, data_dir, "picks"))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the log's columns by absolute Pearson correlation with pick duration.

    Box type is one-hot encoded. The coefficient is null for a constant column.
    """
    picks = read_valid_picks(spark, data_dir).withColumn(
        PRODUCT, volume_weight_product()
    )
    numeric_cols = ["los_pick_id", *ID_COLUMNS, *MEASURES, PRODUCT, DURATION]
    return correlation.rank_by_correlation(picks, DURATION, numeric_cols, ["box_type"])


def feature_correlations(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Rank a year's model features, including frequencies and collapsed ids, by correlation with pick duration."""
    features = staged_features(read_table(spark, data_dir, "picks"), year)
    return correlation.rank_by_correlation(
        features, DURATION, NUMERIC_FEATURES, ["box_type"]
    )


def category_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Cramer's V for box type, cart position, quantity and duration band."""
    picks = read_valid_picks(spark, data_dir)
    banded_df = with_duration_band(picks, band_edges(picks))
    return correlation.cramers_v(
        banded_df, ["band", "box_position_on_cart", "box_type", "to_pick"]
    )


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of numeric columns, flagging |r| > 0.9 as redundant."""
    return correlation.correlate_all(
        read_valid_picks(spark, data_dir), profiling.PROFILED_NUMBERS
    )


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation between each measure and pick duration.

    Rank correlation is robust to the few hours-long outliers that push Pearson correlation towards zero.
    """
    return correlation.spearman(read_valid_picks(spark, data_dir), DURATION, MEASURES)


def linear_trend(
    spark: SparkSession, data_dir: str, below_seconds: float = TREND_LIMIT
) -> DataFrame:
    """Fit a least-squares regression of pick duration in seconds on the volume-weight product."""
    return _fit_trend(spark, data_dir, below_seconds).select(
        "pair_count", "slope", "intercept"
    )


def trend_confidence_band(
    spark: SparkSession, data_dir: str, below_seconds: float = TREND_LIMIT
) -> DataFrame:
    """Evaluate the ``linear_trend`` regression line at 100 points, with its 95% confidence band."""
    band = correlation.confidence_band(_fit_trend(spark, data_dir, below_seconds))
    return band.toDF(
        "point", PRODUCT, "fitted_seconds", "lower_seconds", "upper_seconds"
    )


def _fit_trend(spark: SparkSession, data_dir: str, below_seconds: float) -> DataFrame:
    picks = read_valid_picks(spark, data_dir).filter(F.col(DURATION) < below_seconds)
    return correlation.fit_line(
        picks.withColumn(PRODUCT, volume_weight_product()), PRODUCT, DURATION
    )


def seeded_sample(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (10_000, 1_000),
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Downsample the valid picks for scatter plots.

    Each sample has exactly the requested size, is a subset of the larger samples, and is deterministic
    regardless of the log's storage layout.
    """
    columns = [*LOG_COLUMNS, DURATION]
    sampled_df = draw_sample(
        read_valid_picks(spark, data_dir).select(columns), max(sizes), seed
    )
    samples = sampled_df.withColumn("sample_size", F.explode(F.lit(list(sizes))))
    return samples.filter(F.col("draw_number") <= F.col("sample_size")).select(
        "sample_size", *columns
    )


def approx_duration_quantiles(
    spark: SparkSession,
    data_dir: str,
    fractions: Sequence[float] = (0.05, 0.25, 0.5, 0.75, 0.95),
) -> DataFrame:
    """Compute approximate duration quantiles per box type in a single scan, with at most 0.1% rank error."""
    picks = read_valid_picks(spark, data_dir).filter(F.isnotnull("box_type"))
    quantiles = sketches.approximate_quantiles(picks, ["box_type"], DURATION, fractions)
    return quantiles.withColumnRenamed("estimate", "seconds")


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order, article and tour counts per month, to within about 1%.

    In the 'all' period, an id that appears in multiple months is counted once.
    """
    month = F.substring_index(month_start(START).cast("string"), "-", 2)
    id_cols_by_alias = {
        "order_count": "los_order_id",
        "article_count": "art_id",
        "tour_count": "tour_id",
    }
    picks = read_valid_picks(spark, data_dir).withColumn("period", month)
    return sketches.approximate_distinct(
        picks, "period", id_cols_by_alias, total_label="all"
    )


def approx_top_articles(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find heavy hitters: articles that account for at least ``share`` of the picks with a non-null article id.

    Approximate counts would suffice, but exact counts need only one scan here.
    """
    return sketches.find_heavy_hitters(
        read_valid_picks(spark, data_dir), "art_id", share
    )
