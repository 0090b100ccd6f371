"""Queries that derive features and prepare them for model training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartclock.functions.times import day_of
from cartclock.jobs.study import staged_features
from cartclock.models.encoding import Encoder, build_model_tables
from cartclock.models.history import TrainingHistory
from cartclock.operators import distributions, frequencies, splitting
from cartclock.operators.cleaning import filter_by_year, with_duration
from cartclock.operators.drift import compute_column_drift
from cartclock.operators.features import (
    NUMERIC_FEATURES,
    SERIAL_NUMBER,
    STUDY_FEATURES,
    build_features,
    with_rounded_measures,
    with_serial_number,
)
from cartclock.operators.frequencies import RarityThresholds
from cartclock.operators.history import with_history
from cartclock.plans.inputs import STUDY_YEAR, read_valid_picks
from cartclock.schema import DURATION, END, ID_COLUMNS, SNAPSHOT_COLUMNS, START
from cartclock.sources import versions
from cartclock.sources.tables import read_table
from cartclock.workspace import generate_output_path


def feature_table(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    rarity: RarityThresholds = RarityThresholds(),
) -> DataFrame:
    """Build the model feature table from one year's valid picks.

    Adds the order size, article frequency, tour size and the product of volume and weight. Picks with a null
    order, article or tour id are dropped, and ids that are too rare to train on according to ``rarity`` are
    replaced with -1.
    """
    return build_features(
        filter_by_year(read_valid_picks(spark, data_dir), year).select(
            *SNAPSHOT_COLUMNS
        ),
        rarity,
    )


def id_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid picks for each order, article and tour.

    Each id column is counted independently of the other two.
    """
    return frequencies.count_ids(read_valid_picks(spark, data_dir))


def id_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three frequency features of ``feature_table`` for all years, without collapsing rare ids."""
    return frequencies.with_frequencies(
        read_valid_picks(spark, data_dir).select("los_pick_id", *ID_COLUMNS)
    )


def rare_id_summary(
    spark: SparkSession, data_dir: str, rarity: RarityThresholds = RarityThresholds()
) -> DataFrame:
    """Count, per id column, the ids and rows that the rarity thresholds would set to -1."""
    return frequencies.summarise_rare_ids(id_frequencies(spark, data_dir), rarity)


def pick_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pick a sequence number within its order.

    Picks are sorted by start time, then by pick id, across tours and dates. Picks in single-pick orders get -1.
    """
    picks = read_valid_picks(spark, data_dir).select(
        "los_order_id", "los_pick_id", START
    )
    return with_serial_number(picks).select(
        "los_order_id", SERIAL_NUMBER, "los_pick_id", START
    )


def top_id_categories(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Reduce the cardinality of article and tour ids so they can be used as categorical features.

    ``top_art_id`` and ``top_tour_id`` hold the id if it is among the ``count`` most frequent, and -1
    otherwise.
    """
    columns = ["art_id", "tour_id"]
    picks = read_valid_picks(spark, data_dir).select("los_pick_id", *columns)
    return frequencies.with_top_categories(
        picks, frequencies.get_top_ids(picks, columns, count)
    )


def rounded_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the weight and volume of every raw pick to whole numbers, for use as grouping keys.

    Uses half-even rounding. Returns both the rounded product of weight and volume and the product of their
    rounded values.
    """
    return with_rounded_measures(
        read_table(spark, data_dir, "picks").select("los_pick_id", "weight", "volume")
    )


def duration_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each valid pick into one of ten duration bands, which are narrower where most picks fall.

    Upper bounds are inclusive. The last band holds the outliers, up to the maximum duration rounded down to a
    multiple of ten. The band is null for durations of zero or above that limit.
    """
    picks = read_valid_picks(spark, data_dir).select("los_pick_id", DURATION)
    return distributions.with_duration_band(picks, distributions.band_edges(picks))


def box_type_one_hot(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """One-hot encode each pick's box type as an array of 0/1 flags, one per distinct type.

    The flags are in code point order. A table of their positions and names is published to ``folder``.
    """
    picks = read_valid_picks(spark, data_dir).select("los_pick_id", "box_type")
    encoder = Encoder.fit(picks, ["box_type"])
    _publish_feature_names(encoder.feature_names(spark), folder)
    return encoder.add_flags(picks, "box_type", "box_flags")


def _publish_feature_names(names: DataFrame, folder: str | None) -> None:
    spark = names.sparkSession
    with versions.publish(
        spark, folder or generate_output_path(spark, "feature-names")
    ) as path:
        names.write.parquet(path)


def date_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pick date to the training or test set.

    ``side`` uses 70% of 70% of the dates for training, as the models do; ``side_half`` uses 50% of 50%.
    """
    splits = {"side": splitting.STUDY_SPLIT, "side_half": splitting.HALF_SPLIT}
    return splitting.assign_date_splits(read_valid_picks(spark, data_dir), splits)


def train_test_tables(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    year: int = STUDY_YEAR,
    split: Sequence[float] = splitting.STUDY_SPLIT,
) -> DataFrame:
    """Prepare a year's features for an external model: all numeric, non-null and split by date.

    Returns the union of the train and test tables from ``build_model_tables``, labelled by ``side``. A table of
    the feature positions and names is published to ``folder``.
    """
    tables = build_model_tables(
        staged_features(read_table(spark, data_dir, "picks"), year), split
    )
    _publish_feature_names(tables.feature_names, folder)
    train_df = tables.train.select(F.lit("train").alias("side"), "*")
    return train_df.union(tables.test.select(F.lit("test"), "*"))


def train_only_features(
    spark: SparkSession, data_dir: str, rarity: RarityThresholds = RarityThresholds()
) -> DataFrame:
    """Derive article and box type features from the training data only, to avoid data leakage.

    ``art_amount`` counts training rows only. Articles that are rare in the training set become -1, and box
    types not seen in it become null.
    """
    picks = read_valid_picks(spark, data_dir)
    is_training = splitting.Calendar.of(picks).is_early()
    features_df = TrainingHistory.fit(picks.filter(is_training)).apply(picks, rarity)
    pick_date = day_of(START).alias("pick_date")
    split_label = splitting.split_label(is_training).alias("side")
    return features_df.select(
        "los_pick_id", pick_date, split_label, "art_id", "art_amount", "box_type"
    )


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the prior pick count and mean duration per article and tour, and the time since the tour's last pick.

    The features are point-in-time correct: each valid pick only uses picks that ended before it started, so
    an online system could compute the same values.
    """
    base_columns = ["los_pick_id", "art_id", "tour_id", START]
    history_df = with_history(
        read_valid_picks(spark, data_dir).select(*base_columns, END)
    )
    # The duration can be recomputed from the two timestamps, so it needn't be carried through the shuffle.
    return with_duration(history_df).select(
        *base_columns, DURATION, *history_df.drop(*base_columns, END).columns
    )


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    split: Sequence[float] = splitting.STUDY_SPLIT,
) -> DataFrame:
    """Measure the drift of each model feature, and of pick duration, between the training and test dates.

    Ids that increase over time show maximal drift, so a random forest cannot generalise from them.
    """
    features = staged_features(read_table(spark, data_dir, "picks"), year).fillna(
        0, list(NUMERIC_FEATURES)
    )
    return compute_column_drift(
        features,
        splitting.Calendar.of(features).is_early(split),
        [*STUDY_FEATURES, DURATION],
    )
