"""Feature columns derived from valid picks, used for grouping and as model inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartclock.functions.numbers import round_even, volume_weight_product
from cartclock.operators.frequencies import (
    RarityThresholds,
    collapse_rare_ids,
    with_frequencies,
)
from cartclock.operators.ranking import with_row_numbers
from cartclock.schema import MEASURES, RARE_ID, START

PRODUCT = "volume_weight_product"
SERIAL_NUMBER = "pick_id_serial_number"

# Models use only the columns listed here, so the pick id, the timestamps and anything derived
# from the duration cannot leak into them.
NUMERIC_FEATURES = (
    "los_order_id",
    "art_id",
    "to_pick",
    "weight",
    "volume",
    "tour_id",
    "box_position_on_cart",
    "pick_amount_in_order",
    "art_amount",
    "tour_amount",
    PRODUCT,
)
STUDY_FEATURES = (*NUMERIC_FEATURES, "box_type")
# Row-level features that are available before a pick starts and don't depend on other picks.
PICK_FEATURES = (*MEASURES, "box_type")


def build_features(
    picks: DataFrame, rarity: RarityThresholds = RarityThresholds()
) -> DataFrame:
    """Add order, article and tour frequencies and the volume-weight product, and collapse rare ids."""
    return build_features_from_counts(with_frequencies(picks), rarity)


def build_features_from_counts(
    with_counts_df: DataFrame, rarity: RarityThresholds = RarityThresholds()
) -> DataFrame:
    """Build features from picks that already have frequencies, for callers that first need the original ids."""
    return collapse_rare_ids(with_counts_df, rarity).withColumn(
        PRODUCT, volume_weight_product()
    )


def with_rounded_measures(df: DataFrame) -> DataFrame:
    """Add rounded weight and volume, and the volume-weight product of both the raw and the rounded values."""
    weight = round_even(F.col("weight"))
    volume = round_even(F.col("volume"))
    return df.withColumns(
        {
            "rounded_weight": weight,
            "rounded_volume": volume,
            PRODUCT: volume_weight_product(),
            "rounded_product": round_even(volume * weight),
        }
    )


def round_measures(df: DataFrame) -> DataFrame:
    """Round weight and volume to whole numbers (half to even) and recompute their product."""
    rounded_df = df.withColumns(
        {name: round_even(F.col(name)) for name in ("weight", "volume")}
    )
    return rounded_df.withColumn(PRODUCT, volume_weight_product())


def with_serial_number(picks: DataFrame, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Number the picks within each order from 1, sorted by start time, then pick id, then ``tie_breakers``.

    Single-pick orders get -1, like other rare values. Picks with a null order id are dropped.
    """
    order_by = [START, F.asc_nulls_last("los_pick_id"), *tie_breakers]
    with_order_id_df = picks.filter(F.isnotnull("los_order_id"))
    numbered_df = with_row_numbers(
        with_order_id_df,
        ["los_order_id"],
        order_by,
        SERIAL_NUMBER,
        size_as="_order_rows",
    )
    serial_number = F.when(F.col("_order_rows") == 1, RARE_ID).otherwise(
        F.col(SERIAL_NUMBER)
    )
    return numbered_df.withColumn(SERIAL_NUMBER, serial_number).drop("_order_rows")
