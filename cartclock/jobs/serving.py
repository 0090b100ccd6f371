"""Jobs that train and save a random forest, and predict pick durations with the saved model."""

from pyspark.sql import DataFrame

from cartclock.models.encoding import Encoder
from cartclock.models.forest import LIGHT_FOREST, Forest, ForestSettings
from cartclock.operators.cleaning import valid_picks
from cartclock.operators.features import PICK_FEATURES
from cartclock.sources import versions
from cartclock.sources.tables import write_table


def fit_pick_forest(
    picks: DataFrame, settings: ForestSettings = LIGHT_FOREST
) -> Forest:
    """Fit a forest to valid picks, using only features that are available before a pick starts."""
    return Forest.fit(picks, Encoder.fit(picks, PICK_FEATURES), settings)


def train_and_save(
    pick_log: DataFrame, model_folder: str, settings: ForestSettings = LIGHT_FOREST
) -> None:
    """Fit a forest to all finished, valid picks and publish it with its box types."""
    fit_pick_forest(valid_picks(pick_log), settings).save(
        pick_log.sparkSession, model_folder
    )


def predict_with_saved(
    picks: DataFrame, model_folder: str, output_folder: str
) -> DataFrame:
    """Predict the duration of ``picks`` with the saved forest, then publish and return the predictions."""
    spark = picks.sparkSession
    predictions = Forest.load(spark, model_folder).predict(
        picks.select("los_pick_id", *PICK_FEATURES)
    )
    with versions.publish(spark, output_folder) as path:
        return write_table(predictions, path)
