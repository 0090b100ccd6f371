"""Scoring of streaming picks with models fitted on historical data.

Each job fits its model once and saves it in its ``model`` subfolder. A restart loads the saved model and
ignores ``history``, so identical rows get identical results for the lifetime of the job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from cartclock.functions.times import mean_seconds
from cartclock.jobs.serving import train_and_save
from cartclock.models.forest import Forest
from cartclock.models.outliers import OutlierModel, OutlierSettings, detect
from cartclock.operators.cleaning import parse_times, valid_picks
from cartclock.operators.frequencies import RarityThresholds
from cartclock.operators.skew import join_lookup
from cartclock.schema import (
    DURATION,
    MEASURES,
    PREDICTED_SECONDS,
    SNAPSHOT_SCHEMA,
    START,
    TRUE_SECONDS,
    extended,
)
from cartclock.sources import versions
from cartclock.sources.stored import AppendTable
from cartclock.streaming.sinks import (
    StreamJob,
    start_append_sink,
    start_foreach_batch_sink,
)

_BASELINE_DURATIONS_SCHEMA = extended(
    StructType([SNAPSHOT_SCHEMA["art_id"]]), usual_seconds=DoubleType()
)
_ALERTS_SCHEMA = extended(
    StructType(
        [SNAPSHOT_SCHEMA[name] for name in ("los_pick_id", "art_id", START, DURATION)]
    ),
    usual_seconds=DoubleType(),
)


def start_slow_pick_alerts(
    feed: DataFrame,
    history: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    factor: float = 2.0,
    rarity: RarityThresholds = RarityThresholds(),
) -> StreamJob:
    """Append an alert for each valid pick whose duration exceeds ``factor`` times its article's mean.

    Picks with a rare, unknown or null article fall back to the global mean.
    """
    spark = feed.sparkSession
    baseline_table = AppendTable(spark, f"{folder}/model", _BASELINE_DURATIONS_SCHEMA)
    if not baseline_table.exists():
        baseline_table.replace(
            _compute_baseline_durations(valid_picks(history), rarity)
        )
    baseline_df = baseline_table.read()
    global_mean = (
        baseline_df.filter(F.isnull("art_id")).agg(F.max("usual_seconds")).first()[0]
    )
    alerts_table = AppendTable(spark, f"{folder}/table", _ALERTS_SCHEMA)

    def write_batch(batch_df: DataFrame, delivery_id: str) -> None:
        baseline_seconds = F.coalesce("usual_seconds", F.lit(global_mean))
        joined_df = join_lookup(batch_df, baseline_df, ["art_id"]).withColumn(
            "usual_seconds", baseline_seconds
        )
        alerts_table.append(
            joined_df.filter(F.col(DURATION) > factor * F.col("usual_seconds")),
            delivery_id,
        )

    valid_df = valid_picks(parse_times(feed)).select(
        "los_pick_id", "art_id", START, DURATION
    )
    return StreamJob(
        [start_foreach_batch_sink(valid_df, write_batch, folder, trigger_interval)],
        alerts_table.read_or_empty,
    )


def _compute_baseline_durations(
    picks: DataFrame, rarity: RarityThresholds
) -> DataFrame:
    """Return the mean duration of each non-rare article, plus the global mean in a row with a null ``art_id``."""
    means_df = picks.rollup("art_id").agg(
        (F.grouping("art_id") == 1).alias("overall"),
        F.count("art_id").alias("art_amount"),
        mean_seconds(DURATION).alias("usual_seconds"),
    )
    return means_df.filter(F.col("overall") | ~rarity.is_rare("art_id")).select(
        *_BASELINE_DURATIONS_SCHEMA.names
    )


def expected_durations(
    feed: DataFrame,
    history: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Append each valid pick's actual and predicted duration, using a forest model trained on ``history``."""
    spark = feed.sparkSession
    model_folder = f"{folder}/model"
    if not versions.get_live_versions(spark, model_folder):
        train_and_save(history, model_folder)
    predictions_df = Forest.load(spark, model_folder).predict(
        valid_picks(parse_times(feed))
    )
    columns = ["los_pick_id", F.col(DURATION).alias(TRUE_SECONDS), PREDICTED_SECONDS]
    return start_append_sink(predictions_df.select(columns), folder, trigger_interval)


def start_outlier_scoring(
    feed: DataFrame,
    history: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Append an outlier score for each incoming row, using clusters fitted on the measures in ``history``."""
    spark = feed.sparkSession
    model_folder = f"{folder}/model"
    if not versions.get_live_versions(spark, model_folder):
        detect(
            valid_picks(history), MEASURES, OutlierSettings(standardise=True)
        ).model.save(spark, model_folder)
    model = OutlierModel.load(spark, model_folder)
    columns = [
        "los_pick_id",
        *MEASURES,
        "cluster",
        "score",
        F.lit(model.threshold).alias("threshold"),
        "outlier",
    ]
    return start_append_sink(model.flag(feed).select(columns), folder, trigger_interval)
