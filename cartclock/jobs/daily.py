"""Incrementally maintained daily pick-time summary that stays exact with late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructType

from cartclock.functions.times import day_of, month_start
from cartclock.operators.quantiles import aggregate_with_quantiles
from cartclock.operators.summaries import MEDIAN_QUANTILE, pick_count
from cartclock.schema import (
    DURATION,
    SNAPSHOT_SCHEMA,
    SNAPSHOT_COLUMNS,
    START,
    extended,
)
from cartclock.sources.stored import AppendTable, KeyedTable, date_range_bucket

_PICKS_SCHEMA = extended(
    SNAPSHOT_SCHEMA, delivery=StringType(), pick_date=DateType(), pick_month=DateType()
)
_SUMMARY_SCHEMA = extended(
    StructType(),
    pick_date=DateType(),
    pick_count=LongType(),
    added_rows=LongType(),
    median_seconds=DoubleType(),
)


class DailyMedians:
    """A snapshot of valid picks and their summary per start date, stored in one folder.

    A median can't be updated from a delta, so the dates affected by a delivery are recomputed from the stored
    picks. These are partitioned by month and sorted by date, so files for other dates are skipped.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.picks = AppendTable(
            spark, f"{folder}/picks", _PICKS_SCHEMA, partition_by=["pick_month"]
        )
        self.summary = KeyedTable(
            spark,
            f"{folder}/summary",
            _SUMMARY_SCHEMA,
            key=["pick_date"],
            key_range=date_range_bucket("pick_date"),
        )

    def initialise(self, picks: DataFrame) -> None:
        """Overwrite both tables with the given valid picks and their daily summary."""
        self.picks.replace(_prepare_for_storage(picks, delivery=None))
        self.summary.replace(_summarise_days(self.picks.read()))

    def append(self, picks: DataFrame, delivery: str) -> None:
        """Append a delivery of valid picks and upsert the summary rows for the affected dates.

        Retrying with the same delivery name is idempotent: the picks are written once and the summary is
        recomputed from stored data. Reusing a name for different picks raises ``DeliveryConflictError``.
        """
        self.picks.append(_prepare_for_storage(picks, delivery), delivery)
        stored_picks = self.picks.read()
        date_rows = (
            stored_picks.filter(F.col("delivery") == delivery)
            .select("pick_date")
            .distinct()
            .collect()
        )
        affected_dates = [row.pick_date for row in date_rows]
        affected_months = {date.replace(day=1) for date in affected_dates}
        affected_picks = stored_picks.filter(
            F.col("pick_month").isin(affected_months)
            & F.col("pick_date").isin(affected_dates)
        )
        self.summary.upsert(_summarise_days(affected_picks))


def _prepare_for_storage(picks: DataFrame, delivery: str | None) -> DataFrame:
    columns = {
        "delivery": F.lit(delivery).cast("string"),
        "pick_date": day_of(START),
        "pick_month": month_start(START),
    }
    return (
        picks.select(*SNAPSHOT_COLUMNS)
        .withColumns(columns)
        .sortWithinPartitions("pick_month", "pick_date")
    )


def _summarise_days(picks: DataFrame) -> DataFrame:
    return aggregate_with_quantiles(
        picks,
        ["pick_date"],
        DURATION,
        MEDIAN_QUANTILE,
        pick_count(),
        F.count("delivery").alias("added_rows"),
    )
