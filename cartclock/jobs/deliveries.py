"""Ingest deliveries: batches of pick log rows with an ``export_date`` and unparsed timestamp strings."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from cartclock.operators import cleaning
from cartclock.operators.repeats import deduplicate_picks
from cartclock.operators.skew import join_lookup
from cartclock.schema import SNAPSHOT_SCHEMA, TABLE_SCHEMAS, extended
from cartclock.session import run_concurrently
from cartclock.sources import versions
from cartclock.sources.stored import KeyedTable, date_range_bucket, id_range_bucket
from cartclock.sources.tables import write_table
from cartclock.workspace import materialize, stage

log = logging.getLogger(__name__)

# Source of a pick version. When export dates tie, the feed takes precedence over the initial load.
INITIAL_SOURCE, FEED_SOURCE = "picks", "pick_feed"


def quarantine(delivery: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Publish and return the ``accepted`` and ``rejected`` tables, the latter with rejection reasons.

    Neither table is published unless their combined row count matches the delivery's.
    """
    spark = delivery.sparkSession
    validated_df = cleaning.with_rejection_reason(delivery)
    with versions.publish(spark, folder) as path:
        tables = {
            "accepted": cleaning.accepted(validated_df),
            "rejected": cleaning.rejected(validated_df),
        }
        accepted_df, rejected_df = run_concurrently(
            spark,
            (partial(write_table, df, f"{path}/{name}") for name, df in tables.items()),
        )
        input_count, accepted_count, rejected_count = run_concurrently(
            spark, [delivery.count, accepted_df.count, rejected_df.count]
        )
        if accepted_count + rejected_count != input_count:
            raise RuntimeError(
                f"{accepted_count} accepted and {rejected_count} rejected rows don't add up to {input_count}"
            )
    log.info("Accepted %d rows and rejected %d", accepted_count, rejected_count)
    return accepted_df, rejected_df


def loaded_exports(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the target table of ``load_exports_atomically``."""
    schema = extended(SNAPSHOT_SCHEMA, export_date=DateType())
    return KeyedTable(
        spark,
        folder,
        schema,
        key=["export_date"],
        key_range=date_range_bucket("export_date"),
    )


def load_exports_atomically(delivery: DataFrame, folder: str) -> DataFrame:
    """Load each export date atomically and return a load report with one row per date.

    A single unparseable timestamp suggests a faulty exporter, so the whole export is rejected and the stored
    rows are left unchanged. The valid picks of an accepted export overwrite any existing rows for that date.
    """
    parsed_df = cleaning.parse_times_keeping_text(delivery)
    unparseable_count = F.count_if(cleaning.has_unreadable_time())
    export_stats = materialize(
        parsed_df.groupBy("export_date").agg(
            F.count("*").alias("row_count"),
            unparseable_count.alias("unreadable_rows"),
            (unparseable_count == 0).alias("accepted"),
        )
    )
    accepted_dates = export_stats.filter("accepted").select("export_date")
    table = loaded_exports(delivery.sparkSession, folder)
    accepted_df = join_lookup(delivery, accepted_dates, ["export_date"], "left_semi")
    table.upsert(
        cleaning.valid_picks(cleaning.parse_times(accepted_df)), clearing=accepted_dates
    )

    loaded_counts = (
        table.read_keys(export_stats)
        .groupBy("export_date")
        .agg(F.count("*").alias("loaded_rows"))
    )
    return export_stats.join(loaded_counts, "export_date", "left").fillna(
        {"loaded_rows": 0}
    )


class LatestPicks:
    """A persisted table holding the latest valid version of each pick and its ``source``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = extended(TABLE_SCHEMAS["picks"], source=StringType())
        self.table = KeyedTable(
            spark,
            folder,
            schema,
            key=["los_pick_id"],
            key_range=id_range_bucket("los_pick_id"),
        )

    def initialise(self, pick_log: DataFrame) -> None:
        """Overwrite the table from a pick log with parsed timestamps."""
        self.table.replace_by_best(
            self._candidates(pick_log, INITIAL_SOURCE), self._winners
        )

    def merge(self, delivery: DataFrame) -> None:
        """Upsert a delivery, keeping the latest version of each pick. Only the affected ID ranges are rewritten."""
        self.table.merge(
            stage(self._candidates(cleaning.parse_times(delivery), FEED_SOURCE)),
            self._winners,
        )

    def _candidates(self, df: DataFrame, source: str) -> DataFrame:
        return (
            cleaning.valid_picks(df)
            .withColumn("source", F.lit(source))
            .select(*self.table.schema.names)
        )

    @staticmethod
    def _winners(candidates: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        return deduplicate_picks(
            candidates, [INITIAL_SOURCE, FEED_SOURCE], partition_cols
        )
