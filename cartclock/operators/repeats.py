"""Duplicate detection and deduplication for picks that were delivered more than once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartclock.operators.ranking import top_n_per_group
from cartclock.schema import END, LOG_COLUMNS, START


def find_duplicate_ids(df: DataFrame) -> DataFrame:
    """Return the pick ids that have multiple rows. A ``version_count`` of 1 means they are exact duplicates."""
    versions_df = (
        df.filter(F.isnotnull("los_pick_id"))
        .groupBy(*LOG_COLUMNS)
        .agg(
            F.count("*").alias("rows"),
            F.min("export_date").alias("first"),
            F.max("export_date").alias("last"),
        )
    )
    id_counts_df = versions_df.groupBy("los_pick_id").agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("version_count"),
        F.min("first").alias("first_export"),
        F.max("last").alias("last_export"),
    )
    return id_counts_df.filter(F.col("row_count") > 1)


def deduplicate_picks(
    df: DataFrame, sources: Sequence[str], partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the latest ``export_date`` for each non-null pick id.

    Ties are broken by the ``source`` listed last in ``sources``, then by the later end, the later start and
    the greater value in the other log columns. This is a total order over versions, so the result doesn't
    depend on arrival order or redelivery. ``partition_columns`` must be derived from the pick id; input that
    is already partitioned by them needs no further shuffle.
    """
    other_columns = [
        name for name in LOG_COLUMNS if name not in ("los_pick_id", START, END)
    ]
    source_rank = F.array_position(F.lit(list(sources)), F.col("source"))
    order_by = [
        F.desc_nulls_last(column)
        for column in ("export_date", source_rank, END, START, *other_columns)
    ]
    keyed_df = df.filter(F.isnotnull("los_pick_id"))
    return top_n_per_group(
        keyed_df, [*partition_columns, "los_pick_id"], order_by, 1
    ).drop("place")
