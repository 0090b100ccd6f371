"""Point-in-time features computed from the picks that ended before each pick started."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartclock.functions.times import MICROS_PER_SECOND, elapsed_microseconds
from cartclock.operators.frames import union_all
from cartclock.operators.ranking import with_running_totals, build_running_total_columns
from cartclock.operators.skew import GROUP_ROWS, mark_large_groups, estimate_group_sizes
from cartclock.schema import END, START
from cartclock.session import get_max_task_rows
from cartclock.workspace import materialize, stage


def with_history(picks_df: DataFrame) -> DataFrame:
    """Add history features to valid picks, using only picks that ended strictly before each one started.

    ``art_prior_count`` and ``art_prior_seconds`` are the count and mean duration of prior picks with the same
    article; the ``tour_prior`` columns are the equivalent per tour. ``gap_seconds`` is the time since the tour's
    latest prior pick ended. Null ids never match. With no match, the count is 0 and the other features are null.
    """
    row_count, (large_articles_df, large_tours_df) = estimate_group_sizes(
        picks_df, ["art_id"], ["tour_id"]
    )
    article_stats_df = stage(
        _with_prior_stats(picks_df, "art_id", "art", row_count, large_articles_df).drop(
            "_last_end"
        )
    )
    gap_seconds = elapsed_microseconds("_last_end", START) / MICROS_PER_SECOND
    return (
        _with_prior_stats(
            article_stats_df, "tour_id", "tour", row_count, large_tours_df
        )
        .withColumn("gap_seconds", gap_seconds)
        .drop("_last_end")
    )


def _union_start_and_end_events(picks_df: DataFrame, *keys: str) -> DataFrame:
    """Explode each pick into a start event and an end event.

    The end event holds only the keys, the end time (in the start column) and the duration in ``_micros``.
    """
    start_event = {
        name: F.col(name) for name in picks_df.columns if name not in keys
    } | {"_micros": F.lit(None)}
    duration_micros = elapsed_microseconds(START, END).cast("double")
    end_event = dict.fromkeys(start_event, F.lit(None)) | {
        START: F.col(END),
        "_micros": duration_micros,
    }
    events = (
        F.struct(*(value.alias(name) for name, value in event.items()))
        for event in (start_event, end_event)
    )
    return picks_df.select(*keys, F.inline(F.array(*events)))


def _with_prior_stats(
    picks_df: DataFrame,
    key: str,
    prefix: str,
    row_count: int,
    large_groups_df: DataFrame | None,
) -> DataFrame:
    """Add the count, mean duration and latest end time (``_last_end``) of prior picks with the same key.

    Picks are sorted together with their key's end events, which avoids joining the results back. ``_micros`` is
    non-null only for end events, so they sort after start events with the same timestamp. For keys not in
    ``large_groups_df``, end events are generated after the shuffle. Picks with a null key go through the same
    shuffle, salted by start time and without end events, which avoids a separate scan. They bypass the shuffle
    only if they form a large group.
    """
    spark = picks_df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        row_count // get_max_task_rows(spark) + 1,
    )
    is_end = F.isnotnull("_micros")
    order_by = [START, "_micros"]
    sum_columns = {
        "_finished": is_end.cast("int"),
        "_spent": F.coalesce("_micros", F.lit(0.0)),
    }
    max_columns = {"_last_end": F.when(is_end, F.col(START))}
    large_group_sizes = (
        {} if large_groups_df is None else dict(large_groups_df.collect())
    )
    regular_df, skewed_dfs = picks_df, []
    if large_group_sizes.pop(None, 0):
        regular_df = picks_df.filter(F.isnotnull(key))
        skewed_dfs = [picks_df.filter(F.isnull(key))]
    if large_group_sizes:
        marked_df = mark_large_groups(regular_df, large_groups_df, [key])
        is_large = F.isnotnull(GROUP_ROWS)
        regular_df, skewed_df = (
            marked_df.filter(condition).drop(GROUP_ROWS)
            for condition in (~is_large, is_large)
        )
        if sum(large_group_sizes.values()) < row_count / 2:
            # Slicing scans these rows four times, so materialize them unless they make up most of the input.
            skewed_df = materialize(skewed_df)
        skewed_dfs.append(
            with_running_totals(
                _union_start_and_end_events(skewed_df, key),
                [key],
                order_by,
                sum_columns,
                peaks=max_columns,
            )
        )
    null_key_salt = F.when(F.isnull(key), F.col(START))
    shuffled_df = regular_df.repartition(num_partitions, key, null_key_salt).withColumn(
        "_spread", null_key_salt
    )
    events_df = _union_start_and_end_events(shuffled_df, key, "_spread").filter(
        F.isnotnull(key) | ~is_end
    )
    # A plain window sum ignores nulls, so use _micros directly and keep a second copy of the duration out of the sort.
    running_totals = build_running_total_columns(
        [key, "_spread"],
        order_by,
        sum_columns | {"_spent": F.col("_micros")},
        max_columns,
    )
    timeline_df = union_all([events_df.withColumns(running_totals), *skewed_dfs])
    return timeline_df.filter(~is_end).select(
        *picks_df.columns,
        F.coalesce("_finished", F.lit(0)).alias(f"{prefix}_prior_count"),
        F.try_divide(F.col("_spent") / MICROS_PER_SECOND, "_finished").alias(
            f"{prefix}_prior_seconds"
        ),
        "_last_end",
    )
