"""Data skew handling: detection of groups too large for one task, and skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from cartclock.session import (
    get_broadcast_threshold,
    get_rows_per_slice,
    get_max_task_rows,
)
from cartclock.workspace import materialize

GROUP_ROWS = "_group_rows"

# Caps the number of large groups that are collected and broadcast. Any group beyond the cap holds
# less than 1/10,000 of the rows and uses the regular plan.
MAX_LARGE_GROUPS = 10_000

# Expected sample size for a group at the per-task row limit, enough to estimate its size to within 10%.
_SAMPLED_ROWS_AT_LIMIT = 1_000
_MAX_SALTS = 10_000
_HASHED_BYTES_PER_TASK = 1 << 25
_BYTES_PER_ROW = 24
_BYTES_PER_FIELD = 8

# A HyperLogLog sketch with 2^16 buckets has a standard error of 0.4%. Allow for five standard errors.
_SKETCH_BITS = 16
_SKETCH_ERROR = 0.02

# A Bloom filter with one byte per key, where each key sets four bits of one word, has a false positive rate of about 3%.
_BLOOM_WORDS_PER_ROW = 16
_BLOOM_KEYS_PER_ROW = 8 * _BLOOM_WORDS_PER_ROW
_BLOOM_BITS_PER_KEY = 4


def find_large_groups(
    df: DataFrame, keys: Sequence[str], count_column: str | None = None
) -> DataFrame | None:
    """Return the keys and ``GROUP_ROWS`` of groups that exceed the per-task row limit, or None if there are none.

    Sizes are estimated from a sample to avoid shuffling every key. They are only used to choose between
    plans that give the same result. If ``df`` already has one row per group, ``count_column`` names the
    column that holds the group size.
    """
    spark = df.sparkSession
    if count_column is None:
        sample_rate = min(1.0, _SAMPLED_ROWS_AT_LIMIT / get_max_task_rows(spark))
        sizes_df = (
            df.select(*keys)
            .sample(sample_rate, seed=0)
            .groupBy(*keys)
            .agg((F.count("*") / sample_rate).alias(GROUP_ROWS))
        )
    else:
        sizes_df = df.select(*keys, F.col(count_column).alias(GROUP_ROWS))
    large_groups_df = sizes_df.filter(F.col(GROUP_ROWS) > get_max_task_rows(spark))
    largest_groups = (
        large_groups_df.orderBy(F.desc(GROUP_ROWS)).limit(MAX_LARGE_GROUPS).toArrow()
    )
    return (
        spark.createDataFrame(largest_groups, sizes_df.schema)
        if largest_groups.num_rows
        else None
    )


def estimate_group_sizes(
    df: DataFrame, *groupings: Sequence[str]
) -> tuple[int, list[DataFrame | None]]:
    """Return the estimated row count and the ``find_large_groups`` result for each grouping, in a single scan.

    The row count is meant for sizing a shuffle, and is 0 if all rows fit in one task. The
    ``MAX_LARGE_GROUPS`` cap is shared across all groupings.
    """
    keys = list(dict.fromkeys(key for grouping in groupings for key in grouping))
    sample_rate = min(1.0, _SAMPLED_ROWS_AT_LIMIT / get_max_task_rows(df.sparkSession))
    # Group by a hash of the keys, because the null keys of grouping sets cost each task a second hash table.
    key_hashes = F.array(
        F.lit(0),
        *(F.xxhash64(*grouping, *map(F.isnull, grouping)) for grouping in groupings),
    )
    sample_df = (
        df.select(*keys)
        .sample(sample_rate, seed=0)
        .select(*keys, F.posexplode(key_hashes).alias("_grouping", "_group"))
    )
    estimated_size = (F.count("*") / sample_rate).alias(GROUP_ROWS)
    sizes_df = sample_df.groupBy("_grouping", "_group").agg(
        estimated_size, *(F.any_value(key).alias(key) for key in keys)
    )
    if (
        large_groups_df := find_large_groups(sizes_df, [*keys, "_grouping"], GROUP_ROWS)
    ) is None:
        return 0, [None] * len(groupings)

    total_df, *large_group_dfs = (
        large_groups_df.filter(F.col("_grouping") == index).select(
            *grouping, GROUP_ROWS
        )
        for index, grouping in enumerate([[], *groupings])
    )
    return round(total_df.first()[GROUP_ROWS]), [
        None if groups_df.isEmpty() else groups_df for groups_df in large_group_dfs
    ]


def broadcast_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], *conditions: Column
) -> DataFrame:
    """Broadcast and left-join ``lookup_df`` using null-safe key equality. The caller must bound its size."""
    key_aliases = {key: f"_matched_{key}" for key in keys}
    key_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined_df = df.join(
        F.broadcast(lookup_df.withColumnsRenamed(key_aliases)),
        [*key_conditions, *conditions],
        "left",
    )
    return joined_df.drop(*key_aliases.values())


def mark_large_groups(
    df: DataFrame, large_groups_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``GROUP_ROWS`` from the result of ``find_large_groups``. It is null for rows in all other groups."""
    if keys:
        return broadcast_left_join(df, large_groups_df, keys)
    return df.withColumn(GROUP_ROWS, F.lit(large_groups_df.first()[GROUP_ROWS]))


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    count_column: str | None = None,
    use_shuffle_hash: bool = False,
) -> DataFrame:
    """Join a lookup table with one row per key onto ``df``, handling large tables and hot keys.

    ``lookup_df`` is scanned first to estimate its size, so it should be stored or materialized. If it is
    small, it is broadcast and ``df`` is not shuffled. Otherwise both sides are shuffled, with hot keys salted.
    ``how`` is inner, left, left_semi or left_anti. ``count_column`` can name a column of ``lookup_df``
    that holds the number of ``df`` rows per key, which avoids counting them. Set ``use_shuffle_hash`` for
    wide rows that would spill in a sort-merge join, to use a shuffled hash join instead.
    """
    spark = df.sparkSession
    size_bytes = _estimate_table_bytes(lookup_df)
    if size_bytes <= get_broadcast_threshold(lookup_df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(keys), how)

    def shuffle_join(
        left_df: DataFrame, right_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if use_shuffle_hash:
            num_partitions = max(
                int(spark.conf.get("spark.sql.shuffle.partitions")),
                size_bytes // _HASHED_BYTES_PER_TASK + 1,
            )
            right_df = right_df.repartition(num_partitions, *join_keys).hint(
                "shuffle_hash"
            )
        return left_df.join(right_df, join_keys, how)

    if count_column:
        large_groups_df = find_large_groups(lookup_df, keys, count_column)
    else:
        large_groups_df = None if df.isStreaming else find_large_groups(df, keys)
    if large_groups_df is None:
        return shuffle_join(df, lookup_df, list(keys))

    required_salts = F.ceil(
        F.coalesce(GROUP_ROWS, F.lit(1)) / get_rows_per_slice(df.sparkSession)
    )
    num_salts = F.least(required_salts, F.lit(_MAX_SALTS)).cast("int")
    # Salt by partition id: it is stable across task retries and, unlike a hash, separates exact duplicates.
    salted_df = mark_large_groups(df, large_groups_df, keys).withColumn(
        "_salt", F.spark_partition_id() % num_salts
    )
    replicated_df = mark_large_groups(lookup_df, large_groups_df, keys).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return shuffle_join(
        salted_df.drop(GROUP_ROWS), replicated_df.drop(GROUP_ROWS), [*keys, "_salt"]
    ).drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``join_lookup`` would broadcast the distinct rows of ``df``.

    Distinct rows are counted with a HyperLogLog sketch to avoid shuffling them. Returns False if the
    estimated size is within the sketch's error margin of the broadcast threshold.
    """
    distinct_count = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64(*df.columns), _SKETCH_BITS)
    )
    field_sizes = (
        _estimate_value_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    size_bytes = (
        df.agg(distinct_count * F.max(sum(field_sizes, F.lit(_BYTES_PER_ROW)))).first()[
            0
        ]
        or 0
    )
    return size_bytes * (1 + _SKETCH_ERROR) <= get_broadcast_threshold(df.sparkSession)


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``lookup_df`` and rows whose key is not.

    ``lookup_df`` should be stored. Its keys are broadcast as a Bloom filter, so the first result contains every
    match plus some false positives. The filter size is capped at the broadcast threshold; once it reaches that
    cap, the false positive rate rises.
    """
    block_bytes = _BYTES_PER_ROW + (2 + _BLOOM_WORDS_PER_ROW) * _BYTES_PER_FIELD
    num_blocks = max(
        1,
        min(
            lookup_df.count() // _BLOOM_KEYS_PER_ROW + 1,
            get_broadcast_threshold(df.sparkSession) // block_bytes,
        ),
    )
    # Cast the keys to a common type, because equal numbers of different types hash differently.
    key_schema = df.select(*keys).union(lookup_df.select(*keys)).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in key_schema)
    )
    block_index = F.pmod(F.xxhash64(key_hash), F.lit(num_blocks))
    word_index = F.pmod(key_hash, F.lit(_BLOOM_WORDS_PER_ROW)).cast("int")
    bit_positions = (
        F.shiftright(key_hash, 32 + 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BLOOM_BITS_PER_KEY)
    )
    mask = F.lit(0)
    for bit_position in bit_positions:
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
        )

    masks_df = lookup_df.select(
        block_index.alias("_block"), word_index.alias("_word"), mask.alias("_mask")
    )
    words = (
        F.bit_or(F.when(F.col("_word") == i, F.col("_mask")).otherwise(0))
        for i in range(_BLOOM_WORDS_PER_ROW)
    )
    bloom_filter_df = materialize(
        masks_df.groupBy("_block").agg(F.array(*words).alias("_words"))
    )
    joined_df = df.join(
        F.broadcast(bloom_filter_df), block_index == F.col("_block"), "left"
    )
    might_contain = F.col("_words")[word_index].bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.filter(might_contain).select(*df.columns), joined_df.filter(
        ~might_contain
    ).select(*df.columns)


def _estimate_table_bytes(df: DataFrame) -> int:
    field_sizes = (
        _estimate_value_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    return df.agg(F.sum(sum(field_sizes, F.lit(_BYTES_PER_ROW)))).first()[0] or 0


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a value in Spark's internal row format."""
    payload_bytes = F.lit(0)
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            payload_bytes,
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = F.array_size(value).cast("long") * _BYTES_PER_FIELD
    elif isinstance(data_type, ArrayType):
        payload_bytes = F.aggregate(
            value,
            payload_bytes.cast("long"),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    return F.coalesce(payload_bytes.cast("long"), F.lit(0)) + _BYTES_PER_FIELD
