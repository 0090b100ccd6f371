"""Versioned Parquet tables with atomic overwrites, appends and upserts."""

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType

from cartclock.operators.skew import (
    GROUP_ROWS,
    fits_broadcast,
    find_large_groups,
    join_lookup,
    mark_large_groups,
    estimate_group_sizes,
    split_by_bloom_filter,
)
from cartclock.schema import extended
from cartclock.session import get_max_task_rows
from cartclock.sources import files, versions
from cartclock.sources.tables import create_small_df
from cartclock.sources.versions import CHANGES, COMPACTED, FULL, VERSION_COLUMN
from cartclock.workspace import materialize

_TOMBSTONE_COLUMN = "key_cleared"
_PARTITION_COLUMN = "key_range"
# Key ranges wrap around at this limit, so that sparse keys can't create one partition folder each.
_MAX_PARTITIONS = 1_024

# Keeps the preferred row per key, also grouping by the given columns, which are derived from the key.
Deduplicator = Callable[[DataFrame, Sequence[str]], DataFrame]


class DeliveryConflictError(ValueError):
    """Raised when a delivery name is reused with different rows."""


def id_range_bucket(column: str) -> Column:
    """Bucket ids into ranges of about four million. If ids increase over time, new ones share a bucket."""
    return F.shiftright(column, 22)


def date_range_bucket(column: str) -> Column:
    """Bucket a date or timestamp column into 64-day ranges."""
    return F.shiftright(F.unix_date(F.col(column).cast("date")), 6)


@dataclass(frozen=True)
class _StoredTable:
    spark: SparkSession
    folder: str
    schema: StructType

    def exists(self) -> bool:
        """Return whether the table has a published version."""
        return bool(versions.get_live_versions(self.spark, self.folder))

    def read(self) -> DataFrame:
        """Return the table's rows. Raises ``NotPublishedError`` if no version has been published."""
        live_versions = versions.require_live_versions(self.spark, self.folder)
        return self._scan(version.path for version in live_versions).select(
            *self.schema.names
        )

    def read_or_empty(self) -> DataFrame:
        """Return the table's rows, or an empty DataFrame if no version has been published."""
        return (
            self.read()
            if self.exists()
            else create_small_df(self.spark, [], self.schema)
        )

    def _write(
        self, df: DataFrame, label: str, partition_by: Sequence[str], **options: str
    ) -> None:
        with versions.publish(self.spark, self.folder, label) as path:
            df.write.options(**options).partitionBy(list(partition_by)).parquet(path)

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        schema = extended(
            self.schema,
            **{_TOMBSTONE_COLUMN: BooleanType(), VERSION_COLUMN: StringType()},
        )
        paths = list(paths)
        if not paths:
            return create_small_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
            .select(*schema.names)
        )


@dataclass(frozen=True)
class AppendTable(_StoredTable):
    """A table with idempotent appends: each delivery (a named batch) is stored at most once."""

    partition_by: Sequence[str] = ()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, FULL, self.partition_by)

    def append(self, df: DataFrame, delivery: str) -> bool:
        """Append ``df`` unless this delivery is already stored, and return whether it was appended.

        Raises ``DeliveryConflictError`` if the rows stored under that name differ from ``df``.
        """
        label = f"add-{delivery}"
        existing, base = (
            versions.get_latest_version(self.spark, self.folder, name)
            for name in (label, FULL)
        )
        if existing is None or (base is not None and base.number > existing.number):
            self._write(df, label, self.partition_by)
            return True
        if self._fingerprint(df) != self._fingerprint(self._scan([existing.path])):
            raise DeliveryConflictError(
                f"{self.folder} holds other rows as delivery {delivery!r}; choose a new name"
            )
        return False

    def _fingerprint(self, df: DataFrame) -> tuple:
        """Return the row count and the sum of row hashes. Spark's hashes skip nulls, hence the null flags."""
        row_hash = F.xxhash64(*self.schema.names, *map(F.isnull, self.schema.names))
        return tuple(
            df.to(self.schema)
            .agg(F.count("*"), F.sum(row_hash.cast("decimal(28,0)")))
            .first()
        )


@dataclass(frozen=True, kw_only=True)
class KeyedTable(_StoredTable):
    """A merge-on-read table in which newer rows replace all older rows with the same non-null ``key``.

    It is partitioned by ``key_range``, a number derived from the key, such as ``id_range_bucket``. An upsert
    writes only the changed rows. Reads merge the changes into the affected partitions and scan all others
    directly. After ``compact_after`` upserts, compaction rewrites only the changed partitions.
    """

    key: Sequence[str]
    key_range: Column
    compact_after: int = 50

    def read(self) -> DataFrame:
        """Return the table's rows. Raises ``NotPublishedError`` if no version has been published."""
        versions.require_live_versions(self.spark, self.folder)
        return self._read_partitions(range(_MAX_PARTITIONS))

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return any rows matching ``keys_df`` (materialized, one row per key), reading only their partitions."""
        stored_df = self._read_partitions(self._partitions_of(keys_df))
        return join_lookup(stored_df, keys_df.select(*self.key), self.key, "left_semi")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._write_partitions(df, FULL)

    def replace_by_best(self, df: DataFrame, deduplicate: Deduplicator) -> None:
        """Overwrite the table with ``df``, deduplicated by key."""
        self._write_in_bulk(self._best(df, deduplicate), FULL)

    def merge(self, df: DataFrame, deduplicate: Deduplicator) -> None:
        """Merge ``df``, which should be materialized, with the stored rows and deduplicate by key.

        If there are too many keys to broadcast, every later read would have to shuffle their partitions to apply
        the changes, so those partitions are rewritten instead. Their stored rows are assumed to be deduplicated
        already, and those that ``df`` can't replace are copied without a shuffle.
        """
        keys_df = df.select(*self.key)
        if fits_broadcast(keys_df):
            self.upsert(
                deduplicate(
                    self.read_keys(materialize(keys_df.distinct())).unionByName(df), []
                )
            )
            return
        self._compact()
        candidates_df, unmatched_df = split_by_bloom_filter(
            self._read_partitions(self._partitions_of(df)), df, self.key
        )
        deduped_df = self._best(candidates_df.unionByName(df), deduplicate)
        self._write_in_bulk(
            unmatched_df.withColumn(_PARTITION_COLUMN, self._partition()).unionByName(
                deduped_df
            ),
            COMPACTED,
        )

    def upsert(self, df: DataFrame, clearing: DataFrame | None = None) -> None:
        """Insert or replace the rows of every key in ``df``. The operation is idempotent.

        Stored rows for the keys in ``clearing`` are deleted even if ``df`` has no replacement for them.
        """
        if clearing is not None:
            tombstones_df = clearing.select(
                *self.key, F.lit(True).alias(_TOMBSTONE_COLUMN)
            )
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write_partitions(df, CHANGES)
        if (
            sum(
                version.label == CHANGES
                for version in versions.get_live_versions(self.spark, self.folder)
            )
            >= self.compact_after
        ):
            self._compact()

    def _compact(self) -> None:
        base_paths, change_paths = self._layout(range(_MAX_PARTITIONS))
        if change_paths:
            # Keep the tombstones, so that a partition whose rows were all deleted is replaced too.
            self._write_partitions(
                self._overlay(base_paths, change_paths).drop(VERSION_COLUMN), COMPACTED
            )

    def _partition(self) -> Column:
        return F.pmod(self.key_range, F.lit(_MAX_PARTITIONS))

    def _partitions_of(self, keys_df: DataFrame) -> set[int]:
        return {
            partition
            for (partition,) in keys_df.select(self._partition()).distinct().collect()
        }

    def _best(self, df: DataFrame, deduplicate: Deduplicator) -> DataFrame:
        """Deduplicate after one shuffle by partition, splitting large partitions across tasks by key hash.

        The task count scales with the row count, so that sorts don't spill as the table grows.
        """
        df = df.dropna(subset=list(self.key))
        shuffle_cols = [_PARTITION_COLUMN]
        row_count, (hot_keys_df, large_partitions_df) = estimate_group_sizes(
            df.withColumn(_PARTITION_COLUMN, self._partition()), self.key, shuffle_cols
        )
        if hot_keys_df is not None:
            marked_df = mark_large_groups(df, hot_keys_df, self.key)
            deduped_hot_df = deduplicate(marked_df.filter(F.isnotnull(GROUP_ROWS)), [])
            df = (
                marked_df.filter(F.isnull(GROUP_ROWS))
                .unionByName(deduped_hot_df)
                .drop(GROUP_ROWS)
            )
            # Once deduplicated, a hot key no longer counts towards its partition's size.
            size_deltas_df = hot_keys_df.select(self._partition(), -F.col(GROUP_ROWS))
            sizes_df = (
                large_partitions_df.union(size_deltas_df)
                .groupBy(_PARTITION_COLUMN)
                .agg(F.sum(GROUP_ROWS).alias("count"))
            )
            large_partitions_df = find_large_groups(sizes_df, shuffle_cols, "count")
        partitioned_df = df.withColumn(_PARTITION_COLUMN, self._partition())
        num_tasks = max(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
            math.ceil(row_count / get_max_task_rows(self.spark)),
        )
        if large_partitions_df is not None:
            num_splits = F.ceil(
                F.coalesce(GROUP_ROWS, F.lit(1)) / get_max_task_rows(self.spark)
            )
            partitioned_df = mark_large_groups(
                partitioned_df, large_partitions_df, shuffle_cols
            ).withColumn("_part", F.pmod(F.xxhash64(*self.key), num_splits))
            shuffle_cols = [_PARTITION_COLUMN, "_part"]
            num_tasks = max(
                num_tasks, large_partitions_df.agg(F.sum(num_splits)).first()[0]
            )
        return deduplicate(
            partitioned_df.drop(GROUP_ROWS).repartition(num_tasks, *shuffle_cols),
            shuffle_cols,
        ).drop("_part")

    def _write_in_bulk(self, partitioned_df: DataFrame, label: str) -> None:
        self._write(partitioned_df, label, [_PARTITION_COLUMN], compression="zstd")

    def _write_partitions(self, df: DataFrame, label: str) -> None:
        # Rebalance to avoid one file per task and partition, while still splitting large partitions across tasks.
        self._write(
            df.withColumn(_PARTITION_COLUMN, self._partition()).hint(
                "rebalance", _PARTITION_COLUMN
            ),
            label,
            [_PARTITION_COLUMN],
        )

    def _layout(
        self, partitions: Collection[int]
    ) -> tuple[dict[int, str], dict[int, list[str]]]:
        """Return the path of each partition's base data, and the paths of its subsequent changes."""
        base_paths, change_paths = {}, defaultdict(list)
        for version in versions.get_live_versions(self.spark, self.folder):
            for path in files.glob_paths(
                self.spark, version.path, f"{_PARTITION_COLUMN}=*"
            ):
                if (partition := int(path.rpartition("=")[2])) not in partitions:
                    continue
                if version.label == CHANGES:
                    change_paths[partition].append(path)
                else:
                    base_paths[partition] = path
        return base_paths, change_paths

    def _read_partitions(self, partitions: Collection[int]) -> DataFrame:
        base_paths, change_paths = self._layout(partitions)
        df = self._scan(
            path
            for partition, path in base_paths.items()
            if partition not in change_paths
        )
        if change_paths:
            df = df.unionByName(self._overlay(base_paths, change_paths))
        return df.filter(F.isnull(_TOMBSTONE_COLUMN)).select(*self.schema.names)

    def _overlay(
        self, base_paths: dict[int, str], change_paths: dict[int, list[str]]
    ) -> DataFrame:
        """Apply the changes to the base data and return the current rows of the changed partitions."""
        changes_df = self._scan(
            path for paths in change_paths.values() for path in paths
        )
        latest_versions_df = materialize(
            changes_df.groupBy(*self.key).agg(
                F.max(VERSION_COLUMN).alias(VERSION_COLUMN)
            )
        )
        if any(len(paths) > 1 for paths in change_paths.values()):
            changes_df = join_lookup(
                changes_df, latest_versions_df, latest_versions_df.columns, "left_semi"
            )
        base_df = self._scan(
            path for partition, path in base_paths.items() if partition in change_paths
        )
        return join_lookup(
            base_df, latest_versions_df.select(*self.key), self.key, "left_anti"
        ).unionByName(changes_df)
