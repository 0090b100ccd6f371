"""Pack document pieces into fixed-capacity training sequences with minimal padding.

Each partition packs its own pieces with best-fit decreasing, without a shuffle. Nearly full bins are
final. Underfull bins become the items of another best-fit round that spans several partitions, and this
repeats up a merge tree until one group remains. An underfull bin is finalized early only when it has no
room for even the least-filled bin of its round.
"""

import bisect
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartclock.llm.batches import coalesce_batches
from cartclock.llm.tokens import (
    PIECE_SCHEMA,
    make_piece_tokenizer,
    select_tokenizer_input,
)
from cartclock.operators.skew import join_lookup
from cartclock.workspace import stage

_PLACEMENT_SCHEMA = "bin long, offset long, fill long, is_open boolean"


@dataclass(frozen=True)
class PackSettings:
    """Sequence capacity and merge tree configuration."""

    capacity: int = 2_048
    nearly_full: float = 0.99
    """Fill ratio at which a bin is excluded from later merge rounds."""
    group_items: int = 100_000
    """Approximate number of items that one task packs at a time."""
    fan_in: int = 8
    """Approximate maximum number of groups from one merge round that form one group in the next."""

    def __post_init__(self) -> None:
        if self.capacity < 1 or not 2 <= self.fan_in <= self.group_items:
            raise ValueError(
                "capacity must be positive, and fan_in between 2 and group_items"
            )


def pack_pieces(
    pieces: DataFrame, settings: PackSettings = PackSettings()
) -> DataFrame:
    """Bin-pack the rows of ``pieces`` by ``length``, adding ``sequence_id`` and ``offset`` columns.

    The pieces of a sequence are contiguous from offset 0. Sequence ids are arbitrary, and existing
    columns with those two names are replaced. Duplicate rows are placed separately. A row whose length
    is null, less than 1 or greater than the capacity cannot be placed and gets null in both columns.
    """
    wrapped_df = pieces.select(F.struct("*").alias("row"), F.col("length").cast("long"))
    schema = StructType(
        [wrapped_df.schema["row"], *StructType.fromDDL(_PLACEMENT_SCHEMA)]
    )
    return _finalize_packing(
        wrapped_df.mapInArrow(
            lambda batches: _pack_partition(batches, settings), schema
        ),
        settings,
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    settings: PackSettings = PackSettings(),
    end_id: int = 0,
) -> DataFrame:
    """Fuse ``tokenize_into_pieces`` and ``pack_pieces`` so that token ids pass through Python only once."""
    tokenize = make_piece_tokenizer(
        docs.sparkSession, tokenizer_file, settings.capacity, end_id
    )

    def tokenize_and_pack(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        wrapped = (
            pa.record_batch({"row": batch.to_struct_array(), "length": batch["length"]})
            for batch in tokenize(batches)
        )
        return _pack_partition(wrapped, settings)

    schema = f"row struct<{PIECE_SCHEMA}>, {_PLACEMENT_SCHEMA}"
    return _finalize_packing(
        select_tokenizer_input(docs).mapInArrow(tokenize_and_pack, schema), settings
    )


def _finalize_packing(
    locally_packed_df: DataFrame, settings: PackSettings
) -> DataFrame:
    # Materialize first, because a piece's bin depends on which rows happen to share its partition.
    packed_df = _resolve_merged_placements(stage(locally_packed_df), "row", settings)
    names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in ("sequence_id", "offset")
    ]
    passthrough_cols = (F.col("row")[name].alias(name) for name in names)
    return packed_df.select(
        *passthrough_cols, F.col("bin").alias("sequence_id"), "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: ``sequence_id``, ``doc_ids``, ``offsets``, ``length``, ``ids``.

    The offsets mark where each document starts, for building attention masks. Unplaced pieces are dropped.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.filter(F.isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(
            sorted_pieces["doc_id"].alias("doc_ids"),
            sorted_pieces["offset"].alias("offsets"),
            F.sum("length").alias("length"),
            concatenated_ids.alias("ids"),
        )
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, longest first, to the fullest bin that has enough free space.

    Return each item's bin id (the index of the first item placed in that bin) and its offset in the bin.
    """
    bin_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    free_sizes: list[int] = []
    bins_by_free_size: defaultdict[int, list[int]] = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_idx = bisect.bisect_left(free_sizes, length)
        if best_fit_idx == len(free_sizes):
            bin_id, free_size = item, capacity
        else:
            free_size = free_sizes[best_fit_idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit_idx]
        bin_ids[item], offsets[item] = bin_id, capacity - free_size
        if not bins_by_free_size[free_size - length]:
            bisect.insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
    return bin_ids, offsets


def _pack_group(
    item_ids: np.ndarray, lengths: np.ndarray, settings: PackSettings
) -> pa.Table:
    """Pack one group of items. Each bin takes the id of its first item and stays open unless it is nearly full."""
    bin_indices, offsets = best_fit_decreasing(lengths, settings.capacity)
    fills = np.bincount(bin_indices, lengths, len(lengths)).astype(np.int64)[
        bin_indices
    ]
    is_underfull = fills < settings.nearly_full * settings.capacity
    return pa.table(
        {
            "bin": item_ids[bin_indices],
            "offset": offsets,
            "fill": fills,
            "is_open": is_underfull,
        }
    )


def _pack_partition(
    batches: Iterable[pa.RecordBatch], settings: PackSettings
) -> Iterator[pa.RecordBatch]:
    next_id = TaskContext.get().partitionId() << 33
    for group in coalesce_batches(batches, settings.group_items):
        lengths = group["length"].fill_null(0).to_numpy()
        fits = (lengths > 0) & (lengths <= settings.capacity)
        placements = _pack_group(
            next_id + np.flatnonzero(fits), lengths[fits], settings
        )
        next_id += group.num_rows
        aligned = placements.take(pa.array(np.cumsum(fits) - 1, mask=~fits))
        yield from aligned.add_column(0, group.field("row"), group["row"]).to_batches()


def _resolve_merged_placements(
    placed_df: DataFrame,
    item_col: str,
    settings: PackSettings,
    level: int = 0,
    num_groups: int = 1,
) -> DataFrame:
    """Recursively merge one round's open bins and return each item's final ``bin`` and ``offset``."""
    min_fill = (
        placed_df.filter("is_open").agg(F.min("fill")).first()[0] or settings.capacity
    )
    # Bins only grow, so a bin without room for the least-filled one can never be merged.
    is_open = (
        F.col("is_open") & (F.col("fill") <= settings.capacity - min_fill)
    ).eqNullSafe(True)
    open_bins_df = placed_df.filter(is_open & (F.col("offset") == 0)).select(
        "bin", "fill"
    )
    merged_df = _merge_bins(
        open_bins_df, settings, level + 1, num_groups // settings.fan_in
    )
    bin_mapping_df = merged_df.select(
        F.col("item").alias("bin"),
        F.col("bin").alias("new_bin"),
        F.col("offset").alias("shift"),
    )
    remapped_df = join_lookup(
        placed_df.filter(is_open), bin_mapping_df, ["bin"], "inner"
    ).select(
        item_col,
        F.col("new_bin").alias("bin"),
        (F.col("offset") + F.col("shift")).alias("offset"),
    )
    return (
        placed_df.filter(~is_open)
        .select(item_col, "bin", "offset")
        .unionByName(remapped_df)
    )


def _merge_bins(
    bins_df: DataFrame, settings: PackSettings, level: int, min_groups: int
) -> DataFrame:
    """Pack underfull bins as items and return the final ``bin`` and ``offset`` of each ``item``."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("bin")
        placements = _pack_group(
            group["bin"].to_numpy(), group["fill"].to_numpy(), settings
        )
        return placements.add_column(0, "item", group["bin"])

    num_groups = max(1, min_groups, math.ceil(bins_df.count() / settings.group_items))
    # Merging terminates: the least-filled bin fits into any other, and bins are rehashed into new groups at each level.
    grouped = bins_df.withColumn(
        "group", F.pmod(F.xxhash64("bin", F.lit(level)), F.lit(num_groups))
    ).groupBy("group")
    placed_df = stage(
        grouped.applyInArrow(pack_group, f"item long, {_PLACEMENT_SCHEMA}")
    )
    return (
        placed_df
        if num_groups == 1
        else stage(
            _resolve_merged_placements(placed_df, "item", settings, level, num_groups)
        )
    )
