"""Mix sources to target weights, in shards that are each an unbiased sample of the whole mix.

Each document gets a pseudorandom sample key (the ``lot`` column), and a block is a source's documents with
keys in one range. Each source's target is converted to an exact quota of blocks. A binary tree splits the
quotas among the shards, with one multivariate hypergeometric draw per node, as if all blocks had been
shuffled together. Every shard then takes a disjoint range of each source's permuted blocks and shuffles
their documents.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartclock.llm.samples import lot
from cartclock.operators.ranking import with_row_numbers, with_running_totals
from cartclock.operators.skew import broadcast_left_join, join_lookup
from cartclock.sources.tables import create_small_df
from cartclock.workspace import stage

# Takes a DataFrame with one row per ``source`` and its ``source_size``, and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]

_SAMPLE_KEY_BUCKETS = 256
_LEVELS_PER_PASS = 8
# NumPy's hypergeometric sampler needs a population under one billion, so the block size grows beyond this count.
_MAX_BLOCKS = 500_000_000
# A prime larger than any quota, so multiplying by it permutes the integers modulo the quota.
_STRIDE = 2**31 - 1
_NODE_SCHEMA = (
    "first_shard long, shards long, source_key string, first_slot long, slots long"
)


@dataclass(frozen=True)
class MixSettings:
    """Size and shard layout of a mix. Sizes use the same unit as the document size."""

    budget: float = 1.0
    """The size of the mix, as a multiple of the size of the corpus."""
    max_epochs: int = 2
    """Maximum number of passes over any source."""
    block_size: int = 4_096
    blocks_per_shard: int = 256
    max_shards: int = 100_000
    """Maximum number of shards. Shards grow as needed to stay within this limit."""
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A sampled mix and its per-source targets."""

    rows: DataFrame
    """One row per document occurrence: its columns, ``epoch`` (from 0) and ``shard``. Each shard is one shuffled partition."""
    targets: DataFrame
    """One row per ``source``, with ``source_key``, ``source_size``, ``weight`` and ``target``."""


def word_count(text_col: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(
        F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def source_key(source_col: Column | str = "source") -> Column:
    """Return a non-null join key that is unique to each source, including the null source."""
    return F.coalesce(F.concat(F.lit(":"), source_col), F.lit("")).alias("source_key")


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Return a weighting that looks up weights by source name. Unlisted sources get no weight."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        weights_df = create_small_df(
            sources_df.sparkSession, weights.items(), "source string, weight double"
        )
        return broadcast_left_join(sources_df, weights_df, ["source"])

    return add_weights


def cycled_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        numbered_df = with_row_numbers(
            sources_df, [], [F.asc_nulls_last("source")], "place"
        )
        weight = F.lit([float(weight) for weight in weights])[
            ((F.col("place") - 1) % len(weights)).cast("int")
        ]
        return numbered_df.withColumn("weight", weight).drop("place")

    return add_weights


def mix_sources(
    docs_df: DataFrame,
    weighting: Weighting,
    settings: MixSettings = MixSettings(),
    size: Column | None = None,
) -> Mix:
    """Sample a mix of whole documents from ``docs_df`` (``doc_id``, ``source``, and any columns ``size`` uses).

    ``size`` defaults to the word count of ``text``. The budget is split among sources by weight. Each target
    is capped at ``max_epochs`` times its source's size, and the excess is redistributed to the other sources
    by weight. Each source's contribution is within half a document of its target, and no document is repeated
    until all documents of its source have been used equally often. The result depends only on the rows and
    the seed.

    Null is treated as a regular source, and a null or negative size or weight counts as 0. Rows of a source
    that share an id are sampled together as one document. A row with a null id is identified by its text, or
    by ``size`` if given. Input columns named ``epoch`` or ``shard`` are replaced. Empty input produces an
    empty mix.
    """
    fallback_id = F.when(
        F.isnull("doc_id"), F.col("text") if size is None else size.cast("string")
    )
    sample_key = lot(settings.seed, "doc_id", fallback_id).alias("lot")
    size = F.greatest(word_count() if size is None else size, F.lit(0)).cast("long")
    sample_keys_df = stage(
        docs_df.select("source", source_key(), sample_key, size.alias("size"))
    )
    source_sizes_df = stage(
        sample_keys_df.groupBy("source", "source_key").agg(
            F.sum("size").alias("source_size")
        )
    )
    targets_df = _allocate_targets(
        stage(
            weighting(source_sizes_df).withColumn(
                "weight", F.greatest("weight", F.lit(0.0))
            )
        ),
        settings,
    )
    quotas_df = stage(_compute_block_quotas(sample_keys_df, targets_df, settings))

    rows_df = join_lookup(
        docs_df.select(F.struct("*").alias("row"), source_key(), sample_key),
        quotas_df,
        ["source_key"],
        "inner",
    )
    num_copies = F.col("epochs") + (F.col("lot") < F.col("cut")).cast("long")
    repeated_df = rows_df.filter(num_copies > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), num_copies.cast("int") - 1))
    )
    block_id = F.col("epoch") * F.col("blocks") + F.floor(
        F.col("lot") * F.col("blocks")
    )
    slotted_df = repeated_df.select(
        "row",
        "source_key",
        "lot",
        "epoch",
        (block_id * _STRIDE % F.col("quota")).alias("slot"),
    )
    num_blocks = quotas_df.agg(F.sum("quota")).first()[0] or 1
    num_shards = min(
        math.ceil(num_blocks / settings.blocks_per_shard), settings.max_shards
    )
    assigned_df = join_lookup(
        slotted_df,
        stage(_assign_slots_to_shards(quotas_df, num_shards, settings.seed)),
        ["source_key", "slot"],
        "inner",
    )
    sharded_df = assigned_df.repartitionById(num_shards, F.col("shard").cast("int"))
    shuffled_df = sharded_df.sortWithinPartitions(F.xxhash64("lot", "epoch"))
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs_df.columns
        if name.lower() not in ("epoch", "shard")
    ]
    return Mix(shuffled_df.select(*passthrough_cols, "epoch", "shard"), targets_df)


def _allocate_targets(sources_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``target`` by water-filling: raise the size per unit of weight until uncapped sources use the remaining budget."""
    weight = F.col("weight")
    max_size = (F.col("source_size") * settings.max_epochs).cast("double")
    size_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = max_size <= weight * size_per_weight
        remaining_budget = F.sum("source_size") * settings.budget - F.sum(
            F.when(is_capped, max_size).otherwise(0)
        )
        num_capped, next_size_per_weight = sources_df.agg(
            F.count_if(is_capped),
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight))),
        ).first()
        if next_size_per_weight is None or num_capped == prev_num_capped:
            return sources_df.withColumn(
                "target", F.least(max_size, weight * size_per_weight)
            )
        size_per_weight = max(size_per_weight, next_size_per_weight)
        prev_num_capped = num_capped


def _compute_block_quotas(
    sample_keys_df: DataFrame, targets_df: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return each sampled source's full ``epochs``, partial-epoch cutoff (``cut``), ``blocks`` per epoch and ``quota``."""
    block_size = max(
        settings.block_size,
        (targets_df.agg(F.sum("target")).first()[0] or 0) / _MAX_BLOCKS,
    )
    full_epochs = F.floor(F.col("target") / F.col("source_size"))
    active_sources_df = targets_df.filter(F.col("target") > 0).select(
        "source_key",
        full_epochs.alias("epochs"),
        F.ceil(F.col("source_size") / block_size).alias("blocks"),
        (F.col("target") - full_epochs * F.col("source_size")).alias("rest"),
    )
    plan_df = active_sources_df.join(
        _find_sampling_cutoffs(
            sample_keys_df, active_sources_df.filter(F.col("rest") > 0)
        ),
        "source_key",
        "left",
    ).fillna(0.0, ["cut"])
    partial_epoch_blocks = F.when(
        F.col("cut") > 0, F.least(F.floor(F.col("cut") * F.col("blocks")) + 1, "blocks")
    ).otherwise(0)
    quotas_df = plan_df.withColumn(
        "quota", F.col("epochs") * F.col("blocks") + partial_epoch_blocks
    )
    return quotas_df.filter(F.col("quota") > 0).drop("rest")


def _find_sampling_cutoffs(
    sample_keys_df: DataFrame, sources_df: DataFrame
) -> DataFrame:
    """Return, per source, the sample key below which the total document size is closest to its remainder (``rest``).

    A histogram locates the key bucket where the running total reaches the remainder, so only that bucket is sorted.
    """
    bucketed_df = sample_keys_df.withColumn(
        "range", F.floor(F.col("lot") * _SAMPLE_KEY_BUCKETS)
    )
    histogram_df = bucketed_df.groupBy("source_key", "range").agg(
        F.sum("size").alias("size")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source_key").orderBy("range")
    ) - F.col("size")
    cumulative_df = histogram_df.withColumn("before", preceding_size).join(
        sources_df, "source_key"
    )
    shortfall = (F.col("rest") - F.col("before")).alias("missing")
    cutoff_buckets_df = cumulative_df.filter(
        (shortfall >= 0) & (shortfall < F.col("size"))
    ).select("source_key", "range", shortfall)

    candidates_df = join_lookup(
        bucketed_df, stage(cutoff_buckets_df), ["source_key", "range"], "inner"
    )
    doc_sizes_df = stage(
        candidates_df.groupBy("source_key", "range", "missing", "lot").agg(
            F.sum("size").alias("size")
        )
    )
    running_totals_df = with_running_totals(
        doc_sizes_df, ["source_key"], ["lot"], {"reached": F.col("size")}
    )
    exceeds_target = F.col("reached") - F.col("size") / 2 > F.col("missing")
    cutoff = F.when(exceeds_target, F.col("lot")).otherwise(
        (F.col("range") + 1) / _SAMPLE_KEY_BUCKETS
    )
    return running_totals_df.groupBy("source_key").agg(F.min(cutoff).alias("cut"))


def _assign_slots_to_shards(
    quotas_df: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Return the ``shard`` for each ``slot`` in ``[0, quota)`` of each source."""
    zero = F.lit(0).cast("long")
    nodes_df = quotas_df.select(
        zero, F.lit(num_shards).cast("long"), "source_key", zero, "quota"
    ).toDF("first_shard", "shards", "source_key", "first_slot", "slots")

    def expand_node(node: pa.Table) -> pa.Table:
        return split_node(node, _LEVELS_PER_PASS, seed)

    for _ in range(0, (num_shards - 1).bit_length(), _LEVELS_PER_PASS):
        nodes_df = nodes_df.groupBy("first_shard").applyInArrow(
            expand_node, _NODE_SCHEMA
        )
    slots = F.sequence("first_slot", F.col("first_slot") + F.col("slots") - 1)
    return nodes_df.select(
        "source_key",
        F.explode(slots).alias("slot"),
        F.col("first_shard").alias("shard"),
    )


def split_node(node: pa.Table, levels: int, seed: int) -> pa.Table:
    """Recursively split a node of the shard tree ``levels`` deep, stopping early at single shards.

    A node has one row for each source with slots in it. The lower half of its shards samples its share of
    the slots without replacement, and the upper half gets the rest.
    """
    first_shard = node["first_shard"][0].as_py()
    num_shards = node["shards"][0].as_py()
    if num_shards == 1 or levels == 0:
        return node
    node = node.sort_by("source_key")
    first_slots = node["first_slot"].to_numpy()
    slot_counts = node["slots"].to_numpy()
    num_lower_shards = num_shards // 2
    rng = np.random.default_rng([seed % 2**64, first_shard, num_shards])
    lower_counts = rng.multivariate_hypergeometric(
        slot_counts, int(slot_counts.sum()) * num_lower_shards // num_shards
    )

    def build_subtree(
        start_shard: int, shard_count: int, start_slots: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        columns = [
            np.full(len(node), start_shard),
            np.full(len(node), shard_count),
            node["source_key"],
            start_slots,
            counts,
        ]
        return split_node(
            pa.table(columns, names=node.column_names).filter(counts > 0),
            levels - 1,
            seed,
        )

    upper_subtree = build_subtree(
        first_shard + num_lower_shards,
        num_shards - num_lower_shards,
        first_slots + lower_counts,
        slot_counts - lower_counts,
    )
    return pa.concat_tables(
        [
            build_subtree(first_shard, num_lower_shards, first_slots, lower_counts),
            upper_subtree,
        ]
    )
