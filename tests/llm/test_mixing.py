"""Tests for source mixing: target sizes, sampling and shard assignment."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartclock.llm import queries
from cartclock.llm.mixing import (
    MixSettings,
    cycled_weights,
    fixed_weights,
    mix_sources,
    split_node,
)
from cartclock.sources.tables import create_small_df
from tests.llm.corpus import table, with_extra_columns
from tests.samples import values


def _create_doc_sizes_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, source string, size long")


def _reference_budget_allocation(sizes, weights, budget):
    capped = set()
    while True:
        scale = (budget - sum(2 * sizes[s] for s in capped)) / sum(
            weights[s] for s in sizes if s not in capped
        )
        if (
            next_capped := {s for s in sizes if weights[s] * scale > 2 * sizes[s]}
        ) == capped:
            return {s: min(weights[s] * scale, 2 * sizes[s]) for s in sizes}
        capped = next_capped


def test_sample_corpus_mix_meets_source_targets(spark, medium_data):
    result_pdf = queries.source_mix(spark, medium_data).toPandas()
    sizes = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in table(medium_data, "documents")
    }
    assert dict(zip(result_pdf.doc_id, result_pdf["size"])) == sizes and len(
        result_pdf
    ) == len(sizes)
    totals = result_pdf.groupby("source")["size"].sum().to_dict()
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(totals))}
    targets = _reference_budget_allocation(totals, weights, 1.5 * sum(totals.values()))
    for source, docs in result_pdf.groupby("source"):
        assert set(docs.source_size) == {totals[source]} and list(set(docs.target)) == [
            pytest.approx(targets[source])
        ]
        assert abs(docs.taken.sum() - targets[source]) <= docs["size"].max() / 2
        sample_counts = docs.taken / docs["size"]
        assert (
            set(sample_counts) <= {0, 1, 2}
            and sample_counts.max() - sample_counts.min() <= 1
        )


def test_shards_are_balanced_proportional_shuffled_and_independent_of_partitioning(
    spark, as_if_huge
):
    docs_df = _create_doc_sizes_df(
        spark, [(n, "common" if n % 10 else "rare", 10) for n in range(12_000)]
    )
    weights = fixed_weights({"common": 3, "rare": 1})
    config = MixSettings(0.6, block_size=20, blocks_per_shard=12)
    mixed_pdf = (
        mix_sources(docs_df, weights, config, F.col("size"))
        .rows.withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert (mixed_pdf.task == mixed_pdf.shard).all()
    assert Counter(mixed_pdf.source) == {"common": 5_400, "rare": 1_800}
    assert not mixed_pdf.duplicated(["doc_id", "epoch"]).any()
    assert 256 < mixed_pdf.shard.nunique() == mixed_pdf.shard.max() + 1
    for _, shard_group in mixed_pdf.groupby(
        mixed_pdf.shard * 3 // (mixed_pdf.shard.max() + 1)
    ):
        assert len(shard_group) == pytest.approx(2_400, rel=0.1)
        assert (shard_group.source == "rare").mean() == pytest.approx(0.25, abs=0.05)
    assert (mixed_pdf.source != mixed_pdf.source.shift()).mean() == pytest.approx(
        2 * 0.25 * 0.75, abs=0.05
    )

    repartitioned_pdf = mix_sources(
        docs_df.repartition(7), weights, config, F.col("size")
    ).rows.toPandas()
    assert (
        repartitioned_pdf.groupby("shard")
        .doc_id.agg(list)
        .equals(mixed_pdf.groupby("shard").doc_id.agg(list))
    )


def test_split_node_assigns_each_slot_once_with_hypergeometric_variance():
    quotas = {"a": 6_000, "b": 3_990, "c": 10}
    columns = {
        "first_shard": [0] * 3,
        "shards": [500] * 3,
        "source_key": list(quotas),
        "first_slot": [0] * 3,
    }
    leaves_pdf = split_node(
        pa.table({**columns, "slots": list(quotas.values())}), levels=9, seed=0
    ).to_pandas()
    assert leaves_pdf.groupby("first_shard").slots.sum().to_dict() == dict.fromkeys(
        range(500), 20
    )
    for source, rows in leaves_pdf.groupby("source_key"):
        assigned_slots = [
            slot
            for start, count in zip(rows.first_slot, rows.slots)
            for slot in range(start, start + count)
        ]
        assert sorted(assigned_slots) == list(range(quotas[source]))
    assert np.var(leaves_pdf.query("source_key == 'a'").slots) == pytest.approx(
        20 * 0.6 * 0.4, rel=0.2
    )


def test_handles_nulls_empty_and_long_texts_duplicates_and_column_name_collisions(
    spark,
):
    rows = [
        (1, "B", "a\x0bb\N{NO-BREAK SPACE}c"),
        (1, "B", "a b"),
        (None, "B", "a"),
        (2, "a", None),
        (3, "", "x y"),
    ]
    rows += [(4, None, "word " * 500_000), (5, None, "")]
    docs_df = create_small_df(spark, rows, "doc_id long, source string, text string")
    mix = mix_sources(
        with_extra_columns(docs_df, "lot", "Shard", "a.b"),
        cycled_weights([5, 2, 1]),
        MixSettings(budget=3),
    )
    assert set(values(mix.targets, "source", "source_size", "weight", "target")) == {
        ("", 2, 5, 4),
        ("B", 5, 2, 10),
        ("a", 0, 1, 0),
        (None, 500_000, 5, 1_000_000),
    }
    assert mix.rows.columns == [
        "doc_id",
        "source",
        "text",
        "lot",
        "a.b",
        "epoch",
        "shard",
    ]
    assert Counter(values(mix.rows, "doc_id")) == {1: 4, None: 2, 3: 2, 4: 2, 5: 2}


def test_rows_with_null_ids_meet_target_without_shard_skew(spark):
    rows = [(None, "web", f"page {n}") for n in range(600)]
    docs_df = create_small_df(spark, rows, "doc_id long, source string, text string")
    mix = mix_sources(
        docs_df,
        cycled_weights([1]),
        MixSettings(budget=0.5, block_size=20, blocks_per_shard=3),
    )
    rows_per_shard = Counter(values(mix.rows, "shard"))
    assert rows_per_shard.total() == 300 and max(rows_per_shard.values()) < 60


def test_source_without_weight_and_empty_input_produce_no_rows(spark):
    docs_df = _create_doc_sizes_df(
        spark, [(1, None, 10), (2, "unnamed", 10), (3, None, None)]
    )
    mix = mix_sources(docs_df, fixed_weights({None: 1}), size=F.col("size"))
    assert sorted(values(mix.rows, "doc_id")) == [1, 1, 3, 3]
    assert (
        mix_sources(
            _create_doc_sizes_df(spark, []), cycled_weights([1]), size=F.col("size")
        ).rows.collect()
        == []
    )
