"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cartclock.llm import queries
from cartclock.llm.components import connected_components
from cartclock.llm.minhash import (
    CirculantMinHash,
    meets_jaccard_threshold,
    find_similar_sets,
)
from cartclock.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    find_near_duplicates,
    join_tile,
)
from cartclock.sources.tables import create_small_df
from tests.llm.corpus import documents, prose, table, with_extra_columns, words
from tests.samples import values


def _shingles(text, shingle_size):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(1, len(tokens) - shingle_size + 1))
    } - {()}


def _reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def _brute_force_near_dedup(rows, shingle_size):
    shingles = {doc_id: _shingles(text, shingle_size) for doc_id, text in rows}

    def is_similar(a, b):
        overlap = (
            len(a & b) if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) else 0
        )
        return overlap and 100 * overlap >= 80 * (len(a) + len(b) - overlap)

    component_ids = _reference_connected_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_similar(*map(shingles.get, pair))
        ),
    )
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    )


def _apply_random_edits(base_words, num_edits, rng):
    edited_words = list(base_words)
    for position in rng.sample(range(len(base_words)), num_edits):
        edited_words[position] = f"edit{rng.randrange(3)}"
    return " ".join(edited_words)


def test_sample_corpus_groups_match_brute_force(spark, medium_data):
    rows = [(row["doc_id"], row["text"]) for row in table(medium_data, "documents")]
    assert sorted(
        values(queries.near_duplicate_groups(spark, medium_data))
    ) == _brute_force_near_dedup(rows, 4)


def test_finds_near_threshold_groups_not_connected_by_a_pivot(spark, as_if_huge):
    rng = random.Random(0)
    base_words = words(120, "base")
    shared_prefix = words(60, "passage")
    chain_words = words(700, "ribbon")
    texts = [
        _apply_random_edits(base_words, rng.choice([1, 2, 2, 2, 3]), rng)
        for _ in range(250)
    ]
    texts += [
        " ".join(shared_prefix + words(rng.randrange(5, 40), n)) for n in range(100)
    ]
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 600, 10)]
    texts += [texts[0]] * 200
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), NearDedupSettings(block_shingles=8_000)
    )
    assert sorted(values(result_df.drop("text_hash"))) == _brute_force_near_dedup(
        enumerate(texts), 5
    )


def test_recomputed_tile_returns_same_edges_regardless_of_row_order():
    rows = [
        {
            "node": n,
            "component": n,
            "shingles": list(range(n, n + 50)),
            "block": 0,
            "low_block": 0,
            "high_block": 0,
        }
        for n in range(30)
    ]
    shuffled_tiles = (
        pa.Table.from_pylist(random.Random(seed).sample(rows, len(rows)))
        for seed in range(2)
    )
    edges, recomputed_edges = (join_tile(tile, 80) for tile in shuffled_tiles)
    assert edges.num_rows == 29 and edges.equals(recomputed_edges)


def test_handles_nulls_short_and_long_texts_duplicates_and_column_name_collisions(
    spark,
):
    long_text = prose(200_000, "long")
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Two\tWords"),
        (6, " two words "),
        (7, "words two"),
    ]
    rows += [
        (8, "É"),
        (9, "é"),
        (None, "two words"),
        (6, " two words "),
        (6, "other"),
        (11, f"{long_text} end"),
        (10, long_text),
    ]
    docs_df = with_extra_columns(
        documents(spark, rows), "kept", "node", "text_hash", "row", "a.b"
    )
    assert Counter(
        values(find_near_duplicates(docs_df), "doc_id", "component_id", "kept")
    ) == Counter(
        [(n, n, True) for n in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, None)]
        + [(6, 5, False)] * 2
        + [(11, 10, False)]
    )
    deduped_df = drop_near_duplicates(docs_df.filter("doc_id BETWEEN 5 AND 6"))
    assert deduped_df.columns == docs_df.columns and sorted(
        values(deduped_df, "doc_id", "text")
    ) == [rows[4], (6, "other")]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("shared", [100, 500, 900])
def test_minhash_signatures_estimate_jaccard_similarity(shared):
    elements = np.random.default_rng(shared).integers(-(2**63), 2**63 - 1, 2_000)
    signature_a, signature_b = CirculantMinHash(512, 4, seed=0).signatures(
        [elements[:1_000], elements[1_000 - shared : -shared]]
    )
    assert (signature_a == signature_b).mean() == pytest.approx(
        shared / (2_000 - shared), abs=0.03
    )


def test_long_texts_share_lsh_buckets_only_with_near_duplicates():
    rng = np.random.default_rng(0)
    sets = [np.sort(rng.integers(-(2**63), 2**63 - 1, 1_000_000)) for _ in range(4)]
    *unrelated_buckets, near_duplicate_buckets = CirculantMinHash(
        32, 4, seed=0
    ).buckets([*sets, np.delete(sets[0], np.s_[::10])])
    assert (
        len(np.unique(unrelated_buckets)) == 4 * 32
        and (near_duplicate_buckets == unrelated_buckets[0]).any()
    )


def test_majority_set_optimization_matches_pairwise_jaccard():
    rng = np.random.default_rng(0)
    sets = [
        np.flatnonzero(rng.random(40) < density)
        for density in rng.choice([0.3, 0.9, 0.9], 120)
    ]
    for probe, matches in zip(sets, find_similar_sets(sets, sets[30:], 80)):
        assert matches.tolist() == [
            n
            for n, candidate in enumerate(sets[30:])
            if meets_jaccard_threshold(probe, candidate, 80)
        ]
    assert meets_jaccard_threshold(
        np.arange(4), np.arange(5), 80
    ) and not meets_jaccard_threshold(np.arange(79), np.arange(99), 80)


def test_connected_components_on_long_path_large_star_and_random_edges(
    spark, as_if_huge
):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(200)] + [(-n, -1) for n in range(2, 200)]
    edges += [
        (1_000 + rng.randrange(300), 1_000 + rng.randrange(300)) for _ in range(150)
    ]
    rng.shuffle(edges)
    actual = values(
        connected_components(create_small_df(spark, edges, "a long, b long"))
    )
    nodes = {node for edge in edges for node in edge}
    expected = _reference_connected_components(nodes, edges)
    assert (
        len(actual) == len(nodes)
        and _reference_connected_components(nodes, actual) == expected
    )
    assert len({component for _, component in actual}) == len(set(expected.values()))
