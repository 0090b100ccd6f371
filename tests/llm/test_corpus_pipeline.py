"""End-to-end tests that each corpus pipeline stage's output propagates to the next stage."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from cartclock.llm import queries
from cartclock.workspace import stage
from tests.llm.corpus import table, with_extra_columns


def test_each_stage_processes_previous_stage_output(spark, small_data):
    docs = queries.read_corpus_table(spark, small_data, "documents")
    edge_cases = [(-1, None, None, None, None), (-2, "", "en", "src0", 0)]
    edge_cases += [(None, "Of the and to, in a was the.", None, None, 0)]
    docs = with_extra_columns(
        docs.union(spark.createDataFrame(edge_cases, docs.schema)),
        "score",
        "kept",
        "row",
        "size",
    )
    results = [docs]
    for _, transform in corpus_pipeline.STAGES:
        results.append(stage(transform(spark, results[-1], small_data)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    _, filtered, line_deduped, near_deduped, mixed, packed = (
        result.collect() for result in results
    )

    retained_ids = {row.doc_id for row in filtered}
    assert retained_ids.isdisjoint([-1, -2])
    assert all(
        (label["doc_id"] in retained_ids) == label["quality"]
        for label in table(small_data, "labels")
    )

    assert {row.doc_id for row in line_deduped} == retained_ids and all(
        row.n_chars == len(row.text) for row in line_deduped
    )
    counts_before, counts_after = (
        Counter(
            line
            for row in rows
            for line in set(row.text.split("\n"))
            if len(line) >= 20
        )
        for rows in (filtered, line_deduped)
    )
    assert (
        max(counts_before.values()) >= 3 > max(counts_after.values())
        and counts_before.keys() == counts_after.keys()
    )

    assert set(near_deduped) < set(line_deduped)
    assert (
        max(Counter(row.text for row in near_deduped if row.text.strip()).values()) == 1
    )

    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 2
    word_counts = [
        sum(len(row.text.split()) for row in rows) for rows in (near_deduped, mixed)
    ]
    assert 1.4 < word_counts[1] / word_counts[0] < 1.6

    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert all(
        len(row.ids) == 4 * row.length and row.offset + row.length <= 2_048
        for row in packed
    )


def test_empty_input_produces_no_sequences(spark, small_data, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_table(f"{small_data}/{name}").slice(0, 0), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
