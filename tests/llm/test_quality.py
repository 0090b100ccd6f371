"""Tests for the quality classifier. Low-quality texts are synthetic and deliberately corrupted."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartclock.llm import queries
from cartclock.llm.quality import keep_good_documents, train_quality_model
from cartclock.sources.tables import create_small_df
from tests.llm.corpus import documents, prose, table, with_extra_columns
from tests.samples import values


def _generate_low_quality_text(count, seed):
    return prose(count, seed).replace(" ", "$$$ ")


def _create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [
            (n, prose(90, n) if n % 3 else _generate_low_quality_text(90, n))
            for n in range(90)
        ],
    )
    return train_quality_model(
        docs_df, _create_labels_df(spark, [(n, int(n % 3 > 0)) for n in range(90)])
    )


def test_predicts_held_out_labels(spark, medium_data):
    predictions = {
        row.doc_id: row for row in queries.quality_scores(spark, medium_data).collect()
    }
    assert len(predictions) == len(table(medium_data, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions.values()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions.values()
    )
    held_out = [
        label
        for label in table(medium_data, "labels")
        if predictions[label["doc_id"]].held_out
    ]
    for quality in (0, 1):
        is_correct = [
            predictions[label["doc_id"]].predicted == quality
            for label in held_out
            if label["quality"] == quality
        ]
        assert np.mean(is_correct) >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    labels = table(small_data, "labels")
    for label in labels:
        label["quality"] ^= zlib.crc32(str(label["doc_id"]).encode()) % 5 == 0
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{small_data}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert values(queries.quality_scores(spark, str(tmp_path))) == values(
        queries.quality_scores(spark, small_data)
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    good_text = prose(27 * 6, "good")
    bad_text = _generate_low_quality_text(27 * 3, "bad")
    ((line_scores, score),) = values(
        documents(spark, [(1, f"{good_text}\n{bad_text}")]).select(
            model.line_scores(), model.score()
        )
    )
    assert np.round(line_scores).tolist() == [1] * 6 + [0] * 3
    assert score == pytest.approx(
        np.average(
            line_scores, weights=list(map(len, f"{good_text}\n{bad_text}".split("\n")))
        )
    )


def test_ambiguous_line_score_depends_on_adjacent_lines(spark, model):
    texts = [
        f"{generate_text(27, 1)}\nKa$$ lo mi nu\n{generate_text(27, 2)}"
        for generate_text in (prose, _generate_low_quality_text)
    ]
    good_context_scores, bad_context_scores = values(
        documents(spark, enumerate(texts)).select(model.line_scores())
    )
    assert good_context_scores[1] > 0.5 > bad_context_scores[1]


def test_handles_null_blank_duplicate_and_very_long_texts(spark, model):
    texts = [
        None,
        "",
        " \n\t\n",
        prose(300_000, 1),
        "é" * 3_000_000,
        prose(50, 2),
        prose(50, 2),
        _generate_low_quality_text(50, 3),
    ]
    docs_df = with_extra_columns(
        documents(spark, [(None, text) for text in texts]), "score", "quality"
    )
    scores = values(docs_df.select(model.score()))
    assert scores[:3] == [0, 0, 0] and scores[3] > 0.9 and 0 <= scores[4] <= 1
    filtered_df = keep_good_documents(docs_df.filter("length(text) < 1000"), model)
    assert values(filtered_df) == [(None, prose(50, 2), "score", "quality")] * 2


def test_training_skips_uninformative_rows_and_respects_max_lines(spark):
    rows = [
        (1, prose(90, 1)),
        (1, prose(90, 1)),
        (2, _generate_low_quality_text(90, 2)),
        (3, None),
        (None, "x"),
        (4, _generate_low_quality_text(9_000, 4)),
    ]
    docs_df = with_extra_columns(documents(spark, rows), "quality", "lot", "x")
    labels_df = _create_labels_df(
        spark, [(1, 1), (2, 0), (2, 1), (3, 1), (None, 1), (4, 1), (5, None), (6, 0)]
    )
    bounded_model = train_quality_model(docs_df, labels_df, max_lines=100)
    reference_model = train_quality_model(
        documents(spark, rows[1:3]), _create_labels_df(spark, [(1, 1), (2, 0)])
    )
    np.testing.assert_array_equal(
        bounded_model.chain.emission, reference_model.chain.emission
    )


def test_handles_empty_label_or_document_tables(spark):
    docs_df = documents(spark, [(1, "Some text.")])
    empty_df = documents(spark, [])
    assert values(
        docs_df.select(
            train_quality_model(docs_df, _create_labels_df(spark, [])).score()
        )
    ) == [0.5]
    assert keep_good_documents(
        empty_df, train_quality_model(empty_df, _create_labels_df(spark, [(1, 1)]))
    ).isEmpty()
