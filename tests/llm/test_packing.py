"""Tests for tokenization and sequence packing: lossless round trips and near-minimal padding."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartclock.llm import queries
from cartclock.llm.packing import (
    PackSettings,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
    pack_pieces,
)
from cartclock.llm.tokens import ID_TYPE, CachingWordEncoder, tokenize_into_pieces
from cartclock.sources.tables import create_small_df
from tests.llm.corpus import documents, prose, table, with_extra_columns
from tests.samples import values

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "'s",
    "'",
    "a",
    "Word",
    "7",
    "!",
    ",",
    "é",
    "ß",
    "語",
    "😀",
]
FRAGMENTS += [
    "<|endoftext|>",
    "\N{NO-BREAK SPACE}",
    "\N{EM SPACE}",
    "\x85",
    "\x1c",
    "\x00",
]


def _get_tokenizer_path(name=queries.TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(_get_tokenizer_path())


def _ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def _validate_and_count_sequences(packed_df, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the sequence count."""
    pieces_pdf = packed_df.toPandas().sort_values("offset")
    end_offsets = pieces_pdf.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - pieces_pdf.length == pieces_pdf.offset
    ).all() and end_offsets.max() <= capacity
    return pieces_pdf.sequence_id.nunique()


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "word_bpe_49k.json"])
def test_caching_word_encoder_matches_tokenizer(name):
    reference_tokenizer = Tokenizer.from_file(_get_tokenizer_path(name))
    encoder = CachingWordEncoder(reference_tokenizer.to_str())

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def assert_token_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [[*part.tolist(), 0] for part in np.split(ids, offsets[1:-1])] == [
            _ids(reference_tokenizer, text) for text in texts
        ]

    assert_token_ids_match()


def test_sample_corpus_is_split_correctly_and_packed_near_optimally(
    spark, medium_data, tokenizer
):
    expected = []
    for row in table(medium_data, "documents"):
        ids = np.array(_ids(tokenizer, row["text"]), ID_TYPE)
        starts = [0, *range(len(ids) % 2_048 or 2_048, len(ids), 2_048)]
        for piece_index, (start, piece) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected.append(
                (
                    row["doc_id"],
                    piece_index,
                    start,
                    len(piece),
                    zlib.crc32(piece.tobytes()),
                )
            )
    packed_df = queries.packed_pieces(spark, medium_data)
    assert sorted(values(packed_df.drop("sequence_id", "offset"))) == sorted(expected)
    assert _validate_and_count_sequences(packed_df, 2_048) <= 1.01 * math.ceil(
        sum(record[3] for record in expected) / 2_048
    )


def test_assembled_sequences_round_trip_null_duplicate_and_long_documents(
    spark, tokenizer
):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, prose(20_000, 4)),
        (5, " a" * 63),
    ]
    docs_df = with_extra_columns(documents(spark, rows), "ids", "piece")
    packed_df = pack_documents(
        docs_df, _get_tokenizer_path(), PackSettings(capacity=64)
    )
    assembled = values(assemble_sequences(packed_df), "sequence_id", "ids")
    sequences = {
        sequence_id: np.frombuffer(ids, ID_TYPE).tolist()
        for sequence_id, ids in assembled
    }
    recovered_tokens = Counter()
    for row in packed_df.collect():
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        recovered_tokens.update(
            (row.doc_id, position, token)
            for position, token in enumerate(ids, row.start)
        )
    assert recovered_tokens == Counter(
        (doc_id, *entry)
        for doc_id, text in rows
        for entry in enumerate(_ids(tokenizer, text))
    )
    assert recovered_tokens.total() == sum(map(len, sequences.values()))


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bin_ids, offsets = best_fit_decreasing(np.array([1, 7, 4, 5, 3]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([3, 1, 3, 3, 1], [9, 0, 5, 0, 7])


def test_tree_merge_combines_underfilled_bins_across_partitions(spark):
    pieces_df = create_small_df(
        spark, [(n, 5) for n in range(32)], "piece int, length long"
    ).repartition(32)
    packed_df = pack_pieces(
        pieces_df, PackSettings(capacity=80, group_items=4, fan_in=2)
    )
    assert sorted(values(packed_df, "piece")) == list(range(32))
    assert _validate_and_count_sequences(packed_df, 80) <= 3


def test_unmergeable_bins_do_not_accumulate_at_tree_root(spark):
    rng = random.Random(0)
    pieces_df = create_small_df(
        spark, [(rng.randint(51, 60),) for _ in range(400)], "length long"
    )
    assert (
        _validate_and_count_sequences(
            pack_pieces(
                pieces_df, PackSettings(capacity=100, group_items=16, fan_in=2)
            ),
            100,
        )
        == 400
    )


def test_all_underfilled_bins_can_be_filled_from_other_partitions(spark):
    long_df = spark.range(16, numPartitions=1).selectExpr("60L AS length")
    short_df = spark.range(16, numPartitions=16).selectExpr("40L AS length")
    packed_df = pack_pieces(
        long_df.union(short_df), PackSettings(capacity=100, group_items=32, fan_in=16)
    )
    assert _validate_and_count_sequences(packed_df, 100) == 16


def test_merging_continues_until_no_sequences_can_be_combined(spark):
    long_df = spark.range(40, numPartitions=1).selectExpr("55 + id AS length")
    short_df = spark.range(8, numPartitions=8).selectExpr("20 + 3 * id AS length")
    packed_df = pack_pieces(
        long_df.union(short_df), PackSettings(capacity=100, group_items=6, fan_in=2)
    )
    sequence_lengths = sorted(
        values(packed_df.groupBy("sequence_id").sum("length"), "sum(length)")
    )
    assert (
        packed_df.count() == 48
        and _validate_and_count_sequences(packed_df, 100) == len(sequence_lengths)
        and sequence_lengths[0] + sequence_lengths[1] > 100
    )


def test_handles_invalid_lengths_column_name_collisions_and_empty_input(spark):
    pieces_df = with_extra_columns(
        create_small_df(spark, zip([None, 0, 11, 10]), "length int"),
        "bin",
        "row",
        "OFFSET",
        "a.b",
    )
    packed_df = pack_pieces(pieces_df, PackSettings(capacity=10))
    assert packed_df.columns == ["length", "bin", "row", "a.b", "sequence_id", "offset"]
    assert dict(values(packed_df, "length", "offset")) == {
        None: None,
        0: None,
        11: None,
        10: 0,
    }
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), _get_tokenizer_path())
        ).collect()
        == []
    )
