"""Tokenize documents and split them into pieces that fit in a training sequence."""

import json
import os
import string
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartclock.llm.batches import (
    lengths_to_offsets,
    broadcast_to_workers,
    offsets_to_segment_ids,
    iter_text_slices,
    texts_from_bytes,
    utf8_bytes,
    sanitize_text,
)

ID_TYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_MAX_CACHE_BYTES = 1 << 25
_WORDS_PER_CALL = 1_024


class CachingWordEncoder:
    """Produces the same token ids as the wrapped tokenizer, but caches the result for each distinct word.

    A plain byte-level tokenizer never merges a visible character with a following space, or a letter with
    following punctuation, so texts can safely be split there. Any other tokenizer receives unsplit texts.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._may_cut = _build_safe_split_table(json.loads(definition))
        self._memo = pa.table(
            {
                "word": pa.array([], pa.large_string()),
                "ids": pa.array([], pa.large_binary()),
            }
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each Spark task has one core, so extra threads would only waste memory and time.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return their concatenated token ids and the offset of each text's ids."""
        data, text_offsets = utf8_bytes(texts)
        # Identify a two-byte character by its lead byte.
        prev_bytes = data[:-1].astype(np.uint16)
        np.copyto(prev_bytes[1:], data[:-2], where=data[:-2] >> 5 == 0b110)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.ravel()[prev_bytes << 8 | data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = texts_from_bytes(data, boundaries).dictionary_encode()
        _, byte_offsets, id_bytes = (
            self._ids_of(words.dictionary).take(words.indices).buffers()
        )
        offsets = (
            np.frombuffer(byte_offsets, np.int64)[
                np.searchsorted(boundaries, text_offsets)
            ]
            // ID_TYPE.itemsize
        )
        return np.frombuffer(id_bytes or b"", ID_TYPE, offsets[-1]), offsets

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words. A full cache evicts its newest words, which tend to be the rarest."""
        while self._memo.nbytes > _MAX_CACHE_BYTES:
            self._memo = self._memo.slice(0, self._memo.num_rows * 3 // 4)
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[
            pc.index_in(self._memo["word"], words).fill_null(-1).to_numpy()
        ] = np.arange(self._memo.num_rows)
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = self._memo.num_rows + np.arange(len(cache_misses))
        word_batches = (
            words.take(cache_misses[start:][:_WORDS_PER_CALL])
            for start in range(0, len(cache_misses), _WORDS_PER_CALL)
        )
        self._memo = pa.concat_tables(
            [self._memo, *map(self._ask, word_batches)]
        ).combine_chunks()
        return self._memo["ids"].take(cache_indices[:-1]).combine_chunks()

    def _ask(self, words: pa.Array) -> pa.Table:
        encodings = self._tokenizer.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        ids = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        return pa.table(
            {
                "word": words,
                "ids": _ids_to_binary_array(
                    ids.values.to_numpy(), ids.offsets.to_numpy()
                ),
            }
        )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2_048, end_id: int = 0
) -> DataFrame:
    """Tokenize each row of ``docs`` (``doc_id``, ``text``), append ``end_id``, and split documents over ``capacity``.

    Only the first piece of a split document may be shorter than ``capacity``. The result has one row per piece:
    ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``, and ``ids`` as
    little-endian unsigned 32-bit integers. A null or empty text yields only ``end_id``. Duplicate rows and
    rows with a null id are tokenized like any other, and extra columns are dropped.

    ``tokenizer_file`` is a definition file for the ``tokenizers`` package. It only needs to be readable on the driver.
    """
    tokenize = make_piece_tokenizer(docs.sparkSession, tokenizer_file, capacity, end_id)
    return select_tokenizer_input(docs).mapInArrow(tokenize, PIECE_SCHEMA)


def select_tokenizer_input(docs: DataFrame) -> DataFrame:
    """Select the input columns for the function returned by ``make_piece_tokenizer``."""
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )


def make_piece_tokenizer(
    spark: SparkSession, tokenizer_file: str, capacity: int, end_id: int
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a ``mapInArrow`` function that converts batches of documents into batches of pieces."""
    encoder = broadcast_to_workers(
        spark, CachingWordEncoder(Path(tokenizer_file).read_text("utf-8"))
    )

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                ids, offsets = encoder.value.encode(batch["text"][row_slice])
                yield _split_into_pieces(
                    batch["doc_id"][row_slice],
                    np.insert(ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                    capacity,
                )

    return tokenize


def _build_safe_split_table(definition: dict) -> np.ndarray:
    """Build a lookup table, indexed by two adjacent characters' lead bytes, of splits guaranteed to preserve token ids."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    can_split = np.zeros((256, 256), bool)
    if (
        is_plain_byte_level
        and not definition.get("normalizer")
        and all(map(_is_plain_token, added_tokens))
    ):
        can_split[
            np.ix_(
                list(string.ascii_letters.encode()),
                list(f"{string.punctuation}\n".encode()),
            )
        ] = True
        # Visible ASCII and U+00C0 to U+07FF, none of which is whitespace.
        can_split[[*range(0x21, 0x7F), *range(0xC3, 0xE0)], ord(" ")] = True
        for token in added_tokens:
            can_split[:, list(token["content"].encode())] = False
    return can_split


def _is_plain_token(token: dict) -> bool:
    return not token["rstrip"] and not token["single_word"]


def _ids_to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets * ID_TYPE.itemsize),
        pa.py_buffer(ids.astype(ID_TYPE, copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
    doc_idx = offsets_to_segment_ids(piece_offsets)
    piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
    end = ((doc_lengths - 1) % capacity + 1)[doc_idx] + piece_idx * capacity
    length = np.minimum(end, capacity)
    payload = _ids_to_binary_array(ids, lengths_to_offsets(length)).cast(pa.binary())
    columns = [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        end - length,
        length,
        payload,
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])
