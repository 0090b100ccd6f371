"""Utilities for running NumPy code over Arrow batches in size-bounded chunks."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays are tens of times larger than the input text, so this keeps worker memory under 100 MB.
_TARGET_SLICE_BYTES = 1 << 21


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text ``i`` maps to ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


class _PickleWithCode(NamedTuple):
    """Wrapper that unpickles as ``value``, using cloudpickle so that its class need not be importable."""

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_to_workers[Tool](spark: SparkSession, value: Tool) -> Broadcast[Tool]:
    """Broadcast a fixed-size object so that it is deserialized once per Python worker rather than once per task."""
    return spark.sparkContext.broadcast(_PickleWithCode(value))


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the Unicode replacement character."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    text: Column | str,
    kernel: Callable[[pa.Array], pa.Array | Sequence],
    return_type: str,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF. It must return one value of the DDL type ``return_type`` per input text.

    The kernel receives whole, non-null texts in chunks of about 2 MB.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(kernel(texts[chunk]), arrow_type)
                for chunk in iter_text_slices(texts)
            ]
        )

    return F.arrow_udf(apply, spark_type)(sanitize_text(text))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of roughly equal byte size over an array of non-null texts, without splitting any text.

    Unused Arrow pool memory is released after each slice, since a long-lived worker would otherwise retain it.
    """
    slice_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
        // _TARGET_SLICE_BYTES
    )
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    ):
        yield slice(start, stop)
        pa.default_memory_pool().release_unused()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int, target_bytes: int = 1 << 24
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables, flushing once the row or byte target is reached."""
    buffer: list[pa.RecordBatch] = []
    buffered_rows = buffered_bytes = 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows = buffered_rows + batch.num_rows
        buffered_bytes = buffered_bytes + batch.nbytes
        if buffered_rows >= target_rows or buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows, buffered_bytes = [], 0, 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each ``(start, length)`` pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of non-null texts, along with each text's offset."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def texts_from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from UTF-8 bytes and 64-bit offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts on ASCII whitespace. Dictionary encoding lets callers process each distinct word once."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    offsets = lengths_to_offsets(is_nonempty)[
        lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
    ]
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[is_nonempty], offsets
    )
