"""Score document quality with a conditional random field (CRF) that labels each line good or bad.

A line's features are its character and word statistics, plus those of the previous and next lines.
A document's score is the mean probability that a line is good, weighted by line length.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartclock.llm.batches import (
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_words,
    utf8_bytes,
)
from cartclock.llm.crf import ChainCRF
from cartclock.llm.samples import bounded_sample, lot, trim_to_budget
from cartclock.workspace import stage

BAD, GOOD = 0, 1

# Classes of UTF-8 bytes that start a character. The last class holds the lead bytes of all non-ASCII characters.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~" + bytes([*range(9), *range(14, 32), 127]),
    bytes(range(0xC0, 0x100)),
)
_BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES)
                if byte in members
            ),
            len(_BYTE_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)
_NUM_LINE_FEATURES = len(_BYTE_CLASSES) + 6

# Word count at which a line's confidence is 0.5; the ratios in shorter lines are mostly noise.
_HALF_CONFIDENCE_WORDS = 10
_SHORT_WORD_LENGTH = 3
_LONG_WORD_LENGTH = 20
_DOCUMENTS_PER_CHAIN = 2


@dataclass(frozen=True)
class QualityModel:
    """A fitted line-level quality model whose only input is the document text."""

    chain: ChainCRF

    def score(self, text: Column | str = "text") -> Column:
        """Return each document's quality score, from 0 to 1. Null, empty and blank texts score 0."""
        return map_texts(text, self._document_scores, "double")

    def line_scores(self, text: Column | str = "text") -> Column:
        """Return the probability that each line is good. A null or empty text is treated as one empty line."""
        return map_texts(text, self._line_scores, "array<double>")

    def _good_chances(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        probabilities = self.chain.marginals(
            _add_context_features(features, offsets), np.diff(offsets)
        )
        return probabilities[:, GOOD].clip(0, 1)

    def _line_scores(self, texts: pa.Array) -> pa.Array:
        features, _, offsets = _extract_line_features(texts)
        return pa.ListArray.from_arrays(offsets, self._good_chances(features, offsets))

    def _document_scores(self, texts: pa.Array) -> np.ndarray:
        features, lengths, offsets = _extract_line_features(texts)
        weighted_sums = np.add.reduceat(
            self._good_chances(features, offsets) * lengths, offsets[:-1]
        )
        return (weighted_sums / np.add.reduceat(lengths, offsets[:-1]).clip(1)).clip(
            0, 1
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4_000,
    max_lines: int = 200_000,
    seed: int = 0,
) -> QualityModel:
    """Train the line model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Training uses a random sample of at most ``max_documents`` labelled documents and ``max_lines`` total
    lines. Lines inherit their document's label, and documents are concatenated in pairs so that the model
    also sees quality transitions within a text.

    Labels other than 0 and 1, null ids and blank texts are ignored. Duplicate ids are reduced to their minimum
    label and maximum text. With no training examples, every non-blank text scores 0.5.
    """
    sample_key = lot(seed, "doc_id")
    valid_labels_df = (
        labels.filter(F.col("quality").isin(BAD, GOOD))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_labels_df = bounded_sample(
        stage(valid_labels_df.join(docs.select("doc_id").distinct(), "doc_id")),
        max_documents,
        sample_key,
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .filter(F.col("text").rlike(r"\S"))
    )
    deduped_df = texts.groupBy("doc_id", "quality").agg(F.max("text").alias("text"))
    features_df = stage(
        deduped_df.select(
            "doc_id",
            "quality",
            map_texts("text", _extract_flat_features, "array<float>").alias("x"),
        )
    )
    line_counts_df = features_df.select(
        "doc_id", (F.size("x") / _NUM_LINE_FEATURES).alias("lines")
    )
    within_budget_df = trim_to_budget(
        line_counts_df, F.col("lines"), max_lines, sample_key
    )
    sample = (
        features_df.join(F.broadcast(within_budget_df), "doc_id")
        .withColumn("lot", sample_key)
        .toArrow()
        .sort_by("lot")
    )

    features = pc.list_flatten(sample["x"]).to_numpy().reshape(-1, _NUM_LINE_FEATURES)
    line_counts = sample["lines"].to_numpy().astype(np.int64)
    chain_offsets = np.append(
        lengths_to_offsets(line_counts)[:-1:_DOCUMENTS_PER_CHAIN], len(features)
    )
    line_labels = np.repeat(sample["quality"].to_numpy().astype(np.intp), line_counts)
    return QualityModel(
        ChainCRF.fit(
            _add_context_features(features, chain_offsets),
            line_labels,
            np.diff(chain_offsets),
            2,
            penalty=0.1,
        )
    )


def keep_good_documents(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep the rows whose ``text`` scores at least ``threshold``. Duplicate rows are all kept or all dropped."""
    return docs.filter(model.score() >= threshold)


def _extract_flat_features(texts: pa.Array) -> pa.Array:
    features, _, offsets = _extract_line_features(texts)
    return pa.ListArray.from_arrays(offsets * _NUM_LINE_FEATURES, features.ravel())


def _extract_line_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a feature row per line, each line's trimmed length, and the row offset of each text.

    The first feature is a confidence weight for the others.
    """
    lines_per_text = pc.split_pattern(texts, "\n")
    offsets = lengths_to_offsets(pc.list_value_length(lines_per_text).to_numpy())
    lines = pc.ascii_trim_whitespace(lines_per_text.flatten())
    lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)

    data, byte_offsets = utf8_bytes(lines)
    num_classes = len(_BYTE_CLASSES) + 1
    class_counts = np.bincount(
        offsets_to_segment_ids(byte_offsets) * num_classes + _BYTE_CLASS_LOOKUP[data],
        minlength=len(lines) * num_classes,
    )
    char_class_ratios = (
        class_counts.reshape(-1, num_classes)[:, :-1] / lengths.clip(1)[:, None]
    )

    words = split_words(lines)
    word_counts = np.diff(words.offsets)
    word_line_ids = offsets_to_segment_ids(words.offsets)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    prev_codes = np.roll(words.codes, 1)
    prev_codes[words.offsets[:-1][word_counts > 0]] = -1

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(word_line_ids, values, len(lines)) / word_counts.clip(1)

    features = np.column_stack(
        [
            word_counts / (word_counts + _HALF_CONFIDENCE_WORDS),
            char_class_ratios,
            mean_over_words(
                word_lengths.clip(max=_LONG_WORD_LENGTH) / _LONG_WORD_LENGTH
            ),
            mean_over_words(word_lengths <= _SHORT_WORD_LENGTH),
            mean_over_words(words.codes == prev_codes),
            _count_repeats_per_line(word_line_ids, words.codes, len(lines))
            / word_counts.clip(1),
            lengths > 0,
        ]
    )
    return features.astype(np.float32), lengths, offsets


def _count_repeats_per_line(
    word_line_ids: np.ndarray, codes: np.ndarray, num_lines: int
) -> np.ndarray:
    sorted_keys = np.sort(word_line_ids << 32 | codes)
    return np.bincount(
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 32, minlength=num_lines
    )


def _add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate each line's raw and confidence-weighted features with the weighted features of its two neighbours."""
    weighted = features * features[:, :1]
    prev_weighted = np.roll(weighted, 1, axis=0)
    next_weighted = np.roll(weighted, -1, axis=0)
    prev_weighted[offsets[:-1]] = next_weighted[offsets[1:] - 1] = 0
    return np.hstack([features, weighted, prev_weighted, next_weighted])
