"""Main text extraction for web pages, using a conditional random field (CRF) over their leaf blocks.

Each block is in one of four states: before the main text, part of it, an inset within it, or after it.
Using three separate boilerplate states lets the transitions model that an article resumes after an ad,
but not after the reader comments. Viterbi decoding finds the most likely state sequence for each page.
"""

from dataclasses import dataclass
from itertools import compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartclock.llm.batches import map_texts, sanitize_text
from cartclock.llm.crf import ChainCRF
from cartclock.llm.html_blocks import Page, parse_page
from cartclock.llm.html_features import (
    extract_block_features,
    infer_labels_from_markup,
    to_bytes,
    to_matrix,
)
from cartclock.llm.html_layouts import generate_synthetic_pages
from cartclock.llm.samples import bounded_sample, lot, trim_to_budget
from cartclock.workspace import stage

BEFORE, MAIN, INSET, AFTER = STATES = range(4)
BLOCK_SEPARATOR = "\n\n"


@dataclass(frozen=True)
class Extractor:
    """Main text extractor backed by a trained block-level CRF."""

    chain: ChainCRF

    def main_text(self, html: Column | str = "html") -> Column:
        """Return the main text of each page: its main blocks in page order, separated by blank lines.

        Character references are decoded, and whitespace within a block, including line breaks, is collapsed
        to a single space. Null, empty and boilerplate-only pages yield an empty string. Malformed markup is
        repaired as in ``parse_page``. Each row is processed independently and is never truncated.
        """
        return map_texts(html, self._extract, "string")

    def _extract(self, html_batch: pa.Array) -> list[str]:
        page_texts, features = [], []
        for html in html_batch.to_pylist():
            page = parse_page(html)
            page_texts.append([block.text for block in page.blocks])
            features += extract_block_features(page)
        states = self.chain.viterbi(
            to_matrix(to_bytes(features)),
            np.array([len(blocks) for blocks in page_texts]),
        )
        is_main = iter((states == MAIN).tolist())
        return [
            BLOCK_SEPARATOR.join(compress(blocks, islice(is_main, len(blocks))))
            for blocks in page_texts
        ]


def train_extractor(
    labelled_df: DataFrame,
    max_pages: int = 2_000,
    max_blocks: int = 200_000,
    seed: int = 0,
) -> Extractor:
    """Train an extractor on pages with ``html`` and ``main_text`` (the expected output of ``Extractor.main_text``).

    Training uses a random sample of at most ``max_pages`` pages and ``max_blocks`` blocks in total. Rows with
    a null in either column are ignored. With no training examples, the extractor finds no main text.
    """

    @F.arrow_udf("features binary, states array<int>")
    def build_examples(html_batch: pa.Array, main_texts: pa.Array) -> pa.Array:
        pages = zip(map(parse_page, html_batch.to_pylist()), main_texts.to_pylist())
        examples = [
            (
                to_bytes(extract_block_features(page)),
                _align_block_states(page, main_text),
            )
            for page, main_text in pages
        ]
        return pa.array(
            examples,
            pa.struct({"features": pa.binary(), "states": pa.list_(pa.int32())}),
        )

    sample_key = lot(seed, "html").alias("lot")
    sample_df = bounded_sample(
        labelled_df.select("html", "main_text").dropna(), max_pages, sample_key
    )
    examples_df = sample_df.select(
        sample_key,
        build_examples(sanitize_text("html"), sanitize_text("main_text")).alias(
            "example"
        ),
    )
    train_df = trim_to_budget(
        examples_df.select("lot", "example.*"),
        F.size("states"),
        max_blocks,
        F.col("lot"),
    )
    table = train_df.toArrow().sort_by("lot")
    features = to_matrix(b"".join(table["features"].to_pylist()))
    states = pc.list_flatten(table["states"]).to_numpy()
    lengths = pc.list_value_length(table["states"]).to_numpy()
    return Extractor(
        ChainCRF.fit(features, states, lengths, len(STATES), max_iterations=150)
    )


def label_by_markup(pages_df: DataFrame) -> DataFrame:
    """Return ``html`` and ``main_text`` for the pages whose markup unambiguously labels every block."""

    def infer_main_texts(html_batch: pa.Array) -> list[str | None]:
        return [
            _extract_text_from_markup(parse_page(html))
            for html in html_batch.to_pylist()
        ]

    return stage(
        pages_df.select(
            "html", map_texts("html", infer_main_texts, "string").alias("main_text")
        )
    ).dropna()


def train_without_labels(
    pages_df: DataFrame, max_pages: int = 200, seed: int = 0
) -> Extractor:
    """Train an extractor for an unlabelled crawl (``page_id``, ``html``).

    The training set combines ``generate_synthetic_pages`` with the pages that ``label_by_markup`` can label
    in a sample of at most ``max_pages`` pages.
    """
    sample_df = bounded_sample(
        pages_df.select("page_id", "html"), max_pages, lot(seed, "page_id")
    )
    return train_extractor(
        label_by_markup(sample_df).unionByName(
            generate_synthetic_pages(pages_df.sparkSession, seed=seed)
        ),
        seed=seed,
    )


def _extract_text_from_markup(page: Page) -> str | None:
    labels = infer_labels_from_markup(page)
    return (
        None
        if labels is None
        else BLOCK_SEPARATOR.join(block.text for block in compress(page.blocks, labels))
    )


def _align_block_states(page: Page, main_text: str) -> list[int]:
    """Align the blocks of ``main_text`` with the page's blocks, in order, and return each page block's state."""
    block_texts = [block.text for block in page.blocks]
    main_indices = []
    for target_text in main_text.split(BLOCK_SEPARATOR):
        try:
            main_indices.append(
                block_texts.index(
                    " ".join(target_text.split()),
                    main_indices[-1] + 1 if main_indices else 0,
                )
            )
        except ValueError:
            continue
    states = np.full(len(block_texts), BEFORE)
    if main_indices:
        states[main_indices[0] :], states[main_indices[-1] :] = INSET, AFTER
        states[main_indices] = MAIN
    return states.tolist()
