"""Detection of license names and license texts in documents, including modified texts.

All templates are indexed in one suffix automaton. Streaming a document's words through it gives the longest
template match ending at each word. Long matches that appear in the same order in the document and in a
template are then chained, and a chain that covers enough of its template is reported as a finding.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from cartclock.llm.batches import (
    TokenizedTexts,
    map_texts,
    split_words,
    texts_from_bytes,
    utf8_bytes,
)
from cartclock.llm.license_templates import TEMPLATES, Template
from cartclock.llm.suffix_automaton import SuffixAutomaton

_RESULT_SCHEMA = """n_words long, findings array<struct<
    label string, exact boolean, start long, end long, template_start long, template_end long, coverage double>>"""

# Lowercase A-Z and replace every non-alphanumeric ASCII character with a space.
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_CASE_FOLD_TABLE = np.frombuffer(
    bytes(byte if byte in _WORD_BYTES else 0x20 for byte in range(256)).lower(),
    np.uint8,
)


@dataclass(frozen=True)
class ChainSettings:
    """Thresholds for chaining matches into a finding. Lengths are in words."""

    min_match: int = 4
    max_gap: int = 30
    """Maximum unmatched words between consecutive matches in a chain, in each of the document and the template."""
    min_coverage: float = 0.5


class _MatchSpan(NamedTuple):
    """The document offsets, template offsets and matched word count of a match or a chain of matches."""

    start: int
    end: int
    template_start: int
    template_end: int
    covered: int


def scan_licenses(
    text: Column | str = "text",
    templates: Sequence[Template] = TEMPLATES,
    settings: ChainSettings = ChainSettings(),
) -> Column:
    """Return a struct with each text's ``n_words`` and its ``findings``, ordered by position in the text.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A finding has
    its template's ``label`` and ``exact``, its zero-based, end-exclusive word offsets in the text (``start``,
    ``end``) and in the template (``template_start``, ``template_end``), and its ``coverage`` of the
    template. Every occurrence of an exact template is reported. Where chains overlap, only the
    best-scoring one is reported.

    Null and empty texts have no words and no findings. Each row is scanned independently and is never truncated.
    """
    return map_texts(text, LicenseScanner(templates, settings).scan, _RESULT_SCHEMA)


class LicenseScanner:
    """Scans batches of texts using a suffix automaton built from license templates."""

    def __init__(self, templates: Sequence[Template], settings: ChainSettings) -> None:
        words = _words(pa.array([template.text for template in templates], pa.string()))
        sequences = [
            words.codes[start:stop].tolist() for start, stop in pairwise(words.offsets)
        ]
        if not sequences or min(map(len, sequences)) < 2 or settings.min_match < 2:
            raise ValueError(
                "There must be templates, and templates and matches must have at least two words"
            )
        self._templates = templates
        self._settings = settings
        self._sequences = sequences
        self._vocabulary = words.vocabulary
        self._automaton = SuffixAutomaton(sequences)
        self._pairs = np.array(
            [
                first << 32 | second
                for tokens in sequences
                for first, second in pairwise(tokens)
            ]
        )

    def scan(self, texts: pa.Array) -> list[dict]:
        """Return the word count and findings for each text."""
        words = _words(texts)
        vocab_mapping = pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1)
        tokens = vocab_mapping.to_numpy().astype(np.int64)[words.codes]
        matches: defaultdict[int, defaultdict[int, list[_MatchSpan]]] = defaultdict(
            lambda: defaultdict(list)
        )
        for row, start, stop in self._stretches(tokens, words.offsets):
            for template_id, match in self._maximal_matches(
                tokens[start:stop].tolist(), start - int(words.offsets[row])
            ):
                matches[row][template_id].append(match)
        return [
            {
                "n_words": word_count,
                "findings": self._findings(matches[row]) if row in matches else [],
            }
            for row, word_count in enumerate(np.diff(words.offsets).tolist())
        ]

    def _stretches(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(row, start, stop)`` for each run of tokens whose bigrams all occur in the templates.

        Outside these runs no match is longer than one word, so the automaton can skip most of a typical text.
        """
        is_template_bigram = np.zeros(len(tokens) + 1, bool)
        candidate_starts = np.flatnonzero((tokens[:-1] >= 0) & (tokens[1:] >= 0))
        is_template_bigram[candidate_starts + 1] = np.isin(
            tokens[candidate_starts] << 32 | tokens[candidate_starts + 1], self._pairs
        )
        is_template_bigram[offsets] = False
        starts, inclusive_ends = (
            np.flatnonzero(is_template_bigram[1:] != is_template_bigram[:-1])
            .reshape(-1, 2)
            .T
        )
        rows = np.searchsorted(offsets, starts, side="right") - 1
        return zip(rows.tolist(), starts.tolist(), (inclusive_ends + 1).tolist())

    def _maximal_matches(
        self, tokens: list[int], offset: int
    ) -> Iterator[tuple[int, _MatchSpan]]:
        """Yield the maximal matches that are long enough or cover a whole template, ordered by end offset."""
        for end, (state, max_length) in enumerate(
            self._automaton.matching_statistics(tokens), start=1
        ):
            for (template_id, template_end), length in self._automaton.occurrences(
                state, max_length, 2
            ).items():
                sequence = self._sequences[template_id]
                is_chainable = (
                    length >= self._settings.min_match
                    and not self._templates[template_id].exact
                )
                if is_chainable or length == len(sequence):
                    lookahead = tokens[end : end + 1]
                    if (
                        not lookahead
                        or lookahead != sequence[template_end : template_end + 1]
                    ):
                        doc_end = offset + end
                        yield template_id, _MatchSpan(
                            doc_end - length,
                            doc_end,
                            template_end - length,
                            template_end,
                            length,
                        )

    def _findings(
        self, matches_by_template: dict[int, list[_MatchSpan]]
    ) -> list[tuple]:
        findings, candidate_chains = [], []
        for template_id, matches in matches_by_template.items():
            if self._templates[template_id].exact:
                findings += [(span, template_id) for span in matches]
            else:
                min_covered = self._settings.min_coverage * len(
                    self._sequences[template_id]
                )
                chains = _chain_matches(matches, self._settings.max_gap)
                candidate_chains += [
                    (chain, template_id)
                    for chain in chains
                    if chain.covered >= min_covered
                ]

        # Rank chains by matched words minus unmatched template words, best first.
        candidate_chains.sort(
            key=lambda entry: (
                len(self._sequences[entry[1]]) - 2 * entry[0].covered,
                entry,
            )
        )
        used_positions: set[int] = set()
        for chain, template_id in candidate_chains:
            if used_positions.isdisjoint(range(chain.start, chain.end)):
                used_positions.update(range(chain.start, chain.end))
                findings.append((chain, template_id))
        return [
            self._describe(span, template_id) for span, template_id in sorted(findings)
        ]

    def _describe(self, span: _MatchSpan, template_id: int) -> tuple:
        label, _, is_exact = self._templates[template_id]
        return (
            label,
            is_exact,
            *span[:4],
            span.covered / len(self._sequences[template_id]),
        )


def _words(texts: pa.Array) -> TokenizedTexts:
    data, offsets = utf8_bytes(texts)
    return split_words(texts_from_bytes(_CASE_FOLD_TABLE[data], offsets))


def _chain_matches(matches: list[_MatchSpan], max_gap: int) -> list[_MatchSpan]:
    """Return the highest-coverage chain ending at each match, given one template's matches sorted by end offset."""
    chains: list[_MatchSpan] = []
    for match in matches:
        best_chain = match
        for chain in reversed(chains):
            if match.start - chain.end > max_gap:
                break
            added_words = min(
                match.covered,
                match.end - chain.end,
                match.template_end - chain.template_end,
            )
            is_within_gap = match.template_start - chain.template_end <= max_gap
            if (
                is_within_gap
                and added_words > 0
                and chain.covered + added_words > best_chain.covered
            ):
                best_chain = chain._replace(
                    end=match.end,
                    template_end=match.template_end,
                    covered=chain.covered + added_words,
                )
        chains.append(best_chain)
    return chains
