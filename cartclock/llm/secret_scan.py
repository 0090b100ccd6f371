"""Detect credentials in documents, including those nested under any number of encoding layers.

A worklist is seeded with the original text. Each layer is scanned and all of its decodings are enqueued,
until no new layers are found. Matches in a decoded layer are mapped back to offsets in the original text.
"""

import math
import re
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from cartclock.llm.batches import map_texts
from cartclock.llm.decoding import (
    COMPRESSED,
    ENCODING_HINT,
    Span,
    iter_decodings,
    fingerprint,
)

UNSCANNED = "unscanned"


class Rule(NamedTuple):
    """A secret detection rule. A ``pattern`` match is reported if its ``group`` has at least ``min_length`` characters.

    ``hint`` is an RE2 prefilter that must match every text containing such a secret; it lets most texts skip the scan.
    To be detected across a window boundary in a long stream, a match must fit in 2**18 characters, excluding spaces.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0
    hint: str = ""


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
        hint="(?i:passw|secret|token|api_?key)",
    ),
    Rule("access", "AKIA[A-Z0-9]+", min_length=16, hint="AKIA"),
    Rule("hex", "[0-9a-f]{32,}", min_length=32, hint="[0-9a-f]{32}"),
)


class Finding(NamedTuple):
    """A detected secret: its kind, its code point span (end exclusive), and its encodings, outermost first."""

    kind: str
    start: int
    end: int
    layers: tuple[str, ...]


class _Layer(NamedTuple):
    encoding: str = ""
    locate: Callable[[int, int], Span] | None = None
    outer: "_Layer | None" = None

    def trace(self, kind: str, start: int, end: int) -> Finding:
        """Map a span in this layer back to the original text."""
        layer, encodings = self, []
        while layer.outer is not None:
            start, end = layer.locate(start, end)
            encodings.append(layer.encoding)
            layer = layer.outer
        return Finding(kind, start, end, tuple(reversed(encodings)))


def scan_secrets(
    text: Column | str = "text",
    rules: Sequence[Rule] = RULES,
    spare_length: float = math.inf,
) -> Column:
    """Return an array of findings (``kind``, ``start``, ``end``, ``layers``) for each text.

    See ``find_secrets``. Null and empty texts have no findings. Each row is scanned independently, regardless of length.
    """
    prefilter = "|".join([ENCODING_HINT, *(rule.hint for rule in rules)])

    def scan_batch(texts: pa.Array) -> list[list[Finding]]:
        # Masking with pc.if_else would corrupt the strings when the array is a slice of a larger one.
        flagged_texts = zip(
            texts, pc.match_substring_regex(texts, prefilter).to_pylist()
        )
        return [
            find_secrets(text.as_py(), rules, spare_length) if is_candidate else []
            for text, is_candidate in flagged_texts
        ]

    return map_texts(
        text,
        scan_batch,
        "array<struct<kind string, start long, end long, layers array<string>>>",
    )


def find_secrets(
    text: str, rules: Sequence[Rule] = RULES, spare_length: float = math.inf
) -> list[Finding]:
    """Return the secrets in a text, sorted by start, then rule order, then end.

    Each rule yields its leftmost non-overlapping matches in each layer. Findings are deduplicated by kind and span,
    keeping the one with the fewest layers, so findings without layers are exactly the plain-text matches.

    Depth and size are unlimited by default: long compressed content is scanned in overlapping windows as it inflates.
    Set ``spare_length`` to bound the time spent on a decompression bomb. The total decoded length is then capped at
    ``spare_length`` plus 32 times the text length, and anything over the cap is reported as an ``UNSCANNED`` span.
    """
    findings_by_key: dict[tuple, Finding] = {}
    for finding in _scan_layers(text, rules, 32 * len(text) + spare_length):
        dedup_key = _finding_dedup_key(finding)
        if dedup_key not in findings_by_key or len(finding.layers) < len(
            findings_by_key[dedup_key].layers
        ):
            findings_by_key[dedup_key] = finding
    rule_order = {rule.kind: index for index, rule in enumerate(rules)}
    return sorted(
        findings_by_key.values(),
        key=lambda finding: (
            finding.start,
            rule_order.get(finding.kind, len(rules)),
            finding.end,
        ),
    )


def _scan_layers(
    text: str, rules: Sequence[Rule], length_budget: float
) -> Iterator[Finding]:
    """Yield the findings from all layers. Each decompressed window gets its own worklist, which is drained first."""
    yield from _match_rules(text, _Layer(), rules)
    # A character is at most four bytes, so a stream truncated at this limit is guaranteed to exceed the budget.
    worklists = [
        (deque([(_Layer(), iter(iter_decodings(text, 4 * length_budget + 4)))]), {})
    ]
    inflated_depths: dict[tuple, int] = {}
    while worklists:
        worklist, decoded_depths = worklists[-1]
        if not worklist:
            worklists.pop()
            continue
        outer, decodings = worklist[0]
        if (decoded := next(decodings, None)) is None:
            worklist.popleft()
            continue
        layer = _Layer(decoded.encoding, decoded.locate, outer)
        layer_span = layer.trace(UNSCANNED, 0, len(decoded.text))
        if len(decoded.text) > length_budget:
            yield layer_span
            continue
        length_budget -= len(decoded.text)
        # Identical text from the same source span means a cycle, or the same layers decoded in a different order.
        visited_key = fingerprint(decoded.text), layer_span.start, layer_span.end
        min_depths = (
            inflated_depths if decoded.encoding == COMPRESSED else decoded_depths
        )
        if len(layer_span.layers) < min_depths.get(visited_key, math.inf):
            min_depths[visited_key] = len(layer_span.layers)
            yield from _match_rules(decoded.text, layer, rules)
            if decoded.encoding == COMPRESSED:
                worklists.append((worklist := deque(), {}))
            worklist.append(
                (layer, iter(iter_decodings(decoded.text, 4 * length_budget + 4)))
            )


def _finding_dedup_key(finding: Finding) -> tuple:
    """Return a finding's deduplication key. Compressed streams omit the end, which can vary between decodings if corrupt."""
    return finding[:2] if COMPRESSED in finding.layers else finding[:3]


def _match_rules(text: str, layer: _Layer, rules: Sequence[Rule]) -> Iterator[Finding]:
    for rule in rules:
        for match in re.finditer(rule.pattern, text, re.ASCII):
            if len(match[rule.group]) >= rule.min_length:
                yield layer.trace(rule.kind, *match.span())
