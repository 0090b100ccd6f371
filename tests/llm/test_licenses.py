"""Tests for license scanning, against brute-force searches and on injected and edited license texts."""

import random
import re

import pytest

from cartclock.llm import queries
from cartclock.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES, Template
from cartclock.llm.licenses import scan_licenses
from cartclock.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import documents, prose, table, with_extra_columns
from tests.samples import values


def _words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def _reference_license_scan(text):
    words = _words(text)
    names = [(label, _words(name)) for label, name, _ in LICENSE_NAMES]
    matches = [
        (n, label)
        for n in range(len(words))
        for label, name in names
        if words[n : n + len(name)] == name
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def _get_inexact_findings(spark, texts):
    findings_df = documents(spark, enumerate(texts)).select(scan_licenses()["findings"])
    return [
        [finding for finding in findings if not finding.exact]
        for findings in values(findings_df)
    ]


def test_matching_statistics_and_occurrences_match_brute_force():
    rng = random.Random(0)
    for _ in range(200):
        *sequences, text = (
            [rng.randrange(3) for _ in range(rng.randint(1, 12))] for _ in range(4)
        )
        automaton = SuffixAutomaton(sequences)
        for end, (state, length) in enumerate(
            automaton.matching_statistics(text), start=1
        ):
            expected = {
                (sequence_index, stop): size
                for sequence_index, sequence in enumerate(sequences)
                for stop in range(1, len(sequence) + 1)
                for size in range(1, min(stop, end) + 1)
                if sequence[stop - size : stop] == text[end - size : end]
            }
            assert length == max(expected.values(), default=0)
            assert automaton.occurrences(state, length, 1) == expected


def test_name_detection_matches_brute_force_including_edge_cases(
    spark, small_data, tmp_path
):
    edge_cases = [None, "", "!?", "CC-BY cc_by\ncc cc BY", "mit license", "mit license"]
    edge_cases += ["MİT license, apache licenses, cc", "by"]
    edge_cases += [
        f"{prose(300_000, 1)} GNU general\tPublic/License",
        "gnu lesser general public license",
        "écc by",
    ]
    texts = (
        [row["text"] for row in table(small_data, "documents")]
        + edge_cases
        + [notice.text for notice in LICENSE_NOTICES]
    )
    docs = with_extra_columns(
        documents(spark, enumerate(texts)), "score", "scan"
    ).coalesce(1)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    report = sorted(queries.license_report(spark, str(tmp_path)).collect())
    assert [row[1:6] for row in report] == list(map(_reference_license_scan, texts))
    for row in report:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_distinguishes_similar_license_texts(spark):
    texts = [
        f"{prose(45, 1)}\n{notice.text}\n{prose(45, 2)}" for notice in LICENSE_NOTICES
    ]
    for notice, (finding,) in zip(LICENSE_NOTICES, _get_inexact_findings(spark, texts)):
        word_count = len(_words(notice.text))
        assert tuple(finding) == (
            notice.label,
            False,
            45,
            45 + word_count,
            0,
            word_count,
            1.0,
        )


def test_chains_matches_across_edits_but_not_large_gaps_or_reordering(spark):
    (words,) = (
        _words(notice.text) for notice in LICENSE_NOTICES if notice.label == "mit"
    )
    first, second, third = (
        " ".join(words[start : start + 30]) for start in (0, 30, 60)
    )
    edited = " ".join(
        "changed" if index % 12 == 6 else word for index, word in enumerate(words)
    )
    texts = [
        edited,
        f"{first} {prose(20, 1)} {second}",
        f"{edited} {prose(90, 1)} {edited}",
    ]
    texts += [f"{first} {prose(90, 1)} {second}", f"{third} {second} {first}"]
    coverages = [
        [finding.coverage for finding in findings]
        for findings in _get_inexact_findings(spark, texts)
    ]
    edited_coverage = pytest.approx(11 / 12, abs=0.03)
    assert coverages == [
        [edited_coverage],
        [60 / len(words)],
        [edited_coverage, edited_coverage],
        [],
        [],
    ]


def test_custom_templates_and_empty_input(spark):
    custom_templates = [Template("house", "in-house use only", exact=True)]
    (scan,) = values(
        documents(spark, [(1, "For IN HOUSE use only.")]).select(
            scan_licenses(templates=custom_templates)
        )
    )
    assert [(finding.label, finding.start) for finding in scan.findings] == [
        ("house", 1)
    ]
    assert documents(spark, []).select(scan_licenses()).collect() == []
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(templates=[Template("short", "GPL")])
