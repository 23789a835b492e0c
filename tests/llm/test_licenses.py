"""Test license signature matching, overlap suppression and word offsets on synthetic notices."""

import re

import pytest

from tests.llm.support import (
    to_multiset,
    create_documents,
    get_physical_plan,
    with_conflicting_columns,
)
from tillstar.llm import licenses
from tillstar.llm.license_signatures import SIGNATURES, Evidence, Signature
from tillstar.llm.licenses import scan_licenses
from tillstar.llm.queries import LICENSE_PHRASES

pytestmark = pytest.mark.usefixtures("few_rows")

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License.": ["mit", "mit"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License v3": ["agpl-3.0"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 "
    "of the License, or (at your option) any later version": ["gpl-2.0-or-later"],
    "a GNU Library General Public License": ["lgpl"],
    "GPLv3": ["gpl-3.0"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "CC-BY-NC-SA": ["cc-by-nc-sa"],
    "Creative Commons Attribution-ShareAlike 3.0": ["cc-by-sa-3.0"],
    "BSD-3-Clause-Clear": ["bsd-3-clause-clear"],
    "Dual-licensed: MPL 2.0 or the Eclipse Public Licence.": ["mpl-2.0", "epl"],
    "© 2020. Alle Rechte vorbehalten. All rights\nreserved": ["all-rights-reserved"]
    * 2,
    "Submit licenses to the apache licensee, mit Dank.": [],
}


def _extract_spans(matches):
    return [(match.label, match.first_word, match.last_word) for match in matches]


def _brute_force(text):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    spans = [
        (label, start, start + phrase.count(" "))
        for start in range(len(words))
        for phrase, label in LICENSE_PHRASES.items()
        if words[start : start + phrase.count(" ") + 1] == phrase.encode().split()
    ]
    return len(words), tuple(spans)


def _expand_pattern(pattern):
    """Expand ``pattern`` into strings, shortest first, with placeholders for open-ended classes."""
    pattern = re.sub(r"\(\?!(?:[^()]|\([^()]*\))*\)", "", pattern)
    pattern = pattern.replace("[a-z]+", "file").replace(r"\d", "2")
    pattern = re.sub(r"\[(\w+)]", lambda match: f"(?:{'|'.join(match[1])})", pattern)
    pending = {re.sub(r"([\w ])\?", r"(?:\1)?", f"(?:{pattern})")}
    texts = set()
    while pending:
        text = pending.pop()
        if group := re.search(r"\(\?:([^()]*)\)(\??)", text):
            alternatives = group[1].split("|") + [""] * len(group[2])
            pending |= {
                text[: group.start()] + alt + text[group.end() :]
                for alt in alternatives
            }
        else:
            texts.add(text)
    return sorted(texts, key=lambda text: (len(text), text))


def _detections_without_prefilter(text):
    matches = [
        (
            text[: match.start()].count(" "),
            text[: match.end(1)].count(" "),
            rule_index,
            rule,
        )
        for rule_index, rule in enumerate(SIGNATURES)
        for match in re.finditer(f"(?<![^ ])(?=({rule.pattern})(?![^ ]))", text)
    ]
    return [
        (rule.label, first, last)
        for first, last, rule_index, rule in sorted(matches)
        if not any(
            (
                other_first <= last
                and other_last >= first
                and other.evidence > rule.evidence
            )
            or (
                (
                    other_first <= first
                    and other_last >= last
                    and other.evidence == rule.evidence
                )
                and (
                    other_last - other_first > last - first or other_index < rule_index
                )
            )
            for other_first, other_last, other_index, other in matches
        )
    ]


def test_signatures_meet_minimum_count_and_are_unique_and_bounded():
    assert len({rule.pattern for rule in SIGNATURES}) == len(SIGNATURES) > 250
    for rule in SIGNATURES:
        assert re.compile(rule.pattern).groups == 0
        assert not re.search(r"[ )][*+{]|\[[^]]* ", rule.pattern), rule


def test_most_specific_signature_determines_label(spark):
    scanned_df = scan_licenses(create_documents(spark, NOTICES))
    assert {
        row.text: [match.label for match in row.detections]
        for row in scanned_df.collect()
    } == NOTICES
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(scanned_df))


def test_detects_notices_without_license_keyword(spark):
    notices = {
        "Released under Apache 2.0": (["apache-2.0"], 0.8),
        "Released under MPL 2.0": (["mpl-2.0"], 0.8),
        "Data available under the ODbL": (["odbl-1.0"], 0.8),
        "No part of this book may be reproduced": (["proprietary"], 1.0),
        "For research purposes only": (["research-only"], 0.4),
        "(CC\nBY 4.0)": (["cc-by-4.0"], 0.8),
    }
    rows = scan_licenses(create_documents(spark, notices), LICENSE_PHRASES).collect()
    assert {row.text: (row.labels, row.score) for row in rows} == notices


def test_every_signature_expansion_contains_prefilter_keywords():
    for rule in SIGNATURES:
        needs_stem = rule.requires(licenses._LICENSE_STEM)
        for text in _expand_pattern(rule.pattern):
            assert re.fullmatch(rule.pattern, text) and rule.keyword in text, (
                rule,
                text,
            )
            assert licenses._LICENSE_STEM in text or not needs_stem, (rule, text)


def test_prefilter_preserves_detections_for_signature_expansions(spark):
    texts = {text for rule in SIGNATURES for text in _expand_pattern(rule.pattern)[:20]}
    expected = {text: _detections_without_prefilter(text) for text in texts}
    rows = scan_licenses(create_documents(spark, texts)).collect()
    assert all(expected.values())
    assert {row.text: _extract_spans(row.detections) for row in rows} == expected


@pytest.mark.parametrize("neighbours", [1, 64])
def test_resolves_overlaps_by_priority_containment_and_order(
    spark, monkeypatch, neighbours
):
    monkeypatch.setattr(licenses, "_NEIGHBOURS", neighbours)
    rules = [
        Signature("weak", Evidence.HINT, "a", "a b c d"),
        Signature("inner", Evidence.NAME, "e", "e|f|g"),
        Signature("outer", Evidence.NAME, "d", "d e f g"),
        Signature("same words", Evidence.NAME, "d", "d e f g"),
        Signature("overlapping", Evidence.NAME, "g", "g h"),
        Signature("gated", Evidence.WORDING, "absent", "a"),
    ]
    row = scan_licenses(
        create_documents(spark, ["a b c d e f g h"]), signatures=rules
    ).first()
    assert _extract_spans(row.detections) == [("outer", 3, 6), ("overlapping", 6, 7)]
    assert (row.labels, row.score) == (["outer", "overlapping"], 0.8)


def test_mentions_include_every_occurrence_without_suppression(spark):
    texts = [
        *NOTICES,
        "MIT_LICENSE mit\0license émit license mit licenseé MİT license 1:mit 2:license",
        "mit license " * 5000 + "general  public\nlicense",
    ]
    for row in scan_licenses(create_documents(spark, texts), LICENSE_PHRASES).collect():
        assert (row.n_words, tuple(_extract_spans(row.mentions))) == _brute_force(
            row.text
        )
        assert row.labels == sorted(
            {match.label for match in row.mentions + row.detections}
        )


def test_handles_edge_case_rows_and_conflicting_columns(odd_docs, odd_rows):
    rows = scan_licenses(with_conflicting_columns(odd_docs), LICENSE_PHRASES).collect()
    assert to_multiset(
        (r.doc_id, r.n_words, tuple(r.labels), r.score, r.words) for r in rows
    ) == to_multiset(
        (doc_id, *_brute_force(text), 0.0, "theirs") for doc_id, text, *_ in odd_rows
    )


def test_empty_input_returns_no_rows(odd_docs):
    assert scan_licenses(odd_docs.limit(0)).collect() == []
