"""Test license signature matching and overlap resolution using synthetic notices."""

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tillwise.llm.license_rules import SIGNATURES, Signature
from tillwise.llm.licenses import scan_licenses

EXPECTED_LABELS = {
    "Released under the MIT License.": ["mit"],
    "Er kam mit der Bahn.": [],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "See the GNU Lesser General Public License v2.1": ["gpl", "lgpl-2.1"],
    "CC BY-NC-SA 4.0": ["cc-by", "cc-by-nc-sa-4.0"],
    "https://creativecommons.org/licenses/by-nd/": ["cc-by-nd"],
    "This is not licensed under the MIT license.": [],
    "© 2021 Musterhaus. TOUS DROITS RÉSERVÉS": ["copyright", "reserved"],
    "It is licensed under terms of our own.": ["unknown"],
    "acc by, cc byte, all rİghts reserved": [],
    f"{generate_text(40_000, 1)}\nAll\trights -- reserved": ["reserved"],
}


def test_labels_typical_license_notices(spark):
    result = (
        scan_licenses(documents(spark, enumerate(EXPECTED_LABELS)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in result] == list(EXPECTED_LABELS.values())
    assert all(bool(row.labels) == (0 < row.score <= 1) for row in result)


def test_suppression_matches_pairwise_comparison(spark):
    rule_specs = zip(
        ["a", "a b", "a b c", "b c a", "c a", "c a", "a a a a"], [1, 1, 1, 1, 2, 2, 0]
    )
    rules = [
        Signature(str(n), "a", pattern, priority, 0.5)
        for n, (pattern, priority) in enumerate(rule_specs)
    ]
    texts = [
        " ".join("abc"[ord(letter) % 3] for letter in generate_text(20, n))
        for n in range(20)
    ]
    for row in scan_licenses(documents(spark, enumerate(texts)), rules).collect():
        matches = sorted(
            (match.start() // 2, match.end() // 2 + 1, n, rule.priority)
            for n, rule in enumerate(rules)
            for match in re.finditer(rule.pattern, texts[row.doc_id])
        )
        expected_suppressed = [
            any(
                (other_priority > priority and a < end and start < b)
                or (
                    other_priority == priority
                    and a <= start
                    and end <= b
                    and (a - b, other_rule_id) < (start - end, rule_id)
                )
                for a, b, other_rule_id, other_priority in matches
            )
            for start, end, rule_id, priority in matches
        ]
        actual = [
            (det.start, det.end, det.number, det.priority) for det in row.detections
        ]
        assert actual == matches
        assert [det.suppressed for det in row.detections] == expected_suppressed


def test_handles_edge_cases_and_text_of_repeated_notices(spark):
    result = scan_licenses(
        documents(spark, [*make_edge_case_documents(), (1, "CC BY-SA. " * 20_000)])
    )
    actual = result.selectExpr("doc_id", "size(detections)", "score").collect()
    expected = [(doc_id, 0, 0.0) for doc_id, _ in make_edge_case_documents()] + [
        (1, 40_000, 0.85)
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.tuples(
        *(st.from_regex(signature.pattern, fullmatch=True) for signature in SIGNATURES)
    )
)
def test_every_match_contains_its_signature_keyword(matches):
    assert len(SIGNATURES) > 250
    for signature, match in zip(SIGNATURES, matches):
        assert signature.keyword in match.split(" "), signature
