"""Tests for license detection, using synthetic notices with deliberate misspellings."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm.licenses import LicenseNotice, NoticeMatcher, scan_licenses
from tests.support import assert_rows_equal, table


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 45), st.integers(0, 1), st.text("aelx ", max_size=1))
    )
)
def test_seeded_search_matches_brute_force(mutations):
    phrase, text = "apache license", "an apache license apache license x apache"
    for position, n_removed, inserted in mutations[:7]:
        text = text[:position] + inserted + text[position + n_removed :]
    words = list(re.finditer(r"\S+", text))
    spans = [(a.start(), b.end()) for i, a in enumerate(words) for b in words[i:]]
    scored_spans = (
        (edit_distance(phrase, " ".join(text[a:b].split())), a, b) for a, b in spans
    )
    expected = []
    for edits, start, end in sorted(scored_spans):
        if edits <= 2 and all(end <= a or b <= start for a, b, _ in expected):
            expected.append((start, end, edits))
    _, matches = NoticeMatcher([LicenseNotice("apache", phrase, 2)]).scan(text)
    assert [
        (match["start"], match["end"], match["edits"]) for match in matches
    ] == sorted(expected)


def test_span_offsets_refer_to_original_text(spark):
    cases = {
        "😀 Under the GNU\nGeneral-Public  LICENSE.": (7, [("gpl", 3, 12, 39, 0)]),
        "Apachee licence; (CC BY-NC)": (
            5,
            [
                ("apache", 0, 0, 15, 2),
                ("cc-by", 2, 18, 23, 0),
                ("cc-by-nc", 2, 18, 26, 0),
            ],
        ),
        "submit licenses, acc by, cc\xa0by, cc bye": (7, []),
        "word " * 100_000
        + "MITlicense": (100_001, [("mit", 100_000, 500_000, 500_010, 1)]),
        **dict.fromkeys([None, "", " ... "], (0, [])),
    }
    rows = [(text, "clash", i) for i, text in enumerate(cases)] * 2
    scanned = scan_licenses(table(spark, rows, "text string, Notices string, scan int"))
    spans_sql = "transform(notices, n -> (n.label, n.word, n.start, n.end, n.edits))"
    expected = [(i, *case) for i, case in enumerate(cases.values())] * 2
    assert_rows_equal(scanned.selectExpr("scan", "n_words", spans_sql), expected)


def test_rejects_notice_too_short_for_seeding():
    with pytest.raises(ValueError, match="too short"):
        LicenseNotice("cc-by", "cc by", 2)
