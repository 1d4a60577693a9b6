"""Tests for boilerplate line removal, using synthetic documents."""

import pytest

from tabwright.llm.line_dedup import remove_boilerplate_lines, find_boilerplate_lines
from tabwright.operators import lookup
from tests.llm.support import uses_python_or_rdd
from tests.support import assert_rows_equal, table


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_removes_only_lines_that_meet_site_threshold(
    spark, out, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 10_000)
    cases = [
        (1, "a", "Share\nfirst\n\ntwo sites\n", "first\n\ntwo sites\n", 1),
        (2, "b", "two sites\n\n Share\r\nshare", "two sites\n\nshare", 1),
        (3, "c", "Share\nShare", "", 2),
        (3, "c", "same id\n\nShare", "same id\n", 1),
        (None, None, "two sites\nShare", "two sites", 1),
        (4, "a", "Share\nown\n" * 50_000, "own\n" * 50_000, 50_000),
        (5, "d", "", "", 0),
        (6, "d", None, None, 0),
    ] * 2
    docs = table(
        spark,
        [(*row[:3], 7) for row in cases],
        "n int, site string, t string, cuts int",
    )
    result = remove_boilerplate_lines(out.write("docs", docs), 3, "n", "t", "site")
    expected = [
        (
            i,
            site,
            cleaned_text,
            7,
            0 if text is None else text.count("\n") + 1,
            n_removed,
        )
        for i, site, text, cleaned_text, n_removed in cases
    ]
    assert_rows_equal(result, expected)
    assert result.filter("t LIKE 'own%'").count() == 2
    assert not uses_python_or_rdd(result)


def test_low_precision_sketches_fall_back_to_exact_count_near_threshold(spark):
    sites_sql = "explode(sequence(1, IF(id = 0, 2000, id))) AS source"
    docs = spark.range(200).selectExpr("string(id) AS text", sites_sql)
    docs = docs.selectExpr("text", "concat(text, '-', source) AS source")
    result = find_boilerplate_lines(docs, min_sites=100, sketch_bits=6)
    rows = result.collect()
    assert len(rows) == 101 and min(row.n_sites for row in rows) == 100
    assert {row.is_exact for row in rows if row.n_sites < 130} == {True}
    assert {row.is_exact for row in rows if row.n_sites > 1000} == {False}
    assert not uses_python_or_rdd(result)
