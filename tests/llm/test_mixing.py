"""Tests for weighted source mixing. All documents are synthetic."""

import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm import mixing
from tabwright.llm.mixing import mix_sources
from tabwright.llm.quotas import (
    COST_STEPS_PER_PASS,
    compute_capped_targets,
    min_cost_max_flow,
)
from tests.support import assert_rows_equal, table

PATTERNS = ("a",), ("a", "b"), ("b", "c")


def test_redistributes_excess_until_no_target_exceeds_its_limit():
    limits = {"a": 10, "b": 40, None: 1000, "empty": 0, "unweighted": 50}
    targets = compute_capped_targets(limits, {"a": 1, "b": 1, None: 1, "empty": 3}, 100)
    assert targets == {"a": 10, "b": 40, None: 50, "empty": 0, "unweighted": 0}


@settings(deadline=None, max_examples=60)
@given(st.tuples(*[st.integers(0, 3)] * 3), st.tuples(*[st.integers(0, 4)] * 3))
def test_min_cost_max_flow_matches_brute_force(sizes, quotas):
    def score_allocation(allocation) -> tuple[int, int]:
        words = (
            (word, size)
            for n, size in zip(allocation, sizes)
            for word in range(1, n + 1)
        )
        return sum(allocation), sum(
            -word * COST_STEPS_PER_PASS // size for word, size in words
        )

    feasible = [
        allocation
        for a, ab, ba, bc, cb in product(range(5), repeat=5)
        if all(n <= quota for n, quota in zip((a + ab, ba + bc, cb), quotas))
        for allocation in [(a, ab + ba, bc + cb)]
        if all(n <= 2 * size for n, size in zip(allocation, sizes))
    ]
    flows = min_cost_max_flow(
        dict(zip(PATTERNS, sizes)), dict(zip("abc", quotas)), max_passes=2
    )
    assert all(set(flow) <= set(pattern) for pattern, flow in flows.items())
    assert sum(flows.values(), Counter()) <= Counter(dict(zip("abc", quotas)))
    assert score_allocation([flow.total() for flow in flows.values()]) == max(
        map(score_allocation, feasible)
    )


def test_overlapping_sources_reach_targets_deterministically(spark, monkeypatch):
    monkeypatch.setattr(mixing, "STRETCH_DOCUMENTS", 15)
    rng = random.Random(0)
    memberships = [["web"]] * 900 + [["wiki", "web", "web"]] * 200
    memberships += [["wiki"]] * 100 + [["law"]] * 20
    rows = [
        (i, "w " * rng.randint(1, 80), doc_sources)
        for i, doc_sources in enumerate([*memberships, []])
    ]

    def collect_mix(n_partitions: int, seed: int):
        docs_df = table(
            spark, rows, "doc_id int, text string, source array<string>", n_partitions
        )
        mix = mix_sources(docs_df, {"web": 2, "wiki": 2, "law": 1}, seed=seed)
        return sorted(mix.documents.collect()), {
            row.source: row for row in mix.sources.collect()
        }

    documents, sources = collect_mix(1, seed=0)
    sampled_sizes = Counter()
    for row in documents:
        assert set(row.credited) <= set(row.source) and row.copies == len(row.credited)
        sampled_sizes.update(
            {source: row.size * row.credited.count(source) for source in row.source}
        )
    assert sources["law"].target == 3 * sources["law"].source_size
    assert sum(stats.target for stats in sources.values()) == sum(
        row.size for row in documents
    )
    assert all(
        abs(sampled_sizes[name] - stats.target) <= 40 for name, stats in sources.items()
    )
    # Shared documents are assigned to the scarcer source, so no web page is oversampled.
    copies = {(row.source[0], row.copies) for row in documents if row.source}
    assert copies == {("web", 0), ("web", 1), ("wiki", 1), ("wiki", 2), ("law", 3)}
    assert collect_mix(5, seed=0)[0] == documents != collect_mix(1, seed=1)[0]


@pytest.mark.parametrize("stretch_documents", [1, 100])
def test_oversampling_edge_case_rows_preserves_columns(
    spark, monkeypatch, stretch_documents
):
    monkeypatch.setattr(mixing, "STRETCH_DOCUMENTS", stretch_documents)
    long_text = "w\n" * 100_000
    sampled_rows = [
        (None, "a\xa0b c", None, 1),
        *[(1, "same", "s", 2)] * 2,
        (1, long_text, "s", 3),
    ]
    excluded_rows = [
        (2, None, "s", 4),
        (3, " \t", "blank", 5),
        (4, "unweighted", "other", 6),
    ]
    docs_df = table(
        spark,
        sampled_rows + excluded_rows,
        "doc_id int, text string, source string, row_key int",
    )
    size_ratio = 2 * 100_004 / 100_005
    mix = mix_sources(docs_df, {None: 1, "s": 1, "blank": 1}, size_ratio, max_copies=2)
    assert_rows_equal(mix.repeated(), sampled_rows * 2)


def test_rejects_too_many_source_combinations(spark):
    docs_df = spark.range(5).selectExpr(
        "id AS doc_id", "'w' AS text", "string(id) AS source"
    )
    with pytest.raises(ValueError, match="more than 4"):
        mix_sources(docs_df, {}, max_patterns=4)
