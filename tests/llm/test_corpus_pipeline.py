"""Tests for the corpus pipeline, using synthetic documents."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tabwright.llm.subwords import decode_pieces
from tabwright.session import run_concurrently
from tabwright.sources.workspace import Workspace
from tests.llm.support import random_text
from tests.support import assert_rows_equal, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int"
LETTERS = {"aa": "abcdefgh", "zz": "stuvwxyz"}
CLEAN_TEXTS = {
    i: random_text(i, 60, LETTERS["aa" if i % 2 else "zz"]) for i in range(60)
}
FOOTER = "abc def"
NO_LETTER = 100
NULL_TEXT = 101
ONLY_FOOTER = 102
NEAR_COPY = 103


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    texts = {
        i: f"{text}\n{FOOTER}" if i < 20 else text for i, text in CLEAN_TEXTS.items()
    }
    texts |= {
        NO_LETTER: "1 2",
        NULL_TEXT: None,
        ONLY_FOOTER: FOOTER,
        NEAR_COPY: f"{CLEAN_TEXTS[1]} bad",
    }
    rows = [
        (i, text, ("aa" if i % 2 else "zz") if i < 50 else None, f"s{i % 6}", None, 0)
        for i, text in texts.items()
    ]
    rows += [rows[7], (None, random_text(99, 60, LETTERS["aa"]), None, None, None, 0)]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    table(spark, rows, SCHEMA).write.parquet(str(corpus_dir / "documents.parquet"))
    return str(corpus_dir)


@pytest.fixture(scope="module")
def finished(spark, data_dir) -> Workspace:
    corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    return Workspace(spark, f"{data_dir}/out")


def test_assigns_languages_and_drops_unidentifiable_texts(finished):
    languages = dict(finished.read("language_id").select("doc_id", "lang").collect())
    assert languages.keys() == {*CLEAN_TEXTS, ONLY_FOOTER, NEAR_COPY, None}
    assert all(languages[i] == ("aa" if i % 2 else "zz") for i in CLEAN_TEXTS)


def test_removes_boilerplate_and_duplicates_but_keeps_clean_documents(finished):
    assert (
        finished.read("line_dedup").filter(f"doc_id >= {NO_LETTER}").first().doc_id
        == NEAR_COPY
    )
    deduplicated = finished.read("near_dedup").filter("doc_id IS NOT NULL")
    assert_rows_equal(
        deduplicated.drop("lang", "source"),
        [(i, text, len(text)) for i, text in CLEAN_TEXTS.items()],
    )


def test_each_upsampled_copy_has_a_distinct_tokenization(finished):
    mixed = finished.read("source_mix")
    encoded = finished.read("subwords")
    assert mixed.columns == list(corpus_pipeline.COLUMNS)
    counts = dict(mixed.groupBy("source").count().collect())
    assert [counts[f"s{i}"] for i in range(6)] == pytest.approx([5, 10, 15] * 2, abs=1)
    columns = "doc_id", "text"
    assert_rows_equal(
        decode_pieces(encoded).select(*columns), mixed.select(*columns).collect()
    )
    assert encoded.select("piece_ids").distinct().count() == mixed.count()


def test_rerun_skips_completed_stages(spark, data_dir, finished):
    corpus_pipeline.run(spark, data_dir, finished.root)
    assert [
        len(list(finished.versions(name))) for name, _ in corpus_pipeline.STAGES
    ] == [1] * 5


def test_each_stage_handles_edge_case_rows(spark):
    texts = [
        (1, random_text(0, 50_000)),
        (None, "abc"),
        (4, "tied"),
        (4, "tied"),
        (5, "tied"),
        (2, ""),
    ]
    rows = [
        *((i, text, "aa", "s", 0, 0) for i, text in texts),
        (3, None, None, None, None, None),
    ]
    conflicting_columns = dict.fromkeys(
        ["ambiguous", "n_removed", "kept", "copies", "copy"], lit("x")
    )
    docs = table(spark, rows, SCHEMA).withColumns(conflicting_columns)
    non_empty_ids = [1, None, 4, 4, 5]
    all_ids = [1, None, 4, 4, 5, 2, 3]
    expected = non_empty_ids, all_ids, [1, None, 4, 2, 3], non_empty_ids, all_ids

    def assert_stage_ids(stage, expected_ids: list) -> None:
        assert_rows_equal(
            [row[:1] for row in stage(spark, docs, "").collect()], zip(expected_ids)
        )

    stages = (stage for _, stage in corpus_pipeline.STAGES)
    run_concurrently(
        spark, *(partial(assert_stage_ids, *pair) for pair in zip(stages, expected))
    )


def test_empty_corpus_returns_no_rows(spark, small_dir, tmp_path):
    empty = pq.read_table(f"{small_dir}/documents.parquet").slice(0, 0)
    pq.write_table(empty, tmp_path / "documents.parquet")
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
