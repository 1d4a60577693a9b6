"""Test the corpus jobs on the sample tables against SQL or reference implementations."""

import html
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tabwright.llm import jobs
from tabwright.llm.statements import get_job_sql
from tabwright.session import run_concurrently
from tests.executed_plans import ExecutedPlans
from tests.support import assert_matches_sql, assert_rows_equal

JOBS_WITH_SQL = [
    jobs.near_duplicate_documents,
    jobs.near_duplicate_embeddings,
    jobs.documents_without_boilerplate,
]
OTHER_JOBS = [
    jobs.nearest_embeddings,
    jobs.license_notices,
    jobs.document_languages,
    jobs.page_main_texts,
    jobs.document_pieces,
    jobs.source_mix,
]


@pytest.fixture(scope="module")
def documents(medium_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{medium_dir}/documents.parquet").set_index("doc_id")


@pytest.fixture(autouse=True)
def only_scalable_plans(spark):
    plans = ExecutedPlans(spark)
    yield
    assert not plans.unscalable()


def align_to_documents(result, documents: pd.DataFrame) -> pd.DataFrame:
    result_pdf = result.toPandas().set_index("doc_id")
    assert len(result_pdf) == len(documents)
    return result_pdf.loc[documents.index]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, medium_dir, job):
    assert_matches_sql(job(spark, medium_dir), get_job_sql(job.__name__), medium_dir)


def test_empty_tables_return_no_rows(spark, small_dir, tmp_path):
    for name in ("documents", "embeddings", "pages"):
        empty = pq.read_table(f"{small_dir}/{name}.parquet").slice(0, 0)
        pq.write_table(empty, tmp_path / f"{name}.parquet")
    all_jobs = JOBS_WITH_SQL + OTHER_JOBS
    tasks = (lambda job=job: job(spark, str(tmp_path)).collect() for job in all_jobs)
    assert not any(run_concurrently(spark, *tasks))


def test_nearest_neighbor_search_meets_recall_target(spark, medium_dir):
    embeddings = pd.read_parquet(f"{medium_dir}/embeddings.parquet")
    ids = embeddings.vec_id.to_numpy()
    vectors = np.stack(embeddings.embedding).astype(float)
    result = jobs.nearest_embeddings(spark, medium_dir).toPandas()
    hits = []
    assert set(result.query_id) == set(ids[ids % 100 == 0])
    for query_id, neighbors in result.sort_values("rank").groupby("query_id"):
        dists = pd.Series(
            np.linalg.norm(vectors - vectors[ids == query_id], axis=1), ids
        ).drop(query_id)
        assert (
            list(neighbors["rank"]) == list(range(1, 11))
            and neighbors.score.is_monotonic_increasing
        )
        np.testing.assert_allclose(neighbors.score, dists[neighbors.vec_id], rtol=1e-14)
        hits.extend(neighbors.vec_id.isin(dists.nsmallest(10).index))
    assert np.mean(hits) >= 0.9


def test_base_notices_match_exact_phrase_positions(spark, medium_dir, documents):
    phrases = dict(
        zip(["gpl", "apache", "cc-by", "mit"], map(str.split, jobs.BASE_PHRASES))
    )
    expected = []
    for doc_id, text in documents.text.items():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        matches = {
            i: label
            for label, phrase in phrases.items()
            for i, word in enumerate(words)
            if word == phrase[0] and words[i : i + len(phrase)] == phrase
        }
        position_bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append((doc_id, len(words), len(matches), *position_bounds, labels))
    result = jobs.license_notices(spark, medium_dir).collect()
    assert_rows_equal([row[:6] for row in result], expected)
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")} for row in result
    )


def test_predicts_languages_of_held_out_documents(spark, medium_dir, documents):
    result = align_to_documents(jobs.document_languages(spark, medium_dir), documents)
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % i) % 4 == 2 for i in documents.index
    ]
    assert (result.lang_pred == documents.lang)[result.held_out].mean() >= 0.97
    assert result.ambiguous.mean() < 0.02


def test_main_text_matches_article_element(spark, medium_dir):
    expected = []
    for page_id, url, page in pd.read_parquet(f"{medium_dir}/pages.parquet").values:
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(
        jobs.page_main_texts(spark, medium_dir).drop("repeated_chars"), expected
    )


def test_tokenization_is_lossless_for_all_documents(spark, medium_dir, documents):
    result = align_to_documents(
        jobs.document_pieces(spark, medium_dir).drop("piece_ids"), documents
    )
    assert (
        result.lossless.all() and result.n_pieces.sum() < 0.6 * documents.n_chars.sum()
    )


def test_source_mix_approximates_cyclic_target_weights(spark, medium_dir, documents):
    result = align_to_documents(jobs.source_mix(spark, medium_dir), documents)
    assert list(result["size"]) == [
        len(text.encode().split()) for text in documents.text
    ]
    assert (result.taken <= 3 * result["size"]).all()
    aggregations = {
        "size": "sum",
        "taken": "sum",
        "target": "max",
        "source_size": "max",
    }
    sources = result.groupby(documents.source).agg(aggregations)
    weights = np.resize([1, 2, 3], len(sources))
    assert sources["size"].equals(sources.source_size)
    np.testing.assert_allclose(
        sources.target, result["size"].sum() * weights / weights.sum()
    )
    np.testing.assert_allclose(sources.taken, sources.target, rtol=0.05)
