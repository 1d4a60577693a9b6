"""Tests for MinHash near-duplicate detection. All documents are synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tabwright.llm import minhash_dedup
from tabwright.llm.minhash_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tabwright.llm.signatures import (
    HammingIndex,
    MinHasher,
    shingle_sets,
    signature_matrix,
)
from tabwright.operators import lookup
from tests.llm.support import random_text, smallest_reachable
from tests.support import assert_rows_equal, table


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def mutate_words(text: str, seed: int, n_changes: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_changes):
        words[position] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_signatures_within_hamming_radius_always_share_a_key(chunk_errors):
    index = HammingIndex(64, 17, chunk_errors)
    rng = np.random.default_rng(0)
    signatures = np.tile(rng.integers(0, 2**16, 64, np.uint16), (300, 1))
    chunks = np.array_split(np.arange(64), index.n_chunks)
    for signature in signatures[1:]:
        # Worst case: all but one chunk have one more mismatch than chunk_errors allows.
        error_positions = [
            rng.choice(chunk, chunk_errors + 1, replace=False) for chunk in chunks
        ]
        signature[rng.permutation(np.concatenate(error_positions))[: index.radius]] ^= 1
    keys = index.keys(signatures)
    assert (keys == keys[0]).any(axis=1).all()
    assert not np.isin(index.keys(signatures[:1] + 1), keys[0]).any()


def test_signature_distance_tracks_jaccard_similarity_and_stays_within_radius():
    hasher, distances = MinHasher(128), []
    for seed in range(200):
        words = [f"{seed}-{i}" for i in range(200)]
        pair = shingle_sets(pa.array([" ".join(words[:185]), " ".join(words[15:])]), 1)
        a, b = signature_matrix(
            pa.array([hasher.signature(shingle_set) for shingle_set in pair])
        )
        distances.append((a != b).sum())
    assert np.mean(distances) == pytest.approx(0.15 * 128, abs=1)
    assert np.std(distances) == pytest.approx((128 * 0.15 * 0.85) ** 0.5, abs=0.7)
    assert max(distances) <= SimilarityConfig(threshold=0.85).index.radius


def test_components_match_brute_force_with_skewed_groups_across_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(minhash_dedup, "BLOCK_SHINGLES", 20_000)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 2_000)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 40)
    hot_text = random_text(1, 150)
    long_text = random_text(2, 30_000)
    tokens = [f"w{i}" for i in range(102)]
    texts = [hot_text] * 70 + [
        mutate_words(hot_text, seed, 1 + seed % 9) for seed in range(70)
    ]
    texts += [
        long_text,
        mutate_words(long_text, 0, 100),
        long_text[:100_000] + random_text(3, 9_000),
        random_text(4, 150),
    ]
    for seed in range(25):
        texts.append(mutate_words(texts[-1], seed, 3))
    texts += [
        f"{random_text(5, 60)} {random_text(seed, 20)}" for seed in range(100, 130)
    ]
    texts += [" ".join(words) for words in (tokens, tokens[:87], tokens[16:])]
    texts += [
        None,
        "",
        " \n",
        "One\ttwo",
        " one  TWO\x0b",
        "one two three",
        "É",
        "é",
        "a\xa0b c",
    ]
    docs = dict(zip(random.Random(0).sample(range(-(2**40), 2**40), len(texts)), texts))

    shingles_by_id = {i: shingles(text, 3) for i, text in docs.items()}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles_by_id.items(), 2)
        if x and 100 * (n_shared := len(x & y)) >= 85 * (len(x) + len(y) - n_shared)
    ]
    component_ids = smallest_reachable(docs, edges)
    df = table(spark, docs.items(), "doc_id long, text string")
    result_df = find_near_duplicates(df, SimilarityConfig(3, 0.85))
    assert_rows_equal(
        result_df,
        [
            (i, len(shingles_by_id[i]), component_ids[i], component_ids[i] == i)
            for i in docs
        ],
    )


def test_drop_near_duplicates_preserves_columns_and_keeps_one_row_per_id(spark):
    first = random_text(1, 50)
    second = random_text(2, 50)
    expected = [
        (1, first, "a", 0),
        (3, "another", "b", 0),
        (None, first, "c", 0),
        (4, None, None, 0),
    ]
    duplicates = [
        (1, first, "a", 0),
        (2, f"{first} more", "d", 0),
        (3, f"z {second}", "e", 0),
    ]
    docs_df = table(
        spark, expected + duplicates, "`doc.no` int, body string, row string, id int"
    )
    result_df = drop_near_duplicates(docs_df, id_column="doc.no", text_column="body")
    assert result_df.dtypes == docs_df.dtypes
    assert_rows_equal(result_df, expected)


def test_rejects_non_integer_ids(spark):
    with pytest.raises(ValueError, match="whole numbers"):
        find_near_duplicates(table(spark, [(0.5, "a")], "doc_id double, text string"))
