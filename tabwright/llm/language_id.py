"""Language identification using error-correcting output codes over character n-grams.

Each language has a codeword, and each bit has a linear classifier over hashed n-grams. The
classifier's weights are a linear combination of the language n-gram profiles, fitted by logistic
regression. Spark counts the n-grams, so fitting needs only a few features per text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    lit,
    pmod,
    xxhash64,
)

from tabwright.functions.columns import column
from tabwright.llm.output_codes import (
    LossWeightedDecoder,
    build_codewords,
    fit_bit_classifier,
)
from tabwright.llm.support.arrays import (
    as_matrix,
    code_points,
    matrix_to_list_array,
    text_chunks,
)
from tabwright.llm.support.rows import pack_row, text_or_empty, unpack_row
from tabwright.sources.scratch import materialize_to_parquet
from tabwright.sources.tables import create_small_df

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_LANGUAGES = 200
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
# 2 ** 32 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Weight of the cross-language mean used to smooth each language's n-gram frequencies.
BACKGROUND_WEIGHT = 0.05
# Added to the text length when averaging n-gram weights, so short texts get low confidence.
SMOOTHING_CHARS = 10
TRAINING_ROWS_PER_TASK = 250


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with n-gram weights and a bias per code bit, and a margin decoder."""

    languages: tuple[str, ...]
    weights: np.ndarray
    biases: np.ndarray
    decoder: LossWeightedDecoder

    @classmethod
    def fit(
        cls,
        labeled_df: DataFrame,
        text_column: str = "text",
        language_column: str = "lang",
        training_rows: int = 10_000,
    ) -> "LanguageIdentifier":
        """Train on a hash sample of about ``training_rows`` full texts, balanced by language.

        Rows with a null language or no letters are ignored, and duplicate rows count once. With
        no usable training data, the model always predicts ``und``.
        """
        label = column(language_column).cast("string").alias("language")
        rows = labeled_df.select(label, text_or_empty(text_column).alias("text"))
        rows = rows.filter(
            col("language").isNotNull() & col("text").rlike(LETTER_PATTERN)
        )
        languages, sample = _sample_training_data(rows, training_rows)
        if len(languages) < 2:
            decoder = LossWeightedDecoder(build_codewords(1), build_codewords(1))
            return cls(
                languages or (UNDETERMINED,), np.empty((0, 0)), np.empty(0), decoder
            )

        sample = materialize_to_parquet(sample)
        codewords = build_codewords(len(languages))
        profiles = _build_language_profiles(sample, len(languages))
        scored = sample.mapInArrow(
            partial(_score_sample, profiles), "class int, fit array<double>"
        )
        scored = scored.toArrow()
        classes = scored["class"].to_numpy()
        features = np.pad(as_matrix(scored["fit"]), ((0, 0), (0, 1)), constant_values=1)
        sample_weights = 1 / (len(languages) * np.bincount(classes)[classes])
        coefs = np.stack(
            [
                fit_bit_classifier(features, signs[classes], sample_weights)
                for signs in codewords.T
            ]
        )
        decoder = LossWeightedDecoder.fit(codewords, features @ coefs.T, classes)
        return cls(
            languages,
            (coefs[:, :-1] @ profiles).astype(np.float32),
            coefs[:, -1],
            decoder,
        )

    def transform(
        self, docs: DataFrame, text_column: str = "text", min_lead: float = 0.2
    ) -> DataFrame:
        """Add ``lang_pred``, its ``score`` from 0 to 1 and an ``ambiguous`` flag.

        A prediction is ambiguous if its score exceeds the runner-up's by less than ``min_lead``.
        Ties go to the language that sorts first. Null texts and texts with no letters get ``und``,
        score 0 and are ambiguous. Each text is scored in full and independently, without a
        shuffle, so duplicate rows are preserved. Existing columns with these names are replaced.
        """
        languages, decoder = self.languages, self.decoder
        weights, biases = self.weights, self.biases

        @arrow_udf("lang_pred string, score double, lead double")
        def predict(texts: pa.Array) -> pa.Array:
            scores = decoder.shares(_mean_weights(texts, weights) + biases)
            ranked = np.sort(np.pad(scores, ((0, 0), (1, 0))))
            labels = pa.array(languages).take(scores.argmax(axis=1))
            labels = pc.if_else(
                pc.match_substring_regex(texts, LETTER_PATTERN), labels, UNDETERMINED
            )
            ranked *= pc.not_equal(labels, UNDETERMINED).to_numpy(zero_copy_only=False)[
                :, None
            ]
            values = labels, ranked[:, -1], ranked[:, -1] - ranked[:, -2]
            return pa.StructArray.from_arrays(values, ["lang_pred", "score", "lead"])

        # Mark the UDF nondeterministic so Spark does not evaluate it again for a downstream filter.
        prediction = predict.asNondeterministic()(text_or_empty(text_column)).alias(
            "verdict"
        )
        return unpack_row(
            pack_row(docs, prediction),
            lang_pred=col("verdict.lang_pred"),
            score=col("verdict.score"),
            ambiguous=(col("verdict.lead") < min_lead) | (col("verdict.score") == 0),
        )


def _sample_training_data(
    rows: DataFrame, sample_size: int
) -> tuple[tuple[str, ...], DataFrame]:
    """Return sorted languages and a deduplicated stratified sample with ``class`` and ``part``."""
    hash_fraction = pmod(xxhash64("text"), lit(1 << 53)) / (1 << 53)
    counts = rows.groupBy("language").agg(
        approx_count_distinct("text"), F.min(hash_fraction)
    )
    counts = sorted(counts.take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    rows_per_language = sample_size / max(len(counts), 1)
    thresholds = [
        (
            language,
            class_id,
            max(rows_per_language / max(n_texts, 1), min_hash_fraction),
        )
        for class_id, (language, n_texts, min_hash_fraction) in enumerate(counts)
    ]
    thresholds = create_small_df(
        rows.sparkSession, thresholds, "language string, class int, most double"
    )
    sample = rows.join(broadcast(thresholds), "language").filter(
        hash_fraction <= col("most")
    )
    part = pmod(
        F.hash("text"), lit(int(rows_per_language // TRAINING_ROWS_PER_TASK) + 1)
    ).alias("part")
    return (
        tuple(row.language for row in counts),
        sample.select("class", part, "text").distinct(),
    )


def _build_language_profiles(sample: DataFrame, n_languages: int) -> np.ndarray:
    """Return log n-gram frequencies per language and bucket, mean-centered across languages."""
    partial_counts = sample.groupBy("class", "part").applyInArrow(
        _count_ngrams, "cell int, n long"
    )
    totals = (
        partial_counts.groupBy("cell")
        .agg(F.sum("n").cast("float").alias("n"))
        .toArrow()
    )
    freqs = np.zeros((n_languages, 1 << BUCKET_BITS), np.float32)
    freqs.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    freqs /= freqs.sum(axis=1, keepdims=True)
    log_freqs = np.log(freqs + BACKGROUND_WEIGHT * freqs.mean(axis=0) + 1e-12)
    return log_freqs - log_freqs.mean(axis=0)


def _count_ngrams(part: pa.Table) -> pa.Table:
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for chunk in text_chunks(part["text"]):
        for buckets in _hash_ngrams(part["text"][chunk])[0]:
            counts += np.bincount(buckets, minlength=len(counts))
    nonzero_buckets = np.flatnonzero(counts)
    flat_indices = part["class"][0].as_py() * len(counts) + nonzero_buckets
    return pa.table(
        {"cell": flat_indices.astype(np.int32), "n": counts[nonzero_buckets]}
    )


def _score_sample(profiles: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator:
    for batch in batches:
        scores = matrix_to_list_array(_mean_weights(batch["text"], profiles))
        yield pa.record_batch({"class": batch["class"], "fit": scores})


def _mean_weights(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return the smoothed mean n-gram weight per character for each text and row of ``weights``."""
    means = np.zeros((len(texts), len(weights)))
    for chunk in text_chunks(texts):
        buckets_by_length, offsets = _hash_ngrams(texts[chunk])
        for index, row_weights in enumerate(weights):
            char_weights = sum(
                row_weights.take(buckets) for buckets in buckets_by_length
            )
            means[chunk, index] = np.add.reduceat(char_weights, offsets[:-1])
        means[chunk] /= np.diff(offsets)[:, None] + SMOOTHING_CHARS
    return means


def _hash_ngrams(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the bucket of the n-gram ending at each character, per length, and text offsets."""
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    points, offsets = code_points(
        [text + padding for text in pc.utf8_lower(texts).to_pylist()]
    )
    # Every text is right-padded, so np.roll also gives each text the same left padding.
    hashes = np.zeros(len(points), np.uint32)
    buckets_by_length = []
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (hashes + np.roll(points, shift)) * HASH_MULTIPLIER
        buckets_by_length.append((hashes >> (32 - BUCKET_BITS)).astype(np.intp))
    return buckets_by_length, offsets
