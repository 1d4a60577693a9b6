"""Jobs that run the corpus operators on the ``documents``, ``embeddings`` and ``pages`` tables."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    coalesce,
    expr,
    lit,
    size,
)

from tabwright.llm.embedding_dedup import find_near_duplicate_vectors
from tabwright.llm.language_id import LanguageIdentifier
from tabwright.llm.licenses import scan_licenses
from tabwright.llm.line_dedup import remove_boilerplate_lines
from tabwright.llm.main_text import extract_main_text
from tabwright.llm.minhash_dedup import SimilarityConfig, find_near_duplicates
from tabwright.llm.mixing import mix_sources
from tabwright.llm.quotas import Source
from tabwright.llm.subwords import encode_pieces
from tabwright.llm.vector_index import VectorIndex
from tabwright.session import spread
from tabwright.sources.tables import load_table

# License phrases whose exact matches are counted by the license scan job.
BASE_PHRASES = "gnu general public license", "apache license", "cc by", "mit license"
IS_HOLDOUT_SQL = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors of every 100th id by Euclidean distance, excluding itself."""
    embeddings = load_table(spark, data_dir, "embeddings")
    neighbors = VectorIndex.build(embeddings).search(
        embeddings.filter("vec_id % 100 = 0"), k=10
    )
    return neighbors.withColumnRenamed("distance", "score")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's license notices and summarize the exact matches of ``BASE_PHRASES``.

    ``labels`` also includes other notices and fuzzy matches. ``score`` is the highest match score.
    """

    def join_labels(notices_column: str) -> Column:
        return expr(
            f"array_join(array_sort(array_distinct({notices_column}.label)), ',')"
        )

    def is_exact_base_match(notice: Column) -> Column:
        return (notice.edits == 0) & notice.phrase.isin(*BASE_PHRASES)

    scanned = scan_licenses(_load_documents(spark, data_dir, "text"))
    return scanned.withColumn("base", F.filter("notices", is_exact_base_match)).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        join_labels("base").alias("base_labels"),
        join_labels("notices").alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
        "notices",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a similarity of at least 0.85."""
    documents = load_table(spark, data_dir, "documents")
    return find_near_duplicates(
        documents, SimilarityConfig(shingle_words=3, threshold=0.85)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity of at least 0.95 and count each one's matches."""
    return find_near_duplicate_vectors(
        load_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    documents = _load_documents(spark, data_dir, "text", "lang")
    predictions = train_language_identifier(documents).transform(documents)
    held_out = expr(IS_HOLDOUT_SQL).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from every document."""
    return remove_boilerplate_lines(
        _load_documents(spark, data_dir, "source", "text"), min_sites=5
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(spread(load_table(spark, data_dir, "pages")))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as subword ids with 10% merge dropout, then decode it again."""
    return encode_pieces(_load_documents(spark, data_dir, "text"), dropout=0.1)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix with cyclic weights."""
    mix = mix_sources(
        _load_documents(spark, data_dir, "source", "text"), cyclic_weights
    )
    targets = broadcast(mix.sources.withColumnRenamed("source", "name"))
    with_targets = mix.documents.join(targets, expr("string(source) <=> name"), "left")
    return with_targets.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def train_language_identifier(documents: DataFrame) -> LanguageIdentifier:
    """Train a language identifier on the documents outside the holdout set."""
    return LanguageIdentifier.fit(documents.filter(f"NOT {IS_HOLDOUT_SQL}"))


def cyclic_weights(sources: list[Source]) -> dict[Source, int]:
    """Assign the repeating weights 1, 2, 3 to the sources in order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def _load_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spread(load_table(spark, data_dir, "documents")).select("doc_id", *columns)
