"""Five-stage pipeline from raw documents to subword ids for training. Each stage writes a table.

    spark-submit corpus_pipeline.py --input /data/raw --output /data/corpus

Every stage takes ``(spark, docs, sf_dir)``, and all but the last return the document ``COLUMNS``.
All of these are nullable, other columns are dropped, texts are never truncated, and empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, length, lit, row_number, xxhash64

from tabwright.llm.jobs import cyclic_weights, train_language_identifier
from tabwright.llm.line_dedup import remove_boilerplate_lines
from tabwright.llm.minhash_dedup import drop_near_duplicates
from tabwright.llm.mixing import mix_sources
from tabwright.llm.subwords import encode_pieces
from tabwright.session import build_session, spread
from tabwright.sources.folders import fingerprint
from tabwright.sources.tables import load_table, table_path
from tabwright.sources.workspace import Workspace

COLUMNS = "doc_id", "text", "lang", "source", "n_chars"


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language, dropping ambiguous texts and those with no letters.

    Null and empty texts are dropped too, as are all texts if there are no labels to train on.
    Duplicate rows are preserved.
    """
    docs = docs.select(*COLUMNS)
    identified = (
        train_language_identifier(docs).transform(spread(docs)).filter("NOT ambiguous")
    )
    return identified.withColumn("lang", col("lang_pred")).select(*COLUMNS)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources, and drop documents left blank as a result.

    A null source is not counted. Null and empty texts and duplicate rows are preserved.
    """
    cleaned = remove_boilerplate_lines(docs.select(*COLUMNS), min_sites=5)
    with_content = cleaned.filter((col("n_removed") == 0) | col("text").rlike(r"\S"))
    return with_content.withColumn("n_chars", length("text").cast("long")).select(
        *COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping the lowest id.

    Rows with the same id are collapsed into one. Rows with a null id or no words are all kept.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that the sources match their target weights.

    Null is treated as its own source. Texts with no words are dropped, and duplicate rows are
    counted separately.
    """
    return mix_sources(docs.select(*COLUMNS), cyclic_weights).repeated()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with merge-dropout, segmenting each ``copy`` of a document independently.

    Rows with the same id and text are numbered from 1. Null and empty texts produce no subwords.
    """
    copy = row_number().over(
        Window.partitionBy("doc_id", xxhash64("text")).orderBy(lit(0))
    )
    numbered = docs.select("doc_id", "text", copy.alias("copy"))
    return encode_pieces(numbered, key_columns=("doc_id", "copy"))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix),
    ("subwords", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    A rerun with the same ``output_dir`` skips stages that already completed on the same input.
    """
    workspace = Workspace(spark, output_dir)
    docs = load_table(spark, sf_dir, "documents")
    version = fingerprint(spark, [table_path(sf_dir, "documents")])
    for name, stage in STAGES:
        if not workspace.has(name, version):
            workspace.write(name, stage(spark, docs, sf_dir), version)
        docs = workspace.read(name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into subword ids for training."
    )
    parser.add_argument(
        "--input", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the stages' tables"
    )
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.input, arguments.output)
