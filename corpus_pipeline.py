"""Prepares the documents table for training a language model, stage by stage.

Each stage takes the session, what the stage before kept, and the folder of tables. Its
result is written to the cluster's shared folder and read again for the next stage. All
but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontaminate import drop_leaks
from ledgerlens.llm.language import UNDETERMINED, identify_languages
from ledgerlens.llm.near_duplicates import drop_near_duplicates
from ledgerlens.llm.pieces import encode_pieces
from ledgerlens.llm.queries import language_network, piece_model, token_models
from ledgerlens.llm.secret_scan import mask_secrets
from ledgerlens.llm.workers import stored
from ledgerlens.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told; fill in the language where it is missing.

    Where no document states its language there is nothing to learn from, and all stay.
    """
    network = language_network(docs)
    if not network.languages:
        return docs
    labelled = identify_languages(docs, network)
    return (labelled.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE))
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whole or edited."""
    return drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets in the texts."""
    return mask_secrets(docs, token_models(docs)).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts as SentencePiece ids, and give the text that these decode to."""
    return encode_pieces(docs, piece_model()).select("doc_id", "lang", "source", "piece_ids", "decoded")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
