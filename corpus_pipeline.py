"""Preprocess raw documents into token ids for training.

Usage: ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``. The data directory must contain
``documents.parquet`` and ``benchmark.parquet``, and ``$TOKENIZER_DIR`` the SentencePiece model.

Each stage consumes the full output of the previous one. The filtering stages preserve all input
columns, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from shareshift import build_session
from shareshift.llm.decontamination import drop_contaminated
from shareshift.llm.exact_dedup import drop_exact_duplicates
from shareshift.llm.language_id import drop_unidentified, fit_language_model
from shareshift.llm.piece_encoding import encode_pieces
from shareshift.llm.pre_tokens import TokenizerFile
from shareshift.llm.queries import BENCHMARK, DOCUMENTS, PIECE_MODEL
from shareshift.llm.simhash import drop_near_duplicates
from shareshift.scratch import materialize, replace_materialized
from shareshift.sources.tables import read_table_repartitioned, read_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the labelled documents and keep the documents it recognises.

    Drops texts that are null, empty, without letters or in an unknown script. A null ``lang`` only
    excludes a document from training; with no training data, every text containing a letter is kept.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id.

    Null, empty and blank texts form one group. Rows with the same id and text are reduced to one.
    """
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents linked by a SimHash Hamming distance of at most 2 and keep each cluster's smallest id.

    Texts without words form one cluster, null ids sort last, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing at least 80% of a benchmark item's five-word shingles, or all of a shorter item.

    Null texts and texts without words never match and are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        docs, read_table(spark, sf_dir, BENCHMARK), shingle_words=5, threshold=0.8
    )


def sentencepiece_encoding(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Tokenize every row and flag whether its ids round-trip to its text. Null or empty texts yield no ids."""
    return encode_pieces(docs, TokenizerFile.read(PIECE_MODEL))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("decontamination", decontamination),
    ("sentencepiece_encoding", sentencepiece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    (_, first_stage), *remaining_stages = STAGES
    docs = materialize(
        first_stage(spark, read_table_repartitioned(spark, sf_dir, DOCUMENTS), sf_dir)
    )
    for _, stage in remaining_stages:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the encoded documents")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir).write.parquet(
        options.output_dir
    )
