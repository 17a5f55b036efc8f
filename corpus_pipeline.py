"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its
output is written to the shared checkpoint directory as Parquet and read back by the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    decontamination,
    pieces,
    queries,
    sentence_dedup,
    simhash,
    toxicity,
)
from skyledger.llm.inputs import read_table, tokenizer_file
from skyledger.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop all documents it flags as toxic."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash cluster. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, update ``n_chars`` and drop documents emptied by the removal."""
    deduped_df = sentence_dedup.remove_repeated_spans(
        docs.select(
            "doc_id",
            "text",
            F.struct("*").withField("text", F.lit("")).alias("document"),
        )
    )
    is_modified = F.col("removed_sentences") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("document.n_chars"))
    document = (
        F.col("document").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    filtered_df = deduped_df.filter(~is_modified | (F.col("text") != ""))
    return filtered_df.select(document.alias("document")).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample SentencePiece IDs for each document and verify that they decode back to its text."""
    return pieces.encode_pieces(docs, tokenizer_file(queries.PIECE_MODEL))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline and return the token IDs of the documents that pass every stage."""
    docs = read_table(spark, sf_dir, "documents")
    *filters, (_, encode) = STAGES
    for _, stage in filters:
        docs = materialize(stage(spark, docs, sf_dir))
    return encode(spark, docs, sf_dir)
