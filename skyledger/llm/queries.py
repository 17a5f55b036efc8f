"""Corpus processing queries over a data directory, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    decontamination,
    minhash,
    pieces,
    sentence_dedup,
    simhash,
    token_counts,
    token_files,
    toxicity,
    url_filter,
)
from skyledger.llm.inputs import read_table, tokenizer_file
from skyledger.llm.url_filter import ALLOW, BLOCK, Rule
from skyledger.sources.scratch import new_scratch_folder

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
# Hostname keywords that seed the blocklist: adult, gambling, drug, spam and ad sites.
BLOCKED_HOST_WORDS = (
    "adult",
    "porn",
    "xxx",
    "bets",
    "casino",
    "pills",
    "spam",
    "malware",
    "ads",
)

WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on ``documents``, excluding the holdout labels."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity(documents, labels.filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        documents, toxicity_model(documents, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using URL rules and host reputation."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.judge_urls(pages, URL_RULES, BLOCKED_HOST_WORDS)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate component."""
    return simhash.simhash_components(read_table(spark, data_dir, "documents"))


def minhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document in its MinHash near-duplicate cluster."""
    return minhash.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages from the documents, keeping the first occurrence of each."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sentence_dedup.remove_repeated_spans(documents)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read back each document's token offset, count and checksum."""
    output_path = new_scratch_folder(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        documents, output_path, tokenizer_file(WORD_TOKENIZER), END_ID
    )
    return token_files.read_token_files(spark, output_path, as_bytes=True).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents contaminated by a benchmark item, with the item and its overlap fraction."""
    documents = read_table(spark, data_dir, "documents")
    return decontamination.find_leaks(
        documents, read_table(spark, data_dir, "benchmark")
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and verify it by decoding."""
    documents = read_table(spark, data_dir, "documents")
    return pieces.encode_pieces(documents, tokenizer_file(PIECE_MODEL))


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, in total and per sentence."""
    documents = read_table(spark, data_dir, "documents")
    return token_counts.count_tokens(documents, tokenizer_file(BYTE_RANKS))
