"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the output of the previous stage, and the table directory. All but
the last preserve their input columns, including any extra ones. Every stage accepts an empty
DataFrame. See the individual operators for how nulls and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm import bpe
from tallylake.llm.columns import unique_column_name
from tallylake.llm.mixing import mix_sources, build_ramp_schedule, with_stored_order
from tallylake.llm.quality_rules import filter_documents
from tallylake.llm.queries import default_tokenizer, read_corpus_table, token_digests
from tallylake.llm.secret_scan import redact_secrets
from tallylake.llm.simhash import drop_near_duplicates
from tallylake.sources.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the one with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with redaction markers and update `n_chars`. No documents are dropped."""
    hash_col = unique_column_name(docs, "text_hash")
    redacted = redact_secrets(docs.withColumn(hash_col, F.xxhash64("text")))
    is_unchanged = F.xxhash64("text") == F.col(hash_col)
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return redacted.withColumn("n_chars", n_chars).drop(hash_col)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the sources by weight, in training order. A document appears at most three times."""
    position_col = unique_column_name(docs, "position")
    return mix_sources(
        docs, build_ramp_schedule(docs), position_column=position_col
    ).drop(position_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mix, returning each row's `token_ids`, training `sequence_no` and digests."""
    tokenizer = default_tokenizer()
    ordered = with_stored_order(docs.select("doc_id", "text"))
    keyed_docs = ordered.select(F.struct("doc_id", "sequence_no").alias("row"), "text")
    encoded = bpe.encode(keyed_docs, tokenizer, id_column="row")
    return token_digests(
        encoded.select("row.*", F.col("ids").alias("token_ids"), "ids"), tokenizer
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
