"""Queries that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

import operator
import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallylake.llm import bpe
from tallylake.llm.mixing import plan_mix, build_ramp_schedule
from tallylake.llm.neighbours import find_nearest_neighbours
from tallylake.llm.personal_data import SEED_DETECTORS, find_personal_data
from tallylake.llm.quality_rules import BASE_RULES, evaluate_quality
from tallylake.llm.secret_scan import BASE_DETECTORS, scan_secrets
from tallylake.llm.simhash import find_near_duplicate_groups
from tallylake.llm.spans import Detector, format_spans
from tallylake.llm.toxicity import fit_severity, score_severity

TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's usage and position range in the training mix, ordered by first use."""
    docs = read_corpus_table(spark, data_dir)
    return (
        plan_mix(docs, build_ramp_schedule(docs))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size("positions")).alias("taken"),
            F.size("positions").alias("copies"),
            F.array_min("positions").alias("first_position"),
            F.array_max("positions").alias("last_position"),
        )
        .orderBy(F.asc_nulls_last("first_position"), "doc_id")
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity, where 0 is clean, 1 toxic and 2 severely toxic."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_severity(docs, labels, grade_column="toxic", top_grade_levels=2)
    return score_severity(docs, model).select(
        "doc_id", "expected_severity", "grade", "toxic_probability", "is_toxic"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each with an ID divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.where(F.col("vec_id") % 20 == 0), vectors
    ).neighbours


def default_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the word-level BPE tokenizer from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.load_tokenizer(os.path.join(directory, TOKENIZER_FILE))


def token_digests(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace `ids` with the token count and SHA-256 digests of the token IDs and decoded text."""
    with_token_stats = encoded.withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": F.sha2(
                F.array_join(F.col("ids").cast("array<string>"), " "), 256
            ),
        }
    )
    decoded = bpe.decode(with_token_stats, tokenizer)
    return decoded.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    tokenizer = default_tokenizer()
    return token_digests(
        bpe.encode(read_corpus_table(spark, data_dir), tokenizer), tokenizer
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts of live and example credentials."""
    base_kinds = [detector.kind for detector in BASE_DETECTORS]
    base_spans = F.filter("spans", lambda span: span["kind"].isin(base_kinds))
    return scan_secrets(read_corpus_table(spark, data_dir)).select(
        *_span_report_columns(base_spans, BASE_DETECTORS),
        _count_spans(F.col("spans"), "verdict", "live"),
        _count_spans(F.col("spans"), "verdict", "example"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics and whether it passes the quality rules."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(
        read_corpus_table(spark, data_dir), report=metric_names
    )
    base_failed = reduce(operator.or_, (rule.rejects(evaluated) for rule in BASE_RULES))
    return evaluated.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans and the number detected only from context."""
    seed_spans = F.filter("spans", lambda span: span["is_seed"])
    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        *_span_report_columns(seed_spans, SEED_DETECTORS),
        (F.size("spans") - F.size(seed_spans)).cast("long").alias("n_discovered"),
    )


def _count_spans(spans: Column, field: str, value: str) -> Column:
    matching = F.filter(spans, lambda span: span[field] == value)
    return F.size(matching).cast("long").alias(f"n_{value}")


def _span_report_columns(
    base_spans: Column, detectors: Sequence[Detector]
) -> list[Column]:
    return [
        F.col("doc_id"),
        *(_count_spans(base_spans, "kind", detector.kind) for detector in detectors),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    ]
