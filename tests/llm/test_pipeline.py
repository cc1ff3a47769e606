"""Tests for the corpus pipeline stages. Any credentials are fake."""

from pyspark.sql import functions as F

import corpus_pipeline
from tallylake.sources.workspace import materialize


def test_pipeline_completes_when_all_documents_are_filtered_out(
    spark, documents, location
):
    docs_df = documents((1, None, None)).withColumn("n_chars", F.lit(0))
    docs_df.write.parquet(f"{location}/documents.parquet")
    result_df = corpus_pipeline.run(spark, location)
    assert result_df.isEmpty() and result_df.columns[:3] == [
        "doc_id",
        "sequence_no",
        "token_ids",
    ]
