from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallylake.llm.queries import TOKENIZER_FILE
from tests.samples import create_df


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


@pytest.fixture
def documents(spark):
    """Return a factory that builds a DataFrame from (doc_id, text, source) tuples."""
    return lambda *rows: create_df(
        spark, "doc_id long, text string, source string", rows
    )
