"""Tests for BPE encoding by distinct word, which must match whole-text tokenization."""

import os

import pytest

from tallylake.llm import bpe, queries
from tests.comparison import get_physical_plan
from tests.llm.brute_force import sha256


def encode_token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_rejects_tokenizer_that_crosses_word_boundaries():
    with pytest.raises(ValueError, match="each word on its own"):
        bpe.load_tokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def test_round_trip_joins_reuse_two_broadcasts(spark, small_dir):
    result_df = queries.bpe_round_trip(spark, small_dir)
    result_df.collect()
    assert (
        get_physical_plan(result_df)
        .partition("Initial Plan")[0]
        .count("BroadcastExchange")
        == 2
    )
