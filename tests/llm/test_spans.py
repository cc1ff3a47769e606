"""Tests for secret and PII detection. All credentials, addresses and numbers are fake."""

import random
import re
import string

from pyspark.sql import functions as F

from tallylake.llm import queries
from tallylake.llm.personal_data import find_personal_data
from tallylake.llm.secret_scan import scan_secrets
from tallylake.llm.spans import redact
from tests.comparison import get_physical_plan
from tests.samples import create_df


def make_fake_key(seed: int, length: int = 24) -> str:
    return "aZ7" + "".join(
        random.Random(seed).choices(string.ascii_letters, k=length - 3)
    )


def extract_span_texts(row) -> list[tuple[str, str]]:
    return [(span.kind, row.text[span.start : span.end]) for span in row.spans]


def test_ownership_distinguishes_live_keys_from_examples_and_placeholders(documents):
    example, leaked = (f"ghp_{make_fake_key(seed)}" for seed in (1, 2))
    tutorial_rows = [
        (i, f"use {example} and password=hunter2x9", f"owner {i % 3}") for i in range(5)
    ]
    leaked_rows = [(10 + i, f"use {leaked}", "owner 0") for i in range(20)]
    docs_df = documents(
        *tutorial_rows, *leaked_rows, leaked_rows[0], (99, "use ghp_" + "x" * 24, None)
    )
    rows_by_id = {row.doc_id: row for row in scan_secrets(docs_df).collect()}
    assert [span[3:] for span in rows_by_id[0].spans] == [("example", 3, 5)]
    assert extract_span_texts(rows_by_id[0]) == [("assign", "password=hunter2x9")]
    assert [span[3:] for span in rows_by_id[10].spans] == [("live", 1, 20)]
    assert extract_span_texts(rows_by_id[10]) == [("service_token", leaked)]
    assert rows_by_id[99].spans == []


def test_redact_merges_overlapping_but_not_adjacent_spans(spark):
    spans = [
        {"kind": kind, "start": start, "end": end}
        for kind, start, end in [("c", 5, 6), ("a", 1, 4), ("b", 2, 5), ("b", 2, 3)]
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    df = create_df(spark, schema, [("﻿12345﻿\U0001f6d2", spans)])
    assert df.select(redact("text", "spans")).first()[0] == "﻿[A][C]﻿\U0001f6d2"


def test_long_runs_and_many_matches_avoid_quadratic_time(documents):
    runs = [
        "a" * 200_000,
        "1" * 200_000,
        "1 " * 100_000,
        "a@b" + ".c" * 100_000,
        "eyJ-" * 50_000,
    ]
    many_matches = "é a@b.test token=abcdefg " * 10_000
    docs_df = documents(
        *((i, text, "a") for i, text in enumerate([*runs, many_matches]))
    )
    for scan, expected in (
        (find_personal_data, [0, 0, 0, 1, 0]),
        (scan_secrets, [1, 1, 0, 0, 0]),
    ):
        span_counts_df = scan(docs_df).orderBy("doc_id").select(F.size("spans"))
        assert [count for (count,) in span_counts_df.collect()] == [*expected, 10_000]


def test_does_not_learn_patterns_from_common_words_or_duplicates(documents):
    common_word_texts = [f"the +44 20 7946 01{i:02}" for i in range(10)]
    texts = [
        *common_word_texts,
        "the cat " * 500,
        *["room +44 20 7946 0000"] * 30,
        "the 555-0100 room 555-0101",
    ]
    docs_df = documents(*((i, text, "a") for i, text in enumerate(texts)))
    assert all(
        span.is_seed
        for row in find_personal_data(docs_df).collect()
        for span in row.spans
    )


def test_span_report_does_not_shuffle_text(spark, settings, small_dir):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    exchanges = re.findall(
        r"\) Exchange\nInput.*",
        get_physical_plan(queries.secret_spans(spark, small_dir)),
    )
    assert exchanges and not any("text#" in exchange for exchange in exchanges)
