"""Document quality rules, evaluated as a short-circuit cascade.

A document is rejected by the first rule it fails, and the remaining rules are skipped. Rules are
profiled on a sample and ordered by rejections per second, so cheap, selective rules run before
expensive ones. The order affects the cost and the rejection reason, but not which rows are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.columns import (
    WORD_PATTERN,
    bind_once,
    unique_column_name,
    text_or_empty,
    split_words,
)
from tallylake.sources.workspace import cached

_NGRAM_SIZE = 3
_START_BITS = 32

# Timing differences below this threshold are measurement noise.
_MIN_COST_SECONDS = 0.002


def _make_match_counter(pattern: str) -> Callable[[Column, Column], Column]:
    return lambda text, _: F.regexp_count(text, F.lit(pattern))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicate_lines(text: Column, _: Column) -> Column:
    return bind_once(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key is not unique. Sorting the items must also sort their keys."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, has_duplicate_key)

    return bind_once(F.sort_array(items), filter_duplicates)


def _count_repeated_words(_: Column, words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting integers is much cheaper than sorting strings, so each trigram is first packed into a
    long with its hash in the high bits and its start index in the low bits. Only trigrams with
    matching hashes are compared as strings.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_NGRAM_SIZE)]

    def pack(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*ngram_at(start)), _START_BITS).bitwiseOR(
            start.cast("long")
        )

    def unpack(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("window"), start.alias("start")
        )

    def word_positions(ngram: Column) -> Column:
        return F.array(*(ngram["start"] + offset for offset in range(_NGRAM_SIZE)))

    starts = F.sequence(F.lit(0), F.size(words) - _NGRAM_SIZE)
    candidates = _items_with_duplicate_keys(
        F.transform(starts, pack), lambda item: F.shiftright(item, _START_BITS)
    )
    repeated_ngrams = _items_with_duplicate_keys(
        F.transform(candidates, unpack), lambda item: item["window"]
    )
    positions = F.array_distinct(
        F.flatten(F.transform(repeated_ngrams, word_positions))
    )
    return F.when(F.size(words) > _NGRAM_SIZE, F.size(positions)).otherwise(0)


# Metrics available to rules, each computed from a document's text and words.
MEASURES: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda _, words: F.size(words),
    "word_chars": lambda _, words: F.length(F.concat_ws("", words)),
    "n_symbols": _make_match_counter(r"[#*$%&|<>]"),
    "n_capitals": _make_match_counter(r"\p{Lu}"),
    "n_digits": _make_match_counter(r"[0-9]"),
    "n_lines": lambda text, _: F.size(_non_blank_lines(text)),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_words,
}


@dataclass(frozen=True)
class Document:
    """Input to a rule: `text`, `words`, and any metric in `MEASURES` via `document[name]`."""

    text: Column
    words: Column
    known: Mapping[str, Column]

    def __getitem__(self, name: str) -> Column:
        if name in self.known:
            return self.known[name]
        return MEASURES[name](self.text, self.words).cast("long")


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate. A null result does not reject the document."""

    name: str
    rejects: Callable[[Document], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's runtime on the sample and its rejection rate among rows that pass earlier rules."""

    rule: Rule
    seconds: float
    rejected_share: float


BASE_RULES = (
    Rule("too_short", lambda doc: doc["n_words"] < 50),
    Rule("repetitive", lambda doc: 2 * doc["n_repeat_words"] > doc["n_words"]),
)

DEFAULT_RULES = (
    *BASE_RULES,
    Rule("symbol_heavy", lambda doc: 10 * doc["n_symbols"] > doc["n_words"]),
    Rule("repeated_lines", lambda doc: 2 * doc["n_dup_lines"] > doc["n_lines"]),
    Rule("mostly_capitals", lambda doc: 2 * doc["n_capitals"] > doc["word_chars"]),
    Rule("mostly_digits", lambda doc: 2 * doc["n_digits"] > doc["word_chars"]),
    Rule(
        "odd_word_length",
        lambda doc: ~F.try_divide(doc["word_chars"], doc["n_words"]).between(2, 12),
    ),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_size: int = 500,
    text_column: str = "text",
) -> list[RuleEstimate]:
    """Profile the rules on up to `sample_size` random documents to choose an evaluation order."""
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    texts = docs.select(text_or_empty(text_column).alias("text")).sample(
        fraction, seed=0
    )
    document = Document(F.col("text"), F.col("words"), {})
    conditions = [F.coalesce(rule.rejects(document), F.lit(False)) for rule in rules]
    with cached(
        texts.limit(sample_size).withColumn("words", split_words("text"))
    ) as sample:
        rejection_flags = [
            row[0] for row in sample.select(F.array(*conditions)).collect()
        ]
        overhead = _time_condition(sample, F.size("words") > F.octet_length("text"))
        costs = [
            max(_time_condition(sample, condition) - overhead, _MIN_COST_SECONDS)
            for condition in conditions
        ]
    return order_by_rejections_per_cost(rules, costs, rejection_flags)


def _time_condition(sample: DataFrame, condition: Column) -> float:
    """Time a condition on the sample, after a warm-up run to exclude planning and compilation."""
    query = sample.select(condition)
    query.collect()
    start_time = time.perf_counter()
    query.collect()
    return time.perf_counter() - start_time


def order_by_rejections_per_cost(
    rules: Sequence[Rule],
    costs: Sequence[float],
    rejection_flags: Sequence[Sequence[bool]],
) -> list[RuleEstimate]:
    """Order rules greedily by rejections per unit cost on the remaining sample.

    `rejection_flags` has one row per sampled document and one flag per rule. Documents that are
    already rejected are not counted again, so redundant rules rank lower. Ties go to the cheaper
    rule.
    """
    remaining, estimates = list(range(len(rules))), []
    while remaining:
        rejection_counts = {
            i: sum(flags[i] for flags in rejection_flags) for i in remaining
        }
        _, cost, best = min(
            (-rejection_counts[i] / costs[i], costs[i], i) for i in remaining
        )
        estimates.append(
            RuleEstimate(
                rules[best], cost, rejection_counts[best] / max(len(rejection_flags), 1)
            )
        )
        remaining.remove(best)
        rejection_flags = [flags for flags in rejection_flags if not flags[best]]
    return estimates


def apply_cascade(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[str] = (),
    text_column: str = "text",
) -> DataFrame:
    """Add `rejected_by` (the first rule a document fails) and `kept`, without a shuffle.

    The metrics named in `report` are also added. They are computed for every document and reused
    by the rules.

    Each row, including duplicates, is evaluated independently on its full text. Null text is
    treated as empty. Other columns pass through, nulls included, unless an added column has the
    same name.
    """
    text = text_or_empty(text_column)

    def evaluate_rules(words: Column, metrics: Column) -> Column:
        precomputed = {name: metrics[i] for i, name in enumerate(report)}
        document = Document(text, words, precomputed)
        reasons = [F.when(rule.rejects(document), rule.name) for rule in rules]
        first_reason = F.coalesce(*reasons, F.lit(None).cast("string"))
        return F.struct(
            *(precomputed[name].alias(name) for name in report),
            first_reason.alias("rejected_by"),
        )

    def evaluate_document(words: Column) -> Column:
        metrics = F.array(*(Document(text, words, {})[name] for name in report))
        return bind_once(
            metrics, lambda bound_metrics: evaluate_rules(words, bound_metrics)
        )

    result_column = unique_column_name(docs, "verdict")
    new_columns = {
        name: F.col(result_column)[name] for name in (*report, "rejected_by")
    }
    return (
        docs.withColumn(result_column, bind_once(split_words(text), evaluate_document))
        .withColumns(new_columns | {"kept": new_columns["rejected_by"].isNull()})
        .drop(result_column)
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    text_column: str = "text",
) -> DataFrame:
    """Plan and apply the rule cascade for `docs`. Empty input produces an empty result."""
    ordered_rules = [
        estimate.rule for estimate in plan_cascade(docs, rules, text_column=text_column)
    ]
    return apply_cascade(docs, ordered_rules, report, text_column)


def filter_documents(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass every rule, preserving all input columns regardless of name."""
    wrapped = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    return evaluate_quality(wrapped, rules).where("kept").select("row.*")
