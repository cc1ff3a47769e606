"""Personal data (PII) detection using regexes and context patterns bootstrapped from the corpus.

Addresses and numbers in a known format are the seeds. Their surrounding words form context
patterns, such as "call me at _". Patterns and identifiers form a bipartite graph: a pattern gains
confidence by co-occurring with known identifiers of one kind, and a candidate is accepted if it
occurs with a trusted pattern. Accepted identifiers support further patterns in the next pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.columns import bind_once, row_key, text_or_empty
from tallylake.llm.spans import (
    Detector,
    attach_spans,
    find_spans,
    replace_spans,
    with_excerpts,
)
from tallylake.operators.joins import join_groups
from tallylake.sources.workspace import materialize

_CONTEXT_CHARACTERS = 60
_CONTEXT_WORD_PATTERN = r"\p{L}+"

# Masks each character of a seed and acts as a context boundary for neighbouring mentions.
_MASK = "\x00"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, index_from_right: Column) -> Column:
        value = digit.cast("int") * (index_from_right % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(_extract_digits(match)), ""), luhn_value)
    has_valid_checksum = F.aggregate(values, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    return F.when(F.length(_extract_digits(match)).between(16, 19), has_valid_checksum)


# The lookbehinds and possessive quantifiers do not affect the matches. They prevent quadratic
# backtracking and stack overflows on very long runs of letters or digits.
SEED_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(8, 15),
    ),
)

# Matches potential identifiers: colon-separated hex groups, grouped digits, or tokens containing
# a digit or an at sign. Dates are excluded.
_CANDIDATE_DETECTOR = Detector(
    "candidate",
    r"(?<![\w.%+@/-])(?:"
    r"(?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f]{1,4}(?!\w)"
    r"|[+(]?[0-9](?:[\x20()./-]{0,2}[0-9])++(?![\w@])"
    r"|(?=[A-Za-z_.%+/-]*+[0-9@])[\w.%+@/-]*\w)",
    lambda match: (F.length(match) >= 6)
    & ~match.rlike(r"^(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})$"),
)


def _extract_mentions(text: Column) -> Column:
    """Extract seed and candidate mentions, each with its hashed value and context patterns."""

    def tokenize(context: Column) -> Column:
        return F.regexp_extract_all(F.lower(context), F.lit(_CONTEXT_WORD_PATTERN), 0)

    def build_mention(
        span: Column, excerpt: Callable[[Column, Column], Column]
    ) -> Column:
        start, end = span["start"], span["end"]
        left_context = excerpt(F.greatest(start - _CONTEXT_CHARACTERS, F.lit(0)), start)
        words_before = tokenize(F.substring_index(left_context, _MASK, -1))
        words_after = tokenize(
            F.substring_index(excerpt(end, end + _CONTEXT_CHARACTERS), _MASK, 1)
        )
        placeholder = F.when(span["value"].rlike("[A-Za-z]"), " <code>").otherwise(
            " <number>"
        )
        base_pattern = F.concat(F.try_element_at(words_before, F.lit(-1)), placeholder)
        patterns = F.array(
            base_pattern,
            F.concat(
                F.try_element_at(words_before, F.lit(-2)), F.lit(" "), base_pattern
            ),
            F.concat(base_pattern, F.lit(" "), F.get(words_after, 0)),
        )
        return F.struct(
            span["kind"].alias("kind"),
            start.alias("start"),
            end.alias("end"),
            F.unhex(F.sha2(span["value"], 256)).alias("identifier"),
            F.filter(patterns, lambda pattern: pattern.isNotNull()).alias("patterns"),
        )

    def extract_from_masked(seeds: Column, masked: Column) -> Column:
        def build_mentions(spans: Column) -> Column:
            mentions = with_excerpts(
                masked,
                lambda excerpt: F.transform(spans, lambda s: build_mention(s, excerpt)),
            )
            return F.when(F.size(spans) > 0, mentions)

        return bind_once(
            F.concat(seeds, find_spans(masked, [_CANDIDATE_DETECTOR])), build_mentions
        )

    def mask_and_extract(seeds: Column) -> Column:
        masked = replace_spans(
            text, seeds, lambda _, length: F.repeat(F.lit(_MASK), length)
        )
        return bind_once(
            masked, lambda masked_text: extract_from_masked(seeds, masked_text)
        )

    return bind_once(find_spans(text, SEED_DETECTORS), mask_and_extract)


def _build_cue_edges(
    mentions: DataFrame, texts: DataFrame, min_cue_share: float
) -> DataFrame:
    """Return the distinct (`pattern`, `identifier`) edges whose pattern contains a cue word.

    A cue word appears next to an identifier in at least `min_cue_share` of its occurrences.
    "Phone" qualifies but "the" does not, however many seeds happen to follow it.
    """
    context = F.array_distinct(F.split(F.array_join("patterns", " "), " "))
    context_words = mentions.select(F.explode(context).alias("word"))
    context_counts = context_words.groupBy("word").agg(F.count("*").alias("beside"))
    corpus_words = F.regexp_extract_all(
        F.lower("text"), F.lit(_CONTEXT_WORD_PATTERN), 0
    )
    corpus_counts = (
        texts.select(F.explode(corpus_words).alias("word")).groupBy("word").count()
    )
    cues = context_counts.join(corpus_counts, "word").where(
        F.col("beside") >= min_cue_share * F.col("count")
    )
    edges = mentions.select(
        F.explode("patterns").alias("pattern"), "identifier"
    ).distinct()
    edge_words = edges.withColumn("word", F.explode(F.split("pattern", " ")))
    return (
        join_groups(edge_words, cues.select("word"), ["word"]).drop("word").distinct()
    )


def find_trusted_patterns(
    edges: DataFrame, known: DataFrame, min_support: int, min_confidence: float
) -> DataFrame:
    """Return the patterns that reliably predict one `kind` of identifier, with their `confidence`.

    A pattern's confidence is the summed confidence of its identifiers of that kind, divided by
    (its distinct identifier count + 1). Duplicate texts therefore add no evidence.
    """
    by_kind = (
        join_groups(edges, known, ["identifier"], "left")
        .groupBy("pattern", "kind")
        .agg(F.count("*").alias("support"), F.sum("confidence").alias("evidence"))
    )
    confidence = F.col("best.evidence") / (F.col("identifiers") + 1)
    return (
        by_kind.groupBy("pattern")
        .agg(
            F.max(F.struct("evidence", "support", "kind")).alias("best"),
            F.sum("support").alias("identifiers"),
        )
        .where((F.col("best.support") >= min_support) & (confidence >= min_confidence))
        .select("pattern", "best.kind", _to_decimal(confidence).alias("confidence"))
    )


def _to_decimal(confidence: Column) -> Column:
    """Cast a confidence to decimal so that sums do not depend on row order."""
    return confidence.cast("decimal(7,6)")


def _bootstrap(
    edges: DataFrame,
    seeds: DataFrame,
    passes: int,
    min_support: int,
    min_confidence: float,
) -> DataFrame:
    """Propagate seed labels and return each known `identifier` with its `kind` and `confidence`."""

    def select_best_labels(labels: DataFrame) -> DataFrame:
        best = labels.groupBy("identifier").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        return materialize(best.select("identifier", "best.kind", "best.confidence"))

    known = select_best_labels(seeds.withColumn("confidence", _to_decimal(F.lit(1))))
    total_confidence = known.agg(F.sum("confidence")).first()
    for _ in range(passes):
        trusted_patterns = find_trusted_patterns(
            edges, known, min_support, min_confidence
        )
        inferred = join_groups(edges, trusted_patterns, ["pattern"]).drop("pattern")
        known = select_best_labels(known.unionByName(inferred))
        previous_total = total_confidence
        total_confidence = known.agg(F.sum("confidence")).first()
        if total_confidence == previous_total:
            break
    return known


def find_personal_data(
    docs: DataFrame,
    passes: int = 3,
    min_support: int = 3,
    min_confidence: float = 0.6,
    min_cue_share: float = 0.05,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add each document's personal data as `spans`, in `SEED_DETECTORS` order, then by start.

    Each span includes `is_seed` and a `confidence`, which is 1 for seeds. A trusted pattern needs
    `min_support` distinct identifiers of its kind and at least `min_confidence`. Every occurrence
    of a discovered identifier is marked. Keeping `passes` low limits semantic drift; iteration
    stops early once no confidence increases. Ties go to the alphabetically last kind.

    The full text is searched, and null text has no spans. Rows with null or duplicate ids each get
    the spans of their own text. Other columns pass through, except an existing `spans` column.
    Empty input produces empty output.
    """
    key = row_key(id_column, text_column)
    text = text_or_empty(text_column)
    mentions = materialize(
        docs.select(key.alias("key"), _extract_mentions(text).alias("mentions"))
        # With a non-outer explode, Spark would search every text twice to filter out empty results.
        .select("key", F.inline_outer("mentions")).where(F.col("kind").isNotNull())
    )
    is_seed = F.col("kind") != _CANDIDATE_DETECTOR.kind
    seeds = mentions.where(is_seed)
    candidates = mentions.where(~is_seed).drop("kind")
    edges = materialize(
        _build_cue_edges(mentions, docs.select(text.alias("text")), min_cue_share)
    )
    known = _bootstrap(
        edges, seeds.select("identifier", "kind"), passes, min_support, min_confidence
    )

    scored_seeds = seeds.withColumns({"confidence": F.lit(1), "is_seed": F.lit(True)})
    discovered = join_groups(candidates, known, ["identifier"]).withColumn(
        "is_seed", F.lit(False)
    )
    kinds = F.lit([detector.kind for detector in SEED_DETECTORS])
    confidence = F.col("confidence").cast("double").alias("confidence")
    span = F.struct("kind", "start", "end", "is_seed", confidence)
    sortable_span = F.struct(F.array_position(kinds, F.col("kind")), span.alias("span"))
    spans_by_key = (
        scored_seeds.unionByName(discovered)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(sortable_span))["span"].alias("spans"))
    )
    return attach_spans(docs, key, spans_by_key)
