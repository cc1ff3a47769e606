"""Find, replace and format text spans using only built-in Spark functions.

A span is a struct of `kind`, `start` and `end`, with zero-based code point offsets and an exclusive
end. Every expression runs in roughly linear time in the text length, regardless of the span count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.columns import bind_once, prefix_sums, unique_column_name

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Detector:
    """A regular expression for one kind of span, with an optional predicate to validate matches."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None


def find_spans(text: Column, detectors: Iterable[Detector]) -> Column:
    """Return each detector's leftmost non-overlapping matches as spans with a `value` field.

    Results are concatenated in detector order. A match that fails validation is dropped, and its
    characters are not rescanned.
    """
    return F.concat(*(_find_matches(text, detector) for detector in detectors))


def _find_matches(text: Column, detector: Detector) -> Column:
    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            F.lit(detector.kind).alias("kind"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate_matches(values: Column) -> Column:
        # Spark does not return match offsets, so derive them from cumulative gap and match lengths.
        gaps = F.slice(F.split(text, detector.pattern), 1, F.size(values))
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(values, prefix_sums(lengths), build_span)
        if detector.accepts:
            spans = F.filter(spans, lambda span: detector.accepts(span["value"]))
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return bind_once(
        F.regexp_extract_all(text, F.lit(detector.pattern), 0), locate_matches
    )


def with_excerpts(
    text: Column, build_expr: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return `build_expr(slice_text)`, where `slice_text(start, end)` extracts a substring.

    `substring` scans a string from the start on every call. Encoding the text as fixed-width
    UTF-32 allows random access instead.
    """

    def apply_to_encoded(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")

        return build_expr(slice_text)

    return bind_once(F.encode(text, "UTF-32"), apply_to_encoded)


def replace_spans(
    text: Column, spans: Column, make_replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each range covered by `spans` with `make_replacement(kind, length)`.

    Overlapping spans are merged and take the kind of the first. Null text stays null.
    """

    def rebuild_text(
        boundaries: Column, slice_text: Callable[[Column, Column], Column]
    ) -> Column:
        def build_segment(boundary: Column, index: Column) -> Column:
            previous = F.get(boundaries, index - 1)
            start = F.coalesce(previous["at"], F.lit(0))
            replacement = make_replacement(previous["kind"], boundary["at"] - start)
            return F.when(
                boundary["step"] == 1, slice_text(start, boundary["at"])
            ).otherwise(replacement)

        suffix = slice_text(F.element_at(boundaries, -1)["at"], F.length(text))
        return F.concat(
            F.array_join(F.transform(boundaries, build_segment), ""), suffix
        )

    replaced = bind_once(
        _merged_span_boundaries(spans),
        lambda boundaries: with_excerpts(
            text, lambda slice_text: rebuild_text(boundaries, slice_text)
        ),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)


def _merged_span_boundaries(spans: Column) -> Column:
    """Return the starts (`step` 1) and ends (`step` -1) of the merged spans, sorted by offset."""

    def to_boundaries(span: Column) -> Column:
        return F.array(
            *(
                F.struct(
                    span[field].alias("at"),
                    F.lit(step).alias("step"),
                    span["kind"].alias("kind"),
                )
                for field, step in (("start", 1), ("end", -1))
            )
        )

    def keep_if_outermost(boundary: Column, depth: Column) -> Column:
        return F.when(depth == F.greatest(boundary["step"], F.lit(0)), boundary)

    return bind_once(
        F.sort_array(F.flatten(F.transform(spans, to_boundaries))),
        lambda boundaries: F.filter(
            F.zip_with(boundaries, prefix_sums(boundaries["step"]), keep_if_outermost),
            lambda boundary: boundary.isNotNull(),
        ),
    )


def redact(text: str | Column, spans: str | Column) -> Column:
    """Replace spans in the text with markers such as `[EMAIL]`."""
    text, spans = (
        F.col(column) if isinstance(column, str) else column for column in (text, spans)
    )
    return replace_spans(
        text, spans, lambda kind, _: F.format_string("[%s]", F.upper(kind))
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(parts, ",")


def attach_spans(
    docs: DataFrame, join_key: Column, spans_by_key: DataFrame
) -> DataFrame:
    """Left join `spans` from `spans_by_key`, which must have at most one row per `key`."""
    key_column = unique_column_name(docs, "found_key")
    spans_column = unique_column_name(docs, "found_spans")
    renamed = spans_by_key.select(
        F.col("key").alias(key_column), F.col("spans").alias(spans_column)
    )
    return (
        # Compute the key before the join to avoid shuffling the text just to derive it.
        docs.withColumn(key_column, join_key)
        .join(renamed, key_column, "left")
        .withColumn("spans", F.coalesce(spans_column, F.array()))
        .drop(key_column, spans_column)
    )
