"""Score text toxicity using ordinal regression on words and their stems.

Spark selects the terms associated with higher grades and counts them in a bounded sample of labelled
documents, on which the model is fitted. Scoring is one pass over the corpus without a shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.batches import flatten_lists
from tallylake.llm.columns import bind_once, unique_column_name, text_or_empty
from tallylake.llm.ordinal import SparseMatrix, fit_cumulative_link
from tallylake.sources.workspace import materialize

_STEM_LENGTH = 4

# Feature selection thresholds: the number of examples containing a term, and how far their mean grade
# exceeds the overall mean (in standard errors) and the other examples' mean (in standard deviations).
_MIN_EXAMPLES = 2
_MIN_Z_SCORE = 3.0
_MIN_EFFECT_SIZE = 0.5

# Reference length, in words, for normalising term counts. Shorter texts are not scaled up.
_SHORT_TEXT_WORDS = 100

_DOCUMENTS_PER_BATCH = 256


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model: hashed `terms`, their `weights`, and `thresholds` between ascending `grades`."""

    terms: list[int]
    weights: list[float]
    grades: list[int]
    thresholds: list[float]

    def to_json(self) -> str:
        """Serialise the model to a JSON string."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> SeverityModel:
        """Deserialise a model from the output of `to_json`."""
        return cls(**json.loads(text))


def _hash_terms(text_column: str) -> Column:
    """Return the hashes of a text's lower-cased words, followed by the hashes of their stems."""

    def hash_words_and_stems(words: Column) -> Column:
        stems = F.transform(
            words, lambda word: F.xxhash64(word.substr(1, _STEM_LENGTH), F.lit(0))
        )
        return F.concat(F.transform(words, lambda word: F.xxhash64(word)), stems)

    lowered = F.lower(text_or_empty(text_column))
    return bind_once(
        F.regexp_extract_all(lowered, F.lit(r"[\p{L}\p{N}]+"), 0), hash_words_and_stems
    )


def _extract_features(text_column: str, vocabulary: Sequence[int]) -> Column:
    """Build sparse features: a `column` index and `value` for each vocabulary term in the text.

    Each value is the square root of the term frequency, with mild document length normalisation.
    """
    vocab_array = pa.array(vocabulary, pa.int64())

    def vectorise_batch(documents: pa.Array) -> pa.Array:
        terms, offsets = flatten_lists(documents)
        vocab_indices = pc.index_in(terms, vocab_array).fill_null(-1).to_numpy()
        matches = np.flatnonzero(vocab_indices >= 0)
        flat_indices = (np.searchsorted(offsets, matches, "right") - 1) * len(
            vocab_array
        ) + vocab_indices[matches]
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows, columns = np.divmod(flat_indices, max(len(vocab_array), 1))
        length_ratios = np.maximum(np.diff(offsets) / 2 / _SHORT_TEXT_WORDS, 1)
        fields = [
            columns.astype(np.int32),
            np.sqrt(counts) / length_ratios[rows] ** 0.25,
        ]
        entries = pa.StructArray.from_arrays(fields, ["column", "value"])
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(offsets))), entries
        )

    @F.arrow_udf("array<struct<column int, value double>>")
    def count_terms(documents: pa.Array) -> pa.Array:
        batch_starts = range(0, len(documents), _DOCUMENTS_PER_BATCH)
        return pa.concat_arrays(
            [
                vectorise_batch(documents.slice(start, _DOCUMENTS_PER_BATCH))
                for start in batch_starts
            ]
        )

    return count_terms(_hash_terms(text_column))


def _select_significant_terms(examples: DataFrame) -> list[int]:
    """Return the hashed terms associated with significantly higher grades."""
    count, mean, stddev = examples.agg(
        F.count("*"), F.avg("grade"), F.stddev_pop("grade")
    ).first()
    if not stddev:
        return []
    doc_freq = F.col("uses")
    effect_size = F.round((F.col("grade") - mean) / stddev, 9)
    significant_terms = (
        examples.select(
            "grade", F.explode(F.array_distinct(_hash_terms("text"))).alias("term")
        )
        .groupBy("term")
        .agg(F.count("*").alias("uses"), F.avg("grade").alias("grade"))
        .where(
            (doc_freq >= _MIN_EXAMPLES)
            & (effect_size * F.sqrt(doc_freq) >= _MIN_Z_SCORE)
        )
        .where(effect_size >= _MIN_EFFECT_SIZE * (1 - doc_freq / count))
    )
    return sorted(significant_terms.select("term").toArrow()["term"].to_pylist())


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str = "grade",
    top_grade_levels: int = 1,
    max_examples: int = 30_000,
    penalty: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SeverityModel:
    """Fit a severity model on the documents that have an integer grade in `labels`.

    Higher grades are more toxic. Training uses at most `max_examples` documents, sampled by id
    hash. Term weights are non-negative, and the regularisation `penalty` drives most of them to zero.

    Binary labels can be refined with `top_grade_levels`: examples in the top grade are split into
    that many equally sized grades, based on their scores from an initial fit.

    Labels without an id, a grade or a matching document are ignored. If an id has multiple labels,
    the highest is used. Documents are deduplicated by id for the fit. If all examples have the same
    grade, the model always predicts that grade. With no examples, it predicts 0.
    """
    sampled_labels = materialize(
        labels.select(
            F.col(id_column).alias("id"), F.col(grade_column).cast("int").alias("grade")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    examples = texts.join(F.broadcast(sampled_labels), "id")
    terms = _select_significant_terms(examples)
    training_data = (
        examples.withColumn("features", _extract_features("text", terms))
        .groupBy("id", "grade")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("id")
    )
    if not training_data.num_rows:
        return SeverityModel([], [], [0], [])

    entries, offsets = flatten_lists(training_data["features"].combine_chunks())
    features = SparseMatrix(
        (training_data.num_rows, len(terms)),
        np.repeat(np.arange(training_data.num_rows), np.diff(offsets)),
        *(entries.field(name).to_numpy() for name in ("column", "value")),
    )
    targets = training_data["grade"].to_numpy()
    if top_grade_levels > 1:
        targets = _split_top_grade(features, targets, top_grade_levels, penalty)
    grades, ranks = np.unique(targets, return_inverse=True)
    weights, thresholds = fit_cumulative_link(features, ranks, penalty)
    nonzero = np.flatnonzero(weights)
    return SeverityModel(
        [terms[i] for i in nonzero],
        weights[nonzero].tolist(),
        grades.tolist(),
        thresholds.tolist(),
    )


def _split_top_grade(
    features: SparseMatrix, grades: np.ndarray, levels: int, penalty: float
) -> np.ndarray:
    weights, _ = fit_cumulative_link(
        features, np.unique(grades, return_inverse=True)[1], penalty
    )
    scores = features.times(weights)
    is_top = grades == grades.max()
    quantiles = np.quantile(scores[is_top], np.arange(1, levels) / levels)
    return grades + is_top * np.searchsorted(quantiles, scores)


def score_severity(
    docs: DataFrame, model: SeverityModel, text_column: str = "text"
) -> DataFrame:
    """Score each document's full text and add the prediction columns.

    - `grade_probabilities`: the probability of each of the model's grades;
    - `expected_severity` and `grade`: the mean and median of the predicted distribution;
    - `toxic_probability`: the probability of any grade above the lowest;
    - `is_toxic`: whether that probability exceeds 0.5.

    Rows are scored independently, and null text is treated as empty. Input columns are preserved
    unless a prediction column overwrites them. Empty input produces empty output.
    """
    weights = F.from_json(F.lit(json.dumps(model.weights)), "array<double>")
    linear_score = F.aggregate(
        _extract_features(text_column, model.terms),
        F.lit(0.0),
        lambda acc, entry: acc + weights[entry["column"]] * entry["value"],
    )
    score_column = unique_column_name(docs, "score")
    probs_above = [
        1 / (1 + F.exp(threshold - F.col(score_column)))
        for threshold in model.thresholds
    ]
    probs_at_least = [F.lit(1.0), *probs_above, F.lit(0.0)]
    grade_probs = [prob - next_prob for prob, next_prob in pairwise(probs_at_least)]
    median_index = sum(((prob > 0.5).cast("int") for prob in probs_above), F.lit(0))
    predictions = {
        "grade_probabilities": F.array(*grade_probs),
        "expected_severity": sum(
            grade * prob for grade, prob in zip(model.grades, grade_probs)
        ),
        "grade": F.lit(model.grades)[median_index],
        "toxic_probability": probs_at_least[1],
        "is_toxic": probs_at_least[1] > 0.5,
    }
    return (
        docs.withColumn(score_column, linear_score)
        .withColumns(predictions)
        .drop(score_column)
    )
