"""Scorecards: additive models that assign points to each level of each categorical feature.

A scorecard explains each score exactly and is applied as a native column expression, so batch and
streaming data are scored the same way, without a shuffle or a Python worker. Feature hashing maps
each level to a slot, which bounds the model size while still supporting high-cardinality features,
such as a million merchants.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.values import collection_literal
from tallylake.sources.files import Journal
from tallylake.sources.workspace import checkpoint_summary

SLOTS_PER_FEATURE = 1 << 18

# Points are rounded so they do not depend on task completion order.
_DECIMALS = 4


def slot_of(feature: str) -> Column:
    """Hash the value of a string feature column to its slot index."""
    return F.pmod(F.xxhash64(feature), F.lit(SLOTS_PER_FEATURE)).cast("int")


@dataclass(frozen=True)
class Scorecard:
    """An intercept (`base`), `points` per feature and slot, and `other_points` for unseen slots."""

    base: float
    points: dict[str, dict[str, float]]
    other_points: float = 0.0

    def points_of(self, feature: str) -> Column:
        """Look up the points for each row's value in the string column `feature`."""
        # Spark map lookups are linear scans, so shard the points across many small maps.
        shards = [{} for _ in range(len(self.points[feature]) // 8 + 1)]
        for slot, points in self.points[feature].items():
            shards[int(slot) % len(shards)][slot] = points
        shard = collection_literal(shards, "array<map<string,double>>")[
            slot_of(feature) % len(shards)
        ]
        return F.coalesce(
            shard[slot_of(feature).cast("string")], F.lit(self.other_points)
        )

    def total(self) -> Column:
        """Return the base plus the points for all features."""
        return sum(map(self.points_of, self.points), F.lit(self.base))

    def probability(self) -> Column:
        """Convert the total from log-odds to a probability."""
        return 1 / (1 + F.exp(-self.total()))

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the scorecard as the latest version at `location`."""
        Journal(spark, f"{location}/scorecards").append(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Scorecard:
        """Load the latest version saved at `location`."""
        entry = Journal(spark, f"{location}/scorecards").last()
        if entry is None:
            raise FileNotFoundError(f"no scorecard in {location}")
        return cls(**entry)


def fit_logistic_scorecard(
    df: DataFrame, features: Sequence[str], label: str
) -> Scorecard:
    """Fit a scorecard that predicts the log-odds of a boolean label using logistic regression.

    Rows with identical features and label are aggregated into one weighted example before
    training. The ridge penalty is a standard normal prior, so rare levels stay near 0.
    """
    group_keys = _hash_features(features).alias("slots"), F.col(label).cast(
        "int"
    ).alias("label")
    # Tokens are much larger than slot indices, so build them after the shuffle and checkpoint.
    counts = checkpoint_summary(df.groupBy(*group_keys).count())
    slots = (F.col("slots")[i] for i in range(len(features)))
    examples = counts.select(
        _feature_tokens(features, slots).alias("tokens"), "label", "count"
    )
    label_counts = dict(examples.groupBy("label").sum("count").collect())
    points = {feature: {} for feature in features}
    if len(label_counts) < 2:
        return Scorecard(
            math.log((label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1)),
            points,
        )

    vocab = sorted(
        token for (token,) in examples.select(F.explode("tokens")).distinct().collect()
    )
    encoder = CountVectorizerModel.from_vocabulary(vocab, "tokens", "features")
    regression = LogisticRegression(
        weightCol="count",
        regParam=1 / sum(label_counts.values()),
        standardization=False,
        tol=1e-5,
    )
    model = regression.fit(encoder.transform(examples))
    for token, weight in zip(vocab, model.coefficients.toArray().tolist()):
        feature, _, slot = token.rpartition("=")
        points[feature][slot] = round(weight, _DECIMALS)
    return Scorecard(round(model.intercept, _DECIMALS), points)


def fit_outlier_scorecard(df: DataFrame, features: Sequence[str]) -> Scorecard:
    """Fit an unsupervised scorecard that scores each level by its negative log relative frequency.

    The total is the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012).
    """
    row_count = max(df.count(), 1)
    points = {feature: {} for feature in features}
    tokens = _feature_tokens(features, map(slot_of, features))
    counts = df.select(F.explode(tokens).alias("token")).groupBy("token").count()
    for token, count in sorted(counts.collect()):
        feature, _, slot = token.rpartition("=")
        points[feature][slot] = round(math.log(row_count / count), _DECIMALS)
    return Scorecard(0.0, points, other_points=math.log(row_count))


def _hash_features(features: Sequence[str]) -> Column:
    return F.array(*map(slot_of, features))


def _feature_tokens(features: Sequence[str], slots: Iterable[Column]) -> Column:
    """Build a row's `feature=slot` tokens, with at most `SLOTS_PER_FEATURE` values per feature."""
    return F.array(
        *(F.concat_ws("=", F.lit(name), slot) for name, slot in zip(features, slots))
    )
