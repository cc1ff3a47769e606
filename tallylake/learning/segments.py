"""Spending segments: users clustered by frequency, ticket size and recency."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.calendar import day_of
from tallylake.functions.moments import Moments
from tallylake.plans.payments import clean_payments
from tallylake.sources.workspace import checkpoint_summary

_FEATURE_COLUMNS = ("log_count", "log_mean", "idle_days")

# A standard deviation below this is rounding noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-9


def user_segments(
    transactions: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each paying user's features and k-means `segment`, fitted on standardized features."""
    user_stats = checkpoint_summary(
        clean_payments(transactions, "user_id", "amount", "created_at")
        .groupBy("user_id")
        .agg(
            F.log(F.count("*")).alias("log_count"),
            F.log(Moments.of("amount").mean).alias("log_mean"),
            F.max(day_of("created_at")).alias("last_day"),
        )
    )
    last_day = user_stats.agg(F.max("last_day")).first()[0]
    users = user_stats.withColumn(
        "idle_days", F.datediff(F.lit(last_day), "last_day")
    ).drop("last_day")
    if last_day is None:
        return users.withColumn("segment", F.lit(0))

    feature_stats = users.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in _FEATURE_COLUMNS)
    ).first()
    scaled_columns = {
        f"standard_{name}": (
            (F.col(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(_FEATURE_COLUMNS, feature_stats)
    }
    assembler = VectorAssembler(inputCols=list(scaled_columns), outputCol="features")
    features_df = assembler.transform(users.withColumns(scaled_columns))
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=100,
        tol=0.01,
        solver="row",
        predictionCol="segment",
    )
    return (
        kmeans.fit(features_df).transform(features_df).select(*users.columns, "segment")
    )
