"""Fraud analysis on the user-merchant graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.calendar import day_of
from tallylake.functions.money import total
from tallylake.operators.components import connected_components
from tallylake.operators.joins import join_groups, union_by_name
from tallylake.plans.payments import clean_payments
from tallylake.sources.workspace import materialize

# Materialize the risk scores at this interval to limit recomputation after an executor is lost.
_ITERATIONS_PER_CHECKPOINT = 3


def find_fraud_rings(transactions: DataFrame) -> DataFrame:
    """Find connected components of users with flagged payments at the same merchant and date.

    Each user is linked only to the smallest user id in a (merchant, day) group. This gives the same
    components as linking all pairs, with one edge per user instead of one per pair.
    """
    link_keys = ["merchant", "day"]
    daily_fraud = materialize(
        clean_payments(
            transactions, "user_id", "amount", "merchant", "is_fraud", "created_at"
        )
        .where(F.col("is_fraud") & F.col("merchant").isNotNull())
        .withColumn("day", day_of("created_at"))
        .groupBy("user_id", *link_keys)
        .agg(total().alias("amount"))
    )
    min_user_ids = daily_fraud.groupBy(*link_keys).agg(F.min("user_id").alias("host"))
    rings = connected_components(
        join_groups(daily_fraud, min_user_ids, link_keys), "user_id", "host"
    )
    members = rings.toDF("user_id", "ring_id").join(
        daily_fraud.groupBy("user_id").agg(total().alias("user_fraud_amount")),
        "user_id",
    )
    ring_totals = members.groupBy("ring_id").agg(
        F.count("*").alias("ring_size"),
        total("user_fraud_amount").alias("ring_fraud_amount"),
    )
    return join_groups(members, ring_totals, ["ring_id"]).select(
        "user_id", "ring_id", "ring_size", "user_fraud_amount", "ring_fraud_amount"
    )


def propagate_risk(
    transactions: DataFrame, iterations: int = 10, base_weight: float = 0.15
) -> DataFrame:
    """Propagate each user's fraud rate over the bipartite user-merchant graph.

    In each iteration, a merchant's risk is the mean risk of its users. A user's risk is then the
    weighted average of their own fraud rate (with `base_weight`) and their merchants' mean risk.
    """
    if iterations < 1:
        raise ValueError("risk must be spread at least once")
    pair_counts = materialize(
        clean_payments(transactions, "user_id", "merchant", "is_fraud")
        .where(F.col("merchant").isNotNull())
        .groupBy("user_id", "merchant")
        .agg(F.count("*").alias("payments"), F.count_if("is_fraud").alias("flagged"))
    )
    base_rates = pair_counts.groupBy("user_id").agg(
        (F.sum("flagged") / F.sum("payments")).alias("base")
    )
    edges = materialize(
        join_groups(pair_counts.select("user_id", "merchant"), base_rates, ["user_id"])
    )

    degree = F.count("*").alias("neighbours")
    user_risk = base_weight * F.max("base") + (1 - base_weight) * F.avg("risk")
    user_contribs = edges.withColumn("risk", F.col("base"))
    for iteration in range(1, iterations + 1):
        merchants = user_contribs.groupBy("merchant").agg(
            degree, F.avg("risk").alias("risk")
        )
        if (iterations - iteration) % _ITERATIONS_PER_CHECKPOINT == 0:
            merchants = materialize(merchants)
        merchant_contribs = join_groups(
            edges, merchants.drop("neighbours"), ["merchant"]
        )
        users = merchant_contribs.groupBy("user_id").agg(
            degree, user_risk.alias("risk")
        )
        user_contribs = join_groups(edges, users.drop("neighbours"), ["user_id"])
    return union_by_name(
        nodes.toDF("node", "neighbours", "risk").select(
            F.lit(node_type).alias("node_type"), "*"
        )
        for node_type, nodes in {"user": users, "merchant": merchants}.items()
    )
