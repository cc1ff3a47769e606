"""Gold layer: build the staging model and marts together and publish them by name."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.money import total_or_zero
from tallylake.operators.joins import union_by_name
from tallylake.plans.marts import daily_summary, user_metrics
from tallylake.plans.staging import stage_payments, stg_transactions
from tallylake.session import run_concurrently
from tallylake.sources.open_tables import OpenTable

Relations = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Model:
    """A relation derived from the upstream sources and models listed in `inputs`."""

    derive: Callable[..., DataFrame]
    inputs: tuple[str, ...]

    def over(self, relations: Relations) -> DataFrame:
        """Build the model's DataFrame, resolving its inputs by name from `relations`."""
        return self.derive(*(relations[name] for name in self.inputs))


MODELS = {
    "stg_transactions": Model(stg_transactions, ("raw_transactions", "raw_users")),
    "daily_summary": Model(daily_summary, ("stg_transactions",)),
    "user_metrics": Model(user_metrics, ("stg_transactions", "raw_users")),
}


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view of `df` and return `df`."""
    df.createOrReplaceTempView(name)
    return df


def with_models(sources: Relations) -> dict[str, DataFrame]:
    """Return the sources and all models as lazily evaluated DataFrames."""
    # The marts don't use staging's user details, so skip the users join for their input.
    inputs = {
        **sources,
        "stg_transactions": stage_payments(sources["raw_transactions"]),
    }
    return {**sources, **{name: model.over(inputs) for name, model in MODELS.items()}}


class GoldStore:
    """Gold layer storage, with one plain Parquet directory per model."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._tables = {name: OpenTable(spark, f"{location}/{name}") for name in MODELS}

    def build(self, sources: Relations) -> dict[str, int]:
        """Rebuild every model from its newly written inputs. Return rows written per model."""
        relations, rows_written = dict(sources), {}

        def write_model(name: str) -> int:
            return self._tables[name].replace(MODELS[name].over(relations))

        sorter = TopologicalSorter(
            {name: MODELS.keys() & MODELS[name].inputs for name in MODELS}
        )
        sorter.prepare()
        while ready_models := sorter.get_ready():
            rows_written |= run_concurrently(self._spark, write_model, ready_models)
            relations |= {
                name: register_temp_view(self._tables[name].read(), name)
                for name in ready_models
            }
            sorter.done(*ready_models)
        return rows_written

    def open(self) -> dict[str, DataFrame]:
        """Read the stored models and register each as a temporary view with the same name."""
        return {
            name: register_temp_view(table.read(), name)
            for name, table in self._tables.items()
        }


def control_totals(models: Relations) -> DataFrame:
    """Return each model's row count, payment count, total amount and fraud count.

    All but the row count must reconcile across models.
    """
    measures_by_model = {
        "stg_transactions": (F.lit(1), "amount", F.col("is_fraud").cast("int")),
        "daily_summary": ("tx_count", "total_amount", "fraud_count"),
        "user_metrics": ("total_transactions", "total_spent", "fraud_count"),
    }
    return union_by_name(
        models[name].agg(
            F.lit(name).alias("model"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(tx_count)).alias("tx_count"),
            total_or_zero(amount).alias("total_amount"),
            F.zeroifnull(F.sum(fraud_count)).alias("fraud_count"),
        )
        for name, (tx_count, amount, fraud_count) in measures_by_model.items()
    )
