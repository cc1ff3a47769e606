"""Parallel JDBC extraction from the live source database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession

from tallylake.schemas import SOURCE_SCHEMAS, check_schema

_DATABASE_TABLES = {"raw_transactions": "transactions", "raw_users": "users"}

# Without a fetch size, some JDBC drivers load the entire result set into one task's memory.
_READ_OPTIONS = {"preferTimestampNTZ": "true", "fetchsize": "10000"}


def uuid_range_predicates(key_col: str, num_partitions: int) -> list[str]:
    """Build SQL predicates that split a table into `num_partitions` ranges of a UUID key.

    Each row matches exactly one predicate. Random keys are distributed evenly regardless of skew
    by user or time, and each range scan can use the primary key index.
    """
    if num_partitions < 2:
        return ["1 = 1"]
    bounds = [UUID(int=(i << 128) // num_partitions) for i in range(1, num_partitions)]
    return [
        f"{key_col} < '{bounds[0]}' OR {key_col} IS NULL",
        *(
            f"{key_col} >= '{low}' AND {key_col} < '{high}'"
            for low, high in pairwise(bounds)
        ),
        f"{key_col} >= '{bounds[-1]}'",
    ]


@dataclass(frozen=True)
class JdbcSource:
    """A JDBC source that reads `connections` key ranges in parallel.

    `properties` are passed through to Spark's JDBC reader: user, password, `sessionInitStatement`.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    tables: Mapping[str, str] = field(default_factory=_DATABASE_TABLES.copy)

    def read(self, table_name: str) -> DataFrame:
        """See `Source.read`."""
        columns = SOURCE_SCHEMAS[table_name].names
        df = self.spark.read.jdbc(
            self.url,
            self.tables[table_name],
            predicates=uuid_range_predicates(columns[0], self.connections),
            properties=_READ_OPTIONS | dict(self.properties),
        )
        check_schema(table_name, df.schema)
        return df.select(*columns)
