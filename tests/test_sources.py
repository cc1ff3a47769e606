"""Tests for file extracts, the JDBC source, Kafka record mapping and the checkpoint directory."""

import uuid
from collections import Counter
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallylake.schemas import MESSAGES, TRANSACTIONS, SchemaMismatchError
from tallylake.session import changed_settings
from tallylake.sources import topics, workspace
from tallylake.sources.extracts import FolderSource
from tallylake.sources.files import Journal
from tallylake.sources.jdbc import JdbcSource, uuid_range_predicates
from tests.samples import payment, create_df, make_transactions_df


def test_schema_mismatch_error_lists_all_drifted_columns(spark, location):
    drifted_df = (
        make_transactions_df(spark, payment("t1"))
        .drop("status")
        .withColumn("amount", F.lit(1.0))
    )
    drifted_df.write.parquet(f"{location}/raw_transactions.parquet")
    with pytest.raises(
        SchemaMismatchError, match="amount .* but is double; status .* but is missing"
    ):
        FolderSource(spark, location).read("raw_transactions")


@pytest.mark.parametrize("count", [1, 2, 7])
def test_each_key_matches_exactly_one_range_predicate(spark, count):
    boundary_keys = [uuid.UUID(int=value) for value in (0, 1 << 127, (1 << 128) - 1)]
    keys = [
        *boundary_keys,
        *(uuid.uuid5(uuid.NAMESPACE_OID, str(i)) for i in range(700)),
    ]
    df = create_df(spark, "id string", [(None,), *((str(key),) for key in keys)])
    matches = df.selectExpr(*uuid_range_predicates("id", count)).collect()
    assert all(tuple(row).count(True) == 1 for row in matches)
    partition_sizes = Counter(tuple(row).index(True) for row in matches)
    assert max(partition_sizes.values()) < 1.3 * len(keys) / count


def test_jdbc_read_is_partitioned_by_key_range(spark):
    session = MagicMock()
    session.read.jdbc.return_value = make_transactions_df(spark).withColumn(
        "added_later", F.lit(1)
    )
    # The URL and password are dummy values.
    source = JdbcSource(
        session, "jdbc:postgresql://db.test/shop", {"password": "pw-1"}, 4
    )
    assert source.read("raw_transactions").columns == TRANSACTIONS.names
    call = session.read.jdbc.call_args
    assert call.args == (source.url, "transactions")
    assert call.kwargs["predicates"] == uuid_range_predicates("transaction_id", 4)
    assert call.kwargs["properties"]["password"] == "pw-1"
    assert "pw-1" not in repr(source)


def test_messages_round_trip_through_kafka_records(spark):
    sent_df = create_df(
        spark, "msg_key string, msg_value string, sender string", [("k", "Лавка", "me")]
    )
    records_df = topics.to_kafka_records(sent_df).select(
        F.col("key").cast("binary"),
        F.col("value").cast("binary"),
        F.lit(3).alias("partition"),
        F.lit(9).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    received_df = topics.from_kafka_records(records_df)
    assert received_df.schema.simpleString() == MESSAGES.simpleString()
    assert received_df.first()[:4] == (3, 9, "k", "Лавка")


def test_kafka_subscription_starts_from_earliest_offset(spark):
    session = MagicMock()
    topic = topics.KafkaTopic(
        "broker.test:9092", options={"maxOffsetsPerTrigger": "500"}
    )
    topic.subscribe(session)
    assert session.readStream.format("kafka").options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.test:9092",
        "subscribe": "transactions",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_changed_settings_restores_original_config(spark):
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(set_key)
    with changed_settings(spark, {set_key: "3", unset_key: "5"}):
        assert (spark.conf.get(set_key), spark.conf.get(unset_key)) == ("3", "5")
    assert (spark.conf.get(set_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )


def test_journal_returns_latest_record_at_any_length(spark, location):
    reader = Journal(spark, location)
    for number in range(1, 20):
        Journal(spark, location).append({"number": number})
        assert Journal(spark, location).last() == {"number": number}
        assert number % 6 or reader.last_number == number


def test_kafka_send_requires_acks_from_all_replicas(spark, monkeypatch):
    # No broker is available in tests, so redirect the write to Spark's noop sink.
    captured_options = {}
    original_options = DataFrameWriter.options
    original_format = DataFrameWriter.format

    def capture_options(writer: DataFrameWriter, **options: str) -> DataFrameWriter:
        captured_options.update(options)
        return original_options(original_format(writer, "noop"), **options)

    monkeypatch.setattr(DataFrameWriter, "options", capture_options)
    batch_df = create_df(
        spark, "msg_key string, msg_value string, sender string", [("k", "v", "me")] * 2
    )
    assert topics.KafkaTopic("broker.test:9092").send(batch_df, "first") == 2
    assert (captured_options["topic"], captured_options["kafka.acks"]) == (
        "transactions",
        "all",
    )
