"""Payment analytics on Apache Spark. A command exits with status 1 if its data fails a check."""

from __future__ import annotations

import inspect
import json
import logging
import sys
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallylake.catalog import named_queries
from tallylake.functions.calendar import utc_now
from tallylake.learning import fraud_model
from tallylake.plans import gold, incremental, silver, views
from tallylake.plans.bronze import SNAPSHOT_TABLES, Bronze
from tallylake.plans.daily_run import Locations, run_daily_pipeline
from tallylake.plans.erasure import ErasureIncomplete, PersonalStores
from tallylake.quality import gates
from tallylake.quality.reconciliation import reconcile_layers, filter_unreconciled_days
from tallylake.session import build_session
from tallylake.sources.extracts import FolderSource, Source, stream_table
from tallylake.sources.jdbc import JdbcSource
from tallylake.sources.open_tables import OpenTable
from tallylake.sources.tables import Table
from tallylake.sources.topics import FolderTopic, KafkaTopic, Topic
from tallylake.sources.workspace import checkpoint_summary
from tallylake.streaming import behaviour, consumer, marts
from tallylake.streaming.closed_hours import ClosedHours, list_topic_partitions
from tallylake.streaming.dead_letters import DeadLetterQueue
from tallylake.streaming.deliveries import UniquePayments
from tallylake.streaming.job import POLL_INTERVAL, StreamJob
from tallylake.streaming.monitor import StreamMonitor
from tallylake.streaming.outbox import Outbox
from tallylake.streaming.publisher import Publisher

_PREVIEW_ROWS = 50

# Streaming jobs whose only input is the topic.
_CONSUMERS = {
    "totals-and-alerts": consumer.Consumer,
    "totals": consumer.CategoryTotals,
    "alerts": consumer.FraudAlerts,
    "archive": consumer.TopicArchive,
    "decode": consumer.Decoder,
    "fraud-rate": consumer.FraudRateWindows,
    "unique-payments": UniquePayments,
    "hourly-summary": marts.LiveHourlySummary,
    "closed-hours": ClosedHours,
    "daily-summary": marts.LiveDailySummary,
    "user-profiles": marts.LiveUserProfiles,
    "sessions": behaviour.UserSessions,
    "followups": behaviour.FraudFollowups,
    "monitor": StreamMonitor,
}


def daily_run(spark: SparkSession, options: Namespace) -> None:
    """Run or resume the daily pipeline: freshness, Bronze, Silver, Gold, tests and quality gate."""
    source = _source(spark, options)
    lake = Locations.under(options.lake)
    run_record = run_daily_pipeline(
        spark, source, lake, options.now, run_name=options.run_name
    )
    _show(run_record.summary())
    if not run_record.succeeded:
        raise gates.QualityGateError(
            f"the run of {options.now.date()} has a failed step"
        )


def build_silver(spark: SparkSession, options: Namespace) -> None:
    """Ingest the source into Bronze, rebuild Silver from it, and report by category and bucket."""
    lake = Locations.under(options.lake)
    bronze = Bronze(spark, lake.bronze)
    table = silver.silver_table(spark, lake.silver)
    print(
        silver.extract_and_transform(
            _source(spark, options), bronze, table, options.now.date()
        )
    )
    _write_or_show_report(silver.bucket_report(table.read()), options)


def extract_cut(spark: SparkSession, options: Namespace) -> None:
    """Ingest a point-in-time snapshot of a live source into Bronze."""
    bronze = Bronze(spark, Locations.under(options.lake).bronze)
    print(bronze.land_cut(_source(spark, options), options.now))


def build_gold(spark: SparkSession, options: Namespace) -> None:
    """Rebuild staging and both marts, and show their control totals."""
    source = _source(spark, options)
    store = gold.GoldStore(spark, Locations.under(options.lake).gold)
    store.build({name: source.read(name) for name in SNAPSHOT_TABLES})
    _show(gold.control_totals(store.open()))


def apply_deltas(spark: SparkSession, options: Namespace) -> None:
    """Merge the deltas from an extract directory into the incremental Silver and both marts."""
    read = FolderSource(spark, options.data_dir).read
    tables = map(read, ("raw_transactions", "transaction_deltas", "raw_users"))
    incremental.apply_deltas(*tables, f"{options.lake}/incremental")


def check(spark: SparkSession, options: Namespace) -> None:
    """Fail unless the source is fresh and passes the business checks."""
    transactions, users = map(_source(spark, options).read, SNAPSHOT_TABLES)
    gates.enforce_quality_gate(
        gates.freshness(transactions, options.now),
        gates.run_business_checks(transactions, users),
    )


def reconcile(spark: SparkSession, options: Namespace) -> None:
    """Reconcile staging and Silver against a day's Bronze snapshot, and fail on any mismatch."""
    lake = Locations.under(options.lake)
    daily_report = checkpoint_summary(
        reconcile_layers(
            Bronze(spark, lake.bronze).snapshot(options.now.date())["raw_transactions"],
            gold.GoldStore(spark, lake.gold).open()["stg_transactions"],
            silver.silver_table(spark, lake.silver).read(),
        ).orderBy("created_date")
    )
    _write_or_show_report(daily_report, options)
    if unreconciled_count := filter_unreconciled_days(daily_report).count():
        raise gates.QualityGateError(
            f"the layers do not balance on {unreconciled_count} days"
        )


def erase_users(spark: SparkSession, options: Namespace) -> None:
    """Erase the PII of closed accounts from the stored snapshots and messages."""
    users = _source(spark, options).read("raw_users")
    print(
        f"{PersonalStores(spark, options.stores).erase_closed_accounts(users)} rows rewritten"
    )


def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish the payments added since the last run to the topic."""
    source = _source(spark, options)
    outbox = Outbox(
        spark, f"{options.state}/outbox", options.overlap, options.sweep_every
    )
    publisher = Publisher(spark, options.state, source, _topic(options))
    while True:
        if isinstance(source, FolderSource):
            payments = stream_table(
                spark, source.folder, "raw_transactions", options.batch_files
            )
        else:
            if options.from_newest:
                outbox.start_at(source.read("raw_transactions"), utc_now())
            outbox.poll(source.read("raw_transactions"), utc_now())
            payments = outbox.stream()
        if options.from_newest:
            publisher.start_at_newest(payments)
        print(f"{publisher.publish(payments)} messages sent")
        if not options.follow:
            return
        time.sleep(POLL_INTERVAL.total_seconds())


def replay_rejects(spark: SparkSession, options: Namespace) -> None:
    """Republish the payments from the topic's rejected messages, once each."""
    topic = _topic(options)
    tables = map(_source(spark, options).read, SNAPSHOT_TABLES)
    dlq = DeadLetterQueue(spark, options.state, topic)
    print(f"{dlq.replay(topic.read(spark), *tables)} messages sent")
    _show(dlq.result().groupBy("outcome").count())


def consume(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job over the messages it has not yet consumed."""
    job_cls, job_kwargs = _CONSUMERS[options.job], {}
    if job_cls is ClosedHours:
        partitions = options.partitions or list_topic_partitions(
            _topic(options).read(spark)
        )
        job_kwargs = {"partitions": partitions, "idle_after": options.idle_after}
    job = job_cls(spark, options.state, **job_kwargs)
    if options.compact and job.has_started:
        job.compact()
    _run_stream(job, options)


def feed_silver(spark: SparkSession, options: Namespace) -> None:
    """Append the payments from the topic to a separate Silver table."""
    _run_stream(
        marts.LiveSilver(spark, options.state, _source(spark, options)), options
    )


def train(spark: SparkSession, options: Namespace) -> None:
    """Train a fraud model on historical payments, and save it for scoring messages."""
    transactions = _source(spark, options).read("raw_transactions")
    fraud_model.train_on_payloads(transactions, options.now).save(spark, options.model)


def score(spark: SparkSession, options: Namespace) -> None:
    """Score each message with a fraud probability from the saved model."""
    _run_stream(fraud_model.MessageScorer(spark, options.state, options.model), options)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query over an extract directory."""
    _write_or_show(named_queries()[options.name](spark, options.data_dir), options)


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run Spark SQL over the source tables, staging, the marts and the hourly summary."""
    views.register_views(*map(_source(spark, options).read, SNAPSHOT_TABLES))
    if options.gold:
        gold.GoldStore(spark, options.gold).open()
    _write_or_show(spark.sql(options.statement), options)


def unused_folders(spark: SparkSession, options: Namespace) -> None:
    """List the directories of a stored table that a retention job may remove."""
    for table_cls in (OpenTable, Table):
        for folder in table_cls(spark, options.table).unused_folders():
            print(folder)


_SOURCE_OPTIONS = ("--source", "--jdbc-properties")
_TOPIC_OPTIONS = ("--topic", "--brokers", "--kafka-options", "--batch-files", "--state")
_STREAM_OPTIONS = (*_TOPIC_OPTIONS, "--follow")

_COMMANDS = {
    daily_run: (*_SOURCE_OPTIONS, "--lake", "--now", "--run-name"),
    build_silver: (*_SOURCE_OPTIONS, "--lake", "--now", "--output"),
    extract_cut: (*_SOURCE_OPTIONS, "--lake", "--now"),
    build_gold: (*_SOURCE_OPTIONS, "--lake"),
    apply_deltas: ("data_dir", "--lake"),
    check: (*_SOURCE_OPTIONS, "--now"),
    reconcile: ("--lake", "--now", "--output"),
    erase_users: ("stores", *_SOURCE_OPTIONS),
    publish: (
        *_SOURCE_OPTIONS,
        *_STREAM_OPTIONS,
        "--from-newest",
        "--overlap",
        "--sweep-every",
    ),
    replay_rejects: (*_SOURCE_OPTIONS, *_TOPIC_OPTIONS),
    consume: ("job", *_STREAM_OPTIONS, "--compact", "--partitions", "--idle-after"),
    feed_silver: (*_SOURCE_OPTIONS, *_STREAM_OPTIONS),
    train: (*_SOURCE_OPTIONS, "--model", "--now"),
    score: ("--model", *_STREAM_OPTIONS),
    query: ("name", "data_dir", "--output"),
    sql: ("statement", *_SOURCE_OPTIONS, "--gold", "--output"),
    unused_folders: ("table",),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, function in named_queries().items():
            print(f"{name:27} {_get_doc_summary(function)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallylake").setLevel(logging.INFO)
    try:
        options.run(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except (gates.QualityGateError, ErasureIncomplete) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    arg_specs = {
        "name": {
            "choices": named_queries(),
            "metavar": "name",
            "help": "see the list command",
        },
        "job": {"choices": _CONSUMERS},
        "statement": {"help": "a Spark SQL query"},
        "table": {"help": "the location of a stored table"},
        "stores": {
            "help": "the folder of the stored user snapshots and decoded messages"
        },
        "data_dir": {"help": "a folder with one <table>.parquet per source table"},
        "--source": {"required": True, "help": "a folder of extracts, or a jdbc: URL"},
        "--jdbc-properties": {
            "type": Path,
            "help": "a JSON file with user, password and the like",
        },
        "--lake": {"required": True, "help": "the folder that holds the layers"},
        "--gold": {
            "help": "a stored Gold layer to read, instead of computing the models"
        },
        "--now": {
            "type": datetime.fromisoformat,
            "default": utc_now(),
            "help": "the time on the source's clock (default: the time in UTC)",
        },
        "--run-name": {"help": "a new name redoes all steps (default: the date)"},
        "--topic": {
            "required": True,
            "help": "a folder, or with --brokers a Kafka topic",
        },
        "--brokers": {"help": "Kafka's bootstrap servers"},
        "--kafka-options": {
            "type": Path,
            "help": "a JSON file with options of Spark's connector",
        },
        "--batch-files": {
            "type": int,
            "help": "the most files that one batch reads from a folder",
        },
        "--state": {
            "required": True,
            "help": "where the job keeps its position and its tables",
        },
        "--follow": {"action": "store_true", "help": "keep running after catching up"},
        "--from-newest": {
            "action": "store_true",
            "help": "on a first start, skip the history",
        },
        "--overlap": {
            "type": _minutes,
            "default": "120",
            "help": "minutes that a poll of a database looks back (default: 120)",
        },
        "--sweep-every": {
            "type": _minutes,
            "default": "60",
            "help": "minutes between the polls that find older late commits too (default: 60)",
        },
        "--compact": {
            "action": "store_true",
            "help": "first fold earlier corrections in",
        },
        "--partitions": {
            "type": int,
            "nargs": "+",
            "help": "those that closed-hours waits for (default: all that hold a message)",
        },
        "--idle-after": {
            "type": _minutes,
            "help": "minutes of lag after which closed-hours stops waiting for a partition",
        },
        "--model": {"required": True, "help": "where the fraud model is stored"},
        "--output": {"help": "a new folder for the whole result, as Parquet"},
    }
    parser = ArgumentParser(prog="tallylake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for handler, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=_get_doc_summary(handler),
            description=_get_doc_summary(handler),
        )
        subparser.set_defaults(run=handler)
        for name in arg_names:
            subparser.add_argument(name, **arg_specs[name])
    return parser


def _get_doc_summary(function: object) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _source(spark: SparkSession, options: Namespace) -> Source:
    if not options.source.startswith("jdbc:"):
        return FolderSource(spark, options.source)
    return JdbcSource(spark, options.source, _read_json(options.jdbc_properties))


def _topic(options: Namespace) -> Topic:
    if options.brokers:
        return KafkaTopic(
            options.brokers, options.topic, _read_json(options.kafka_options)
        )
    return FolderTopic(options.topic, options.batch_files)


def _read_json(path: Path | None) -> dict[str, str]:
    return json.loads(path.read_text("utf-8")) if path else {}


def _run_stream(job: StreamJob, options: Namespace) -> None:
    messages = _topic(options).subscribe(job.spark)
    if options.follow:
        job.start(messages).awaitTermination()
    else:
        job.catch_up(messages)
        _show(job.result())


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _write_or_show_report(report: DataFrame, options: Namespace) -> None:
    """Write a summary report as Parquet, or print it without truncation."""
    if options.output:
        report.write.parquet(options.output)
    else:
        checkpointed = checkpoint_summary(report)
        checkpointed.show(checkpointed.count(), truncate=False)


def _show(result: DataFrame) -> None:
    """Print a preview. Spark's output indicates whether rows were omitted."""
    result.show(_PREVIEW_ROWS, truncate=40)
