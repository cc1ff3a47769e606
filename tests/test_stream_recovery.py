"""Streaming job results are unaffected by out-of-order messages, restarts and crashes."""

import random
from decimal import Decimal
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallylake.sources.extracts import FolderSource, stream_table
from tallylake.sources.files import Journal
from tallylake.sql_specs import sql_spec
from tallylake.streaming import behaviour, consumer, marts
from tallylake.streaming.closed_hours import ClosedHours
from tallylake.streaming.deliveries import UniquePayments
from tallylake.streaming.job import AppendOnlyJob, StreamJob
from tallylake.streaming.payload import DELIVERY_ORDER
from tests import samples
from tests.comparison import assert_matches_sql
from tests.crashes import delete_last_commit
from tests.parallel import submit_test_cases
from tests.samples import make_message, payment

# Job classes, keyed by the name of the SQL spec that defines their expected result.
JOBS = {
    "event_decode": consumer.Decoder,
    "stream_topic_archive": consumer.TopicArchive,
    "fraud_alerts": consumer.FraudAlerts,
    "running_category_stats": consumer.CategoryTotals,
    "stream_fraud_rate_windows": consumer.FraudRateWindows,
    "stream_dedup": UniquePayments,
    "hourly_category_stream": marts.LiveHourlySummary,
    "stream_to_silver": marts.LiveSilver,
    "exact_stream_daily_summary": marts.LiveDailySummary,
    "stream_user_metrics": marts.LiveUserProfiles,
    "stream_user_sessions": behaviour.UserSessions,
    "stream_fraud_followups": behaviour.FraudFollowups,
}


def deliver(job: StreamJob, arriving: list[dict]) -> StreamJob:
    source_dir = Path(job.location).parent
    samples.add_file(source_dir, "topic_messages", arriving)
    job.catch_up(stream_table(job.spark, str(source_dir), "topic_messages"))
    return job


@pytest.fixture(scope="module")
def deliver_and_crash():
    """Like `deliver`, but inject a failure right after the job's first table commit."""
    crash_locations = set()
    original_append = Journal.append

    def append_and_crash(journal: Journal, *args, **kwargs) -> None:
        original_append(journal, *args, **kwargs)
        if journal.path(0).startswith(tuple(crash_locations)):
            raise OSError("crash for the test")

    def run_until_crash(job: StreamJob, arriving: list[dict]) -> None:
        crash_locations.add(job.location)
        with pytest.raises(StreamingQueryException, match="crash for the test"):
            deliver(job, arriving)
        crash_locations.remove(job.location)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Journal, "append", append_and_crash)
        yield run_until_crash


@pytest.fixture(scope="module")
def finished_jobs(spark, request, tmp_path_factory, awkward_dir, deliver_and_crash):
    root = tmp_path_factory.mktemp("jobs")

    def run_with_restarts(statement: str, order: str) -> StreamJob:
        job_class = JOBS[statement]
        session = spark.newSession()
        job_args = [session, str(root / statement / order / "job")]
        if job_class is marts.LiveSilver:
            job_args.append(FolderSource(session, awkward_dir))
        messages = sorted(
            samples.generate_edge_case_tables()["topic_messages"],
            key=itemgetter(*DELIVERY_ORDER),
        )
        if order == "shuffled":
            random.Random(1).shuffle(messages)

        deliver(job_class(*job_args), messages[:300])
        if issubclass(job_class, AppendOnlyJob):
            delete_last_commit(deliver(job_class(*job_args), messages[300:550]))
        else:
            deliver_and_crash(job_class(*job_args), messages[300:550])
        return deliver(job_class(*job_args), messages[550:])

    yield from submit_test_cases(request, run_with_restarts)


def test_finalized_hours_match_sql_with_one_partition_per_batch(
    spark, location, awkward_dir, deliver_and_crash
):
    messages = samples.generate_edge_case_tables()["topic_messages"]
    for partition, deliver_batch in enumerate(
        [deliver, deliver, deliver_and_crash, deliver]
    ):
        job = ClosedHours(spark, location, partitions=range(3))
        deliver_batch(
            job,
            [
                message
                for message in messages
                if message["topic_partition"] == partition
            ],
        )
    assert not job.result().isEmpty()
    assert_matches_sql(job.result(), sql_spec("stream_closed_hours"), awkward_dir)


def test_consumer_recovers_from_crash_between_table_commits(
    spark, location, deliver_and_crash
):
    messages = [make_message(0, payment("t1", is_fraud=True)), make_message(1, "ping")]
    deliver_and_crash(consumer.Consumer(spark, location), messages)
    job = deliver(
        consumer.Consumer(spark, location), [make_message(2, payment("t2", "0.50"))]
    )
    assert job.result().collect() == [("fuel", 2, Decimal("10.50"), 1, 1)]
    rejected_df = job.quarantine.read().select("msg_value", "reject_reason")
    assert rejected_df.collect() == [("ping", "malformed")]
