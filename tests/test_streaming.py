"""Test how streaming jobs process specific messages across micro-batches."""

from datetime import timedelta
from decimal import Decimal

import pytest

from tallylake.sources.extracts import FolderSource, stream_table
from tallylake.sources.topics import FolderTopic
from tallylake.sql_specs import sql_spec
from tallylake.streaming import behaviour, consumer, marts, queries
from tallylake.streaming.closed_hours import ClosedHours
from tallylake.streaming.deliveries import UniquePayments
from tallylake.streaming.job import STATE_PARTITIONS
from tallylake.streaming.monitor import StreamMonitor
from tallylake.streaming.payload import accepted_events
from tallylake.streaming.replay import periodic_summaries
from tests import samples
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.samples import HOUR, MINUTE, NOON, make_message, payment


@pytest.fixture
def deliver(spark, tmp_path, location):
    """Publish messages and run a new job instance until it has consumed them."""

    def run_job(job_class, messages, **job_kwargs):
        if messages:
            samples.add_file(tmp_path, "topic_messages", messages)
        job = job_class(spark, location, **job_kwargs)
        job.catch_up(stream_table(spark, str(tmp_path), "topic_messages"))
        return job

    return run_job


@pytest.mark.parametrize("kind", [consumer.Decoder, marts.LiveSilver])
def test_rejected_messages_are_quarantined_with_payload_and_reason(
    spark, deliver, empty_dir, kind
):
    job_kwargs = (
        {"source": FolderSource(spark, empty_dir)} if kind is marts.LiveSilver else {}
    )
    messages = [
        make_message(0, payment("t1")),
        make_message(1, "ping"),
        make_message(2, '{"amount": null}'),
    ]
    quarantine_df = deliver(kind, messages, **job_kwargs).quarantine()
    assert_same_rows(
        quarantine_df.select("topic_offset", "msg_value", "reject_reason").collect(),
        [(1, "ping", "malformed"), (2, '{"amount": null}', "bad_amount")],
    )


def test_silver_joins_users_added_between_batches(spark, tmp_path, location):
    job = marts.LiveSilver(spark, location, FolderSource(spark, str(tmp_path)))
    for offset in range(2):
        first_payment = payment(f"t{offset}", user_id=f"u{offset}")
        samples.add_file(tmp_path, "raw_users", [samples.make_user(f"u{offset}")])
        samples.add_file(
            tmp_path, "topic_messages", [make_message(offset, first_payment)]
        )
        job.catch_up(stream_table(spark, str(tmp_path), "topic_messages"))
    assert sorted(row.username for row in job.result().collect()) == [
        "name-u0",
        "name-u1",
    ]


def test_backlog_is_processed_in_micro_batches_with_shared_state(
    spark, tmp_path, location
):
    for offset in range(3):
        samples.add_file(
            tmp_path,
            "topic_messages",
            [make_message(offset, payment("t1", f"{offset}"))],
        )
    topic = FolderTopic(f"{tmp_path}/topic_messages.parquet", files_per_batch=1)
    job = UniquePayments(spark, location)
    batches = job.catch_up(topic.subscribe(spark))
    assert [batch.numInputRows for batch in batches] == [1, 1, 1]
    assert "rocksdbGetCount" in batches[0].stateOperators[0].customMetrics
    assert job.result().select("transaction_id", "amount").collect() == [("t1", 0)]


def test_state_partition_count_depends_on_state_size_and_cores(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    num_cores = spark.sparkContext.defaultParallelism
    session.conf.unset(STATE_PARTITIONS)
    for job_class, expected_partitions in (
        (consumer.CategoryTotals, 4),
        (UniquePayments, num_cores),
    ):
        job = job_class(session, str(tmp_path / job_class.__name__))
        (batch,) = job.catch_up(stream_table(session, awkward_dir, "topic_messages"))
        assert batch.stateOperators[0].numShufflePartitions == expected_partitions


def test_late_and_undated_payments_are_stored_separately_and_duplicates_dropped(
    deliver,
):
    messages = [
        make_message(0, payment("punctual"), published_at=NOON + 2 * HOUR),
        make_message(
            1, payment("late"), published_at=NOON + 2 * HOUR + samples.MICROSECOND
        ),
        make_message(2, payment("undated", created_at=None)),
    ]
    deliver(marts.LiveHourlySummary, messages)
    redelivery = make_message(
        3, payment("punctual", "99.00"), published_at=NOON + timedelta(days=400)
    )
    job = deliver(marts.LiveHourlySummary, [redelivery, messages[1]])
    assert job.result().collect() == [(NOON, "fuel", 1, Decimal("10.00"), 10.0, 0)]
    excluded_rows = job.set_aside.read().collect()
    assert sorted(row.transaction_id for row in excluded_rows) == ["late", "undated"]


def test_out_of_order_payment_merges_sessions_across_midnight(deliver):
    midnight = NOON + 12 * HOUR
    first, middle, last = (
        make_message(
            offset,
            payment(f"t{offset}", created_at=midnight + 30 * (offset - 1) * MINUTE),
        )
        for offset in range(3)
    )
    assert deliver(behaviour.UserSessions, [first, last]).result().count() == 2
    assert deliver(behaviour.UserSessions, [middle]).result().collect() == [
        ("u1", midnight - 30 * MINUTE, midnight + 30 * MINUTE, 3, Decimal("30.00"), 0)
    ]


def test_followup_payment_is_matched_to_late_arriving_alert(deliver):
    alert_at = NOON + 11.5 * HOUR
    followup = make_message(0, payment("follower", created_at=alert_at + HOUR))
    assert deliver(behaviour.FraudFollowups, [followup]).result().isEmpty()
    alert = make_message(1, payment("alert", is_fraud=True, created_at=alert_at))
    future_dated = make_message(
        2, payment("misdated", created_at="9999-12-31 23:59:59")
    )
    result_df = deliver(behaviour.FraudFollowups, [alert, future_dated]).result()
    assert result_df.select("transaction_id", "alerts", "last_alert_at").collect() == [
        ("follower", 1, alert_at)
    ]


@pytest.mark.parametrize(
    ("kind", "table", "written"),
    [
        (marts.LiveUserProfiles, "sums", 200),
        (behaviour.UserSessions, "sessions", 400),
        (behaviour.FraudFollowups, "followups", 200),
    ],
)
def test_batch_writes_rows_only_for_affected_users(deliver, kind, table, written):
    def make_payment_messages(num_users: int, minute: int, **overrides) -> list[dict]:
        overrides["created_at"] = NOON + minute * MINUTE
        return [
            make_message(
                10_000 * minute + n,
                payment(f"t{minute}-{n}", user_id=f"u{n}", **overrides),
            )
            for n in range(num_users)
        ]

    deliver(
        kind,
        make_payment_messages(3_000, 0, is_fraud=True)
        + make_payment_messages(3_000, 1),
    )
    job = deliver(kind, make_payment_messages(200, 2))
    stored_table = getattr(job, table).table
    assert stored_table.last_write().read().count() == written
    rows_before_compaction = job.result().collect()
    job.compact()
    assert_same_rows(job.result().collect(), rows_before_compaction)
    assert stored_table.read().count() == len(rows_before_compaction) >= 3_000


def test_silver_reads_each_message_once(spark, tmp_path, location, empty_dir):
    samples.add_file(
        tmp_path,
        "topic_messages",
        [make_message(0, payment("t1")), make_message(1, "ping")],
    )
    job = marts.LiveSilver(spark, location, FolderSource(spark, empty_dir))
    (batch,) = job.catch_up(stream_table(spark, str(tmp_path), "topic_messages"))
    assert batch.numInputRows == 2


def test_finalized_hour_deduplicates_payments_and_records_exclusion_reasons(deliver):
    messages = [
        make_message(0, payment("t1")),
        make_message(1, payment("t1", "99.00", is_fraud=True, category="media")),
        make_message(
            2, payment("future", created_at=NOON + 999 * HOUR), published_at=NOON
        ),
        make_message(3, payment(None)),
        make_message(4, payment("undated", created_at=None)),
        make_message(5, "ping"),
        make_message(6, payment("late"), published_at=NOON + 4 * HOUR),
    ]
    assert deliver(ClosedHours, messages, partitions=[0, 1]).result().isEmpty()
    messages = [
        make_message(7, payment("t2"), published_at=NOON + HOUR, topic_partition=1),
        make_message(8, payment("t3", created_at=NOON + 4 * HOUR), topic_partition=1),
    ]
    deliver(ClosedHours, messages, partitions=[0, 1])
    job = deliver(
        ClosedHours, [make_message(9, payment("straggler"))], partitions=[0, 1]
    )
    assert job.result().collect() == [(NOON, "fuel", 2, 20, 0)]
    assert dict(job.left_out.read().select("topic_offset", "reason").collect()) == {
        1: "redelivered",
        2: "future_dated",
        3: "no_id",
        4: "undated",
        5: "malformed",
        6: "late",
        9: "hour_closed",
    }


def test_idle_partition_stops_blocking_finalization_after_timeout(deliver):
    messages = [
        make_message(0, payment("t1")),
        make_message(1, payment("t2", created_at=NOON + 6 * HOUR)),
    ]
    job = deliver(ClosedHours, messages, partitions=[0, 1], idle_after=2 * HOUR)
    assert job.result().collect() == [(NOON, "fuel", 1, 10, 0)]


def test_summaries_forward_fill_inactive_categories_across_blocks(spark, awkward_dir):
    messages_df = samples.make_messages_df(
        spark, *samples.generate_edge_case_tables()["topic_messages"]
    )
    summaries_df = periodic_summaries(accepted_events(messages_df), block_size=2)
    assert_matches_sql(summaries_df, sql_spec("running_summary_every_50"), awkward_dir)


@pytest.fixture
def check(spark, location):
    """Run a monitor check at a given time, with messages published at the given times.

    Returns (alarm, raised, cleared) tuples. All times are in minutes after NOON.
    """

    def run_check(check_minute: int, *published_minutes: int) -> list[tuple]:
        monitor = StreamMonitor(
            spark, location, clock=lambda: NOON + check_minute * MINUTE
        )
        messages = (
            make_message(0, "{}", published_at=NOON + m * MINUTE)
            for m in published_minutes
        )
        monitor.check(samples.make_messages_df(spark, *messages))
        return [
            (
                alarm,
                (raised_at - NOON) // MINUTE,
                cleared_at and (cleared_at - NOON) // MINUTE,
            )
            for alarm, raised_at, cleared_at, _ in monitor.result().collect()
        ]

    return run_check


def test_alarms_are_raised_and_cleared(check):
    assert check(1, 0) == []
    assert check(31) == [("silent", 30, None)]
    assert check(60, 45, 59) == [("silent", 30, 45), ("behind", 55, None)]
    assert check(61, 60) == [("silent", 30, 45), ("behind", 55, 61)]


def test_empty_topic_silence_is_measured_from_first_check(check):
    assert check(0) == []
    assert check(48 * 60) == [("silent", 30, None)]


def test_future_dated_message_does_not_delay_or_clear_alarm(check):
    assert check(1, 0, 60_000) == []
    assert check(300, 70_000) == [("silent", 30, None)]


def test_replay_reports_all_topic_stalls_and_no_lag_alarms(spark, large_dir):
    stalls_sql = """
        SELECT 'silent', published_at + INTERVAL 30 MINUTES AS raised_at,
               lead(published_at) OVER (ORDER BY published_at) AS cleared_at, cleared_at IS NULL
        FROM topic_messages
        QUALIFY raised_at < coalesce(cleared_at, TIMESTAMP '2025-04-01 06:00:00')
    """
    alarms = queries.stream_silence_alarm(spark, large_dir).collect()
    assert_same_rows(alarms, run_sql(stalls_sql, large_dir)[1])
    assert any(
        alarm.cleared_at - alarm.raised_at > 2 * HOUR
        for alarm in alarms
        if alarm.cleared_at
    )


def test_running_monitor_raises_silence_alarm_without_new_messages(
    spark, tmp_path, location
):
    samples.add_file(
        tmp_path, "topic_messages", [make_message(0, "{}", published_at=NOON)]
    )
    check_times = []

    def fake_clock():
        check_times.append(NOON + len(check_times) * HOUR)
        return check_times[-1]

    monitor = StreamMonitor(spark, location, clock=fake_clock)
    query = monitor.start(
        stream_table(spark, str(tmp_path), "topic_messages"), timedelta(0)
    )
    try:
        for _ in range(600):
            if query.awaitTermination(0.1) or len(check_times) > 2:
                break
    finally:
        query.stop()
    assert monitor.result().collect() == [("silent", NOON + 30 * MINUTE, None, True)]
