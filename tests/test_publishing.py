"""Tests for incremental source reads using file streams, polling and pagination."""

from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest

from tallylake.sources.extracts import FolderSource, stream_table
from tallylake.sources.topics import FolderTopic
from tallylake.streaming import paging
from tallylake.streaming.outbox import Outbox
from tallylake.streaming.publisher import Publisher
from tests.crashes import delete_last_commit
from tests.samples import (
    HOUR,
    MINUTE,
    NOON,
    add_file,
    payment,
    make_transactions_df,
    make_user,
    make_users_df,
)


@pytest.fixture
def new_publisher(spark, location):
    topic = FolderTopic(f"{location}/topic")
    source = SimpleNamespace(read=lambda _: make_users_df(spark, make_user()))
    return lambda: Publisher(spark, f"{location}/publisher", source, topic)


@pytest.fixture
def arrive(spark, tmp_path):
    def append_payments(*payments: dict):
        add_file(tmp_path, "raw_transactions", payments)
        return stream_table(spark, str(tmp_path), "raw_transactions")

    return append_payments


def published_keys(publisher: Publisher) -> list[str]:
    return sorted(row.msg_key for row in publisher.result().collect())


def test_restart_publishes_late_and_same_timestamp_payments_without_duplicates(
    new_publisher, arrive
):
    assert (
        new_publisher().publish(
            arrive(payment("first"), payment("x", user_id="unknown"))
        )
        == 1
    )
    stream_df = arrive(payment("tied"), payment("late", created_at=NOON - 99 * HOUR))
    assert new_publisher().publish(stream_df) == 2
    assert new_publisher().publish(stream_df) == 0
    assert published_keys(new_publisher()) == ["first", "late", "tied"]


def test_start_at_newest_skips_history_only_on_first_start(new_publisher, arrive):
    new_publisher().start_at_newest(arrive(payment("old")))
    stream_df = arrive(payment("new"))
    new_publisher().start_at_newest(stream_df)
    new_publisher().publish(stream_df)
    assert published_keys(new_publisher()) == ["new"]


def test_batch_replay_after_crash_is_idempotent(new_publisher, arrive):
    new_publisher().publish(arrive(payment("first")))
    delete_last_commit(new_publisher())
    batches = new_publisher().catch_up(arrive(payment("second")))
    assert [batch.batchId for batch in batches] == [0, 1]
    assert published_keys(new_publisher()) == ["first", "second"]


def test_running_publisher_sends_payments_for_newly_added_users(
    spark, tmp_path, location, arrive
):
    add_file(tmp_path, "raw_users", [make_user()])
    source = FolderSource(spark, str(tmp_path))
    topic = FolderTopic(f"{location}/topic")
    publisher = Publisher(spark, f"{location}/publisher", source, topic)
    query = publisher.start(arrive(payment("first")), timedelta(0))
    try:
        query.processAllAvailable()
        add_file(tmp_path, "raw_users", [make_user("u2")])
        arrive(payment("of the new user", user_id="u2"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert published_keys(publisher) == ["first", "of the new user"]


@pytest.fixture
def outbox(spark, location) -> Outbox:
    return Outbox(spark, f"{location}/outbox")


def test_poll_lookback_spans_midnight(spark, outbox):
    before_midnight = NOON + 11.9 * HOUR
    seen = payment("seen", created_at=before_midnight)
    late = payment("slow", created_at=before_midnight - HOUR)
    assert outbox.poll(make_transactions_df(spark, seen, seen), before_midnight) == 1
    for expected_count in (1, 0):
        assert (
            outbox.poll(
                make_transactions_df(spark, seen, late), before_midnight + 20 * MINUTE
            )
            == expected_count
        )


def test_late_and_future_dated_payments_are_published_exactly_once(
    spark, outbox, new_publisher
):
    future_dated = payment("ahead", created_at=NOON + timedelta(days=3))
    source_df = make_transactions_df(
        spark, future_dated, payment("late", created_at=NOON - timedelta(weeks=3))
    )
    assert outbox.poll(make_transactions_df(spark, future_dated), NOON) == 1
    poll_delays = [MINUTE, HOUR, timedelta(days=3), timedelta(days=3) + MINUTE]
    assert [outbox.poll(source_df, NOON + delay) for delay in poll_delays] == [
        0,
        1,
        0,
        0,
    ]
    new_publisher().publish(outbox.stream())
    assert published_keys(new_publisher()) == ["ahead", "late"]


def test_sweep_excludes_only_history_skipped_at_start(spark, outbox):
    old, late = (
        payment(name, created_at=NOON - timedelta(weeks=3)) for name in ("old", "late")
    )
    outbox.start_at(make_transactions_df(spark, old), NOON)
    assert outbox.sweep(make_transactions_df(spark, old, late), NOON + MINUTE) == 1


def test_pagination_handles_timestamp_ties_at_page_boundaries(spark):
    tied = [payment(f"t{i}") for i in range(5)]
    source_df = make_transactions_df(
        spark, *tied, tied[1], payment("t00", user_id="unknown")
    )
    users_df = make_users_df(spark, make_user())
    pages = (
        paging.backfill_pages(source_df, users_df, page_size=2)
        .orderBy("page_no")
        .collect()
    )
    cursors = [
        paging.Cursor(page.last_created_at, page.last_transaction_id) for page in pages
    ]
    ids_by_page = [
        [
            row.transaction_id
            for row in paging.next_page(source_df, users_df, cursor, 2).collect()
        ]
        for cursor in [paging.Cursor(datetime.min, ""), *cursors]
    ]
    assert ids_by_page == [["t0", "t1"], ["t2", "t3"], ["t4"], []]
