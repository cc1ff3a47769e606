"""Tests for dead-letter queue replay. The malformed payloads are synthetic."""

import pytest

from tallylake.sources.files import Journal
from tallylake.sources.topics import FolderTopic
from tallylake.streaming.dead_letters import DeadLetterQueue
from tallylake.streaming.payload import accepted_events
from tests.samples import (
    make_message,
    make_messages_df,
    payment,
    make_transactions_df,
    make_user,
    make_users_df,
)

KEYS = [None, "delivered", "missing", "no amount", "no user", "lost", "lost"]
SOURCE_PAYMENTS = [
    payment("delivered"),
    payment("no amount", None),
    payment("no user", user_id="u2"),
    *[payment("lost", "7.50", is_fraud=True)] * 2,
]


@pytest.fixture
def topic(location) -> FolderTopic:
    return FolderTopic(f"{location}/topic")


@pytest.fixture
def replay(spark, location, topic):
    def run_replay(*users: dict) -> int:
        rejects = [
            make_message(offset, "{cut", msg_key=key) for offset, key in enumerate(KEYS)
        ]
        messages_df = make_messages_df(
            spark, *rejects, make_message(99, payment("delivered"))
        )
        dlq = DeadLetterQueue(spark, location, topic)
        return dlq.replay(
            messages_df,
            make_transactions_df(spark, *SOURCE_PAYMENTS),
            make_users_df(spark, *users),
        )

    return run_replay


def replayed_ids(spark, topic: FolderTopic) -> list[str]:
    return sorted(
        row.transaction_id for row in accepted_events(topic.read(spark)).collect()
    )


def test_replay_records_outcomes_and_preserves_raw_payloads(
    spark, location, topic, replay
):
    assert replay(make_user()) == 1
    dlq = DeadLetterQueue(spark, location, topic)
    assert [row[4:] for row in dlq.result().orderBy("topic_offset").collect()] == [
        ("no_key", None, None),
        ("already_delivered", None, None),
        ("not_in_source", None, None),
        ("unpublishable", None, None),
        ("unpublishable", None, None),
        ("replayed", 7.5, True),
        ("repeat", None, None),
    ]
    assert dlq.table.read().select("msg_value").distinct().collect() == [("{cut",)]


def test_rerun_sends_only_newly_publishable_messages(spark, topic, replay):
    assert [
        replay(make_user()),
        replay(make_user()),
        replay(make_user(), make_user("u2")),
    ] == [1, 0, 1]
    assert replayed_ids(spark, topic) == ["lost", "no user"]


@pytest.mark.parametrize("crash", ["before sending", "after sending"])
def test_replay_delivers_exactly_once_after_crash(
    spark, topic, replay, monkeypatch, crash
):
    def fail(*_) -> None:
        raise OSError("crash for the test")

    def fail_on_run_record(journal: Journal, record: dict, **kwargs) -> None:
        (fail if "run" in record else original_append)(journal, record, **kwargs)

    original_append = Journal.append
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        if crash == "before sending":
            patch.setattr(FolderTopic, "send", fail)
        patch.setattr(Journal, "append", fail_on_run_record)
        replay(make_user())
    replay(make_user())
    assert replayed_ids(spark, topic) == ["lost"]
