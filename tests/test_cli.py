"""End-to-end CLI tests covering arguments, stored output and exit codes."""

import re
from operator import itemgetter
from pathlib import Path

import pytest

from tallylake.catalog import named_queries
from tallylake.cli import main
from tallylake.plans.erasure import PersonalStores
from tallylake.sources.extracts import FolderSource
from tallylake.sources.jdbc import JdbcSource
from tallylake.sources.topics import empty_message_batch
from tallylake.streaming.consumer import Consumer
from tallylake.streaming.payload import accepted_events
from tests.samples import (
    HOUR,
    NOON,
    add_file,
    create_source_df,
    make_message,
    payment,
    make_user,
    write_tables,
)


@pytest.fixture
def source(spark, tmp_path) -> str:
    payments = [payment("t1"), payment("t2", "32.00")]
    return write_tables(
        tmp_path / "source", raw_transactions=payments, raw_users=[make_user()]
    )


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(named_queries())


def test_query_writes_full_result(spark, source, location):
    assert main(["query", "tx_total", source, "--output", location]) == 0
    assert spark.read.parquet(location).collect() == [(2,)]


@pytest.mark.parametrize("command", ["check", "daily-run"])
def test_stale_source_exits_with_code_one(source, location, command):
    lake_options = ["--lake", location] if command == "daily-run" else []
    assert (
        main([command, "--source", source, "--now", "2030-01-01", *lake_options]) == 1
    )


@pytest.mark.parametrize("command", ["build-silver", "extract-cut"])
def test_load_reports_written_row_counts(source, location, capsys, command):
    assert (
        main([command, "--source", source, "--lake", location, "--now", str(NOON)]) == 0
    )
    assert "'raw_transactions': 2, 'raw_users': 1" in capsys.readouterr().out


def test_unused_folders_lists_only_replaced_silver(source, location, capsys):
    for _ in range(2):
        assert main(["build-silver", "--source", source, "--lake", location]) == 0
    capsys.readouterr()
    assert main(["unused-folders", f"{location}/silver"]) == 0
    assert re.fullmatch(
        r".*/silver.work/replaced/[\w-]+/all\n", capsys.readouterr().out
    )


def test_bucket_report_is_printed_or_written_in_full(spark, source, location, capsys):
    add_file(
        source,
        "raw_transactions",
        [payment(f"n{n}", category=f"kind-{n}") for n in range(60)],
    )
    command = ["build-silver", "--source", source, "--lake", location]
    assert main(command) == main([*command, "--output", f"{location}/report"]) == 0
    assert capsys.readouterr().out.count("kind-") == 60
    assert spark.read.parquet(f"{location}/report").count() == 61


def test_reconcile_fails_when_silver_file_is_missing(source, location):
    for command in ("build-silver", "build-gold"):
        assert main([command, "--source", source, "--lake", location]) == 0
    assert main(["reconcile", "--lake", location]) == 0
    next(Path(location, "silver").rglob("*.parquet")).unlink()
    assert main(["reconcile", "--lake", location]) == 1


def test_rejected_message_is_replayed_to_original_topic_once(source, location, capsys):
    add_file(location, "topic_messages", [make_message(0, "ping", msg_key="t1")])
    options = [
        "--topic",
        f"{location}/topic_messages.parquet",
        "--state",
        f"{location}/letters",
    ]
    for sent_count in (1, 0):
        assert main(["replay-rejects", "--source", source, *options]) == 0
        assert re.match(
            rf"(?s){sent_count} messages sent.*replayed", capsys.readouterr().out
        )


def test_erase_users_fails_while_earlier_run_files_remain(
    spark, source, location, capsys, as_earlier_run
):
    with as_earlier_run():
        snapshots_df = create_source_df(
            spark, "user_snapshots", [make_user("gone", run_date=NOON.date())]
        )
        PersonalStores(spark, location).fill(
            snapshots_df, accepted_events(empty_message_batch(spark))
        )
    assert main(["erase-users", location, "--source", source]) == 1
    assert "users.work/replaced/" in capsys.readouterr().err
    assert spark.read.parquet(f"{location}/users").first().username is None


@pytest.mark.parametrize(
    "job", [["closed-hours"], ["user-profiles", "--compact"]], ids=itemgetter(0)
)
def test_consumer_resumes_with_job_specific_options(location, capsys, job):
    options = [
        "--topic",
        f"{location}/topic_messages.parquet",
        "--state",
        f"{location}/job",
    ]
    for offset, hours in enumerate([0, 5]):
        event = payment(f"t{offset}", "12.34", created_at=NOON + hours * HOUR)
        add_file(location, "topic_messages", [make_message(offset, event)])
        capsys.readouterr()
        assert main(["consume", *job, *options]) == 0
    assert "12.34" in capsys.readouterr().out


def test_sql_queries_live_source_and_stored_marts(spark, source, location):
    assert main(["build-gold", "--source", source, "--lake", location]) == 0
    add_file(source, "raw_transactions", [payment("t3", "8.00")])
    statement = """
        SELECT email, total_spent, (SELECT sum(total_amount) FROM v_transaction_summary) AS live
        FROM user_metrics JOIN users USING (user_id)
    """
    options = [
        "--source",
        source,
        "--gold",
        f"{location}/gold",
        "--output",
        f"{location}/answer",
    ]
    assert main(["sql", statement, *options]) == 0
    assert spark.read.parquet(f"{location}/answer").collect() == [
        ("u1@example.test", 42, 50)
    ]


def test_published_payments_are_consumed_and_scored(spark, source, location, capsys):
    def run_command(*args: str) -> int:
        state_dir = f"{location}/{args[0]}"
        return main([*args, "--topic", f"{location}/topic", "--state", state_dir])

    assert run_command("publish", "--source", source, "--from-newest") == 0
    add_file(source, "raw_transactions", [payment("new-payment", is_fraud=True)])
    assert run_command("publish", "--source", source, "--from-newest") == 0
    assert run_command("consume", "totals-and-alerts") == 0
    assert Consumer(spark, f"{location}/consume").result().collect() == [
        ("fuel", 1, 10, 1, 1)
    ]

    assert main(["train", "--source", source, "--model", f"{location}/model"]) == 0
    assert run_command("score", "--model", f"{location}/model") == 0
    assert "new-payment" in capsys.readouterr().out


def test_payments_polled_over_jdbc_reach_silver(
    spark, source, location, capsys, monkeypatch
):
    # The JDBC URL is fake; database reads are stubbed with local files.
    monkeypatch.setattr(JdbcSource, "read", FolderSource(spark, source).read)
    options = [
        "--source",
        "jdbc:postgresql://db.test/shop",
        "--topic",
        f"{location}/topic",
    ]
    for sent_count in (2, 0):
        assert main(["publish", *options, "--state", f"{location}/publisher"]) == 0
        assert capsys.readouterr().out == f"{sent_count} messages sent\n"
    assert main(["feed-silver", *options, "--state", f"{location}/feed"]) == 0
    assert capsys.readouterr().out.count("name-u1") == 2
