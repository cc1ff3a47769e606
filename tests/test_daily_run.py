"""Tests for the daily pipeline's step order, retries and run records."""

from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from tallylake.plans.daily_run import (
    FAILED,
    SKIPPED,
    SUCCESS,
    Locations,
    StepResult,
    RunRecord,
    run_daily_pipeline,
    run_steps,
)
from tallylake.sources.extracts import FolderSource
from tests.samples import NOON, add_file, payment, make_user, write_tables

NO_DELAY = timedelta(0)


@pytest.fixture
def clean_source(spark, tmp_path) -> FolderSource:
    payments = [payment("t1"), payment("t2", currency="EUR")]
    folder = write_tables(tmp_path, raw_transactions=payments, raw_users=[make_user()])
    return FolderSource(spark, folder)


def collect_outcomes(record: RunRecord) -> list[tuple]:
    return [(row.status, row.figure) for row in record.summary().collect()]


def test_clean_tables_pass_every_step(spark, clean_source, location):
    record = run_daily_pipeline(
        spark, clean_source, Locations.under(location), NOON, NO_DELAY
    )
    assert collect_outcomes(record) == [
        (SUCCESS, metric) for metric in (2, 3, 2, 3, 0, 0)
    ]
    assert record.succeeded


def test_new_run_name_extracts_repaired_source(spark, clean_source, location):
    lake = Locations.under(location)
    add_file(clean_source.folder, "raw_transactions", [payment("orphan", user_id="u2")])
    assert collect_outcomes(
        run_daily_pipeline(spark, clean_source, lake, NOON, NO_DELAY)
    )[-1] == (FAILED, 1)
    add_file(clean_source.folder, "raw_users", [make_user("u2")])
    assert run_daily_pipeline(
        spark, clean_source, lake, NOON, NO_DELAY, run_name="repaired"
    ).succeeded


def test_stale_source_stops_run_before_data_is_written(spark, clean_source, location):
    record = run_daily_pipeline(
        spark, clean_source, Locations.under(location), NOON + timedelta(2), NO_DELAY
    )
    assert collect_outcomes(record) == [(FAILED, 0)] + [(SKIPPED, None)] * 5
    assert not record.succeeded
    assert [path.name for path in Path(location).iterdir()] == ["runs"]


@pytest.mark.parametrize(("errors", "status"), [(2, SUCCESS), (3, FAILED)])
def test_step_is_retried_twice_on_exception(spark, location, errors, status):
    step = Mock(
        side_effect=[OSError("lost connection")] * errors + [StepResult(SUCCESS)]
    )
    run_steps({"flaky": step}, RunRecord(spark, location), NO_DELAY)
    assert step.call_count == 3
    assert RunRecord(spark, location).status_of(1) == status


def test_rerun_resumes_from_failed_step(spark, location):
    steps = {
        "first": Mock(return_value=StepResult(SUCCESS, 1)),
        "check": Mock(side_effect=[StepResult(FAILED, 4), StepResult(SUCCESS, 0)]),
        "last": Mock(return_value=StepResult(SUCCESS, 3)),
    }
    run_steps(steps, RunRecord(spark, location), NO_DELAY)
    assert not RunRecord(spark, location).succeeded
    run_steps(steps, RunRecord(spark, location), NO_DELAY)
    assert [step.call_count for step in steps.values()] == [1, 2, 1]
    assert collect_outcomes(RunRecord(spark, location)) == [
        (SUCCESS, 1),
        (SUCCESS, 0),
        (SUCCESS, 3),
    ]
    assert RunRecord(spark, location).succeeded
