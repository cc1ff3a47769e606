"""Daily pipeline: freshness check, Bronze, Silver, Gold, column tests, then the quality gate."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans.bronze import Bronze
from tallylake.plans.gold import GoldStore
from tallylake.plans.silver import build_silver, silver_table
from tallylake.quality.gates import run_business_checks, freshness
from tallylake.quality.suites import model_test_report
from tallylake.sources.extracts import Source
from tallylake.sources.files import Folder, Journal

log = logging.getLogger(__name__)

RETRIES = 2
SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class Locations:
    """Storage paths for the data layers and run records."""

    bronze: str
    silver: str
    gold: str
    runs: str

    @classmethod
    def under(cls, root: str) -> Locations:
        """Return the default layout, with each location in a subdirectory of `root`."""
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold", f"{root}/runs")


@dataclass(frozen=True)
class StepResult:
    """A step's status, with an optional summary metric and error."""

    status: str
    figure: int | None = None
    error: str | None = None


Step = Callable[[], StepResult]


class RunRecord:
    """Persistent state of a pipeline run, stored as one small JSON file per step result."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)

    @property
    def succeeded(self) -> bool:
        """Whether all steps have succeeded."""
        return self._folder.has("_SUCCESS")

    def mark_succeeded(self) -> None:
        """Write the `_SUCCESS` marker that downstream jobs can wait for."""
        if not self.succeeded:
            self._folder.create_text("_SUCCESS", "")

    def status_of(self, step_no: int) -> str | None:
        """Return a step's latest status, or None if none is recorded."""
        latest_entry = self._outcomes(step_no).last()
        return latest_entry["status"] if latest_entry else None

    def add(self, step_no: int, step_name: str, result: StepResult) -> None:
        """Append a result to the step's journal."""
        recorded_at = datetime.now(UTC).isoformat()
        entry = {
            "step_no": step_no,
            "step": step_name,
            **asdict(result),
            "recorded_at": recorded_at,
        }
        self._outcomes(step_no).append(entry)

    def summary(self) -> DataFrame:
        """Return the latest result of each step."""
        journals = map(self._outcomes, range(1, len(self._folder.names("step-*")) + 1))
        latest_paths = [journal.path(journal.last_number) for journal in journals]
        schema = "step_no int, step string, status string, figure bigint"
        return self._spark.read.schema(schema).json(latest_paths).orderBy("step_no")

    def _outcomes(self, step_no: int) -> Journal:
        return Journal(self._spark, f"{self._folder.location}/step-{step_no}")


def run_daily_pipeline(
    spark: SparkSession,
    source: Source,
    locations: Locations,
    run_time: datetime,
    retry_delay: timedelta = timedelta(minutes=5),
    run_name: str | None = None,
) -> RunRecord:
    """Run or resume the daily pipeline for `run_time`.

    All steps after ingestion read the Bronze snapshot, so they stay consistent even if the source
    changes. Run state is keyed by date by default. To rerun every step for a date, for example
    after fixing the source, pass a new `run_name`.
    """
    run_date = run_time.date()
    bronze = Bronze(spark, locations.bronze)
    gold = GoldStore(spark, locations.gold)

    def check_freshness() -> StepResult:
        check = freshness(source.read("raw_transactions"), run_time).first()
        return StepResult(SUCCESS if check.passed else FAILED, check.recent_count)

    def ingest_bronze() -> StepResult:
        return StepResult(SUCCESS, sum(bronze.land_snapshot(source, run_date).values()))

    def rebuild_silver() -> StepResult:
        silver = silver_table(spark, locations.silver)
        return StepResult(SUCCESS, build_silver(bronze, silver, run_date))

    def rebuild_gold() -> StepResult:
        rows_written = gold.build(bronze.snapshot(run_date))
        return StepResult(
            SUCCESS, rows_written["daily_summary"] + rows_written["user_metrics"]
        )

    def run_model_tests() -> StepResult:
        return _report_to_step_result(
            model_test_report(bronze.snapshot(run_date) | gold.open())
        )

    def check_business_rules() -> StepResult:
        snapshot = bronze.snapshot(run_date)
        return _report_to_step_result(
            run_business_checks(snapshot["raw_transactions"], snapshot["raw_users"])
        )

    steps = {
        "freshness_check": check_freshness,
        "bronze_snapshot": ingest_bronze,
        "silver_transactions": rebuild_silver,
        "gold_build": rebuild_gold,
        "dq_report": run_model_tests,
        "dq_gate": check_business_rules,
    }
    run_record = RunRecord(spark, f"{locations.runs}/{run_name or run_date}")
    run_steps(steps, run_record, retry_delay)
    return run_record


def run_steps(
    steps: Mapping[str, Step], run_record: RunRecord, retry_delay: timedelta
) -> None:
    """Run the steps that have not yet succeeded, skipping the rest after a failure."""
    has_failed = False
    for step_no, (name, step) in enumerate(steps.items(), start=1):
        if run_record.status_of(step_no) == SUCCESS:
            continue
        result = (
            StepResult(SKIPPED)
            if has_failed
            else _run_with_retries(name, step, retry_delay)
        )
        run_record.add(step_no, name, result)
        log.info("step %d, %s: %s", step_no, name, result)
        has_failed = result.status != SUCCESS
    if not has_failed:
        run_record.mark_succeeded()


def _run_with_retries(
    name: str, step: Step, retry_delay: timedelta, retries: int = RETRIES
) -> StepResult:
    """Run a step, retrying only on exceptions since a failed data check would fail again."""
    try:
        return step()
    except Exception as error:
        log.exception("%s broke, with %d retries left", name, retries)
        if not retries:
            return StepResult(FAILED, error=repr(error))
    time.sleep(retry_delay.total_seconds())
    return _run_with_retries(name, step, retry_delay, retries - 1)


def _report_to_step_result(report: DataFrame) -> StepResult:
    failed_checks = [row.asDict() for row in report.collect() if not row.passed]
    if failed_checks:
        return StepResult(
            FAILED, len(failed_checks), json.dumps(failed_checks, default=str)
        )
    return StepResult(SUCCESS, 0)
