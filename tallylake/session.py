"""SparkSession helpers. The jobs also run on any user-provided session."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

Result = TypeVar("Result")

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins of payments to users and to group aggregates rely on AQE to handle skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of every column takes longer than running a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds its own JARs, so all streams can share one class loader and its codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("tallylake").config(
        map=_DEFAULT_SPARK_CONF | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, job_fn: Callable[[str], Result], names: Collection[str]
) -> dict[str, Result]:
    """Run independent jobs concurrently, so that stragglers do not leave the cluster idle.

    Returns the results keyed by name. Exceptions are raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(len(names)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job_fn), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
