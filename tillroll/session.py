"""SparkSession defaults and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings only affect performance; every job returns the same result without them.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Lets the cancellation join and the per-customer aggregation share one shuffle of the invoice lines.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Invoice lines compress about tenfold, so small files are worth splitting further than the default.
    "spark.sql.files.openCostInBytes": "512k",
    # The JVM does not JIT-compile larger methods, such as the generated code for distances to many centroids.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
# Static performance settings, which cannot be changed after the session starts.
STARTUP_SETTINGS = {
    # Iterative model fitting runs the same generated code repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 6


def build_session(
    app_name: str = "tillroll", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` and the cluster configuration take precedence over `DEFAULT_SETTINGS`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    set_missing_configs(spark, DEFAULT_SETTINGS)
    return spark


def set_missing_configs(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


@contextmanager
def partitioning_by_part_of_key(spark: SparkSession) -> Iterator[None]:
    """Temporarily allow co-partitioning on a subset of the join keys, unless the session explicitly disallows it."""
    applied_keys = set_missing_configs(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently, so that short stages do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
